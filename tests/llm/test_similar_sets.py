"""Groups of similar documents against brute force, on texts made up here."""

import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from pairprep.llm import similar_sets, word_keys

WORDS = [f"word{n}" for n in range(400)]
ODD = [(901, None), (902, ""), (903, " \n\t"), (904, "one"), (905, "ONE"), (906, "é" * 70), (907, "one two three"), (None, "no id"), (None, "no id")]


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()


def groups(sets):
    group = {i: i for i in sets}
    links = [(i, j) for i, a in sets.items() for j, b in sets.items() if i < j and a and 100 * len(a & b) >= 85 * len(a | b)]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if group[i] != group[j]:
                group[i] = group[j] = min(group[i], group[j])
                changed = True
    return group


def edited(words, edits, chance):
    words = list(words)
    for place in chance.sample(range(len(words)), edits):
        words[place] = f"edit{chance.random()}"
    return " ".join(words)


@pytest.mark.parametrize("block", [1 << 20, 500])
def test_similar_documents(spark, monkeypatch, block):
    monkeypatch.setattr(word_keys, "BLOCK_BYTES", block)
    chance = random.Random(6)
    rows = list(ODD)
    for n in range(25):  # small groups, some of whose texts are just similar enough
        text = chance.choices(WORDS, k=chance.randrange(4, 200))
        rows += [(n * 10 + k, edited(text, min(len(text), k * chance.randrange(3)), chance)) for k in range(4)]
    original = chance.choices(WORDS, k=200)
    rows += [(1000 + n, edited(original, n % 9, chance)) for n in range(150)]  # copies that often resemble only the original
    rows += [(2000 + n, " ".join(original[:60] + chance.choices(WORDS, k=12))) for n in range(60)]  # a common passage
    rows += [(3000, "a very long text " * 20_000), (3001, "a very long text " * 20_001)]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, id int, same string").repartition(3)
    found = similar_sets.similar_documents(table)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    rows_found = found.collect()
    sets = {i: shingles(t) for i, t in rows if i is not None}
    group = groups(sets)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows_found if r.doc_id is not None} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert len(rows_found) == len(rows)


def test_no_documents(spark):
    assert similar_sets.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shingles_of_many_texts_take_little_memory():
    texts = pa.array([" ".join(random.Random(n).choices(WORDS, k=300)) for n in range(2000)])
    word_keys._powers.cache_clear()
    tracemalloc.start()
    assert sum(len(found) > 0 for found in word_keys.shingle_sets(texts, 5)) == len(texts)
    assert tracemalloc.get_traced_memory()[1] < 20 << 20
    tracemalloc.stop()
