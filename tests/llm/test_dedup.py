"""Deduplication against brute force, on rows made up here."""

import hashlib
import random
import re

import pytest

from pairprep.llm import exact_dedup, near_dedup, repeats

SCHEMA = "doc_id long, text string, kept string, _id int"
WORDS = [f"word{n}" for n in range(400)]


def sentence(seed, length):
    return " ".join(random.Random(seed).choices(WORDS, k=length))


def table(spark, rows):
    """Documents with two more columns, whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, f"note {i}", 5) for i, t in rows], SCHEMA).repartition(3)


ODD = [(901, None), (902, ""), (903, " \n\t"), (904, "one"), (905, "ONE"), (906, "é" * 70), (None, "no id"), (None, "no id")]


def test_exact_copies(spark):
    rows = [(n, sentence(n % 7, 20) + " " * (n % 3)) for n in range(60)] + ODD
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0d]", "", text or ""), []).append((-len(text or ""), i is None, i or 0, i))
    expected = sorted((str(i), str(min(g)[3]), len(g)) for g in groups.values() for *_, i in g)
    marked = exact_dedup.mark_copies(table(spark, rows))
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in marked.collect()) == expected
    kept = exact_dedup.drop_copies(table(spark, rows))
    assert kept.columns == ["doc_id", "text", "kept", "_id"]
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(min(g)[3]) for g in groups.values())


def test_near_copies(spark):
    rows = list(ODD)
    for n in range(40):
        words = sentence(n, 120).split()
        for copy in range(n % 5):
            words[copy * 17 % 110] = f"Changed{copy}"
            rows.append((n * 10 + copy, " ".join(words)))
    rows += [(800 + n, sentence(99, 200) + f" end{n}") for n in range(60)]  # more than the neighbours looked at

    def shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [(i, shingles(t)) for i, t in rows if i is not None]
    group = {i: i for i, _ in sets}
    for _ in sets:  # until every chain is followed
        before = dict(group)
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if before == group:
            break
    found = near_dedup.near_copies(table(spark, rows)).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), group[i], group[i] == i) for i, s in sets}
    kept = near_dedup.drop_near_copies(table(spark, rows))
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted([str(i) for i in group if group[i] == i] + ["None"] * 2)


def test_copies_that_resemble_only_their_original(spark):
    original = [f"w{k}" for k in range(304)]
    rows = [(500, " ".join(original))]
    for n in range(400):
        words = list(original)
        for place in random.Random(n).sample(range(5, 300, 10), 7):
            words[place] = f"edit{n}"
        rows.append((n, " ".join(words)))
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(300)} for i, t in rows}
    alike = {(i, j) for i, a in sets.items() for j, b in sets.items() if i < j and 100 * len(a & b) >= 75 * len(a | b)}
    assert {(n, 500) for n in range(400)} <= alike and len(alike) < 1_000
    found = near_dedup.near_copies(table(spark, rows)).collect()
    assert len(found) == 401 and {r.component_id for r in found} == {0}


@pytest.mark.parametrize("block", [2_000_000, 3_000])
def test_repeated_passages(spark, monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block)
    monkeypatch.setattr(repeats, "BUCKET_BLOCKS", 2)
    chance = random.Random(4)
    passages = [sentence(1000 + n, 12) for n in range(6)] + ["ab" * 60, "é" * 40]
    rows = [(n, sentence(n, 15) + chance.choice(passages)[chance.randrange(9) :] + sentence(n + 500, 8)) for n in range(80)]
    rows += [(n + 200, rows[n][1]) for n in range(5)] + [r for r in ODD if r[0]]
    seen, expected = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = {p for k in range(len(data) - 49) if data[k : k + 50] in seen for p in range(k, k + 50)}
        seen |= {data[k : k + 50] for k in range(len(data) - 49)}
        expected[i] = (bytes(b for p, b in enumerate(data) if p not in gone), len(gone), sum(p - 1 not in gone for p in gone))
    found = repeats.cut_repeats(table(spark, rows)).collect()
    assert {r.row.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in found} == expected
    kept = {r.doc_id: r.text for r in repeats.drop_repeats(table(spark, rows)).collect()}
    assert kept == {i: data.decode(errors="ignore") for i, (data, *_) in expected.items()}


def test_empty_tables(spark):
    empty = table(spark, ODD).where("false")
    for operator in (exact_dedup.mark_copies, exact_dedup.drop_copies, near_dedup.near_copies, near_dedup.drop_near_copies, repeats.cut_repeats, repeats.drop_repeats):
        assert operator(empty).count() == 0


def test_digest_is_of_the_text_without_white_space(spark):
    found = exact_dedup.mark_copies(table(spark, [(1, " a\tb\r\n c ")])).first()
    assert found.text_sha256 == hashlib.sha256(b"abc").hexdigest()
