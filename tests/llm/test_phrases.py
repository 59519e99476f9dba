"""Collocations against brute force, on texts made up here."""

import random
import re
from collections import Counter, defaultdict

import pytest

from pairprep.llm import phrases, word_keys

ODD = [(None, None), ("en", ""), ("fr", " \t.,;"), (None, "One two THREE one two three"), ("en", "é ü ß x. A a a a")]


def expected(rows, least, covered, top):
    """The same report by counting every phrase of every text."""
    times, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in (1, 2, 3):
                times[lang or "und"].update(tuple(words[k : k + n]) for k in range(len(words) - n + 1))
    found = []
    for lang, f in times.items():
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {p[k : k + 2] for p, a in kept.items() if len(p) == 3 for k in (0, 1) if 100 * a >= covered * kept[p[k : k + 2]]}
        scored = []
        for p, a in kept.items():
            if p not in hidden:
                score, cut = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("block, shards", [(1 << 20, 3), (40, 2)])
def test_collocations(spark, monkeypatch, block, shards):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
    monkeypatch.setattr(word_keys, "BLOCK_BYTES", block)
    monkeypatch.setattr(phrases, "COMBINED", 5 * block)
    chance = random.Random(3)
    words = ["new", "york", "Times", "of", "the", "a", "über", "x" * 90] + [f"w{k}" for k in range(30)]
    rows = [(chance.choice(["en", "fr", None]), "".join(chance.choice(words[: chance.choice([5, 38])]) + chance.choice(["  ", " ", "\t", ". ", "\n"]) for _ in range(60))) for _ in range(200)]
    rows += ODD + [("en", "the very long text " * 3_000)] * 2
    docs = spark.createDataFrame([(lang, text, 1, "extra") for lang, text in rows], "lang string, text string, n int, key string").repartition(4)
    found = phrases.collocations(docs, top=50, shards=shards)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(rows, 10, 50, 50)


def test_collocations_of_nothing(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
