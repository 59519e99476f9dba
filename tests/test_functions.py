"""Column functions against their plain-Python statements."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pairprep import config
from pairprep.functions import similarity
from pairprep.functions import (
    drop_trailing_cr,
    expand_tokens,
    jaro_winkler,
    jaro_winkler_similarity,
    normalize_text,
    trigram_dice,
    trigram_dice_similarity,
)

SIMILARITY_VECTORS = [
    ("main street 8", "main street 9", 0.909091, 0.969231),
    ("aaaa", "aaa", 0.666667, 0.941667),
    ("martha", "marhta", 0.25, 0.961111),
    ("dwayne", "duane", 0.0, 0.84),
    ("dixon", "dicksonx", 0.0, 0.813333),
    ("abcxyz", "abqrst", 0.0, 0.555556),
    ("abcdef", "bcadef", 0.25, 0.944444),
    ("ab", "abc", 0.0, 0.911111),
    ("ab", "ba", 0.0, 0.0),
    ("ab", "ab", 1.0, 1.0),
    ("", "", 1.0, 1.0),
    ("", "abc", 0.0, 0.0),
    ("münchen", "munchen", 0.6, 0.914286),
]


@pytest.mark.parametrize("a,b,dice,jw", SIMILARITY_VECTORS)
def test_similarity_vectors_python(a, b, dice, jw):
    assert round(trigram_dice(a, b), 6) == dice
    assert round(jaro_winkler(a, b), 6) == jw
    assert round(trigram_dice(b, a), 6) == dice


def test_similarity_vectors_spark(spark):
    df = spark.createDataFrame([(a, b) for a, b, _, _ in SIMILARITY_VECTORS] + [(None, "x"), ("x", None)], "a string, b string")
    rows = df.select("a", "b", trigram_dice_similarity("a", "b").alias("d"), jaro_winkler_similarity("a", "b").alias("j")).collect()
    expected = {(a, b): (d, j) for a, b, d, j in SIMILARITY_VECTORS}
    for r in rows:
        if r.a is None or r.b is None:
            assert r.d is None and r.j is None
        else:
            assert (round(r.d, 6), round(r.j, 6)) == expected[(r.a, r.b)]


def _jaro_winkler_textbook(a, b):
    """Quadratic textbook matching, to check the linear one."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    w = max(max(len(a), len(b)) // 2 - 1, 0)
    taken = [False] * len(b)
    ma = []
    for i, ch in enumerate(a):
        for j in range(max(0, i - w), min(len(b), i + w + 1)):
            if not taken[j] and b[j] == ch:
                taken[j] = True
                ma.append(ch)
                break
    m = len(ma)
    if m == 0:
        return 0.0
    mb = [b[j] for j in range(len(b)) if taken[j]]
    t = sum(x != y for x, y in zip(ma, mb)) // 2
    jr = (m / len(a) + m / len(b) + (m - t) / m) / 3
    if jr > 0.7:
        p = 0
        for x, y in zip(a[:4], b[:4]):
            if x != y:
                break
            p += 1
        jr += p * 0.1 * (1 - jr)
    return jr


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="abcab d", max_size=14), st.text(alphabet="abcab d", max_size=14))
def test_jaro_winkler_matches_textbook(a, b):
    assert jaro_winkler(a, b) == pytest.approx(_jaro_winkler_textbook(a, b), abs=1e-15)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab cé", max_size=12), st.text(alphabet="ab cé", max_size=12))
def test_dice_properties(a, b):
    d = trigram_dice(a, b)
    assert 0.0 <= d <= 1.0
    assert d == trigram_dice(b, a)
    if a == b:
        assert d == 1.0


def test_normalize_text(spark):
    values = [" Main STR 8 ", "\tAv\xa0", "Elm\tRd", "MÜNCHEN", "   ", "　x ", None, "A  b"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.n for r in df.select(normalize_text("v").alias("n")).collect()]
    assert got == [None if v is None else v.lower().strip() for v in values]


def test_whitespace_set_is_python_strip_set():
    assert len(config.WHITESPACE) == 29
    assert set(config.WHITESPACE) == {chr(c) for c in range(0x3001) if chr(c).isspace()}


def test_drop_trailing_cr(spark):
    df = spark.createDataFrame([("a\r",), ("a\r\r",), ("a\rb",), ("",), ("\r",)], "v string")
    assert [r.x for r in df.select(drop_trailing_cr("v").alias("x")).collect()] == ["a", "a\r", "a\rb", "", ""]


def test_expand_tokens_basic_case(spark):
    mapping = {"str": "street", "str.": "street", "rd": "road"}
    df = spark.createDataFrame([("Main str. 8",), ("rd, rd  Rd",), ("str\tstr",), (None,)], "v string")
    got = [r.x for r in df.select(expand_tokens(F.col("v"), mapping).alias("x")).collect()]
    assert got == ["Main street 8", "rd, road  Rd", "str\tstr", None]


def test_expand_tokens_one_pass_and_empty_key(spark):
    mapping = {"a": "b", "b": "c", "": "blank", "x y": "z"}
    df = spark.createDataFrame([("a b",), ("a  b",), ("",), ("x y",)], "v string")
    got = [r.x for r in df.select(expand_tokens(F.col("v"), mapping).alias("x")).collect()]
    assert got == ["b c", "b blank c", "blank", "x y"]


def test_empty_mapping_is_identity(spark):
    df = spark.createDataFrame([("Main  Rd ",)], "v string")
    assert df.select(expand_tokens(F.col("v"), {}).alias("x")).first().x == "Main  Rd "


@pytest.mark.parametrize("together", [1 << 20, 5])
def test_trigrams_of_many_pairs_count_as_those_of_each(monkeypatch, together):
    monkeypatch.setattr(similarity, "COUNTED_CHARS", together)
    choose = random.Random(1)
    texts = [None if choose.random() < 0.1 else "".join(choose.choices("ab\U0001f600", k=choose.randrange(9))) for _ in range(1200)]
    pairs = list(zip(texts[::2], texts[1::2]))
    for some in (pairs, [("", "a")], []):
        found = similarity.trigram_dices([a for a, _ in some], [b for _, b in some]).tolist()
        assert [None if math.isnan(score) else score for score in found] == [trigram_dice(a, b) for a, b in some]


@pytest.mark.parametrize("together", [24, 3])
def test_jaro_winkler_of_many_pairs_is_that_of_each(monkeypatch, together):
    monkeypatch.setattr(similarity, "MATCHED_CHARS", together)
    choose = random.Random(2)
    texts = [None if choose.random() < 0.1 else "".join(choose.choices("abc\0\U0001f600", k=choose.randrange(30))) for _ in range(4000)]
    pairs = list(zip(texts[::2], texts[1::2]))
    for some in (pairs, [("", "a")], []):
        found = similarity.jaro_winklers([a for a, _ in some], [b for _, b in some]).tolist()
        assert [None if math.isnan(score) else score for score in found] == [jaro_winkler(a, b) for a, b in some]


def test_trigrams_of_very_many_characters():
    a, b = "".join(map(chr, range(0x10000, 0x110000))), "".join(map(chr, range(0x10001, 0x110000)))
    assert similarity.trigram_dices([a, "abcd"], [b, "abce"]).tolist() == [trigram_dice(a, b), 0.5]
