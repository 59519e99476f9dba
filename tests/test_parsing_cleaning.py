"""Parsing, dictionary loading and cleaning on small frames built here."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pairprep.operators import clean_records, drop_header, extract, parse_records, reject_records, tag_lines
from pairprep.operators.quality import parse_counters
from pairprep.sources.dictionary import load_abbreviations
from plain_model import HEADER, clean, load_dictionary, parse, reason

EDGE_LINES = [
    HEADER,
    "street1;city1;street2;city2",
    "street1;city1;street2",
    HEADER.upper(),
    ";;;",
    "a;b;c;d",
    "a;b;c;d",
    "",
    "a;b",
    "a;b;c;d;",
    '"a;b";c;d;e',
    HEADER + "\r",
    "x;y;z;w\r",
    " " + HEADER,
    "﻿" + HEADER,
    ";" * 40,
]


def lines_df(spark, lines):
    return spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_no bigint, line string")


def test_single_line_parse_case(spark):
    df = lines_df(spark, ["street1;city1;street2;city2", "street1;city1;street2"])
    recs = parse_records(df).select("source_address", "source_city", "target_address", "target_city").collect()
    assert [tuple(r) for r in recs] == [("street1", "city1", "street2", "city2")]
    errs = reject_records(df).select("error", "line").collect()
    assert [tuple(r) for r in errs] == [
        ("__new__() missing 1 required positional argument: 'target_city'", "street1;city1;street2")
    ]


def test_edge_lines_match_plain_statement(spark):
    tagged = {r.line_no: r for r in tag_lines(lines_df(spark, EDGE_LINES)).collect()}
    for i, line in enumerate(EDGE_LINES):
        status, payload = parse(line)
        r = tagged[i]
        assert r.status == status, line
        if status == "record":
            assert [r.source_address, r.source_city, r.target_address, r.target_city] == payload
            assert r.error is None
        elif status == "error":
            assert r.error == payload and r.source_address is None


def test_each_line_is_exactly_one_kind(spark):
    df = lines_df(spark, EDGE_LINES)
    n = df.count()
    recs, errs = parse_records(df).count(), reject_records(df).count()
    headers = df.count() - drop_header(df).count()
    assert recs + errs + headers == n
    counters = parse_counters(df).first()
    assert (counters.input_records, counters.correct_records, counters.wrong_records) == (n, recs, errs)


def test_drop_header_keeps_rows_as_given(spark):
    df = lines_df(spark, EDGE_LINES)
    kept = [r.line for r in drop_header(df).orderBy("line_no").collect()]
    assert kept == [l for l in EDGE_LINES if l not in (HEADER, HEADER + "\r")]


def test_too_many_fields_reason(spark):
    df = lines_df(spark, [";" * 40])
    assert reject_records(df).first().error == reason(41)


def test_extract_counts_while_writing(spark, scratch):
    df = lines_df(spark, EDGE_LINES)
    tagged, observation = extract(df)
    tagged.write.parquet(scratch)
    stats = observation.get
    assert stats["input_records"] == len(EDGE_LINES)
    assert stats["correct_records"] == sum(parse(l)[0] == "record" for l in EDGE_LINES)
    assert stats["wrong_records"] == sum(parse(l)[0] == "error" for l in EDGE_LINES)
    assert spark.read.parquet(scratch).count() == len(EDGE_LINES) - 2


DICTIONARY = [
    (1, "allee=alley"),
    (2, "av=avenue"),
    (3, " str = street "),
    (4, "rd=road"),
    (5, "st=street"),
    (6, "st=saint"),
    (7, " rd =\troad"),
    (8, "BLVD=Boulevard"),
    (9, "=blank"),
    (10, "n/a ="),
]


def test_load_abbreviations(spark):
    df = spark.createDataFrame(DICTIONARY, "entry_no int, entry string")
    got = {r.abbreviation: r.expansion for r in load_abbreviations(df).collect()}
    assert got == load_dictionary(DICTIONARY)
    assert got["st"] == "saint" and got["BLVD"] == "Boulevard" and got[""] == "blank" and got["n/a"] == ""


@pytest.mark.parametrize("bad", ["rd", "a=b=c", ""])
def test_load_abbreviations_rejects_bad_entries(spark, bad):
    df = spark.createDataFrame([(1, "rd=road"), (2, bad)], "entry_no int, entry string")
    with pytest.raises(PySparkException):
        load_abbreviations(df).collect()


CLEANING = [" Main STR 8 ", "Main str. 8", "Elm Rd, 4", "Rd  Rd", "\tAv\xa0", "Elm\tRd", "MÜNCHEN", "   "]


def test_clean_records_addresses_and_cities(spark):
    mapping = load_dictionary([(1, "allee=alley"), (2, "av=avenue"), (3, "str=street"), (4, "rd=road")])
    rows = [(v, v, v, v) for v in CLEANING] + [(None, None, "x", "y")]
    df = spark.createDataFrame(rows, "source_address string, source_city string, target_address string, target_city string")
    for lookup in (mapping, spark.createDataFrame(list(mapping.items()), "abbreviation string, expansion string")):
        got = [tuple(r) for r in clean_records(df, lookup).collect()]
        assert got == [(clean(a, mapping), clean(b), clean(c, mapping), clean(d)) for a, b, c, d in rows]
    assert got[0] == ("main street 8", "main str 8", "main street 8", "main str 8")
    assert got[4][0] == "avenue" and got[4][1] == "av"


def test_large_dictionary_uses_join_and_agrees(spark, monkeypatch):
    import pairprep.operators.cleaning as cleaning

    mapping = {f"k{i}": f"v{i}" for i in range(50)} | {"rd": "road", "": "blank"}
    lookup = spark.createDataFrame(list(mapping.items()), "abbreviation string, expansion string")
    rows = [("k1 rd  k49 x",), ("",), (None,), ("k7",)]
    df = spark.createDataFrame(rows, "a string")
    monkeypatch.setattr(cleaning, "dictionary_mapping", lambda d: None)
    got = [r.a for r in cleaning.expand_abbreviations(df, ["a"], lookup).collect()]
    expected = [None if v is None else " ".join(mapping.get(w, w) for w in v.split(" ")) for (v,) in rows]
    assert sorted(got, key=str) == sorted(expected, key=str)
