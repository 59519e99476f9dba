"""Repaired rejects, a new dictionary, file completion and number scores, on small made-up tables."""

import collections
import datetime as dt

import pytest

from pairprep import schemas
from pairprep.functions.quoting import repaired_fields
from pairprep.functions.similarity import number_dice
from pairprep.plans import common, repairs
from pairprep.plans.feature_job import RESULT_COLUMNS, feature_rows
from pairprep.sources.sinks import create_table
from pairprep.streaming import completion
from pairprep.streaming.jobs import read_line_stream
from pairprep.workspace import unique_table_name
from small_tables import make_tables


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def small(spark):
    from pairprep.workspace import new_folder

    folder = new_folder(spark, "small-tables")
    return folder, make_tables(spark, folder, seed=5)


@pytest.mark.parametrize(
    "line, fields",
    [
        ("a;b;c;d;", ["a", "b", "c", "d"]),
        ("a;b;c;d; ; ;", ["a", "b", "c", "d"]),
        (";;;;;", ["", "", "", ""]),
        ('"a;x";b;c;d', ["a;x", "b", "c", "d"]),
        ('"a ""x"";";b;c;""', ['a "x";', "b", "c", ""]),
        ('a "x";b;c;d;', ['a "x"', "b", "c", "d"]),
        ('"a;b";"c;d";e;f;"  "', ["a;b", "c;d", "e", "f"]),
        ("a;b;c", None),
        ("a;b;c;d;e", None),
        ('"a;b;c;d', None),
        ('"a""; b;c;d;', None),
        ('"a" ;b;c;d;', None),
        ("", None),
        (None, None),
        ('"' + "x;" * 200_000 + '";b;c;d', ["x;" * 200_000, "b", "c", "d"]),
    ],
)
def test_repaired_fields(line, fields):
    assert repaired_fields(line) == fields


def rejects(spark, scratch):
    results, errors = unique_table_name("results"), unique_table_name("errors")
    create_table(spark, results, schemas.RESULTS_SCHEMA, f"{scratch}/results")
    create_table(spark, errors, schemas.ERRORS_SCHEMA, f"{scratch}/errors")
    spark.createDataFrame([("old", "x", "old", "x", 1.0, 1.0)], schemas.RESULTS_SCHEMA).write.insertInto(results)
    rows = [("r1", "1 RD;b;1 rd;b;"), ("r1", "1 RD;b;1 rd;b;"), ("r2", "a;b;c"), (None, None)]
    spark.createDataFrame(rows, schemas.ERRORS_SCHEMA).write.insertInto(errors)
    return results, errors


def test_repaired_rows_move_once(spark, scratch):
    results, errors = rejects(spark, scratch)
    moved = ("1 road", "b", "1 road", "b", 1.0, 1.0)
    for _ in range(2):
        repairs.repair_rejects(spark, results, errors, {"rd": "road"})
        assert bag(spark.table(results)) == {("old", "x", "old", "x", 1.0, 1.0): 1, moved: 2}
        assert bag(spark.table(errors)) == {("r2", "a;b;c"): 1, (None, None): 1}


def test_a_repair_that_stopped_between_the_tables_is_finished(spark, scratch, monkeypatch):
    results, errors = rejects(spark, scratch)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(repairs, "overwrite_table", stop)
        with pytest.raises(RuntimeError):
            repairs.repair_rejects(spark, results, errors, None, f"{scratch}/journal")
    repairs.repair_rejects(spark, results, errors, None, f"{scratch}/journal")
    assert (spark.table(results).count(), spark.table(errors).count()) == (3, 2)


def test_reprocess_rejects(spark, small):
    folder, _ = small
    rejected = common.tagged(spark, folder).where("status = 'error'")
    got = repairs.reprocess_rejects(spark, folder)
    expected = collections.Counter((r.file_id, r.line_no, repaired_fields(r.line) is not None) for r in rejected.collect())
    assert bag(got.select("file_id", "line_no", "repaired")) == expected
    assert len({repaired for _, _, repaired in expected}) == 2
    assert got.where("repaired != (address_similarity is not null and target_city is not null)").count() == 0


def results_under(spark, lines, dictionary):
    rows, _ = feature_rows(lines, dictionary, keep=("file_id", "line_no"))
    return rows.where("status = 'record'").select("file_id", "line_no", *RESULT_COLUMNS)


@pytest.mark.parametrize("most_keys", [2000, 0])
def test_refreshed_results_equal_a_whole_run(spark, small, scratch, monkeypatch, most_keys):
    if not most_keys:  # as if too many entries differed to look them up
        monkeypatch.setattr(repairs, "dictionary_mapping", lambda _: None)
    lines = common.pair_lines(spark, small[0])
    old, new = (
        spark.createDataFrame(entries, "abbreviation string, expansion string")
        for entries in ([("st", "street"), ("rd", "road"), ("av", "avenue")], [("st", "saint"), ("rd", "road"), ("", "-"), ("x", "x")])
    )
    before, after = results_under(spark, lines, old), results_under(spark, lines, new)
    before.selectExpr("*", "file_id % 5 as part").write.partitionBy("part").parquet(scratch)
    changed = repairs.refresh_results(spark, scratch, "part", lines, old, new)
    assert bag(spark.read.parquet(scratch).drop("part")) == bag(after)
    pairs = {}
    for rows, side in ((before, 0), (after, 1)):
        for r in rows.collect():
            pairs.setdefault((r.file_id, r.line_no), [None, None])[side] = (r.source_address, r.target_address, r.address_similarity)
    copies = collections.Counter((r.file_id, r.line_no) for r in before.collect())
    assert bag(changed) == {(*k, *a, *b): copies[k] for k, (a, b) in pairs.items() if a[:2] != b[:2]}
    files = sorted(spark.read.parquet(scratch).inputFiles())
    assert repairs.refresh_results(spark, scratch, "part", lines, old, new).isEmpty()
    assert sorted(spark.read.parquet(scratch).inputFiles()) == files


def test_results_are_not_created_by_a_refresh(spark, small, scratch):
    entries = spark.createDataFrame([("a", "b")], "abbreviation string, expansion string")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        repairs.refresh_results(spark, f"{scratch}/none", "part", common.pair_lines(spark, small[0]), entries, entries)


def completion_of(data):
    read = {}
    for file_id, line_no, _, read_at in data["pair_lines"]:
        read.setdefault(file_id, {})[line_no] = read_at
    for file_id, *_, declared, _ in data["landed_files"]:
        moments = sorted(read.get(file_id, {}).values())
        complete = declared is not None and 0 < declared <= len(moments)
        yield file_id, declared, len(moments), moments[declared - 1] if complete else None


def test_files_are_signalled_when_complete(spark, small, scratch):
    folder, data = small
    expected = set(completion_of(data))
    assert {r[3] is None for r in expected} == {True, False}
    assert bag(completion.stream_complete_files(spark, folder)) == dict.fromkeys(expected, 1)
    # The same lines in parts, last ones first, with a stop after each part.
    manifest = common.landed_files(spark, folder)
    for low, high in ((20, 99), (10, 20), (0, 10)):
        part = common.pair_lines(spark, folder).where(f"line_no > {low} and line_no <= {high}")
        part.unionByName(part.limit(5)).write.mode("append").parquet(f"{scratch}/lines")
        stream = read_line_stream(spark, f"{scratch}/lines")
        completion.start_completion_stream(stream, manifest, f"{scratch}/signals")
        signalled = bag(completion.completed_files(spark, f"{scratch}/signals").select("file_id"))
        assert signalled == ({} if low else {(r[0],): 1 for r in expected if r[3]})
    assert bag(completion.file_progress(spark, manifest, f"{scratch}/signals")) == dict.fromkeys(expected, 1)


def test_moment_within_one_second_and_across_days(spark):
    start = dt.datetime(2026, 3, 1, 23, 59, 59)
    moments = [start + dt.timedelta(microseconds=us) for us in (5, 5, 7, 999_999, 1_000_000, 90_000_000_000)]
    read = spark.createDataFrame([(1, m, 2) for m in moments], completion.READ)
    for n in range(1, 14):
        wanted = spark.createDataFrame([(1, n)], "file_id long, n long")
        expected = [(1, moments[(n - 1) // 2])] if n <= 12 else []
        assert [tuple(r) for r in completion.moment_of_line(read, wanted).collect()] == expected


@pytest.mark.parametrize(
    "a, b, score",
    [
        ("12 main street", "main street 12", 1.0),
        ("12 main street", "13 main street", 0.0),
        ("12 main street apt 4", "12 main street", 2 / 3),
        ("12b", "12", 1.0),
        ("07", "7", 0.0),
        ("1 1 2", "1 2 2", 2 / 3),
        ("", "main", 1.0),
        ("٣ main", "main", 1.0),
        (None, "1", None),
    ],
)
def test_number_dice(a, b, score):
    assert number_dice(a, b) == number_dice(b, a) == (score if score is None else pytest.approx(score))
