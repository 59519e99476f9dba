"""The job from text files to tables, and the table sinks."""

import gzip

import pytest
from pyspark.sql import functions as F

from pairprep import schemas
from pairprep.plans.feature_job import feature_rows, run_feature_job, stage_features, staged
from pairprep.sources.sinks import create_table, overwrite_table
from pairprep.workspace import new_folder, unique_table_name

# Made up: a header, two valid lines and one that is no pair.
SYSTEM_INPUT = (
    "source_address;source_city;target_address;target_city\n"
    "elm lane 7; ulm 3; oak 9; ulm 4\n"
    "elm lane 7; ulm 3; elm lane 7; ulm 3\n"
    "no pair here\n"
)


def tables(spark):
    root = new_folder(spark, "tables")
    results, errors = unique_table_name("results"), unique_table_name("errors")
    create_table(spark, results, schemas.RESULTS_SCHEMA, f"{root}/results")
    create_table(spark, errors, schemas.ERRORS_SCHEMA, f"{root}/errors")
    return results, errors


def write_file(folder, name, text, compress=False):
    import os

    os.makedirs(folder, exist_ok=True)
    data = text.encode("utf-8")
    with open(f"{folder}/{name}", "wb") as fh:
        fh.write(gzip.compress(data) if compress else data)


def test_missing_table_fails_and_creates_nothing(spark):
    results, errors = tables(spark)
    lines = spark.createDataFrame([("a;b;c;d",)], "line string")
    with pytest.raises(ValueError):
        run_feature_job(spark, lines, None, "no_such_results", errors)
    assert not spark.catalog.tableExists("no_such_results")
    with pytest.raises(ValueError):
        overwrite_table(spark.createDataFrame([("e", "l")], "error string, line string"), "no_such_errors")
    assert not spark.catalog.tableExists("no_such_errors")


def test_columns_land_by_name(spark):
    _, errors = tables(spark)
    frame = spark.createDataFrame([("the line", "the reason")], "line string, error string")
    overwrite_table(frame, errors)
    row = spark.table(errors).first()
    assert (row.error, row.line) == ("the reason", "the line")


def test_failed_job_keeps_old_rows(spark):
    results, errors = tables(spark)
    spark.createDataFrame([("e", "l")], schemas.ERRORS_SCHEMA).write.insertInto(errors)
    broken = spark.createDataFrame([("a;b",)], "line string").withColumn(
        "line", F.raise_error(F.lit("made-up failure for the test"))
    )
    with pytest.raises(Exception):
        run_feature_job(spark, broken, None, results, errors)
    assert [tuple(r) for r in spark.table(errors).collect()] == [("e", "l")]


def test_command_line_run(spark, scratch):
    from pairprep.__main__ import main

    write_file(f"{scratch}/in/1", "a.csv", SYSTEM_INPUT)
    write_file(f"{scratch}/dict", "abbreviations.txt", "str=street\n rd = road\nstr=strasse\n")
    results, errors = tables(spark)
    counters = main([
        "--input-csv", f"{scratch}/in/*/*", "--dictionary", f"{scratch}/dict/abbreviations.txt",
        "--results-table", results, "--errors-table", errors,
    ])
    assert counters == {"input_records": 4, "correct_records": 2, "wrong_records": 1}
    assert spark.table(results).count() == 2


def test_dictionary_file_numbers_lines(spark, scratch):
    from pairprep.sources.dictionary import load_abbreviations
    from pairprep.sources.dictionary_file import read_dictionary_file

    write_file(f"{scratch}/dict", "d.txt", "st=street\r\nst=saint\nav=avenue\n")
    entries = read_dictionary_file(spark, f"{scratch}/dict/d.txt")
    assert [tuple(r) for r in entries.orderBy("entry_no").collect()] == [(1, "st=street"), (2, "st=saint"), (3, "av=avenue")]
    assert {r.abbreviation: r.expansion for r in load_abbreviations(entries).collect()} == {"st": "saint", "av": "avenue"}


def test_counters_of_the_latest_runs(spark, sf0001):
    from pairprep import counters
    from pairprep.plans import feature_job, lines

    expected = lines.parse_counters(spark, sf0001).first().asDict()
    lines.extract(spark, sf0001).write.format("noop").mode("overwrite").save()
    feature_job.feature_job(spark, sf0001)
    assert counters.latest("extract") == counters.latest("feature_job") == expected


def test_staged_records_carry_no_line_and_sort_by_a_flag(spark, scratch):
    lines = spark.createDataFrame([("a;b;c;d",), ("a;b",), (None,)], "line string")
    rows, _ = feature_rows(lines, None)
    stage_features(rows, f"{scratch}/staged")
    records, errors = (staged(spark, f"{scratch}/staged", status, rows.schema) for status in ("record", "error"))
    assert [(r.source_address, r.line) for r in records.collect()] == [("a", None)]
    assert sorted(str(r.line) for r in errors.collect()) == ["None", "a;b"]
    assert "status" not in records.columns and "rejected" not in records.columns
