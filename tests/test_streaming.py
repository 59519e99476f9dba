"""Streaming jobs: results after stops and restarts equal the batch results."""

import collections

from pyspark.sql import functions as F

from pairprep.plans.common import pair_lines
from pairprep.streaming import jobs


def split_into_files(spark, tables_dir, folder, parts=4):
    """Write pair_lines as several Parquet files so the stream sees several batches."""
    lines = pair_lines(spark, tables_dir)
    lines.repartition(parts).write.parquet(folder)
    return lines


def run_in_two_goes(spark, start_query, folder):
    """Start with one file per batch, stop after the first batch, then resume."""
    query = start_query(max_files=1, once=False)
    # Let a first batch finish, then stop as if the job had been killed.
    while query.lastProgress is None:
        query.awaitTermination(0.2)
    query.stop()
    start_query(max_files=2, once=True)


def test_stream_feature_job_survives_restart(spark, sf0001, scratch):
    source = f"{scratch}/source"
    lines = split_into_files(spark, sf0001, source)
    lookup = {"st": "street"}
    out = f"{scratch}/out"

    def start(max_files, once):
        stream = jobs.read_line_stream(spark, source, max_files_per_trigger=max_files)
        return jobs.start_feature_stream(stream, lookup, out, trigger_once_available=once)

    run_in_two_goes(spark, start, out)
    got = collections.Counter(tuple(r) for r in jobs.read_batches(spark, f"{out}/results", jobs.RESULTS_WITH_KEY).collect())
    from pairprep.plans.feature_job import feature_rows

    rows, _ = feature_rows(lines, lookup, keep=("file_id", "line_no"))
    expected = rows.where(F.col("status") == "record").select(*jobs.RESULTS_WITH_KEY.fieldNames())
    assert got == collections.Counter(tuple(r) for r in expected.collect())
    errors = jobs.read_batches(spark, f"{out}/errors", jobs.ERRORS_OUT).count()
    assert errors == rows.where(F.col("status") == "error").count()


def test_stream_counters_and_dedup(spark, sf0001, scratch):
    source = f"{scratch}/source"
    lines = split_into_files(spark, sf0001, source)
    # Replay one chunk: the same rows again in another file.
    lines.limit(50).write.mode("append").parquet(source)
    stream = jobs.read_line_stream(spark, source, max_files_per_trigger=1)
    hourly = f"{scratch}/hourly"
    jobs.run_complete_aggregate(jobs.hourly_line_counts(stream), hourly)
    got = spark.read.parquet(f"{hourly}/table")
    all_rows = spark.read.parquet(source)
    assert got.agg(F.sum("lines")).first()[0] == all_rows.count()
    assert got.where(F.col("lines") != F.col("headers") + F.col("records") + F.col("errors")).count() == 0

    dedup = f"{scratch}/dedup"
    writer = (
        jobs.dedup_lines(jobs.read_line_stream(spark, source, max_files_per_trigger=1))
        .writeStream.format("parquet")
        .option("path", f"{dedup}/rows")
        .option("checkpointLocation", f"{dedup}/checkpoint")
    )
    jobs.run_until_caught_up(writer)
    deduped = spark.read.parquet(f"{dedup}/rows")
    assert deduped.count() == all_rows.dropDuplicates(["file_id", "line_no"]).count()
    assert deduped.exceptAll(all_rows.distinct()).count() == 0


def _stop_after_first_batch(query):
    while query.lastProgress is None:
        query.awaitTermination(0.2)
    query.stop()


def test_hourly_counts_and_dedup_survive_restart(spark, sf0001, scratch):
    source = f"{scratch}/source"
    lines = split_into_files(spark, sf0001, source)
    lines.limit(40).write.mode("append").parquet(source)  # a replayed chunk
    all_rows = spark.read.parquet(source)

    hourly = f"{scratch}/hourly"
    first = (
        jobs.hourly_line_counts(jobs.read_line_stream(spark, source, max_files_per_trigger=1))
        .writeStream.outputMode("complete")
        .foreachBatch(jobs._rewrite_table(f"{hourly}/table"))
        .option("checkpointLocation", f"{hourly}/checkpoint")
        .start()
    )
    _stop_after_first_batch(first)
    jobs.run_complete_aggregate(
        jobs.hourly_line_counts(jobs.read_line_stream(spark, source, max_files_per_trigger=2)), hourly
    )
    got = {r.window_start: r.lines for r in spark.read.parquet(f"{hourly}/table").collect()}
    expected = {
        r.w: r.n
        for r in all_rows.groupBy(F.window("read_at", "1 hour").start.alias("w")).agg(F.count("*").alias("n")).collect()
    }
    assert got == expected

    dedup = f"{scratch}/dedup"

    def writer(max_files):
        return (
            jobs.dedup_lines(jobs.read_line_stream(spark, source, max_files_per_trigger=max_files))
            .writeStream.format("parquet")
            .option("path", f"{dedup}/rows")
            .option("checkpointLocation", f"{dedup}/checkpoint")
        )

    _stop_after_first_batch(writer(1).start())
    jobs.run_until_caught_up(writer(2))
    deduped = spark.read.parquet(f"{dedup}/rows")
    assert deduped.count() == all_rows.dropDuplicates(["file_id", "line_no"]).count()
    assert deduped.groupBy("file_id", "line_no").count().where("count > 1").count() == 0
