"""Jobs over raw lines and the manifest: parsing outputs and line audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairprep import config
from pairprep.counters import publish
from pairprep.functions.parsing import split_fields
from pairprep.functions.text import drop_trailing_cr
from pairprep.operators import parsing, partitioning
from pairprep.operators.quality import parse_counters as count_lines
from pairprep.plans import common

FIELDS = common.FIELDS


def drop_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """pair_lines without the lines that are exactly the header."""
    return parsing.drop_header(common.pair_lines(spark, tables_dir)).select(
        "file_id", "line_no", "line", "read_at"
    )


def parse_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines split into the four raw fields."""
    return common.records(spark, tables_dir).select("file_id", "line_no", *FIELDS)


def reject_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-header lines without four fields, with the reason."""
    lines = common.pair_lines(spark, tables_dir).select("file_id", "line_no", "line")
    return parsing.reject_records(lines).select("file_id", "line_no", "error", "line")


def extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and errors of one scan as one tagged output; ``counters.latest("extract")`` has its counts once it is read."""
    lines = common.pair_lines(spark, tables_dir).select("file_id", "line_no", "line")
    tagged, observation = parsing.extract(lines)
    publish("extract", observation)
    return tagged.select("file_id", "line_no", "status", "line", *FIELDS, "error")


def parse_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """input_records, correct_records and wrong_records of a run."""
    return count_lines(common.pair_lines(spark, tables_dir).select("line"))


def rebalance_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """pair_lines spread evenly over tasks, hot file included."""
    return partitioning.rebalance_lines(common.pair_lines(spark, tables_dir)).select(
        "file_id", "line_no", "line", "read_at"
    )


def header_lookalikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are the header up to case, a byte-order mark and whitespace."""
    line = drop_trailing_cr(F.col("line"))
    folded = F.translate(
        F.regexp_replace(F.lower(line), "^\\x{FEFF}", ""), config.WHITESPACE, ""
    )
    lines = common.pair_lines(spark, tables_dir).select("file_id", line.alias("line"), folded.alias("folded"))
    return (
        lines.where((F.col("folded") == config.HEADER) & (F.col("line") != config.HEADER))
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("file_id").alias("files"))
        .withColumn(
            "outcome",
            F.when(F.size(split_fields(F.col("line"))) == 4, F.lit("record")).otherwise(F.lit("error")),
        )
        .select("line", "rows", "files", "outcome")
    )


def error_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per feed and reason, with the feed's share of them."""
    lines = common.with_feed(common.tagged(spark, tables_dir), spark, tables_dir)
    per_reason = lines.groupBy("feed", "error").agg(F.count(F.lit(1)).alias("errors"))
    by_feed = Window.partitionBy("feed")
    return (
        per_reason.withColumn("lines", F.sum("errors").over(by_feed))
        .where(F.col("error").isNotNull())
        .select("feed", "error", "errors", "lines", (F.col("errors") / F.col("lines")).alias("share"))
    )


def error_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three rejected lines with the smallest (file_id, line_no) per reason.

    Repeated rows share a dense rank, so the top three are picked before
    removing repeats; the rank filter runs as a per-task group limit ahead
    of the shuffle, and only a few rows per reason reach the window.
    """
    errors = parsing.reject_records(common.pair_lines(spark, tables_dir).select("file_id", "line_no", "line"))
    order = Window.partitionBy("error").orderBy("file_id", "line_no")
    return (
        errors.withColumn("_dr", F.dense_rank().over(order))
        .where(F.col("_dr") <= 3)
        .dropDuplicates(["error", "file_id", "line_no"])
        .select("error", F.col("_dr").cast("int").alias("rank"), "file_id", "line_no", "line")
    )


def repeated_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: line numbers read more than once and the extra rows."""
    per_line = (
        common.pair_lines(spark, tables_dir)
        .groupBy("file_id", "line_no")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )
    return per_line.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("repeated_lines"),
        F.sum(F.col("n") - 1).alias("extra_rows"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )


def file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines, headers, records, errors and the declared count."""
    distinct_lines = common.tagged(spark, tables_dir).select("file_id", "line_no", "status").distinct()
    per_file = distinct_lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == config.STATUS_HEADER).alias("headers"),
        F.count_if(F.col("status") == config.STATUS_RECORD).alias("records"),
        F.count_if(F.col("status") == config.STATUS_ERROR).alias("errors"),
    )
    manifest = common.landed_files(spark, tables_dir).select("file_id", "path", "feed", "declared_lines")
    joined = manifest.join(per_file, "file_id", "full")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ["lines", "headers", "records", "errors"]}
    return joined.withColumns(counts).select(
        "file_id",
        "path",
        "feed",
        "lines",
        "headers",
        "records",
        "errors",
        "declared_lines",
        (F.col("lines") == F.col("declared_lines")).alias("count_ok"),
    )


def _rows_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common.pair_lines(spark, tables_dir).groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))


def manifest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files without lines, lines without a file, and superseded deliveries."""
    manifest = common.landed_files(spark, tables_dir).select("file_id", "path", "landed_at")
    rows = _rows_per_file(spark, tables_dir)
    no_lines = manifest.join(rows, "file_id", "left_anti").select(
        F.lit("no_lines").alias("kind"), "file_id", "path", F.lit(0).cast("bigint").alias("rows")
    )
    no_manifest = rows.join(manifest, "file_id", "left_anti").select(
        F.lit("no_manifest").alias("kind"), "file_id", F.lit(None).cast("string").alias("path"), "rows"
    )
    latest_first = Window.partitionBy("path").orderBy(F.col("landed_at").desc(), F.col("file_id").desc())
    superseded = (
        manifest.withColumn("_n", F.row_number().over(latest_first))
        .where(F.col("_n") > 1)
        .join(rows, "file_id", "left")
        .select(
            F.lit("redelivered").alias("kind"),
            "file_id",
            "path",
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        )
    )
    return no_lines.unionByName(no_manifest).unionByName(superseded)


def late_file_report(spark: SparkSession, tables_dir: str, max_delay_hours: float = 48.0) -> DataFrame:
    """Files that landed more than ``max_delay_hours`` after export.

    ``overtaken`` counts files of the same feed exported later but landed
    earlier. A file that overtakes a late file was exported after it and,
    unless its own clock is off, before it landed; those are found with a
    range join bucketed by export day over the late file's delay. Files that
    claim to have landed before their export are few and are compared with
    the late files of their feed directly.
    """
    manifest = common.landed_files(spark, tables_dir)
    micros = F.timestamp_diff("MICROSECOND", F.col("exported_at"), F.col("landed_at"))
    late = (
        manifest.where(F.col("exported_at").isNotNull())
        .withColumn("delay_hours", micros / F.lit(3_600_000_000.0))
        .where(F.col("delay_hours") > max_delay_hours)
    )
    others = manifest.where(F.col("exported_at").isNotNull()).select(
        "feed",
        F.col("file_id").alias("o_file"),
        F.col("exported_at").alias("o_exported"),
        F.col("landed_at").alias("o_landed"),
    )
    late_keys = late.select(
        "file_id", "feed", F.col("exported_at").alias("e"), F.col("landed_at").alias("l")
    )
    by_day = late_keys.withColumn(
        "day", F.explode(F.sequence(F.to_date("e"), F.to_date("l")))
    ).join(others.withColumn("day", F.to_date("o_exported")), ["feed", "day"])
    in_window = by_day.where(
        (F.col("o_exported") > F.col("e")) & (F.col("o_exported") < F.col("l")) & (F.col("o_landed") < F.col("l"))
    ).select("file_id", "o_file")
    odd_clock = late_keys.join(
        others.where(F.col("o_landed") < F.col("o_exported")), "feed"
    ).where(
        (F.col("o_exported") >= F.col("l")) & (F.col("o_landed") < F.col("l"))
    ).select("file_id", "o_file")
    overtaken = in_window.unionByName(odd_clock).groupBy("file_id").agg(F.count(F.lit(1)).alias("overtaken"))
    return (
        late.join(_rows_per_file(spark, tables_dir), "file_id", "left")
        .join(overtaken, "file_id", "left")
        .select(
            "file_id",
            "path",
            "feed",
            "exported_at",
            "landed_at",
            "delay_hours",
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.col("overtaken"), F.lit(0)).cast("bigint").alias("overtaken"),
        )
    )


def feed_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily lines, records and errors per feed, with a running total of lines."""
    lines = common.with_feed(common.tagged(spark, tables_dir, "read_at"), spark, tables_dir)
    daily = (
        lines.withColumn("day", F.to_date("read_at"))
        .groupBy("feed", "day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("status") == config.STATUS_RECORD).alias("records"),
            F.count_if(F.col("status") == config.STATUS_ERROR).alias("errors"),
        )
    )
    running = Window.partitionBy("feed").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_lines", F.sum("lines").over(running).cast("bigint"))
