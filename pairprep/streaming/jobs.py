"""Streaming versions of the feature job and of the line counters.

Every query keeps its progress in a checkpoint folder, so a stopped query
restarted with the same folder resumes where it stopped: a micro-batch that
did not commit is replayed with the same input files, and every sink below
is idempotent per batch, so no output row is lost or written twice.

* Feature rows and rejected lines: one query; each micro-batch is tagged,
  cleaned and scored once and written into ``batch_id=<n>`` folders of two
  sinks, overwriting that batch's folders when a batch is replayed.
* Hourly line counts and per-feed counters: aggregation state lives in the
  state store; each batch rewrites the whole (small) aggregate table.
* Deduplication: the state store remembers every (file_id, line_no); rows
  go to a file sink, which commits each batch exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairprep import config
from pairprep.operators.parsing import counter_columns, tag_lines
from pairprep.plans import common
from pairprep.plans.feature_job import RESULT_COLUMNS, feature_rows
from pairprep.workspace import new_folder

PAIR_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("read_at", T.TimestampNTZType()),
    ]
)
KEY = ["file_id", "line_no"]
BATCH_BYTES = 64 << 30

# Reference SQL (DuckDB) of what the deduplicating stream ends up holding.
DISTINCT_LINES_SQL = "SELECT DISTINCT file_id, line_no, line, read_at FROM pair_lines"


def read_line_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Pair lines arriving as Parquet files in ``folder``, at most ``BATCH_BYTES`` a batch."""
    reader = spark.readStream.schema(PAIR_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``pair_lines`` table of a folder of tables, read as a stream.

    The table is one file or a folder of part files. A missing one fails
    here, before a stream starts that would wait for it.
    """
    common.pair_lines(spark, tables_dir)
    # A stream takes a single file only by a pattern; this one matches that name alone.
    return read_line_stream(spark, f"{tables_dir.rstrip('/')}/[p]air_lines.parquet")


def run_until_caught_up(writer) -> None:
    """Process everything available now, then stop (``availableNow`` trigger)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _overwrite_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def feature_batch_writer(
    dictionary: Mapping[str, str] | DataFrame | None, results: str, errors: str
) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing a batch's feature rows and rejected lines."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows, _ = feature_rows(batch, dictionary, keep=tuple(KEY))
        rows = rows.persist()
        try:
            _overwrite_batch(
                rows.where(F.col("status") == config.STATUS_RECORD).select(*KEY, *RESULT_COLUMNS), results, batch_id
            )
            _overwrite_batch(rows.where(F.col("status") == config.STATUS_ERROR).select("error", "line"), errors, batch_id)
        finally:
            rows.unpersist()

    return write


def start_feature_stream(
    lines: DataFrame, dictionary, folder: str, trigger_once_available: bool = True
):
    """Start (or resume) the streaming feature job with sinks under ``folder``."""
    writer = (
        lines.writeStream.foreachBatch(feature_batch_writer(dictionary, f"{folder}/results", f"{folder}/errors"))
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    if trigger_once_available:
        run_until_caught_up(writer)
        return None
    return writer.start()


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Rows of every batch folder written so far (empty when none yet)."""
    try:
        return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())
    except Exception as err:  # no batch folder yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


RESULTS_WITH_KEY = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in config.HEADER_FIELDS]
    + [T.StructField("address_similarity", T.DoubleType()), T.StructField("city_similarity", T.DoubleType())]
)
ERRORS_OUT = T.StructType([T.StructField("error", T.StringType()), T.StructField("line", T.StringType())])


def stream_feature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows (with file_id and line_no) after streaming every pair line."""
    folder = new_folder(spark, "stream-feature-job")
    lines = table_stream(spark, tables_dir)
    start_feature_stream(lines, common.dictionary_for_plan(spark, tables_dir), folder)
    return read_batches(spark, f"{folder}/results", RESULTS_WITH_KEY).select(*KEY, *RESULT_COLUMNS)


def hourly_line_counts(lines: DataFrame) -> DataFrame:
    """Lines, headers, records and errors per one-hour window of ``read_at``.

    No watermark: rows arriving late still count, and the state holds one
    small row per hour.
    """
    tagged = tag_lines(lines.select("read_at", "line"))
    status = F.col("status")
    return (
        tagged.groupBy(F.window("read_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(status == config.STATUS_HEADER).alias("headers"),
            F.count_if(status == config.STATUS_RECORD).alias("records"),
            F.count_if(status == config.STATUS_ERROR).alias("errors"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "lines",
            "headers",
            "records",
            "errors",
        )
    )


def _rewrite_table(folder: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(folder)

    return write


def run_complete_aggregate(aggregate: DataFrame, folder: str) -> None:
    """Keep the full aggregate in ``folder/table``, rewritten every batch."""
    writer = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(_rewrite_table(f"{folder}/table"))
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    run_until_caught_up(writer)


def stream_error_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly line counts computed on the stream of pair lines."""
    folder = new_folder(spark, "stream-hourly")
    run_complete_aggregate(hourly_line_counts(table_stream(spark, tables_dir)), folder)
    return spark.read.parquet(f"{folder}/table")


def dedup_lines(lines: DataFrame) -> DataFrame:
    """Each (file_id, line_no) once; replays are exact copies."""
    return lines.dropDuplicates(KEY)


def stream_dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct pair lines, deduplicated on the stream."""
    folder = new_folder(spark, "stream-dedup")
    writer = (
        dedup_lines(table_stream(spark, tables_dir))
        .writeStream.format("parquet")
        .option("path", f"{folder}/rows")
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    run_until_caught_up(writer)
    return spark.read.schema(PAIR_LINES_SCHEMA).parquet(f"{folder}/rows")


def feed_counters(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Running input, correct and wrong counters per feed (null feed included)."""
    with_feed = tag_lines(lines.select("file_id", "line")).join(
        manifest.select("file_id", "feed"), "file_id", "left"
    )
    return with_feed.groupBy("feed").agg(*counter_columns())


def stream_feed_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-feed counters kept up to date as lines stream in."""
    folder = new_folder(spark, "stream-feed-counters")
    aggregate = feed_counters(
        table_stream(spark, tables_dir), common.landed_files(spark, tables_dir)
    )
    run_complete_aggregate(aggregate, folder)
    return spark.read.parquet(f"{folder}/table")
