"""Signals, while lines stream in, that a delivered file has been read in full.

Each micro-batch leaves three small tables in ``batch_id=<n>`` folders, which a
replayed batch overwrites: how many new lines of each file it read at each
moment (``read``), their number by file (``totals``), and the files that these
lines completed (``complete``), which is the signal to start work on them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairprep.plans import common
from pairprep.streaming.jobs import dedup_lines, read_batches, run_until_caught_up, table_stream
from pairprep.workspace import new_folder

READ = T.StructType().add("file_id", "long").add("read_at", "timestamp_ntz").add("lines", "long")
TOTALS = T.StructType().add("file_id", "long").add("lines", "long").add("batch_id", "long")
COMPLETE = T.StructType().add("file_id", "long").add("lines", "long")


def completion_writer(manifest: DataFrame, folder: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function counting a batch of distinct lines and naming the files that it completes."""

    def write(batch: DataFrame, batch_id: int) -> None:
        def save(df: DataFrame, table: str) -> None:
            df.write.mode("overwrite").parquet(f"{folder}/{table}/batch_id={batch_id}")

        spark = batch.sparkSession
        save(batch.groupBy("file_id", "read_at").agg(F.count(F.lit(1)).alias("lines")), "read")
        read = spark.read.schema(READ).parquet(f"{folder}/read/batch_id={batch_id}")
        save(read.groupBy("file_id").agg(F.sum("lines").alias("lines")), "totals")
        earlier = F.col("batch_id") < batch_id
        counts = read_batches(spark, f"{folder}/totals", TOTALS).groupBy("file_id").agg(
            F.sum("lines").alias("lines"), F.sum(F.when(earlier, F.col("lines")).otherwise(0)).alias("before")
        )
        declared = manifest.where("declared_lines > 0").select("file_id", "declared_lines")
        save(counts.join(declared, "file_id").where("before < declared_lines and lines >= declared_lines").select("file_id", "lines"), "complete")

    return write


def start_completion_stream(lines: DataFrame, manifest: DataFrame, folder: str, until_caught_up: bool = True):
    """Start the signals under ``folder``, or resume them where they stopped."""
    writer = (
        dedup_lines(lines.select("file_id", "line_no", "read_at"))
        .writeStream.foreachBatch(completion_writer(manifest, folder))
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    return run_until_caught_up(writer) if until_caught_up else writer.start()


def completed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files signalled as complete so far, each once."""
    return read_batches(spark, f"{folder}/complete", COMPLETE)


def moment_of_line(read: DataFrame, wanted: DataFrame) -> DataFrame:
    """When the n-th line of each file was read: ``(file_id, complete_at)``.

    ``wanted`` holds ``file_id`` and ``n``; files with fewer lines are left
    out. The day is found first, then the second, then the moment, so that no
    running count covers more than 86,400 seconds or a million moments,
    however many lines a file has.
    """
    at = F.col("read_at")
    second_of_day = F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)
    in_order = Window.partitionBy("file_id").orderBy("step")
    rest = read.join(wanted, "file_id")
    for step in (F.to_date(at), second_of_day, at):
        steps = rest.withColumn("step", step).groupBy("file_id", "n", "step").agg(F.sum("lines").alias("lines"))
        reached = steps.withColumn("upto", F.sum("lines").over(in_order)).where("upto >= n and upto - lines < n")
        reached = reached.select("file_id", "step", (F.col("n") - F.col("upto") + F.col("lines")).alias("n"))
        rest = rest.drop("n").withColumn("step", step).join(reached, ["file_id", "step"]).drop("step")
    return rest.groupBy("file_id").agg(F.min("read_at").alias("complete_at"))


def file_progress(spark: SparkSession, manifest: DataFrame, folder: str) -> DataFrame:
    """Every delivered file with the lines read so far and the moment it was complete."""
    files = manifest.select("file_id", "declared_lines")
    totals = read_batches(spark, f"{folder}/totals", TOTALS).groupBy("file_id").agg(F.sum("lines").alias("lines"))
    wanted = files.where("declared_lines > 0").withColumnRenamed("declared_lines", "n")
    moments = moment_of_line(read_batches(spark, f"{folder}/read", READ), wanted)
    return files.join(totals, "file_id", "left").join(moments, "file_id", "left").select(
        "file_id", "declared_lines", F.coalesce("lines", F.lit(0)).alias("lines"), "complete_at"
    )


def stream_complete_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each delivered file had been read in full, after all lines have streamed in."""
    folder = new_folder(spark, "stream-complete-files")
    manifest = common.landed_files(spark, tables_dir)
    start_completion_stream(table_stream(spark, tables_dir), manifest, folder)
    return file_progress(spark, manifest, folder)
