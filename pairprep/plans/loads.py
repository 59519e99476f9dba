"""Loads that keep the results current as files land and are redelivered.

Incremental load: each run processes only files not loaded before. Its
feature rows and rejected lines are written to folders of their own in the
results and errors tables, and only then are its file_ids appended to the
load log together with that folder's name, which is the commit. A run that
stopped before its commit is simply started again: it finds the same new
files and writes a new folder; the old one is never read. A run that did
commit loads only what has landed since, into one more folder.

Redelivery upsert: the results table has one partition for each file path,
named by a hash of the path. Every write replaces the partitions of the paths
whose current delivery changed (dynamic partition overwrite). Each delivery
also leaves one row without a line number that names it, so a delivery
without any valid line still replaces the one before, and a rerun finds
nothing to do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairprep import config
from pairprep.plans import common
from pairprep.plans.feature_job import RESULT_COLUMNS, feature_rows
from pairprep.workspace import ensure_checkpoint_dir, new_folder, unique_table_name

KEY = ["file_id", "line_no"]
#: Lines of one delivery that a task writes to one file.
LINES_PER_FILE = 2_000_000
LOG_SCHEMA = T.StructType().add("run", "string").add("attempt", "string").add("file_id", "long")
RESULTS_WITH_KEY = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in config.HEADER_FIELDS]
    + [T.StructField("address_similarity", T.DoubleType()), T.StructField("city_similarity", T.DoubleType())]
)
ERRORS_ONLY = T.StructType([T.StructField("error", T.StringType()), T.StructField("line", T.StringType())])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """The load log: (run, attempt, file_id) of every commit."""
    return read_or_empty(spark, f"{root}/load_log", LOG_SCHEMA)


def load_run(
    spark: SparkSession,
    root: str,
    run: str,
    lines: DataFrame,
    dictionary,
    file_ids: DataFrame,
) -> int:
    """Load the lines of ``file_ids`` (column ``file_id``) not loaded before.

    Returns the number of files this run committed (0 when nothing new).
    """
    ensure_checkpoint_dir(spark)
    new_files = file_ids.select("file_id").distinct().join(loaded_files(spark, root), "file_id", "left_anti")
    new_files = new_files.select("file_id").checkpoint()
    count = new_files.count()
    if count == 0:
        return 0
    todo = lines.join(new_files, "file_id", "left_semi")
    rows, _ = feature_rows(todo, dictionary, keep=tuple(KEY))
    attempt = unique_table_name(f"run{run}")
    staged = f"{root}/staging/attempt={attempt}"
    rows.write.partitionBy("status").parquet(staged)
    out = spark.read.schema(rows.schema).parquet(staged)
    out.where(F.col("status") == config.STATUS_RECORD).select(*KEY, *RESULT_COLUMNS).write.parquet(
        f"{root}/results/attempt={attempt}"
    )
    out.where(F.col("status") == config.STATUS_ERROR).select("error", "line").write.parquet(
        f"{root}/errors/attempt={attempt}"
    )
    new_files.select(F.lit(run).alias("run"), F.lit(attempt).alias("attempt"), "file_id").write.mode("append").parquet(f"{root}/load_log")
    return count


def committed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Rows of ``table`` ('results' or 'errors') that a run has committed."""
    attempts = loaded_files(spark, root).select("attempt").distinct()
    schema = RESULTS_WITH_KEY if table == "results" else ERRORS_ONLY
    rows = read_or_empty(spark, f"{root}/{table}", T.StructType(schema.fields + [T.StructField("attempt", T.StringType())]))
    return rows.join(attempts, "attempt", "left_semi").drop("attempt")


def incremental_feature_load(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime = dt.datetime(2026, 7, 1)
) -> DataFrame:
    """Two landing periods loaded in turn, the second run started twice."""
    root = new_folder(spark, "incremental-load")
    lines = common.pair_lines(spark, tables_dir).select("file_id", "line_no", "line")
    manifest = common.landed_files(spark, tables_dir)
    dictionary = common.dictionary_for_plan(spark, tables_dir)
    first = manifest.where(F.col("landed_at") < F.lit(cutoff.isoformat(" ")).cast("timestamp_ntz")).select("file_id")
    load_run(spark, root, "1", lines, dictionary, first)
    everything = lines.select("file_id").distinct().unionByName(manifest.select("file_id"))
    load_run(spark, root, "2", lines, dictionary, everything)
    load_run(spark, root, "2", lines, dictionary, everything)
    return committed(spark, root, "results").select(*KEY, *RESULT_COLUMNS)


def current_deliveries(manifest: DataFrame) -> DataFrame:
    """(path, file_id) of the latest delivery of each path (ties: larger file_id)."""
    latest_first = Window.partitionBy("path").orderBy(F.col("landed_at").desc(), F.col("file_id").desc())
    return (
        manifest.withColumn("_n", F.row_number().over(latest_first))
        .where(F.col("_n") == 1)
        .select("path", "file_id")
    )


def upsert_deliveries(
    spark: SparkSession,
    table_path: str,
    lines: DataFrame,
    manifest: DataFrame,
    dictionary,
    file_ids: DataFrame | None = None,
) -> None:
    """Merge deliveries into the results table at ``table_path``.

    Each path's rows are replaced by those of its current delivery (the
    latest in the manifest), also if that has no valid line; paths whose
    delivery is in the table already are left alone. A file_id missing from
    the manifest has a null path and a partition of its own. ``file_ids``
    limits the write to some deliveries.
    """
    ensure_checkpoint_dir(spark)
    unlisted = lines.select("file_id").distinct().join(manifest.select("file_id"), "file_id", "left_anti")
    wanted = current_deliveries(manifest).unionByName(unlisted.withColumn("path", F.lit(None).cast("string")))
    if file_ids is not None:
        wanted = wanted.join(file_ids.select("file_id").distinct(), "file_id", "left_semi")
    present = read_or_empty(spark, table_path, UPSERT_SCHEMA).where("line_no is null").select("file_id")
    changed = wanted.join(present, "file_id", "left_anti").checkpoint()
    rows, _ = feature_rows(lines.join(changed, "file_id"), dictionary, keep=("path", *KEY))
    valid = rows.where(F.col("status") == config.STATUS_RECORD).select(*KEY, *RESULT_COLUMNS, "path")
    partition = F.sha2(F.coalesce(F.concat(F.lit("path "), "path"), F.concat(F.lit("file "), F.col("file_id").cast("string"))), 256)
    (
        valid.unionByName(changed, allowMissingColumns=True)
        .withColumn("delivery", partition)
        .repartition("delivery", F.floor(F.col("line_no") / LINES_PER_FILE))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("delivery")
        .parquet(table_path)
    )


def redelivery_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The results table after loading superseded deliveries, then all, then all again."""
    root = new_folder(spark, "redelivery")
    table = f"{root}/results"
    lines = common.pair_lines(spark, tables_dir).select("file_id", "line_no", "line")
    manifest = common.landed_files(spark, tables_dir)
    dictionary = common.dictionary_for_plan(spark, tables_dir)
    superseded = manifest.join(current_deliveries(manifest), "file_id", "left_anti").select("file_id", "path", "landed_at")
    # The table first holds earlier deliveries, each as the current one of its path at that time.
    older = lines.join(superseded.select("file_id"), "file_id", "left_semi")
    upsert_deliveries(spark, table, older, superseded, dictionary)
    upsert_deliveries(spark, table, lines, manifest, dictionary)
    upsert_deliveries(spark, table, lines, manifest, dictionary)
    return read_upserted(spark, table)


UPSERT_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in config.HEADER_FIELDS]
    + [
        T.StructField("address_similarity", T.DoubleType()),
        T.StructField("city_similarity", T.DoubleType()),
        T.StructField("path", T.StringType()),
    ]
)


def read_upserted(spark: SparkSession, table_path: str) -> DataFrame:
    """The feature rows of the current deliveries."""
    return spark.read.schema(UPSERT_SCHEMA).parquet(table_path).where("line_no is not null").select("path", *KEY, *RESULT_COLUMNS)
