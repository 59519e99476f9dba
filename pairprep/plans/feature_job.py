"""The feature job: pair lines and the dictionary in, two tables out.

Lines are scanned once. Each is tagged as header, record or error; records
are cleaned and scored, errors keep their reason and raw text. Both kinds
are staged together in one write, in folders of their own, under the shared
checkpoint folder. Only when that write has finished are the existing
results and errors tables overwritten from the staged files, so a failure
while computing leaves both tables as they were, and the expensive work is
never recomputed for the second table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairprep import config, schemas
from pairprep.counters import publish
from pairprep.operators.cleaning import clean_records
from pairprep.operators.features import add_similarities
from pairprep.operators.parsing import extract
from pairprep.operators.partitioning import rebalance_lines, spread_for_python
from pairprep.plans import common
from pairprep.sources.dictionary import dictionary_mapping
from pairprep.sources.sinks import create_table, overwrite_table
from pairprep.workspace import new_folder, unique_table_name

FIELDS = list(config.HEADER_FIELDS)
RESULT_COLUMNS = [f.name for f in schemas.RESULTS_SCHEMA.fields]


def feature_rows(
    lines: DataFrame,
    dictionary: DataFrame | Mapping[str, str] | None,
    keep: tuple[str, ...] = (),
    rebalance: int | None = None,
):
    """Tagged, cleaned and scored rows of every non-header line, plus counters.

    Returns ``(rows, observation)``: ``rows`` holds ``status``, the ``keep``
    columns, the four cleaned fields and both scores (records), ``error`` and
    ``line`` (errors). Counters fill in after the first action over ``rows``.
    """
    lines = rebalance_lines(lines, rebalance) if rebalance else spread_for_python(lines)
    tagged, observation = extract(lines.select(*keep, "line"))
    tagged = tagged.withColumn("line", F.when(F.col("status") == config.STATUS_ERROR, F.col("line")))
    if dictionary is not None and not isinstance(dictionary, Mapping):
        small = dictionary_mapping(dictionary)
        dictionary = dictionary if small is None else small
    rows = add_similarities(clean_records(tagged, dictionary))
    return rows.select("status", *keep, *RESULT_COLUMNS, "error", "line"), observation


def stage_features(rows: DataFrame, folder: str) -> None:
    """Write records and errors apart, by a flag: Spark sorts the rows by it, much faster than by the status text."""
    flagged = rows.withColumn("rejected", F.col("status") == config.STATUS_ERROR).drop("status")
    flagged.write.partitionBy("rejected").parquet(folder)


def staged(spark: SparkSession, folder: str, status: str, schema=None) -> DataFrame:
    """Staged rows of one status; ``schema``, that of the rows, keeps an empty run readable."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType([f for f in schema if f.name != "status"]).add("rejected", "boolean"))
    return reader.parquet(folder).where(F.col("rejected") == (status == config.STATUS_ERROR)).drop("rejected")


def run_feature_job(
    spark: SparkSession,
    lines: DataFrame,
    dictionary: DataFrame | Mapping[str, str] | None,
    results_table: str,
    errors_table: str,
    staging: str | None = None,
    rebalance: int | None = None,
    keep: tuple[str, ...] = (),
) -> dict[str, int]:
    """Run the whole job and return its counters.

    Both tables must exist; their rows are replaced (never appended) and
    they are never created. Returns ``input_records``, ``correct_records``
    and ``wrong_records``. Columns of ``lines`` named in ``keep`` reach those
    tables that have them.
    """
    for table in (results_table, errors_table):
        if not spark.catalog.tableExists(table):
            raise ValueError(f"table {table} does not exist; the job never creates it")
    staging = staging or new_folder(spark, "feature-job-staging")
    rows, observation = feature_rows(lines, dictionary, keep, rebalance)
    stage_features(rows, staging)
    counters = {k: int(v) for k, v in observation.get.items()}
    schema = rows.schema
    overwrite_table(staged(spark, staging, config.STATUS_RECORD, schema), results_table)
    overwrite_table(staged(spark, staging, config.STATUS_ERROR, schema), errors_table)
    publish("feature_job", counters)
    return counters


def fresh_tables(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Empty results and errors tables with their data under ``folder``."""
    results = unique_table_name("results")
    errors = unique_table_name("errors")
    create_table(spark, results, schemas.RESULTS_SCHEMA, f"{folder}/results")
    create_table(spark, errors, schemas.ERRORS_SCHEMA, f"{folder}/errors")
    return results, errors


def run_into_fresh_tables(spark: SparkSession, tables_dir: str):
    """Set up empty results and errors tables and run the job into them."""
    folder = new_folder(spark, "feature-job")
    results, errors = fresh_tables(spark, folder)
    counters = run_feature_job(
        spark,
        common.pair_lines(spark, tables_dir),
        common.dictionary(spark, tables_dir),
        results,
        errors,
        staging=f"{folder}/staging",
    )
    return results, errors, counters


def feature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The results table after a full run over ``pair_lines``."""
    results, _, _ = run_into_fresh_tables(spark, tables_dir)
    return spark.table(results)


def check_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job, then compare the written tables' row counts with its counters."""
    from pairprep.operators.quality import row_count_check

    results, errors, counters = run_into_fresh_tables(spark, tables_dir)
    return row_count_check(
        spark, results, errors, counters["correct_records"], counters["wrong_records"]
    )
