"""The feature tables rebuilt month by month.

Both tables are partitioned by month. A run computes one month's rows, stages
them, and then replaces that month's partition in both tables, also if
nothing is left of it; other months stay as they are. Its counters are
appended to a log. So a month can be run again alone, and in any order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairprep import config, schemas
from pairprep.plans import common
from pairprep.plans.feature_job import feature_rows, stage_features, staged
from pairprep.workspace import new_folder, unique_table_name

COUNTERS = ["input_records", "correct_records", "wrong_records"]
LOG_SCHEMA = "month date, finished_at timestamp, input_records long, correct_records long, wrong_records long"


def create_monthly_table(spark: SparkSession, name: str, schema, location: str) -> None:
    """Set up an empty table partitioned by month (done once, outside the runs)."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}, month DATE) USING parquet PARTITIONED BY (month) LOCATION '{location}'")


def run_month(
    spark: SparkSession, month: dt.date, lines: DataFrame, dictionary, results_table: str, errors_table: str, log: str
) -> dict[str, int]:
    """Run the feature job over the lines read in one month; returns its counters.

    ``month`` is the month's first day. Both tables must exist. The counters
    are also appended to the Parquet files under ``log``.
    """
    for table in (results_table, errors_table):
        if not spark.catalog.tableExists(table):
            raise ValueError(f"table {table} does not exist; a run never creates it")
    following = (month + dt.timedelta(days=31)).replace(day=1)
    first, end = (F.lit(f"{day} 00:00:00").cast("timestamp_ntz") for day in (month, following))
    rows, observation = feature_rows(lines.where((F.col("read_at") >= first) & (F.col("read_at") < end)), dictionary)
    staging = new_folder(spark, "month")
    stage_features(rows, staging)
    counters = {name: int(observation.get[name]) for name in COUNTERS}
    for table, status, schema in (
        (results_table, config.STATUS_RECORD, schemas.RESULTS_SCHEMA),
        (errors_table, config.STATUS_ERROR, schemas.ERRORS_SCHEMA),
    ):
        chosen = staged(spark, staging, status, rows.schema).select(*schema.names)
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (month = DATE'{month}') SELECT * FROM {{chosen}}", chosen=chosen)
    entry = spark.createDataFrame([(month, dt.datetime.now(), *counters.values())], LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(log)
    return counters


def monthly_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month run once and the latest one again; its counters and the rows both tables hold."""
    root = new_folder(spark, "backfill")
    results, errors = unique_table_name("monthly_results"), unique_table_name("monthly_errors")
    create_monthly_table(spark, results, schemas.RESULTS_SCHEMA, f"{root}/results")
    create_monthly_table(spark, errors, schemas.ERRORS_SCHEMA, f"{root}/errors")
    lines, dictionary = common.pair_lines(spark, tables_dir), common.dictionary_for_plan(spark, tables_dir)
    months = sorted(r.month for r in lines.select(F.trunc("read_at", "month").alias("month")).distinct().collect())
    for month in [*months, *months[-1:]]:
        run_month(spark, month, lines, dictionary, results, errors, f"{root}/log")
    if not months:
        return spark.createDataFrame([], "month date, " + ", ".join(f"{c} long" for c in [*COUNTERS, "results_rows", "errors_rows"]))
    report = spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log").groupBy("month").agg(*(F.max_by(c, "finished_at").alias(c) for c in COUNTERS))
    for table, name in ((results, "results_rows"), (errors, "errors_rows")):
        report = report.join(spark.table(table).groupBy("month").agg(F.count(F.lit(1)).alias(name)), "month", "left")
    return report.fillna(0, ["results_rows", "errors_rows"])
