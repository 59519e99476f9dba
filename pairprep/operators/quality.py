"""Run counters and the post-load row-count check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairprep.operators.parsing import counter_columns, tag_lines


def parse_counters(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row: ``input_records``, ``correct_records``, ``wrong_records``."""
    return tag_lines(lines, line).agg(*counter_columns())


def row_count_check(
    spark: SparkSession,
    results_table: str,
    errors_table: str,
    expected_results: int,
    expected_errors: int,
) -> DataFrame:
    """Compare the row counts of the two written tables with the counters."""
    counted = (
        spark.table(results_table)
        .select(F.lit(True).alias("is_result"))
        .unionByName(spark.table(errors_table).select(F.lit(False).alias("is_result")))
        .agg(
            F.count_if("is_result").alias("results_rows"),
            F.count_if(~F.col("is_result")).alias("errors_rows"),
        )
    )
    return counted.select(
        "results_rows",
        "errors_rows",
        F.lit(expected_results).cast("bigint").alias("expected_results"),
        F.lit(expected_errors).cast("bigint").alias("expected_errors"),
        (
            (F.col("results_rows") == F.lit(expected_results))
            & (F.col("errors_rows") == F.lit(expected_errors))
        ).alias("passed"),
    )
