"""Spreading rows evenly over tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def rebalance_lines(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Round-robin the rows over ``partitions`` tasks; the bag of rows is unchanged.

    Round-robin ignores keys, so a file holding a large share of all lines
    is spread like any other. By default there are as many partitions as the
    input has splits, and at least one for every core.
    """
    splits = 0 if df.isStreaming or _has_exchange(df) else df.rdd.getNumPartitions()
    return df.repartition(partitions or max(splits, df.sparkSession.sparkContext.defaultParallelism))


def _has_exchange(df: DataFrame) -> bool:
    """Whether the planned physical plan holds a shuffle or broadcast (nothing runs)."""
    try:
        return "Exchange" in df._jdf.queryExecution().executedPlan().toString()
    except Exception:  # plan not inspectable: treat as already distributed
        return True


def spread_for_python(df: DataFrame, minimum: int | None = None) -> DataFrame:
    """Make sure a Python-heavy step runs on at least ``minimum`` tasks.

    Only frames read straight from files are considered: a large input is
    read in many splits and is returned unchanged, while a small file with a
    single row group is read by one task, so its rows are spread
    round-robin and every core scores a share. A frame that already went
    through a shuffle is returned unchanged (counting its partitions would
    run the shuffle), as are streaming frames. The default minimum is the
    cluster's parallelism.
    """
    if df.isStreaming or _has_exchange(df):
        return df
    n = minimum or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= n:
        return df
    return df.repartition(n)
