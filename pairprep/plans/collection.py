"""Collection of delivered files: readable lines on, unreadable ones into quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairprep.counters import publish
from pairprep.sources.raw_files import read_raw_files
from pairprep.sources.sinks import overwrite_table

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("line_hex", T.StringType()),
    ]
)


def collect_files(spark: SparkSession, folder: str, quarantine_table: str) -> DataFrame:
    """All numbered lines of the files under ``folder``; see :func:`read_raw_files`.

    The rows of the existing ``quarantine_table`` are replaced by the lines
    that are not UTF-8. The counters ``lines_read`` and ``lines_quarantined``
    are published as those of ``collect_files``.
    """
    lines = read_raw_files(spark, folder)
    wrong = F.col("error").isNotNull()
    counted = lines.agg(F.count(F.lit(1)).alias("lines_read"), F.count_if(wrong).alias("lines_quarantined")).first()
    overwrite_table(lines.where(wrong), quarantine_table)
    publish("collect_files", counted.asDict())
    return lines
