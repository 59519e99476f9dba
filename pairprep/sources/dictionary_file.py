"""The dictionary as a ``key=value`` text file, one entry per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_dictionary_file(spark: SparkSession, path: str) -> DataFrame:
    """``(entry_no, entry)`` rows of a dictionary text file, numbered from 1.

    A dictionary is a small file, read whole so that line numbers are
    exact; a final line feed adds no entry.
    """
    text = spark.read.text(path, wholetext=True)
    lines = text.select(F.posexplode(F.split(F.regexp_replace("value", "\\n$", ""), "\\n", -1)).alias("pos", "entry"))
    return lines.select((F.col("pos") + 1).cast("int").alias("entry_no"), F.regexp_replace("entry", "\\r$", "").alias("entry"))
