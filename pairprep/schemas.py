"""Declared schemas of the job's tables."""

from pyspark.sql import types as T

from pairprep.config import HEADER_FIELDS

RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in HEADER_FIELDS])

RESULTS_SCHEMA = T.StructType(
    RECORD_SCHEMA.fields
    + [
        T.StructField("address_similarity", T.DoubleType()),
        T.StructField("city_similarity", T.DoubleType()),
    ]
)

ERRORS_SCHEMA = T.StructType(
    [T.StructField("error", T.StringType()), T.StructField("line", T.StringType())]
)

COUNTERS_SCHEMA = T.StructType(
    [
        T.StructField("input_records", T.LongType()),
        T.StructField("correct_records", T.LongType()),
        T.StructField("wrong_records", T.LongType()),
    ]
)
