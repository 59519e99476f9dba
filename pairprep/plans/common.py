"""Shared inputs of the jobs: the tables, the dictionary, the parsed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairprep import config
from pairprep.operators.cleaning import clean_records
from pairprep.operators.features import add_similarities
from pairprep.operators.parsing import parse_records, tag_lines
from pairprep.operators.partitioning import spread_for_python
from pairprep.sources.dictionary import dictionary_mapping, load_abbreviations
from pairprep.sources.tables import read_table

FIELDS = list(config.HEADER_FIELDS)
SCORES = ["address_similarity", "city_similarity"]


def pair_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pair_lines")


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_files")


def dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated abbreviation lookup table of the folder."""
    return load_abbreviations(read_table(spark, folder, "abbreviations"))


def dictionary_for_plan(spark: SparkSession, folder: str):
    """The dictionary as an inlinable mapping when small, else as a DataFrame."""
    lookup = dictionary(spark, folder)
    mapping = dictionary_mapping(lookup)
    return lookup if mapping is None else mapping


def records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines: file_id, line_no and the four raw fields, repeats included."""
    return parse_records(pair_lines(spark, folder).select("file_id", "line_no", "line"))


def tagged(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    """Every line with its status (header, record, error) and error reason."""
    return tag_lines(pair_lines(spark, folder).select("file_id", "line_no", "line", *extra))


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """clean_records over the valid lines of the folder.

    Token expansion is an interpreted array function, so records read by
    too few tasks are spread over the cluster first.
    """
    return clean_records(spread_for_python(records(spark, folder)), dictionary_for_plan(spark, folder))


def scored(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned valid lines with both similarity scores (file_id, line_no kept)."""
    return add_similarities(cleaned(spark, folder))


def with_feed(df: DataFrame, spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    """Attach the feed (and other manifest columns) of each row's file_id.

    Rows whose file_id is missing from the manifest keep a null feed. The
    manifest has one row per delivered file, so the left join on its unique
    key neither loses nor repeats rows. Spark broadcasts a manifest that is
    small in bytes; otherwise the join shuffles on file_id and adaptive
    execution splits the partition of a hot file.
    """
    manifest = landed_files(spark, folder).select("file_id", "feed", *extra)
    return df.join(manifest, "file_id", "left")


def unpivot_scores(df: DataFrame, *keep: str) -> DataFrame:
    """One row per (row, score_name) with ``score``: 'address' and 'city'."""
    return df.select(
        *keep,
        F.explode(
            F.array(
                F.struct(F.lit("address").alias("score_name"), F.col("address_similarity").alias("score")),
                F.struct(F.lit("city").alias("score_name"), F.col("city_similarity").alias("score")),
            )
        ).alias("_s"),
    ).select(*keep, "_s.score_name", "_s.score")
