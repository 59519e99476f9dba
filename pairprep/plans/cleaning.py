"""Cleaning jobs and audits of the abbreviation dictionary."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairprep import config
from pairprep.functions.dictionary import split_tokens
from pairprep.functions.similarity import trigram_dice_similarity
from pairprep.functions.text import normalize_text as normalized
from pairprep.operators import cleaning
from pairprep.operators.partitioning import spread_for_python
from pairprep.plans import common
from pairprep.sources.dictionary import parse_entries
from pairprep.sources.tables import read_table

FIELDS = common.FIELDS


def candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "candidate_pairs")


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four text fields of submitted pairs, lowercased and stripped."""
    pairs = candidate_pairs(spark, tables_dir).select("pair_id", *FIELDS)
    return cleaning.normalize_columns(pairs, FIELDS)


def expand_abbreviations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both submitted addresses with dictionary tokens expanded, nothing else changed."""
    pairs = candidate_pairs(spark, tables_dir).select("pair_id", *config.ADDRESS_FIELDS)
    return cleaning.expand_abbreviations(
        pairs, config.ADDRESS_FIELDS, common.dictionary_for_plan(spark, tables_dir)
    )


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The submitted source address cleaned with and without the dictionary."""
    lookup = common.dictionary_for_plan(spark, tables_dir)
    pairs = candidate_pairs(spark, tables_dir).select("pair_id", "source_address")
    with_dict = pairs.withColumn("with_dictionary", normalized(F.col("source_address")))
    with_dict = cleaning.expand_abbreviations(with_dict, ["with_dictionary"], lookup)
    return with_dict.select(
        "pair_id", "with_dictionary", normalized(F.col("source_address")).alias("without_dictionary")
    )


def clean_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines with addresses normalized and expanded, cities normalized."""
    return common.cleaned(spark, tables_dir).select("file_id", "line_no", *FIELDS)


def load_abbreviations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dictionary as a lookup table; the later entry wins a repeated key."""
    return common.dictionary(spark, tables_dir).select("abbreviation", "expansion")


def dictionary_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys defined more than once, with different values, or never matchable."""
    entries = parse_entries(read_table(spark, tables_dir, "abbreviations"))
    per_key = entries.groupBy("abbreviation").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("expansion").alias("values"),
        F.max_by("expansion", F.col("entry_no")).alias("winner"),
    )
    key = F.col("abbreviation")
    flagged = per_key.withColumns(
        {
            "repeated": F.col("entries") > 1,
            "conflicting": F.col("values") > 1,
            "unmatchable": key.contains(" ") | (key == "") | (key != F.lower(key)),
        }
    )
    return flagged.where(F.col("repeated") | F.col("conflicting") | F.col("unmatchable")).select(
        "abbreviation", "entries", "values", "winner", "repeated", "conflicting", "unmatchable"
    )


def _token_tallies(tokens: Column) -> Column:
    """Per row: one (token, occurrences, 1) entry per distinct token.

    Built as two struct arrays, every token with weight (1, 0) and every
    distinct token with weight (0, 1), so that summing after one explode
    gives both the token count and the number of rows holding the token,
    in time linear in the number of tokens.
    """
    every = F.transform(tokens, lambda t: F.struct(t.alias("token"), F.lit(1).alias("occ"), F.lit(0).alias("row")))
    once = F.transform(
        F.array_distinct(tokens), lambda t: F.struct(t.alias("token"), F.lit(0).alias("occ"), F.lit(1).alias("row"))
    )
    return F.concat(every, once)


def _tally(df: DataFrame, tokens: Column) -> DataFrame:
    return (
        df.select(F.explode(_token_tallies(tokens)).alias("_t"))
        .groupBy(F.col("_t.token").alias("token"))
        .agg(F.sum("_t.occ").alias("occurrences"), F.sum("_t.row").alias("lines"))
    )


def abbreviation_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each dictionary key occurs as a token of normalized addresses."""
    lookup = common.dictionary(spark, tables_dir)
    mapping = common.dictionary_for_plan(spark, tables_dir)
    recs = common.records(spark, tables_dir)
    tokens = F.concat(
        split_tokens(normalized(F.col("source_address"))), split_tokens(normalized(F.col("target_address")))
    )
    if isinstance(mapping, Mapping):
        keys = F.array(*[F.lit(k) for k in sorted(mapping)]) if mapping else F.array().cast("array<string>")
        tokens = F.filter(tokens, lambda t: F.array_contains(keys, t))
    counts = _tally(recs, tokens).withColumnRenamed("token", "abbreviation")
    return (
        lookup.join(counts, "abbreviation", "left")
        .select(
            "abbreviation",
            "expansion",
            F.coalesce(F.col("occurrences"), F.lit(0)).cast("bigint").alias("replacements"),
            F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        )
    )


def token_frequencies(spark: SparkSession, tables_dir: str, top: int = 1000) -> DataFrame:
    """The ``top`` most frequent non-empty tokens of cleaned addresses.

    The top-k is taken by a distributed ordered limit; ranks are numbered
    over those ``top`` rows only.
    """
    clean = common.cleaned(spark, tables_dir)
    tokens = F.filter(
        F.concat(split_tokens(F.col("source_address")), split_tokens(F.col("target_address"))),
        lambda t: t != "",
    )
    counts = _tally(clean, tokens)
    best = counts.orderBy(F.col("occurrences").desc(), F.col("token").asc()).limit(top)
    expansions = common.dictionary(spark, tables_dir).select(F.col("expansion").alias("token")).distinct()
    flagged = best.join(expansions.withColumn("in_dictionary", F.lit(True)), "token", "left")
    order = Window.orderBy(F.col("occurrences").desc(), F.col("token").asc())
    return flagged.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "token",
        F.col("occurrences").cast("bigint").alias("occurrences"),
        F.col("lines").cast("bigint").alias("lines"),
        F.coalesce(F.col("in_dictionary"), F.lit(False)).alias("in_dictionary"),
    )


def dictionary_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: how the dictionary changes the address score."""
    lookup = common.dictionary_for_plan(spark, tables_dir)
    recs = common.records(spark, tables_dir).select(
        "file_id",
        normalized(F.col("source_address")).alias("sa_plain"),
        normalized(F.col("target_address")).alias("ta_plain"),
    )
    recs = spread_for_python(recs.withColumns({"sa": F.col("sa_plain"), "ta": F.col("ta_plain")}))
    recs = cleaning.expand_abbreviations(recs, ["sa", "ta"], lookup)
    scored = recs.select(
        "file_id",
        trigram_dice_similarity("sa", "ta").alias("with_dict"),
        trigram_dice_similarity("sa_plain", "ta_plain").alias("without_dict"),
    )
    per_feed = common.with_feed(scored, spark, tables_dir).groupBy("feed").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("with_dict") != F.col("without_dict")).alias("changed"),
        F.avg("with_dict").alias("mean_with"),
        F.avg("without_dict").alias("mean_without"),
    )
    return per_feed.withColumn("mean_gain", F.col("mean_with") - F.col("mean_without"))


def candidate_pair_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, empty, short and long values per sender and field.

    Rows are first counted per sender and distinct four-field value, so a
    value submitted very often becomes one row; how often each four-field
    value occurs over all senders is then a window over those few rows.
    """
    pairs = candidate_pairs(spark, tables_dir)
    per_value = pairs.groupBy("submitted_by", *FIELDS).agg(F.count(F.lit(1)).alias("n"))
    per_value = per_value.withColumn("total", F.sum("n").over(Window.partitionBy(*FIELDS)))
    fields = F.explode(
        F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in FIELDS])
    ).alias("_f")
    long_form = per_value.select("submitted_by", "n", "total", fields).select(
        "submitted_by", "n", "total", "_f.field", "_f.value", F.char_length("_f.value").alias("len")
    )
    n = F.col("n")
    zero = F.lit(0)
    return long_form.groupBy("submitted_by", "field").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(F.col("value").isNull(), n).otherwise(zero)).alias("nulls"),
        F.sum(F.when(F.col("value") == "", n).otherwise(zero)).alias("empties"),
        F.sum(F.when((F.col("len") > 0) & (F.col("len") < 3), n).otherwise(zero)).alias("short"),
        F.sum(F.when(F.col("len") > 200, n).otherwise(zero)).alias("long"),
        F.max("len").cast("int").alias("max_length"),
        F.sum(F.when(F.col("total") > 1, n).otherwise(zero)).alias("repeated"),
    ).select(
        "submitted_by", "field",
        *[F.col(c).cast("bigint").alias(c) for c in ["rows", "nulls", "empties", "short", "long"]],
        "max_length",
        F.col("repeated").cast("bigint").alias("repeated"),
    )
