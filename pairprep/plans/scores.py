"""Score jobs and reports over the feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairprep import config
from pairprep.functions.similarity import jaro_winkler_similarity, number_dice_similarity, trigram_dice_similarity
from pairprep.functions.text import normalize_text as normalized
from pairprep.operators import features
from pairprep.operators.cleaning import clean_records
from pairprep.operators.partitioning import spread_for_python
from pairprep.operators.ranking import global_row_number
from pairprep.plans import common
from pairprep.plans.cleaning import candidate_pairs

FIELDS = common.FIELDS
SCORES = common.SCORES
QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def address_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trigram Dice of the submitted addresses, as given."""
    pairs = spread_for_python(candidate_pairs(spark, tables_dir))
    return pairs.select(
        "pair_id", trigram_dice_similarity("source_address", "target_address").alias("address_similarity")
    )


def city_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jaro-Winkler of the submitted cities, as given."""
    pairs = spread_for_python(candidate_pairs(spark, tables_dir))
    return pairs.select("pair_id", jaro_winkler_similarity("source_city", "target_city").alias("city_similarity"))


def add_similarities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned valid lines with both scores appended."""
    return common.scored(spark, tables_dir).select("file_id", "line_no", *FIELDS, *SCORES)


def number_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the two cleaned addresses of each valid line hold the same numbers.

    Addresses of neighbouring houses share nearly all trigrams; their numbers
    tell them apart.
    """
    score = number_dice_similarity("source_address", "target_address")
    return common.cleaned(spark, tables_dir).select("file_id", "line_no", score.alias("number_similarity"))


def preprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted records cleaned and scored."""
    pairs = candidate_pairs(spark, tables_dir).select("pair_id", *FIELDS)
    return features.preprocess(pairs, common.dictionary_for_plan(spark, tables_dir))


def threshold_matches(
    spark: SparkSession, tables_dir: str, address_min: float = 0.8, city_min: float = 0.9
) -> DataFrame:
    """Feature rows whose two scores both reach their thresholds."""
    return add_similarities(spark, tables_dir).where(
        (F.col("address_similarity") >= address_min) & (F.col("city_similarity") >= city_min)
    )


def _scores_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common.with_feed(common.scored(spark, tables_dir), spark, tables_dir)


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten equal-width bins of both scores per feed."""
    long_form = common.unpivot_scores(_scores_by_feed(spark, tables_dir), "feed")
    binned = long_form.withColumn("bin", F.least(F.floor(F.col("score") * 10), F.lit(9)).cast("int"))
    counts = binned.groupBy("feed", "score_name", "bin").agg(F.count(F.lit(1)).alias("pairs"))
    total = F.sum("pairs").over(Window.partitionBy("feed", "score_name"))
    return counts.withColumn("share", F.col("pairs") / total)


def similarity_summary_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score statistics by feed and source city, with feed subtotals and a total."""
    rows = _scores_by_feed(spark, tables_dir)
    stats = []
    for prefix, col in (("address", "address_similarity"), ("city", "city_similarity")):
        stats += [
            F.avg(col).alias(f"{prefix}_mean"),
            F.stddev_pop(col).alias(f"{prefix}_stddev"),
            F.min(col).alias(f"{prefix}_min"),
            F.max(col).alias(f"{prefix}_max"),
        ]
    rolled = rows.rollup("feed", "source_city").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("pairs"), *stats
    )
    level = F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "feed").otherwise("all")
    return rolled.select(
        level.alias("level"),
        "feed",
        "source_city",
        "pairs",
        *[f"{p}_{s}" for p in ("address", "city") for s in ("mean", "stddev", "min", "max")],
    )


def top_dissimilar_same_city(spark: SparkSession, tables_dir: str, per_city: int = 10) -> DataFrame:
    """Per source city, the least similar address pairs among equal-city pairs.

    Pairs of different cities are left out before anything is cleaned or scored.
    Repeated rows share a dense rank and are dropped after the rank filter,
    which Spark applies per task before the shuffle, so even the busiest
    city sends only a few rows to the window.
    """
    same_city = normalized(F.col("source_city")) == normalized(F.col("target_city"))
    records = spread_for_python(common.records(spark, tables_dir).where(same_city))
    rows = clean_records(records, common.dictionary_for_plan(spark, tables_dir))
    rows = rows.withColumn("address_similarity", trigram_dice_similarity("source_address", "target_address"))
    order = Window.partitionBy("source_city").orderBy("address_similarity", "file_id", "line_no")
    return (
        rows.withColumn("_dr", F.dense_rank().over(order))
        .where(F.col("_dr") <= per_city)
        .dropDuplicates(["source_city", "file_id", "line_no"])
        .select(
            "source_city",
            F.col("_dr").cast("int").alias("rank"),
            "file_id",
            "line_no",
            "source_address",
            "target_address",
            "address_similarity",
        )
    )


def duplicate_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned pairs that occur on more than one distinct line."""
    distinct_lines = common.cleaned(spark, tables_dir).select("file_id", "line_no", *FIELDS).distinct()
    return (
        distinct_lines.groupBy(*FIELDS)
        .agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct("file_id").alias("files"))
        .where(F.col("occurrences") > 1)
    )


def city_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean scores per cleaned source city, ranked by number of pairs."""
    per_city = common.scored(spark, tables_dir).groupBy("source_city").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("address_similarity").alias("mean_address"),
        F.avg("city_similarity").alias("mean_city"),
    )
    ranked = global_row_number(per_city, [F.col("pairs").desc(), F.col("source_city").asc()])
    return ranked.select("source_city", "pairs", "mean_address", "mean_city", F.col("rank").cast("int"))


def monthly_score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean address score per feed and its change from the month before."""
    manifest = common.landed_files(spark, tables_dir).select("file_id", "feed", "landed_at")
    rows = common.scored(spark, tables_dir).join(manifest, "file_id")
    monthly = rows.groupBy("feed", F.trunc(F.to_date("landed_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("address_similarity").alias("mean_address")
    )
    previous = F.lag("mean_address").over(Window.partitionBy("feed").orderBy("month"))
    return monthly.withColumn("previous_mean", previous).withColumn(
        "change", F.col("mean_address") - F.col("previous_mean")
    )


def city_variant_pairs(
    spark: SparkSession, tables_dir: str, min_similarity: float = 0.85, top: int = 500
) -> DataFrame:
    """The most frequent pairs of differing but close normalized cities.

    Lines are counted per city pair first, so the score is computed once
    per distinct pair rather than once per line.
    """
    recs = common.records(spark, tables_dir).select(
        normalized(F.col("source_city")).alias("source_city"), normalized(F.col("target_city")).alias("target_city")
    )
    pairs = (
        recs.where(F.col("source_city") != F.col("target_city"))
        .groupBy("source_city", "target_city")
        .agg(F.count(F.lit(1)).alias("pairs"))
        .withColumn("similarity", jaro_winkler_similarity("source_city", "target_city"))
        .where(F.col("similarity") >= min_similarity)
    )
    order = [F.col("pairs").desc(), F.col("source_city").asc(), F.col("target_city").asc()]
    best = pairs.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "source_city",
        "target_city",
        "pairs",
        "similarity",
    )


def approx_distinct_addresses(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct source addresses and cities per feed."""
    rows = common.with_feed(common.cleaned(spark, tables_dir), spark, tables_dir)
    return rows.groupBy("feed").agg(
        F.approx_count_distinct(F.struct("source_city", "source_address"), rsd).cast("double").alias("distinct_addresses"),
        F.approx_count_distinct("source_city", rsd).cast("double").alias("distinct_cities"),
    )


def approx_score_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of both scores per feed (rank error below 1/accuracy)."""
    long_form = common.unpivot_scores(_scores_by_feed(spark, tables_dir), "feed")
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    per_group = long_form.groupBy("feed", "score_name").agg(
        F.count(F.lit(1)).alias("pairs"), F.percentile_approx("score", qs, accuracy).alias("_values")
    )
    return per_group.select(
        "feed",
        "score_name",
        F.explode(F.arrays_zip(qs.alias("q"), F.col("_values").alias("value"))).alias("_z"),
        "pairs",
    ).select("feed", "score_name", F.col("_z.q").alias("q"), "pairs", F.col("_z.value").alias("value"))


def approx_top_cities(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Normalized source cities holding at least ``share`` of valid pairs.

    Counts are exact: a partial aggregation per task makes the busiest city
    as cheap as any other; the total is one scalar.
    """
    cities = common.records(spark, tables_dir).select(normalized(F.col("source_city")).alias("source_city"))
    counts = cities.groupBy("source_city").agg(F.count(F.lit(1)).alias("pairs"))
    total = counts.agg(F.sum("pairs")).first()[0] or 0
    return counts.where(F.col("pairs") >= F.lit(share * total))
