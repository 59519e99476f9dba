"""What the pairs themselves teach: city corrections, new abbreviations, match odds without labels."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairprep.functions.similarity import jaro_winkler
from pairprep.functions.text import normalize_text
from pairprep.operators.partitioning import spread_for_python
from pairprep.plans import common
from pairprep.shipping import ship_by_value
from pairprep.workspace import staged

ship_by_value(__name__)

#: A city is established if at least one in so many valid lines has it as source; so there are at most as many.
ESTABLISHED_ONE_IN = 10_000
LEAST_CITY_SIMILARITY = 0.9
#: Slots that characters are counted in to rule out cities quickly.
SLOTS = 64
#: Scores closer than this are equal.
TIE = 1e-9

#: A token is common if at least one in so many addresses holds it; so there are at most some thousands.
COMMON_ONE_IN = 1_000
#: Addresses whose tokens one task weighs or sums up.
ADDRESSES_PER_TASK = 200_000

LEVELS = range(3)
ROUNDS = 100


def _slot_counts(city: str) -> np.ndarray:
    return np.bincount([ord(c) % SLOTS for c in city], minlength=SLOTS).astype(np.int32)


class EstablishedCities:
    """Finds the established city most similar to a given one.

    Jaro-Winkler is computed only where the characters in common allow a score
    of ``least``: matches cannot outnumber the characters both cities hold, and
    counting these in slots never gives too few.
    """

    def __init__(self, lines: dict[str, int], least: float):
        # The preferred one of equally similar cities comes first.
        self.cities = sorted((c for c in lines if c), key=lambda c: (-lines[c], c))
        self.least = least
        self.sizes = np.array([len(c) for c in self.cities])
        self.slots = np.array([_slot_counts(c) for c in self.cities], np.int32).reshape(-1, SLOTS)

    def nearest(self, city: str) -> tuple[str | None, float | None]:
        if not city or not self.cities:
            return None, None
        matches = np.minimum(self.slots, _slot_counts(city)).sum(axis=1)
        jaro = (matches / len(city) + matches / self.sizes + 1) / 3
        possible = np.flatnonzero(jaro + 0.4 * (1 - jaro) >= self.least - 1e-6)
        scores = [jaro_winkler(city, self.cities[i]) for i in possible]
        best = max(scores, default=0.0)
        if best < self.least:
            return None, None
        return next((self.cities[i], best) for i, score in zip(possible, scores) if score >= best - TIE)


def city_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every city spelling with the established city it most likely stands for.

    A city that at least one in 10,000 valid lines has as its source stands
    for itself. Any other one is corrected to the most similar of these if
    their similarity is at least 0.9; of equally similar ones, the more
    frequent. As there can be no more than 10,000 established cities, every
    task holds them all and compares its share of the distinct spellings.
    """
    source, target = (normalize_text(F.col(c)) for c in ("source_city", "target_city"))
    sides = F.array(
        F.struct(source.alias("city"), F.lit(1).alias("as_source"), F.lit(1).alias("line")),
        F.struct(target.alias("city"), F.lit(0).alias("as_source"), (source != target).cast("int").alias("line")),
    )
    counted = (
        common.records(spark, tables_dir)
        .select(F.explode(sides).alias("side"))
        .groupBy("side.city")
        .agg(F.sum("side.line").alias("lines"), F.sum("side.as_source").alias("source_lines"))
    )
    counted = staged(counted, "cities")
    valid = counted.agg(F.sum("source_lines")).first()[0] or 0
    is_established = F.col("source_lines") * ESTABLISHED_ONE_IN >= valid
    found = counted.where(is_established).select("city", "source_lines").collect()
    established = EstablishedCities({r.city: r.source_lines for r in found}, LEAST_CITY_SIMILARITY)

    @F.pandas_udf("corrected_city string, similarity double")
    def corrected(cities: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([established.nearest(c) for c in cities], columns=["corrected_city", "similarity"])

    own = counted.where(is_established).select("city", "lines", F.col("city").alias("corrected_city"), F.lit(1.0).alias("similarity"))
    others = spread_for_python(counted.where(~is_established)).select("city", "lines", corrected("city").alias("_c"))
    return own.unionByName(others.select("city", "lines", "_c.corrected_city", "_c.similarity"))


def _abbreviates(short: Column, long: Column) -> Column:
    """Whether the characters of ``short`` occur in ``long`` in the same order, the first one first."""
    characters = F.transform(F.sequence(F.lit(1), F.char_length(short)), lambda i: F.substring(short, i, F.lit(1)))

    def follow(at: Column, character: Column) -> Column:
        found = F.position(character, long, at + 1)
        return F.when((at < 0) | (found == 0), -1).otherwise(found)

    in_order = F.aggregate(characters, F.lit(0), follow) > 0
    short_enough = (short != "") & (2 * F.char_length(short) <= F.char_length(long))
    return F.when(short_enough, (F.substring(short, 1, 1) == F.substring(long, 1, 1)) & in_order).otherwise(False)


def suggest_abbreviations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short tokens that stand where the other address of a pair spells out a longer word.

    Looks at pairs of one city whose addresses differ in a single token. One
    row per abbreviation and expansion, with the lines that show it and its
    share of all expansions of that abbreviation.
    """
    same_city = common.cleaned(spark, tables_dir).where(
        (F.col("source_city") == F.col("target_city")) & (F.col("source_address") != F.col("target_address"))
    )
    source, target = (F.split(F.col(c), " ", -1) for c in ("source_address", "target_address"))
    both = same_city.select("file_id", "line_no", source.alias("s"), target.alias("t")).where(F.size("s") == F.size("t"))
    differing = F.filter(F.arrays_zip("s", "t"), lambda x: x["s"] != x["t"])
    tokens = both.select("file_id", "line_no", differing.alias("d")).where(F.size("d") == 1).dropDuplicates(["file_id", "line_no"])
    one, other = F.col("d")[0]["s"], F.col("d")[0]["t"]
    one_is_shorter = F.char_length(F.replace(one, F.lit("."), F.lit(""))) < F.char_length(F.replace(other, F.lit("."), F.lit("")))
    pairs = tokens.select(
        F.when(one_is_shorter, one).otherwise(other).alias("abbreviation"), F.when(one_is_shorter, other).otherwise(one).alias("expansion")
    )
    counted = pairs.where(~F.concat("abbreviation", "expansion").rlike("[0-9]")).groupBy("abbreviation", "expansion").agg(F.count(F.lit(1)).alias("lines"))
    bare = [F.replace(F.col(c), F.lit("."), F.lit("")) for c in ("abbreviation", "expansion")]
    found = counted.where(_abbreviates(*bare))
    return found.withColumn("share", F.col("lines") / F.sum("lines").over(Window.partitionBy("abbreviation")))


def token_counts(source: str, target: str) -> list[tuple[str, int, int]]:
    """Every token of two addresses and how often each of them holds it."""
    a, b = (Counter(filter(None, text.split(" "))) for text in (source, target))
    return [(token, a[token], b[token]) for token in a | b]


def _tasks(tokens: DataFrame, addresses: int) -> int:
    """As many tasks as keep what each of them holds the same, however many addresses there are."""
    return max(tokens.sparkSession.sparkContext.defaultParallelism, addresses // ADDRESSES_PER_TASK)


def with_weights(tokens: DataFrame, weights: DataFrame, addresses: int) -> DataFrame:
    """``tokens`` with the ``weight`` of each; rows without a token have none.

    A token that many addresses hold would bring all its rows into one task, so
    the weights of these few are sent to all tasks and only the others joined.
    """
    common = weights.where(F.col("weight") <= F.log(F.lit(float(COMMON_ONE_IN))))
    looked_up = tokens.join(F.broadcast(common), "token", "left")
    tasks = _tasks(tokens, addresses)
    rare = looked_up.where("weight is null and token is not null").drop("weight").repartition(tasks, "token").join(weights, "token")
    return looked_up.where("weight is not null or token is null").unionByName(rare)


def rare_token_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine of the two addresses' tokens, in which rare tokens weigh more.

    A token's weight is the logarithm of all addresses over those that hold
    it. Addresses with the same tokens equally often score 1. Tokens are
    written once with a number for their row; both their weights and the sums
    of each row come from these.
    """

    @F.pandas_udf("array<struct<token:string,a:int,b:int>>")
    def counted(sources: pd.Series, targets: pd.Series) -> pd.Series:
        return pd.Series([token_counts(s, t) for s, t in zip(sources, targets)], dtype=object)

    counts = common.cleaned(spark, tables_dir).select(
        "file_id", "line_no", F.monotonically_increasing_id().alias("row"), counted("source_address", "target_address").alias("tokens")
    )
    counts = staged(counts, "tokens")
    addresses = 2 * counts.count()
    tokens = counts.select("file_id", "line_no", "row", F.explode_outer("tokens").alias("_t")).select("file_id", "line_no", "row", "_t.*")
    holding = F.sum((F.col("a") > 0).cast("int") + (F.col("b") > 0).cast("int"))
    weights = tokens.where("token is not null").groupBy("token").agg(F.log(F.lit(float(addresses)) / holding).alias("weight"))
    a, b = F.col("a") * F.col("weight"), F.col("b") * F.col("weight")
    weighted = with_weights(tokens, staged(weights, "weights"), addresses).repartition(_tasks(tokens, addresses), "row")
    sums = weighted.groupBy("row", "file_id", "line_no").agg(
        F.coalesce(F.bool_and(F.col("a") == F.col("b")), F.lit(True)).alias("same"),
        F.sum(a * b).alias("ab"),
        F.sqrt(F.sum(a * a)).alias("length_a"),
        F.sqrt(F.sum(b * b)).alias("length_b"),
    )
    lengths = F.col("length_a") * F.col("length_b")
    cosine = F.when(F.col("same"), 1.0).when(lengths == 0, 0.0).otherwise(F.least(F.col("ab") / lengths, F.lit(1.0)))
    return sums.select("file_id", "line_no", cosine.alias("similarity"))


def match_odds(pairs: dict[tuple[int, int], int], rounds: int = ROUNDS) -> dict[tuple[int, int], float]:
    """The probability of a match for each (address level, city level), by expectation-maximization.

    ``pairs`` counts the pairs of each combination. Among matches, and among
    the others, the two levels are taken to be independent.
    """
    cells = np.zeros((len(LEVELS), len(LEVELS)))
    for cell, n in pairs.items():
        cells[cell] = n
    share = 0.5
    match = [np.array([0.1, 0.2, 0.7])] * 2
    other = [np.array([0.7, 0.2, 0.1])] * 2

    def probabilities() -> np.ndarray:
        matching, rest = share * np.outer(*match), (1 - share) * np.outer(*other)
        total = matching + rest
        return np.divide(matching, total, out=np.zeros_like(total), where=total > 0)

    for _ in range(rounds if pairs else 0):
        p = probabilities()
        matching, rest = cells * p, cells * (1 - p)
        share = matching.sum() / cells.sum()
        if matching.sum() > 0:
            match = [matching.sum(axis=1) / matching.sum(), matching.sum(axis=0) / matching.sum()]
        if rest.sum() > 0:
            other = [rest.sum(axis=1) / rest.sum(), rest.sum(axis=0) / rest.sum()]
    final = probabilities()
    return {cell: float(final[cell]) for cell in pairs}


def unlabeled_match_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a match is at each level of both scores, learned without reviewers' labels.

    Spark counts the pairs of the nine combinations of levels; only these
    counts are needed to fit the model.
    """
    address, city = F.col("address_similarity"), F.col("city_similarity")
    levels = common.scored(spark, tables_dir).select(
        F.when(address >= 0.95, 2).when(address >= 0.8, 1).otherwise(0).alias("address_level"),
        F.when(F.col("source_city") == F.col("target_city"), 2).when(city >= 0.9, 1).otherwise(0).alias("city_level"),
    )
    counted = levels.groupBy("address_level", "city_level").agg(F.count(F.lit(1)).alias("pairs")).collect()
    pairs = {(r.address_level, r.city_level): r.pairs for r in counted}
    odds = match_odds(pairs)
    return spark.createDataFrame(
        [(*cell, n, odds[cell]) for cell, n in pairs.items()], "address_level int, city_level int, pairs long, match_probability double"
    )
