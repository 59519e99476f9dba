"""A quality classifier made of rules over text statistics.

Shallow trees are grown on labelled documents, and every path from a root to
a node becomes a rule, a conjunction of thresholds. A logistic regression with
an L1 (lasso) penalty weighs the rules and drops most of them. The rest is
compiled into one Spark column expression, which scores any number of
documents without Python; only the statistics are counted by numpy, for whole
batches of texts at once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairprep.shipping import ship_by_value
from pairprep.workspace import staged

#: At most so many labelled documents are fitted on, those with the smallest hash of their id.
TRAINING_ROWS = 20_000

#: Bytes of text whose statistics are counted together.
BYTES_AT_ONCE = 250_000

STATISTICS = [
    "log_bytes",  # ln(1 + bytes)
    "log_words",
    "word_length",  # visible bytes a word
    "upper",  # shares of the visible bytes
    "digits",
    "marks",  # ASCII punctuation other than .,'
    "full_stops",
    "non_ascii",
    "repeated",  # share of the words equal to the word before
    "capitalized",  # share of the words that start in upper case
    "lines",  # line ends a word
    "short_words",  # share of the words of one visible byte
]


def _kinds_of_bytes() -> np.ndarray:
    """For each byte: white space, upper case, digit, mark, full stop, part of a wider character, line end."""
    kinds = np.zeros((7, 256), bool)
    marks = [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,'"]
    members = ([*WHITE_SPACE], range(ord("A"), ord("Z") + 1), range(ord("0"), ord("9") + 1), marks, [ord(".")], range(128, 256), [ord("\n")])
    for kind, chosen in zip(kinds, members):
        kind[list(chosen)] = True
    return kinds


WHITE_SPACE = b" \t\n\v\f\r"
KINDS = _kinds_of_bytes()


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """One row of ``STATISTICS`` per text; shares of nothing are 0."""
    lengths = np.array([len(t) for t in texts], np.int64)
    first = np.cumsum(lengths + 1) - lengths - 1
    text = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    blanks, upper, digits, marks, stops, wide, line_ends = (np.add.reduceat(kind[text], first, dtype=np.int64) for kind in KINDS)
    blank = KINDS[0][text]
    starts = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1])))
    sizes = np.flatnonzero(~blank[:-1] & blank[1:]) + 1 - starts
    owner = np.searchsorted(first, starts, side="right") - 1
    same = np.zeros(len(starts), bool)
    if len(starts):  # words are compared by length and by a sum of their bytes weighted by place
        place = np.arange(starts[0], len(text)) - np.repeat(starts, np.diff(starts, append=len(text)))
        weighted = np.where(blank[starts[0] :], 0, text[starts[0] :] * (place * place + 7))
        sums = np.add.reduceat(weighted, starts - starts[0])
        same[1:] = (np.diff(sums) == 0) & (np.diff(sizes) == 0) & (np.diff(owner) == 0)
    words, repeated, capital, short = (
        np.bincount(owner[chosen], minlength=len(texts)) for chosen in (slice(None), same, KINDS[1][text[starts]], sizes == 1)
    )
    visible = lengths + 1 - blanks
    shown, said = np.maximum(visible, 1), np.maximum(words, 1)
    shares = [part / shown for part in (upper, digits, marks, stops, wide)]
    return np.stack(
        [np.log1p(lengths), np.log1p(words), visible / said, *shares, *(part / said for part in (repeated, capital, line_ends, short))], axis=1
    )


def _statistics(texts: pa.Array) -> pa.Array:
    counted, part, size = [np.zeros((0, len(STATISTICS)))], [], 0
    for text in texts.cast(pa.binary()):
        part.append(text.as_py())
        size += len(part[-1])
        if size > BYTES_AT_ONCE:
            counted.append(text_statistics(part))
            part, size = [], 0
    found = np.concatenate([*counted, text_statistics(part)] if part else counted)
    offsets = np.arange(len(found) + 1, dtype=np.int32) * len(STATISTICS)
    return pa.ListArray.from_arrays(offsets, found.reshape(-1))


def statistics(text: Column) -> Column:
    """The statistics of each text as an array in the order of ``STATISTICS``; null counts as empty."""
    return F.arrow_udf(_statistics, "array<double>")(F.coalesce(text, F.lit("")))


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules: each a tuple of (statistic, whether above, threshold)."""

    rules: tuple
    weights: tuple
    intercept: float

    def score(self, stats: Column) -> Column:
        """How likely a document of the good class is, from 0 to 1."""
        terms = [F.when(_holds(rule, stats), weight).otherwise(0.0) for rule, weight in zip(self.rules, self.weights)]
        return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(self.intercept))))


def _holds(rule: tuple, stats: Column) -> Column:
    tests = [stats[k] > limit if above else stats[k] <= limit for k, above, limit in rule]
    return reduce(Column.__and__, tests)


def rules_of(tree: str) -> set[tuple]:
    """The paths to every node below the root, read from a tree's description."""
    found, path = set(), []
    for indent, k, sign, limit in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.eE]+)\)", tree, re.M):
        path = [step for step in path if step[0] < len(indent)] + [(len(indent), (int(k), sign == ">", float(limit)))]
        found.add(tuple(test for _, test in path))
    return found


def fit_rules(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Fit on columns ``stats`` and ``label`` (0 or 1; other rows are left out).

    If only one label occurs, or none, every document gets the share of the
    label 1 (one half for no rows) as its score.
    """
    rows = labelled.where("label in (0, 1)").select("stats", F.col("label").cast("double").alias("label")).cache()
    total, good = rows.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not total or good in (0, total):
        share = min(max(good / total if total else 0.5, 1e-6), 1 - 1e-6)
        return RuleModel((), (), float(np.log(share / (1 - share))))
    points = rows.withColumn("features", array_to_vector("stats"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird").fit(points)
    rules = sorted(set().union(*(rules_of(tree.toDebugString) for tree in forest.trees)))
    held = F.array(*(_holds(rule, F.col("stats")).cast("double") for rule in rules))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60)
    model = lasso.fit(rows.select("label", array_to_vector(held).alias("features")))
    rows.unpersist()
    chosen = [(rule, float(w)) for rule, w in zip(rules, model.coefficients.toArray()) if w]
    return RuleModel(tuple(r for r, _ in chosen), tuple(w for _, w in chosen), float(model.intercept))


def with_statistics(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The ids and statistics of all documents, written once: ``id`` and ``stats``."""
    return staged(docs.select(docs[id_column].alias("id"), statistics(docs[text]).alias("stats")), "statistics")


def fit_quality(stats: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> RuleModel:
    """Fit on the documents of ``stats`` that ``labels`` (``id``, ``label``) covers, ``rows`` of them at most."""
    order = [F.xxhash64("id"), F.col("id")]
    return fit_rules(stats.join(labels, "id").orderBy(*order).limit(rows).select("stats", "label"))


ship_by_value(__name__)
