"""Hard negatives for embedding training, found through summaries of vector segments.

For an anchor, hard negatives are rows of another label that score nearly as
high as one of its positives. Every vector is cut into segments, and each
segment's mean and deviation (the length of what is left without the mean) are
stored. For two segments of n components the product lies within the product of
the deviations of n times the product of the means, which bounds the score of
two vectors without reading them. Long segments are tried first; the rows that
remain are tried with shorter ones, and only what still remains is scored.

Rows are packed into blocks, anchors too, and every block of anchors meets every
block of rows once. A task so holds two blocks, whatever the number of rows of
a label, and passes on only the best few of each anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairprep.shipping import ship_by_value
from pairprep.workspace import staged

#: Components of a segment, from coarse to fine; vectors are filled up with zeros to a multiple of the first.
SEGMENTS = (32, 8)
ROWS_AT_ONCE, ANCHORS_AT_ONCE = 8_192, 1_024
#: Allowance for rounding in the bounds, as a share of their size.
ROUNDING = 1e-9
LARGEST = (1 << 63) - 1

PACKED = "ids array<long>, labels array<long>, goals array<array<long>>, vectors binary, means array<binary>, deviations array<binary>"
FOUND = "anchor_id long, place int, partner_id long, score long"


def _packer(scale: float, rows: int):
    """Blocks of up to ``rows`` rows, their components scaled to whole numbers, with the summaries of all segments."""

    def block(part: pa.Table) -> pa.RecordBatch:
        lists = part["vector"].to_pylist()
        width = -(-max(map(len, lists)) // SEGMENTS[0]) * SEGMENTS[0]
        vectors = np.zeros((len(lists), width))
        for row, components in zip(vectors, lists):
            row[: len(components)] = components
        vectors = np.floor(vectors * scale)
        means, deviations = [], []
        for length in SEGMENTS:
            cut = vectors.reshape(len(lists), -1, length)
            mean = cut.mean(axis=2)
            means.append(mean.tobytes())
            deviations.append(np.linalg.norm(cut - mean[:, :, None], axis=2).tobytes())
        columns = [[part[name].to_pylist()] for name in ("id", "label", "goals")] + [[vectors.tobytes()], [means], [deviations]]
        kinds = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.list_(pa.int64())), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.binary())]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["ids", "labels", "goals", "vectors", "means", "deviations"])

    def blocks(batches):
        held, count = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                piece = batch.slice(at, rows)
                if count + piece.num_rows > rows:
                    yield block(pa.Table.from_batches(held))
                    held, count = [], 0
                held, count = [*held, piece], count + piece.num_rows
        if count:
            yield block(pa.Table.from_batches(held))

    return blocks


class Block:
    """Ids, labels, goals, vectors and summaries of a packed block, without its first ``side`` letters."""

    def __init__(self, row: dict, side: str):
        self.ids, self.labels = (np.array(row[side + name], np.int64) for name in ("ids", "labels"))
        self.goals = row[side + "goals"]
        self.vectors, *summaries = (
            np.frombuffer(data).reshape(len(self.ids), -1) for data in (row[side + "vectors"], *row[side + "means"], *row[side + "deviations"])
        )
        self.means, self.deviations = summaries[: len(SEGMENTS)], summaries[len(SEGMENTS) :]
        self.largest = np.abs(self.vectors).max(initial=0)


def scores(vectors: np.ndarray, anchor: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products of whole numbers, at most the largest of 64 bits."""
    if largest * len(anchor) < 1 << 53:
        return (vectors @ anchor).astype(np.int64)
    exact = [sum(int(a) * int(b) for a, b in zip(row, anchor)) for row in vectors]
    return np.array([max(-LARGEST, min(LARGEST, s)) for s in exact], np.int64)


def best(rows: Block, anchors: Block, one: int, allowed: np.ndarray, ranges: list, count: int) -> list:
    """For each range of scores, the ``count`` best allowed rows in it: places in ``rows`` and scores."""
    width = min(rows.vectors.shape[1], anchors.vectors.shape[1])
    left = np.flatnonzero(allowed)
    for length, means, deviations, mean, deviation in zip(SEGMENTS, rows.means, rows.deviations, anchors.means, anchors.deviations):
        segments = width // length
        middle = means[left, :segments] @ (mean[one, :segments] * length)
        spread = deviations[left, :segments] @ deviation[one, :segments]
        spread += ROUNDING * (np.abs(means[left, :segments]) @ np.abs(mean[one, :segments] * length) + spread)
        lower, upper = middle - spread, middle + spread
        keep = np.zeros(len(left), bool)
        for low, high in ranges:
            possible = (upper >= low) & (lower <= high)
            sure = lower[(lower >= low) & (upper <= high)]
            if len(sure) >= count:
                possible &= upper >= np.partition(sure, -count)[-count]
            keep |= possible
        left = left[keep]
    found = scores(rows.vectors[left, :width], anchors.vectors[one, :width], rows.largest * anchors.largest)
    chosen = []
    for low, high in ranges:
        inside = np.flatnonzero((found >= low) & (found <= high))
        inside = inside[np.lexsort((rows.ids[left[inside]], -found[inside]))[:count]]
        chosen.append((left[inside], found[inside]))
    return chosen


def _partners(count: int, least: int, most: int):
    """The best rows of the anchor's label or, where the anchor has goals, of other labels near each goal.

    A goal is the score of a positive; near it is from ``least`` to ``most`` hundredths.
    """

    def found(batches):
        for batch in batches:
            for row in batch.to_pylist():
                rows, anchors, out = Block(row, ""), Block(row, "_"), []
                for one, (anchor, label, goals) in enumerate(zip(anchors.ids, anchors.labels, anchors.goals)):
                    if goals:
                        allowed = (rows.labels != label) & (rows.ids != anchor)
                        ranges = [(-(-least * goal // 100), most * goal // 100) for goal in goals]
                    else:
                        allowed, ranges = (rows.labels == label) & (rows.ids != anchor), [(-LARGEST, LARGEST)]
                    for place, (at, score) in enumerate(best(rows, anchors, one, allowed, ranges, count)):
                        out.append((np.full(len(at), anchor), np.full(len(at), place, np.int32), rows.ids[at], score))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["anchor_id", "place", "partner_id", "score"])

    return found


def _ranked(found: DataFrame, count: int) -> DataFrame:
    """The best ``count`` partners of each anchor and place, with their ``rank`` from 1."""
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "partner_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame, anchor: Column, id_column: str = "vec_id", vector: str = "embedding", label: str = "label",
    scale: float = 256.0, count: int = 5, least: int = 80, most: int = 100,
) -> DataFrame:
    """The best negatives close to each of the best positives of every anchor.

    A score is the inner product of components multiplied by ``scale`` and
    rounded down. Rows for which ``anchor`` holds are anchors. Their positives
    are the ``count`` other rows of their label with the highest scores, ties by
    the smaller id; each positive gets the ``count`` best rows of other labels
    that score from ``least`` to ``most`` hundredths of it.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score``, ``negative_score``. Rows without an id, a label or a
    vector, or with a null or non-finite component, take no part. Shorter
    vectors count as filled up with zeros. Ids and labels are whole numbers;
    repeated rows take places of their own, but an id is an anchor only once.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = rows.where(rows[id_column].isNotNull() & rows[label].isNotNull() & rows[vector].isNotNull() & finite)
    columns = [rows[id_column].cast("long").alias("id"), rows[label].cast("long").alias("label"), rows[vector].cast("array<double>").alias("vector")]
    anchors = whole.where(anchor).select(*columns).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("_a")).select("id", "_a.*")
    packed = staged(whole.select(*columns, F.array().cast("array<long>").alias("goals")).mapInArrow(_packer(scale, ROWS_AT_ONCE), PACKED), "vector-blocks")

    def partners(asked: DataFrame) -> DataFrame:
        asked = staged(asked.mapInArrow(_packer(scale, ANCHORS_AT_ONCE), PACKED), "anchor-blocks")
        # Every block of rows meets every block of anchors.
        met = packed.join(asked.select([F.col(c).alias(f"_{c}") for c in asked.columns]))
        return _ranked(met.mapInArrow(_partners(count, least, most), FOUND), count)

    positives = staged(partners(anchors.withColumn("goals", F.array().cast("array<long>"))), "positives")
    goals = positives.groupBy("anchor_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"]).alias("goals"))
    negatives = partners(anchors.join(goals, anchors["id"] == goals["anchor_id"]).select("id", "label", "vector", "goals"))
    of_place = positives.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("partner_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(of_place, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("partner_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


ship_by_value(__name__)
