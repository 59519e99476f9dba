"""Documents whose sets of word shingles are similar, by a join on adaptive prefixes.

The shingles of a document are put in one order for all, rare ones first. Two
sets that overlap enough then share a shingle near the start of both, so only
the first few shingles, the prefix, are joined. A prefix that is longer by
``k - 1`` shingles has ``k`` of them in common with that of every partner. How
many documents hold a document's first shingles is known by estimate; the more
candidates that predicts, the longer its prefix gets, and the more shingles a
candidate must share with it before the full sets are compared.

Groups of alike documents are joined in two steps, so that they never meet pair
by pair. For each shingle its *head*, the document in which fewest shingles are
rarer, is compared with the others: the original with its edited copies, say.
Then only documents that are still in different groups are joined with each
other. All candidates are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairprep.llm.word_keys import shingle_sets
from pairprep.operators.graph import connected_components
from pairprep.shipping import ship_by_value
from pairprep.workspace import staged

#: Counters that estimate how many documents hold a shingle, and how many of them one row carries.
SLOT_BITS, PART_BITS = 22, 16
#: The most shingles that a candidate must share before the sets are compared.
MOST_SHARED = 16


def _least_overlap(size, linked: int):
    """The fewest shingles that a set of ``size`` has in common with a linked one."""
    return -(-linked * size // 100)


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _slot_counter(length: int):
    def counts(batches):
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for found in shingle_sets(batch["text"], length):
                np.add.at(total, _slots(found), 1)
        for number, part in enumerate(total.reshape(-1, 1 << PART_BITS)):
            if part.any():
                data = np.minimum(part, 0xFFFFFFFF).astype(np.uint32).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([data])], ["part", "counts"])

    return counts


def _summed(key: tuple[pa.Scalar, ...], parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << PART_BITS, np.uint64)
    for batch in parts:
        for data in batch["counts"]:
            total += np.frombuffer(data.as_buffer(), np.uint32)
    total = np.minimum(total, 0xFFFFFFFF)
    weights = np.frexp(total.astype(np.float32))[1].astype(np.uint8).tobytes()
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([weights]), pa.array([int(total.sum())])], ["part", "weights", "held"])


def holders(docs: DataFrame, length: int) -> tuple[np.ndarray, float]:
    """About how many documents hold the shingles of each slot, as powers of two, and their mean.

    One byte a slot, whatever the corpus.
    """
    parts = docs.select("text").mapInArrow(_slot_counter(length), "part int, counts binary").groupBy("part").applyInArrow(_summed, "part int, weights binary, held long")
    weights, held = np.zeros((1 << SLOT_BITS - PART_BITS, 1 << PART_BITS), np.uint8), 0
    for row in parts.collect():
        weights[row.part] = np.frombuffer(row.weights, np.uint8)
        held += row.held
    return weights.ravel(), held / weights.size


def _describer(sent, length: int, linked: int):
    """Size and digest of each text's set, its prefix in order, and how much of it partners share."""

    def described(texts: pa.Array) -> pa.Array:
        sizes, same, prefixes, shared = [], [], [], []
        weights, level = sent.value
        for found in shingle_sets(texts, length):
            weight = weights[_slots(found)]
            order = np.lexsort((found, weight))
            first = len(found) - _least_overlap(len(found), linked) + 1 if len(found) else 0
            # One more for every doubling of the candidates.
            candidates = np.maximum(2.0 ** weight[order[:first]] - level, 0).sum()
            need = min(1 + int(np.log2(1 + candidates)), MOST_SHARED, max(1, len(found) - first + 1))
            sizes.append(len(found))
            same.append(xxhash.xxh3_128_hexdigest(found.tobytes()))
            prefixes.append(found[order[: first + need - 1]].view(np.int64))
            shared.append(need)
        lists = pa.array(prefixes, pa.list_(pa.int64()))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(same), lists, pa.array(shared, pa.int32())], ["size", "same", "prefix", "shared"])

    return described


def _linked_texts(length: int, linked: int):
    def answers(ones: pa.Array, others: pa.Array) -> pa.Array:
        @lru_cache(64)
        def found(text):
            return next(shingle_sets(pa.array([text]), length))

        sizes = []
        for one, other in zip(ones, others):
            a, b = found(one.as_py()), found(other.as_py())
            both = len(np.intersect1d(a, b, assume_unique=True))
            sizes.append(100 * both >= linked * (len(a) + len(b) - both))
        return pa.array(sizes, pa.bool_())

    return answers


def _possible(size: str, place: str, other_size: str, other_place: str, linked: int) -> Column:
    """Whether two sets that share no shingle before these places can still overlap enough."""
    overlap = F.least(F.col(size) - F.col(place), F.col(other_size) - F.col(other_place))
    return (100 + linked) * overlap >= linked * (F.col(size) + F.col(other_size))


def _with_both(pairs: DataFrame, values: DataFrame, *columns: str) -> DataFrame:
    for end in "ab":
        pairs = pairs.join(values.select(F.col("id").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in columns]).hint("merge"), end)
    return pairs


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = 4, linked: int = 85) -> DataFrame:
    """Every document with the group of documents that links lead to.

    Two documents are linked if their sets of ``length``-word shingles have
    ``linked`` hundredths of their union in common. Columns: the id,
    ``n_shingles`` and ``component_id`` (the smallest id that links lead to, itself
    included). A-Z count as a-z. A text of fewer words is one shingle; one
    without words, or null, is linked with nothing. Rows of equal id belong
    together; rows without an id stay by themselves.
    """
    spark = docs.sparkSession
    docs = docs.select(docs[id_column].alias("id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    # By powers of two: within one, the order is that of the keys.
    weights, mean = holders(docs, length)
    level = 2 * mean + 2  # what a slot holds by chance
    sent = spark.sparkContext.broadcast((weights, level))
    kind = "struct<size:long,same:string,prefix:array<long>,shared:int>"
    described = staged(docs.select("id", F.arrow_udf(_describer(sent, length, linked), kind)("text").alias("_d")).select("id", "_d.*"), "prefixes")
    of_set = described.where("size > 0 and id is not null").groupBy("same").agg(F.min("id").alias("id"))
    nodes = described.select("id", "size", "prefix", "shared", "same").join(of_set.hint("merge"), ["id", "same"]).dropDuplicates(["id", "same"])
    nodes = staged(nodes.drop("same"), "sets")

    first = F.slice("prefix", 1, F.size("prefix") - F.col("shared") + 1)
    places = nodes.select("id", "size", F.posexplode(first).alias("place", "shingle"))
    heads = places.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("place", "id", "size")).alias("h")).where("n > 1")
    held = staged(places.join(heads.select("shingle", F.col("h.place").alias("head_place"), F.col("h.id").alias("head"), F.col("h.size").alias("head_size")), "shingle"), "held")

    def links(pairs: DataFrame) -> DataFrame:
        """The pairs ``a``, ``b`` whose prefixes share enough and whose sets are linked."""
        near = _with_both(pairs.distinct(), nodes, "prefix", "shared")
        enough = F.size(F.array_intersect("prefix_a", "prefix_b")) >= F.least("shared_a", "shared_b")
        near = staged(near.where(enough).select("a", "b"), "candidates")
        ends = near.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        texts = docs.join(ends.hint("merge"), "id", "left_semi").dropDuplicates(["id"])
        both = _with_both(near, texts, "text")
        alike = both.where(F.arrow_udf(_linked_texts(length, linked), "boolean")("text_a", "text_b"))
        return staged(alike.select(F.col("a").alias("src"), F.col("b").alias("dst")), "links")

    with_head = held.where("id != head").where(_possible("size", "place", "head_size", "head_place", linked))
    found = links(with_head.select(F.least("id", "head").alias("a"), F.greatest("id", "head").alias("b")))
    groups = connected_components(nodes.select("id"), found)
    # Shingles whose holders are still in several groups.
    grouped = held.select("shingle", "id", "size", "place").join(groups, "id")
    apart = grouped.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    grouped = staged(grouped.join(apart.select("shingle"), "shingle"), "apart")
    others = grouped.select("shingle", *[F.col(c).alias(f"_{c}") for c in ("id", "size", "place", "component")])
    met = grouped.join(others, "shingle").where("id < _id and component != _component").where(_possible("size", "place", "_size", "_place", linked))
    more = links(met.select(F.col("id").alias("a"), F.col("_id").alias("b")))
    groups = connected_components(nodes.select("id"), found.unionByName(more))

    of_same = of_set.join(groups, "id").select("same", "component")
    component = F.when((F.col("size") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id"))
    return described.join(of_same, "same", "left").select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"), component.alias("component_id"))


ship_by_value(__name__)
