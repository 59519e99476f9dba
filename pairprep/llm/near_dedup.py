"""Near-duplicate documents: MinHash signatures in an LSH forest, confirmed on the full texts.

A document is the set of its five-word shingles. Its signature holds 128
minima, dealt to 16 trees of 8. A tree is nothing but all signatures in sorted
order: documents that share a long prefix there are likely alike and stand
together. Each document is a candidate with its nearest neighbours that share
at least two values. Where few documents share these, that covers them all;
in crowded regions the neighbours are those with the longest common prefix, so
the depth adapts to the region. The orders are range-partitioned, so no group
of documents, however large, meets in one task.

A true pair of similarity 0.75 shares two values in at least one of the trees
in all but two of a million cases. The last four bits of all 128 minima travel
with a document through the orders, so that neighbours that agree in under 57.5
of 100 places (five standard deviations below what 0.75 gives) are dropped there.
Documents with equal sets are one node, and the first links are followed
before the rest is compared, so that only candidates which could still join
two groups need the full texts.

In a crowded region a document's only link may lead beyond its neighbours, as
when many edited copies resemble their original but not each other. So where
more documents share two values than the neighbours cover, and they are not
all in one group yet, they are joined exactly, by the shingles that are rare in both.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairprep.llm.similar_sets import similar_documents
from pairprep.operators.graph import connected_components
from pairprep.shipping import ship_by_value
from pairprep.workspace import staged

WORDS = 5
#: Similarity of a link, in hundredths.
LINKED = 75
TREES, DEPTH = 16, 8
#: Values two neighbours must share, how far neighbours reach, and how far among equal signatures.
SHARED, REACH, REACH_EQUAL = 2, 4, 2
#: Share of equal four-bit values below which neighbours are no candidates; one in 16 is equal by chance.
PLAUSIBLE = 0.575
#: Shingles hashed at once.
BLOCK = 20_000

_random = np.random.default_rng(20_011)
FACTORS = _random.integers(0, 1 << 31, TREES * DEPTH, np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = _random.integers(0, 1 << 32, TREES * DEPTH, np.uint32)


def shingles(text: str) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles; A-Z count as a-z."""
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = np.zeros(len(words) - WORDS + 1, np.uint64)
    for k in range(WORDS):
        mixed = (mixed ^ hashes[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def signature(found: np.ndarray) -> np.ndarray:
    low = np.full(TREES * DEPTH, 0xFFFFFFFF, np.uint32)
    short = (found >> np.uint64(16)).astype(np.uint32)
    for at in range(0, len(short), BLOCK):
        low = np.minimum(low, (short[at : at + BLOCK, None] * FACTORS + OFFSETS).min(axis=0))
    return low


def _described(texts: pa.Array) -> pa.Array:
    sizes, same, signatures, shorts = [], [], [], []
    for text in texts:
        found = shingles(text.as_py())
        sizes.append(len(found))
        same.append(xxhash.xxh3_128_hexdigest(found.tobytes()))
        minima = signature(found)
        signatures.append(minima.astype(">u4").tobytes())
        shorts.append(((minima[::2] & 15) << 4 | minima[1::2] & 15).astype(np.uint8).tobytes())
    columns = [pa.array(sizes, pa.int64()), pa.array(same), pa.array(signatures, pa.binary()), pa.array(shorts, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["size", "same", "signature", "short"])


def _linked(ones: pa.Array, others: pa.Array) -> pa.Array:
    answers, remembered = [], lru_cache(256)(shingles)
    for one, other in zip(ones, others):
        a, b = remembered(one.as_py()), remembered(other.as_py())
        both = len(np.intersect1d(a, b, assume_unique=True))
        answers.append(100 * both >= LINKED * (len(a) + len(b) - both))
    return pa.array(answers, pa.bool_())


PLACED = ["tree", "key", "id", "short"]
FOUND = [*PLACED, "a", "b", "agreement"]


def _neighbours(batches):
    """Candidates ``a`` and ``b`` in a sorted stretch of the trees; its first and last rows also come back as they are."""
    carried, head = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        now = pa.Table.from_batches([batch]).combine_chunks()
        new = now.num_rows
        if head < REACH:
            yield from _edges(now.slice(0, REACH - head))
            head += min(new, REACH - head)
        rows = pa.concat_tables([carried, now]).combine_chunks() if carried is not None else now
        tree, ids = rows["tree"].to_numpy(), rows["id"].to_numpy()
        keys = np.frombuffer(b"".join(rows["key"].to_pylist()), np.uint32).reshape(-1, DEPTH)
        shorts = np.frombuffer(b"".join(rows["short"].to_pylist()), np.uint8).reshape(len(ids), -1)
        for reach in range(1, min(REACH, len(ids) - 1) + 1):
            later = np.arange(max(reach, len(ids) - new), len(ids))
            equal = keys[later] == keys[later - reach]
            alike = equal[:, :SHARED].all(axis=1) & (tree[later] == tree[later - reach])
            if reach > REACH_EQUAL:
                alike &= ~equal.all(axis=1)
            later = later[alike]
            differ = shorts[later] ^ shorts[later - reach]
            agreement = ((differ & 0xF0 == 0).sum(axis=1) + (differ & 0x0F == 0).sum(axis=1)) / (TREES * DEPTH)
            later, agreement = later[agreement >= PLAUSIBLE], agreement[agreement >= PLAUSIBLE]
            low, high = np.sort([ids[later], ids[later - reach]], axis=0)
            nothing = [pa.nulls(len(low), kind) for kind in (pa.int32(), pa.binary(), pa.int64(), pa.binary())]
            yield pa.RecordBatch.from_arrays([*nothing, pa.array(low), pa.array(high), pa.array(agreement)], FOUND)
        carried = rows.slice(max(0, len(ids) - REACH))
    if carried is not None:
        yield from _edges(carried)


def _edges(rows: pa.Table):
    for batch in rows.combine_chunks().to_batches():
        nothing = [pa.nulls(batch.num_rows, kind) for kind in (pa.int64(), pa.int64(), pa.float64())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *nothing], FOUND)


def candidates(nodes: DataFrame) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of neighbours in any tree, with their ``agreement``, from ``id``, ``signature`` and ``short``."""
    schema = "tree int, key binary, id long, short binary, a long, b long, agreement double"
    stretches = _places(nodes, "id", "short").repartitionByRange("tree", "key", "id").sortWithinPartitions("tree", "key", "id").mapInArrow(_neighbours, schema)
    found = staged(stretches, "neighbours")
    # Neighbours that a partition's end separates meet among the first and last rows of all partitions.
    ends = found.where("a is null").select(*PLACED).distinct()
    across = ends.repartition("tree").sortWithinPartitions("tree", "key", "id").mapInArrow(_neighbours, schema)
    return found.unionByName(across).where("a < b").select("a", "b", "agreement").distinct()


def _places(nodes: DataFrame, *columns: str) -> DataFrame:
    """Each node's place in every tree, with ``columns`` of it."""
    width = 4 * DEPTH
    places = [F.struct(F.lit(t).alias("tree"), F.substring("signature", t * width + 1, width).alias("key")) for t in range(TREES)]
    return nodes.select(*columns, F.explode(F.array(*places)).alias("_p")).select("_p.tree", "_p.key", *columns)


def crowded(nodes: DataFrame) -> DataFrame:
    """Ids of the nodes that share values with more others than neighbours cover, not all in one group.

    ``nodes`` holds ``id``, ``signature`` and ``component``.
    """
    start = F.substring("key", 1, 4 * SHARED).alias("start")
    ends = [F.min("component").alias("low"), F.max("component").alias("high")]
    keys = _places(nodes, "component").groupBy("tree", "key").agg(F.count(F.lit(1)).alias("equal"), *ends)
    regions = keys.groupBy("tree", start).agg(F.sum("equal").alias("documents"), F.max("equal").alias("equal"), F.min("low").alias("low"), F.max("high").alias("high"))
    regions = regions.where((F.col("documents") > REACH + 1) | (F.col("equal") > REACH_EQUAL + 1)).where("low < high")
    return _places(nodes, "id").select("tree", start, "id").join(regions, ["tree", "start"], "left_semi").select("id").distinct()


def _joined(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """The pairs with ``column`` of both ends, as ``<column>_a`` and ``<column>_b``."""
    for end in "ab":
        pairs = pairs.join(values.hint("merge").select(F.col("id").alias(end), F.col(column).alias(f"{column}_{end}")), end)
    return pairs


def near_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its group of near copies.

    Two documents are linked if their shingle sets overlap by at least 0.75
    of their union. Columns: the id, ``n_shingles``, ``component_id`` (the
    smallest id that links lead to, itself included) and ``kept`` (whether
    that is its own). A text of fewer than five words is one shingle; one
    without words, or null, is linked with nothing. Rows of equal id belong
    together; rows without an id stay by themselves.
    """
    content = F.coalesce(docs[text], F.lit(""))
    described = staged(docs.select(docs[id_column].alias("id"), F.arrow_udf(_described, "struct<size:long,same:string,signature:binary,short:binary>")(content).alias("_d")).select("id", "_d.*"), "signatures")
    full = described.where("size > 0 and id is not null")
    nodes = staged(full.groupBy("same").agg(F.min("id").alias("id"), F.first("signature").alias("signature"), F.first("short").alias("short")), "nodes")
    pairs = staged(candidates(nodes), "candidates")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = docs.select(docs[id_column].alias("id"), content.alias("text")).join(ends.hint("merge"), "id", "left_semi")
    texts = staged(texts.dropDuplicates(["id"]), "compared")

    def confirmed(chosen: DataFrame) -> DataFrame:
        both = _joined(chosen, texts, "text")
        return staged(both.where(F.arrow_udf(_linked, "boolean")("text_a", "text_b")).select("src", "dst"), "links")

    # The likeliest partner of each document first, then whatever could still join two groups.
    partner = F.struct("agreement", F.struct("a", "b").alias("pair"))
    best = pairs.select(F.explode(F.array("a", "b")).alias("id"), partner.alias("p")).groupBy("id").agg(F.max("p").alias("p"))
    likeliest = best.select("p.pair.*").distinct()
    first = confirmed(likeliest.select("a", "b", F.col("a").alias("src"), F.col("b").alias("dst")))
    groups = staged(connected_components(ends, first), "groups")
    between = _joined(pairs.select("a", "b").join(likeliest, ["a", "b"], "left_anti"), groups, "component")
    between = between.withColumnsRenamed({"component_a": "src", "component_b": "dst"}).where("src != dst")
    joined = connected_components(groups.select(F.col("component").alias("id")), confirmed(between))
    of_group = joined.select(F.col("id").alias("group"), "component")
    of_node = groups.withColumnRenamed("component", "group").join(of_group, "group").select("id", "component")
    grouped = staged(nodes.join(of_node, "id", "left").withColumn("component", F.coalesce("component", "id")), "grouped")

    # What is still apart in crowded regions.
    sets = docs.select(docs[id_column].alias("id"), content.alias("text")).join(crowded(grouped).hint("merge"), "id", "left_semi")
    sets = staged(sets.dropDuplicates(["id"]), "crowded")
    met = similar_documents(sets, "id", "text", WORDS, LINKED).where("id != component_id").select(F.col("id").alias("a"), F.col("component_id").alias("b"))
    beyond = _joined(met, grouped, "component").select(F.col("component_a").alias("src"), F.col("component_b").alias("dst"))
    beyond = staged(beyond.where("src != dst").distinct(), "joining")
    of_component = connected_components(beyond.select(F.col("src").alias("id")), beyond).select(F.col("id").alias("component"), F.col("component").alias("joined"))
    of_set = grouped.join(of_component, "component", "left").select("same", F.coalesce("joined", "component").alias("component"))
    together = described.join(of_set, "same", "left")
    component = F.when((F.col("size") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id"))
    return together.select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one of each group of near copies, all columns as they were."""
    dropped = near_copies(docs, id_column, text).where("not kept").select(F.col(id_column).alias("_dropped")).distinct()
    return docs.join(dropped, docs[id_column] == dropped["_dropped"], "left_anti")


ship_by_value(__name__)
