"""Phrases whose words stand together more often than by chance, by dynamic itemset counting.

The texts are dealt to shards, which are scanned in a circle. The first scan
counts single words. As soon as both shorter phrases inside a longer one (all
but its last word, all but its first) have been seen often enough, the longer
one is counted too, from the next shard on, until it has met every shard once.
So all lengths are counted in the same scans, and no phrase is counted whose
parts are rare.

What has been seen often enough is held as one byte for each of 2^24 slots of
keys, so it has the same size for every corpus. Phrases that share a slot may be
counted without need, never missed: each is counted over one full circle or not
at all. Words and phrases are counted by 64-bit keys of their language and
words. The wording of those that stay is read in a last scan, first from an
eighth of the texts, where most of them occur, and then from more.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairprep.llm.word_keys import longer, mixed, word_keys
from pairprep.shipping import ship_by_value
from pairprep.workspace import discard, new_folder, staged

#: Bytes of text of a language whose phrases are counted at once.
BLOCK_BYTES = 1 << 20
SLOT_BITS = 24
NEVER = 255
#: Occurrences combined before they are sent on.
COMBINED = 4_000_000
#: Slices of the texts, and the first slice of each part that is searched for wordings.
SLICES, PARTS = 8, (0, 1, 3)

SPACES, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
_kinds = np.zeros(256, np.uint8)
_kinds[list(SPACES)], _kinds[list(BREAKS)] = 1, 2


def _blocks(batches):
    """Texts of one language in lower case, joined until they fill a block."""
    for batch in batches:
        held: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            encoded = text.as_buffer().to_pybytes().lower()
            held.setdefault(lang, []).append(encoded)
            sizes[lang] = sizes.get(lang, 0) + len(encoded)
            if sizes[lang] >= BLOCK_BYTES:
                yield lang, b"\n".join(held.pop(lang))
                del sizes[lang]
        for lang, texts in held.items():
            yield lang, b"\n".join(texts)


def _phrases(batches, longest: int):
    """For each block: its language, text, word starts and ends, and the keys of all phrases by length.

    ``keys[n][i]`` belongs to the ``n`` words from word ``i`` on, and
    ``whole[n]`` lists the ``i`` whose ``n`` words lie in one piece.
    """
    for lang, text in _blocks(batches):
        starts, ends, words = word_keys(text, _kinds)
        pieces = np.cumsum(_kinds[np.frombuffer(text, np.uint8)] == 2)[starts]
        keys = {1: mixed(words ^ np.uint64(xxhash.xxh3_64_intdigest(lang)))}
        whole = {1: np.arange(len(words))}
        for n in range(2, longest + 1):
            count = max(0, len(words) - n + 1)
            keys[n] = longer(keys[n - 1][:count], keys[1][n - 1 : n - 1 + count])
            whole[n] = np.flatnonzero(pieces[:count] == pieces[n - 1 : n - 1 + count])
        yield lang, text, starts, ends, keys, whole


def _slots(keys: np.ndarray) -> np.ndarray:
    return keys >> np.uint64(64 - SLOT_BITS)


def _counter(reached, step: int, shards: int, longest: int):
    """Counts, in one shard, of the phrases whose turn it is.

    ``reached.value[n]`` holds the step after which phrases of ``n`` words
    were frequent; a longer phrase is counted in the ``shards`` steps after both
    its parts were.
    """

    def combined(keys: dict) -> pa.RecordBatch:
        columns = [[], [], [], []]
        for (n, since), parts in keys.items():
            found, times = np.unique(np.concatenate(parts), return_counts=True)
            for column, values in zip(columns, (np.full(len(found), n), found.view(np.int64), np.full(len(found), since), times)):
                column.append(values)
        whole = [pa.array(np.concatenate(c) if c else np.empty(0, np.int64), pa.int64()) for c in columns]
        return pa.RecordBatch.from_arrays(whole, ["n_words", "key", "since", "times"])

    def counts(batches):
        waiting, held = {}, 0
        for *_, keys, whole in _phrases(batches, longest):
            for n, at in whole.items():
                if n == 1:
                    turns = {-1: at} if step < shards else {}
                else:
                    after = reached.value[n - 1][_slots(keys[n - 1])]
                    since = np.maximum(after[at], after[at + 1])
                    turns = {s: at[since == s] for s in range(max(0, step - shards), step)}
                for since, chosen in turns.items():
                    if len(chosen):
                        waiting.setdefault((n, since), []).append(keys[n][chosen])
                        held += len(chosen)
            if held >= COMBINED:
                yield combined(waiting)
                waiting, held = {}, 0
        yield combined(waiting)

    return counts


def _spelling(wanted, longest: int):
    """The wording of wanted phrases with the keys of their parts, and the number of words of each language."""

    def spelled(batches):
        totals: dict[str, int] = {}
        known: set = set()
        for lang, text, starts, ends, keys, whole in _phrases(batches, longest):
            totals[lang] = totals.get(lang, 0) + len(starts)
            if len(known) > COMBINED // 8:
                known.clear()
            for n in range(2, longest + 1):
                at = whole[n][wanted.value[n][_slots(keys[n][whole[n]])]]
                found, first = np.unique(keys[n][at], return_index=True)
                new = np.fromiter((k not in known for k in found.tolist()), bool, len(found))
                known.update(found[new].tolist())
                at, found = at[first[new]], found[new]
                wording = [b" ".join(text[starts[j] : ends[j]] for j in range(i, i + n)).decode() for i in at.tolist()]
                offsets = np.arange(len(at) + 1, dtype=np.int32) * (n - 1)
                firsts = np.stack([keys[k][at] for k in range(1, n)], 1).ravel()
                rests = np.stack([keys[n - k][at + k] for k in range(1, n)], 1).ravel()
                lists = [pa.ListArray.from_arrays(offsets, part.view(np.int64)) for part in (firsts, rests)]
                columns = [pa.array([lang] * len(at), pa.string()), pa.array(np.full(len(at), n)), pa.array(found.view(np.int64)), pa.array(wording, pa.string()), *lists, pa.nulls(len(at), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, SPELLED)
        rows = [{"lang": lang, "n_words": 0, "total": total} for lang, total in totals.items()]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(SPELLED, kinds))))

    return spelled


SPELLED = ["lang", "n_words", "key", "phrase", "firsts", "rests", "total"]


def _occupied(frequent: DataFrame, longest: int) -> np.ndarray:
    """Which slots the keys of each length fill: a bit for each, whatever the number of rows."""
    slot = F.shiftrightunsigned("key", 64 - SLOT_BITS) + 1
    bits = frequent.groupBy("n_words", F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    filled = np.zeros((longest + 1, 1 << SLOT_BITS), bool)
    for row in bits.collect():
        found = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
        filled[row.n_words, (row.bucket - 1) * len(found) : row.bucket * len(found)] = found
    return filled


def frequent_phrases(texts: DataFrame, longest: int, least: int, shards: int) -> DataFrame:
    """``n_words``, ``key`` and ``times`` of all words and phrases that occur ``least`` times or more.

    ``texts`` holds ``lang``, ``text`` and ``slice``.
    """
    spark = texts.sparkSession
    reached = np.full((longest, 1 << SLOT_BITS), NEVER, np.uint8)
    step, latest, finished, unfinished, before = 0, -1, [], None, None
    while step <= latest + shards:
        sent = spark.sparkContext.broadcast(reached)
        seen = texts.where(F.col("slice") % shards == step % shards).select("lang", "text")
        seen = seen.mapInArrow(_counter(sent, step, shards, longest), "n_words long, key long, since long, times long")
        seen = seen if unfinished is None else seen.unionByName(unfinished)
        counted = staged(seen.groupBy("n_words", "key", "since").agg(F.sum("times").alias("times")), "phrase-counts")
        sent.destroy()
        if before is not None:
            discard(before)
        frequent, full_circle = F.col("times") >= least, F.col("since") + shards <= step
        finished.append(staged(counted.where(full_circle & frequent).select("n_words", "key", "times"), "frequent-phrases"))
        before, unfinished = counted, counted.where(~full_circle)
        new = _occupied(counted.where(frequent & (F.col("n_words") < longest)), longest - 1) & (reached == NEVER)
        if new.any():
            reached[new], latest = step, step
        step += 1
    discard(before)
    return reduce(DataFrame.unionByName, finished)


def wordings(texts: DataFrame, phrases: DataFrame, longest: int) -> DataFrame:
    """One row for each phrase, with its wording and the keys of its parts, and the words of each language."""
    columns = "lang string, n_words long, key long, phrase string, firsts array<long>, rests array<long>, total long"
    found = []
    for begin, end in zip(PARTS, (*PARTS[1:], SLICES)):
        wanted = texts.sparkSession.sparkContext.broadcast(_occupied(phrases, longest))
        part = texts.where(F.col("slice").between(begin, end - 1)).select("lang", "text").mapInArrow(_spelling(wanted, longest), columns)
        once = [F.first(c).alias(c) for c in ("phrase", "firsts", "rests")]
        part = part.groupBy("lang", "n_words", "key").agg(*once, F.sum("total").alias("total")).join(phrases.select("key", F.lit(True).alias("wanted")), "key", "left")
        found.append(staged(part.where("wanted or n_words = 0").drop("wanted"), "wordings"))
        phrases = phrases.join(found[-1].select("key"), "key", "left_anti")
        wanted.destroy()
    return reduce(DataFrame.unionByName, found)


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000, shards: int = 2) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of every language whose words attract each other most.

    Texts are split at ``.,;:!?`` and line ends into pieces, and those at
    spaces and tabs into words; A-Z count as a-z. A phrase that occurs ``a``
    times, and whose parts before and after a cut occur ``l`` and ``r`` times,
    scores ``floor(1000000 * a * a / (l * r))`` at its weakest cut (the first
    of equal ones). Phrases of fewer than ``least`` occurrences are left out, as
    are those that occur inside one longer phrase in ``covered`` of 100 cases or more.

    Columns: ``lang``, ``rank`` from 1 (ties in score go by ``a``, then by the
    phrase's bytes), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``. A missing language is ``und``; a null or empty text
    has no words; repeated rows count each time; without rows the result is empty.
    """
    spark = docs.sparkSession
    part = F.pmod(F.monotonically_increasing_id(), F.lit(SLICES)).cast("int")
    texts = docs.select(F.coalesce(docs[lang].cast("string"), F.lit("und")).alias("lang"), docs[text].alias("text"), part.alias("slice")).where("text != ''")
    path = new_folder(spark, "phrase-slices")
    texts.write.partitionBy("slice").parquet(path)
    texts = spark.read.schema(texts.schema).parquet(path)

    counts = frequent_phrases(texts, longest, least, shards)
    spelled = wordings(texts, counts.where("n_words > 1"), longest)
    totals = spelled.where("n_words = 0").groupBy("lang").agg(F.sum("total").alias("n"))
    found = staged(spelled.where("n_words > 1").drop("total").join(counts.select("key", F.col("times").alias("a")), "key"), "phrases")

    inside = found.where("n_words > 2").select(F.explode(F.array(F.element_at("firsts", -1), F.element_at("rests", 1))).alias("key"), "a")
    inside = inside.groupBy("key").agg(F.max("a").alias("longer"))
    alone = found.join(inside, "key", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    cuts = alone.select("key", "a", F.posexplode(F.arrays_zip("firsts", "rests")).alias("cut", "part")).select("key", "a", "cut", "part.*")
    for side, part in (("l", "firsts"), ("r", "rests")):
        cuts = cuts.join(counts.select(F.col("key").alias(part), F.col("times").alias(side)), part)
    # Products of counts need up to 38 digits.
    score = F.expr("(1000000BD * cast(a as decimal(16,0)) * cast(a as decimal(16,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    weakest = cuts.withColumn("score", score).groupBy("key").agg(F.min(F.struct("score", "cut", "l", "r")).alias("w"))
    scored = alone.join(weakest, "key").select("lang", "phrase", "a", "w.l", "w.r", "w.score")
    # The best of each of 32 parts first, so that no task ranks all phrases of a language.
    order = F.desc("score"), F.desc("a"), "phrase"
    for part in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(32))], ["lang"]):
        ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*part).orderBy(*order))).where(F.col("rank") <= top)
        scored = ranked.drop("rank")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


ship_by_value(__name__)
