"""A class-based bigram language model (Brown et al.) trained on a corpus.

Every word belongs to a class. A text's probability is that of its classes,
each given the word before, times that of each word within its class:
``P(w | v) = P(class w | start class v) * P(w | class w)``.

Start classes come first: the most frequent words are sorted into classes one
by one, all other words together with those of equal ending. An exchange
algorithm moves these units from class to class as long as the training text
becomes likelier; the table of how often each unit follows each other has a
fixed size, while its counts cover all training texts.

Then every other word gets a class of its own. Spark counts the start classes
before each word, and in a few rounds all words move to the class that makes
these counts likeliest, after which the transitions are counted anew. Leaving
the start class costs as much as naming one of the classes, so a word seen
once or twice moves only for a good reason.

Counts and classes of single words stay in Spark. Words that make up a
millionth of all tokens are at most a million, and are broadcast; the rest are
joined. A word never seen has the start class of its ending, and a share of it
like a count of ``UNSEEN``.

A text's tokens are its words (A-Z count as a-z) and one end, so a null or
empty text has one token.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairprep.llm.word_keys import WHITE_SPACE, word_keys
from pairprep.shipping import Shared, ship_by_value
from pairprep.workspace import discard, staged

#: Words that are units of their own, groups of other words by ending, and classes (one more is the end's).
OWN_UNITS, ENDINGS, CLASSES = 1400, 599, 60
#: Added to the count of every word.
UNSEEN = 0.1
#: A word is broadcast if it makes up one in so many tokens.
FREQUENT = 1_000_000
#: Weight of a class's overall frequency in its transitions.
PRIOR = 5.0
SWEEPS = 8
#: Bytes of text whose words are numbered at once.
BLOCK_BYTES = 4 << 20
#: How often all words move to their likeliest class.
ROUNDS = 2

END = b""
PLACE = ["word", "place", "times"]
#: How many places there are.
PLACES = (CLASSES + 1) ** 2


def tokens(text: str) -> list[bytes]:
    return [*text.encode().lower().split(), END]


def ending(word: bytes) -> int:
    """The group of a word by its last letters and any mark behind them."""
    return zlib.crc32(word.rstrip(b".,;:!?")[-2:] + word[-1:]) % ENDINGS


def word_hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


@dataclass
class Block:
    """The tokens of some texts, in which each distinct word is held once; the first is the end."""

    words: list[bytes]
    token: np.ndarray  # which of the words each token is
    ends: np.ndarray  # where the end of each text stands

    def texts(self) -> Iterator[slice]:
        """The tokens of each text."""
        return map(slice, [0, *(self.ends[:-1] + 1).tolist()], (self.ends + 1).tolist())


def blocks(texts: pa.Array) -> Iterator[Block]:
    held, size = [], 0
    for text in texts:
        held.append(text.as_buffer().to_pybytes())
        size += len(held[-1])
        if size >= BLOCK_BYTES:
            yield _block(held)
            held, size = [], 0
    if held:
        yield _block(held)


def _block(texts: list[bytes]) -> Block:
    data = b"\n".join(texts).lower()
    starts, ends, keys = word_keys(data, WHITE_SPACE)
    word, distinct = pd.factorize(keys)
    first = np.empty(len(distinct), np.int64)
    first[word[::-1]] = np.arange(len(keys))[::-1]
    after = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts]))  # words up to each text's end
    words = [END, *map(data.__getitem__, map(slice, starts[first].tolist(), ends[first].tolist()))]
    return Block(words, np.insert(word + 1, after, 0), after + np.arange(len(texts)))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(word_hash, words), np.int64, len(words))


def _count_words(batches):
    for batch in batches:
        for block in blocks(batch.column(0)):
            seen = np.bincount(block.token, minlength=len(block.words))
            columns = [pa.array(word_hashes(block.words)), pa.array([*map(ending, block.words)], pa.int32()), pa.array(seen, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["word", "ending", "times"])


class Codes:
    """Numbers for words: the frequent ones' own, then one for each ending."""

    def __init__(self, frequent: np.ndarray):
        self.number = np.argsort(frequent)
        self.frequent = frequent[self.number]

    def of(self, words: list[bytes], hashes: np.ndarray | None = None) -> np.ndarray:
        """The words' numbers; those of endings are negative, as they index from the end."""
        hashes = word_hashes(words) if hashes is None else hashes
        at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        numbers = self.number[at]
        others = np.flatnonzero(self.frequent[at] != hashes)
        numbers[others] = [-1 - ending(words[k]) for k in others.tolist()]
        return numbers


@dataclass
class ClassModel:
    """What scoring needs; the arrays after ``codes`` are indexed by the words' numbers or by classes."""

    words: DataFrame  # word (hash), times and class of all words that are no units of their own
    total: int
    distinct: int
    codes: np.ndarray
    start_classes: np.ndarray  # what the next word's class depends on
    classes: np.ndarray
    log_times: np.ndarray  # log10(times + UNSEEN); not a number for the endings
    log_size: np.ndarray  # by class: log10 of what the counts in it add up to
    log_next: np.ndarray  # by start class and next class: log10 of the transition


def exchange(follows: np.ndarray, classes: int, sweeps: int = SWEEPS) -> np.ndarray:
    """A class from 1 on for every unit; the last unit, the end, keeps class 0.

    ``follows[u, v]`` counts how often v came after u. Units start in order
    of frequency, dealt round, and move one by one to where the likelihood
    gains most, until a sweep moves none or ``sweeps`` are done.
    """
    units = len(follows)
    times = follows.sum(axis=0)
    of = np.zeros(units, np.int64)
    of[np.argsort(-times[:-1], kind="stable")] = np.arange(units - 1) % classes + 1
    member = np.eye(classes + 1)[of]
    table = member.T @ follows @ member

    def part(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(sweeps):
        moved = 0
        for unit in np.flatnonzero(times[:-1] > 0):
            own = follows[unit, unit]
            after = np.bincount(of, follows[unit], classes + 1)
            before = np.bincount(of, follows[:, unit], classes + 1)
            home = of[unit]
            after[home] -= own
            before[home] -= own
            table[home] -= after
            table[:, home] -= before
            table[home, home] -= own
            kept, corner = part(table), np.diag(table)
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            gain = (part(table + after) - kept).sum(axis=1) + (part(table.T + before) - kept.T).sum(axis=1)
            gain += part(corner + after + before + own) + part(corner) - part(corner + after) - part(corner + before)
            gain -= part(rows + after.sum() + own) - part(rows) + part(columns + before.sum() + own) - part(columns)
            gain[0] = -np.inf
            best = int(np.argmax(gain))
            best = best if gain[best] > gain[home] + 1e-6 else int(home)
            table[best] += after
            table[:, best] += before
            table[best, best] += own
            moved += best != home
            of[unit] = best
        if not moved:
            break
    return of


def _count_pairs(shared, unit_of: np.ndarray, units: int):
    """How often units follow each other; a pair's number is ``first * units + second``."""

    def count(batches):
        follows = np.zeros(units * units, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                found = unit_of[shared.value.of(block.words)][block.token]
                np.add.at(follows, np.concatenate(([units - 1], found[:-1])) * units + found, 1)
        used = np.flatnonzero(follows)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(follows[used])], ["pair", "times"])

    return count


def _count_places(shared, start_classes: np.ndarray, own: int):
    """Where words occur that are no units of their own.

    A place is the start class of the word before and that of the word
    itself, as ``before * (CLASSES + 1) + itself``.
    """
    end = len(start_classes) - ENDINGS - 1

    def count(batches):
        for batch in batches:
            for block in blocks(batch.column(0)):
                hashes = word_hashes(block.words)
                numbers = shared.value.of(block.words, hashes)
                other = (numbers < 0) | (numbers >= own) & (numbers < end)
                found = block.token * PLACES + _places(start_classes[numbers][block.token])
                found, times = np.unique(found[other[block.token]], return_counts=True)
                word, place = np.divmod(found, PLACES)
                yield pa.RecordBatch.from_arrays([pa.array(hashes[word]), pa.array(place, pa.int32()), pa.array(times, pa.int64())], PLACE)

    return count


def _places(own: np.ndarray) -> np.ndarray:
    """The places of the tokens of whole texts, by their start classes; the first follows an end."""
    return np.append(0, own[:-1]) * (CLASSES + 1) + own


def _one_row_a_word(batches):
    """Words with all their places, from single places in order of the words; a word has as many as there are classes."""
    rest = None
    for batch in batches:
        rest = pa.table([*batch.columns], PLACE) if rest is None else pa.concat_tables([rest, pa.table([*batch.columns], PLACE)])
        last = np.searchsorted(rest["word"].to_numpy(), rest["word"][-1].as_py())
        if last:
            yield _gathered(rest.slice(0, last))
            rest = rest.slice(last)
    if rest is not None:
        yield _gathered(rest)


def _gathered(rows: pa.Table) -> pa.RecordBatch:
    word, place, times = (rows[c].combine_chunks() for c in PLACE)
    starts = np.append(0, np.flatnonzero(np.diff(word.to_numpy())) + 1)
    places = pa.ListArray.from_arrays(pa.array(np.append(starts, len(word)), pa.int32()), pa.StructArray.from_arrays([place, times], PLACE[1:]))
    return pa.RecordBatch.from_arrays([word.take(pa.array(starts)), pa.array(np.add.reduceat(times.to_numpy(), starts)), places], ["word", "times", "places"])


def _likeliest(places: pa.Array, log_share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class in which each word's places are likeliest, and its counts by the start class before it."""
    word = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy(zero_copy_only=False))
    place, times = (part.to_numpy(zero_copy_only=False) for part in places.flatten().flatten())
    before, start = np.divmod(place, CLASSES + 1)
    counts = np.bincount(word * (CLASSES + 1) + before, times, len(places) * (CLASSES + 1)).reshape(-1, CLASSES + 1)
    likely = counts @ log_share
    starts = np.zeros(len(places), np.int64)
    starts[word] = start
    likely[np.arange(len(places)), starts] += np.log10(CLASSES)
    likely[:, 0] = -np.inf
    return likely.round(6).argmax(axis=1), counts


def _count_transitions(log_share: np.ndarray):
    """Transitions into the likeliest classes of the words, and how many words each class has."""

    def count(batches):
        table = np.zeros((CLASSES + 2, CLASSES + 1))  # the last row counts words
        for batch in batches:
            chosen, counts = _likeliest(batch.column(0), log_share)
            table[:-1] += counts.T @ np.eye(CLASSES + 1)[chosen]
            table[-1] += np.bincount(chosen, minlength=CLASSES + 1)
        used = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(table.ravel()[used].astype(np.int64))], ["cell", "times"])

    return count


def _chooser(log_share: np.ndarray):
    def choose(places: pa.Array) -> pa.Array:
        return pa.array(_likeliest(places, log_share)[0], pa.int32())

    return choose


def _log_tables(table: np.ndarray, times: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 of the transitions, and of what each class adds up to with one unseen word in it."""
    overall = (table.sum(axis=0) + 1) / (table.sum() + CLASSES + 1)
    log_next = np.log10((table + PRIOR * overall) / (table.sum(axis=1, keepdims=True) + PRIOR))
    log_size = np.log10(times + UNSEEN * (members + 1))
    log_size[0] = np.log10(times[0] + UNSEEN)  # the end is alone in its class
    return log_next, log_size


def fit_class_model(docs: DataFrame, text: str = "text") -> ClassModel:
    """Train on all texts of ``docs``; without any, every word is as likely as the next."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(docs[text], F.lit("")).alias("text"))
    counted = texts.mapInArrow(_count_words, "word long, ending int, times long")
    counts = staged(counted.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("times").alias("times")), "words")
    total, distinct = (int(n or 0) for n in counts.agg(F.sum("times"), F.count(F.lit(1))).first())
    frequent = counts.where(F.col("times") * FREQUENT >= total).toArrow().to_pandas().sort_values(["times", "word"], ascending=[False, True])
    discard(counts)
    frequent = frequent[frequent["word"] != word_hash(END)]
    hashes, times, groups = (frequent[c].to_numpy(np.int64) for c in ("word", "times", "ending"))
    end = len(hashes)  # the end's number comes behind the frequent words'
    codes = np.append(hashes, word_hash(END))
    shared = Shared(spark, Codes, codes)

    # Units: the most frequent words, the endings and the end.
    own = min(OWN_UNITS, end)
    units = own + ENDINGS + 1
    unit_of = np.concatenate((np.arange(own), own + groups[own:], [units - 1], own + np.arange(ENDINGS)[::-1]))
    pairs = texts.mapInArrow(_count_pairs(shared, unit_of, units), "pair int, times long").groupBy("pair").agg(F.sum("times").alias("times"))
    pairs = pairs.toArrow()  # at most units * units
    follows = np.zeros(units * units)
    follows[pairs["pair"].to_numpy()] = pairs["times"].to_numpy()
    follows = follows.reshape(units, units)
    of_unit = exchange(follows, CLASSES)
    start_classes = of_unit[unit_of]

    # Transitions and sizes by start classes; those of the words that are units stay.
    member = np.eye(CLASSES + 1)[of_unit]
    table = member.T @ follows @ member
    log_next, log_size = _log_tables(table, table.sum(axis=0), np.zeros(CLASSES + 1))
    fixed = np.append(np.arange(own), units - 1)
    fixed_table = member.T @ follows[:, fixed] @ member[fixed]
    fixed_members = member[fixed].sum(axis=0)

    places = texts.mapInArrow(_count_places(shared, start_classes, own), "word long, place int, times long")
    places = places.groupBy("word", "place").agg(F.sum("times").alias("times")).repartition("word").sortWithinPartitions("word")
    places = staged(places.mapInArrow(_one_row_a_word, "word long, times long, places array<struct<place:int,times:long>>"), "places")
    for _ in range(ROUNDS):
        log_share = log_next - log_size
        counted = places.select("places").mapInArrow(_count_transitions(log_share), "cell int, times long")
        counted = counted.groupBy("cell").agg(F.sum("times").alias("times")).toArrow()  # at most classes squared
        moved = np.zeros((CLASSES + 2, CLASSES + 1))
        moved.ravel()[counted["cell"].to_numpy()] = counted["times"].to_numpy()
        table = fixed_table + moved[:-1]
        log_next, log_size = _log_tables(table, table.sum(axis=0), fixed_members + moved[-1])
    likeliest = F.arrow_udf(_chooser(log_share), "int")
    words = staged(places.select("word", "times", likeliest("places").alias("class")), "classes")
    discard(places)

    classes = start_classes.copy()
    moved = words.where(F.col("times") * FREQUENT >= total).toArrow().to_pandas().set_index("word")["class"]
    classes[own:end] = moved.reindex(hashes[own:]).to_numpy()
    ends = follows[:, -1].sum()
    log_times = np.concatenate((np.log10(np.append(times, ends) + UNSEEN), np.full(ENDINGS, np.nan)))
    return ClassModel(words, total, distinct, codes, start_classes, classes, log_times, log_size, log_next)


def score_texts(docs: DataFrame, model: ClassModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the text; ``base_score`` the one by
    single word counts alone. ``n_known`` tokens occur in the training texts.
    """
    spark = docs.sparkSession
    shared = Shared(spark, Codes, model.codes)
    start_classes, classes, log_times = model.start_classes, model.classes, model.log_times
    log_share = model.log_next - model.log_size
    some_trained = model.total > 0

    def score(texts: pa.Array) -> pa.Array:
        found, rare_hashes, rare_places = [], [], []
        for block in blocks(texts):
            hashes = word_hashes(block.words)
            numbers = shared.value.of(block.words, hashes)
            places = _places(start_classes[numbers][block.token])
            times = log_times[numbers][block.token]
            is_rare = np.isnan(times)
            times[is_rare] = 0
            path = np.where(is_rare, 0, log_share[places // (CLASSES + 1), classes[numbers][block.token]])
            for text in block.texts():
                size, rare = text.stop - text.start, int(np.count_nonzero(is_rare[text]))
                found.append((size, size - rare if some_trained else 0, float(times[text].sum()), float(path[text].sum()), rare))
            rare_hashes.append(hashes[block.token[is_rare]])
            rare_places.append(places[is_rare])
        *values, rare = zip(*found)
        columns = [pa.array(c, kind) for c, kind in zip(values, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))]
        others = pa.StructArray.from_arrays([pa.array(np.concatenate(rare_hashes), pa.int64()), pa.array(np.concatenate(rare_places), pa.int32())], PLACE[:2])
        columns.append(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *rare]), pa.int32()), others))
        return pa.StructArray.from_arrays(columns, ["n_tokens", "n_known", "times", "path", "rare"])

    scored = F.arrow_udf(score, "struct<n_tokens:long,n_known:long,times:double,path:double,rare:array<struct<word:long,place:int>>>")
    rows = docs.select(docs[id_column].alias("_id"), scored(F.coalesce(docs[text], F.lit(""))).alias("_s"))
    rows = staged(rows.select("_id", F.monotonically_increasing_id().alias("_row"), "_s.*"), "scored")

    # Rare words: counts and classes by a join; a word never seen has the start class of its ending.
    words = model.words.select("word", F.col("times").alias("_times"), F.col("class").alias("_class"))
    rare = rows.select("_row", F.inline("rare")).join(words, "word", "left")
    before, start = F.floor(F.col("place") / (CLASSES + 1)), F.col("place") % (CLASSES + 1)
    share = F.get(F.lit(log_share.ravel()), (before * (CLASSES + 1) + F.coalesce("_class", start)).cast("int"))
    added = rare.groupBy("_row").agg(
        F.count("_times").alias("_known"),
        F.sum(F.log10(F.coalesce("_times", F.lit(0)) + UNSEEN)).alias("_more"),
        F.sum(share).alias("_path"),
    )
    log_total = float(np.log10(model.total + UNSEEN * (model.distinct + 1)))
    times = F.col("times") + F.coalesce("_more", F.lit(0.0))
    return rows.join(added, "_row", "left").select(
        F.col("_id").alias(id_column),
        "n_tokens",
        (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        (times - F.col("n_tokens") * log_total).alias("base_score"),
        (times + F.col("path") + F.coalesce("_path", F.lit(0.0))).alias("score"),
    )


ship_by_value(__name__)
