"""The two pair scores: trigram Sorensen-Dice and Jaro-Winkler.

Both metrics are defined on sequences of code points. Each is written once
as a plain function on two strings and run over Arrow batches by a pandas
UDF. Expressed with Spark's higher-order array functions instead, Dice was
about a hundred times slower on real data: those functions are interpreted,
and the multiset count they need is quadratic in the length of the long
addresses that occur now and then, whereas the functions below are linear.
For columns, many pairs are worked out together.

The columns are marked as not deterministic although they are: otherwise a
filter on a score is moved below the step that computes it, and every pair is
scored twice.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairprep.shipping import ship_by_value

ship_by_value(__name__)

#: Characters whose trigrams are counted together.
COUNTED_CHARS = 1 << 15
#: Longest strings that are matched together with those of other pairs.
MATCHED_CHARS = 24


def _trigram_counts(text: str) -> Counter:
    return Counter(text[i : i + 3] for i in range(len(text) - 2))


def trigram_dice(a: str | None, b: str | None) -> float | None:
    """Sorensen-Dice over multisets of overlapping 3-code-point substrings.

    Equal strings score 1.0 (two empty ones too); with no trigram on either
    side the score is 0.0; otherwise ``2 * sum(min(A[g], B[g])) / (|A| + |B|)``.
    """
    if a is None or b is None:
        return None
    if a == b:
        return 1.0
    grams_a, grams_b = _trigram_counts(a), _trigram_counts(b)
    total = max(len(a) - 2, 0) + max(len(b) - 2, 0)
    if total == 0:
        return 0.0
    if len(grams_b) < len(grams_a):
        grams_a, grams_b = grams_b, grams_a
    shared = sum(min(n, grams_b[g]) for g, n in grams_a.items() if g in grams_b)
    return 2.0 * shared / total


def trigram_dices(a: list[str | None], b: list[str | None]) -> np.ndarray:
    """``trigram_dice`` of many pairs, worked out together; not a number when either side is null."""
    scores = np.array([np.nan if x is None or y is None else float(x == y) for x, y in zip(a, b)], np.float64)
    unequal = np.flatnonzero(scores == 0)
    sizes = np.array([[len(a[k]), len(b[k])] for k in unequal.tolist()], np.int64).reshape(-1, 2)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes.sum(axis=1)) // COUNTED_CHARS)) + 1
    for pairs, lengths in zip(np.split(unequal, cuts), np.split(sizes, cuts)):
        total = np.maximum(lengths - 2, 0).sum(axis=1)
        text = "".join([a[k] + b[k] for k in pairs.tolist()])
        scores[pairs] = 2.0 * _shared_trigrams(text, lengths) / np.maximum(total, 1)
    return scores


def _shared_trigrams(text: str, lengths: np.ndarray) -> np.ndarray:
    """How many trigrams the two strings of each pair share; ``text`` holds them one after another."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    used = np.zeros(int(points.max(initial=0)) + 1, bool)
    used[points] = True
    codes, kinds = (np.cumsum(used) - 1)[points], int(used.sum())
    string = np.repeat(np.arange(lengths.size), lengths.ravel())
    whole = string[:-2] == string[2:]
    grams, distinct = ((codes[:-2] * kinds + codes[1:-1]) * kinds + codes[2:])[whole], kinds**3
    if distinct * len(lengths) >= 1 << 62:  # too many characters for a pair and a trigram to fit one number
        grams, known = pd.factorize(grams)
        distinct = len(known)
    string = string[:-2][whole]
    keys = np.sort((string // 2 * distinct + grams) << 1 | string % 2)  # a pair's equal trigrams, those of the first string before the second's
    of_pair = keys >> 1
    first = np.flatnonzero(np.diff(of_pair, prepend=-1))
    if not len(first):
        return np.zeros(len(lengths))
    times, of_second = np.diff(first, append=len(keys)), np.add.reduceat(keys & 1, first)
    return np.bincount(of_pair[first] // distinct, np.minimum(of_second, times - of_second), len(lengths))


def number_dice(a: str | None, b: str | None) -> float | None:
    """Sorensen-Dice over the multisets of numbers of two strings.

    A number is a longest run of the digits 0-9, compared as text ('07' is not
    '7'). Equal multisets score 1.0, two empty ones too.
    """
    if a is None or b is None:
        return None
    numbers_a, numbers_b = (Counter(re.findall("[0-9]+", text)) for text in (a, b))
    if numbers_a == numbers_b:
        return 1.0
    return 2.0 * (numbers_a & numbers_b).total() / (numbers_a.total() + numbers_b.total())


def jaro_winkler(a: str | None, b: str | None) -> float | None:
    """Jaro similarity with the Winkler prefix boost (scale 0.1, prefix <= 4).

    Each character of ``a``, left to right, takes the first untaken equal
    character of ``b`` within ``max(max(|a|, |b|) // 2 - 1, 0)`` positions.
    Because only equal characters match, the first untaken candidate of a
    character is found with one pointer per character into its positions in
    ``b``, which keeps the matching linear. Half the number of positions where
    the matched sequences differ, rounded down, is the transposition count.
    The boost applies whenever the Jaro score exceeds 0.7.
    """
    if a is None or b is None:
        return None
    if a == b:
        return 1.0
    la, lb = len(a), len(b)
    if la == 0 or lb == 0:
        return 0.0
    window = max(max(la, lb) // 2 - 1, 0)
    positions: dict[str, list[int]] = {}
    for j, ch in enumerate(b):
        positions.setdefault(ch, []).append(j)
    cursor: dict[str, int] = {}
    matched_a: list[str] = []
    matched_b_pos: list[int] = []
    for i, ch in enumerate(a):
        candidates = positions.get(ch)
        if candidates is None:
            continue
        k = cursor.get(ch, 0)
        while k < len(candidates) and candidates[k] < i - window:
            k += 1
        if k < len(candidates) and candidates[k] <= i + window:
            matched_a.append(ch)
            matched_b_pos.append(candidates[k])
            k += 1
        cursor[ch] = k
    m = len(matched_a)
    if m == 0:
        return 0.0
    matched_b_pos.sort()
    half = sum(1 for x, j in zip(matched_a, matched_b_pos) if x != b[j]) // 2
    jaro = (m / la + m / lb + (m - half) / m) / 3.0
    if jaro <= 0.7:
        return jaro
    prefix = 0
    for x, y in zip(a[:4], b[:4]):
        if x != y:
            break
        prefix += 1
    return jaro + prefix * 0.1 * (1.0 - jaro)


def jaro_winklers(a: list[str | None], b: list[str | None]) -> np.ndarray:
    """``jaro_winkler`` of many pairs, short ones worked out together; not a number when either side is null."""
    scores, short = np.full(len(a), np.nan), []
    for k, (x, y) in enumerate(zip(a, b)):
        if x and y and x != y and len(x) <= MATCHED_CHARS and len(y) <= MATCHED_CHARS:
            short.append(k)
        elif x is not None and y is not None:
            scores[k] = jaro_winkler(x, y)
    if short:
        scores[short] = _matched([a[k] for k in short], [b[k] for k in short])
    return scores


def _characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lengths, and code points with a row for each text."""
    lengths = np.array([len(t) for t in texts], np.int64)
    width = int(lengths.max())
    return lengths, np.array(texts, f"U{width}").view(np.uint32).reshape(-1, width)


def _matched(a: list[str], b: list[str]) -> np.ndarray:
    """Jaro-Winkler scores of unequal, non-empty strings; a number's bits stand for the places of a string."""
    (la, chars_a), (lb, chars_b) = _characters(a), _characters(b)
    columns_a, columns_b = np.ascontiguousarray(chars_a.T), np.ascontiguousarray(chars_b.T)
    window = np.maximum(np.maximum(la, lb) // 2 - 1, 0)
    free = (1 << lb) - 1
    taken_a = np.zeros(chars_a.shape, bool)
    for i, char in enumerate(columns_a):
        equal = np.zeros(len(a), np.int64)
        for j, other in enumerate(columns_b):
            equal |= (char == other).astype(np.int64) << j
        near = (1 << (i + window + 1)) - (1 << np.maximum(i - window, 0))
        able = np.where(i < la, equal & near & free, 0)
        free ^= able & -able  # the first of them is taken
        taken_a[:, i] = able != 0
    taken_b = (((1 << lb) - 1 ^ free)[:, None] >> np.arange(chars_b.shape[1]) & 1).astype(bool)
    m = taken_a.sum(axis=1)
    differ = chars_a[taken_a] != chars_b[taken_b]
    half = np.bincount(np.repeat(np.arange(len(a)), m)[differ], minlength=len(a)) // 2
    jaro = np.where(m > 0, (m / la + m / lb + (m - half) / np.maximum(m, 1)) / 3.0, 0.0)
    prefix, same = np.zeros(len(a), np.int64), np.ones(len(a), bool)
    for i in range(min(4, len(columns_a), len(columns_b))):
        same &= (columns_a[i] == columns_b[i]) & (i < la) & (i < lb)
        prefix += same
    return np.where(jaro > 0.7, jaro + prefix * 0.1 * (1.0 - jaro), jaro)


@F.pandas_udf(T.DoubleType())
def _dice_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(trigram_dices(a.tolist(), b.tolist()))


@F.pandas_udf(T.DoubleType())
def _jaro_winkler_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(jaro_winklers(a.tolist(), b.tolist()))


@F.pandas_udf(T.DoubleType())
def _number_dice_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([number_dice(x, y) for x, y in zip(a, b)], dtype="float64")


def trigram_dice_similarity(a: Column | str, b: Column | str) -> Column:
    """Column of ``trigram_dice(a, b)``; null when either side is null."""
    return _dice_udf.asNondeterministic()(a, b)


def jaro_winkler_similarity(a: Column | str, b: Column | str) -> Column:
    """Column of ``jaro_winkler(a, b)``; null when either side is null."""
    return _jaro_winkler_udf.asNondeterministic()(a, b)


def number_dice_similarity(a: Column | str, b: Column | str) -> Column:
    """Column of ``number_dice(a, b)``; null when either side is null."""
    return _number_dice_udf.asNondeterministic()(a, b)
