"""Hard negatives against brute force, on vectors made up here."""

import math
import random

import pytest
from pyspark.sql import functions as F

from pairprep.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score int"


def expected(rows, count=5):
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, a, label in whole:
        if i % 10:
            continue
        scored = [(-sum(x * y for x, y in zip(a, v)), j, other) for j, v, other in whole if j != i]
        for p, j, _ in sorted(s for s in scored if s[2] == label)[:count]:
            near = sorted(s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p)[:count]
            found += [(i, j, rank, k, -p, -n) for rank, (n, k, _) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("at_once, size", [(8_192, 0.2), (7, 0.2), (50, 3e9)])
def test_hard_negatives(spark, monkeypatch, at_once, size):
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", at_once)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once // 2)
    chance = random.Random(5)
    near = [chance.gauss(0, size) for _ in range(40)]
    rows = [(n, [size * round((x + chance.gauss(0, size)) / size, 3) for x in near], n % 3) for n in range(150)]
    rows = [(n, [float(F32(x)) for x in v], label) for n, v, label in rows]
    rows += [(200 + n, rows[4][1], n % 2) for n in range(30)]  # equal vectors
    rows += [(300, None, 1), (310, [1.0, None], 1), (320, [math.nan], 1), (330, [math.inf], 1), (340, rows[0][1], None), (350, [], 2), (360, [0.5], 2), (None, [0.5], 2), (370, [0.5], 9)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    if size < 1:
        assert sorted(map(tuple, found.collect())) == expected(rows)
    else:  # scores beyond 64 bits count as the largest number
        assert found.count() > 0


def F32(x):
    import struct

    return struct.unpack("f", struct.pack("f", x))[0]


def test_bounds_leave_few_rows_to_score(monkeypatch):
    """Vectors of level segments are told apart by their summaries alone."""
    import numpy as np

    levels = np.repeat(np.random.default_rng(1).integers(-9, 9, (500, 8)), 8, axis=1).astype(float)
    part = {"ids": list(range(500)), "labels": [0] * 500, "goals": [[]] * 500, "vectors": levels.tobytes()}
    cuts = [levels.reshape(500, -1, n) for n in hard_negatives.SEGMENTS]
    part["means"] = [c.mean(axis=2).tobytes() for c in cuts]
    part["deviations"] = [np.linalg.norm(c - c.mean(axis=2)[:, :, None], axis=2).tobytes() for c in cuts]
    block, scored = hard_negatives.Block(part, ""), []
    monkeypatch.setattr(hard_negatives, "scores", lambda v, a, largest: scored.append(len(v)) or (v @ a).astype(np.int64))
    (at, found), = hard_negatives.best(block, block, 0, np.arange(500) > 0, [(-(1 << 62), 1 << 62)], 5)
    assert scored[0] < 20 and list(found) == sorted(levels[1:] @ levels[0], reverse=True)[:5]


def test_no_rows(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
