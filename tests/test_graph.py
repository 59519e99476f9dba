import random

import pytest

from pairprep.operators import graph


def components(spark, vertices, edges):
    found = graph.connected_components(
        spark.createDataFrame([(v,) for v in vertices], "id long"),
        spark.createDataFrame(edges, "src long, dst long"),
    )
    return {r.id: r.component for r in found.collect()}


@pytest.mark.parametrize("order", ["ascending", "shuffled", "smallest at the end"])
def test_a_chain_of_1000_settles_in_few_rounds(spark, monkeypatch, order):
    ids = list(range(1000))
    if order == "shuffled":
        random.Random(3).shuffle(ids)
    if order == "smallest at the end":
        ids = [*range(1, 1000), 0]
    rounds = []
    step = graph._next_labels
    monkeypatch.setattr(graph, "_next_labels", lambda *a: (rounds.append(1), step(*a))[1])
    assert set(components(spark, ids, list(zip(ids, ids[1:]))).values()) == {0}
    assert len(rounds) <= 20


def test_separate_groups_loops_and_repeated_edges(spark):
    found = components(spark, [1, 2, 3, 4, 9, 10], [(2, 1), (1, 2), (3, 3), (10, 4), (4, 10), (10, 20)])
    assert found == {1: 1, 2: 1, 3: 3, 4: 4, 10: 4, 20: 4, 9: 9}


def test_no_edges(spark):
    assert components(spark, [5, 6], []) == {5: 5, 6: 6}


def test_linked_neighbours_settle_in_one_round(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(graph, "_next_labels", lambda *given, step=graph._next_labels: rounds.append(1) or step(*given))
    edges = spark.createDataFrame([(1, n) for n in range(2, 9)] + [(20, 10)], "src long, dst long")
    found = graph.connected_components(edges.selectExpr("dst as id"), edges).collect()
    assert {r.id: r.component for r in found} == {**{n: 1 for n in range(1, 9)}, 10: 10, 20: 10}
    assert len(rounds) == 1
