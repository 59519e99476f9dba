"""Distributed helpers against brute force: global numbering, components, similarity join."""

import random
from pairprep.operators.graph import connected_components


def test_connected_components_long_chain_and_islands(spark):
    chain = [(i, i + 1) for i in range(1, 300)]
    star = [(1000, 1000 + k) for k in range(1, 50)]
    edges = spark.createDataFrame(chain + star + [(5000, 5001), (5001, 5000)], "src long, dst long")
    ids = sorted({x for e in chain + star for x in e} | {5000, 5001, 7777})
    vertices = spark.createDataFrame([(i,) for i in ids], "id long")
    got = {r.id: r.component for r in connected_components(vertices, edges).collect()}
    assert got[300] == 1 and got[150] == 1
    assert all(got[1000 + k] == 1000 for k in range(50))
    assert got[5001] == 5000 and got[7777] == 7777
    assert len(got) == len(ids)
