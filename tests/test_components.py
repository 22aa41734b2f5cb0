"""Connected components on long chains, stars and odd edges."""

from __future__ import annotations

import datetime as dt

from snapdock.operators.components import connected_components


def test_chain_star_and_odd_edges(spark):
    chain = [(i, i + 1) for i in range(1000, 1300)]
    star = [(5, i) for i in range(6, 60)]
    odd = [(1, 1), (None, 2), (3, None), (4, 60), (60, 4), (4, 60)]
    frame = spark.createDataFrame(chain + star + odd, "a long, b long")
    got = {r.node: r.component for r in connected_components(frame).collect()}
    want = {i: 1000 for i in range(1000, 1301)} | {i: 5 for i in range(5, 60)} | {4: 4, 60: 4}
    assert got == want


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
