"""Connected components on chains, stars and odd rows."""

import random

from tradescope.operators.graph import connected_components


def test_long_chain_and_odd_rows(spark):
    chain = [(k, k + 1) for k in range(1000, 1300)]
    random.Random(2).shuffle(chain)
    star = [(5, k) for k in range(20, 60)]
    edges = chain + star + star[:3] + [(7, 7), (None, 3), (4, None)]
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {**{k: 1000 for k in range(1000, 1301)}, **{k: 5 for k in [5, *range(20, 60)]}, 7: 7}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src string, dst string")).count() == 0
