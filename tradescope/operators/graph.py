"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescope.session import stored


def _state(edges: DataFrame) -> tuple:
    """A number of edges and a sum over them that only equal sets of edges share."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def _to_smallest(edges: DataFrame, keep: str) -> DataFrame:
    """Link the neighbours of each node that ``keep`` selects to its smallest neighbour or itself."""
    smallest = stored(edges.groupBy("src").agg(F.least("src", F.min("dst")).alias("least")), "smallest")
    linked = edges.where(keep).join(smallest, "src")
    return linked.select(F.col("dst").alias("src"), F.col("least").alias("dst"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: columns node and component, its smallest node.

    ``edges`` has columns src and dst of one orderable type; rows with a NULL are ignored. Every round
    links each node's larger neighbours to its smallest one, then its smaller neighbours and itself.
    This halves long chains, so that few rounds are needed, and it goes on until nothing changes.
    """
    nodes = edges.where("src is not null and dst is not null").select("src", "dst")
    edges = stored(nodes.where("src != dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(), "edges")
    before, after = None, _state(edges)
    while before != after and after[0]:
        both = edges.union(edges.select("dst", "src"))
        large = stored(_to_smallest(both, "dst > src").where("src != dst").distinct(), "edges")
        smallest = stored(large.groupBy("src").agg(F.min("dst").alias("least")), "smallest")
        small = large.join(smallest, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst")).union(
            smallest.select("src", "least"))
        edges = stored(small.where("src != dst").distinct(), "edges")
        before, after = after, _state(edges)
    alone = nodes.select(F.col("src").alias("node")).union(nodes.select("dst")).distinct()
    return alone.join(edges.withColumnsRenamed({"src": "node", "dst": "component"}), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
