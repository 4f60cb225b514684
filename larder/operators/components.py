"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import fresh_path

#: A node with more than this share of all links is a hub. So there are at most twice
#: ``1 / HUB_SHARE`` hubs, however large the graph: their minima can always be broadcast.
HUB_SHARE = 0.001


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of a link; a component is named by its least node.

    ``links`` has two columns of one orderable type. The graph is turned into
    stars by alternating two steps: each node passes its larger neighbours on to
    its least neighbour, then its smaller ones. Both keep components connected,
    and the number of steps grows with the logarithm of the longest path, not
    with the path. Each step is written to the shared folder, which keeps plans
    short and survives lost executors. A hub's links stay where they are and its
    minimum is sent to them; only the links of other nodes are shuffled by node.
    Links with a null end and links from a node to itself are ignored.
    """
    a, b = links.columns
    links = links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
    state = None
    while True:
        edges = _stored(edges.distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state, most = now, now[0] * HUB_SHARE
        edges = _small_star(_stored(_large_star(edges, most)), most)


def _stored(edges: DataFrame) -> DataFrame:
    path = fresh_path(edges.sparkSession, "components")
    edges.write.parquet(path)
    return edges.sparkSession.read.parquet(path)


def _large_star(edges: DataFrame, most: float) -> DataFrame:
    both = edges.union(edges.select("component", "node")).toDF("node", "other")
    larger = with_least(both, most).where("other > node")
    return larger.select(F.col("other").alias("node"), F.least("node", "least").alias("component"))


def _small_star(edges: DataFrame, most: float) -> DataFrame:
    found = with_least(edges.toDF("node", "other"), most)
    # Each smaller neighbour moves to the least one, and the node itself does so once.
    moved = found.where("other > least").select(F.col("other").alias("node"), F.col("least").alias("component"))
    return moved.union(found.where("other = least").select("node", "least"))


def with_least(links: DataFrame, most: float) -> DataFrame:
    """``node, other, least``: each link with the least ``other`` of its node.

    Nodes with more than ``most`` links are met where their links lie.
    """
    least = links.groupBy("node").agg(F.min("other").alias("least"), F.count("*").alias("n"))
    hubs = F.broadcast(least.where(F.col("n") > most).select("node", F.col("least").alias("hub_least")))
    met = links.join(hubs, "node", "left")
    # Stored links are small for what they hold, so Spark would broadcast the minima of millions of nodes.
    rest = met.where("hub_least IS NULL").join(least.where(F.col("n") <= most).hint("merge"), "node")
    return met.where("hub_least IS NOT NULL").select("node", "other", F.col("hub_least").alias("least")).union(
        rest.select("node", "other", "least")
    )
