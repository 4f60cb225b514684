"""Networks of providers and receivers linked by completed claims.

A network is a connected component of the bipartite provider-receiver graph and
is named by its smallest Receiver_ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.components import connected_components
from larder.operators.load import Tables


def completed_edges(t: Tables) -> DataFrame:
    """Distinct (Receiver_ID, Provider_ID) pairs joined by a completed claim."""
    return (
        t.claims.where(F.col("Status") == "Completed")
        .select("Food_ID", "Receiver_ID")
        .distinct()
        .join(t.food_listings.select("Food_ID", "Provider_ID"), "Food_ID")
        .select("Receiver_ID", "Provider_ID")
        .distinct()
    )


def claim_network_components(spark: SparkSession, t: Tables) -> DataFrame:
    """One row per linked node: Node_Type, Node_ID, Component_ID, Component_Size."""

    def node(kind: int, key: str):
        return F.struct(F.lit(kind).alias("kind"), F.col(key).alias("id"))

    # Receivers order before providers, so the least node of a component is a receiver.
    found = connected_components(completed_edges(t).select(node(1, "Provider_ID").alias("a"), node(0, "Receiver_ID").alias("b")))
    nodes = found.union(found.select("component", "component").distinct()).toDF("node", "component")
    sizes = nodes.groupBy("component").agg(F.count("*").alias("Component_Size"))
    # There may be millions of components, so their sizes are never broadcast.
    return nodes.join(sizes.hint("merge"), "component").select(
        F.when(F.col("node.kind") == 0, "receiver").otherwise("provider").alias("Node_Type"),
        F.col("node.id").alias("Node_ID"),
        F.col("component.id").alias("Component_ID"),
        "Component_Size",
    )


CLAIM_NETWORK_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT c.Receiver_ID AS r, l.Provider_ID AS p
  FROM claims c JOIN food_listings l ON c.Food_ID = l.Food_ID WHERE c.Status = 'Completed'),
link AS (SELECT 'receiver' AS from_type, r AS from_id, 'provider' AS to_type, p AS to_id FROM e
         UNION SELECT 'provider', p, 'receiver', r FROM e),
reach(src_type, src_id, dst_type, dst_id) AS (
  SELECT from_type, from_id, from_type, from_id FROM link
  UNION SELECT reach.src_type, reach.src_id, link.to_type, link.to_id FROM reach
        JOIN link ON reach.dst_type = link.from_type AND reach.dst_id = link.from_id),
comp AS (SELECT src_type AS Node_Type, src_id AS Node_ID,
                min(dst_id) FILTER (WHERE dst_type = 'receiver') AS Component_ID
         FROM reach GROUP BY src_type, src_id)
SELECT Node_Type, Node_ID, Component_ID,
       count(*) OVER (PARTITION BY Component_ID) AS Component_Size
FROM comp"""
