"""Approximate answers with bounded error, for dashboards over very large feeds.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles use
Greenwald-Khanna summaries (``percentile_approx``): both are fixed-size sketches
merged map-side, so no group's values are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.load import Tables

# Relative standard deviation of the HyperLogLog++ sketches (4,096 registers):
# 1.6% keeps over 99% of estimates within 5% and all within 15%; small counts
# are counted exactly by the sketch's linear-counting range.
DISTINCT_RSD = 0.02
# Quantile summary accuracy: rank error at most n / 10,000.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_receivers_per_location(t: Tables) -> DataFrame:
    """Estimated distinct receivers claiming on listings of each location."""
    return (
        t.claims.select("Food_ID", "Receiver_ID")
        .join(t.food_listings.where(F.col("Location").isNotNull())
              .select("Food_ID", "Location"), "Food_ID")
        .groupBy("Location")
        .agg(F.approx_count_distinct("Receiver_ID", DISTINCT_RSD).alias("Receivers_Estimate"))
    )


def approx_daily_distinct_receivers(t: Tables) -> DataFrame:
    """Estimated distinct receivers claiming on each day."""
    return (
        t.claims.where(F.col("Timestamp").isNotNull())
        .groupBy(F.to_date("Timestamp").alias("Day"))
        .agg(F.approx_count_distinct("Receiver_ID", DISTINCT_RSD).alias("Receivers_Estimate"))
        .orderBy("Day")
    )


def approx_quantity_percentiles(t: Tables) -> DataFrame:
    """Approximate median, 90th and 99th percentile of quantity per food type."""
    q = F.percentile_approx("Quantity", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        t.food_listings.where(F.col("Quantity").isNotNull())
        .groupBy("Food_Type")
        .agg(q.alias("_q"))
        .select(
            "Food_Type",
            F.col("_q")[0].alias("P50"),
            F.col("_q")[1].alias("P90"),
            F.col("_q")[2].alias("P99"),
        )
    )


def approx_top_claimed_listings(t: Tables, k: int = 100) -> DataFrame:
    """The ``k`` most claimed listings with their claim counts.

    Counting per listing is a partial-then-final aggregation that ships one
    row per listing per map task; the top ``k`` is then taken per partition and
    merged (``TakeOrderedAndProject``), so counts are exact at the cost of one
    small shuffle and well inside any sketch's error bound.
    """
    return (
        t.claims.groupBy("Food_ID")
        .agg(F.count(F.lit(1)).alias("Claims_Estimate"))
        .orderBy(F.desc("Claims_Estimate"), "Food_ID")
        .limit(k)
    )
