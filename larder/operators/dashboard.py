"""Queries behind the dashboard: filter options, headline totals, table views.

Option lists are distinct values (a shuffle of the distinct values only, after
map-side partial deduplication). Table views are whole-table global sorts:
Spark range-partitions them, so no single task sorts the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.model import FALLBACK_CITY
from larder.operators.load import Tables
from larder.operators.reports import n, qty


def city_options(t: Tables) -> DataFrame:
    """Distinct non-null provider cities and listing locations (not receiver cities)."""
    return (
        t.providers.select("City")
        .union(t.food_listings.select(F.col("Location").alias("City")))
        .where(F.col("City").isNotNull())
        .distinct()
        .orderBy("City")
    )


CITY_OPTIONS_SQL = """
SELECT City FROM providers WHERE City IS NOT NULL
UNION SELECT Location FROM food_listings WHERE Location IS NOT NULL"""


def provider_type_options(t: Tables) -> DataFrame:
    """Distinct non-null provider types."""
    return t.providers.select("Type").where(F.col("Type").isNotNull()).distinct().orderBy("Type")


PROVIDER_TYPE_OPTIONS_SQL = 'SELECT DISTINCT "Type" FROM providers WHERE "Type" IS NOT NULL'


def food_type_options(t: Tables) -> DataFrame:
    return (
        t.food_listings.select("Food_Type").where(F.col("Food_Type").isNotNull())
        .distinct().orderBy("Food_Type")
    )


FOOD_TYPE_OPTIONS_SQL = (
    "SELECT DISTINCT Food_Type FROM food_listings WHERE Food_Type IS NOT NULL"
)


def meal_type_options(t: Tables) -> DataFrame:
    return (
        t.food_listings.select("Meal_Type").where(F.col("Meal_Type").isNotNull())
        .distinct().orderBy("Meal_Type")
    )


MEAL_TYPE_OPTIONS_SQL = (
    "SELECT DISTINCT Meal_Type FROM food_listings WHERE Meal_Type IS NOT NULL"
)


def kpis(t: Tables) -> DataFrame:
    """One row: providers, receivers, listings and total quantity (0 when empty).

    Three global aggregates of one row each, joined: bounded by construction.
    """
    return (
        t.providers.agg(n("Providers"))
        .crossJoin(t.receivers.agg(n("Receivers")))
        .crossJoin(
            t.food_listings.agg(
                n("Listings"),
                F.coalesce(F.sum(qty()), F.lit(0)).cast("bigint").alias("Total_Qty_Available"),
            )
        )
    )


KPIS_SQL = """
SELECT (SELECT count(*) FROM providers) AS Providers,
       (SELECT count(*) FROM receivers) AS Receivers,
       (SELECT count(*) FROM food_listings) AS Listings,
       (SELECT CAST(COALESCE(sum(COALESCE(Quantity, 0)), 0) AS BIGINT) FROM food_listings)
         AS Total_Qty_Available"""


def filter_listings(
    t: Tables,
    cities: Sequence[str] = (),
    provider_types: Sequence[str] = (),
    food_types: Sequence[str] = (),
    meal_types: Sequence[str] = (),
) -> DataFrame:
    """Listings matching up to four IN-lists; an empty list sets no condition."""
    df = t.food_listings
    for column, values in (
        ("Location", cities),
        ("Provider_Type", provider_types),
        ("Food_Type", food_types),
        ("Meal_Type", meal_types),
    ):
        if values:
            df = df.where(F.col(column).isin(list(values)))
    return df


FILTER_LISTINGS_SQL = "SELECT * FROM food_listings"


def browse_listings(t: Tables) -> DataFrame:
    """Whole listings table, soonest expiry first, NULL dates first."""
    return t.food_listings.orderBy(F.asc_nulls_first("Expiry_Date"), "Food_ID")


BROWSE_LISTINGS_SQL = "SELECT * FROM food_listings"


def browse_claims(t: Tables) -> DataFrame:
    """Whole claims table, newest first, NULL times last."""
    return t.claims.orderBy(F.desc_nulls_last("Timestamp"), "Claim_ID")


BROWSE_CLAIMS_SQL = "SELECT * FROM claims"


def browse_providers(t: Tables) -> DataFrame:
    return t.providers.orderBy(
        F.asc_nulls_first("City"), F.asc_nulls_first("Name"), "Provider_ID"
    )


BROWSE_PROVIDERS_SQL = "SELECT * FROM providers"


def browse_receivers(t: Tables) -> DataFrame:
    return t.receivers.orderBy(
        F.asc_nulls_first("City"), F.asc_nulls_first("Name"), "Receiver_ID"
    )


BROWSE_RECEIVERS_SQL = "SELECT * FROM receivers"


def claim_status_counts(t: Tables) -> DataFrame:
    """Claims per status, unsorted (for the status chart)."""
    return t.claims.groupBy("Status").agg(n("Count"))


CLAIM_STATUS_COUNTS_SQL = 'SELECT Status, count(*) AS "Count" FROM claims GROUP BY Status'


def default_city(t: Tables) -> DataFrame:
    """One row: the City of the lowest-keyed provider with a city, else the fallback."""
    return (
        t.providers.where(F.col("City").isNotNull())
        .agg(F.min_by("City", "Provider_ID").alias("City"))
        .select(F.coalesce("City", F.lit(FALLBACK_CITY)).alias("City"))
    )


DEFAULT_CITY_SQL = """
SELECT COALESCE(min_by(City, Provider_ID), 'Bengaluru') AS City
FROM providers WHERE City IS NOT NULL"""
