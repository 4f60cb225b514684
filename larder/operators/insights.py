"""Operational analytics over the loaded tables: waste, scorecards, mismatches,
time series and party-level summaries.

Claims are the large table. Every job here reduces claims by their join key
before joining (per listing, per receiver and listing, ...), so joins see one
row per key pair rather than one per claim, and aggregations run partial
(map-side) then final. Popular listings and the busiest receiver hold a large
share of claims; partial aggregation absorbs that skew before any shuffle, and
adaptive execution splits skewed join partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.clock import MICROS_PER_MINUTE, micros
from larder.functions.text import INNER_SPACE_PATTERN, TRIM_PATTERN, contact_key, fold_case, squash_ws
from larder.operators.load import Tables, meet_receivers
from larder.operators.reports import AS_OF_SQL, as_of_or_latest_claim_day, n, qty


def _status_count(status: str) -> Column:
    return F.count(F.when(F.col("Status") == status, F.lit(1)))


def _claims_per_listing_stats(claims: DataFrame) -> DataFrame:
    """Per listing: claims, completed claims and latest claim time."""
    return claims.groupBy("Food_ID").agg(
        n("_claims"), _status_count("Completed").alias("_done"), F.max("Timestamp").alias("_last")
    )


# -- waste -------------------------------------------------------------------


def expiring_unclaimed_listings(
    t: Tables, as_of: dt.date | str | None = None, days: int = 7
) -> DataFrame:
    """Unexpired listings expiring within ``days`` that have no claim at all."""
    today = as_of_or_latest_claim_day(t, as_of)
    return (
        t.food_listings.where(
            (F.col("Expiry_Date") >= today) & (F.col("Expiry_Date") <= F.date_add(today, days))
        )
        .join(t.claims.select("Food_ID"), "Food_ID", "left_anti")
        .withColumn("Days_Left", F.datediff("Expiry_Date", today).cast("int"))
        .orderBy("Expiry_Date", "Food_ID")
    )


EXPIRING_UNCLAIMED_LISTINGS_SQL = f"""
SELECT l.*, CAST(l.Expiry_Date - {AS_OF_SQL} AS INTEGER) AS Days_Left
FROM food_listings l
WHERE l.Expiry_Date >= {AS_OF_SQL} AND l.Expiry_Date <= {AS_OF_SQL} + 7
  AND NOT EXISTS (SELECT 1 FROM claims c WHERE c.Food_ID = l.Food_ID)"""


def expired_unclaimed_by_provider(t: Tables, as_of: dt.date | str | None = None) -> DataFrame:
    """Per provider, listings that expired before ``as_of`` with no completed claim."""
    today = as_of_or_latest_claim_day(t, as_of)
    done = t.claims.where(F.col("Status") == "Completed").select("Food_ID")
    wasted = (
        t.food_listings.where(F.col("Expiry_Date") < today)
        .join(done, "Food_ID", "left_anti")
        .groupBy("Provider_ID")
        .agg(n("Wasted_Listings"), F.sum(qty()).alias("Wasted_Quantity"))
    )
    return (
        wasted.join(t.providers.select("Provider_ID", "Name"), "Provider_ID")
        .select("Provider_ID", "Name", "Wasted_Listings", "Wasted_Quantity")
        .orderBy(F.desc("Wasted_Quantity"), "Provider_ID")
    )


EXPIRED_UNCLAIMED_BY_PROVIDER_SQL = f"""
SELECT p.Provider_ID, p.Name, count(*) AS Wasted_Listings,
       CAST(sum(COALESCE(l.Quantity, 0)) AS BIGINT) AS Wasted_Quantity
FROM food_listings l JOIN providers p ON l.Provider_ID = p.Provider_ID
WHERE l.Expiry_Date < {AS_OF_SQL}
  AND NOT EXISTS (SELECT 1 FROM claims c WHERE c.Food_ID = l.Food_ID AND c.Status = 'Completed')
GROUP BY p.Provider_ID, p.Name"""


# -- scorecards ----------------------------------------------------------------


def provider_scorecard(t: Tables) -> DataFrame:
    """One row per provider: supply, claims, completion, reach, last claim."""
    listings = t.food_listings.groupBy("Provider_ID").agg(
        n("Listings"), F.sum(qty()).alias("Total_Quantity")
    )
    # one row per (listing, receiver) before the join to listings
    pairs = t.claims.groupBy("Food_ID", "Receiver_ID").agg(
        n("_claims"), _status_count("Completed").alias("_done"), F.max("Timestamp").alias("_last")
    )
    claims = (
        pairs.join(t.food_listings.select("Food_ID", "Provider_ID"), "Food_ID")
        .groupBy("Provider_ID")
        .agg(
            F.sum("_claims").alias("Claims"),
            F.sum("_done").alias("Completed_Claims"),
            F.count_distinct("Receiver_ID").alias("Distinct_Receivers"),
            F.max("_last").alias("Last_Claim_At"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return (
        t.providers.select("Provider_ID", "Name", "Type", "City")
        .join(listings, "Provider_ID", "left")
        .join(claims, "Provider_ID", "left")
        .select(
            "Provider_ID", "Name", "Type", "City",
            F.coalesce("Listings", zero).alias("Listings"),
            F.coalesce("Total_Quantity", zero).alias("Total_Quantity"),
            F.coalesce("Claims", zero).alias("Claims"),
            F.coalesce("Completed_Claims", zero).alias("Completed_Claims"),
            F.coalesce("Distinct_Receivers", zero).alias("Distinct_Receivers"),
            "Last_Claim_At",
        )
    )


PROVIDER_SCORECARD_SQL = """
WITH ls AS (SELECT Provider_ID, count(*) AS Listings,
                   sum(COALESCE(Quantity, 0)) AS Total_Quantity
            FROM food_listings GROUP BY Provider_ID),
cs AS (SELECT l.Provider_ID, count(*) AS Claims,
              count(*) FILTER (WHERE c.Status = 'Completed') AS Completed_Claims,
              count(DISTINCT c.Receiver_ID) AS Distinct_Receivers,
              max(c."Timestamp") AS Last_Claim_At
       FROM claims c JOIN food_listings l ON c.Food_ID = l.Food_ID GROUP BY l.Provider_ID)
SELECT p.Provider_ID, p.Name, p."Type", p.City,
       COALESCE(ls.Listings, 0) AS Listings,
       CAST(COALESCE(ls.Total_Quantity, 0) AS BIGINT) AS Total_Quantity,
       COALESCE(cs.Claims, 0) AS Claims, COALESCE(cs.Completed_Claims, 0) AS Completed_Claims,
       COALESCE(cs.Distinct_Receivers, 0) AS Distinct_Receivers, cs.Last_Claim_At
FROM providers p LEFT JOIN ls ON p.Provider_ID = ls.Provider_ID
LEFT JOIN cs ON p.Provider_ID = cs.Provider_ID"""


def receiver_scorecard(t: Tables) -> DataFrame:
    """One row per receiver: claims by status, providers reached, activity span."""
    pairs = t.claims.groupBy("Receiver_ID", "Food_ID").agg(
        n("_claims"),
        _status_count("Completed").alias("_done"),
        _status_count("Pending").alias("_pending"),
        _status_count("Cancelled").alias("_cancelled"),
        F.min("Timestamp").alias("_first"),
        F.max("Timestamp").alias("_last"),
    )
    per = (
        pairs.join(t.food_listings.select("Food_ID", "Provider_ID"), "Food_ID")
        .groupBy("Receiver_ID")
        .agg(
            F.sum("_claims").alias("Claims"),
            F.sum("_done").alias("Completed"),
            F.sum("_pending").alias("Pending"),
            F.sum("_cancelled").alias("Cancelled"),
            F.count_distinct("Provider_ID").alias("Distinct_Providers"),
            F.min("_first").alias("First_Claim_At"),
            F.max("_last").alias("Last_Claim_At"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return t.receivers.select("Receiver_ID", "Name", "Type", "City").join(
        per, "Receiver_ID", "left"
    ).select(
        "Receiver_ID", "Name", "Type", "City",
        *[F.coalesce(c, zero).alias(c)
          for c in ("Claims", "Completed", "Pending", "Cancelled", "Distinct_Providers")],
        "First_Claim_At", "Last_Claim_At",
    )


RECEIVER_SCORECARD_SQL = """
WITH cs AS (SELECT c.Receiver_ID, count(*) AS Claims,
              count(*) FILTER (WHERE c.Status = 'Completed') AS Completed,
              count(*) FILTER (WHERE c.Status = 'Pending') AS Pending,
              count(*) FILTER (WHERE c.Status = 'Cancelled') AS Cancelled,
              count(DISTINCT l.Provider_ID) AS Distinct_Providers,
              min(c."Timestamp") AS First_Claim_At, max(c."Timestamp") AS Last_Claim_At
       FROM claims c JOIN food_listings l ON c.Food_ID = l.Food_ID GROUP BY c.Receiver_ID)
SELECT r.Receiver_ID, r.Name, r."Type", r.City,
       COALESCE(Claims, 0) AS Claims, COALESCE(Completed, 0) AS Completed,
       COALESCE(Pending, 0) AS Pending, COALESCE(Cancelled, 0) AS Cancelled,
       COALESCE(Distinct_Providers, 0) AS Distinct_Providers, First_Claim_At, Last_Claim_At
FROM receivers r LEFT JOIN cs ON r.Receiver_ID = cs.Receiver_ID"""


def city_supply_demand(t: Tables) -> DataFrame:
    """Per city: providers, receivers, listings, quantity and claims side by side.

    Each side is reduced to one row per city, then all sides are unioned and
    summed in one aggregation: one shuffle of per-city rows, no outer joins.
    """
    zero = F.lit(0).cast("bigint")
    cols = ["Providers", "Receivers", "Listings", "Quantity", "Claims", "Completed_Claims"]

    def side(df: DataFrame, **values: Column) -> DataFrame:
        return df.select(
            F.col("City"), *[values.get(c, zero).cast("bigint").alias(c) for c in cols]
        )

    per_listing = _claims_per_listing_stats(t.claims)
    listings = t.food_listings.select(
        F.col("Location").alias("City"), "Food_ID", qty().alias("_q")
    ).join(per_listing, "Food_ID", "left")
    parts = [
        side(t.providers.select("City"), Providers=F.lit(1)),
        side(t.receivers.select("City"), Receivers=F.lit(1)),
        side(
            listings,
            Listings=F.lit(1),
            Quantity=F.col("_q"),
            Claims=F.coalesce("_claims", zero),
            Completed_Claims=F.coalesce("_done", zero),
        ),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (
        u.where(F.col("City").isNotNull())
        .groupBy("City")
        .agg(*[F.sum(c).alias(c) for c in cols])
    )


CITY_SUPPLY_DEMAND_SQL = """
WITH cl AS (SELECT Food_ID, count(*) AS k, count(*) FILTER (WHERE Status = 'Completed') AS d
            FROM claims GROUP BY Food_ID),
u AS (
  SELECT City, 1 AS Providers, 0 AS Receivers, 0 AS Listings, 0 AS Quantity,
         0 AS Claims, 0 AS Completed_Claims FROM providers
  UNION ALL SELECT City, 0, 1, 0, 0, 0, 0 FROM receivers
  UNION ALL SELECT l.Location, 0, 0, 1, COALESCE(l.Quantity, 0), COALESCE(cl.k, 0),
                   COALESCE(cl.d, 0)
  FROM food_listings l LEFT JOIN cl ON l.Food_ID = cl.Food_ID)
SELECT City, CAST(sum(Providers) AS BIGINT) AS Providers,
       CAST(sum(Receivers) AS BIGINT) AS Receivers, CAST(sum(Listings) AS BIGINT) AS Listings,
       CAST(sum(Quantity) AS BIGINT) AS Quantity, CAST(sum(Claims) AS BIGINT) AS Claims,
       CAST(sum(Completed_Claims) AS BIGINT) AS Completed_Claims
FROM u WHERE City IS NOT NULL GROUP BY City"""


def listing_claim_summary(t: Tables) -> DataFrame:
    """Per claimed listing: claims by status, distinct claimants, time span."""
    return t.claims.groupBy("Food_ID").agg(
        n("Claims"),
        _status_count("Completed").alias("Completed"),
        _status_count("Pending").alias("Pending"),
        _status_count("Cancelled").alias("Cancelled"),
        F.count_distinct("Receiver_ID").alias("Distinct_Receivers"),
        F.min("Timestamp").alias("First_Claim_At"),
        F.max("Timestamp").alias("Last_Claim_At"),
    )


LISTING_CLAIM_SUMMARY_SQL = """
SELECT Food_ID, count(*) AS Claims,
       count(*) FILTER (WHERE Status = 'Completed') AS Completed,
       count(*) FILTER (WHERE Status = 'Pending') AS Pending,
       count(*) FILTER (WHERE Status = 'Cancelled') AS Cancelled,
       count(DISTINCT Receiver_ID) AS Distinct_Receivers,
       min("Timestamp") AS First_Claim_At, max("Timestamp") AS Last_Claim_At
FROM claims GROUP BY Food_ID"""


def claims_enriched(t: Tables) -> DataFrame:
    """One wide row per claim with its listing, provider and receiver attached."""
    listing = t.food_listings.select(
        "Food_ID", "Food_Name", "Quantity", "Expiry_Date", "Location", "Food_Type",
        "Meal_Type", "Provider_ID",
    )
    provider = t.providers.select(
        "Provider_ID",
        F.col("Name").alias("Provider_Name"),
        F.col("Type").alias("Provider_Type"),
        F.col("City").alias("Provider_City"),
    )
    receiver = t.receivers.select(
        "Receiver_ID",
        F.col("Name").alias("Receiver_Name"),
        F.col("Type").alias("Receiver_Type"),
        F.col("City").alias("Receiver_City"),
    )
    return (
        meet_receivers(t.claims.join(listing, "Food_ID").join(provider, "Provider_ID"), receiver)
        .select(
            "Claim_ID", "Status", "Timestamp", "Food_ID", "Food_Name", "Quantity",
            "Expiry_Date", "Location", "Food_Type", "Meal_Type", "Provider_ID",
            "Provider_Name", "Provider_Type", "Provider_City", "Receiver_ID",
            "Receiver_Name", "Receiver_Type", "Receiver_City",
        )
    )


CLAIMS_ENRICHED_SQL = """
SELECT c.Claim_ID, c.Status, c."Timestamp", l.Food_ID, l.Food_Name, l.Quantity,
       l.Expiry_Date, l.Location, l.Food_Type, l.Meal_Type, p.Provider_ID,
       p.Name AS Provider_Name, p."Type" AS Provider_Type, p.City AS Provider_City,
       r.Receiver_ID, r.Name AS Receiver_Name, r."Type" AS Receiver_Type,
       r.City AS Receiver_City
FROM claims c JOIN food_listings l ON c.Food_ID = l.Food_ID
JOIN providers p ON l.Provider_ID = p.Provider_ID
JOIN receivers r ON c.Receiver_ID = r.Receiver_ID"""


# -- mismatches and geography --------------------------------------------------


def cross_city_claims(t: Tables) -> DataFrame:
    """Claims whose receiver city differs from the listing location, per place pair."""
    pairs = t.claims.groupBy("Food_ID", "Receiver_ID").agg(
        n("_k"), _status_count("Completed").alias("_d")
    )
    cities = t.receivers.select("Receiver_ID", F.col("City").alias("Receiver_City"))
    return (
        meet_receivers(pairs.join(t.food_listings.select("Food_ID", "Location"), "Food_ID"), cities)
        .where(F.col("Location").isNotNull() & F.col("Receiver_City").isNotNull()
               & (F.col("Location") != F.col("Receiver_City")))
        .groupBy("Location", "Receiver_City")
        .agg(F.sum("_k").alias("Claims"), F.sum("_d").alias("Completed_Claims"))
    )


CROSS_CITY_CLAIMS_SQL = """
SELECT l.Location, r.City AS Receiver_City, count(*) AS Claims,
       count(*) FILTER (WHERE c.Status = 'Completed') AS Completed_Claims
FROM claims c JOIN food_listings l ON c.Food_ID = l.Food_ID
JOIN receivers r ON c.Receiver_ID = r.Receiver_ID
WHERE l.Location IS NOT NULL AND r.City IS NOT NULL AND l.Location <> r.City
GROUP BY l.Location, r.City"""


def claims_after_expiry(t: Tables) -> DataFrame:
    """Claims dated after their listing's expiry, with the days late."""
    day = F.to_date("Timestamp")
    return (
        t.claims.join(t.food_listings.select("Food_ID", "Expiry_Date"), "Food_ID")
        .where(day > F.col("Expiry_Date"))
        .select(
            "Claim_ID", "Food_ID", "Status", "Timestamp", "Expiry_Date",
            F.datediff(day, F.col("Expiry_Date")).cast("int").alias("Days_Late"),
        )
    )


CLAIMS_AFTER_EXPIRY_SQL = """
SELECT c.Claim_ID, c.Food_ID, c.Status, c."Timestamp", l.Expiry_Date,
       CAST(CAST(c."Timestamp" AS DATE) - l.Expiry_Date AS INTEGER) AS Days_Late
FROM claims c JOIN food_listings l ON c.Food_ID = l.Food_ID
WHERE CAST(c."Timestamp" AS DATE) > l.Expiry_Date"""


def overclaimed_listings(t: Tables) -> DataFrame:
    """Listings with two or more completed claims."""
    done = (
        t.claims.where(F.col("Status") == "Completed")
        .groupBy("Food_ID")
        .agg(n("Completed_Claims"), F.count_distinct("Receiver_ID").alias("Distinct_Receivers"))
        .where(F.col("Completed_Claims") >= 2)
    )
    return done.join(t.food_listings.select("Food_ID", "Food_Name", "Quantity"), "Food_ID").select(
        "Food_ID", "Food_Name", "Quantity", "Completed_Claims", "Distinct_Receivers"
    )


OVERCLAIMED_LISTINGS_SQL = """
SELECT l.Food_ID, l.Food_Name, l.Quantity, count(*) AS Completed_Claims,
       count(DISTINCT c.Receiver_ID) AS Distinct_Receivers
FROM claims c JOIN food_listings l ON c.Food_ID = l.Food_ID
WHERE c.Status = 'Completed' GROUP BY l.Food_ID, l.Food_Name, l.Quantity
HAVING count(*) >= 2"""


def provider_type_mismatch(t: Tables) -> DataFrame:
    """Listings whose written provider type is NULL or differs from the provider's Type."""
    return (
        t.food_listings.select("Food_ID", "Provider_ID", "Provider_Type")
        .join(t.providers.select("Provider_ID", "Type"), "Provider_ID")
        .where(F.col("Provider_Type").isNull() | (F.col("Provider_Type") != F.col("Type")))
        .select("Food_ID", "Provider_ID", "Provider_Type", "Type")
    )


PROVIDER_TYPE_MISMATCH_SQL = """
SELECT l.Food_ID, l.Provider_ID, l.Provider_Type, p."Type"
FROM food_listings l JOIN providers p ON l.Provider_ID = p.Provider_ID
WHERE l.Provider_Type IS NULL OR l.Provider_Type <> p."Type\""""


def location_mismatch(t: Tables) -> DataFrame:
    """Listings whose location differs from their provider's city (two NULLs agree)."""
    return (
        t.food_listings.select("Food_ID", "Provider_ID", "Location")
        .join(t.providers.select("Provider_ID", "City"), "Provider_ID")
        .where(~F.col("Location").eqNullSafe(F.col("City")))
        .select("Food_ID", "Provider_ID", "Location", "City")
    )


LOCATION_MISMATCH_SQL = """
SELECT l.Food_ID, l.Provider_ID, l.Location, p.City
FROM food_listings l JOIN providers p ON l.Provider_ID = p.Provider_ID
WHERE l.Location IS DISTINCT FROM p.City"""


# -- time --------------------------------------------------------------------


def monthly_claims_by_status(t: Tables) -> DataFrame:
    """Claims per calendar month and status."""
    return (
        t.claims.where(F.col("Timestamp").isNotNull())
        .groupBy(F.trunc(F.to_date("Timestamp"), "month").alias("Month"), "Status")
        .agg(n("Claims"))
        .orderBy("Month", "Status")
    )


MONTHLY_CLAIMS_BY_STATUS_SQL = """
SELECT CAST(date_trunc('month', "Timestamp") AS DATE) AS Month, Status, count(*) AS Claims
FROM claims WHERE "Timestamp" IS NOT NULL GROUP BY 1, 2"""


def rolling_7day_claims(t: Tables) -> DataFrame:
    """Every day from the first to the last claim day: claims that day and in 7 days.

    The trailing sum is computed by sending each day's count to the seven days
    it contributes to and summing per day: an aggregation, not a global window,
    so no single task ever holds the whole series.
    """
    daily = (
        t.claims.where(F.col("Timestamp").isNotNull())
        .groupBy(F.to_date("Timestamp").alias("Day"))
        .agg(n("Claims"))
    )
    trailing = (
        daily.select(
            F.explode(F.sequence("Day", F.date_add("Day", 6))).alias("Day"), "Claims"
        )
        .groupBy("Day").agg(F.sum("Claims").alias("Claims_7d"))
    )
    days = daily.agg(F.min("Day").alias("lo"), F.max("Day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("Day")
    )
    zero = F.lit(0).cast("bigint")
    return (
        days.join(daily, "Day", "left")
        .join(trailing, "Day", "left")
        .select(
            "Day",
            F.coalesce("Claims", zero).alias("Claims"),
            F.coalesce("Claims_7d", zero).alias("Claims_7d"),
        )
        .orderBy("Day")
    )


ROLLING_7DAY_CLAIMS_SQL = """
WITH d AS (SELECT CAST("Timestamp" AS DATE) AS Day, count(*) AS Claims FROM claims
           WHERE "Timestamp" IS NOT NULL GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(Day), max(Day), INTERVAL 1 DAY)) AS DATE) AS Day
         FROM d)
SELECT days.Day, COALESCE(d.Claims, 0) AS Claims,
       CAST(COALESCE((SELECT sum(Claims) FROM d d2
                      WHERE d2.Day BETWEEN days.Day - 6 AND days.Day), 0) AS BIGINT) AS Claims_7d
FROM days LEFT JOIN d ON days.Day = d.Day"""


def receiver_claim_sessions(t: Tables, gap_minutes: int = 120) -> DataFrame:
    """Bursts of claims per receiver, split where the pause exceeds ``gap_minutes``.

    Two levels keep any one receiver from landing in one task. Level 1 splits
    each receiver's claims into time chunks as wide as the gap and sessionises
    each (receiver, chunk) on its own; level 2 merges chunk sessions whose
    boundary pause is within the gap. Level-2 groups hold at most one row per
    chunk or session of a receiver, which is bounded by the time span over the
    gap, not by the number of claims.
    """
    gap = gap_minutes * MICROS_PER_MINUTE
    c = t.claims.where(F.col("Timestamp").isNotNull()).select(
        "Receiver_ID", "Timestamp", micros("Timestamp").alias("_s")
    ).withColumn("_chunk", F.floor(F.col("_s") / F.lit(float(gap))).cast("bigint"))

    w1 = Window.partitionBy("Receiver_ID", "_chunk").orderBy("_s")
    local = (
        c.withColumn("_prev", F.lag("_s").over(w1))
        .withColumn(
            "_new",
            F.when(F.col("_prev").isNull() | (F.col("_s") - F.col("_prev") > gap), 1).otherwise(0),
        )
        .withColumn("_sid", F.sum("_new").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("Receiver_ID", "_chunk", "_sid")
        .agg(
            F.min("_s").alias("_start_s"),
            F.max("_s").alias("_end_s"),
            F.min("Timestamp").alias("Session_Start"),
            F.max("Timestamp").alias("Session_End"),
            n("Claims"),
        )
    )
    w2 = Window.partitionBy("Receiver_ID").orderBy("_start_s")
    return (
        local.withColumn("_prev_end", F.lag("_end_s").over(w2))
        .withColumn(
            "_new",
            F.when(
                F.col("_prev_end").isNull() | (F.col("_start_s") - F.col("_prev_end") > gap), 1
            ).otherwise(0),
        )
        .withColumn("_gid", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("Receiver_ID", "_gid")
        .agg(
            F.min("Session_Start").alias("Session_Start"),
            F.max("Session_End").alias("Session_End"),
            F.sum("Claims").alias("Claims"),
        )
        .select("Receiver_ID", "Session_Start", "Session_End", "Claims")
    )


def receiver_sessions_sql(gap_minutes: int = 120) -> str:
    return f"""
WITH c AS (SELECT Receiver_ID, "Timestamp" AS ts FROM claims WHERE "Timestamp" IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                      OR ts - lag(ts) OVER w > INTERVAL {gap_minutes} MINUTE THEN 1 ELSE 0 END AS nw
      FROM c WINDOW w AS (PARTITION BY Receiver_ID ORDER BY ts)),
g AS (SELECT *, sum(nw) OVER (PARTITION BY Receiver_ID ORDER BY ts
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT Receiver_ID, min(ts) AS Session_Start, max(ts) AS Session_End, count(*) AS Claims
FROM g GROUP BY Receiver_ID, sid"""


RECEIVER_CLAIM_SESSIONS_SQL = receiver_sessions_sql(120)


def receiver_cohort_retention(t: Tables) -> DataFrame:
    """Receivers by month of first claim, and how many claim in each later month."""
    active = (
        t.claims.where(F.col("Timestamp").isNotNull())
        .select("Receiver_ID", F.trunc(F.to_date("Timestamp"), "month").alias("Month"))
        .distinct()
    )
    cohort = active.groupBy("Receiver_ID").agg(F.min("Month").alias("Cohort_Month"))
    sizes = cohort.groupBy("Cohort_Month").agg(n("Cohort_Size"))
    months_since = (
        (F.year("Month") - F.year("Cohort_Month")) * 12 + F.month("Month") - F.month("Cohort_Month")
    ).cast("int")
    return (
        active.join(cohort, "Receiver_ID")
        .groupBy("Cohort_Month", months_since.alias("Months_Since"))
        .agg(n("Active_Receivers"))
        .join(sizes, "Cohort_Month")
        .select("Cohort_Month", "Months_Since", "Cohort_Size", "Active_Receivers")
        .orderBy("Cohort_Month", "Months_Since")
    )


RECEIVER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT Receiver_ID, CAST(date_trunc('month', "Timestamp") AS DATE) AS m
           FROM claims WHERE "Timestamp" IS NOT NULL),
c AS (SELECT Receiver_ID, min(m) AS cm FROM a GROUP BY Receiver_ID),
s AS (SELECT cm, count(*) AS size FROM c GROUP BY cm)
SELECT c.cm AS Cohort_Month,
       CAST((year(a.m) - year(c.cm)) * 12 + month(a.m) - month(c.cm) AS INTEGER) AS Months_Since,
       s.size AS Cohort_Size, count(*) AS Active_Receivers
FROM a JOIN c ON a.Receiver_ID = c.Receiver_ID JOIN s ON c.cm = s.cm
GROUP BY 1, 2, 3"""


def top_receivers_per_city(t: Tables, k: int = 3) -> DataFrame:
    """Per receiver city, the ``k`` receivers with the most claims (ties: lower key)."""
    counts = t.claims.groupBy("Receiver_ID").agg(n("Claims"))
    w = Window.partitionBy("City").orderBy(F.desc("Claims"), "Receiver_ID")
    return (
        counts.join(
            t.receivers.where(F.col("City").isNotNull()).select("Receiver_ID", "City", "Name"),
            "Receiver_ID",
        )
        .withColumn("Rank", F.row_number().over(w))
        .where(F.col("Rank") <= k)
        .select("City", F.col("Rank").cast("int").alias("Rank"), "Receiver_ID", "Name", "Claims")
        .orderBy("City", "Rank")
    )


def top_receivers_sql(k: int = 3) -> str:
    return f"""
SELECT City, CAST(rk AS INTEGER) AS Rank, Receiver_ID, Name, Claims FROM (
  SELECT r.City, r.Receiver_ID, r.Name, x.Claims,
         row_number() OVER (PARTITION BY r.City ORDER BY x.Claims DESC, r.Receiver_ID) AS rk
  FROM (SELECT Receiver_ID, count(*) AS Claims FROM claims GROUP BY Receiver_ID) x
  JOIN receivers r ON x.Receiver_ID = r.Receiver_ID WHERE r.City IS NOT NULL)
WHERE rk <= {k}"""


TOP_RECEIVERS_PER_CITY_SQL = top_receivers_sql(3)


# -- parties -------------------------------------------------------------------


def shared_contacts(t: Tables) -> DataFrame:
    """Normalised contacts found on two or more provider or receiver rows."""
    p = t.providers.select(contact_key("Contact").alias("Contact"),
                           F.lit(1).alias("p"), F.lit(0).alias("r"))
    r = t.receivers.select(contact_key("Contact").alias("Contact"),
                           F.lit(0).alias("p"), F.lit(1).alias("r"))
    return (
        p.unionByName(r)
        .where(F.col("Contact").isNotNull())
        .groupBy("Contact")
        .agg(F.sum("p").cast("bigint").alias("Providers"), F.sum("r").cast("bigint").alias("Receivers"))
        .where(F.col("Providers") + F.col("Receivers") >= 2)
    )


def duplicate_provider_names(t: Tables) -> DataFrame:
    """Providers sharing a name and city up to case and spacing.

    The output lists every key of a group, so a group's keys are collected;
    groups are parties with one name in one city, and partial aggregation
    merges them map-side before the shuffle.
    """
    keyed = t.providers.select(
        fold_case(squash_ws("Name")).alias("Name_Key"),
        fold_case(squash_ws("City")).alias("City_Key"),
        "Provider_ID",
    )
    return (
        keyed.groupBy("Name_Key", "City_Key")
        .agg(n("Providers"), F.array_sort(F.collect_list("Provider_ID")).alias("Provider_IDs"))
        .where(F.col("Providers") >= 2)
    )


def _sql_trim(col: str) -> str:
    return f"regexp_replace({col}, '{TRIM_PATTERN}', '', 'g')"


def _sql_squash(col: str) -> str:
    return f"regexp_replace({_sql_trim(col)}, '{INNER_SPACE_PATTERN}', ' ', 'g')"


def folded_sql(col: str) -> str:
    return f"replace(lower({_sql_squash(col)}), 'ß', 'ss')"


SHARED_CONTACTS_SQL = f"""
WITH u AS (
  SELECT lower({_sql_trim("Contact")}) AS k, 1 AS p, 0 AS r FROM providers
  UNION ALL SELECT lower({_sql_trim("Contact")}), 0, 1 FROM receivers)
SELECT k AS Contact, CAST(sum(p) AS BIGINT) AS Providers, CAST(sum(r) AS BIGINT) AS Receivers
FROM u WHERE k IS NOT NULL AND k NOT IN ('', 'na') GROUP BY k HAVING count(*) >= 2"""

DUPLICATE_PROVIDER_NAMES_SQL = f"""
SELECT {folded_sql("Name")} AS Name_Key, {folded_sql("City")} AS City_Key,
       count(*) AS Providers, list_sort(list(Provider_ID)) AS Provider_IDs
FROM providers GROUP BY 1, 2 HAVING count(*) >= 2"""
