"""Keeping the register of providers and receivers in order, and matching receivers to food.

Providers registered more than once are merged, corrections to profiles applied, and receivers
recommended for listings that nobody has claimed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.text import fold_case, squash_ws
from larder.model import PROVIDERS, RECEIVERS, TableSpec
from larder.operators.insights import EXPIRING_UNCLAIMED_LISTINGS_SQL, folded_sql, expiring_unclaimed_listings
from larder.operators.load import Tables


def merged_provider_keys(providers: DataFrame) -> DataFrame:
    """``Provider_ID, Survivor`` for every provider that is merged into another one.

    Providers with one name in one city, up to case and spacing, are one business, and
    its least key survives. Providers without a name or city are never merged.
    """
    keyed = providers.select(
        "Provider_ID", fold_case(squash_ws("Name")).alias("name"), fold_case(squash_ws("City")).alias("city")
    ).where("name != '' AND city != ''")
    # Survivors of businesses with several keys are few, and found with partial aggregation.
    survivors = keyed.groupBy("name", "city").agg(F.min("Provider_ID").alias("Survivor"), F.count("*").alias("n")).where("n > 1")
    return keyed.join(survivors, ["name", "city"]).where("Provider_ID != Survivor").select("Provider_ID", "Survivor")


def with_surviving_providers(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` with each ``Provider_ID`` replaced by the surviving one."""
    found = rows.join(merged, "Provider_ID", "left").withColumn("Provider_ID", F.coalesce("Survivor", "Provider_ID"))
    return found.select(*rows.columns)


def merge_duplicate_providers(providers: DataFrame, listings: DataFrame, merged: DataFrame) -> DataFrame:
    """The surviving providers with ``Merged_IDs`` and the number of ``Listings`` of the whole business.

    ``listings`` already name surviving providers.
    """
    gone = merged.groupBy(F.col("Survivor").alias("Provider_ID")).agg(F.array_sort(F.collect_list("Provider_ID")).alias("Merged_IDs"))
    counts = listings.groupBy("Provider_ID").agg(F.count("*").alias("Listings"))
    kept = providers.join(merged, "Provider_ID", "left_anti").join(gone, "Provider_ID", "left").join(counts, "Provider_ID", "left")
    nothing = F.array().cast("array<bigint>")
    return kept.select(
        *PROVIDERS.column_names, F.coalesce("Merged_IDs", nothing).alias("Merged_IDs"), F.coalesce("Listings", F.lit(0)).alias("Listings")
    )


MERGE_DUPLICATE_PROVIDERS_SQL = f"""
WITH keyed AS (
  SELECT *, {folded_sql("Name")} AS nk, {folded_sql("City")} AS ck FROM providers),
business AS (
  SELECT *, CASE WHEN nk <> '' AND ck <> '' THEN min(Provider_ID) OVER (PARTITION BY nk, ck) ELSE Provider_ID END AS s FROM keyed)
SELECT p.Provider_ID, p.Name, p."Type", p.Address, p.City, p.Contact,
       list_sort(coalesce((SELECT list(b.Provider_ID) FROM business b WHERE b.s = p.s AND b.Provider_ID <> p.s), [])) AS Merged_IDs,
       (SELECT count(*) FROM food_listings l JOIN business b ON l.Provider_ID = b.Provider_ID WHERE b.s = p.s) AS Listings
FROM business p WHERE p.Provider_ID = p.s"""


def recommend_receivers(t: Tables, as_of: dt.date | str | None = None, days: int = 7, k: int = 3) -> DataFrame:
    """The ``k`` best local receivers for each unclaimed listing that expires within ``days``.

    Best are those with most completed claims of the same type of food, anywhere. Receivers are ranked
    once per city and type of food, so each listing meets at most ``k`` rows.
    """
    done = t.claims.where("Status = 'Completed'").groupBy("Food_ID", "Receiver_ID").agg(F.count("*").alias("n"))
    record = done.join(t.food_listings.select("Food_ID", "Food_Type"), "Food_ID")
    record = record.groupBy("Receiver_ID", "Food_Type").agg(F.sum("n").alias("Completed_Claims"))
    local = record.join(t.receivers.where("City != ''").select("Receiver_ID", "Name", "Contact", "City"), "Receiver_ID")
    best = Window.partitionBy("City", "Food_Type").orderBy(F.desc("Completed_Claims"), "Receiver_ID")
    local = local.withColumn("Rank", F.row_number().over(best)).where(F.col("Rank") <= k)
    wanted = expiring_unclaimed_listings(t, as_of, days).select("Food_ID", F.col("Location").alias("City"), "Food_Type")
    return wanted.join(local, ["City", "Food_Type"]).select("Food_ID", "Rank", "Receiver_ID", "Name", "Contact", "Completed_Claims")


RECOMMEND_RECEIVERS_SQL = f"""
SELECT Food_ID, CAST(rk AS INTEGER) AS Rank, Receiver_ID, Name, Contact, n AS Completed_Claims FROM (
  SELECT e.Food_ID, r.Receiver_ID, r.Name, r.Contact, x.n,
         row_number() OVER (PARTITION BY e.Food_ID ORDER BY x.n DESC, r.Receiver_ID) AS rk
  FROM ({EXPIRING_UNCLAIMED_LISTINGS_SQL}) e
  JOIN receivers r ON r.City = e.Location AND r.City <> ''
  JOIN (SELECT c.Receiver_ID, l.Food_Type, count(*) AS n FROM claims c JOIN food_listings l ON c.Food_ID = l.Food_ID
        WHERE c.Status = 'Completed' GROUP BY 1, 2) x ON x.Receiver_ID = r.Receiver_ID AND x.Food_Type = e.Food_Type)
WHERE rk <= 3"""


EDITS = {"update_provider": PROVIDERS, "update_receiver": RECEIVERS}


def judged_profile_edits(edits: DataFrame) -> DataFrame:
    """``edits`` with ``Reason``: why an edit is refused, or NULL. Keys are not looked up."""
    unknown = F.lit(False)
    for form, spec in EDITS.items():
        unknown = unknown | ((F.col("form") == form) & ~F.col("Type").isin(*spec.category("Type").allowed))
    return edits.withColumn("Reason", F.when(F.col("Name").isNull(), "missing_name").when(unknown, "bad_category"))


def edited_profiles(table: DataFrame, spec: TableSpec, judged: DataFrame) -> DataFrame:
    """``table`` after all edits, with ``Applied_Edits`` and ``Rejected_Edits`` of each row.

    An edit carries the whole profile, so the last one that is not refused gives the row.
    """
    form = next(f for f, s in EDITS.items() if s is spec)
    fields, accepted = [c for c in spec.column_names if c != spec.key], F.col("Reason").isNull()
    last = judged.where(F.col("form") == form).groupBy(spec.key).agg(
        F.max_by(F.struct(*fields), F.when(accepted, F.col("seq"))).alias("_new"),
        F.count_if(accepted).alias("Applied_Edits"),
        F.count_if(~accepted).alias("Rejected_Edits"),
    )
    new = [F.when(F.col("Applied_Edits") > 0, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in fields]
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("Applied_Edits", "Rejected_Edits")]
    return table.join(last, spec.key, "left").select(spec.key, *new, *counts)


def _edited_sql(spec: TableSpec, form: str) -> str:
    allowed = ", ".join(f"'{v}'" for v in spec.category("Type").allowed)
    good = f"e.Name IS NOT NULL AND (e.\"Type\" IS NULL OR e.\"Type\" IN ({allowed}))"
    new = [
        f'CASE WHEN v.seq IS NULL THEN t."{c}" ELSE v."{c}" END AS "{c}"' if c in spec.column_names else f"CAST(NULL AS VARCHAR) AS {c}"
        for c in ("Name", "Type", "Address", "City", "Contact")
    ]
    mine = f"FROM profile_edits e WHERE e.form = '{form}' AND e.{spec.key} = t.{spec.key}"
    return f"""
SELECT '{spec.name}' AS Table_Name, t.{spec.key} AS Key_Value, {", ".join(new)},
       (SELECT count(*) {mine} AND ({good})) AS Applied_Edits, (SELECT count(*) {mine} AND NOT ({good})) AS Rejected_Edits
FROM {spec.name} t LEFT JOIN profile_edits v ON v.seq = (SELECT max(e.seq) {mine} AND ({good}))"""


APPLY_PROFILE_EDITS_SQL = " UNION ALL ".join(_edited_sql(spec, form) for form, spec in EDITS.items())
