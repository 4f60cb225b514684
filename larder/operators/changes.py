"""Batches of one kind of change to one table: inserts, updates, cascading deletes.

Each function applies a DataFrame of changes, ordered by ``seq``, and returns
the new table(s); the result equals submitting the rows one at a time:

* **insert** keeps a row only when its key is new, its parents exist and its
  values keep the table's rules; among rows with one key the first *valid* one
  wins (validate, then deduplicate);
* **update** applies the last valid change per key to present keys; unknown keys
  are ignored, and a change to NULL is a change;
* **delete** ignores unknown keys and cascades to dependent listings and claims.

The table's rules are those of the audits: a name, no negative quantity, and
categories from their allowed sets or NULL. ``rejected_inserts`` and
``rejected_updates`` return the rows left out, each with its first reason.

A batch of a single kind needs no ordering across keys, so these are plain
joins on keys, a partial-limit window per key and one left join. For a log
mixing kinds, use :mod:`larder.operators.submissions`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.model import CLAIMS, FOOD_LISTINGS, PROVIDERS, RECEIVERS, TableSpec
from larder.operators.load import Tables, meet_receivers

PARENTS = {
    "food_listings": (("Provider_ID", PROVIDERS),),
    "claims": (("Food_ID", FOOD_LISTINGS), ("Receiver_ID", RECEIVERS)),
}
UPDATABLE = {"food_listings": ("Quantity", "Expiry_Date"), "claims": ("Status",)}


def _broken_rule(spec: TableSpec, columns: Iterable[str]) -> Column:
    """The first rule that a row's values in ``columns`` break, or NULL."""
    rules = [F.when(F.col(spec.key).isNull(), "null_key")]
    for c in columns:
        if c in ("Name", "Food_Name"):
            rules.append(F.when(F.col(c).isNull(), "missing_name"))
        elif c == "Quantity":
            rules.append(F.when(F.col(c) < 0, "negative_quantity"))
        elif category := spec.category(c):
            rules.append(F.when(~F.col(c).isin(*category.allowed), "unknown_category"))
    return F.coalesce(*rules)


def _judged_inserts(t: Tables, spec: TableSpec, rows: DataFrame) -> DataFrame:
    """``rows`` with ``Reason``: why a row cannot be inserted, other rows of the batch aside."""
    # Keys compress so well that Spark would take large tables of them for small and broadcast them.
    present = t.get(spec.name).select(spec.key, F.lit(True).alias("_present")).hint("merge")
    judged = rows.join(present, spec.key, "left")
    known = F.lit(True)
    for fk, parent in PARENTS.get(spec.name, ()):
        found = t.get(parent.name).select(F.col(parent.key).alias(fk), F.lit(True).alias(f"_{fk}")).hint("merge")
        judged = judged.join(found, fk, "left")
        known = known & F.col(f"_{fk}").isNotNull()
    reason = F.coalesce(
        _broken_rule(spec, spec.column_names),
        F.when(F.col("_present"), "duplicate_key"),
        F.when(~known, "unknown_parent"),
    )
    return judged.withColumn("Reason", reason).select(*rows.columns, "Reason")


def _numbered(judged: DataFrame, key: str) -> DataFrame:
    """The valid rows, counted off per key in ``_n``."""
    first = Window.partitionBy(key).orderBy("seq")
    return judged.where(F.col("Reason").isNull()).withColumn("_n", F.row_number().over(first))


def insert(t: Tables, spec: TableSpec, rows: DataFrame) -> DataFrame:
    """``spec``'s table with the valid new rows of ``rows`` (columns of the table plus seq)."""
    new = _numbered(_judged_inserts(t, spec, rows), spec.key).where(F.col("_n") == 1)
    return t.get(spec.name).select(*spec.column_names).unionByName(
        new.select(*[F.col(c).cast(t_).alias(c) for c, t_ in spec.columns])
    )


def rejected_inserts(t: Tables, spec: TableSpec, rows: DataFrame) -> DataFrame:
    """The rows that ``insert`` leaves out, with ``Reason``."""
    judged = _judged_inserts(t, spec, rows)
    later = _numbered(judged, spec.key).where(F.col("_n") > 1).drop("_n")
    return judged.where(F.col("Reason").isNotNull()).unionByName(
        later.withColumn("Reason", F.lit("duplicate_key"))
    )


def update(t: Tables, spec: TableSpec, changes: DataFrame) -> DataFrame:
    """``spec``'s table with the last valid change per present key applied."""
    columns = UPDATABLE[spec.name]
    last = (
        changes.where(_broken_rule(spec, columns).isNull())
        .groupBy(spec.key)
        .agg(F.max_by(F.struct(*columns), "seq").alias("_new"))
    )
    table = t.get(spec.name)
    return table.join(last, spec.key, "left").select(
        *[
            F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
            if c in columns else F.col(c)
            for c in spec.column_names
        ]
    )


def rejected_updates(t: Tables, spec: TableSpec, changes: DataFrame) -> DataFrame:
    """The changes that break a rule or name no present key, with ``Reason``."""
    present = t.get(spec.name).select(spec.key, F.lit(True).alias("_present")).hint("merge")
    reason = F.coalesce(
        _broken_rule(spec, UPDATABLE[spec.name]), F.when(F.col("_present").isNull(), "unknown_key")
    )
    judged = changes.join(present, spec.key, "left").withColumn("Reason", reason)
    return judged.where(F.col("Reason").isNotNull()).select(*changes.columns, "Reason")


def delete(t: Tables, spec: TableSpec, keys: DataFrame) -> Tables:
    """All four tables after deleting ``keys`` (a column named like the key) from ``spec``."""
    gone = keys.where(F.col(spec.key).isNotNull()).select(spec.key).distinct()
    p, r, l, c = t.providers, t.receivers, t.food_listings, t.claims
    if spec.name == "providers":
        p = p.join(gone, "Provider_ID", "left_anti")
        l = l.join(p.select("Provider_ID"), "Provider_ID", "left_semi")
    elif spec.name == "receivers":
        r = r.join(gone, "Receiver_ID", "left_anti")
    elif spec.name == "food_listings":
        l = l.join(gone, "Food_ID", "left_anti")
    else:
        c = c.join(gone, "Claim_ID", "left_anti")
    if spec.name in ("providers", "food_listings"):
        c = c.join(l.select("Food_ID"), "Food_ID", "left_semi")
    if spec.name == "receivers":
        c = meet_receivers(c, r.select("Receiver_ID"), "left_semi")
    specs = (PROVIDERS, RECEIVERS, FOOD_LISTINGS, CLAIMS)
    return Tables(*(x.select(*s.column_names) for x, s in zip((p, r, l, c), specs)))


def remaining_keys(t: Tables) -> DataFrame:
    """``Table_Name, Row_Key`` of every row of the four tables."""
    out = None
    for s in (PROVIDERS, RECEIVERS, FOOD_LISTINGS, CLAIMS):
        part = t.get(s.name).select(F.lit(s.name).alias("Table_Name"), F.col(s.key).alias("Row_Key"))
        out = part if out is None else out.unionByName(part)
    return out


def forms_of(log: DataFrame, form: str) -> DataFrame:
    """The submissions of one form kind from the form log."""
    return log.where(F.col("form") == form)


# Reference SQL (DuckDB) over the loaded tables plus the form log.

def _sql_cols(spec: TableSpec) -> str:
    return ", ".join(f'"{c}"' for c in spec.column_names)


def _rules_sql(spec: TableSpec, columns: Iterable[str]) -> list[str]:
    rules = [f"{spec.key} IS NOT NULL"]
    rules += [f"{c} IS NOT NULL" for c in columns if c.endswith("Name")]
    rules += ["(Quantity >= 0 OR Quantity IS NULL)"] if "Quantity" in columns else []
    return rules + [f"({c.column} IN {c.allowed} OR {c.column} IS NULL)" for c in spec.categories if c.column in columns]


def insert_sql(spec: TableSpec, form: str) -> str:
    conds = _rules_sql(spec, spec.column_names)
    conds.append(f"{spec.key} NOT IN (SELECT {spec.key} FROM {spec.name})")
    for fk, parent in PARENTS.get(spec.name, ()):
        conds.append(f"{fk} IN (SELECT {parent.key} FROM {parent.name})")
    cols = _sql_cols(spec)
    return (
        f"SELECT {cols} FROM {spec.name} UNION ALL SELECT {cols} FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY {spec.key} ORDER BY seq) AS n "
        f"FROM form_submissions WHERE form = '{form}' AND {' AND '.join(conds)}) WHERE n = 1"
    )


def update_sql(spec: TableSpec, form: str) -> str:
    columns = UPDATABLE[spec.name]
    picks = ", ".join(f'"{c}" AS "_{c}"' for c in columns)
    sel = ", ".join(
        f'CASE WHEN u.{spec.key} IS NOT NULL THEN u."_{c}" ELSE t."{c}" END AS "{c}"'
        if c in columns else f't."{c}"'
        for c in spec.column_names
    )
    return (
        f"SELECT {sel} FROM {spec.name} t LEFT JOIN (SELECT {spec.key}, {picks} FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY {spec.key} ORDER BY seq DESC) AS n "
        f"FROM form_submissions WHERE form = '{form}' AND {' AND '.join(_rules_sql(spec, columns))}) WHERE n = 1"
        f") u ON t.{spec.key} = u.{spec.key}"
    )


def delete_sql(spec: TableSpec, form: str) -> str:
    gone = f"(SELECT {spec.key} FROM form_submissions WHERE form = '{form}' AND {spec.key} IS NOT NULL)"
    p = "SELECT * FROM providers" + (f" WHERE Provider_ID NOT IN {gone}" if spec.name == "providers" else "")
    r = "SELECT * FROM receivers" + (f" WHERE Receiver_ID NOT IN {gone}" if spec.name == "receivers" else "")
    l_ = "SELECT * FROM food_listings WHERE Provider_ID IN (SELECT Provider_ID FROM p2)"
    if spec.name == "food_listings":
        l_ += f" AND Food_ID NOT IN {gone}"
    c = ("SELECT * FROM claims WHERE Food_ID IN (SELECT Food_ID FROM l2) "
         "AND Receiver_ID IN (SELECT Receiver_ID FROM r2)")
    if spec.name == "claims":
        c += f" AND Claim_ID NOT IN {gone}"
    return (
        f"WITH p2 AS ({p}), r2 AS ({r}), l2 AS ({l_}), c2 AS ({c}) "
        "SELECT 'providers' AS Table_Name, Provider_ID AS Row_Key FROM p2 "
        "UNION ALL SELECT 'receivers', Receiver_ID FROM r2 "
        "UNION ALL SELECT 'food_listings', Food_ID FROM l2 "
        "UNION ALL SELECT 'claims', Claim_ID FROM c2"
    )


INSERT_LISTINGS_SQL = insert_sql(FOOD_LISTINGS, "add_listing")
UPDATE_LISTINGS_SQL = update_sql(FOOD_LISTINGS, "update_listing")
DELETE_LISTINGS_SQL = delete_sql(FOOD_LISTINGS, "delete_listing")
INSERT_CLAIMS_SQL = insert_sql(CLAIMS, "add_claim")
UPDATE_CLAIM_STATUS_SQL = update_sql(CLAIMS, "update_claim")
DELETE_CLAIMS_SQL = delete_sql(CLAIMS, "delete_claim")
INSERT_PROVIDERS_SQL = insert_sql(PROVIDERS, "add_provider")
INSERT_RECEIVERS_SQL = insert_sql(RECEIVERS, "add_receiver")
DELETE_PROVIDERS_SQL = delete_sql(PROVIDERS, "delete_provider")
DELETE_RECEIVERS_SQL = delete_sql(RECEIVERS, "delete_receiver")
