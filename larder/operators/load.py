"""Cleaning jobs: raw feeds to the four loaded tables, plus the rejected lines.

Each feed is cleaned the same way:

1. lines with no key are dropped;
2. per key only the line with the smallest ``line_no`` is *considered* (exact
   copies of a line share its ``line_no``, so they count once); later lines with
   that key are dropped even when the considered line turns out bad;
3. the considered line is checked (parent present, name present, quantity not
   negative) and kept or rejected with the first failing reason;
4. text fields are parsed and categories normalised.

Step 2 is ``row_number() == 1`` over a window per key. Spark plans it with a
partial ``WindowGroupLimit`` before the shuffle, so a key repeated on many lines
ships at most one row per map task: hot keys do not pile into one task.
Parent checks are left outer joins to the parent's key column; the parent is
unique on its key, so they never multiply rows, and adaptive execution picks a
broadcast only when the measured parent size is below the threshold. One receiver
may make a tenth of all claims, so claims meet receivers on the key and a salt,
always in a sort-merge join.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.parse import (
    ISO_DATE_PATTERN,
    ISO_TIME_PATTERN,
    QUANTITY_PATTERN,
    US_DATE_PATTERN,
    US_TIME_PATTERN,
    parse_claim_time,
    parse_date,
    parse_quantity,
)
from larder.functions.text import TRIM_PATTERN, normalize_category
from larder.model import CLAIMS, FOOD_LISTINGS, PROVIDERS, RECEIVERS, TableSpec
from larder.sources.feeds import Feeds

REASON = "_reason"


@dataclass(frozen=True)
class Tables:
    """The four loaded tables."""

    providers: DataFrame
    receivers: DataFrame
    food_listings: DataFrame
    claims: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "providers": self.providers,
            "receivers": self.receivers,
            "food_listings": self.food_listings,
            "claims": self.claims,
        }


def first_line_per_key(feed: DataFrame, key: str) -> DataFrame:
    """Per non-null key, the line with the smallest ``line_no``."""
    w = Window.partitionBy(key).orderBy("line_no")
    return (
        feed.where(F.col(key).isNotNull())
        .withColumn("_pos", F.row_number().over(w))
        .where(F.col("_pos") == 1)
        .drop("_pos")
    )


def _first_failure(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check, NULL when all pass."""
    out = None
    for failed, reason in checks:
        out = F.when(failed, F.lit(reason)) if out is None else out.when(failed, F.lit(reason))
    return out


def _parent_marker(parent: DataFrame, key: str, alias: str) -> DataFrame:
    return parent.select(F.col(key).alias(alias), F.lit(True).alias(alias + "_ok"))


#: One receiver may make a tenth of all claims; its claims are dealt out this many ways.
RECEIVER_SALTS = 16


def _salted_receivers(receivers: DataFrame, alias: str) -> DataFrame:
    """The receivers' keys once per salt, to be joined on the key and :func:`_salt`."""
    return _once_per_salt(receivers.select(F.col("Receiver_ID").alias(alias)))


def _once_per_salt(receivers: DataFrame) -> DataFrame:
    """``receivers`` with each ``_salt``, never broadcast.

    Size estimates do not count the copies, so that a broadcast could exceed the driver's memory.
    """
    salts = F.explode(F.sequence(F.lit(0), F.lit(RECEIVER_SALTS - 1)))
    return receivers.withColumn("_salt", salts).hint("merge")


def _salt() -> Column:
    return F.pmod(F.xxhash64("line_no"), F.lit(RECEIVER_SALTS)).cast("int")


def meet_receivers(rows: DataFrame, receivers: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``receivers`` on ``Receiver_ID``, the rows of a busy receiver spread over tasks.

    ``rows`` have ``Food_ID``, whose hash deals them out. ``how`` may also be ``left_semi`` or ``left_anti``.
    """
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64("Food_ID"), F.lit(RECEIVER_SALTS)).cast("int"))
    return dealt.join(_once_per_salt(receivers), ["Receiver_ID", "_salt"], how).drop("_salt")


def screen_providers(feed: DataFrame) -> DataFrame:
    """Considered provider lines, cleaned, with ``_reason`` NULL when kept."""
    cat = PROVIDERS.category("Type")
    first = first_line_per_key(feed, PROVIDERS.key)
    return first.select(
        "line_no",
        "Provider_ID",
        "Name",
        normalize_category("Type", cat).alias("Type"),
        "Address",
        "City",
        "Contact",
        _first_failure((F.col("Name").isNull(), "missing_name")).alias(REASON),
    )


def screen_receivers(feed: DataFrame) -> DataFrame:
    cat = RECEIVERS.category("Type")
    first = first_line_per_key(feed, RECEIVERS.key)
    return first.select(
        "line_no",
        "Receiver_ID",
        "Name",
        normalize_category("Type", cat).alias("Type"),
        "City",
        "Contact",
        _first_failure((F.col("Name").isNull(), "missing_name")).alias(REASON),
    )


def screen_listings(feed: DataFrame, providers: DataFrame) -> DataFrame:
    first = first_line_per_key(feed, FOOD_LISTINGS.key)
    parent = _parent_marker(providers, "Provider_ID", "_pid")
    j = first.join(parent, first["Provider_ID"] == parent["_pid"], "left")
    qty = parse_quantity(F.col("Quantity"))
    return j.select(
        "line_no",
        "Food_ID",
        "Food_Name",
        qty.alias("Quantity"),
        parse_date(F.col("Expiry_Date")).alias("Expiry_Date"),
        first["Provider_ID"],
        "Provider_Type",
        "Location",
        normalize_category("Food_Type", FOOD_LISTINGS.category("Food_Type")).alias("Food_Type"),
        normalize_category("Meal_Type", FOOD_LISTINGS.category("Meal_Type")).alias("Meal_Type"),
        _first_failure(
            (F.col("_pid_ok").isNull(), "unknown_parent"),
            (F.col("Food_Name").isNull(), "missing_name"),
            (qty < 0, "negative_quantity"),
        ).alias(REASON),
    )


def screen_claims(feed: DataFrame, listings: DataFrame, receivers: DataFrame) -> DataFrame:
    first = first_line_per_key(feed, CLAIMS.key)
    lp = _parent_marker(listings, "Food_ID", "_fid")
    rp = _salted_receivers(receivers, "_rid")
    j = first.join(lp, first["Food_ID"] == lp["_fid"], "left").join(
        rp, (first["Receiver_ID"] == rp["_rid"]) & (_salt() == rp["_salt"]), "left"
    )
    return j.select(
        "line_no",
        "Claim_ID",
        first["Food_ID"],
        first["Receiver_ID"],
        normalize_category("Status", CLAIMS.category("Status")).alias("Status"),
        parse_claim_time(F.col("Timestamp")).alias("Timestamp"),
        _first_failure(
            (F.col("_fid_ok").isNull() | F.col("_rid").isNull(), "unknown_parent"),
        ).alias(REASON),
    )


def kept_rows(screened: DataFrame, spec: TableSpec) -> DataFrame:
    return screened.where(F.col(REASON).isNull()).select(*spec.column_names)


def load_providers(feed: DataFrame) -> DataFrame:
    """Providers table: one row per kept Provider_ID."""
    return kept_rows(screen_providers(feed), PROVIDERS)


def load_receivers(feed: DataFrame) -> DataFrame:
    """Receivers table: one row per kept Receiver_ID."""
    return kept_rows(screen_receivers(feed), RECEIVERS)


def load_food_listings(feed: DataFrame, providers: DataFrame) -> DataFrame:
    """Listings of known providers with a name and a non-negative quantity."""
    return kept_rows(screen_listings(feed, providers), FOOD_LISTINGS)


def load_claims(feed: DataFrame, listings: DataFrame, receivers: DataFrame) -> DataFrame:
    """Claims whose listing and receiver survived their own loads."""
    return kept_rows(screen_claims(feed, listings, receivers), CLAIMS)


def load_tables(
    feeds: Feeds, stage: Callable[[DataFrame], DataFrame] | None = None
) -> Tables:
    """All four loads, parents first.

    ``stage`` (for example ``lambda df: df.checkpoint()``) is applied to each
    table as soon as it is loaded, and children are built on the staged parent,
    so a job that reads the tables many times computes each load once.
    """
    keep = stage or (lambda df: df)
    providers = keep(load_providers(feeds.providers))
    receivers = keep(load_receivers(feeds.receivers))
    listings = keep(load_food_listings(feeds.food_listings, providers))
    claims = keep(load_claims(feeds.claims, listings, receivers))
    return Tables(providers, receivers, listings, claims)


def rejects_of(spec: TableSpec, feed: DataFrame, screened: DataFrame) -> DataFrame:
    key = spec.key
    table = F.lit(spec.name).alias("Table_Name")
    null_key = feed.where(F.col(key).isNull()).select(
        table, "line_no", F.lit(None).cast("bigint").alias("Key_Value"),
        F.lit("null_key").alias("Reason"),
    )
    # Keys compress so well that Spark would take large tables of them for small and broadcast them.
    considered = screened.select(key, "line_no").hint("merge")
    later = (
        feed.where(F.col(key).isNotNull())
        .select(key, "line_no")
        .join(considered, [key, "line_no"], "left_anti")
        .select(table, "line_no", F.col(key).alias("Key_Value"),
                F.lit("duplicate_key").alias("Reason"))
    )
    failed = screened.where(F.col(REASON).isNotNull()).select(
        table, "line_no", F.col(key).alias("Key_Value"), F.col(REASON).alias("Reason")
    )
    # exact copies of a line share its line_no: report each line once
    return null_key.unionByName(later).dropDuplicates(["line_no"]).unionByName(failed)


def load_rejects(feeds: Feeds) -> DataFrame:
    """Every feed line the loads leave out, with the first reason that excludes it."""
    sp = screen_providers(feeds.providers)
    sr = screen_receivers(feeds.receivers)
    providers, receivers = kept_rows(sp, PROVIDERS), kept_rows(sr, RECEIVERS)
    sl = screen_listings(feeds.food_listings, providers)
    listings = kept_rows(sl, FOOD_LISTINGS)
    sc = screen_claims(feeds.claims, listings, receivers)
    parts = [
        rejects_of(PROVIDERS, feeds.providers, sp),
        rejects_of(RECEIVERS, feeds.receivers, sr),
        rejects_of(FOOD_LISTINGS, feeds.food_listings, sl),
        rejects_of(CLAIMS, feeds.claims, sc),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rejects_summary(rejects: DataFrame) -> DataFrame:
    """Rejected lines per table and reason: the data-quality headline of a load."""
    return (
        rejects.groupBy("Table_Name", "Reason")
        .agg(F.count(F.lit(1)).alias("Lines"))
        .orderBy("Table_Name", F.desc("Lines"), "Reason")
    )


class StagedTables:
    """The four loaded tables, each loaded and checkpointed when it is first asked for.

    For jobs that read some of the tables many times. Children are loaded on stored parents.
    """

    def __init__(self, feeds: Feeds):
        self.feeds = feeds

    @cached_property
    def providers(self) -> DataFrame:
        return load_providers(self.feeds.providers).checkpoint()

    @cached_property
    def receivers(self) -> DataFrame:
        return load_receivers(self.feeds.receivers).checkpoint()

    @cached_property
    def food_listings(self) -> DataFrame:
        return load_food_listings(self.feeds.food_listings, self.providers).checkpoint()

    @cached_property
    def claims(self) -> DataFrame:
        return load_claims(self.feeds.claims, self.food_listings, self.receivers).checkpoint()

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the loads, used to test them. The CTEs define the
# loaded tables providers, receivers, food_listings and claims over the feeds.


def _sql_trim(col: str) -> str:
    return f"regexp_replace({col}, '{TRIM_PATTERN}', '', 'g')"


def _sql_category(col: str, spec: TableSpec, column: str) -> str:
    cat = spec.category(column)
    allowed = ", ".join(f"'{v}'" for v in cat.allowed)
    t = _sql_trim(col)
    return f"CASE WHEN {t} IN ({allowed}) THEN {t} ELSE '{cat.default}' END"


def _sql_first(feed: str, key: str) -> str:
    return (
        f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY line_no) AS rn "
        f"FROM {feed} WHERE {key} IS NOT NULL) WHERE rn = 1"
    )


def _sql_us_iso(col: str, pattern: str) -> str:
    return (
        f"regexp_extract({col}, '{pattern}', 3) || '-' || "
        f"lpad(regexp_extract({col}, '{pattern}', 1), 2, '0') || '-' || "
        f"lpad(regexp_extract({col}, '{pattern}', 2), 2, '0')"
    )


_Q = "Quantity"
_E = "Expiry_Date"
_T = '"Timestamp"'
_SQL_QUANTITY = (
    f"CASE WHEN regexp_matches({_Q}, '{QUANTITY_PATTERN}') "
    f"THEN try_cast(regexp_extract({_Q}, '{QUANTITY_PATTERN}', 1) AS BIGINT) END"
)
_SQL_DATE = (
    f"try_cast(COALESCE("
    f"CASE WHEN regexp_matches({_E}, '{ISO_DATE_PATTERN}') "
    f"THEN regexp_extract({_E}, '{ISO_DATE_PATTERN}', 1) END, "
    f"CASE WHEN regexp_matches({_E}, '{US_DATE_PATTERN}') "
    f"THEN {_sql_us_iso(_E, US_DATE_PATTERN)} END) AS DATE)"
)
_SQL_TIME = (
    f"try_cast(COALESCE("
    f"CASE WHEN regexp_matches({_T}, '{ISO_TIME_PATTERN}') "
    f"AND CAST(regexp_extract({_T}, '{ISO_TIME_PATTERN}', 2) AS INT) <= 23 "
    f"AND CAST(regexp_extract({_T}, '{ISO_TIME_PATTERN}', 3) AS INT) <= 59 "
    f"AND CAST(regexp_extract({_T}, '{ISO_TIME_PATTERN}', 4) AS INT) <= 59 "
    f"THEN regexp_extract({_T}, '{ISO_TIME_PATTERN}', 1) || ' ' || "
    f"regexp_extract({_T}, '{ISO_TIME_PATTERN}', 2) || ':' || "
    f"regexp_extract({_T}, '{ISO_TIME_PATTERN}', 3) || ':' || "
    f"regexp_extract({_T}, '{ISO_TIME_PATTERN}', 4) || "
    f"regexp_extract({_T}, '{ISO_TIME_PATTERN}', 5) END, "
    f"CASE WHEN regexp_matches({_T}, '{US_TIME_PATTERN}') "
    f"AND CAST(regexp_extract({_T}, '{US_TIME_PATTERN}', 4) AS INT) <= 23 "
    f"AND CAST(regexp_extract({_T}, '{US_TIME_PATTERN}', 5) AS INT) <= 59 "
    f"THEN {_sql_us_iso(_T, US_TIME_PATTERN)} || ' ' || "
    f"lpad(regexp_extract({_T}, '{US_TIME_PATTERN}', 4), 2, '0') || ':' || "
    f"regexp_extract({_T}, '{US_TIME_PATTERN}', 5) || ':00' END) AS TIMESTAMP)"
)

CLAIM_TIME_SQL = _SQL_TIME

LOADED_TABLES_SQL = f"""WITH
providers AS (
  SELECT Provider_ID, Name, {_sql_category('"Type"', PROVIDERS, "Type")} AS "Type",
         Address, City, Contact
  FROM ({_sql_first("providers_data", "Provider_ID")}) WHERE Name IS NOT NULL
),
receivers AS (
  SELECT Receiver_ID, Name, {_sql_category('"Type"', RECEIVERS, "Type")} AS "Type",
         City, Contact
  FROM ({_sql_first("receivers_data", "Receiver_ID")}) WHERE Name IS NOT NULL
),
food_listings AS (
  SELECT Food_ID, Food_Name, Quantity, Expiry_Date, Provider_ID, Provider_Type, Location,
         Food_Type, Meal_Type
  FROM (
    SELECT Food_ID, Food_Name, {_SQL_QUANTITY} AS Quantity, {_SQL_DATE} AS Expiry_Date,
           Provider_ID, Provider_Type, Location,
           {_sql_category("Food_Type", FOOD_LISTINGS, "Food_Type")} AS Food_Type,
           {_sql_category("Meal_Type", FOOD_LISTINGS, "Meal_Type")} AS Meal_Type
    FROM ({_sql_first("food_listings_data", "Food_ID")})
  )
  WHERE Provider_ID IN (SELECT Provider_ID FROM providers)
    AND Food_Name IS NOT NULL AND (Quantity IS NULL OR Quantity >= 0)
),
claims AS (
  SELECT Claim_ID, Food_ID, Receiver_ID,
         {_sql_category('"Status"', CLAIMS, "Status")} AS Status,
         {_SQL_TIME} AS "Timestamp"
  FROM ({_sql_first("claims_data", "Claim_ID")})
  WHERE Food_ID IN (SELECT Food_ID FROM food_listings)
    AND Receiver_ID IN (SELECT Receiver_ID FROM receivers)
)"""


def over_loaded_tables(sql: str) -> str:
    """Prefix a query over providers/receivers/food_listings/claims with the load CTEs."""
    body = sql.strip()
    head = LOADED_TABLES_SQL
    if body[:14].upper() == "WITH RECURSIVE":
        return f"WITH RECURSIVE{head[4:]},\n{body[14:].lstrip()}"
    if body[:4].upper() == "WITH":
        return f"{head},\n{body[4:].lstrip()}"
    return f"{head}\n{body}"


LOAD_PROVIDERS_SQL = over_loaded_tables("SELECT * FROM providers")
LOAD_RECEIVERS_SQL = over_loaded_tables("SELECT * FROM receivers")
LOAD_FOOD_LISTINGS_SQL = over_loaded_tables("SELECT * FROM food_listings")
LOAD_CLAIMS_SQL = over_loaded_tables("SELECT * FROM claims")


def _sql_rejects(spec: TableSpec, reason_sql: str, parent_join: str) -> str:
    key = spec.key
    return f"""
  SELECT '{spec.name}' AS Table_Name, line_no, CAST(NULL AS BIGINT) AS Key_Value,
         'null_key' AS Reason
  FROM (SELECT DISTINCT line_no FROM {spec.feed} WHERE {key} IS NULL)
  UNION ALL
  SELECT DISTINCT '{spec.name}', f.line_no, f.{key}, 'duplicate_key'
  FROM {spec.feed} f
  JOIN (SELECT {key}, min(line_no) AS first_line FROM {spec.feed} GROUP BY {key}) m
    ON f.{key} = m.{key} AND f.line_no > m.first_line
  UNION ALL
  SELECT '{spec.name}', line_no, {key}, reason FROM (
    SELECT x.line_no, x.{key}, {reason_sql} AS reason
    FROM ({_sql_first(spec.feed, key)}) x {parent_join}
  ) WHERE reason IS NOT NULL"""


REJECTS_UNION_SQL = " UNION ALL ".join(
        [
            _sql_rejects(PROVIDERS, "CASE WHEN x.Name IS NULL THEN 'missing_name' END", ""),
            _sql_rejects(RECEIVERS, "CASE WHEN x.Name IS NULL THEN 'missing_name' END", ""),
            _sql_rejects(
                FOOD_LISTINGS,
                "CASE WHEN p.Provider_ID IS NULL THEN 'unknown_parent' "
                "WHEN x.Food_Name IS NULL THEN 'missing_name' "
                f"WHEN ({_SQL_QUANTITY.replace(_Q, 'x.' + _Q)}) < 0 THEN 'negative_quantity' END",
                "LEFT JOIN providers p ON x.Provider_ID = p.Provider_ID",
            ),
            _sql_rejects(
                CLAIMS,
                "CASE WHEN l.Food_ID IS NULL OR r.Receiver_ID IS NULL THEN 'unknown_parent' END",
                "LEFT JOIN food_listings l ON x.Food_ID = l.Food_ID "
                "LEFT JOIN receivers r ON x.Receiver_ID = r.Receiver_ID",
            ),
        ]
)
LOAD_REJECTS_SQL = over_loaded_tables(REJECTS_UNION_SQL)
REJECTS_SUMMARY_SQL = over_loaded_tables(
    f"SELECT Table_Name, Reason, count(*) AS Lines FROM ({REJECTS_UNION_SQL}) GROUP BY 1, 2"
)


# ---------------------------------------------------------------------------
# The cleaning steps one at a time, for inspecting what each does to a feed.


def parsed_expiry_dates(feed: DataFrame) -> DataFrame:
    """Listing lines with their expiry text and the date parsed from it."""
    return feed.select("line_no", "Food_ID", F.col("Expiry_Date").alias("Expiry_Text"),
                       parse_date(F.col("Expiry_Date")).alias("Expiry_Date"))


def parsed_claim_times(feed: DataFrame) -> DataFrame:
    """Claim lines with their time text and the time parsed from it."""
    return feed.select("line_no", "Claim_ID", F.col("Timestamp").alias("Timestamp_Text"),
                       parse_claim_time(F.col("Timestamp")).alias("Timestamp"))


def parsed_quantities(feed: DataFrame) -> DataFrame:
    """Listing lines with their quantity text and the integer parsed from it."""
    return feed.select("line_no", "Food_ID", F.col("Quantity").alias("Quantity_Text"),
                       parse_quantity(F.col("Quantity")).alias("Quantity"))


def keyed_lines(feed: DataFrame, key: str) -> DataFrame:
    """Feed lines that carry a key."""
    return feed.where(F.col(key).isNotNull())


def linked_listing_lines(feed: DataFrame, providers: DataFrame) -> DataFrame:
    """Considered listing lines whose provider survived its load."""
    return first_line_per_key(feed, "Food_ID").join(
        providers.select("Provider_ID"), "Provider_ID", "left_semi"
    ).select(*feed.columns)


def linked_claim_lines(feed: DataFrame, listings: DataFrame, receivers: DataFrame) -> DataFrame:
    """Considered claim lines whose listing and receiver survived their loads."""
    rp = _salted_receivers(receivers, "_rid")
    first = first_line_per_key(feed, "Claim_ID").join(listings.select("Food_ID"), "Food_ID", "left_semi")
    known = (F.col("Receiver_ID") == rp["_rid"]) & (_salt() == rp["_salt"])
    return first.join(rp, known, "left_semi").select(*feed.columns)


def normalized_categories(feeds: Feeds) -> DataFrame:
    """Every category value of every distinct feed line, as sent and as normalised."""
    out = None
    for spec in (PROVIDERS, RECEIVERS, FOOD_LISTINGS, CLAIMS):
        df = feeds.get(spec.name).dropDuplicates(["line_no"])
        for cat in spec.categories:
            part = df.select(
                F.lit(spec.name).alias("Table_Name"), "line_no",
                F.lit(cat.column).alias("Column_Name"), F.col(cat.column).alias("Value"),
                normalize_category(cat.column, cat).alias("Normalized"),
            )
            out = part if out is None else out.unionByName(part)
    return out


PARSE_DATE_SQL = (
    f"SELECT line_no, Food_ID, Expiry_Date AS Expiry_Text, {_SQL_DATE} AS Expiry_Date "
    "FROM food_listings_data"
)
PARSE_TIMESTAMP_SQL = (
    f'SELECT line_no, Claim_ID, "Timestamp" AS Timestamp_Text, {_SQL_TIME} AS "Timestamp" '
    "FROM claims_data"
)
CAST_KEYS_SQL = (
    f"SELECT line_no, Food_ID, Quantity AS Quantity_Text, {_SQL_QUANTITY} AS Quantity "
    "FROM food_listings_data"
)
DROP_NULL_KEYS_SQL = "SELECT * FROM claims_data WHERE Claim_ID IS NOT NULL"
DEDUP_KEEP_FIRST_SQL = (
    "SELECT line_no, Claim_ID, Food_ID, Receiver_ID, Status, \"Timestamp\" "
    f"FROM ({_sql_first('claims_data', 'Claim_ID')})"
)
FK_FILTER_LISTINGS_SQL = over_loaded_tables(
    "SELECT line_no, Food_ID, Food_Name, Quantity, Expiry_Date, Provider_ID, Provider_Type, "
    f"Location, Food_Type, Meal_Type FROM ({_sql_first('food_listings_data', 'Food_ID')}) "
    "WHERE Provider_ID IN (SELECT Provider_ID FROM providers)"
)
FK_FILTER_CLAIMS_SQL = over_loaded_tables(
    "SELECT line_no, Claim_ID, Food_ID, Receiver_ID, Status, \"Timestamp\" "
    f"FROM ({_sql_first('claims_data', 'Claim_ID')}) "
    "WHERE Food_ID IN (SELECT Food_ID FROM food_listings) "
    "AND Receiver_ID IN (SELECT Receiver_ID FROM receivers)"
)
NORMALIZE_CATEGORIES_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{s.name}' AS Table_Name, line_no, '{cat.column}' AS Column_Name, "
    f"\"{cat.column}\" AS Value, {_sql_category(chr(34) + cat.column + chr(34), s, cat.column)} "
    f"AS Normalized FROM {s.feed}"
    for s in (PROVIDERS, RECEIVERS, FOOD_LISTINGS, CLAIMS)
    for cat in s.categories
)
