"""Constraint audits over the raw feeds.

The stored tables cannot enforce keys, NOT NULL, CHECK or foreign keys, so the
rules are run as whole-feed audits that return the violating lines. A "line"
is a distinct ``(feed, line_no)``: exact copies of a line count once.

Each audit is one scan per feed with map-side work (``explode`` of the failing
columns, partial aggregation) before any shuffle; foreign-key audits are anti
joins against the distinct parent keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.parse import QUANTITY_PATTERN, parse_quantity
from larder.model import CLAIMS, FOOD_LISTINGS, PROVIDERS, RECEIVERS, SPECS, TableSpec
from larder.sources.feeds import Feeds


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_primary_key(feeds: Feeds) -> DataFrame:
    """Non-null keys carried by two or more distinct lines of a feed."""
    parts = []
    for s in SPECS:
        lines = feeds.get(s.name).where(F.col(s.key).isNotNull()).select(s.key, "line_no")
        parts.append(
            lines.groupBy(s.key)
            .agg(F.count_distinct("line_no").alias("Lines"))
            .where(F.col("Lines") >= 2)
            .select(F.lit(s.name).alias("Table_Name"), F.col(s.key).alias("Key_Value"), "Lines")
        )
    return _union_all(parts)


CHECK_PRIMARY_KEY_SQL = " UNION ALL ".join(
    f"""SELECT '{s.name}' AS Table_Name, {s.key} AS Key_Value, count(DISTINCT line_no) AS Lines
FROM {s.feed} WHERE {s.key} IS NOT NULL GROUP BY {s.key} HAVING count(DISTINCT line_no) >= 2"""
    for s in SPECS
)


def _failing_columns(df: DataFrame, spec: TableSpec, tests: dict[str, object]) -> DataFrame:
    """One row per line and column whose test holds, via one ``explode`` per line."""
    flagged = F.array(*[F.when(cond, F.lit(col)) for col, cond in tests.items()])
    return (
        df.select("line_no", F.explode(flagged).alias("Column_Name"))
        .where(F.col("Column_Name").isNotNull())
        .select(F.lit(spec.name).alias("Table_Name"), "line_no", "Column_Name")
        .dropDuplicates(["Table_Name", "line_no", "Column_Name"])
    )


def check_not_null(feeds: Feeds) -> DataFrame:
    """Required columns that are NULL ('' passes)."""
    return _union_all(
        [
            _failing_columns(
                feeds.get(s.name), s, {c: F.col(c).isNull() for c in s.required}
            )
            for s in SPECS
        ]
    )


CHECK_NOT_NULL_SQL = " UNION ".join(
    f"SELECT '{s.name}' AS Table_Name, line_no, '{c}' AS Column_Name FROM {s.feed} "
    f"WHERE {c} IS NULL"
    for s in SPECS
    for c in s.required
)


def check_domain(feeds: Feeds) -> DataFrame:
    """Category values, as sent, outside their allowed set (NULL passes)."""
    parts = []
    for s in SPECS:
        df = feeds.get(s.name)
        for cat in s.categories:
            parts.append(
                df.where(F.col(cat.column).isNotNull() & ~F.col(cat.column).isin(*cat.allowed))
                .select(
                    F.lit(s.name).alias("Table_Name"),
                    "line_no",
                    F.lit(cat.column).alias("Column_Name"),
                    F.col(cat.column).alias("Value"),
                )
            )
    return _union_all(parts).dropDuplicates(["Table_Name", "line_no", "Column_Name"])


CHECK_DOMAIN_SQL = " UNION ".join(
    f"SELECT '{s.name}' AS Table_Name, line_no, '{cat.column}' AS Column_Name, "
    f"\"{cat.column}\" AS Value FROM {s.feed} WHERE \"{cat.column}\" IS NOT NULL "
    f"AND \"{cat.column}\" NOT IN ({', '.join(repr(v) for v in cat.allowed)})"
    for s in SPECS
    for cat in s.categories
)


def check_range(feeds: Feeds) -> DataFrame:
    """Listing lines whose parsed quantity is negative."""
    parsed = parse_quantity(F.col("Quantity"))
    return (
        feeds.food_listings.select("line_no", "Food_ID", parsed.alias("Quantity"))
        .where(F.col("Quantity") < 0)
        .dropDuplicates(["line_no"])
    )


CHECK_RANGE_SQL = f"""
SELECT DISTINCT line_no, Food_ID, q AS Quantity FROM (
  SELECT line_no, Food_ID,
         CASE WHEN regexp_matches(Quantity, '{QUANTITY_PATTERN}')
              THEN try_cast(regexp_extract(Quantity, '{QUANTITY_PATTERN}', 1) AS BIGINT)
         END AS q
  FROM food_listings_data) WHERE q < 0"""

_REFERENCES = (
    (FOOD_LISTINGS, "Provider_ID", PROVIDERS),
    (CLAIMS, "Food_ID", FOOD_LISTINGS),
    (CLAIMS, "Receiver_ID", RECEIVERS),
)


def check_foreign_key(feeds: Feeds) -> DataFrame:
    """Non-null references to keys that no line of the parent feed carries."""
    parts = []
    for child, column, parent in _REFERENCES:
        keys = feeds.get(parent.name).select(F.col(parent.key).alias(column)).distinct()
        parts.append(
            feeds.get(child.name)
            .where(F.col(column).isNotNull())
            .select("line_no", column)
            .join(keys, column, "left_anti")
            .select(
                F.lit(child.name).alias("Table_Name"),
                "line_no",
                F.lit(column).alias("Column_Name"),
                F.col(column).alias("Value"),
            )
        )
    return _union_all(parts).dropDuplicates(["Table_Name", "line_no", "Column_Name"])


CHECK_FOREIGN_KEY_SQL = " UNION ".join(
    f"SELECT '{c.name}' AS Table_Name, line_no, '{col}' AS Column_Name, {col} AS Value "
    f"FROM {c.feed} WHERE {col} IS NOT NULL AND {col} NOT IN "
    f"(SELECT {p.key} FROM {p.feed} WHERE {p.key} IS NOT NULL)"
    for c, col, p in _REFERENCES
)
