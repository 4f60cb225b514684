"""Hand-made dirty feeds: exact expected tables, rejects and report values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import dirty_feeds
from larder.functions.numeric import ratio2
from larder.operators import checks, dashboard, load

AS_OF = dt.date(2025, 3, 1)


@pytest.fixture(scope="module")
def tables(spark):
    return load.load_tables(dirty_feeds(spark))


def _order(row):
    return tuple("" if v is None else str(v) for v in row)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_order)


def test_providers_first_line_wins_and_types_normalise(tables):
    got = {r["Provider_ID"]: r for r in tables.providers.collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1]["Name"] == "Alpha" and got[1]["Type"] == "Bakery" and got[1]["Contact"] == "NA"
    assert got[1]["Address"] == '1 "Mill" Lane, East'
    assert got[2]["Type"] == "Other" and got[2]["City"] == ""
    assert got[3]["Type"] == "Other"


def test_receivers_drop_missing_names(tables):
    assert rows(tables.receivers, "Receiver_ID", "Type") == [(1, "NGO"), (2, "Other"), (3, "Shelter")]


def test_listings(tables):
    got = {r["Food_ID"]: r for r in tables.food_listings.collect()}
    assert sorted(got) == [10, 11, 13, 15]
    assert got[11]["Quantity"] is None and got[11]["Expiry_Date"] == dt.date(2025, 3, 8)
    assert (got[11]["Food_Type"], got[11]["Meal_Type"]) == ("Other", "Other")
    assert got[13]["Expiry_Date"] is None
    assert got[15]["Quantity"] == 2
    assert got[11]["Provider_Type"] == "Catering Service"


def test_claims(tables):
    got = {r["Claim_ID"]: r for r in tables.claims.collect()}
    assert sorted(got) == [100, 101, 102, 105]
    assert got[100]["Food_ID"] == 10
    assert got[102]["Status"] == "Pending"
    assert got[102]["Timestamp"] == dt.datetime(2025, 3, 5, 5, 26)
    assert got[105]["Timestamp"] is None


def test_rejects(spark):
    got = rows(load.load_rejects(dirty_feeds(spark)), "Table_Name", "line_no", "Key_Value", "Reason")
    assert got == sorted([
        ("providers", 2, 1, "duplicate_key"),
        ("providers", 4, None, "null_key"),
        ("receivers", 4, 4, "missing_name"),
        ("food_listings", 3, 12, "unknown_parent"),
        ("food_listings", 4, 12, "duplicate_key"),
        ("food_listings", 6, 14, "negative_quantity"),
        ("claims", 4, 103, "unknown_parent"),
        ("claims", 5, 104, "unknown_parent"),
        ("claims", 7, 106, "unknown_parent"),
        ("claims", 8, 107, "unknown_parent"),
        ("claims", 9, 100, "duplicate_key"),
    ], key=_order)


def test_every_line_kept_or_rejected_once(spark, tables):
    feeds = dirty_feeds(spark)
    rejected = load.load_rejects(feeds)
    for name in ("providers", "receivers", "food_listings", "claims"):
        lines = feeds.get(name).select("line_no").distinct().count()
        kept = tables.get(name).count()
        out = rejected.where(f"Table_Name = '{name}'").count()
        assert kept + out == lines, name


def test_audits(spark):
    feeds = dirty_feeds(spark)
    assert rows(checks.check_primary_key(feeds), "Table_Name", "Key_Value", "Lines") == sorted(
        [("claims", 100, 2), ("food_listings", 12, 2), ("providers", 1, 2)], key=_order)
    assert rows(checks.check_range(feeds), "line_no", "Food_ID", "Quantity") == [(6, 14, -1)]
    domain = rows(checks.check_domain(feeds), "Table_Name", "line_no", "Column_Name", "Value")
    assert ("providers", 1, "Type", " Bakery ") in domain
    assert ("claims", 3, "Status", "completed") in domain
    fk = rows(checks.check_foreign_key(feeds), "Table_Name", "line_no", "Column_Name", "Value")
    assert fk == sorted(
        [("claims", 5, "Receiver_ID", 99), ("food_listings", 3, "Provider_ID", 99)], key=_order)


@pytest.mark.parametrize("filters, ids", [
    ({}, [10, 11, 13, 15]),
    ({"cities": ["Avon"]}, [10]),
    ({"provider_types": ["Other"]}, [13, 15]),
    ({"food_types": ["Vegan"]}, [10, 15]),
    ({"meal_types": ["Breakfast", "Dinner"]}, [10, 13]),
    ({"cities": ["Brook"], "food_types": ["Vegan"]}, [15]),
    ({"cities": [], "meal_types": ["Lunch"]}, []),
])
def test_listing_filters(tables, filters, ids):
    assert [r[0] for r in rows(dashboard.filter_listings(tables, **filters), "Food_ID")] == ids


def test_ratios_are_exact_for_large_counts(spark):
    pairs = [(10**12 + i, 3 * 10**12 + 7 * i) for i in range(300)] + [(200, 3), (1, 8), (5, 0)]
    found = spark.createDataFrame(pairs, "a long, b long").select("a", "b", ratio2(100 * F.col("a"), F.col("b")).alias("r"))
    for a, b, r in found.collect():
        assert r == ((20000 * a + b) // (2 * b) / 100 if b else None)
