"""Merging providers, correcting profiles and recommending receivers; all parties are made up for the tests."""

import datetime as dt

from larder.functions.text import fold_case
from larder.model import PROVIDERS, RECEIVERS
from larder.operators import parties
from larder.operators.load import Tables


def _providers(spark):
    rows = [
        (5, "Straße  Café", "Bakery", None, "Avon", "a"),
        (3, "STRASSE CAFÉ ", "Other", "x", " avon", "b"),
        (9, "strasse café", "Other", "x", "Avon", "c"),  # accent written apart: another name
        (7, "strasse café", "Other", "x", "Avon", "d"),
        (1, "", "Other", None, "Avon", None),
        (2, "", "Other", None, "Avon", None),
        (4, "No city", "Other", None, None, None),
        (6, "No city", "Other", None, None, None),
    ]
    return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in PROVIDERS.columns))


def test_merge_leaves_nothing_to_merge(spark):
    providers = _providers(spark)
    listings = spark.createDataFrame([(10, 5), (11, 3), (12, 7), (13, 1), (14, 9)], "Food_ID bigint, Provider_ID bigint")
    merged = parties.merged_provider_keys(providers)
    assert {tuple(r) for r in merged.collect()} == {(5, 3), (7, 3)}
    moved = parties.with_surviving_providers(listings, merged)
    out = parties.merge_duplicate_providers(providers, moved, merged)
    rows = {r.Provider_ID: r for r in out.collect()}
    assert rows[3].Merged_IDs == [5, 7] and rows[3].Listings == 3 and rows[3].Name == "STRASSE CAFÉ "
    assert {k: (r.Merged_IDs, r.Listings) for k, r in rows.items() if k != 3} == {1: ([], 1), 2: ([], 0), 4: ([], 0), 6: ([], 0), 9: ([], 1)}
    assert parties.merged_provider_keys(out).isEmpty()


def test_case_folding(spark):
    words = ["Straße", "ΟΔΟΣ οδός", "I ı i", "Ǆ ﬁ", None, "é É"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    assert [r[0] for r in df.select(fold_case(df.w)).collect()] == [w and w.casefold() for w in words]


def test_profile_edits(spark):
    log = [
        (1, "update_provider", 4, None, "First", "Bakery", "a", "Avon", None),
        (2, "update_provider", 4, None, "Second", None, None, None, ""),
        (3, "update_provider", 4, None, None, "Bakery", "a", "Avon", None),
        (4, "update_provider", 4, None, "Fourth", " Bakery ", "a", "Avon", None),
        (5, "update_provider", None, None, "Nobody", "Bakery", "a", "Avon", None),
        (6, "update_receiver", None, 1, "", "NGO", None, "Cove", "c"),
        (7, "update_receiver", 4, 2, "Unknown key", "NGO", None, "Cove", "c"),
        (8, "close_provider", 4, None, "Other form", None, None, None, None),
        (9, "update_receiver", None, 1, "R", "Bakery", None, "Cove", "c"),
    ]
    edits = spark.createDataFrame(log, "seq long, form string, Provider_ID long, Receiver_ID long, Name string, Type string, Address string, City string, Contact string")
    judged = parties.judged_profile_edits(edits)
    assert {r.seq: r.Reason for r in judged.where("Reason IS NOT NULL").collect()} == {3: "missing_name", 4: "bad_category", 9: "bad_category"}
    rows = {r.Provider_ID: tuple(r)[1:] for r in parties.edited_profiles(_providers(spark), PROVIDERS, judged).collect()}
    assert rows[4] == ("Second", None, None, None, "", 2, 2)
    assert rows[5] == ("Straße  Café", "Bakery", None, "Avon", "a", 0, 0)
    receivers = spark.createDataFrame([(1, "Old", "Shelter", None, None)], ", ".join(f"{c} {t}" for c, t in RECEIVERS.columns))
    assert [tuple(r) for r in parties.edited_profiles(receivers, RECEIVERS, judged).collect()] == [(1, "", "NGO", "Cove", "c", 1, 1)]


def test_recommendations_rank_local_receivers(spark):
    listings = [(i, "Soup", 1, dt.date(2025, 3, 1), 1, None, "Avon", food, "Lunch") for i, food in enumerate(["Vegan"] * 6 + ["Other"])]
    listings += [(20, "Due", 1, dt.date(2025, 3, 12), 1, None, "Avon", "Vegan", "Lunch"), (21, "Due", 1, dt.date(2025, 3, 12), 1, None, "Cove", "Vegan", "Lunch")]
    receivers = [(i, f"R{i}", "NGO", city, None) for i, city in enumerate(["Avon", "Avon", "Avon", "avon", None, "Avon"])]
    done = [(0, 2), (1, 2), (2, 1), (3, 0), (4, 0), (5, 3), (0, 4), (6, 5), (6, 5), (6, 5)]
    claims = [(i, food, r, "Completed", dt.datetime(2025, 3, 8)) for i, (food, r) in enumerate(done)]
    claims.append((99, 1, 1, "Cancelled", dt.datetime(2025, 3, 10)))
    from larder.model import CLAIMS, FOOD_LISTINGS

    frames = [spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in spec.columns)) for rows, spec in ((receivers, RECEIVERS), (listings, FOOD_LISTINGS), (claims, CLAIMS))]
    found = parties.recommend_receivers(Tables(_providers(spark), *frames), k=2)
    assert sorted(tuple(r) for r in found.collect()) == [(20, 1, 0, "R0", None, 2), (20, 2, 2, "R2", None, 2)]
