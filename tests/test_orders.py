"""Sorted reports come back in their documented order on real tables."""

import datetime as dt

import pytest

from larder.plans import jobs

LOW = dt.date.min
EARLY = dt.datetime.min


def nulls_first(v, low):
    return (v is not None, v if v is not None else low)


def nulls_last(v, low):
    return (v is None, v if v is not None else low)


ORDERS = {
    "providers_per_city": lambda r: (-r["Providers"], nulls_first(r["City"], "")),
    "receivers_per_city": lambda r: (-r["Receivers"], nulls_first(r["City"], "")),
    "claims_per_listing": lambda r: (-r["Claim_Count"], r["Food_ID"]),
    "claims_per_receiver": lambda r: (-r["Claim_Count"], r["Receiver_ID"]),
    "donated_per_provider": lambda r: (-r["Total_Donated_Quantity"], r["Provider_ID"]),
    "avg_quantity_per_receiver": lambda r: (-r["Avg_Quantity_Claimed"], r["Receiver_ID"]),
    "provider_conversion": lambda r: (
        r["Conversion_Rate"] is None, -(r["Conversion_Rate"] or 0), r["Provider_ID"]),
    "daily_claims": lambda r: r["Day"],
    "unclaimed_listings": lambda r: (nulls_first(r["Expiry_Date"], LOW), r["Food_ID"]),
    "expiring_listings": lambda r: (r["Expiry_Date"], r["Food_ID"]),
    "browse_listings": lambda r: (nulls_first(r["Expiry_Date"], LOW), r["Food_ID"]),
    "browse_providers": lambda r: (nulls_first(r["City"], ""), nulls_first(r["Name"], ""),
                                   r["Provider_ID"]),
    "browse_receivers": lambda r: (nulls_first(r["City"], ""), nulls_first(r["Name"], ""),
                                   r["Receiver_ID"]),
    "city_options": lambda r: r["City"],
    "top_receivers_per_city": lambda r: (r["City"], r["Rank"]),
}


@pytest.mark.parametrize("name", sorted(ORDERS))
def test_report_order(spark, small_dir, name):
    rows = getattr(jobs, name)(spark, small_dir).collect()
    assert rows, name
    keys = [ORDERS[name](r) for r in rows]
    assert keys == sorted(keys), name


def test_browse_claims_newest_first(spark, small_dir):
    rows = jobs.browse_claims(spark, small_dir).collect()
    stamps = [r["Timestamp"] for r in rows]
    present = [s for s in stamps if s is not None]
    assert present == sorted(present, reverse=True)
    assert all(s is None for s in stamps[len(present):])


def test_top_receivers_rank_claims_descending(spark, small_dir):
    by_city = {}
    for r in jobs.top_receivers_per_city(spark, small_dir).collect():
        by_city.setdefault(r["City"], []).append((r["Rank"], -r["Claims"], r["Receiver_ID"]))
    for ranks in by_city.values():
        assert [x[0] for x in ranks] == list(range(1, len(ranks) + 1))
        assert ranks == sorted(ranks, key=lambda x: (x[1], x[2]))
        assert len(ranks) <= 3
