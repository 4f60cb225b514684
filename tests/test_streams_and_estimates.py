"""Streams give the batch result across restarts; estimates stay within their bounds;
sessions and networks match brute force on hand-made rows."""

import datetime as dt
import math
import uuid

import pytest
from pyspark.sql import functions as F

import support
from fixtures import dirty_feeds
from larder.operators import approx, insights, load, network
from larder.plans import jobs
from larder.session import shared_dir


def _fresh(spark, name):
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:8]}"


@pytest.fixture(scope="module")
def odd_tables(spark, odd_dir):
    return jobs.loaded_tables(spark, odd_dir)


def test_distinct_estimates_within_bounds(odd_tables):
    t = odd_tables
    exact = {r[0]: r[1] for r in (
        t.claims.join(t.food_listings.where(F.col("Location").isNotNull()), "Food_ID")
        .groupBy("Location").agg(F.count_distinct("Receiver_ID")).collect())}
    est = {r[0]: r[1] for r in approx.approx_distinct_receivers_per_location(t).collect()}
    assert set(est) == set(exact)
    errs = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    daily_exact = {r[0]: r[1] for r in (
        t.claims.where(F.col("Timestamp").isNotNull()).groupBy(F.to_date("Timestamp"))
        .agg(F.count_distinct("Receiver_ID")).collect())}
    daily = {r[0]: r[1] for r in approx.approx_daily_distinct_receivers(t).collect()}
    assert set(daily) == set(daily_exact)
    assert all(abs(daily[k] - daily_exact[k]) <= 0.15 * daily_exact[k] for k in daily)


def test_percentiles_within_rank_bounds(odd_tables):
    t = odd_tables
    values = {}
    for r in t.food_listings.where(F.col("Quantity").isNotNull()).select(
            "Food_Type", "Quantity").collect():
        values.setdefault(r[0], []).append(r[1])
    got = {r[0]: r for r in approx.approx_quantity_percentiles(t).collect()}
    assert set(got) == set(values)
    for ft, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, col in ((0.5, "P50"), (0.9, "P90"), (0.99, "P99")):
            target = math.ceil(q * n)
            lo = max(1, math.ceil(target - 0.01 * n))
            hi = min(n, math.floor(target + 0.01 * n))
            assert vs[lo - 1] <= got[ft][col] <= vs[hi - 1], (ft, col)


def test_top_claimed_listings(odd_tables):
    t = odd_tables
    counts = {r[0]: r[1] for r in t.claims.groupBy("Food_ID").count().collect()}
    n = t.claims.count()
    top = approx.approx_top_claimed_listings(t, 10).collect()
    assert len(top) <= 10
    kth = sorted(counts.values(), reverse=True)[9]
    picked = {r["Food_ID"] for r in top}
    for r in top:
        assert abs(r["Claims_Estimate"] - counts[r["Food_ID"]]) <= 0.001 * n
    for f, c in counts.items():
        if c > kth + 0.002 * n:
            assert f in picked


def _sessions_brute(rows, gap):
    out, by = [], {}
    for rid, ts in rows:
        by.setdefault(rid, []).append(ts)
    for rid, times in by.items():
        times.sort()
        start = prev = times[0]
        k = 1
        for ts in times[1:]:
            if ts - prev > dt.timedelta(minutes=gap):
                out.append((rid, start, prev, k))
                start, k = ts, 0
            prev = ts
            k += 1
        out.append((rid, start, prev, k))
    return out


def test_sessions_across_chunk_edges(spark):
    # made-up claim times around chunk edges (chunks are as wide as the gap)
    base = dt.datetime(2025, 1, 1, 0, 0)
    minutes = [0, 119, 238, 240, 361, 362, 500, 620, 741, 2000, 2000, 2119]
    rows = [(1, base + dt.timedelta(minutes=m)) for m in minutes]
    rows += [(2, base + dt.timedelta(minutes=m)) for m in (5, 126, 130)]
    claims = spark.createDataFrame(
        [(i, 10, rid, "Pending", ts) for i, (rid, ts) in enumerate(rows)],
        "Claim_ID bigint, Food_ID bigint, Receiver_ID bigint, Status string, Timestamp timestamp_ntz",
    )
    t = load.Tables(None, None, None, claims)
    got = support.spark_rows(insights.receiver_claim_sessions(t, 120))
    exp = [tuple(support.norm(v) for v in r) for r in _sessions_brute(rows, 120)]
    a, b = support.diff(got, exp)
    assert not a and not b


def test_network_components_on_dirty_feeds(spark):
    tables = load.load_tables(dirty_feeds(spark))
    got = sorted(tuple(r) for r in network.claim_network_components(spark, tables).collect())
    # completed claims 100 (receiver 1) and 101 (receiver 2) on provider 1's listing 10
    assert got == [("provider", 1, 1, 3), ("receiver", 1, 1, 3), ("receiver", 2, 1, 3)]


def test_sessions_ignore_session_zone(spark):
    # made-up claim times around a daylight-saving change in the session zone
    base = dt.datetime(2024, 3, 10, 0, 0)
    rows = [(7, base + dt.timedelta(minutes=m)) for m in (30, 100, 150, 245, 400)]
    claims = spark.createDataFrame(
        [(i, 10, rid, "Pending", ts) for i, (rid, ts) in enumerate(rows)],
        "Claim_ID bigint, Food_ID bigint, Receiver_ID bigint, Status string, Timestamp timestamp_ntz",
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = support.spark_rows(insights.receiver_claim_sessions(load.Tables(None, None, None, claims), 90))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    exp = [tuple(support.norm(v) for v in r) for r in _sessions_brute(rows, 90)]
    a, b = support.diff(got, exp)
    assert not a and not b
