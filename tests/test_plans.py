"""Plan shape: cleaning and reports stay JVM-side, prune columns and limit dedupe early."""

import pytest

from larder.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "load_claims", "load_rejects", "provider_conversion", "claims_per_listing",
    "provider_scorecard", "city_supply_demand", "receiver_claim_sessions",
    "rolling_7day_claims", "check_foreign_key", "claims_enriched",
])
def test_no_python_in_batch_plans(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    text = plan(df)
    for marker in ("EvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in text, (name, marker)


def test_dedupe_is_limited_before_the_shuffle(spark, small_dir):
    df = jobs.load_claims(spark, small_dir)
    df.explain()
    text = df._jdf.queryExecution().optimizedPlan().toString() + plan(df)
    assert "WindowGroupLimit" in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = jobs.listings_per_food_type(spark, small_dir)
    text = plan(df)
    schemas = [line.split("ReadSchema:", 1)[1] for line in text.splitlines()
               if "food_listings_data" in line and "ReadSchema:" in line]
    assert schemas and all("Location" not in s and "Meal_Type" not in s for s in schemas)


@pytest.mark.parametrize("name", ["claims_per_receiver", "receiver_claim_sessions", "fk_filter_claims"])
def test_a_busy_receivers_claims_are_spread_over_tasks(spark, small_dir, name):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(getattr(jobs, name)(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert any("Join" in line and "_salt" in line for line in text.splitlines())


@pytest.mark.parametrize("name", [
    "load_claims", "claim_status_share", "city_supply_demand", "cross_city_claims", "delete_receivers",
    "fk_filter_claims",
])
def test_receivers_copied_per_salt_are_never_broadcast(spark, small_dir, name):
    joins = [line for line in plan(getattr(jobs, name)(spark, small_dir)).splitlines() if "Join" in line and "_salt" in line]
    assert joins and not any("Broadcast" in line for line in joins)


def broadcast_joins(df) -> list[str]:
    return [line for line in plan(df).splitlines() if "BroadcastHashJoin" in line]


def test_keys_of_considered_lines_are_never_broadcast(spark, small_dir):
    df = jobs.load_rejects(spark, small_dir)
    assert "LeftAnti" in plan(df)
    assert not any("LeftAnti" in line for line in broadcast_joins(df))


@pytest.mark.parametrize("name", ["insert_claims", "insert_receivers", "rejected_edits"])
def test_keys_of_present_rows_are_never_broadcast_to_forms(spark, small_dir, name):
    # The loads may still broadcast a small table: lines meet their parents on _pid and _fid.
    found = broadcast_joins(getattr(jobs, name)(spark, small_dir))
    assert all("_pid" in line or "_fid" in line for line in found)


def test_keys_named_by_forms_are_never_broadcast(spark, small_dir):
    df = jobs.providers_after_submissions(spark, small_dir)
    assert "LeftAnti" in plan(df)
    assert not any("LeftAnti" in line for line in broadcast_joins(df))
