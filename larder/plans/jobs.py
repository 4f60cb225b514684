"""Runnable jobs: each takes a session and the folder holding the raw feeds.

These are the entry points a scheduler or notebook calls. Each reads the feeds
it needs (Parquet, columns pruned by the scan), cleans them with the load jobs
and runs one operator, returning a lazy DataFrame; nothing is collected.
Parameters take their documented defaults; call the operator modules directly
for other values.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.model import CLAIMS, FOOD_LISTINGS, PROVIDERS, RECEIVERS
from larder.operators import (
    approx, changes, checks, comparison, dashboard, insights, load, network, parties, reports, submissions,
)
from larder.operators.load import Tables
from larder.plans import refresh
from larder.session import fresh_path, shared_dir
from larder.sources.feeds import feed_path, read_feeds, read_form_log
from larder.sources.tables import write_table, write_tables


def loaded_tables(spark: SparkSession, source: str) -> Tables:
    """The four loaded tables over the feeds in ``source``."""
    return load.load_tables(read_feeds(spark, source))


# -- loads and audits --------------------------------------------------------


def load_providers(spark: SparkSession, source: str) -> DataFrame:
    return loaded_tables(spark, source).providers


def load_receivers(spark: SparkSession, source: str) -> DataFrame:
    return loaded_tables(spark, source).receivers


def load_food_listings(spark: SparkSession, source: str) -> DataFrame:
    return loaded_tables(spark, source).food_listings


def load_claims(spark: SparkSession, source: str) -> DataFrame:
    return loaded_tables(spark, source).claims


def load_rejects(spark: SparkSession, source: str) -> DataFrame:
    return load.load_rejects(read_feeds(spark, source))


def rejects_summary(spark: SparkSession, source: str) -> DataFrame:
    return load.rejects_summary(load.load_rejects(read_feeds(spark, source)))


def check_primary_key(spark: SparkSession, source: str) -> DataFrame:
    return checks.check_primary_key(read_feeds(spark, source))


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    return checks.check_not_null(read_feeds(spark, source))


def check_domain(spark: SparkSession, source: str) -> DataFrame:
    return checks.check_domain(read_feeds(spark, source))


def check_range(spark: SparkSession, source: str) -> DataFrame:
    return checks.check_range(read_feeds(spark, source))


def check_foreign_key(spark: SparkSession, source: str) -> DataFrame:
    return checks.check_foreign_key(read_feeds(spark, source))


# -- cleaning steps, one at a time ------------------------------------------------


def parse_date(spark: SparkSession, source: str) -> DataFrame:
    return load.parsed_expiry_dates(read_feeds(spark, source).food_listings)


def parse_timestamp(spark: SparkSession, source: str) -> DataFrame:
    return load.parsed_claim_times(read_feeds(spark, source).claims)


def cast_keys(spark: SparkSession, source: str) -> DataFrame:
    return load.parsed_quantities(read_feeds(spark, source).food_listings)


def drop_null_keys(spark: SparkSession, source: str) -> DataFrame:
    return load.keyed_lines(read_feeds(spark, source).claims, "Claim_ID")


def dedup_keep_first(spark: SparkSession, source: str) -> DataFrame:
    return load.first_line_per_key(read_feeds(spark, source).claims, "Claim_ID")


def fk_filter_listings(spark: SparkSession, source: str) -> DataFrame:
    feeds = read_feeds(spark, source)
    return load.linked_listing_lines(feeds.food_listings, load.load_providers(feeds.providers))


def fk_filter_claims(spark: SparkSession, source: str) -> DataFrame:
    t = loaded_tables(spark, source)
    return load.linked_claim_lines(read_feeds(spark, source).claims, t.food_listings, t.receivers)


def normalize_categories(spark: SparkSession, source: str) -> DataFrame:
    return load.normalized_categories(read_feeds(spark, source))


# -- batch changes of one kind ---------------------------------------------------


def _change_input(spark: SparkSession, source: str, form: str):
    return loaded_tables(spark, source), changes.forms_of(read_form_log(spark, source), form)


def rejected_edits(spark: SparkSession, source: str) -> DataFrame:
    """Every add and update form that its table refuses, with the first reason."""
    t, log = loaded_tables(spark, source), read_form_log(spark, source)
    refused = [
        judge(t, spec, changes.forms_of(log, form)).select("seq", "form", "Reason")
        for judge, spec, form in (
            (changes.rejected_inserts, PROVIDERS, "add_provider"),
            (changes.rejected_inserts, RECEIVERS, "add_receiver"),
            (changes.rejected_inserts, FOOD_LISTINGS, "add_listing"),
            (changes.rejected_inserts, CLAIMS, "add_claim"),
            (changes.rejected_updates, FOOD_LISTINGS, "update_listing"),
            (changes.rejected_updates, CLAIMS, "update_claim"),
        )
    ]
    return functools.reduce(DataFrame.unionByName, refused)


def insert_listings(spark: SparkSession, source: str) -> DataFrame:
    t, rows = _change_input(spark, source, "add_listing")
    return changes.insert(t, FOOD_LISTINGS, rows)


def update_listings(spark: SparkSession, source: str) -> DataFrame:
    t, rows = _change_input(spark, source, "update_listing")
    return changes.update(t, FOOD_LISTINGS, rows)


def delete_listings(spark: SparkSession, source: str) -> DataFrame:
    t, rows = _change_input(spark, source, "delete_listing")
    return changes.remaining_keys(changes.delete(t, FOOD_LISTINGS, rows))


def insert_claims(spark: SparkSession, source: str) -> DataFrame:
    t, rows = _change_input(spark, source, "add_claim")
    return changes.insert(t, CLAIMS, rows)


def update_claim_status(spark: SparkSession, source: str) -> DataFrame:
    t, rows = _change_input(spark, source, "update_claim")
    return changes.update(t, CLAIMS, rows)


def delete_claims(spark: SparkSession, source: str) -> DataFrame:
    t, rows = _change_input(spark, source, "delete_claim")
    return changes.remaining_keys(changes.delete(t, CLAIMS, rows))


def insert_providers(spark: SparkSession, source: str) -> DataFrame:
    t, rows = _change_input(spark, source, "add_provider")
    return changes.insert(t, PROVIDERS, rows)


def insert_receivers(spark: SparkSession, source: str) -> DataFrame:
    t, rows = _change_input(spark, source, "add_receiver")
    return changes.insert(t, RECEIVERS, rows)


def delete_providers(spark: SparkSession, source: str) -> DataFrame:
    t, rows = _change_input(spark, source, "delete_provider")
    return changes.remaining_keys(changes.delete(t, PROVIDERS, rows))


def delete_receivers(spark: SparkSession, source: str) -> DataFrame:
    t, rows = _change_input(spark, source, "delete_receiver")
    return changes.remaining_keys(changes.delete(t, RECEIVERS, rows))


# -- reports -----------------------------------------------------------------


def providers_per_city(spark: SparkSession, source: str) -> DataFrame:
    return reports.providers_per_city(loaded_tables(spark, source))


def receivers_per_city(spark: SparkSession, source: str) -> DataFrame:
    return reports.receivers_per_city(loaded_tables(spark, source))


def quantity_by_provider_type(spark: SparkSession, source: str) -> DataFrame:
    return reports.quantity_by_provider_type(loaded_tables(spark, source))


def provider_contacts(spark: SparkSession, source: str, city: str | None = None) -> DataFrame:
    return reports.provider_contacts(loaded_tables(spark, source), city)


def claims_per_receiver(spark: SparkSession, source: str) -> DataFrame:
    return reports.claims_per_receiver(loaded_tables(spark, source))


def total_quantity(spark: SparkSession, source: str) -> DataFrame:
    return reports.total_quantity(loaded_tables(spark, source))


def listings_per_city(spark: SparkSession, source: str) -> DataFrame:
    return reports.listings_per_city(loaded_tables(spark, source))


def listings_per_food_type(spark: SparkSession, source: str) -> DataFrame:
    return reports.listings_per_food_type(loaded_tables(spark, source))


def claims_per_listing(spark: SparkSession, source: str) -> DataFrame:
    return reports.claims_per_listing(loaded_tables(spark, source))


def completed_claims_per_provider(spark: SparkSession, source: str) -> DataFrame:
    return reports.completed_claims_per_provider(loaded_tables(spark, source))


def claim_status_share(spark: SparkSession, source: str) -> DataFrame:
    return reports.claim_status_share(loaded_tables(spark, source))


def avg_quantity_per_receiver(spark: SparkSession, source: str) -> DataFrame:
    return reports.avg_quantity_per_receiver(loaded_tables(spark, source))


def claims_per_meal_type(spark: SparkSession, source: str) -> DataFrame:
    return reports.claims_per_meal_type(loaded_tables(spark, source))


def donated_per_provider(spark: SparkSession, source: str) -> DataFrame:
    return reports.donated_per_provider(loaded_tables(spark, source))


def expiring_listings(spark: SparkSession, source: str, as_of: dt.date | str | None = None, days: int = 7) -> DataFrame:
    return reports.expiring_listings(loaded_tables(spark, source), as_of, days)


def provider_conversion(spark: SparkSession, source: str) -> DataFrame:
    return reports.provider_conversion(loaded_tables(spark, source))


def completed_claims_per_city(spark: SparkSession, source: str) -> DataFrame:
    return reports.completed_claims_per_city(loaded_tables(spark, source))


def daily_claims(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    return reports.daily_claims(loaded_tables(spark, source), as_of)


def unclaimed_listings(spark: SparkSession, source: str) -> DataFrame:
    return reports.unclaimed_listings(loaded_tables(spark, source))


# -- dashboard ---------------------------------------------------------------


def city_options(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.city_options(loaded_tables(spark, source))


def provider_type_options(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.provider_type_options(loaded_tables(spark, source))


def food_type_options(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.food_type_options(loaded_tables(spark, source))


def meal_type_options(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.meal_type_options(loaded_tables(spark, source))


def kpis(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.kpis(loaded_tables(spark, source))


def filter_listings(spark: SparkSession, source: str, **filters: Sequence[str]) -> DataFrame:
    """``filters``: cities, provider_types, food_types and meal_types to show."""
    return dashboard.filter_listings(loaded_tables(spark, source), **filters)


def browse_listings(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.browse_listings(loaded_tables(spark, source))


def browse_claims(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.browse_claims(loaded_tables(spark, source))


def browse_providers(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.browse_providers(loaded_tables(spark, source))


def browse_receivers(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.browse_receivers(loaded_tables(spark, source))


def claim_status_counts(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.claim_status_counts(loaded_tables(spark, source))


def default_city(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.default_city(loaded_tables(spark, source))


# -- analytics ---------------------------------------------------------------


def expiring_unclaimed_listings(spark: SparkSession, source: str, as_of: dt.date | str | None = None, days: int = 7) -> DataFrame:
    return insights.expiring_unclaimed_listings(loaded_tables(spark, source), as_of, days)


def expired_unclaimed_by_provider(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    return insights.expired_unclaimed_by_provider(loaded_tables(spark, source), as_of)


def provider_scorecard(spark: SparkSession, source: str) -> DataFrame:
    return insights.provider_scorecard(loaded_tables(spark, source))


def receiver_scorecard(spark: SparkSession, source: str) -> DataFrame:
    return insights.receiver_scorecard(loaded_tables(spark, source))


def city_supply_demand(spark: SparkSession, source: str) -> DataFrame:
    return insights.city_supply_demand(loaded_tables(spark, source))


def listing_claim_summary(spark: SparkSession, source: str) -> DataFrame:
    return insights.listing_claim_summary(loaded_tables(spark, source))


def cross_city_claims(spark: SparkSession, source: str) -> DataFrame:
    return insights.cross_city_claims(loaded_tables(spark, source))


def claims_after_expiry(spark: SparkSession, source: str) -> DataFrame:
    return insights.claims_after_expiry(loaded_tables(spark, source))


def overclaimed_listings(spark: SparkSession, source: str) -> DataFrame:
    return insights.overclaimed_listings(loaded_tables(spark, source))


def provider_type_mismatch(spark: SparkSession, source: str) -> DataFrame:
    return insights.provider_type_mismatch(loaded_tables(spark, source))


def location_mismatch(spark: SparkSession, source: str) -> DataFrame:
    return insights.location_mismatch(loaded_tables(spark, source))


def monthly_claims_by_status(spark: SparkSession, source: str) -> DataFrame:
    return insights.monthly_claims_by_status(loaded_tables(spark, source))


def top_receivers_per_city(spark: SparkSession, source: str) -> DataFrame:
    return insights.top_receivers_per_city(loaded_tables(spark, source))


def receiver_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    return insights.receiver_cohort_retention(loaded_tables(spark, source))


def shared_contacts(spark: SparkSession, source: str) -> DataFrame:
    return insights.shared_contacts(loaded_tables(spark, source))


def duplicate_provider_names(spark: SparkSession, source: str) -> DataFrame:
    return insights.duplicate_provider_names(loaded_tables(spark, source))


def rolling_7day_claims(spark: SparkSession, source: str) -> DataFrame:
    return insights.rolling_7day_claims(loaded_tables(spark, source))


def receiver_claim_sessions(spark: SparkSession, source: str) -> DataFrame:
    return insights.receiver_claim_sessions(loaded_tables(spark, source))


def recommend_receivers(
    spark: SparkSession, source: str, as_of: dt.date | str | None = None, days: int = 7, k: int = 3
) -> DataFrame:
    return parties.recommend_receivers(loaded_tables(spark, source), as_of, days, k)


def merge_duplicate_providers(spark: SparkSession, source: str) -> DataFrame:
    """Write providers merged into one per business, and the listings under surviving providers."""
    t, dest = loaded_tables(spark, source), fresh_path(spark, "merged-providers")
    merged = parties.merged_provider_keys(t.providers)
    write_table(parties.with_surviving_providers(t.food_listings, merged), f"{dest}/food_listings")
    listings = spark.read.parquet(f"{dest}/food_listings")
    write_table(parties.merge_duplicate_providers(t.providers, listings, merged), f"{dest}/providers")
    return spark.read.parquet(f"{dest}/providers")


def apply_profile_edits(spark: SparkSession, source: str) -> DataFrame:
    """Write both tables after the log of corrections, and the edits refused; report every profile."""
    t, dest = loaded_tables(spark, source), fresh_path(spark, "profiles")
    judged = parties.judged_profile_edits(spark.read.parquet(feed_path(source, "profile_edits")))
    write_table(judged.where("Reason IS NOT NULL"), f"{dest}/rejected_edits")
    out = None
    for spec in (PROVIDERS, RECEIVERS):
        write_table(parties.edited_profiles(t.get(spec.name), spec, judged), f"{dest}/{spec.name}")
        part = spark.read.parquet(f"{dest}/{spec.name}").withColumnRenamed(spec.key, "Key_Value")
        part = part.withColumn("Table_Name", F.lit(spec.name))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out.select(
        "Table_Name", "Key_Value", "Name", "Type", "Address", "City", "Contact", "Applied_Edits", "Rejected_Edits"
    )


# -- approximate -------------------------------------------------------------


def approx_distinct_receivers_per_location(spark: SparkSession, source: str) -> DataFrame:
    return approx.approx_distinct_receivers_per_location(loaded_tables(spark, source))


def approx_daily_distinct_receivers(spark: SparkSession, source: str) -> DataFrame:
    return approx.approx_daily_distinct_receivers(loaded_tables(spark, source))


def approx_quantity_percentiles(spark: SparkSession, source: str) -> DataFrame:
    return approx.approx_quantity_percentiles(loaded_tables(spark, source))


def approx_top_claimed_listings(spark: SparkSession, source: str) -> DataFrame:
    return approx.approx_top_claimed_listings(loaded_tables(spark, source))


# -- tables, refresh and writes ------------------------------------------------


def table_counts(spark: SparkSession, source: str) -> DataFrame:
    return refresh.table_counts(loaded_tables(spark, source))


def full_refresh(spark: SparkSession, source: str, root: str | None = None, strict: bool = False) -> DataFrame:
    """Rebuild from the Parquet feeds in ``source`` and publish under ``root``.

    ``root`` stays the same from run to run, so readers find the latest one
    there; by default it is a folder in the cluster's shared folder.
    """
    return refresh.full_refresh(spark, read_feeds(spark, source), root or f"{shared_dir(spark)}/refresh", strict)


def claims_enriched(spark: SparkSession, source: str) -> DataFrame:
    """Write the wide claims table to a fresh folder and read it back."""
    path = fresh_path(spark, "claims_enriched")
    write_table(insights.claims_enriched(loaded_tables(spark, source)), path)
    return spark.read.parquet(path)


def claim_network_components(spark: SparkSession, source: str) -> DataFrame:
    return network.claim_network_components(spark, loaded_tables(spark, source))


# -- form log ------------------------------------------------------------------


def applied_submissions(spark: SparkSession, source: str) -> submissions.Applied:
    """The form log of ``source`` applied to the tables loaded from its feeds.

    Only the tables that a report asks for are loaded, staged and changed.
    """
    shared_dir(spark)
    tables = load.StagedTables(read_feeds(spark, source))
    return submissions.apply_submissions(spark, tables, read_form_log(spark, source), materialize=False)


def apply_submissions(spark: SparkSession, source: str) -> DataFrame:
    """Apply the form log, write the four tables and outcomes to a new folder."""
    applied = applied_submissions(spark, source)
    dest = fresh_path(spark, "submissions")
    write_tables({**applied.tables.as_dict(), "outcomes": applied.outcomes}, dest)
    return spark.read.parquet(f"{dest}/outcomes")


def providers_after_submissions(spark: SparkSession, source: str) -> DataFrame:
    return applied_submissions(spark, source).providers.table


def receivers_after_submissions(spark: SparkSession, source: str) -> DataFrame:
    return applied_submissions(spark, source).receivers.table


def listings_after_submissions(spark: SparkSession, source: str) -> DataFrame:
    return applied_submissions(spark, source).food_listings.table


def claims_after_submissions(spark: SparkSession, source: str) -> DataFrame:
    return applied_submissions(spark, source).claims.table


def claim_status_transitions(spark: SparkSession, source: str) -> DataFrame:
    return submissions.claim_status_transitions(applied_submissions(spark, source))


def listing_update_history(spark: SparkSession, source: str) -> DataFrame:
    return submissions.listing_update_history(applied_submissions(spark, source))


def claim_history(spark: SparkSession, source: str) -> DataFrame:
    """Write every version of every claim as a table and read it back."""
    path = fresh_path(spark, "claim_history")
    write_table(submissions.claim_history(applied_submissions(spark, source)), path)
    return spark.read.parquet(path)


def rebuild_impact(spark: SparkSession, source: str) -> DataFrame:
    """What a rebuild from the feeds would undo of the changes made by forms."""
    applied = applied_submissions(spark, source)
    return comparison.differences(applied.tables, applied.before)
