"""Reading the four raw feeds and the form log.

Feeds are landed as Parquet, one file or folder per feed, named after the feed
(``providers_data``, ...). Columns are selected by name, so the scan reads only
what a job uses and column order in storage does not matter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from larder.model import CLAIMS, FOOD_LISTINGS, PROVIDERS, RECEIVERS, TableSpec

FORM_LOG = "form_submissions"


def feed_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, source: str, spec: TableSpec) -> DataFrame:
    """One raw feed with its columns in spec order, cast to the feed's types."""
    df = spark.read.parquet(feed_path(source, spec.feed))
    return df.select(*[df[c].cast(t).alias(c) for c, t in spec.feed_columns])


@dataclass(frozen=True)
class Feeds:
    """The four raw feeds, one row per feed line (copies included)."""

    providers: DataFrame
    receivers: DataFrame
    food_listings: DataFrame
    claims: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def read_feeds(spark: SparkSession, source: str) -> Feeds:
    return Feeds(
        providers=read_feed(spark, source, PROVIDERS),
        receivers=read_feed(spark, source, RECEIVERS),
        food_listings=read_feed(spark, source, FOOD_LISTINGS),
        claims=read_feed(spark, source, CLAIMS),
    )


def read_form_log(spark: SparkSession, source: str) -> DataFrame:
    """The log of edit forms, one row per submission, keyed by ``seq``."""
    return spark.read.parquet(feed_path(source, FORM_LOG))
