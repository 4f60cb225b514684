"""Small hand-made feeds reaching the cleaning and replay edge cases.

All names, addresses and contacts are made up for the tests.
"""

from __future__ import annotations

from larder.model import CLAIMS, FOOD_LISTINGS, PROVIDERS, RECEIVERS, TableSpec
from larder.sources.feeds import Feeds


def ddl(spec: TableSpec) -> str:
    return ", ".join(f"{c} {t}" for c, t in spec.feed_columns)


PROVIDER_LINES = [
    (1, 1, "Alpha", " Bakery ", '1 "Mill" Lane, East', "Avon", "NA"),
    (2, 1, "Alpha again", "Caterer", "x", "Brook", "x"),
    (3, 2, "Beta", "bakery", "", "", ""),
    (4, None, "No key", "Other", "x", "Avon", "x"),
    (5, 3, "Gamma", "Catering Service", "x", "Avon", "x"),
    (5, 3, "Gamma", "Catering Service", "x", "Avon", "x"),  # a line sent twice
]
RECEIVER_LINES = [
    (1, 1, "North", "NGO", "Avon", "x"),
    (2, 2, "South", "Charity", "Cliff", "x"),
    (3, 3, "Idle", "Shelter", "Avon", "x"),
    (4, 4, None, "NGO", "Avon", "x"),
]
LISTING_LINES = [
    (1, 10, "Rolls", "5", "2025-02-01", 1, "Bakery", "Avon", "Vegan", "Breakfast"),
    (2, 11, "Soup", "", "3/8/2025", 2, "Catering Service", "Brook", "vegan", "Brunch"),
    (3, 12, "Orphan", "7", "2025-03-02", 99, "Other", "Avon", "Vegan", "Lunch"),
    (4, 12, "Valid but second", "7", "2025-03-02", 1, "Bakery", "Avon", "Vegan", "Lunch"),
    (5, 13, "Rice", "8", "2025-02-30", 2, "Other", "Brook", "Vegetarian", "Dinner"),
    (6, 14, "Negative", "-1", "2025-03-02", 1, "Bakery", "Avon", "Vegan", "Lunch"),
    (7, 15, "Pears", "2.0", "2025-03-09", 2, "Other", "Brook", "Vegan", "Snacks"),
]
CLAIM_LINES = [
    (1, 100, 10, 1, "Completed", "2025-01-30 00:00:00"),
    (2, 101, 10, 2, "Completed", "2025-01-29 23:59:59"),
    (3, 102, 11, 1, "completed", "3/5/2025 5:26"),
    (4, 103, 12, 1, "Completed", "2025-03-01 09:00:00"),
    (5, 104, 15, 99, "Pending", "2025-03-01 09:00:00"),
    (6, 105, 15, 1, "Cancelled", "junk"),
    (7, 106, 14, 1, "Completed", "2025-03-01 09:00:00"),
    (8, 107, None, 1, "Pending", "2025-03-01 09:00:00"),
    (9, 100, 15, 3, "Pending", "2025-03-02 09:00:00"),
]


def dirty_feeds(spark) -> Feeds:
    return Feeds(
        providers=spark.createDataFrame(PROVIDER_LINES, ddl(PROVIDERS)),
        receivers=spark.createDataFrame(RECEIVER_LINES, ddl(RECEIVERS)),
        food_listings=spark.createDataFrame(LISTING_LINES, ddl(FOOD_LISTINGS)),
        claims=spark.createDataFrame(CLAIM_LINES, ddl(CLAIMS)),
    )
