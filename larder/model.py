"""Table specifications for the four donation tables and their raw feeds.

Everything a cleaning, audit or change job needs to know about a table is
data here: its key, its loaded schema, its required columns, its category
columns with their allowed values and defaults, and its parent references.
Jobs are written once against a :class:`TableSpec` and serve all four tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Allowed category values, exact and case-sensitive, with their defaults.
PROVIDER_TYPES = ("Restaurant", "Grocery Store", "Supermarket", "Bakery", "Caterer", "Other")
RECEIVER_TYPES = ("NGO", "Community Center", "Individual", "Shelter", "Other")
FOOD_TYPES = ("Vegetarian", "Non-Vegetarian", "Vegan", "Other")
MEAL_TYPES = ("Breakfast", "Lunch", "Dinner", "Snacks", "Other")
CLAIM_STATUSES = ("Pending", "Completed", "Cancelled")
CATEGORY_DEFAULT = "Other"
STATUS_DEFAULT = "Pending"

# Used by the provider-contacts report when no provider has a city.
FALLBACK_CITY = "Bengaluru"


@dataclass(frozen=True)
class Category:
    column: str
    allowed: tuple[str, ...]
    default: str


@dataclass(frozen=True)
class TableSpec:
    """One table: names, key, loaded schema and rules."""

    name: str
    feed: str
    key: str
    columns: tuple[tuple[str, str], ...]
    required: tuple[str, ...]
    categories: tuple[Category, ...] = ()
    parents: tuple[tuple[str, str], ...] = ()
    feed_types: dict[str, str] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def feed_columns(self) -> list[tuple[str, str]]:
        """Feed schema: ``line_no`` then the table's columns as the feed carries them."""
        return [("line_no", "bigint")] + [
            (c, self.feed_types.get(c, t)) for c, t in self.columns
        ]

    def category(self, column: str) -> Category | None:
        for cat in self.categories:
            if cat.column == column:
                return cat
        return None


PROVIDERS = TableSpec(
    name="providers",
    feed="providers_data",
    key="Provider_ID",
    columns=(
        ("Provider_ID", "bigint"),
        ("Name", "string"),
        ("Type", "string"),
        ("Address", "string"),
        ("City", "string"),
        ("Contact", "string"),
    ),
    required=("Provider_ID", "Name"),
    categories=(Category("Type", PROVIDER_TYPES, CATEGORY_DEFAULT),),
)

RECEIVERS = TableSpec(
    name="receivers",
    feed="receivers_data",
    key="Receiver_ID",
    columns=(
        ("Receiver_ID", "bigint"),
        ("Name", "string"),
        ("Type", "string"),
        ("City", "string"),
        ("Contact", "string"),
    ),
    required=("Receiver_ID", "Name"),
    categories=(Category("Type", RECEIVER_TYPES, CATEGORY_DEFAULT),),
)

FOOD_LISTINGS = TableSpec(
    name="food_listings",
    feed="food_listings_data",
    key="Food_ID",
    columns=(
        ("Food_ID", "bigint"),
        ("Food_Name", "string"),
        ("Quantity", "bigint"),
        ("Expiry_Date", "date"),
        ("Provider_ID", "bigint"),
        ("Provider_Type", "string"),
        ("Location", "string"),
        ("Food_Type", "string"),
        ("Meal_Type", "string"),
    ),
    required=("Food_ID", "Food_Name", "Provider_ID"),
    categories=(
        Category("Food_Type", FOOD_TYPES, CATEGORY_DEFAULT),
        Category("Meal_Type", MEAL_TYPES, CATEGORY_DEFAULT),
    ),
    parents=(("Provider_ID", "providers"),),
    feed_types={"Quantity": "string", "Expiry_Date": "string"},
)

CLAIMS = TableSpec(
    name="claims",
    feed="claims_data",
    key="Claim_ID",
    columns=(
        ("Claim_ID", "bigint"),
        ("Food_ID", "bigint"),
        ("Receiver_ID", "bigint"),
        ("Status", "string"),
        ("Timestamp", "timestamp_ntz"),
    ),
    required=("Claim_ID", "Food_ID", "Receiver_ID"),
    categories=(Category("Status", CLAIM_STATUSES, STATUS_DEFAULT),),
    parents=(("Food_ID", "food_listings"), ("Receiver_ID", "receivers")),
    feed_types={"Timestamp": "string"},
)

SPECS = (PROVIDERS, RECEIVERS, FOOD_LISTINGS, CLAIMS)
SPEC_BY_NAME = {s.name: s for s in SPECS}


def spec(name: str) -> TableSpec:
    """Look up a spec by table name (``providers``) or feed name (``providers_data``)."""
    for s in SPECS:
        if name in (s.name, s.feed):
            return s
    raise KeyError(f"unknown table: {name}")
