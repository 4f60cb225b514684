"""The form log applied one form at a time in plain Python, to compare the distributed replay with."""

from __future__ import annotations

from collections import defaultdict

TYPES = {"Restaurant", "Grocery Store", "Supermarket", "Bakery", "Caterer", "Other"}
ALLOWED = {
    "providers": {"Type": TYPES},
    "receivers": {"Type": {"NGO", "Community Center", "Individual", "Shelter", "Other"}},
    "food_listings": {
        "Food_Type": {"Vegetarian", "Non-Vegetarian", "Vegan", "Other"},
        "Meal_Type": {"Breakfast", "Lunch", "Dinner", "Snacks", "Other"},
    },
    "claims": {"Status": {"Pending", "Completed", "Cancelled"}},
}
COLUMNS = {
    "providers": ["Provider_ID", "Name", "Type", "Address", "City", "Contact"],
    "receivers": ["Receiver_ID", "Name", "Type", "City", "Contact"],
    "food_listings": ["Food_ID", "Food_Name", "Quantity", "Expiry_Date", "Provider_ID",
                      "Provider_Type", "Location", "Food_Type", "Meal_Type"],
    "claims": ["Claim_ID", "Food_ID", "Receiver_ID", "Status", "Timestamp"],
}
KEYS = {name: columns[0] for name, columns in COLUMNS.items()}
NAMES = {"providers": "Name", "receivers": "Name", "food_listings": "Food_Name"}
PARENTS = {
    "food_listings": {"Provider_ID": "providers"},
    "claims": {"Food_ID": "food_listings", "Receiver_ID": "receivers"},
}
TABLES = {"provider": "providers", "receiver": "receivers", "listing": "food_listings", "claim": "claims"}
UPDATES = {"update_listing": ["Quantity", "Expiry_Date"], "update_claim": ["Status"]}
KINDS = {f"{kind}_{thing}" for kind in ("add", "delete") for thing in TABLES} | set(UPDATES)


def bad_value(table: str, form: dict, columns: list[str]) -> str | None:
    if "Quantity" in columns and form["Quantity"] is not None and form["Quantity"] < 0:
        return "negative_quantity"
    for column, allowed in ALLOWED[table].items():
        if column in columns and form[column] is not None and form[column] not in allowed:
            return "bad_category"
    return None


class Replay:
    """Tables, outcomes, status changes, listing updates and claim versions after ``run``."""

    def __init__(self, tables: dict[str, list[dict]]):
        self.t = {name: {r[KEYS[name]]: dict(r) for r in rows} for name, rows in tables.items()}
        self.outcomes = []
        self.transitions = defaultdict(int)
        self.listing_updates = defaultdict(list)
        self.versions = defaultdict(list)
        for key in self.t["claims"]:
            self.begin(key, None)

    def begin(self, claim: int, form: dict | None) -> None:
        """A new version of a claim; the one before ends."""
        self.end(claim, form)
        since = (form["seq"], form["submitted_at"]) if form else (None, None)
        self.versions[claim].append([*(self.t["claims"][claim][c] for c in COLUMNS["claims"][1:]), *since, None, None])

    def end(self, claim: int, form: dict | None) -> None:
        if self.versions[claim] and self.versions[claim][-1][-2] is None:
            self.versions[claim][-1][-2:] = form["seq"], form["submitted_at"]

    def remove(self, table: str, key: int, form: dict) -> None:
        del self.t[table][key]
        if table == "claims":
            self.end(key, form)
        for child, parents in PARENTS.items():
            for column, parent in parents.items():
                if parent == table:
                    for k in [k for k, row in self.t[child].items() if row[column] == key]:
                        self.remove(child, k, form)

    def refusal(self, table: str, form: dict) -> str | None:
        """The first reason not to add a row."""
        key = form[KEYS[table]]
        if key is None:
            return "null_key"
        if key in self.t[table]:
            return "duplicate_key"
        if any(form[column] not in self.t[parent] for column, parent in PARENTS.get(table, {}).items()):
            return "unknown_parent"
        if table in NAMES and form[NAMES[table]] is None:
            return "missing_name"
        return bad_value(table, form, COLUMNS[table])

    def apply(self, form: dict) -> tuple[str, str | None]:
        kind = form["form"]
        if kind not in KINDS:
            return "no_op", None
        action, thing = kind.split("_")
        table = TABLES[thing]
        key = form[KEYS[table]]
        if action == "add":
            reason = self.refusal(table, form)
            if reason:
                return "rejected", reason
            self.t[table][key] = {c: form[c] for c in COLUMNS[table]}
            if table == "claims":
                self.begin(key, form)
            return "applied", None
        row = self.t[table].get(key)
        if row is None:
            return "no_op", None
        if action == "delete":
            self.remove(table, key, form)
            return "applied", None
        reason = bad_value(table, form, UPDATES[kind])
        if reason:
            return "rejected", reason
        if table == "claims":
            self.transitions[row["Status"], form["Status"]] += 1
        else:
            self.listing_updates[key].append(form)
        row.update({c: form[c] for c in UPDATES[kind]})
        if table == "claims":
            self.begin(key, form)
        return "applied", None

    def run(self, forms: list[dict]) -> "Replay":
        for form in sorted(forms, key=lambda f: f["seq"]):
            self.outcomes.append((form["seq"], form["form"], *self.apply(form)))
        return self
