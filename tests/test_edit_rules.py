"""Batch edits keep the tables' rules and say why a row was refused; all rows are made up."""

from larder.model import CLAIMS, FOOD_LISTINGS, PROVIDERS, RECEIVERS
from larder.operators import changes
from larder.operators.load import Tables


def tables(spark):
    def one(spec, **values):
        ddl = ", ".join(f"{c} {t}" for c, t in spec.columns)
        return spark.createDataFrame([tuple(values.get(c) for c in spec.column_names)], ddl)

    return Tables(
        one(PROVIDERS, Provider_ID=1, Name="a", Type="Bakery"),
        one(RECEIVERS, Receiver_ID=1, Name="r", Type="NGO"),
        one(FOOD_LISTINGS, Food_ID=1, Food_Name="rice", Quantity=5, Provider_ID=1),
        one(CLAIMS, Claim_ID=1, Food_ID=1, Receiver_ID=1, Status="Pending"),
    )


def reasons(rows):
    return {r.seq: r.Reason for r in rows.collect()}


def rows_of(spark, spec, rows):
    ddl = "seq bigint, " + ", ".join(f"{c} {t}" for c, t in spec.columns)
    return spark.createDataFrame([(n, *(r.get(c) for c in spec.column_names)) for n, r in enumerate(rows, 1)], ddl)


def test_inserts_are_checked(spark):
    good = {"Food_ID": 7, "Food_Name": "soup", "Quantity": 0, "Provider_ID": 1, "Food_Type": "Vegan"}
    rows = rows_of(spark, FOOD_LISTINGS, [
        good | {"Quantity": -1}, good | {"Food_Name": None}, good | {"Meal_Type": "Brunch"},
        good | {"Food_ID": None}, good | {"Food_ID": 1}, good | {"Provider_ID": 9},
        good, good | {"Quantity": 3},
    ])
    t = tables(spark)
    assert reasons(changes.rejected_inserts(t, FOOD_LISTINGS, rows)) == {
        1: "negative_quantity", 2: "missing_name", 3: "unknown_category", 4: "null_key",
        5: "duplicate_key", 6: "unknown_parent", 8: "duplicate_key",
    }
    kept = {r.Food_ID: r.Quantity for r in changes.insert(t, FOOD_LISTINGS, rows).collect()}
    assert kept == {1: 5, 7: 0}


def test_a_nameless_provider_is_refused(spark):
    rows = rows_of(spark, PROVIDERS, [{"Provider_ID": 2}, {"Provider_ID": 2, "Name": "b"}])
    assert reasons(changes.rejected_inserts(tables(spark), PROVIDERS, rows)) == {1: "missing_name"}
    assert {r.Name for r in changes.insert(tables(spark), PROVIDERS, rows).collect()} == {"a", "b"}


def test_the_last_valid_update_wins(spark):
    t = tables(spark)
    rows = rows_of(spark, FOOD_LISTINGS, [{"Food_ID": 1, "Quantity": 8}, {"Food_ID": 1, "Quantity": -8}, {"Food_ID": 2, "Quantity": 1}])
    assert [r.Quantity for r in changes.update(t, FOOD_LISTINGS, rows).collect()] == [8]
    assert reasons(changes.rejected_updates(t, FOOD_LISTINGS, rows)) == {2: "negative_quantity", 3: "unknown_key"}
    rows = rows_of(spark, CLAIMS, [{"Claim_ID": 1, "Status": "Completed"}, {"Claim_ID": 1, "Status": "Lost"}])
    assert [r.Status for r in changes.update(t, CLAIMS, rows).collect()] == ["Completed"]
    assert reasons(changes.rejected_updates(t, CLAIMS, rows)) == {2: "unknown_category"}
