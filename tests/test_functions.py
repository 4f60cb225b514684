import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.functions.numeric import ratio2
from larder.functions.parse import parse_claim_time, parse_date, parse_quantity
from larder.functions.text import normalize_category, strip_ws
from larder.model import CLAIMS, PROVIDERS


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize(
    "text, expected",
    [("12", 12), ("-3", -3), ("12.0", 12), ("12.000", 12), ("0", 0), ("-0", 0),
     ("7.5", None), ("", None), (None, None), ("ten", None), ("approx 20", None),
     (" 12", None), ("N/A", None), ("99999999999999999999", None)],
)
def test_parse_quantity(spark, text, expected):
    assert one(spark, parse_quantity, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("2024-11-03", dt.date(2024, 11, 3)), ("5/12/2024", dt.date(2024, 5, 12)),
     ("12/1/2024", dt.date(2024, 12, 1)), ("2024-06-14 18:00:00", dt.date(2024, 6, 14)),
     ("2024-09-31", None), ("2/29/2023", None), ("2/29/2024", dt.date(2024, 2, 29)),
     ("tbd", None), ("", None), (None, None), ("2024-6-14", None), ("13/1/2024", None)],
)
def test_parse_date(spark, text, expected):
    assert one(spark, parse_date, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("2024-12-12 06:35:11", dt.datetime(2024, 12, 12, 6, 35, 11)),
     ("2024-12-12T07:26:05", dt.datetime(2024, 12, 12, 7, 26, 5)),
     ("2024-12-12 07:39:09.580221", dt.datetime(2024, 12, 12, 7, 39, 9, 580221)),
     ("2024-12-12 07:39:09.5", dt.datetime(2024, 12, 12, 7, 39, 9, 500000)),
     ("1/10/2025 0:04", dt.datetime(2025, 1, 10, 0, 4)),
     ("12/12/2024 10:24", dt.datetime(2024, 12, 12, 10, 24)),
     ("2024-01-01 24:00:00", None), ("2024-01-01 23:59:60", None),
     ("2024-02-30 10:00:00", None), ("00/00/0000", None), ("yesterday", None),
     ("junk", None), ("", None), (None, None), ("2024-12-12 07:39:09.1234567", None)],
)
def test_parse_claim_time(spark, text, expected):
    assert one(spark, parse_claim_time, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [(" Bakery ", "Bakery"), ("\tBakery　", "Bakery"), (" Bakery\x1f", "Bakery"),
     ("Grocery Store", "Grocery Store"), ("", "")],
)
def test_strip_ws(spark, text, expected):
    assert one(spark, strip_ws, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [(" Bakery ", "Bakery"), ("bakery", "Other"), ("Hotel", "Other"), ("", "Other"),
     (None, "Other"), ("Caterer\t", "Caterer")],
)
def test_normalize_provider_type(spark, text, expected):
    cat = PROVIDERS.category("Type")
    assert one(spark, lambda c: normalize_category(c, cat), text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [(" Pending ", "Pending"), ("completed", "Pending"), ("Done", "Pending"),
     ("", "Pending"), (None, "Pending"), ("Cancelled", "Cancelled")],
)
def test_normalize_status(spark, text, expected):
    cat = CLAIMS.category("Status")
    assert one(spark, lambda c: normalize_category(c, cat), text) == expected


@pytest.mark.parametrize(
    "a, b, expected",
    [(200, 3, 66.67), (23, 40, 0.58), (1, 8, 0.13), (100, 3, 33.33), (5, 1, 5.0),
     (0, 4, 0.0), (7, 0, None), (1, 200, 0.01), (1, 400, 0.0), (3, 400, 0.01)],
)
def test_ratio2_rounds_half_up_exactly(spark, a, b, expected):
    df = spark.createDataFrame([(a, b)], "a bigint, b bigint")
    assert df.select(ratio2(F.col("a"), F.col("b")).alias("r")).first()["r"] == expected
