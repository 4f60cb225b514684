"""Exact rounding for ratios shown in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio2(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half-up to two places, as a double.

    Works on non-negative integers in exact integer arithmetic, so 200/3 gives
    66.67 and 23/40 gives 0.58 with no binary-float tie errors. NULL when the
    denominator is 0 or NULL.
    """
    den = F.nullif(denominator.cast("bigint"), F.lit(0))
    hundredths = F.call_function("div", F.lit(200) * numerator.cast("decimal(30,0)") + den, F.lit(2) * den.cast("decimal(30,0)"))
    return hundredths / F.lit(100.0)
