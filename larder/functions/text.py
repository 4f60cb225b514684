"""Text expressions: white-space trimming and category normalisation.

All are JVM-side column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.model import Category

# White space as feeds use it: ASCII controls TAB..CR, the file/group/record/unit
# separators, space, NEL, NBSP and the Unicode space separators. The same class
# is valid in Java regex and in RE2.
WHITESPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
TRIM_PATTERN = rf"\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"
INNER_SPACE_PATTERN = rf"{WHITESPACE_CLASS}+"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode-aware, unlike ``trim``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, TRIM_PATTERN, "")


def squash_ws(col: Column | str) -> Column:
    """Trim, and turn each inner run of white space into one space."""
    return F.regexp_replace(strip_ws(col), INNER_SPACE_PATTERN, " ")


def fold_case(col: Column) -> Column:
    """Text for comparison without regard to case: 'STRASSE' and 'Straße' are equal, accents count.

    Full Unicode case folding but for Cherokee, which becomes lower case.
    """
    # Upper case joins letters that share it; only the dotless i must stay apart from i. The step
    # between also keeps the optimizer from taking lower(upper(x)) for lower(x).
    upper = F.translate(F.upper(F.translate(col, "\u0131", "\ue000")), "\ue000", "\u0131")
    return F.translate(F.lower(upper), "\u03c2", "\u03c3")


def normalize_category(col: Column | str, category: Category) -> Column:
    """Trimmed value when it is exactly an allowed value, else the default (null too)."""
    v = strip_ws(col)
    return F.when(v.isin(*category.allowed), v).otherwise(F.lit(category.default))


def contact_key(col: Column | str) -> Column:
    """Contact compared loosely: trimmed and lower-cased; null for '', 'na' or null."""
    v = F.lower(strip_ws(col))
    return F.when(v.isin("", "na"), F.lit(None).cast("string")).otherwise(v)
