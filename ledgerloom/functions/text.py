"""Text helpers shared by the header, key and numeric rules.

All helpers return Spark ``Column`` expressions, so they compile into
whole-stage code and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space as Python's ``str.strip()`` sees it:
# every Unicode white-space character (tabs, no-break and wide spaces)
# plus the four ASCII separator controls U+001C..U+001F.
_OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Cell texts that a spreadsheet reader treats as "no value" by default.
EMPTY_MARKERS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def strip_ws(col: Column) -> Column:
    """Remove outer white space, Unicode spaces included; inner text is kept."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def is_empty_cell(col: Column) -> Column:
    """True for a null cell or one holding exactly one of the empty markers."""
    return col.isNull() | col.isin(*EMPTY_MARKERS)


def cell_or_null(col: Column) -> Column:
    """The cell unchanged, or null when it counts as empty."""
    return F.when(is_empty_cell(col), F.lit(None).cast("string")).otherwise(col)


def normalize_key(col: Column) -> Column:
    """Beneficiary key: stripped, upper-cased by full Unicode rules.

    An empty cell becomes ``'NAN'``, which is what the text of a missing
    value upper-cases to, so it can never match a real key.
    """
    return F.when(col.isNull(), F.lit("NAN")).otherwise(F.upper(strip_ws(col)))


def title_case(col: Column) -> Column:
    """First letter of each word upper, the rest lower."""
    return F.initcap(F.lower(col))


def thousands(col: Column) -> Column:
    """Whole number as text with ',' between groups of three digits."""
    return F.format_number(col, 0)
