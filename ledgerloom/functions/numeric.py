"""The report's amount-cleaning rule as one Spark expression.

Rule, in order: a null cell is 0; delete every ``,``; replace every ``-``
by ``0`` (so ``-500`` reads as 500 and ``12-34`` as 12034); strip outer
white space; ``''`` and ``'nan'`` are 0; a plain decimal number (optional
``+``, digits, optional point and digits, optional exponent) takes its
value; anything else is 0. The fraction is dropped toward zero, and values
outside the 64-bit range are 0.

Numbers are truncated by cutting the integer digits out of the text, after
moving the point where an exponent says so, which is exact for any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_ws

_PLAIN = r"^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_EXPONENT = r"^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[eE][+]?[0-9]+$"
_INT_DIGITS = r"^[+]?([0-9]*)"
_USUAL = r"^[0-9]{1,18}(\.[0-9]*)?\z"


def _normalised_text(col: Column, keep_sign: bool) -> Column:
    text = F.replace(F.coalesce(col, F.lit("")), F.lit(","), F.lit(""))
    if keep_sign:
        # A single leading minus is a sign; every other dash still means 0.
        text = F.regexp_replace(strip_ws(text), r"^-", "")
    return strip_ws(F.replace(text, F.lit("-"), F.lit("0")))


def _is_negative(col: Column) -> Column:
    return strip_ws(F.replace(F.coalesce(col, F.lit("")), F.lit(","), F.lit(""))).startswith("-")


def _shifted_digits(text: Column) -> Column:
    """Integer digits of a number with an exponent (never negative here), null beyond 19 digits."""
    part = lambda i: F.regexp_extract(text, r"^[+]?([0-9]*)\.?([0-9]*)[eE][+]?([0-9]+)$", i)
    digits = F.concat(part(1), part(2))
    significant = F.regexp_replace(digits, "^0+", "")
    length = F.length(part(1)) + part(3).try_cast("int").cast("bigint") - (F.length(digits) - F.length(significant))
    return F.when((significant != "") & length.between(1, 19), F.rpad(significant, length.cast("int"), F.lit("0")))


def _number(text: Column) -> Column:
    """The whole number that a normalised text starts with, 0 if it isn't a number."""
    zero = F.lit(0).cast("bigint")
    int_digits = F.regexp_extract(text, _INT_DIGITS, 1)
    return (
        F.when(text.rlike(_PLAIN), F.coalesce(F.nullif(int_digits, F.lit("")).try_cast("bigint"), zero))
        .when(text.rlike(_EXPONENT), F.coalesce(_shifted_digits(text).try_cast("bigint"), zero))
        .otherwise(zero)
    )


def clean_numeric(col: Column, keep_sign: bool = False) -> Column:
    """Parse a raw cell into a whole number (``bigint``), never null.

    ``keep_sign=True`` reads a leading ``-`` as a minus sign instead of a
    zero digit, which is what the reports mean; the default reproduces the
    established load, where the sign is lost.
    """
    # Nearly all cells are digits or empty; the full rule is read for the others alone.
    usual = F.replace(col, F.lit(","), F.lit(""))
    value = F.get(F.transform(F.array(_normalised_text(col, keep_sign)), _number), 0)
    if keep_sign:
        value = F.when(_is_negative(col), -value).otherwise(value)
    number = F.when(usual.rlike(_USUAL), F.substring_index(usual, ".", 1).try_cast("bigint")).when(col != "-", value)
    return F.coalesce(number, F.lit(0).cast("bigint"))


def cell_class(col: Column) -> Column:
    """Classify a raw amount cell for the cleaning audit.

    ``'blank'``: null, empty, or dashes only; ``'sign_lost'``: holds a dash
    yet parses to a non-zero value; ``'unparsed'``: other non-empty text that
    is not ``'nan'`` after cleaning and is not a number; else ``'ok'``.
    """
    raw = F.coalesce(col, F.lit(""))
    stripped = strip_ws(raw)
    text = _normalised_text(col, keep_sign=False)
    dash_only = stripped.rlike(r"^-+$")
    is_number = text.rlike(_PLAIN) | text.rlike(_EXPONENT)
    return (
        F.when(col.isNull() | (stripped == "") | dash_only, F.lit("blank"))
        .when(raw.contains("-") & (clean_numeric(col) != 0), F.lit("sign_lost"))
        .when((text != "nan") & (text != "") & ~is_number, F.lit("unparsed"))
        .otherwise(F.lit("ok"))
    )
