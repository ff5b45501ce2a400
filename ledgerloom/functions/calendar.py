"""Month parsing from file names and the calendar columns of a report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English whatever the locale of the machine.
MONTH_NAMES = (
    "January February March April May June July August September October November December".split()
)

# Month tokens recognised in a file name: the twelve English month names,
# their three-letter forms, and the common abbreviation SEPT.
MONTH_TOKENS: dict[str, int] = {
    **{name.upper(): m for m, name in enumerate(MONTH_NAMES, 1)},
    **{name[:3].upper(): m for m, name in enumerate(MONTH_NAMES, 1)},
    "SEPT": 9,
}

_TOKEN_EDGE = r"^[.,;:()]+|[.,;:()]+$"
_SPLIT = r"(?U)[\s\x1c-\x1f]+"


def _token_map() -> Column:
    pairs = []
    for token, month in sorted(MONTH_TOKENS.items()):
        pairs += [F.lit(token), F.lit(month)]
    return F.create_map(*pairs)


def month_from_filename(file_name: Column) -> Column:
    """Number of the first month token in a base file name, else 0.

    ``_`` and ``-`` count as spaces; tokens are split on white space and
    lose ``.,;:()`` at both ends. The extension is not removed, so
    ``2020 Apr.xlsx`` has no month token.
    """
    text = F.upper(F.translate(file_name, "_-", "  "))
    tokens = F.transform(F.split(text, _SPLIT), lambda t: F.regexp_replace(t, _TOKEN_EDGE, ""))
    lookup = _token_map()
    months = F.array_compact(F.transform(tokens, lambda t: F.try_element_at(lookup, t)))
    return F.coalesce(F.get(months, 0), F.lit(0)).cast("int")


def base_name(path: Column) -> Column:
    """Part of a path after its last ``/``, byte for byte."""
    return F.substring_index(path, "/", -1)


def first_of_month(year: Column, month: Column) -> Column:
    return F.make_date(year, month, F.lit(1))


def month_name(date: Column) -> Column:
    """Full English month name with a capital initial ('April')."""
    return F.date_format(date, "MMMM")


def month_end(year: Column, month: Column) -> Column:
    return F.last_day(first_of_month(year, month))


def epoch_seconds(ts: Column) -> Column:
    """Wall-clock seconds since 1970-01-01 00:00 of a timestamp, fraction kept.

    Built from the date and time-of-day fields, so the session time zone plays
    no part for timestamps without a zone.
    """
    day_seconds = F.unix_date(F.to_date(ts)).cast("bigint") * 86400
    return day_seconds + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.date_part(F.lit("SECOND"), ts)


def seconds_after_day(day: Column, ts: Column) -> Column:
    """Seconds from the midnight that ends ``day`` to ``ts``; negative if earlier."""
    midnight = (F.unix_date(day) + 1).cast("bigint") * 86400
    return epoch_seconds(ts) - midnight


def whole_days_after_day(day: Column, ts: Column) -> Column:
    """Whole days from the midnight that ends ``day`` to ``ts``, rounded down."""
    return F.floor(seconds_after_day(day, ts) / 86400).cast("int")
