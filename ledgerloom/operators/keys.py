"""Lookups against the beneficiary list and the administration ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalize_key, title_case
from .dims import bounded_broadcast


def display_names(beneficiaries: DataFrame) -> DataFrame:
    """``(state_key, display)``: the listed display name, else the key in title
    case. Names written in capitals in the list (such as ``CTA``) stay so."""
    return beneficiaries.select(
        "state_key", F.coalesce(F.col("display_name"), title_case(F.col("state_key"))).alias("display")
    )


def with_keys(projected: DataFrame) -> DataFrame:
    """Add ``key``: the state cell stripped and upper-cased (``'NAN'`` if empty)."""
    return projected.withColumn("key", normalize_key(F.col("state")))


def filter_valid_keys(keyed: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    """Rows whose key equals a listed ``state_key``; ``display`` added.

    Rows of files whose headers resolved no state column never pass,
    whatever their cells say (``has_state`` is false for them).
    """
    dim = bounded_broadcast(display_names(beneficiaries))
    return keyed.where(F.col("has_state")).join(dim, F.col("key") == F.col("state_key"), "inner").drop("state_key")


def rejected_keys(keyed: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    """Rows whose key matches no listed beneficiary (totals, notes, misspellings)."""
    dim = bounded_broadcast(beneficiaries.select("state_key"))
    return keyed.join(dim, F.col("key") == F.col("state_key"), "left_anti")


def administration_of(dated: DataFrame, administrations: DataFrame, date_col: str = "disbursement_date") -> DataFrame:
    """Add ``president``: the administration whose half-open range
    ``[start_month, end_month)`` holds the date; a null end is open.

    A range join against a handful of rows: broadcast after a size check,
    streamed over the dated rows. Dates no range covers get null.
    """
    ranges = bounded_broadcast(
        administrations.select(
            F.col("admin_name").alias("president"),
            F.col("start_month").alias("_start"),
            F.col("end_month").alias("_end"),
        )
    )
    d = F.col(date_col)
    inside = (F.col("_start").isNull() | (F.col("_start") <= d)) & (F.col("_end").isNull() | (d < F.col("_end")))
    return dated.join(ranges, inside, "left").drop("_start", "_end")


def month_grid(spark, first: str, last: str) -> DataFrame:
    """One row per first-of-month date from ``first`` to ``last`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)), F.expr("interval 1 month"))).alias(
            "disbursement_date"
        )
    )


def assign_administration(spark, administrations: DataFrame, first: str = "2012-01-01", last: str = "2026-12-01") -> DataFrame:
    """Administration in office for each month of the span."""
    months = month_grid(spark, first, last)
    return administration_of(months, administrations).select("disbursement_date", F.col("president").alias("admin_name"))
