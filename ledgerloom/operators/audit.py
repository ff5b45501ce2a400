"""Load audit reports: per-file outcomes, coverage, arrivals and drift.

Inputs are the per-file tables of a load (``AllocationLoad.audit``,
``discovered``, ``tabs``) and its row tables. Per-file tables hold one small
row per workbook, so their joins are cheap and usually broadcast by adaptive
execution; row tables are only ever aggregated into them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import month_end, seconds_after_day, whole_days_after_day
from .keys import rejected_keys


def rejected_files(audit: DataFrame, tabs: DataFrame) -> DataFrame:
    rej = audit.where(F.col("status") == "rejected")
    j = rej.join(tabs.select("file_id", "tab_names"), "file_id", "left")
    return j.select(
        "file_id", "path", "reason", F.when(F.col("reason") == "no_sheet", F.col("tab_names")).alias("tab_names")
    )


def rows_per_file(audit: DataFrame, fact_with_file: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    expected = beneficiaries.agg(F.count("*")).scalar()
    per = fact_with_file.groupBy("file_id").agg(F.count_distinct("state").alias("n_states"))
    loaded = audit.where(F.col("status") == "loaded").join(per, "file_id", "left")
    n_states = F.coalesce(F.col("n_states"), F.lit(0)).cast("bigint")
    return loaded.select(
        "file_id",
        "path",
        "n_rows",
        n_states.alias("n_states"),
        ((F.col("n_rows") == expected) & (n_states == expected)).alias("as_expected"),
    )


def load_summary(audit: DataFrame) -> DataFrame:
    """Exactly one row, also for an empty audit."""
    return audit.agg(
        F.count_if(F.col("status") == "loaded").cast("bigint").alias("files_processed"),
        F.count_if(F.col("status") == "rejected").cast("bigint").alias("files_failed"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
    )


def monthly_coverage(discovered: DataFrame, audit: DataFrame, years: Iterable[int]) -> DataFrame:
    spark = discovered.sparkSession
    grid = spark.range(1).select(F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("year")).select(
        "year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_number")
    )
    found = discovered.where(F.col("month_number") != 0).groupBy("year", "month_number").agg(F.count("*").alias("discovered"))
    loaded = audit.where(F.col("status") == "loaded").groupBy("year", "month_number").agg(F.count("*").alias("loaded"))
    j = grid.join(found, ["year", "month_number"], "left").join(loaded, ["year", "month_number"], "left")
    n_loaded = F.coalesce(F.col("loaded"), F.lit(0)).cast("bigint")
    status = F.when(n_loaded == 0, F.lit("missing")).when(n_loaded > 1, F.lit("double")).otherwise(F.lit("ok"))
    return j.select(
        "year", "month_number", F.coalesce(F.col("discovered"), F.lit(0)).cast("bigint").alias("discovered"), n_loaded.alias("loaded"), status.alias("status")
    )


def latest_revision_per_month(audit: DataFrame, discovered: DataFrame) -> DataFrame:
    loaded = audit.where(F.col("status") == "loaded").join(discovered.select("file_id", "modified_at"), "file_id")
    latest = F.max(F.struct("modified_at", "file_id", "path"))
    g = loaded.groupBy("year", "month_number").agg(latest.alias("_l"), F.count("*").alias("n_candidates"))
    return g.select("year", "month_number", "_l.file_id", "_l.path", "_l.modified_at", "n_candidates")


def late_files(discovered: DataFrame, lag_days: int = 60) -> DataFrame:
    dated = discovered.where(F.col("month_number") != 0).withColumn("month_end", month_end(F.col("year"), F.col("month_number")))
    late = dated.where(seconds_after_day(F.col("month_end"), F.col("modified_at")) > lag_days * 86400)
    return late.select(
        "file_id", "path", "month_end", "modified_at", whole_days_after_day(F.col("month_end"), F.col("modified_at")).alias("lag_days")
    )


def file_arrival_lag(discovered: DataFrame) -> DataFrame:
    dated = discovered.where(F.col("month_number") != 0)
    g = dated.groupBy("year", "month_number").agg(
        F.count("*").alias("files"), F.min("modified_at").alias("first_arrival"), F.max("modified_at").alias("last_arrival")
    )
    lag = whole_days_after_day(month_end(F.col("year"), F.col("month_number")), F.col("first_arrival"))
    return g.select("year", "month_number", "files", "first_arrival", "last_arrival", lag.alias("first_lag_days"))


def header_drift_report(tabs: DataFrame, headers: DataFrame, resolved: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct header layouts of income sheets, how often, and how they map.

    The layout of one file is collected per file (a workbook has a bounded
    number of columns); layouts are then counted like any other key.
    """
    cols = headers.join(resolved.select("file_id", "pos", "column"), ["file_id", "pos"], "left")
    per_file = cols.groupBy("file_id").agg(F.sort_array(F.collect_list(F.struct("pos", "header", "column"))).alias("_c"))
    files = tabs.where(F.col("income_idx").isNotNull()).select("file_id").join(per_file, "file_id", "left")
    empty = F.array().cast("array<struct<pos:int,header:string,column:string>>")
    files = files.select(F.coalesce("_c", empty).alias("_c"))
    layouts = files.select(
        F.transform("_c", lambda c: c["header"]).alias("layout"), F.transform("_c", lambda c: c["column"]).alias("mapped")
    )
    g = layouts.groupBy("layout").agg(F.count("*").alias("n_files"), F.first("mapped").alias("mapped"))
    ordered = aliases.agg(
        F.transform(F.sort_array(F.collect_list(F.struct("entry_idx", "target_column"))), lambda t: t["target_column"])
    ).scalar()
    # array_except keeps the first array's order and drops repeats.
    missing = F.array_except(ordered, F.coalesce(F.col("mapped"), F.array().cast("array<string>")))
    return g.select("layout", "n_files", "mapped", missing.alias("missing"))


def rejected_rows(keyed: DataFrame, audit: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    """Data rows of loaded files whose key is not a listed beneficiary, with their canonical columns."""
    loaded = audit.where(F.col("status") == "loaded").select("file_id")
    return rejected_keys(keyed.join(loaded, "file_id", "left_semi"), beneficiaries)


def quarantine_rejected_rows(keyed: DataFrame, audit: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    """The rejected rows as they stood in their workbooks."""
    return rejected_rows(keyed, audit, beneficiaries).select("file_id", "row_idx", F.col("state").alias("raw_state"), "key", "cells")


def cleaning_audit(cells: DataFrame, audit: DataFrame) -> DataFrame:
    """Per loaded file: cells that lost a sign, failed to parse, or were blank."""
    counts = cells.where(F.col("present")).groupBy("file_id").agg(
        F.count_if(F.col("cls") == "sign_lost").alias("sign_lost"),
        F.count_if(F.col("cls") == "unparsed").alias("unparsed"),
        F.count_if(F.col("cls") == "blank").alias("blank"),
    )
    loaded = audit.where(F.col("status") == "loaded").select("file_id")
    j = loaded.join(counts, "file_id", "left")
    return j.select("file_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("sign_lost", "unparsed", "blank")])


def revision_differences(fact_with_file: DataFrame) -> DataFrame:
    per_file = fact_with_file.groupBy("state", "disbursement_date", "file_id", "modified_at").agg(
        F.sum("total_gross_amount").cast("bigint").alias("t")
    )
    g = per_file.groupBy("state", "disbursement_date").agg(
        F.count("*").alias("_files"),
        F.min(F.struct("modified_at", "file_id", "t")).alias("_first"),
        F.max(F.struct("modified_at", "file_id", "t")).alias("_last"),
    )
    out = g.where(F.col("_files") >= 2).select(
        "state", "disbursement_date", F.col("_first.t").alias("first_total"), F.col("_last.t").alias("last_total")
    )
    out = out.withColumn("diff", F.col("last_total") - F.col("first_total"))
    return out.where(F.col("diff") != 0)


def header_alias_suggestions(headers: DataFrame, resolved: DataFrame) -> DataFrame:
    """Surviving income headers that map to no column, with how many workbooks
    carry each and the smallest such file id: candidates for the alias table."""
    unmapped = headers.join(resolved.select("file_id", "pos"), ["file_id", "pos"], "left_anti")
    return unmapped.groupBy("header").agg(
        F.count_distinct("file_id").alias("n_files"), F.min("file_id").alias("first_file_id")
    )
