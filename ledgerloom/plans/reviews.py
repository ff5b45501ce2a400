"""Jobs that settle, compare and review what the load has written.

Like those in ``jobs``, every job takes ``(spark, folder)`` and returns a
DataFrame. Tables that a job writes go to the ``target`` or ``out`` it is given, by
default to a fresh folder under the session's checkpoint storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import assignment, comparisons, consensus, recovery, summaries
from ..operators import audit as aud
from ..operators.asof import join_as_of
from ..operators.headers import AMOUNT_COLUMNS
from ..sources import listing, workbooks
from ..sources.tables import ReportStore
from ..storage import temporary_tables, work_dir
from ..streaming import arrivals
from . import sinks
from .load import FACT_COLUMNS, AllocationLoad, load


def _load(spark: SparkSession, folder: str, **options) -> AllocationLoad:
    return load(ReportStore(spark, folder), **options)


def _written(df: DataFrame, target: str) -> DataFrame:
    sinks.write_table(df, target)
    return sinks.read_target(df.sparkSession, target)


def consensus_allocations(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """One trusted row per beneficiary and month, each amount as most workbooks report it; written as a table."""
    return _written(consensus.consensus_allocations(_load(spark, folder).fact_with_file), target or f"{work_dir(spark)}/consensus")


def allocation_slumps(spark: SparkSession, folder: str) -> DataFrame:
    """Spells below an earlier peak in each beneficiary's settled monthly totals."""
    return consensus.allocation_slumps(consensus.consensus_allocations(_load(spark, folder).fact_with_file, ["total_gross_amount"]))


def preview_reload_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every row that would vanish or appear if a fresh load replaced the stored fact table; nothing is overwritten."""
    ld = _load(spark, folder)
    changes = comparisons.row_changes(ld.store.allocation_history.select(*FACT_COLUMNS), ld.fact)
    return changes.limit(0) if ld.fact.isEmpty() else changes  # an empty load replaces nothing


def totals_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Which totals were current in each fiscal year, per beneficiary and month."""
    reported = _load(spark, folder).fact_with_file
    until = reported.agg(F.max("modified_at")).first()[0]
    return comparisons.totals_in_force(comparisons.allocation_versions(reported), until)


def deductions_in_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Deductions in US dollars at the last known exchange rate of their month or before."""
    ld = _load(spark, folder)
    rate = F.col("usd_rate")
    rates = ld.store.monthly_rates.where((rate > 0) & (rate < float("inf")) & ~F.isnan(rate))
    rates = rates.select(F.col("month_start").alias("rate_month"), "usd_rate")
    priced = join_as_of(ld.deductions, rates, "disbursement_date", "rate_month")
    return priced.withColumn("usd", F.col("amount") / F.col("usd_rate")).drop("usd_rate")


def extend_with_annual_totals(spark: SparkSession, folder: str, first_year: int = 2020) -> DataFrame:
    """Yearly amounts per beneficiary: annual totals before ``first_year``, sums of the monthly reports from then on.

    The stored fact table stands in for a table of annual totals. Of several
    workbooks of a month the most recently modified one counts.
    """
    ld = _load(spark, folder)
    total = F.sum("total_gross_amount").cast("bigint").alias("total_gross_amount")
    annual = ld.store.allocation_history.where(F.col("year") < first_year).groupBy("state", "year").agg(total)
    annual = annual.select(
        "state",
        "year",
        F.lit("annual").alias("basis"),
        F.lit(None).cast("bigint").alias("months"),
        *[F.lit(0).cast("bigint").alias(c) for c in AMOUNT_COLUMNS[:-1]],
        "total_gross_amount",
    )
    latest = aud.latest_revision_per_month(ld.audit, ld.discovered).where(F.col("year") >= first_year).select("file_id")
    monthly = ld.fact_with_file.join(latest, "file_id", "left_semi").groupBy("state", "year", F.lit("monthly").alias("basis"))
    sums = [F.sum(c).cast("bigint").alias(c) for c in AMOUNT_COLUMNS]
    return annual.unionByName(monthly.agg(F.count_distinct("disbursement_date").alias("months"), *sums))


def recoverable_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected workbooks that do hold beneficiary rows, where these are and the money missing from the fact table."""
    ld = _load(spark, folder, scope="discovered")
    return recovery.recoverable_workbooks(ld.content, ld.audit, ld.store.beneficiaries, ld.store.header_aliases)


def unmapped_cells(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Cells of loaded rows under headers that no alias maps, written as a table of their own."""
    ld = _load(spark, folder)
    cells = recovery.unmapped_cells(ld.valid, ld.headers, ld.resolved, ld.calendar)
    return _written(cells, target or f"{work_dir(spark)}/unmapped_cells")


def best_header_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Per header layout and column, the header of the best assignment beside the one that the load reads."""
    ld = _load(spark, folder, scope="all")
    layouts = aud.header_drift_report(ld.tabs, ld.headers, ld.resolved, ld.store.header_aliases)
    return assignment.best_header_assignment(layouts, ld.store.header_aliases)


def rolling_year_spread(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Quartiles of reported totals over each trailing year, from monthly summaries written to ``target``."""
    target = target or f"{work_dir(spark)}/summaries"
    summaries.write_summaries(summaries.monthly_summaries(_load(spark, folder).fact_with_file), target)
    return summaries.spread(summaries.read_summaries(spark, target))


def full_run_report(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Run the load into the folder ``target``, side reports beside the fact table, and list what lies where.

    Tables are replaced; ``facts`` stays as it was if no file loads. Nothing else is
    left behind: tables staged on the way are removed.
    """
    target = (target or work_dir(spark)).rstrip("/")
    with temporary_tables(spark):
        ld = _load(spark, folder, scope="discovered")
        outputs = {
            "facts": ld.fact,
            "deductions": ld.deductions,
            "audit": ld.audit,
            "rejected_rows": aud.quarantine_rejected_rows(ld.keyed, ld.audit, ld.store.beneficiaries),
            "late_files": aud.late_files(ld.discovered),
            "undecodable": workbooks.undecodable_workbooks(ld.decoded).groupBy("file_id").agg(F.min("error").alias("error")),
        }
        for name, rows in outputs.items():
            if name != "facts" or not sinks.target_exists(spark, f"{target}/{name}") or not rows.isEmpty():
                rows.write.mode("overwrite").parquet(f"{target}/{name}")
    found = [(name, f"{target}/{name}", spark.read.parquet(f"{target}/{name}").count()) for name in outputs]
    return spark.createDataFrame(found, "output string, location string, n_rows bigint")


def stream_undelivered_workbooks(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load listed workbooks as their bytes arrive, and list those whose content hasn't come."""
    store, out, folder = ReportStore(spark, folder), out or work_dir(spark), folder.rstrip("/")
    arrivals.load_on_delivery(store, f"{folder}/report_files.parquet", f"{folder}/workbook_blobs.parquet", out)
    return arrivals.undelivered(store, out)


def overdue_office_reports(spark: SparkSession, folder: str, out: str | None = None, days: int = 60) -> DataFrame:
    """Months that an office hadn't filed in time, and when the workbook came after all."""
    store, out = ReportStore(spark, folder), out or work_dir(spark)
    arrivals.watch_offices(store, f"{folder.rstrip('/')}/report_files.parquet", out, listing.DEFAULT_YEARS, days)
    return arrivals.overdue(arrivals.read_filed(store, out), days)
