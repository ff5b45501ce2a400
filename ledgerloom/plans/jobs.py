"""Ready-to-run jobs over a report store folder.

Every job takes ``(spark, folder)`` — ``folder`` holds one Parquet table per
input (see ``sources.tables``) — and returns a DataFrame. Jobs that write
something return what they wrote, read back. They write to the ``target`` or
``out`` they are given, and by default under a fresh folder of the session's
checkpoint storage. A streaming job given the same ``out`` again goes on where
it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import clean_numeric as clean_cell
from ..operators import audit as aud
from ..operators import deductions as ded
from ..operators import headers as hdr
from ..operators import comparisons, keys, reports, sheets, similarity
from ..sources import listing, workbooks
from ..sources.tables import ReportStore
from ..storage import work_dir
from ..streaming import loads as stream
from ..streaming import watermark
from . import sinks
from .load import FACT_COLUMNS, FACT_SCHEMA, AllocationLoad, load
from .panel import build_panel


def _store(spark: SparkSession, folder: str) -> ReportStore:
    return ReportStore(spark, folder)


def _load(spark: SparkSession, folder: str, **kw) -> AllocationLoad:
    return load(_store(spark, folder), **kw)


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return _store(spark, folder).allocation_history


# ---- files and calendar ----------------------------------------------------

def discover_files(spark: SparkSession, folder: str) -> DataFrame:
    return listing.discover_files(_store(spark, folder).report_files).drop("modified_at")


def folder_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return listing.folder_inventory(_store(spark, folder).report_files)


def month_from_filename(spark: SparkSession, folder: str) -> DataFrame:
    return listing.month_numbers(_store(spark, folder).report_files)


def calendar_columns(spark: SparkSession, folder: str) -> DataFrame:
    return listing.calendar_columns(_store(spark, folder).report_files)


def source_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return listing.source_lineage(_store(spark, folder).report_files)


def display_names(spark: SparkSession, folder: str) -> DataFrame:
    return keys.display_names(_store(spark, folder).beneficiaries)


def assign_administration(spark: SparkSession, folder: str) -> DataFrame:
    return keys.assign_administration(spark, _store(spark, folder).administrations)


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    return aud.late_files(listing.with_calendar(listing.discover_files(_store(spark, folder).report_files)))


def file_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    return aud.file_arrival_lag(listing.with_calendar(listing.discover_files(_store(spark, folder).report_files)))


# ---- workbooks and sheets --------------------------------------------------

def scan_workbooks(spark: SparkSession, folder: str, undecodable: str | None = None) -> DataFrame:
    """Decoded rows of every raw workbook; undecodable ones are written to the
    table ``undecodable`` by file id."""
    decoded = workbooks.staged_decode(_store(spark, folder).workbook_blobs)
    sinks.write_table(workbooks.undecodable_workbooks(decoded), undecodable or f"{work_dir(spark)}/undecodable")
    return workbooks.scan_workbooks(decoded)


def undecodable_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    decoded = workbooks.staged_decode(_store(spark, folder).workbook_blobs)
    return workbooks.undecodable_workbooks(decoded)


def select_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, scope="all").tabs.select("file_id", "income_sheet", "tab_names")


def _sheet_load(spark: SparkSession, folder: str) -> AllocationLoad:
    # Sheet-level inspection covers every file with pre-decoded rows.
    return _load(spark, folder, scope="all", use_blobs=False)


def drop_empty_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _sheet_load(spark, folder).data_rows


def trim_headers(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.trim_headers(_sheet_load(spark, folder).income)


def drop_empty_columns(spark: SparkSession, folder: str) -> DataFrame:
    return _sheet_load(spark, folder).headers


def resolve_headers(spark: SparkSession, folder: str) -> DataFrame:
    return _sheet_load(spark, folder).resolved.select("file_id", "pos", "header", "column")


def project_canonical(spark: SparkSession, folder: str) -> DataFrame:
    return _sheet_load(spark, folder).projected.select("file_id", "row_idx", *hdr.CANONICAL_COLUMNS)


def normalize_key(spark: SparkSession, folder: str) -> DataFrame:
    return _sheet_load(spark, folder).keyed.select("file_id", "row_idx", "key")


def filter_valid_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _sheet_load(spark, folder).valid.select("file_id", "row_idx", "key", F.col("display").alias("state"))


def clean_numeric(spark: SparkSession, folder: str) -> DataFrame:
    valid = _sheet_load(spark, folder).valid
    long = valid.select(
        "file_id",
        "row_idx",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), clean_cell(F.col(c)).alias("value")) for c in hdr.NUMERIC_COLUMNS])).alias("c"),
    )
    return long.select("file_id", "row_idx", "c.column", "c.value")


def cast_schema(spark: SparkSession, folder: str) -> DataFrame:
    return _sheet_load(spark, folder).typed.drop("key")


def header_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    ld = _sheet_load(spark, folder)
    return aud.header_drift_report(ld.tabs, ld.headers, ld.resolved, ld.store.header_aliases)


def header_alias_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    ld = _sheet_load(spark, folder)
    return aud.header_alias_suggestions(ld.headers, ld.resolved)


def approx_distinct_state_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw state spellings and keys per year folder.

    Counts come from theta sketches, which merge map-side, are exact up to
    16,384 distinct values and within about 1% beyond.
    """
    ld = _load(spark, folder, scope="discovered", use_blobs=False)
    rows = ld.keyed.join(ld.discovered.select("file_id", "year"), "file_id").select("year", "state", "key")
    # Sketches skip empty texts, so each value is marked first.
    count = lambda c: F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), F.col(c)), 14)).cast("bigint")
    return rows.groupBy("year").agg(F.count("*").alias("rows"), count("state").alias("n_texts"), count("key").alias("n_keys"))


# ---- the load --------------------------------------------------------------

def load_allocations(spark: SparkSession, folder: str, target: str | None = None, audit: str | None = None) -> DataFrame:
    """The whole load: write the per-file audit to ``audit`` and replace the fact
    table at ``target`` (paths or table names), unless nothing loads."""
    ld = _load(spark, folder)
    out = work_dir(spark)
    target = target or f"{out}/fact"
    sinks.write_table(ld.audit, audit or f"{out}/audit")
    action, _ = sinks.guarded_replace(ld.fact, target)
    if action == "skipped":
        return spark.createDataFrame([], ld.fact.schema)
    return sinks.read_target(spark, target).select(*FACT_COLUMNS)


def write_table(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Write the stored fact table to a path or named table; returns what that then holds."""
    target = target or f"{work_dir(spark)}/fact"
    sinks.write_table(_history(spark, folder), target, mode, fmt, options)
    return sinks.read_target(spark, target, fmt, options)


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark)
    sinks.write_table(_load(spark, folder).audit, f"{out}/audit")
    return spark.read.parquet(f"{out}/audit")


def rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    ld = _load(spark, folder)
    return aud.rejected_files(ld.audit, ld.tabs)


def rows_per_file(spark: SparkSession, folder: str) -> DataFrame:
    ld = _load(spark, folder)
    return aud.rows_per_file(ld.audit, ld.fact_with_file, ld.store.beneficiaries)


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return aud.load_summary(_load(spark, folder).audit)


def monthly_coverage(spark: SparkSession, folder: str) -> DataFrame:
    ld = _load(spark, folder)
    return aud.monthly_coverage(ld.discovered, ld.audit, ld.years)


def latest_revision_per_month(spark: SparkSession, folder: str) -> DataFrame:
    ld = _load(spark, folder)
    return aud.latest_revision_per_month(ld.audit, ld.discovered)


def quarantine_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    ld = _load(spark, folder)
    rows = aud.quarantine_rejected_rows(ld.keyed, ld.audit, ld.store.beneficiaries)
    out = work_dir(spark)
    sinks.write_table(rows, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    ld = _load(spark, folder)
    return aud.cleaning_audit(ld.cell_classes, ld.audit)


def write_with_fallback(
    spark: SparkSession, folder: str, primary: str | None = None, fallback: str | None = None, mode: str = "overwrite"
) -> DataFrame:
    out = work_dir(spark)
    res = sinks.write_with_fallback(_load(spark, folder).fact, primary or f"{out}/primary", fallback or f"{out}/fallback", mode)
    return spark.createDataFrame([(res.target, res.rows_written)], "target string, rows_written bigint")


def empty_load_guard(spark: SparkSession, folder: str, years=listing.DEFAULT_YEARS) -> DataFrame:
    """Replace the fact table only when the load yields rows; a missing store
    or a year list that discovers nothing is reported as skipped."""
    out = work_dir(spark)
    if not _exists(spark, f"{folder.rstrip('/')}/report_files.parquet"):
        action, n = "skipped", 0
    else:
        action, n = sinks.guarded_replace(_load(spark, folder, years=years).fact, f"{out}/fact")
    return spark.createDataFrame([(action, n)], "action string, rows bigint")


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def append_load_to_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Add the load to the history at ``target``; by default to a copy of the store's."""
    ld = _load(spark, folder)
    if target is None:
        target = f"{work_dir(spark)}/history"
        sinks.write_table(ld.store.allocation_history, target)
    sinks.write_table(ld.fact, target, "append")
    return sinks.read_target(spark, target).select(*FACT_COLUMNS)


def merge_into_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Upsert the load into the history at ``target``, a Parquet table partitioned
    by disbursement date; by default into a copy of the store's."""
    ld = _load(spark, folder)
    if target is None:
        target = f"{work_dir(spark)}/history"
        sinks.write_table(ld.store.allocation_history.select(*FACT_COLUMNS), target, partition_by=["disbursement_date"])
    sinks.merge_into(target, ld.fact_with_file)
    return spark.read.schema(FACT_SCHEMA).parquet(target).select(*FACT_COLUMNS)


def load_deductions(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark)
    sinks.write_table(_load(spark, folder).deductions, f"{out}/deductions")
    return spark.read.parquet(f"{out}/deductions")


def net_allocation(spark: SparkSession, folder: str) -> DataFrame:
    ld = _load(spark, folder)
    return ded.net_allocation(ld.fact, ld.deductions)


def deduction_totals_by_item(spark: SparkSession, folder: str) -> DataFrame:
    return ded.deduction_totals_by_item(_load(spark, folder).deductions)


def deduction_item_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return ded.deduction_item_outliers(_load(spark, folder).deductions)


def deduction_share(spark: SparkSession, folder: str) -> DataFrame:
    ld = _load(spark, folder)
    return ded.deduction_share(ded.net_allocation(ld.fact, ld.deductions))


def near_duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.near_duplicate_files(_load(spark, folder).fact_with_file)


def revision_differences(spark: SparkSession, folder: str) -> DataFrame:
    return aud.revision_differences(_load(spark, folder).fact_with_file)


def watermarked_monthly_totals(spark: SparkSession, folder: str, delay_days: int = 90, late: str | None = None) -> DataFrame:
    """Monthly totals without late workbooks, which are written to the table ``late``."""
    fw = _load(spark, folder).fact_with_file
    flags = watermark.file_flags(fw, delay_days)
    sinks.write_table(flags.where(F.col("late")).drop("late"), late or f"{work_dir(spark)}/late_files")
    return watermark.watermarked_monthly_totals(fw, delay_days, flags)


def allocation_versions(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every total reported per beneficiary and month and when it was the newest, written as a table."""
    target = target or f"{work_dir(spark)}/versions"
    sinks.write_table(comparisons.allocation_versions(_load(spark, folder).fact_with_file), target)
    return sinks.read_target(spark, target)


def history_discrepancies(spark: SparkSession, folder: str, slack: int = 5) -> DataFrame:
    ld = _load(spark, folder)
    return comparisons.history_discrepancies(ld.store.allocation_history, ld.fact, slack)


def misfiled_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    ld = _load(spark, folder)
    return comparisons.misfiled_workbooks(ld.fact_with_file, ld.loadable)


def misspelt_beneficiaries(spark: SparkSession, folder: str, max_distance: int = 2) -> DataFrame:
    ld = _load(spark, folder)
    rejected = aud.rejected_rows(ld.keyed, ld.audit, ld.store.beneficiaries)
    return comparisons.misspelt_beneficiaries(rejected, ld.store.beneficiaries, max_distance)


def reporting_model(spark: SparkSession, folder: str, base_month: str = "2012-01-01", out: str | None = None) -> DataFrame:
    """The dashboard's dimensions and monthly facts, written under ``out``, joined to one panel."""
    return build_panel(_load(spark, folder), out or work_dir(spark), base_month)


# ---- streaming -------------------------------------------------------------

def _listing_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/report_files.parquet"


def stream_load_allocations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark)
    stream.stream_load(_store(spark, folder), _listing_path(folder), out)
    return stream.read_fact(spark, f"{out}/fact")


def stream_monthly_totals(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark)
    stream.stream_load(_store(spark, folder), _listing_path(folder), out)
    stream.stream_totals(spark, out)
    return stream.read_totals(spark, out)


def incremental_monthly_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark)
    stream.incremental_load(_store(spark, folder), _listing_path(folder), f"{out}/target", out)
    return stream.read_fact(spark, f"{out}/target")


# ---- reports over the fact table -------------------------------------------

def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.table_profile(_history(spark, folder))


def yearly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.yearly_totals(_history(spark, folder))


def yearly_totals_formatted(spark: SparkSession, folder: str) -> DataFrame:
    return reports.yearly_totals_formatted(_history(spark, folder))


def distinct_states(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_states(_history(spark, folder))


def months_per_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.months_per_state(_history(spark, folder))


def top_states(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_states(_history(spark, folder))


def sort_output(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sort_output(_history(spark, folder))


def state_total_since(spark: SparkSession, folder: str, state: str | None = None, since: str = "2015-05-01") -> DataFrame:
    """Total since ``since`` for ``state``; by default the state listed first
    in the beneficiary table."""
    st = _store(spark, folder)
    if state is None:
        state = st.beneficiaries.orderBy("state_key").select("display_name").first()[0]
    return reports.state_total_since(st.allocation_history, state, since)


def running_total_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.running_total_by_state(_history(spark, folder))


def administration_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return reports.administration_comparison(_history(spark, folder))


def oil_derivation_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.oil_derivation_ranking(_history(spark, folder))


def derivation_neutral_measure(spark: SparkSession, folder: str) -> DataFrame:
    return reports.derivation_neutral_measure(_history(spark, folder))


def allocation_per_lga(spark: SparkSession, folder: str) -> DataFrame:
    return reports.allocation_per_lga(_history(spark, folder))


def real_values(spark: SparkSession, folder: str) -> DataFrame:
    st = _store(spark, folder)
    return reports.real_values(st.allocation_history, st.monthly_rates)


def usd_values(spark: SparkSession, folder: str) -> DataFrame:
    st = _store(spark, folder)
    return reports.usd_values(st.allocation_history, st.monthly_rates)


def total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.total_reconciliation(_history(spark, folder))


def missing_state_months(spark: SparkSession, folder: str) -> DataFrame:
    st = _store(spark, folder)
    return reports.missing_state_months(st.allocation_history, st.beneficiaries)


def duplicate_state_months(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_state_months(_history(spark, folder))


def zone_totals(spark: SparkSession, folder: str) -> DataFrame:
    st = _store(spark, folder)
    return reports.zone_totals(st.allocation_history, st.beneficiaries)


def fiscal_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fiscal_year_totals(_history(spark, folder))


def allocation_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.allocation_outliers(_history(spark, folder))


def approx_median_allocation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_median_allocation(_history(spark, folder))


def median_monthly_allocation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.median_monthly_allocation(_history(spark, folder))


def month_over_month_change(spark: SparkSession, folder: str) -> DataFrame:
    return reports.month_over_month_change(_history(spark, folder))


def year_over_year_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.year_over_year_growth(_history(spark, folder))


def state_share_of_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.state_share_of_month(_history(spark, folder))


def top_states_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_states_per_year(_history(spark, folder))


def top_states_per_administration(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_states_per_administration(_history(spark, folder))


def zone_state_rollup(spark: SparkSession, folder: str) -> DataFrame:
    st = _store(spark, folder)
    return reports.zone_state_rollup(st.allocation_history, st.beneficiaries)


def state_year_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return reports.state_year_pivot(_history(spark, folder))


def administration_zone_cube(spark: SparkSession, folder: str) -> DataFrame:
    st = _store(spark, folder)
    return reports.administration_zone_cube(st.allocation_history, st.beneficiaries)


def component_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.component_mix(_history(spark, folder))


def lg_count_check(spark: SparkSession, folder: str) -> DataFrame:
    st = _store(spark, folder)
    return reports.lg_count_check(st.allocation_history, st.beneficiaries)


def oil_vs_non_oil(spark: SparkSession, folder: str) -> DataFrame:
    st = _store(spark, folder)
    return reports.oil_vs_non_oil(st.allocation_history, st.beneficiaries)


def state_population_per_capita(spark: SparkSession, folder: str) -> DataFrame:
    st = _store(spark, folder)
    return reports.state_population_per_capita(st.allocation_history, st.beneficiary_population)
