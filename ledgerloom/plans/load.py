"""The allocation load as one Spark plan.

Stages, all lazy DataFrames built over one report store:

    listing ─ discover ─ month from name ─ calendar, administration (per file)
    blobs of loadable files ─ decode (mapInArrow, staged once)
    content = decoded rows ∪ pre-decoded sheet rows
      ├─ tabs per file ─ income sheet rows ─ drop empty rows / columns
      │    ─ resolve headers ─ project ─ key ─ filter ─ clean ─ cast
      └─ per-file audit (status, reason, rows)
    fact = typed rows ⋈ per-file calendar

Nothing loops over files on the driver, and the plan's size does not depend
on how many files there are. Per-file tables (tabs, header positions,
calendar) are joined back to the row table on ``file_id``; adaptive query
execution broadcasts them when their measured size is small and splits
skewed partitions otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import cell_class, clean_numeric
from ..operators import headers as hdr
from ..operators import deductions as ded
from ..operators import keys, sheets
from ..sources import listing, workbooks
from ..sources.tables import ReportStore
from ..storage import stage_table

FACT_SCHEMA = (
    "state string, lg_count int, statutory_allocation bigint, oil_derivation bigint, "
    "exchange_gain_difference bigint, total_ecology_fund bigint, gross_vat_allocation bigint, "
    "others_income bigint, total_gross_amount bigint, year int, month_number int, month_name string, "
    "disbursement_date date, president string, source_file string"
)
FACT_COLUMNS = [c.strip().split(" ")[0] for c in FACT_SCHEMA.split(",")]


@dataclass
class AllocationLoad:
    """Every stage of one load over ``store``, restricted to ``years``.

    ``files_override`` replaces the discovered file listing (the streaming
    and incremental loads feed one batch of files at a time). ``scope``
    chooses which files' content is read: ``'loadable'`` (discovered files
    naming a month, what a load opens), ``'discovered'``, or ``'all'`` (every
    file with content, for sheet-level inspection). ``use_blobs=False``
    reads only the pre-decoded sheet rows.
    """

    store: ReportStore
    years: tuple[int, ...] = listing.DEFAULT_YEARS
    keep_sign: bool = False
    files_override: DataFrame | None = None
    scope: str = "loadable"
    use_blobs: bool = True

    # ---- files -------------------------------------------------------
    @cached_property
    def discovered(self) -> DataFrame:
        """Discovered files with calendar columns and the administration."""
        if self.files_override is not None:
            base = self.files_override
        else:
            base = listing.discover_files(self.store.report_files, self.years)
        cal = listing.with_calendar(base)
        return keys.administration_of(cal, self.store.administrations)

    @cached_property
    def loadable(self) -> DataFrame:
        """Discovered files that name a month: the only ones opened."""
        return self.discovered.where(F.col("month_number") != 0)

    # ---- content -----------------------------------------------------
    @cached_property
    def scope_ids(self) -> DataFrame:
        """File ids whose content this load reads (one row per file)."""
        files = self.loadable if self.scope == "loadable" else self.discovered
        return files.select("file_id")

    def _in_scope(self, df: DataFrame) -> DataFrame:
        if self.scope == "all":
            return df
        return df.join(self.scope_ids, "file_id", "left_semi")

    @cached_property
    def decoded(self) -> DataFrame:
        """Workbook bytes of in-scope files, decoded once and staged."""
        return workbooks.staged_decode(self._in_scope(self.store.workbook_blobs))

    @cached_property
    def content(self) -> DataFrame:
        rows = self._in_scope(self.store.sheet_rows)
        if not self.use_blobs:
            return rows.select(*workbooks.ROW_COLUMNS)
        blobs = self.decoded.select("file_id").distinct()
        return workbooks.workbook_content(rows, blobs, self.decoded)

    @cached_property
    def tabs(self) -> DataFrame:
        """Per file: income and deduction tab positions and all tab names (staged)."""
        found = self.content
        if self.use_blobs:
            found = found.unionByName(workbooks.empty_tabs(self.decoded))
        return stage_table(sheets.select_sheet(found))

    @cached_property
    def income(self) -> DataFrame:
        """Rows of each file's income tab, staged once.

        Every later step (empty rows and columns, headers, projection, audit)
        reads this table, so it is written once as Parquet instead of
        being re-derived from the raw rows in each branch of the plan.
        """
        return stage_table(sheets.sheet_rows_of(self.content, self.tabs, "income_idx"))

    @cached_property
    def data_rows(self) -> DataFrame:
        return sheets.drop_empty_rows(self.income)

    @cached_property
    def headers(self) -> DataFrame:
        return sheets.drop_empty_columns(self.income)

    @cached_property
    def resolved(self) -> DataFrame:
        """Resolved headers per file (a few rows per file), staged once."""
        return stage_table(hdr.resolve_headers(self.headers, self.store.header_aliases))

    @cached_property
    def positions(self) -> DataFrame:
        """Per file, the position of each canonical column (staged)."""
        return stage_table(hdr.column_positions(self.resolved))

    @cached_property
    def projected(self) -> DataFrame:
        return hdr.project_canonical(self.data_rows, self.positions)

    @cached_property
    def keyed(self) -> DataFrame:
        return keys.with_keys(self.projected)

    @cached_property
    def valid(self) -> DataFrame:
        """Rows whose key is a listed beneficiary, with its display name."""
        return keys.filter_valid_keys(self.keyed, self.store.beneficiaries)

    @cached_property
    def typed(self) -> DataFrame:
        """Cleaned, typed income rows; absent columns are 0, nothing is null.

        Staged once: the audit counts and the fact table both read it, so the
        projection, key filter and cleaning run a single time.
        """
        nums = []
        for c in hdr.NUMERIC_COLUMNS:
            v = clean_numeric(F.col(c), keep_sign=self.keep_sign)
            nums.append((F.coalesce(v.try_cast("int"), F.lit(0)) if c == "lg_count" else v).alias(c))
        return stage_table(self.valid.select("file_id", "row_idx", "key", F.col("display").alias("state"), *nums))

    # ---- outputs -----------------------------------------------------
    @cached_property
    def calendar(self) -> DataFrame:
        """Per loadable file: its arrival time and the calendar columns."""
        return self.loadable.select(
            "file_id", "modified_at", "year", "month_number", "month_name", "disbursement_date", "president", "source_file"
        )

    @cached_property
    def fact(self) -> DataFrame:
        """The allocation fact table: one row per valid income row."""
        return self.typed.join(self.calendar, "file_id").select(*FACT_COLUMNS)

    @cached_property
    def fact_with_file(self) -> DataFrame:
        """Fact rows with their file's id and modification time."""
        return self.typed.join(self.calendar, "file_id").select("file_id", "modified_at", *FACT_COLUMNS)

    @cached_property
    def fact_with_key(self) -> DataFrame:
        """Fact rows with their file's id and beneficiary key."""
        return self.typed.join(self.calendar, "file_id").select("file_id", "key", *FACT_COLUMNS)

    @cached_property
    def audit(self) -> DataFrame:
        """Per discovered file: loaded or rejected, why, and rows contributed.

        Reasons, first that applies: ``no_month``; ``error`` (no content or
        undecodable bytes); ``no_sheet``; ``no_valid_rows`` (no data rows, no
        mapped column, or a state column under which no row passes the key
        filter); ``error`` (data rows but no state column to read them by).
        """
        per_file_counts = [
            self.tabs.select("file_id", F.lit(True).alias("has_content"), F.col("income_idx").isNotNull().alias("has_income")),
            self.data_rows.groupBy("file_id").agg(F.count("*").alias("n_data")),
            self.positions.select(
                "file_id",
                F.col("pos_state").isNotNull().alias("state_col"),
                F.lit(True).alias("any_col"),
            ),
            self.typed.groupBy("file_id").agg(F.count("*").alias("n_valid")),
        ]
        a = self.discovered.select("file_id", "path", "year", "month_number")
        for t in per_file_counts:
            a = a.join(t, "file_id", "left")
        n_valid = F.coalesce(F.col("n_valid"), F.lit(0))
        n_data = F.coalesce(F.col("n_data"), F.lit(0))
        state_col = F.coalesce(F.col("state_col"), F.lit(False))
        reason = (
            F.when(F.col("month_number") == 0, F.lit("no_month"))
            .when(F.col("has_content").isNull(), F.lit("error"))
            .when(~F.col("has_income"), F.lit("no_sheet"))
            .when((n_data == 0) | F.col("any_col").isNull() | (state_col & (n_valid == 0)), F.lit("no_valid_rows"))
            .when(~state_col, F.lit("error"))
        )
        return a.select(
            "file_id",
            "path",
            "year",
            "month_number",
            F.when(reason.isNull(), F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
            reason.alias("reason"),
            F.when(reason.isNull(), n_valid).otherwise(F.lit(0)).cast("bigint").alias("n_rows"),
        )

    @cached_property
    def cell_classes(self) -> DataFrame:
        """Numeric cells of valid rows in long form with their audit class."""
        stacked = self.valid.select(
            "file_id",
            "row_idx",
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column"), F.col(c).alias("cell"), F.col("present")[i].alias("present"))
                        for i, c in enumerate(hdr.NUMERIC_COLUMNS)
                    ]
                )
            ).alias("c"),
        )
        return stacked.select("file_id", "row_idx", "c.column", "c.cell", "c.present", cell_class(F.col("c.cell")).alias("cls"))


    @cached_property
    def deduction_rows(self) -> DataFrame:
        """Deduction-tab rows of loaded files, staged once.

        A file is loaded exactly when it contributes typed rows, so the loaded
        set is read off the staged typed rows instead of the whole audit.
        """
        loaded = self.typed.select("file_id").distinct()
        tabs = self.tabs.join(loaded, "file_id", "left_semi")
        return stage_table(sheets.sheet_rows_of(self.content, tabs, "deduction_idx"))

    @cached_property
    def deductions_with_file(self) -> DataFrame:
        """Deduction rows with their file's id and beneficiary key."""
        return ded.load_deductions(self.deduction_rows, self.loadable, self.store.beneficiaries)

    @cached_property
    def deductions(self) -> DataFrame:
        return self.deductions_with_file.select(*ded.DEDUCTION_COLUMNS)


def load(
    store: ReportStore,
    years: Iterable[int] = listing.DEFAULT_YEARS,
    keep_sign: bool = False,
    scope: str = "loadable",
    use_blobs: bool = True,
) -> AllocationLoad:
    return AllocationLoad(store, tuple(int(y) for y in years), keep_sign, None, scope, use_blobs)
