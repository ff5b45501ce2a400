"""Named input tables of a report store.

A store is a folder holding one Parquet dataset per table. Reads are lazy,
so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "report_files",
    "sheet_rows",
    "workbook_blobs",
    "beneficiaries",
    "header_aliases",
    "administrations",
    "monthly_rates",
    "allocation_history",
    "beneficiary_population",
)


# Content tables a store may lack: a folder of raw workbooks has no
# pre-decoded rows, and a fully decoded store has no raw bytes.
OPTIONAL_SCHEMAS = {
    "sheet_rows": "file_id bigint, sheet_idx int, sheet_name string, row_idx int, cells array<string>",
    "workbook_blobs": "file_id bigint, content binary",
}


@dataclass
class ReportStore:
    """Lazy handles on the tables of one store folder.

    ``frames`` can supply any table as a DataFrame instead, e.g. a listing and
    workbook bytes read straight from a folder of workbooks
    (``sources.listing.read_report_folder``).
    """

    spark: SparkSession
    folder: str | None = None
    frames: dict = field(default_factory=dict)
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        if name not in self._cache:
            path = f"{self.folder.rstrip('/')}/{name}.parquet" if self.folder else None
            if name in OPTIONAL_SCHEMAS and (path is None or not self._exists(path)):
                self._cache[name] = self.spark.createDataFrame([], OPTIONAL_SCHEMAS[name])
            elif path is None:
                raise KeyError(f"no table {name!r} in this store")
            else:
                self._cache[name] = self.spark.read.parquet(path)
        return self._cache[name]

    def _exists(self, path: str) -> bool:
        jpath = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(jpath)

    @property
    def report_files(self) -> DataFrame:
        return self.table("report_files")

    @property
    def sheet_rows(self) -> DataFrame:
        return self.table("sheet_rows")

    @property
    def workbook_blobs(self) -> DataFrame:
        return self.table("workbook_blobs")

    @property
    def beneficiaries(self) -> DataFrame:
        return self.table("beneficiaries")

    @property
    def header_aliases(self) -> DataFrame:
        return self.table("header_aliases")

    @property
    def administrations(self) -> DataFrame:
        return self.table("administrations")

    @property
    def monthly_rates(self) -> DataFrame:
        return self.table("monthly_rates")

    @property
    def allocation_history(self) -> DataFrame:
        return self.table("allocation_history")

    @property
    def beneficiary_population(self) -> DataFrame:
        return self.table("beneficiary_population")
