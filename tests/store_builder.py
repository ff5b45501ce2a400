"""Builds small report stores on disk for tests.

Every name, amount and person here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from .xlsx_writer import workbook_bytes

ALIASES = [
    (1, "Beneficiaries", "state"),
    (2, "LGs", "lg_count"),
    (3, "Statutory Allocation", "statutory_allocation"),
    (4, "Oil Derivation", "oil_derivation"),
    (5, "Exchange Gain Difference", "exchange_gain_difference"),
    (6, "Total Ecology Fund", "total_ecology_fund"),
    (7, "Gross VAT Allocation", "gross_vat_allocation"),
    (8, "Others Income", "others_income"),
    (9, "Total Gross Amount", "total_gross_amount"),
]
BENEFICIARIES = [
    ("ARVENA", "Arvena", "North", "No", 12),
    ("CORAL BAY", "Coral Bay", "Coast", "Yes", 26),
    ("CTA", "CTA", "Capital", "No", 5),
]
ADMINISTRATIONS = [("Heron", None, dt.date(2015, 5, 1)), ("Osprey", dt.date(2015, 5, 1), None)]
FULL_HEADER = [a[1] for a in ALIASES]

SCHEMAS = {
    "report_files": pa.schema([("file_id", pa.int64()), ("path", pa.string()), ("base_dir", pa.string()),
                               ("year_folder", pa.int32()), ("file_name", pa.string()), ("size_bytes", pa.int64()),
                               ("modified_at", pa.timestamp("us"))]),
    "sheet_rows": pa.schema([("file_id", pa.int64()), ("sheet_idx", pa.int32()), ("sheet_name", pa.string()),
                             ("row_idx", pa.int32()), ("cells", pa.list_(pa.string()))]),
    "workbook_blobs": pa.schema([("file_id", pa.int64()), ("content", pa.binary())]),
    "beneficiaries": pa.schema([("state_key", pa.string()), ("display_name", pa.string()), ("zone", pa.string()),
                                ("oil_producing", pa.string()), ("lga_count", pa.int32())]),
    "header_aliases": pa.schema([("entry_idx", pa.int32()), ("source_header", pa.string()), ("target_column", pa.string())]),
    "administrations": pa.schema([("admin_name", pa.string()), ("start_month", pa.date32()), ("end_month", pa.date32())]),
    "monthly_rates": pa.schema([("month_start", pa.date32()), ("price_index", pa.float64()), ("usd_rate", pa.float64())]),
    "allocation_history": pa.schema([("state", pa.string()), ("lg_count", pa.int32())]
                                    + [(c, pa.int64()) for _, _, c in ALIASES[2:]]
                                    + [("year", pa.int32()), ("month_number", pa.int32()), ("month_name", pa.string()),
                                       ("disbursement_date", pa.date32()), ("president", pa.string()), ("source_file", pa.string())]),
}


class StoreBuilder:
    def __init__(self, base_dir: str = "/reports/office_a"):
        self.base_dir = base_dir
        self.files, self.rows, self.blobs = [], [], []
        self.history = []
        self._next = 100

    def add_file(self, name, year_folder, tabs=None, as_blob=False, sub="", modified=None, size=None, blob=None, shared=False):
        """Register a file; ``tabs`` is a list of (sheet_name, rows)."""
        fid = self._next
        self._next += 1
        folder = f"{self.base_dir}/{year_folder}" + (f"/{sub}" if sub else "")
        modified = modified or dt.datetime(year_folder, 12, 28, 9, 30)
        self.files.append((fid, f"{folder}/{name}", self.base_dir, year_folder, name, 100 if size is None else size, modified))
        if blob is not None:
            self.blobs.append((fid, blob))
        elif tabs is not None and as_blob:
            self.blobs.append((fid, workbook_bytes(tabs, shared_strings=shared)))
        elif tabs is not None:
            for s, (sheet, rows) in enumerate(tabs):
                for r, cells in enumerate(rows):
                    self.rows.append((fid, s, sheet, r, [None if c is None else str(c) for c in cells]))
        return fid

    def write(self, folder: Path) -> Path:
        folder.mkdir(parents=True, exist_ok=True)
        data = {
            "report_files": self.files,
            "sheet_rows": self.rows,
            "workbook_blobs": self.blobs,
            "beneficiaries": BENEFICIARIES,
            "header_aliases": ALIASES,
            "administrations": ADMINISTRATIONS,
            "monthly_rates": [(dt.date(2016, 1, 1), 100.0, 200.0)],
            "allocation_history": self.history,
        }
        for name, rows in data.items():
            schema = SCHEMAS[name]
            cols = list(zip(*rows)) if rows else [[] for _ in schema.names]
            table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(schema, cols)}, schema=schema)
            pq.write_table(table, folder / f"{name}.parquet")
        return folder
