"""Distributed workbook scan: raw ``.xlsx`` bytes to spreadsheet rows.

Decoding runs in ``mapInArrow`` on the executors, one Arrow batch of
workbooks at a time, so no workbook passes through the driver and a corrupt
file becomes a status row instead of a failed job. The decoded rows are
written once to the session's checkpoint storage, which cuts the lineage:
every later use (tab choice, header resolution, audit) reads the stored
rows and the Python stage runs exactly once per workbook.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import xlsx
from ..storage import stage_table

# Ship the decoder by value so executors need no installed copy of this
# package; it only depends on the standard library and pyarrow.
cloudpickle.register_pickle_by_value(xlsx)

DECODED_SCHEMA = "file_id bigint, sheet_idx int, sheet_name string, row_idx int, cells array<string>, error string"
ROW_COLUMNS = ["file_id", "sheet_idx", "sheet_name", "row_idx", "cells"]


def decode_workbooks(blobs: DataFrame) -> DataFrame:
    """Decode ``(file_id, content)`` rows; undecodable files get an ``error`` row."""
    return blobs.select("file_id", "content").mapInArrow(xlsx.decode_batches, DECODED_SCHEMA)


def staged_decode(blobs: DataFrame) -> DataFrame:
    """Decoded rows, written once as Parquet under the checkpoint storage, so a
    lost executor does not force re-decoding and no consumer repeats it."""
    return stage_table(decode_workbooks(blobs))


def _readable(decoded: DataFrame) -> DataFrame:
    """Rows of workbooks decoded to their end; a failed one may have left some of its rows."""
    return decoded.where(F.col("error").isNull()).join(undecodable_workbooks(decoded), "file_id", "left_anti").select(*ROW_COLUMNS)


def scan_workbooks(decoded: DataFrame) -> DataFrame:
    """One row per spreadsheet row of every tab of each decodable workbook."""
    return _readable(decoded).where(F.col("row_idx").isNotNull())


def empty_tabs(decoded: DataFrame) -> DataFrame:
    """One row, without a row number, per tab that holds no rows."""
    return _readable(decoded).where(F.col("row_idx").isNull())


def undecodable_workbooks(decoded: DataFrame) -> DataFrame:
    """File ids whose bytes could not be decoded, with the decoder's message."""
    return decoded.where(F.col("error").isNotNull()).select("file_id", "error")


def workbook_content(sheet_rows: DataFrame, blobs: DataFrame, decoded: DataFrame) -> DataFrame:
    """Rows of every file: its decoded workbook bytes when it has any, else its
    pre-decoded sheet rows.
    """
    blob_ids = blobs.select("file_id")
    from_rows = sheet_rows.select(*ROW_COLUMNS).join(blob_ids, "file_id", "left_anti")
    return from_rows.unionByName(scan_workbooks(decoded))
