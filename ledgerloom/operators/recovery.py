"""What the load leaves behind: cells without a column, and beneficiary rows in rejected workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import clean_numeric
from ..functions.text import cell_or_null, is_empty_cell, normalize_key, strip_ws
from ..storage import stage_table
from . import headers as hdr
from . import sheets
from .dims import bounded_broadcast


def unmapped_cells(valid_rows: DataFrame, headers: DataFrame, resolved: DataFrame, calendar: DataFrame) -> DataFrame:
    """Non-empty cells of loaded rows under headers that no column takes, as they stand in the workbook."""
    dropped = headers.join(resolved.select("file_id", "pos"), ["file_id", "pos"], "left_anti")
    cells = valid_rows.select("file_id", "row_idx", "cells", F.col("display").alias("state")).join(dropped, "file_id")
    cells = cells.withColumn("value", F.get("cells", F.col("pos"))).where(~is_empty_cell(F.col("value")))
    return cells.join(calendar.select("file_id", "disbursement_date"), "file_id").select("file_id", "row_idx", "pos", "header", "value", "state", "disbursement_date")


def recoverable_workbooks(content: DataFrame, audit: DataFrame, beneficiaries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per rejected workbook with beneficiary rows: the tab and position that hold most of them, and their totals."""
    rejected = audit.where(F.col("status") == "rejected").select("file_id", "path", "reason")
    tabs = content.where(F.lower(strip_ws(F.col("sheet_name"))) != "deduction").join(rejected.select("file_id"), "file_id", "left_semi")
    tabs = stage_table(tabs)
    keys = bounded_broadcast(beneficiaries.select("state_key"))
    cells = tabs.where(F.col("row_idx") > 0).select("file_id", "sheet_idx", "sheet_name", F.posexplode("cells").alias("pos", "cell"))
    hits = cells.join(keys, normalize_key(F.col("cell")) == F.col("state_key")).groupBy("file_id", "sheet_idx", "sheet_name", "pos").count()
    first = F.struct("count", -F.col("sheet_idx"), -F.col("pos"))
    best = stage_table(hits.groupBy("file_id").agg(F.max_by(F.struct("sheet_idx", "sheet_name", "pos", "count"), first).alias("b")).select("file_id", "b.*"))

    sheet = tabs.join(best.select("file_id", "sheet_idx"), ["file_id", "sheet_idx"], "left_semi").select("file_id", "row_idx", "cells")
    positions = hdr.column_positions(hdr.resolve_headers(sheets.drop_empty_columns(sheet), aliases)).select("file_id", "pos_total_gross_amount")
    rows = sheet.join(best.select("file_id", "pos"), "file_id").join(positions, "file_id", "left")
    held = rows.join(keys, (F.col("row_idx") > 0) & (normalize_key(F.get("cells", F.col("pos"))) == F.col("state_key")))
    amount = clean_numeric(cell_or_null(F.get("cells", F.col("pos_total_gross_amount"))))
    lost = held.groupBy("file_id").agg(F.sum(F.coalesce(amount, F.lit(0))).cast("bigint").alias("lost_total"))
    header = rows.where(F.col("row_idx") == 0).select("file_id", strip_ws(F.get("cells", F.col("pos"))).alias("header"))
    found = best.join(rejected, "file_id").join(header, "file_id", "left").join(lost, "file_id")
    return found.select("file_id", "path", "reason", "sheet_name", "pos", "header", F.col("count").alias("n_rows"), "lost_total")
