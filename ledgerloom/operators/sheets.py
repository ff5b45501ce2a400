"""Tab choice and the empty-row / empty-column rules of an income sheet.

All operators take the long row table ``(file_id, sheet_idx, sheet_name,
row_idx, cells)`` and work per file through grouping keys that start with
``file_id``. Aggregations combine map-side, so a file with unusually many
rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_empty_cell, strip_ws


def _tab_is(name: str):
    return F.lower(strip_ws(F.col("sheet_name"))) == name


def select_sheet(content: DataFrame) -> DataFrame:
    """Per file with at least one tab: the income tab (first by position whose
    trimmed, lower-cased name is ``income``), the deduction tab chosen the
    same way, and all tab names in order.

    Columns: file_id, income_idx, income_sheet, deduction_idx, tab_names.
    """
    tabs = content.select("file_id", "sheet_idx", "sheet_name").distinct()
    per_file = tabs.groupBy("file_id").agg(
        F.sort_array(F.collect_list(F.struct("sheet_idx", "sheet_name"))).alias("tabs"),
        F.min(F.when(_tab_is("income"), F.col("sheet_idx"))).alias("income_idx"),
        F.min(F.when(_tab_is("deduction"), F.col("sheet_idx"))).alias("deduction_idx"),
    )
    income_name = F.get(F.filter("tabs", lambda t: t["sheet_idx"] == F.col("income_idx")), 0)["sheet_name"]
    return per_file.select(
        "file_id",
        "income_idx",
        income_name.alias("income_sheet"),
        "deduction_idx",
        F.transform("tabs", lambda t: t["sheet_name"]).alias("tab_names"),
    )


def sheet_rows_of(content: DataFrame, tabs: DataFrame, idx_col: str) -> DataFrame:
    """Rows of the tab named by ``tabs[idx_col]`` per file.

    A spreadsheet row occurs once in the content, so no shuffle is needed to
    remove copies. The join is on ``file_id`` alone, the key of the joins
    before it, so rows that had to be shuffled for those stay where they are.
    """
    chosen = tabs.where(F.col(idx_col).isNotNull()).select("file_id", F.col(idx_col).alias("_tab"))
    return content.join(chosen, "file_id").where(F.col("sheet_idx") == F.col("_tab")).select("file_id", "row_idx", "cells")


def drop_empty_rows(sheet: DataFrame) -> DataFrame:
    """Data rows (row_idx > 0) with at least one non-empty cell, cells unchanged."""
    has_value = F.exists("cells", lambda c: ~is_empty_cell(c))
    return sheet.where((F.col("row_idx") > 0) & has_value).select("file_id", "row_idx", "cells")


def _header_cell(raw, pos):
    return F.when(is_empty_cell(raw), F.concat(F.lit("Unnamed: "), pos.cast("string"))).otherwise(strip_ws(raw))


def trim_headers(sheet: DataFrame) -> DataFrame:
    """Header row cells: ``raw`` unchanged and ``trimmed`` without outer white
    space; an empty cell is named ``Unnamed: <pos>``."""
    header = sheet.where(F.col("row_idx") == 0).select("file_id", F.posexplode("cells").alias("pos", "raw"))
    return header.select("file_id", "pos", "raw", _header_cell(F.col("raw"), F.col("pos")).alias("trimmed"))


def data_positions(sheet: DataFrame) -> DataFrame:
    """Column positions holding at least one non-empty data cell, per file."""
    cells = sheet.where(F.col("row_idx") > 0).select("file_id", F.posexplode("cells").alias("pos", "value"))
    return cells.where(~is_empty_cell(F.col("value"))).select("file_id", "pos").distinct()


def drop_empty_columns(sheet: DataFrame) -> DataFrame:
    """Surviving columns per file with their header names.

    A position survives when a data row has a non-empty cell there; a header
    alone does not keep it. Names are trimmed, empty ones become
    ``Unnamed: <pos>``, and a name equal to an earlier one (surviving or
    not) gets ``.1``, ``.2``, ... in position order.

    One aggregate collects each file's surviving positions (combining
    map-side; a sheet has a bounded number of columns); the naming then runs
    per file with array functions on the header row, so no further shuffle
    is needed.
    """
    kept = data_positions(sheet).groupBy("file_id").agg(F.array_sort(F.collect_list("pos")).alias("_keep"))
    header = sheet.where(F.col("row_idx") == 0).select("file_id", F.col("cells").alias("_hdr"))
    files = kept.join(header, "file_id", "left")
    width = F.greatest(F.coalesce(F.size("_hdr"), F.lit(0)), F.array_max("_keep") + 1)
    positions = F.sequence(F.lit(0), width - 1)
    names = F.transform(positions, lambda i: _header_cell(F.get(F.col("_hdr"), i), i))
    files = files.select("file_id", "_keep", names.alias("_names"))
    # The k-th earlier occurrence of a name gets suffix ".k".
    earlier = lambda i: F.size(F.filter(F.slice("_names", 1, i), lambda x: x == F.get(F.col("_names"), i)))
    deduped = F.transform(
        "_names",
        lambda name, i: F.when(earlier(i) == 0, name).otherwise(F.concat_ws(".", name, earlier(i).cast("string"))),
    )
    files = files.select("file_id", deduped.alias("_names"), F.explode("_keep").alias("pos"))
    return files.select("file_id", "pos", F.get(F.col("_names"), F.col("pos")).alias("header"))
