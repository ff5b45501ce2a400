"""Folders of workbooks as a Spark data source.

``register(spark)`` makes the format known; then

    spark.read.format("workbooks").option("tab", "Income").load("/data/office_a").where("year = 2024")

gives the rows of one tab of every workbook under ``{folder}/{year}/``. Filters on
``year`` choose the year folders, and the others are neither listed nor read.
"""

from __future__ import annotations

import operator
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

from . import xlsx

SPLIT_BYTES = 64 << 20  # workbooks per task, by their size; a larger one has a task of its own

_COMPARISONS: dict[type, Callable] = {
    EqualTo: operator.eq,
    GreaterThan: operator.gt,
    GreaterThanOrEqual: operator.ge,
    LessThan: operator.lt,
    LessThanOrEqual: operator.le,
    In: lambda year, values: year in values,
}


@dataclass
class Workbooks(InputPartition):
    """The workbooks that one task reads, each with its year."""

    files: list[tuple[str, int]]


class WorkbookReader(DataSourceReader):
    def __init__(self, options: dict):
        self.folder, self.tab = options["path"], options.get("tab")
        self.year_filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for condition in filters:
            if type(condition) in _COMPARISONS and condition.attribute == ("year",):
                self.year_filters.append(condition)
            else:
                yield condition

    def _wanted(self, year: int) -> bool:
        return all(_COMPARISONS[type(f)](year, f.value) for f in self.year_filters)

    def partitions(self) -> list[Workbooks]:
        storage, root = fs.FileSystem.from_uri(self.folder)
        found = []
        for folder in storage.get_file_info(fs.FileSelector(root)):
            if folder.type == fs.FileType.Directory and re.fullmatch("[0-9]{4}", folder.base_name) and self._wanted(int(folder.base_name)):
                below = storage.get_file_info(fs.FileSelector(folder.path, recursive=True))
                found += [(f.path, int(folder.base_name), f.size) for f in below if f.type == fs.FileType.File and f.size and _is_report(f.base_name)]
        splits, held = [], SPLIT_BYTES
        for path, year, size in sorted(found):
            if held + size > SPLIT_BYTES:
                splits.append(Workbooks([]))
                held = 0
            splits[-1].files.append((path, year))
            held += size
        return splits or [Workbooks([])]

    def read(self, partition: Workbooks) -> Iterator[pa.RecordBatch]:
        storage, _ = fs.FileSystem.from_uri(self.folder)
        for path, year in partition.files:
            with storage.open_input_file(path) as stream:
                content = stream.read()
            one = pa.RecordBatch.from_pydict({"file_id": [0], "content": [content]})
            for rows in xlsx.decode_batches([one], self.tab):
                own = [pa.array([path] * len(rows), pa.string()), pa.array([year] * len(rows), pa.int32())]
                yield pa.RecordBatch.from_arrays([*own, *rows.columns[1:]], names=["path", "year", *rows.schema.names[1:]])


def _is_report(name: str) -> bool:
    return name.endswith(".xlsx") and not name.startswith(("~$", "_", "."))


class WorkbookSource(DataSource):
    """Rows of the workbooks below the year folders of ``path``.

    Option ``tab`` names the tab to read, whatever its case and outer spaces; by
    default all are. Lock files, hidden names and empty files are left out. A tab
    without rows gives one row with a null ``row_idx``. A workbook that can't be
    read gives a row with ``error`` set, after those rows that could be.
    ``path`` is an absolute path or an address that ``pyarrow.fs`` knows.
    """

    @classmethod
    def name(cls) -> str:
        return "workbooks"

    def schema(self) -> str:
        return "path string, year int, sheet_idx int, sheet_name string, row_idx int, cells array<string>, error string"

    def reader(self, schema) -> WorkbookReader:
        return WorkbookReader(dict(self.options))


def register(spark: SparkSession) -> None:
    """Makes the format known to the session, and lets Python data sources see filters."""
    cloudpickle.register_pickle_by_value(xlsx)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WorkbookSource)
