"""Folders of workbooks read as a data source."""

import pytest

from ledgerloom.sources import workbook_format

from .xlsx_writer import workbook_bytes


@pytest.fixture()
def office(spark, scratch):
    workbook_format.register(spark)
    for year in (2022, 2023, 2024):
        book = workbook_bytes([("Deduction", [["x"]]), (" INCOME", [["Beneficiaries", "Total"], ["Abc", year]])])
        folder = scratch / "office é" / str(year) / "revised"
        folder.mkdir(parents=True)
        (folder / f"{year} Jan.xlsx").write_bytes(book)
        (folder / f"~${year} Jan.xlsx").write_bytes(book)
        (folder / "notes.txt").write_text("not a workbook")
    (scratch / "office é" / "2024" / "broken.xlsx").write_bytes(b"made up for the test: no zip archive")
    (scratch / "office é" / "2024" / "empty.xlsx").write_bytes(b"")
    (scratch / "office é" / "archive").mkdir()
    (scratch / "office é" / "archive" / "2020 Jan.xlsx").write_bytes(book)
    return scratch / "office é"


def test_reads_one_tab_of_every_workbook(spark, office):
    rows = spark.read.format("workbooks").option("tab", "income").load(str(office))
    good = rows.where("error IS NULL").orderBy("year", "row_idx").collect()
    assert [(r.year, r.sheet_idx, r.sheet_name, r.row_idx, r.cells) for r in good] == [
        (year, 1, " INCOME", i, cells) for year in (2022, 2023, 2024) for i, cells in enumerate([["Beneficiaries", "Total"], ["Abc", str(year)]])
    ]
    assert [r.path.rpartition("/")[2] for r in rows.where("error IS NOT NULL").collect()] == ["broken.xlsx"]


def test_reads_all_tabs_by_default(spark, office):
    rows = spark.read.format("workbooks").load(str(office)).where("error IS NULL")
    assert {(r.sheet_name, r["count"]) for r in rows.groupBy("sheet_name").count().collect()} == {("Deduction", 3), (" INCOME", 6)}


@pytest.mark.parametrize("condition, years", [("year = 2023", {2023}), ("year > 2022", {2023, 2024}), ("year IN (2022, 2024) AND row_idx = 1", {2022, 2024}), ("year = 1999", set())])
def test_year_filters_choose_the_rows(spark, office, condition, years):
    rows = spark.read.format("workbooks").option("tab", "Income").load(str(office)).where(condition)
    assert {r.year for r in rows.collect()} == years


def test_other_year_folders_are_not_opened(office):
    reader = workbook_format.WorkbookReader({"path": str(office)})
    other = workbook_format.EqualTo(("sheet_name",), "Income")
    assert list(reader.pushFilters([workbook_format.LessThan(("year",), 2023), other])) == [other]
    assert [year for part in reader.partitions() for _, year in part.files] == [2022]


def test_large_folders_are_dealt_to_several_tasks(office, monkeypatch):
    monkeypatch.setattr(workbook_format, "SPLIT_BYTES", 1)
    parts = workbook_format.WorkbookReader({"path": str(office)}).partitions()
    assert [len(part.files) for part in parts] == [1, 1, 1, 1]
