"""The whole load on a small store of odd workbooks, against results worked out
by hand; plus the audit laws on a sample store."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import jobs
from ledgerloom.plans.load import load
from ledgerloom.sources.tables import ReportStore

from .store_builder import FULL_HEADER, StoreBuilder

GOOD = [FULL_HEADER, ["Arvena", 12, "1,000.9", "-", "0", None, "2,000", "-500", "3,000.00"],
        [" coral bay\t", "26", "10", "20", "30", "40", "50", "60", "210"], [None, None, None], ["TOTAL", None, "1010"]]


def odd_store(tmp):
    b = StoreBuilder()
    b.add_file("2016 Jul Disbursement.xlsx", 2016, [("Income", GOOD), ("Deduction", [["Beneficiaries", "Deduction Item", "Amount"], ["ARVENA", " loan ", "1,000"], ["Nowhere", "x", "5"]])])
    b.add_file("2016 Jul Disbursement (1).xlsx", 2016, [("Summary", [["a"]]), (" INCOME ", GOOD)], as_blob=True, shared=True)
    b.add_file("2015 May Disbursement.xlsx", 2015, [("Income", GOOD)], as_blob=True, sub="revised")
    b.add_file("2014 Apr Disbursement.xlsx", 2015, [("Income", GOOD)])  # year comes from the folder
    # Made-up corrupt bytes.
    b.add_file("2016 Aug Disbursement.xlsx", 2016, blob=b"PK\x03\x04garbage")
    b.add_file("2016 Sep Disbursement.xlsx", 2016, [("Sheet1", GOOD)])
    b.add_file("2016 Oct Disbursement.xlsx", 2016, [("Income", [FULL_HEADER, ["Total", None, "5"], ["Grand Total", None, "5"]])])
    b.add_file("2016 Nov Disbursement.xlsx", 2016, [("Income", [["State", "LGs", "Total"], ["Arvena", "1", "2"]])])
    b.add_file("2016 Dec Disbursement.xlsx", 2016, [("Income", [["state", "No. of LGs", "VAT", "Total", "Remarks", None],
                                                               ["CTA", "5", "7", "9", None, "x"], ["cta", "5", "7", "9", "", None]])])
    b.add_file("2016 Jun Disbursement.xlsx", 2016, [("Income", [FULL_HEADER])])
    b.add_file("2016 Nov.xlsx", 2016, [("Income", GOOD)])
    b.add_file("~$2016 Jan Disbursement.xlsx", 2016, [("Income", GOOD)])
    b.add_file("2016 Jan Disbursement.XLSX", 2016, [("Income", GOOD)])
    b.add_file("_2016 Jan Disbursement.xlsx", 2016, [("Income", GOOD)])
    b.add_file("2016 Feb Disbursement.xlsx", 2016, [("Income", GOOD)], size=0)
    b.add_file("2030 Feb Disbursement.xlsx", 2030, [("Income", GOOD)])
    b.add_file("2016 Mar Disbursement.xlsx", 2016)  # listed, but no content anywhere
    b.add_file("2016 Apr Disbursement.xlsx", 2016, [("Income", [])], as_blob=True)  # a readable workbook, its tab empty
    return b, b.write(tmp / "store")


# Worked out by hand from the store above.
OUTCOMES = {
    "2016 Jul Disbursement.xlsx": ("loaded", None, 2),
    "2016 Jul Disbursement (1).xlsx": ("loaded", None, 2),
    "2015 May Disbursement.xlsx": ("loaded", None, 2),
    "2014 Apr Disbursement.xlsx": ("loaded", None, 2),
    "2016 Aug Disbursement.xlsx": ("rejected", "error", 0),  # corrupt bytes
    "2016 Sep Disbursement.xlsx": ("rejected", "no_sheet", 0),
    "2016 Oct Disbursement.xlsx": ("rejected", "no_valid_rows", 0),  # only totals
    "2016 Nov Disbursement.xlsx": ("rejected", "error", 0),  # columns, but none for the state
    "2016 Dec Disbursement.xlsx": ("loaded", None, 2),
    "2016 Jun Disbursement.xlsx": ("rejected", "no_valid_rows", 0),  # only a header
    "2016 Nov.xlsx": ("rejected", "no_month", 0),
    "2016 Mar Disbursement.xlsx": ("rejected", "error", 0),  # no content
    "2016 Apr Disbursement.xlsx": ("rejected", "no_valid_rows", 0),  # empty tab
}
ARVENA = ("Arvena", 12, 1000, 0, 0, 0, 2000, 500, 3000)
CORAL_BAY = ("Coral Bay", 26, 10, 20, 30, 40, 50, 60, 210)
CTA = ("CTA", 5, 0, 0, 0, 0, 7, 0, 9)
MONTHS = {
    "2016 Jul Disbursement.xlsx": ([ARVENA, CORAL_BAY], (2016, 7, "July", dt.date(2016, 7, 1), "Osprey")),
    "2016 Jul Disbursement (1).xlsx": ([ARVENA, CORAL_BAY], (2016, 7, "July", dt.date(2016, 7, 1), "Osprey")),
    "2015 May Disbursement.xlsx": ([ARVENA, CORAL_BAY], (2015, 5, "May", dt.date(2015, 5, 1), "Osprey")),
    "2014 Apr Disbursement.xlsx": ([ARVENA, CORAL_BAY], (2015, 4, "April", dt.date(2015, 4, 1), "Heron")),
    "2016 Dec Disbursement.xlsx": ([CTA, CTA], (2016, 12, "December", dt.date(2016, 12, 1), "Osprey")),
}


def test_load_matches_rules(spark, scratch):
    _, folder = odd_store(scratch)
    fact = jobs.load_allocations(spark, str(folder))
    audit = {r.path.split("/")[-1]: (r.status, r.reason, r.n_rows) for r in jobs.load_audit(spark, str(folder)).collect()}
    assert audit == OUTCOMES
    want = [(*amounts, *month, name) for name, (rows, month) in MONTHS.items() for amounts in rows]
    assert sorted(tuple(r) for r in fact.collect()) == sorted(want)


def test_loaded_rows_details(spark, scratch):
    _, folder = odd_store(scratch)
    rows = jobs.load_allocations(spark, str(folder)).where(F.col("source_file") == "2016 Dec Disbursement.xlsx").collect()
    assert len(rows) == 2
    assert {r.state for r in rows} == {"CTA"}
    r = rows[0]
    # 'No. of LGs' by substring, 'VAT' by reverse substring, lone 'Total' is the gross total.
    assert (r.lg_count, r.gross_vat_allocation, r.total_gross_amount, r.total_ecology_fund) == (5, 7, 9, 0)
    may = jobs.load_allocations(spark, str(folder)).where(F.col("month_number") == 5).first()
    assert may.president == "Osprey" and may.disbursement_date == dt.date(2015, 5, 1)


def test_side_reports_on_odd_store(spark, scratch):
    _, folder = odd_store(scratch)
    summary = jobs.load_summary(spark, str(folder)).first()
    assert (summary.files_processed, summary.files_failed) == (5, 8)
    rej = {r.reason: r.tab_names for r in jobs.rejected_files(spark, str(folder)).collect()}
    assert rej["no_sheet"] == ["Sheet1"]
    ded = jobs.load_deductions(spark, str(folder)).collect()
    assert [(r.state, r.item, r.amount) for r in ded] == [("Arvena", "loan", 1000)]
    cov = {(r.year, r.month_number): (r.discovered, r.loaded, r.status) for r in jobs.monthly_coverage(spark, str(folder)).collect()}
    assert cov[(2016, 7)] == (2, 2, "double") and cov[(2016, 8)] == (1, 0, "missing")


def test_empty_store_skips_and_summarises(spark, scratch):
    b = StoreBuilder()
    b.add_file("2016 Jul.xlsx", 2016, [("Income", GOOD)])
    folder = b.write(scratch / "empty")
    assert jobs.load_allocations(spark, str(folder)).count() == 0
    assert tuple(jobs.empty_load_guard(spark, str(folder)).first()) == ("skipped", 0)
    assert tuple(jobs.load_summary(spark, str(folder)).first()) == (0, 1, 0)
    assert tuple(jobs.empty_load_guard(spark, str(scratch / "no-such-store")).first()) == ("skipped", 0)
    _, odd = odd_store(scratch)
    assert tuple(jobs.empty_load_guard(spark, str(odd), years=[1999]).first()) == ("skipped", 0)


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_audit_laws(spark, data_dir, store):
    st = ReportStore(spark, str(data_dir / store))
    ld = load(st)
    audit = ld.audit.collect()
    discovered = ld.discovered.count()
    assert len(audit) == discovered
    assert sum(1 for r in audit if r.status == "loaded") + sum(1 for r in audit if r.status == "rejected") == discovered
    assert sum(r.n_rows for r in audit) == ld.fact.count()
    assert ld.fact.where(F.greatest(*[F.col(c).isNull() for c in ld.fact.columns])).count() == 0


@pytest.mark.parametrize("as_address", [False, True])
def test_load_from_a_folder_of_workbooks(spark, scratch, as_address):
    """Real files on disk: listing and bytes come from one binary-file scan."""
    from ledgerloom.sources.listing import read_report_folder

    from .xlsx_writer import workbook_bytes

    dims = StoreBuilder().write(scratch / "dims")
    # Reference tables only: the content tables come from the folder scan.
    (dims / "sheet_rows.parquet").unlink()
    (dims / "workbook_blobs.parquet").unlink()
    base = scratch / "reports"
    layout = {
        "2016/2016 Oct + révisé 100%.xlsx": [("Sheet1", GOOD)],
        "2016/2016 Jul Disbursement.xlsx": [("Income", GOOD)],
        "2016/revised/2016 Jul Disbursement (1).xlsx": [("Summary", [["x"]]), (" income", GOOD)],
        "2015/2015 May Disbursement.xlsx": [("Sheet1", GOOD)],
        "2016/~$2016 Aug Disbursement.xlsx": [("Income", GOOD)],
        "2016/2016 Aug.xlsx": [("Income", GOOD)],
    }
    for rel, tabs in layout.items():
        target = base / rel
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(workbook_bytes(tabs))
    (base / "2016" / "2016 Sep Disbursement.xlsx").write_bytes(b"not a workbook")  # made-up corrupt file
    report_files, blobs = read_report_folder(spark, base.as_uri() if as_address else str(base), years=range(2012, 2027))
    st = ReportStore(spark, str(dims), frames={"report_files": report_files, "workbook_blobs": blobs})
    ld = load(st)
    audit = {r.path.split("/reports/")[1]: (r.status, r.reason, r.n_rows) for r in ld.audit.collect()}
    assert audit == {
        "2016/2016 Oct + révisé 100%.xlsx": ("rejected", "no_sheet", 0),
        "2016/2016 Jul Disbursement.xlsx": ("loaded", None, 2),
        "2016/revised/2016 Jul Disbursement (1).xlsx": ("loaded", None, 2),
        "2015/2015 May Disbursement.xlsx": ("rejected", "no_sheet", 0),
        "2016/2016 Aug.xlsx": ("rejected", "no_month", 0),
        "2016/2016 Sep Disbursement.xlsx": ("rejected", "error", 0),
    }
    rows = ld.fact.collect()
    assert sorted((r.state, r.total_gross_amount, r.year, r.month_number) for r in rows) == [
        ("Arvena", 3000, 2016, 7), ("Arvena", 3000, 2016, 7), ("Coral Bay", 210, 2016, 7), ("Coral Bay", 210, 2016, 7)
    ]


def test_layout_changes_do_not_change_rows(spark, scratch):
    """Shuffled named columns, blank rows and total rows leave the fact as is."""
    import random

    rng = random.Random(11)
    header, *body = [r for r in GOOD if r and r[0] is not None and r[0] != "TOTAL"]
    variants = []
    for i in range(3):
        order = list(range(len(header)))
        rng.shuffle(order)
        rows = [[header[j] for j in order]]
        for r in body:
            rows.append([r[j] if j < len(r) else None for j in order])
            rows.append([None] * len(order))
        rows.insert(rng.randrange(1, len(rows)), ["Grand Total"] + ["9"] * (len(order) - 1))
        variants.append(rows)
    b = StoreBuilder()
    b.add_file("2016 Jul Disbursement.xlsx", 2016, [("Income", [header] + body)])
    for i, rows in enumerate(variants):
        b.add_file("2016 Jul Disbursement.xlsx", 2016, [("Income", rows)], sub=f"v{i}", as_blob=bool(i % 2))
    folder = b.write(scratch / "layouts")
    fact = jobs.load_allocations(spark, str(folder)).drop("source_file").collect()
    per_file = len(body)
    assert len(fact) == per_file * (1 + len(variants))
    distinct = {tuple(r) for r in fact}
    assert len(distinct) == per_file
