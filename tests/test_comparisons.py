"""Workbook comparisons, the reporting panel and table targets, on values worked out by hand."""

import datetime as dt

import pytest

from ledgerloom.functions.numeric import clean_numeric
from ledgerloom.operators import comparisons, reports
from ledgerloom.plans import jobs, sinks

from .store_builder import FULL_HEADER, StoreBuilder

JAN, FEB = dt.date(2016, 1, 1), dt.date(2016, 2, 1)
FACT = "file_id bigint, modified_at timestamp_ntz, state string, disbursement_date date, total_gross_amount bigint"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def day(n):
    return dt.datetime(2016, 3, n)


def test_versions_reopen_when_an_earlier_total_returns(spark):
    fact = [(3, day(3), "A", JAN, 9), (1, day(1), "A", JAN, 2), (1, day(1), "A", JAN, 3), (2, day(2), "A", JAN, 5), (4, day(4), "A", JAN, 5)]
    got = rows(comparisons.allocation_versions(spark.createDataFrame(fact, FACT)))
    assert got == [
        ("A", JAN, 1, 5, 1, day(1), day(3), 2),
        ("A", JAN, 2, 9, 3, day(3), day(4), 1),
        ("A", JAN, 3, 5, 4, day(4), None, 1),
    ]


def test_misfiled_workbook_is_listed_with_the_month_it_belongs_to(spark):
    jan = [(f, day(1), s, JAN, t) for f in (1, 2) for s, t in (("A", 10), ("B", 20))]
    feb = [(3, day(1), "A", FEB, 10), (3, day(1), "B", FEB, 20), (3, day(1), "C", FEB, 0), (4, day(1), "A", FEB, 11)]
    files = spark.createDataFrame([(i, f"/{i}") for i in range(1, 5)], "file_id bigint, path string")
    got = rows(comparisons.misfiled_workbooks(spark.createDataFrame(jan + feb, FACT), files))
    assert got == [(3, "/3", FEB, JAN, 0, 4)]


def test_history_is_checked_against_the_nearest_reported_value(spark):
    amounts = comparisons.AMOUNT_COLUMNS
    schema = "state string, disbursement_date date, source_file string, " + ", ".join(f"{c} bigint" for c in amounts)
    line = lambda name, total: ("A", JAN, name, 1, 1, 1, 1, 1, 1, total)
    history = [line("f", 100), line("f", 100), line("f", 104), line("f", 150), line("f", None), line("gone", 7)]
    fact = spark.createDataFrame([line("f", 99), line("f", 110), line("f", 190)], schema)
    got = rows(comparisons.history_discrepancies(spark.createDataFrame(history, schema), fact))
    assert got == [("A", JAN, "f", "total_gross_amount", 150, 110), ("A", JAN, "gone", None, None, None)]
    assert rows(comparisons.history_discrepancies(fact, fact)) == []


def test_misspelt_keys_name_every_nearest_beneficiary(spark):
    bad = [("NORVALLA", 1, "1,000"), ("NORVALLA", 1, "5"), ("NORVALLA", 2, None), ("NAN", 2, "9"), ("GRAND TOTAL", 2, "9"), ("ABX", 3, "1")]
    listed = spark.createDataFrame([("NORVALA",), ("ABC",), ("ABD",)], "state_key string")
    got = rows(comparisons.misspelt_beneficiaries(spark.createDataFrame(bad, "key string, file_id bigint, total_gross_amount string"), listed))
    assert got == [("ABX", "ABC", 1, 1, 1, 1), ("ABX", "ABD", 1, 1, 1, 1), ("NORVALLA", "NORVALA", 1, 3, 2, 1005)]


def test_per_capita_needs_a_known_population(spark):
    fact = spark.createDataFrame([("A", 2016, JAN, 10), ("A", 2016, JAN, 20), ("B", 2016, FEB, 5)], "state string, year int, disbursement_date date, total_gross_amount bigint")
    people = spark.createDataFrame([("A", 2016, 4), ("B", 2016, 0), ("C", 2016, 1)], "state string, year int, population bigint")
    assert rows(reports.state_population_per_capita(fact, people)) == [("A", 2016, 1, 30, 4, 7.5), ("B", 2016, 1, 5, 0, None)]


def test_panel_takes_the_newest_workbook_and_its_deductions(spark, scratch):
    income = lambda total: [FULL_HEADER, ["Arvena", 12, 1, 1, 1, 1, 1, 1, total], ["CTA", 5, 1, 1, 1, 1, 1, 1, 7]]
    taken = [["Beneficiaries", "Deduction Item", "Amount"], ["Arvena", "Loan", 30], ["ARVENA", "Loan", 30]]
    store = StoreBuilder()
    store.add_file("2016 Jan Disbursement.xlsx", 2016, [("Income", income(500)), ("Deduction", taken)], modified=day(1))
    store.add_file("2016 Jan Disbursement (1).xlsx", 2016, [("Income", income(900)), ("Deduction", taken)], modified=day(2))
    got = rows(jobs.reporting_model(spark, str(store.write(scratch / "store")), "2016-01-01", str(scratch / "model")))
    assert got == [
        ("ARVENA", JAN, "Arvena", "North", "No", 12, 2015, "Osprey", 900, 60, 840, 900.0),
        ("CTA", JAN, "CTA", "Capital", "No", 5, 2015, "Osprey", 7, 0, 7, 7.0),
    ]
    assert {p.name for p in (scratch / "model").iterdir()} == {"calendar", "beneficiaries", "income", "deductions"}


@pytest.mark.parametrize("named", [True, False])
def test_targets_are_replaced_whole_and_appended_by_name(spark, scratch, named):
    target = f"target_{scratch.name.replace('-', '_').lower()}" if named else str(scratch / "target")
    first = spark.createDataFrame([("a", 1)], "state string, total_gross_amount bigint")
    sinks.write_table(first, target)
    sinks.write_table(first, target, options={"compression": "gzip"})
    assert rows(sinks.read_target(spark, target)) == [("a", 1)]
    broken = first.selectExpr("state", "CAST(raise_error('made to fail') AS BIGINT) AS total_gross_amount")
    for mode in ("overwrite", "append"):
        with pytest.raises(Exception, match="made to fail"):
            sinks.write_table(broken, target, mode)
    assert rows(sinks.read_target(spark, target)) == [("a", 1)]
    sinks.write_table(spark.createDataFrame([("b",)], "state string"), target, "append")
    sinks.write_table(spark.createDataFrame([(3, "x", "c")], "lg_count int, president string, state string"), target, "append")
    got = rows(sinks.read_target(spark, target).select("state", "total_gross_amount", "lg_count", "president"))
    assert got == [("a", 1, 0, None), ("b", 0, 0, None), ("c", 0, 3, "x")]


def test_both_targets_failing_is_an_error(spark, scratch):
    blocker = scratch / "blocker"
    blocker.write_text("not a folder")
    with pytest.raises(Exception):
        sinks.write_with_fallback(spark.range(3), f"{blocker}/a", f"{blocker}/b")


def test_exponents_move_the_point_without_rounding(spark):
    cells = {"1.99999999999999999999e0": 1, "1.5e3": 1500, "0.00012e5": 12, "1e18": 10**18, "9.3e18": 0, "1e999999999999": 0, "0e5": 0, ".5e1": 5, "12e-1": 120}
    df = spark.createDataFrame(list(cells.items()), "cell string, expected bigint")
    assert df.where(clean_numeric(df["cell"]) != df["expected"]).collect() == []
