"""Jobs that settle, compare and review loads, against plain statements of their rules; all figures are made up for the tests."""

import datetime as dt
import itertools
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import assignment, comparisons, consensus, summaries
from ledgerloom.operators.asof import join_as_of
from ledgerloom.operators.headers import AMOUNT_COLUMNS
from ledgerloom.plans import jobs, reviews

from .store_builder import ALIASES, FULL_HEADER, StoreBuilder

AMOUNTS = ", ".join(f"{c} bigint" for c in AMOUNT_COLUMNS)


def _reports(n=600, seed=3):
    """Rows as several workbooks report them: few values, so that they often agree, and repeated beneficiaries."""
    rng = random.Random(seed)
    files = [(i, dt.datetime(2020, 1, 1) + dt.timedelta(days=rng.randrange(900)), dt.date(2020, rng.randint(1, 12), 1)) for i in range(60)]
    for _ in range(n):
        file_id, modified, month = rng.choice(files)
        yield (file_id, modified, rng.choice("ABC"), month, *[rng.randrange(4) for _ in AMOUNT_COLUMNS])


@pytest.fixture(scope="module")
def reports(spark):
    rows = list(_reports())
    return rows, spark.createDataFrame(rows, f"file_id bigint, modified_at timestamp_ntz, state string, disbursement_date date, {AMOUNTS}")


def test_consensus_takes_what_most_workbooks_report(reports):
    rows, frame = reports
    votes = defaultdict(dict)
    for file_id, modified, state, month, *amounts in rows:
        key, file = (state, month), (modified, file_id)
        votes[key][file] = [max(a, b) for a, b in zip(amounts, votes[key].get(file, amounts))]
    found = {(r.state, r.disbursement_date): r for r in consensus.consensus_allocations(frame).collect()}
    assert found.keys() == votes.keys()
    for key, by_file in votes.items():
        for i, column in enumerate(AMOUNT_COLUMNS):
            counts = Counter(v[i] for v in by_file.values())
            best = max(counts, key=lambda x: (counts[x], max(f for f, v in by_file.items() if v[i] == x)))
            assert found[key][column] == best
        assert (found[key].files, found[key].agreeing) == (len(by_file), counts[best])


def test_votes_are_counted_where_the_rows_were_dealt_out(reports):
    """Sorting every vote, or gathering rows before they are dealt out, takes a task's memory many times over."""
    plan = consensus.consensus_allocations(reports[1])._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and plan.count("Exchange") == 1


def test_totals_settled_alone_equal_those_settled_with_all_amounts(reports):
    columns = [*consensus.PAIR, "total_gross_amount", "files", "agreeing"]
    alone = consensus.consensus_allocations(reports[1], ["total_gross_amount"])
    assert alone.columns == columns
    assert set(alone.collect()) == set(consensus.consensus_allocations(reports[1]).select(columns).collect())


def test_slumps_lie_below_an_earlier_peak(spark):
    months = [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(40)]
    rng = random.Random(1)
    series = {"worked": [5, 4, 3, 5, 6, 2], "rising": [1, 2, 2, 3], "random": [rng.randrange(12) for _ in months]}
    rows = [(s, m, t) for s, totals in series.items() for m, t in zip(months, totals)]
    found = consensus.allocation_slumps(spark.createDataFrame(rows, "state string, disbursement_date date, total_gross_amount bigint")).collect()
    want = set()
    for state, totals in series.items():
        down = [i > 0 and t < max(totals[:i]) for i, t in enumerate(totals)]
        for is_down, run in itertools.groupby(range(len(totals)), key=lambda i: down[i]):
            if is_down:
                run = list(run)
                peak, low = max(totals[: run[0]]), min(totals[i] for i in run)
                top = max(i for i in range(run[0]) if totals[i] == peak)
                bottom = min(i for i in run if totals[i] == low)
                after = months[run[-1] + 1] if run[-1] + 1 < len(totals) else None
                want.add((state, months[run[0]], len(run), peak, months[top], low, months[bottom], after))
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_changes_lead_from_one_table_to_the_other(spark):
    before, after = [("a", 1), ("a", 1), ("b", None), ("c", 3)], [("a", 1), ("b", None), ("c", 4), ("c", 4)]
    frames = [spark.createDataFrame(rows, "state string, n bigint") for rows in (before, after)]
    found = {tuple(r) for r in comparisons.row_changes(*frames).collect()}
    assert found == {("a", 1, "removed", 1), ("c", 3, "removed", 1), ("c", 4, "added", 2)}
    assert comparisons.row_changes(frames[0], frames[0]).count() == 0


def test_totals_in_force_by_fiscal_year(reports):
    _, frame = reports
    versions = comparisons.allocation_versions(frame)
    until = frame.agg(F.max("modified_at")).first()[0]
    want, instant = defaultdict(list), dt.timedelta(microseconds=1)
    for v in sorted(versions.collect(), key=lambda v: v.version):
        last = v.valid_to - instant if v.valid_to else until
        for year in range(2015, 2030):
            if v.valid_from <= last and v.valid_from < dt.datetime(year + 1, 4, 1) and last >= dt.datetime(year, 4, 1):
                want[v.state, v.disbursement_date, year].append(v.total)
    found = comparisons.totals_in_force(versions, until).collect()
    assert {tuple(r) for r in found} == {(*k, len(t), t[0], t[-1], min(t), max(t)) for k, t in want.items()}
    assert len(found) == len(want) > 0


def test_as_of_join_takes_the_newest_earlier_row(spark):
    rng, day = random.Random(2), lambda i: dt.date(2020, 1, 1) + dt.timedelta(days=i)
    rates = [(day(i), float(i)) for i in sorted(rng.sample(range(50, 900), 60))]
    asked = [(i, day(rng.randrange(1000))) for i in range(400)] + [(i, day(300)) for i in range(400, 900)] + [(900, None)]
    left = spark.createDataFrame(asked, "id int, at date").repartition(5)
    found = join_as_of(left, spark.createDataFrame(rates, "since date, rate double"), "at", "since").collect()
    assert len(found) == len(asked)
    for r in found:
        known = [x for x in rates if r.at and x[0] <= r.at]
        assert (r.since, r.rate) == (known[-1] if known else (None, None))


def test_matching_equals_trying_everything():
    rng = random.Random(6)
    for _ in range(150):
        weights = [{c: rng.randint(1, 9) for c in range(4) if rng.random() < 0.6} for _ in range(rng.randint(1, 4))]
        tries = itertools.product(*[[None, *row] for row in weights])
        worth = lambda chosen: sum(row[c] for row, c in zip(weights, chosen) if c is not None)
        best = max(worth(t) for t in tries if len({c for c in t if c is not None}) == sum(c is not None for c in t))
        found = assignment.heaviest_matching(weights)
        used = [c for c in found if c is not None]
        assert worth(found) == best and len(set(used)) == len(used)


def test_best_headers_give_aliases_a_second_choice(spark):
    best = assignment.best_headers(["Total", "Total Gross", "state"], ALIASES)
    assert (best["total_gross_amount"], best["total_ecology_fund"], best["state"]) == ("Total Gross", "Total", "state")
    layouts = spark.createDataFrame([(["Total", "Total Gross"], ["total_gross_amount", None]), ([], [])], "layout array<string>, mapped array<string>")
    aliases = spark.createDataFrame(ALIASES, "entry_idx int, source_header string, target_column string")
    found = {(tuple(r.layout), r.target_column): (r.best_header, r.loaded_header) for r in assignment.best_header_assignment(layouts, aliases).collect()}
    assert len(found) == 2 * len(ALIASES)
    assert found[("Total", "Total Gross"), "total_gross_amount"] == ("Total Gross", "Total")
    assert found[("Total", "Total Gross"), "total_ecology_fund"] == ("Total", None)
    assert found[(), "state"] == (None, None)


def test_stored_summaries_answer_spans_and_are_renewed_by_workbook(spark, scratch):
    rng = random.Random(4)
    amounts = lambda: [(i % 30, dt.date(2019 + i % 30 // 12, i % 12 + 1, 1), rng.randrange(10**9)) for i in range(12_000)]
    schema, target = "file_id bigint, disbursement_date date, total_gross_amount bigint", f"{scratch}/summaries"
    rows = amounts()
    summaries.write_summaries(summaries.monthly_summaries(spark.createDataFrame(rows, schema)), target)
    replaced = [r for r in amounts() if r[0] in (3, 4)][:500]
    summaries.renew_summaries(target, summaries.monthly_summaries(spark.createDataFrame(replaced, schema)))
    rows = [r for r in rows if r[0] not in (3, 4)] + replaced
    found = summaries.spread(summaries.read_summaries(spark, target)).collect()
    assert {r.disbursement_date for r in found} == {r[1] for r in rows}
    for r in found:
        end = r.disbursement_date.year * 12 + r.disbursement_date.month
        window = sorted(t for _, d, t in rows if 0 <= end - d.year * 12 - d.month < 12)
        assert r.n_rows == len(window)
        for q, value in ((0.25, r.p25), (0.5, r.median), (0.75, r.p75)):
            assert abs(window.index(value) + 1 - q * len(window)) <= max(1, len(window) / 100) + 1


def _income(total, header=FULL_HEADER, extra=()):
    rows = [[name, 9, total, 0, 0, 0, 0, 0, total, *extra] for name in ("Arvena", "Coral Bay", "CTA")]
    return [list(header), *rows]


@pytest.fixture()
def builder():
    b = StoreBuilder()
    b.add_file("2016 Jan Disbursement.xlsx", 2016, [("Income", _income(1000, [*FULL_HEADER, "Remarks"], [" late "]))])
    b.add_file("2016 Feb Disbursement.xlsx", 2016, [("Income", _income(2000))], as_blob=True)
    b.add_file("2016 03 report.xlsx", 2016, [("Deduction", _income(1)), ("Income", _income(3000))])
    b.add_file("2016 Apr Disbursement.xlsx", 2016, [("Sheet1", _income(4000))], as_blob=True)
    b.add_file("2016 May Disbursement.xlsx", 2016, blob=b"no workbook")
    b.add_file("2016 Jun Disbursement.xlsx", 2016)
    return b


def test_dropped_cells_and_recoverable_workbooks(spark, scratch, builder):
    folder = str(builder.write(scratch / "store"))
    cells = [(r.file_id, r.row_idx, r.pos, r.header, r.value, r.state) for r in reviews.unmapped_cells(spark, folder).collect()]
    assert sorted(cells) == [(100, i, 9, "Remarks", " late ", s) for i, s in ((1, "Arvena"), (2, "Coral Bay"), (3, "CTA"))]
    found = {r.file_id: tuple(r)[2:] for r in reviews.recoverable_workbooks(spark, folder).collect()}
    assert found == {102: ("no_month", "Income", 0, "Beneficiaries", 3, 9000), 103: ("no_sheet", "Sheet1", 0, "Beneficiaries", 3, 12000)}


def test_full_run_leaves_its_tables_only(spark, scratch, builder):
    folder, target = str(builder.write(scratch / "store")), scratch / "run"
    root = spark.conf.get("spark.checkpoint.dir")
    staged = set(os.listdir(root))
    first = {r.output: r.n_rows for r in reviews.full_run_report(spark, folder, str(target)).collect()}
    assert first == {"facts": 6, "deductions": 0, "audit": 6, "rejected_rows": 0, "late_files": 5, "undecodable": 1}
    assert set(os.listdir(root)) <= staged and {p.name for p in target.iterdir()} == first.keys()
    assert {r.output: r.n_rows for r in reviews.full_run_report(spark, folder, str(target)).collect()} == first
    assert sorted(spark.read.parquet(f"{target}/facts").collect()) == sorted(jobs.load_allocations(spark, folder).collect())
    empty = str(StoreBuilder().write(scratch / "empty"))
    again = {r.output: r.n_rows for r in reviews.full_run_report(spark, empty, str(target)).collect()}
    assert again == {name: 6 * (name == "facts") for name in first}
    assert {p.name for p in target.iterdir()} == first.keys()


def test_reload_preview_and_annual_totals(spark, scratch, builder):
    fact = jobs.load_allocations(spark, str(builder.write(scratch / "first"))).collect()
    old = {**fact[0].asDict(), "year": 2014, "disbursement_date": dt.date(2014, 1, 1), "total_gross_amount": 7}
    builder.history = [tuple(fact[0]), tuple(fact[0]), tuple(old.values())]
    folder = str(builder.write(scratch / "store"))
    changes = reviews.preview_reload_changes(spark, folder).collect()
    assert Counter(r.change for r in changes) == {"added": 5, "removed": 2} and all(r.copies == 1 for r in changes)
    years = {(r.state, r.year): (r.basis, r.months, r.statutory_allocation, r.total_gross_amount) for r in reviews.extend_with_annual_totals(spark, folder, 2016).collect()}
    monthly = {(s, 2016): ("monthly", 2, 3000, 3000) for s in ("Arvena", "Coral Bay", "CTA")}
    assert years == monthly | {(fact[0].state, 2014): ("annual", None, 0, 7)}
