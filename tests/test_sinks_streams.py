"""Sinks and streaming loads: fallback, guard, merge, append, restarts."""

import datetime as dt
import shutil
from pathlib import Path

import pyarrow.parquet as pq

from ledgerloom.plans import jobs, sinks
from ledgerloom.plans.load import FACT_COLUMNS, load
from ledgerloom.sources.listing import discover_files
from ledgerloom.sources.tables import ReportStore
from ledgerloom.streaming import arrivals

from .store_builder import StoreBuilder


def _rows(df):
    return sorted(tuple(r) for r in df.select(*FACT_COLUMNS).collect())


def test_fallback_on_primary_failure(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "x int, y string")
    # A primary path under an existing plain file cannot be written.
    blocker = scratch / "blocker"
    blocker.write_text("not a folder")
    res = sinks.write_with_fallback(df, str(blocker / "table"), str(scratch / "fallback"))
    assert (res.target, res.rows_written) == ("fallback", 2)
    assert sorted(tuple(r) for r in spark.read.parquet(str(scratch / "fallback")).collect()) == [(1, "a"), (2, "b")]
    ok = sinks.write_with_fallback(df, str(scratch / "primary"), str(scratch / "fallback2"))
    assert ok.target == "primary" and not (scratch / "fallback2").exists()


def test_guard_leaves_table_untouched(spark, scratch):
    target = scratch / "fact"
    spark.createDataFrame([(1,)], "x int").write.parquet(str(target))
    before = {p.name: p.read_bytes() for p in target.iterdir()}
    action, n = sinks.guarded_replace(spark.createDataFrame([], "x int"), str(target))
    assert (action, n) == ("skipped", 0)
    assert {p.name: p.read_bytes() for p in target.iterdir()} == before


def test_merge_newest_wins_and_is_idempotent(spark):
    d = dt.date(2016, 7, 1)
    hist = spark.createDataFrame(
        [("A", d, 1, "h1"), ("A", d, 2, "h2"), ("B", d, 5, "h3")], "state string, disbursement_date date, total_gross_amount bigint, source_file string"
    )
    new = spark.createDataFrame(
        [
            ("A", d, 10, "f1", 1, dt.datetime(2016, 8, 1)),
            ("A", d, 30, "f2", 2, dt.datetime(2016, 9, 1)),
            ("A", d, 20, "f2", 2, dt.datetime(2016, 9, 1)),
            ("C", d, 7, "f3", 3, dt.datetime(2016, 9, 1)),
            ("C", d, 8, "f4", 4, dt.datetime(2016, 9, 1)),
        ],
        "state string, disbursement_date date, total_gross_amount bigint, source_file string, file_id bigint, modified_at timestamp_ntz",
    )
    once = sinks.merge_newest(hist, new)
    got = sorted((r.state, r.total_gross_amount, r.source_file) for r in once.collect())
    assert got == [("A", 30, "f2"), ("B", 5, "h3"), ("C", 8, "f4")]
    twice = sinks.merge_newest(once, new)
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_append_keeps_everything(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    out = jobs.append_load_to_history(spark, folder)
    st = ReportStore(spark, folder)
    assert out.count() == st.allocation_history.count() + load(st).fact.count()


def _split_listing(folder: Path, dest: Path, parts: int) -> list[Path]:
    """Write the listing as ``parts`` files in modified_at order."""
    t = pq.read_table(folder / "report_files.parquet").sort_by([("modified_at", "ascending"), ("file_id", "ascending")])
    dest.mkdir(parents=True)
    step = -(-t.num_rows // parts)
    out = []
    for i in range(parts):
        p = dest / f"part-{i:03d}.parquet"
        pq.write_table(t.slice(i * step, step), p)
        out.append(p)
    return out


def test_streams_over_nothing_loadable_are_empty(spark, scratch):
    from ledgerloom.plans import jobs

    from .store_builder import StoreBuilder

    folder = str(StoreBuilder().write(scratch / "none"))
    for job in (jobs.stream_load_allocations, jobs.stream_monthly_totals, jobs.incremental_monthly_load):
        assert job(spark, folder).count() == 0


def test_long_chains_of_copies_form_one_group(spark):
    from ledgerloom.operators.similarity import connected_components

    nodes = spark.range(150)
    links = spark.range(149).selectExpr("id AS a", "id + 1 AS b")
    assert {r.label for r in connected_components(nodes, links).collect()} == {0}


def test_a_write_undoes_an_unfinished_swap(spark, scratch):
    """The earlier run ended between moving the old rows away and the new ones in."""
    target = str(scratch / "fact")
    sinks.write_table(spark.range(3), f"{target}_replaced_0a")
    sinks.write_table(spark.range(9), f"{target}_new_0a")
    sinks.write_table(spark.range(5, 6), target, "append")
    assert sorted(r.id for r in spark.read.parquet(target).collect()) == [0, 1, 2, 5]


def test_workbooks_load_when_their_bytes_arrive(spark, scratch):
    from .test_load import odd_store

    _, folder = odd_store(scratch)
    st, out = ReportStore(spark, str(folder)), str(scratch / "out")
    sources = {"files": st.report_files, "bytes": st.workbook_blobs}
    for name, rows in sources.items():
        (scratch / name).mkdir()
        for half in (0, 1):
            rows.where(f"file_id % 2 = {half}").coalesce(1).write.parquet(f"{scratch}/parts/{name}{half}")
    listed = {r.file_id for r in discover_files(st.report_files).collect()}
    decoded = {r.file_id for r in st.sheet_rows.select("file_id").distinct().collect()}
    came, known = set(), set()
    # Listings before their bytes, bytes before their listings, and a run that finds nothing new.
    for name, half in (("files", 0), ("bytes", 1), ("files", 1), ("bytes", 0), (None, 0)):
        if name:
            shutil.copy(next((scratch / "parts" / f"{name}{half}").glob("*.parquet")), scratch / name / f"{half}.parquet")
            ids = {r.file_id for r in sources[name].where(f"file_id % 2 = {half}").collect()}
            known, came = (known | ids, came) if name == "files" else (known, came | ids)
        arrivals.load_on_delivery(st, f"{scratch}/files", f"{scratch}/bytes", out, max_files_per_trigger=1)
        assert {r.file_id for r in arrivals.undelivered(st, out).collect()} == (listed & known) - came - decoded
    assert _rows(arrivals.read_delivered(st, out)) == _rows(load(st).fact)


def test_overdue_months_do_not_depend_on_batches(spark, scratch):
    st, days = StoreBuilder(), lambda *a: dt.datetime(*a)
    st.add_file("2016 Jan Disbursement.xlsx", 2016, modified=days(2016, 2, 10))
    st.add_file("2016 Feb Disbursement.xlsx", 2016, modified=days(2016, 4, 30))  # just in time
    st.add_file("2016 Mar Disbursement.xlsx", 2016, modified=days(2016, 5, 31, 0, 0, 1))  # a second late
    st.add_file("2016 May Disbursement.xlsx", 2016, modified=days(2016, 6, 1))
    st.base_dir = "/reports/office_b"
    st.add_file("2016 Apr Disbursement.xlsx", 2016, modified=days(2016, 8, 1))
    st.add_file("2016 report.xlsx", 2016, modified=days(2030, 1, 1))  # names no month
    store = ReportStore(spark, str(st.write(scratch / "store")))
    (scratch / "in").mkdir()
    for i, rows in enumerate((store.report_files.where("file_id >= 103"), store.report_files.where("file_id < 103"))):
        rows.coalesce(1).write.parquet(f"{scratch}/parts/{i}")
        shutil.copy(next((scratch / "parts" / str(i)).glob("*.parquet")), scratch / "in" / f"{i}.parquet")
        arrivals.watch_offices(store, f"{scratch}/in", f"{scratch}/out")
    found = {(r.base_dir[-1], r.month_start.month): (r.due_at, r.arrived_at) for r in arrivals.overdue(arrivals.read_filed(store, f"{scratch}/out")).collect()}
    assert found == {
        ("a", 3): (days(2016, 5, 31), days(2016, 5, 31, 0, 0, 1)),
        ("a", 4): (days(2016, 6, 30), None),
        ("b", 4): (days(2016, 6, 30), days(2016, 8, 1)),
        ("b", 5): (days(2016, 7, 31), None),
    }
    warned = spark.read.parquet(f"{scratch}/out/warnings")
    assert warned.count() == warned.select("base_dir", "month_start").distinct().count()
