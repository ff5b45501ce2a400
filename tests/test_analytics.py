"""Jobs without reference SQL, checked against brute-force Python."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import reports, similarity
from ledgerloom.plans import jobs
from ledgerloom.plans.load import load
from ledgerloom.sources.tables import ReportStore
from ledgerloom.streaming import watermark


@pytest.fixture(scope="module")
def loaded(spark, data_dir):
    st = ReportStore(spark, str(data_dir / "sf0.01"))
    ld = load(st)
    fw = ld.fact_with_file.checkpoint(eager=True)
    return st, fw, [r.asDict() for r in fw.collect()]


def test_near_duplicates_brute_force(spark, loaded):
    _, fw, rows = loaded
    sets, date = defaultdict(set), {}
    for r in rows:
        sets[r["file_id"]].add((r["state"], r["total_gross_amount"]))
        date[r["file_id"]] = r["disbursement_date"]
    parent = {f: f for f in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    files = sorted(sets)
    for i, a in enumerate(files):
        for b in files[i + 1:]:
            if date[a] == date[b] and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.9:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for f in files:
        groups[find(f)].append(f)
    expected = {f: (min(g), len(g)) for g in groups.values() for f in g}
    got = {r.file_id: (r.group_id, r.group_size) for r in similarity.near_duplicate_files(fw).collect()}
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def _groups(sets, threshold):
    """Smallest number each set of one month is linked with, by comparing every pair."""
    label = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return label


def _files(spark, sets):
    rows = [(i, dt.date(2020, 1, 1), f"s{e % 40}", e) for i, s in enumerate(sets) for e in s]
    return spark.createDataFrame(rows, "file_id bigint, disbursement_date date, state string, total_gross_amount bigint")


@pytest.mark.parametrize("threshold", [0.9, 0.75])
def test_near_duplicates_among_changed_copies(spark, threshold):
    """Copies of three reports with changed, missing and added figures, from hardly to wholly different."""
    rng = random.Random(5)
    sets = []
    for i in range(150):
        report = set(range(1000 * (i % 3), 1000 * (i % 3) + rng.choice((20, 37))))
        report -= set(rng.sample(sorted(report), rng.choice((0, 1, 2, 3, 12))))
        sets.append(report | {rng.randrange(5000, 5040) for _ in range(rng.choice((0, 1, 2, 3, 12)))})
    found = similarity.near_duplicate_files(_files(spark, sets), threshold).orderBy("file_id").collect()
    want = _groups(sets, threshold)
    assert [(r.group_id, r.group_size) for r in found] == [(g, want.count(g)) for g in want]
    assert 3 < len(set(want)) < 150


def test_links_grow_with_the_near_copies_not_with_their_pairs(spark):
    sets = [set(range(30)) | {1000 + i} for i in range(300)]
    files = similarity.file_sets(_files(spark, sets)).withColumnRenamed("file_id", "id")
    links = similarity.jaccard_links(similarity.rarest_first(files).checkpoint(), 0.9)
    assert len(sets) - 1 <= links.count() < 10 * len(sets)


def test_watermark_brute_force(spark, loaded):
    import datetime as dt
    import calendar

    _, fw, rows = loaded
    files = sorted({(r["modified_at"], r["file_id"], r["disbursement_date"]) for r in rows})
    late, latest = set(), None
    for mod, fid, d in files:
        if latest is not None:
            mark = latest - dt.timedelta(days=90)
            last_day = dt.datetime(d.year, d.month, calendar.monthrange(d.year, d.month)[1])
            if last_day < mark:
                late.add(fid)
        latest = mod if latest is None else max(latest, mod)
    totals, dropped = defaultdict(int), defaultdict(int)
    for mod, fid, d in files:
        if fid in late:
            dropped[d] += 1
    for r in rows:
        if r["file_id"] not in late:
            totals[(r["state"], r["disbursement_date"])] += r["total_gross_amount"]
    got = {(r.state, r.disbursement_date): (r.total, r.dropped_files) for r in watermark.watermarked_monthly_totals(fw).collect()}
    assert got == {k: (v, dropped[k[1]]) for k, v in totals.items()}
    assert late


def test_sort_output_positions(spark, data_dir):
    st = ReportStore(spark, str(data_dir / "odd"))
    got = jobs.sort_output(spark, str(data_dir / "odd")).collect()
    keys = sorted((r.disbursement_date, r.state, r.source_file, r.total_gross_amount) for r in st.allocation_history.collect())
    assert sorted(r.position for r in got) == list(range(1, len(keys) + 1))
    by_pos = [(r.disbursement_date, r.state, r.source_file, r.total_gross_amount) for r in sorted(got, key=lambda r: r.position)]
    assert by_pos == keys


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_approx_median_rank_bounds(spark, data_dir, store):
    hist = ReportStore(spark, str(data_dir / store)).allocation_history
    sums = defaultdict(list)
    for r in reports.state_months(hist).collect():
        sums[r.state].append(r.month_total)
    for r in reports.approx_median_allocation(hist).collect():
        vals = sorted(sums[r.state])
        n = len(vals)
        assert r.months == n
        for q, v in ((0.25, r.p25), (0.5, r.median), (0.75, r.p75)):
            target = math.ceil(q * n)
            tol = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_approx_distinct_texts_exact_when_small(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    got = {r.year: (r.rows, r.n_texts, r.n_keys) for r in jobs.approx_distinct_state_texts(spark, folder).collect()}
    ld = load(ReportStore(spark, folder), scope="discovered", use_blobs=False)
    rows = ld.keyed.join(ld.discovered.select("file_id", "year"), "file_id")
    exp = rows.groupBy("year").agg(F.count("*"), F.countDistinct("state"), F.countDistinct("key")).collect()
    for year, n, t, k in exp:
        gn, gt, gk = got[year]
        assert gn == n
        for g, e in ((gt, t), (gk, k)):
            assert g == e if e < 100 else abs(g - e) <= 0.05 * e


def test_revisions_and_latest(spark, data_dir, loaded):
    st, fw, rows = loaded
    per = defaultdict(lambda: defaultdict(int))
    meta = {}
    for r in rows:
        per[(r["state"], r["disbursement_date"])][(r["modified_at"], r["file_id"])] += r["total_gross_amount"]
    exp = {}
    for k, files in per.items():
        if len(files) >= 2:
            order = sorted(files)
            first = files[order[0]]
            last = files[max(files, key=lambda x: (x[0], x[1]))]
            if last != first:
                exp[k] = (first, last, last - first)
    got = {(r.state, r.disbursement_date): (r.first_total, r.last_total, r.diff) for r in jobs.revision_differences(spark, str(data_dir / "sf0.01")).collect()}
    assert got == exp


def test_deduction_item_outliers_brute_force(spark, data_dir):
    import statistics

    from ledgerloom.operators.deductions import deduction_item_outliers

    ded = load(ReportStore(spark, str(data_dir / "sf0.01"))).deductions.checkpoint()
    # A made-up item-less schedule, so null items are a group of their own.
    import datetime as dt

    extra = [("Yeltsa", None, v, 2020, m, dt.date(2020, m, 1), "x.xlsx") for m, v in zip(range(1, 8), [5, 6, 7, 5, 6, 90, 7])]
    ded = ded.unionByName(spark.createDataFrame(extra, ded.schema))
    monthly = defaultdict(int)
    for r in ded.collect():
        monthly[(r.state, r.item, r.disbursement_date)] += r.amount
    groups = defaultdict(dict)
    for (s, i, d), v in monthly.items():
        groups[(s, i)][d] = v
    expected = {}
    for (s, i), by_month in groups.items():
        med = statistics.median(by_month.values())
        mad = statistics.median(abs(v - med) for v in by_month.values())
        for d, v in by_month.items():
            if mad > 0 and abs(v - med) > 5 * mad:
                expected[(s, i, d)] = (v, abs(v - med) / mad)
    got = {(r.state, r.item, r.disbursement_date): (r.month_amount, r.score) for r in deduction_item_outliers(ded).collect()}
    assert got.keys() == expected.keys()
    assert ("Yeltsa", None, dt.date(2020, 6, 1)) in got
    for key, (v, score) in expected.items():
        assert got[key][0] == v and math.isclose(got[key][1], score, rel_tol=1e-9)
