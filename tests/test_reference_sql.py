"""Each job with reference SQL returns what the SQL returns."""

import pytest

from ledgerloom.plans import jobs
from ledgerloom.plans.oracle import reference_sql

from .compare import assert_same, duck

SQL = reference_sql()


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, store, name):
    folder = data_dir / store
    if not folder.exists():
        pytest.skip(f"no {store} store")
    df = getattr(jobs, name)(spark, str(folder))
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duck(folder, SQL[name])
    assert_same(df.columns, rows, cols, expected)
