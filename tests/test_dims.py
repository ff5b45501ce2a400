"""Size-checked broadcasts: broadcast under the bound, shuffle join above it."""

from ledgerloom.operators.dims import bounded_broadcast


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_under_the_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        dim = spark.range(10).withColumnRenamed("id", "k")
        small_join = big.join(bounded_broadcast(dim, max_bytes=200), "k")
        large_join = big.join(bounded_broadcast(dim, max_bytes=20), "k")
        assert "BroadcastHashJoin" in _plan(small_join)
        assert "BroadcastHashJoin" not in _plan(large_join)
        assert small_join.count() == large_join.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
