"""The cleaning rule on worked examples and random amounts, and frame merging."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import clean_numeric

AMOUNTS = [
    (None, 0), ("", 0), ("-", 0), ("0.00", 0), ("nan", 0), ("n/a", 0), ("(5)", 0), ("#REF!", 0), ("1,250,000.00", 1_250_000),
    (" 7\t", 7), ("-500", 500), ("12-3", 1203), ("1.99", 1), (".5", 0), ("1e3", 1000), ("+4", 4), ("1 2", 0), ("99999999999999999999", 0),
]


def test_amounts_worked_out_by_hand(spark):
    df = spark.createDataFrame([(c,) for c, _ in AMOUNTS], "c string")
    assert [r[0] for r in df.select(clean_numeric(F.col("c"))).collect()] == [v for _, v in AMOUNTS]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 2**60), st.integers(0, 99)), min_size=50, max_size=200))
def test_separators_and_cents_do_not_change_an_amount(spark, amounts):
    df = spark.createDataFrame([(f" {n:,}.{cents:02} ",) for n, cents in amounts], "c string")
    assert [r[0] for r in df.select(clean_numeric(F.col("c"))).collect()] == [n for n, _ in amounts]
