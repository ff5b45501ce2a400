"""Column rules: amount cleaning, month tokens, keys, white space."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.calendar import month_from_filename
from ledgerloom.functions.numeric import cell_class, clean_numeric
from ledgerloom.functions.text import normalize_key, strip_ws

AMOUNTS = [
    ("1,234,567.89", 1234567),
    ("  42  ", 42),
    ("-", 0),
    ("--", 0),
    ("", 0),
    (None, 0),
    ("nan", 0),
    ("-500", 500),
    ("12-34", 12034),
    ("12.9999999", 12),
    ("1e3", 1000),
    ("1E+2", 100),
    ("1e-3", 1000),
    ("(500)", 0),
    ("₦1,000", 0),
    ("1 000", 0),
    ("12d", 0),
    ("NaN", 0),
    ("0x1p3", 0),
    ("–", 0),
    ("#REF!", 0),
    ("n/a", 0),
    ("0.00", 0),
    (".5", 0),
    ("5.", 5),
    ("+7", 7),
    ("\t3 ", 3),
    ("99999999999999999999", 0),
    ("9223372036854775807", 9223372036854775807),
    ("0.99999999999999999999", 0),
    ("999,999,999,999,999,999.5", 999999999999999999),
    ("0000000000000000000012", 12),
    ("12\n", 12),
    ("1.2.3", 0),
]


def test_clean_numeric_vectors(spark):
    df = spark.createDataFrame([(a,) for a, _ in AMOUNTS], "c string")
    got = [r[0] for r in df.select(clean_numeric(F.col("c"))).collect()]
    assert got == [v for _, v in AMOUNTS]


def test_clean_numeric_strips_a_cell_once_at_most(spark):
    df = spark.createDataFrame([("1",)], "c string").select(clean_numeric(F.col("c")).alias("n"))
    assert df._jdf.queryExecution().analyzed().toString().count("(?U)") == 1
    assert not df.schema["n"].nullable


def test_clean_numeric_keep_sign(spark):
    df = spark.createDataFrame([("-500",), ("12-34",), ("1,000",), ("-",)], "c string")
    got = [r[0] for r in df.select(clean_numeric(F.col("c"), keep_sign=True)).collect()]
    assert got == [-500, 12034, 1000, 0]


def test_cell_classes(spark):
    df = spark.createDataFrame([(None,), ("-",), ("-500",), ("abc",), ("nan",), ("1,000",), ("0",)], "c string")
    got = [r[0] for r in df.select(cell_class(F.col("c"))).collect()]
    assert got == ["blank", "blank", "sign_lost", "unparsed", "ok", "ok", "ok"]


NAMES = [
    ("2020 Apr Disbursement.xlsx", 4),
    ("2021 December Disbursement.xlsx", 12),
    ("2023 Jan Disbursement.xlsx", 1),
    ("report_sept-2022.xlsx", 9),
    ("2022 (Mar), final.xlsx", 3),
    ("May Jun 2021.xlsx", 5),
    ("2020 Apr.xlsx", 0),
    ("Apr2020 report.xlsx", 0),
    ("2020 04 report.xlsx", 0),
    ("2023_APR_Disbursement r14.xlsx", 4),
    ("2019 june.xlsx", 0),
    ("2019 june Disbursement (1).xlsx", 6),
]


@pytest.mark.parametrize("name,month", NAMES)
def test_month_from_filename(spark, name, month):
    got = spark.createDataFrame([(name,)], "n string").select(month_from_filename(F.col("n"))).first()[0]
    assert got == month


def test_keys_and_strip(spark):
    rows = [("  akwa ibom\t",), ("Akpa  Udo",), (None,), (" cta ",), ("straße",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(normalize_key(F.col("s"))).collect()]
    assert got == ["AKWA IBOM", "AKPA  UDO", "NAN", "CTA", "STRASSE"]
    assert df.select(strip_ws(F.col("s"))).first()[0] == "akwa ibom"
