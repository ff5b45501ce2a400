"""The dashboard's data model: two dimensions, two monthly facts and their joined panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import audit as aud
from . import sinks
from .load import AllocationLoad


def build_panel(load: AllocationLoad, out: str, base_month: str = "2012-01-01") -> DataFrame:
    """One row per beneficiary and month, from the newest workbook of each month.

    Writes ``calendar``, ``beneficiaries``, ``income`` and ``deductions`` under
    ``out`` and joins them. ``real_gross`` is in prices of ``base_month``.
    """
    spark, store = load.store.spark, load.store

    def written(name: str, df: DataFrame) -> DataFrame:
        sinks.write_table(df, f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    newest = aud.latest_revision_per_month(load.audit, load.discovered).select("file_id")
    by_month = ["key", "disbursement_date"]
    income = written(
        "income",
        load.fact_with_key.join(newest, "file_id", "left_semi").groupBy(*by_month).agg(F.max("total_gross_amount").alias("gross")),
    )
    deductions = written(
        "deductions",
        load.deductions_with_file.join(newest, "file_id", "left_semi")
        .groupBy(*by_month)
        .agg(F.sum("amount").cast("bigint").alias("deductions")),
    )
    base = store.monthly_rates.where(F.col("month_start") == F.lit(base_month).cast("date"))
    base = base.agg(F.max("price_index")).scalar()
    calendar = written(
        "calendar",
        load.loadable.select("disbursement_date", "year", "month_number", "month_name", "president")
        .distinct()
        .withColumn("fiscal_year", F.year(F.add_months("disbursement_date", -3)))
        .join(store.monthly_rates.select(F.col("month_start").alias("disbursement_date"), "price_index"), "disbursement_date", "left")
        .withColumn("deflator", F.when((F.col("price_index") != 0) & (base != 0), base / F.col("price_index"))),
    )
    people = written(
        "beneficiaries",
        store.beneficiaries.select(F.col("state_key").alias("key"), F.col("display_name").alias("state"), "zone", "oil_producing", "lga_count"),
    )
    panel = income.join(people, "key").join(calendar, "disbursement_date").join(deductions, by_month, "left")
    deducted = F.coalesce("deductions", F.lit(0)).cast("bigint")
    return panel.select(
        F.col("key").alias("state_key"), "disbursement_date", "state", "zone", "oil_producing", "lga_count", "fiscal_year", "president",
        "gross", deducted.alias("deductions"), (F.col("gross") - deducted).alias("net"),
        (F.col("gross") * F.col("deflator")).alias("real_gross"),
    )
