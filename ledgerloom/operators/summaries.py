"""Monthly quantile sketches that answer any span of months without the fact table.

A summary belongs to one workbook and month. Sketches merge, so a span is the
merger of its summaries, and a replaced workbook replaces its own only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import stage_table

SKETCH_SIZE = 1000  # ranks are off by about a quarter of a percent


def monthly_summaries(fact_with_file: DataFrame, measure: str = "total_gross_amount") -> DataFrame:
    """(disbursement_date, file_id, n_rows, sketch) of the rows of each workbook."""
    sketch = F.kll_sketch_agg_bigint(F.col(measure), F.lit(SKETCH_SIZE))
    return fact_with_file.groupBy("disbursement_date", "file_id").agg(F.count("*").alias("n_rows"), sketch.alias("sketch"))


def write_summaries(summaries: DataFrame, target: str) -> None:
    """Write summaries as a Parquet table with a folder per month."""
    # Rows of a month lie together, so that each folder gets few files.
    dealt = summaries.hint("rebalance", "disbursement_date")
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("disbursement_date").parquet(target)


def renew_summaries(target: str, fresh: DataFrame) -> None:
    """Put ``fresh`` summaries in the place of those of the same workbooks; other months aren't read or written.

    A workbook must stay in its month.
    """
    spark = fresh.sparkSession
    fresh = stage_table(fresh)
    months = [r[0] for r in fresh.select("disbursement_date").distinct().collect()]  # bounded by the calendar
    if months:
        stored = read_summaries(spark, target).where(F.col("disbursement_date").isin(months))
        others = stored.join(fresh.select("file_id"), "file_id", "left_anti")
        write_summaries(stage_table(others.select(*fresh.columns).union(fresh)), target)


def read_summaries(spark, target: str) -> DataFrame:
    return spark.read.schema("file_id bigint, n_rows bigint, sketch binary, disbursement_date date").parquet(target)


def spread(summaries: DataFrame, months: int = 12) -> DataFrame:
    """For each month with rows: rows and quartiles over it and the ``months`` - 1 months before it."""
    monthly = summaries.groupBy("disbursement_date").agg(F.sum("n_rows").alias("n_rows"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    monthly = stage_table(monthly)
    ends = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months("disbursement_date", i)))
    windows = monthly.select(ends.alias("end"), "n_rows", "sketch").join(monthly.select(F.col("disbursement_date").alias("end")), "end", "left_semi")
    merged = windows.groupBy("end").agg(F.sum("n_rows").cast("bigint").alias("n_rows"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    at = lambda q: F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))
    return merged.select(F.col("end").alias("disbursement_date"), "n_rows", at(0.25).alias("p25"), at(0.5).alias("median"), at(0.75).alias("p75"))
