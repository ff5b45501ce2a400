"""The deduction tab: a long table of beneficiary, month, item and amount.

Deduction tabs hold one row per beneficiary and item, and loan schedules
make a few beneficiaries far larger than the rest; every aggregate here is
a hash aggregate that combines map-side, so a hot beneficiary is summed in
parallel before its partial sums meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import clean_numeric
from ..functions.text import cell_or_null, is_empty_cell, normalize_key, strip_ws
from .dims import bounded_broadcast

# Exact (trimmed) headers of the deduction tab's three columns.
DEDUCTION_HEADERS = {"state": "Beneficiaries", "item": "Deduction Item", "amount": "Amount"}


def deduction_positions(sheet: DataFrame) -> DataFrame:
    """Per file, the first position of each deduction header in row 0."""
    hdr = sheet.where(F.col("row_idx") == 0).select("file_id", F.posexplode("cells").alias("pos", "raw"))
    hdr = hdr.withColumn("name", strip_ws(F.col("raw")))
    return hdr.groupBy("file_id").agg(
        *[F.min(F.when(F.col("name") == h, F.col("pos"))).alias(f"pos_{k}") for k, h in DEDUCTION_HEADERS.items()]
    )


DEDUCTION_COLUMNS = ["state", "item", "amount", "year", "month_number", "disbursement_date", "source_file"]


def load_deductions(sheet: DataFrame, files: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    """Rows of the deduction tab whose beneficiary cell is a listed key.

    ``sheet`` holds the deduction-tab rows of loaded files; ``files`` their
    per-file calendar (year, month_number, disbursement_date, source_file). Each row carries its
    ``file_id`` and beneficiary ``key`` beside the table's own columns.
    """
    pos = deduction_positions(sheet).where(F.col("pos_state").isNotNull())
    rows = sheet.where(F.col("row_idx") > 0).join(pos, "file_id")
    raw_state = cell_or_null(F.get(F.col("cells"), F.col("pos_state")))
    raw_item = F.get(F.col("cells"), F.col("pos_item"))
    item = F.when(is_empty_cell(raw_item) | (strip_ws(raw_item) == ""), F.lit(None).cast("string")).otherwise(strip_ws(raw_item))
    amount = clean_numeric(cell_or_null(F.get(F.col("cells"), F.col("pos_amount"))))
    cells = rows.select("file_id", normalize_key(raw_state).alias("key"), item.alias("item"), amount.alias("amount"))
    dim = bounded_broadcast(beneficiaries.select("state_key", F.col("display_name").alias("state")))
    keyed = cells.join(dim, F.col("key") == F.col("state_key"))
    per_file = files.select("file_id", "year", "month_number", "disbursement_date", "source_file")
    return keyed.join(per_file, "file_id").select("file_id", "key", *DEDUCTION_COLUMNS)


def net_allocation(fact: DataFrame, deductions: DataFrame) -> DataFrame:
    gross = fact.groupBy("state", "disbursement_date").agg(F.sum("total_gross_amount").cast("bigint").alias("gross"))
    ded = deductions.groupBy("state", "disbursement_date").agg(F.sum("amount").cast("bigint").alias("deductions"))
    j = gross.join(ded, ["state", "disbursement_date"], "left")
    d = F.coalesce(F.col("deductions"), F.lit(0)).cast("bigint")
    return j.select("state", "disbursement_date", "gross", d.alias("deductions"), (F.col("gross") - d).alias("net"))


def deduction_totals_by_item(deductions: DataFrame) -> DataFrame:
    return deductions.groupBy("item", "year").agg(
        F.sum("amount").cast("bigint").alias("total"), F.count_distinct("state").alias("states"), F.count("*").alias("rows")
    )


def deduction_share(net: DataFrame) -> DataFrame:
    g = net.groupBy("state", F.year("disbursement_date").alias("year")).agg(
        F.sum("gross").cast("bigint").alias("gross"), F.sum("deductions").cast("bigint").alias("deductions")
    )
    share = F.when(F.col("gross") != 0, F.col("deductions").cast("double") / F.col("gross").cast("double"))
    return g.select("state", "year", "gross", "deductions", share.alias("share"))


def deduction_item_outliers(deductions: DataFrame, k: float = 5.0) -> DataFrame:
    """Months where a beneficiary's deduction item lies far from its usual
    level: more than ``k`` median absolute deviations from the median month.

    Amounts are first summed per (state, item, month), so each (state, item)
    group holds at most one value per month and its exact medians stay small
    even for a beneficiary with long loan schedules. The medians are window
    aggregates over (state, item), which also keeps a null item as a group of
    its own.
    """
    monthly = deductions.groupBy("state", "item", "disbursement_date").agg(F.sum("amount").cast("bigint").alias("month_amount"))
    group = Window.partitionBy("state", "item")
    med = monthly.withColumn("med", F.percentile(F.col("month_amount").cast("double"), 0.5).over(group))
    dev = med.withColumn("dev", F.abs(F.col("month_amount") - F.col("med")))
    out = dev.withColumn("mad", F.percentile("dev", 0.5).over(group))
    out = out.where((F.col("mad") > 0) & (F.col("dev") > k * F.col("mad")))
    return out.select("state", "item", "disbursement_date", "month_amount", "med", "mad", (F.col("dev") / F.col("mad")).alias("score"))
