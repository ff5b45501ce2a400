"""One trusted figure per beneficiary and month, and what its series shows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .headers import AMOUNT_COLUMNS

PAIR = ["state", "disbursement_date"]


def consensus_allocations(fact_with_file: DataFrame, amounts: Sequence[str] = AMOUNT_COLUMNS) -> DataFrame:
    """Each amount as most workbooks report it; among equally frequent ones, as the latest of their workbooks does.

    A workbook that repeats a beneficiary votes with its largest value. ``files``
    counts the voting workbooks, ``agreeing`` those that voted for the chosen total.
    ``amounts`` are the columns to settle, the total among them.

    Rows are dealt out by beneficiary and month before anything is gathered, and
    votes are counted by plain numbers, so a task holds its own rows once and no more.
    """
    arrivals = Window.partitionBy(*PAIR).orderBy("modified_at", "file_id")
    # Rows of one workbook share a rank, which is the row number of the first of them.
    numbered = fact_with_file.select(*PAIR, "file_id", "modified_at", *amounts, F.rank().over(arrivals).alias("arrival"), F.row_number().over(arrivals).alias("place"))
    in_file = Window.partitionBy(*PAIR, "modified_at", "file_id")
    votes = numbered.select(*PAIR, "arrival", "place", *[F.max(c).over(in_file).alias(c) for c in amounts]).where("place = arrival")
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in amounts]))
    counted = votes.select(*PAIR, "arrival", cells).groupBy(*PAIR, "measure", "value")
    counted = counted.agg(F.count("*").alias("votes"), F.max("arrival").alias("latest"))
    of = lambda c: F.col("measure") == c
    order = F.shiftleft("votes", 32) + F.col("latest")  # by votes, then by arrival
    chosen = [F.max_by("value", F.when(of(c), order)).alias(c) for c in amounts]
    total = of("total_gross_amount")
    return counted.groupBy(*PAIR).agg(
        *chosen,
        F.sum(F.when(total, F.col("votes"))).cast("bigint").alias("files"),
        F.max_by("votes", F.when(total, order)).cast("bigint").alias("agreeing"),
    )


def allocation_slumps(consensus: DataFrame) -> DataFrame:
    """Spells in which a beneficiary's total stayed below its earlier peak.

    A month that isn't below the peak so far is a peak itself, so a spell's peak
    is the month before it and its recovery the month after it.
    """
    months = Window.partitionBy("state").orderBy("disbursement_date")
    before = F.max("total_gross_amount").over(months.rowsBetween(Window.unboundedPreceding, -1))
    series = consensus.select(
        *PAIR,
        F.col("total_gross_amount").alias("total"),
        F.coalesce(F.col("total_gross_amount") < before, F.lit(False)).alias("down"),
        F.lead("disbursement_date").over(months).alias("following"),
    )
    peaks = series.withColumn("spell", F.count_if(~F.col("down")).over(months))
    date, total = F.col("disbursement_date"), F.col("total")
    spells = peaks.groupBy("state", "spell").agg(
        F.min(F.when(F.col("down"), date)).alias("start_date"),
        F.count_if("down").alias("months"),
        F.max(F.when(~F.col("down"), total)).alias("peak"),
        F.max(F.when(~F.col("down"), date)).alias("peak_date"),
        F.min(F.when(F.col("down"), F.struct(total, date))).alias("low"),
        F.max_by("following", date).alias("recovery_date"),
    )
    return spells.where(F.col("months") > 0).select(
        "state", "start_date", "months", "peak", "peak_date", F.col("low.total").alias("trough"), F.col("low.disbursement_date").alias("trough_date"), "recovery_date"
    )
