"""Arrival watermarks for monthly totals.

Files are taken in arrival order (modified_at, then file_id). The watermark
a file sees is the latest arrival before it minus a delay; a file whose
month ended before that watermark is late and dropped. This is the rule a
streaming watermark applies when each workbook arrives on its own trigger,
computed here exactly and in parallel:

For a month m with threshold T(m) = last day of m + delay, a file of m is
late exactly when some earlier file arrived after T(m), i.e. when it comes
after the first file (in arrival order) that arrived after T(m). That first
file is a minimum over a non-equi join of files against the distinct months
(a small, calendar-bounded table), so no global ordering or single-partition
window is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import stage_table


def late_by_watermark(files: DataFrame, delay_days: int = 90) -> DataFrame:
    """``files(file_id, modified_at, disbursement_date)`` → the same with ``late``."""
    months = files.select("disbursement_date").distinct().withColumn(
        "_threshold", F.last_day("disbursement_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(delay_days))
    )
    # Thresholds fall on midnights, so only the first file of an arrival instant's
    # day can be the first one past a threshold, unless it arrived at midnight itself.
    day = F.col("modified_at").cast("date")
    at_midnight = F.col("modified_at") == day.cast("timestamp_ntz")
    first_of_day = files.groupBy(day.alias("_day"), at_midnight.alias("_midnight")).agg(
        F.min(F.struct("modified_at", "file_id")).alias("_f")
    )
    # At most twelve months per configured year.
    after = first_of_day.select("_f.*").join(F.broadcast(months), F.col("modified_at") > F.col("_threshold"))
    first_after = after.groupBy("disbursement_date").agg(F.min(F.struct("modified_at", "file_id")).alias("_first"))
    j = files.join(first_after, "disbursement_date", "left")
    late = F.coalesce(F.struct("modified_at", "file_id") > F.col("_first"), F.lit(False))
    return j.select("file_id", "modified_at", "disbursement_date", late.alias("late"))


def file_flags(fact_with_file: DataFrame, delay_days: int = 90) -> DataFrame:
    """Every loaded file with its ``late`` flag, staged once."""
    files = fact_with_file.select("file_id", "modified_at", "disbursement_date").distinct()
    return stage_table(late_by_watermark(files, delay_days))


def watermarked_monthly_totals(fact_with_file: DataFrame, delay_days: int = 90, flags: DataFrame | None = None) -> DataFrame:
    """Totals per beneficiary and month without late files; ``flags`` are those of ``file_flags``."""
    flags = flags or file_flags(fact_with_file, delay_days)
    dropped = flags.groupBy("disbursement_date").agg(F.count_if("late").cast("bigint").alias("dropped_files"))
    kept = fact_with_file.join(flags.where(~F.col("late")).select("file_id"), "file_id", "left_semi")
    totals = kept.groupBy("state", "disbursement_date").agg(F.sum("total_gross_amount").cast("bigint").alias("total"))
    return totals.join(dropped, "disbursement_date", "left").select(
        "state", "disbursement_date", "total", F.coalesce("dropped_files", F.lit(0)).cast("bigint").alias("dropped_files")
    )
