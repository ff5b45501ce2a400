"""Workbooks compared with each other, with the stored table and with the beneficiary list."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import clean_numeric
from .dims import bounded_broadcast
from .headers import AMOUNT_COLUMNS


def allocation_versions(fact_with_file: DataFrame) -> DataFrame:
    """Each total reported per beneficiary and month, with the span in which it was the newest.

    Consecutive files that agree form one version. The windows only look at the
    row before or keep a running count, so a month with very many files spills
    to disk instead of filling memory.
    """
    pair = ["state", "disbursement_date"]
    figures = fact_with_file.groupBy(*pair, "modified_at", "file_id").agg(F.sum("total_gross_amount").cast("bigint").alias("total"))
    arrival = Window.partitionBy(*pair).orderBy("modified_at", "file_id")
    opens = F.coalesce(F.col("total") != F.lag("total").over(arrival), F.lit(True))
    versions = (
        figures.withColumn("_opens", opens.cast("int"))
        .withColumn("version", F.sum("_opens").over(arrival).cast("int"))
        .groupBy(*pair, "version", "total")
        .agg(F.min(F.struct("modified_at", "file_id")).alias("_first"), F.count("*").alias("files"))
    )
    following = F.lead("_first.modified_at").over(Window.partitionBy(*pair).orderBy("version"))
    return versions.select(
        *pair, "version", "total", "_first.file_id", F.col("_first.modified_at").alias("valid_from"), following.alias("valid_to"), "files"
    )


def history_discrepancies(history: DataFrame, fact: DataFrame, slack: int = 5) -> DataFrame:
    """Stored amounts that no workbook of that name, beneficiary and month reports.

    Stored and reported values are sorted together, so the nearest reported
    value is the last one before or the first one after a stored value and no
    pairs are formed. Rows without any workbook are listed once, without a measure.
    """
    key = ["state", "disbursement_date", "source_file"]

    def values(df: DataFrame, stored: bool) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in AMOUNT_COLUMNS])
        return df.select(*key, F.inline(cells)).distinct().withColumn("stored", F.lit(stored))

    both = values(history, True).unionByName(values(fact, False))
    reported = F.when(~F.col("stored"), F.col("value"))
    group = Window.partitionBy(*key, "measure")
    below = F.last(reported, True).over(group.orderBy(F.asc("value"), "stored").rowsBetween(Window.unboundedPreceding, 0))
    above = F.last(reported, True).over(group.orderBy(F.desc("value"), "stored").rowsBetween(Window.unboundedPreceding, 0))
    found = both.select("*", below.alias("_below"), above.alias("_above")).where("stored")
    down, up = F.col("value") - F.col("_below"), F.col("_above") - F.col("value")
    expected = F.when(F.col("_above").isNull() | (down <= up), F.col("_below")).otherwise(F.col("_above"))
    unsourced = F.col("_below").isNull() & F.col("_above").isNull()
    checked = found.select(*key, "measure", F.col("value").alias("actual"), expected.alias("expected"), unsourced.alias("_unsourced"))
    wrong = checked.where(~F.col("_unsourced") & (F.abs(F.col("actual") - F.col("expected")) > slack)).drop("_unsourced")
    lost = checked.where("_unsourced").select(*key).distinct()
    return wrong.unionByName(lost, allowMissingColumns=True)


def misfiled_workbooks(fact_with_file: DataFrame, files: DataFrame) -> DataFrame:
    """Loaded workbooks whose (beneficiary, total) pairs mostly occur in another month's workbooks.

    Pairs are first counted per month, so a workbook meets at most one row per
    pair and month instead of every other workbook.
    """
    pair = ["state", "total_gross_amount"]
    pairs = fact_with_file.where(F.col("total_gross_amount") != 0).select("file_id", "disbursement_date", *pair).distinct()
    months = pairs.groupBy(*pair, F.col("disbursement_date").alias("month")).agg(F.count("*").alias("n"))
    own = F.col("month") == F.col("disbursement_date")
    support = (
        pairs.join(months, pair)
        .groupBy("file_id", "disbursement_date", "month")
        .agg(F.sum(F.col("n") - own.cast("int")).alias("support"))
    )
    # The earliest of equally supported months wins.
    rank = F.struct("support", (-F.unix_date("month")).alias("earliest"))
    best = support.groupBy("file_id", "disbursement_date").agg(
        F.max_by("month", rank).alias("likely_date"), F.max(F.when(own, F.col("support"))).alias("own_support"), F.max("support").alias("support")
    )
    listed = best.where(F.col("support") > F.col("own_support")).join(files.select("file_id", "path"), "file_id")
    return listed.select("file_id", "path", "disbursement_date", "likely_date", "own_support", "support")


def misspelt_beneficiaries(rejected: DataFrame, beneficiaries: DataFrame, max_distance: int = 2) -> DataFrame:
    """Rejected spellings with the listed beneficiaries nearest to them and the money they hold.

    Rows are summed per spelling before spellings meet the beneficiary list.
    """
    keys = rejected.where(F.col("key") != "NAN").groupBy("key").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("file_id").alias("n_files"),
        F.sum(clean_numeric(F.col("total_gross_amount"))).cast("bigint").alias("lost_total"),
    )
    near = F.levenshtein("key", "state_key", max_distance)  # -1 beyond that distance
    pairs = keys.join(bounded_broadcast(beneficiaries.select("state_key")), near >= 0).withColumn("distance", near)
    nearest = pairs.groupBy("key", "n_rows", "n_files", "lost_total").agg(
        F.min("distance").alias("distance"), F.collect_set(F.struct("distance", "state_key")).alias("_near")
    )
    each = nearest.select("*", F.explode("_near").alias("_b")).where(F.col("_b.distance") == F.col("distance"))
    return each.select("key", "_b.state_key", "distance", "n_rows", "n_files", "lost_total")


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that two tables with equal columns hold in different numbers: what ``after`` ``'removed'`` or ``'added'``, and how many copies."""
    counted = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    changed = counted.groupBy(*before.columns).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)
    change = F.when(F.col("_n") < 0, "removed").otherwise("added")
    return changed.select(*before.columns, change.alias("change"), F.abs("_n").cast("bigint").alias("copies"))


def totals_in_force(versions: DataFrame, until: datetime | None, first_month: int = 4) -> DataFrame:
    """The versions of each beneficiary and month by the fiscal years in which they were current.

    A version's span is cut into its fiscal years, which are few, so spans and
    years meet by an equal key instead of by comparing ranges. Versions without an
    end are current up to and including ``until``.
    """
    fiscal_year = lambda moment: F.year(F.add_months(moment.cast("date"), 1 - first_month))
    last = F.coalesce(F.col("valid_to") - F.expr("INTERVAL '0.000001' SECOND"), F.lit(until).cast("timestamp_ntz"))
    current = versions.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))).select(
        "state", "disbursement_date", "version", "total", F.explode(F.sequence(fiscal_year(F.col("valid_from")), fiscal_year(last))).alias("fiscal_year")
    )
    return current.groupBy("state", "disbursement_date", "fiscal_year").agg(
        F.count("*").alias("versions"),
        F.min_by("total", "version").alias("first_total"),
        F.max_by("total", "version").alias("last_total"),
        F.min("total").alias("lowest"),
        F.max("total").alias("highest"),
    )
