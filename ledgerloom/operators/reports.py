"""Reports over the allocation fact table.

Each report takes the fact DataFrame (and small reference tables) and
returns a DataFrame. Sums are exact 64-bit integer sums. Where a report
works per beneficiary over months, rows are first summed per (state, month):
that bounds every window partition by the number of months, however many
rows a single beneficiary holds, and the sum itself combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import strip_ws, thousands
from ..storage import stage
from .dims import bounded_broadcast

GROSS = "total_gross_amount"
COMPONENTS = (
    "statutory_allocation",
    "oil_derivation",
    "exchange_gain_difference",
    "total_ecology_fund",
    "gross_vat_allocation",
    "others_income",
)


def _sum(col: str = GROSS) -> F.Column:
    return F.sum(F.col(col)).cast("bigint")


def _ratio(num, den) -> F.Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def state_months(fact: DataFrame) -> DataFrame:
    """Gross allocation per (state, disbursement_date), repeated rows included."""
    return fact.groupBy("state", "disbursement_date").agg(_sum().alias("month_total"))


# ---- profile and totals --------------------------------------------------

def table_profile(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.count("*").alias("total_rows"),
        F.min("disbursement_date").alias("first_date"),
        F.max("disbursement_date").alias("last_date"),
        F.count_distinct("state").alias("distinct_states"),
    )


def yearly_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy("year").agg(
        F.count_distinct("month_number").alias("months_loaded"),
        F.count("*").alias("total_rows"),
        _sum().alias("total_allocated_naira"),
    )


def yearly_totals_formatted(fact: DataFrame) -> DataFrame:
    return yearly_totals(fact).withColumn("total_allocated_naira", thousands(F.col("total_allocated_naira")))


def distinct_states(fact: DataFrame) -> DataFrame:
    return fact.select("state").distinct()


def months_per_state(fact: DataFrame) -> DataFrame:
    return fact.groupBy("state").agg(F.count("*").alias("months_of_data"))


def top_states(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k states with the largest gross sum; ties broken by state name.

    A top-k of one row per state: Spark plans it as a take-ordered over the
    per-state sums, which are already combined map-side.
    """
    totals = fact.groupBy("state").agg(_sum().alias("total"))
    top = totals.orderBy(F.desc("total"), F.asc("state")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("total"), F.asc("state")))
    return top.select(rank.cast("int").alias("rank"), "state", thousands(F.col("total")).alias("total_allocation_naira"))


def state_total_since(fact: DataFrame, state: str, since: str = "2015-05-01") -> DataFrame:
    wanted = F.upper(strip_ws(F.col("state"))) == F.upper(strip_ws(F.lit(state)))
    rows = fact.where(wanted & (F.col("disbursement_date") >= F.to_date(F.lit(since))))
    return rows.agg(
        F.coalesce(_sum(), F.lit(0).cast("bigint")).alias("total"),
        F.count_distinct("disbursement_date").alias("months"),
    ).select(F.lit(state).alias("state"), "total", "months")


def running_total_by_state(fact: DataFrame) -> DataFrame:
    w = Window.partitionBy("state").orderBy("disbursement_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sm = state_months(fact)
    return sm.select("state", "disbursement_date", "month_total", F.sum("month_total").over(w).cast("bigint").alias("running_total"))


def administration_comparison(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("president").agg(
        _sum().alias("total"), F.count_distinct("disbursement_date").alias("months"), F.count("*").alias("rows")
    )
    return agg.select("president", "total", "months", _ratio(F.col("total"), F.col("months")).alias("per_month"), "rows")


def oil_derivation_ranking(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("state").agg(_sum("oil_derivation").alias("oil_total"), _sum().alias("gross_total"))
    pos = agg.where(F.col("oil_total") > 0)
    rank = F.rank().over(Window.orderBy(F.desc("oil_total")))
    return pos.select(
        "state", "oil_total", "gross_total", _ratio(F.col("oil_total"), F.col("gross_total")).alias("share"), rank.cast("int").alias("rank")
    )


def derivation_neutral_measure(fact: DataFrame) -> DataFrame:
    return fact.groupBy("state", "year").agg(
        F.sum(F.col("statutory_allocation") + F.col("gross_vat_allocation")).cast("bigint").alias("neutral_total"),
        _sum().alias("gross_total"),
    )


def allocation_per_lga(fact: DataFrame) -> DataFrame:
    return fact.select(
        "state", "disbursement_date", "lg_count", GROSS, _ratio(F.col(GROSS), F.col("lg_count")).alias("per_lga")
    )


def real_values(fact: DataFrame, rates: DataFrame, base_month: str = "2012-01-01") -> DataFrame:
    """Nominal gross per state-month in constant prices of ``base_month``."""
    r = bounded_broadcast(rates.select(F.col("month_start").alias("disbursement_date"), "price_index"))
    base = rates.where(F.col("month_start") == F.to_date(F.lit(base_month))).agg(F.max("price_index")).scalar()
    sm = state_months(fact).withColumnRenamed("month_total", "nominal")
    joined = sm.join(r, "disbursement_date", "left").withColumn("base_index", base)
    real = F.when(
        F.col("price_index").isNotNull() & F.col("base_index").isNotNull() & (F.col("price_index") != 0),
        F.col("nominal").cast("double") * F.col("base_index") / F.col("price_index"),
    )
    return joined.select("state", "disbursement_date", "nominal", real.alias("real"))


def usd_values(fact: DataFrame, rates: DataFrame) -> DataFrame:
    r = bounded_broadcast(rates.select(F.col("month_start").alias("disbursement_date"), "usd_rate"))
    sm = state_months(fact).withColumnRenamed("month_total", "nominal")
    joined = sm.join(r, "disbursement_date", "left")
    usd = F.when(F.col("usd_rate").isNotNull() & (F.col("usd_rate") != 0), F.col("nominal").cast("double") / F.col("usd_rate"))
    return joined.select("state", "disbursement_date", "nominal", usd.alias("usd"))


def total_reconciliation(fact: DataFrame, slack: int = 5) -> DataFrame:
    components = sum((F.col(c) for c in COMPONENTS[1:]), F.col(COMPONENTS[0]))
    rows = fact.select("state", "disbursement_date", "source_file", GROSS, components.alias("components"))
    rows = rows.withColumn("gap", F.col(GROSS) - F.col("components"))
    return rows.where(F.abs(F.col("gap")) > slack)


def missing_state_months(fact: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    """Listed beneficiary × month pairs between the first and last loaded month
    that hold no row.

    The grid is generated per beneficiary with ``sequence`` over the loaded
    span, read as two scalar subqueries, so no table is joined to another to
    build it; the anti join against the loaded pairs is then a plain
    equi-join.
    """
    lo = fact.agg(F.min("disbursement_date")).scalar()
    hi = fact.agg(F.max("disbursement_date")).scalar()
    grid = beneficiaries.select(
        F.col("display_name").alias("state"),
        F.explode(F.sequence(lo, hi, F.expr("interval 1 month"))).alias("disbursement_date"),
    )
    present = fact.select("state", "disbursement_date").distinct()
    return grid.join(present, ["state", "disbursement_date"], "left_anti")


def duplicate_state_months(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("state", "disbursement_date").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("source_file").alias("n_files"),
        F.sort_array(F.collect_set("source_file")).alias("files"),
        (F.min(GROSS) != F.max(GROSS)).alias("differ"),
    )
    return g.where(F.col("n_rows") >= 2)


def _zone_of(fact: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    dim = bounded_broadcast(beneficiaries.select(F.col("display_name").alias("state"), "zone", "oil_producing").distinct())
    return fact.join(dim, "state", "left").withColumn("zone", F.coalesce(F.col("zone"), F.lit("Unknown")))


def zone_totals(fact: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    z = _zone_of(fact, beneficiaries)
    return z.groupBy("zone", "year").agg(_sum().alias("total"), F.count_distinct("state").alias("states"), F.count("*").alias("rows"))


def fiscal_year_totals(fact: DataFrame, first_month: int = 4) -> DataFrame:
    fy = F.when(F.col("month_number") >= first_month, F.col("year")).otherwise(F.col("year") - 1)
    return fact.withColumn("fiscal_year", fy.cast("int")).groupBy("state", "fiscal_year").agg(
        _sum().alias("total"), F.count_distinct("disbursement_date").alias("months")
    )


def allocation_outliers(fact: DataFrame, k: float = 5.0) -> DataFrame:
    """State-months far from the state's median month, in units of the median
    absolute deviation. Medians are exact; each state has at most one value
    per month, so the per-state buffers stay small."""
    sm = state_months(fact)
    med = sm.groupBy("state").agg(F.percentile(F.col("month_total").cast("double"), 0.5).alias("med"))
    dev = sm.join(med, "state").withColumn("dev", F.abs(F.col("month_total") - F.col("med")))
    mad = dev.groupBy("state").agg(F.percentile("dev", 0.5).alias("mad"))
    out = dev.join(mad, "state").where((F.col("mad") > 0) & (F.col("dev") > k * F.col("mad")))
    return out.select("state", "disbursement_date", "month_total", "med", "mad", (F.col("dev") / F.col("mad")).alias("score"))


def approx_median_allocation(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of monthly sums with a mergeable quantile sketch
    (rank error about n / accuracy)."""
    sm = state_months(fact)
    q = F.percentile_approx("month_total", [0.25, 0.5, 0.75], accuracy)
    g = sm.groupBy("state").agg(F.count("*").alias("months"), q.alias("q"))
    return g.select(
        "state", "months", F.col("q")[0].cast("bigint").alias("p25"), F.col("q")[1].cast("bigint").alias("median"), F.col("q")[2].cast("bigint").alias("p75")
    )


def median_monthly_allocation(fact: DataFrame) -> DataFrame:
    sm = state_months(fact)
    q = F.percentile(F.col("month_total").cast("double"), [0.25, 0.5, 0.75])
    g = sm.groupBy("state").agg(F.count("*").alias("months"), q.alias("q"))
    return g.select("state", "months", F.col("q")[0].alias("p25"), F.col("q")[1].alias("median"), F.col("q")[2].alias("p75"))


def month_over_month_change(fact: DataFrame) -> DataFrame:
    sm = state_months(fact)
    w = Window.partitionBy("state").orderBy("disbursement_date")
    prev_total = F.lag("month_total").over(w)
    out = sm.select("state", "disbursement_date", "month_total", F.lag("disbursement_date").over(w).alias("prev_date"), prev_total.alias("_prev"))
    change = F.col("month_total") - F.col("_prev")
    return out.select(
        "state", "disbursement_date", "month_total", "prev_date", change.alias("change"), _ratio(change, F.col("_prev")).alias("pct")
    )


def year_over_year_growth(fact: DataFrame) -> DataFrame:
    totals = fact.groupBy("state", "year").agg(_sum().alias("total"))
    prev = totals.select("state", (F.col("year") + 1).alias("year"), F.col("total").alias("prev_total"))
    j = totals.join(prev, ["state", "year"], "left")
    growth = F.when(F.col("prev_total").isNotNull() & (F.col("prev_total") != 0), F.col("total").cast("double") / F.col("prev_total") - 1)
    return j.select("state", "year", "total", "prev_total", growth.alias("growth"))


def state_share_of_month(fact: DataFrame) -> DataFrame:
    sm = state_months(fact).withColumnRenamed("month_total", "state_total")
    months = sm.groupBy("disbursement_date").agg(F.sum("state_total").cast("bigint").alias("month_total"))
    j = sm.join(months, "disbursement_date")
    return j.select("state", "disbursement_date", "state_total", "month_total", _ratio(F.col("state_total"), F.col("month_total")).alias("share"))


def top_states_per_year(fact: DataFrame, k: int = 5) -> DataFrame:
    totals = fact.groupBy("year", "state").agg(_sum().alias("total"))
    rank = F.row_number().over(Window.partitionBy("year").orderBy(F.desc("total"), F.asc("state")))
    return totals.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select("year", "rank", "state", "total")


def top_states_per_administration(fact: DataFrame, k: int = 5) -> DataFrame:
    per = fact.groupBy("president", "state").agg(_sum().alias("total"), F.count_distinct("disbursement_date").alias("months"))
    per = per.withColumn("per_month", _ratio(F.col("total"), F.col("months")))
    rank = F.row_number().over(Window.partitionBy("president").orderBy(F.desc("per_month"), F.asc("state")))
    return per.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select("president", "rank", "state", "total", "per_month")


def zone_state_rollup(fact: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    z = _zone_of(fact, beneficiaries)
    r = z.rollup("year", "zone", "state").agg(_sum().alias("total"), F.grouping_id().alias("_g"))
    level = (
        F.when(F.col("_g") == 0, F.lit("state"))
        .when(F.col("_g") == 1, F.lit("zone"))
        .when(F.col("_g") == 3, F.lit("year"))
        .otherwise(F.lit("all"))
    )
    return r.select(level.alias("level"), "year", "zone", "state", "total")


def state_year_pivot(fact: DataFrame, first_year: int = 2012, last_year: int = 2026) -> DataFrame:
    years = list(range(first_year, last_year + 1))
    p = fact.groupBy("state").pivot("year", years).agg(_sum())
    cols = [F.col(f"`{y}`").cast("bigint").alias(f"y{y}") for y in years]
    totals = fact.groupBy("state").agg(_sum().alias("total"))
    return p.select("state", *cols).join(totals, "state")


def administration_zone_cube(fact: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    z = _zone_of(fact, beneficiaries)
    c = z.cube("president", "zone").agg(_sum().alias("total"), F.count("*").alias("rows"), F.grouping_id().cast("int").alias("grouping_id"))
    return c.select("grouping_id", "president", "zone", "total", "rows")


def component_mix(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("state").agg(*[_sum(c).alias(c) for c in COMPONENTS])
    base = sum((F.col(c) for c in COMPONENTS[1:]), F.col(COMPONENTS[0]))
    g = g.withColumn("base", base)
    names = ["statutory_share", "oil_share", "exchange_gain_share", "ecology_share", "vat_share", "others_share"]
    return g.select("state", "base", *[_ratio(F.col(c), F.col("base")).alias(n) for c, n in zip(COMPONENTS, names)])


def lg_count_check(fact: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    dim = bounded_broadcast(beneficiaries.select(F.col("display_name").alias("state"), "lga_count"))
    j = fact.join(dim, "state").where(F.col("lg_count") != F.col("lga_count"))
    return j.groupBy("state", "disbursement_date", "source_file").agg(
        F.min("lg_count").alias("reported"), F.min("lga_count").alias("expected")
    )


def oil_vs_non_oil(fact: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    z = _zone_of(fact, beneficiaries)
    seg = F.when(F.col("oil_producing") == "Yes", F.lit("oil")).when(F.col("oil_producing") == "Marginal", F.lit("marginal")).otherwise(F.lit("other"))
    return z.withColumn("segment", seg).groupBy("segment", "disbursement_date").agg(
        _sum().alias("total"), _sum("oil_derivation").alias("oil"), F.count_distinct("state").alias("states")
    )


def sort_output(fact: DataFrame) -> DataFrame:
    """Every row with its 1-based position in (date, state, file, total) order.

    The global position is computed without a single-partition window: the
    rows are range-sorted (a random tie-breaker spreads fully equal keys over
    partitions; their order among themselves is free), staged, counted per
    partition, and each row adds its partition's offset to its index inside
    the partition. Only one count per partition reaches the driver side of
    the plan, as a broadcast of at most a few thousand rows.
    """
    keys_ = ["disbursement_date", "state", "source_file", GROSS]
    sorted_df = stage(fact.select(*keys_).orderBy(*keys_, F.rand(7)))
    indexed = sorted_df.select(
        *keys_, F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    )
    counts = indexed.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.select(
        "_pid", "_first", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset")
    )
    pos = F.coalesce(F.col("_offset"), F.lit(0)) + (F.col("_mid") - F.col("_first")) + 1
    # One row per partition of the sorted table.
    out = indexed.join(F.broadcast(offsets), "_pid")
    return out.select(pos.cast("bigint").alias("position"), "state", "disbursement_date", "source_file", GROSS)


def state_population_per_capita(fact: DataFrame, population: DataFrame) -> DataFrame:
    """Gross allocation per resident and year; null where the population is unknown or 0."""
    g = fact.groupBy("state", "year").agg(F.count_distinct("disbursement_date").alias("months"), _sum().alias("gross"))
    j = g.join(population.select("state", "year", "population"), ["state", "year"], "left")
    return j.select("state", "year", "months", "gross", "population", _ratio(F.col("gross"), F.col("population")).alias("per_capita"))
