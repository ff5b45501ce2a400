"""Header resolution: drifting sheet headers to canonical column names.

Each file's surviving headers are matched against the ordered alias table
(``entry_idx, source_header, target_column``):

1. per alias, in entry order, a header equal to ``source_header`` wins;
2. failing that, the leftmost header where either lower-cased text
   contains the other;
3. when several aliases choose one header, the highest entry wins and the
   others get no second choice;
4. a header no alias chose but already equal to a target name keeps it.

The alias table is tiny and broadcast after a size check; the match is a
broadcast nested-loop join streamed over the headers, linear in their
number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import cell_or_null
from .dims import bounded_broadcast

# Canonical columns of an income row, in the order the fact table lists them.
CANONICAL_COLUMNS = (
    "state",
    "lg_count",
    "statutory_allocation",
    "oil_derivation",
    "exchange_gain_difference",
    "total_ecology_fund",
    "gross_vat_allocation",
    "others_income",
    "total_gross_amount",
)
NUMERIC_COLUMNS = CANONICAL_COLUMNS[1:]
AMOUNT_COLUMNS = CANONICAL_COLUMNS[2:]


def resolve_headers(headers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map surviving headers ``(file_id, pos, header)`` to column names.

    Returns ``(file_id, pos, header, column, rule)``, one row per chosen or
    kept header; ``rule`` is ``'alias'`` or ``'kept'``.
    """
    a = bounded_broadcast(aliases.select("entry_idx", "source_header", "target_column"))
    h_low = F.lower(F.col("header"))
    s_low = F.lower(F.col("source_header"))
    exact = F.col("header") == F.col("source_header")
    matches = headers.join(a, exact | h_low.contains(s_low) | s_low.contains(h_low), "inner")
    # Per (file, alias): an exact header first, then the leftmost one.
    picks = matches.groupBy("file_id", "entry_idx").agg(
        F.coalesce(F.min(F.when(exact, F.col("pos"))), F.min("pos")).alias("pos")
    )
    # Per (file, header): the highest entry among the aliases that picked it.
    winners = picks.groupBy("file_id", "pos").agg(F.max("entry_idx").alias("entry_idx"))
    chosen = winners.join(a.select("entry_idx", F.col("target_column").alias("_alias_col")), "entry_idx").drop("entry_idx")
    # One pass over the headers settles both rules: an alias choice, else a
    # header that already carries a target name keeps it.
    targets = bounded_broadcast(aliases.select(F.col("target_column").alias("_target")).distinct())
    j = headers.join(chosen, ["file_id", "pos"], "left").join(targets, F.col("header") == F.col("_target"), "left")
    column = F.coalesce(F.col("_alias_col"), F.col("_target"))
    rule = F.when(F.col("_alias_col").isNotNull(), F.lit("alias")).otherwise(F.lit("kept"))
    return j.where(column.isNotNull()).select("file_id", "pos", "header", column.alias("column"), rule.alias("rule"))


def column_positions(resolved: DataFrame) -> DataFrame:
    """One row per file: the position of each canonical column, null if absent.

    When two headers end with one name, the alias choice beats a kept name,
    then the leftmost position wins.
    """
    order = Window.partitionBy("file_id", "column").orderBy(F.col("rule").asc(), F.col("pos").asc())
    single = resolved.withColumn("_n", F.row_number().over(order)).where(F.col("_n") == 1)
    return single.groupBy("file_id").agg(
        *[F.min(F.when(F.col("column") == c, F.col("pos"))).alias(f"pos_{c}") for c in CANONICAL_COLUMNS]
    )


def project_canonical(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Raw cell text under each canonical column, null when absent or empty.

    ``rows`` are the non-empty data rows ``(file_id, row_idx, cells)``; rows
    of files without any resolved column are kept with every column null.
    The raw ``cells``, a ``present`` flag per numeric column and
    ``has_state`` ride along for the key filter and the audits.
    """
    joined = rows.join(positions, "file_id", "left")
    cols = [cell_or_null(F.get(F.col("cells"), F.col(f"pos_{c}"))).alias(c) for c in CANONICAL_COLUMNS]
    present = F.array(*[F.col(f"pos_{c}").isNotNull() for c in NUMERIC_COLUMNS]).alias("present")
    has_state = F.col("pos_state").isNotNull().alias("has_state")
    return joined.select("file_id", "row_idx", *cols, "cells", present, has_state)
