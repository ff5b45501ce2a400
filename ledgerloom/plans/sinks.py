"""Writing the fact table: replace, append, fall back, guard, merge.

A target is a catalogue table's name or the path of a table in any file format
Spark writes. A replacement is written beside its target and takes its place
only when complete, so a failed write leaves the earlier rows whole. The
replaced version stays beside the target, its name ending in ``_replaced_`` and
a number, until its owner removes it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.merge import add_missing_measures, union_by_name
from ..storage import stage_table


def _is_path(target: str) -> bool:
    return "/" in target


def _file_system(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def target_exists(spark: SparkSession, target: str) -> bool:
    if not _is_path(target):
        return spark.catalog.tableExists(target)
    fs, path = _file_system(spark, target)
    return fs.exists(path)


def read_target(spark: SparkSession, target: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    return spark.read.format(fmt).options(**options or {}).load(target) if _is_path(target) else spark.table(target)


def _save(df: DataFrame, target: str, mode: str, fmt: str, options: dict | None, partition_by) -> None:
    if partition_by:
        df = df.hint("rebalance", *partition_by)  # a few files per folder instead of one per task
    w = df.write.format(fmt).options(**options or {}).mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(target) if _is_path(target) else w.saveAsTable(target)


def _rename(spark: SparkSession, old: str, new: str) -> None:
    if not _is_path(old):
        spark.sql(f"ALTER TABLE {old} RENAME TO {new}")
        return
    fs, path = _file_system(spark, old)
    if not fs.rename(path, spark._jvm.org.apache.hadoop.fs.Path(new)):
        raise OSError(f"could not rename {old} to {new}")


def _siblings(spark: SparkSession, target: str) -> list[str]:
    """Names of the tables or folders that begin like ``target``."""
    if not _is_path(target):
        database, _, name = target.rpartition(".")
        return [t.name for t in spark.catalog.listTables(database or None) if t.name.startswith(name)]
    fs, path = _file_system(spark, target)
    found = fs.listStatus(path.getParent()) if fs.exists(path.getParent()) else []
    return [f.getPath().getName() for f in found if f.getPath().getName().startswith(path.getName())]


def _undo_unfinished(spark: SparkSession, target: str) -> None:
    """Put the earlier rows back if a run ended after it moved them away and before the new ones took their place."""
    if target_exists(spark, target):
        return
    names = _siblings(spark, target)
    for old in names:
        if "_replaced_" in old and old.replace("_replaced_", "_new_") in names:
            return _rename(spark, f"{target}_replaced_{old.rpartition('_')[2]}", target)


def _replace(df: DataFrame, target: str, fmt: str, options: dict | None, partition_by) -> None:
    spark, run = df.sparkSession, uuid.uuid4().hex[:12]
    fresh, replaced = f"{target}_new_{run}", f"{target}_replaced_{run}"
    _save(df, fresh, "errorifexists", fmt, options, partition_by)
    had_rows = target_exists(spark, target)
    if had_rows:
        _rename(spark, target, replaced)
    try:
        _rename(spark, fresh, target)
    except Exception:
        if had_rows:
            _rename(spark, replaced, target)
        raise


def write_table(
    df: DataFrame, target: str, mode: str = "overwrite", fmt: str = "parquet", options: dict | None = None, partition_by=None
) -> None:
    """Write ``df`` to ``target``, which is created when missing.

    ``overwrite`` leaves exactly the rows and columns of ``df``; ``append`` adds
    them to the earlier rows. Appended columns are matched by name: a measure
    that one side lacks is 0 there, any other column null. Only new rows are
    written, unless they bring new columns. ``options`` go to the writer as they are.
    """
    spark = df.sparkSession
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    target = target.rstrip("/")
    _undo_unfinished(spark, target)
    if mode == "overwrite" or not target_exists(spark, target):
        return _replace(df, target, fmt, options, partition_by)
    earlier = read_target(spark, target, fmt, options)
    new = add_missing_measures(df, earlier.columns)
    if set(df.columns) <= set(earlier.columns):
        _save(union_by_name([earlier.limit(0), new]), target, "append", fmt, options, partition_by)
    else:
        _replace(union_by_name([add_missing_measures(earlier, df.columns), new]), target, fmt, options, partition_by)


@dataclass
class WriteResult:
    target: str
    rows_written: int


def write_with_fallback(
    df: DataFrame,
    primary: str,
    fallback: str,
    mode: str = "overwrite",
    primary_format: str = "parquet",
    fallback_format: str = "parquet",
) -> WriteResult:
    """Write to ``primary``; on any failure overwrite ``fallback`` with the
    same rows and schema. A failure of the fallback propagates.

    The rows are staged first, so both writes and the count read them from there.
    """
    df = stage_table(df)
    try:
        write_table(df, primary, mode, primary_format)
        used = "primary"
    except Exception:  # any primary failure switches to the fallback target
        write_table(df, fallback, "overwrite", fallback_format)
        used = "fallback"
    return WriteResult(used, df.count())


def guarded_replace(df: DataFrame, target: str, fmt: str = "parquet") -> tuple[str, int]:
    """Replace ``target`` with ``df`` unless ``df`` is empty.

    Returns ``('written', rows)`` or ``('skipped', 0)``; when skipped the
    target is not opened for writing at all. The emptiness check reads one row;
    the row count comes from the footers of the written files.
    """
    if df.isEmpty():
        return "skipped", 0
    write_table(df, target, "overwrite", fmt)
    return "written", read_target(df.sparkSession, target, fmt).count()


def merge_newest(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert keyed by (state, disbursement_date), newest file winning.

    ``new_rows`` carries ``file_id`` and ``modified_at``. For every key in
    the new rows the result holds the one row of the latest file (ties to
    the larger file id), and among repeated rows of that file the one with
    the largest total, then the largest other values; other keys keep all
    history rows. Applying it twice gives the same table.
    """
    cols = [c for c in new_rows.columns if c not in ("file_id", "modified_at")]
    row = F.struct(*cols)
    newest = (
        new_rows.groupBy("state", "disbursement_date")
        .agg(F.max_by(row, F.struct("modified_at", "file_id", "total_gross_amount", row)).alias("_row"))
        .select("_row.*")
    )
    kept = history.join(newest.select("state", "disbursement_date"), ["state", "disbursement_date"], "left_anti")
    return kept.select(*cols).unionByName(newest)


def merge_into(target: str, new_rows: DataFrame) -> None:
    """``merge_newest`` into a Parquet table partitioned by ``disbursement_date``;
    only months that occur in ``new_rows`` are read and rewritten."""
    spark = new_rows.sparkSession
    # Bounded by the calendar.
    months = [r[0] for r in new_rows.select("disbursement_date").distinct().collect()]
    if not months:
        return
    history = spark.read.parquet(target).where(F.col("disbursement_date").isin(months))
    merged = stage_table(merge_newest(history, new_rows))
    merged.hint("rebalance", "disbursement_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("disbursement_date").parquet(target)
