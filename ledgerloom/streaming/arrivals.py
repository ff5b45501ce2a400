"""Streams that wait for something: workbooks listed before their bytes, and months an office owes."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.load import FACT_COLUMNS, FACT_SCHEMA, AllocationLoad
from ..sources import listing, workbooks
from ..sources.tables import OPTIONAL_SCHEMAS, ReportStore
from ..storage import stage_table
from .loads import LISTING_SCHEMA, _create_folder, _overwrite, run_available, watch

LISTED = "file_id bigint, path string, year int, file_name string, modified_at timestamp_ntz"
FILED = "base_dir string, month_start date, first_arrival timestamp_ntz, last_arrival timestamp_ntz"


def _stored(store: ReportStore, path: str, schema: str) -> DataFrame:
    _create_folder(store.spark, path)
    return store.spark.read.schema(f"{schema}, batch int").parquet(path)


def _add(rows: DataFrame, path: str, epoch: int) -> None:
    """What a batch brings, in the place of what the same batch brought before a restart."""
    _overwrite(rows.withColumn("batch", F.lit(epoch)), path, ["batch"])


def load_on_delivery(
    store: ReportStore, listings: str, contents: str, out: str, years: Iterable[int] = listing.DEFAULT_YEARS, max_files_per_trigger: int | None = None
) -> None:
    """Load each workbook in the batch that completes it, whether its listing or its bytes come last.

    ``listings`` and ``contents`` are read as one stream. Under ``out``: ``listed``
    files, ``arrived`` rows of decoded bytes, ``loaded`` file ids, and the ``fact`` table,
    each by batch. Decoded rows are kept, so bytes are read once.
    """
    years = tuple(years)
    files = watch(store.spark, listings, LISTING_SCHEMA, max_files_per_trigger)
    blobs = watch(store.spark, contents, "file_id bigint, content binary", max_files_per_trigger)
    events = files.withColumn("is_listing", F.lit(True)).unionByName(blobs.withColumn("is_listing", F.lit(False)), allowMissingColumns=True)

    def handle(batch: DataFrame, epoch: int) -> None:
        new = stage_table(listing.discover_files(batch.where("is_listing"), years).dropDuplicates(["file_id"]))
        bytes_in = workbooks.staged_decode(batch.where("NOT is_listing"))
        _add(new, f"{out}/listed", epoch)
        _add(bytes_in, f"{out}/arrived", epoch)

        listed = _stored(store, f"{out}/listed", LISTED).drop("batch")
        arrived = _stored(store, f"{out}/arrived", workbooks.DECODED_SCHEMA).drop("batch")
        loaded = _stored(store, f"{out}/loaded", "file_id bigint").where(F.col("batch") != epoch)
        # Only files that this batch lists or brings bytes of can have become complete.
        touched = new.unionByName(listed.join(bytes_in.select("file_id").distinct(), "file_id", "left_semi")).dropDuplicates(["file_id"])
        has_content = arrived.select("file_id").union(store.sheet_rows.select("file_id"))
        ready = touched.join(loaded.select("file_id"), "file_id", "left_anti").join(has_content, "file_id", "left_semi")
        ready = stage_table(ready)

        rows = workbooks.workbook_content(store.sheet_rows, arrived.select("file_id").distinct(), arrived)
        frames = {"sheet_rows": rows, "workbook_blobs": store.spark.createDataFrame([], OPTIONAL_SCHEMAS["workbook_blobs"])}
        load = AllocationLoad(replace(store, frames=store.frames | frames), years, files_override=ready, use_blobs=False)
        _add(load.fact, f"{out}/fact", epoch)
        _add(ready.select("file_id"), f"{out}/loaded", epoch)

    run_available(events, f"{out}/_progress", handle)


def undelivered(store: ReportStore, out: str) -> DataFrame:
    """Listed workbooks of which neither bytes nor decoded rows have come so far."""
    listed = _stored(store, f"{out}/listed", LISTED).dropDuplicates(["file_id"])
    came = _stored(store, f"{out}/arrived", workbooks.DECODED_SCHEMA).select("file_id").union(store.sheet_rows.select("file_id"))
    return listed.join(came, "file_id", "left_anti").select("file_id", "path", "modified_at")


def watch_offices(
    store: ReportStore, listings: str, out: str, years: Iterable[int] = listing.DEFAULT_YEARS, days: int = 60, max_files_per_trigger: int | None = None
) -> None:
    """Keep when each office filed each month, and warn once of every month that becomes overdue.

    Under ``out``: ``filed``, the first and last arrivals of each batch, and
    ``warnings``, the months that a batch found overdue and none before it had.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        offices = batch.select("file_id", "base_dir").dropDuplicates(["file_id"])
        dated = listing.with_calendar(listing.discover_files(batch, years)).where(F.col("month_number") != 0)
        filed = dated.join(offices, "file_id").groupBy("base_dir", F.col("disbursement_date").alias("month_start"))
        _add(filed.agg(F.min("modified_at").alias("first_arrival"), F.max("modified_at").alias("last_arrival")), f"{out}/filed", epoch)
        warned = _stored(store, f"{out}/warnings", "base_dir string, month_start date, due_at timestamp_ntz").where(F.col("batch") != epoch)
        due = overdue(_stored(store, f"{out}/filed", FILED), days).drop("arrived_at")
        _add(stage_table(due.join(warned, ["base_dir", "month_start"], "left_anti")), f"{out}/warnings", epoch)

    run_available(watch(store.spark, listings, LISTING_SCHEMA, max_files_per_trigger), f"{out}/_progress", handle)


def overdue(filed: DataFrame, days: int = 60) -> DataFrame:
    """Months that an office hadn't filed ``days`` days after their end, and when it did after all.

    ``filed`` has first and last arrivals per office and month, in one or several
    rows each. An office owes every month from the earliest one it filed that was
    due before the latest arrival of any office.
    """
    months = filed.groupBy("base_dir", "month_start").agg(F.min("first_arrival").alias("arrived_at"))
    clock = filed.agg(F.max("last_arrival")).first()[0]
    due_at = F.date_add(F.add_months("month_start", 1), days).cast("timestamp_ntz")
    now = F.lit(clock).cast("timestamp_ntz")
    since = months.groupBy("base_dir").agg(F.min("month_start").alias("since")).where(F.col("since") <= now.cast("date"))
    owed = since.select("base_dir", F.explode(F.sequence("since", now.cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    owed = owed.withColumn("due_at", due_at).where(F.col("due_at") < now)
    found = owed.join(months, ["base_dir", "month_start"], "left")
    return found.where(F.col("arrived_at").isNull() | (F.col("arrived_at") > F.col("due_at"))).select("base_dir", "month_start", "due_at", "arrived_at")


def read_filed(store: ReportStore, out: str) -> DataFrame:
    """Arrivals per office and month, as ``watch_offices`` has kept them so far."""
    return _stored(store, f"{out}/filed", FILED)


def read_delivered(store: ReportStore, out: str) -> DataFrame:
    """The fact table that ``load_on_delivery`` has written so far."""
    return _stored(store, f"{out}/fact", FACT_SCHEMA).select(*FACT_COLUMNS)
