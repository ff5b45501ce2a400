"""File discovery over a listing table of report files.

The listing has one row per file found under the report folders
(``file_id, path, base_dir, year_folder, file_name, size_bytes,
modified_at``). A live folder tree can be turned into the same shape with
``read_report_folder``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import base_name, first_of_month, month_from_filename, month_name

DEFAULT_YEARS = tuple(range(2012, 2027))


def discover_files(report_files: DataFrame, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Workbooks a load opens: ``.xlsx`` (case-sensitive), not ``~$``, ``_`` or
    ``.``-prefixed, non-empty, in a configured year folder at any depth.

    Columns: file_id, path, year, file_name, plus modified_at for later use.
    """
    name = F.col("file_name")
    keep = (
        name.endswith(".xlsx")
        & ~name.startswith("~$")
        & ~name.startswith("_")
        & ~name.startswith(".")
        & (F.col("size_bytes") > 0)
        & F.col("year_folder").isin([int(y) for y in years])
    )
    return report_files.where(keep).select(
        "file_id", "path", F.col("year_folder").alias("year"), "file_name", "modified_at"
    )


def with_calendar(files: DataFrame) -> DataFrame:
    """Add month_number, month_name, disbursement_date and source_file.

    The year is the folder's year, never the one written in the name.
    month_number is 0 when the name carries no month token; the calendar
    columns are then null.
    """
    month = month_from_filename(F.col("file_name"))
    out = files.withColumn("month_number", month)
    has_month = F.col("month_number") != 0
    date = F.when(has_month, first_of_month(F.col("year"), F.col("month_number")))
    return (
        out.withColumn("disbursement_date", date)
        .withColumn("month_name", month_name(F.col("disbursement_date")))
        .withColumn("source_file", base_name(F.col("path")))
    )


def calendar_columns(report_files: DataFrame, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Calendar of every discovered file that names a month."""
    cal = with_calendar(discover_files(report_files, years))
    return cal.where(F.col("month_number") != 0).select(
        "file_id", "year", "month_number", "month_name", "disbursement_date"
    )


def source_lineage(report_files: DataFrame, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    return discover_files(report_files, years).select("file_id", base_name(F.col("path")).alias("source_file"))


def month_numbers(report_files: DataFrame) -> DataFrame:
    return report_files.select("file_id", month_from_filename(F.col("file_name")).alias("month_number"))


def folder_inventory(report_files: DataFrame, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Per base folder and configured year: does the year folder exist, and how
    many workbooks lie directly inside it (lock files excluded; zero-byte and
    hidden names counted, as a plain directory count does).
    """
    direct = F.col("path") == F.concat_ws("/", F.col("base_dir"), F.col("year_folder").cast("string"), F.col("file_name"))
    counted = direct & F.col("file_name").endswith(".xlsx") & ~F.col("file_name").startswith("~$")
    per_folder = report_files.groupBy("base_dir", F.col("year_folder").alias("year")).agg(
        F.count_if(counted).alias("n_files")
    )
    # One row per base folder and configured year, generated from the folder
    # list rather than joined, so the grid is linear in the number of folders.
    year_list = F.array(*[F.lit(int(y)) for y in years])
    grid = report_files.select("base_dir").distinct().select("base_dir", F.explode(year_list).alias("year"))
    return (
        grid.join(per_folder, ["base_dir", "year"], "left")
        .select(
            "base_dir",
            "year",
            F.col("n_files").isNotNull().alias("found"),
            F.coalesce(F.col("n_files"), F.lit(0)).cast("bigint").alias("n_files"),
        )
    )


def _existing_year_folders(spark: SparkSession, base: str, years: Iterable[int]) -> list[str]:
    """Year folders that exist; a missing folder is skipped, not an error."""
    conf = spark._jsc.hadoopConfiguration()
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    out = []
    for y in years:
        hp = hadoop_path(f"{base.rstrip('/')}/{int(y)}")
        if hp.getFileSystem(conf).exists(hp):
            out.append(str(hp))
    return out


def read_report_folder(spark: SparkSession, base: str, years: Iterable[int] = DEFAULT_YEARS) -> tuple[DataFrame, DataFrame]:
    """Listing and workbook bytes of a live folder tree ``{base}/{year}/...``.

    One binary-file scan with recursive lookup serves both: the listing keeps
    the metadata columns, the blobs keep ``content`` only for names a load
    opens, so other files are never read. Returns ``(report_files,
    workbook_blobs)`` shaped like the store tables. Spark's file source skips
    names starting with ``_`` or ``.``; those files never reach the listing.
    """
    base = base.rstrip("/")
    folders = _existing_year_folders(spark, base, years)
    listing_schema = (
        "file_id bigint, path string, base_dir string, year_folder int, file_name string, size_bytes bigint, modified_at timestamp_ntz"
    )
    if not folders:
        empty = spark.createDataFrame([], listing_schema)
        return empty, spark.createDataFrame([], "file_id bigint, content binary")
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folders)
    # Spark reports full addresses; the base may be given with or without its file system.
    root = spark._jvm.org.apache.hadoop.fs.Path(base)
    root = root.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(root).toString()
    below = F.substring(F.col("path"), len(root) + 2, 1 << 20)
    path = F.regexp_replace(F.col("path"), r"^file:/+", "/")
    name = F.substring_index(path, "/", -1)
    files = raw.select(
        F.xxhash64(path).alias("file_id"),
        path.alias("path"),
        F.lit(base).alias("base_dir"),
        F.regexp_extract(below, r"^([0-9]{4})/", 1).cast("int").alias("year_folder"),
        name.alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "content",
    )
    report_files = files.drop("content")
    opened = F.col("file_name").endswith(".xlsx") & ~F.col("file_name").startswith("~$") & (F.col("size_bytes") > 0)
    blobs = files.where(opened).select("file_id", "content")
    return report_files, blobs
