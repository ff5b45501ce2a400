"""Text rules the corpus operators share.

Words are runs of characters other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return). A null text counts as an
empty one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.operators.dims import bounded_broadcast
from ledgerloom.storage import stage_table

ROW_BITS = 40  # of a row's number are its place in the file
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def whole_text(column: Column) -> Column:
    """The text, or an empty one for null."""
    return F.coalesce(column.cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text as an array; empty for a text without words."""
    inner = F.btrim(text, F.lit(SPACES))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACE_RUN))


def numbered(docs: DataFrame, name: str = "row") -> DataFrame:
    """``docs`` with a number under ``name`` that no two rows share and that every read of stored tables gives alike.

    It consists of the row's place in its file and the file's place among all
    files, so it doesn't depend on how Spark deals the files out to tasks. Tables
    that aren't read from files must give the same rows in the same order and
    partitions each time.
    """
    try:
        stored = docs.select("*", F.xxhash64("_metadata.file_path").alias("in_file"), F.col("_metadata.row_index").alias("at_row"))
    except AnalysisException:
        return docs.withColumn(name, F.monotonically_increasing_id())
    nth = F.row_number().over(Window.orderBy("file")).cast("bigint")
    files = stage_table(stored.select(F.col("in_file").alias("file")).distinct().select("file", nth.alias("nth")))
    number = F.shiftleft("nth", ROW_BITS) + F.col("at_row")
    return stored.join(bounded_broadcast(files), F.col("in_file") == F.col("file")).select(*[stored[c] for c in docs.columns], number.alias(name))


def with_places(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``row_number``, see ``numbered``, and ``row_place``, a key that no two rows share; rows without a ``key`` come last in its order."""
    rows = numbered(docs, "row_number")
    return rows.withColumn("row_place", F.struct(F.col(key).isNull().alias("missing"), F.col(key).alias("key"), F.col("row_number").alias("at")))


def without(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Rows of ``docs``, which has places, that the one-column table ``places`` doesn't name; the places are left out.

    A staged ``places`` table has a known size: it is broadcast when small and
    joined by a shuffle when not.
    """
    dropped = places.select(F.col(places.columns[0])["at"].alias("dropped_at"))
    return docs.join(dropped, docs["row_number"] == dropped["dropped_at"], "left_anti").drop("row_place", "row_number")
