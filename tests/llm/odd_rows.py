"""Small document tables with the oddities every corpus operator must take.

All texts are made up for the tests.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """One document per text, ids from 0."""
    return spark.createDataFrame([(i, t, "en", "web", None) for i, t in enumerate(texts)], SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in every column, repeated rows, empty and long texts, and clashing column names."""
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "web", 0),
        (3, "  \t\n ", "en", None, 5),
        (4, "plain words here " * 40, None, "web", 680),
        (4, "plain words here " * 40, None, "web", 680),
        (5, "x" * 200_000, "en", "web", 200_000),
        (6, "one two three four five " * 8_000, "en", "web", None),
        (7, "ünï çødé 漢字 🙂 é   end", "de", "web", 20),
        (None, "a row without an id", "en", "web", 19),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    clashing = ["row_id", "digest", "kept", "shard", "count", "words", "start", "length", "id", "size", "block", "component_id", "language", "dropped_key"]
    return docs.selectExpr("*", *[f"'other' AS {name}" for name in clashing])


def empty_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)


@contextmanager
def fewer_cores(spark: SparkSession) -> Iterator[None]:
    """Spark deals files out to tasks as after the loss of most executors."""
    name = "spark.sql.leafNodeDefaultParallelism"
    spark.conf.set(name, "1")
    try:
        yield
    finally:
        spark.conf.unset(name)


def in_many_parts(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """``docs`` stored so that their tasks depend on the number of cores."""
    docs.repartition(12).write.parquet(path)
    return spark.read.parquet(path)
