"""Joins against small dimension tables.

A dimension is broadcast only while Spark's own size estimate of it stays
under a bound in bytes; a larger one is joined the ordinary way, so a
broadcast never grows with the data. Tables with one row per workbook take no
hint at all: they are staged or read as Parquet, and Spark decides from their
measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Estimated size up to which a dimension may be broadcast to every task.
MAX_BROADCAST_BYTES = 32 << 20


def bounded_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` if its estimated size is at most ``max_bytes``, else ``df``.

    The estimate comes from the sizes of the files read, so checking it runs no job.
    """
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(df) if int(size) <= max_bytes else df
