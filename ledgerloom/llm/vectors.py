"""Embedding columns as number matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there and has entries, all of them finite."""
    bound = F.lit(float("inf"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < bound))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def in_steps(vector: Column, steps: int, offset: int = 0) -> Column:
    """Entries as whole numbers of 1/``steps``, rounded down, plus ``offset``; null for vectors that aren't usable.

    Entries beyond 2^50 steps count as that many.
    """
    bound = float(1 << 50)
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * steps, F.lit(bound)), F.lit(-bound))).cast("bigint") + offset
    return F.when(usable(vector), F.transform(vector, whole))


def of_one_length(rows: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """Rows whose vector has the commonest length (of several, the largest), and that length; 0 without rows."""
    lengths = rows.groupBy(F.size(vector).alias("length")).count()
    common = lengths.agg(F.max_by("length", F.struct("count", "length"))).first()[0] or 0
    return rows.where(F.size(vector) == common), common


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column without nulls as a matrix with a row per list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)
