"""Whitening of embeddings: uncorrelated components with unit variance, largest variance first.

Every task reduces its centred vectors to a triangular factor, factors are
merged in two levels, and the singular vectors of the last one are the
components (see ``bidiagonal``). Products of rows are never summed into a
covariance, which would lose half of the digits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.bidiagonal import EPS, right_singular
from ledgerloom.llm.vectors import matrix, of_one_length
from ledgerloom.storage import stage_table

MERGING_TASKS = 16


def _triangular(blocks: Iterator[np.ndarray], width: int) -> np.ndarray:
    """The triangular factor of all blocks on top of each other."""
    r = np.zeros((0, width))
    for block in blocks:
        r = np.linalg.qr(np.concatenate([r, block]), "r")
    return np.concatenate([r, np.zeros((width - len(r), width))])


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 16) -> DataFrame:
    """One row per row of ``rows`` and component: key, component, n, deviation, whitened, explained, identity_error.

    ``vector`` is an array of whole numbers without nulls. The model is fitted to
    each distinct vector once; ``n`` counts these. ``deviation`` is the squared
    distance from their mean times n², exact while it fits 64 bits. ``whitened``
    is the projection on the component over the component's standard deviation,
    ``explained`` the component's share of the variance, and ``identity_error``
    the largest difference between the covariance of the whitened fit list and
    the identity. Components without variance are left out, so equal vectors, or
    none, give no rows. Vectors of another length than the commonest take no
    part; repeated rows and null keys are kept.
    """
    key_type = dict(rows.dtypes)[key]
    output = f"`{key}` {key_type}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    kept, width = of_one_length(rows.select(F.col(key).alias("row_id"), F.col(vector).alias("x")).where(F.size("x") > 0), "x")
    if not width:
        return rows.sparkSession.createDataFrame([], output)
    fit = stage_table(kept.select("x").distinct())
    n, *sums = fit.agg(F.count(F.lit(1)), *[F.sum(F.get("x", F.lit(i))) for i in range(width)]).first()
    sums = np.array(sums, np.int64)

    def scaled(column: pa.Array) -> np.ndarray:
        return n * matrix(column, width) - sums  # n times the centred vector, exact

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = _triangular((scaled(batch.column(0)) / n for batch in batches if len(batch)), width)
        yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()])], names=["r"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = _triangular((np.frombuffer(x).reshape(-1, width) for batch in batches for x in batch.column(0).to_pylist()), width)
        yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()])], names=["r"])

    factors = fit.mapInArrow(reduced, "r binary").repartition(MERGING_TASKS).mapInArrow(merged, "r binary").collect()
    squares, directions = right_singular(_triangular((np.frombuffer(f.r).reshape(-1, width) for f in factors), width))
    found = int((squares[:components] > squares[0] * (width * EPS) ** 2).sum()) if squares[0] else 0
    if not found:
        return rows.sparkSession.createDataFrame([], output)
    variances = squares[:found] / n
    onto = directions[:, :found] / np.sqrt(variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((found, found))
        for batch in batches:
            white = scaled(batch.column(0)) / n @ onto
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], names=["products"])

    covariance = fit.mapInArrow(products, "products array<double>").select(F.posexplode("products")).groupBy("pos").agg(F.sum("col") / n)
    same = lambda at: float(at // found == at % found)
    error = max(abs(value - same(at)) for at, value in covariance.collect())

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off = scaled(batch.column(1))
            white = pa.array(list(off / n @ onto), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((off**2).sum(1)), white], names=["row_id", "deviation", "white"])

    explained = F.array(*[F.lit(float(x)) for x in squares[:found] / squares.sum()])
    each = kept.mapInArrow(projected, f"row_id {key_type}, deviation bigint, white array<double>").select("*", F.posexplode("white"))
    return each.select(
        F.col("row_id").alias(key),
        (F.col("pos") + 1).alias("component"),
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(explained, F.col("pos")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
