"""Best-fit packing of documents into sequences of several permitted lengths.

All permitted lengths are weighed together: a new bin is opened for the
largest piece left, every length that holds it is filled by best fit (the
largest remaining piece that still fits comes next), and the one that costs
least per token wins. It is then downsized to the shortest permitted length
that holds its contents.

Pieces of equal length are interchangeable, so the plan needs only how many
there are of each length: at most as many numbers as the longest sequence has
tokens, whatever the size of the corpus. A filling is repeated for as long as
its pieces last, and every document finds its bin by its rank among the pieces
of its length.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.storage import stage_table

SEQUENCE_COST = 64  # what one more sequence costs besides its length, in tokens


def fill(lengths: list[int], left: dict[int, int], capacity: int) -> list[tuple[int, int]]:
    """(length, count) of the pieces that best fit puts into one bin; ``lengths`` are those left, ascending."""
    contents, gap, at = [], capacity, len(lengths)
    while at:
        at = bisect_right(lengths, gap, 0, at)
        if at:
            length = lengths[at - 1]
            count = min(gap // length, left[length])
            contents.append((length, count))
            gap -= length * count
            at -= 1
    return contents


def plan(left: dict[int, int], capacities: list[int]) -> list[tuple[int, int, int, int, int, int, int]]:
    """Where pieces go, by length and rank, in ascending order.

    Each row: length, first rank, first bin, pieces of this length in each of
    its bins, position of the first of them, capacity, and number of pieces.
    """
    left, lengths, used = dict(left), sorted(left), dict.fromkeys(left, 0)
    rows, next_bin = [], 0
    while lengths:
        best = None
        for capacity in capacities:
            if capacity >= lengths[-1]:
                contents = fill(lengths, left, capacity)
                held = sum(length * count for length, count in contents)
                size = min(c for c in capacities if c >= held)
                cost = (size + SEQUENCE_COST) / held
                if best is None or cost < best[0]:
                    best = cost, size, contents
        _, size, contents = best
        times = min(left[length] // count for length, count in contents)
        at = 0
        for length, count in contents:
            rows.append((length, used[length], next_bin, count, at, size, times * count))
            at += length * count
            used[length] += times * count
            left[length] -= times * count
            if not left[length]:
                lengths.remove(length)
        next_bin += times
    return sorted(rows)


def pack(lengths: DataFrame, capacities: list[int], key: str = "doc_id", length: str = "n_tokens", block_rows: int = 100_000) -> DataFrame:
    """One row per piece: key, piece, n_tokens, bin_id, capacity and start in the bin.

    A document longer than the largest capacity is cut into pieces of that
    size, numbered from 0. Null, zero and negative lengths count as one token,
    so every row gets a place. Repeated rows are packed one by one. The bins'
    ids run from 0 without gaps.
    """
    capacities, most = sorted(capacities), max(capacities)
    key_type = dict(lengths.dtypes)[key]
    size = F.greatest(F.coalesce(F.col(length).cast("bigint"), F.lit(1)), F.lit(1))
    rows = lengths.select(F.col(key).alias("row_id"), size.alias("whole"))
    cut = rows.select("row_id", "whole", F.explode(F.sequence(F.lit(0), F.floor((F.col("whole") - 1) / most))).alias("piece"))
    pieces = stage_table(cut.select("row_id", "piece", F.least(F.col("whole") - F.col("piece") * most, F.lit(most)).cast("int").alias("n")))

    # A common length may hold most rows: ranks are counted in blocks of it.
    blocks = F.lit(pieces.count() // block_rows + 1)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("row_id", "piece"), blocks))
    counts = dealt.groupBy("n", "part").count()
    histogram = {r["n"]: r["count"] for r in counts.groupBy("n").agg(F.sum("count").alias("count")).collect()}
    earlier = F.sum("count").over(Window.partitionBy("n").orderBy("part")) - F.col("count")
    offsets = counts.select("n", "part", earlier.alias("offset"))
    within = F.row_number().over(Window.partitionBy("n", "part").orderBy("row_id", "piece"))
    ranked = dealt.withColumn("within", within).join(offsets, ["n", "part"]).select("row_id", "piece", "n", (F.col("offset") + F.col("within") - 1).alias("rank"))

    table = np.array(plan(histogram, capacities), np.int64).reshape(-1, 7)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = np.searchsorted(table[:, 0], np.arange(most + 2))  # where the rows of each length begin
        for batch in batches:
            n, rank = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            row = np.empty(len(n), np.int64)
            for length in np.unique(n):
                own, first = n == length, starts[length]
                row[own] = first + np.searchsorted(table[first : starts[length + 1], 1], rank[own], "right") - 1
            _, since, first_bin, count, at, capacity, _ = table[row].T
            turn = rank - since
            found = [first_bin + turn // count, capacity.astype(np.int32), (at + turn % count * n).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *map(pa.array, found)], names=[key, "piece", "n_tokens", "bin_id", "capacity", "start"])

    return ranked.mapInArrow(placed, f"`{key}` {key_type}, piece bigint, n_tokens int, bin_id bigint, capacity int, start int")
