"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

The ring is a fixed number of cells. Every shard owns some cells through its
virtual nodes, and a document's hash names its cell. Walking clockwise from a
cell gives the order in which its documents try the shards; a full shard
passes what it cannot take on to the next one. Capacities add up to the
number of documents, so counts differ by at most one.

Only the number of documents per cell reaches the driver: ``cells`` numbers,
whatever the size of the corpus. From them follow ranges of ranks within each
cell that go to one shard, and each document finds its range by its rank.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.llm.text import whole_text
from ledgerloom.storage import stage_table


def clockwise(shards: int, cells: int, virtual_nodes: int) -> list[list[int]]:
    """For each cell, all shards in the order a clockwise walk meets them."""
    owner: dict[int, int] = {}
    for node in range(virtual_nodes):
        for shard in range(shards):
            at = zlib.crc32(f"{shard}/{node}".encode()) % cells
            while at in owner:  # two nodes never share a cell
                at = (at + 1) % cells
            owner[at] = shard
    order: list[int] = []  # nearest first, seen from the cell after the current one
    walks: list[list[int]] = [[]] * cells
    for at in [*range(cells - 1, -1, -1)] * 2:
        if at in owner:
            order = [owner[at], *(s for s in order if s != owner[at])]
        walks[at] = order
    return walks


def ranges(counts: dict[int, int], shards: int, walks: list[list[int]]) -> dict[int, list[dict]]:
    """For each cell, ranges of ranks (``upto``, exclusive) with their shard and first slot."""
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    left, placed = dict(counts), {cell: [] for cell in counts}
    for step in range(shards):  # each cell tries its nearest shard, then the next, ...
        for cell in sorted(c for c, n in left.items() if n):
            shard = walks[cell][step]
            if take := min(left[cell], room[shard] - filled[shard]):
                start = counts[cell] - left[cell]
                placed[cell].append({"upto": start + take, "shard": shard, "shift": filled[shard] - start})
                filled[shard] += take
                left[cell] -= take
    return placed


def assign(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", cells: int = 4096, virtual_nodes: int = 64) -> DataFrame:
    """One row per row of ``docs``: key, size, text_crc32, shard and slot.

    ``size`` is the text's UTF-8 length plus one (null: an empty text). Slots
    number the documents of a shard without gaps from 0. Row counts of any two
    shards differ by at most one. Repeated rows are placed one by one; null
    keys hash like any value.
    """
    if cells < shards * virtual_nodes:
        raise ValueError("the ring needs a cell for every virtual node")
    body = whole_text(F.col(text))
    rows = docs.select(
        F.col(key).alias("row_id"),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.pmod(F.xxhash64(F.col(key)), F.lit(cells)).cast("int").alias("cell"),
    )
    rows = stage_table(rows)
    counts = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}
    placed = ranges(counts, shards, clockwise(shards, cells, virtual_nodes))
    plan = docs.sparkSession.range(1).select(
        F.inline(
            F.from_json(
                F.lit(json.dumps([{"cell": cell, "ranges": found} for cell, found in placed.items()])),
                "array<struct<cell: int, ranges: array<struct<upto: bigint, shard: int, shift: bigint>>>>",
            )
        )
    )
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("row_id", "text_crc32", "size")) - 1
    found = rows.withColumn("rank", rank.cast("long")).join(F.broadcast(plan), "cell")
    mine = found.withColumn("mine", F.filter("ranges", lambda r: F.col("rank") < r["upto"])[0])
    return mine.select(
        F.col("row_id").alias(key), "size", "text_crc32", F.col("mine.shard").alias("shard"), (F.col("rank") + F.col("mine.shift")).alias("slot")
    )
