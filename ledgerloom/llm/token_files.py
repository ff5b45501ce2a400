"""Token files: ids of a corpus in document order, packed into 64-bit words.

Simple-8b coding: the top four bits of a word select how many ids it holds
and how wide they are, the other sixty hold them. Ids that need more than
sixty bits follow an escape word as they are; their own top bits are never
zero and an escape's are, so a decoder can tell all words apart at once and
unpack each kind with array operations.

A file holds blocks of whole documents. Each block carries its documents'
keys and lengths and the position of its first id in the file, so a reader can
start at any block. The container is Parquet with one row per block: it is
written and committed by Spark on any storage, and readers may skip blocks by
key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.llm.text import whole_text
from ledgerloom.llm.tokens import text_ids

ESCAPE = 0
# Selectors 1 to 14: ids per word and bits per id.
PACKINGS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
BLOCK_IDS = 1 << 16


def pack(values: np.ndarray) -> np.ndarray:
    """The 64-bit words that hold ``values`` (unsigned); each word takes as many as fit."""
    values = values.astype(np.uint64)
    n = len(values)
    if not n:
        return np.empty(0, np.uint64)
    bits = np.frexp(values.astype(np.float64))[1].astype(np.uint64)
    bits -= (bits > 0) & (values >> (bits - (bits > 0)) == 0)  # large values may have been rounded up
    # The widest of the next 1, 2, 4, ... values; past the end all fits.
    widest = {1: np.concatenate([bits.astype(np.uint8), np.zeros(60, np.uint8)])}
    for reach in (1, 2, 4, 8, 16):
        widest[2 * reach] = np.maximum(widest[reach][:-reach], widest[reach][reach:])
    selector = np.zeros(n, np.uint8)
    for k, (count, width) in reversed([*enumerate(PACKINGS, 1)]):
        reach = 1 << (count.bit_length() - 1)
        selector[np.maximum(widest[reach][:n], widest[reach][count - reach :][:n]) <= width] = k
    steps = np.array([1, *(count for count, _ in PACKINGS)])[selector].tolist()
    starts, i = [], 0
    while i < n:
        starts.append(i)
        i += steps[i]
    starts = np.array(starts)
    chosen = selector[starts]
    place = np.arange(len(starts)) + np.cumsum(chosen == ESCAPE) - (chosen == ESCAPE)
    out = np.zeros(len(starts) + int((chosen == ESCAPE).sum()), np.uint64)
    out[place[chosen == ESCAPE] + 1] = values[starts[chosen == ESCAPE]]
    padded = np.concatenate([values, np.zeros(60, np.uint64)])
    for k, (count, width) in enumerate(PACKINGS, 1):
        own = chosen == k
        if own.any():
            parts = padded[starts[own][:, None] + np.arange(count)] << (np.arange(count, dtype=np.uint64) * np.uint64(width))
            out[place[own]] = np.bitwise_or.reduce(parts, axis=1) | np.uint64(k << 60)
    return out


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` values that ``words`` hold."""
    selector = (words >> np.uint64(60)).astype(np.uint8)
    raw = np.concatenate([[False], selector[:-1] == ESCAPE])[: len(words)]
    selector[raw] = 15
    held = np.array([0, *(count for count, _ in PACKINGS), 1])[selector]
    starts = np.cumsum(held) - held
    out = np.zeros(int(held.sum()), np.uint64)
    out[starts[raw]] = words[raw]
    for k, (count, width) in enumerate(PACKINGS, 1):
        own = selector == k
        if own.any():
            parts = words[own][:, None] >> (np.arange(count, dtype=np.uint64) * np.uint64(width))
            out[starts[own][:, None] + np.arange(count)] = parts & np.uint64((1 << width) - 1)
    return out[:n]


def write(docs: DataFrame, path: str, vocabulary: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all texts to ``path`` in ascending key order, each text closed by ``end_id``.

    A null or empty text is its end id alone. Rows with equal keys all stay,
    in no fixed order among themselves; null keys come first.
    """
    key_type = dict(docs.dtypes)[key]
    rows = docs.select(F.col(key).alias("row_id"), whole_text(F.col(text)).alias("body"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, first = TaskContext.get().partitionId(), 0, 0

        def block(keys: list, ids: list[np.ndarray]) -> pa.RecordBatch:
            lengths = [len(x) for x in ids]
            row = {"part": part, "block": number, "first": first, "keys": keys, "lengths": lengths, "words": pack(np.concatenate(ids)).astype("<u8").tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        keys, ids, held = [], [], 0
        for batch in batches:
            schema = pa.schema(
                [("part", pa.int32()), ("block", pa.int64()), ("first", pa.int64()), ("keys", pa.list_(batch.schema.field(0).type)), ("lengths", pa.list_(pa.int64())), ("words", pa.binary())]
            )
            for row_id, found in zip(batch.column(0).to_pylist(), text_ids(vocabulary, batch.column(1))):
                keys.append(row_id)
                ids.append(np.append(found, np.uint32(end_id)))
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    yield block(keys, ids)
                    number, first = number + 1, first + held
                    keys, ids, held = [], [], 0
        if keys:
            yield block(keys, ids)

    ordered = rows.repartitionByRange(parts, "row_id").sortWithinPartitions("row_id")
    ordered.mapInArrow(blocks, f"part int, block bigint, first bigint, keys array<{key_type}>, lengths array<bigint>, words binary").write.option(
        "compression", "zstd"
    ).parquet(path)


def read(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per document of the files at ``path``: key, start, n_tokens and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(path)
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x)).alias("held"))
    earlier = F.sum("held").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = sizes.select("part", F.coalesce(earlier, F.lit(0)).alias("base"))  # one row per file
    key_type = files.schema["keys"].dataType.elementType.simpleString()

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                start, keys, lengths, words = (batch.column(k)[row] for k in range(4))
                lengths = lengths.values.to_numpy()
                ends = np.concatenate([[0], np.cumsum(lengths)])
                data = unpack(np.frombuffer(words.as_buffer(), "<u8"), int(ends[-1])).astype("<u4").tobytes()
                ids = pa.array([data[4 * a : 4 * b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([keys.values, pa.array(start.as_py() + ends[:-1]), pa.array(lengths), ids], names=[key, "start", "n_tokens", "ids"])

    blocks = files.join(F.broadcast(bases), "part").select(F.col("base") + F.col("first"), "keys", "lengths", "words")
    return blocks.mapInArrow(unpacked, f"`{key}` {key_type}, start bigint, n_tokens bigint, ids binary")
