"""Removal of long strings that already occur earlier in the corpus, through sorted suffixes.

All texts together are far too long for one suffix array, so they are dealt out
such that equal strings still meet: each string of ``length`` bytes belongs to
the smallest hash among its k-grams, its anchor, and neighbouring strings with
the same anchor form a fragment. Equal fragments need no sorting, the first
stays and the others are repeats. Of fragments that share an anchor but differ,
as at the edges of a copied passage, the suffixes are sorted in shards; strings
that share their first ``length`` bytes are then neighbours.

A passage that much of the corpus quotes gives its anchor more such fragments
than a shard can hold. These are cut further, into their single strings, which
are equal or not and again need no sorting of suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.shingles import mixed
from ledgerloom.llm.suffixes import suffix_order
from ledgerloom.llm.text import whole_text
from ledgerloom.storage import stage_table

SLICE_BYTES = 1 << 19
SHARD_BYTES = 1 << 22
CROWD = 1 << 14  # fragments of one anchor from which on they are cut into strings
PIECES = 1 << 12
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse for 64-bit products


def _rolling(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``sums`` and ``undo``: ``(sums[b] - sums[a]) * undo[a]`` depends on the bytes from a to b only."""
    n = len(data)
    powers = np.cumprod(np.full(n + 1, BASE, np.uint64))
    undo = np.cumprod(np.full(n + 1, np.uint64(pow(BASE, -1, 1 << 64))))
    return np.concatenate([[np.uint64(0)], np.cumsum(mixed(data.astype(np.uint64) + np.uint64(1)) * powers[:n])]), undo


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of each string of ``length`` bytes in ``data``."""
    sums, undo = _rolling(data)
    return mixed((sums[length:] - sums[:-length]) * undo[:-length]).view(np.int64)


def fragments(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Fragments of texts that lie one after the other in ``data``: text, start in it, strings, anchor and content."""
    gram = max(length // 3, 1)
    window, n = length - gram + 1, len(data)
    sums, undo = _rolling(data)
    grams = mixed((sums[gram:] - sums[: n + 1 - gram]) * undo[: n + 1 - gram])

    bits = np.uint64(n.bit_length())
    low = ((grams >> bits) << bits) | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while 2 * reach <= window:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if window > reach:
        low = np.minimum(low[: len(low) - (window - reach)], low[window - reach :])
    chosen = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)

    begins = np.concatenate([[0], ends[:-1]])
    text = np.searchsorted(ends, np.arange(len(chosen)), "right")
    inside = np.arange(len(chosen)) + length <= ends[text]
    new = inside & np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])])
    start = np.flatnonzero(new)
    count = np.add.reduceat(inside, start) if len(start) else start
    upto = start + count - 1 + length
    content = mixed(mixed((sums[upto] - sums[start]) * undo[start]) + count.astype(np.uint64))
    return text[start], start - begins[text[start]], count, grams[chosen[start]].view(np.int64), content.view(np.int64)


def repeated_runs(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings of ``length`` bytes in ``pieces`` that also start earlier in them: piece, first start and count of each run."""
    text = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int16) + 1
    ends = np.cumsum([len(p) for p in pieces])
    text = np.insert(text, ends, 0)
    ends += np.arange(len(pieces))  # now the places of the zeros
    order, common = suffix_order(text)
    group = np.cumsum(common < length)
    by_group = np.lexsort((order, group))
    later = np.sort(order[by_group][1:][group[by_group][1:] == group[by_group][:-1]])
    piece = np.searchsorted(ends, later)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(later) != 1) | (np.diff(piece) != 0)])) if len(later) else later
    first = np.concatenate([[0], ends[:-1] + 1])
    return piece[new], later[new] - first[piece[new]], np.diff(np.append(new, len(later)))


def without_repeats(docs: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, n_bytes, n_removed, n_spans and ``kept``, the bytes that stay.

    Texts are UTF-8 bytes, null an empty text. A byte goes if a string of
    ``length`` bytes covers it that also starts earlier: in a row with a smaller
    key (null first), or before in the same text. Spans are maximal removed
    runs. Rows repeated with the same key and text count as one row.
    """
    key_type = dict(docs.dtypes)[key]
    body = whole_text(F.col(text)).cast("binary")
    rows = docs.select(F.col(key).alias("row_id"), F.crc32(body).alias("tag"), body.alias("body"))
    place = f"row_id {key_type}, tag bigint, start int, count int"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(x.as_buffer()) if x.as_buffer() else 0 for x in batch.column(2)], np.int64)
            upto, at = np.cumsum(sizes), 0
            while at < len(batch):
                end = max(at + 1, int(np.searchsorted(upto, upto[at] - sizes[at] + SLICE_BYTES, "right")))
                data = np.frombuffer(b"".join(batch.column(2)[at:end].to_pylist()), np.uint8)
                if len(data) >= length:
                    doc, start, count, anchor, content = fragments(data, np.cumsum(sizes[at:end]), length)
                    own = [c.take(pa.array(doc + at)) for c in batch.columns[:2]]
                    columns = [*own, pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(anchor), pa.array(content)]
                    yield pa.RecordBatch.from_arrays(columns, names=["row_id", "tag", "start", "count", "anchor", "content"])
                at = end

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Copies of a fragment without their anchor; firsts that have the anchor of another first with it."""
        last, waiting, waiting_shared = None, None, False
        names = ["row_id", "tag", "start", "count", "anchor"]

        def out(part: pa.RecordBatch, anchored: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*part.columns[:4], part.column(4) if anchored else pa.nulls(len(part), pa.int64())], names=names)

        for batch in batches:
            anchor, content = batch.column(4).to_numpy(), batch.column(5).to_numpy()
            new = np.concatenate([[last != (anchor[0], content[0])], (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])])
            last = anchor[-1], content[-1]
            yield out(batch.filter(pa.array(~new)), False)
            firsts = batch.filter(pa.array(new))
            if not len(firsts):
                continue
            anchor = anchor[new]
            same = anchor[1:] == anchor[:-1]
            joins = waiting is not None and waiting.column(4)[0].as_py() == anchor[0]
            if waiting is not None and (joins or waiting_shared):
                yield out(waiting, True)
            shared = np.concatenate([[joins], same]) | np.concatenate([same, [False]])
            yield out(firsts[:-1].filter(pa.array(shared[:-1])), True)
            waiting, waiting_shared = firsts[-1:], bool(shared[-1])
        if waiting is not None and waiting_shared:
            yield out(waiting, True)

    dealt = rows.mapInArrow(cut, f"{place}, anchor bigint, content bigint").repartition("anchor")
    found = stage_table(dealt.sortWithinPartitions("anchor", "content", "row_id", "tag", "start").mapInArrow(compared, f"{place}, anchor bigint"))

    def texts_with(places: DataFrame) -> DataFrame:
        same = rows["row_id"].eqNullSafe(places["of_row"]) & (rows["tag"] == places["of_tag"])
        return rows.join(places, same, "left").select("row_id", "tag", "body", "places")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, places = batch.column(2).to_pylist(), batch.column(3)
            flat, doc = places.flatten(), np.repeat(np.arange(len(batch)), np.diff(places.offsets.to_numpy()))
            start, count, anchor = (flat.field(k) for k in range(3))
            cuts = [whole[d][s : s + c - 1 + length] for d, s, c in zip(doc.tolist(), start.to_pylist(), count.to_pylist())]
            own = [c.take(pa.array(doc)) for c in batch.columns[:2]]
            yield pa.RecordBatch.from_arrays([*own, start, anchor, pa.array(cuts, pa.binary())], names=["row_id", "tag", "start", "anchor", "piece"])

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in pieces(batches):
            for at in range(0, len(whole), PIECES):
                part = whole.slice(at, PIECES)
                cuts = part.column(4).to_pylist()
                sizes = np.array([len(c) for c in cuts])
                count = sizes - length + 1
                piece = np.repeat(np.arange(len(cuts)), count)
                within = np.arange(len(piece)) - (np.cumsum(count) - count)[piece]
                content = string_hashes(np.frombuffer(b"".join(cuts), np.uint8), length)[(np.cumsum(sizes) - sizes)[piece] + within]
                row_id, tag, start, anchor = (c.take(pa.array(piece)) for c in part.columns[:4])
                columns = [row_id, tag, pa.array((start.to_numpy() + within).astype(np.int32)), pa.array(np.ones(len(piece), np.int32)), anchor, pa.array(content)]
                yield pa.RecordBatch.from_arrays(columns, names=["row_id", "tag", "start", "count", "anchor", "content"])

    def sorted_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        def repeats(shard: pa.Table) -> pa.Table:
            piece, start, count = repeated_runs(shard.column("piece").to_pylist(), length)
            own = shard.select(["row_id", "tag", "start"]).take(pa.array(piece))
            starts = own.column("start").to_numpy() + start
            return pa.table({"row_id": own.column("row_id"), "tag": own.column("tag"), "start": pa.array(starts.astype(np.int32)), "count": pa.array(count.astype(np.int32))})

        for batch in batches:
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
            if held.nbytes > SHARD_BYTES:  # an anchor's fragments stay together
                anchor = held.column("anchor").to_numpy()
                begin = int(np.searchsorted(anchor, anchor[-1]))
                if begin:
                    yield from repeats(held[:begin]).to_batches()
                    held = held[begin:]
        if held is not None and len(held):
            yield from repeats(held).to_batches()

    def with_text(unsure: DataFrame) -> DataFrame:
        listed = F.collect_list(F.struct("start", "count", "anchor")).alias("places")
        places = stage_table(unsure.groupBy(F.col("row_id").alias("of_row"), F.col("tag").alias("of_tag")).agg(listed))
        return texts_with(places).filter("places IS NOT NULL").dropDuplicates(["row_id", "tag"])

    unsure = found.filter("anchor IS NOT NULL")
    crowded = stage_table(unsure.groupBy("anchor").count().filter(F.col("count") > CROWD).select("anchor"))
    repeated = found.filter("anchor IS NULL").drop("anchor")
    if not crowded.isEmpty():
        single = with_text(unsure.join(crowded, "anchor", "left_semi")).mapInArrow(strings, f"{place}, anchor bigint, content bigint")
        met = single.repartition("anchor", "content").sortWithinPartitions("anchor", "content", "row_id", "tag", "start")
        repeated = repeated.union(met.mapInArrow(compared, f"{place}, anchor bigint").filter("anchor IS NULL").drop("anchor"))
        unsure = unsure.join(crowded, "anchor", "left_anti")
    cuts = with_text(unsure).mapInArrow(pieces, f"row_id {key_type}, tag bigint, start int, anchor bigint, piece binary")
    ordered = cuts.repartition("anchor").sortWithinPartitions("anchor", "row_id", "tag", "start")
    repeated = repeated.union(ordered.mapInArrow(sorted_shards, place))
    ranges = repeated.groupBy(F.col("row_id").alias("of_row"), F.col("tag").alias("of_tag")).agg(F.sort_array(F.collect_list(F.struct("start", "count"))).alias("places"))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row_id, whole, places in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3))):
                parts, done, spans = [], 0, 0
                for p in places or []:
                    if p["start"] > done or not spans:
                        parts.append(whole[done : p["start"]])
                        spans += 1
                    done = max(done, p["start"] + p["count"] - 1 + length)
                kept = b"".join(parts) + whole[done:]
                found.append((row_id, len(whole), len(whole) - len(kept), spans, kept))
            types = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = zip(*found) if found else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[key, "n_bytes", "n_removed", "n_spans", "kept"])

    return texts_with(stage_table(ranges)).mapInArrow(removed, f"`{key}` {key_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
