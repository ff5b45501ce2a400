"""BPE encoding through a table of distinct words, and decoding through the vocabulary.

A corpus repeats its words far more often than it invents them. Each block of
texts (one Arrow batch) sends its distinct words to a shuffle by word, where
equal words meet and the tokenizer sees each of them once. The ids travel back
to the block under the word's number in it and are put in place of the words
by position. Texts are not shuffled, only word numbers and distinct words are.

Decoding joins every id with its piece. The vocabulary bounds that side of the
join, so each task holds it and joins while it streams.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import one_by_one, release
from ledgerloom.llm.packed import packed, unpacked
from ledgerloom.llm.text import whole_text
from ledgerloom.llm.tokens import encoded_words, gather, split_words, tokenizer

TEXTS_AT_ONCE = 64


def _block_name(words: pa.Array) -> int:
    """Names a block by its distinct words in order, so that a repeated task names it alike."""
    ends = np.cumsum(pc.binary_length(words).to_numpy()).tobytes()
    text = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[0].as_buffer()
    return int.from_bytes(hashlib.blake2b(text, digest_size=8, key=hashlib.blake2b(ends).digest()).digest(), signed=True)


def encode(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key and ``ids``, little-endian unsigned 32-bit token ids.

    Equal to the library's ids of the whole text without special tokens added.
    A null or empty text has no ids. ``docs`` is read twice and must give the
    same rows in the same order each time, as stored tables do.
    """
    key_type = dict(docs.dtypes)[key]
    rows = docs.select(F.col(key).alias("row_id"), whole_text(F.col(text)).alias("body"))

    def distinct_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch.column(1))[2]
        order = pc.array_sort_indices(words)  # neighbours share beginnings, which compresses well
        block = pa.array(np.full(len(words), _block_name(words)))
        return pa.RecordBatch.from_arrays([block, order.cast(pa.int32()), words.take(order)], names=["block", "number", "word"])

    def numbered(batch: pa.RecordBatch) -> pa.RecordBatch:
        offsets, numbers, words = split_words(batch.column(1))
        texts = [packed(numbers[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        block = pa.array(np.full(len(texts), _block_name(words)))
        return pa.RecordBatch.from_arrays([block, batch.column(0), pa.array(texts, pa.binary())], names=["block", "row_id", "numbers"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # sorted by word: equal words are neighbours
            words = batch.column(2).dictionary_encode()
            ids, counts = encoded_words(vocabulary, words.dictionary)
            number, found, block = batch.column(1).to_numpy(), words.indices.to_numpy(), batch.column(0).to_numpy()
            order = np.argsort(block, kind="stable")
            names, starts = np.unique(block[order], return_index=True)
            replies = []  # what goes back to one block travels as one row
            for own in np.split(order, starts[1:]):
                replies.append(packed(np.concatenate([[len(own)], number[own], counts[found[own]], gather(ids, counts, found[own])])))
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(replies, pa.binary())], names=["block", "ids"])

    def in_place(texts: pa.Table, words: pa.Table) -> pa.Table:
        release()
        replies = [unpacked(data) for data in words.column("ids").to_pylist()]
        part = lambda a, b: np.concatenate([r[1 + a * int(r[0]) : 1 + b * int(r[0]) if b else None] for r in replies] or [np.empty(0, "<u4")])
        sent, counts, ids = part(0, 1), part(1, 2).astype(np.int64), part(2, 0)
        # Equal blocks send equal words, so a word may come several times with the same ids.
        place = np.zeros(int(sent.max(initial=0)) + 1, np.int64)
        place[sent] = np.arange(len(sent))
        lengths, found = [np.zeros(1, np.int64)], [np.empty(0, np.uint32)]
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            numbers = [unpacked(data) for data in texts.column("numbers").slice(at, TEXTS_AT_ONCE).to_pylist()]
            mine = place[np.concatenate(numbers)]
            found.append(gather(ids, counts, mine).astype("<u4"))
            lengths.append(np.diff(np.concatenate([[0], np.cumsum(counts[mine])])[np.cumsum([0, *map(len, numbers)])]))
        ends = (np.cumsum(np.concatenate(lengths)) * 4).astype(np.int32)
        found = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate(found))])
        return pa.table({key: texts.column("row_id"), "ids": found})

    # Both passes take the same columns: Spark also ends a batch by its bytes, and blocks must be cut alike.
    words = rows.mapInArrow(one_by_one(distinct_words), "block bigint, number int, word string")
    table = words.repartition("word").sortWithinPartitions("word").mapInArrow(encoded, "block bigint, ids binary")
    texts = rows.mapInArrow(one_by_one(numbered), f"block bigint, row_id {key_type}, numbers binary")
    return texts.groupBy("block").cogroup(table.groupBy("block")).applyInArrow(in_place, f"`{key}` {key_type}, ids binary")


@functools.cache
def _pieces(vocabulary: str) -> pa.Array:
    """The piece of each id; null for ids that the vocabulary leaves out."""
    words = tokenizer.__wrapped__(vocabulary)  # not kept: workers that decode need the pieces only
    return pa.array([words.id_to_token(i) for i in range(max(words.get_vocab().values()) + 1)], pa.string())


def decode(encoded: DataFrame, vocabulary: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """One row per row of ``encoded``: its columns and ``decoded``, the pieces of its ids.

    For vocabularies without a decoder of their own, whose pieces the library
    joins with spaces. Ids outside the vocabulary are skipped; null ids give
    an empty text.
    """
    if tokenizer(vocabulary).decoder is not None:
        raise ValueError("this vocabulary has a decoder of its own; its pieces can't just be joined")
    kept = encoded.select(F.col(key), F.coalesce(F.col(ids), F.lit(b"")).alias("ids"))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(vocabulary)
        for batch in batches:
            release()
            for at in range(0, len(batch), 256):
                part, texts = batch.slice(at, 256), []
                for data in part.column(1).to_pylist():
                    numbers = np.frombuffer(data, "<u4")
                    found = pieces.take(pa.array(numbers[numbers < len(pieces)])).drop_null()
                    texts.append(pc.binary_join(pa.ListArray.from_arrays([0, len(found)], found), " ")[0])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array([t.as_py() for t in texts], pa.string())], names=[key, "ids", "decoded"])

    return kept.mapInArrow(joined, f"`{key}` {dict(encoded.dtypes)[key]}, ids binary, decoded string")
