"""Token ids of whole texts with a ``tokenizers`` vocabulary file.

The vocabularies meant here normalise and split so that no token crosses
ASCII white space. A batch of texts is therefore split into words, every
distinct word goes through the library once, and the ids of the texts are
gathered from those of their words with array operations. Workers remember a
bounded number of words between batches.

Where only the number of ids is wanted, words are cut further if the vocabulary
keeps letters and punctuation apart, as their parts repeat more often.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import string
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import one_by_one, release
from ledgerloom.llm.text import whole_text

WORDS_AT_ONCE = 5_000
TEXTS_AT_ONCE = 2_000
SLICE_WORDS = 500_000
KNOWN_WORDS = 1_000_000  # a worker forgets its words beyond so many,
KNOWN_PARTS = 1_000_000  # and remembers so many parts of words, those it met last,
KNOWN_PART_BYTES = 64  # unless they are longer: texts without white space would fill its memory and seldom return
# Rules under which a run of ASCII letters reaches the model whole, in lower case and without its neighbours.
LETTERS_APART = [
    {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    {
        "type": "Sequence",
        "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
]
SPACE, LETTER, MARK = 1, 2, 4  # kinds of bytes between which texts are cut; others have kind 0


@functools.cache
def tokenizer(path: str):
    """The tokenizer of a vocabulary file that every worker can open; truncation and padding are off."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    release()  # reading the file takes more than keeping it
    return found


@functools.cache
def _known_words(path: str) -> dict[str, bytes]:
    """What this worker process has already encoded, as little-endian 32-bit ids."""
    return {}


def encoded_words(path: str, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of distinct words in a row, and how many each word has; nothing is remembered."""
    ids, counts = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
    for at in range(0, len(words), WORDS_AT_ONCE):
        found = [e.ids for e in tokenizer(path).encode_batch_fast(words.slice(at, WORDS_AT_ONCE).to_pylist(), add_special_tokens=False)]
        counts.append(np.fromiter(map(len, found), np.int64, len(found)))
        ids.append(np.fromiter(itertools.chain.from_iterable(found), np.uint32, counts[-1].sum()))
    return np.concatenate(ids), np.concatenate(counts)


def word_ids(path: str, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in a row, and how many each word has."""
    known, texts = _known_words(path), words.to_pylist()
    new = [w for w in texts if w not in known]
    for at in range(0, len(new), WORDS_AT_ONCE):
        part = new[at : at + WORDS_AT_ONCE]
        for word, found in zip(part, tokenizer(path).encode_batch_fast(part, add_special_tokens=False)):
            known[word] = array("I", found.ids).tobytes()
    data = [known[w] for w in texts]
    if len(known) > KNOWN_WORDS:
        known.clear()
    return np.frombuffer(b"".join(data), np.uint32), np.fromiter(map(len, data), np.int64, len(data)) // 4


@functools.cache
def letters_apart(path: str) -> bool:
    """Whether the vocabulary has the rules of ``LETTERS_APART``, and no special token of letters alone."""
    words = tokenizer(path)
    rules = [json.loads(rule.__getstate__()) if rule else None for rule in (words.normalizer, words.pre_tokenizer)]
    return rules == LETTERS_APART and not any(t.content.isalpha() for t in words.get_added_tokens_decoder().values())


@functools.cache
def _byte_kinds(path: str) -> np.ndarray:
    """The kind of each byte. Apostrophes may belong to letters, and so may the marks of special tokens."""
    kinds = np.zeros(256, np.uint8)
    kinds[list(b" \t\n\x0b\x0c\r")] = SPACE
    if letters_apart(path):
        special = "".join(t.content for t in tokenizer(path).get_added_tokens_decoder().values())
        kinds[list(string.ascii_letters.encode())] = LETTER
        kinds[[ord(c) for c in string.punctuation if c not in special + "'"]] = MARK
    return kinds


def split_parts(path: str, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Part offsets of the texts, and the parts: no token crosses from one to the next."""
    texts = pa.concat_arrays([texts.cast(pa.string()), pa.array([""])])  # starts at the first byte of its own buffers
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int32)[: len(texts)]
    kinds = _byte_kinds(path)[np.frombuffer(data, np.uint8)[: ends[-1]]] if ends[-1] else np.empty(0, np.uint8)
    first = np.zeros(len(kinds) + 1, bool)
    change = kinds[1:] ^ kinds[:-1]
    first[1:-1] = (change == LETTER | MARK) | (change & SPACE > 0)
    first[ends] = True
    starts = np.flatnonzero(first).astype(np.int32)
    return np.searchsorted(starts, ends), pa.Array.from_buffers(pa.string(), len(starts) - 1, [None, pa.py_buffer(starts), data])


@functools.cache
def _known_parts(path: str) -> list[pa.Array]:
    """The parts that this worker process met last, and how many ids each has."""
    return [pa.array([], pa.string()), pa.array([], pa.int64())]


def part_lengths(path: str, parts: pa.Array) -> np.ndarray:
    """How many ids each of these distinct parts has."""
    known = _known_parts(path)
    place = pc.index_in(parts, value_set=known[0])
    counts = known[1].take(place).fill_null(0).to_numpy(zero_copy_only=False).copy()
    new = place.is_null().to_numpy(zero_copy_only=False)
    letters = new & pc.ascii_is_alpha(parts).to_numpy(zero_copy_only=False) & letters_apart(path)
    model = tokenizer(path).model
    counts[letters] = [len(model.tokenize(part)) for part in pc.ascii_lower(parts.filter(pa.array(letters))).to_pylist()]
    rest = np.flatnonzero(new & ~letters)
    for at in range(0, len(rest), WORDS_AT_ONCE):
        own = rest[at : at + WORDS_AT_ONCE]
        counts[own] = [len(e) for e in tokenizer(path).encode_batch_fast(parts.take(pa.array(own)).to_pylist(), add_special_tokens=False)]
    others = np.ones(len(known[0]), bool)
    others[place.drop_null()] = False
    short = pc.less_equal(pc.binary_length(parts), KNOWN_PART_BYTES)
    met = parts.filter(short)
    others = pa.array(np.flatnonzero(others)[: max(KNOWN_PARTS - len(met), 0)])
    known[:] = pa.concat_arrays([met, known[0].take(others)]), pa.concat_arrays([pa.array(counts).filter(short), known[1].take(others)])
    return counts


def text_lengths(path: str, texts: pa.Array) -> np.ndarray:
    """How many ids each text has."""
    offsets, parts = split_parts(path, texts)
    parts = parts.dictionary_encode()
    counts = part_lengths(path, parts.dictionary)[parts.indices.to_numpy()]
    return np.diff(np.concatenate([[0], np.cumsum(counts)])[offsets])


def gather(ids: np.ndarray, counts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The ids of a sequence of words, given by their numbers."""
    taken = counts[words]
    starts = (np.cumsum(counts) - counts)[words]
    shift = starts - (np.cumsum(taken) - taken)
    return ids[np.repeat(shift, taken) + np.arange(taken.sum())]


def slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``SLICE_WORDS`` words each, given the texts' word offsets."""
    at = 0
    while at < len(offsets) - 1:
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_WORDS, "right")) - 1)
        yield at, upto
        at = upto


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Word offsets of the texts, the words' numbers, and the distinct words."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten().dictionary_encode()
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64), words.indices.to_numpy(), words.dictionary


def text_ids(path: str, texts: pa.Array) -> Iterator[np.ndarray]:
    """The ids of each text."""
    offsets, numbers, words = split_words(texts)
    ids, counts = word_ids(path, words)
    for at, upto in slices(offsets):
        mine = numbers[offsets[at] : offsets[upto]]
        ends = np.concatenate([[0], np.cumsum(counts[mine])])[offsets[at : upto + 1] - offsets[at]]
        found = gather(ids, counts, mine)
        for k in range(upto - at):
            yield found[ends[k] : ends[k + 1]]


def token_counts(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key and ``n_tokens``, the number of ids of its text (null: 0)."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [np.empty(0, np.int64)]
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            found.append(text_lengths(vocabulary, batch.column(1).slice(at, TEXTS_AT_ONCE)))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found))], names=[key, "n_tokens"])

    rows = docs.select(F.col(key), whole_text(F.col(text)).alias("body"))
    return rows.mapInArrow(one_by_one(count), f"`{key}` {dict(docs.dtypes)[key]}, n_tokens bigint")
