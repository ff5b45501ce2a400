"""Token encoding, token files and packing against the library, round trips and laws."""

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from ledgerloom.llm import packing, token_files, tokens, word_table
from tests.llm.odd_rows import documents, empty_documents, odd_documents

TEXTS = [
    None,
    "",
    " \n ",
    "Hello, it's a  test 12 x",
    "<|endoftext|>a<|startoftext|> B",
    "é́ ÅΣΣ A b ́x",
    "\x85a\x1fb \x0b\x0cc\x00d",
    "漢字 🙂🙂 don't WE'LL",
    "word " * 5000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(vocabulary)


def _ids(data):
    return np.frombuffer(data, "<u4").tolist()


def test_word_table_equals_the_library(spark, vocabulary, library):
    encoded = word_table.encode(documents(spark, TEXTS * 2), vocabulary)
    found = {r.doc_id: r for r in word_table.decode(encoded, vocabulary).collect()}
    assert len(found) == 2 * len(TEXTS)
    for i, text in enumerate(TEXTS * 2):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert _ids(found[i].ids) == ids
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_word_table_takes_partitions_above_the_byte_limit_of_a_batch(spark, vocabulary, library):
    texts = [f"w{i} " * (i % 37) for i in range(3000)]  # ids make up part of the bytes
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "20000")
    try:
        found = {r.doc_id: _ids(r.ids) for r in word_table.encode(documents(spark, texts).coalesce(1), vocabulary).collect()}
    finally:
        spark.conf.set(limit, before)
    assert found == {i: library.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts)}


def test_packed_words_round_trip():
    rng = np.random.default_rng(5)
    cases = [np.empty(0, np.uint64), np.array([0]), np.array([2**64 - 1, 0, 2**60, 2**60 - 1, 2**63, 2**61], np.uint64), np.zeros(1000)]
    cases += [(rng.integers(0, 2**63, 997, dtype=np.uint64) >> rng.integers(0, top, 997, dtype=np.uint64)) for top in (1, 20, 63)]
    for values in cases:
        words = token_files.pack(values)
        assert np.array_equal(token_files.unpack(words, len(values)), values.astype(np.uint64))
    assert len(token_files.pack(np.full(600, 40_000))) == 200  # three 16-bit ids to a word


def test_token_files_hold_all_ids_in_key_order(spark, vocabulary, library, scratch):
    token_files.write(documents(spark, TEXTS).repartition(5), f"{scratch}/tokens", vocabulary, end_id=1)
    start = 0
    for r in sorted(token_files.read(spark, f"{scratch}/tokens").collect()):
        ids = [*library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens, _ids(r.ids)) == (start, len(ids), ids)
        start += len(ids)
    assert r.doc_id == len(TEXTS) - 1


def _mixed_texts(n):
    """Texts made up for the test, of pieces that rules for letters, marks and special tokens may mistake."""
    pieces = ["a", "The", "LL", "re", "s", "H", "'", "'", ",", "...", "-", "_", "<", "|", ">", "7", "\u0301", "\u0331", "\u0338", "é", "ß", "İ", "漢", "…", " ", "\n", "\x1f", "\x85"]
    rng = random.Random(11)
    return ["".join(rng.choices([*pieces, "<|endoftext|>"], k=rng.randint(0, 12))) for _ in range(n)]


def test_lengths_equal_the_library(vocabulary, scratch):
    library = Tokenizer.from_file(vocabulary)
    texts = [t or "" for t in TEXTS] + _mixed_texts(20_000)
    for rules in (library.pre_tokenizer, pre_tokenizers.WhitespaceSplit()):  # the second leaves letters and marks together
        library.pre_tokenizer = rules
        path = str(scratch / f"{type(rules).__name__}.json")
        library.save(path)
        for part in (texts, texts[5:], [], [""]):
            found = tokens.text_lengths(path, pa.array(part, pa.string()))
            assert found.tolist() == [len(e) for e in library.encode_batch(part, add_special_tokens=False)]


def test_lengths_are_looked_up_by_parts_of_words(vocabulary, monkeypatch):
    asked = []
    lengths = tokens.part_lengths
    monkeypatch.setattr(tokens, "part_lengths", lambda path, parts: asked.extend(parts.to_pylist()) or lengths(path, parts))
    tokens.text_lengths(vocabulary, pa.array(["well, (well) well. well-well well"]))
    assert sorted(asked) == sorted([" ", "well", ",", "(", ")", ".", "-"])


def test_parts_met_last_are_remembered(vocabulary, monkeypatch):
    tokens._known_parts.cache_clear()
    monkeypatch.setattr(tokens, "KNOWN_PARTS", 3)
    for parts in (["a", "b"], ["c", "a"], ["d"]):
        tokens.part_lengths(vocabulary, pa.array(parts))
    assert tokens._known_parts(vocabulary)[0].to_pylist() == ["d", "c", "a"]


def test_long_parts_are_counted_but_not_remembered(vocabulary, library):
    tokens._known_parts.cache_clear()
    texts = ["short", "漢字" * 500, "x" * 1000]
    for _ in range(2):
        assert tokens.text_lengths(vocabulary, pa.array(texts)).tolist() == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert tokens._known_parts(vocabulary)[0].to_pylist() == ["short"]


def test_packing_places_every_token_once(spark):
    rng = random.Random(3)
    sizes = [rng.choice([1, 3, 40, 64, rng.randint(1, 300)]) for _ in range(3000)] + [None, 0, 1000]
    docs = spark.createDataFrame(list(enumerate(sizes)), "doc_id bigint, n_tokens bigint")
    bins, cut = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, [64, 128, 256], block_rows=500).collect():
        bins[r.bin_id].append((r.start, r.n_tokens, r.capacity))
        cut[r.doc_id].append((r.piece, r.n_tokens))
    for i, size in enumerate(sizes):
        assert [p for p, _ in sorted(cut[i])] == list(range(len(cut[i])))
        assert sum(n for _, n in cut[i]) == max(size or 1, 1)
    assert sorted(bins) == list(range(len(bins)))
    room = 0
    for held in bins.values():
        end = 0
        for start, n, _ in sorted(held):
            assert start == end
            end += n
        assert {c for *_, c in held} == {min(c for c in (64, 128, 256) if c >= end)}  # downsized to its contents
        room += held[0][2]
    assert room < 1.01 * sum(max(s or 1, 1) for s in sizes)


def test_odd_and_empty_tables(spark, vocabulary, scratch):
    for name, docs in (("odd", odd_documents(spark)), ("none", empty_documents(spark))):
        assert word_table.decode(word_table.encode(docs, vocabulary), vocabulary).count() == docs.count()
        token_files.write(docs, f"{scratch}/{name}", vocabulary, end_id=1)
        assert token_files.read(spark, f"{scratch}/{name}").count() == docs.count()
        counts = tokens.token_counts(docs, vocabulary)
        assert packing.pack(counts, [100_000]).count() == docs.count()
