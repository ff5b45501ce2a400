"""Repeated strings against a plain search, and the suffix sorter against sorting."""

import os
import random

import numpy as np
import pytest

from ledgerloom.llm import repeats, suffixes
from tests.llm.odd_rows import documents, empty_documents, odd_documents


@pytest.mark.parametrize("queue_bytes", [1 << 25, 64])
def test_suffix_order_equals_sorting(monkeypatch, queue_bytes):
    monkeypatch.setattr(suffixes, "QUEUE_BYTES", queue_bytes)  # the small one sends nearly all to disk
    rng = np.random.default_rng(7)
    for _ in range(150):
        parts = [[*rng.integers(1, rng.integers(2, 5), rng.integers(0, 14)).tolist(), 0] for _ in range(rng.integers(1, 6))]
        text = np.array(sum(parts, []), np.uint8)
        suffix = [bytes(part[i:-1]) for part in parts for i in range(len(part))]
        order, common = suffixes.suffix_order(text)
        assert sorted(order.tolist()) == list(range(len(text)))
        found = [suffix[i] for i in order]
        assert found == sorted(suffix)
        assert common[1:].tolist() == [len(os.path.commonprefix(pair)) for pair in zip(found, found[1:])]


def _kept(texts, length):
    """For each text the bytes that stay, and the number of removed runs."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if (s := data[i : i + length]) in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(s)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((len(data), len(data) - len(kept), len(bytes(gone).replace(b"\0", b" ").split()), kept))
    return out


@pytest.mark.parametrize("length, seed", [(100, 1), (10, 2)])
def test_repeats_equal_a_plain_search(spark, length, seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefghé") for _ in range(rng.randint(1, 8)))
    passages = [" ".join(word() for _ in range(rng.choice([3, 20, 60]))) for _ in range(8)]
    texts = [None, "", "a" * 350, "ab" * 200, "x" * length]
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(word() for _ in range(30)) for _ in range(rng.randint(1, 5))]
        texts.append("|".join(parts))
        if rng.random() < 0.3:
            texts.append(texts[-1][rng.randrange(9) :])
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(documents(spark, texts), length).collect()}
    for i, want in enumerate(_kept(texts, length)):
        assert found[i] == want, texts[i]


def test_shards_stay_small_when_all_texts_quote_one_passage(spark, monkeypatch):
    """All quotes share their first anchor but differ around it, some of them alike."""
    monkeypatch.setattr(repeats, "CROWD", 5, raising=False)
    sort = repeats.repeated_runs

    def sort_few(pieces, length):
        assert len(pieces) < 200, "a shard holds the quotes of half the texts"
        return sort(pieces, length)

    monkeypatch.setattr(repeats, "repeated_runs", sort_few)
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage, befores = noise(300), [noise(rng.randint(20, 90)) for _ in range(40)]
    texts = [noise(50) + rng.choice(befores)[rng.randrange(9) :] + passage + noise(40) for _ in range(400)]
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(documents(spark, texts), 100).collect()}
    assert [found[i] for i in range(400)] == _kept(texts, 100)


def test_odd_and_empty_tables(spark):
    odd = odd_documents(spark)
    assert repeats.without_repeats(odd).count() == odd.count()
    assert repeats.without_repeats(empty_documents(spark)).count() == 0
