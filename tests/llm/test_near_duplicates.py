"""The n-gram join against comparing all pairs."""

import random
import re

import numpy as np
import pytest

from ledgerloom.llm import ngram_join, prefix_tree, shingles
from tests.llm.odd_rows import documents, empty_documents, fewer_cores, in_many_parts, odd_documents


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)} if words else set()


def _components(sets, percent):
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def _texts(rng):
    """Made-up texts: originals, copies with edits around the threshold, short ones and shared passages."""
    word = lambda: f"w{rng.randrange(4000)}"
    passage = " ".join(word() for _ in range(60))
    texts = [None, "", " \n", "Two words", "two WORDS ", "ÉTÉ one", "été one", "a b c", "A\tb\x0bc"]
    for _ in range(25):
        base = [word() for _ in range(rng.choice([8, 30, 120, 400]))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(6)):
            edited = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25)):
                edited[rng.randrange(len(edited))] = word()
            texts.append(" ".join(edited) if rng.random() < 0.8 else passage + " " + " ".join(edited))
    return texts


@pytest.mark.parametrize("size, percent, seed", [(3, 90, 1), (5, 80, 2)])
def test_components_equal_all_pairs(spark, size, percent, seed):
    texts = _texts(random.Random(seed))
    sets = [_shingles(t, size) for t in texts]
    want = {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, _components(sets, percent)))}
    found = ngram_join.near_duplicates(documents(spark, texts), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want


def test_large_places_and_a_change_of_cores_lose_no_link(spark, scratch, monkeypatch):
    for name, limit in {"BLOCK_SHINGLES": 300, "BLOCK_SETS": 3, "SAMPLED": 1, "COMMON": 2}.items():
        monkeypatch.setattr(ngram_join, name, limit)
    texts = _texts(random.Random(5))
    want = dict(enumerate(_components([_shingles(t, 3) for t in texts], 80)))
    found = ngram_join.near_duplicates(in_many_parts(spark, documents(spark, texts), f"{scratch}/docs"), 3, 80)
    with fewer_cores(spark):
        assert {r.doc_id: r.component_id for r in found.collect()} == want


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_tree_and_signatures_lose_no_link(percent):
    rng = np.random.default_rng(percent)
    sets = []
    for _ in range(60):
        base = rng.integers(0, 2**63, rng.integers(1, 150), dtype=np.uint64)
        for _ in range(rng.integers(1, 6)):
            own = base.copy()
            changed = rng.random(len(own)) < rng.random() * (1 - percent / 100)
            own[changed] = rng.integers(0, 2**63, changed.sum(), dtype=np.uint64)
            sets.append(np.unique(own))
    plain = [set(s.tolist()) for s in sets]
    label = list(range(len(sets)))
    for i, j in prefix_tree.similar_groups(sets, percent):
        label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    assert label == _components(plain, percent)
    signed = [set(shingles.signatures(s, percent).tolist()) for s in sets]
    for i, a in enumerate(plain):
        for j, b in enumerate(plain[:i]):
            if 100 * len(a & b) >= percent * len(a | b):
                assert signed[i] & signed[j]


def test_long_chains_form_one_group(spark):
    """Neighbours in the chain are similar, its ends are not."""
    texts = [" ".join(f"w{k}" for k in range(i, i + 40)) for i in range(60)]
    assert {r.component_id for r in ngram_join.near_duplicates(documents(spark, texts), 3, 90).collect()} == {0}


def test_large_stars_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 100)
    texts = [" ".join(f"w{k}" for k in range(50) if k != i) for i in range(30)]
    assert {r.component_id for r in ngram_join.near_duplicates(documents(spark, texts), 3, 80).collect()} == {0}


def test_odd_and_empty_tables(spark):
    odd = odd_documents(spark)
    assert ngram_join.near_duplicates(odd).count() == odd.count()
    assert ngram_join.near_duplicates(empty_documents(spark)).count() == 0
