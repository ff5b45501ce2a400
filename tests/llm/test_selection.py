"""Exact deduplication, quality rules and sharding against plain-Python statements of them."""

import hashlib
import re
import uuid
import zlib
from collections import Counter, defaultdict

import pytest

from ledgerloom.llm import quality, ring
from ledgerloom.llm.digest_index import DigestIndex
from tests.llm.odd_rows import documents, empty_documents, odd_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _index(spark, folder, name=None):
    return DigestIndex(spark, name or f"digests_{uuid.uuid4().hex}", f"{folder}/digests", 4)


def test_smallest_id_keeps_each_text(spark, scratch):
    texts = ["a b", "a\t\n b", None, "", " ", "A b", "a b", "  a b"]
    found = {r.doc_id: r for r in _index(spark, scratch).deduplicate(documents(spark, texts)).collect()}
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    assert len(found) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            r = found[i]
            assert (r.keep_id, r.group_size, r.kept) == (ids[0], len(ids), i == ids[0])
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_index_outlives_its_session_table_and_takes_only_new_texts(spark, scratch):
    first = _index(spark, scratch)
    first.deduplicate(documents(spark, ["old", "older"])).collect()
    again = _index(spark, scratch)  # the same files under another table name
    later = documents(spark, ["new", "old", "new"]).selectExpr("doc_id + 10 AS doc_id", "text")
    found = {r.doc_id: (r.keep_id, r.kept) for r in again.deduplicate(later).collect()}
    assert found == {10: (10, True), 11: (0, False), 12: (10, False)}
    assert {r.doc_id: (r.keep_id, r.kept) for r in again.deduplicate(later).collect()} == found
    assert spark.table(again.name).count() == 3


def _counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often, lines = Counter(windows), [x for x in (text or "").split("\n") if WORD.search(x)]
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_match_a_plain_count(spark):
    texts = [None, "", "one", "a b c a b c", "x x x x", "l 1\nl 1\n\n \nl 2\n l 1", "# a | b\n" * 3, "é 漢字 🙂 | é", "a b c d a b c d e " * 30, "\x0b\x0c a\x1fb \x85c"]
    for r in quality.judge(documents(spark, texts)).collect():
        want = _counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, texts[r.doc_id]
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])


def test_rules_follow_the_source(spark):
    """A table-like source may hold many symbols; the same share in a prose source is junk."""
    prose = [" ".join(f"word{i}x{j}" for j in range(60)) for i in range(250)]
    tables = [" | ".join(f"cell{i}x{j}" for j in range(60)) for i in range(250)]
    rows = [(i, t, "en", "prose") for i, t in enumerate([*prose, tables[0]])] + [(1000 + i, t, "en", "tables") for i, t in enumerate(tables)]
    found = quality.judge(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()
    assert [(r.doc_id, r.failed_rules) for r in found if not r.kept] == [(250, ["symbol_share"])]


def test_fences_move_smoothly_with_the_size_of_a_source(spark):
    """Twelve symbols in a hundred characters are normal in the tables sources, whose language is mostly prose."""
    sizes = {"prose": 2000, "t40": 40, "t199": 199, "t200": 200}
    rows = [("en", name, 60, 300, 0 if name == "prose" else 36, 1, 0, 0) for name, n in sizes.items() for _ in range(n)]
    counts = spark.createDataFrame(rows, "language string, origin string, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long")
    high = {r.fence_origin: r.symbol_share_high for r in quality.fences(counts).collect()}
    assert abs(high["t200"] - high["t199"]) < 0.001
    assert high["prose"] < 0.12 < high["t40"] < high["t199"]


@pytest.mark.parametrize("n", [0, 1, 7, 500])
def test_ring_balances_rows_and_numbers_them_without_gaps(spark, n):
    texts = [("é" * (i % 5)) or None for i in range(n)]
    found = ring.assign(documents(spark, texts), shards=8).collect()
    slots = defaultdict(list)
    for r in found:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        slots[r.shard].append(r.slot)
    assert len(found) == n
    counts = [len(slots[s]) for s in range(8)]
    assert max(counts) - min(counts) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_another_shard_moves_few_documents(spark):
    """Adding one shard to eight must move at least a ninth; a modulo would move nearly all."""
    docs = documents(spark, ["t"] * 4000)
    eight, nine = ({r.doc_id: r.shard for r in ring.assign(docs, shards=k).collect()} for k in (8, 9))
    assert sum(eight[i] != nine[i] for i in eight) < 0.4 * len(eight)


def test_odd_and_empty_tables(spark, scratch):
    odd, none = odd_documents(spark), empty_documents(spark)
    for k, job in enumerate([lambda d, k=0: _index(spark, f"{scratch}/{uuid.uuid4().hex}").deduplicate(d), quality.judge, lambda d: ring.assign(d, shards=3)]):
        assert job(odd).count() == odd.count()
        assert job(none).count() == 0
