"""Toxicity scores against a plain statement of the models; all texts and labels are made up for the tests."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import jobs
from ledgerloom.llm.toxicity import BEGINNING, DISCOUNT, FEATURES, MARKS, compared, score_toxicity, word_weights
from tests.llm.odd_rows import documents, empty_documents, odd_documents

LABELS = "doc_id bigint, toxic int"
COMMON = "the of and to in is that for it with as was on be at by this from or an".split()


def _texts(n, seed=0):
    """Sentences of common and invented words; every fourth also has some of few insults."""
    rng = random.Random(seed)
    for i in range(n):
        words = [rng.choice(COMMON) if rng.random() < 0.6 else "".join(rng.choices(["ba", "do", "ke", "li", "mu"], k=3)) for _ in range(rng.randint(20, 300))]
        if i % 4 == 0:
            for insult in rng.choices(["nitwit", "Blockhead!", "numbskulls"], k=3):
                words[rng.randrange(len(words))] = insult
        yield " ".join(words)


def _plain(examples, texts):
    bare = lambda t: [w for w in (x.strip(MARKS) for x in (t or "").lower().split()) if w]
    uses = {c: Counter(w for toxic, t in examples if toxic == c for w in bare(t)) for c in (1, 0)}
    both = uses[1] + uses[0]
    begun = {c: Counter(w[:BEGINNING] for w in uses[c]) for c in uses}
    all_begun, of_start = Counter(w[:BEGINNING] for w in both), Counter()
    for w, n in both.items():
        of_start[w[:BEGINNING]] += n

    def weight(w):
        logs, s = {}, w[:BEGINNING]
        for c in uses:
            total, words = sum(uses[c].values()), len(uses[c])
            # What both labels share cancels out for words that neither has.
            shared = all_begun[s] / len(both) if all_begun[s] else 1
            start = max(begun[c][s] - DISCOUNT, 0) / words + DISCOUNT * len(begun[c]) / words * shared
            logs[c] = math.log(max(uses[c][w] - DISCOUNT, 0) / total + DISCOUNT * words / total * start * (both[w] / of_start[s] if both[w] else 1))
        return logs[1] - logs[0]

    for t in texts:
        words = bare(t)
        each = [weight(w) for w in words]
        top = sorted((weight(w) for w in set(words)), reverse=True)[:3]
        n = max(len(words), 1)
        yield sum(each) / n, sum(top) / max(len(top), 1), sum(max(x - 1.5, 0) for x in each) / math.sqrt(n), math.log1p(len(words))


def test_word_comparison_equals_a_plain_statement(spark):
    texts = [*_texts(40), "", None, " \n", "... !!", "unheard", "Nitwit nitwit", "ÜBER über", "a" * 5000]
    examples = [(int(i % 4 == 0), t) for i, t in enumerate(texts[:30])]
    weights, other = word_weights(spark.createDataFrame(examples, "toxic int, body string"))
    for found, want in zip(compared(documents(spark, texts).repartition(1), weights, other).orderBy("doc_id").collect(), _plain(examples, texts)):
        assert [found[c] for c in FEATURES] == pytest.approx(want, abs=1e-5), texts[found.doc_id]


def test_held_out_texts_are_told_apart(spark, scratch):
    texts = list(_texts(600))
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.range(600).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("toxic"))
    labels.write.parquet(f"{scratch}/labels.parquet")
    found = jobs.toxic_documents(spark, str(scratch)).orderBy("doc_id").collect()
    judged = [(r.doc_id % 4 == 0, r.predicted == 1) for r in found if r.held_out]
    assert len(found) == 600 and len(judged) > 90
    assert sum(a == b for a, b in judged) >= 0.97 * len(judged)

    # Labels that are held out have no say.
    (scratch / "other").mkdir()
    documents(spark, texts).write.parquet(f"{scratch}/other/documents.parquet")
    labels.withColumn("toxic", F.when(held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))).write.parquet(f"{scratch}/other/labels.parquet")
    assert jobs.toxic_documents(spark, f"{scratch}/other").orderBy("doc_id").collect() == found


def test_odd_and_empty_tables(spark):
    labels = spark.createDataFrame([(4, 1), (4, 0), (6, 0), (7, None), (None, 1), (5, 0), (99, 1)], LABELS)
    odd = odd_documents(spark)
    scored = score_toxicity(odd, labels, learn=F.col("doc_id") < 6, check=F.col("doc_id") == 6)
    rows = scored.collect()
    assert scored.columns == ["doc_id", "score", "predicted"] and sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in odd.collect())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert len({r.score for r in rows if r.doc_id in (1, 2, 3)}) == 1  # none of them has words
    for docs, known in ((empty_documents(spark), labels), (odd, labels.limit(0))):
        assert score_toxicity(docs, known, F.lit(True), F.lit(False)).where("score != 0").count() == 0
