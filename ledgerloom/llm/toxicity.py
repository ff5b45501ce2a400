"""Toxicity of texts by two Kneser-Ney models, one of toxic and one of ordinary examples.

A word's probability under a label comes from how often its examples use it.
What discounting takes from frequent words goes to how many different words of
that label share the word's beginning, and from there to counts of both labels
together. Rare expressions so differ between the models only as far as the
examples tell. A text is judged by the difference of its log-likelihoods per
word, over all of it and over its most telling words, and a small regression on
examples that the counts don't contain turns this into a probability.

The word table grows with the examples and is never held whole: texts are cut
into blocks, a block asks for its distinct words by hash, and the parts of the
table answer.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.packed import packed, unpacked
from ledgerloom.llm.text import whole_text
from ledgerloom.llm.tokens import slices, split_words
from ledgerloom.operators.dims import bounded_broadcast
from ledgerloom.storage import stage_table

BEGINNING = 6  # characters of a word that others share with it
DISCOUNT = 0.75
TELLING = 3  # words of a text that are looked at on their own
EXAMPLES = 20_000  # texts that the regression is fitted to, chosen by hash
MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
FEATURES = ["per_word", "telling", "excess", "length"]
# What the regression assumes before it has seen examples: intercept, then a weight for each feature.
EXPECTED = np.array([-4.0, 0.0, 1.0, 1.0, 0.0])


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Word offsets, word numbers and distinct words: lower-case, without ASCII marks at their ends."""
    offsets, numbers, raw = split_words(pc.utf8_lower(texts))
    bare = pc.utf8_trim(raw, characters=MARKS).dictionary_encode()
    numbers = bare.indices.to_numpy()[numbers] if len(raw) else numbers
    full = pc.not_equal(bare.dictionary, "").to_numpy(zero_copy_only=False)[numbers] if len(raw) else np.empty(0, bool)
    return np.concatenate([[0], np.cumsum(full)])[offsets], numbers[full], bare.dictionary


def _keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' hashes, the hashes of their distinct beginnings, and the beginning of each word."""
    starts = pc.utf8_slice_codeunits(words, 0, BEGINNING).dictionary_encode()
    hashed = lambda texts, seed: np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in texts.to_pylist()), np.uint64, len(texts)).view(np.int64)
    return hashed(words, 0), hashed(starts.dictionary, 1), starts.indices.to_numpy()


def _counts(examples: DataFrame) -> DataFrame:
    """For ``examples`` (toxic, body): every distinct word and how often toxic and ordinary texts use it."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, numbers, words = _words(batch.column(1))
            of_toxic = np.repeat(batch.column(0).to_numpy(zero_copy_only=False) == 1, np.diff(offsets))
            key, start, which = _keys(words)
            toxic, all_uses = (np.bincount(x, minlength=len(words)) for x in (numbers[of_toxic], numbers))
            columns = [key, start[which], toxic, all_uses - toxic]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["word", "start", "toxic", "ordinary"])

    seen = examples.mapInArrow(counted, "word bigint, start bigint, toxic bigint, ordinary bigint").where("toxic + ordinary > 0")
    return seen.groupBy("word", "start").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def word_weights(examples: DataFrame) -> tuple[DataFrame, float] | None:
    """How much likelier toxic texts use a word, as the difference of log-probabilities, for ``examples`` (toxic, body).

    (key, weight) for the hash of every word and, for words not listed, of every
    beginning; and the weight of all others. None unless both labels have words.
    """
    labels = ["toxic", "ordinary"]
    words = stage_table(_counts(examples))
    known = lambda label: F.count_if(F.col(label) > 0).alias(f"{label}_words")
    starts = stage_table(words.groupBy("start").agg(*map(known, labels), F.count(F.lit(1)).alias("words"), F.sum(F.col("toxic") + F.col("ordinary")).alias("uses")))
    total = words.agg(*[F.sum(c).alias(c) for c in labels], *map(known, labels), F.count(F.lit(1)).alias("words")).first()
    if not (total["toxic"] and total["ordinary"]):
        return None
    open_starts = starts.agg(*[F.count_if(F.col(f"{c}_words") > 0).alias(c) for c in labels]).first()

    kept = lambda count: F.greatest(count - DISCOUNT, F.lit(0.0))
    left = {c: DISCOUNT * total[f"{c}_words"] / total[c] for c in labels}  # what discounting frees, by label
    left_of_starts = {c: DISCOUNT * open_starts[c] / total[f"{c}_words"] for c in labels}

    def start_share(label: str) -> Column:
        return kept(F.col(f"{label}_words")) / total[f"{label}_words"] + left_of_starts[label] * F.col("words") / total["words"]

    def probability(label: str) -> Column:
        return kept(F.col(label)) / total[label] + left[label] * start_share(label) * (F.col("toxic") + F.col("ordinary")) / F.col("uses")

    ratio = lambda value: F.log(value("toxic") / value("ordinary")).cast("float").alias("weight")
    listed = words.join(starts, "start").select(F.col("word").alias("key"), ratio(probability))
    begun = starts.select(F.col("start").alias("key"), ratio(lambda label: left[label] * start_share(label)))
    other = math.log(left["toxic"] * left_of_starts["toxic"] / (left["ordinary"] * left_of_starts["ordinary"]))
    return listed.unionByName(begun), other


def _asked(words: pa.Array, parts: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What a block asks the word table: its name, the keys in the order of the parts, their parts, and where words and beginnings lie in it."""
    word, start, which = _keys(words)
    keys = np.concatenate([word, start])
    part = (keys % parts).astype(np.int32)
    order = np.lexsort((keys, part))
    place = np.empty(len(keys), np.int64)
    place[order] = np.arange(len(keys))
    return xxhash.xxh3_64_intdigest(keys[order].tobytes()) >> 1, keys[order], part[order], place[: len(word)], place[len(word) :][which]


def compared(docs: DataFrame, weights: DataFrame, other: float, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key and ``FEATURES``, from the weights of its words.

    ``docs`` is read twice and must give the same rows in the same order each
    time, as stored tables do.
    """
    key_type, parts = dict(docs.dtypes)[key], 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).alias("row_id"), whole_text(F.col(text)).alias("body"))

    def questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            name, keys, part, _, _ = _asked(_words(batch.column(1))[2], parts)
            held = np.unique(part)
            bounds = np.searchsorted(part, np.append(held, parts))
            data = [keys[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(np.full(len(held), name)), pa.array(data, pa.binary())], names=["part", "block", "keys"])

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, numbers, words = _words(batch.column(1))
            name, _, _, place, start = _asked(words, parts)
            order = np.argsort(place)
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            ids, data = [None], [packed(np.concatenate([place[order], start[order]]))]
            for a, b in slices(offsets):
                # Distinct words of each text, by rank, as steps from one to the next, and how often each occurs.
                text_of = np.repeat(np.arange(b - a), np.diff(offsets[a : b + 1]))
                pairs, uses = np.unique(text_of << 32 | rank[numbers[offsets[a] : offsets[b]]], return_counts=True)
                distinct, ranks = np.bincount(pairs >> 32, minlength=b - a), pairs & 0xFFFFFFFF
                steps = np.diff(ranks, prepend=0)
                first = (np.cumsum(distinct) - distinct)[distinct > 0]
                steps[first] = ranks[first]
                ids.append(batch.column(0).slice(a, b - a).to_pylist())
                data.append(packed(np.concatenate([[b - a], distinct, steps, uses])))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), name)), pa.array(ids, pa.list_(batch.schema.field(0).type)), pa.array(data, pa.binary())], names=["block", "ids", "bag"])

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, known, weight = None, [], []
        for batch in batches:  # per part: the table's rows by key, then what the blocks ask
            part, block = batch.column(0).to_numpy(), batch.column(1)
            asked = block.is_valid().to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero((part[1:] != part[:-1]) | (asked[1:] != asked[:-1])) + 1), len(part)]
            replies = []
            for a, b in zip(cuts[:-1], cuts[1:]):
                if part[a] != current:
                    current, known, weight = part[a], [np.empty(0, np.int64)], [np.empty(0, np.float32)]
                if not asked[a]:
                    known.append(batch.column(3).slice(a, b - a).to_numpy())
                    weight.append(batch.column(4).slice(a, b - a).to_numpy())
                    continue
                known, weight = [np.concatenate(known)], [np.concatenate(weight)]
                for data in batch.column(2).slice(a, b - a).to_pylist():
                    keys = np.frombuffer(data, np.int64)
                    at = np.searchsorted(known[0], keys)
                    found = at < len(known[0])
                    found[found] = known[0][at[found]] == keys[found]
                    reply = np.full(len(keys), np.nan, np.float32)
                    reply[found] = weight[0][at[found]]
                    replies.append(reply.tobytes())
            yield pa.RecordBatch.from_arrays([block.filter(pa.array(asked)), pa.array(part[asked]), pa.array(replies, pa.binary())], names=["block", "part", "weights"])

    def joined(bags: pa.Table, replies: pa.Table) -> pa.Table:
        # Equal blocks ask the same, so an answer may come several times.
        by_part = dict(zip(replies.column("part").to_pylist(), replies.column("weights").to_pylist()))
        answer = np.frombuffer(b"".join(by_part[p] for p in sorted(by_part)), np.float32)
        whole = bags.column("ids").is_null().to_pylist().index(True)
        place, start = np.split(unpacked(bags.column("bag")[whole].as_py()).astype(np.int64), 2)
        of_word = np.where(np.isnan(answer[place]), answer[start], answer[place])
        of_word = np.where(np.isnan(of_word), other, of_word)
        ids, found = [], [np.zeros((0, len(FEATURES)))]
        for own, bag in zip(bags.column("ids"), bags.column("bag")):
            if own.is_valid:
                ids.append(own.values)
                found.append(_features(unpacked(bag.as_py()).astype(np.int64), of_word))
        found = np.concatenate(found)
        return pa.table([pa.chunked_array(ids, bags.schema.field("ids").type.value_type), *map(pa.array, found.T)], names=[key, *FEATURES])

    table = weights.select(F.pmod("key", F.lit(parts)).cast("int").alias("part"), F.lit(None).cast("bigint").alias("block"), F.lit(None).cast("binary").alias("keys"), "key", "weight")
    asked = rows.mapInArrow(questions, "part int, block bigint, keys binary").select("*", F.lit(None).cast("bigint").alias("key"), F.lit(None).cast("float").alias("weight"))
    met = table.union(asked).repartition("part").sortWithinPartitions("part", F.asc_nulls_first("block"), "key")
    replies = met.mapInArrow(answers, "block bigint, part int, weights binary")
    held = rows.mapInArrow(bags, f"block bigint, ids array<{key_type}>, bag binary")
    return held.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(joined, f"`{key}` {key_type}, {', '.join(f'{c} double' for c in FEATURES)}")


def _features(bag: np.ndarray, of_word: np.ndarray) -> np.ndarray:
    """``FEATURES`` of each text of a bag."""
    n, bag = int(bag[0]), bag[1:]
    distinct, (steps, uses) = bag[:n], np.split(bag[n:], 2)
    text = np.repeat(np.arange(n), distinct)
    before = (np.cumsum(distinct) - distinct)[text]
    upto = np.concatenate([[0], np.cumsum(steps)])
    weight = of_word[upto[1:] - upto[before]]
    length = np.bincount(text, uses, n)
    # The most telling words come first in each text.
    order = np.lexsort((-weight, text))
    top = order[np.arange(len(order)) - before < TELLING]
    shown = np.minimum(distinct, TELLING)
    return np.stack(
        [
            np.bincount(text, weight * uses, n) / np.maximum(length, 1),
            np.bincount(text[top], weight[top], n) / np.maximum(shown, 1),
            np.bincount(text, np.maximum(weight - 1.5, 0) * uses, n) / np.sqrt(np.maximum(length, 1)),
            np.log1p(length),
        ],
        1,
    )


def _fitted(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Regression weights: between ``EXPECTED``, without examples, and what many examples say."""
    x, beta = np.c_[np.ones(len(x)), x], EXPECTED.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta)), x.T @ (y - p) - 0.1 * (beta - EXPECTED))
        beta = beta + step * min(1.0, 2 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-8:
            break
    return beta


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, check: Column, key: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """One row per row of ``docs``: its key, ``score`` from 0 to 1, and ``predicted``, 1 from a score of 0.5.

    ``labels`` has the key and a label, 1 for toxic and 0 for ordinary. The
    conditions ``learn`` and ``check`` on the key choose the examples that are
    counted and, apart from these, those that the regression is fitted to; other
    labels are never read. Of several labels of one key the largest counts; null
    ones don't. Null, empty and blank texts have no words and are scored all the
    same. Without words of both labels all texts are scored alike.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
    known = known.select(F.col(key).alias("labelled"), F.col(label).alias("toxic"), learn.alias("counts"), check.alias("checks"))
    known = known.groupBy("labelled", "counts", "checks").agg(F.max("toxic").alias("toxic"))
    rows = docs.select(F.col(key), F.col(text))
    # Two numbers a label: broadcast while they are small, else labelled texts are shuffled.
    examples = rows.join(bounded_broadcast(known.where("counts").select("labelled", "toxic")), F.col(key) == F.col("labelled"))
    model = word_weights(examples.select("toxic", whole_text(F.col(text)).alias("body")))
    if model is None:
        return docs.select(F.col(key), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    found = stage_table(compared(rows, *model, key, text))
    held_back = found.join(known.where("checks AND NOT counts"), F.col(key) == F.col("labelled"))
    sample = held_back.orderBy(F.xxhash64("labelled"), *FEATURES).limit(EXAMPLES).select("toxic", *FEATURES).toPandas()
    beta = _fitted(sample[FEATURES].to_numpy(float), sample["toxic"].to_numpy(float))
    total = functools.reduce(lambda a, b: a + b, [F.lit(float(w)) * F.col(c) for w, c in zip(beta[1:], FEATURES)], F.lit(float(beta[0])))
    score = 1 / (1 + F.exp(-total))
    return found.select(F.col(key), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
