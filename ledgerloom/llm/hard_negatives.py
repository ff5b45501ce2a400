"""Hard negatives for contrastive training: rows of another label that resemble an anchor, but less than its positives.

Anchors are searched in clusters. For a cluster, candidates are sorted once by
an upper bound of their inner product with any of its anchors, from the angle
between candidate and cluster centre. Every anchor walks down that list and
stops where the bound certifies that nothing below can enter its result.

Anchors and candidates are cut into blocks, and every two blocks meet in one
task; the results of all blocks are then merged per anchor. Both searches, for
positives and for negatives, work this way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.llm.vectors import matrix, of_one_length
from ledgerloom.storage import stage_table

ANCHORS_AT_ONCE = 65_536
ROWS_AT_ONCE = 16_384
CLUSTER = 64  # anchors that share a list, on average
STEP = 2048  # candidates that a cluster looks at between two checks
PLACES = 1 << 20  # a candidate's place in its block is below this
NONE = np.iinfo(np.int64).min


def clusters(vectors: np.ndarray, rounds: int = 5) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Groups of similar directions: members, centre, and the largest angle between the two."""
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    unit = vectors / np.where(length, length, 1)
    centres = unit[::CLUSTER].copy()
    for _ in range(rounds):
        nearest = (unit @ centres.T).argmax(1)
        for k in np.unique(nearest):
            mean = unit[nearest == k].sum(0)
            if norm := np.linalg.norm(mean):
                centres[k] = mean / norm
    nearest = (unit @ centres.T).argmax(1)
    for k in np.unique(nearest):
        members = np.flatnonzero(nearest == k)
        yield members, centres[k], float(np.arccos(np.clip(unit[members] @ centres[k], -1, 1)).max())


def shared_list(candidates: np.ndarray, centre: np.ndarray, spread: float) -> tuple[np.ndarray, np.ndarray]:
    """The candidates by falling bound of their inner product with a cluster's anchors, and the bounds for anchors of length one."""
    length = np.linalg.norm(candidates, axis=1)
    angle = np.arccos(np.clip(candidates @ centre / np.where(length, length, 1), -1, 1))
    bound = length * np.cos(np.maximum(angle - spread - 1e-7, 0))
    order = np.argsort(-bound, kind="stable")
    return order, bound[order]


def walk(anchors: dict, candidates: dict, order: np.ndarray, bound: np.ndarray, same_label: bool, count: int) -> np.ndarray:
    """For each anchor the ``count`` best candidates with a score from ``low`` to ``high``.

    Candidates are in the order of their ids. A find is written as its score times
    ``PLACES`` minus its place, so that of equal scores the smaller id is the
    larger number; ``NONE`` stands for no find.
    """
    best = np.full((len(anchors["x"]), count), NONE)
    norms, going = np.linalg.norm(anchors["x"], axis=1), np.arange(len(best))
    for at in range(0, len(order), STEP):
        # An equal score may still win by its id.
        score = np.where(best[going, -1] == NONE, -np.inf, -(-best[going, -1] // PLACES))
        going = going[bound[at] * norms[going] * (1 + 1e-9) + 1e-6 >= np.maximum(score, anchors["low"][going])]
        if not len(going):
            break
        mine, part = {name: values[going] for name, values in anchors.items()}, order[at : at + STEP]
        scores = np.rint(mine["x"] @ candidates["x"][part].T).astype(np.int64)
        fits = (mine["label"][:, None] == candidates["label"][part]) == same_label
        fits &= (scores >= mine["low"][:, None]) & (scores <= mine["high"][:, None]) & (mine["id"][:, None] != candidates["id"][part])
        new = np.where(fits, scores * PLACES - part, NONE)
        better = (new > best[going, -1:]).any(1)
        both = np.concatenate([best[going[better]], new[better]], 1)
        best[going[better]] = np.sort(np.partition(both, -count, 1)[:, -count:], 1)[:, ::-1]
    return best


def best_matches(anchors: DataFrame, rows: DataFrame, width: int, same_label: bool, count: int) -> DataFrame:
    """(anchor, nth, row_id, score, rank): the best ``count`` rows in each range of scores of each anchor.

    ``anchors`` has row_id, label, x, and the bounds ``low`` and ``high`` of its
    ranges as two arrays; ``rows`` has row_id, label and x.
    """
    row_blocks = -(-rows.count() // ROWS_AT_ONCE) or 1
    anchor_blocks = -(-anchors.count() // ANCHORS_AT_ONCE) or 1
    block = lambda n: F.pmod(F.xxhash64("row_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    searched = anchors.select("*", block(anchor_blocks).alias("one"), every(row_blocks).alias("two"))
    offered = rows.select("row_id", "label", "x", block(row_blocks).alias("two"), every(anchor_blocks).alias("one"))

    def met(searched: pa.Table, offered: pa.Table) -> pa.Table:
        columns = {"anchor": [], "nth": [], "row_id": [], "score": []}
        if len(searched) and len(offered):
            offered = offered.sort_by("row_id").combine_chunks()
            numbers = lambda table, name: table.column(name).to_numpy()
            vectors = lambda table: matrix(table.column("x").combine_chunks(), width).astype(float)
            candidates = {"id": numbers(offered, "row_id"), "label": numbers(offered, "label"), "x": vectors(offered)}
            ids, labels, x = numbers(searched, "row_id"), numbers(searched, "label"), vectors(searched)
            low, high = searched.column("low").to_pylist(), searched.column("high").to_pylist()
            for members, centre, spread in clusters(x):
                order, bound = shared_list(candidates["x"], centre, spread)
                ranges = [(m, k, low[m][k], high[m][k]) for m in members for k in range(len(low[m]))]
                if not ranges:
                    continue
                who, nth, least, most = map(np.array, zip(*ranges))
                mine = {"id": ids[who], "label": labels[who], "x": x[who], "low": least, "high": most}
                best = walk(mine, candidates, order, bound, same_label, count)
                search, place = np.nonzero(best != NONE)
                found = best[search, place]
                score = -(-found // PLACES)
                for name, values in zip(columns, (ids[who[search]], nth[search], candidates["id"][score * PLACES - found], score)):
                    columns[name].append(values)
        schema = {"anchor": np.int64, "nth": np.int32, "row_id": np.int64, "score": np.int64}
        return pa.table({name: np.concatenate([*columns[name], np.empty(0, kind)]).astype(kind) for name, kind in schema.items()})

    searched = searched.toDF(*searched.columns)  # both sides may stem from one table
    found = searched.groupBy("one", "two").cogroup(offered.groupBy("one", "two")).applyInArrow(met, "anchor bigint, nth int, row_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("anchor", "nth").orderBy(F.desc("score"), "row_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame,
    anchors: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
) -> DataFrame:
    """Up to ``negatives`` rows per anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vector`` is an array of whole numbers; a score is the inner product with
    the anchor, exact up to 2^42. Higher scores come first, ties by smaller key.
    Anchors are the rows that meet the condition ``anchors``. An anchor's
    positives are the best rows of its label, and negatives the best rows of other
    labels with ``least`` to ``most`` percent of the positive's score.

    Rows without key, label or vector, and vectors of another length than the
    commonest, take no part. Rows with the anchor's key are never its partners;
    of several anchors with one key, that with the smallest label and vector counts.
    """
    output = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    picked = rows.select(F.col(key).cast("bigint").alias("row_id"), F.col(label).cast("bigint").alias("label"), F.col(vector).alias("x"), anchors.alias("is_anchor"))
    known, width = of_one_length(picked.where(F.col("row_id").isNotNull() & F.col("label").isNotNull() & (F.size("x") > 0)), "x")
    if not width:
        return rows.sparkSession.createDataFrame([], output)
    known = stage_table(known)
    asked = known.where("is_anchor").groupBy("row_id").agg(F.min(F.struct("label", "x")).alias("a")).select("row_id", "a.*")
    anywhere = [F.array(F.lit(sign * (1 << 62))).alias(name) for sign, name in ((-1, "low"), (1, "high"))]
    near = best_matches(asked.select("*", *anywhere), known, width, True, positives)
    near = stage_table(near.select("anchor", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("nth")))

    scores = near.groupBy(F.col("anchor").alias("row_id")).agg(F.sort_array(F.collect_list(F.struct("nth", "positive_score"))).alias("p"))
    share = lambda percent, rounded: F.transform("p", lambda p: rounded(p["positive_score"] * percent / 100).cast("bigint"))
    ranged = asked.join(scores, "row_id").select("row_id", "label", "x", share(least, F.ceil).alias("low"), share(most, F.floor).alias("high"))
    far = best_matches(ranged, known, width, False, negatives)
    return far.join(near, ["anchor", "nth"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
