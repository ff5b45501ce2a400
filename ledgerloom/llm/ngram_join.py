"""Near-duplicate groups by the Jaccard similarity of word n-grams, through prefix trees.

1. Every text becomes a set of n-gram hashes and the signatures of that set.
   Any two similar sets share a signature.
2. Rows sorted by signature link each set to the first one with the same
   signature. These stars grow with the number of sets, not of pairs, and all
   sets with a common signature lie in one star.
3. Outlines of the sets tell which of them resemble none of their star and leave
   it. The sets of stars that still hang together meet in a prefix tree, which
   reports links that connect what its similar pairs connect. Places that would
   be too large are cut into blocks, of which every two meet.
4. Labels run along the links until all sets of a group agree.

Texts with equal sets count as one set throughout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.llm.batches import one_by_one, release
from ledgerloom.llm.prefix_tree import similar_groups
from ledgerloom.llm.shingles import CELLS, NONE, each_set, outline, signatures, with_partner
from ledgerloom.llm.text import numbered, whole_text
from ledgerloom.operators.dims import bounded_broadcast
from ledgerloom.storage import stage_table

BLOCK_SHINGLES = 3_000_000
BLOCK_SETS = 50_000
PLACES_BYTES = 128 << 20
LARGE_BYTES = 4 << 20  # of a place before which memory of earlier ones is handed back
SAMPLED = 8  # one text in so many is searched for signatures of common passages,
COMMON = 4  # which occur in so many of these,
MOST_COMMON = 1 << 20  # and of which no more are kept


def _name(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def connected(links: DataFrame) -> DataFrame:
    """(id, label) for every id in ``links`` (a, b): the smallest id it is connected with."""
    both = stage_table(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = stage_table(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("label")))
    while True:
        # Take the smallest label next door, then the label of that label.
        seen = both.join(labels.toDF("b", "near"), "b").groupBy(F.col("a").alias("id")).agg(F.min("near").alias("near"))
        hop = labels.join(seen, "id").select("id", "label", F.least("label", "near").alias("lower"))
        jump = hop.join(labels.toDF("lower", "further"), "lower").select("id", F.least("lower", "further").alias("label"), (F.col("further") < F.col("label")).alias("moved"))
        labels = stage_table(jump)
        if labels.filter("moved").isEmpty():
            return labels.drop("moved")
        labels = labels.drop("moved")


def _in_blocks(members: DataFrame, weight: Column, limit: int) -> DataFrame:
    """(place, member, one, two): the members of each place in blocks of at most about ``limit``, for every two blocks once.

    Nearly all places are one block.
    """
    before = F.sum("weight").over(Window.partitionBy("place").orderBy("member")) - F.col("weight")
    dealt = members.select("place", "member", weight.cast("bigint").alias("weight")).withColumn("block", F.floor(before / limit))
    dealt = dealt.withColumn("last", F.max("block").over(Window.partitionBy("place")))
    dealt = dealt.select("place", "member", "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("last"))).alias("other"))
    return dealt.select("place", "member", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))


def _meeting_places(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(place, member, n): where sets meet to be compared, so that any two similar ones of a star in ``pairs`` meet.

    Sets that resemble none of their star by their outlines leave it. Stars that
    still hang together are one place, which their sets reach once instead of once
    for every star. Where that would be more than a block, the stars are the places.
    """

    def resembling(table: pa.Table) -> pa.Table:
        outlines = np.frombuffer(b"".join(table.column("outline").to_pylist()), np.uint8).reshape(len(table), CELLS)
        return table.select(["place", "member"]).filter(pa.array(with_partner(outlines, table.column("n").to_numpy(), percent)))

    stars = pairs.union(pairs.select("star", F.col("star").alias("member")).distinct()).toDF("place", "member")
    met = _in_blocks(stars, F.lit(1), BLOCK_SETS).join(sets, "member").groupBy("place", "one", "two")
    # A star's own number is negative, as its centre may have left it.
    stars = met.applyInArrow(resembling, "place bigint, member bigint").distinct().select((-1 - F.col("place")).alias("place"), "member")
    stars = stage_table(stars.join(sets.select("member", "n"), "member").select("place", "member", "n"))
    hung = connected(stars.select(F.col("place").alias("a"), F.col("member").alias("b"))).where("id >= 0").toDF("member", "place")
    hung = stage_table(hung.join(sets.select("member", "n"), "member"))
    large = stage_table(hung.groupBy("place").agg(F.sum("n").alias("total")).where(F.col("total") > BLOCK_SHINGLES).select("place"))
    apart = stars.join(hung.join(large, "place", "left_semi"), "member", "left_semi")
    return hung.join(large, "place", "left_anti").select("place", "member", "n").unionByName(apart)


def near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text", number: str | None = None
) -> DataFrame:
    """One row per row of ``docs``: key, n_shingles and component_id.

    Two texts link when 100 times the number of common ``size``-word shingles
    is at least ``percent`` times that of all their shingles. ``component_id``
    is the smallest key reachable by links, the row's own included. Null,
    empty and blank texts have no shingles and link with nothing. Repeated
    rows count as copies; null keys are ignored where a group has others.
    ``docs`` is read several times. ``number`` names a column that tells its rows
    apart, see ``text.numbered``; by default one is made.
    """
    key_type = dict(docs.dtypes)[key]
    rows = (docs if number else numbered(docs, "row_number")).select(F.col(number or "row_number").alias("row"), F.col(key).alias("row_id"), whole_text(F.col(text)).alias("body"))

    def described(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [(len(s), _name(s), outline(s)) for s in each_set(batch.column(2), size)]
        sizes, names, outlines = zip(*found) if found else ([], [], [])
        columns = [*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(outlines, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["row", "row_id", "n_shingles", "set_name", "outline"])

    def signed(some: DataFrame, common: np.ndarray = NONE) -> DataFrame:
        def marked(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [signatures(s, percent, common).view(np.int64) for s in each_set(batch.column(1), size)]
            row = batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found])))
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), row], names=["signature", "row"])

        return some.select("row", "body").mapInArrow(one_by_one(marked), "signature bigint, row bigint")

    texts = stage_table(rows.mapInArrow(one_by_one(described), f"row bigint, row_id {key_type}, n_shingles bigint, set_name binary, outline binary"))
    sets = texts.filter("n_shingles > 0").groupBy("set_name").agg(F.min("row").alias("set_id"), F.min("row_id").alias("holder"), F.first("n_shingles").alias("n"), F.first("outline").alias("outline"))
    sets = stage_table(sets)

    def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, centre = None, None
        for batch in batches:
            signature, row = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            new = np.concatenate([[signature[0] != last], signature[1:] != signature[:-1]])
            centres = np.concatenate([[centre if centre is not None else -1], row[new]])[np.cumsum(new)]
            last, centre = signature[-1], centres[-1]
            pairs = np.unique(np.stack([centres, row], 1)[centres != row], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["centre", "row"])

    # Passages that many texts share make signatures of their own. A sample finds them; links don't depend on it.
    often = signed(rows.where(F.pmod(F.xxhash64("row"), F.lit(SAMPLED)) == 0)).groupBy("signature").count().where(F.col("count") >= COMMON)
    common = often.orderBy(F.desc("count"), "signature").limit(MOST_COMMON).select("signature").toPandas()["signature"].to_numpy(np.int64)
    marks = signed(rows, np.sort(common.view(np.uint64))).repartition("signature").sortWithinPartitions("signature", "row")
    pairs = marks.mapInArrow(stars, "centre bigint, row bigint").distinct()
    set_of = texts.select("row", "set_name").join(sets.select("set_name", "set_id"), "set_name").select("row", "set_id")
    pairs = pairs.join(set_of.toDF("row", "member"), "row").join(set_of.toDF("centre", "star"), "centre").filter("member != star").select("star", "member").distinct()
    members = _meeting_places(stage_table(pairs), sets.select(F.col("set_id").alias("member"), "n", "outline"), percent)
    dealt = stage_table(_in_blocks(members, F.col("n"), BLOCK_SHINGLES))

    def contents(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [x.tobytes() for x in each_set(batch.column(4), size)]
        return pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(found, pa.binary())], names=["place", "member", "one", "two", "shingles"])

    def linked(table: pa.Table) -> pa.Table:
        if table.nbytes > LARGE_BYTES:
            release()
        found = dict(zip(table.column("member").to_pylist(), table.column("shingles").to_pylist()))
        ids = list(found)
        links = similar_groups([np.frombuffer(x, np.uint64) for x in found.values()], percent)
        return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()), "b": pa.array([ids[j] for _, j in links], pa.int64())})

    # A set's id is the number of the first row that has it. While the list of places is small, only texts on it are moved.
    texts_met = rows.select(F.col("row").alias("member"), "body").join(bounded_broadcast(dealt, PLACES_BYTES), "member")
    shingles = texts_met.select("place", "member", "one", "two", "body").mapInArrow(one_by_one(contents), "place bigint, member bigint, one bigint, two bigint, shingles binary")
    met = shingles.groupBy("place", "one", "two").applyInArrow(linked, "a bigint, b bigint")
    labels = connected(stage_table(met))

    grouped = sets.join(labels.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    smallest = grouped.groupBy("label").agg(F.min("holder").alias("component_id"))
    component = grouped.join(smallest, "label").select("set_name", "component_id")
    return (
        texts.select("row_id", "n_shingles", "set_name")
        .join(component, "set_name", "left")
        .select(F.col("row_id").alias(key), "n_shingles", F.coalesce("component_id", "row_id").alias("component_id"))
    )
