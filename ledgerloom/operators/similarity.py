"""Near-duplicate workbooks: Jaccard links and their connected components.

A file's set is its distinct (state, total_gross_amount) pairs; two files of
the same month are linked when |A ∩ B| / |A ∪ B| >= t. The groups are exact,
though few pairs are compared:

1. Files with identical sets are linked by definition; each such group is
   collapsed to one representative.
2. Linked sets differ in so few elements that they agree in one of a few parts.
   Sets that agree in a part are described by how they differ from the most
   usual of them. Two sets are linked exactly if leaving few enough of these
   differences out makes them equal, so they meet at what is left. Whoever needs
   to leave out least there is linked with everyone who has a link there: one
   link per set and meeting place does, however many copies a month has.
3. Sets with too many differences to leave out in every way are compared in
   pairs. Two linked sets share one of the first ``|s| - ceil(t |s|) + 1``
   elements of each, rarest first, and such sets have rare elements.
4. Components are found by iterative min-label propagation; each round is
   checkpointed so lineage stays short, and rounds stop when no label moves.

Elements are compared by 64-bit hashes within a month.
"""

from __future__ import annotations

from fractions import Fraction
from math import comb

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..storage import stage, stage_table

WAYS = 512  # to leave out differences of one set, at most
PARTS = 8  # that sets are cut into, at most


def file_sets(fact_with_file: DataFrame) -> DataFrame:
    """Distinct elements per file: ``(file_id, disbursement_date, elems)``."""
    elems = F.sort_array(F.collect_set(F.xxhash64("state", "total_gross_amount")))
    return fact_with_file.groupBy("file_id", "disbursement_date").agg(elems.alias("elems"))


def rarest_first(sets: DataFrame) -> DataFrame:
    """``sets`` (id, disbursement_date, elems) with elements in order of their frequency in the month, and how usual the set is."""
    elems = sets.select("id", "disbursement_date", F.explode("elems").alias("elem"))
    freq = elems.groupBy("disbursement_date", "elem").agg(F.count("*").alias("freq"))
    ranked = elems.join(freq, ["disbursement_date", "elem"]).groupBy("id", "disbursement_date")
    ranked = ranked.agg(F.sort_array(F.collect_list(F.struct("freq", "elem"))).alias("ranked"), F.sum("freq").alias("usual"))
    return ranked.select("id", "disbursement_date", F.col("ranked.elem").alias("elems"), F.size("ranked").alias("size"), "usual")


def _most_differences(left_out: int) -> int:
    """How many differences a set may have so that leaving out up to ``left_out`` of them takes at most ``WAYS`` ways."""
    return max(m for m in range(WAYS) if sum(comb(m, i) for i in range(left_out + 1)) <= WAYS)


def _differences(sets: DataFrame, t: Fraction) -> DataFrame:
    """Per set and part, how the set differs from the most usual one that agrees in the part.

    ``most`` is how many differences it may leave out to meet a linked set;
    ``few`` whether all ways to do so can be listed.
    """
    same, other = t.denominator + t.numerator, t.denominator - t.numerator
    usual_size = sets.agg(F.percentile_approx("size", 0.99)).first()[0] or 0
    # Linked sets differ in at most other * (|A| + |B|) / same elements, and agree in any further part.
    parts = min(2 * usual_size * other // same + 1, PARTS)
    agreed = F.array(*[F.xxhash64(F.lit(k), F.filter("elems", lambda e: F.pmod(e, F.lit(parts)) == k)) for k in range(parts)])
    members = sets.withColumn("agreed", F.explode(agreed))
    middles = members.groupBy("disbursement_date", "agreed").agg(F.max(F.struct("usual", "id"))["id"].alias("middle"), F.max("size").alias("largest"))
    members = members.join(middles, ["disbursement_date", "agreed"]).join(sets.select(F.col("id").alias("middle"), F.col("elems").alias("usual_elems")), "middle")
    differing = F.concat(F.array_except("elems", "usual_elems"), F.array_except("usual_elems", "elems"))
    partner = F.least(F.col("largest"), F.floor(F.col("size") * t.denominator / t.numerator))
    members = members.withColumn("differing", differing).withColumn("most", F.floor(other * (F.col("size") + partner) / same).cast("int"))
    limits = F.array(*[F.lit(_most_differences(n)) for n in range(WAYS.bit_length())])
    listable = F.size("differing") <= F.get(limits, F.least("most", F.lit(WAYS.bit_length() - 1)))
    few = listable & (2 * other * F.col("size") < parts * same)
    return members.select("id", "disbursement_date", "agreed", "size", "differing", "most", few.alias("few"))


def _meeting_links(described: DataFrame, t: Fraction) -> DataFrame:
    """One link ``(a, b)`` per set and place where it meets a set it is linked with."""
    same, other = t.denominator + t.numerator, t.denominator - t.numerator
    everything = F.aggregate("differing", F.lit(0).cast("bigint"), lambda x, e: x.bitwiseXOR(e))
    option = lambda rest, out: F.struct(rest.alias("rest"), out.cast("int").alias("out"))
    without = lambda found, e: F.transform(F.filter(found, lambda s: s["out"] < F.col("most")), lambda s: option(s["rest"].bitwiseXOR(e), s["out"] + 1))
    options = F.aggregate("differing", F.array(option(everything, F.lit(0))), lambda found, e: F.concat(found, without(found, e)))
    met = described.select("id", "disbursement_date", "agreed", "size", F.inline(options))
    # |A ∩ B| >= t |A ∪ B| holds exactly if the needs of A and B add up to 0 or less.
    met = met.select("id", "disbursement_date", "agreed", "rest", (same * F.col("out") - other * F.col("size")).alias("need"))
    place = Window.partitionBy("disbursement_date", "agreed", "rest").orderBy("need", "id")
    linked = met.select("id", "need", F.first("id").over(place).alias("first"), F.first("need").over(place).alias("least"))
    return linked.where((F.col("need") + F.col("least") <= 0) & (F.col("id") != F.col("first"))).select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()


def _pair_links(sets: DataFrame, chosen: DataFrame, t: Fraction) -> DataFrame:
    """All links ``(a, b)`` of the ``chosen`` ids with any set, found through shared rare elements."""
    reaches = lambda part, whole: part * t.denominator >= whole * t.numerator
    prefix = F.slice("elems", 1, (F.col("size") - F.ceil(F.col("size") * t.numerator / t.denominator) + 1).cast("int"))
    starts = sets.select("id", "disbursement_date", "size", F.explode(prefix).alias("elem"))
    near = starts.select(F.col("id").alias("b"), "disbursement_date", F.col("size").alias("size_b"), "elem")
    pairs = starts.join(chosen, "id", "left_semi").join(near, ["disbursement_date", "elem"])
    pairs = pairs.where((F.col("id") != F.col("b")) & reaches(F.least("size", "size_b"), F.greatest("size", "size_b")))
    pairs = pairs.select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct()
    of = lambda side: sets.select(F.col("id").alias(side), F.col("elems").alias(f"elems_{side}"))
    common = F.size(F.array_intersect("elems_a", "elems_b"))
    union = F.size("elems_a") + F.size("elems_b") - common
    return pairs.join(of("a"), "a").join(of("b"), "b").where(reaches(common, union)).select("a", "b")


def jaccard_links(sets: DataFrame, threshold: float) -> DataFrame:
    """Links ``(a, b)`` between distinct ``sets`` that connect what the Jaccard threshold connects."""
    t = Fraction(str(threshold))
    described = stage_table(_differences(sets, t))
    many = described.where(~F.col("few")).select("id").distinct()
    return _meeting_links(described.join(many, "id", "left_anti"), t).unionByName(_pair_links(sets, many, t))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes(id)``, ``edges(a, b)``. Each round sends every label across every
    edge in both directions, keeps the minimum and then takes the label of that
    label, so the rounds grow with the logarithm of the longest chain. The loop
    ends when no label moves; no data is collected.
    """
    both = stage(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    labels = stage(nodes.select("id", F.col("id").alias("label")))
    while True:
        sent = both.join(labels.withColumnRenamed("id", "a"), "a").select(F.col("b").alias("id"), "label")
        near = stage(labels.unionByName(sent).groupBy("id").agg(F.min("label").alias("label")))
        new = stage(near.join(near.toDF("label", "further"), "label").select("id", F.col("further").alias("label")))
        changed = new.join(labels.withColumnRenamed("label", "old"), "id").where(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels


def near_duplicate_files(fact_with_file: DataFrame, threshold: float = 0.9) -> DataFrame:
    """One row per loaded file: its group's smallest file id and group size."""
    files = stage_table(file_sets(fact_with_file))
    copies = stage_table(files.groupBy("disbursement_date", "elems").agg(F.min("file_id").alias("id"), F.count("*").alias("copies")))
    sets = stage_table(rarest_first(copies))
    labels = connected_components(copies.select("id"), jaccard_links(sets, threshold))
    found = copies.join(labels, "id")
    sizes = found.groupBy("label").agg(F.sum("copies").alias("group_size"))
    groups = found.join(sizes, "label").select("disbursement_date", "elems", F.col("label").alias("group_id"), "group_size")
    return files.join(groups, ["disbursement_date", "elems"]).select("file_id", "group_id", "group_size")
