"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest that outlives the run:
one row per text ever seen, with the id of the document that keeps it. A
batch is reduced to one row per digest, the digests the index lacks are found
by a sort-merge anti join that reads the index without shuffling it, and only
those are appended. Texts never leave their scan: all joins carry digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.text import SPACE_RUN, whole_text
from ledgerloom.storage import stage_table


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space."""
    return F.regexp_replace(whole_text(text), SPACE_RUN, " ")


class DigestIndex:
    """The index table ``name`` with its files under ``path``.

    Opening an existing path continues its index; ``buckets`` must then be the
    number it was created with. Size it so that a bucket fits a task.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int, key_type: str = "bigint"):
        self.spark, self.name, self.buckets = spark, name, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (digest STRING, keep_id {key_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def add(self, digests: DataFrame) -> None:
        """Append the rows of ``digests`` (digest, keep_id) whose digest is new."""
        known = self.spark.table(self.name).select("digest").hint("merge")
        fresh = digests.select("digest", "keep_id").join(known, "digest", "left_anti")
        fresh.repartition(self.buckets, "digest").write.insertInto(self.name)

    def deduplicate(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """One row per row of ``docs``: key, keep_id, group_size, kept, text_sha256.

        Texts are equal when their normalised forms are; null is an empty
        text. A text keeps the document the index holds for it, which for a
        new text is the smallest key of the batch, and ``group_size`` counts
        the batch's rows with that text. Rows repeated with the same key and
        text get the same answer. Null keys lose to any other key. An index that
        already took this batch gives the same answer again, so a failed run
        can simply be repeated.
        """
        rows = stage_table(docs.select(F.col(key).alias("row_id"), F.sha2(normalised(F.col(text)), 256).alias("digest")))
        groups = rows.groupBy("digest").agg(F.min("row_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        self.add(groups)
        kept = groups.drop("keep_id").join(self.spark.table(self.name).hint("merge"), "digest")
        return rows.join(kept, "digest").select(
            F.col("row_id").alias(key),
            "keep_id",
            "group_size",
            F.col("row_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
