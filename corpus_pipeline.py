"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, written as Parquet and read
again, so a lost executor or a failed stage costs no more than that stage.
Documents that fail the quality rules go first, then exact copies and near
copies; personal data in what is left is blanked, and the last stage assigns
every document its place in the training sequences. Rows are judged one by one:
documents without an id, or with one that others have too, don't share a verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import pii, quality
from ledgerloom.llm.jobs import SEQUENCE_LENGTHS, new_digest_index, word_vocabulary
from ledgerloom.llm.ngram_join import near_duplicates
from ledgerloom.llm.packing import pack
from ledgerloom.llm.text import with_places, without
from ledgerloom.llm.tokens import token_counts
from ledgerloom.storage import stage_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    rows = with_places(docs)
    return without(rows, stage_table(quality.judge(rows, key="row_place").filter("NOT kept").select("row_place")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each text, white space aside: that with the smallest id."""
    rows = with_places(docs)
    index = new_digest_index(spark, dict(rows.dtypes)["row_place"])
    return without(rows, stage_table(index.deduplicate(rows, key="row_place").filter("NOT kept").select("row_place")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group that shares four fifths of its five-word shingles."""
    rows = with_places(docs)
    groups = near_duplicates(rows, size=5, percent=80, key="row_place", number="row_number")
    return without(rows, stage_table(groups.filter("row_place != component_id").select("row_place")))


def blank_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document, with its end token, in training sequences."""
    counts = token_counts(docs, word_vocabulary())
    return pack(counts.withColumn("n_tokens", counts["n_tokens"] + 1), SEQUENCE_LENGTHS)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("personal_data", blank_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, cleaned: str | None = None) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``.

    ``cleaned`` names a new folder for the redacted documents, whose tokens the
    places in the result refer to.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stage_table(stage(spark, docs, sf_dir))
    if cleaned:
        docs.write.parquet(cleaned)
    return stage_table(STAGES[-1][1](spark, docs, sf_dir))
