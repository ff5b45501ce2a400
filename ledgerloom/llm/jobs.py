"""The corpus operators applied to a folder's tables, as ``(spark, folder)`` jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import packing, pii, quality, ring, token_files, warc, word_table
from ledgerloom.llm.digest_index import DigestIndex
from ledgerloom.llm.hard_negatives import hard_negatives
from ledgerloom.llm.ngram_join import near_duplicates
from ledgerloom.llm.repeats import without_repeats
from ledgerloom.llm.tokens import token_counts
from ledgerloom.llm.toxicity import score_toxicity
from ledgerloom.llm.vectors import in_steps
from ledgerloom.llm.whitening import whiten
from ledgerloom.storage import work_dir

SEQUENCE_LENGTHS = [1024, 2048, 4096, 8192]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_vocabulary(folder: str | None = None) -> str:
    """The word-level BPE vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def new_digest_index(spark: SparkSession, key_type: str = "bigint") -> DigestIndex:
    """An empty digest index of this run's own, with a bucket per shuffle partition."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return DigestIndex(spark, f"text_digests_{uuid.uuid4().hex}", f"{work_dir(spark)}/digests", buckets, key_type)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document keeps each text of the corpus, judged against an index that starts empty."""
    return new_digest_index(spark).deduplicate(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it."""
    return quality.judge(_table(spark, folder, "documents"))


def ring_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt over eight shards whose row counts differ by one at most."""
    placed = ring.assign(_table(spark, folder, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    encoded = word_table.encode(_table(spark, folder, "documents"), word_vocabulary())
    return word_table.decode(encoded, word_vocabulary()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as packed token files, then read from them where each document lies."""
    path = f"{work_dir(spark)}/tokens"
    token_files.write(_table(spark, folder, "documents"), path, word_vocabulary(), end_id=1)
    return token_files.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document, with its end token, in training sequences of four permitted lengths."""
    counts = token_counts(_table(spark, folder, "documents"), word_vocabulary())
    return packing.pack(counts.withColumn("n_tokens", F.col("n_tokens") + 1), SEQUENCE_LENGTHS)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: nine tenths of their three-word shingles in common."""
    return near_duplicates(_table(spark, folder, "documents"), size=3, percent=90)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, then list the records found in them."""
    path = f"{work_dir(spark)}/archives"
    warc.write(_table(spark, folder, "pages"), path)
    return warc.read(spark, path).select(
        F.col("page").cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("kind").alias("record_type"),
        F.col("refers").cast("bigint").alias("refers_to"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where the texts of all documents hold personal data."""
    return pii.find(_table(spark, folder, "documents"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the 100-byte strings that occur earlier in the corpus."""
    kept = without_repeats(_table(spark, folder, "documents"), length=100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding, fitted to the distinct vectors in steps of 1/64."""
    return whiten(_table(spark, folder, "embeddings").select("vec_id", in_steps(F.col("embedding"), 64, 1_000_000).alias("embedding")))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; every seventh row counts under a wrong label, as noisy labels are usual."""
    rows = _table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.select("vec_id", label.alias("label"), in_steps(F.col("embedding"), 256).alias("embedding")), F.col("vec_id") % 50 == 0)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is never learnt from, so that it can judge the scores."""
    fifth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    scored = score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"), learn=fifth > 1, check=fifth == 1)
    return scored.select("doc_id", F.coalesce(fifth == 0, F.lit(False)).alias("held_out"), "score", "predicted")
