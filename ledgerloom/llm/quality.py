"""Quality rules with thresholds that follow each language and source.

Fixed cutoffs suit one corpus and fail the next: a symbol share that is junk
in prose is normal in a source of tables. Here every rule compares a document
with its peers. Quantile sketches of each measure are built per language and
source in one mergeable aggregate and merged per language. The fewer documents
a source has, the more its language counts in the fences read off both, which
are joined back to the documents.
Two absolute rules come first: very short texts and texts that mostly repeat
themselves are rejected whatever their peers look like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import whole_text, words
from ledgerloom.storage import stage_table

# Measure: (lowest slack below, lowest slack above) the typical value; None leaves that side open.
RULES = {
    "word_length": (1.5, 2.5),
    "symbol_share": (None, 0.03),
    "duplicate_line_share": (None, 0.5),
    "repeated_word_share": (None, 0.4),
}
SPREADS = 6.0
LANGUAGE_PEERS = 10  # the language counts as much as so many documents of the source


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with the counts the rules are made of.

    n_words; word_chars, the code points in words; n_symbols, characters of
    ``#*$%&|<>``; n_lines, lines with a word; n_dup_lines, such lines equal to
    an earlier one; n_repeat_words, words inside a three-word window that the
    text holds at least twice (windows are compared by a 64-bit hash).
    """
    keep = [c for c in docs.columns if c != text]
    body = docs.select(*keep, whole_text(F.col(text)).alias("body")).withColumn("w", words(F.col("body")))
    windows = F.transform(
        F.slice("w", F.lit(1), F.greatest(F.size("w") - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("w", i + 1), F.get("w", i + 2)),
    )
    lines = F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = body.select(
        *keep,
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        windows.alias("windows"),
    )
    # Only texts with a repeated window are sorted to find which words it covers.
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    placed = F.sort_array(F.arrays_zip(F.col("windows").alias("h"), F.sequence(F.lit(0), F.size("windows") - 1).alias("at")))
    ordered = counted.select(
        *keep,
        "n_words",
        "word_chars",
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(repeats, placed).alias("s"),
    )
    again = F.filter("s", lambda x, i: (x["h"] == F.get("s", i - 1)["h"]) | (x["h"] == F.get("s", i + 1)["h"]))
    covered = F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2))))
    return ordered.select(
        *[c for c in ordered.columns if c != "s"],
        F.when(F.col("s").isNull(), 0).otherwise(F.size(covered)).cast("long").alias("n_repeat_words"),
    )


def _measures() -> dict[str, Column]:
    return {
        "word_length": F.try_divide("word_chars", "n_words"),
        "symbol_share": F.try_divide("n_symbols", "word_chars"),
        "duplicate_line_share": F.try_divide("n_dup_lines", "n_lines"),
        "repeated_word_share": F.try_divide("n_repeat_words", "n_words"),
    }


def fences(counts: DataFrame, language_peers: int = LANGUAGE_PEERS) -> DataFrame:
    """Per language and source, the lowest and highest accepted value of each measure.

    A fence lies ``SPREADS`` half-spreads (median to quartile) from the median,
    and at least the rule's slack from it. Median and quartiles are means of the
    source's and its language's, which weighs as much as ``language_peers``
    documents of the source.
    """
    measures = _measures()
    sketches = counts.groupBy("language", "origin").agg(
        F.count(F.lit(1)).alias("peers"), *[F.kll_sketch_agg_double(m).alias(k) for k, m in measures.items()]
    )
    languages = sketches.groupBy(F.col("language").alias("of")).agg(*[F.kll_merge_agg_double(k).alias(f"{k}_all") for k in measures])
    both = sketches.join(languages, F.col("language").eqNullSafe(F.col("of")))
    out = [F.col("language").alias("fence_language"), F.col("origin").alias("fence_origin")]
    own = F.col("peers") / (F.col("peers") + language_peers)
    for name, (below, above) in RULES.items():
        at = lambda sketch, q: F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(q))
        q1, q2, q3 = (own * at(name, q) + (1 - own) * at(f"{name}_all", q) for q in (0.25, 0.5, 0.75))
        if below is not None:
            out.append((q2 - F.greatest(SPREADS * (q2 - q1), F.lit(below))).alias(f"{name}_low"))
        out.append((q2 + F.greatest(SPREADS * (q3 - q2), F.lit(above))).alias(f"{name}_high"))
    return both.select(*out)


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """One row per row of ``docs``: its counts, ``base_failed``, ``kept`` and the ``failed_rules``.

    ``base_failed``: under 50 words, or over half of the words repeated. Other
    documents are kept when all measures lie within the fences of their
    language and source. Null languages and sources are groups of their own;
    a null or empty text has no words and fails. Other columns are not used.
    """
    rows = docs.select(F.col(key).alias("row_id"), F.col(language).alias("language"), F.col(source).alias("origin"), F.col(text).alias("body_text"))
    counts = stage_table(text_counts(rows, "body_text"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    limits = fences(counts.filter(~base_failed))
    joined = counts.join(
        limits, F.col("language").eqNullSafe(F.col("fence_language")) & F.col("origin").eqNullSafe(F.col("fence_origin")), "left"
    )
    measures, broken = _measures(), []
    for name, (below, _) in RULES.items():
        out = measures[name] > F.col(f"{name}_high")
        if below is not None:
            out |= measures[name] < F.col(f"{name}_low")
        broken.append(F.when(out, F.lit(name)))
    return joined.select(
        F.col("row_id").alias(key),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        F.array_compact(F.array(*broken)).alias("failed_rules"),
    ).select("*", (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"))
