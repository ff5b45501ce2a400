"""Personal data in texts: patterns propose spans, boosted trees decide on the doubtful ones.

Four kinds have a format that can be checked (address syntax, number ranges,
check digits, lengths); their spans are taken as found. Looser generators
propose further, overlapping candidates. The base matches that pass or fail
their check are the labelled examples: trees learn from format and context what
separates them, and a threshold calibrated on held-out examples selects the
candidates to add. Everything runs as column expressions and Spark's own trees.

Positions are code points, ends exclusive. Patterns start only where a run of
their characters starts and never retry within it, so long runs cost no more
than other text.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.llm.text import numbered, whole_text
from ledgerloom.storage import stage_table

BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENERATORS = {
    "secret": r"(?i)(?:key|token|secret|password|passwd|pwd)[\"']?\s{0,3}[:=]\s{0,3}[\"']?[A-Za-z0-9_/+.=-]{8,}+",
    "number": r"(?<![0-9.-])[0-9]{2,4}[\x20.-][0-9]{2,4}[\x20.-][0-9]{3,4}(?![0-9])",
    "address": r"(?i)(?<![a-z0-9._-])[a-z0-9._-]++\x20?[(\[]at[)\]]\x20?[a-z0-9-]++\x20?[(\[]dot[)\]]\x20?[a-z]++",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "ipv6": r"(?<![0-9A-Fa-f:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![0-9A-Fa-f:])",
    "login": r"(?<![A-Za-z])[A-Za-z]{2,10}://[^\s:@/]{1,64}:[^\s:@/]{1,64}@[^\s/]++",
    "street": r"(?<![0-9A-Za-z.,])[0-9]{1,5}\x20(?:[A-Z][a-z]++\x20){1,3}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard|Blvd)(?![A-Za-z])",
}
KINDS = [*BASE, *GENERATORS]
CONTEXT = 40  # code points on either side that the trees look at
EXAMPLES = 700  # that the labelled matches of one kind and label count as at most, however many they are
PRECISION = 0.98
USUAL = 50  # the threshold in percent without examples, which counts as much as
ASSUMED = 25  # so many of them


def _described(kind: str) -> Column:
    """The matches of one kind with the text since the previous one and their context."""
    between = F.col(f"{kind}_between")
    return F.transform(
        f"{kind}_found",
        lambda span, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("nth"),
            F.length(F.get(between, i)).cast("bigint").alias("gap"),
            span.alias("span"),
            F.right(F.get(between, i), F.lit(CONTEXT)).alias("before"),
            F.left(F.get(between, i + 1), F.lit(CONTEXT)).alias("after"),
        ),
    )


def proposals(rows: DataFrame) -> DataFrame:
    """Every pattern's leftmost matches in ``rows`` (row, body): row, kind, start, end, span, before, after."""
    patterns = BASE | GENERATORS
    matched = rows.select("row", "body", *[F.regexp_extract_all("body", F.lit(p), F.lit(0)).alias(f"{kind}_found") for kind, p in patterns.items()])
    between = [F.when(F.size(f"{kind}_found") > 0, F.split("body", p, -1)).alias(f"{kind}_between") for kind, p in patterns.items()]
    lists = matched.select("row", *[f"{kind}_found" for kind in KINDS], *between).select("row", F.concat(*map(_described, KINDS)).alias("hits"))
    hits = stage_table(lists.select("row", F.inline("hits")))
    upto = F.sum(F.col("gap") + F.length("span")).over(Window.partitionBy("row", "kind").orderBy("nth"))
    return hits.select("row", "kind", (upto - F.length("span")).alias("start"), upto.alias("end"), "span", "before", "after")


def _valid(kind: Column, span: Column) -> Column:
    """Whether a base match passes the check of its kind."""
    digits = F.regexp_replace(span, "[^0-9]", "")
    n = F.length(digits)
    turned = F.reverse(digits)
    doubled = lambda i: F.substring(turned, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
    luhn = F.aggregate(F.sequence(F.lit(1), n), F.lit(0), lambda total, i: total + doubled(i) - F.when(doubled(i) > 9, 9).otherwise(0))
    part = lambda p: F.regexp_replace(p, "^0+(?=.)", "")
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", F.forall(F.split(span, r"\."), lambda p: (F.length(part(p)) <= 3) & (F.substring(part(p), 1, 3).cast("int") <= 255)))
        .when(kind == "card", F.when(n.between(13, 19), luhn % 10 == 0).otherwise(False))
        .when(kind == "phone", n.between(9, 15))
    )


def _features() -> list[Column]:
    """Format of the span and what surrounds it."""
    share = lambda pattern: F.regexp_count("span", F.lit(pattern)) / F.length("span")
    near = F.lower(F.concat("before", "after"))
    return [
        F.length("span").alias("f_length"),
        share("[0-9]").alias("f_digits"),
        share("[a-z]").alias("f_lower"),
        share("[A-Z]").alias("f_upper"),
        share("[^A-Za-z0-9]").alias("f_other"),
        F.size(F.array_distinct(F.split("span", ""))).alias("f_distinct"),
        F.regexp_count(near, F.lit("[0-9]")).alias("f_digits_near"),
        near.rlike("mail|phone|call|tel|card|account|address|contact|login|user").cast("int").alias("f_word_near"),
        F.col("before").rlike(r"(^|[\s\"'(:=])$").cast("int").alias("f_opens"),
        F.col("after").rlike(r"^($|[\s\"').,;])").cast("int").alias("f_closes"),
    ]


def accepted(found: DataFrame) -> DataFrame:
    """The generators' candidates that the trees select.

    The trees learn from every base match, and those held out set the threshold.
    Valid and failed matches weigh the same in total, however rare one of them
    is: a source full of bare numbers says nothing about the candidates. The
    threshold moves from ``USUAL`` to the lowest precise one as examples increase.
    Without examples of both labels nothing speaks against a candidate, and all are taken.
    """
    candidates = found.filter(F.col("kind").isin(*GENERATORS))
    base = found.filter(F.col("kind").isin(*BASE)).withColumn("label", _valid(F.col("kind"), F.col("span")).cast("double"))
    # Part of a valid span may fail as another kind; that is no counterexample.
    valid = base.filter("label = 1").select(F.col("row").alias("in_row"), F.col("start").alias("from"), F.col("end").alias("upto"))
    inside = (F.col("row") == F.col("in_row")) & (F.col("start") < F.col("upto")) & (F.col("end") > F.col("from"))
    known = base.filter("label = 1").unionByName(base.filter("label = 0").join(valid, inside, "left_anti"))
    held_out = F.pmod(F.xxhash64("row", "kind", "start"), F.lit(3)) == 0
    examples = stage_table(known.select("kind", "label", held_out.alias("held_out"), *_features()))
    counts = examples.groupBy("kind", "label").agg(F.count("*").alias("all"), F.count_if("held_out").alias("held")).collect()
    learnt = {label: sum(r["all"] - r["held"] for r in counts if r["label"] == label) for label in (0.0, 1.0)}
    if not all(learnt.values()):
        return candidates.select("row", "kind", "start", "end")
    share = {(r["kind"], r["label"]): min(r["all"], EXAMPLES) for r in counts}
    total = {label: sum(n for (_, of), n in share.items() if of == label) for label in learnt}
    weigh = {(r["kind"], r["label"]): share[r["kind"], r["label"]] / r["all"] / total[r["label"]] * sum(total.values()) / 2 for r in counts}
    weight = F.coalesce(*[F.when((F.col("kind") == kind) & (F.col("label") == label), w) for (kind, label), w in weigh.items()])
    examples = examples.withColumn("weight", weight)
    names = [c for c in examples.columns if c.startswith("f_")]
    vector = VectorAssembler(inputCols=names, outputCol="features")
    trees = GBTClassifier(maxIter=15, maxDepth=3, seed=1, weightCol="weight").fit(vector.transform(examples.filter("NOT held_out")))
    score = lambda rows: trees.transform(vector.transform(rows)).withColumn("score", vector_to_array("probability")[1])

    # The lowest score from which on the held-out examples, and the assumed ones, are precise enough.
    percent = F.floor(F.col("score") * 100).cast("int").alias("percent")
    steps = {r["percent"]: (r["all"], r["right"]) for r in score(examples.filter("held_out")).groupBy(percent).agg(F.sum("weight").alias("all"), F.sum(F.col("weight") * F.col("label")).alias("right")).collect()}
    total, right, least = float(ASSUMED), float(ASSUMED), 100
    for step in range(100, -1, -1):
        weighed, valid_ones = steps.get(step, (0.0, 0.0))
        total, right = total + weighed + ASSUMED * (step < USUAL) / USUAL, right + valid_ones
        if right >= PRECISION * total:
            least = step
    return score(candidates.select("row", "kind", "start", "end", *_features())).filter(F.col("score") * 100 >= least).select("row", "kind", "start", "end")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, counts, digest of the base spans, and all spans.

    n_email, n_ip, n_card and n_phone count base spans; ``base_sha256`` is the
    digest of ``base_spans``; ``spans`` adds those the trees selected. Spans
    are written kind:start:end, ordered by kind and start, joined by commas. A
    null or empty text has none. Repeated rows are searched one by one.
    """
    rows = numbered(docs, "row_number").select(F.col("row_number").alias("row"), F.col(key).alias("row_id"), F.col(text).alias("body"))
    listed = spans_of(rows)
    of_kind = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    none = F.array().cast("array<struct<rank:int,start:bigint,end:bigint,kind:string>>")
    ids = rows.select("row", "row_id")
    return (
        ids.join(listed, "row", "left")
        .select("row_id", F.coalesce("base", none).alias("base"), F.coalesce("everything", none).alias("everything"))
        .select(F.col("row_id").alias(key), *[of_kind(k) for k in BASE], F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("everything")).alias("spans"))
    )


def spans_of(rows: DataFrame) -> DataFrame:
    """For ``rows`` (row, body) with spans: row, its ``base`` spans and ``everything``, each in order."""
    found = stage_table(proposals(rows.select("row", whole_text(F.col("body")).alias("body"))))
    spans = found.filter(_valid(F.col("kind"), F.col("span"))).select("row", "kind", "start", "end")
    spans = spans.union(accepted(found))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int").alias("rank")
    listed = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(rank, "start", "end", "kind"))).alias("everything"))
    return stage_table(listed.select("row", F.filter("everything", lambda s: s["rank"] <= len(BASE)).alias("base"), "everything"))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each stretch of personal data in ``text`` replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans become one stretch, named after the first. Texts
    without personal data, and all other columns, stay as they are.
    """
    rows = numbered(docs, "row_number")
    rows = rows.select(F.col("row_number").alias("row"), F.struct(*[rows[c] for c in docs.columns]).alias("doc"), rows[text].alias("body"))
    spans = spans_of(rows.select("row", "body")).select("row", F.explode("everything").alias("s")).select("row", "s.*")
    # A span opens a stretch where all earlier ones have ended.
    order = Window.partitionBy("row").orderBy("start", F.desc("end"), "rank")
    earlier = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.withColumn("opens", F.coalesce(F.col("start") >= earlier, F.lit(True)).cast("int")).withColumn("stretch", F.sum("opens").over(order))
    merged = opened.groupBy("row", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("kind", F.struct("start", -F.col("end"), "rank")).alias("kind"))
    since = F.coalesce(F.lag("end").over(Window.partitionBy("row").orderBy("start")), F.lit(0))
    cuts = stage_table(merged.withColumn("since", since).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end", "since", "kind"))).alias("cuts")))
    kept = F.transform("cuts", lambda c: F.concat(F.substring("body", c["since"].cast("int") + 1, (c["start"] - c["since"]).cast("int")), F.lit("["), F.upper(c["kind"]), F.lit("]")))
    rest = F.substring("body", F.element_at("cuts", -1)["end"].cast("int") + 1, F.length("body"))
    clean = F.when(F.col("cuts").isNull(), F.col("body")).otherwise(F.concat(F.array_join(kept, ""), rest))
    done = rows.join(cuts, "row", "left").select("doc", clean.alias("clean"))
    return done.select(*[F.col("clean").alias(c) if c == text else F.col("doc").getField(c).alias(c) for c in docs.columns])
