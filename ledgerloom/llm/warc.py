"""Web archives (WARC 1.1): writing pages as records, and reading archives in parallel.

An archive has no index, and a page may itself contain what looks like the
start of a record. Reading in parallel therefore takes three steps. Tasks cut
their part of a file at every record magic and emit, for each piece that parses
as a record, where its successor must start. Candidates whose successor is the
next piece form runs; from the file's start, pointer jumping follows the
boundaries between runs and doubles its reach each round. Only what it reaches
is a record; magic inside payloads is not, and the pieces of such a payload
are put together again.

Archives are written and read through Spark's text source with the record's
own separators, so they can lie on any storage and are split between tasks.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.llm.text import whole_text
from ledgerloom.storage import stage_table

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
URL_CHARACTERS = "".join(map(chr, range(33, 127)))  # printable ASCII; all else is percent-encoded
RECORD = "length bigint, size bigint, page string, kind string, refers string, payload_bytes bigint, payload_digest string"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record per row of ``pages`` to archives under ``path``.

    Of pages with equal payloads of at least ``least_bytes``, that with the
    smallest key is a ``response``; the others are ``revisit`` records that
    refer to it and hold no payload. Null html is an empty payload; a null url
    leaves the target out. ``date`` is the crawl's time, which pages lack.
    """
    rows = pages.select(F.col(key).alias("page"), F.col(url).cast("string").alias("url"), whole_text(F.col(html)).cast("binary").alias("payload"))

    rows = rows.withColumn("digest", F.sha1("payload"))
    seen = stage_table(rows.filter(F.octet_length("payload") >= least_bytes).select("page", "digest"))
    first = seen.groupBy("digest").agg(F.min("page").alias("refers"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    revisits = stage_table(seen.join(first, "digest").filter("page != refers").select(F.col("page").alias("again"), F.col("digest").alias("known"), "refers").distinct())

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for page, target, payload, refers in zip(*(c.to_pylist() for c in batch.columns)):
                revisit = refers is not None
                head = [f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}"]
                if target is not None:
                    head.append(f"WARC-Target-URI: {quote(target, safe=URL_CHARACTERS)}")
                head.append(f"WARC-Payload-Digest: sha1:{payload_digest(payload)}")
                if revisit:
                    head += [f"WARC-Refers-To: <urn:page:{refers}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
                content = HTTP_HEAD if revisit else HTTP_HEAD + payload
                head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(content)}"]
                found.append(MAGIC.encode() + "\r\n".join(head).encode() + END.encode() + content)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["record"])

    marked = rows.join(revisits, (F.col("page") == F.col("again")) & (F.col("digest") == F.col("known")), "left")
    built = marked.select("page", "url", "payload", "refers").mapInArrow(records, "record binary")
    built.select(F.col("record").cast("string")).write.option("lineSep", END).text(path)


def _parsed(piece: bytes) -> tuple:
    """What follows a magic, read as a record: RECORD's fields; size is null unless it parses."""
    head, found, content = piece.partition(END.encode())
    fields = dict(re.findall(rb"(?m)^([\w-]+): *([^\r\n]*)", head))
    if not found or not fields.get(b"Content-Length", b"").isdigit() or b"WARC-Record-ID" not in fields:
        return len(piece), None, None, None, None, None, None
    held = int(fields[b"Content-Length"])
    payload = content[:held].partition(END.encode())[2]
    name = lambda field: fields.get(field, b"<urn:page:>").decode(errors="replace").removeprefix("<urn:page:").removesuffix(">") or None
    kind = fields.get(b"WARC-Type", b"").decode(errors="replace")
    digest = fields.get(b"WARC-Payload-Digest", b"").decode(errors="replace").removeprefix("sha1:") if kind == "revisit" else payload_digest(payload)
    return len(piece), len(MAGIC) + len(head) + 2 * len(END) + held, name(b"WARC-Record-ID"), kind, name(b"WARC-Refers-To"), len(payload), digest


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last column's pieces, parsed."""
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string()]
    for batch in batches:
        columns = zip(*map(_parsed, batch.columns[-1].to_pylist())) if len(batch) else [[]] * len(types)
        found = [pa.array(c, t) for c, t in zip(columns, types)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], names=[*batch.schema.names[:-1], *[f.split()[0] for f in RECORD.split(", ")]])


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text between magics, in file order by (block, row)."""
    lines = spark.read.option("lineSep", MAGIC).text(path)
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")]
    return lines.select(*place, F.col("value").cast("binary").alias("piece"))


def _placed(pieces: DataFrame) -> DataFrame:
    """Adds ``start``, the offset of the magic before each piece; the text before a file's first magic has a negative one."""
    earlier = Window.partitionBy("file").orderBy("block", "row").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.withColumn("start", F.coalesce(F.sum(F.col("length") + len(MAGIC)).over(earlier), F.lit(0)) - len(MAGIC))


def reachable(candidates: DataFrame) -> DataFrame:
    """Those of ``candidates`` (file, start, next, ...) that the chain from offset 0 of their file meets."""
    order = Window.partitionBy("file").orderBy("start")
    broken = F.coalesce(F.lag("next").over(order) != F.col("start"), F.lit(True))
    runs = stage_table(candidates.withColumn("broken", broken.cast("int")).withColumn("run", F.sum("broken").over(order)).drop("broken"))
    ends = runs.groupBy("file", "run").agg(F.max_by("next", "start").alias("leads_to"))
    entries = ends.select("file", F.col("leads_to").alias("start")).union(runs.select("file", F.lit(0).cast("bigint"))).distinct()
    jumps = stage_table(runs.select("file", "start", "run").join(entries, ["file", "start"]).join(ends, ["file", "run"]).select("file", F.col("start").alias("at"), "leads_to"))
    met = jumps.filter("at = 0").select("file", "at")
    known = met.count()
    while True:
        further = met.join(jumps, ["file", "at"]).select("file", F.col("leads_to").alias("at")).join(jumps.select("file", "at"), ["file", "at"])
        met = stage_table(met.union(further).distinct())
        if known == (known := met.count()):
            break
        twice = jumps.join(jumps.toDF("file", "leads_to", "beyond"), ["file", "leads_to"])
        jumps = stage_table(jumps.join(twice.select("file", "at", "beyond"), ["file", "at"], "left").select("file", "at", F.coalesce("beyond", "leads_to").alias("leads_to")))
    since = runs.join(met.withColumnRenamed("at", "start"), ["file", "start"]).groupBy("file", "run").agg(F.min("start").alias("since"))
    return runs.join(since, ["file", "run"]).filter("start >= since").drop("run", "since")


def read(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives at ``path``: page, kind, refers, payload_bytes and payload_digest.

    Digest and length are those of the payload found; for revisits, which hold
    none, the digest is the stated one and the length that of the response.
    ``page`` and ``refers`` are texts, null where a record names none.
    """
    parts = stage_table(_pieces(spark, path).mapInArrow(_described, f"file string, block bigint, row bigint, {RECORD}"))
    placed = _placed(parts).filter("start >= 0 AND size IS NOT NULL").withColumn("next", F.col("start") + F.col("size"))
    records = stage_table(reachable(placed))

    # A payload with magic inside was cut: join its pieces and parse it as a whole.
    cut = records.filter(F.col("size") != F.col("length") + len(MAGIC)).select("file", F.col("start").alias("begin"), "next")
    whole = records.filter(F.col("size") == F.col("length") + len(MAGIC)).select("page", "kind", "refers", "payload_bytes", "payload_digest")
    if not cut.isEmpty():
        files = cut.select("file").distinct()
        again = _placed(_pieces(spark, path).join(files, "file", "left_semi").withColumn("length", F.octet_length("piece")))
        own = again.join(cut, "file").filter("start >= begin AND start < next").groupBy("file", "begin").agg(F.sort_array(F.collect_list(F.struct("start", "piece"))).alias("parts"))
        joined = own.select(F.array_join(F.transform("parts", lambda p: p["piece"].cast("string")), MAGIC).cast("binary").alias("piece"))
        whole = whole.union(joined.mapInArrow(_described, RECORD).select(*whole.columns))
    whole = stage_table(whole)
    responses = whole.filter("kind = 'response'").select(F.col("page").alias("refers"), "payload_digest", F.col("payload_bytes").alias("full")).distinct()
    found = whole.join(responses, ["refers", "payload_digest"], "left")
    return found.select("page", "kind", "refers", F.coalesce("full", "payload_bytes").alias("payload_bytes"), "payload_digest")
