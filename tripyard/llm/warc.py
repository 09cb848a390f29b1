"""WARC archives of web pages, written and read with Spark's text files.

A payload may hold the bytes that start a record, so they alone prove nothing.
Every task reports each place where a record could start and where that record
would end. From the start of a file, following these links reaches the true
records and nothing else; the links are followed by pointer jumping.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm.texts import staged, text_buffers

MAGIC = "WARC/1.0\r\n"
#: Equal payloads of at least this many bytes are stored once as response and then as revisits.
REVISIT_BYTES = 100
#: Records of one archive file; this bounds the links that one task follows.
RECORDS_PER_FILE = 100_000
_END = 4  # each record ends with two line breaks


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; control characters become blanks."""
    clean = F.regexp_replace(value.cast("string"), r"[\x00-\x1F\x7F]", " ")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to new files in ``folder``.

    The payload is the html, empty for null. Of equal payloads of
    ``REVISIT_BYTES`` or more, the one with the smallest id is the response and
    the others are revisits that refer to it. Rows without an id are never
    referred to unless no equal row has one.
    """
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size"))
    # Only digests of payloads that repeat are joined, so a page alone with its payload stays where it is.
    repeated = (
        keyed.where(F.col("size") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1 AND first_id IS NOT NULL")
        .select("digest", "first_id")
    )
    rows = keyed.join(staged(repeated, "repeated-payloads"), "digest", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    record = F.concat(
        F.lit(MAGIC),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        _header("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first_id").cast("string"), F.lit(">")))),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _header("Content-Type", F.lit("text/html")),
        _header("Content-Length", F.col("size")),
        F.lit("\r\n"),
        F.col("html"),
        F.lit("\r\n"),
    )
    writer = rows.select(record).write.option("maxRecordsPerFile", RECORDS_PER_FILE)
    writer.text(folder, lineSep="\r\n")


_FIELDS = {
    "page": re.compile(rb"(?m)^WARC-Record-ID: <urn:page:(-?\d+)>\r$"),
    "type": re.compile(rb"(?m)^WARC-Type: (\w+)\r$"),
    "refers": re.compile(rb"(?m)^WARC-Refers-To: <urn:page:(-?\d+)>\r$"),
    "length": re.compile(rb"(?m)^Content-Length: (\d+)\r$"),
}
_PARTS = "path string, split long, number long, at long, size long"
_FOUND = "page_id long, record_type string, refers_to long, body long, payload_bytes long, payload_digest string"


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The archives cut at every record start, true or not; Spark splits large files by itself."""
    return spark.read.text(folder, lineSep=MAGIC).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"), "value"
    )


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``(path, split, number, offset in the split, bytes)`` of each piece; a task reads a split's pieces in order."""
    place, number, at = None, 0, 0
    for batch in batches:
        data, offsets = text_buffers(batch.column("value"))
        for k, here in enumerate(zip(batch.column("path").to_pylist(), batch.column("split").to_pylist())):
            if here != place:
                place, number, at = here, 0, 0
            value = data[offsets[k] : offsets[k + 1]].tobytes()
            yield *here, number, at, value
            number, at = number + 1, at + len(value) + len(MAGIC)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each piece says about itself if it is a record."""
    schema = pa.schema(
        [("path", pa.string()), *((n, pa.int64()) for n in ("split", "number", "at", "size"))]
        + [("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64())]
        + [("body", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    )
    rows: list[tuple] = []
    for path, split, number, at, value in _numbered(batches):
        head, gap, _ = value.partition(b"\r\n\r\n")
        fields = {k: m[1] if (m := p.search(head + b"\r")) else None for k, p in _FIELDS.items()} if gap else {"length": None}
        if fields["length"] is None:
            found = (None,) * 6
        else:
            body, length = len(head) + 4, int(fields["length"])
            whole = len(value) >= body + length
            found = (
                None if fields["page"] is None else int(fields["page"]),
                None if fields["type"] is None else fields["type"].decode(),
                None if fields["refers"] is None else int(fields["refers"]),
                body,
                length,
                hashlib.sha256(value[body : body + length]).hexdigest() if whole else None,
            )
        rows.append((path, split, number, at, len(value), *found))
        if len(rows) >= 5000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def reachable(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of the ascending ``starts`` lie on the chain from 0, if each record is followed by its end."""
    n = len(starts)
    at = np.minimum(np.searchsorted(starts, ends), n - 1)
    jump = np.append(np.where((starts[at] == ends) & (ends > starts), at, n), n)
    seen = np.append(starts == 0, False)
    while True:
        reached = seen.copy()
        reached[jump[seen]] = True
        reached[n] = False
        if (reached == seen).all():
            return seen[:n]
        seen, jump = reached, jump[jump]


def _true_records(pieces: pd.DataFrame) -> pd.DataFrame:
    """The owner of each piece of one file: the last true record that starts at or before it."""
    pieces = pieces.sort_values("start", ignore_index=True)
    true = reachable(pieces["start"].to_numpy(), pieces["end"].to_numpy())
    owner = np.maximum.accumulate(np.where(true, np.arange(len(pieces)), -1))
    pieces["record"] = np.where(owner >= 0, pieces["start"].to_numpy()[np.maximum(owner, 0)], -1)
    return pieces[["path", "split", "number", "start", "record"]]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``.

    Columns: ``path``, ``start``, ``page_id``, ``record_type``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` (SHA-256 of the payload as read).
    """
    pieces = staged(_pieces(spark, folder).mapInArrow(_candidates, f"{_PARTS}, {_FOUND}"), "record-candidates")
    # Offsets in a file are those in its splits plus the bytes of the splits before.
    sizes = pieces.groupBy("path", "split").agg(F.sum(F.col("size") + len(MAGIC)).alias("bytes"))
    before = F.sum("bytes").over(Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    bases = sizes.select("path", "split", F.coalesce(before, F.lit(0)).alias("base"))
    placed = pieces.join(bases, ["path", "split"]).withColumn("start", F.col("base") + F.col("at") - len(MAGIC))
    end = F.coalesce(F.col("start") + len(MAGIC) + F.col("body") + F.col("payload_bytes") + _END, F.lit(-1))
    links = placed.where("start >= 0").select("path", "split", "number", "start", end.alias("end"))
    owners = staged(
        links.groupBy("path").applyInPandas(_true_records, "path string, split long, number long, start long, record long"),
        "record-owners",
    )
    records = pieces.join(owners.where("start = record"), ["path", "split", "number"])
    own = ["path", "start", "page_id", "record_type", "refers_to", "payload_bytes"]
    broken = staged(records.where("payload_digest IS NULL").select(*own, "body"), "cut-records")

    def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, split, number, _, value in _numbered(batches):
            columns = [pa.array([path]), pa.array([split]), pa.array([number]), pa.array([value])]
            yield pa.RecordBatch.from_arrays(columns, ["path", "split", "number", "value"])

    # Payloads that hold record starts were cut there; their pieces are put together again.
    whole = records.where("payload_digest IS NOT NULL").select(*own, "payload_digest")
    if broken.isEmpty():
        return whole
    held = owners.select("path", "split", "number", F.col("start").alias("part"), F.col("record").alias("start"))
    parts = staged(held.join(broken, ["path", "start"]), "cut-parts")
    texts = _pieces(spark, folder).mapInArrow(texts_of, "path string, split long, number long, value binary")
    joined = (
        texts.join(parts, ["path", "split", "number"])
        .groupBy(*own, "body")
        .agg(F.array_sort(F.collect_list(F.struct("part", "value"))).alias("parts"))
    )
    text = F.aggregate(
        F.slice("parts", 2, F.size("parts")),
        F.element_at("parts", 1)["value"],
        lambda done, part: F.concat(done, F.encode(F.lit(MAGIC), "UTF-8"), part["value"]),
    )
    payload = F.substring(text, (F.col("body") + 1).cast("int"), F.col("payload_bytes").cast("int"))
    return whole.unionByName(joined.select(*own, F.sha2(payload, 256).alias("payload_digest")))
