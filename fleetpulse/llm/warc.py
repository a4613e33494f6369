"""Web archives (WARC): writing captures, reading records, assembling transactions.

A capture is stored as up to three records: the response (or, if an equal payload
is stored already, a revisit that refers to it), the request and metadata.  The
latter two name the capture they belong to in WARC-Concurrent-To.  ``assemble``
joins them again into one nested row a capture.

Archives are written by Spark's text writer, a record a row, so they are committed
like any other table.  They are read file by file; a task holds one file at a
time, so ``write`` begins a new file after so many records.

Null payloads count as empty and null URLs are left out of the records.  Records
that repeat an id are one capture with a count.  A record cut off by the end of
its file is left out.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
RECORD = ("record_type string, record_id string, concurrent_to array<string>, uri string, refers_to string, "
          "payload binary, payload_bytes long, payload_digest string")
_FIELDS = pa.schema([("record_type", pa.string()), ("record_id", pa.string()), ("concurrent_to", pa.list_(pa.string())),
                     ("uri", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
_BATCH_BYTES = 8 << 20


def mark_revisits(captures: DataFrame, order: str, payload: str = "payload", least_bytes: int = 1000) -> DataFrame:
    """``captures`` with ``digest`` (SHA-1 of the payload) and ``original``: for a payload of
    at least ``least_bytes`` that several captures have, the largest ``order`` among them.

    Only digests that repeat are joined, from a written table, so that Spark can
    split the partition of a payload that very many captures share."""
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    marked = captures.withColumns({"digest": F.sha1(body), "_size": F.octet_length(body)})
    largest = (marked.where(F.col("_size") >= least_bytes).groupBy("digest")
               .agg(F.max(order).alias("original"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n").checkpoint())
    return marked.join(largest, "digest", "left").drop("_size")


def _record(kind: Column | str, capture: Column, suffix: str, media: str, content: Column, *headers: Column) -> Column:
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind),
             F.concat(F.lit("WARC-Record-ID: <urn:capture:"), capture, F.lit(suffix + ">")), *headers,
             F.lit(f"Content-Type: {media}"), F.concat(F.lit("Content-Length: "), F.octet_length(content))]
    return F.concat(F.concat_ws(END, *lines), F.lit(END * 2), content)


def write(captures: DataFrame, path: str, capture_id: str = "capture_id", url: str = "url",
          payload: str = "payload", refers_to: str = "refers_to", date: str = "2026-01-01T00:00:00Z", per_file: int = 30_000) -> None:
    """Write each capture's records to gzip files under ``path``, which must not exist.

    ``refers_to`` holds the capture id whose payload a revisit repeats, or null."""
    one_line = lambda c: F.regexp_replace(c, r"[\r\n]+", " ")
    capture, body = F.col(capture_id).cast("string"), F.coalesce(F.col(payload), F.lit(""))
    uri = F.concat(F.lit("WARC-Target-URI: "), one_line(F.col(url)))
    when, revisit = F.lit(f"WARC-Date: {date}"), F.col(refers_to).isNotNull()
    together = F.concat(F.lit("WARC-Concurrent-To: <urn:capture:"), capture, F.lit(">"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.octet_length(body), F.lit(END * 2))
    target = F.concat(F.lit("GET "), F.coalesce(one_line(F.col(url)), F.lit("/")), F.lit(f" HTTP/1.1{END * 2}"))
    refers = F.concat(F.lit("WARC-Refers-To: <urn:capture:"), F.col(refers_to).cast("string"), F.lit(">"))
    main = _record(F.when(revisit, "revisit").otherwise("response"), capture, "", "application/http; msgtype=response",
                   F.concat(http, F.when(revisit, "").otherwise(body)), when, uri, refers,
                   F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.sha1(body.cast("binary"))))
    request = _record("request", capture, ":request", "application/http; msgtype=request", target, when, uri, together)
    about = _record("metadata", capture, ":metadata", "application/warc-fields",
                    F.concat(F.lit("payloadBytes: "), F.octet_length(body), F.lit(END)), when, uri, together)
    (captures.select(F.explode(F.array(request, main, about)).alias("value"))
     .write.option("lineSep", END * 2).option("compression", "gzip").option("maxRecordsPerFile", per_file).text(path))


def _parse(file: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one archive, in order."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue  # the blank lines after a record
        headers: dict[str, list[str]] = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers.setdefault(name.strip().lower(), []).append(value.strip())
        one = lambda name: headers.get(name, [None])[0]
        size = int(one("content-length") or 0)
        content = file.read(size)
        if len(content) < size:
            return
        payload, length = content, size
        if (one("content-type") or "").startswith("application/http"):
            head, _, payload = content.partition(b"\r\n\r\n")
            length = len(payload)
            if one("warc-type") == "revisit":
                stated = [x.partition(b":")[2] for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
                length = int(stated[0]) if stated else None
        digest = (one("warc-payload-digest") or "").removeprefix("sha1:") or None
        yield {"record_type": one("warc-type"), "record_id": one("warc-record-id"),
               "concurrent_to": headers.get("warc-concurrent-to", []), "uri": one("warc-target-uri"),
               "refers_to": one("warc-refers-to"), "payload": payload, "payload_bytes": length,
               "payload_digest": digest if one("warc-type") == "revisit" else hashlib.sha1(payload).hexdigest()}


def read(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``, plain or gzip.

    Payload digests are computed from the payload; a revisit's, which has none, is the stated one."""
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file, rows, size = io.BytesIO(content.as_py()), [], 0
                if file.getbuffer()[:2] == b"\x1f\x8b":
                    file = io.BufferedReader(gzip.GzipFile(fileobj=file))
                for row in _parse(file):
                    rows.append(row)
                    size += len(row["payload"])
                    if size > _BATCH_BYTES or len(rows) == 5000:
                        yield pa.RecordBatch.from_pylist(rows, _FIELDS)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _FIELDS)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: (capture_id, copies, capture, request, metadata).

    A request or metadata record belongs to the response or revisit it is concurrent
    to, or which is concurrent to it.  Of several, the one with the smallest id is
    shown.  ``copies`` counts the records with the capture's id."""
    main = F.col("record_type").isin("response", "revisit")
    fields = ["record_type", "uri", "refers_to", "payload_bytes", "payload_digest"]
    captures = (records.where(main).groupBy("record_id")
                .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(*fields)).alias("capture")))
    named = (records.where(main).select("record_id", F.explode("concurrent_to").alias("other")).distinct()
             .select(F.col("other").alias("record_id"), F.col("record_id").alias("_capture")))

    def part(kind: str) -> DataFrame:
        rows = records.where(F.col("record_type") == kind)
        value = F.struct("record_id", "uri", "payload")
        own = rows.select(F.explode("concurrent_to").alias("_capture"), value.alias("v"))
        turned = rows.join(named, "record_id").select("_capture", value.alias("v"))
        return own.union(turned).groupBy("_capture").agg(F.min("v").alias(kind))

    out = captures
    for kind in ("request", "metadata"):
        out = out.join(part(kind), F.col("record_id") == F.col("_capture"), "left").drop("_capture")
    return out.withColumnRenamed("record_id", "capture_id")
