"""Web archives (WARC 1.1): written from captures, read back, and put together into one row per capture.

A capture is a transaction of several records: the request, the response (or a revisit, where an earlier capture has
the same payload) and metadata.  They name each other by ``WARC-Concurrent-To``; :func:`assemble` joins them on it.

Archives are written and read by Spark's text source with the record separators of the format, so they can lie in any
store that Spark reaches, a stopped task leaves nothing behind, and a task never holds more than one record.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.relational import checkpointed, sized_broadcast

_VERSION, _LINE, _END = "WARC/1.1\r\n", "\r\n", "\r\n\r\n"
_RECORD = "record_id string, type string, concurrent_to string, refers_to string, target_uri string, date string, payload_digest string, http_head string, payload binary"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of binary data in upper-case base32."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _urn(*parts: Column | str) -> Column:
    """Record id that follows from ``parts``."""
    return F.regexp_replace(F.md5(F.concat_ws("\n", *parts)), r"(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>")


def _record(kind: str, record_id: Column, fields: list[Column], content_type: str, content: list[Column]) -> Column:
    """A whole record but for its version line and its end."""
    size = sum((F.octet_length(c) for c in content[1:]), F.octet_length(content[0]))
    head = F.concat(F.lit(f"WARC-Type: {kind}\r\nWARC-Record-ID: "), record_id, F.lit(_LINE), *fields, F.lit(f"Content-Type: {content_type}\r\nContent-Length: "), size.cast("string"), F.lit(_END))
    return F.concat(F.lit(_VERSION), head, *content)


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with the ``number`` of each among those with the same ``own`` id; only repeated ones are shuffled."""
    repeated = checkpointed(rows.groupBy("own").agg(F.count(F.lit(1)).alias("times")).where("times > 1"))
    if repeated.isEmpty():
        return rows.withColumn("number", F.lit(1))
    marked = rows.join(sized_broadcast(repeated), "own", "left")
    number = F.row_number().over(Window.partitionBy("own").orderBy("url"))
    once, more = marked.where("times is null").withColumn("number", F.lit(1)), marked.where("times is not null").withColumn("number", number)
    return once.unionByName(more).drop("times")


def write_archives(captures: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write ``captures`` (``capture_id`` long, ``url``, ``payload`` binary) as gzipped archives under ``path``.

    Of captures with equal payloads of at least ``least_bytes`` bytes, the one with the smallest id is written as a
    response and the others as revisits of it, without the payload.  A null payload is empty; line breaks in a URL
    are left out.  ``date`` is that of all records.  Repeated rows are captures of their own.
    """
    rows = captures.select("capture_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"), F.coalesce("payload", F.lit(b"")).alias("payload")).withColumn("digest", payload_digest(F.col("payload")))
    rows = _numbered(rows.withColumn("own", _urn(F.lit("capture"), F.col("capture_id").cast("string"), "digest")))
    repeated = checkpointed(
        rows.where(F.octet_length("payload") >= least_bytes).select("digest", "capture_id").groupBy("digest").agg(F.min("capture_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first")
    )
    rows = rows.join(sized_broadcast(repeated), "digest", "left").withColumn("revisit", F.col("first").isNotNull() & ((F.col("first") != F.col("capture_id")) | (F.col("number") > 1)))

    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(_LINE))
    own = F.when(F.col("number") > 1, _urn("own", F.col("number").cast("string"))).otherwise(F.col("own"))
    common = [line("WARC-Date", F.lit(date)), line("WARC-Target-URI", F.col("url"))]
    digest = line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))
    beside = line("WARC-Concurrent-To", own)
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit(_END))
    body = F.col("payload").cast("string")
    refers = line("WARC-Refers-To", _urn(F.lit("capture"), F.col("first").cast("string"), "digest"))
    profile = line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    records = F.array(
        _record("request", _urn(F.lit("request"), own), [*common, beside], "application/http; msgtype=request", [F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1\r\n\r\n"))]),
        F.when(F.col("revisit"), _record("revisit", own, [*common, digest, profile, refers], "application/http; msgtype=response", [head]))
        .otherwise(_record("response", own, [*common, digest], "application/http; msgtype=response", [head, body])),
        _record("metadata", _urn(F.lit("metadata"), own), [*common, beside], "application/warc-fields", [F.concat(F.lit("capture-id: "), F.col("capture_id").cast("string"), F.lit(_LINE))]),
    )
    rows.select(F.explode(records).alias("value")).write.option("lineSep", _END).option("compression", "gzip").text(path)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _RECORD.split(", ")]
    file, held = None, b""

    def fields(head: bytes) -> dict[str, str]:
        pairs = (x.split(":", 1) for x in head.decode("utf-8", "replace").split(_LINE) if ":" in x)
        return {k.strip().lower(): v.strip() for k, v in pairs}

    def record(data: bytes) -> dict | None:
        """The record that ``data`` begins with; None while a part of it is missing."""
        head, end, content = data.partition(b"\r\n\r\n")
        said = fields(head)
        size = int(said.get("content-length") or 0)
        if not end or len(content) < size:
            return None
        content, http = content[:size], b""
        if said.get("content-type", "").startswith("application/http"):
            http, _, content = content.partition(b"\r\n\r\n")
        return {
            "record_id": said.get("warc-record-id"), "type": said.get("warc-type"), "concurrent_to": said.get("warc-concurrent-to"), "refers_to": said.get("warc-refers-to"),
            "target_uri": said.get("warc-target-uri"), "date": said.get("warc-date"), "payload_digest": said.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "http_head": http.decode("utf-8", "replace"), "payload": content,
        }

    schema = pa.schema([(n, pa.binary() if n == "payload" else pa.string()) for n in names])
    for batch in batches:
        rows = []
        for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if name != file:
                file, held = name, b""
            # a payload may hold the version line itself: then the rest of it comes with the next row
            data = held + _VERSION.encode() + value if held else value
            found = record(data) if data else None
            held = b"" if found or not data else data
            if found:
                rows.append(found)
        yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the gzipped archives under ``path``, one row each.

    Returns ``record_id, type, concurrent_to, refers_to, target_uri, date, payload_digest`` (as the record says),
    ``http_head`` and ``payload`` (the content without the HTTP head).  A record cut off by the end of its file is
    left out.
    """
    lines = spark.read.option("lineSep", _VERSION).text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value")).mapInArrow(_parse, _RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_key`` and the structs ``request``, ``response`` and ``metadata``.

    Records belong together if they are concurrent to the same record, or are that record.  ``response`` holds a
    response or a revisit.  A record that the archives have twice counts once; parts that are missing are null;
    other kinds of records are ignored.
    """

    def part(kinds: list[str], *columns: str) -> Column:
        one = F.col("type").isin(kinds)
        # column by column, so that payloads nobody asks for are not shuffled
        return F.when(F.max(one), F.struct(*(F.max(F.when(one, F.col(c))).alias(c) for c in columns)))

    return records.where(F.col("type").isin("request", "response", "revisit", "metadata")).groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_key")).agg(
        part(["request"], "record_id", "http_head").alias("request"),
        part(["response", "revisit"], "record_id", "type", "refers_to", "target_uri", "date", "payload_digest", "http_head", "payload").alias("response"),
        part(["metadata"], "record_id", "payload").alias("metadata"),
    )


def captured_payloads(records: DataFrame) -> DataFrame:
    """One row per capture of :func:`write_archives` with the payload that it had, also where it revisits another one.

    Returns ``capture_id, payload_bytes, payload_digest, record_type, refers_to``, the last being the id of the capture
    that a revisit refers to.
    """
    capture_id = F.regexp_extract(F.col("metadata.payload").cast("string"), r"capture-id: (-?\d+)", 1).cast("long")
    payload = F.col("response.payload")
    captures = checkpointed(
        assemble(records).select("capture_key", capture_id.alias("capture_id"), "response.type", "response.refers_to", F.octet_length(payload).cast("long").alias("bytes"), payload_digest(payload).alias("digest"))
    )
    originals = captures.where("type = 'response'").select(F.col("capture_key").alias("refers_to"), F.col("capture_id").alias("original"), F.col("bytes").alias("full_bytes"), F.col("digest").alias("full_digest"))
    revisit = F.col("type") == "revisit"
    return captures.join(originals, "refers_to", "left").select(
        "capture_id",
        F.when(revisit, F.col("full_bytes")).otherwise(F.col("bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("full_digest")).otherwise(F.col("digest")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.col("original").alias("refers_to"),
    )
