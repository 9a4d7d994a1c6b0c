"""Web captures written as WARC 1.1 archives, and archives read back as one nested row per capture."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ..functions.graph import stored

END = "\r\n\r\n"
#: Where a record begins. No part of this text but the first character can begin it anew, so readers can't miss it after
#: other line ends. A payload that holds it is written in chunks.
NEXT_RECORD = "\nWARC/1."
#: Payloads of fewer bytes are written again rather than referred to.
LEAST_REVISIT = 100


def _record(kind: str | Column, fields: dict[str, Column], block: Column) -> Column:
    named = [F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit("\r\n")) for name, value in fields.items()]
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), kind, F.lit("\r\n"), *(F.coalesce(x, F.lit("")) for x in named),
                    F.lit("Content-Length: "), F.octet_length(block), F.lit(END), block)


def _chunked(payload: Column) -> Column:
    """HTTP chunks that part the payload inside every ``NEXT_RECORD``."""
    parts = F.split(payload, r"(?<=(?:^|\n)W)(?=ARC/1\.)")
    chunks = F.transform(parts, lambda x: F.concat(F.hex(F.octet_length(x).cast("long")), F.lit("\r\n"), x, F.lit("\r\n")))
    return F.concat(F.array_join(chunks, ""), F.lit("0" + END))


def write_archives(pages: DataFrame, path: str, date: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a response (or revisit), a request and a metadata record per page to new WARC files under ``path``.

    Of pages with equal payloads of at least ``LEAST_REVISIT`` bytes, that with the smallest id is written whole;
    the others are revisits that refer to it. Rows that share this smallest id are all whole.
    A null html is an empty payload; null ids come last, and a null url is left out.
    """
    base = pages.select(pages[id_col].cast("string").alias("id"), pages[id_col].alias("order"), pages[url_col].alias("url"),
                        F.coalesce(pages[html_col], F.lit("")).alias("payload"))
    base = base.withColumn("digest", F.sha2(F.col("payload"), 256)).withColumn("bytes", F.octet_length("payload"))
    firsts = stored(
        base.where(F.col("bytes") >= LEAST_REVISIT).groupBy(F.col("digest").alias("same"))
        .agg(F.min(F.struct(F.col("order").isNull().alias("last"), "order", "url")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("same", F.col("first.order").alias("first"), F.col("first.url").alias("first_url")), "warc_repeats")
    rows = (base.join(firsts, F.col("digest") == F.col("same"), "left")
            .withColumn("again", F.col("same").isNotNull() & ~F.col("order").eqNullSafe(F.col("first")))
            .withColumn("uid", F.uuid()))

    def uid(suffix: str) -> Column:
        return F.concat(F.lit("<urn:uuid:"), F.col("uid"), F.lit(f"{suffix}>"))

    split = F.contains(F.concat(F.lit(END), "payload"), F.lit(NEXT_RECORD))
    body = F.when(F.col("again"), "").when(split, _chunked(F.col("payload"))).otherwise(F.col("payload"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    F.when(split, "Transfer-Encoding: chunked\r\nX-Payload-Length: ").otherwise("Content-Length: "), F.col("bytes"), F.lit(END), body)
    common = {"WARC-Date": F.lit(date), "WARC-Target-URI": F.col("url")}
    capture = _record(F.when(F.col("again"), "revisit").otherwise("response"), {
        "WARC-Record-ID": uid(""), **common, "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(F.col("again"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Refers-To-Target-URI": F.when(F.col("again"), F.col("first_url")),
        "Content-Type": F.lit("application/http;msgtype=response")}, http)
    request = _record("request", {
        "WARC-Record-ID": uid("#request"), **common, "WARC-Concurrent-To": uid(""), "Content-Type": F.lit("application/http;msgtype=request")},
        F.concat(F.lit("GET "), F.coalesce(F.nullif(F.regexp_extract("url", r"^[^/]*//[^/]*(/[^#\s]*)", 1), F.lit("")), F.lit("/")), F.lit(" HTTP/1.1" + END)))
    about = _record("metadata", {
        "WARC-Record-ID": uid("#metadata"), **common, "WARC-Concurrent-To": uid(""), "Content-Type": F.lit("application/warc-fields")},
        F.concat(F.coalesce(F.concat(F.lit("page-id: "), "id", F.lit("\r\n")), F.lit("")),
                 F.when(F.col("again"), F.concat(F.lit("same-as-page: "), F.col("first").cast("string"), F.lit("\r\n"))).otherwise("")))
    rows.select(F.explode(F.array(capture, request, about))).write.option("lineSep", END).text(path)


def _unchunk(body: bytes) -> bytes:
    out, at = [], 0
    while (end := body.find(b"\r\n", at)) > 0 and (size := int(body[at:end].split(b";")[0], 16)):
        out.append(body[end + 2:end + 2 + size])
        at = end + 4 + size
    return b"".join(out)


@F.pandas_udf(BinaryType())
def _unchunked(bodies: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for body in bodies:
        yield body.map(lambda x: None if x is None else _unchunk(bytes(x)))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per WARC record: its named fields and its ``block``. Archives are read in splits, not whole."""
    text = spark.read.option("lineSep", NEXT_RECORD).text(path)
    head = F.substring_index("value", END, 1)

    def field(name: str) -> Column:
        return F.nullif(F.regexp_extract("head", rf"(?i)\n{name}: *([^\r\n]*)", 1), F.lit(""))

    rows = text.select(head.alias("head"), F.col("value").cast("binary").alias("value")).where("head != ''")
    size = field("content-length").cast("int")
    return rows.select(
        F.lower(field("warc-type")).alias("type"), field("warc-record-id").alias("record_id"), field("warc-concurrent-to").alias("concurrent_to"),
        field("warc-target-uri").alias("target_uri"), field("warc-date").alias("date"), field("warc-payload-digest").alias("payload_digest"),
        F.substring("value", F.octet_length("head") + 5, size).alias("block"))


def captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit, with the request and metadata records that were made with it.

    Requests and metadata name the capture in WARC-Concurrent-To; both are null where an archive has none,
    and of several the first by record id counts. ``response.payload`` is the HTTP body, null for revisits;
    ``response.payload_bytes`` and ``payload_digest`` (bare SHA-256 hex) describe the full payload in either case.
    """
    main = records.where("type in ('response', 'revisit')")
    text = F.col("block").cast("string")
    http = F.substring_index(text, END, 1)
    body = F.substring("block", F.octet_length("http") + 5, F.octet_length("block"))
    chunked = F.col("http").rlike(r"(?i)\ntransfer-encoding: *chunked")
    parts = main.withColumn("http", http).withColumn("chunks", _unchunked(F.when(chunked & (F.col("type") == "response"), body)))
    payload = F.when(F.col("type") == "response", F.coalesce("chunks", body))
    stated = F.regexp_extract("http", r"(?i)\n(?:x-payload|content)-length: *(\d+)", 1)
    whole = parts.withColumn("payload", payload).select(
        "record_id", "target_uri", "date", "type", "http", "payload",
        F.coalesce(F.octet_length("payload"), F.nullif(stated, F.lit("")).cast("int")).cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"))
    beside = records.where("type in ('request', 'metadata')").groupBy(F.col("concurrent_to").alias("of")).agg(*(
        F.min(F.when(F.col("type") == kind, F.struct("record_id", F.col("block").cast("string").alias("block")))).alias(kind)
        for kind in ("request", "metadata")))
    # The response is put together after the join, so that a caller who needs no payloads moves none.
    response = F.struct("type", "http", "payload", "payload_bytes", "payload_digest").alias("response")
    return (whole.join(beside, F.col("record_id") == F.col("of"), "left")
            .select("record_id", "target_uri", "date", "request", response, "metadata"))
