"""Archives hold every payload exactly."""

import hashlib
import tempfile

from pyspark.sql import functions as F

from govlens.llm import jobs, warc


def test_round_trip(spark):
    long = "<p>è" + "x" * 120
    # Made-up pages, some with text that looks like the start of another record.
    pages = [(4, "http://a.example/x?y#z", long), (2, "http://b.example/", long), (3, None, "short"), (5, "http://c.example", "short"), (6, "u\r\nX: y", None),
             (7, "http://d.example/", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" + "é" * 99 + "\r\n\r\nWARC/1.0\r\n\r\n"), (8, "", "WARC/1.1\r\n\r\n" * 20), (None, "n", "\r\n\r\n")]
    path = tempfile.mkdtemp(prefix="warc-test-") + "/out"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, "2026-01-01T00:00:00Z")
    found = warc.captures(warc.read_records(spark, path)).collect()
    assert len(found) == len(pages) and all(r.request.block.startswith("GET /") for r in found)
    got = {next((int(x[9:]) for x in r.metadata.block.split("\r\n") if x.startswith("page-id: ")), None): r for r in found}
    for page, _, html in pages:
        body, r = (html or "").encode(), got[page].response
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert r.type == ("revisit" if page == 4 else "response") and r.payload == (None if page == 4 else body)
    assert "same-as-page: 2\r\n" in got[4].metadata.block and got[4].target_uri == "http://a.example/x?y#z"


def test_empty(spark):
    path = tempfile.mkdtemp(prefix="warc-test-") + "/out"
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path, "2026-01-01T00:00:00Z")
    assert warc.captures(warc.read_records(spark, path)).count() == 0


def test_many_pages_all_return(spark, workdir):
    # Made-up pages that end in runs of line ends of every length, so that some cross the reader's buffers.
    n = 60_000
    html = F.concat(F.lit("<p>"), F.col("id").cast("string"), F.repeat(F.lit("\r\n"), (F.col("id") % 61).cast("int")), F.repeat(F.lit("x"), (F.col("id") % 7 * 30).cast("int")),
                    F.repeat(F.lit("\n\r\n"), (F.col("id") % 23).cast("int")))
    pages = spark.range(n).select(F.col("id").alias("page_id"), F.concat(F.lit("http://example.org/"), "id").alias("url"), html.alias("html"))
    again = pages.where("page_id % 1000 = 999").withColumn("page_id", F.col("page_id") + n)
    pages.union(again).write.parquet(workdir + "/pages.parquet")
    found = jobs.archived_pages(spark, workdir)
    want = pages.union(again).select("page_id", F.octet_length("html").cast("long").alias("payload_bytes"), F.sha2("html", 256).alias("payload_digest"))
    kinds = found.groupBy("record_type").agg(F.count(F.lit(1)).alias("n"), F.min(F.col("page_id") - F.col("refers_to")), F.max(F.col("page_id") - F.col("refers_to")))
    large = again.where(F.octet_length("html") >= 100).count()
    assert sorted(map(tuple, kinds.collect())) == [("response", n + 60 - large, None, None), ("revisit", large, n, n)]
    assert found.select(*want.columns).exceptAll(want).count() == 0
