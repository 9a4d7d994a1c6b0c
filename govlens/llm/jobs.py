"""Ready-to-run corpus jobs: each takes a session and a folder of tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.tables import read_relation
from . import benchmark, codes, divergence, fingerprints, licenses, lines, lm, mixing, pages, pieces, simhash, toxicity, warc

#: The tables don't say when a page was fetched; archives need a date.
CAPTURE_DATE = "2026-12-01T00:00:00Z"


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document (or an earlier place) has."""
    return lines.dedup_lines(read_relation(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read_relation(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document are benchmark text, and a digest of the items they come from."""
    found = benchmark.contamination(read_relation(spark, data_dir, "documents"), read_relation(spark, data_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives in the shared folder and list what the archives hold."""
    path = scratch_path(spark, "warc")
    warc.write_archives(read_relation(spark, data_dir, "pages"), path, CAPTURE_DATE)
    found = warc.captures(warc.read_records(spark, path))

    def number(name: str) -> Column:
        return F.regexp_extract("metadata.block", rf"(?m)^{name}: (-?\d+)", 1).try_cast("long")
    return found.select(number("page-id").alias("page_id"), "response.payload_bytes", "response.payload_digest",
                        F.col("response.type").alias("record_type"), number("same-as-page").alias("refers_to"), F.col("target_uri").alias("url"))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document mentions or is published under."""
    found = licenses.license_mentions(read_relation(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", *found.columns[1:])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = pages.extract_text(read_relation(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fingerprint of every document, and how it holds against an edited text and the next document."""
    return fingerprints.fingerprints(read_relation(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of every document, and whether they decode to its exact text."""
    return pieces.encode_documents(read_relation(spark, data_dir, "documents").select("doc_id", "text"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How close every document is to the language of the documents that are labelled as good."""
    docs = read_relation(spark, data_dir, "documents").select("doc_id", "text")
    found = lm.cross_entropy_difference(docs, read_relation(spark, data_dir, "labels").where("quality = 1").select("doc_id"))
    return found.select("row.doc_id", *found.columns[1:])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a model fitted to the labelled ones outside the held-out fifth."""
    docs = read_relation(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_relation(spark, data_dir, "labels"))
    found = toxicity.toxicity(docs, model).select("row.doc_id", "score")
    return found.select("doc_id", toxicity.held_out(found).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the wording of each source is from that of the others, and the terms that mark it."""
    return divergence.source_divergence(read_relation(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix of all sources by weight."""
    found = mixing.taken_words(mixing.mix(read_relation(spark, data_dir, "documents").select("doc_id", "text", "source")))
    return found.select("row.doc_id", "size", "source_size", "target", "taken")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of 16 bytes for every embedding, and the error that it leaves."""
    vectors = codes.usable(read_relation(spark, data_dir, "embeddings"), "vec_id", "embedding")
    books = codes.fit_codebooks(vectors)
    coded = codes.encode(vectors, books).select("row.vec_id", "row.label", "code", "error")
    return codes.errors_by(coded, "label").select("vec_id", "code", "error", F.col("group_error").alias("label_error"),
                                                  F.lit(codes.digest(books)).alias("codebooks_sha256"))
