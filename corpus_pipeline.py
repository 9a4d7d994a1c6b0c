"""The corpus pipeline: raw documents in, token ids out.

Every stage takes (spark, docs, data_dir), works on all documents that the stage before it kept,
and is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from govlens.functions.graph import stored
from govlens.llm import benchmark, lines, pieces, simhash, toxicity
from govlens.sources.tables import read_relation


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the toxicity model, fitted on the labelled ones, doesn't reject."""
    return toxicity.without_toxic(docs, read_relation(spark, data_dir, "documents"),
                                  read_relation(spark, data_dir, "labels"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without passages that an earlier document has; n_chars follows the text."""
    return lines.without_repeats(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.representatives(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that don't hold benchmark passages to a notable share."""
    return benchmark.without_contaminated(docs, read_relation(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every remaining document."""
    return pieces.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table under ``data_dir``; returns what the last one does."""
    docs = read_relation(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), "pipeline_" + name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, data_dir)
