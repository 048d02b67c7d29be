"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the stage before
it kept.  ``run`` writes each stage's result as a table, which the next stage reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanfunnel.llm import mixing, ngram_join, packing, quality_rules, secret_scans, text_families
from loanfunnel.llm.common import read_table, stage


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject.

    Near copies count as one text where lines are counted, else a large group of them would
    make its own lines common and be lost whole.
    """
    return quality_rules.good_documents(
        docs, families=lambda holders: text_families.text_families(holders, words=5, percent=80))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first of each group of similar documents: 80% of their 5-word shingles."""
    return ngram_join.one_of_each(docs, words=5, percent=80)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts."""
    return secret_scans.masked_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents up to its target; some are taken twice."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document lies in the training sequences."""
    return packing.pack_documents(packing.with_sizes(docs))


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "-"))
    return docs
