"""From raw documents to packed training sequences, one written stage after the other.

Each stage takes ``(spark, docs, folder)``, works on all documents that the one
before kept, and returns the documents that go on; the last returns the pieces
of documents with their places in the training sequences.  ``folder`` holds the
``labels`` that the two classifiers learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.llm import mixing, packing, quality, text_dedup, toxicity
from postlens.llm.tables import documents, written
from postlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose worst window scores below the rejection threshold."""
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model).where(f"toxicity_score < {toxicity.REJECTED_SCORE}").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.train(docs, read_table(spark, folder, "labels"))
    return quality.score_quality(docs, model).where(f"quality_score >= {quality.ACCEPTED_SCORE}").select(docs.columns)


#: Words in a row that near duplicates are compared by.
SHINGLE_WORDS = 5


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    others = text_dedup.near_duplicates(docs, shingle_words=SHINGLE_WORDS).where("not kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that each source has its share of words."""
    return mixing.mixed_documents(docs, mixing.weights_in_order(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their sequence and offset."""
    return packing.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table, each result written and read back."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name}")
    return docs
