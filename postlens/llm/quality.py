"""Text quality from boosted trees over statistics of each whole document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.boosted_trees import BoostedTrees, fit
from postlens.llm.labelled import in_fold, labelled_sample
from postlens.llm.tables import documents
from postlens.llm.text_arrays import span_hashes, text_blocks, word_bounds
from postlens.sources.tables import read_table

#: Kinds of bytes whose share in a text is a feature.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:?", b"!", b"|", b"#$%&*@<>{}[]=+~^\\/_", b"\n"]
FOLDS, HELD_OUT_FOLD = 5, 0
ACCEPTED_SCORE = 0.3
MOST_LABELLED = 20_000


def statistics(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a block of rows of features, one per text."""
    kind_of = np.full(256, len(KINDS), np.uint8)
    for kind, members in enumerate(KINDS):
        kind_of[list(members)] = kind
    for _, data, starts in text_blocks(texts):
        kinds = kind_of[data]
        shares = np.stack([np.add.reduceat(kinds == kind, starts[:-1], dtype=np.int64) for kind in range(len(KINDS))], 1)
        shares[:, -1] -= 1  # the line feed that ends each text in a block
        length = np.maximum(np.diff(starts) - 1, 1)
        first, last = word_bounds(data)
        words = span_hashes(data, first, last)
        bounds = np.searchsorted(first, starts)
        count = np.diff(bounds)
        sums = lambda values: np.diff(np.concatenate(([0], np.cumsum(values)))[bounds])
        again = np.zeros(len(words), bool)
        again[1:] = words[1:] == words[:-1]
        again[bounds[:-1][bounds[:-1] < len(words)]] = False
        short = last - first == 1
        per_word = np.maximum(count, 1)
        yield np.column_stack((shares / length[:, None], np.log1p(count), sums(last - first) / per_word,
                               sums(again) / per_word, sums(short) / per_word))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = MOST_LABELLED) -> BoostedTrees:
    """Fit on at most ``most`` labelled documents outside the held-out fold."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = np.concatenate(list(statistics(batch.column(1))))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(list(rows))], ["id", "label", "features"])

    sample = labelled_sample(docs, labels, label, in_fold("doc_id", FOLDS, HELD_OUT_FOLD), most)
    rows = sorted((r["id"], r["label"], r["features"]) for r in
                  sample.select("id", "text", "label").mapInArrow(features, "id long, label int, features array<double>").collect())
    return fit(np.array([r[2] for r in rows]), np.array([r[1] for r in rows], float))


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """All columns of ``docs`` and ``quality_score``: how likely the whole text is of good quality.

    Null and empty texts are scored like a text without words.  Rows are scored
    apart, so repeated ones agree; a column named ``quality_score`` is replaced.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([model.score(rows) for rows in statistics(pa.array(texts, pa.string()))] or [np.zeros(0)]))

    return docs.withColumn("quality_score", score("text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    docs = documents(spark, folder)
    model = train(docs, read_table(spark, folder, "labels"))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", in_fold("doc_id", FOLDS, HELD_OUT_FOLD).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))
