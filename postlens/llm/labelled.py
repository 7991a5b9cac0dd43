"""Labelled documents for fitting a classifier, split by their id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether the crc32 of the id as text leaves ``fold`` when divided by ``folds``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, most: int) -> DataFrame:
    """(id, text, label) of at most ``most`` labelled rows outside the held-out fold.

    The rows with the smallest hashes of their ids are taken, so reruns agree.
    Rows without a label or an id are left out.
    """
    rows = (labels.where(~held_out & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
            .select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label"))
            .orderBy(F.xxhash64("id"), "id", "label").limit(most))
    return docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(rows), "id")
