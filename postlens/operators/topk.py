"""Ordering operators: top-N lists, per-group ranks and arg-max with ties.

Ties are broken by key ascending in binary order with a null key first, so
every list is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_order(key_col: str, n_col: str = "n"):
    return [F.col(n_col).desc(), F.col(key_col).asc_nulls_first()]


def top_n(counts: DataFrame, key_col: str, limit: int, n_col: str = "n") -> DataFrame:
    """The ``limit`` largest counts with ``rank`` 1..limit (planned as TakeOrderedAndProject)."""
    order = count_order(key_col, n_col)
    top = counts.orderBy(*order).limit(limit)
    # The window runs over at most `limit` rows, so one partition is fine.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def ranked_within(counts: DataFrame, group_cols, key_col: str, n_col: str = "n",
                  limit: int | None = None) -> DataFrame:
    """Add ``rank`` (1, 2, ... without ties) within each group; keep the first ``limit``.

    A literal limit lets Spark insert a partial WindowGroupLimit before the
    shuffle, so only candidate rows leave each task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*count_order(key_col, n_col))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    if limit is not None:
        ranked = ranked.where(F.col("rank") <= F.lit(limit))
    return ranked


def top_with_ties(counts: DataFrame, group_cols, key_col: str, n_col: str = "n") -> DataFrame:
    """Per group: ``hits`` = the largest count, ``tags`` = every key reaching it, sorted.

    Repeated keys are kept as separate entries (never summed).
    """
    w = Window.partitionBy(*group_cols).orderBy(F.col(n_col).desc())
    leaders = counts.withColumn("_r", F.rank().over(w)).where(F.col("_r") == 1)
    return leaders.groupBy(*group_cols).agg(
        F.max(n_col).cast("long").alias("hits"),
        F.array_sort(F.collect_list(key_col)).alias("tags"))
