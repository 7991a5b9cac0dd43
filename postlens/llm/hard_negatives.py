"""Hard negatives for training on vectors: rows of another label that score nearly as high as an anchor's positives.

A block holds its vectors by dimension.  An anchor reads the dimensions in the
order of its own falling magnitudes.  What the unread ones can still add to a
score lies between a least and a most; rows that can't reach a wanted window of
scores, or the best of it, leave the candidates, until the scores of those left
are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.tables import written
from postlens.llm.vectors import is_finite, matrix

STEPS = 256
BLOCK_ROWS = 8192
BLOCK_ANCHORS = 1024
#: Dimensions read between two looks at the bounds.
READ_AT_ONCE = 8
ANY_SCORE = 1 << 62


class Block:
    """Vectors by dimension, with the smallest and largest value of each dimension."""

    def __init__(self, impacts: np.ndarray):
        self.columns = np.ascontiguousarray(impacts.T)
        self.least, self.most = self.columns.min(1), self.columns.max(1)

    def scan(self, anchor: np.ndarray, candidates: np.ndarray, windows: list[tuple[int, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and exact scores of the candidates that may be among the ``k`` best of a window (lowest, highest score)."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(np.stack((anchor * self.least, anchor * self.most))[:, order], axis=0)
        unread = ends.sum(1)[:, None] - np.cumsum(ends, axis=1)
        at = np.flatnonzero(candidates)
        scores = np.zeros(len(at), np.int64)
        for first in range(0, len(order), READ_AT_ONCE):
            dimensions = order[first:first + READ_AT_ONCE]
            for d in dimensions:
                scores += anchor[d] * self.columns[d, at]
            least, most = scores + unread[:, first + len(dimensions) - 1][:, None]
            possible = np.zeros(len(at), bool)
            for low, high in windows:
                fits = (most >= low) & (least <= high)
                sure = least[(least >= low) & (most <= high)]
                if len(sure) > k:
                    fits &= most >= np.partition(sure, len(sure) - k)[len(sure) - k]
                possible |= fits
            at, scores = at[possible], scores[possible]
        return at, scores


def _best_in_windows(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """(anchor, window, id, score, rank): the ``k`` best rows in each of an anchor's windows of scores, ties to the smaller id.

    Every block of anchors meets every block of rows in a task of its own.
    """
    row_blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    anchor_blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    own = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    left = anchors.select("*", own(anchor_blocks).alias("a"), every(row_blocks).alias("b"))
    right = rows.select("*", every(anchor_blocks).alias("a"), own(row_blocks).alias("b"))

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.empty((0, 4), np.int64)]
        if anchors.num_rows and rows.num_rows:
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            block = Block(matrix(rows["impacts"], rows.num_rows, np.int64))
            impacts = matrix(anchors["impacts"], anchors.num_rows, np.int64)
            for anchor, label, vector, windows in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), impacts,
                                                      anchors["windows"].to_pylist()):
                candidates = (labels == label) & (ids != anchor) if same_label else labels != label
                at, scores = block.scan(vector, candidates, [(w["low"], w["high"]) for w in windows], k)
                best = np.lexsort((ids[at], -scores))
                at, scores = at[best], scores[best]
                for number, w in enumerate(windows):
                    inside = np.flatnonzero((scores >= w["low"]) & (scores <= w["high"]))[:k]
                    found.append(np.stack((np.full(len(inside), anchor), np.full(len(inside), number),
                                           ids[at[inside]], scores[inside]), 1))
        return pa.table(list(np.concatenate(found).T), ["anchor", "window", "id", "score"])

    found = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(
        search, "anchor long, window long, id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30,
                   most_percent: int = 90, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``is_anchor`` marks.

    A component x counts as floor(256 * x), and a score is an inner product of
    such integers, which has to fit 64 bits.  An anchor's positives are the
    best other rows of its label.  For each positive, the negatives are the
    best rows of other labels that score from ``least_percent`` to
    ``most_percent`` of it; a positive below zero has none.  Ties go to the
    smaller id.

    Rows with a null id or label, or a vector that is null, empty or holds a
    null or non-finite component, take no part.  Of rows that share an id, the
    one with the smallest label and vector does.  Other columns are ignored,
    and an empty table gives no rows.
    """
    impacts = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * STEPS).cast("long"))
    usable = vectors.where(is_finite(vector_col) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    one = F.min(F.struct(F.col(label_col).cast("long").alias("label"), impacts.alias("impacts"), is_anchor.alias("is_anchor")))
    rows = written(usable.groupBy(F.col(id_col).cast("long").alias("id")).agg(one.alias("row")).select("id", "row.*"), "hard-negatives")
    # aliased, as the search reads one table on both sides
    anchors = rows.where("is_anchor").select(*(F.col(name).alias(name) for name in ("id", "label", "impacts")))
    rows = rows.drop("is_anchor")

    anything = F.struct(F.lit(-ANY_SCORE).alias("low"), F.lit(ANY_SCORE).alias("high"))
    nearest = written(_best_in_windows(anchors.withColumn("windows", F.array(anything)), rows, True, positives)
                      .where("score >= 0").select("anchor", (F.col("rank") - 1).cast("long").alias("window"),
                                                  F.col("id").alias("positive"), F.col("score").alias("positive_score")), "hard-negatives")
    low = F.expr(f"({least_percent} * positive_score + 99) div 100")
    high = F.expr(f"{most_percent} * positive_score div 100")
    # an anchor's positives are numbered without gaps, so each finds its window at its own number
    windows = nearest.groupBy(F.col("anchor").alias("id")).agg(F.transform(
        F.array_sort(F.collect_list(F.struct("window", low.alias("low"), high.alias("high")))),
        lambda w: F.struct(w["low"].alias("low"), w["high"].alias("high"))).alias("windows"))
    return (_best_in_windows(anchors.join(windows, "id"), rows, False, negatives).join(nearest, ["anchor", "window"])
            .select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                    F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
