"""Exact top-k inner products with an impact-ordered index, scored a segment at a time.

Components are quantised to integers, their impacts.  A block of vectors keeps
its postings in segments of falling impact.  For a block of queries the largest
impacts are added up first; after each segment, what the rest can still add to
a score is bounded by the length of the vector's remaining part.  The scan
stops when that bound proves which vectors may belong to a result, and only
those are scored in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.tables import written
from postlens.llm.vectors import is_finite, matrix
from postlens.sources.tables import read_table

STEPS = 256
BLOCK_ROWS = 4096
BLOCK_QUERIES = 512
SEGMENTS = 6
#: Possible members per query at which full scoring is cheaper than another segment.
FEW = 32
EXACT_FLOAT = 1 << 52


def segments(impacts: np.ndarray) -> list[np.ndarray]:
    """The postings cut at quantiles of the impacts, largest first; each keeps its entries and zeros elsewhere."""
    size = np.abs(impacts)
    edges = np.unique(np.quantile(size, np.linspace(0, 1, SEGMENTS + 1)[1:-1]))[::-1]
    level = np.searchsorted(-edges, -size, side="left")
    return [np.where(level == i, impacts, 0.0) for i in range(len(edges) + 1)]


def best(queries: np.ndarray, query_ids: np.ndarray, impacts: np.ndarray, ids: np.ndarray, k: int) -> list[tuple]:
    """(query, id, score) of each query's ``k`` best rows in the block, ties to the smaller id."""
    k = min(k, len(ids))
    exact = np.int64 if (np.abs(queries).max() * np.abs(impacts).max() * queries.shape[1]) >= EXACT_FLOAT else np.float64
    weights = queries.astype(np.float64)
    lengths = np.sqrt((weights ** 2).sum(1))[:, None]
    own = query_ids[:, None] == ids
    scores = np.zeros(own.shape)
    rest = impacts.astype(np.float64)
    for segment in segments(impacts):
        scores += weights @ segment.T
        rest = rest - segment
        more = lengths * np.sqrt((rest ** 2).sum(1))
        more = more * (1 + 1e-9) + np.abs(scores) * 1e-9
        sure = np.where(own, -np.inf, scores - more)
        proven = np.partition(sure, len(ids) - k, axis=1)[:, len(ids) - k, None]
        possible = (scores + more >= proven) & ~own
        if possible.sum() <= FEW * len(queries):
            break
    found = []
    queries, impacts = queries.astype(exact), impacts.astype(exact)
    for row, members in enumerate(possible):
        at = np.flatnonzero(members)
        full = (impacts[at] @ queries[row]).astype(np.int64)
        order = np.lexsort((ids[at], -full))[:k]
        found += zip([query_ids[row]] * len(order), ids[at][order], full[order])
    return found


def top_k(queries: DataFrame, rows: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score) for the ``k`` rows with the highest inner product with each query.

    A component x counts as floor(256 * x).  A row isn't a result of a query
    with its own id.  Ties go to the smaller id.  Vectors that are null, empty
    or hold a null or non-finite component, and null ids, take no part; all
    others need one length.  With fewer than ``k`` other rows all of them are
    returned; without queries or rows there is no result.
    """
    impacts = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * STEPS).cast("long"))
    usable = lambda df: df.where(is_finite(vector_col) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), impacts.alias("impacts"))
    rows, queries = written(usable(rows), "vector-search"), written(usable(queries), "vector-search")
    row_blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    own = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    left = queries.select("id", "impacts", own(query_blocks).alias("a"), every(row_blocks).alias("b"))
    right = rows.select("id", "impacts", every(query_blocks).alias("a"), own(row_blocks).alias("b"))

    def search(query_part: pa.Table, row_part: pa.Table) -> pa.Table:
        found = []
        if query_part.num_rows and row_part.num_rows:
            found = best(matrix(query_part["impacts"], query_part.num_rows, np.int64), query_part["id"].to_numpy(),
                         matrix(row_part["impacts"], row_part.num_rows, np.int64), row_part["id"].to_numpy(), k)
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "id", "score"])

    found = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(
        search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all embeddings for each one whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return top_k(vectors.where("vec_id % 50 = 0"), vectors)
