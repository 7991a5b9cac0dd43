"""Near-duplicate vectors: all pairs with a cosine of at least 0.95, found exactly.

Equal vectors form a class first, so copies are never compared.  The classes
are dealt into cells around pivot vectors; a pair of cells whose distance
exceeds both radii and the threshold is skipped.  Cells are split into chunks
of bounded size, and each remaining pair of chunks is joined by traversing
their cover trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import cover_tree
from postlens.llm.components import connected_components
from postlens.llm.tables import written
from postlens.llm.vectors import is_finite, matrix
from postlens.sources.tables import read_table

CHUNK_ROWS = 4096
MOST_CELLS = 1024


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1 in double precision, scaled first so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def vector_type(df: DataFrame) -> str:
    return df.schema["vector"].dataType.simpleString()


def in_cells(classes: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add the nearest pivot and the distance to it."""
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cosines = unit(matrix(batch.column("vector"), batch.num_rows, np.float64)) @ pivots.T
                away = np.sqrt(np.maximum(0, 2 - 2 * cosines.max(1)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cosines.argmax(1).astype(np.int32)), pa.array(away)],
                                                 [*batch.schema.names, "cell", "away"])

    return classes.mapInArrow(nearest, f"id long, copies long, vector {vector_type(classes)}, cell int, away double")


def chunk_pairs(pivots: np.ndarray, cells: list, cosine: float) -> list[tuple[int, int, int, bool]]:
    """(cell, partner, chunks of the partner, cell comes first) for cells near enough to hold a link."""
    apart = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))
    reach = np.sqrt(2 - 2 * cosine) + cover_tree.ROUNDING
    return [(a["cell"], b["cell"], b["chunks"], a["cell"] <= b["cell"]) for a in cells for b in cells
            if apart[a["cell"], b["cell"]] - a["radius"] - b["radius"] <= reach]


def join_chunks(cosine: float):
    """A function from the rows of two chunks to (id, links, smallest id reached).

    Further rows without links join ids that one vector reached in turn.
    """
    def joined(rows: pa.Table) -> pa.Table:
        vectors = unit(matrix(rows["vector"], rows.num_rows, np.float64))
        ids, copies, first = (rows[c].to_numpy() for c in ("id", "copies", "is_first"))
        sides = [cover_tree.Links(ids[side], copies[side]) for side in (first, ~first)]
        if len(sides[1].ids):
            cover_tree.join(vectors[first], sides[0], vectors[~first], sides[1], cosine)
        else:
            sides.pop()
            cover_tree.join(vectors, sides[0], vectors, sides[0], cosine)
        found = [(s.ids[s.count > 0], s.count[s.count > 0], s.least[s.count > 0]) for s in sides]
        merged = np.unique(np.concatenate([pairs for s in sides for pairs in s.merged]), axis=0)
        found.append((merged[:, 0], np.zeros(len(merged), np.int64), merged[:, 1]))
        return pa.table([np.concatenate(c) for c in zip(*found)], ["id", "links", "least"])

    return joined


def near_duplicate_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           cosine: float = 0.95) -> DataFrame:
    """One row per vector: ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors linked directly, copies included.
    Vectors that are null, empty, all zero or hold a null or non-finite
    component are linked with nothing and kept.  All others need one length.
    Rows that share an id count each; a null id is linked with nothing.  An
    empty table gives no rows; other columns are ignored.
    """
    every = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    if vector_type(every) != "array<float>":  # single precision is half the size, and exact in the double precision of the comparisons
        every = every.withColumn("vector", F.col("vector").cast("array<double>"))
    usable = is_finite("vector") & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull()
    every = every.withColumn("key_a", F.when(usable, F.xxhash64("vector"))).withColumn(
        "key_b", F.when(usable, F.xxhash64(F.lit(1), "vector")))
    classes = written(every.where("key_a is not null").groupBy("key_a", "key_b").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")), "vector-dedup")
    wanted = min(MOST_CELLS, -(-classes.count() // CHUNK_ROWS))
    pivots = classes.orderBy(F.xxhash64("id"), "id").limit(max(1, wanted)).select("vector").collect()
    found = every.sparkSession.createDataFrame([], "id long, links long, least long")
    if pivots:
        pivots = unit(np.array([r["vector"] for r in pivots]))
        placed = written(in_cells(classes.select("id", "copies", "vector"), pivots), "vector-dedup")
        cells = placed.groupBy("cell").agg(F.max("away").alias("radius"),
                                           F.ceil(F.count(F.lit(1)) / CHUNK_ROWS).cast("int").alias("chunks")).collect()
        partners = every.sparkSession.createDataFrame(
            [(*pair, next(c["chunks"] for c in cells if c["cell"] == pair[0])) for pair in chunk_pairs(pivots, cells, cosine)],
            "cell int, partner int, partner_chunks int, is_first boolean, chunks int")
        dealt = (placed.join(F.broadcast(partners), "cell")
                 .withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks").cast("int"))
                 .withColumn("partner_chunk", F.explode(F.sequence(F.lit(0), F.col("partner_chunks") - 1)))
                 .withColumn("own", F.struct("cell", "chunk"))
                 .withColumn("other", F.struct(F.col("partner").alias("cell"), F.col("partner_chunk").alias("chunk"))))
        found = written(
            dealt.select(F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "id", "copies",
                         (F.col("own") <= F.col("other")).alias("is_first"), F.col("vector"))
            .groupBy("a", "b").applyInArrow(join_chunks(cosine), "id long, links long, least long"), "vector-dedup")
    groups = connected_components(found.select("id", "least"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (classes.select("key_a", "key_b", "id", "copies").join(links, "id", "left")
               .join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select("key_a", "key_b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    return every.select("id", "key_a", "key_b").join(classes, ["key_a", "key_b"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("component_id", "id").eqNullSafe(F.col("id")).alias("kept"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The links and the near-duplicate group of every embedding."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
