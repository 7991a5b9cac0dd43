"""A training mixture that draws each source to its target share of words.

Targets follow the weights, but no source is read more than a number of epochs
(three by default): what a source can't give goes to the others in proportion
to their weights, until none is above its cap.  The documents of a source are
then repeated whole as often as the target allows, and a seeded draw adds one
more repetition for the part that is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.tables import documents, written

WORD = r"[^\x20\x09-\x0D]+"
LEVEL_BITS = 10
LEVELS = 3


def weights_in_order(docs: DataFrame, source_col: str = "source") -> DataFrame:
    """Weights 1, 2, 3, 1, ... over the sources by code point, null last."""
    order = Window.orderBy(F.col(source_col).asc_nulls_last())
    return docs.select(source_col).distinct().select(
        source_col, ((F.row_number().over(order) - 1) % 3 + 1).alias("weight"))


def fill_targets(sources: DataFrame, max_epochs: int) -> DataFrame:
    """Add ``target`` to rows of (source_size, weight): capped water-filling.

    All targets together ask for the words the sources have.  By rising
    cap / weight, a source is capped if the share that the ones before leave it
    reaches its cap; the first that isn't sets the level for all after it.
    """
    cap = F.col("source_size") * max_epochs
    ratio = cap / F.col("weight")
    before = Window.orderBy(ratio, "source_no").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = left / weight_left
    uncapped = F.when(ratio > level, F.struct(ratio.alias("ratio"), "source_no", level.alias("level")))
    return (sources.withColumn("_first", uncapped)
            .withColumn("_level", F.min("_first").over(everything)["level"])
            .withColumn("target", F.least(cap.cast("double"),
                                          F.coalesce(F.col("_level") * F.col("weight"), cap.cast("double"))))
            .drop("_first", "_level"))


def draw_limits(slim: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: the draw up to which documents get one more repetition.

    Documents are taken by rising ``draw`` until the words left over by whole
    repetitions are reached.  The place is found in a histogram of the draws
    that is refined where the limit falls, so no task sorts a whole source.
    """
    whole = F.floor(F.col("target") / F.col("source_size"))
    limits = written(targets.where("source_size > 0").select(
        "source_no", F.lit(0).cast("long").alias("prefix"),
        (F.col("target") - whole * F.col("source_size")).alias("left")).where("left > 0"), "mixing")
    for level in range(1, LEVELS + 2):
        bits = 64 if level > LEVELS else level * LEVEL_BITS
        rows = slim.join(F.broadcast(limits), "source_no")
        if level > 1:
            rows = rows.where(F.shiftright("draw", 64 - (level - 1) * LEVEL_BITS) == F.col("prefix"))
        bins = (rows.groupBy("source_no", F.shiftright("draw", 64 - bits).alias("bin"))
                .agg(F.sum("size").alias("bin_size"), F.first("left").alias("left")))
        upto = Window.partitionBy("source_no").orderBy("bin")
        limits = written(
            bins.withColumn("through", F.sum("bin_size").over(upto))
            .where(F.col("through") > F.col("left")).groupBy("source_no")
            .agg(F.min_by(F.struct("bin", "bin_size", (F.col("left") - F.col("through") + F.col("bin_size")).alias("left")),
                          "bin").alias("at"))
            .select("source_no", F.col("at.bin").alias("prefix"), F.col("at.bin_size").alias("bin_size"),
                    F.col("at.left").alias("left")), "mixing")
    return limits.select("source_no", F.col("prefix").alias("limit"), (F.col("left") / F.col("bin_size")).alias("part"))


def _draw(seed: int, id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_col), F.coalesce(F.col(text_col), F.lit("")))


def plan_mix(docs: DataFrame, weights: DataFrame, max_epochs: int = 3, seed: int = 17, id_col: str = "doc_id",
             text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """The sizes and draws of all documents, and one row per source that decides how often each is taken.

    ``weights`` has one row per source with a positive ``weight``; there are as
    many as a mixture names, so the table is small.
    """
    names = weights.select(F.col(source_col).alias("source"), "weight")
    names = written(names.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))),
                    "mixing")
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("doc_source"),
                       F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
                       _draw(seed, id_col, text_col).alias("draw"))
    slim = written(rows.join(F.broadcast(names), F.col("doc_source").eqNullSafe(F.col("source")))
                   .select("id", "source_no", "size", "draw"), "mixing")
    sources = slim.groupBy("source_no").agg(F.sum("size").alias("source_size")).join(F.broadcast(names), "source_no")
    targets = written(fill_targets(sources, max_epochs), "mixing")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    return slim, written(targets.join(draw_limits(slim, targets), "source_no", "left").withColumn("whole", whole), "mixing")


def _copies() -> Column:
    """Whole repetitions of a document; that at the limit counts if at least half of it is taken."""
    more = (F.col("draw") < F.col("limit")) | ((F.col("draw") == F.col("limit")) & (F.col("part") >= 0.5))
    return (F.col("whole") + F.when(more, 1).otherwise(0)).cast("int")


def mix(docs: DataFrame, weights: DataFrame, max_epochs: int = 3, seed: int = 17, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    ``taken`` counts the words the mix takes from a document: its whole
    repetitions and, for the one document of a source at which the target is
    reached, the leading part of one more.  ``copies`` rounds that to whole
    documents.  A source's taken words differ from its target by rounding alone.

    Null texts and texts without words have size 0 and take 0 words; they are
    copied as often as their neighbours in the draw.  Null is a source like any
    other.  Rows that agree in id and text share one draw.  An empty table
    gives no rows, and other columns are ignored.
    """
    slim, plan = plan_mix(docs, weights, max_epochs, seed, id_col, text_col, source_col)
    more = (F.when(F.col("draw") < F.col("limit"), F.col("size"))
            .when(F.col("draw") == F.col("limit"), F.floor(F.col("size") * F.col("part"))).otherwise(0))
    return slim.join(F.broadcast(plan), "source_no").select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        _copies().alias("copies"), (F.col("whole") * F.col("size") + more).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: DataFrame, max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """The documents of the mixture themselves: each row of ``docs`` as often as it is copied.

    Texts aren't shuffled: the small plan goes to where they are.
    """
    _, plan = plan_mix(docs, weights, max_epochs, seed)
    plan = plan.select(F.col("source").alias("_source"), "whole", "limit", "part")
    drawn = docs.select(F.struct("*").alias("_row"), F.col("source").alias("_of"), _draw(seed, "doc_id", "text").alias("draw"))
    return (drawn.join(F.broadcast(plan), F.col("_of").eqNullSafe(F.col("_source")))
            .withColumn("_copies", _copies()).where("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select("_row.*"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = documents(spark, folder)
    return mix(docs, weights_in_order(docs)).select("doc_id", "size", "source_size", "target", "taken")
