"""Lines of text files with their numbers, read in blocks, so that a large file is spread over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import shared_dir

#: Lines end at a line feed alone; a carriage return before it belongs to the line.
LINE_FEED = {"lineSep": "\n"}


def block_columns() -> list[Column]:
    """The file of a line and the start of the block that it was read in, for a text source."""
    return [F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block")]


def numbered(lines: DataFrame) -> DataFrame:
    """``(path, line_no, value)`` for all lines of some text files, each with its 1-based position in its file.

    ``lines`` has ``path``, ``block`` and ``value`` as a text source gives them.
    A task reads the lines of a block one after the other, so a line's number
    follows from its place there and from how many lines the earlier blocks of
    the file have, a table of one row per block.  Both are taken from one
    checkpointed copy, as a second read might cut the files elsewhere.
    """
    shared_dir(lines.sparkSession)
    held = lines.select("path", "block", F.monotonically_increasing_id().alias("place"), "value").checkpoint()
    blocks = held.groupBy("path", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first") + 1
    return (held.join(blocks.select("path", "block", shift.alias("shift")), ["path", "block"])
            .select("path", (F.col("place") + F.col("shift")).alias("line_no"), "value"))
