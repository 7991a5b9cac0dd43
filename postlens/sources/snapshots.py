"""Reading published trending snapshots back as lines for the leaderboard jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.sources.text_lines import LINE_FEED, block_columns, numbered


def read_snapshot_text(spark: SparkSession, uri: str, snapshot_name: str) -> DataFrame:
    """A snapshot's text files at ``uri`` as ``(line_id, snapshot_name, value)``, in file order.

    Works on any Hadoop filesystem URI.  ``line_id`` follows the files' names,
    then the lines within each file.  Only the list of file names (one row per
    file) is ordered in one place.
    """
    lines = numbered(spark.read.options(**LINE_FEED).text(uri).select(*block_columns(), "value"))
    files = lines.select("path").distinct().select("path", F.row_number().over(Window.orderBy("path")).alias("file_no"))
    return lines.join(files, "path").select(
        (F.col("file_no").cast("long") * F.lit(1 << 32) + F.col("line_no") - 1).alias("line_id"),
        F.lit(snapshot_name).alias("snapshot_name"), "value")
