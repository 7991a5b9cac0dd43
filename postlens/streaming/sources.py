"""Streaming sources: the live post stream and the capture folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import capture
from postlens.schemas import CAPTURED_STREAM_POST, POST_ARRIVALS
from postlens.sources.text_lines import LINE_FEED, block_columns


def arrival_stream(spark: SparkSession, folder: str, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``post_arrivals`` in ``folder`` as a stream, be it one Parquet file or a folder of part files at any depth.

    With ``glob``, the files with such names that land in ``folder`` instead.
    That may itself be a pattern such as ``incoming/*`` when each delivery is a
    folder of part files.
    """
    reader = spark.readStream.schema(POST_ARRIVALS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        return reader.option("pathGlobFilter", glob).parquet(folder)
    # a stream's path must be a folder unless it is a pattern; this one matches the table's name alone
    return reader.option("recursiveFileLookup", "true").parquet(f"{folder.rstrip('/')}/post_arrivals[.]parquet")


def capture_file_stream(spark: SparkSession, root: str, glob: str = "*.json",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of minute files landing anywhere under ``root``, with the place ``text_lines.numbered`` needs.

    A file belongs to one micro-batch as a whole, so each batch can number its lines.
    """
    reader = (spark.readStream.format("text").options(**LINE_FEED)
              .option("recursiveFileLookup", "true").option("pathGlobFilter", glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(root).select(*block_columns(), "value")


def capture_post_stream(spark: SparkSession, root: str, glob: str = "*.json",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Posts from capture files landing under ``root``, as ``(ts, post_id, user_id, lang, source, text)``.

    Lines pass the positional delete rule and must be posts (a non-null id);
    ``ts`` is the capture time from ``timestamp_ms``.  Feeds the trending and
    counting jobs straight from the capture folder.
    """
    reader = (spark.readStream.format("text")
              .option("recursiveFileLookup", "true").option("pathGlobFilter", glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(root)
    parsed = (lines.where(capture.is_kept(F.col("value")))
              .select(F.from_json("value", CAPTURED_STREAM_POST).alias("p"))
              .where(F.col("p.id").isNotNull()))
    return parsed.select(
        F.timestamp_millis(F.col("p.timestamp_ms").try_cast("long")).alias("ts"),
        F.col("p.id").alias("post_id"), F.col("p.user.id").alias("user_id"),
        F.col("p.lang").alias("lang"), F.col("p.source").alias("source"), F.col("p.text").alias("text"))
