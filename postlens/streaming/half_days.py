"""The trending list published as text for each half day, and leaderboards made from that text.

A batch of the stream adds its pane counts, and publishes anew the half days
that it has rows for; so late rows replace the text that they change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.functions import snapshot_text, timekeys
from postlens.operators import windows
from postlens.plans import snapshots
from postlens.session import run_dir
from postlens.sinks.files import replace_partitions
from postlens.streaming import partials
from postlens.streaming.sources import arrival_stream
from postlens.streaming.trending import DRAIN, PANES, REFRESH, current_panes, pane_partial, run_to_end


def snapshot_label(pane_start: Column) -> Column:
    """Label of the half day whose snapshot covers a pane."""
    return timekeys.half_day_label(windows.snapshot_end(pane_start))


def publish_half_days(spark: SparkSession, panes_path: str, text_path: str, labels: DataFrame) -> None:
    """Write the text of the half days in ``labels``: a line ``(token,count)`` for each token, most frequent first."""
    panes = current_panes(spark, panes_path).withColumn("snapshot_label", snapshot_label(F.col("pane_start")))
    # a label stands for twelve hours, so there are few of them
    counts = panes.join(F.broadcast(labels), "snapshot_label", "left_semi").groupBy("snapshot_label", "tag").agg(F.sum("n").alias("n"))
    order = ["snapshot_label", F.desc("n"), "tag"]
    lines = counts.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "snapshot_label", snapshot_text.render_line(F.col("tag"), F.col("n")).alias("value"))
    replace_partitions(lines, text_path, ["snapshot_label"], "text")


def start_half_day_publishing(stream: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the text of every half day under ``root/text`` current with an arrivals stream."""
    partials.ensure_table(stream.sparkSession, f"{root}/panes", PANES)
    partials.ensure_text(stream.sparkSession, f"{root}/text")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        partials.write_batch(pane_partial(batch), batch_id, f"{root}/panes", ["pane_date"])
        own = partials.read_batches(session, f"{root}/panes", PANES).where((F.col("batch_id") == batch_id) & F.col("tag").isNotNull())
        publish_half_days(session, f"{root}/panes", f"{root}/text", own.select(snapshot_label(F.col("pane_start")).alias("snapshot_label")).distinct())

    return (stream.select("ts", "text").writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", f"{root}/checkpoint").trigger(**(trigger or REFRESH)).start())


def read_half_days(spark: SparkSession, root: str) -> DataFrame:
    """``(line_id, snapshot_name, value)``: the published lines as a reader finds them, ending at LF, CR or CRLF."""
    # the label is taken from the path, as a text without half days has no such partition column
    text = spark.read.option("recursiveFileLookup", "true").text(f"{root}/text")
    label = F.regexp_extract("_metadata.file_path", "/snapshot_label=([^/]+)/[^/]+$", 1)
    return text.select(F.monotonically_increasing_id().alias("line_id"), label.alias("snapshot_name"), "value")


def published_text_leaderboard(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish every half day of the arrivals as text, and find each letter's leading hashtags from the text read back.

    The leaderboards are also written as files of 26 lines under ``root/leaderboards``.
    """
    root = root or run_dir(spark, "half_day_text")
    run_to_end(start_half_day_publishing(arrival_stream(spark, folder), root, DRAIN))
    boards = snapshots.leaderboards(read_half_days(spark, root)).checkpoint()
    snapshots.publish_leaderboard_files(boards, [f"{root}/leaderboards"])
    return boards.withColumnRenamed("snapshot_name", "snapshot_label")
