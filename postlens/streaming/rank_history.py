"""History of every closed 12-hour window's hashtag ranks, corrected where late rows change a written window.

A batch ranks the windows that it closes, and again those earlier ones that its
late rows fall into; all others stay as written.  Its ranks go into a part of
the table of their own, and readers take each window from the last batch that
ranked it.  A batch that runs again after a failure replaces its own part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postlens.functions.timekeys import HALF_DAY_US, PANE_US
from postlens.operators import windows
from postlens.session import run_dir
from postlens.streaming import partials
from postlens.streaming.sources import arrival_stream
from postlens.streaming.trending import (DEFAULT_LATENESS_US, DRAIN, PANES, REFRESH, closed_until_us, current_panes, latest_pane_us,
                                         pane_partial, run_to_end)

RANKS = T.StructType([
    T.StructField("window_end", T.TimestampType()),
    T.StructField("tag", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("rank", T.IntegerType()),
])


def windows_to_rank(spark: SparkSession, panes_path: str, late: DataFrame, closed_us: int | None, until_us: int,
                    latest_us: int) -> DataFrame:
    """``(window_end, tag, n)`` of the windows that end after ``closed_us`` up to ``until_us``, and of earlier ones that ``late`` panes lie in."""
    end = F.unix_micros("window_end")
    if closed_us is None:
        return windows.sliding_counts(current_panes(spark, panes_path)).where(end <= until_us)
    pane = F.unix_micros("pane_start")
    late = late.where(pane < closed_us)
    first = late.agg(F.min(pane)).first()[0]
    since = min(closed_us, closed_us if first is None else first) - HALF_DAY_US
    counts = windows.sliding_counts(current_panes(spark, panes_path, since, latest_us))
    closing = counts.where((end > closed_us) & (end <= until_us))
    if first is None:
        return closing
    # at most one row for each window between the latest and the earliest row: bounded by time
    changed = late.select(F.explode(F.sequence(pane + PANE_US, F.least(pane + HALF_DAY_US, F.lit(closed_us)), F.lit(PANE_US))).alias("e"))
    changed = changed.distinct().select(F.timestamp_micros("e").alias("window_end"))
    return closing.unionByName(counts.join(F.broadcast(changed), "window_end", "left_semi").select(*counts.columns))


def write_ranks(spark: SparkSession, root: str, batch_id: int, added: DataFrame, latest_us: int, closed_us: int | None,
                lateness_us: int, final: bool = False) -> int:
    """Write a batch's part of the history; return the end of the last window closed now.

    ``added`` has the batch's own panes.  A row without a tag records how far
    windows are closed.
    """
    until = max(latest_us + (HALF_DAY_US if final else PANE_US - lateness_us), closed_us or 0)
    ranked = windows.window_ranking(windows_to_rank(spark, f"{root}/panes", added, closed_us, until, latest_us))
    marker = spark.range(1).select(F.timestamp_micros(F.lit(until)).alias("window_end"), F.lit(None).cast("string").alias("tag"),
                                   F.lit(0).cast("long").alias("n"), F.lit(0).alias("rank"))
    partials.write_batch(ranked.unionByName(marker), batch_id, f"{root}/ranks")
    return until


def start_rank_history(stream: DataFrame, root: str, lateness_us: int = DEFAULT_LATENESS_US, trigger: dict | None = None) -> StreamingQuery:
    """Keep the rank history of an arrivals stream under ``root``; a restart with the same ``root`` resumes.

    A window is first written once the stream is ``lateness_us`` past its end.
    """
    spark = stream.sparkSession
    partials.ensure_table(spark, f"{root}/panes", PANES)
    partials.ensure_table(spark, f"{root}/ranks", RANKS)
    progress = {"latest": latest_pane_us(spark, f"{root}/panes")}

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        partials.write_batch(pane_partial(batch), batch_id, f"{root}/panes", ["pane_date"])
        own = partials.read_batches(session, f"{root}/panes", PANES).where(F.col("batch_id") == batch_id)
        newest = own.agg(F.max(F.unix_micros("pane_start"))).first()[0]
        if newest is None:
            return
        progress["latest"] = max(newest, progress["latest"] or newest)
        if "closed" not in progress:
            progress["closed"] = closed_until_us(session, f"{root}/ranks", batch_id, RANKS)
        progress["closed"] = write_ranks(session, root, batch_id, own.where("tag IS NOT NULL"), progress["latest"], progress["closed"],
                                         lateness_us)

    return (stream.select("ts", "text").writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", f"{root}/checkpoint").trigger(**(trigger or REFRESH)).start())


def close_all_ranks(spark: SparkSession, root: str) -> None:
    """Rank the windows still open (when the stream is drained), as part of its last batch; the stream may go on later."""
    batches = partials.read_batches(spark, f"{root}/panes", PANES)
    last, latest_us = batches.agg(F.max("batch_id"), F.max(F.unix_micros("pane_start"))).first()
    if last is not None:
        own = batches.where((F.col("batch_id") == last) & F.col("tag").isNotNull())
        write_ranks(spark, root, last, own, latest_us, closed_until_us(spark, f"{root}/ranks", last, RANKS), 0, final=True)


def rank_history(spark: SparkSession, root: str) -> DataFrame:
    """``(window_end, tag, n, rank)`` of every window closed so far, as last corrected."""
    written = partials.read_batches(spark, f"{root}/ranks", RANKS).where(F.col("tag").isNotNull())
    # one row per window: bounded by the time span
    current = written.groupBy("window_end").agg(F.max("batch_id").alias("batch_id"))
    return written.join(F.broadcast(current), ["window_end", "batch_id"]).select(*RANKS.names)


def trending_rank_history_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the rank history over the arrivals in ``folder``, close all windows, and return it."""
    root = root or run_dir(spark, "rank_history")
    run_to_end(start_rank_history(arrival_stream(spark, folder), root, trigger=DRAIN))
    close_all_ranks(spark, root)
    return rank_history(spark, root)
