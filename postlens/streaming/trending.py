"""The trending stream: pane counts per micro-batch, the published 12-hour snapshot, window history.

The job keeps a table of 10-minute pane counts (exactly once, see
``partials``).  On every refresh it sums the panes of the last 12 hours into a
sorted list, renders it as ``(#tag,count)`` lines and replaces the snapshot in
every destination.  Closed 12-hour windows are appended to a history table: a
window is closed once the largest pane end seen is ``lateness`` past its end,
and the rest are closed when the stream is drained.  Rows that come later
still count: their batch appends what they add to windows closed before, and
readers of the history sum these parts.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postlens.functions import snapshot_text
from postlens.functions.timekeys import DAY_US, HALF_DAY_US, PANE_US, floor_ts, utc_date
from postlens.operators import windows
from postlens.operators.leaderboard import letter_leaderboard
from postlens.operators.ordering import global_row_number
from postlens.session import run_dir
from postlens.streaming import partials
from postlens.streaming.sources import arrival_stream

PANES = T.StructType([
    T.StructField("pane_start", T.TimestampType()),
    T.StructField("tag", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("pane_date", T.DateType()),
])
HISTORY = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("tag", T.StringType()),
    T.StructField("n", T.LongType()),
])
RANKED = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("rank", T.IntegerType()),
])
LEADERBOARDS = T.StructType([
    T.StructField("refresh_end", T.TimestampType()),
    T.StructField("letter", T.StringType()),
    T.StructField("hits", T.LongType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
])
REFRESH = {"processingTime": "10 minutes"}
DRAIN = {"availableNow": True}
#: How far the stream must be past a window's end before its counts are first appended.
DEFAULT_LATENESS_US = DAY_US


def pane_partial(batch: DataFrame) -> DataFrame:
    """Token counts per (pane, tag) of one batch, plus a marker row for its latest pane.

    The marker (tag null, n 0) records how far arrival time has reached even
    when the newest rows carry no hashtag.  Rows carry the pane's UTC date,
    the table's first partition column, so a refresh reads recent dates only.
    """
    counts = windows.pane_counts(windows.token_rows(batch))
    marker = (batch.agg(F.max("ts").alias("ts")).where(F.col("ts").isNotNull())
              .select(floor_ts(F.col("ts"), PANE_US).alias("pane_start"),
                      F.lit(None).cast("string").alias("tag"), F.lit(0).cast("long").alias("n")))
    return counts.unionByName(marker).withColumn("pane_date", utc_date(F.col("pane_start")))


def _micros(value: int) -> Column:
    return F.timestamp_micros(F.lit(int(value)))


def pane_rows(spark: SparkSession, panes_path: str, since_us: int | None = None,
              latest_us: int | None = None) -> DataFrame:
    """Pane rows of all batches, or only those from ``since_us`` to the latest pane.

    With both bounds only the date folders between them are listed, so the
    cost doesn't grow with the table's age.  The latest pane has a row of its
    own, so at least one of these folders exists.
    """
    if since_us is None or latest_us is None:
        return partials.read_partials(spark, panes_path, PANES)
    days = [str(date(1970, 1, 1) + timedelta(days=day)) for day in range(since_us // DAY_US, latest_us // DAY_US + 1)]
    parts = partials.read_partials(spark, panes_path, PANES, f"pane_date={{{','.join(days)}}}")
    return parts.where((F.col("pane_start") >= _micros(since_us)) & (F.col("pane_start") <= _micros(latest_us)))


def current_panes(spark: SparkSession, panes_path: str, since_us: int | None = None,
                  latest_us: int | None = None) -> DataFrame:
    """``(pane_start, tag, n)`` summed over all batches so far."""
    parts = pane_rows(spark, panes_path, since_us, latest_us).where(F.col("tag").isNotNull())
    return parts.groupBy("pane_start", "tag").agg(F.sum("n").cast("long").alias("n"))


def latest_pane_us(spark: SparkSession, panes_path: str) -> int | None:
    """Start (epoch microseconds) of the latest pane seen."""
    return partials.read_partials(spark, panes_path, PANES).agg(F.max(F.unix_micros("pane_start"))).first()[0]


def trending_at(spark: SparkSession, panes_path: str, end_us: int | None) -> DataFrame:
    """``(tag, n, rank)`` over the 12 hours before ``end_us``, reading only those panes."""
    if end_us is None:
        return spark.createDataFrame([], RANKED)
    panes = current_panes(spark, panes_path, end_us - HALF_DAY_US, end_us - PANE_US)
    return windows.totals_as_of(panes, _micros(end_us))


def current_trending(spark: SparkSession, panes_path: str) -> DataFrame:
    """``(tag, n, rank)`` over the 12 hours up to the end of the pane holding the largest ts."""
    latest = latest_pane_us(spark, panes_path)
    return trending_at(spark, panes_path, None if latest is None else latest + PANE_US)


def publish_snapshot(spark: SparkSession, panes_path: str, destinations, end_us: int | None,
                     list_path: str | None = None) -> None:
    """Replace the current list and the snapshot text in every destination, as of ``end_us``.

    The ranked list is computed once and cached for all outputs: the Parquet
    table at ``list_path`` (``tag, n, rank``) and one folder of text files per
    destination, whose lines are sorted in the order of the file names.  An
    empty list writes an empty snapshot.
    """
    ranked = trending_at(spark, panes_path, end_us).persist()
    try:
        if list_path:
            ranked.write.mode("overwrite").parquet(list_path)
        lines = ranked.select(F.col("rank").alias("line_no"),
                              snapshot_text.render_line(F.col("tag"), F.col("n")).alias("line"))
        for dest in destinations:
            lines.sort("line_no").select(F.col("line").alias("value")).write.mode("overwrite").text(dest)
    finally:
        ranked.unpersist()


def read_current_list(spark: SparkSession, list_path: str) -> DataFrame:
    """The list written at the last refresh, as ``(tag, n, rank)``."""
    return spark.read.schema(RANKED).parquet(list_path)


def read_snapshot(spark: SparkSession, dest: str) -> DataFrame:
    """A published snapshot as a reader finds it: ``(line_no, line)``.

    Lines end at LF, CR or CRLF, so an entry whose tag holds a line break
    spans several lines.
    """
    lines = spark.read.text(dest).select(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    return global_row_number(lines, ["file", "block", "place"], "line_no").select("line_no", "line")


def closed_until_us(spark: SparkSession, history_path: str, batch_id: int, schema: T.StructType = HISTORY) -> int | None:
    """End (epoch microseconds) of the last window that batches before ``batch_id`` closed."""
    earlier = partials.read_batches(spark, history_path, schema).where(F.col("batch_id") < batch_id)
    return earlier.agg(F.max(F.unix_micros("window_end"))).first()[0]


def append_closed_windows(spark: SparkSession, panes_path: str, history_path: str, batch_id: int, added: DataFrame,
                          latest_us: int, closed_us: int | None, lateness_us: int = DEFAULT_LATENESS_US,
                          final: bool = False) -> int:
    """Write one batch's part of the window history; return the end of the last window closed now.

    The part has the full counts of the windows that this batch closes (all
    remaining ones if ``final``), and, for windows up to ``closed_us`` that
    earlier batches closed, what the batch's own panes ``added`` to them.  So
    the parts add up to the right counts however late a row comes.  A marker
    row (tag null) records how far windows are closed.
    """
    until = latest_us + (HALF_DAY_US if final else PANE_US - lateness_us)
    end = F.col("window_end")
    if closed_us is None:
        part = windows.sliding_counts(current_panes(spark, panes_path)).where(end <= _micros(until))
    else:
        until = max(until, closed_us)
        recent = current_panes(spark, panes_path, closed_us - HALF_DAY_US, latest_us)
        part = (windows.sliding_counts(recent).where((end > _micros(closed_us)) & (end <= _micros(until)))
                .unionByName(windows.sliding_counts(added.where(F.col("pane_start") < _micros(closed_us)))
                             .where(end <= _micros(closed_us))))
    marker = spark.range(1).select(_micros(until - HALF_DAY_US).alias("window_start"), _micros(until).alias("window_end"),
                                   F.lit(None).cast("string").alias("tag"), F.lit(0).cast("long").alias("n"))
    partials.write_batch(part.unionByName(marker), batch_id, history_path)
    return until


def window_history(spark: SparkSession, root: str) -> DataFrame:
    """``(window_start, window_end, tag, n)`` of every window closed so far, late rows included."""
    parts = partials.read_partials(spark, f"{root}/history", HISTORY).where(F.col("tag").isNotNull())
    return parts.groupBy("window_start", "window_end", "tag").agg(F.sum("n").cast("long").alias("n"))


def refresh_leaderboard(spark: SparkSession, panes_path: str, end_us: int | None) -> DataFrame:
    """``(refresh_end, letter, hits, tags)``: the A-Z leaderboard of the list as of ``end_us``."""
    if end_us is None:
        return spark.createDataFrame([], LEADERBOARDS)
    listed = trending_at(spark, panes_path, end_us).where(F.col("tag").rlike("^#[A-Za-z]"))
    counts = listed.select(_micros(end_us).alias("refresh_end"), F.substring("tag", 2, 1 << 30).alias("tag"), "n")
    groups = spark.range(1).select(_micros(end_us).alias("refresh_end"))
    return letter_leaderboard(counts, ["refresh_end"], groups=groups)


def start_trending_stream(stream: DataFrame, root: str, destinations=(), history: bool = False,
                          leaderboard: bool = False, current_list: bool = True,
                          lateness_us: int = DEFAULT_LATENESS_US, trigger: dict | None = None) -> StreamingQuery:
    """Start the trending job over an arrivals stream; state lives under ``root``.

    ``root/panes`` holds the pane counts, ``root/current`` the list of the
    last refresh (unless ``current_list`` is off), ``root/history`` the closed windows,
    ``root/leaderboards`` the A-Z leaderboard of each refresh and
    ``root/checkpoint`` the stream's progress.  Restarting with the same
    ``root`` resumes where the last run committed.  The latest pane and the
    last closed window are read once at start and then kept by the job, so a
    refresh reads only the panes of the last 12 hours.
    """
    spark = stream.sparkSession
    panes_path, history_path = f"{root}/panes", f"{root}/history"
    partials.ensure_table(spark, panes_path, PANES)
    if current_list:
        partials.ensure_table(spark, f"{root}/current", RANKED)
    if history:
        partials.ensure_table(spark, history_path, HISTORY)
    if leaderboard:
        partials.ensure_table(spark, f"{root}/leaderboards", LEADERBOARDS)
    for dest in destinations:
        partials.ensure_text(spark, dest)
    progress = {"latest": latest_pane_us(spark, panes_path)}

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        partials.write_batch(pane_partial(batch), batch_id, panes_path, ["pane_date"])
        newest = batch.agg(F.max(F.unix_micros("ts"))).first()[0]
        if newest is not None:
            newest = newest // PANE_US * PANE_US
            progress["latest"] = newest if progress["latest"] is None else max(progress["latest"], newest)
        end_us = None if progress["latest"] is None else progress["latest"] + PANE_US
        if current_list or destinations:
            publish_snapshot(session, panes_path, destinations, end_us,
                             list_path=f"{root}/current" if current_list else None)
        if leaderboard:
            partials.write_batch(refresh_leaderboard(session, panes_path, end_us), batch_id, f"{root}/leaderboards")
        if history and progress["latest"] is not None:
            if "closed" not in progress:
                # a batch that runs again after a failure must not see the part it wrote before
                progress["closed"] = closed_until_us(session, history_path, batch_id)
            progress["closed"] = append_closed_windows(
                session, panes_path, history_path, batch_id, windows.pane_counts(windows.token_rows(batch)),
                progress["latest"], progress["closed"], lateness_us)

    return (stream.select("ts", "text").writeStream
            .foreachBatch(each_batch)
            .option("checkpointLocation", f"{root}/checkpoint")
            .trigger(**(trigger or REFRESH))
            .start())


def close_all_windows(spark: SparkSession, root: str) -> None:
    """Close every remaining window of the job under ``root`` (when its stream is drained).

    This writes the last batch's part of the history again, now with all
    windows.  Closing twice changes nothing, and the stream may go on later.
    """
    panes_path, history_path = f"{root}/panes", f"{root}/history"
    batches = partials.read_batches(spark, panes_path, PANES)
    last, latest_us = batches.agg(F.max("batch_id"), F.max(F.unix_micros("pane_start"))).first()
    if last is not None:
        added = batches.where((F.col("batch_id") == last) & F.col("tag").isNotNull()).select("pane_start", "tag", "n")
        append_closed_windows(spark, panes_path, history_path, last, added, latest_us,
                              closed_until_us(spark, history_path, last), final=True)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a drain-triggered query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def trending_hashtag_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the trending stream over the arrivals in ``folder``; return the final sorted list.

    Each refresh also publishes the snapshot to two destinations under ``root``.
    """
    root = root or run_dir(spark, "trending_stream")
    query = start_trending_stream(arrival_stream(spark, folder), root,
                                  destinations=[f"{root}/snapshot/primary", f"{root}/snapshot/local"],
                                  trigger=DRAIN)
    run_to_end(query)
    return read_current_list(spark, f"{root}/current")


def latest_snapshot_publish(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the trending stream; return the lines of the final snapshot, read back from one of its destinations."""
    root = root or run_dir(spark, "snapshot_publish")
    destinations = [f"{root}/snapshot/primary", f"{root}/snapshot/local"]
    run_to_end(start_trending_stream(arrival_stream(spark, folder), root, destinations=destinations,
                                     current_list=False, trigger=DRAIN))
    return read_snapshot(spark, destinations[0])


def trending_window_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the trending stream with window history; close all windows at the end; return the history."""
    root = root or run_dir(spark, "window_history")
    run_to_end(start_trending_stream(arrival_stream(spark, folder), root, history=True, current_list=False,
                                     trigger=DRAIN))
    close_all_windows(spark, root)
    return window_history(spark, root)


def start_late_tolerant_counts(stream: DataFrame, sink_path: str, checkpoint: str, allowed_delay: str = "1 hour",
                               trigger: dict | None = None) -> StreamingQuery:
    """Sliding 12-hour counts in append mode with a watermark; rows behind it are dropped.

    The watermark is declared before tokenising, so posts without tags also
    advance it.  Closed windows land in a Parquet table (exactly once).
    """
    tokens = windows.token_rows(stream.withWatermark("ts", allowed_delay), keep=("ts",))
    counts = (tokens.groupBy(F.window("ts", "12 hours", "10 minutes").alias("w"), "tag")
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag", "n"))
    return (counts.writeStream.outputMode("append").format("parquet")
            .option("path", sink_path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or REFRESH)).start())


# DuckDB: the final trending list, as of the end of the pane holding the largest ts.
TRENDING_HASHTAG_STREAM_SQL = """
WITH t AS (SELECT ts, tag FROM (SELECT ts, unnest(string_split(text, ' ')) AS tag FROM post_arrivals
                                WHERE text IS NOT NULL) WHERE starts_with(tag, '#')),
a AS (SELECT (max(epoch_us(ts)) // 600000000 + 1) * 600000000 AS e FROM post_arrivals)
SELECT tag, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, tag) AS INT) AS rank
FROM t, a WHERE epoch_us(ts) >= a.e - 43200000000 AND epoch_us(ts) < a.e GROUP BY tag"""

# DuckDB: the lines of that list's text, where a line break inside a tag ends a line too.
LATEST_SNAPSHOT_PUBLISH_SQL = rf"""
SELECT CAST(row_number() OVER (ORDER BY rank, place) AS INT) AS line_no, line
FROM (SELECT rank, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
      FROM (SELECT rank, regexp_split_to_array('(' || tag || ',' || CAST(n AS VARCHAR) || ')', '\r\n|\r|\n') AS parts
            FROM ({TRENDING_HASHTAG_STREAM_SQL})))"""


def stream_refresh_leaderboards(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the trending stream with per-refresh leaderboards; return every refresh's 26 rows.

    Batches that end in the same pane write the same refresh; the last one counts.
    """
    root = root or run_dir(spark, "refresh_leaderboards")
    run_to_end(start_trending_stream(arrival_stream(spark, folder), root, leaderboard=True, current_list=False,
                                     trigger=DRAIN))
    last = F.max("batch_id").over(Window.partitionBy("refresh_end", "letter"))
    return (partials.read_batches(spark, f"{root}/leaderboards", LEADERBOARDS).withColumn("last", last)
            .where("batch_id = last").drop("batch_id", "last"))
