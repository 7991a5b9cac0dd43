"""Time-window counts of hashtag tokens: 10-minute panes and 12-hour sliding windows.

Sliding windows are built from pane counts rather than from raw tokens: each
token is counted once in its pane (partial aggregation in every task absorbs a
hot tag), and running sums over the much smaller pane table give each window.
The counts are those of ``window(ts, "12 hours", "10 minutes")`` with a fraction
of the rows shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import tokens
from postlens.functions.timekeys import HALF_DAY_US, PANE_US, floor_ts, utc_timestamp
from postlens.operators.ordering import global_row_number, row_number_within

WINDOW_PANES = 72          # a 12-hour window holds 72 panes of 10 minutes


def token_rows(arrivals: DataFrame, keep=("ts",), text_col: str = "text") -> DataFrame:
    """One row per hashtag token (space split, ``#`` pieces verbatim): ``(*keep, tag)``."""
    return arrivals.select(*keep, F.explode(tokens.hashtag_tokens(F.col(text_col))).alias("tag"))


def pane_counts(token_df: DataFrame, ts_col: str = "ts", pane_us: int = PANE_US) -> DataFrame:
    """``(pane_start, tag, n)``: tokens per tumbling pane on the epoch grid."""
    return (token_df.groupBy(floor_ts(F.col(ts_col), pane_us).alias("pane_start"), "tag")
            .agg(F.count(F.lit(1)).alias("n")))


def with_pane_end(panes: DataFrame, pane_us: int = PANE_US) -> DataFrame:
    return panes.select("pane_start", F.timestamp_micros(F.unix_micros("pane_start") + F.lit(pane_us))
                        .alias("pane_end"), "tag", "n")


def tag_spans(panes: DataFrame, window_panes: int = WINDOW_PANES, pane_us: int = PANE_US) -> DataFrame:
    """``(tag, first, last, n)``: successive window starts, in panes since the epoch, that share one count of a tag.

    A pane enters the window that starts 71 panes before it and leaves after
    the one that starts with it, so a running sum over these changes gives
    every window's count.  A tag changes at most twice per pane, so its rows
    are bounded by the time span however often it is used.
    """
    pane = F.floor(F.unix_micros("pane_start") / F.lit(pane_us)).cast("long")
    changes = F.array(F.struct((pane - F.lit(window_panes - 1)).alias("first"), F.col("n").alias("change")),
                      F.struct((pane + 1).alias("first"), (-F.col("n")).alias("change")))
    by_tag = Window.partitionBy("tag").orderBy("first")
    # the running sum takes in all changes of one start, so the last of them has the count
    return (panes.select("tag", F.explode(changes).alias("c")).select("tag", "c.*")
            .select("tag", "first", (F.lead("first").over(by_tag) - 1).alias("last"), F.sum("change").over(by_tag).alias("n"))
            .where((F.col("last") >= F.col("first")) & (F.col("n") > 0)))


def sliding_counts(panes: DataFrame, window_panes: int = WINDOW_PANES, pane_us: int = PANE_US) -> DataFrame:
    """``(window_start, window_end, tag, n)`` for every window [s, s + 72 panes) holding the tag."""
    spans = tag_spans(panes, window_panes, pane_us)
    starts = spans.select(F.explode(F.sequence("first", "last")).alias("first"), "tag", "n")
    return starts.select(
        F.timestamp_micros(F.col("first") * F.lit(pane_us)).alias("window_start"),
        F.timestamp_micros((F.col("first") + F.lit(window_panes)) * F.lit(pane_us)).alias("window_end"), "tag", "n")


def window_ranking(windows: DataFrame) -> DataFrame:
    """``(window_end, tag, n, rank)``: tags of each window by n descending, then tag.

    The rows of a window are ranked by as many tasks as their number asks for.
    """
    ordered = row_number_within(windows.select("window_end", "tag", "n"), ["window_end"], [F.col("n").desc(), F.col("tag").asc()])
    return ordered.select("window_end", "tag", "n", "rank")


def window_leaders(windows: DataFrame, limit: int) -> DataFrame:
    """``(window_end, tag, n, rank)`` of the first ``limit`` tags of each window.

    Each task drops what can't be among them before the shuffle.
    """
    order = Window.partitionBy("window_end").orderBy(F.col("n").desc(), F.col("tag").asc())
    ranked = windows.select("window_end", "tag", "n", F.row_number().over(order).cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= limit)


def episodes(ranked: DataFrame, step_us: int = PANE_US) -> DataFrame:
    """``(tag, entered, last_seen, n_windows, best_rank, peak_n)``: unbroken runs of windows in which a tag is listed."""
    by_tag = Window.partitionBy("tag").orderBy("window_end")
    step = F.floor(F.unix_micros("window_end") / F.lit(step_us))
    # within a run the window's number and the row's grow together
    run = step - F.row_number().over(by_tag)
    return (ranked.withColumn("run", run).groupBy("tag", "run").agg(
        F.min("window_end").alias("entered"), F.max("window_end").alias("last_seen"), F.count(F.lit(1)).alias("n_windows"),
        F.min("rank").alias("best_rank"), F.max("n").alias("peak_n")).drop("run"))


def rank_movers(ranked: DataFrame, step_us: int = PANE_US) -> DataFrame:
    """Add each tag's rank in the window ending one step earlier and the change.

    Ordered per tag by window end; a tag's history is at most one row per
    window, so every partition stays bounded by the time span.
    """
    w = Window.partitionBy("tag").orderBy("window_end")
    prev_end = F.lag("window_end").over(w)
    prev_rank = F.lag("rank").over(w)
    adjacent = F.unix_micros(F.col("window_end")) - F.unix_micros(prev_end) == F.lit(step_us)
    with_prev = ranked.select("window_end", "tag", "rank",
                              F.when(adjacent, prev_rank).cast("int").alias("prev_rank"))
    return with_prev.withColumn("change", (F.col("prev_rank") - F.col("rank")).cast("int"))


def totals_as_of(panes: DataFrame, as_of, span_us: int = WINDOW_PANES * PANE_US) -> DataFrame:
    """``(tag, n, rank)`` over the panes inside [as_of - span, as_of), ranked."""
    end = utc_timestamp(as_of)
    lo = F.timestamp_micros(F.unix_micros(end) - F.lit(span_us))
    inside = panes.where((F.col("pane_start") >= lo) & (F.col("pane_start") < end))
    return ranked_list(inside.groupBy("tag").agg(F.sum("n").cast("long").alias("n")))


def ranked_list(totals: DataFrame) -> DataFrame:
    """Rank a ``(tag, n)`` list by n descending then tag: 1, 2, ... without shared ranks."""
    return global_row_number(totals, [F.col("n").desc(), F.col("tag").asc()]).select("tag", "n", "rank")


def snapshot_end(ts: Column) -> Column:
    """End of the 12-hour window, ending at 06:00 or 18:00 UTC, that holds ``ts``: floor(ts - 6 h, 12 h) + 18 h."""
    six_h = HALF_DAY_US // 2
    micros = F.unix_micros(ts) - F.lit(six_h)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HALF_DAY_US)) + F.lit(HALF_DAY_US + six_h))


def half_day_windows(token_df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """``(snapshot_end, tag, n)`` for 12-hour windows ending at 06:00 and 18:00 UTC, which tile the time line."""
    return token_df.groupBy(snapshot_end(F.col(ts_col)).alias("snapshot_end"), "tag").agg(F.count(F.lit(1)).alias("n"))


def distinct_per_window(panes: DataFrame, window_panes: int = WINDOW_PANES, pane_us: int = PANE_US) -> DataFrame:
    """``(window_end, n_tags, n_tokens)`` for every sliding window holding a token, without window copies.

    A tag is in window s (panes s .. s+71) when one of its panes p has
    s <= p <= s + 71.  Each tag's panes are merged into runs whose windows
    overlap; a run from p1 to p2 covers windows p1-71 .. p2, so +1/-1 events at
    the run's ends, summed along the window grid, count the distinct tags.
    Tokens per window are a 72-pane range sum of per-pane totals.  Work grows
    with the pane rows, not 72 times them; the per-tag ordering is bounded by
    the time span, and so is the grid.
    """
    idx = F.floor(F.unix_micros("pane_start") / F.lit(pane_us)).cast("long")
    indexed = panes.select("tag", idx.alias("p"), "n")
    by_tag = Window.partitionBy("tag").orderBy("p")
    gap = F.col("p") - F.lag("p").over(by_tag)
    starts_run = F.when(gap.isNull() | (gap > F.lit(window_panes)), 1).otherwise(0)
    runs = (indexed.withColumn("run", F.sum(starts_run).over(by_tag))
            .groupBy("tag", "run").agg(F.min("p").alias("first"), F.max("p").alias("last")))
    events = (runs.select((F.col("first") - F.lit(window_panes - 1)).alias("s"), F.lit(1).alias("d"))
              .unionByName(runs.select((F.col("last") + 1).alias("s"), F.lit(-1).alias("d")))
              .groupBy("s").agg(F.sum("d").alias("d")))
    pane_totals = indexed.groupBy("p").agg(F.sum("n").alias("t"))
    bounds = pane_totals.agg(F.min("p").alias("lo"), F.max("p").alias("hi"))
    grid = bounds.select(F.explode(F.sequence(F.col("lo") - F.lit(window_panes - 1), F.col("hi"))).alias("s"))
    along = Window.orderBy("s")
    # One row per window start on the time grid: bounded by the time span, not by the data.
    counted = (grid.join(events, "s", "left").join(pane_totals.withColumnRenamed("p", "s"), "s", "left")
               .select("s",
                       F.sum(F.coalesce(F.col("d"), F.lit(0))).over(along.rowsBetween(Window.unboundedPreceding, 0))
                       .alias("n_tags"),
                       F.sum(F.coalesce(F.col("t"), F.lit(0)))
                       .over(along.rangeBetween(0, window_panes - 1)).alias("n_tokens")))
    return counted.where(F.col("n_tags") > 0).select(
        F.timestamp_micros((F.col("s") + F.lit(window_panes)) * F.lit(pane_us)).alias("window_end"),
        F.col("n_tags").cast("long").alias("n_tags"), F.col("n_tokens").cast("long").alias("n_tokens"))
