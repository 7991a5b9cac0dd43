"""Batch jobs over the ``post_arrivals`` stream table: tokens, panes, windows and leaderboards.

These are the batch forms of the trending stream.  Windows follow the arrival
timestamp ``ts`` on the epoch grid in UTC: panes are 10 minutes, trending
windows 12 hours sliding by one pane.  Every row counts, redeliveries and late
rows included, unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import timekeys
from postlens.functions.platform import classify_platform
from postlens.functions.tokens import space_pieces
from postlens.operators import authors, forecast, windows
from postlens.operators.leaderboard import letter_leaderboard
from postlens.operators.ordering import prefix_max_before
from postlens.operators.sketches import heavy_hitters, window_distinct_estimates
from postlens.plans.posts import PLATFORM_CASE_SQL
from postlens.session import run_dir
from postlens.sinks.files import write_partitioned
from postlens.sources import tables

DEFAULT_AS_OF = "2024-03-02 00:00:00"

# DuckDB: hashtag tokens of post_arrivals, and their 10-minute panes.
# Timestamps are returned as UTC wall-clock values without a zone, as Spark returns them.
TOKENS_SQL = """SELECT seq, timezone('UTC', ts) AS ts, tag FROM (
  SELECT seq, ts, unnest(string_split(text, ' ')) AS tag FROM post_arrivals WHERE text IS NOT NULL)
WHERE starts_with(tag, '#')"""
PANES_SQL = f"""SELECT make_timestamp((epoch_us(ts) // 600000000) * 600000000) AS pane_start, tag, count(*) AS n
FROM ({TOKENS_SQL}) GROUP BY 1, 2"""
SLIDING_SQL = f"""SELECT pane_start - k * INTERVAL 10 MINUTE AS window_start,
       pane_start - k * INTERVAL 10 MINUTE + INTERVAL 12 HOUR AS window_end, tag, sum(n) AS n
FROM ({PANES_SQL}), range(0, 72) r(k) GROUP BY 1, 2, 3"""


def arrival_tokens(spark: SparkSession, folder: str, keep=("ts",)) -> DataFrame:
    return windows.token_rows(tables.post_arrivals(spark, folder), keep=keep)


def arrival_panes(spark: SparkSession, folder: str) -> DataFrame:
    return windows.pane_counts(arrival_tokens(spark, folder))


def archive_path_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Capture file path of each arrival's minute: ``archive_YYYY_MM_DD/MM/DD/HH/MM.json``."""
    arrivals = tables.post_arrivals(spark, folder)
    return arrivals.select("seq", timekeys.archive_file_path(F.col("ts")).alias("file_path"))


ARCHIVE_PATH_KEYS_SQL = """SELECT seq, strftime(timezone('UTC', ts), 'archive_%Y_%m_%d/%m/%d/%H/%M.json') AS file_path
FROM post_arrivals"""


def half_day_label(spark: SparkSession, folder: str) -> DataFrame:
    """Half-day label of each arrival: ``YYYY-MM-DD-morning`` up to and at noon, else ``-evening``."""
    arrivals = tables.post_arrivals(spark, folder)
    return arrivals.select("seq", timekeys.half_day_label(F.col("ts")).alias("label"))


HALF_DAY_LABEL_SQL = """SELECT seq, strftime(timezone('UTC', ts), '%Y-%m-%d') ||
  CASE WHEN epoch_us(ts) % 86400000000 > 43200000000 THEN '-evening' ELSE '-morning' END AS label
FROM post_arrivals"""


def stream_hashtag_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``(seq, ts, pos, tag)``: '#' pieces of each text split on spaces, with their 1-based position."""
    arrivals = tables.post_arrivals(spark, folder).where(F.col("text").isNotNull())
    pieces = arrivals.select("seq", "ts", F.posexplode(space_pieces(F.col("text"))).alias("p", "tag"))
    return pieces.where(F.col("tag").startswith("#")).select(
        "seq", "ts", (F.col("p") + 1).cast("int").alias("pos"), "tag")


STREAM_HASHTAG_TOKENS_SQL = """SELECT seq, timezone('UTC', ts) AS ts, CAST(pos AS INT) AS pos, tag FROM (
  SELECT seq, ts, generate_subscripts(string_split(text, ' '), 1) AS pos, unnest(string_split(text, ' ')) AS tag
  FROM post_arrivals WHERE text IS NOT NULL) WHERE starts_with(tag, '#')"""


def hashtag_pane_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per (10-minute pane, tag)."""
    return windows.with_pane_end(arrival_panes(spark, folder))


HASHTAG_PANE_COUNTS_SQL = f"""SELECT pane_start, pane_start + INTERVAL 10 MINUTE AS pane_end, tag, n
FROM ({PANES_SQL})"""


def sliding_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per (12-hour window sliding by 10 minutes, tag), built from pane counts."""
    return windows.sliding_counts(arrival_panes(spark, folder))


SLIDING_HASHTAG_COUNTS_SQL = SLIDING_SQL


def window_tag_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """All tags of every 12-hour window ranked by count, then tag."""
    return windows.window_ranking(sliding_hashtag_counts(spark, folder))


WINDOW_TAG_RANKING_SQL = f"""SELECT window_end, tag, n,
  CAST(row_number() OVER (PARTITION BY window_end ORDER BY n DESC, tag) AS INT) AS rank
FROM ({SLIDING_SQL})"""


def trending_rank_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Each (window, tag) rank next to its rank in the window ending 10 minutes earlier."""
    return windows.rank_movers(window_tag_ranking(spark, folder))


TRENDING_RANK_MOVERS_SQL = f"""WITH r AS ({WINDOW_TAG_RANKING_SQL})
SELECT a.window_end, a.tag, a.rank, b.rank AS prev_rank, b.rank - a.rank AS change
FROM r a LEFT JOIN r b ON b.tag = a.tag AND b.window_end = a.window_end - INTERVAL 10 MINUTE"""


def trending_episodes(spark: SparkSession, folder: str, limit: int = 50) -> DataFrame:
    """When each hashtag entered and left the first ``limit`` places of the 12-hour list, its best rank and its peak."""
    return windows.episodes(windows.window_leaders(sliding_hashtag_counts(spark, folder), limit))


TRENDING_EPISODES_SQL = f"""WITH listed AS (
  SELECT *, epoch_us(window_end) // 600000000 - row_number() OVER (PARTITION BY tag ORDER BY window_end) AS run
  FROM ({WINDOW_TAG_RANKING_SQL}) WHERE rank <= 50)
SELECT tag, min(window_end) AS entered, max(window_end) AS last_seen, count(*) AS n_windows, min(rank) AS best_rank, max(n) AS peak_n
FROM listed GROUP BY tag, run"""


def distinct_tags_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tags and tokens in each 12-hour window, from pane rows (no per-window copies)."""
    return windows.distinct_per_window(arrival_panes(spark, folder))


DISTINCT_TAGS_PER_WINDOW_SQL = f"""SELECT window_end, count(*) AS n_tags, sum(n) AS n_tokens
FROM ({SLIDING_SQL}) GROUP BY window_end"""


def approx_distinct_tags_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tags per 12-hour window, from per-pane HLL sketches."""
    return window_distinct_estimates(arrival_tokens(spark, folder))


def emerging_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag: its first pane, first timestamp, tokens in that pane and tokens overall."""
    tokens = arrival_tokens(spark, folder)
    panes = tokens.groupBy("tag", timekeys.floor_ts(F.col("ts"), timekeys.PANE_US).alias("pane_start")).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"))
    per_tag = panes.groupBy("tag").agg(
        F.min(F.struct("pane_start", "first_ts", "n")).alias("first"), F.sum("n").cast("long").alias("n_total"))
    return per_tag.select(
        "tag", F.col("first.pane_start").alias("first_pane_start"), F.col("first.first_ts").alias("first_ts"),
        F.col("first.n").cast("long").alias("n_first_pane"), "n_total")


EMERGING_HASHTAGS_SQL = f"""WITH t AS ({TOKENS_SQL}),
f AS (SELECT tag, min(ts) AS first_ts, count(*) AS n_total FROM t GROUP BY tag)
SELECT f.tag, make_timestamp((epoch_us(f.first_ts) // 600000000) * 600000000) AS first_pane_start, f.first_ts,
  (SELECT count(*) FROM t WHERE t.tag = f.tag
     AND epoch_us(t.ts) // 600000000 = epoch_us(f.first_ts) // 600000000) AS n_first_pane,
  f.n_total
FROM f"""


def trending_as_of(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The trending list at ``as_of``: tokens of the 12 hours before it, ranked.

    The time filter is applied to ``ts`` before tokenising, so it reaches the
    Parquet scan as a pushed filter.
    """
    end = timekeys.utc_timestamp(as_of)
    start = F.timestamp_micros(F.unix_micros(end) - F.lit(timekeys.HALF_DAY_US))
    arrivals = tables.post_arrivals(spark, folder).where((F.col("ts") >= start) & (F.col("ts") < end))
    totals = windows.token_rows(arrivals, keep=()).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    return windows.ranked_list(totals)


TRENDING_AS_OF_SQL = f"""SELECT tag, count(*) AS n,
  CAST(row_number() OVER (ORDER BY count(*) DESC, tag) AS INT) AS rank
FROM ({TOKENS_SQL}) WHERE ts >= TIMESTAMP '{DEFAULT_AS_OF}' - INTERVAL 12 HOUR
  AND ts < TIMESTAMP '{DEFAULT_AS_OF}' GROUP BY tag"""


def tag_counts_without_hash(token_df: DataFrame, group_cols=()) -> DataFrame:
    """``(*group_cols, tag, n)`` over tokens whose tag may lead a letter, ``#`` removed.

    Only tokens whose second character is an ASCII letter can lead a letter,
    so the others are dropped before the shuffle.
    """
    lettered = token_df.where(F.col("tag").rlike("^#[A-Za-z]"))
    counts = lettered.groupBy(*group_cols, "tag").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(*group_cols, F.substring(F.col("tag"), 2, 1 << 30).alias("tag"), "n")


def stream_letter_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Leading hashtag(s) for each letter A-Z over every post in the stream; 26 rows."""
    counts = tag_counts_without_hash(arrival_tokens(spark, folder, keep=()))
    return letter_leaderboard(counts).orderBy("letter")


LEADERBOARD_FROM_TOKENS_SQL = """
c AS (SELECT substr(tag, 2) AS t, count(*) AS n FROM tok GROUP BY 1),
     w AS (SELECT upper(t[1]) AS l, t, n FROM c WHERE regexp_matches(t, '^[A-Za-z]')
           QUALIFY rank() OVER (PARTITION BY upper(t[1]) ORDER BY n DESC) = 1)
SELECT chr(i::INT) AS letter, coalesce(max(n), 0) AS hits,
       coalesce(list_sort(list(t) FILTER (WHERE t IS NOT NULL)), []::VARCHAR[]) AS tags
FROM range(65, 91) r(i) LEFT JOIN w ON l = chr(i::INT) GROUP BY 1"""
STREAM_LETTER_LEADERBOARD_SQL = f"WITH tok AS ({TOKENS_SQL}), {LEADERBOARD_FROM_TOKENS_SQL}"


def stream_leaderboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The A-Z leaderboard of the 12-hour trending list at every 10-minute refresh.

    Refresh ends run from the end of the first pane holding a token to the end
    of the last; a refresh with no tokens still lists 26 empty letters.
    """
    tokens = arrival_tokens(spark, folder)
    panes = windows.pane_counts(tokens.where(F.col("tag").rlike("^#[A-Za-z]")))
    sliding = windows.sliding_counts(panes)
    first_last = tokens.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    bounds = first_last.select(timekeys.floor_ts(F.col("lo"), timekeys.PANE_US).alias("lo"),
                               timekeys.floor_ts(F.col("hi"), timekeys.PANE_US).alias("hi"))
    pane = timekeys.PANE_US
    ends = bounds.select(F.explode(F.sequence(
        F.unix_micros("lo") + F.lit(pane), F.unix_micros("hi") + F.lit(pane), F.lit(pane))).alias("e"))
    ends = ends.select(F.timestamp_micros("e").alias("refresh_end"))
    # One row per 10 minutes of time span: small and bounded by time, so it is broadcast.
    in_range = sliding.join(ends.hint("broadcast"), sliding["window_end"] == ends["refresh_end"], "left_semi")
    counts = in_range.select(F.col("window_end").alias("refresh_end"),
                             F.substring(F.col("tag"), 2, 1 << 30).alias("tag"), "n")
    return letter_leaderboard(counts, ["refresh_end"], groups=ends)


def half_day_snapshot_counts(token_df: DataFrame) -> DataFrame:
    """``(snapshot_label, tag, n)`` for the windows ending 06:00 (morning) and 18:00 (evening)."""
    counts = windows.half_day_windows(token_df)
    return counts.select(timekeys.half_day_label(F.col("snapshot_end")).alias("snapshot_label"), "tag", "n")


def label_range(label: str):
    """``[start, end)`` of the tokens behind a half-day label: 12 hours before 06:00 or 18:00 UTC."""
    day, part = label[:10], label[11:]
    end = timekeys.utc_timestamp(f"{day} {'06' if part == 'morning' else '18'}:00:00")
    return F.timestamp_micros(F.unix_micros(end) - F.lit(timekeys.HALF_DAY_US)), end


def half_day_snapshot_history(spark: SparkSession, folder: str, table_path: str | None = None,
                              labels=None) -> DataFrame:
    """Write one labelled copy of the trending counts per half day; return the table read back.

    The table is partitioned by ``snapshot_label`` with dynamic overwrite, so
    re-running a label replaces only that label.  ``labels`` restricts the run
    to those labels; their time ranges reach the Parquet scan as filters.
    """
    path = table_path or run_dir(spark, "half_day_snapshots")
    arrivals = tables.post_arrivals(spark, folder)
    if labels:
        cond = None
        for label in labels:
            start, end = label_range(label)
            inside = (F.col("ts") >= start) & (F.col("ts") < end)
            cond = inside if cond is None else (cond | inside)
        arrivals = arrivals.where(cond)
    counts = half_day_snapshot_counts(windows.token_rows(arrivals))
    owned = "snapshot_label IN ({})".format(", ".join(f"'{label}'" for label in labels)) if labels else "true"
    write_partitioned(counts, path, ["snapshot_label"], owned=owned)
    return spark.read.parquet(path).select("snapshot_label", "tag", "n")


HALF_DAY_SNAPSHOT_HISTORY_SQL = f"""SELECT
  strftime(e, '%Y-%m-%d') || CASE WHEN epoch_us(e) % 86400000000 > 43200000000 THEN '-evening' ELSE '-morning' END
    AS snapshot_label, tag, count(*) AS n
FROM (SELECT make_timestamp(((epoch_us(ts) - 21600000000) // 43200000000) * 43200000000 + 64800000000) AS e, tag
      FROM ({TOKENS_SQL}))
GROUP BY 1, 2"""


def leaderboard_history(spark: SparkSession, folder: str) -> DataFrame:
    """A-Z leaderboard of every half-day snapshot that holds at least one token."""
    counts = half_day_snapshot_counts(arrival_tokens(spark, folder))
    labels = counts.select("snapshot_label").distinct()
    lettered = counts.where(F.col("tag").rlike("^#[A-Za-z]")).select(
        "snapshot_label", F.substring(F.col("tag"), 2, 1 << 30).alias("tag"), "n")
    return letter_leaderboard(lettered, ["snapshot_label"], groups=labels)


def late_rows(arrivals: DataFrame, allowed_delay_us: int) -> DataFrame:
    """Arrivals with ``prev_max`` (largest earlier ts by seq) and ``late`` (ts < prev_max - delay)."""
    with_max = prefix_max_before(arrivals, "seq", "ts", "prev_max")
    late = F.unix_micros(F.col("prev_max")) - F.unix_micros(F.col("ts")) > F.lit(allowed_delay_us)
    return with_max.withColumn("late", F.coalesce(late, F.lit(False)))


def late_row_audit(spark: SparkSession, folder: str, allowed_delay_minutes: int = 10) -> DataFrame:
    """Rows arriving more than the allowed delay behind the largest earlier ``ts`` (by seq)."""
    arrivals = tables.post_arrivals(spark, folder).select("seq", "ts")
    flagged = late_rows(arrivals, allowed_delay_minutes * timekeys.MINUTE_US)
    lag = F.floor((F.unix_micros("prev_max") - F.unix_micros("ts")) / F.lit(1_000_000)).cast("long")
    return flagged.where("late").select("seq", "ts", lag.alias("lag_seconds"))


LATE_ROW_AUDIT_SQL = """SELECT seq, timezone('UTC', ts) AS ts, (epoch_us(prev_max) - epoch_us(ts)) // 1000000 AS lag_seconds
FROM (SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM post_arrivals)
WHERE epoch_us(prev_max) - epoch_us(ts) > 600000000"""


def stream_late_tolerant_counts(spark: SparkSession, folder: str, allowed_delay_minutes: int = 60) -> DataFrame:
    """Sliding counts as an append-mode stream fed one row at a time in seq order would give.

    The watermark in force for a row is the largest ts of all earlier rows
    minus the allowed delay; rows below it are dropped, the rest counted.
    """
    arrivals = tables.post_arrivals(spark, folder).select("seq", "ts", "text")
    kept = late_rows(arrivals, allowed_delay_minutes * timekeys.MINUTE_US).where(~F.col("late"))
    return windows.sliding_counts(windows.pane_counts(windows.token_rows(kept)))


def approx_heavy_hitter_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tags holding at least 1% of all hashtag tokens, with counts within 0.25% of the total."""
    return heavy_hitters(arrival_tokens(spark, folder, keep=()), support=0.01, error=0.005)


def approx_distinct_authors_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct authors per (platform, lang) over arrivals with a source."""
    arrivals = tables.post_arrivals(spark, folder).where(F.col("source").isNotNull())
    return arrivals.groupBy(classify_platform(F.col("source")).alias("platform"), "lang").agg(
        F.approx_count_distinct("user_id", 0.01).cast("long").alias("n_authors_est"))


APPROX_DISTINCT_AUTHORS_EXACT_SQL = f"""SELECT {PLATFORM_CASE_SQL} AS platform, lang,
  count(DISTINCT user_id) AS n_authors_est
FROM post_arrivals WHERE source IS NOT NULL GROUP BY 1, 2"""


def bot_like_author_flags(spark: SparkSession, folder: str, min_posts: int = 20, rate_factor: float = 5.0,
                          min_tag_share: float = 0.5) -> DataFrame:
    """Authors whose posting rate and repeated hashtag use look automated.

    One row per author: posts, posts per active hour, busiest 10-minute pane,
    most repeated hashtag and its share of the author's posts, the rate
    relative to the median author's, and the flag.
    """
    activity = authors.author_activity(tables.post_arrivals(spark, folder))
    return authors.flag_bot_like(activity, min_posts, rate_factor, min_tag_share)


def hashtag_trend_forecast(spark: SparkSession, folder: str, history_panes: int = 144) -> DataFrame:
    """Forecast each trending tag's count in the next 12-hour window from its recent panes.

    The moment of the forecast is the end of the last pane holding a token;
    the trending tags are those with tokens in the 12 hours before it.
    """
    panes = arrival_panes(spark, folder)
    last_end = F.timestamp_micros(F.unix_micros(panes.agg(F.max("pane_start")).scalar())
                                  + F.lit(timekeys.PANE_US))
    return forecast.linear_forecast(panes, last_end, history_panes=history_panes)


def trending_without_bots(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The trending list at ``as_of`` with the posts of bot-like authors left out.

    Authors are flagged by their rows before ``as_of``, so later posts don't
    change the list; their rows are removed with an anti join on the author id
    before tokenising.
    """
    arrivals = tables.post_arrivals(spark, folder)
    end = timekeys.utc_timestamp(as_of)
    flags = authors.flag_bot_like(authors.author_activity(arrivals.where(F.col("ts") < end)))
    start = F.timestamp_micros(F.unix_micros(end) - F.lit(timekeys.HALF_DAY_US))
    recent = arrivals.where((F.col("ts") >= start) & (F.col("ts") < end))
    kept = authors.without_flagged(recent, flags)
    totals = windows.token_rows(kept, keep=()).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    return windows.ranked_list(totals)
