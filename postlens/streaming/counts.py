"""Running counts over the post stream: platforms, words per hour, verified share.

All three add each batch's counts to a merged table, which folds them together
from time to time, so every row counts however late it arrives and a restart
never counts a row twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postlens.functions.platform import classify_platform
from postlens.functions.timekeys import HOUR_US, floor_ts
from postlens.operators.reports import word_rows
from postlens.session import run_dir
from postlens.sinks.merged import MergedTable
from postlens.sources import tables
from postlens.streaming.sources import arrival_stream
from postlens.streaming.trending import DRAIN, run_to_end

PLATFORM_LANG = T.StructType([
    T.StructField("platform", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("n", T.LongType())])
WORD_WINDOWS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("word", T.StringType()),
    T.StructField("n", T.LongType())])
VERIFIED_SHARE = T.StructType([
    T.StructField("platform", T.StringType()), T.StructField("n_posts", T.LongType()),
    T.StructField("n_verified", T.LongType()), T.StructField("n_unknown", T.LongType())])


def totals_table(spark: SparkSession, root: str, schema: T.StructType) -> MergedTable:
    """The table of running totals under ``root``: the columns named ``n...`` are summed, the others are its key."""
    measures = [name for name in schema.names if name == "n" or name.startswith("n_")]
    keys = [name for name in schema.names if name not in measures]
    return MergedTable(spark, f"{root}/totals", schema,
                       lambda rows: rows.groupBy(*keys).agg(*(F.sum(name).cast("long").alias(name) for name in measures)))


def start_totals_stream(stream: DataFrame, root: str, schema: T.StructType, count: Callable[[DataFrame], DataFrame],
                        trigger: dict | None = None) -> StreamingQuery:
    """Add ``count(batch)`` of every micro-batch to the totals under ``root`` (exactly once)."""
    return (stream.writeStream
            .foreachBatch(lambda batch, batch_id: totals_table(batch.sparkSession, root, schema).add(count(batch), batch_id))
            .option("checkpointLocation", f"{root}/checkpoint")
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def platform_language_partial(batch: DataFrame) -> DataFrame:
    return batch.groupBy(classify_platform(F.col("source")).alias("platform"), "lang").agg(
        F.count(F.lit(1)).alias("n"))


def stream_platform_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running posts per (platform, lang) over the arrivals stream; null source is platform null."""
    root = root or run_dir(spark, "stream_platform_counts")
    run_to_end(start_totals_stream(arrival_stream(spark, folder), root, PLATFORM_LANG,
                                    platform_language_partial, DRAIN))
    return totals_table(spark, root, PLATFORM_LANG).read()


def hourly_word_partial(batch: DataFrame) -> DataFrame:
    hourly = batch.select(floor_ts(F.col("ts"), HOUR_US).alias("window_start"), "text")
    return word_rows(hourly, keep=["window_start"]).groupBy("window_start", "word").agg(
        F.count(F.lit(1)).alias("n"))


def stream_word_window_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Word occurrences per one-hour tumbling window of the arrivals stream."""
    root = root or run_dir(spark, "stream_word_windows")
    run_to_end(start_totals_stream(arrival_stream(spark, folder), root, WORD_WINDOWS, hourly_word_partial, DRAIN))
    return totals_table(spark, root, WORD_WINDOWS).read()


def author_flags(posts: DataFrame) -> DataFrame:
    """``(user_id, flag)``: true if any post shows the author verified, false if all known flags are false."""
    authored = posts.where(F.col("user.user_id").isNotNull())
    return authored.groupBy(F.col("user.user_id").alias("user_id")).agg(
        F.max(F.col("user.verified").cast("int")).alias("flag"))


def verified_share_partial(flags: DataFrame) -> Callable[[DataFrame], DataFrame]:
    def partial(batch: DataFrame) -> DataFrame:
        # counted per author first, so an author with very many posts is one row of the join for each platform
        counted = batch.where(F.col("source").isNotNull()).groupBy(
            "user_id", classify_platform(F.col("source")).alias("platform")).agg(F.count(F.lit(1)).alias("n"))
        posts_where = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")
        return counted.join(flags, "user_id", "left").groupBy("platform").agg(
            F.sum("n").cast("long").alias("n_posts"), posts_where(F.col("flag") == 1).alias("n_verified"),
            posts_where(F.col("flag").isNull()).alias("n_unknown"))
    return partial


def stream_verified_share(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running posts, verified-author posts and unknown-author posts per platform.

    Author flags come from the posts table, computed once and checkpointed,
    then joined to each micro-batch.
    """
    root = root or run_dir(spark, "stream_verified_share")
    flags = author_flags(tables.posts(spark, folder)).checkpoint()
    run_to_end(start_totals_stream(arrival_stream(spark, folder), root, VERIFIED_SHARE,
                                    verified_share_partial(flags), DRAIN))
    return totals_table(spark, root, VERIFIED_SHARE).read()


STREAM_PLATFORM_COUNTS_SQL = """SELECT CASE WHEN source IS NULL THEN NULL
  WHEN contains(lower(source), 'ios') OR contains(lower(source), 'ipad')
    OR contains(lower(source), 'iphone') OR contains(lower(source), 'iοs') THEN 'ios'
  WHEN contains(lower(source), 'android') OR contains(lower(source), 'smartphone') THEN 'android'
  ELSE 'web' END AS platform, lang, count(*) AS n
FROM post_arrivals GROUP BY 1, 2"""

STREAM_WORD_WINDOW_COUNTS_SQL = """SELECT date_trunc('hour', timezone('UTC', ts)) AS window_start, word, count(*) AS n
FROM (SELECT ts, unnest(regexp_extract_all(lower(text), '[a-z0-9'']+')) AS word FROM post_arrivals
      WHERE text IS NOT NULL)
GROUP BY 1, 2"""

STREAM_VERIFIED_SHARE_SQL = """WITH f AS (SELECT "user".user_id AS user_id, max(CAST("user".verified AS INT)) AS flag
           FROM posts WHERE "user".user_id IS NOT NULL GROUP BY 1)
SELECT CASE
  WHEN contains(lower(source), 'ios') OR contains(lower(source), 'ipad')
    OR contains(lower(source), 'iphone') OR contains(lower(source), 'iοs') THEN 'ios'
  WHEN contains(lower(source), 'android') OR contains(lower(source), 'smartphone') THEN 'android'
  ELSE 'web' END AS platform,
  count(*) AS n_posts, count(*) FILTER (WHERE f.flag = 1) AS n_verified,
  count(*) FILTER (WHERE f.flag IS NULL) AS n_unknown
FROM post_arrivals a LEFT JOIN f ON f.user_id = a.user_id WHERE a.source IS NOT NULL GROUP BY 1"""
