"""Author behaviour on the post stream: automated-looking accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import tokens
from postlens.functions.timekeys import HOUR_US, PANE_US, floor_ts


def author_activity(arrivals: DataFrame) -> DataFrame:
    """Per author: posts, active span, posting rate, busiest pane and most repeated hashtag.

    Hashtags are compared case-folded, so ``#Deal`` and ``#DEAL`` repeat one tag.

    Redeliveries are folded first (one row per author and post), and every
    step is a partial aggregate, so an account writing a large share of the
    stream is pre-aggregated in each task before its rows meet.  Only the
    hashtags of a text are shuffled.
    """
    tags = F.when(F.col("text").isNotNull(), F.array_distinct(F.transform(tokens.hashtag_tokens(F.col("text")), F.lower)))
    posts = (arrivals.select("user_id", "post_id", "ts", tags.alias("tags")).groupBy("user_id", "post_id")
             .agg(F.min("ts").alias("ts"), F.first("tags", ignorenulls=True).alias("tags")))
    per_author = posts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_posts"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    panes = (posts.groupBy("user_id", floor_ts(F.col("ts"), PANE_US).alias("pane"))
             .agg(F.count(F.lit(1)).alias("k"))
             .groupBy("user_id").agg(F.max("k").alias("peak_pane_posts")))
    tag_posts = (posts.select("user_id", F.explode("tags").alias("tag"))
                 .groupBy("user_id", "tag").agg(F.count(F.lit(1)).alias("tag_posts")))
    best = Window.partitionBy("user_id").orderBy(F.col("tag_posts").desc(), F.col("tag").asc())
    top_tag = (tag_posts.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1)
               .select("user_id", F.col("tag").alias("top_tag"), "tag_posts"))
    span_hours = (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(HOUR_US)
    return (per_author.join(panes, "user_id").join(top_tag, "user_id", "left")
            .select("user_id", "n_posts",
                    (F.col("n_posts") / F.greatest(span_hours, F.lit(1.0))).alias("posts_per_hour"),
                    "peak_pane_posts", "top_tag",
                    (F.coalesce(F.col("tag_posts"), F.lit(0)) / F.col("n_posts")).alias("top_tag_share")))


def flag_bot_like(activity: DataFrame, min_posts: int = 20, rate_factor: float = 5.0,
                  min_tag_share: float = 0.5) -> DataFrame:
    """Add ``rate_ratio`` and ``is_bot_like``.

    ``rate_ratio`` compares an author's rate with the median rate of all
    authors who posted more than once (a single post has no rate).  These are
    many even in a short stream, so a few heavy accounts can't raise the
    baseline they are held against.  An author is flagged when active enough
    (``min_posts``), posting at least ``rate_factor`` times that rate, and
    repeating one hashtag in at least ``min_tag_share`` of their posts.
    """
    repeated = activity.where(F.col("n_posts") > 1)
    median = repeated.select(F.percentile_approx("posts_per_hour", 0.5, 10_000)).scalar()
    ratio = F.col("posts_per_hour") / median
    flagged = ((F.col("n_posts") >= min_posts) & (ratio >= F.lit(rate_factor))
               & (F.col("top_tag_share") >= F.lit(min_tag_share)))
    return activity.select("*", ratio.alias("rate_ratio"), F.coalesce(flagged, F.lit(False)).alias("is_bot_like"))


def without_flagged(arrivals: DataFrame, flags: DataFrame) -> DataFrame:
    """Arrivals whose author is not flagged (for trending lists that leave bots out)."""
    bots = flags.where("is_bot_like").select("user_id")
    return arrivals.join(bots, "user_id", "left_anti")
