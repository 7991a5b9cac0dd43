"""Reducing repeated copies of a post to one row per post id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLEAN_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("followers_count", T.IntegerType()),
    T.StructField("lang", T.StringType()),
    T.StructField("n_copies", T.LongType()),
])
CLEAN_COLUMNS = CLEAN_SCHEMA.names


def flatten_posts(posts: DataFrame) -> DataFrame:
    """Posts in the cleaned layout, each row one copy (``n_copies`` = 1)."""
    return posts.select("post_id", "created_at", "source", "text",
                        F.col("user.user_id").alias("user_id"), F.col("user.verified").alias("verified"),
                        F.col("user.followers_count").alias("followers_count"), "lang",
                        F.lit(1).cast("long").alias("n_copies"))


def reduce_copies(flat: DataFrame) -> DataFrame:
    """One row per post_id, taken whole from one copy, with the number of copies.

    The copy with the most followers stays, then the latest, then the one with
    the smallest source, text, user id, verified flag and language; nulls come
    last each time.  The least of a struct is a partial aggregate, so repeated
    ids combine in each task before the shuffle.
    """
    falling = {"followers_count": -F.col("followers_count").cast("long"), "created_at": -F.unix_micros("created_at")}
    rising = {name: F.col(name) for name in ("source", "text", "user_id", "verified", "lang")}
    order = [part for name, value in (falling | rising).items() for part in (F.isnull(name).alias(f"no_{name}"), value.alias(f"by_{name}"))]
    kept = [F.col(name) for name in CLEAN_COLUMNS if name not in ("post_id", "n_copies")]
    best = F.min_by(F.struct(*kept), F.struct(*order))
    return (flat.groupBy("post_id").agg(best.alias("best"), F.sum("n_copies").cast("long").alias("n_copies"))
            .select("post_id", "best.*", "n_copies"))
