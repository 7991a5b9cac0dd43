"""The clean post table built from raw capture lines: one typed row per post, without deleted posts.

Lines can be merged in any number of batches, in any order and more than once.
The table therefore also remembers deleted ids, without their posts, so that a
post which is captured after its delete notice stays out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions import capture
from postlens.schemas import ARCHIVE_LINES, FULL_CAPTURED_POST, HASHTAG
from postlens.session import run_dir
from postlens.sinks.merged import MergedTable
from postlens.sources import tables

POST = T.StructType([
    T.StructField("created_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("followers_count", T.LongType()),
    ])),
    T.StructField("entities", T.StructType([T.StructField("hashtags", T.ArrayType(HASHTAG))])),
    T.StructField("lang", T.StringType()),
])
#: What is known of a post id: whether a notice deletes it, and the post of its last line.
STATE = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("line_id", T.LongType()),
    T.StructField("post", POST),
])


def known_posts(lines: DataFrame) -> DataFrame:
    """``STATE`` rows of the lines that are posts or delete notices, not yet merged."""
    value = F.col("value")
    objects = lines.where(capture.is_object(value)).select(
        "line_id", capture.parse_delete_notice(value).alias("deletes"), F.array_contains(F.json_object_keys(value), "delete").alias("is_notice"),
        F.from_json(value, FULL_CAPTURED_POST).alias("p"))
    user = F.when(F.col("p.user").isNotNull(), F.struct(
        F.col("p.user.id").alias("user_id"), F.col("p.user.screen_name"), F.col("p.user.verified"), F.col("p.user.followers_count")))
    post = F.struct(capture.posting_time(F.col("p.created_at")).alias("created_at"), "p.source", "p.text", user.alias("user"),
                    "p.entities", "p.lang").cast(POST)
    posts = objects.where(~F.col("is_notice") & F.col("p.id").isNotNull()).select(
        F.col("p.id").alias("post_id"), F.lit(False).alias("deleted"), "line_id", post.alias("post"))
    notices = objects.where(F.col("deletes").isNotNull()).select(
        F.col("deletes").alias("post_id"), F.lit(True).alias("deleted"), F.lit(None).cast("long").alias("line_id"), F.lit(None).cast(POST).alias("post"))
    return posts.unionByName(notices)


def merge_known(rows: DataFrame) -> DataFrame:
    """One ``STATE`` row per post id; a deleted id keeps no post."""
    merged = rows.groupBy("post_id").agg(F.bool_or("deleted").alias("deleted"), F.max("line_id").alias("line_id"),
                                         F.max_by("post", "line_id").alias("post"))
    return merged.select("post_id", "deleted", *(F.when(~F.col("deleted"), F.col(name)).alias(name) for name in ("line_id", "post")))


def _posts(spark: SparkSession, path: str) -> MergedTable:
    return MergedTable(spark, f"{path}/posts", STATE, merge_known)


def _quarantine(spark: SparkSession, path: str) -> MergedTable:
    return MergedTable(spark, f"{path}/quarantine", ARCHIVE_LINES, lambda rows: rows.dropDuplicates(["line_id"]))


def merge_lines(spark: SparkSession, path: str, lines: DataFrame) -> None:
    """Merge capture lines into the table under ``path``; lines that aren't one JSON object go to its quarantine."""
    _posts(spark, path).add(known_posts(lines))
    _quarantine(spark, path).add(lines.where(~capture.is_object(F.col("value"))).select(*ARCHIVE_LINES.names))


def clean_posts(spark: SparkSession, path: str) -> DataFrame:
    """The posts of the table under ``path``."""
    return _posts(spark, path).read().where(~F.col("deleted")).select("post_id", "post.*")


def quarantined_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines set aside because they aren't one complete JSON object."""
    return _quarantine(spark, path).read()


def archive_post_table(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Merge the whole archive into the clean post table and return its posts."""
    path = table_path or run_dir(spark, "post_table")
    merge_lines(spark, path, tables.archive_lines(spark, folder))
    return clean_posts(spark, path)
