"""Explicit, all-nullable schemas of the tables and of the capture JSON."""

from pyspark.sql import types as T

ARCHIVE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("value", T.StringType()),
])

USER = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("followers_count", T.IntegerType()),
])

HASHTAG = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("indices", T.ArrayType(T.IntegerType())),
])

POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("user", USER),
    T.StructField("entities", T.StructType([T.StructField("hashtags", T.ArrayType(HASHTAG))])),
    T.StructField("lang", T.StringType()),
])

POST_ARRIVALS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("text", T.StringType()),
])

SNAPSHOT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("snapshot_name", T.StringType()),
    T.StructField("value", T.StringType()),
])

# The five report fields of a captured post, as JSON carries them.  Extra
# fields in a line are ignored; absent ones and JSON nulls read as null.
CAPTURED_POST = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("user", T.StructType([T.StructField("verified", T.BooleanType())])),
    T.StructField("entities", T.StructType([
        T.StructField("hashtags", T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))),
    ])),
    T.StructField("lang", T.StringType()),
])

# A delete notice names the deleted post as delete.status.id.
DELETE_NOTICE = T.StructType([
    T.StructField("delete", T.StructType([
        T.StructField("status", T.StructType([T.StructField("id", T.LongType())])),
    ])),
])

# A captured post as the live capture writes it: capture time as epoch
# milliseconds in ``timestamp_ms`` and the author's id under ``user``.
CAPTURED_STREAM_POST = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("timestamp_ms", T.StringType()),
    T.StructField("user", T.StructType([T.StructField("id", T.LongType())])),
])

# A captured post with its author and hashtags, for the clean post table.
FULL_CAPTURED_POST = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("followers_count", T.LongType()),
    ])),
    T.StructField("entities", T.StructType([T.StructField("hashtags", T.ArrayType(HASHTAG))])),
    T.StructField("lang", T.StringType()),
])
