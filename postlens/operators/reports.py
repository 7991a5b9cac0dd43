"""The five batch count reports over posts: platform, words, verified, hashtags, language.

``report_counts`` produces all five from one scan: every post becomes an array
of ``(report, key, weight)`` entries, exploded and summed in a single
aggregation with map-side combine, so a hot key (a promotional account, one
hashtag) is pre-aggregated in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions import tokens
from postlens.functions.platform import PLATFORMS, classify_platform

REPORTS = ("source", "text", "verified", "hashtag", "lang")
# How many entries each report prints in its ranked top list.
TOP_N = {"source": 10, "verified": 10, "lang": 10, "text": 50, "hashtag": 50}

ENTRY = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("w", T.IntegerType()),
])


def _no_entries():
    return F.array().cast(T.ArrayType(ENTRY))


def report_fields(posts: DataFrame, keep=()) -> DataFrame:
    """Project a posts table to the five report fields (nested fields pruned at the scan)."""
    return posts.select(
        *keep, "source", "text", F.col("user.verified").alias("verified"),
        tokens.entity_tags(F.col("entities")).alias("hashtags"), "lang")


def _entry(report: str, key: Column, weight: Column | int = 1) -> Column:
    w = weight if isinstance(weight, Column) else F.lit(weight)
    return F.struct(F.lit(report).alias("report"), key.cast("string").alias("key"), w.cast("int").alias("w"))


def report_entries(fields: DataFrame, keep=()) -> DataFrame:
    """One row per report entry of each post: ``(*keep, report, key, w)``.

    Every post emits all three platform keys, weight 1 for its own platform and
    0 for the others (0 for all three when the source is null).  Summing the
    weights therefore zero-fills the platforms of every group that has posts,
    without a second scan or a join.
    """
    platform = classify_platform(F.col("source"))
    platform_entries = F.transform(
        F.array(*[F.lit(p) for p in PLATFORMS]),
        lambda p: _entry("source", p, F.when(platform == p, 1).otherwise(0)))
    singles = F.filter(F.array(
        F.when(F.col("verified").isNotNull(), _entry("verified", F.col("verified"))),
        F.when(F.col("lang").isNotNull(), _entry("lang", F.col("lang"))),
    ), lambda e: e.isNotNull())
    word_entries = F.coalesce(F.transform(tokens.words(F.col("text")), lambda w: _entry("text", w)), _no_entries())
    tag_entries = F.coalesce(F.transform(F.col("hashtags"), lambda h: _entry("hashtag", h)), _no_entries())
    exploded = fields.select(*keep, F.explode(F.concat(platform_entries, singles, word_entries, tag_entries)).alias("e"))
    return exploded.select(*keep, "e.report", "e.key", "e.w")


def report_counts(fields: DataFrame, keep=()) -> DataFrame:
    """``(*keep, report, key, n)`` for all five reports of each ``keep`` group.

    Platform rows are zero-filled for every group with at least one post; the
    other reports list only keys that occur (null keys are skipped, except a
    hashtag entity with null text, which counts under a null key).
    """
    entries = report_entries(fields, keep)
    if not keep:
        # Guarantee the three platform rows even for an empty input.
        spark = fields.sparkSession
        domain = spark.range(1).select(
            F.lit("source").alias("report"),
            F.explode(F.array(*[F.lit(p) for p in PLATFORMS])).alias("key"),
            F.lit(0).alias("w"))
        entries = entries.unionByName(domain)
    return entries.groupBy(*keep, "report", "key").agg(F.sum("w").cast("long").alias("n"))


def count_by(df: DataFrame, key: Column, name: str, skip_nulls: bool = True) -> DataFrame:
    """``(name, n)``: rows per value of ``key``."""
    keyed = df.select(key.alias(name))
    if skip_nulls:
        keyed = keyed.where(F.col(name).isNotNull())
    return keyed.groupBy(name).agg(F.count(F.lit(1)).alias("n"))


def platform_counts(posts: DataFrame) -> DataFrame:
    """Exactly three rows ``(platform, n)``; null sources skipped, absent platforms 0."""
    spark = posts.sparkSession
    counts = count_by(posts, classify_platform(F.col("source")), "platform")
    domain = spark.range(1).select(F.explode(F.array(*[F.lit(p) for p in PLATFORMS])).alias("platform"))
    return (domain.join(counts, "platform", "left")
            .select("platform", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def word_rows(df: DataFrame, keep=(), text_col: str = "text") -> DataFrame:
    """One row per word occurrence: ``(*keep, word)``."""
    return df.select(*keep, F.explode(tokens.words(F.col(text_col))).alias("word"))


def entity_tag_rows(posts: DataFrame, keep=()) -> DataFrame:
    """One row per hashtag entity: ``(*keep, tag)``; null for an entity without text."""
    return posts.select(*keep, F.explode(tokens.entity_tags(F.col("entities"))).alias("tag"))


def text_tag_rows(df: DataFrame, keep=(), text_col: str = "text") -> DataFrame:
    """One row per space-split ``#`` token of the text: ``(*keep, tag)``."""
    return df.select(*keep, F.explode(tokens.hashtag_tokens(F.col(text_col))).alias("tag"))
