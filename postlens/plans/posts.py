"""Batch jobs over the compacted ``posts`` table: the count reports and their variants.

Each public function takes ``(spark, folder)``, where ``folder`` holds the
tables as ``<name>.parquet``, and returns a lazy DataFrame.  The ``*_SQL``
constants state the same results in DuckDB SQL over views named after the
tables; the tests compare both.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions import tokens
from postlens.functions.platform import app_name, classify_platform
from postlens.functions.timekeys import HOUR_US, floor_ts
from postlens.operators import cooccurrence, dedup, influence, langid, reports
from postlens.operators.topk import top_n, top_with_ties
from postlens.session import run_dir
from postlens.sinks.merged import MergedTable
from postlens.sources import tables

log = logging.getLogger(__name__)

# DuckDB form of the platform rule, shared by the SQL below.
PLATFORM_CASE_SQL = """CASE
  WHEN contains(lower(source), 'ios') OR contains(lower(source), 'ipad')
    OR contains(lower(source), 'iphone') OR contains(lower(source), 'iοs') THEN 'ios'
  WHEN contains(lower(source), 'android') OR contains(lower(source), 'smartphone') THEN 'android'
  ELSE 'web' END"""


def source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per raw source string, exactly as stored; null sources skipped."""
    return reports.count_by(tables.posts(spark, folder), F.col("source"), "source")


SOURCE_COUNTS_SQL = "SELECT source, count(*) AS n FROM posts WHERE source IS NOT NULL GROUP BY source"


def platform_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct non-null source with its platform (ios, android or web)."""
    sources = tables.posts(spark, folder).select("source").where(F.col("source").isNotNull()).distinct()
    return sources.select("source", classify_platform(F.col("source")).alias("platform"))


PLATFORM_CLASSIFY_SQL = f"""
SELECT source, {PLATFORM_CASE_SQL} AS platform
FROM (SELECT DISTINCT source FROM posts WHERE source IS NOT NULL)"""


def platform_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per platform; always the three rows ios, android, web."""
    return reports.platform_counts(tables.posts(spark, folder))


PLATFORM_COUNTS_SQL = f"""
SELECT d.platform, count(p.platform) AS n
FROM (VALUES ('ios'), ('android'), ('web')) d(platform)
LEFT JOIN (SELECT {PLATFORM_CASE_SQL} AS platform FROM posts WHERE source IS NOT NULL) p
  ON p.platform = d.platform
GROUP BY d.platform"""


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct text, each ASCII word and its occurrences in that text.

    Texts are made distinct first, and each is then counted on its own: grouping
    by text and word would hold a copy of the text for each of its words.
    """
    texts = tables.posts(spark, folder).select("text").where(F.col("text").isNotNull()).distinct()
    return texts.select("text", F.inline(tokens.word_frequencies(F.col("text"))))


WORD_TOKENS_SQL = """
SELECT text, word, count(*) AS n FROM (
  SELECT text, unnest(regexp_extract_all(lower(text), '[a-z0-9'']+')) AS word
  FROM (SELECT DISTINCT text FROM posts WHERE text IS NOT NULL))
GROUP BY text, word"""


def word_count_table(posts: DataFrame) -> DataFrame:
    return reports.word_rows(posts).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every ASCII word over all texts (no stop words or stemming)."""
    return word_count_table(tables.posts(spark, folder))


WORD_COUNTS_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(lower(text), '[a-z0-9'']+')) AS word FROM posts WHERE text IS NOT NULL)
GROUP BY word"""


def verified_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts (not users) per verified flag, keys ``true``/``false``; nulls skipped, no zero fill."""
    return reports.count_by(tables.posts(spark, folder), F.col("user.verified").cast("string"), "key")


VERIFIED_COUNTS_SQL = """
SELECT CASE WHEN "user".verified THEN 'true' ELSE 'false' END AS key, count(*) AS n
FROM posts WHERE "user".verified IS NOT NULL GROUP BY 1"""


def entity_hashtag_count_table(posts: DataFrame) -> DataFrame:
    return reports.entity_tag_rows(posts).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))


def entity_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtag entities by stored text, case-sensitive; an entity without text counts under null."""
    return entity_hashtag_count_table(tables.posts(spark, folder))


ENTITY_HASHTAG_COUNTS_SQL = """
SELECT h.text AS tag, count(*) AS n
FROM (SELECT unnest(entities.hashtags) AS h FROM posts WHERE entities.hashtags IS NOT NULL)
GROUP BY 1"""


def language_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per language code as supplied; null skipped, ``EN`` and ``en`` differ."""
    return reports.count_by(tables.posts(spark, folder), F.col("lang"), "lang")


LANGUAGE_COUNTS_SQL = "SELECT lang, count(*) AS n FROM posts WHERE lang IS NOT NULL GROUP BY lang"


def entity_hashtag_explode(spark: SparkSession, folder: str) -> DataFrame:
    """``(post_id, tag, n)``: hashtag entities of each post id, copies of a post counted."""
    rows = reports.entity_tag_rows(tables.posts(spark, folder), keep=["post_id"]).where(F.col("tag").isNotNull())
    return rows.groupBy("post_id", "tag").agg(F.count(F.lit(1)).alias("n"))


ENTITY_HASHTAG_EXPLODE_SQL = """
SELECT post_id, h.text AS tag, count(*) AS n
FROM (SELECT post_id, unnest(entities.hashtags) AS h FROM posts WHERE entities.hashtags IS NOT NULL)
WHERE h.text IS NOT NULL GROUP BY 1, 2"""


def text_hashtag_count_table(df: DataFrame) -> DataFrame:
    return reports.text_tag_rows(df).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))


def text_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtag tokens of the text by the stream's rule (space split, ``#`` pieces verbatim)."""
    return text_hashtag_count_table(tables.posts(spark, folder))


TEXT_HASHTAG_COUNTS_SQL = """
SELECT tag, count(*) AS n
FROM (SELECT unnest(string_split(text, ' ')) AS tag FROM posts WHERE text IS NOT NULL)
WHERE starts_with(tag, '#') GROUP BY tag"""


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 most frequent words with rank 1..50 (ties by word, ascending)."""
    return top_n(word_counts(spark, folder), "word", 50).select("rank", "word", "n")


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word ASC NULLS FIRST) AS INT) AS rank, word, n
FROM ({WORD_COUNTS_SQL}) ORDER BY n DESC, word ASC NULLS FIRST LIMIT 50"""


def top_entity_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 most frequent hashtag entities, null tag first among equal counts."""
    return top_n(entity_hashtag_counts(spark, folder), "tag", 50).select("rank", "tag", "n")


TOP_ENTITY_HASHTAGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, tag ASC NULLS FIRST) AS INT) AS rank, tag, n
FROM ({ENTITY_HASHTAG_COUNTS_SQL}) ORDER BY n DESC, tag ASC NULLS FIRST LIMIT 50"""


def top_hashtag_per_language(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: the highest hashtag count and every tag reaching it."""
    posts = tables.posts(spark, folder).where(F.col("lang").isNotNull())
    rows = reports.entity_tag_rows(posts, keep=["lang"]).where(F.col("tag").isNotNull())
    counts = rows.groupBy("lang", "tag").agg(F.count(F.lit(1)).alias("n"))
    return top_with_ties(counts, ["lang"], "tag")


TOP_HASHTAG_PER_LANGUAGE_SQL = """
WITH c AS (
  SELECT lang, h.text AS tag, count(*) AS n
  FROM (SELECT lang, unnest(entities.hashtags) AS h FROM posts
        WHERE lang IS NOT NULL AND entities.hashtags IS NOT NULL)
  WHERE h.text IS NOT NULL GROUP BY 1, 2),
m AS (SELECT lang, max(n) AS hits FROM c GROUP BY lang)
SELECT m.lang, m.hits, list_sort(list(c.tag)) AS tags
FROM m JOIN c ON c.lang = m.lang AND c.n = m.hits GROUP BY m.lang, m.hits"""


def hashtag_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Entity hashtags that differ only in case: all occurrences and the distinct spellings."""
    rows = reports.entity_tag_rows(tables.posts(spark, folder)).where(F.col("tag").isNotNull())
    grouped = rows.groupBy(F.lower("tag").alias("folded")).agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("tag")).alias("spellings"))
    return grouped.where(F.size("spellings") >= 2)


def entity_vs_text_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag string, the entity count (as ``#`` + text) and the text-token count.

    Both definitions come from one scan: each post yields an array of
    ``(tag, entity, text)`` indicators, exploded and summed in one aggregation.
    """
    item = T.StructType([T.StructField("tag", T.StringType()), T.StructField("e", T.IntegerType()),
                         T.StructField("t", T.IntegerType())])
    none = F.array().cast(T.ArrayType(item))
    entity = F.transform(F.filter(tokens.entity_tags(F.col("entities")), lambda t: t.isNotNull()),
                         lambda t: F.struct(F.concat(F.lit("#"), t).alias("tag"), F.lit(1).alias("e"),
                                            F.lit(0).alias("t")))
    text = F.transform(tokens.hashtag_tokens(F.col("text")),
                       lambda t: F.struct(t.alias("tag"), F.lit(0).alias("e"), F.lit(1).alias("t")))
    both = F.concat(F.coalesce(entity, none), F.coalesce(text, none))
    rows = tables.posts(spark, folder).select(F.explode(both).alias("x")).select("x.*")
    return rows.groupBy("tag").agg(F.sum("e").cast("long").alias("n_entity"), F.sum("t").cast("long").alias("n_text"))


ENTITY_VS_TEXT_HASHTAGS_SQL = """
WITH e AS (SELECT '#' || h.text AS tag FROM (SELECT unnest(entities.hashtags) AS h FROM posts
           WHERE entities.hashtags IS NOT NULL) WHERE h.text IS NOT NULL),
t AS (SELECT tag FROM (SELECT unnest(string_split(text, ' ')) AS tag FROM posts WHERE text IS NOT NULL)
      WHERE starts_with(tag, '#'))
SELECT tag, sum(e) AS n_entity, sum(t) AS n_text FROM (
  SELECT tag, 1 AS e, 0 AS t FROM e UNION ALL SELECT tag, 0, 1 FROM t) GROUP BY tag"""


def word_counts_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Word occurrences per (lang, word); rows need non-null text and lang."""
    posts = tables.posts(spark, folder).where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    return reports.word_rows(posts, keep=["lang"]).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))


WORD_COUNTS_BY_LANGUAGE_SQL = """
SELECT lang, word, count(*) AS n
FROM (SELECT lang, unnest(regexp_extract_all(lower(text), '[a-z0-9'']+')) AS word
      FROM posts WHERE text IS NOT NULL AND lang IS NOT NULL)
GROUP BY 1, 2"""


def verified_share_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Per platform (always three rows): posts, posts by verified authors and their share."""
    posts = tables.posts(spark, folder).where(F.col("source").isNotNull() & F.col("user.verified").isNotNull())
    counts = posts.groupBy(classify_platform(F.col("source")).alias("platform")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum(F.col("user.verified").cast("int")).cast("long").alias("n_verified"))
    domain = spark.range(1).select(F.explode(F.array(F.lit("ios"), F.lit("android"), F.lit("web"))).alias("platform"))
    joined = domain.join(counts, "platform", "left").select(
        "platform",
        F.coalesce(F.col("n_posts"), F.lit(0)).cast("long").alias("n_posts"),
        F.coalesce(F.col("n_verified"), F.lit(0)).cast("long").alias("n_verified"))
    return joined.withColumn(
        "share", F.when(F.col("n_posts") > 0, F.col("n_verified").cast("double") / F.col("n_posts")))


VERIFIED_SHARE_BY_PLATFORM_SQL = f"""
WITH p AS (SELECT {PLATFORM_CASE_SQL} AS platform, "user".verified AS v FROM posts
           WHERE source IS NOT NULL AND "user".verified IS NOT NULL)
SELECT d.platform, count(p.platform) AS n_posts, count(p.platform) FILTER (WHERE p.v) AS n_verified,
       CASE WHEN count(p.platform) > 0
            THEN (count(p.platform) FILTER (WHERE p.v))::DOUBLE / count(p.platform) END AS share
FROM (VALUES ('ios'), ('android'), ('web')) d(platform) LEFT JOIN p ON p.platform = d.platform
GROUP BY d.platform"""


def hourly_platform_language_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per (hour of posting, platform, lang); null platform and lang are groups too."""
    posts = tables.posts(spark, folder)
    return posts.groupBy(
        floor_ts(F.col("created_at"), HOUR_US).alias("hour"),
        classify_platform(F.col("source")).alias("platform"),
        F.col("lang")).agg(F.count(F.lit(1)).alias("n"))


HOURLY_PLATFORM_LANGUAGE_COUNTS_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', created_at)) AS hour,
       CASE WHEN source IS NULL THEN NULL ELSE {PLATFORM_CASE_SQL} END AS platform,
       lang, count(*) AS n
FROM posts GROUP BY 1, 2, 3"""


def hashtag_cooccurrence_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Posts carrying both tags, for every pair of distinct entity hashtags (tag_a < tag_b)."""
    return cooccurrence.pair_counts(tables.posts(spark, folder))


HASHTAG_COOCCURRENCE_PAIRS_SQL = """
WITH s AS (SELECT row_number() OVER () AS rid,
                  list_sort(list_distinct(list_filter(list_transform(entities.hashtags, lambda h: h.text),
                                                      lambda t: t IS NOT NULL))) AS tags
           FROM posts WHERE entities.hashtags IS NOT NULL),
e AS (SELECT rid, unnest(tags) AS t, generate_subscripts(tags, 1) AS i FROM s)
SELECT a.t AS tag_a, b.t AS tag_b, count(*) AS n
FROM e a JOIN e b ON a.rid = b.rid AND a.i < b.i GROUP BY 1, 2"""


def hashtag_cooccurrence_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of entity hashtags linked by shared posts, named by their smallest tag."""
    return cooccurrence.cooccurrence_components(tables.posts(spark, folder))


def clean_post_table(spark: SparkSession, path: str) -> MergedTable:
    """The table of cleaned posts at ``path``: one row per post id, whatever batches its copies came in."""
    return MergedTable(spark, path, dedup.CLEAN_SCHEMA, dedup.reduce_copies)


def duplicate_post_cleanup(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """One row per post id (the copy with the most followers), written as the cleaned table."""
    return merge_post_batch(spark, table_path or run_dir(spark, "clean_posts"), tables.posts(spark, folder))


def merge_post_batch(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw posts into the cleaned table at ``table_path``, which may not exist yet; return the table."""
    table = clean_post_table(spark, table_path)
    table.add(dedup.flatten_posts(batch))
    return table.read()


DUPLICATE_POST_CLEANUP_SQL = """
SELECT post_id, timezone('UTC', created_at) AS created_at, source, text, "user".user_id AS user_id, "user".verified AS verified,
       "user".followers_count AS followers_count, lang, n_copies
FROM (SELECT *, count(*) OVER (PARTITION BY post_id) AS n_copies FROM posts)
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY "user".followers_count DESC NULLS LAST, created_at DESC, source NULLS LAST,
  text NULLS LAST, "user".user_id NULLS LAST, "user".verified NULLS LAST, lang NULLS LAST) = 1"""


def approx_text_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90 and p99 of text length (code points) per language."""
    posts = tables.posts(spark, folder).where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    q = posts.groupBy("lang").agg(
        F.percentile_approx(F.length("text"), [0.5, 0.9, 0.99], 10_000).alias("q"))
    return q.select("lang", *[F.col("q")[i].cast("int").alias(name) for i, name in enumerate(("p50", "p90", "p99"))])


def language_identifier_model(posts_df: DataFrame):
    """Train on labelled posts outside the held-out fifth (post_id % 5 = 0).

    Returns ``(model, held-out accuracy or None when nothing is held out, targets)``.
    """
    posts = posts_df.where(F.col("text").isNotNull())
    labelled = posts.where(F.col("lang").isin(*langid.LANGUAGES)).select("post_id", "text", "lang")
    held_out = F.pmod(F.col("post_id"), F.lit(5)) == 0
    model = langid.fit(labelled.where(~held_out))
    score = model.accuracy(labelled.where(held_out))
    targets = (posts.where(F.col("lang").isNull() | (F.col("lang") == "und"))
               .dropDuplicates(["post_id"]).select("post_id", "text"))
    return model, score, targets


def language_identifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language code for every post whose language is null or undetermined."""
    model, score, targets = language_identifier_model(tables.posts(spark, folder))
    if score is None:
        log.info("language identifier: no labelled post held out")
    else:
        log.info("language identifier held-out accuracy %.4f", score)
    return model.predict(targets)


def client_app_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per client app name (anchor text of HTML sources, trimmed) and its platform."""
    posts = tables.posts(spark, folder).where(F.col("source").isNotNull())
    named = posts.select(app_name(F.col("source")).alias("app"), classify_platform(F.col("source")).alias("platform"))
    return named.groupBy("app", "platform").agg(F.count(F.lit(1)).alias("n"))


CLIENT_APP_COUNTS_SQL = f"""SELECT trim(CASE WHEN regexp_matches(source, '(?s)^\\s*<a\\b[^>]*>(.*)</a>\\s*$')
                 THEN regexp_extract(source, '(?s)^\\s*<a\\b[^>]*>(.*)</a>\\s*$', 1) ELSE source END) AS app,
       {PLATFORM_CASE_SQL} AS platform, count(*) AS n
FROM posts WHERE source IS NOT NULL GROUP BY 1, 2"""


def mention_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts scored by who mentions them, a mention weighing as much as the score of the account that makes it."""
    return influence.influence_scores(influence.mention_links(tables.posts(spark, folder)))


def author_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One row per author: posts, first and last post, reach, verification, client platforms and favourite hashtags.

    Favourites are the hashtags on most of the author's posts, all ties.  Posts
    and their tags are made distinct before they are counted per author, which
    spreads an author with very many posts over all tasks.
    """
    posts = tables.posts(spark, folder).where(F.col("user.user_id").isNotNull())
    authored = posts.select(F.col("user.user_id").alias("user_id"), "post_id", "created_at", "user.followers_count", "user.verified",
                            F.when(F.col("source").isNotNull(), classify_platform(F.col("source"))).alias("platform"))
    profiles = authored.groupBy("user_id").agg(
        F.count_distinct("post_id").alias("n_posts"), F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
        F.max("followers_count").alias("followers_count"), F.max("verified").alias("verified"),
        F.array_sort(F.collect_set("platform")).alias("platforms"))
    tags = (posts.select(F.col("user.user_id").alias("user_id"), "post_id", F.explode("entities.hashtags.text").alias("tag"))
            .where(F.col("tag").isNotNull()).distinct().groupBy("user_id", "tag").agg(F.count(F.lit(1)).alias("n")))
    favourites = top_with_ties(tags, ["user_id"], "tag").select("user_id", F.col("tags").alias("top_tags"))
    return profiles.join(favourites, "user_id", "left").select(
        *profiles.columns, F.coalesce("top_tags", F.array().cast("array<string>")).alias("top_tags"))


AUTHOR_PROFILES_SQL = f"""
WITH p AS (SELECT *, "user".user_id AS user_id, CASE WHEN source IS NOT NULL THEN {PLATFORM_CASE_SQL} END AS platform
           FROM posts WHERE "user".user_id IS NOT NULL),
t AS (SELECT user_id, tag, count(DISTINCT post_id) AS n
      FROM (SELECT user_id, post_id, unnest(entities.hashtags).text AS tag FROM p) WHERE tag IS NOT NULL GROUP BY 1, 2),
f AS (SELECT user_id, list_sort(list(tag)) AS top_tags
      FROM (SELECT * FROM t QUALIFY rank() OVER (PARTITION BY user_id ORDER BY n DESC) = 1) GROUP BY 1)
SELECT user_id, count(DISTINCT post_id) AS n_posts, timezone('UTC', min(created_at)) AS first_at, timezone('UTC', max(created_at)) AS last_at,
       max("user".followers_count) AS followers_count, bool_or("user".verified) AS verified,
       list_sort(coalesce(list(DISTINCT platform) FILTER (WHERE platform IS NOT NULL), []::VARCHAR[])) AS platforms,
       coalesce(any_value(top_tags), []::VARCHAR[]) AS top_tags
FROM p LEFT JOIN f USING (user_id) GROUP BY user_id"""
