"""The batch report suite: five count reports from one read, report files and ranked lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import reports
from postlens.operators.topk import ranked_within
from postlens.plans.posts import PLATFORM_CASE_SQL
from postlens.schemas import CAPTURED_POST
from postlens.session import run_dir, shared_dir
from postlens.sinks.files import read_json_arrays
from postlens.sources import tables


def report_table(posts: DataFrame) -> DataFrame:
    """``(report, key, n)`` for the five reports over a posts table."""
    return reports.report_counts(reports.report_fields(posts))


def report_lines(counts: DataFrame, keep=()) -> DataFrame:
    """``key, count`` text of every report row; a null key is written ``null``, nothing quoted."""
    return counts.select(*keep, "report", "key", F.concat(
        F.coalesce(F.col("key"), F.lit("null")), F.lit(", "), F.col("n").cast("string")).alias("line"))


def ranked_lines(counts: DataFrame) -> DataFrame:
    """``(report, rank, key, n, line)``: each report's top entries as ``rank. key: n``.

    The first 50 per report are cut by a literal limit (a partial
    WindowGroupLimit runs before the shuffle), then 10 are kept for the
    source, verified and language reports.
    """
    ranked = ranked_within(counts, ["report"], "key", limit=50)
    n_top = F.when(F.col("report").isin("text", "hashtag"), F.lit(50)).otherwise(F.lit(10))
    return ranked.where(F.col("rank") <= n_top).select(
        "report", "rank", "key", "n",
        F.concat(F.col("rank").cast("string"), F.lit(". "), F.coalesce(F.col("key"), F.lit("null")),
                 F.lit(": "), F.col("n").cast("string")).alias("line"))


def write_line_files(lines: DataFrame, root: str) -> None:
    """Write ``(report, line)`` rows as one text file set per report, ``root/report=<report>/part-*``.

    All five reports are written by one job that reads ``lines`` once; each
    task writes a file into every report folder it holds rows for.
    """
    lines.select("line", "report").write.mode("overwrite").partitionBy("report").text(root)


def write_report_files(counts: DataFrame, root: str) -> None:
    """One set of ``key, count`` text files per report under ``root/report=<report>/``."""
    write_line_files(report_lines(counts), root)


def print_ranked_lists(counts: DataFrame) -> None:
    """Print each report's ranked top list (at most 130 lines reach the driver)."""
    rows = ranked_lines(counts).orderBy("report", "rank").select("report", "line").collect()
    current = None
    for row in rows:
        if row.report != current:
            current = row.report
            print(f"== {current}")
        print(row.line)


def post_report_suite(spark: SparkSession, folder: str, out_root: str | None = None,
                      show: bool = True) -> DataFrame:
    """The five reports from one read of the posts, written as report files.

    The counts are checkpointed once (cutting lineage in the shared folder), so
    the report files, the optional printed top lists and the returned rows all
    come from a single scan and aggregation.
    """
    counts = report_table(tables.posts(spark, folder)).checkpoint()
    write_report_files(counts, out_root or run_dir(spark, "post_reports"))
    if show:
        print_ranked_lists(counts)
    return counts


POST_REPORT_SUITE_SQL = f"""
WITH src AS (
  SELECT 'source' AS report, d.platform AS key, count(p.platform) AS n
  FROM (VALUES ('ios'), ('android'), ('web')) d(platform)
  LEFT JOIN (SELECT {PLATFORM_CASE_SQL} AS platform FROM posts WHERE source IS NOT NULL) p
    ON p.platform = d.platform GROUP BY d.platform),
words AS (
  SELECT 'text' AS report, word AS key, count(*) AS n
  FROM (SELECT unnest(regexp_extract_all(lower(text), '[a-z0-9'']+')) AS word FROM posts WHERE text IS NOT NULL)
  GROUP BY word),
ver AS (
  SELECT 'verified' AS report, CASE WHEN "user".verified THEN 'true' ELSE 'false' END AS key, count(*) AS n
  FROM posts WHERE "user".verified IS NOT NULL GROUP BY 2),
tags AS (
  SELECT 'hashtag' AS report, h.text AS key, count(*) AS n
  FROM (SELECT unnest(entities.hashtags) AS h FROM posts WHERE entities.hashtags IS NOT NULL) GROUP BY 2),
langs AS (SELECT 'lang' AS report, lang AS key, count(*) AS n FROM posts WHERE lang IS NOT NULL GROUP BY 2)
SELECT * FROM src UNION ALL SELECT * FROM words UNION ALL SELECT * FROM ver
UNION ALL SELECT * FROM tags UNION ALL SELECT * FROM langs"""


def json_folder_reports(spark: SparkSession, path: str, out_root: str | None = None, show: bool = True) -> DataFrame:
    """The five reports over ``path``: a folder of files that each hold one JSON array of posts, or one such file."""
    shared_dir(spark)
    posts = read_json_arrays(spark, path, CAPTURED_POST).select(
        "source", "text", F.col("user.verified").alias("verified"), F.col("entities.hashtags.text").alias("hashtags"), "lang")
    counts = reports.report_counts(posts).checkpoint()
    write_report_files(counts, out_root or run_dir(spark, "folder_reports"))
    if show:
        print_ranked_lists(counts)
    return counts


def ranked_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each report's top entries (10 or 50) as numbered display lines."""
    return ranked_lines(report_table(tables.posts(spark, folder)))


RANKED_REPORT_LINES_SQL = f"""
SELECT report, CAST(rank AS INT) AS rank, key, n,
       CAST(rank AS VARCHAR) || '. ' || coalesce(key, 'null') || ': ' || CAST(n AS VARCHAR) AS line
FROM (SELECT *, row_number() OVER (PARTITION BY report ORDER BY n DESC, key ASC NULLS FIRST) AS rank
      FROM ({POST_REPORT_SUITE_SQL}))
WHERE rank <= CASE WHEN report IN ('text', 'hashtag') THEN 50 ELSE 10 END"""


def count_report_files(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Write every report's full counts as ``key, count`` files; return ``(report, key, line)``.

    The lines are checkpointed once and both written and returned from that
    copy, so the files hold exactly the returned lines.
    """
    lines = report_lines(report_table(tables.posts(spark, folder))).checkpoint()
    write_line_files(lines, out_root or run_dir(spark, "count_reports"))
    return lines


COUNT_REPORT_FILES_SQL = f"""
SELECT report, key, coalesce(key, 'null') || ', ' || CAST(n AS VARCHAR) AS line
FROM ({POST_REPORT_SUITE_SQL})"""
