"""Batch jobs over the capture archive: scan, delete filter, compaction, quarantine, purge, reports.

Capture lines keep the date, hour and minute of their file path.  Compacted
tables are partitioned by date and hour, and re-running an hour or a day replaces
exactly those partitions, also where an hour has no lines any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions import capture
from postlens.operators import reports
from postlens.plans.posts import PLATFORM_CASE_SQL
from postlens.plans.reports import write_report_files
from postlens.schemas import CAPTURED_POST
from postlens.session import run_dir
from postlens.sinks.files import empty_partition, read_json_arrays, write_json_arrays, write_partitioned
from postlens.sources import tables
from postlens.sources.archive import hour_prefix, path_filter, with_path_keys

COMPACTED = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("minute", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
])
#: A run that is about all hours of a table.
EVERY_HOUR = "true"
OUTPUT_COLUMNS = ["line_id", "date", "hour", "minute", "value"]

# DuckDB: capture lines with their path keys, and the delete rule.
LINES_SQL = r"""SELECT line_id, file_path, value,
  make_date(CAST(regexp_extract(file_path, 'archive_(\d{4})_(\d{2})_(\d{2})/', 1) AS INT),
            CAST(regexp_extract(file_path, 'archive_(\d{4})_(\d{2})_(\d{2})/', 2) AS INT),
            CAST(regexp_extract(file_path, 'archive_(\d{4})_(\d{2})_(\d{2})/', 3) AS INT)) AS date,
  CAST(regexp_extract(file_path, '/(\d{2})/(\d{2})\.json$', 1) AS INT) AS hour,
  CAST(regexp_extract(file_path, '/(\d{2})/(\d{2})\.json$', 2) AS INT) AS minute
FROM archive_lines"""
KEPT_SQL = "length(value) >= 8 AND substr(value, 3, 6) <> 'delete'"


def archive_minute_scan(spark: SparkSession, folder: str, dates=None, hours=None, minutes=None) -> DataFrame:
    """Capture lines with the date, hour and minute of their file, optionally selected by them."""
    lines = with_path_keys(tables.archive_lines(spark, folder))
    cond = path_filter(dates, hours, minutes)
    if cond is not None:
        lines = lines.where(cond)
    return lines.select(*OUTPUT_COLUMNS)


ARCHIVE_MINUTE_SCAN_SQL = f"SELECT line_id, date, hour, minute, value FROM ({LINES_SQL})"


def delete_notice_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Per capture file: lines kept, dropped as delete notices and dropped as short."""
    outcome = capture.delete_rule_outcome(F.col("value"))
    lines = tables.archive_lines(spark, folder).select("file_path", outcome.alias("o"))
    return lines.groupBy("file_path").agg(
        F.count(F.when(F.col("o") == "kept", 1)).alias("kept"),
        F.count(F.when(F.col("o") == "delete", 1)).alias("dropped_delete"),
        F.count(F.when(F.col("o") == "short", 1)).alias("dropped_short"))


DELETE_NOTICE_FILTER_SQL = f"""SELECT file_path,
  count(*) FILTER (WHERE {KEPT_SQL}) AS kept,
  count(*) FILTER (WHERE length(value) >= 8 AND substr(value, 3, 6) = 'delete') AS dropped_delete,
  count(*) FILTER (WHERE length(value) < 8) AS dropped_short
FROM archive_lines GROUP BY file_path"""


def kept_lines(lines: DataFrame) -> DataFrame:
    """Lines kept by the positional delete rule, with their path keys; repeats stay."""
    return with_path_keys(lines.where(capture.is_kept(F.col("value"))))


def missing_minutes(lines: DataFrame) -> DataFrame:
    """``(date, hour, minute)`` of every minute without a file in an hour that has lines."""
    keyed = with_path_keys(lines.select("file_path")).where(F.col("date").isNotNull())
    present = keyed.groupBy("date", "hour").agg(F.collect_set("minute").alias("present"))
    return present.select("date", "hour", F.explode(
        F.array_except(F.sequence(F.lit(0), F.lit(59)), F.col("present"))).alias("minute"))


def archive_minute_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes of each archived hour that have no capture file."""
    return missing_minutes(tables.archive_lines(spark, folder))


ARCHIVE_MINUTE_GAPS_SQL = f"""WITH h AS (SELECT DISTINCT date, hour FROM ({LINES_SQL})),
p AS (SELECT DISTINCT date, hour, minute FROM ({LINES_SQL}))
SELECT h.date, h.hour, m.minute FROM h, range(0, 60) m(minute)
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.date = h.date AND p.hour = h.hour AND p.minute = m.minute)"""


def compact(lines: DataFrame, table_path: str, export_path: str | None = None, owned: str = EVERY_HOUR) -> None:
    """Write kept lines to the date/hour-partitioned table, replacing the hours that meet ``owned``.

    With ``export_path`` the lines that are complete JSON objects are also
    exported as JSON-array files, sharded per date and hour.
    """
    write_partitioned(lines.select("line_id", "minute", "value", "date", "hour"), table_path, ["date", "hour"], owned=owned)
    if export_path:
        objects = lines.where(capture.object_keys(F.col("value")).isNotNull())
        write_json_arrays(objects, export_path, shard_cols=("date", "hour"), owned=owned)


def read_compacted(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(COMPACTED).parquet(table_path).select(*OUTPUT_COLUMNS)


def archive_hour_compaction(spark: SparkSession, folder: str, date: str = "2024-03-01", hour: int = 0,
                            table_path: str | None = None, export_path: str | None = None,
                            strict: bool = False) -> DataFrame:
    """Compact one hour of minute files into the partitioned table and JSON arrays.

    Missing minutes are skipped, or raise with ``strict=True``.  The hour's
    folder prefix is pushed to the Parquet scan.  Returns the hour read back.
    """
    base = run_dir(spark, "archive_hour") if table_path is None else None
    table_path = table_path or f"{base}/table"
    export_path = export_path or (f"{base}/arrays" if base else None)
    lines = tables.archive_lines(spark, folder).where(F.col("file_path").startswith(hour_prefix(date, hour)))
    if strict:
        if lines.isEmpty():
            raise FileNotFoundError(f"capture hour {date} {hour:02d} has no minute at all")
        gaps = missing_minutes(lines).limit(1).collect()
        if gaps:
            raise FileNotFoundError(f"capture hour {date} {hour:02d} misses minute {gaps[0].minute:02d}")
    this_hour = f"date = DATE'{date}' AND hour = {hour}"
    compact(kept_lines(lines), table_path, export_path, this_hour)
    return read_compacted(spark, table_path).where(this_hour)


ARCHIVE_HOUR_COMPACTION_SQL = f"""SELECT line_id, date, hour, minute, value FROM ({LINES_SQL})
WHERE {KEPT_SQL} AND date = DATE '2024-03-01' AND hour = 0"""


def archive_day_sample_compaction(spark: SparkSession, folder: str, date: str = "2024-03-01",
                                  minutes_per_hour: int = 1, table_path: str | None = None,
                                  export_path: str | None = None) -> DataFrame:
    """Compact the first ``minutes_per_hour`` minutes of every hour of one day (1 = a 1-in-60 sample)."""
    base = run_dir(spark, "archive_day_sample") if table_path is None else None
    table_path = table_path or f"{base}/table"
    export_path = export_path or (f"{base}/arrays" if base else None)
    lines = tables.archive_lines(spark, folder).where(path_filter(dates=[date]))
    sample = kept_lines(lines).where(F.col("minute") < F.lit(minutes_per_hour))
    this_day = f"date = DATE'{date}'"
    compact(sample, table_path, export_path, this_day)
    return read_compacted(spark, table_path).where(this_day)


ARCHIVE_DAY_SAMPLE_COMPACTION_SQL = f"""SELECT line_id, date, hour, minute, value FROM ({LINES_SQL})
WHERE {KEPT_SQL} AND date = DATE '2024-03-01' AND minute < 1"""


def archive_full_compaction(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Compact every day, hour and minute of the archive into the partitioned table."""
    table_path = table_path or run_dir(spark, "archive_full")
    compact(kept_lines(tables.archive_lines(spark, folder)), table_path)
    return read_compacted(spark, table_path)


ARCHIVE_FULL_COMPACTION_SQL = f"""SELECT line_id, date, hour, minute, value FROM ({LINES_SQL})
WHERE {KEPT_SQL}"""


def classify_lines(lines: DataFrame) -> DataFrame:
    """``(line_id, file_path, value, kind, is_repeat)`` for every capture line."""
    first = Window.partitionBy("file_path", "value").orderBy("line_id")
    return lines.select("line_id", "file_path", "value", capture.line_kind(F.col("value")).alias("kind"),
                        (F.row_number().over(first) > 1).alias("is_repeat"))


def archive_line_quarantine(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Classify every line as post, delete, limit, other or malformed; quarantine malformed ones.

    Lines are parsed once: the classification is checkpointed (keeping the
    text only for malformed lines), and both the quarantine table and the
    returned rows are read from that copy.
    """
    classified = classify_lines(tables.archive_lines(spark, folder))
    kept = classified.select("line_id", "file_path", "kind", "is_repeat",
                             F.when(F.col("kind") == "malformed", F.col("value")).alias("value")).checkpoint()
    (kept.where(F.col("kind") == "malformed").select("line_id", "file_path", "value")
     .write.mode("overwrite").parquet(quarantine_path or run_dir(spark, "line_quarantine")))
    return kept.select("line_id", "file_path", "kind", "is_repeat")


def parsed_posts(lines: DataFrame, keep=("line_id",)) -> DataFrame:
    """The five report fields of each line (nulls where absent or where the line isn't one JSON object)."""
    post = F.when(capture.is_object(F.col("value")), capture.parse_post(F.col("value")))
    parsed = lines.select(*keep, post.alias("p"))
    return parsed.select(
        *keep, F.col("p.source").alias("source"), F.col("p.text").alias("text"),
        F.col("p.user.verified").alias("verified"), F.col("p.entities.hashtags.text").alias("hashtags"),
        F.col("p.lang").alias("lang"))


def typed_post_parse(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Kept lines that are JSON objects as typed posts; the rest go to a quarantine table.

    Each line is parsed once into a checkpointed copy from which both the
    quarantine and the typed rows are read.
    """
    kept = tables.archive_lines(spark, folder).where(capture.is_kept(F.col("value")))
    valid = capture.object_keys(F.col("value")).isNotNull()
    parsed = kept.select("line_id", valid.alias("valid"), F.when(~valid, F.col("value")).alias("bad"),
                         capture.parse_post(F.col("value")).alias("p")).checkpoint()
    (parsed.where(~F.col("valid")).select("line_id", F.col("bad").alias("value"))
     .write.mode("overwrite").parquet(quarantine_path or run_dir(spark, "parse_quarantine")))
    return parsed.where("valid").select(
        "line_id", F.col("p.source").alias("source"), F.col("p.text").alias("text"),
        F.col("p.user.verified").alias("verified"), F.col("p.entities.hashtags.text").alias("hashtags"),
        F.col("p.lang").alias("lang"))


def json_array_roundtrip(spark: SparkSession, folder: str, export_path: str | None = None) -> DataFrame:
    """Export kept JSON-object lines as JSON-array files and read them back as posts."""
    path = export_path or run_dir(spark, "json_arrays")
    kept = kept_lines(tables.archive_lines(spark, folder))
    objects = kept.where(capture.object_keys(F.col("value")).isNotNull())
    write_json_arrays(objects, path, shard_cols=("date", "hour"))
    back = read_json_arrays(spark, path, CAPTURED_POST)
    return back.select("id", "text", "source", "lang")


def notice_ids(lines: DataFrame) -> DataFrame:
    """Distinct post ids named by delete notices (``delete.status.id``, however spaced)."""
    named = lines.select(capture.parse_delete_notice(F.col("value")).alias("id"))
    return named.where(F.col("id").isNotNull()).distinct()


def post_lines(lines: DataFrame) -> DataFrame:
    """Lines that are JSON objects with an integer ``id`` and no ``delete`` key, with path keys."""
    keyed = with_path_keys(lines)
    keys = capture.object_keys(F.col("value"))
    parsed = keyed.select("line_id", "file_path", "date", "hour", "value", keys.alias("keys"),
                          capture.parse_post(F.col("value")).getField("id").alias("id"))
    return (parsed.where(F.col("keys").isNotNull() & ~F.array_contains("keys", "delete") & F.col("id").isNotNull())
            .select("line_id", "id", "file_path", "value", "date", "hour"))


def delete_notice_purge(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Post lines whose id no delete notice names, written partitioned by date and hour.

    Notices are matched by ``delete.status.id`` wherever the key stands; their
    ids are made distinct before the anti join on id.
    """
    lines = tables.archive_lines(spark, folder)
    remaining = post_lines(lines).join(notice_ids(lines), "id", "left_anti")
    path = table_path or run_dir(spark, "purged_archive")
    write_partitioned(remaining, path, ["date", "hour"], owned=EVERY_HOUR)
    return spark.read.parquet(path).select("line_id", "id", "file_path")


def purge_partitions(spark: SparkSession, table_path: str, notices: DataFrame) -> DataFrame:
    """Rewrite, in a post-line table, only the (date, hour) partitions holding a post that ``notices`` names.

    ``notices`` has an ``id`` column.  The kept rows of those partitions are
    checkpointed before the overwrite, since the job reads the table it
    replaces; other partitions are not touched.  A partition all of whose posts
    are named ends up empty.
    """
    table = spark.read.parquet(table_path)
    ids = notices.select("id").distinct()
    affected = table.join(ids, "id", "left_semi").select("date", "hour").distinct().checkpoint()
    kept = (table.join(affected, ["date", "hour"], "left_semi").join(ids, "id", "left_anti")
            .select("line_id", "id", "file_path", "value", "date", "hour").checkpoint())
    write_partitioned(kept, table_path, ["date", "hour"])
    for hour in affected.join(kept, ["date", "hour"], "left_anti").toLocalIterator():
        empty_partition(kept, table_path, date=hour["date"], hour=hour["hour"])
    return spark.read.parquet(table_path).select("line_id", "id", "file_path")


def archive_hour_reports(spark: SparkSession, folder: str, date: str = "2024-03-01", hour: int = 0,
                         out_root: str | None = None) -> DataFrame:
    """One archived hour to the five count reports: compact, parse, count, write report files."""
    base = out_root or run_dir(spark, "archive_hour_reports")
    compacted = archive_hour_compaction(spark, folder, date, hour, table_path=f"{base}/table",
                                        export_path=f"{base}/arrays")
    counts = reports.report_counts(parsed_posts(compacted, keep=())).checkpoint()
    write_report_files(counts, f"{base}/reports")
    return counts


def hourly_report_history(spark: SparkSession, folder: str, table_path: str | None = None,
                          dates=None, hours=None) -> DataFrame:
    """The five reports for every archived (date, hour) at once, written partitioned by date and hour.

    ``dates`` and ``hours`` restrict a re-run; only the hours it computes are
    replaced in the table.
    """
    kept = kept_lines(tables.archive_lines(spark, folder))
    cond = path_filter(dates, hours)
    if cond is not None:
        kept = kept.where(cond)
    counts = reports.report_counts(parsed_posts(kept, keep=("date", "hour")), keep=("date", "hour"))
    path = table_path or run_dir(spark, "hourly_reports")
    owned = EVERY_HOUR
    if dates:
        owned += " AND date IN ({})".format(", ".join(f"DATE'{date}'" for date in dates))
    if hours is not None:
        owned += " AND hour IN ({})".format(", ".join(str(hour) for hour in hours))
    write_partitioned(counts.select("report", "key", "n", "date", "hour"), path, ["date", "hour"], owned=owned)
    schema = "report string, key string, n bigint, date date, hour int"
    return spark.read.schema(schema).parquet(path).select("date", "hour", "report", "key", "n")


_PARSED_KEPT_SQL = f"""SELECT date, hour,
  CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
FROM ({LINES_SQL}) WHERE {KEPT_SQL}"""

HOURLY_REPORT_HISTORY_SQL = f"""WITH k AS ({_PARSED_KEPT_SQL}),
f AS (SELECT date, hour, j->>'source' AS source, j->>'text' AS text,
        CAST(j->'user'->'verified' AS VARCHAR) AS verified, j->>'lang' AS lang,
        CAST(j->'entities'->'hashtags' AS JSON[]) AS tags FROM k),
src AS (
  SELECT h.date, h.hour, 'source' AS report, d.platform AS key,
         count(*) FILTER (WHERE f.source IS NOT NULL AND ({PLATFORM_CASE_SQL}) = d.platform) AS n
  FROM (SELECT DISTINCT date, hour FROM k) h, (VALUES ('ios'), ('android'), ('web')) d(platform),
       f WHERE f.date = h.date AND f.hour = h.hour GROUP BY 1, 2, 3, 4),
words AS (SELECT date, hour, 'text', word, count(*) FROM (
  SELECT date, hour, unnest(regexp_extract_all(lower(text), '[a-z0-9'']+')) AS word FROM f WHERE text IS NOT NULL)
  GROUP BY 1, 2, 4),
ver AS (SELECT date, hour, 'verified', verified, count(*) FROM f
  WHERE verified IN ('true', 'false') GROUP BY 1, 2, 4),
tags AS (SELECT date, hour, 'hashtag', t->>'text', count(*) FROM (
  SELECT date, hour, unnest(tags) AS t FROM f WHERE tags IS NOT NULL) GROUP BY 1, 2, 4),
langs AS (SELECT date, hour, 'lang', lang, count(*) FROM f WHERE lang IS NOT NULL GROUP BY 1, 2, 4)
SELECT * FROM src UNION ALL SELECT * FROM words UNION ALL SELECT * FROM ver
UNION ALL SELECT * FROM tags UNION ALL SELECT * FROM langs"""


ARCHIVE_HOUR_REPORTS_SQL = f"""SELECT report, key, n FROM ({HOURLY_REPORT_HISTORY_SQL}) h(date, hour, report, key, n)
WHERE date = DATE '2024-03-01' AND hour = 0"""
