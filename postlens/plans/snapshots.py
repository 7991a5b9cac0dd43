"""Batch jobs over trending snapshots read back as text: validation, parsing, leaderboards, files.

A snapshot line is ``(#tag,count)``.  Valid lines are parsed into
``(tag, n)`` rows; repeated lines and repeated tags stay separate rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import snapshot_text
from postlens.functions.leaderboard_text import csv_line, display_line, letter_of
from postlens.operators.leaderboard import letter_leaderboard
from postlens.session import run_dir
from postlens.sources import tables

# DuckDB: the validity rules and the parse of a snapshot line.
VALID_SQL = r"""length(value) >= 5 AND starts_with(value, '(#') AND contains(value, ',')
  AND regexp_matches(value, '\p{Nd}\)$')
  AND regexp_matches(regexp_extract(value, ',([^,]*)\)$', 1), '^[+-]?[0-9]+$')
  AND TRY_CAST(regexp_extract(value, ',([^,]*)\)$', 1) AS BIGINT) IS NOT NULL"""
PARSED_SQL = f"""SELECT line_id, snapshot_name, regexp_extract(value, '(?s)^\\(#(.*),[^,]*\\)$', 1) AS tag,
  CAST(regexp_extract(value, ',([^,]*)\\)$', 1) AS BIGINT) AS n
FROM snapshot_lines WHERE {VALID_SQL}"""


def validate(lines: DataFrame) -> DataFrame:
    """``(line_id, snapshot_name, tag, count, reason)``: the first failed rule, or parsed values."""
    reason = snapshot_text.failed_rule(F.col("value"))
    checked = lines.select("line_id", "snapshot_name", "value", reason.alias("reason"))
    valid = F.col("reason").isNull()
    return checked.select(
        "line_id", "snapshot_name",
        F.when(valid, snapshot_text.parsed_tag(F.col("value"))).alias("tag"),
        F.when(valid, snapshot_text.parsed_count(F.col("value"))).alias("count"),
        "reason", "value")


def parse(lines: DataFrame) -> DataFrame:
    """``(line_id, snapshot_name, tag, n)`` for valid lines only."""
    return (lines.where(snapshot_text.is_valid(F.col("value")))
            .select("line_id", "snapshot_name", snapshot_text.parsed_tag(F.col("value")).alias("tag"),
                    snapshot_text.parsed_count(F.col("value")).alias("n")))


def snapshot_line_validation(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Every snapshot line with its first failed rule; invalid lines go to a quarantine table.

    The checked lines are checkpointed once; the quarantine and the returned
    rows both read that copy.
    """
    checked = validate(tables.snapshot_lines(spark, folder)).checkpoint()
    (checked.where(F.col("reason").isNotNull()).select("line_id", "snapshot_name", "value", "reason")
     .write.mode("overwrite").parquet(quarantine_path or run_dir(spark, "snapshot_quarantine")))
    return checked.select("line_id", "snapshot_name", "tag", "count", "reason")


def snapshot_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Valid snapshot lines as ``(line_id, snapshot_name, tag, n)``."""
    return parse(tables.snapshot_lines(spark, folder))


SNAPSHOT_PARSE_SQL = PARSED_SQL


def letter_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Letter A-Z of each parsed tag by its ASCII initial, else null."""
    parsed = parse(tables.snapshot_lines(spark, folder))
    return parsed.select("line_id", "tag", letter_of(F.col("tag")).alias("letter"))


LETTER_BUCKET_SQL = f"""SELECT line_id, tag,
  CASE WHEN regexp_matches(tag, '^[A-Za-z]') THEN upper(substr(tag, 1, 1)) END AS letter
FROM ({PARSED_SQL})"""


def leaderboards(lines: DataFrame) -> DataFrame:
    """``(snapshot_name, letter, hits, tags)``: 26 letters for every snapshot name."""
    names = lines.select("snapshot_name").distinct()
    return letter_leaderboard(parse(lines).select("snapshot_name", "tag", "n"), ["snapshot_name"], groups=names)


def snapshot_letter_leaderboard(spark: SparkSession, folder: str, out_root: str | None = None,
                                show: bool = True) -> DataFrame:
    """Per snapshot, the leading tag(s) of each letter; writes the 26-line files.

    The leaderboards are checkpointed once, then written as CSV files stamped
    with the run time and optionally printed as display lines.  Printing pulls
    one sorted partition at a time, so the driver never holds every snapshot.
    """
    boards = leaderboards(tables.snapshot_lines(spark, folder)).checkpoint()
    publish_leaderboard_files(boards, [out_root or run_dir(spark, "leaderboards")])
    if show:
        for row in (boards.select("snapshot_name", "letter", display_line(F.col("letter"), F.col("hits"),
                                                                       F.col("tags")).alias("line"))
                    .orderBy("snapshot_name", "letter").toLocalIterator()):
            print(row.snapshot_name, row.line)
    return boards


LEADERBOARD_SQL = f"""WITH p AS ({PARSED_SQL}),
w AS (SELECT snapshot_name, upper(substr(tag, 1, 1)) AS l, tag, n FROM p WHERE regexp_matches(tag, '^[A-Za-z]')
      QUALIFY rank() OVER (PARTITION BY snapshot_name, upper(substr(tag, 1, 1)) ORDER BY n DESC) = 1),
d AS (SELECT s.snapshot_name, chr(i::INT) AS letter FROM (SELECT DISTINCT snapshot_name FROM snapshot_lines) s,
      range(65, 91) r(i))
SELECT d.snapshot_name, d.letter, coalesce(max(w.n), 0) AS hits,
       coalesce(list_sort(list(w.tag) FILTER (WHERE w.tag IS NOT NULL)), []::VARCHAR[]) AS tags
FROM d LEFT JOIN w ON w.snapshot_name = d.snapshot_name AND w.l = d.letter GROUP BY 1, 2"""
SNAPSHOT_LETTER_LEADERBOARD_SQL = LEADERBOARD_SQL


def leaderboard_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each snapshot's leaderboard as unquoted CSV lines ``A,5,tag1 tag2``."""
    boards = leaderboards(tables.snapshot_lines(spark, folder))
    return boards.select("snapshot_name", "letter", csv_line(F.col("letter"), F.col("hits"), F.col("tags")).alias("line"))


LEADERBOARD_CSV_LINES_SQL = f"""SELECT snapshot_name, letter,
  letter || ',' || CAST(hits AS VARCHAR) || ',' || array_to_string(tags, ' ') AS line FROM ({LEADERBOARD_SQL})"""


def leaderboard_display_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each snapshot's leaderboard as console lines ``Letter: A \\t Hits: 5 \\t Top Hashtags: x, y``."""
    boards = leaderboards(tables.snapshot_lines(spark, folder))
    return boards.select("snapshot_name", "letter",
                         display_line(F.col("letter"), F.col("hits"), F.col("tags")).alias("line"))


LEADERBOARD_DISPLAY_LINES_SQL = f"""SELECT snapshot_name, letter,
  'Letter: ' || letter || ' ' || chr(9) || ' Hits: ' || CAST(hits AS VARCHAR) || ' ' || chr(9) || ' ' ||
  CASE WHEN len(tags) > 1 THEN 'Top Hashtags: ' ELSE 'Top Hashtag: ' END || array_to_string(tags, ', ') AS line
FROM ({LEADERBOARD_SQL})"""


def publish_leaderboard_files(boards: DataFrame, destinations, run_time: datetime | None = None) -> str:
    """Write each snapshot's 26 CSV lines, A to Z, as one file per snapshot in every destination.

    Files land in ``<destination>/letter-leaders-<snapshot>-<stamp>.csv/``
    (a Spark output folder with one part file); those of earlier runs stay.
    Returns the stamp used.
    """
    run_time = run_time or datetime.now(timezone.utc)
    stamp = run_time.astimezone(timezone.utc).strftime("%a-%b-%d-%H.%M.%S-UTC-%Y")
    lines = boards.select("snapshot_name", "letter",
                          csv_line(F.col("letter"), F.col("hits"), F.col("tags")).alias("value"))
    named = lines.select(F.concat(F.lit("letter-leaders-"), F.col("snapshot_name"), F.lit("-"),
                                  F.lit(stamp), F.lit(".csv")).alias("file"), "letter", "value")
    # One task per file, lines sorted by letter; the writer's sort on `file` is then already satisfied.
    per_file = named.repartition("file").sortWithinPartitions("file", "letter").select("file", "value")
    for dest in destinations:
        per_file.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file").text(dest)
    return stamp


def read_leaderboard_files(spark: SparkSession, destination: str, stamp: str = "*") -> DataFrame:
    """Read the files published with ``stamp`` (all by default) back as ``(snapshot_name, line_no, line)``."""
    files = spark.read.text(f"{destination}/file=*-{stamp}.csv", wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), "value")
    name = F.regexp_extract(F.col("path"), r"file=letter-leaders-(.+)-[A-Z][a-z]{2}-[A-Z][a-z]{2}-", 1)
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    return files.select(name.alias("snapshot_name"), F.posexplode(F.split(body, "\n", -1)).alias("p", "line")).select(
        "snapshot_name", (F.col("p") + 1).cast("int").alias("line_no"), "line")


def leaderboard_file_publish(spark: SparkSession, folder: str, destinations=None) -> DataFrame:
    """Publish each snapshot's leaderboard file to every destination; return the first read back."""
    boards = leaderboards(tables.snapshot_lines(spark, folder)).checkpoint()
    if not destinations:
        base = run_dir(spark, "leaderboard_files")
        destinations = [f"{base}/primary", f"{base}/copy"]
    stamp = publish_leaderboard_files(boards, destinations)
    return read_leaderboard_files(spark, destinations[0], stamp)


LEADERBOARD_FILE_PUBLISH_SQL = f"""SELECT snapshot_name, CAST(ascii(letter) - 64 AS INT) AS line_no, line
FROM ({LEADERBOARD_CSV_LINES_SQL})"""


def snapshot_render(spark: SparkSession, folder: str) -> DataFrame:
    """Render parsed rows (tags without line breaks) back to ``(#tag,count)`` lines."""
    parsed = parse(tables.snapshot_lines(spark, folder)).where(~F.col("tag").rlike("[\\n\\r]"))
    return parsed.select("line_id", snapshot_text.render_line(F.concat(F.lit("#"), F.col("tag")), F.col("n"))
                         .alias("line"))


SNAPSHOT_RENDER_SQL = f"""SELECT line_id, '(#' || tag || ',' || CAST(n AS VARCHAR) || ')' AS line
FROM ({PARSED_SQL}) WHERE NOT regexp_matches(tag, '[\\n\\r]')"""
