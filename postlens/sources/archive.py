"""Capture-archive readers: the ``archive_lines`` table and raw per-minute files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.timekeys import archive_path_keys
from postlens.sources.text_lines import LINE_FEED, block_columns, numbered


def with_path_keys(lines: DataFrame) -> DataFrame:
    """Add ``date``, ``hour`` and ``minute`` parsed from ``file_path``."""
    keys = archive_path_keys(F.col("file_path"))
    return lines.select("*", keys["date"].alias("date"), keys["hour"].alias("hour"), keys["minute"].alias("minute"))


def day_prefix(date: str) -> str:
    """Folder prefix of a capture day, e.g. ``archive_2024_03_01/``."""
    return f"archive_{date.replace('-', '_')}/"


def hour_prefix(date: str, hour: int) -> str:
    """Folder prefix of a capture hour, e.g. ``archive_2024_03_01/03/01/00/``."""
    y, m, d = date.split("-")
    return f"archive_{y}_{m}_{d}/{m}/{d}/{int(hour):02d}/"


def path_filter(dates=None, hours=None, minutes=None) -> Column | None:
    """Selection on the path keys; a single date becomes a prefix filter that reaches the scan."""
    cond = None

    def both(a, b):
        return b if a is None else (a & b)
    if dates:
        dates = list(dates)
        prefixes = [F.col("file_path").startswith(day_prefix(d)) for d in dates]
        any_day = prefixes[0]
        for p in prefixes[1:]:
            any_day = any_day | p
        cond = both(cond, any_day)
    if hours is not None:
        cond = both(cond, F.col("hour").isin(list(hours)))
    if minutes is not None:
        cond = both(cond, F.col("minute").isin(list(minutes)))
    return cond


def capture_lines(lines: DataFrame) -> DataFrame:
    """``(file_path, line_no, value)`` of raw capture lines, read as ``text_lines`` describes; ``file_path`` is relative to the archive."""
    relative = F.regexp_extract(F.col("path"), r"(archive_[^/]+/\d{2}/\d{2}/\d{2}/\d{2}\.json)$", 1)
    return numbered(lines).select(relative.alias("file_path"), F.col("line_no").cast("int").alias("line_no"), "value")


def read_capture_files(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """All raw minute files under ``root``."""
    files = (spark.read.options(**LINE_FEED).option("recursiveFileLookup", "true").option("pathGlobFilter", glob)).text(root)
    return capture_lines(files.select(*block_columns(), "value"))


def hour_glob(date: str, hour: int) -> str:
    """Minute files 00-59 of one capture hour, relative to the archive root."""
    return f"{hour_prefix(date, hour)}[0-5][0-9].json"


def day_sample_glob(date: str, minutes_per_hour: int = 1) -> str:
    """The first ``minutes_per_hour`` minute files of every hour of a day (1 = minute 00 only)."""
    minutes = ",".join(f"{m:02d}" for m in range(minutes_per_hour))
    return f"{day_prefix(date)}*/*/[0-2][0-9]/{{{minutes}}}.json"


def read_capture_glob(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Minute files under ``root`` matching ``pattern``; minutes without a file are simply absent."""
    files = spark.read.options(**LINE_FEED).text(f"{root.rstrip('/')}/{pattern}")
    return capture_lines(files.select(*block_columns(), "value"))


def read_capture_hour(spark: SparkSession, root: str, date: str, hour: int) -> DataFrame:
    """One hour of raw minute files."""
    return read_capture_glob(spark, root, hour_glob(date, hour))


def read_capture_day_sample(spark: SparkSession, root: str, date: str, minutes_per_hour: int = 1) -> DataFrame:
    """A 1-in-60 (by default) time sample of one day of raw minute files."""
    return read_capture_glob(spark, root, day_sample_glob(date, minutes_per_hour))
