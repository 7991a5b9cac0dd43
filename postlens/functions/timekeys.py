"""Time keys computed from epoch microseconds, so they are UTC whatever the session zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_US = 60 * 1_000_000
PANE_US = 10 * MINUTE_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US
HALF_DAY_US = 12 * HOUR_US

# Layout of a capture file path: archive_YYYY_MM_DD/MM/DD/HH/MM.json
ARCHIVE_PATH_PATTERN = r"archive_(\d{4})_(\d{2})_(\d{2})/(\d{2})/(\d{2})/(\d{2})/(\d{2})\.json$"


def floor_ts(ts: Column, step_us: int) -> Column:
    """``ts`` floored to a multiple of ``step_us`` since the Unix epoch."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step_us)))


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_US)).cast("int"))


def utc_hour(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(HOUR_US)), F.lit(24)).cast("int")


def utc_minute(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MINUTE_US)), F.lit(60)).cast("int")


def micros_of_day(ts: Column) -> Column:
    return F.pmod(F.unix_micros(ts), F.lit(DAY_US))


def _two_digits(value: Column) -> Column:
    return F.format_string("%02d", value)


def archive_file_path(ts: Column) -> Column:
    """Capture file of the minute holding ``ts``: ``archive_YYYY_MM_DD/MM/DD/HH/MM.json``."""
    day = utc_date(ts)
    return F.concat(
        F.lit("archive_"), F.date_format(day, "yyyy_MM_dd"), F.lit("/"),
        F.date_format(day, "MM"), F.lit("/"), F.date_format(day, "dd"), F.lit("/"),
        _two_digits(utc_hour(ts)), F.lit("/"), _two_digits(utc_minute(ts)), F.lit(".json"))


def archive_path_keys(path: Column) -> dict:
    """``date``, ``hour`` and ``minute`` encoded by a capture file path."""
    def part(i):
        return F.regexp_extract(path, ARCHIVE_PATH_PATTERN, i)
    matched = part(1) != F.lit("")
    return {
        "date": F.when(matched, F.make_date(part(1).cast("int"), part(2).cast("int"), part(3).cast("int"))),
        "hour": F.when(matched, part(6).cast("int")),
        "minute": F.when(matched, part(7).cast("int")),
    }


def half_day_label(ts: Column) -> Column:
    """``YYYY-MM-DD-evening`` when the UTC time of day is strictly after noon, else ``-morning``."""
    suffix = F.when(micros_of_day(ts) > F.lit(HALF_DAY_US), F.lit("-evening")).otherwise(F.lit("-morning"))
    return F.concat(F.date_format(utc_date(ts), "yyyy-MM-dd"), suffix)


def utc_timestamp(value) -> Column:
    """A timestamp literal: an ISO string or naive datetime is read as UTC; a Column passes through."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))
