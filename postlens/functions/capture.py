"""Rules for raw capture lines: the positional delete rule and JSON classification."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.schemas import CAPTURED_POST, DELETE_NOTICE

MIN_LINE_CHARS = 8


def delete_rule_outcome(value: Column) -> Column:
    """``short`` under 8 characters, ``delete`` when characters 3-8 spell it, else ``kept``.

    The test is positional: ``{"deleted_at":...`` is dropped while ``{ "delete":...``
    (with a space) is kept.
    """
    return (F.when(F.length(value) < MIN_LINE_CHARS, F.lit("short"))
            .when(F.substring(value, 3, 6) == F.lit("delete"), F.lit("delete"))
            .otherwise(F.lit("kept")))


def is_kept(value: Column) -> Column:
    return (F.length(value) >= MIN_LINE_CHARS) & (F.substring(value, 3, 6) != F.lit("delete"))


def is_object(value: Column) -> Column:
    """Whether ``value`` is one complete JSON object and nothing else but white space.

    The JSON reader stops after the first value, so what follows it
    (``{"a":1} junk`` or a second object) is caught by reading the line as the
    only element of an array, and a stray bracket by the last character.
    """
    ends_as_object = value.endswith("}") | value.rlike(r"\}[ \t\n\r]+\z")
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    return F.coalesce(ends_as_object & alone, F.lit(False))


def object_keys(value: Column) -> Column:
    """Top-level keys when ``value`` is one complete JSON object, else null."""
    return F.when(is_object(value), F.json_object_keys(value))


def line_kind(value: Column) -> Column:
    """``malformed``, ``delete``, ``limit``, ``post`` or ``other`` for one capture line."""
    keys = object_keys(value)
    has_id_and_text = (F.get_json_object(value, "$.id").isNotNull()
                       & F.get_json_object(value, "$.text").isNotNull())
    return (F.when(keys.isNull(), F.lit("malformed"))
            .when(F.array_contains(keys, "delete"), F.lit("delete"))
            .when(F.array_contains(keys, "limit"), F.lit("limit"))
            .when(has_id_and_text, F.lit("post"))
            .otherwise(F.lit("other")))


def parse_post(value: Column) -> Column:
    """The report fields of a capture line as a struct (all null for non-post objects)."""
    return F.from_json(value, CAPTURED_POST)


def parse_delete_notice(value: Column) -> Column:
    """Id of the post a delete notice names, or null."""
    return F.from_json(value, DELETE_NOTICE).getField("delete").getField("status").getField("id")


def posting_time(created_at: Column) -> Column:
    """The instant that text such as ``Fri Mar 01 07:42:13 +0000 2024`` names, or null.

    The weekday only has to look like one; the date decides.
    """
    shaped = created_at.rlike(r"^[A-Z][a-z]{2} [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$")
    return F.when(shaped, F.try_to_timestamp(F.substring(created_at, 5, 26), F.lit("MMM dd HH:mm:ss Z yyyy")))
