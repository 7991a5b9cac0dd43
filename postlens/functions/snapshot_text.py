"""The `(#tag,count)` text format of trending snapshots: validate, parse, render."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rules a snapshot line must pass, in the order they are checked.
SNAPSHOT_RULES = ("short", "no_prefix", "no_comma", "bad_end", "bad_count")

_TAG = r"(?s)^\(#(.*),[^,]*\)\z"          # text between "(#" and the last comma
_COUNT = r"(?s),([^,]*)\)\z"              # text after the last comma, before the final ")"
_ENDS_DIGIT_PAREN = r"\p{Nd}\)\z"         # any Unicode decimal digit, then ")"
_ASCII_INTEGER = r"^[+-]?[0-9]+\z"        # signed base-10 integer of ASCII digits


def count_text(value: Column) -> Column:
    return F.regexp_extract(value, _COUNT, 1)


def parsed_count(value: Column) -> Column:
    """The count as bigint, or null when it is not an ASCII integer fitting 64 bits."""
    text = count_text(value)
    return F.when(text.rlike(_ASCII_INTEGER), text.try_cast("bigint"))


def failed_rule(value: Column) -> Column:
    """Name of the first rule ``value`` fails, or null for a valid line."""
    return (F.when(F.length(value) < 5, F.lit("short"))
            .when(~value.startswith("(#"), F.lit("no_prefix"))
            .when(~value.contains(","), F.lit("no_comma"))
            .when(~value.rlike(_ENDS_DIGIT_PAREN), F.lit("bad_end"))
            .when(parsed_count(value).isNull(), F.lit("bad_count")))


def is_valid(value: Column) -> Column:
    return failed_rule(value).isNull()


def parsed_tag(value: Column) -> Column:
    """Tag of a valid line: the text between ``(#`` and the last comma (may hold commas)."""
    return F.regexp_extract(value, _TAG, 1)


def render_line(tag_with_hash: Column, n: Column) -> Column:
    """``(`` + tag + ``,`` + n + ``)``; the tag is written as given, usually with its ``#``."""
    return F.concat(F.lit("("), tag_with_hash, F.lit(","), n.cast("string"), F.lit(")"))
