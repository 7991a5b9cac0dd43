"""Letters A-Z and the two text renderings of a letter leaderboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_of(tag: Column) -> Column:
    """Upper-case first character of ``tag`` when it is an ASCII letter, else null."""
    first = F.substring(tag, 1, 1)
    return F.when(first.rlike("^[A-Za-z]$"), F.upper(first))


def letters_array() -> Column:
    return F.array(*[F.lit(c) for c in LETTERS])


def csv_line(letter: Column, hits: Column, tags: Column) -> Column:
    """``A,5,tag1 tag2``; ``Q,0,`` for an empty letter.  Nothing is quoted."""
    return F.concat_ws(",", letter, hits.cast("string"), F.array_join(tags, " "))


def display_line(letter: Column, hits: Column, tags: Column) -> Column:
    """``Letter: A \\t Hits: 5 \\t Top Hashtags: x, y`` (singular label for zero or one tag)."""
    label = F.when(F.size(tags) > 1, F.lit("Top Hashtags: ")).otherwise(F.lit("Top Hashtag: "))
    return F.concat(F.lit("Letter: "), letter, F.lit(" \t Hits: "), hits.cast("string"),
                    F.lit(" \t "), label, F.array_join(tags, ", "))
