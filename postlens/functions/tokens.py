"""Tokenising post text: ASCII words, space-split hashtag tokens, entity hashtags.

All of these are JVM-side expressions; all but ``word_frequencies`` stay inside
whole-stage codegen.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of ASCII letters, digits and the straight apostrophe
# in the lower-cased text; everything else separates words.
WORD_PATTERN = "[a-z0-9']+"

# A hashtag token is a piece of the text split on U+0020 that begins with '#'.
# Matching it directly ('#' at the start or after a space, up to the next
# space) avoids materialising every other piece of a long text.
HASHTAG_TOKEN_PATTERN = "(?<![^ ])#[^ ]*"


def words(text: Column) -> Column:
    """Array of the ASCII words of ``text`` (null for null text)."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def word_frequencies(text: Column) -> Column:
    """Array of ``(word, n)``: each ASCII word of ``text`` once, with its occurrences there.

    Equal words stand together once sorted, so the work is that of a sort
    however long the text is, and no rows are grouped.
    """
    def runs(ordered: Column) -> Column:
        starts = F.filter(F.transform(ordered, lambda word, at: F.struct(word.alias("word"), at.alias("at"))),
                          lambda run: (run["at"] == 0) | (run["word"] != F.get(ordered, run["at"] - 1)))
        return _with(starts, lambda found: F.transform(found, lambda run, i: F.struct(
            run["word"].alias("word"),
            (F.coalesce(F.get(found, i + 1)["at"], F.size(ordered)) - run["at"]).cast("long").alias("n"))))

    return _with(F.sort_array(words(text)), runs)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def hashtag_tokens(text: Column) -> Column:
    """Array of the '#'-pieces of ``text`` split on spaces only, verbatim.

    Tabs and newlines do not split, so ``x\\n#a`` yields nothing and ``#a,``
    keeps its comma; a bare ``#`` is a token.
    """
    return F.regexp_extract_all(text, F.lit(HASHTAG_TOKEN_PATTERN), 0)


def space_pieces(text: Column) -> Column:
    """``text`` split on the space character only, empty pieces kept."""
    return F.split(text, " ", -1)


def entity_tags(entities: Column) -> Column:
    """Array of the hashtag entity texts (null elements for null entries)."""
    return entities.getField("hashtags").getField("text")
