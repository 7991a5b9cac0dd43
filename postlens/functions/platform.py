"""Client platform of a post, from its source string."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings of the lower-cased source that mean an iOS client.  The fourth is
# "i", Greek small omicron (U+03BF), "s": some clients spell iOS with an omicron.
IOS_KEYWORDS = ("ios", "ipad", "iphone", "iοs")
# Substrings that mean an Android client, tested only when no iOS keyword matched.
ANDROID_KEYWORDS = ("android", "smartphone")
PLATFORMS = ("ios", "android", "web")


def _contains_any(text: Column, words) -> Column:
    cond = None
    for word in words:
        hit = text.contains(word)
        cond = hit if cond is None else (cond | hit)
    return cond


def classify_platform(source: Column) -> Column:
    """``ios``, ``android`` or ``web`` for a non-null source; null for null.

    Matching is by substring of the lower-cased source, iOS first, so
    ``Android Studios`` is ``ios``; anything without a keyword is ``web``.
    """
    lowered = F.lower(source)
    return (F.when(source.isNull(), F.lit(None).cast("string"))
            .when(_contains_any(lowered, IOS_KEYWORDS), F.lit("ios"))
            .when(_contains_any(lowered, ANDROID_KEYWORDS), F.lit("android"))
            .otherwise(F.lit("web")))


def app_name(source: Column) -> Column:
    """The client's name: the text of an HTML anchor source, else the source itself, trimmed.

    ``<a href="...">Chirply for iPhone</a>`` and ``  Chirply for iPhone `` both
    give ``Chirply for iPhone``; null stays null.
    """
    anchor = r"(?s)^\s*<a\b[^>]*>(.*)</a>\s*$"
    return F.trim(F.when(source.rlike(anchor), F.regexp_extract(source, anchor, 1)).otherwise(source))
