"""A-Z letter leaderboards: the leading tag or tags for each initial letter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.leaderboard_text import letter_of, letters_array
from postlens.operators.topk import top_with_ties


def empty_tags():
    return F.array().cast(T.ArrayType(T.StringType()))


def letter_leaderboard(counts: DataFrame, group_cols=(), groups: DataFrame | None = None,
                       tag_col: str = "tag", n_col: str = "n") -> DataFrame:
    """``(*group_cols, letter, hits, tags)`` with all 26 letters for every group.

    ``counts`` holds ``(*group_cols, tag, n)`` rows; a tag listed twice stays two
    entries.  Tags whose first character is not an ASCII letter belong to no
    letter.  ``groups`` lists the groups to report (by default those present in
    ``counts``); letters without tags get hits 0 and an empty array.
    """
    group_cols = list(group_cols)
    lettered = (counts.select(*group_cols, F.col(tag_col).alias("tag"), F.col(n_col).alias("n"),
                              letter_of(F.col(tag_col)).alias("letter"))
                .where(F.col("letter").isNotNull()))
    leaders = top_with_ties(lettered, [*group_cols, "letter"], "tag", "n")
    if groups is None:
        groups = counts.select(*group_cols).distinct() if group_cols else None
    if group_cols:
        domain = groups.select(*group_cols, F.explode(letters_array()).alias("letter"))
    else:
        domain = counts.sparkSession.range(1).select(F.explode(letters_array()).alias("letter"))
    return (domain.join(leaders, [*group_cols, "letter"], "left")
            .select(*group_cols, "letter",
                    F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("hits"),
                    F.coalesce(F.col("tags"), empty_tags()).alias("tags")))
