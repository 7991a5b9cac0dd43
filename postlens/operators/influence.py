"""Influence of accounts in the graph of who mentions whom."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.session import run_dir

DAMPING = 0.85
#: The score still to be spread, as a share of all, at which the solver stops.
TOLERANCE = 1e-13
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def account_name(name: Column) -> Column:
    """Names count as equal whatever the case of A-Z."""
    return F.translate(name, UPPER, LOWER)


def mentions(text: Column) -> Column:
    """Names after an ``@`` that doesn't follow a letter, digit or underscore of ASCII."""
    return F.regexp_extract_all(account_name(text), F.lit(r"(?<![a-z0-9_])@([a-z0-9_]+)"), F.lit(1))


def mention_links(posts: DataFrame) -> DataFrame:
    """``(source, target)``: each pair of different accounts of which the first mentions the second, once."""
    named = posts.select(account_name(F.col("user.screen_name")).alias("source"), F.explode(mentions(F.col("text"))).alias("target"))
    return named.where("source != target").distinct()


def influence_scores(links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``(account, n_mentioned_by, score)`` for every account of ``links``, whose pairs are distinct.

    A score is a small equal share plus ``damping`` times what an account gets
    from those that link to it, each splitting its own score among its targets.
    Accounts without targets split theirs among all.

    That share for all only scales the solution.  So every account starts with
    1, and what it passes on is followed from link to link until next to
    nothing moves; the sum of all that arrived, scaled to 1, is the score.  Only
    accounts that something reached take part in the next step, and each step
    reads the written result of the one before.
    """
    spark = links.sparkSession
    root = run_dir(spark, "influence")
    out_degree = links.groupBy("source").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    links.join(out_degree, "source").write.parquet(f"{root}/links")
    weighted = spark.read.parquet(f"{root}/links")
    (weighted.select("source").union(weighted.select("target")).distinct()
     .select(F.col("source").alias("account"), F.lit(1.0).alias("amount")).write.parquet(f"{root}/steps/step=0"))

    def amounts(step: int) -> DataFrame:
        return spark.read.schema("account string, amount double").parquet(f"{root}/steps/step={step}")

    step, total = 0, float(amounts(0).count())
    moving = total
    while moving > tolerance * total:
        passed = amounts(step).join(weighted, F.col("account") == F.col("source"))
        step += 1
        (passed.groupBy(F.col("target").alias("account")).agg(F.sum(F.col("amount") * F.col("share")).alias("amount"))
         .write.parquet(f"{root}/steps/step={step}"))
        moving = amounts(step).agg(F.sum("amount")).first()[0] or 0.0
        total += moving
    arrived = spark.read.schema("account string, amount double, step int").parquet(f"{root}/steps")
    mentioned_by = weighted.groupBy(F.col("target").alias("account")).agg(F.count(F.lit(1)).alias("n"))
    return (arrived.groupBy("account").agg((F.sum("amount") / F.lit(total or 1.0)).alias("score"))
            .join(mentioned_by, "account", "left").select("account", F.coalesce("n", F.lit(0)).cast("long").alias("n_mentioned_by"), "score"))
