"""Influence of accounts against a dense solution, and ranks within groups that span several tasks."""

from __future__ import annotations

import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import data_folder
from postlens.operators import influence
from postlens.operators.ordering import row_number_within
from postlens.plans import posts
from postlens.sources import tables

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def dense_scores(links):
    """The scores as the solution of the full linear system."""
    names = sorted({name for link in links for name in link})
    at, n = {name: i for i, name in enumerate(names)}, len(names)
    passes = np.zeros((n, n))
    for source, target in links:
        passes[at[target], at[source]] = 1
    out = passes.sum(0)
    passes = np.where(out > 0, passes / np.maximum(out, 1), 1 / n)
    scores = np.linalg.solve(np.eye(n) - 0.85 * passes, np.full(n, 0.15 / n))
    return {name: (sum(target == name for _, target in links), scores[i]) for name, i in at.items()}


def check(got, links):
    expected = dense_scores(links)
    assert {r.account: r.n_mentioned_by for r in got} == {name: n for name, (n, _) in expected.items()}
    assert sum(r.score for r in got) == pytest.approx(1, abs=1e-12)
    for r in got:
        assert r.score == pytest.approx(expected[r.account][1], rel=1e-9)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_influence_of_the_posts_equals_a_dense_solution(spark, scale):
    links = set()
    for row in tables.posts(spark, data_folder(scale)).collect():
        if row.user and row.user.screen_name is not None:
            source = row.user.screen_name.translate(LOWER)
            links |= {(source, name) for name in re.findall(r"(?<![a-z0-9_])@([a-z0-9_]+)", (row.text or "").translate(LOWER)) if name != source}
    check(posts.mention_influence_rank(spark, data_folder(scale)).collect(), links)


def test_influence_in_a_graph_with_circles(spark):
    links = {("a", "b"), ("b", "a"), ("b", "c"), ("d", "a"), ("e", "c"), ("e", "a")}
    df = spark.createDataFrame(sorted(links), "source string, target string")
    check(influence.influence_scores(df, tolerance=1e-11).collect(), links)
    assert influence.influence_scores(df.limit(0)).count() == 0


def test_mentions_are_names_after_a_free_at_sign(spark):
    df = spark.createDataFrame([("x@no @Yes_1 .@two@three É@four @ @é @@five", )], "text string")
    assert df.select(influence.mentions(F.col("text"))).first()[0] == ["yes_1", "two", "four", "five"]


def test_ranks_within_groups_that_span_partitions(spark):
    rows = [(i % 3 if i % 10 else 3, (i * 7919) % 101, i) for i in range(3000)] + [(4, 1, -1)]
    df = spark.createDataFrame(rows, "g long, v long, id long")
    got = {r.id: r["rank"] for r in row_number_within(df, ["g"], [F.col("v").desc(), F.col("id").asc()], partitions=9).collect()}
    expected = {}
    for group in range(5):
        for rank, (_, _, id_) in enumerate(sorted((r for r in rows if r[0] == group), key=lambda r: (-r[1], r[2])), 1):
            expected[id_] = rank
    assert got == expected
