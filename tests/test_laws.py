"""Laws of the column functions, checked on generated strings in one DataFrame per example."""

from __future__ import annotations

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.functions import snapshot_text, tokens
from postlens.functions.platform import classify_platform

SOURCES = st.lists(st.one_of(
    st.text(max_size=30),
    st.sampled_from(["App for iPhone", "ANDROID TabletKit", "Bot for iΟS", "  Web  ", "", "PhotoStudios Share",
                     "Pocket Smartphone Lite", "iPad", "IOS"])), min_size=1, max_size=60)
LAW_SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@LAW_SETTINGS
@given(SOURCES)
def test_platform_depends_only_on_lower_cased_source(spark, sources):
    df = spark.createDataFrame([(s,) for s in sources], "source string")
    rows = df.select(classify_platform(F.col("source")).alias("p"),
                     classify_platform(F.lower("source")).alias("q")).collect()
    assert all(r.p == r.q and r.p in ("ios", "android", "web") for r in rows)


@LAW_SETTINGS
@given(st.lists(st.text(alphabet=string.ascii_letters + string.digits + " '’é#\n\t.,", max_size=40),
                min_size=1, max_size=40))
def test_ascii_case_gives_the_same_words(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select(tokens.words(F.col("text")).alias("a"), tokens.words(F.upper("text")).alias("b"),
                     tokens.words(F.lower("text")).alias("c")).collect()
    assert all(r.a == r.b == r.c for r in rows)


@LAW_SETTINGS
@given(st.lists(st.tuples(st.text(alphabet=st.characters(blacklist_characters="\n\r"), max_size=20),
                          st.integers(min_value=-2 ** 63, max_value=2 ** 63 - 1)), min_size=1, max_size=40))
def test_render_then_parse_gives_back_tag_and_count(spark, rows):
    df = spark.createDataFrame(rows, "tag string, n bigint")
    line = snapshot_text.render_line(F.concat(F.lit("#"), F.col("tag")), F.col("n"))
    back = df.select("tag", "n", line.alias("line")).select(
        "tag", "n", snapshot_text.parsed_tag(F.col("line")).alias("t2"),
        snapshot_text.parsed_count(F.col("line")).alias("n2"), snapshot_text.failed_rule(F.col("line")).alias("why"))
    assert all(r.why is None and r.t2 == r.tag and r.n2 == r.n for r in back.collect())


@LAW_SETTINGS
@given(st.lists(st.text(alphabet="#ab \n\t,", max_size=25), min_size=1, max_size=40))
def test_hashtag_tokens_equal_space_split_pieces(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r.t for r in df.select(tokens.hashtag_tokens(F.col("text")).alias("t")).collect()]
    assert got == [[p for p in t.split(" ") if p.startswith("#")] for t in texts]
