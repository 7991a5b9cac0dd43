"""The merged tables: clean posts from capture lines, cleaned copies, and what a failure between two steps leaves."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from support import data_folder
from postlens import schemas
from postlens.plans import post_table, posts
from postlens.sinks import merged
from postlens.sources import tables

# Made-up lines: notices before and after their post, spacing, repeats, a later capture, and lines that aren't one object.
LINES = [
    '{"delete":{"status":{"id":5,"user_id":1},"timestamp_ms":"1"}}',
    '{"id":5,"text":"deleted before it is captured"}',
    '{"id":6,"text":"old","user":{"id":1,"followers_count":3000000000}}',
    ' { "id" : 6 , "text" : " new\\u00e9 " , "user" : null , "created_at" : "Fri Mar 01 07:42:13 +0100 2024", "source" : null } ',
    '{"id":7,"text":"deleted later","entities":{"hashtags":[{"text":"T","indices":[0,2]},null]}}',
    '{ "delete" : {"status":{"id":7}}}',
    '{"id":8,"created_at":"yesterday","entities":{},"user":{"id":2,"verified":true}}', '{"id":8} {"id":9}', '{"id":', "", "{}", '{"id":null}',
    '{"id":10,"delete":null}', '[{"id":11}]',
]
EXPECTED = {
    6: (datetime(2024, 3, 1, 6, 42, 13), None, " newé ", None, None, None),
    8: (None, None, None, (2, None, True, None), (None,), None),
}


def rows_of(df):
    return {r.post_id: tuple(r)[1:] for r in df.collect()}


@pytest.mark.parametrize("order", [1, -1])
def test_lines_merge_in_any_order_and_more_than_once(spark, tmp_path, monkeypatch, order):
    monkeypatch.setattr(merged, "MOST_PARTS", 3)
    lines = spark.createDataFrame([(i, "f", line) for i, line in enumerate(LINES)], schemas.ARCHIVE_LINES)
    path = str(tmp_path / "table")
    for first in range(0, len(LINES), 4)[::order]:
        post_table.merge_lines(spark, path, lines.where(F.col("line_id").between(first, first + 5)))
    assert rows_of(post_table.clean_posts(spark, path)) == EXPECTED
    post_table.merge_lines(spark, path, lines.union(lines))
    assert rows_of(post_table.clean_posts(spark, path)) == EXPECTED
    assert sorted(r.line_id for r in post_table.quarantined_lines(spark, path).collect()) == [7, 8, 9, 13]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_archive_posts_equal_plain_json(spark, scale):
    captured, deleted = {}, set()
    for row in sorted(tables.archive_lines(spark, data_folder(scale)).collect(), key=lambda r: r.line_id):
        try:
            line = json.loads(row.value)
        except ValueError:
            continue
        if not isinstance(line, dict):
            continue
        if "delete" in line:
            deleted.add(((line["delete"] or {}).get("status") or {}).get("id"))
        elif isinstance(line.get("id"), int):
            captured[line["id"]] = line
    expected = {}
    for id_, line in captured.items():
        if id_ in deleted:
            continue
        created, user, entities = line.get("created_at"), line.get("user"), line.get("entities")
        at = created and datetime.strptime(created, "%a %b %d %H:%M:%S %z %Y").astimezone(timezone.utc).replace(tzinfo=None)
        tags = entities and entities.get("hashtags")
        expected[id_] = (at, line.get("source"), line.get("text"),
                         user and tuple(user.get(k) for k in ("id", "screen_name", "verified", "followers_count")),
                         None if entities is None else (None if tags is None else [t and (t.get("text"), t.get("indices")) for t in tags],),
                         line.get("lang"))
    assert rows_of(post_table.archive_post_table(spark, data_folder(scale))) == expected


def test_a_copy_with_another_date_merges_into_its_post(spark, tmp_path):
    def batch(*rows):
        return spark.createDataFrame([(1, datetime(2024, 3, day), source, "t", (1, "n", None, count), None, "en") for day, source, count in rows],
                                     schemas.POSTS)

    path = str(tmp_path / "clean")
    posts.merge_post_batch(spark, path, batch((1, "b", 5), (1, "a", 5), (3, "z", None)))
    merged_posts = posts.merge_post_batch(spark, path, batch((2, None, 5), (2, "y", 5))).collect()
    assert [(r.post_id, r.created_at.day, r.source, r.n_copies) for r in merged_posts] == [(1, 2, "y", 5)]


def test_totals_stay_right_when_a_job_dies_between_two_steps(spark, tmp_path, monkeypatch):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("n", T.LongType())])
    table = merged.MergedTable(spark, str(tmp_path / "totals"), schema, lambda rows: rows.groupBy("k").agg(F.sum("n").cast("long").alias("n")))
    one = spark.createDataFrame([(1, 1), (1, 1), (2, 1)], schema)
    table.add(one, batch_id=0)

    def dies(*_):
        raise RuntimeError("lost")

    for step in (lambda: table.add(one, batch_id=1), table.fold):
        with monkeypatch.context() as broken:
            broken.setattr(table, "_commit", dies)
            with pytest.raises(RuntimeError):
                step()
        table.add(one, batch_id=1)  # the stream repeats its last batch
        assert {r.k: r.n for r in table.read().collect()} == {1: 4, 2: 2}
    table.fold()
    table.add(one, batch_id=1)
    assert {r.k: r.n for r in table.read().collect()} == {1: 4, 2: 2}
