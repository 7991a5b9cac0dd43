"""Golden cases on small rows built here: delete rule, reports, snapshot leaderboard, labels, stream restarts.

All posts, lines and texts below are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from postlens.functions import capture, timekeys
from postlens.operators import reports
from postlens.operators.leaderboard import letter_leaderboard
from postlens.operators.topk import top_n
from postlens.plans import snapshots
from postlens.plans.posts import entity_hashtag_count_table, text_hashtag_count_table, word_count_table
from postlens.schemas import POST_ARRIVALS
from postlens.sinks.files import read_json_arrays
from postlens.streaming import trending as stream_trending
from postlens.streaming.sources import arrival_stream

# Made-up posts: the fourth source spells iOS with a Greek capital omicron,
# the third text holds a curly apostrophe, the last element is a rate-limit notice.
POSTS_ARRAY = """[{"source":"App for iPhone","text":"Don't stop #Spark #spark","user":{"verified":true},"entities":{"hashtags":[{"text":"Spark"},{"text":"spark"}]},"lang":"en"},
{"source":"App for Android","text":"Café  #Spark, #Spark","user":{"verified":false},"entities":{"hashtags":[{"text":"Spark"},{"text":"Spark"}]},"lang":"fr"},
{"source":"Android Studios","text":"don’t\\n#data","user":{"verified":false},"entities":{"hashtags":[{"text":"data"}]},"lang":"en"},
{"source":"Bot for iΟS","text":"日本 #","user":{},"entities":{"hashtags":[]},"lang":"ja"},
{"source":"Smartphone Lite","text":"https://t.co/A1","user":{"verified":false},"entities":{"hashtags":[{}]},"lang":"und"},
{"limit":{"track":3}}]"""

POST_SCHEMA = ("source string, text string, user struct<verified: boolean>, "
               "entities struct<hashtags: array<struct<text: string>>>, lang string")


def fixture_posts(spark):
    folder = tempfile.mkdtemp(prefix="posts-fixture-")
    with open(os.path.join(folder, "posts.json"), "w", encoding="utf-8") as handle:
        handle.write(POSTS_ARRAY)
    return read_json_arrays(spark, folder, POST_SCHEMA)


def as_dict(df, key, value="n"):
    return {r[key]: r[value] for r in df.collect()}


def test_posts_reports(spark):
    posts = fixture_posts(spark)
    assert posts.count() == 6
    counts = reports.report_counts(reports.report_fields(posts))
    by_report = {}
    for row in counts.collect():
        by_report.setdefault(row.report, {})[row.key] = row.n
    assert by_report["source"] == {"ios": 3, "android": 2, "web": 0}
    assert by_report["verified"] == {"false": 3, "true": 1}
    assert by_report["hashtag"] == {"Spark": 3, "spark": 1, "data": 1, None: 1}
    assert by_report["lang"] == {"en": 2, "fr": 1, "ja": 1, "und": 1}
    words = {"spark": 4, "t": 2}
    words.update({w: 1 for w in ("a1", "caf", "co", "data", "don", "don't", "https", "stop")})
    assert by_report["text"] == words
    assert as_dict(word_count_table(posts), "word") == words
    assert as_dict(entity_hashtag_count_table(posts), "tag") == {"Spark": 3, "spark": 1, "data": 1, None: 1}
    assert as_dict(text_hashtag_count_table(posts), "tag") == {"#Spark": 2, "#spark": 1, "#Spark,": 1, "#": 1}
    top3 = top_n(word_count_table(posts), "word", 3).orderBy("rank").collect()
    assert [r.word for r in top3] == ["spark", "t", "a1"]
    assert [r.rank for r in top3] == [1, 2, 3]


def test_platform_counts_zero_fill_on_empty_input(spark):
    empty = fixture_posts(spark).where(F.lit(False))
    counts = reports.report_counts(reports.report_fields(empty)).collect()
    assert sorted((r.report, r.key, r.n) for r in counts) == [
        ("source", "android", 0), ("source", "ios", 0), ("source", "web", 0)]


def test_delete_rule(spark):
    # Made-up capture lines: notices, a spaced notice that the positional rule keeps, junk.
    lines = ['{"delete":{"status":{"id":9}}}', '{"id":1,"text":"a"}', '{"id":2,"text":"delete"}',
             '{"deleted":true}', '{ "delete":{}}', "{}", ""]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [(r.value, r.o) for r in df.select("value", capture.delete_rule_outcome(F.col("value")).alias("o"))
           .collect()]
    assert got == [(lines[0], "delete"), (lines[1], "kept"), (lines[2], "kept"), (lines[3], "delete"),
                   (lines[4], "kept"), (lines[5], "short"), (lines[6], "short")]
    kinds = [r.k for r in df.select(capture.line_kind(F.col("value")).alias("k")).collect()]
    assert kinds == ["delete", "post", "post", "other", "delete", "other", "malformed"]
    # Made-up broken lines: trailing text, a cut-off object, an array, a bare number, a padded object.
    odd = ['{"id":5,"text":"x"} junk', '{"id":', '[{"id":6}]', "5", ' {"id":7,"text":"y"}\t']
    odd_df = spark.createDataFrame([(v,) for v in odd], "value string")
    odd_kinds = [r.k for r in odd_df.select(capture.line_kind(F.col("value")).alias("k")).collect()]
    assert odd_kinds == ["malformed", "malformed", "malformed", "malformed", "post"]


# Made-up snapshot lines, ending with an empty line.
SNAPSHOT = ["(#apple,5)", "(#Avocado,5)", "(#ant,2)", "(#b,c,7)", "(#Cat,9)", "(#cat,10)", "(#dog,2)", "(#dog,2)",
            "(#,9)", "(#2021,8)", "(#été,6)", "(#fox,x1)", "(#broken", "tail,4)", "(plain,3)", "(#nocomma1)",
            "(#g,)", "(#1)", ""]


def snapshot_frame(spark):
    rows = [(i, "2024-01-01-morning", v) for i, v in enumerate(SNAPSHOT)]
    return spark.createDataFrame(rows, "line_id bigint, snapshot_name string, value string")


def test_snapshot_validation_and_leaderboard(spark):
    lines = snapshot_frame(spark)
    checked = {r.line_id: r.reason for r in snapshots.validate(lines).collect()}
    assert [checked[i] for i in range(12)] == [None] * 11 + ["bad_count"]
    assert checked[12] == "no_comma" and checked[13] == "no_prefix" and checked[14] == "no_prefix"
    assert checked[15] == "no_comma" and checked[16] == "bad_end" and checked[17] == "short"
    assert checked[18] == "short"
    boards = {r.letter: (r.hits, r.tags) for r in snapshots.leaderboards(lines).collect()}
    assert len(boards) == 26
    assert boards["A"] == (5, ["Avocado", "apple"])
    assert boards["B"] == (7, ["b,c"])
    assert boards["C"] == (10, ["cat"])
    assert boards["D"] == (2, ["dog", "dog"])
    assert all(boards[c] == (0, []) for c in "EFGHIJKLMNOPQRSTUVWXYZ")
    csv = {r.letter: r.line for r in snapshots.leaderboards(lines).select(
        "letter", snapshots.csv_line(F.col("letter"), F.col("hits"), F.col("tags")).alias("line")).collect()}
    assert csv["A"] == "A,5,Avocado apple" and csv["B"] == "B,7,b,c" and csv["E"] == "E,0,"
    shown = {r.letter: r.line for r in snapshots.leaderboards(lines).select(
        "letter", snapshots.display_line(F.col("letter"), F.col("hits"), F.col("tags")).alias("line")).collect()}
    assert shown["A"] == "Letter: A \t Hits: 5 \t Top Hashtags: Avocado, apple"
    assert shown["B"] == "Letter: B \t Hits: 7 \t Top Hashtag: b,c"
    assert shown["E"] == "Letter: E \t Hits: 0 \t Top Hashtag: "


def test_leaderboard_on_empty_counts_has_26_rows(spark):
    empty = spark.createDataFrame([], "tag string, n bigint")
    rows = letter_leaderboard(empty).collect()
    assert len(rows) == 26 and all(r.hits == 0 and r.tags == [] for r in rows)


def test_half_day_labels(spark):
    times = [datetime(2024, 1, 1, 0, 0), datetime(2024, 1, 1, 12, 0), datetime(2024, 1, 1, 12, 0, 0, 1000),
             datetime(2024, 1, 1, 23, 59, 59)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    got = [r.label for r in df.select(timekeys.half_day_label(F.col("ts")).alias("label")).collect()]
    assert got == ["2024-01-01-morning", "2024-01-01-morning", "2024-01-01-evening", "2024-01-01-evening"]


def test_archive_path_round_trip(spark):
    times = [datetime(2024, 3, 1, 7, 5, 59), datetime(2024, 12, 31, 23, 59, 0), datetime(2024, 1, 9, 0, 0)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    paths = df.select("ts", timekeys.archive_file_path(F.col("ts")).alias("p"))
    keys = timekeys.archive_path_keys(F.col("p"))
    rows = paths.select("p", keys["date"].alias("d"), keys["hour"].alias("h"), keys["minute"].alias("m")).collect()
    assert [r.p for r in rows] == ["archive_2024_03_01/03/01/07/05.json", "archive_2024_12_31/12/31/23/59.json",
                                   "archive_2024_01_09/01/09/00/00.json"]
    assert [(r.d.isoformat(), r.h, r.m) for r in rows] == [("2024-03-01", 7, 5), ("2024-12-31", 23, 59),
                                                          ("2024-01-09", 0, 0)]


# Made-up arrivals delivered as five files; the fourth is 12 hours late.
ARRIVAL_FILES = [
    [(0, datetime(2024, 1, 1, 0, 0, 0), "#a #b"), (1, datetime(2024, 1, 1, 0, 9, 59), "#a")],
    [(2, datetime(2024, 1, 1, 0, 10, 0), "#b #b")],
    [(3, datetime(2024, 1, 1, 12, 0, 0), "#c")],
    [(4, datetime(2024, 1, 1, 0, 5, 0), "#late")],
    [(5, datetime(2024, 1, 1, 12, 20, 0), "no tags")],
]


def arrival_rows(rows):
    return [(seq, ts, seq, 1, "en", None, text) for seq, ts, text in rows]


def test_trending_stream_restarts(spark):
    base = tempfile.mkdtemp(prefix="trending-restart-")
    incoming, job = f"{base}/incoming", f"{base}/job"
    for i, rows in enumerate(ARRIVAL_FILES):
        spark.createDataFrame(arrival_rows(rows), POST_ARRIVALS).coalesce(1).write.parquet(f"{incoming}/d{i}")
        query = stream_trending.start_trending_stream(arrival_stream(spark, f"{incoming}/*", glob="*.parquet"), job,
                                                      destinations=[f"{base}/snap"], history=True,
                                                      leaderboard=True, trigger=stream_trending.DRAIN)
        stream_trending.run_to_end(query)
    panes = {(r.pane_start, r.tag): r.n for r in stream_trending.current_panes(spark, f"{job}/panes").collect()}
    assert panes == {(datetime(2024, 1, 1, 0, 0), "#a"): 2, (datetime(2024, 1, 1, 0, 0), "#b"): 1,
                     (datetime(2024, 1, 1, 0, 10), "#b"): 2, (datetime(2024, 1, 1, 12, 0), "#c"): 1,
                     (datetime(2024, 1, 1, 0, 0), "#late"): 1}
    # As of the end of the pane holding 12:20 the list is [00:30, 12:30): only #c.
    final = [(r.tag, r.n, r.rank) for r in stream_trending.current_trending(spark, f"{job}/panes").collect()]
    assert final == [("#c", 1, 1)]
    assert [r.line for r in stream_trending.read_snapshot(spark, f"{base}/snap").collect()] == ["(#c,1)"]
    boards = spark.read.parquet(f"{job}/leaderboards")
    last = boards.where(F.col("refresh_end") == datetime(2024, 1, 1, 12, 30)).collect()
    assert len(last) == 26
    assert {r.letter: (r.hits, r.tags) for r in last if r.hits}["C"] == (1, ["c"])
    assert sum(1 for r in last if r.hits) == 1
    stream_trending.close_all_windows(spark, job)
    history = {(r.window_end, r.tag): r.n for r in stream_trending.window_history(spark, job).collect()}
    assert history[(datetime(2024, 1, 1, 0, 10), "#a")] == 2
    assert history[(datetime(2024, 1, 1, 0, 20), "#b")] == 3
    assert history[(datetime(2024, 1, 1, 12, 10), "#b")] == 2
    assert history[(datetime(2024, 1, 1, 12, 20), "#c")] == 1
    assert history[(datetime(2024, 1, 1, 0, 10), "#late")] == 1


# Made-up capture files of one day: path -> lines (the second file ends with an empty line).
CAPTURE_FILES = {
    "archive_2020_03_01/03/01/00/00.json": ['{"delete":{"status":{"id":9}}}', '{"id":1,"text":"a"}'],
    "archive_2020_03_01/03/01/00/01.json": ['{"id":2,"text":"delete"}', '{"deleted":true}', '{ "delete":{}}', "{}", ""],
    "archive_2020_03_01/03/01/01/00.json": ['{"id":3,"text":"c"}'],
    "archive_2020_03_01/03/01/01/59.json": ['{"id":4,"text":"d"}'],
}


def write_capture_files(root):
    for path, lines in CAPTURE_FILES.items():
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as handle:
            handle.write("\n".join(lines) + "\n")


def test_raw_hour_and_day_sample_reads(spark):
    from postlens.sources.archive import read_capture_day_sample, read_capture_hour
    root = tempfile.mkdtemp(prefix="capture-")
    write_capture_files(root)
    hour = read_capture_hour(spark, root, "2020-03-01", 0)
    assert hour.count() == 7
    kept = hour.where(capture.is_kept(F.col("value")))
    assert sorted((r.file_path, r.line_no) for r in kept.collect()) == [
        ("archive_2020_03_01/03/01/00/00.json", 2), ("archive_2020_03_01/03/01/00/01.json", 1),
        ("archive_2020_03_01/03/01/00/01.json", 3)]
    sample = read_capture_day_sample(spark, root, "2020-03-01")
    assert sample.count() == 3
    ids = sorted(r.id for r in sample.where(capture.is_kept(F.col("value")))
                 .select(F.get_json_object("value", "$.id").cast("int").alias("id")).collect())
    assert ids == [1, 3]


def test_snapshot_text_round_trip(spark):
    from postlens.sources.snapshots import read_snapshot_text
    folder = tempfile.mkdtemp(prefix="snapshot-text-")
    lines = spark.createDataFrame([(v,) for v in SNAPSHOT[:12]], "value string")
    lines.coalesce(1).write.mode("overwrite").text(f"{folder}/snap")
    back = read_snapshot_text(spark, f"{folder}/snap", "2024-01-01-morning")
    assert [r.value for r in back.orderBy("line_id").collect()] == SNAPSHOT[:12]
    boards = {r.letter: (r.hits, r.tags) for r in snapshots.leaderboards(back).collect()}
    assert boards["A"] == (5, ["Avocado", "apple"]) and boards["C"] == (10, ["cat"])


def test_lines_keep_their_numbers_when_files_are_cut(spark):
    from postlens.sources.archive import read_capture_files
    root = tempfile.mkdtemp(prefix="cut-capture-")
    # Made-up lines of many lengths; the second file lacks a last line break.
    files = {f"archive_2020_03_01/03/01/00/{m:02d}.json": [f"{m} {i} {'x' * (i * 37 % 90)}\r" for i in range(900 * (3 - m))] for m in range(3)}
    for path, lines in files.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w", encoding="utf-8", newline="") as handle:
            handle.write("\n".join(lines) + ("\n" if lines and "/01." not in path else ""))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    found = read_capture_files(spark, root)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = sorted((r.file_path, r.line_no, r.value) for r in found.collect())
    assert got == [(path, i, line) for path in sorted(files) for i, line in enumerate(files[path], 1)]


def test_trending_stream_over_capture_files(spark):
    from postlens.streaming.sources import capture_post_stream
    root = tempfile.mkdtemp(prefix="capture-stream-")
    target = os.path.join(root, "archive_2024_01_01/01/01/00/00.json")
    os.makedirs(os.path.dirname(target))
    with open(target, "w", encoding="utf-8") as handle:
        # Made-up capture lines: two posts and a delete notice, times in epoch milliseconds.
        handle.write('{"id":1,"text":"#a #b","user":{"id":5},"timestamp_ms":"1704067200000"}\n'
                     '{"delete":{"status":{"id":1}},"timestamp_ms":"1704067260000"}\n'
                     '{"id":2,"text":"x #a","user":{"id":6},"timestamp_ms":"1704067800000"}\n')
    job = tempfile.mkdtemp(prefix="capture-job-")
    query = stream_trending.start_trending_stream(capture_post_stream(spark, root), job,
                                                  trigger=stream_trending.DRAIN)
    stream_trending.run_to_end(query)
    listed = [(r.tag, r.n, r.rank) for r in stream_trending.current_trending(spark, f"{job}/panes").collect()]
    assert sorted(listed, key=lambda x: x[2]) == [("#a", 2, 1), ("#b", 1, 2)]
