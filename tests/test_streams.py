"""Streaming jobs fed file by file with restarts: watermarked windows, ingest and de-duplication.

All arrivals below are made up for the tests.
"""

from __future__ import annotations

import os
import re
import string
import tempfile
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from support import data_folder
from postlens.schemas import POST_ARRIVALS
from postlens.sources import tables
from postlens.streaming import counts, dedup, half_days, ingest, partials, rank_history
from postlens.streaming import trending as stream_trending
from postlens.streaming.sources import arrival_stream

# Five deliveries; the fourth holds a row twelve hours late.
DELIVERIES = [
    [(0, datetime(2024, 1, 1, 0, 0, 0), "#a #b"), (1, datetime(2024, 1, 1, 0, 9, 59), "#a")],
    [(2, datetime(2024, 1, 1, 0, 10, 0), "#b #b")],
    [(3, datetime(2024, 1, 1, 12, 0, 0), "#c")],
    [(4, datetime(2024, 1, 1, 0, 5, 0), "#late")],
    [(5, datetime(2024, 1, 1, 12, 20, 0), "no tags")],
]


def write_delivery(spark, folder, i, rows):
    spark.createDataFrame(rows, POST_ARRIVALS).coalesce(1).write.parquet(f"{folder}/d{i:03d}")


def arrivals(rows):
    return [(seq, ts, seq, 1, "en", None, text) for seq, ts, text in rows]


def test_watermarked_windows_drop_late_rows(spark):
    base = tempfile.mkdtemp(prefix="watermark-")
    for i, rows in enumerate(DELIVERIES):
        write_delivery(spark, f"{base}/in", i, arrivals(rows))
        stream = arrival_stream(spark, f"{base}/in/*", glob="*.parquet", max_files_per_trigger=1)
        query = stream_trending.start_late_tolerant_counts(stream, f"{base}/out", f"{base}/ck", "0 seconds",
                                                           trigger=stream_trending.DRAIN)
        stream_trending.run_to_end(query)
    out = spark.read.parquet(f"{base}/out")
    rows = {(r.window_end, r.tag): r.n for r in out.collect()}
    assert out.count() == len(rows) == 147
    day = datetime(2024, 1, 1)
    assert {t: n for (e, t), n in rows.items() if e == day + timedelta(minutes=10)} == {"#a": 2, "#b": 1}
    assert {t: n for (e, t), n in rows.items() if e == day + timedelta(minutes=20)} == {"#a": 2, "#b": 3}
    assert {t: n for (e, t), n in rows.items() if e == day + timedelta(hours=12)} == {"#a": 2, "#b": 3}
    assert {t: n for (e, t), n in rows.items() if e == day + timedelta(hours=12, minutes=10)} == {"#b": 2, "#c": 1}
    assert {t: n for (e, t), n in rows.items() if e == day + timedelta(hours=12, minutes=20)} == {"#c": 1}
    assert not any(t == "#late" for _, t in rows)


def test_ingest_and_dedup_survive_restarts(spark):
    base = tempfile.mkdtemp(prefix="ingest-dedup-")
    t0 = datetime(2024, 1, 1, 10, 0)
    # Post 7 is delivered again 5 minutes later in a later file; post 9 twice in one file.
    files = [
        [(1, t0, 7, 1, "en", "web", "#x"), (2, t0 + timedelta(minutes=1), 8, 2, "en", "web", "#y")],
        [(3, t0 + timedelta(minutes=5), 7, 1, "en", "web", "#x"),
         (4, t0 + timedelta(minutes=6), 9, 3, "es", None, None), (5, t0 + timedelta(minutes=7), 9, 3, "es", None, None)],
        [(6, t0 - timedelta(hours=10), 10, 4, "fr", "web", "late #z")],
    ]
    for i, rows in enumerate(files):
        write_delivery(spark, f"{base}/in", i, rows)
        ingest_query = ingest.start_arrival_ingest(arrival_stream(spark, f"{base}/in/*", glob="*.parquet"),
                                                   f"{base}/table", f"{base}/ingest_ck", stream_trending.DRAIN)
        stream_trending.run_to_end(ingest_query)
        dedup_query = dedup.start_post_dedup(arrival_stream(spark, f"{base}/in/*", glob="*.parquet"),
                                             f"{base}/dedup", f"{base}/dedup_ck", trigger=stream_trending.DRAIN)
        stream_trending.run_to_end(dedup_query)
    landed = spark.read.parquet(f"{base}/table")
    assert sorted(r.seq for r in landed.collect()) == [1, 2, 3, 4, 5, 6]
    assert {(r.seq, r.date.isoformat(), r.hour) for r in landed.where(F.col("seq") == 6).collect()} == {
        (6, "2024-01-01", 0)}
    kept = spark.read.schema(dedup.TABLE).parquet(f"{base}/dedup").select("post_id", "seq").collect()
    assert sorted((r.post_id, r.seq) for r in kept) == [(7, 1), (8, 2), (9, 4), (10, 6)]


def test_window_history_counts_late_rows_across_closes_and_restarts(spark):
    base = tempfile.mkdtemp(prefix="window-history-")
    # The third delivery moves the stream two days on; the fourth is late by more than a day.
    files = [
        [(0, datetime(2024, 1, 1, 0, 0), "#a #b"), (1, datetime(2024, 1, 1, 6, 0), "#a")],
        [(2, datetime(2024, 1, 1, 6, 5), "#a"), (3, datetime(2024, 1, 1, 3, 0), "#b")],
        [(4, datetime(2024, 1, 3, 9, 0), "#c")],
        [(5, datetime(2024, 1, 1, 6, 9), "#a #late"), (6, datetime(2024, 1, 3, 9, 30), "#c")],
        [(7, datetime(2024, 1, 2, 1, 0), "#b"), (8, datetime(2023, 12, 31, 23, 0), "#a")],
    ]
    expected = Counter()
    for i, rows in enumerate(files):
        write_delivery(spark, f"{base}/in", i, arrivals(rows))
        stream_trending.run_to_end(stream_trending.start_trending_stream(
            arrival_stream(spark, f"{base}/in/*", glob="*.parquet"), f"{base}/job", history=True, current_list=False,
            trigger=stream_trending.DRAIN))
        for _, ts, text in rows:
            pane = ts - timedelta(minutes=ts.minute % 10)
            expected.update((pane - timedelta(minutes=10 * k), tag) for tag in text.split() for k in range(72))
        if i in (1, 3, 4):
            for _ in range(2):  # closing again changes nothing
                stream_trending.close_all_windows(spark, f"{base}/job")
            found = stream_trending.window_history(spark, f"{base}/job").collect()
            assert len(found) == len(expected)
            assert {(r.window_start, r.tag): r.n for r in found} == expected


def test_published_snapshot_is_the_list_in_every_destination(spark):
    base = tempfile.mkdtemp(prefix="publish-")
    text = " ".join(f"#t{i:03d}" for i in range(300)) + " #t007 #two\nlines #cr\r\nlf"
    write_delivery(spark, f"{base}/in", 0, arrivals([(0, datetime(2024, 1, 1), text)]))
    destinations = [f"{base}/one", f"{base}/two"]
    stream_trending.run_to_end(stream_trending.start_trending_stream(
        arrival_stream(spark, f"{base}/in/*", glob="*.parquet"), f"{base}/job", destinations=destinations,
        trigger=stream_trending.DRAIN))
    listed = stream_trending.read_current_list(spark, f"{base}/job/current").orderBy("rank").collect()
    lines = "\n".join(f"({r.tag},{r.n})" for r in listed).splitlines()
    assert len(lines) == 304 and lines[0] == "(#t007,2)"
    for destination in destinations:
        found = stream_trending.read_snapshot(spark, destination).orderBy("line_no").collect()
        assert [(r.line_no, r.line) for r in found] == list(enumerate(lines, 1))


def test_rank_history_corrects_only_windows_that_late_rows_change(spark):
    base = tempfile.mkdtemp(prefix="rank-history-")
    # The third delivery closes the first day; the fourth is late for some of its windows; the last closes nothing new.
    files = [
        [(0, datetime(2024, 1, 1, 0, 0), "#a #b"), (1, datetime(2024, 1, 1, 6, 0), "#a")],
        [(2, datetime(2024, 1, 1, 6, 5), "#b #b"), (3, datetime(2024, 1, 1, 3, 0), None)],
        [(4, datetime(2024, 1, 3, 9, 0), "#c")],
        [(5, datetime(2024, 1, 1, 11, 50), "#b #late #a #b"), (6, datetime(2024, 1, 3, 9, 30), "#c")],
        [(7, datetime(2023, 12, 31, 23, 0), "#a")],
    ]
    counted = Counter()
    for i, rows in enumerate(files):
        write_delivery(spark, f"{base}/in", i, arrivals(rows))
        stream_trending.run_to_end(rank_history.start_rank_history(
            arrival_stream(spark, f"{base}/in/*", glob="*.parquet"), f"{base}/job", trigger=stream_trending.DRAIN))
        for _, ts, text in rows:
            pane = ts - timedelta(minutes=ts.minute % 10)
            counted.update((pane + timedelta(minutes=10 * k), tag) for tag in (text or "").split() for k in range(1, 73))
        if i == 3:
            ranked = partials.read_batches(spark, f"{base}/job/ranks", rank_history.RANKS).where("batch_id = 3 AND tag IS NOT NULL")
            ends = {r.window_end for r in ranked.select("window_end").distinct().collect()}
            assert ends == {datetime(2024, 1, 1, 12) + timedelta(minutes=10 * k) for k in range(72)}
        if i >= 3:
            rank_history.close_all_ranks(spark, f"{base}/job")
            expected, by_window = set(), {}
            for (end, tag), n in counted.items():
                by_window.setdefault(end, []).append((-n, tag))
            for end, tags in by_window.items():
                expected |= {(end, tag, -n, rank) for rank, (n, tag) in enumerate(sorted(tags), 1)}
            found = [tuple(r) for r in rank_history.rank_history(spark, f"{base}/job").collect()]
            assert len(found) == len(expected) and set(found) == expected


def test_running_totals_are_folded_and_survive_restarts(spark, monkeypatch):
    monkeypatch.setattr("postlens.sinks.merged.MOST_PARTS", 2)
    base = tempfile.mkdtemp(prefix="totals-")
    for i in range(5):
        write_delivery(spark, f"{base}/in", i, [(i, datetime(2024, 1, 1), i, 1, "en", source, "x") for source in ("web", None, "iPad")])
        stream_trending.run_to_end(counts.start_totals_stream(
            arrival_stream(spark, f"{base}/in/*", glob="*.parquet"), f"{base}/job", counts.PLATFORM_LANG, counts.platform_language_partial,
            stream_trending.DRAIN))
    table = counts.totals_table(spark, f"{base}/job", counts.PLATFORM_LANG)
    assert {r.platform: r.n for r in table.read().collect()} == {"web": 5, None: 5, "ios": 5}


def test_half_day_text_is_replaced_by_late_rows_and_read_as_lines(spark):
    base = tempfile.mkdtemp(prefix="half-day-text-")
    files = [
        [(0, datetime(2024, 1, 1, 6, 0), "#Ab #ab #ab"), (1, datetime(2024, 1, 1, 5, 59), "#x,y #7 #")],
        [(2, datetime(2024, 1, 1, 19, 0), "#late")],
        [(3, datetime(2024, 1, 1, 17, 0), "#Ab #a\n(#aaa,9) #Zé")],
    ]
    for i, rows in enumerate(files):
        write_delivery(spark, f"{base}/in", i, arrivals(rows))
        stream_trending.run_to_end(half_days.start_half_day_publishing(
            arrival_stream(spark, f"{base}/in/*", glob="*.parquet"), f"{base}/job", stream_trending.DRAIN))
    lines = {(r.snapshot_name, r.value) for r in half_days.read_half_days(spark, f"{base}/job").collect()}
    assert lines == {
        ("2024-01-01-morning", "(#x,y,1)"), ("2024-01-01-morning", "(#7,1)"), ("2024-01-01-morning", "(#,1)"),
        ("2024-01-01-evening", "(#Ab,2)"), ("2024-01-01-evening", "(#ab,2)"), ("2024-01-01-evening", "(#a"),
        ("2024-01-01-evening", "(#aaa,9),1)"), ("2024-01-01-evening", "(#Zé,1)"), ("2024-01-02-morning", "(#late,1)")}


def test_published_text_leaderboard_equals_a_plain_count(spark):
    folder, found = data_folder("odd"), {}
    for row in tables.post_arrivals(spark, folder).collect():
        end = row.ts - timedelta(hours=6)
        end = end.replace(hour=end.hour // 12 * 12, minute=0, second=0, microsecond=0) + timedelta(hours=18)
        label = f"{end:%Y-%m-%d}-{'evening' if end.hour > 12 else 'morning'}"
        found.setdefault(label, Counter()).update(t for t in (row.text or "").split(" ") if t.startswith("#"))
    expected = {}
    for label, tokens in found.items():
        if tokens:
            expected |= {(label, letter): (0, []) for letter in string.ascii_uppercase}
        for line in re.split("\r\n|\r|\n", "\n".join(f"({token},{n})" for token, n in tokens.items())):
            parts = re.fullmatch(r"\(#(.*),([+-]?[0-9]+)\)", line)
            if parts and re.match("[A-Za-z]", parts[1]):
                key, n = (label, parts[1][0].upper()), int(parts[2])
                hits, tags = expected[key]
                if n >= max(hits, 1):
                    expected[key] = (n, sorted([*(tags if n == hits else []), parts[1]]))
    got = half_days.published_text_leaderboard(spark, folder).collect()
    assert {(r.snapshot_label, r.letter): (r.hits, r.tags) for r in got} == expected


def arrivals_in_parts(spark):
    """A folder whose ``post_arrivals`` table is itself a folder of several part files."""
    base = tempfile.mkdtemp(prefix="parts-")
    rows = [row for rows in DELIVERIES for row in arrivals(rows)]
    spark.createDataFrame(rows, POST_ARRIVALS).repartition(3, "seq").write.parquet(f"{base}/post_arrivals.parquet")
    return base


def test_ingest_reads_a_table_of_part_files(spark):
    landed = ingest.arrival_stream_ingest(spark, arrivals_in_parts(spark)).collect()
    assert sorted((r.seq, r.ts, r.text) for r in landed) == sorted(row for rows in DELIVERIES for row in rows)


def test_running_totals_read_a_table_of_part_files(spark):
    assert [r.n for r in counts.stream_platform_counts(spark, arrivals_in_parts(spark)).collect()] == [6]


def test_snapshot_is_published_from_a_table_of_part_files(spark):
    lines = stream_trending.latest_snapshot_publish(spark, arrivals_in_parts(spark)).collect()
    assert [(r.line_no, r.line) for r in lines] == [(1, "(#c,1)")]


def test_half_days_are_published_from_a_table_of_part_files(spark):
    boards = half_days.published_text_leaderboard(spark, arrivals_in_parts(spark)).collect()
    assert len(boards) == 2 * 26
    assert {(r.snapshot_label, r.letter): (r.hits, r.tags) for r in boards if r.hits} == {
        ("2024-01-01-morning", "A"): (2, ["a"]), ("2024-01-01-morning", "B"): (3, ["b"]),
        ("2024-01-01-morning", "L"): (1, ["late"]), ("2024-01-01-evening", "C"): (1, ["c"])}


def test_refresh_leaderboards_read_a_table_of_part_files(spark):
    boards = stream_trending.stream_refresh_leaderboards(spark, arrivals_in_parts(spark)).collect()
    assert len(boards) == 26 and {r.refresh_end for r in boards} == {datetime(2024, 1, 1, 12, 30)}
    assert {r.letter: (r.hits, r.tags) for r in boards if r.hits} == {"C": (1, ["c"])}


def no_arrivals():
    """A folder whose ``post_arrivals`` table has no files yet."""
    base = tempfile.mkdtemp(prefix="none-")
    os.mkdir(f"{base}/post_arrivals.parquet")
    return base


def test_snapshot_is_empty_before_the_first_arrival(spark):
    root = tempfile.mkdtemp(prefix="snapshot-")
    assert stream_trending.latest_snapshot_publish(spark, no_arrivals(), root).collect() == []
    assert [spark.read.text(f"{root}/snapshot/{name}").count() for name in ("primary", "local")] == [0, 0]


def test_snapshot_is_published_from_part_files_in_folders_by_date(spark):
    base = tempfile.mkdtemp(prefix="dated-")
    rows = spark.createDataFrame([row for rows in DELIVERIES for row in arrivals(rows)], POST_ARRIVALS)
    rows.withColumn("day", F.to_date("ts")).write.partitionBy("day").parquet(f"{base}/post_arrivals.parquet")
    lines = stream_trending.latest_snapshot_publish(spark, base).collect()
    assert [(r.line_no, r.line) for r in lines] == [(1, "(#c,1)")]


def test_posts_without_tags_give_no_half_day_leaderboards(spark):
    base = tempfile.mkdtemp(prefix="plain-")
    spark.createDataFrame(arrivals([(0, datetime(2024, 1, 1), "no tags")]), POST_ARRIVALS).write.parquet(f"{base}/post_arrivals.parquet")
    assert half_days.published_text_leaderboard(spark, base).collect() == []
    assert half_days.published_text_leaderboard(spark, no_arrivals()).collect() == []


def test_there_are_no_refresh_leaderboards_before_the_first_arrival(spark):
    assert stream_trending.stream_refresh_leaderboards(spark, no_arrivals()).collect() == []
