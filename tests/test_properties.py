"""Queries without exact SQL, checked against brute force in Python, error bounds or round trips."""

from __future__ import annotations

import glob
import json
import math
import re
import tempfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import data_folder, duck
from postlens.functions import capture
from postlens.functions.leaderboard_text import LETTERS
from postlens.operators import authors
from postlens.operators.cooccurrence import connected_components
from postlens.operators.ordering import global_row_number, prefix_max_before
from postlens.plans import archive, posts, reports, snapshots, trending
from postlens.sinks.files import read_json_arrays
from postlens.sources import tables

SMALL = "sf0.001"


def arrival_tokens_py(folder):
    rows = duck(folder).execute("SELECT seq, ts, text FROM post_arrivals").fetchall()
    out = []
    for seq, ts, text in rows:
        if text is None:
            continue
        ts = ts.replace(tzinfo=None)
        out.extend((seq, ts, piece) for piece in text.split(" ") if piece.startswith("#"))
    return out


def pane_of(ts):
    return ts.replace(minute=ts.minute - ts.minute % 10, second=0, microsecond=0)


def leaders(counts):
    """{letter: (hits, sorted tags)} from an iterable of (tag, n) entries."""
    best = {}
    for tag, n in counts:
        if not tag or not re.match(r"[A-Za-z]", tag[0]):
            continue
        letter = tag[0].upper()
        hits, tags = best.get(letter, (0, []))
        if n > hits:
            best[letter] = (n, [tag])
        elif n == hits:
            tags.append(tag)
    return {c: (best.get(c, (0, []))[0], sorted(best.get(c, (0, []))[1])) for c in LETTERS}


def test_approx_distinct_tags_within_bound(spark):
    folder = data_folder("sf0.01")
    exact = {r.window_end: r.n_tags for r in trending.distinct_tags_per_window(spark, folder).collect()}
    est = {r.window_end: r.n_tags_est for r in trending.approx_distinct_tags_per_window(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[w] - exact[w]) <= 0.05 * exact[w] for w in exact)


def test_heavy_hitters_bounds(spark):
    folder = data_folder("sf0.01")
    counts = Counter(t for _, _, t in arrival_tokens_py(folder))
    total = sum(counts.values())
    got = {r.tag: r.n_est for r in trending.approx_heavy_hitter_tags(spark, folder).collect()}
    assert all(tag in got for tag, c in counts.items() if c >= 0.01 * total)
    assert all(counts[tag] >= 0.005 * total for tag in got)
    assert all(abs(got[tag] - counts[tag]) <= 0.005 * total for tag in got)


def test_approx_distinct_authors_within_bound(spark):
    folder = data_folder("sf0.01")
    exact = {(r[0], r[1]): r[2] for r in duck(folder).execute(trending.APPROX_DISTINCT_AUTHORS_EXACT_SQL).fetchall()}
    got = {(r.platform, r.lang): r.n_authors_est
           for r in trending.approx_distinct_authors_by_platform(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_text_length_quantiles_rank_bounds(spark):
    folder = data_folder("sf0.01")
    lengths = defaultdict(list)
    for lang, text in duck(folder).execute(
            "SELECT lang, text FROM posts WHERE text IS NOT NULL AND lang IS NOT NULL").fetchall():
        lengths[lang].append(len(text))
    got = posts.approx_text_length_quantiles(spark, folder).collect()
    assert {r.lang for r in got} == set(lengths)
    for r in got:
        values = np.array(lengths[r.lang])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            assert (values <= v).sum() >= (q - 0.01) * n
            assert (values < v).sum() <= (q + 0.01) * n


@pytest.mark.parametrize("scale", [SMALL, "odd"])
def test_cooccurrence_components_match_union_find(spark, scale):
    folder = data_folder(scale)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for (tags,) in duck(folder).execute(
            "SELECT list_transform(entities.hashtags, lambda h: h.text) FROM posts "
            "WHERE entities.hashtags IS NOT NULL").fetchall():
        present = sorted({t for t in tags if t is not None})
        for t in present:
            parent.setdefault(t, t)
        for t in present[1:]:
            a, b = find(present[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for t in parent:
        groups[find(t)].append(t)
    expected = {t: (min(g), len(g)) for g in groups.values() for t in g}
    got = {r.tag: (r.component, r.size) for r in posts.hashtag_cooccurrence_components(spark, folder).collect()}
    assert got == expected


def test_components_of_a_long_chain_converge(spark):
    # A path 0 - 1 - ... - 63 written in a scrambled order, plus an isolated node and a separate pair.
    order = [(i * 37) % 63 for i in range(63)]
    edges = [(f"n{i:02d}", f"n{i + 1:02d}") for i in order] + [("x1", "x2")]
    nodes = [f"n{i:02d}" for i in range(64)] + ["alone", "x1", "x2"]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "a string, b string")).collect()}
    assert got == {**{f"n{i:02d}": "n00" for i in range(64)}, "alone": "alone", "x1": "x1", "x2": "x1"}
    with pytest.raises(RuntimeError):
        connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                             spark.createDataFrame(edges, "a string, b string"), max_rounds=1)


def test_language_identifier_held_out_accuracy(spark):
    folder = data_folder("sf0.01")
    model, score, targets = posts.language_identifier_model(tables.posts(spark, folder))
    assert score >= 0.95
    predicted = posts.language_identifier(spark, folder).collect()
    ids = [r.post_id for r in predicted]
    assert len(ids) == len(set(ids)) == targets.count()
    assert {r.predicted for r in predicted} <= {"en", "es", "pt", "fr", "ja", "ar", "ru", "tr"}


def py_kind(value):
    try:
        obj = json.loads(value)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    if "delete" in obj:
        return "delete"
    if "limit" in obj:
        return "limit"
    if obj.get("id") is not None and obj.get("text") is not None:
        return "post"
    return "other"


@pytest.mark.parametrize("scale", [SMALL, "odd"])
def test_line_quarantine_matches_python_json(spark, scale):
    folder = data_folder(scale)
    rows = duck(folder).execute("SELECT line_id, file_path, value FROM archive_lines").fetchall()
    seen, expected = set(), {}
    for line_id, path, value in sorted(rows):
        expected[line_id] = (py_kind(value), (path, value) in seen)
        seen.add((path, value))
    got = {r.line_id: (r.kind, r.is_repeat) for r in archive.archive_line_quarantine(spark, folder).collect()}
    assert got == expected


def kept_objects(folder):
    out = []
    for line_id, value in duck(folder).execute("SELECT line_id, value FROM archive_lines").fetchall():
        if len(value) < 8 or value[2:8] == "delete":
            continue
        try:
            obj = json.loads(value)
        except ValueError:
            continue
        if isinstance(obj, dict):
            out.append((line_id, obj))
    return out


def int_or_none(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def str_or_none(v):
    return v if isinstance(v, str) else None


@pytest.mark.parametrize("scale", [SMALL, "odd"])
def test_typed_parse_matches_python_json(spark, scale):
    folder = data_folder(scale)
    expected = {}
    for line_id, obj in kept_objects(folder):
        entities = obj.get("entities") if isinstance(obj.get("entities"), dict) else None
        tags = entities.get("hashtags") if entities else None
        tags = None if tags is None else [t.get("text") if isinstance(t, dict) else None for t in tags]
        user = obj.get("user") if isinstance(obj.get("user"), dict) else {}
        expected[line_id] = (str_or_none(obj.get("source")), str_or_none(obj.get("text")),
                             user.get("verified"), tags, str_or_none(obj.get("lang")))
    got = {r.line_id: (r.source, r.text, r.verified, r.hashtags, r.lang)
           for r in archive.typed_post_parse(spark, folder).collect()}
    assert got == expected


def test_json_array_round_trip(spark):
    folder = data_folder(SMALL)
    out = tempfile.mkdtemp(prefix="arrays-")
    back = archive.json_array_roundtrip(spark, folder, export_path=out)
    expected = Counter((int_or_none(o.get("id")), str_or_none(o.get("text")), str_or_none(o.get("source")),
                        str_or_none(o.get("lang"))) for _, o in kept_objects(folder))
    assert Counter((r.id, r.text, r.source, r.lang) for r in back.collect()) == expected
    files = [f for f in glob.glob(f"{out}/**/part-*", recursive=True) if not f.endswith(".crc")]
    assert files
    for name in files:
        with open(name, encoding="utf-8") as handle:
            body = handle.read()
        assert not body.startswith("[,")
        assert isinstance(json.loads(body), list)


def test_delete_notice_purge_brute_force(spark):
    folder = data_folder(SMALL)
    rows = duck(folder).execute("SELECT line_id, file_path, value FROM archive_lines").fetchall()
    deleted, posts_ = set(), []
    for line_id, path, value in rows:
        try:
            obj = json.loads(value)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        note = obj.get("delete")
        if isinstance(note, dict) and isinstance(note.get("status"), dict) and \
                int_or_none(note["status"].get("id")) is not None:
            deleted.add(note["status"]["id"])
        if "delete" not in obj and int_or_none(obj.get("id")) is not None:
            posts_.append((line_id, obj["id"], path))
    expected = sorted(p for p in posts_ if p[1] not in deleted)
    got = sorted((r.line_id, r.id, r.file_path) for r in archive.delete_notice_purge(spark, folder).collect())
    assert got == expected


def py_reason(value):
    if len(value) < 5:
        return "short"
    if not value.startswith("(#"):
        return "no_prefix"
    if "," not in value:
        return "no_comma"
    if not (value.endswith(")") and value[-2:-1].isdecimal()):
        return "bad_end"
    count = value[value.rindex(",") + 1:-1]
    if not re.fullmatch(r"[+-]?[0-9]+", count) or not -2 ** 63 <= int(count) < 2 ** 63:
        return "bad_count"
    return None


@pytest.mark.parametrize("scale", [SMALL, "sf0.01", "odd"])
def test_snapshot_validation_brute_force(spark, scale):
    folder = data_folder(scale)
    expected = {}
    for line_id, value in duck(folder).execute("SELECT line_id, value FROM snapshot_lines").fetchall():
        reason = py_reason(value)
        tag = value[2:value.rindex(",")] if reason is None else None
        count = int(value[value.rindex(",") + 1:-1]) if reason is None else None
        expected[line_id] = (reason, tag, count)
    got = {r.line_id: (r.reason, r.tag, r["count"]) for r in snapshots.snapshot_line_validation(spark, folder).collect()}
    assert got == expected


def test_late_tolerant_counts_simulation(spark):
    folder = data_folder(SMALL)
    rows = sorted(duck(folder).execute("SELECT seq, ts, text FROM post_arrivals").fetchall())
    delay = timedelta(hours=1)
    counts, newest = Counter(), None
    for _, ts, text in rows:
        ts = ts.replace(tzinfo=None)
        dropped = newest is not None and ts < newest - delay
        newest = ts if newest is None else max(newest, ts)
        if dropped or text is None:
            continue
        pane = pane_of(ts)
        for tag in (p for p in text.split(" ") if p.startswith("#")):
            for k in range(72):
                counts[(pane - timedelta(minutes=10 * k), tag)] += 1
    got = {(r.window_start, r.tag): r.n for r in trending.stream_late_tolerant_counts(spark, folder).collect()}
    assert got == dict(counts)


def test_late_tolerant_counts_equal_sliding_with_large_allowance(spark):
    folder = data_folder(SMALL)
    wide = trending.stream_late_tolerant_counts(spark, folder, allowed_delay_minutes=10 ** 6)
    assert wide.exceptAll(trending.sliding_hashtag_counts(spark, folder)).count() == 0
    assert trending.sliding_hashtag_counts(spark, folder).exceptAll(wide).count() == 0


def test_leaderboard_history_brute_force(spark):
    folder = data_folder(SMALL)
    by_label = defaultdict(Counter)
    for _, ts, tag in arrival_tokens_py(folder):
        end = ts - timedelta(hours=6)
        end = end.replace(hour=end.hour - end.hour % 12, minute=0, second=0, microsecond=0) + timedelta(hours=18)
        label = end.strftime("%Y-%m-%d") + ("-morning" if end.hour <= 12 else "-evening")
        by_label[label][tag[1:]] += 1
    got = defaultdict(dict)
    for r in trending.leaderboard_history(spark, folder).collect():
        got[r.snapshot_label][r.letter] = (r.hits, r.tags)
    assert set(got) == set(by_label)
    for label, counts in by_label.items():
        assert got[label] == leaders(counts.items())


def test_leaderboard_refresh_brute_force(spark):
    folder = data_folder(SMALL)
    toks = arrival_tokens_py(folder)
    panes = sorted({pane_of(ts) for _, ts, _ in toks})
    end, last = panes[0] + timedelta(minutes=10), panes[-1] + timedelta(minutes=10)
    got = defaultdict(dict)
    for r in trending.stream_leaderboard_refresh(spark, folder).collect():
        got[r.refresh_end][r.letter] = (r.hits, r.tags)
    ends = []
    while end <= last:
        ends.append(end)
        end += timedelta(minutes=10)
    assert sorted(got) == ends
    for e in ends[::7]:
        counts = Counter(t[1:] for _, ts, t in toks if e - timedelta(hours=12) <= ts < e)
        assert got[e] == leaders(counts.items())


def test_stream_letter_leaderboard_on_odd_rows(spark):
    folder = data_folder("odd")
    counts = Counter(t[1:] for _, _, t in arrival_tokens_py(folder))
    got = {r.letter: (r.hits, r.tags) for r in trending.stream_letter_leaderboard(spark, folder).collect()}
    assert got == leaders(counts.items())


def test_bot_flags_pick_the_promotional_account(spark):
    for scale in ("sf0.001", "sf0.01"):
        flagged = trending.bot_like_author_flags(spark, data_folder(scale)).where("is_bot_like").collect()
        assert [r.user_id for r in flagged] == [1200345678]


def test_trend_forecast_matches_least_squares(spark):
    folder = data_folder(SMALL)
    toks = arrival_tokens_py(folder)
    end = max(pane_of(ts) for _, ts, _ in toks) + timedelta(minutes=10)
    start = end - timedelta(hours=24)
    series = defaultdict(lambda: np.zeros(144))
    for _, ts, tag in toks:
        if start <= ts < end:
            series[tag][int((pane_of(ts) - start) / timedelta(minutes=10))] += 1
    got = {r.tag: (r.n_current, r.trend_per_pane, r.n_forecast)
           for r in trending.hashtag_trend_forecast(spark, folder).collect()}
    expected_tags = {t for t, y in series.items() if y[72:].sum() > 0}
    assert set(got) == expected_tags
    x = np.arange(144)
    for tag in expected_tags:
        b, a = np.polyfit(x, series[tag], 1)
        forecast = max(0.0, float(sum(a + b * xi for xi in range(144, 216))))
        n_current, slope, n_forecast = got[tag]
        assert n_current == series[tag][72:].sum()
        assert math.isclose(slope, b, abs_tol=1e-9)
        assert math.isclose(n_forecast, forecast, rel_tol=1e-6, abs_tol=1e-6)


def test_hashtag_case_variants_brute_force(spark):
    folder = data_folder(SMALL)
    groups, totals = defaultdict(set), Counter()
    for (tags,) in duck(folder).execute("SELECT list_transform(entities.hashtags, lambda h: h.text) FROM posts "
                                        "WHERE entities.hashtags IS NOT NULL").fetchall():
        for t in tags:
            if t is not None:
                groups[t.lower()].add(t)
                totals[t.lower()] += 1
    expected = {f: (totals[f], sorted(s)) for f, s in groups.items() if len(s) >= 2}
    got = {r.folded: (r.n, r.spellings) for r in posts.hashtag_case_variants(spark, folder).collect()}
    assert got == expected


def test_count_report_files_hold_the_lines(spark):
    folder = data_folder(SMALL)
    out = tempfile.mkdtemp(prefix="count-reports-")
    lines = reports.count_report_files(spark, folder, out_root=out).collect()
    on_disk = Counter()
    for name in glob.glob(f"{out}/report=*/part-*"):
        if name.endswith(".crc"):
            continue
        report = re.search(r"/report=([a-z]+)/part-", name).group(1)
        with open(name, encoding="utf-8") as handle:
            on_disk.update((report, line) for line in handle.read().split("\n") if line)
    assert sorted(on_disk) == sorted({(r.report, r.line) for r in lines})
    assert {r.report for r in lines} == {"source", "text", "verified", "hashtag", "lang"}


def test_compaction_rerun_replaces_the_hour(spark):
    folder = data_folder(SMALL)
    table = tempfile.mkdtemp(prefix="compacted-")
    first = archive.archive_hour_compaction(spark, folder, "2024-03-01", 0, table_path=table).count()
    again = archive.archive_hour_compaction(spark, folder, "2024-03-01", 0, table_path=table).count()
    other = archive.archive_hour_compaction(spark, folder, "2024-03-01", 1, table_path=table).count()
    assert first == again > 0 and other > 0
    assert archive.read_compacted(spark, table).count() == first + other


def archive_copy(spark, lines):
    """A folder with ``lines`` as its archive."""
    folder = tempfile.mkdtemp(prefix="archive-")
    lines.write.parquet(f"{folder}/archive_lines.parquet")
    return folder


def test_reruns_leave_nothing_of_hours_that_became_empty(spark):
    """The same jobs run again on an archive in which two hours have lost their posts."""
    full, base = data_folder(SMALL), tempfile.mkdtemp(prefix="reruns-")
    lines = tables.archive_lines(spark, full)
    emptied = F.col("file_path").rlike("archive_2024_03_01/03/01/(00|07)/")
    less = archive_copy(spark, lines.where(~emptied))
    jobs = {
        "hour": lambda folder: archive.archive_hour_compaction(spark, folder, "2024-03-01", 0, f"{base}/hour", f"{base}/hour-arrays"),
        "day": lambda folder: archive.archive_day_sample_compaction(spark, folder, "2024-03-01", 1, f"{base}/day", f"{base}/day-arrays"),
        "full": lambda folder: archive.archive_full_compaction(spark, folder, f"{base}/full"),
        "reports": lambda folder: archive.hourly_report_history(spark, folder, f"{base}/reports"),
        "purge": lambda folder: archive.delete_notice_purge(spark, folder, f"{base}/purge"),
    }
    fresh = {"hour": 0, "day": archive.archive_day_sample_compaction(spark, less).count(), "full": archive.archive_full_compaction(spark, less).count(),
             "reports": archive.hourly_report_history(spark, less).count(), "purge": archive.delete_notice_purge(spark, less).count()}
    for name, job in jobs.items():
        assert job(full).count() > fresh[name]
        assert job(less).count() == fresh[name], name
    assert read_json_arrays(spark, f"{base}/hour-arrays", "id long").count() == 0
    exported = read_json_arrays(spark, f"{base}/day-arrays", "id long").count()
    day = archive.read_compacted(spark, f"{base}/day")
    assert exported == day.where(capture.is_object(F.col("value"))).count() > 0
    only = archive.hourly_report_history(spark, less, f"{base}/reports", dates=["2024-03-01"], hours=[3])
    assert only.count() == fresh["reports"]


def test_a_snapshot_label_without_tokens_any_more_goes(spark):
    full, table = data_folder(SMALL), tempfile.mkdtemp(prefix="labels-")
    label = trending.half_day_snapshot_history(spark, full, table).agg(F.min("snapshot_label")).first()[0]
    start, end = trending.label_range(label)
    less = tempfile.mkdtemp(prefix="arrivals-")
    tables.post_arrivals(spark, full).where((F.col("ts") < start) | (F.col("ts") >= end)).write.parquet(f"{less}/post_arrivals.parquet")
    others = trending.half_day_snapshot_history(spark, full).where(F.col("snapshot_label") != label).count()
    assert trending.half_day_snapshot_history(spark, less, table, labels=[label]).count() == others


def test_folder_reports_take_a_folder_or_one_file(spark):
    root = tempfile.mkdtemp(prefix="array-folder-")
    # Made-up posts; the second file has one of them again.
    first = '[{"source":"iPad","text":"It\'s it\'s","lang":null},\n{"user":{"verified":true},"entities":{"hashtags":[null,{"text":"T"}]}}]'
    for name, text in (("a.json", first), ("b.json", '[{"source":"iPad"}]'), ("c.json", "[]")):
        with open(f"{root}/{name}", "w", encoding="utf-8") as handle:
            handle.write(text)
    one = {("source", "ios"): 1, ("source", "android"): 0, ("source", "web"): 0, ("text", "it's"): 2, ("verified", "true"): 1,
           ("hashtag", None): 1, ("hashtag", "T"): 1}
    for path, ios in ((f"{root}/a.json", 1), (root, 2)):
        out = tempfile.mkdtemp(prefix="folder-reports-")
        counts = {(r.report, r.key): r.n for r in reports.json_folder_reports(spark, path, f"{out}/reports").collect()}
        assert counts == one | {("source", "ios"): ios}
        assert spark.read.text(f"{out}/reports/report=source").where(F.col("value") == f"ios, {ios}").count() == 1


def test_strict_compaction_fails_on_missing_minutes(spark):
    folder = data_folder(SMALL)
    gaps = archive.archive_minute_gaps(spark, folder).where("hour = 0 AND date = DATE'2024-03-01'").count()
    if gaps == 0:
        pytest.skip("hour has every minute")
    with pytest.raises(FileNotFoundError):
        archive.archive_hour_compaction(spark, folder, "2024-03-01", 0, table_path=tempfile.mkdtemp(), strict=True)


def test_cleanup_merge_adds_copies_without_duplicates(spark):
    folder = data_folder(SMALL)
    table = tempfile.mkdtemp(prefix="clean-")
    clean = posts.duplicate_post_cleanup(spark, folder, table_path=table)
    before = {r.post_id: r.n_copies for r in clean.collect()}
    merged = posts.merge_post_batch(spark, table, tables.posts(spark, folder)).collect()
    after = {r.post_id: r.n_copies for r in merged}
    assert len(merged) == len(after) == len(before)
    assert all(after[k] == 2 * v for k, v in before.items())


def test_global_ordering_helpers(spark):
    rows = [(i, (i * 7919) % 101, f"t{i % 13}") for i in range(500)]
    df = spark.createDataFrame(rows, "seq long, v long, tag string")
    ranked = global_row_number(df, [F.col("v").desc(), F.col("seq").asc()], partitions=5).collect()
    expected = {seq: i + 1 for i, (seq, _, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert {r.seq: r["rank"] for r in ranked} == expected
    running, best = {}, None
    for seq, v, _ in rows:
        running[seq] = best
        best = v if best is None else max(best, v)
    got = {r.seq: r.prev for r in prefix_max_before(df, "seq", "v", "prev", partitions=7).collect()}
    assert got == running


def test_prefix_max_is_exact_where_partition_borders_are_sampled(spark):
    n = 300_000
    df = spark.range(0, n, 1, 12).select(
        F.col("id").alias("seq"), F.pmod(F.xxhash64("id"), F.lit(10**9)).alias("v"), F.repeat(F.lit("wide "), 30).alias("text"))
    values = [r.v for r in df.select("v").orderBy("seq").collect()]
    got = prefix_max_before(df, "seq", "v", "prev", partitions=32).select("seq", "prev", F.length("text")).collect()
    assert len(got) == n
    best = [None]
    for v in values[:-1]:
        best.append(v if best[-1] is None else max(best[-1], v))
    assert all(r.prev == best[r.seq] for r in got)


def test_purging_a_whole_hour_leaves_none_of_its_posts(spark):
    table = tempfile.mkdtemp(prefix="purged-")
    before = archive.delete_notice_purge(spark, data_folder(SMALL), table_path=table).count()
    hour = spark.read.parquet(table).where("date = '2024-03-01' and hour = 7")
    named = hour.select("id").distinct().checkpoint()
    gone = spark.read.parquet(table).join(named, "id", "left_semi").count()
    assert gone > 0
    after = archive.purge_partitions(spark, table, named)
    assert after.count() == before - gone
    assert hour.sparkSession.read.parquet(table).where("date = '2024-03-01' and hour = 7").count() == 0


def test_exports_and_published_files_of_other_runs_stay(spark):
    folder, base = data_folder(SMALL), tempfile.mkdtemp(prefix="runs-")
    for hour in (0, 1, 1):
        archive.archive_hour_compaction(spark, folder, "2024-03-01", hour, table_path=f"{base}/table", export_path=f"{base}/arrays")
    exported = read_json_arrays(spark, f"{base}/arrays", "id long").count()
    objects = spark.read.parquet(f"{base}/table").where(capture.is_object(F.col("value"))).count()
    assert exported == objects > 0
    boards = snapshots.leaderboards(tables.snapshot_lines(spark, folder)).checkpoint()
    for day in (1, 2):
        snapshots.publish_leaderboard_files(boards, [f"{base}/files"], datetime(2024, 3, day, tzinfo=timezone.utc))
    assert snapshots.read_leaderboard_files(spark, f"{base}/files").count() == 2 * boards.count()


def test_only_one_whole_object_counts_as_an_object(spark):
    # made up lines
    lines = {'{"id":1,"text":"a"}': True, '{"id":1}{"id":2}': False, '{"id":1},{"id":2}': False, '{"id":1} junk': False,
             '{"id":1}\t ': True, "[1]": False, "": False, "{}": True}
    df = spark.createDataFrame(list(lines.items()), "value string, expected boolean")
    assert df.where(capture.is_object(F.col("value")) != F.col("expected")).collect() == []


def test_the_end_of_a_line_is_checked_without_rewriting_it(spark):
    # made up lines: only blanks, tabs and line ends may follow the object
    lines = [('{"id":1}', True), ('{"id":1}\n', True), ('{"id":1} \r\n\t ', True), ('{"id":1}\u0085', False), ('{"id":1}\n\u2028', False),
             ('{"id":1}\x0b', False), ('{"id":1}]', False), ('{"a":"} "} ', True), ("}", False), (" \n", False), (None, False)]
    df = spark.createDataFrame(lines, "value string, expected boolean")
    assert df.where(capture.is_object(F.col("value")) != F.col("expected")).collect() == []
    plan = df.where(capture.is_object(F.col("value")))._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in plan


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_folder(SMALL)
    base = tables.posts(spark, folder)
    one = posts.word_count_table(base.coalesce(1))
    many = posts.word_count_table(base.repartition(7))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_batch_plans_stay_in_the_jvm_and_prune_columns(spark):
    folder = data_folder(SMALL)
    plan = posts.word_counts(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<text:string>" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    top = posts.top_words(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in top
    hour = archive.archive_minute_scan(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in hour


def test_half_day_label_rerun_replaces_only_that_label(spark):
    folder = data_folder(SMALL)
    table = tempfile.mkdtemp(prefix="half-days-")
    full = {(r.snapshot_label, r.tag): r.n for r in trending.half_day_snapshot_history(spark, folder, table).collect()}
    label = sorted({k[0] for k in full})[1]
    again = trending.half_day_snapshot_history(spark, folder, table, labels=[label]).collect()
    assert {(r.snapshot_label, r.tag): r.n for r in again} == full


def test_language_identifier_predicts_blanked_labels(spark):
    folder = data_folder("sf0.01")
    table = tables.posts(spark, folder)
    held_out = F.pmod(F.col("post_id"), F.lit(5)) == 0
    truth = table.where(held_out & F.col("lang").isin("en", "es", "pt", "fr", "ja", "ar", "ru", "tr")
                        & F.col("text").isNotNull()).select("post_id", F.col("lang").alias("truth")).distinct()
    blanked = table.withColumn("lang", F.when(held_out, F.lit(None)).otherwise(F.col("lang")))
    model, score, targets = posts.language_identifier_model(blanked)
    assert score is None
    scored = model.predict(targets).join(truth, "post_id")
    accuracy = scored.agg(F.avg((F.col("predicted") == F.col("truth")).cast("double"))).first()[0]
    assert accuracy >= 0.95


def test_compacted_reads_prune_partitions(spark):
    folder = data_folder(SMALL)
    table = tempfile.mkdtemp(prefix="pruned-")
    hour = archive.archive_hour_compaction(spark, folder, "2024-03-01", 5, table_path=table)
    plan = hour._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and "(hour#" in plan
    assert hour.count() == hour.where("hour = 5").count()


def test_purge_rewrites_only_affected_partitions(spark):
    folder = data_folder(SMALL)
    table = f"{tempfile.mkdtemp(prefix='post-lines-')}/table"
    lines = tables.archive_lines(spark, folder)
    posts_ = archive.post_lines(lines)
    posts_.write.partitionBy("date", "hour").parquet(table)
    victim = posts_.orderBy("line_id").first()
    before = {p for p in glob.glob(f"{table}/date=*/hour=*/*.parquet")}
    after = archive.purge_partitions(spark, table, spark.createDataFrame([(victim.id,)], "id bigint"))
    assert victim.id not in {r.id for r in after.collect()}
    assert after.count() == posts_.where(F.col("id") != victim.id).count()
    untouched = {p for p in glob.glob(f"{table}/date=*/hour=*/*.parquet")} & before
    hour_dir = f"date={victim.date.isoformat()}/hour={victim.hour}/"
    assert untouched and all(hour_dir not in p for p in untouched)


def test_hourly_history_rerun_replaces_only_that_hour(spark):
    folder = data_folder(SMALL)
    table = tempfile.mkdtemp(prefix="hourly-")
    full = sorted(tuple(r) for r in archive.hourly_report_history(spark, folder, table).collect())
    again = sorted(tuple(r) for r in archive.hourly_report_history(spark, folder, table, dates=["2024-03-01"],
                                                                   hours=[3]).collect())
    assert again == full


def test_trending_without_bots_brute_force(spark):
    folder = data_folder("sf0.01")
    earlier = tables.post_arrivals(spark, folder).where("ts < timestamp '2024-03-02 00:00:00'")
    bots = {r.user_id for r in authors.flag_bot_like(authors.author_activity(earlier)).where("is_bot_like").collect()}
    counts = Counter()
    for user_id, ts, text in duck(folder).execute(
            "SELECT user_id, timezone('UTC', ts), text FROM post_arrivals "
            "WHERE ts >= TIMESTAMPTZ '2024-03-01 12:00:00+00' AND ts < TIMESTAMPTZ '2024-03-02 00:00:00+00'").fetchall():
        if user_id in bots or text is None:
            continue
        counts.update(p for p in text.split(" ") if p.startswith("#"))
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    expected = [(tag, n, i + 1) for i, (tag, n) in enumerate(ranked)]
    got = sorted(((r.tag, r.n, r["rank"]) for r in trending.trending_without_bots(spark, folder).collect()),
                 key=lambda x: x[2])
    assert got == expected


def test_stream_refresh_leaderboards_brute_force(spark):
    from postlens.streaming import trending as stream_trending
    folder = data_folder(SMALL)
    streamed = defaultdict(dict)
    for r in stream_trending.stream_refresh_leaderboards(spark, folder).collect():
        streamed[r.refresh_end][r.letter] = (r.hits, r.tags)
    newest = max(ts.replace(tzinfo=None) for (ts,) in duck(folder).execute("SELECT ts FROM post_arrivals").fetchall())
    end = pane_of(newest) + timedelta(minutes=10)
    assert list(streamed) == [end]
    counts = Counter(t[1:] for _, ts, t in arrival_tokens_py(folder) if end - timedelta(hours=12) <= ts < end)
    assert streamed[end] == leaders(counts.items())


def test_words_are_counted_within_each_text(spark):
    folder = tempfile.mkdtemp(prefix="words-")
    texts = ["b a B's b", "b a B's b", "a", "", "\u00e9 !", None, "x " * 3000 + "y"]
    spark.createDataFrame([(text,) for text in texts], "text string").write.parquet(f"{folder}/posts.parquet")
    found = posts.word_tokens(spark, folder)
    assert sorted((r.text, r.word, r.n) for r in found.collect()) == sorted(
        (text, word, n) for text in set(texts) - {None}
        for word, n in Counter(re.findall("[a-z0-9']+", text.lower())).items())
    # the distinct texts are the only rows that are grouped: no copy of a text is held for each of its words
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1
