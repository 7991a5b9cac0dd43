"""Repeated word runs, hard negatives and web archives against brute force and exact round trips.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import hard_negatives, web_archive, word_runs
from postlens.llm.common_prefix import CommonPrefixes


def runs_by_comparison(words):
    """Every maximal stretch that keeps a period, with the smallest of its periods."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start + period >= max(24, 3 * period):
                found.setdefault((start, i - start + period), period)
            i += 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def with_repetitions(rng, kinds, size):
    words = [rng.randrange(kinds) for _ in range(size)]
    for _ in range(rng.randint(0, 3)):
        piece, at = [rng.randrange(kinds) for _ in range(rng.randint(1, 40))], rng.randint(0, len(words))
        words[at:at] = [piece[i % len(piece)] for i in range(rng.randint(20, 160))]
    return words


def test_common_prefixes_equal_comparison():
    rng = np.random.default_rng(2)
    values = np.tile(rng.integers(0, 3, 170), 4)
    values[400] = 9
    prefixes = CommonPrefixes(np.append(values, 10), np.zeros(len(values) + 1, np.int64))
    a, b = rng.integers(0, len(values), (2, 3000))
    a, b = a[a != b], b[a != b]
    expected = [next((k for k in range(len(values)) if max(i, j) + k >= len(values) or values[i + k] != values[j + k])) for i, j in zip(a, b)]
    assert prefixes.query(a, b).tolist() == expected


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_comparison(seed):
    rng = random.Random(seed)
    texts = [with_repetitions(rng, rng.choice([1, 2, 3, 40]), rng.choice([0, 5, 60, 200])) for _ in range(5)]
    got = [[tuple(row) for row in found.tolist()] for found in word_runs.find_runs([np.array(t, np.int64) for t in texts])]
    assert got == [runs_by_comparison(text) for text in texts]


def test_a_long_text_of_one_word_is_one_run():
    assert word_runs.find_runs([np.zeros(30_000, np.int64)])[0].tolist() == [[0, 30_000, 1]]


def test_run_digests_of_documents(spark):
    rng = random.Random(7)
    texts = [None, "", " \n\t", "la " * 24, "la " * 23, "a b \x1f " * 12,
             *(" ".join(f"é{w}" for w in with_repetitions(rng, 3, 50)) for _ in range(40))]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate([*texts, texts[3]])], "doc_id long, text string, runs string, best int")
    for row in word_runs.run_digests(df.repartition(3)).collect():
        words = ([*texts, texts[3]][row.doc_id] or "").encode().split()
        runs = runs_by_comparison(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(b" ".join(w for i, w in enumerate(words) if i not in dropped)).hexdigest()
    full = word_runs.with_word_runs(df)
    assert set(full.columns) == {"doc_id", "text", "best", "n_words", "runs", "collapsed_text"} and full.count() == len(texts) + 1
    assert word_runs.run_digests(df.limit(0)).count() == 0


def expected_negatives(rows, anchors):
    impacts = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in rows}
    label, found = {i: l for i, _, l in rows}, set()
    for a in anchors:
        order = sorted(((int(impacts[a] @ impacts[i]), i) for i in impacts if i != a), key=lambda r: (-r[0], r[1]))
        for best, positive in [r for r in order if label[r[1]] == label[a]][:5]:
            fits = [r for r in order if label[r[1]] != label[a] and 30 * best <= 100 * r[0] <= 90 * best][:10]
            found |= {(a, positive, rank, i, best, score) for rank, (score, i) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("block_rows", [40, 8192])
def test_hard_negatives_equal_all_scores(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block_rows // 4)
    rng = np.random.default_rng(4)
    rows = [(i, [round(float(x), 2) for x in rng.normal(size=20)], int(rng.integers(0, 3))) for i in range(300)]
    rows += [(300 + i, rows[i][1], rows[i][2]) for i in range(30)]  # equal vectors tie
    odd = [(900, None, 1), (910, [0.5] * 19 + [float("nan")], 1), (920, [0.5] * 19 + [None], 1), (930, [0.5] * 20, None), (None, [0.5] * 20, 1),
           rows[0]]
    df = spark.createDataFrame([(*row, 1, 2) for row in [*rows, *odd]],
                               "vec_id long, embedding array<double>, label int, id int, score int").repartition(3)
    got = hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in got.collect()} == expected_negatives(rows, range(0, 330, 10))
    assert hard_negatives.hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_bounds_leave_few_rows_to_read_in_full():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (1000, 64))
    vectors[:, :8] *= 40  # a few dimensions decide
    at, scores = hard_negatives.Block(vectors).scan(vectors[0], np.arange(1000) > 0, [(-hard_negatives.ANY_SCORE, hard_negatives.ANY_SCORE)], 5)
    assert len(at) < 20 and sorted(scores)[-5:] == sorted(vectors[1:] @ vectors[0])[-5:]


def test_archived_captures_come_back_whole(spark, tmp_path):
    breaks = "a\r\n\r\nWARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:x>\r\n"
    rows = [(4, "u v\r\nX: y", breaks), (3, None, breaks), (5, "n", "é\r\n"), (6, "n", None), (2, "z", ""), (7, "z", "x" * 90_000 + "\r\n\r\n"),
            (8, "r", "twice"), (8, "r", "twice"), (None, "r", "twice")]
    df = spark.createDataFrame([(*row, 0) for row in rows], "page_id long, url string, html string, digest int").repartition(3)
    path = str(tmp_path / "archive")
    web_archive.write_archive(df, path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")  # cuts files within records
    got = web_archive.read_captures(spark, path).collect()
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    first = {"": 2, breaks: 3, "twice": 8}
    expected = []
    for id_, url, html in rows:
        data = (html or "").encode()
        refers = first.get(html or "", id_)
        expected.append((id_ and str(id_), url, None if refers == id_ else str(refers), None if refers != id_ else html or "", len(data),
                         base64.b32encode(hashlib.sha1(data).digest()).decode()))
    assert sorted(((*r.metadata, *r.response[1:]) for r in got), key=repr) == sorted(expected, key=repr)
    web_archive.write_archive(df.limit(0), path + "-empty")
    assert web_archive.read_captures(spark, path + "-empty").count() == 0
