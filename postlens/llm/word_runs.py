"""Stretches of text that repeat one period of words over and over, and texts without those repetitions.

For each period, word pairs that far apart are compared on a grid wide enough to
meet every run of at least three periods.  From each equal pair the run is
extended both ways by longest common extensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.common_prefix import CommonPrefixes

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Words whose texts are searched together; a longer text makes a block of its own.
BLOCK_WORDS = 1 << 17
#: Equal pairs extended at once.
MOST_PAIRS = 1 << 20

RUNS = "array<struct<start: long, length: long, period: long>>"


def equal_pairs(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(position, period) of equal words on each period's grid, at most about ``MOST_PAIRS`` at a time.

    A run of period p has at least max(2 p, LEAST_WORDS - p) successive words
    that equal the word p later, so a grid of that width meets it.
    """
    places, periods, size = [], [], 0
    for period in range(1, longest // LEAST_PERIODS + 1):
        width = max((LEAST_PERIODS - 1) * period, LEAST_WORDS - period)
        found = np.flatnonzero(words[:-period:width] == words[period::width]) * width
        if len(found):
            places.append(found)
            periods.append(np.full(len(found), period))
            size += len(found)
        if size >= MOST_PAIRS:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, size = [], [], 0
    if size:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """For each text, given as word numbers from 0, the rows (start, length, period) of its runs by start, then period.

    A run keeps its smallest period q over at least 24 words and 3 q, and no
    neighbouring word continues it.
    """
    sizes = np.array([len(text) for text in texts])
    starts = np.concatenate(([0], np.cumsum(sizes + 1)))
    words = np.empty(starts[-1], np.int64)
    for i, text in enumerate(texts):
        words[starts[i]:starts[i + 1] - 1] = text
    most = int(words[np.setdiff1d(np.arange(len(words)), starts[1:] - 1)].max(initial=0))
    words[starts[1:] - 1] = most + 1 + np.arange(len(texts))  # what parts two texts occurs once
    text_of = np.repeat(np.arange(len(texts)), sizes + 1)
    ahead, behind = CommonPrefixes(words, text_of), CommonPrefixes(words[::-1], text_of[::-1])
    found = [np.empty((0, 3), np.int64)]
    for at, period in equal_pairs(words, int(sizes.max(initial=0))):
        same = text_of[at] == text_of[at + period]
        at, period = at[same], period[same]
        after = ahead.query(at, at + period)
        before = behind.query(len(words) - at, len(words) - at - period)
        length = before + after + period
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.unique(np.stack((at - before, length, period), 1)[long], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # the same stretch also keeps the multiples of its smallest period
    runs = runs[np.concatenate(([True], (runs[1:, :2] != runs[:-1, :2]).any(1)))[:len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    cuts = np.searchsorted(runs[:, 0], starts)
    return [runs[a:b] - [start, 0, 0] for a, b, start in zip(cuts, cuts[1:], starts)]


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by one space, without those after the first period of a run."""
    if len(runs):
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
    return b" ".join(words)


def _blocks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of the texts, some texts at a time."""
    block, size = [], 0
    for text in texts:
        words = (text.as_py() or "").encode().split()  # bytes split at ASCII white space alone
        if block and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append(words)
        size += len(words)
    if block:
        yield block


def word_runs(text: Column) -> Column:
    """A struct of ``n_words``, ``runs`` and ``collapsed_text`` for a text.

    Words stand between white space (U+0020, U+0009 to U+000D) and count from
    0.  A null, empty or blank text has no words, no runs and an empty
    collapsed text.
    """
    @F.arrow_udf(f"struct<n_words: long, runs: {RUNS}, collapsed_text: string>")
    def search(texts: pa.Array) -> pa.Array:
        sizes, runs, left = [], [], []
        for block in _blocks(texts):
            numbers: dict[bytes, int] = {}
            next_number = count()
            coded = [np.fromiter(map(numbers.setdefault, words, next_number), np.int64, len(words)) for words in block]
            for words, found in zip(block, find_runs(coded)):
                sizes.append(len(words))
                runs.append(found)
                left.append(collapsed(words, found).decode())
        offsets = np.concatenate(([0], np.cumsum([len(found) for found in runs]))).astype(np.int32)
        rows = np.concatenate([*runs, np.empty((0, 3), np.int64)])
        entries = pa.StructArray.from_arrays([pa.array(column) for column in rows.T], ["start", "length", "period"])
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), entries), pa.array(left, pa.string())],
            ["n_words", "runs", "collapsed_text"])

    return search(text)


def with_word_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``n_words``, ``runs`` and ``collapsed_text``, which replace columns of those names.

    Each row stands for itself, so repeated rows agree and an empty table gives
    no rows.
    """
    names = ("n_words", "runs", "collapsed_text")
    kept = [F.col(f"`{name}`") for name in docs.columns if name.lower() not in names]
    found = docs.select(*kept, word_runs(F.col(text_col)).alias("_found_runs"))
    return found.withColumns({name: F.col(f"_found_runs.{name}") for name in names}).drop("_found_runs")


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, the one with the most repetitions, and digests of runs and collapsed text.

    ``docs`` has doc_id and text.  Of runs with equally many repetitions the
    first counts, then the one with the smaller period.
    """
    ahead = lambda a, b: b["length"] * a["period"] - a["length"] * b["period"]  # exact, unlike a quotient
    order = lambda a, b: F.signum(F.coalesce(
        F.nullif(ahead(a, b), F.lit(0)), F.nullif(a["start"] - b["start"], F.lit(0)), a["period"] - b["period"])).cast("int")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.get(F.array_sort("runs", order), F.lit(0))
    return with_word_runs(docs.select("doc_id", "text")).select("doc_id", "runs", "collapsed_text", best.alias("best")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed_text").cast("binary"), 256).alias("collapsed_sha256"))
