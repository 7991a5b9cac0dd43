"""Shards of nearly equal bytes that never split a group of equal texts.

The groups stand in a fixed order (a hash of their text).  The smallest shard
capacity for which a greedy walk over that order needs no more than the wanted
number of shards is found by binary search, and the shards are cut there.

The walk never sees single groups where it doesn't have to: it runs over a
histogram of the hash range, whose size doesn't depend on the table.  Only the
bins in which a cut may fall are split further, until each cut stands between
two groups.  Groups larger than an even share get shards of their own first,
so that the others can still be cut evenly.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce
from itertools import accumulate
from operator import add, or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.tables import documents, number_within, written

ROW_BYTES = 16


class Bin(NamedTuple):
    """All groups whose hash begins with the same ``bits`` bits."""

    first: int
    last: int
    bits: int
    size: int

    @property
    def is_group(self) -> bool:
        return self.first == self.last


def oversized(sizes: list[int], total: int, shards: int) -> int:
    """How many of the descending ``sizes`` exceed an even share of what the ones before leave."""
    alone = 0
    for size in sizes:
        if alone == shards - 1 or size * (shards - alone) <= total:
            break
        total -= size
        alone += 1
    return alone


def whole_cuts(ends: list[int], capacity: int, shards: int) -> list[int] | None:
    """Bins before each cut when shards end between bins; None if ``capacity`` is too small."""
    cuts, done, start = [], 0, 0
    while done < len(ends):
        if len(cuts) == shards:
            return None
        done = bisect_right(ends, start + capacity, lo=done)
        if cuts and done == cuts[-1] or not done:
            return None
        start = ends[done - 1]
        cuts.append(done)
    return cuts[:-1]


def free_cuts(bins: list[Bin], ends: list[int], capacity: int, shards: int) -> list[int] | None:
    """Bytes before each cut when only single groups hold together; None if ``capacity`` is too small."""
    cuts, start = [], 0
    while start < ends[-1]:
        if len(cuts) == shards:
            return None
        at = bisect_right(ends, start + capacity)
        stop = ends[-1] if at == len(ends) else start + capacity
        if at < len(ends) and bins[at].is_group:
            stop = ends[at] - bins[at].size
        if stop <= start:
            return None
        start = stop
        cuts.append(start)
    return cuts[:-1]


def smallest(low: int, high: int, fits) -> int:
    """The smallest capacity in [low, high] that fits; ``high`` is known to."""
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def undecided(bins: list[Bin], shards: int) -> tuple[list[int], list[int]]:
    """The cuts as far as ``bins`` tell, and the bins to be split before they are final."""
    ends = list(accumulate(b.size for b in bins))
    total = ends[-1]
    low = smallest(-(-total // shards), total, lambda c: free_cuts(bins, ends, c, shards) is not None)
    high = smallest(low, total, lambda c: whole_cuts(ends, c, shards) is not None)
    latest = free_cuts(bins, ends, high, shards)
    split: set[int] = set()
    early = 0
    for k in range(shards - 1):
        done = bisect_right(ends, early + low)
        early = ends[done - 1] if done and ends[done - 1] > early else early
        late = latest[k] if k < len(latest) else total
        for i in range(done, min(bisect_right(ends, late), len(bins) - 1) + 1):
            if not bins[i].is_group:
                split.add(i)
    return whole_cuts(ends, high, shards), sorted(split)


def histogram(groups: DataFrame, bits: int) -> list[Bin]:
    """The bins of ``bits`` bits in hash order."""
    rows = (groups.groupBy(F.shiftright("text_key", 64 - bits).alias("bin"))
            .agg(F.min("text_key").alias("first"), F.max("text_key").alias("last"), F.sum("size").alias("size"))
            .collect())
    return sorted(Bin(r["first"], r["last"], bits, r["size"]) for r in rows)


def shard_starts(groups: DataFrame, shards: int, bits: int, more_bits: int) -> list[int]:
    """The hash at which each shard after the first begins."""
    bins = histogram(groups, bits)
    if not bins:
        return []
    cuts, split = undecided(bins, shards)
    while split:
        bits = min(64, bits + more_bits)
        inside = reduce(or_, (
            F.shiftright("text_key", 64 - depth).isin([bins[i].first >> (64 - depth) for i in split if bins[i].bits == depth])
            for depth in sorted({bins[i].bits for i in split})))
        finer = histogram(groups.where(inside), bits)
        coarse = set(split)
        bins = sorted([b for i, b in enumerate(bins) if i not in coarse] + finer)
        cuts, split = undecided(bins, shards)
    return [bins[i].first for i in cuts]


def assign_shards(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text",
                  bits: int = 14, more_bits: int = 6) -> DataFrame:
    """One row per document with its shard and its place there.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text plus a fixed 16 for
    the row), ``text_crc32``, ``text_key`` (the hash that orders the groups),
    ``shard`` from 0 and ``slot`` (gapless from 0 in each shard).  No other
    capacity with whole groups, in this order, gives a smaller largest shard.

    A null text counts as an empty one.  Repeated rows and null ids each keep a
    slot of their own.  With fewer groups than shards, some shards stay empty;
    an empty table gives no rows.  Other columns are ignored.
    ``bits`` and ``more_bits`` set the size of the histogram, not the result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    slim = written(docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key")), "sharding")
    total = slim.agg(F.sum("size")).first()[0] or 0
    largest = (slim.groupBy("text_key").agg(F.sum("size").alias("size"))
               .orderBy(F.desc("size"), "text_key").limit(shards - 1).collect())
    alone = [r["text_key"] for r in largest[:oversized([r["size"] for r in largest], total, shards)]]
    rest = slim.where(~F.col("text_key").isin(alone)) if alone else slim
    starts = shard_starts(rest, shards - len(alone), bits, more_bits)
    shard = reduce(add, ((F.col("text_key") >= start).cast("int") for start in starts), F.lit(len(alone)))
    for number, key in enumerate(alone):
        shard = F.when(F.col("text_key") == key, number).otherwise(shard)
    placed = number_within(slim.withColumn("shard", shard), "shard", ["text_key", "id"], "slot")
    return placed.select(F.col("id").alias(id_col), "size", "text_crc32", "text_key", "shard", "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes; equal texts share a shard."""
    return assign_shards(documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
