"""Approximate aggregates that stay cheap at scale: HLL distinct counts and heavy hitters."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.timekeys import PANE_US

HLL_LG_K = 14   # 2^14 registers: about 0.8% relative standard error


def window_distinct_estimates(token_df: DataFrame, ts_col: str = "ts", window_panes: int = 72,
                              pane_us: int = PANE_US) -> DataFrame:
    """``(window_end, n_tags_est)``: distinct tags per sliding window from pane sketches.

    One HLL sketch is built per pane; each window unions the sketches of its
    72 panes, so the raw tokens are never copied into windows.
    """
    micros = F.unix_micros(F.col(ts_col))
    pane = micros - F.pmod(micros, F.lit(pane_us))
    sketches = token_df.groupBy(pane.alias("pane_us")).agg(F.hll_sketch_agg("tag", HLL_LG_K).alias("sk"))
    offsets = F.sequence(F.lit(0).cast("long"), F.lit(window_panes - 1).cast("long"))
    copies = (sketches.select("pane_us", "sk", F.explode(offsets).alias("k"))
              .select((F.col("pane_us") - F.col("k") * F.lit(pane_us)).alias("start_us"), "sk"))
    merged = copies.groupBy("start_us").agg(F.hll_union_agg("sk").alias("sk"))
    return merged.select(
        F.timestamp_micros(F.col("start_us") + F.lit(window_panes * pane_us)).alias("window_end"),
        F.hll_sketch_estimate("sk").cast("long").alias("n_tags_est"))


_SUMMARY = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("est", T.LongType()),
    T.StructField("total", T.LongType()),
])


def _partition_summary(counters: int):
    """Per partition: exact counts reduced to ``counters`` entries, Misra-Gries style.

    Keeping the top ``counters`` tags and subtracting the next-largest count
    under-estimates each tag by at most n_p / (counters + 1), and summaries of
    all partitions add up with the same relative bound.  One extra row carries
    the partition's token total.
    """
    def summarize(batches):
        counts = None
        total = 0
        for pdf in batches:
            vc = pdf["tag"].value_counts()
            total += int(vc.sum())
            counts = vc if counts is None else counts.add(vc, fill_value=0)
        if counts is None or total == 0:
            return
        # Count descending, then tag, with a stable sort: a retried task emits the same summary.
        counts = counts.sort_index(kind="mergesort").sort_values(ascending=False, kind="mergesort")
        cut = int(counts.iloc[counters]) if len(counts) > counters else 0
        kept = counts.iloc[:counters] - cut
        kept = kept[kept > 0]
        yield pd.DataFrame({"tag": kept.index.astype(object), "est": kept.values.astype("int64"),
                            "total": 0})
        yield pd.DataFrame({"tag": [None], "est": [0], "total": [total]})
    return summarize


def heavy_hitters(tags: DataFrame, support: float = 0.01, error: float = 0.005) -> DataFrame:
    """``(tag, n_est)`` for tags holding at least ``support`` of all tokens.

    Every tag with a share >= support is reported, none below support - error,
    and each estimate is within error/2 of the true count (as a share of all
    tokens).  Only a bounded summary per partition is shuffled, not every
    distinct tag.
    """
    counters = int(math.ceil(2.0 / error))
    summaries = tags.select("tag").mapInPandas(_partition_summary(counters), _SUMMARY)
    totals = summaries.groupBy("tag").agg(F.sum("est").alias("est"), F.sum("total").alias("total"))
    grand_total = totals.where(F.col("tag").isNull()).select(F.sum("total")).scalar()
    threshold = (support - error / 2.0) * grand_total
    return (totals.where(F.col("tag").isNotNull() & (F.col("est") >= threshold))
            .select("tag", F.col("est").cast("long").alias("n_est")))
