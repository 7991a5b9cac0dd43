"""Helpers that the training-data operators share: written tables and row numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.session import run_dir
from postlens.sources.tables import read_table


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts the lineage: later steps read the files, so neither a lost
    executor nor a second use computes ``df`` again.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def number_within(df: DataFrame, key: str, spread: list[str], name: str) -> DataFrame:
    """Add ``name``: gapless row numbers from 0 within each value of ``key``.

    ``key`` is never null and has few distinct values (shards, lengths), while
    one value may hold most rows.  So each value's rows are dealt by a hash of
    the ``spread`` columns into about sqrt(rows) parts that are numbered apart
    and then shifted by the rows of the parts before.  ``df`` is read three
    times and has to be a written table or cheap to compute.
    """
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    parts = F.ceil(F.sqrt("_rows") / 8)
    dealt = (df.join(F.broadcast(sizes), key)
             .withColumn("_part", F.pmod(F.xxhash64(*spread), parts)).drop("_rows"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_rows"))
              .select(key, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    in_part = Window.partitionBy(key, "_part").orderBy(*spread)
    return (dealt.withColumn("_row", F.row_number().over(in_part) - 1)
            .join(starts, [key, "_part"])
            .withColumn(name, F.col("_start") + F.col("_row"))
            .drop("_part", "_row", "_start"))
