"""Global ordering without a single-task window: distributed row numbers and prefix maxima.

Both use a two-level scan.  Rows are range-partitioned (so partition order is
the global order), each partition is numbered or scanned locally, and a table
with one row per partition carries the offsets between partitions.  That table
is bounded by the number of partitions, which is what makes broadcasting it safe.

The partition borders come from a sample, and two reads of one plan may sample
differently.  So the numbered partitions are checkpointed, and both levels read
that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import shared_dir


def _range_partitioned(df: DataFrame, order_cols, partitions: int | None):
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(df.sparkSession)
    return (df.repartitionByRange(n, *order_cols)
            .withColumn("_pid", F.spark_partition_id())
            .checkpoint())


def global_row_number(df: DataFrame, order_cols, name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... in the order of ``order_cols`` (which must be a total order)."""
    parts = _range_partitioned(df, order_cols, partitions)
    local = parts.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order_cols)))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_pid", (F.sum("_size").over(Window.orderBy("_pid")) - F.col("_size")).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_pid", "_local", "_offset"))


def row_number_within(df: DataFrame, group_cols, order_cols, name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group in the order of ``order_cols`` (a total order in the group).

    A large group is spread over several tasks.  Only groups that go on from an
    earlier partition need an offset, at most one per partition.
    """
    parts = _range_partitioned(df, [*group_cols, *order_cols], partitions)
    local = parts.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", *group_cols).orderBy(*order_cols)))
    sizes = parts.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", *group_cols, F.sum("_size").over(before).alias("_offset")).where("_offset > 0")
    return (local.join(F.broadcast(offsets), ["_pid", *group_cols], "left")
            .withColumn(name, (F.coalesce("_offset", F.lit(0)) + F.col("_local")).cast("int"))
            .drop("_pid", "_local", "_offset"))


def prefix_max_before(df: DataFrame, order_col: str, value_col: str, name: str,
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` = max of ``value_col`` over all rows with a smaller ``order_col`` (null for the first).

    ``order_col`` must be unique.  Each partition computes its running maximum
    locally; the maxima of all earlier partitions come from the per-partition table.
    """
    parts = _range_partitioned(df, [order_col], partitions)
    w_local = Window.partitionBy("_pid").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = parts.withColumn("_local_max", F.max(value_col).over(w_local))
    part_max = local.groupBy("_pid").agg(F.max(value_col).alias("_part_max"))
    carried = part_max.select(
        "_pid", F.max("_part_max").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"))
    joined = local.join(F.broadcast(carried), "_pid")
    return (joined.withColumn(name, F.greatest(F.col("_local_max"), F.col("_carry")))
            .drop("_pid", "_local_max", "_carry"))
