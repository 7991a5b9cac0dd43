"""Writers: partitioned tables with per-partition replace, text line files, JSON arrays."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, partition_cols, fmt: str = "parquet", owned: str | None = None) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing the partitions it holds.

    ``owned`` is a condition on the partition columns that says which partitions
    this run is about: those that get no rows any more are emptied.  All others
    stay as they are.

    Rows are rebalanced by the partition columns first, so each partition is
    written by few tasks instead of every task writing a small file into every
    partition; adaptive execution splits a skewed partition (a spike hour)
    across several tasks and merges small ones.
    """
    replace_partitions(df.hint("rebalance", *partition_cols), path, partition_cols, fmt, owned)


def replace_partitions(df: DataFrame, path: str, partition_cols, fmt: str, owned: str | None = None, **options) -> None:
    """As ``write_partitioned``, with the rows in the tasks and the order that ``df`` has."""
    held = _partitions(df, path, partition_cols, fmt).where(owned).collect() if owned is not None else []
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**options)
     .partitionBy(*partition_cols).format(fmt).save(path))
    if held:  # a table's partitions are few enough to list
        written = {tuple(row) for row in df.select(*partition_cols).distinct().collect()}
        for row in held:
            if tuple(row) not in written:
                empty_partition(df, path, fmt, **row.asDict())


def _partitions(df: DataFrame, path: str, partition_cols, fmt: str) -> DataFrame:
    """The partitions with rows of the table at ``path``, none if there is no table yet."""
    try:
        return df.sparkSession.read.schema(df.schema).format(fmt).load(path).select(*partition_cols).distinct()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return df.select(*partition_cols).limit(0)


def empty_partition(df: DataFrame, path: str, fmt: str = "parquet", **partition) -> None:
    """Replace one partition of the table at ``path`` by an empty one.

    A dynamic overwrite leaves partitions alone for which it gets no rows, so
    one that a re-run or a purge has emptied needs this.  ``df`` gives the
    columns.
    """
    names = (f"{name}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}" for name, value in partition.items())
    folder = "/".join([path.rstrip("/"), *names])
    df.sparkSession.createDataFrame([], df.drop(*partition).schema).write.mode("overwrite").format(fmt).save(folder)


def write_json_arrays(lines: DataFrame, path: str, value_col: str = "value",
                      shard_cols=(), order_col: str = "line_id", max_elements: int = 10_000,
                      owned: str | None = None) -> None:
    """Write JSON object lines as files that each hold one valid JSON array.

    Lines are grouped into shards of at most ``max_elements`` consecutive
    ``order_col`` values within ``shard_cols``, so no array outgrows a task's
    memory however skewed a minute or hour is.  Each shard becomes one row and
    one file, written ``[`` + elements joined by ``,\\n`` + ``]``; an empty
    shard cannot occur, so no file starts ``[,``.  ``shard_cols`` are the
    folders; those that ``lines`` has rows for are replaced, and others that meet
    ``owned`` are emptied.
    """
    shard = F.floor(F.col(order_col) / F.lit(max_elements)).cast("long")
    keys = [*shard_cols, "shard"]
    arrays = (lines.withColumn("shard", shard)
              .groupBy(*keys)
              .agg(F.array_join(F.array_sort(F.collect_list(F.struct(F.col(order_col), F.col(value_col))))
                                .getField(value_col), ",\n").alias("body"))
              .select(*shard_cols, F.concat(F.lit("["), F.col("body"), F.lit("]")).alias("value")))
    replace_partitions(arrays, path, shard_cols, "text", owned, maxRecordsPerFile=1)


def read_json_arrays(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read files that each hold one JSON array, one row per element, with an explicit schema."""
    return (spark.read.schema(schema)
            .option("multiLine", True)
            .option("mode", "FAILFAST")
            .option("recursiveFileLookup", True)
            .json(path))
