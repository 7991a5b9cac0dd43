"""Exactly-once partial aggregates for streams, written per micro-batch.

Each micro-batch aggregates only its own rows and writes them into the
``batch_id=<id>`` partition of a table with dynamic overwrite.  A batch that
is replayed after a failure rewrites the same partition, so no row is lost or
counted twice, and nothing is held in a state store.  Readers sum the
partials over the batches and dates that they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.sinks.files import write_partitioned


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty Parquet table at ``path`` (so it can be read before the first batch)."""
    spark.createDataFrame([], schema).write.mode("append").parquet(path)


def ensure_text(spark: SparkSession, path: str) -> None:
    """Create an empty text at ``path`` unless there is one (so it can be read before the first batch)."""
    spark.createDataFrame([], "value string").write.mode("ignore").text(path)


def write_batch(partial: DataFrame, batch_id: int, path: str, partition_cols=()) -> None:
    """Write one batch's partial aggregate into its own ``batch_id`` partitions, replacing them.

    ``partition_cols`` (such as a date) come before ``batch_id``, so readers
    can prune by them.
    """
    with_batch = partial.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
    write_partitioned(with_batch, path, [*partition_cols, "batch_id"])


def read_batches(spark: SparkSession, path: str, schema: T.StructType, folders: str = "") -> DataFrame:
    """All partial rows written so far with their ``batch_id``.

    ``folders`` is a pattern of first-level partition folders; others aren't even listed.
    """
    with_batch = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(with_batch).option("basePath", path).parquet(f"{path}/{folders}" if folders else path)


def read_partials(spark: SparkSession, path: str, schema: T.StructType, folders: str = "") -> DataFrame:
    """All partial rows written so far (without the ``batch_id`` column)."""
    return read_batches(spark, path, schema, folders).drop("batch_id")

