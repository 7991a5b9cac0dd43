"""Tables whose rows merge by a key, so that batches can be added, repeated and folded without losing or doubling rows.

A table is a folder of immutable parts and a list of versions.  A version names
the parts that make up the table, and becomes visible in one step: the commit of
one small file.  A job that dies before it leaves a part that no version names,
and readers go on with the version before.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSIONS = "version long, last_batch long, parts array<string>"
#: Parts at which a table is folded into one.
MOST_PARTS = 20


class MergedTable:
    """A table at ``path`` written by one job at a time.

    ``merge`` turns any union of rows into one row per key.  It has to give the
    same result in whatever order and grouping rows are merged.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.merge = spark, path.rstrip("/"), schema, merge

    def _latest(self):
        versions = f"{self.path}/versions"
        self.spark.createDataFrame([], VERSIONS).write.mode("ignore").parquet(versions)
        found = self.spark.read.schema(VERSIONS).parquet(versions).agg(F.max(F.struct("version", "last_batch", "parts")).alias("v")).first().v
        return (found.version, found.last_batch, found.parts) if found else (0, None, [])

    def _write(self, rows: DataFrame) -> str:
        name = uuid.uuid4().hex
        rows.write.parquet(f"{self.path}/parts/{name}")
        return name

    def _commit(self, version: int, last_batch: int | None, parts: list[str]) -> None:
        row = self.spark.createDataFrame([(version, last_batch, parts)], VERSIONS)
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/versions")

    def _read(self, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/parts/{name}" for name in parts))

    def add(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Add rows, merged among themselves.

        A batch of a stream passes its ``batch_id``: one that was added before
        a failure isn't added again.
        """
        version, last_batch, parts = self._latest()
        if batch_id is not None and last_batch is not None and batch_id <= last_batch:
            return
        parts = [*parts, self._write(self.merge(rows))]
        self._commit(version + 1, last_batch if batch_id is None else batch_id, parts)
        if len(parts) > MOST_PARTS:
            self.fold()

    def fold(self) -> None:
        """Merge all parts into one; readers see the same rows before and after."""
        version, last_batch, parts = self._latest()
        if len(parts) > 1:
            self._commit(version + 1, last_batch, [self._write(self.merge(self._read(parts)))])

    def read(self) -> DataFrame:
        """One row per key."""
        parts = self._latest()[2]
        return self.merge(self._read(parts)) if len(parts) > 1 else self._read(parts)

