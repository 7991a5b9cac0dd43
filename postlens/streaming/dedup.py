"""Dropping redelivered posts from the stream, keeping each post's first delivery.

Per micro-batch: the smallest ``seq`` of each post id is kept, then ids already
written are removed.  A redelivery's ``ts`` is at most ``redelivery_window``
after its first delivery, so only table partitions (date, hour of ts) from
that far before the batch's earliest ``ts`` are consulted: the state read per
batch is bounded by time, not by the stream's length.  Rows go to their
(date, hour, batch_id) partitions with dynamic overwrite, and the lookup skips
the batch's own id, so a replayed batch rewrites exactly what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postlens.functions.timekeys import HOUR_US, MINUTE_US, floor_ts, utc_date, utc_hour
from postlens.schemas import POST_ARRIVALS
from postlens.session import run_dir
from postlens.sinks.files import write_partitioned
from postlens.streaming.partials import ensure_table
from postlens.streaming.sources import arrival_stream
from postlens.streaming.trending import DRAIN, run_to_end

OUTPUT_COLUMNS = ["post_id", "seq", "ts", "user_id", "lang", "source", "text"]
TABLE = T.StructType([*POST_ARRIVALS.fields, T.StructField("date", T.DateType()),
                      T.StructField("hour", T.IntegerType()), T.StructField("batch_id", T.LongType())])


def first_deliveries(batch: DataFrame) -> DataFrame:
    """The smallest-seq row of each post id within one batch."""
    first = Window.partitionBy("post_id").orderBy("seq")
    return batch.withColumn("_r", F.row_number().over(first)).where(F.col("_r") == 1).drop("_r")


def dedup_batch(batch: DataFrame, batch_id: int, table_path: str, redelivery_window_us: int) -> None:
    spark = batch.sparkSession
    candidates = first_deliveries(batch).persist()
    try:
        lo = candidates.agg(F.min("ts").alias("lo")).first().lo
        if lo is None:
            return
        since = F.timestamp_micros(F.unix_micros(F.lit(lo)) - F.lit(redelivery_window_us))
        since_hour = floor_ts(since, HOUR_US)
        seen = (spark.read.schema(TABLE).parquet(table_path)
                .where((F.col("batch_id") != F.lit(batch_id))
                       & ((F.col("date") > utc_date(since_hour))
                          | ((F.col("date") == utc_date(since_hour)) & (F.col("hour") >= utc_hour(since_hour)))))
                .where(F.col("ts") >= since)
                .select("post_id"))
        fresh = candidates.join(seen, "post_id", "left_anti")
        out = fresh.select(*POST_ARRIVALS.fieldNames(), utc_date(F.col("ts")).alias("date"),
                           utc_hour(F.col("ts")).alias("hour"), F.lit(int(batch_id)).cast("long").alias("batch_id"))
        # The rows are read from the table they go to; checkpointing cuts that lineage first.
        write_partitioned(out.checkpoint(), table_path, ["date", "hour", "batch_id"])
    finally:
        candidates.unpersist()


def start_post_dedup(stream: DataFrame, table_path: str, checkpoint: str,
                     redelivery_window_us: int = 15 * MINUTE_US, trigger: dict | None = None) -> StreamingQuery:
    """Keep the first delivery of each post id in the table at ``table_path``."""
    ensure_table(stream.sparkSession, table_path, TABLE)
    return (stream.writeStream
            .foreachBatch(lambda batch, batch_id: dedup_batch(batch, batch_id, table_path, redelivery_window_us))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def stream_post_dedup(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the de-duplicating stream over the arrivals in ``folder``; return the kept rows."""
    root = root or run_dir(spark, "stream_dedup")
    run_to_end(start_post_dedup(arrival_stream(spark, folder), f"{root}/table", f"{root}/checkpoint",
                                trigger=DRAIN))
    return spark.read.schema(TABLE).parquet(f"{root}/table").select(*OUTPUT_COLUMNS)


STREAM_POST_DEDUP_SQL = """SELECT post_id, seq, timezone('UTC', ts) AS ts, user_id, lang, source, text FROM post_arrivals
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY seq) = 1"""
