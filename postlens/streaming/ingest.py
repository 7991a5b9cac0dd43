"""Landing streams in partitioned tables: arrivals and capture files, exactly once.

Arrivals go through Spark's file sink, whose commit log makes every micro-batch
land once even when the job stops and restarts between batches.  Capture files
are numbered batch by batch, and each batch writes its own partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postlens.functions import capture
from postlens.functions.timekeys import utc_date, utc_hour
from postlens.session import run_dir
from postlens.sources.archive import capture_lines, with_path_keys
from postlens.streaming import partials
from postlens.streaming.sources import arrival_stream, capture_file_stream
from postlens.streaming.trending import DRAIN, run_to_end

#: Tasks, and so files at most, that share an hour's arrivals in a micro-batch.
TASKS_PER_HOUR = 4
ARRIVAL_COLUMNS = ["seq", "ts", "post_id", "user_id", "lang", "source", "text", "date", "hour"]
COMPACTED = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("minute", T.IntegerType()),
    T.StructField("value", T.StringType()),
])


def start_arrival_ingest(stream: DataFrame, table_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Append every arrival, unchanged, with its UTC date and hour, partitioned by both."""
    out = stream.select("*", utc_date(F.col("ts")).alias("date"), utc_hour(F.col("ts")).alias("hour"))
    # A few tasks for each (date, hour) keep the files few, and an hour with a spike isn't left to one task.
    spread = F.pmod(F.xxhash64("seq"), F.lit(TASKS_PER_HOUR))
    return (out.repartition("date", "hour", spread).writeStream.format("parquet").partitionBy("date", "hour")
            .option("path", table_path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def arrival_stream_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Ingest the arrivals in ``folder`` as a stream; return the landed table."""
    root = root or run_dir(spark, "arrival_ingest")
    run_to_end(start_arrival_ingest(arrival_stream(spark, folder), f"{root}/table", f"{root}/checkpoint", DRAIN))
    return spark.read.parquet(f"{root}/table").select(*ARRIVAL_COLUMNS)


def start_archive_compaction(spark: SparkSession, capture_root: str, table_path: str, checkpoint: str,
                             max_files_per_trigger: int | None = None,
                             trigger: dict | None = None) -> StreamingQuery:
    """Compact minute files as they land under ``capture_root`` into the date/hour table.

    Lines keep their position in the file (``line_no``); the positional delete
    rule drops delete notices and short lines; repeats stay.  Each batch writes
    partitions of its own, so one that runs again replaces what it wrote.
    """
    partials.ensure_table(spark, table_path, COMPACTED)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        lines = capture_lines(batch)
        kept = with_path_keys(lines.where(capture.is_kept(F.col("value"))))
        partials.write_batch(kept.select(*COMPACTED.names), batch_id, table_path, ["date", "hour"])

    return (capture_file_stream(spark, capture_root, max_files_per_trigger=max_files_per_trigger).writeStream
            .foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def compact_capture_folder(spark: SparkSession, capture_root: str, root: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Compact every minute file that is under ``capture_root`` now and wasn't before; return the compacted table."""
    root = root or run_dir(spark, "stream_compaction")
    run_to_end(start_archive_compaction(spark, capture_root, f"{root}/table", f"{root}/checkpoint",
                                        max_files_per_trigger, DRAIN))
    return partials.read_partials(spark, f"{root}/table", COMPACTED)


ARRIVAL_STREAM_INGEST_SQL = """SELECT seq, timezone('UTC', ts) AS ts, post_id, user_id, lang, source, text,
  CAST(timezone('UTC', ts) AS DATE) AS date, CAST(hour(timezone('UTC', ts)) AS INT) AS hour FROM post_arrivals"""
