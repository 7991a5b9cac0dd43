"""Delete notices applied to the live capture stream before a post is written.

A post waits until time has moved past the allowance without a notice that names
it.  The two sides are joined as streams: what waits is kept in Spark's state
and leaves it with the watermark, so the state is bounded by the allowance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.functions import capture
from postlens.functions.timekeys import MINUTE_US
from postlens.sources.archive import with_path_keys

WRITTEN = "line_id long, post_id long, file_path string"


def with_capture_time(lines: DataFrame) -> DataFrame:
    """Capture lines that are one JSON object, with the minute of their file as ``at``."""
    minutes = F.unix_date("date").cast("long") * 1440 + F.col("hour") * 60 + F.col("minute")
    return (with_path_keys(lines.where(capture.is_object(F.col("value"))))
            .select("line_id", "file_path", "value", F.timestamp_micros(minutes * MINUTE_US).alias("at")))


def start_delete_compliance(lines: DataFrame, notice_lines: DataFrame, table_path: str, checkpoint: str, allowance_minutes: int = 60,
                            delay: str = "0 minutes", trigger: dict | None = None) -> StreamingQuery:
    """Append the posts of ``lines`` to the table at ``table_path``, but for those that a notice names in time.

    ``lines`` and ``notice_lines`` are two streams over the same capture lines
    (``line_id, file_path, value``).  A notice counts if it was captured at most
    ``allowance_minutes`` before or after the post.  Lines may come up to
    ``delay`` later than those of a later minute.
    """
    value = F.col("value")
    posts = (with_capture_time(lines).withColumn("post_id", capture.parse_post(value).getField("id"))
             .where(F.col("post_id").isNotNull() & ~F.array_contains(F.json_object_keys(value), "delete"))
             .select("line_id", "post_id", "file_path", "at").withWatermark("at", delay))
    notices = (with_capture_time(notice_lines).select(capture.parse_delete_notice(value).alias("deleted_id"), F.col("at").alias("deleted_at"))
               .where(F.col("deleted_id").isNotNull()).withWatermark("deleted_at", delay))
    allowance = F.expr(f"INTERVAL {int(allowance_minutes)} MINUTES")
    in_time = F.col("deleted_at").between(F.col("at") - allowance, F.col("at") + allowance)
    remaining = (posts.join(notices, (F.col("post_id") == F.col("deleted_id")) & in_time, "left_outer")
                 .where(F.col("deleted_id").isNull()).select("line_id", "post_id", "file_path"))
    return (remaining.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())
