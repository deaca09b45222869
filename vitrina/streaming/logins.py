"""Resolve login attempts continuously as they arrive.

The feed is read as a file stream with a fixed schema.  Repeated deliveries
are dropped by streaming deduplication on ``attempt_id``; there is no
watermark, because a late attempt must still be resolved, so the state keeps
every id seen (only the keys, in the state store under the checkpoint).
Each attempt is then resolved by a stream-static join against the users and
roles tables, and written to a Parquet sink, which together with the
checkpoint gives exactly-once output across restarts.  Passwords never
reach the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.access import resolve_attempts
from .feeds import read_feed

RESULT_COLUMNS = ["attempt_id", "accepted", "role_name", "user_name"]


def resolve_stream(attempts: DataFrame, users: DataFrame, roles: DataFrame) -> DataFrame:
    """One resolved row per attempt id of a streaming frame of attempts."""
    distinct = attempts.dropDuplicates(["attempt_id"])
    return resolve_attempts(distinct, users, roles).select(RESULT_COLUMNS)


def start_login_stream(spark: SparkSession, source_dir: str, users: DataFrame,
                       roles: DataFrame, sink_dir: str, checkpoint_dir: str,
                       file_filter: str | None = None, available_now: bool = True,
                       max_files_per_trigger: int | None = None,
                       processing_time: str = "30 seconds") -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once the input is consumed."""
    attempts = read_feed(spark, "login_attempts", source_dir, file_filter, max_files_per_trigger)
    writer = (resolve_stream(attempts, users, roles).writeStream
              .format("parquet").outputMode("append")
              .option("path", sink_dir).option("checkpointLocation", checkpoint_dir))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return writer.start()
