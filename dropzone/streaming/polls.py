"""Streaming reports over a directory watcher's log.

Rows of the log arrive in any order, hours late, and sometimes twice.  No
watermark is used, because a watermark would drop late rows; instead each
micro-batch is upserted into a keyed table (see
:mod:`dropzone.operators.upsert`) whose merge rule is idempotent (a minimum,
or a newest-wins ordering), so a replayed batch changes nothing and the
final table equals the same computation over the whole log.  Batches are
merged when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dropzone.operators.upsert import greatest_rows, read_batches, read_keyed, upsert
from dropzone.plans.polls import FILE
from dropzone.streaming.watch import stream_run_id

FIRST_SEEN = T.StructType([T.StructField("rel_path", T.StringType()), T.StructField("poll_id", T.LongType())])

CURRENT_STATE = T.StructType(
    [
        T.StructField("rel_path", T.StringType()),
        T.StructField("last_poll_id", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("entry_type", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)


def _start(stream: DataFrame, fn, checkpoint: str, every: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    return writer.start()


def _earliest():
    return -F.col("poll_id")


def track_first_polls(log_stream: DataFrame, table: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Keep, per file path, the first poll that saw it."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        files = batch.where(F.col("entry_type") == FILE).select("rel_path", "poll_id")
        upsert(files, table, ["rel_path"], _earliest(), stream_run_id(checkpoint, batch_id))

    return _start(log_stream, merge, checkpoint, every)


def new_arrivals(spark: SparkSession, table: str) -> DataFrame:
    """Newly appeared file paths per poll, from the first-poll table."""
    first = read_keyed(spark, table, FIRST_SEEN, ["rel_path"], _earliest())
    return first.groupBy("poll_id").agg(F.count(F.lit(1)).alias("n_new"))


def _newest():
    # Rows equal on (poll_id, logged_at) are ordered by their other values
    # too, nulls lowest, so any replay or order of arrival picks the same row.
    return F.struct(
        F.col("last_poll_id"),
        F.col("logged_at"),
        F.coalesce(F.col("entry_type"), F.lit("")),
        F.coalesce(F.col("size_bytes"), F.lit(-1)),
        F.coalesce(F.col("modified_at"), F.lit(0).cast("timestamp")),
    )


def track_current_state(log_stream: DataFrame, table: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Keep, per path, its newest observation by (poll_id, logged_at)."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumnRenamed("poll_id", "last_poll_id").select(*CURRENT_STATE.fieldNames())
        upsert(rows, table, ["rel_path"], _newest(), stream_run_id(checkpoint, batch_id))

    return _start(log_stream, merge, checkpoint, every)


def current_state(spark: SparkSession, table: str) -> DataFrame:
    """The current-state table, flagging paths present in the latest poll."""
    seen = read_batches(spark, table, CURRENT_STATE)
    last = seen.agg(F.max("last_poll_id")).first()[0]
    return greatest_rows(seen, ["rel_path"], _newest()).select(
        "rel_path",
        "last_poll_id",
        "entry_type",
        "size_bytes",
        "modified_at",
        (F.col("last_poll_id") == F.lit(last)).alias("present_at_end"),
    )
