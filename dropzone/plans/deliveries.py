"""Deliveries to the inbox, from arrival to move.

A delivery is a longest run of consecutive polls that show a file under one
name.  What happened later belongs to the latest delivery of that name that
had begun by then.  Repeated and late rows of the log change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropzone import schemas
from dropzone.functions import paths as P
from dropzone.operators.ranking import number_rows
from dropzone.plans.polls import FILE, last_poll_id


def deliveries(log: DataFrame) -> DataFrame:
    """One row per delivery: rel_path, first_poll_id, last_poll_id and begun_at."""
    polls = log.where(F.col("entry_type") == FILE).groupBy("rel_path", "poll_id").agg(F.min("poll_at").alias("seen_at"))
    # Within a run of consecutive polls, number and id grow alike.
    run = F.col("poll_id") - F.row_number().over(Window.partitionBy("rel_path").orderBy("poll_id"))
    return polls.withColumn("run", run).groupBy("rel_path", "run").agg(
        F.min("poll_id").alias("first_poll_id"), F.max("poll_id").alias("last_poll_id"), F.min_by("seen_at", "poll_id").alias("begun_at")
    ).drop("run")


def _with_delivery(events: DataFrame, found: DataFrame) -> DataFrame:
    """Add ``delivery`` to events (rel_path, at): the latest one of that name that began by then, or null."""
    begun = found.select("rel_path", F.col("begun_at").alias("at"), F.struct("begun_at", "first_poll_id").alias("delivery"))
    both = events.withColumn("is_event", F.lit(True)).unionByName(begun, allowMissingColumns=True)
    in_time = Window.partitionBy("rel_path").orderBy("at", F.col("is_event").isNotNull(), "delivery.first_poll_id")
    latest = F.last("delivery", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    return both.withColumn("delivery", latest).where("is_event").drop("is_event")


def wait_times(log: DataFrame, receipts: DataFrame) -> DataFrame:
    """How long moved files had waited, per producer folder: moves, moves of files no poll saw, and exact percentiles in seconds.

    A percentile is the smallest wait that is as long as that share of all.
    """
    moves = receipts.where(F.col("status") == schemas.MOVED).groupBy("run_id", "rel_path").agg(F.min("recorded_at").alias("at"))
    moves = _with_delivery(moves, deliveries(log))
    wait = (F.unix_micros("at") - F.unix_micros("delivery.begun_at")) / F.lit(1e6)
    waits = moves.select(P.folder("rel_path").alias("folder"), wait.alias("wait_s"), "rel_path")
    # Unseen moves come first and count in "size" and "place" alike.
    ranked = number_rows(waits, "folder", "wait_s", "rel_path").join(
        waits.groupBy("folder").agg(F.count(F.when(F.col("wait_s").isNull(), 1)).alias("n_unseen")), "folder"
    )
    seen, nth = F.col("size") - F.col("n_unseen"), F.col("place") - F.col("n_unseen") + 1
    at_share = lambda percent: F.max(F.when(nth == F.floor((seen * percent + 99) / 100), F.col("wait_s")))
    return ranked.groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_moves"), F.max("n_unseen").alias("n_unseen"),
        at_share(50).alias("p50_s"), at_share(95).alias("p95_s"), F.max("wait_s").alias("max_s"),
    )


def trace_deliveries(log: DataFrame, receipts: DataFrame, results: DataFrame, archive_paths: DataFrame, archive_root: str) -> DataFrame:
    """What became of every delivery: waiting, moved (and by which run) or lost, and whether the archive has the name.

    ``results`` are the values that one-file runs stored per task; a reported
    target counts as a move of the file that lies there.
    """
    found, last = deliveries(log), last_poll_id(log)
    archive_root = archive_root.rstrip("/") + "/"
    local_root = archive_root.removeprefix("file:")
    reports = receipts.where(F.col("status").isin(schemas.MOVED, schemas.ALREADY_MOVED)).select("rel_path", "run_id", F.col("recorded_at").alias("at"))
    older = results.where((F.col("task_id") == "move_data") & F.col("value").startswith(local_root))
    older = older.select(F.substring("value", len(local_root) + 1, 2**31 - 1).alias("rel_path"), "run_id", F.col("pushed_at").alias("at"))
    reports = _with_delivery(reports.unionByName(older), found).where("delivery is not null")
    moved = reports.groupBy("rel_path", F.col("delivery.first_poll_id").alias("first_poll_id")).agg(F.min(F.struct("at", "run_id")).alias("report"))
    archived = archive_paths.select(P.strip_prefix("path", archive_root).alias("rel_path")).distinct().withColumn("archived", F.lit(True))
    waiting = F.col("last_poll_id") == F.lit(last)
    outcome = F.when(waiting, "waiting").when(F.col("report").isNotNull(), "moved").otherwise("lost")
    traced = found.join(moved, ["rel_path", "first_poll_id"], "left").join(archived, "rel_path", "left")
    return traced.select(
        "rel_path", "first_poll_id", "last_poll_id", outcome.alias("outcome"), F.when(~waiting, F.col("report.run_id")).alias("run_id"),
        F.col("archived").isNotNull().alias("in_archive"),
    )
