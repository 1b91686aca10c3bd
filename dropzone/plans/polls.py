"""Reports over a directory watcher's log (one row per entry seen per poll).

The log has rows delivered twice and rows logged late; every report here
counts a path at most once per poll, so neither changes a result.  Per-path
windows are bounded by the number of polls a path is seen in; per-poll
aggregates first reduce to one row per (poll, path), so a hot producer
folder is spread by path before any per-poll grouping.  The last poll id,
a single number, is computed once and used as a literal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FILE = "file"
SYMLINK = "symlink"

# Polls are 15 minutes apart, so a day is this many polls.
POLLS_PER_DAY = 96


def last_poll_id(log: DataFrame) -> int:
    """The last poll's id; -1 for an empty log."""
    return log.agg(F.coalesce(F.max("poll_id"), F.lit(-1))).first()[0]


def utc_day(ts):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def dedupe(log: DataFrame) -> DataFrame:
    return log.distinct()


def file_presence(log: DataFrame) -> DataFrame:
    last = last_poll_id(log)
    return (
        log.where(F.col("entry_type") == FILE)
        .groupBy("rel_path")
        .agg(
            F.min("poll_id").alias("first_poll_id"),
            F.max("poll_id").alias("last_poll_id"),
            F.countDistinct("poll_id").alias("n_polls"),
            F.min("poll_at").alias("first_seen_at"),
            F.max("poll_at").alias("last_seen_at"),
        )
        .withColumn("gone_at_end", F.col("last_poll_id") < F.lit(last))
    )


def first_polls(log: DataFrame) -> DataFrame:
    """Per file path, the first poll it was seen in."""
    return log.where(F.col("entry_type") == FILE).groupBy("rel_path").agg(F.min("poll_id").alias("poll_id"))


def new_arrivals(log: DataFrame) -> DataFrame:
    return first_polls(log).groupBy("poll_id").agg(F.count(F.lit(1)).alias("n_new"))


def ready_files(log: DataFrame) -> DataFrame:
    last = last_poll_id(log)
    recent = log.where((F.col("entry_type") == FILE) & F.col("poll_id").isin(last, last - 1))
    return (
        recent.groupBy("rel_path")
        .agg(
            F.countDistinct("poll_id").alias("n_polls"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count("size_bytes").alias("n_sizes"),
            F.count("modified_at").alias("n_times"),
            F.min("size_bytes").alias("size_bytes"),
            F.max("size_bytes").alias("max_size"),
            F.min("modified_at").alias("modified_at"),
            F.max("modified_at").alias("max_time"),
        )
        .where(
            (F.col("n_polls") == 2)
            & (F.col("n_sizes") == F.col("n_rows"))
            & (F.col("n_times") == F.col("n_rows"))
            & (F.col("size_bytes") == F.col("max_size"))
            & (F.col("modified_at") == F.col("max_time"))
        )
        .select("rel_path", "size_bytes", "modified_at")
    )


def growing_files(log: DataFrame) -> DataFrame:
    per_poll = (
        log.where((F.col("entry_type") == FILE) & F.col("size_bytes").isNotNull())
        .groupBy("rel_path", "poll_id")
        .agg(F.max("size_bytes").alias("s"))
    )
    w = Window.partitionBy("rel_path").orderBy("poll_id")
    changes = per_poll.withColumn(
        "changed", (F.lag("s").over(w).isNotNull() & (F.lag("s").over(w) != F.col("s"))).cast("int")
    )
    return (
        changes.groupBy("rel_path")
        .agg(
            F.sum("changed").cast("long").alias("n_changes"),
            F.min_by("s", "poll_id").alias("first_size"),
            F.max_by("s", "poll_id").alias("last_size"),
        )
        .where(F.col("n_changes") > 0)
    )


def backlog_per_poll(log: DataFrame) -> DataFrame:
    per_path = log.groupBy("poll_id", "rel_path", "entry_type").agg(F.max("size_bytes").alias("size"))
    is_file = F.col("entry_type") == FILE
    return per_path.groupBy("poll_id").agg(
        F.count(F.when(is_file, 1)).alias("n_files"),
        F.coalesce(F.sum(F.when(is_file, F.col("size"))), F.lit(0)).cast("long").alias("total_bytes"),
        F.count(F.when(F.col("entry_type") == SYMLINK, 1)).alias("n_links"),
    )


def stuck_files(log: DataFrame, min_polls: int = POLLS_PER_DAY) -> DataFrame:
    last = last_poll_id(log)
    return (
        log.where(F.col("entry_type") == FILE)
        .groupBy("rel_path")
        .agg(
            F.min("poll_id").alias("first_poll_id"),
            F.max("poll_id").alias("last_poll_id"),
            F.min("poll_at").alias("first_seen_at"),
            F.countDistinct("poll_id").alias("n_polls"),
        )
        .where((F.col("last_poll_id") == F.lit(last)) & (F.col("first_poll_id") <= F.lit(last - min_polls)))
        .select("rel_path", "first_seen_at", "n_polls")
    )


def reused_paths(log: DataFrame) -> DataFrame:
    """Paths whose distinct polls form two or more runs of consecutive poll ids."""
    polls = log.where(F.col("entry_type") == FILE).select("rel_path", "poll_id").distinct()
    prev = F.lag("poll_id").over(Window.partitionBy("rel_path").orderBy("poll_id"))
    gaps = polls.withColumn("gap_start", prev.isNotNull() & (F.col("poll_id") - prev > 1))
    return (
        gaps.groupBy("rel_path")
        .agg(
            (F.count(F.when(F.col("gap_start"), 1)) + 1).cast("long").alias("n_runs"),
            F.min(F.when(F.col("gap_start"), F.col("poll_id"))).alias("return_poll_id"),
        )
        .where(F.col("n_runs") >= 2)
    )


def symlink_entries(log: DataFrame) -> DataFrame:
    last = last_poll_id(log)
    return (
        log.where(F.col("entry_type") == SYMLINK)
        .groupBy("rel_path")
        .agg(F.min("poll_at").alias("first_seen_at"), F.max("poll_id").alias("last_poll_id"))
        .select("rel_path", "first_seen_at", (F.col("last_poll_id") == F.lit(last)).alias("present_at_end"))
    )


def distinct_paths_per_day(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximately distinct paths per UTC day (HyperLogLog++;
    ``rsd`` 0.01 keeps estimates well within 5%)."""
    return (
        log.select(utc_day(F.col("poll_at")).alias("day"), "rel_path")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("rel_path", rsd).alias("approx_paths"))
    )


def tree_vs_last_poll(tree: DataFrame, log: DataFrame) -> DataFrame:
    """Reconcile a tree listing (rel_path, length) with the watcher's last poll."""
    last = last_poll_id(log)
    polled = log.where((F.col("poll_id") == F.lit(last)) & (F.col("entry_type") == FILE)).select(
        "rel_path", "size_bytes"
    )
    poll_side = polled.select("rel_path").distinct().withColumn("in_last_poll", F.lit(True))
    tree_side = tree.select("rel_path", "length").withColumn("in_tree", F.lit(True))
    matched = (
        polled.where(F.col("size_bytes").isNotNull())
        .join(tree_side, (polled.rel_path == tree_side.rel_path) & (polled.size_bytes == tree_side.length), "left_semi")
        .select("rel_path")
        .distinct()
        .withColumn("matched", F.lit(True))
    )
    both = tree_side.join(poll_side, "rel_path", "full_outer").join(matched, "rel_path", "left")
    in_tree = F.coalesce(F.col("in_tree"), F.lit(False))
    in_poll = F.coalesce(F.col("in_last_poll"), F.lit(False))
    return both.select(
        "rel_path",
        in_tree.alias("in_tree"),
        in_poll.alias("in_last_poll"),
        F.when(in_tree & in_poll, F.coalesce(F.col("matched"), F.lit(False))).alias("size_matches"),
    )
