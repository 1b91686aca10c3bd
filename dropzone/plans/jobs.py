"""Ready-to-run jobs over a folder of landing tables.

Each job takes a ``SparkSession`` and the folder holding the tables (one
Parquet table per name, see :mod:`dropzone.sources.tables`) and returns a
DataFrame.  Jobs that write (receipt folders, history tables) write below the
session's checkpoint folder and return what they wrote, as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropzone import schemas
from dropzone.functions import paths as P
from dropzone.operators.gate import has_data as gate
from dropzone.operators.process import LINE_FEED_COUNTS, count_line_feeds, process_files as apply_fn
from dropzone.operators.receipts import status_rank, write_receipts as persist_receipts
from dropzone.operators.upsert import read_keyed, upsert
from dropzone.plans import deliveries, inventory, links, packs, polls, runs
from dropzone.session import scratch_dir
from dropzone.sources.tables import ARCHIVE_ROOT, INBOX_ROOT, read_table, tree

# Largest file size the "over_1gib" gate input asks about.
ONE_GIB = 1 << 30


def _inbox(spark, d, *cols):
    return tree(spark, d, "inbox_files", INBOX_ROOT, *cols)


def _archive(spark, d, *cols):
    return tree(spark, d, "archive_files", ARCHIVE_ROOT, *cols)


def _log(spark, d):
    return read_table(spark, d, "poll_log")


def _receipts(spark, d):
    return read_table(spark, d, "move_receipts")


# Files waiting in the inbox


def with_file_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each inbox file's base name, taken from its path."""
    return inventory.with_file_name(_inbox(spark, tables_dir))


def with_target_path(spark: SparkSession, tables_dir: str, target: str = "out") -> DataFrame:
    """Each inbox file's destination below folder ``target``."""
    return inventory.with_target_path(_inbox(spark, tables_dir), target)


def pick_files(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` inbox files in UTF-8 byte order of rel_path."""
    return inventory.first_files(_inbox(spark, tables_dir, "length"), n)


def has_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate on the inbox for: every row, visible files, files over 1 GiB,
    and an empty frame of the same shape."""
    files = _inbox(spark, tables_dir, "length")
    outcomes = [
        ("all", gate(files)),
        ("visible", gate(files, P.is_visible("rel_path", "length"))),
        ("over_1gib", gate(files, F.col("length") > ONE_GIB)),
        ("empty", gate(files.limit(0))),
    ]
    return spark.createDataFrame(outcomes, "input_name string, has_data boolean")


def emit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every inbox file's content as numbered text lines."""
    return inventory.lines_of(_inbox(spark, tables_dir, "content"))


def process_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A processing function over every inbox file's bytes: line feeds per file."""
    return apply_fn(_inbox(spark, tables_dir, "content").select("rel_path", "content"), count_line_feeds, LINE_FEED_COUNTS)


def files_by_extension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbox files and bytes per lower-cased file extension."""
    return inventory.files_by_extension(_inbox(spark, tables_dir, "length"))


def approx_size_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 file size per producer folder, for sizing partitions."""
    return inventory.size_percentiles(_inbox(spark, tables_dir, "length"))


def backlog_by_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What waits per producer folder: files, bytes, oldest and newest modification."""
    return inventory.backlog_by_folder(_inbox(spark, tables_dir, "length", "modification_time"))


def oldest_waiting_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 inbox files waiting longest, by modification time."""
    return inventory.oldest_files(_inbox(spark, tables_dir, "length", "modification_time"), 20)


def largest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest inbox files."""
    return inventory.largest_files(_inbox(spark, tables_dir, "length"), 20)


def skipped_by_default_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbox files the default listing leaves behind, with the first reason that applies."""
    return inventory.skipped_by_default_scan(_inbox(spark, tables_dir, "length"))


def awkward_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbox paths whose names need care: white space, non-ASCII, ':' or other specials."""
    return inventory.awkward_names(_inbox(spark, tables_dir))


def basename_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base names shared by several inbox files, which would clash in one flat folder."""
    return inventory.basename_collisions(_inbox(spark, tables_dir))


def case_insensitive_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbox paths that collide once case and Unicode form are folded."""
    return inventory.case_insensitive_collisions(_inbox(spark, tables_dir))


def archive_overwrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbox files whose relative path already exists in the archive."""
    cols = ("length", "modification_time", "content")
    return inventory.archive_overwrites(_inbox(spark, tables_dir, *cols), _archive(spark, tables_dir, *cols))


def duplicate_content_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of non-empty inbox files with byte-identical content."""
    return inventory.duplicate_content_groups(_inbox(spark, tables_dir, "length", "modification_time", "content"))


def content_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MD5 and SHA-256 of every inbox file's raw bytes."""
    return inventory.content_digests(_inbox(spark, tables_dir, "length", "content"))


def encoding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-empty inbox file: gzip, BOM, UTF-8 validity, CR, NUL, final LF, line count."""
    return inventory.encoding_report(_inbox(spark, tables_dir, "length", "content"))


def resolve_inbox_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every symbolic link in the inbox ends: a file, a folder, outside, nowhere or never."""
    found = tree(spark, tables_dir, "inbox_links", INBOX_ROOT, "link_target")
    return links.resolve_links(found, _inbox(spark, tables_dir), INBOX_ROOT.removeprefix("file:"))


def pack_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the archive's files into containers of 16 MiB, and list them as read back, with their digests."""
    files = _archive(spark, tables_dir, "modification_time", "length", "content")
    folder = scratch_dir(spark, "packed")
    packs.pack_files(files.withColumnRenamed("modification_time", "modified_at"), folder)
    content_md5 = F.md5("content").alias("content_md5")
    return packs.unpack_files(spark, folder).select("rel_path", "modified_at", "length", content_md5, "container")


# The watcher's poll log


def dedupe_poll_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The poll log without rows delivered twice."""
    return polls.dedupe(_log(spark, tables_dir))


def file_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per watched file path: first and last poll seen, polls seen in, gone by the end."""
    return polls.file_presence(_log(spark, tables_dir))


def ready_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files unchanged over the last two polls, so no longer being written."""
    return polls.ready_files(_log(spark, tables_dir))


def growing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose size changed between neighbouring polls."""
    return polls.growing_files(_log(spark, tables_dir))


def backlog_per_poll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files waiting, their bytes, and links seen, at every poll."""
    return polls.backlog_per_poll(_log(spark, tables_dir))


def stuck_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files still waiting at the last poll after at least a day."""
    return polls.stuck_files(_log(spark, tables_dir))


def reused_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths that vanished and reappeared: new files under used names."""
    return polls.reused_paths(_log(spark, tables_dir))


def symlink_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbolic links the watcher saw, which the mover refuses."""
    return polls.symlink_entries(_log(spark, tables_dir))


def approx_distinct_paths_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and approximate distinct paths per UTC day of polling."""
    return polls.distinct_paths_per_day(_log(spark, tables_dir))


def tree_vs_last_poll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inbox tree against the last poll: missing entries and size disagreements."""
    return polls.tree_vs_last_poll(_inbox(spark, tables_dir, "length"), _log(spark, tables_dir))


# Receipts and runs


def write_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persist the receipt table one folder per run, then read every folder back."""
    state = scratch_dir(spark, "receipts")
    receipts = _receipts(spark, tables_dir).select(*schemas.RECEIPTS.fieldNames())
    return persist_receipts(receipts, state)


def merge_receipt_history(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Upsert the receipt table, each run a batch of its own, into a history
    keyed by (run_id, rel_path) and return the history as stored."""
    folder = f"{state_dir or scratch_dir(spark, 'history')}/receipt_history"
    merge_history(_receipts(spark, tables_dir), folder)
    return read_history(spark, folder)


HISTORY = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("rel_path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("target_path", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)
HISTORY_KEYS = ["run_id", "rel_path"]


def _latest_receipt():
    """The latest receipt, ties broken by status priority and then by the
    other columns, so that replays and reorderings give the same table."""
    return F.struct(
        F.col("recorded_at"), status_rank("status"), F.col("status"), F.col("error"), F.col("size_bytes"), F.col("target_path")
    )


def merge_history(receipts: DataFrame, folder: str) -> None:
    """Upsert the receipts of whole runs into a history table, one batch per run."""
    upsert(receipts.select(*HISTORY.fieldNames()), folder, HISTORY_KEYS, _latest_receipt(), F.col("run_id"))


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_keyed(spark, folder, HISTORY, HISTORY_KEYS, _latest_receipt())


def latest_status_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's latest intake outcome across runs."""
    return runs.latest_status_per_file(_receipts(spark, tables_dir))


def failed_moves_by_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed moves grouped by kind of error."""
    return runs.failed_moves_by_error(_receipts(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch run: state, duration, files by outcome and bytes moved."""
    return runs.run_summary(read_table(spark, tables_dir, "intake_runs"), _receipts(spark, tables_dir))


def daily_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily intake throughput in files and megabytes per second of run time."""
    return runs.daily_throughput(read_table(spark, tables_dir, "intake_runs"), _receipts(spark, tables_dir))


def receipt_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest arrived receipt per file checked against the archive and the inbox."""
    return runs.receipt_reconciliation(
        _receipts(spark, tables_dir),
        read_table(spark, tables_dir, "archive_files").select("path", "length"),
        read_table(spark, tables_dir, "inbox_files").select("path"),
        INBOX_ROOT,
    )


def unreceipted_archive_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive files that no arrived receipt accounts for."""
    return runs.unreceipted_archive_files(
        _archive(spark, tables_dir, "length", "modification_time"), _receipts(spark, tables_dir)
    )


def run_gate_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each run's gate found something to ingest."""
    return runs.run_gate_outcomes(read_table(spark, tables_dir, "intake_runs"), read_table(spark, tables_dir, "task_results"))


def legacy_run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-file runs: what each picked and reported, and whether it reached the archive."""
    return runs.legacy_run_audit(
        read_table(spark, tables_dir, "intake_runs"),
        read_table(spark, tables_dir, "task_results"),
        read_table(spark, tables_dir, "archive_files").select("path"),
        ARCHIVE_ROOT,
    )


def repeatedly_picked_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names the one-file workflow picked in several runs."""
    return runs.repeatedly_picked_files(
        read_table(spark, tables_dir, "task_results"),
        read_table(spark, tables_dir, "archive_files").select("path"),
        ARCHIVE_ROOT,
    )


def run_config_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's parsed parameters, flagging a target inside the source."""
    return runs.run_config_check(read_table(spark, tables_dir, "intake_runs"))


def receipt_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that a finished batch run left waiting without a receipt."""
    return runs.receipt_gaps(read_table(spark, tables_dir, "intake_runs"), _receipts(spark, tables_dir), _log(spark, tables_dir))


def intake_wait_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long moved files had waited in the inbox, per producer folder."""
    return deliveries.wait_times(_log(spark, tables_dir), _receipts(spark, tables_dir))


def trace_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every file ever delivered to the inbox."""
    archive = read_table(spark, tables_dir, "archive_files").select("path")
    results = read_table(spark, tables_dir, "task_results")
    return deliveries.trace_deliveries(_log(spark, tables_dir), _receipts(spark, tables_dir), results, archive, ARCHIVE_ROOT)
