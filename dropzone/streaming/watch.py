"""Watch a tree as a file stream and move each micro-batch.

The watcher is Structured Streaming's file source over a ``binaryFile``
tree, read without its ``content`` column, so a micro-batch is a list of new
files, never their bytes.  ``maxFilesPerTrigger`` bounds a batch, and a large
``maxFileAge`` admits files whose modification time is older than the rest
(the source would otherwise skip a late copy of an old file).  The default
listing rules are applied to every batch, exactly as the batch listing does.

What the file source cannot do, and how it is handled:

* It remembers paths, so a new file at an already-seen path is ignored:
  producers must use unique names.  ``listed.drain_source`` has no such limit.
* It gives no rows for empty files; sweep them with ``ingest(all_files=True)``.
* A replayed micro-batch (after a crash before its commit) lists the same
  files, some of which have already moved.  ``watch_and_ingest`` therefore
  names each batch's run after the checkpoint and the batch id and, on
  replay, reuses the move list it saved the first time instead of reading
  the batch again.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dropzone import fsutil, schemas
from dropzone.functions import paths as P
from dropzone.operators.move import FILES_PER_MOVE_TASK, move_files
from dropzone.operators.process import process_files
from dropzone.plans.ingest import Process, check_locations
from dropzone.sources.content import with_content

# A file of any age is admitted: about a hundred years.
MAX_FILE_AGE = "36500d"
# The most tasks that Spark uses to look files up, and its default: in effect a task per file.
LOOK_UP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
DEFAULT_LOOK_UP_TASKS = 10000
# Up to how many files Spark looks up without starting tasks: its default, and what is faster on a local path.
LOOK_UP_DIRECTLY = "spark.sql.sources.parallelPartitionDiscovery.threshold"
DEFAULT_LOOK_UP_DIRECTLY, LOCAL_LOOK_UP_DIRECTLY = 32, 512
# After how many micro-batches the source writes down anew every path it remembers, and Spark's default.
REWRITE_EVERY = "spark.sql.streaming.fileSource.log.compactInterval"
DEFAULT_REWRITE_EVERY = 10


def new_files(
    spark: SparkSession, root: str, max_files: int | None = None, max_file_age: str = MAX_FILE_AGE
) -> DataFrame:
    """A streaming DataFrame of files arriving below ``root``, in the listing
    shape ``path, rel_path, size_bytes, modified_at``.

    ``max_file_age`` is how much older than the newest file seen a file may
    be and still be delivered.  The file source remembers every path for that
    long, so the default (a century) admits any late copy but lets that
    memory grow with every file ever delivered; a bounded age (say ``"30d"``)
    caps it, and a periodic batch ``ingest`` then sweeps older late copies.
    """
    loc = fsutil.locate(root)
    reader = (
        spark.readStream.format("binaryFile")
        .schema(schemas.BINARY_FILE)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", max_file_age)
        .option("ignoreMissingFiles", "true")
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    files = reader.load(loc.uri).select(
        "path",
        P.rel_path_below("path", loc.uri).alias("rel_path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
    return files.where(F.col("rel_path").isNotNull() & P.is_visible("rel_path", "size_bytes"))


def watch_directory(
    spark: SparkSession,
    root: str,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    max_files: int | None = None,
    every: str | None = None,
    name: str | None = None,
    max_file_age: str = MAX_FILE_AGE,
) -> StreamingQuery:
    """Start a stream that hands each micro-batch of new files to ``on_batch``.

    Without ``every`` the stream processes what is there in rate-limited
    batches and stops (``availableNow``); with ``every`` (say ``"1 minute"``)
    it keeps polling.  The checkpoint makes a restart resume where it stopped.
    """
    _share_look_ups(spark, fsutil.locate(root).is_local)
    if int(spark.conf.get(REWRITE_EVERY)) == DEFAULT_REWRITE_EVERY:
        # Each time costs as much as there are files, which adds up over a long stream.
        spark.conf.set(REWRITE_EVERY, 20 * DEFAULT_REWRITE_EVERY)
    writer = new_files(spark, root, max_files, max_file_age).writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", checkpoint
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    return writer.start()


def _share_look_ups(spark: SparkSession, local: bool) -> None:
    """Let one task look up many files of a micro-batch, and none a small batch of local ones.

    Spark looks up each file of a micro-batch again, by default in a task of
    its own.  The source reads these settings for as long as it runs, so they stay
    set on the session; those that the caller has made are kept.
    """
    if int(spark.conf.get(LOOK_UP_DIRECTLY)) in (DEFAULT_LOOK_UP_DIRECTLY, LOCAL_LOOK_UP_DIRECTLY):
        spark.conf.set(LOOK_UP_DIRECTLY, LOCAL_LOOK_UP_DIRECTLY if local else DEFAULT_LOOK_UP_DIRECTLY)
    if int(spark.conf.get(LOOK_UP_TASKS)) == DEFAULT_LOOK_UP_TASKS:
        spark.conf.set(LOOK_UP_TASKS, max(1, spark.sparkContext.defaultParallelism))


def stream_run_id(checkpoint: str, batch_id: int) -> str:
    """The run id of a micro-batch: stable across replays of the same batch."""
    digest = hashlib.sha1(fsutil.locate(checkpoint).uri.encode()).hexdigest()[:12]
    return f"stream__{digest}__{batch_id:012d}"


def batch_id_of(run_id):
    """The micro-batch id inside a run id made by :func:`stream_run_id`."""
    col = F.col(run_id) if isinstance(run_id, str) else run_id
    return F.substring_index(col, "__", -1).cast("long")


def batch_moves(batch: DataFrame, target: str) -> DataFrame:
    return batch.withColumn("target_path", P.target_path(fsutil.locate(target).uri, "rel_path"))


def ingest_batch(
    target: str, state_dir: str, checkpoint: str, on_error: str = "record", process: Process | None = None, failures=None, max_files=None
):
    """A ``foreachBatch`` function moving each micro-batch below ``target``.

    ``failures`` is as in ``move_files``.  A batch of at most ``max_files`` is
    listed in as few tasks as it is moved in; Spark would start one for a few dozen files.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        run_id = stream_run_id(checkpoint, batch_id)
        if max_files is not None:
            batch = batch.coalesce(math.ceil(max_files / FILES_PER_MOVE_TASK))
        handled = tuple(batch.sparkSession.sparkContext.accumulator(0) for _ in range(2))
        receipts = move_files(
            batch_moves(batch, target), state_dir, run_id, on_error, failures=failures, handled=handled,
            read_back=process is not None or on_error == "raise",
            one_task=max_files is not None and max_files <= FILES_PER_MOVE_TASK,
        )
        if process is not None:
            arrived = receipts.where(F.col("status").isin(schemas.MOVED, schemas.ALREADY_MOVED))
            processed = process_files(with_content(arrived, path_col="target_path", known=tuple(a.value for a in handled)), *process)
            processed.write.mode("overwrite").parquet(f"{processed_folder(state_dir)}/run_id={run_id}")

    return run


def processed_folder(state_dir: str) -> str:
    """Where a streaming intake writes what its processing step returns, by run."""
    return f"{fsutil.locate(state_dir).uri}/processed"


def watch_and_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    state_dir: str,
    checkpoint: str,
    max_files: int | None = None,
    every: str | None = None,
    on_error: str = "record",
    max_file_age: str = MAX_FILE_AGE,
    process: Process | None = None,
) -> StreamingQuery:
    """Streaming intake: move every new file below ``source`` to ``target``,
    one receipt table per micro-batch under ``state_dir``.

    Failed moves are recorded and the stream goes on by default: a file that
    can never move (a link, a file without read permission) would otherwise
    fail its batch on every replay and stop the stream for good.  The file
    source does not deliver such a file again; a batch ``ingest`` takes it
    once it is fixed.  ``on_error="raise"`` stops the stream instead.

    ``process`` is applied to the moved files' bytes, as in ``ingest``.  Each
    micro-batch writes its result to a folder of its own below
    ``processed_folder(state_dir)``, which a replay overwrites.
    """
    check_locations(source, target, state_dir)
    if fsutil.is_inside(checkpoint, source):
        raise ValueError("the checkpoint folder lies inside the source folder")
    return watch_directory(
        spark,
        source,
        checkpoint,
        ingest_batch(target, state_dir, checkpoint, on_error, process, max_files=max_files),
        max_files,
        every,
        max_file_age=max_file_age,
    )
