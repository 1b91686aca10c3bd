"""Move files on the executors and record one receipt per file.

A move is a side effect inside a lazy engine that retries tasks, so it is
organised around a saved move list:

1. The list of moves is saved as a table under ``state_dir`` before anything
   moves.  A run repeated under the same ``run_id`` reuses that list, even if
   the source is half drained by then.
2. Tasks rename the files of the saved list.  A file whose source is gone and
   whose target has the listed size is reported ``already_moved``; any other
   problem gives a ``failed`` receipt with the error text.  A path that passes
   through a symbolic link is refused.
3. The renames run inside the single job that writes the run's receipts, and
   the receipts are returned as read back, so later actions never move again.
"""

from __future__ import annotations

import hashlib
import io
import math
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropzone import fsutil, schemas
from dropzone.operators.receipts import moves_folder, read_runs, receipts_folder, write_run
from dropzone.session import scratch_dir, ship_package

# Files one mover task handles; renames are cheap, but a task per few
# thousand files keeps a large run spread over the cluster.
FILES_PER_MOVE_TASK = 2000

# "replaces" says whether the target was there before the run moved anything.
SAVED_MOVES = T.StructType(
    list(schemas.MOVES.fields) + [T.StructField("run_id", T.StringType()), T.StructField("replaces", T.BooleanType())]
)

_RECEIPT_ARROW = pa.schema(
    [
        ("run_id", pa.string()),
        ("rel_path", pa.string()),
        ("path", pa.string()),
        ("size_bytes", pa.int64()),
        ("modified_at", pa.timestamp("us", tz="UTC")),
        ("target_path", pa.string()),
        ("status", pa.string()),
        ("error", pa.string()),
        ("recorded_at", pa.timestamp("us", tz="UTC")),
        ("replaced", pa.bool_()),
    ]
)


class MoveError(RuntimeError):
    """Some files of a run could not be moved; their receipts say why."""


def saved_moves_folder(state_dir: str, run_id: str) -> str:
    """Where the move list of ``run_id`` is saved: one folder per run, named by
    a digest of the run id so that any run id makes a valid folder name."""
    digest = hashlib.sha256(run_id.encode("utf-8")).hexdigest()[:32]
    return f"{moves_folder(state_dir)}/run={digest}"


def saved_moves(spark: SparkSession, state_dir: str, run_id: str) -> DataFrame | None:
    """The move list saved for ``run_id``, or None when the run is new.

    A list counts as saved once its write has committed (``_SUCCESS``); this
    is a file-system check, not a Spark job.
    """
    folder = saved_moves_folder(state_dir, run_id)
    if not fsutil.exists_file(f"{folder}/_SUCCESS"):
        return None
    return spark.read.schema(SAVED_MOVES).parquet(folder)


def save_moves(moves: DataFrame, state_dir: str, run_id: str, reuse: bool = True, listed=None) -> DataFrame:
    """Save the move list of a run unless one is saved already; return the saved list.

    ``reuse=False`` skips the look-up when the caller has just made it.  The
    accumulator ``listed`` adds up the rows of a list saved now.
    """
    spark = moves.sparkSession
    if reuse:
        existing = saved_moves(spark, state_dir, run_id)
        if existing is not None:
            return existing
    folder = saved_moves_folder(state_dir, run_id)
    ship_package(spark)
    rows = moves.select(*schemas.MOVES.fieldNames()).withColumn("run_id", F.lit(run_id))
    rows = _with_presence(rows, "target_path", "replaces", listed)
    rows.write.mode("overwrite").parquet(folder)
    return spark.read.schema(SAVED_MOVES).parquet(folder)


def _with_presence(rows: DataFrame, path_column: str, name: str, seen=None) -> DataFrame:
    """Add a boolean column: is there anything at each row's path?  ``seen`` counts the rows."""

    def run(batches):
        for batch in batches:
            paths = batch.column(path_column).to_pylist()
            if seen is not None:
                seen.add(len(paths))
            there = fsutil.io_map(fsutil.exists, paths, bool(paths) and fsutil.is_remote(paths[0] or ""))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(there, pa.bool_())], names=[*batch.schema.names, name])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(name, T.BooleanType())]))


def _saved_first(folder: str, move):
    """Let the one task of a small run save its move list, as ``save_moves`` does, and then move."""

    def run(batches):
        listed = list(batches)  # to the end, before any file moves
        part, done = f"{folder}/part-00000.parquet", f"{folder}/_SUCCESS"
        if fsutil.exists_file(done):  # by an earlier attempt of this task
            saved = pq.read_table(io.BytesIO(fsutil.read_bytes(part)))
        elif listed:
            saved = pa.Table.from_batches(listed)
            paths = saved["target_path"].to_pylist()
            there = fsutil.io_map(fsutil.exists, paths, bool(paths) and fsutil.is_remote(paths[0] or ""))
            saved = saved.append_column("replaces", pa.array(there, pa.bool_()))
            data = io.BytesIO()
            pq.write_table(saved, data)
            fsutil.write_file(part, data.getvalue())
            fsutil.write_file(done, b"")
        else:
            return
        yield from move(saved.append_column("waiting", pa.array([True] * len(saved), pa.bool_())).to_batches())

    return run


def _mover(failures=None, copies=False, overwrite=True, handled=None):
    def move_one(movers, row):
        path, rel, size, target = row
        root = path[: len(path) - len(rel) - 1] if rel and path.endswith("/" + rel) else None
        if root is None or target is None:
            return schemas.FAILED, f"refused: '{path}' is not below its source folder", None
        mover = movers.get(root)
        if mover is None:
            mover = movers[root] = fsutil.Mover(root, copies, overwrite)
        if mover.through_link(rel):
            return schemas.FAILED, f"refused: '{fsutil.local_path(path) or path}' passes through a symbolic link", None
        return mover.move(path, target, size)

    def run(batches):
        movers: dict[str, fsutil.Mover] = {}
        for batch in batches:
            cols = batch.to_pydict()
            rows = list(zip(cols["path"], cols["rel_path"], cols["size_bytes"], cols["target_path"]))
            remote = bool(rows) and fsutil.is_remote(rows[0][0])
            results = fsutil.io_map(lambda row: move_one(movers, row), rows, remote)
            if handled is not None:
                handled[0].add(len(rows))
                handled[1].add(sum(size or 0 for size in cols["size_bytes"]))
            out = {name: [] for name in _RECEIPT_ARROW.names}
            for i, (status, error, replaced) in enumerate(results):
                if status == schemas.ALREADY_MOVED and cols["waiting"][i]:
                    status = schemas.MOVED  # by an earlier attempt of this very task
                if status != schemas.FAILED:
                    replaced = bool(cols["replaces"][i])  # what an earlier attempt left there does not count
                if status == schemas.FAILED and failures is not None:
                    failures.add(1)
                out["run_id"].append(cols["run_id"][i])
                out["rel_path"].append(cols["rel_path"][i])
                out["path"].append(cols["path"][i])
                out["size_bytes"].append(cols["size_bytes"][i])
                out["modified_at"].append(cols["modified_at"][i])
                out["target_path"].append(cols["target_path"][i])
                out["status"].append(status)
                out["error"].append(error)
                out["recorded_at"].append(time.time_ns() // 1000)
                out["replaced"].append(replaced)
            yield pa.RecordBatch.from_pydict(out, schema=_RECEIPT_ARROW)

    return run


def move_files(
    moves: DataFrame,
    state_dir: str,
    run_id: str,
    on_error: str = "raise",
    copies: bool = False,
    overwrite: bool = True,
    failures=None,
    handled=None,
    read_back: bool = True,
    one_task: bool = False,
) -> DataFrame | None:
    """Move every file of ``moves`` (``path, rel_path, size_bytes, modified_at,
    target_path``) and return the run's receipts as read back from storage.

    ``on_error="raise"`` records failed receipts and then raises
    :class:`MoveError`; ``on_error="record"`` only records them.

    Where source and target are stores of their own, each file is copied in
    full under a hidden name, renamed, and only then deleted from the source.
    ``copies=True`` does so even if a rename between them seems to work.

    With ``overwrite=False`` a file whose target exists gets a failed receipt
    and stays.  (Object stores can't tell if a name is taken meanwhile.)

    ``failures`` is an accumulator of the caller's that counts failed moves; one
    that has not grown means that no failed receipt was written.  ``handled`` is a
    pair of them that add up the listed files and their bytes.  Without ``read_back``
    the receipts are only written, which saves opening them; it needs ``on_error="record"``.
    ``one_task`` says that the moves are few: a single task saves their list and moves
    them, in one job instead of two.
    """
    if on_error not in ("raise", "record"):
        raise ValueError("on_error must be 'raise' or 'record'")
    if not read_back and on_error == "raise":
        raise ValueError("on_error='raise' has to read the receipts back")
    spark = moves.sparkSession
    ship_package(spark)
    failures = spark.sparkContext.accumulator(0) if failures is None else failures
    failed_before = failures.value
    mover = _mover(failures, copies, overwrite, handled)
    earlier, scratch = saved_moves(spark, state_dir, run_id), None
    folder = saved_moves_folder(state_dir, run_id)
    if one_task and earlier is None and not fsutil.exists_dir(folder):  # nor a list broken off half-way
        rows = moves.select(*schemas.MOVES.fieldNames()).withColumn("run_id", F.lit(run_id)).coalesce(1)
        receipts = rows.mapInArrow(_saved_first(fsutil.locate(folder).uri, mover), schemas.MOVER_RECEIPTS)
    else:
        # Tasks count the rows they save, so that sizing the next job needs no job of its own.
        listed = spark.sparkContext.accumulator(0)
        if earlier is None:
            saved = save_moves(moves, state_dir, run_id, False, listed).withColumn("waiting", F.lit(True))
        else:
            # What an interrupted run has moved is recorded before this one starts,
            # so that a retried task gives the same receipts.
            scratch = scratch_dir(spark, "waiting")
            checked = _with_presence(earlier, "path", "waiting", listed)
            checked.write.parquet(scratch)
            saved = spark.read.schema(checked.schema).parquet(scratch)
        tasks = max(1, math.ceil(listed.value / FILES_PER_MOVE_TASK))
        spread = saved.repartition(tasks, "rel_path") if tasks > 1 else saved.coalesce(1)
        receipts = spread.mapInArrow(mover, schemas.MOVER_RECEIPTS)
    write_run(receipts, receipts_folder(state_dir), run_id)
    if scratch:
        fsutil.remove_own_folder(scratch)
    if not read_back:
        return None
    result = read_runs(spark, receipts_folder(state_dir), schemas.MOVER_RECEIPTS, [run_id])
    # No failure counted means no failed receipt was committed; a count can
    # also come from a retried task attempt, so it is confirmed on the table.
    if (
        on_error == "raise"
        and failures.value > failed_before
        and not result.where(F.col("status") == schemas.FAILED).isEmpty()
    ):
        raise MoveError(
            f"files of run {run_id} failed to move; see the failed receipts in {receipts_folder(state_dir)}"
        )
    return result
