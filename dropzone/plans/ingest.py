"""The intake job: locate, gate, move, read back.

``ingest`` lists the files waiting below ``source``, stops when there are
none, moves them below ``target`` keeping their relative paths, records a
receipt per file under ``state_dir`` and returns the moved files' bytes as
read from the target.  It composes the operators of this package; each step
is a Spark job, and no file list passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropzone import fsutil, schemas
from dropzone.operators.gate import has_data
from dropzone.operators.move import move_files, saved_moves
from dropzone.operators.naming import with_target_path
from dropzone.operators.pick import pick_files
from dropzone.operators.process import process_files
from dropzone.sources.content import with_content
from dropzone.sources.listing import list_tree_in, scan_files

CONTENT = T.StructType(list(schemas.MOVER_RECEIPTS.fields) + [T.StructField("content", T.BinaryType())])

# (fn, schema) for a mapInArrow function, or (fn, schema, "pandas") for mapInPandas.
Process = tuple


def check_locations(source: str, target: str, state_dir: str) -> None:
    """Refuse a target or state folder inside the source: its files would be
    listed as input on the next run."""
    for name, folder in (("target", target), ("state", state_dir)):
        if fsutil.is_inside(folder, source) or fsutil.is_inside(fsutil.resolved(folder), fsutil.resolved(source)):
            raise ValueError(f"the {name} folder {folder!r} lies inside the source folder {source!r}")
    if not fsutil.exists_dir(fsutil.locate(source).uri):
        raise FileNotFoundError(f"input folder does not exist: {source}")


def plan_moves(
    spark: SparkSession,
    source: str,
    target: str,
    limit: int | None = None,
    all_files: bool = False,
    order_by: Sequence[str] = ("rel_path",),
) -> DataFrame:
    """The files a run would take, with their target paths (not yet saved)."""
    return _planned(scan_files(spark, source, all_files), target, limit, order_by)


def _planned(files: DataFrame, target: str, limit: int | None, order_by: Sequence[str]) -> DataFrame:
    return with_target_path(files if limit is None else pick_files(files, limit, order_by), fsutil.locate(target).uri)


def run_moves(
    spark: SparkSession,
    source: str,
    target: str,
    state_dir: str,
    run_id: str,
    limit: int | None = None,
    all_files: bool = False,
    order_by: Sequence[str] = ("rel_path",),
    on_error: str = "raise",
    condition: Column | None = None,
    copies: bool = False,
) -> DataFrame | None:
    """Move the files of one run and return its receipts, or None when the
    gate finds nothing (then nothing is written).

    A repeated ``run_id`` reuses the run's saved move list instead of listing
    the source again.
    """
    check_locations(source, target, state_dir)
    moves = saved_moves(spark, state_dir, run_id)
    if moves is not None:
        return move_files(moves, state_dir, run_id, on_error, copies)
    files, found, listing = list_tree_in(spark, source, all_files)
    try:
        if not found or condition is not None and not has_data(files, condition):
            return None
        files = files if condition is None else files.where(condition)
        return move_files(_planned(files, target, limit, order_by), state_dir, run_id, on_error, copies)
    finally:
        # Once the move list is saved under state_dir the listing is not read again.
        fsutil.remove_own_folder(listing)


def ingest(
    spark: SparkSession,
    source: str,
    target: str,
    state_dir: str,
    run_id: str,
    limit: int | None = None,
    all_files: bool = False,
    order_by: Sequence[str] = ("rel_path",),
    process: Process | None = None,
    on_error: str = "raise",
    condition: Column | None = None,
    copies: bool = False,
) -> DataFrame:
    """Run one intake and return the moved files with their content.

    The result has the receipt columns plus ``content``, the bytes read from
    the target after the move, for files whose status is ``moved`` or
    ``already_moved``.  With ``process=(fn, schema)`` the result is instead
    ``fn`` applied with ``mapInArrow`` to those rows, on the executors
    (``process=(fn, schema, "pandas")`` uses ``mapInPandas``).  An empty
    source gives an empty result and writes nothing.

    ``condition`` takes only the listed files for which it is true (of
    ``path``, ``rel_path``, ``size_bytes`` and ``modified_at``), before any
    ``limit``; the others stay where they are.  ``copies`` is for separate
    stores, see ``move_files``.
    """
    receipts = run_moves(spark, source, target, state_dir, run_id, limit, all_files, order_by, on_error, condition, copies)
    if receipts is None:
        content = spark.createDataFrame([], CONTENT)
    else:
        arrived = receipts.where(F.col("status").isin(schemas.MOVED, schemas.ALREADY_MOVED))
        content = with_content(arrived, path_col="target_path")
    if process is not None:
        return process_files(content, *process)
    return content
