"""List the files of a tree on the executors.

A tree is listed as a sequence of Spark jobs over a DataFrame of folders (the
frontier).  Each task lists its folders and keeps walking below them until it
has seen a fixed number of entries; folders it has not reached by then become
the next frontier, spread over all tasks.  A small tree is done in one job,
and a big one fans out level by level instead of being walked by one process.
In one huge folder a task only streams the names beyond that number, and the
tasks of the next level look up their sizes and times.
Every level is written as a Parquet table below the checkpoint folder, so the
listing is taken once and later reads (the gate, the saved move list) see the
same files even though the tree keeps changing.

Two rule sets exist:

* default (``all_files=False``): Spark's own listing rules, made exact: no
  empty files, nothing below a segment starting with ``.`` or ``_``, no
  ``._COPYING_`` partial copies; symbolic links are followed.
* ``all_files=True``: every regular file, including empty, hidden and
  underscore-named ones; symbolic links and directories give no row.

Unlike a ``binaryFile`` read, the listing keeps microsecond modification
times, lists names with ``:`` and never gathers the file index on the driver.
"""

from __future__ import annotations

import errno
import math
import os
import stat
from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropzone import fsutil
from dropzone.functions import paths as P
from dropzone.session import scratch_dir, ship_package

# Entries one task lists below a frontier folder before handing the rest on.
ENTRIES_PER_TASK = 20000
# Folders handed on to one task of the next level, while few are.
FOLDERS_PER_TASK = 8
# Beyond this number of tasks folders share them: starting one costs more than listing a few small folders.
WIDE_LEVEL = 64
MOST_FOLDERS_PER_TASK = 512

_WALK_OUT = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("rel_path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)
_WALK_ARROW = pa.schema(
    [
        ("kind", pa.string()),
        ("rel_path", pa.string()),
        ("size_bytes", pa.int64()),
        ("modified_at", pa.timestamp("us", tz="UTC")),
    ]
)


def _skipped_name(name: str) -> bool:
    return name.startswith(".") or name.startswith("_")


def _tasks_for(folders: int, names: int) -> int:
    """How many tasks list what a level has handed on.  Each stops at its budget, whatever its folders hold."""
    few = min(math.ceil(folders / FOLDERS_PER_TASK), WIDE_LEVEL)
    return max(few, math.ceil(folders / MOST_FOLDERS_PER_TASK)) + math.ceil(names / ENTRIES_PER_TASK)


def _walker(root_uri: str, all_files: bool, budget: int, handed_on=None, found=None):
    """A ``mapInArrow`` function from frontier rows to files and new frontier rows.

    ``handed_on`` adds up the new frontier rows, by kind, and ``found`` the files.
    """
    root = fsutil.locate(root_uri)

    def folder(rel: str) -> str:
        return root.path if not rel else f"{root.path.rstrip('/')}/{rel}"

    def local_entry(rel: str, name: str):
        """(kind, name, size, time) of one entry; None if it gives no row."""
        base = folder(rel)
        path = f"{base.rstrip('/')}/{name}"
        try:
            st = os.lstat(path) if all_files else os.stat(path)
        except OSError as exc:
            if exc.errno not in (errno.ENOENT, errno.ENOTDIR, errno.ELOOP):
                raise  # a store that can't answer must not look like an empty one
            return None  # a dangling or looping link, or a file moved meanwhile
        if stat.S_ISDIR(st.st_mode):
            if not all_files and os.path.islink(path) and _loops(root.path, base, name):
                return None
            return "dir", name, None, None
        if stat.S_ISREG(st.st_mode) and (all_files or (st.st_size > 0 and not name.endswith(P.COPYING_SUFFIX))):
            return "file", name, st.st_size, st.st_mtime_ns
        return None

    def local_entries(rel: str):
        """The entries of a folder; beyond the budget only their names, for other tasks to look up."""
        try:
            with os.scandir(folder(rel)) as names:
                shown = (e.name for e in names if all_files or not _skipped_name(e.name))
                for n, name in enumerate(shown):
                    entry = local_entry(rel, name) if n < budget else ("name", name, None, None)
                    if entry:
                        yield entry
        except (FileNotFoundError, NotADirectoryError):
            return

    def remote_entries(rel: str):
        # One listing call gives sizes and times too, so nothing is left to look up.
        from pyarrow import fs as pafs

        fs, base = fsutil.arrow_fs(root.uri if not rel else root.child(rel))
        try:
            infos = fs.get_file_info(pafs.FileSelector(base, recursive=False))
        except FileNotFoundError:
            return
        for info in infos:
            name = info.base_name
            if not all_files and _skipped_name(name):
                continue
            if info.type == pafs.FileType.Directory:
                yield "dir", name, None, None
            elif info.type == pafs.FileType.File:
                if all_files or (info.size > 0 and not name.endswith(P.COPYING_SUFFIX)):
                    yield "file", name, info.size, info.mtime_ns

    entries = local_entries if root.is_local else remote_entries

    def walk(kind: str, start: str):
        """Rows (kind, rel_path, size, time) below one frontier row."""
        queue, seen = deque(), 0
        if kind == "name":
            rel, _, name = start.rpartition("/")
            entry = local_entry(rel, name)
            if entry and entry[0] == "dir":
                queue.append(start)
            elif entry:
                yield "file", start, *entry[2:]
        else:
            queue.append(start)
        while queue and seen < budget:
            rel = queue.popleft()
            seen += 1
            for kind, name, size, mtime_ns in entries(rel):
                seen += 1
                child = f"{rel}/{name}" if rel else name
                if kind == "dir":
                    queue.append(child)
                else:
                    yield kind, child, size, mtime_ns
        for rel in queue:
            yield "dir", rel, None, None

    def run(batches):
        rows = []

        def flush():
            for kind, count in (handed_on or {}).items():
                count.add(sum(r[0] == kind for r in rows))
            if found is not None:
                found.add(sum(r[0] == "file" for r in rows))
            batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _WALK_ARROW)], schema=_WALK_ARROW)
            rows.clear()
            return batch

        for batch in batches:
            for kind, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for found_kind, rel, size, mtime_ns in walk(kind, start or ""):
                    rows.append((found_kind, rel, size, None if mtime_ns is None else mtime_ns // 1000))
                    if len(rows) >= 10000:
                        yield flush()
        if rows:
            yield flush()

    return run


def _loops(root: str, parent: str, name: str) -> bool:
    """A linked folder that leads back to one already entered on this path would never end."""
    target = os.path.realpath(os.path.join(parent, name))
    while len(parent) >= len(root):
        here = os.path.realpath(parent)
        if here == target or here.startswith(target.rstrip("/") + "/"):
            return True
        if parent == os.path.dirname(parent):
            break
        parent = os.path.dirname(parent)
    return False


def scan_files(spark: SparkSession, root: str, all_files: bool = False) -> DataFrame:
    """List the files below ``root`` without reading their content.

    Returns ``path, rel_path, size_bytes, modified_at`` (see
    :data:`dropzone.schemas.FILES`); ``path`` is the unescaped URI of the file
    and ``rel_path`` its path below ``root``.  Raises ``FileNotFoundError``
    when ``root`` is not a folder.
    """
    return list_tree(spark, root, all_files)[0]


def list_tree(spark: SparkSession, root: str, all_files: bool = False) -> tuple[DataFrame, int]:
    """:func:`scan_files` together with the number of files listed, which the
    listing tasks count as they go, so a gate on it costs no extra job."""
    files, found, _folder = list_tree_in(spark, root, all_files)
    return files, found


def list_tree_in(spark: SparkSession, root: str, all_files: bool = False) -> tuple[DataFrame, int, str]:
    """:func:`list_tree` and the folder holding the listing's tables, for a
    caller that copies the listing elsewhere and then removes that folder."""
    ship_package(spark)
    loc = fsutil.locate(root)
    if not fsutil.exists_dir(loc.uri):
        raise FileNotFoundError(f"input folder does not exist: {root}")
    out_dir = scratch_dir(spark, "listing")
    # A range, as rows given from Python would start a second set of Python workers on the executors.
    frontier = spark.range(0, 1, 1, 1).select(F.lit("dir").alias("kind"), F.lit("").alias("rel_path"))
    level = 0
    found = spark.sparkContext.accumulator(0)
    while True:
        # Tasks report what they hand on, so no extra job is needed to learn
        # whether another level follows.
        handed_on = {kind: spark.sparkContext.accumulator(0) for kind in ("dir", "name")}
        walk = _walker(loc.uri, all_files, ENTRIES_PER_TASK, handed_on, found)
        level_dir = f"{out_dir}/level={level}"
        frontier.mapInArrow(walk, _WALK_OUT).write.mode("overwrite").parquet(level_dir)
        folders, names = (handed_on[kind].value for kind in ("dir", "name"))
        if not folders + names:
            break
        nxt = spark.read.schema(_WALK_OUT).parquet(level_dir).where(F.col("kind") != "file")
        frontier = nxt.select("kind", "rel_path").repartition(_tasks_for(folders, names), "rel_path")
        level += 1
    files = (
        spark.read.schema(_WALK_OUT)
        .parquet(*[f"{out_dir}/level={i}" for i in range(level + 1)])
        .where(F.col("kind") == "file")
    )
    listed = files.select(
        F.concat(F.lit(loc.uri.rstrip("/") + "/"), F.col("rel_path")).alias("path"),
        "rel_path",
        "size_bytes",
        "modified_at",
    )
    return listed, found.value, out_dir
