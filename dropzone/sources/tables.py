"""The landing-area tables an intake deployment keeps.

``inbox_files`` and ``archive_files`` hold a binary-file read of the two
trees (``path, modification_time, length, content``); ``poll_log`` is a
directory watcher's log; ``move_receipts``, ``intake_runs`` and
``task_results`` record what intake runs did.  Each is one Parquet table in a
folder.  Jobs read only the columns they use, so the ``content`` column is
pruned from the scan unless a job needs bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.functions.paths import strip_prefix

# Where the trees recorded in the tables live: paths in the tables are these
# roots followed by '/' and the relative path.
INBOX_ROOT = "file:/srv/landing/inbox"
ARCHIVE_ROOT = "file:/srv/landing/archive"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def with_rel_path(files: DataFrame, root: str) -> DataFrame:
    """Add ``rel_path``, the table path below ``root`` (cut byte for byte)."""
    return files.withColumn("rel_path", strip_prefix(F.col("path"), root.rstrip("/") + "/"))


def tree(spark: SparkSession, tables_dir: str, name: str, root: str, *cols: str) -> DataFrame:
    """A files table with ``rel_path`` and only the named columns besides."""
    df = read_table(spark, tables_dir, name).select("path", *cols)
    return with_rel_path(df, root)
