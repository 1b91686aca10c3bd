"""What waits in a tree: per-file and per-folder reports over a files table.

Inputs are files tables with ``path, rel_path, length, modification_time``
(and ``content`` where bytes matter).  Everything is built-in Spark
expressions; the one exception, Unicode normalisation for case-insensitive
collisions, is an Arrow-batched pandas UDF.  Aggregations are partial
(map-side) so a producer folder holding a large share of the files does not
load one task, and groups over content use digests so file bytes are never
shuffled.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropzone.functions import content as C
from dropzone.functions import paths as P
from dropzone.operators import naming
from dropzone.operators.lines import emit_lines
from dropzone.operators.pick import pick_files, rank_rows
from dropzone.session import ship_package


def with_file_name(files: DataFrame) -> DataFrame:
    return naming.with_file_name(files).select("rel_path", "file_name")


def with_target_path(files: DataFrame, target: str) -> DataFrame:
    return naming.with_target_path(files, target).select("rel_path", "target_path")


def first_files(files: DataFrame, n: int) -> DataFrame:
    """The ``n`` smallest rel_paths (UTF-8 byte order), numbered from 1."""
    top = pick_files(files.select("rel_path", F.col("length").alias("size_bytes")), n)
    return rank_rows(top, ["rel_path"]).select("rank", "rel_path", "size_bytes")


def oldest_files(files: DataFrame, n: int = 20) -> DataFrame:
    top = files.select("rel_path", "modification_time", "length").orderBy("modification_time", "rel_path").limit(n)
    return rank_rows(top, ["modification_time", "rel_path"]).select("rank", "rel_path", "modification_time", "length")


def largest_files(files: DataFrame, n: int = 20) -> DataFrame:
    top = files.select("rel_path", "length").orderBy(F.col("length").desc(), "rel_path").limit(n)
    return rank_rows(top, [F.col("length").desc(), F.col("rel_path")]).select("rank", "rel_path", "length")


def lines_of(files: DataFrame) -> DataFrame:
    """One row per text line of each file (see :func:`dropzone.operators.lines.emit_lines`)."""
    return emit_lines(files)


def files_by_extension(files: DataFrame) -> DataFrame:
    return (
        files.select(P.extension(P.file_name("path")).alias("extension"), "length")
        .groupBy("extension")
        .agg(F.count(F.lit(1)).alias("n_files"), F.sum("length").cast("long").alias("total_bytes"))
    )


def backlog_by_folder(files: DataFrame) -> DataFrame:
    return (
        files.select(P.folder("rel_path").alias("folder"), "length", "modification_time")
        .groupBy("folder")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum("length").cast("long").alias("total_bytes"),
            F.min("modification_time").alias("oldest_modified"),
            F.max("modification_time").alias("newest_modified"),
        )
    )


def size_percentiles(files: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50, p90 and p99 of file size per producer folder.

    ``percentile_approx`` keeps a bounded quantile summary per task and merges
    them, so a folder with most of the files costs no more memory than a small
    one; with ``accuracy`` 10000 the rank error is at most n/10000.
    """
    pct = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return (
        files.select(P.folder("rel_path").alias("folder"), "length")
        .groupBy("folder")
        .agg(F.count(F.lit(1)).alias("n_files"), pct.alias("p"))
        .select(
            "folder",
            "n_files",
            F.col("p")[0].cast("long").alias("p50"),
            F.col("p")[1].cast("long").alias("p90"),
            F.col("p")[2].cast("long").alias("p99"),
        )
    )


def skipped_by_default_scan(files: DataFrame) -> DataFrame:
    reason = P.skip_reason("rel_path", "length")
    return files.select("rel_path", "length", reason.alias("reason")).where(F.col("reason").isNotNull())


def awkward_names(files: DataFrame) -> DataFrame:
    flags = P.awkward_flags("rel_path")
    return files.where(P.is_awkward("rel_path")).select("rel_path", *[c.alias(k) for k, c in flags.items()])


def basename_collisions(files: DataFrame) -> DataFrame:
    return (
        files.select(P.file_name("path").alias("file_name"), "rel_path")
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("n_paths"), F.min("rel_path").alias("first_rel_path"))
        .where(F.col("n_paths") >= 2)
    )


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """NFC normalisation followed by full Unicode lower-casing."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).lower())


def case_insensitive_collisions(files: DataFrame) -> DataFrame:
    """Paths that collide on a case-insensitive, normalising file system.

    Groups are counted by aggregation and joined back, so no group is ever
    gathered into one row.
    """
    ship_package(files.sparkSession)
    folded = files.select("rel_path", fold_name("rel_path").alias("folded"))
    sizes = folded.groupBy("folded").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") >= 2)
    return folded.join(sizes, "folded").select("rel_path", "group_size")


def _digests(files: DataFrame) -> DataFrame:
    return files.select(
        "rel_path",
        "length",
        "modification_time",
        C.md5_hex("content").alias("md5"),
        C.sha256_hex("content").alias("sha256"),
    )


def content_digests(files: DataFrame) -> DataFrame:
    return files.select(
        "rel_path", "length", C.md5_hex("content").alias("md5"), C.sha256_hex("content").alias("sha256")
    )


def duplicate_content_groups(files: DataFrame) -> DataFrame:
    """Groups of identical bytes, keyed by length, MD5 and SHA-256.

    Digests are computed where the bytes are read, so only a few dozen bytes
    per file are shuffled.
    """
    return (
        _digests(files.where(F.col("length") > 0))
        .groupBy("length", "md5", "sha256")
        .agg(F.count(F.lit(1)).alias("n_files"), F.min("rel_path").alias("first_rel_path"))
        .where(F.col("n_files") >= 2)
        .select(F.col("md5").alias("content_md5"), "length", "n_files", "first_rel_path")
    )


def archive_overwrites(inbox: DataFrame, archive: DataFrame) -> DataFrame:
    """Inbox files whose relative path already exists in the archive.

    Both sides are reduced to digests before the join, so content is compared
    without moving it.
    """
    cols = ["rel_path", "length", "modification_time", C.sha256_hex("content").alias("sha256")]
    a = inbox.select(*cols).alias("i")
    b = archive.select(*cols).alias("a")
    return a.join(b, "rel_path").select(
        "rel_path",
        F.col("i.length").alias("inbox_length"),
        F.col("a.length").alias("archive_length"),
        (
            (F.col("i.length") == F.col("a.length")) & (F.col("i.sha256") == F.col("a.sha256"))
        ).alias("same_content"),
        (F.col("i.modification_time") > F.col("a.modification_time")).alias("inbox_newer"),
    )


def encoding_report(files: DataFrame) -> DataFrame:
    prof = C.encoding_profile("content")
    return files.where(F.col("length") > 0).select("rel_path", *[c.alias(k) for k, c in prof.items()])
