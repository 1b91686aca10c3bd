"""Name and destination columns for a listing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dropzone.functions import paths as P


def with_file_name(files: DataFrame) -> DataFrame:
    """Add ``file_name``, the text after the last '/' of ``path``, as stored."""
    return files.withColumn("file_name", P.file_name("path"))


def with_target_path(files: DataFrame, target: str) -> DataFrame:
    """Add ``target_path`` = target + '/' + rel_path, byte for byte, making a
    move list.  ``target`` is used as given; :func:`dropzone.plans.ingest.plan_moves`
    passes it spelled as a URI like the listing's paths."""
    return files.withColumn("target_path", P.target_path(target, "rel_path"))
