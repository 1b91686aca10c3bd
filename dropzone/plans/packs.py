"""Pack many small files into few large containers, and read them back.

A container is a folder of a Parquet table partitioned by container, with an
index beside it that names the container of each file.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CONTAINER_BYTES = 16 << 20
# One task packs about this many containers' worth of files.
CONTAINERS_PER_TASK = 4

_INDEX = T.StructType(
    [
        T.StructField("rel_path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("container", T.StringType()),
    ]
)
_PACKED = T.StructType([*_INDEX.fields[:3], T.StructField("content", T.BinaryType()), _INDEX["container"]])


def pack_files(files: DataFrame, folder: str, limit: int = CONTAINER_BYTES) -> None:
    """Write ``files`` (rel_path, modified_at, length, content) into containers below a new ``folder``.

    A container holds at most ``limit`` bytes of content, or a single longer
    file; no file is split.  Containers are at least half full on average, but
    for one per task.  Repeated rows are packed as often as they occur.  For
    very large trees, choose a limit that keeps the number of containers, and
    so of folders, below some 100,000.
    """
    total = files.agg(F.sum("length")).first()[0] or 0
    tasks = max(1, math.floor(total / (limit * CONTAINERS_PER_TASK)))
    # Each task cuts its files into stretches that start within the same half
    # container, so the last file of a stretch still fits.  Longer files stand alone.
    half = limit // 2
    long = F.col("length") > half
    task = F.pmod(F.xxhash64("rel_path"), F.lit(tasks))
    in_task = Window.partitionBy("task", "long").orderBy("rel_path", "modified_at")
    placed = files.withColumns({"task": task, "long": long}).repartition(tasks, "task")
    before = F.coalesce(F.sum("length").over(in_task.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    number = F.when(F.col("long"), F.row_number().over(in_task)).otherwise(F.floor(before / half))
    name = F.format_string("%d-%s%d", "task", F.when(F.col("long"), "long-").otherwise(""), number)
    placed.withColumn("container", name).select(*_PACKED.names).write.partitionBy("container").parquet(f"{folder}/containers")
    # The index is read from what was stored, without the content.
    stored = files.sparkSession.read.schema(_PACKED).parquet(f"{folder}/containers")
    stored.select(*_INDEX.names).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Which container holds each file: rel_path, modified_at, length, container."""
    return spark.read.schema(_INDEX).parquet(f"{folder}/index")


def unpack_files(spark: SparkSession, folder: str, names: DataFrame | None = None) -> DataFrame:
    """Packed files with their ``content`` and ``container``: all, or those whose rel_path is in ``names``.

    Given names, the index tells Spark which containers to open.
    """
    packed = spark.read.schema(_PACKED).parquet(f"{folder}/containers")
    if names is None:
        return packed
    wanted = read_index(spark, folder).join(names.select("rel_path"), "rel_path", "left_semi").select("container", "rel_path")
    return packed.join(wanted, ["container", "rel_path"], "left_semi")
