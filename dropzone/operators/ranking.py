"""Number the rows of large groups without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropzone.session import scratch_dir


def number_rows(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``place`` (from 0, in the given order) and ``size`` of each row's group.

    The rows are sorted by range over all tasks and written; only one row per
    group and range is then summed up.
    """
    in_order = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    in_order = in_order.withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", 33))
    folder = scratch_dir(rows.sparkSession, "numbered")
    in_order.write.parquet(folder)
    in_order = rows.sparkSession.read.schema(in_order.schema).parquet(folder)
    parts = in_order.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_count"))
    whole = Window.partitionBy(group)
    before = F.coalesce(F.sum("_count").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(group, "_part", (before - F.col("_first")).alias("_shift"), F.sum("_count").over(whole).alias("size"))
    return in_order.join(parts, [group, "_part"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")
