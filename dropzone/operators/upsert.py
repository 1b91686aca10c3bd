"""Keyed tables updated by upsert: batches stored side by side, merged on reading.

An upsert reduces its rows to one per key and writes them to folders named
after their batches.  Repeating a batch replaces only its own rows, an
interrupted write harms no other batch, and the cost of a batch depends on
its own size, not on the table's.  Reading keeps, per key, the row that is
greatest by an ordering column, so the order in which batches came does not
matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropzone import fsutil
from dropzone.operators.receipts import write_runs

BATCH = "_batch"


def greatest_rows(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Per key the row with the greatest ``order`` (ties keep any one of the tied rows)."""
    cols = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*cols), order).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])
        .select(*df.columns)
    )


def upsert(rows: DataFrame, folder: str, keys: Sequence[str], order: Column, batch: str | Column) -> None:
    """Add ``rows`` to the keyed table at ``folder``.

    ``batch`` names the batch that all rows belong to, or is a column that
    gives each row's batch; batches stored earlier under the same names are
    replaced.  No rows change nothing.
    """
    one = isinstance(batch, str)
    named = greatest_rows(rows, keys, order).withColumn(BATCH, F.lit(batch) if one else batch)
    write_runs(named, folder, BATCH, rebalance=not one)


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows of all batches, before they are merged; none for a table not yet written."""
    if not fsutil.exists_dir(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())


def read_keyed(spark: SparkSession, folder: str, schema: T.StructType, keys: Sequence[str], order: Column) -> DataFrame:
    """The table's current rows, one per key."""
    return greatest_rows(read_batches(spark, folder, schema), keys, order)


def compact(spark: SparkSession, folder: str, into: str, schema: T.StructType, keys: Sequence[str], order: Column) -> None:
    """Write the current rows as the first batch of a new table at ``into``.

    Later upserts can go to the new table, also repeats of batches that it
    already holds.  The old table is left as it is.
    """
    if fsutil.exists_dir(into):
        raise ValueError(f"{into} exists already")
    upsert(read_batches(spark, folder, schema), into, keys, order, "compacted")
