"""Receipt tables: one folder per run, written once and read back.

Receipts are Parquet partitioned by ``run_id``.  A write replaces only the
folders of the runs it contains (dynamic partition overwrite), so repeating
a run leaves a single copy of its rows and never touches other runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropzone import fsutil, schemas

# Priority of receipt statuses when two receipts of a file tie on time.
STATUS_RANK = {schemas.ALREADY_MOVED: 3, schemas.MOVED: 2, schemas.FAILED: 1}


def status_rank(status="status"):
    col = F.col(status) if isinstance(status, str) else status
    expr = F.lit(0)
    for name, rank in sorted(STATUS_RANK.items(), key=lambda kv: kv[1]):
        expr = F.when(col == name, F.lit(rank)).otherwise(expr)
    return expr


def write_runs(df: DataFrame, folder: str, partition_col: str = "run_id", rebalance: bool = True) -> None:
    """Write rows into one sub-folder per value of ``partition_col``, replacing
    those sub-folders only.

    Rows are rebalanced by run first: adaptive execution splits a run that
    holds most of the rows over several tasks and packs small runs together,
    so neither a huge run nor many tiny ones make a bad file layout.  Rows that
    come straight from a side-effecting task (the mover) are written where they
    are, so no shuffle sits between the side effect and its record.
    """
    if rebalance:
        df = df.hint("rebalance", partition_col)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(folder)
    )


# Characters escaped in partition folder names (the Hive layout Spark uses):
# control characters and these, each written as %XX.
_ESCAPED = set(chr(c) for c in range(1, 32)) | set('"#%\'*/:=?\\\x7f{[]^')


def partition_folder(folder: str, column: str, value: str | None) -> str:
    """The sub-folder holding one value of a partition column."""
    if value is None or value == "":
        name = "__HIVE_DEFAULT_PARTITION__"
    else:
        name = "".join(f"%{ord(ch):02X}" if ch in _ESCAPED else ch for ch in value)
    return f"{folder.rstrip('/')}/{column}={name}"


def write_run(df: DataFrame, folder: str, run_id: str) -> None:
    """Write the rows of a single run straight into its partition folder."""
    df.drop("run_id").write.mode("overwrite").parquet(partition_folder(folder, "run_id", run_id))


def read_runs(spark: SparkSession, folder: str, schema: T.StructType, run_ids=None) -> DataFrame:
    """Read a run-partitioned table back with its original column order.

    For a single run only its own folder is listed, so reading one run back
    does not grow with the number of runs stored beside it.
    """
    if run_ids is not None and len(run_ids) == 1:
        part = partition_folder(folder, "run_id", run_ids[0])
        if fsutil.exists_dir(part):
            df = spark.read.schema(schema).option("basePath", folder).parquet(part)
            return df.select(*schema.fieldNames())
    df = spark.read.schema(schema).parquet(folder)
    if run_ids is not None:
        df = df.where(F.col("run_id").isin(list(run_ids)))
    return df.select(*schema.fieldNames())


def write_receipts(receipts: DataFrame, state_dir: str, run_id: str | None = None) -> DataFrame:
    """Persist receipts, one folder per run, and return them as read back.

    With ``run_id`` every row is stamped with it; otherwise the rows' own
    ``run_id`` values decide the folders.
    """
    if run_id is not None:
        receipts = receipts.withColumn("run_id", F.lit(run_id))
    schema = T.StructType([receipts.schema[c] for c in receipts.columns])
    if "run_id" not in schema.fieldNames():
        raise ValueError("receipts need a run_id column or a run_id argument")
    folder = receipts_folder(state_dir)
    write_runs(receipts, folder)
    spark = receipts.sparkSession
    ids = [run_id] if run_id is not None else None
    return read_runs(spark, folder, schema, ids)


def receipts_folder(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/receipts"


def moves_folder(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/moves"
