"""Undo an intake: bring moved files back from the archive, never over newer ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropzone import fsutil, schemas
from dropzone.functions import paths as P
from dropzone.operators.move import move_files
from dropzone.operators.receipts import partition_folder, receipts_folder, write_run
from dropzone.sources.listing import scan_files

RESTORED, MISSING, CHANGED, NAME_TAKEN = "restored", "missing", "changed", "name_taken"
_PLANNED = T.StructType([*schemas.FILES.fields, T.StructField("target_path", T.StringType()), T.StructField("outcome", T.StringType())])


def plan_restore(receipts: DataFrame, archived: DataFrame, waiting: DataFrame) -> DataFrame:
    """What can be done for each moved file, by its latest receipt.

    ``archived`` and ``waiting`` are listings of the two trees.  The first
    that applies: missing from the archive, changed in size since, its name
    taken by a newer file, or else to be restored.
    """
    moved = receipts.where(F.col("status").isin(schemas.MOVED, schemas.ALREADY_MOVED))
    latest = moved.groupBy("rel_path").agg(F.max_by("size_bytes", F.struct("recorded_at", "size_bytes")).alias("moved_size"))
    taken = waiting.select("rel_path").distinct().withColumn("taken", F.lit(True))
    both = latest.join(archived, "rel_path", "left").join(taken, "rel_path", "left")
    outcome = (
        F.when(F.col("path").isNull(), MISSING)
        .when(~F.col("size_bytes").eqNullSafe(F.col("moved_size")), CHANGED)
        .when(F.col("taken"), NAME_TAKEN)
        .otherwise(RESTORED)
    )
    return both.select(*schemas.FILES.names, outcome.alias("outcome"))


def restore_files(spark: SparkSession, receipts: DataFrame, archive: str, inbox: str, state_dir: str, run_id: str) -> DataFrame:
    """Bring the files that ``receipts`` says were moved back from ``archive`` to ``inbox``.

    Returns one row per such file: rel_path, outcome (see ``plan_restore``) and
    target_path, where a restored file now lies.  The outcomes are saved before
    anything moves, so an interrupted restore can be repeated under its
    ``run_id``.  Every row gets a receipt; for files left alone it says why.  A
    file that arrives under the name during the restore is kept, too.
    """
    folder = partition_folder(f"{fsutil.locate(state_dir).uri}/restores", "run_id", run_id)
    if not fsutil.exists_file(f"{folder}/_SUCCESS"):
        planned = plan_restore(receipts, scan_files(spark, archive, all_files=True), scan_files(spark, inbox, all_files=True))
        planned = planned.withColumn("target_path", P.target_path(fsutil.locate(inbox).uri, "rel_path"))
        planned.select(*_PLANNED.names).write.mode("overwrite").parquet(folder)
    planned = spark.read.schema(_PLANNED).parquet(folder)
    left = planned.where(F.col("outcome") != RESTORED).withColumns(
        {"run_id": F.lit(run_id), "status": F.lit(schemas.FAILED), "error": F.concat(F.lit("not restored: "), "outcome"), "recorded_at": F.current_timestamp()}
    )
    write_run(left.select(*schemas.RECEIPTS.names).withColumn("replaced", F.lit(None).cast("boolean")), receipts_folder(state_dir), f"{run_id}__left")
    done = move_files(planned.where(F.col("outcome") == RESTORED), state_dir, run_id, on_error="record", overwrite=False)
    failed = done.where(F.col("status") == schemas.FAILED).select("rel_path", "error")
    late = F.when(F.col("error").endswith("exists"), NAME_TAKEN).when(F.col("error").isNotNull(), MISSING).otherwise(F.col("outcome"))
    result = planned.join(failed, "rel_path", "left").withColumn("outcome", late)
    return result.select("rel_path", "outcome", F.when(F.col("outcome") == RESTORED, F.col("target_path")).alias("target_path"))
