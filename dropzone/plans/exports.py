"""Take in CSV exports: move them, and load their records into a table.

A record is ``record_id,code,amount,booked_on,memo``; quotes are ordinary
characters.  Nothing is dropped silently: what can't be read goes to a second
table, with its place and the reason.
"""

from __future__ import annotations

import gzip
import re
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropzone import fsutil
from dropzone.operators.receipts import partition_folder
from dropzone.plans.ingest import ingest

HEADER = b"record_id,code,amount,booked_on,memo"
# A line number of null stands for the whole file.
LINES = T.StructType().add("rel_path", "string").add("line_no", "long").add("line", "binary").add("problem", "string")
RECORDS = (
    T.StructType().add("rel_path", "string").add("line_no", "long").add("record_id", "long").add("code", "string")
    .add("amount", "decimal(18,2)").add("booked_on", "date").add("memo", "string")
)
LINES_PER_BATCH = 50_000
_LINE_END = re.compile(rb"\r\n|\r|\n")


def is_csv_export(rel_path: str = "rel_path", size_bytes: str = "size_bytes") -> Column:
    """Non-empty files named ``.csv`` or ``.csv.gz``, in any case."""
    return (F.col(size_bytes) > 0) & F.col(rel_path).rlike(r"(?i)\.csv(\.gz)?\z")


def export_lines(batches):
    """A processing function: the numbered lines of each file, decompressed if it is gzip.

    Lines end at LF, CR LF or CR.  Empty lines and headers are left out.
    """

    def batch(rows: list) -> pa.RecordBatch:
        types = (pa.string(), pa.int64(), pa.binary(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=LINES.names)

    rows: list = []
    for files in batches:
        for rel_path, content in zip(files["rel_path"].to_pylist(), files["content"]):
            raw = content.as_py()
            if raw.startswith(b"\x1f\x8b"):
                try:
                    raw = gzip.decompress(raw)
                except (OSError, EOFError, zlib.error) as problem:
                    rows.append((rel_path, None, None, f"broken gzip: {problem}"))
                    continue
            start, number = 3 if raw.startswith(b"\xef\xbb\xbf") else 0, 0
            while start < len(raw):
                end = _LINE_END.search(raw, start)
                line, start, number = raw[start : end.start() if end else len(raw)], end.end() if end else len(raw), number + 1
                if line and line != HEADER:
                    rows.append((rel_path, number, line, None))
                    if len(rows) >= LINES_PER_BATCH:
                        yield batch(rows)
                        rows = []
    if rows:
        yield batch(rows)


def parse_records(lines: DataFrame) -> DataFrame:
    """Add the five fields, typed, and say in ``problem`` why a line is no record."""
    text = F.col("line").cast("string")
    fields = F.split(text, ",", -1)
    record_id, code, amount, booked_on, memo = (F.get(fields, F.lit(i)) for i in range(5))
    day = F.when(booked_on.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), booked_on.try_cast("date"))
    problem = (
        F.when(F.col("problem").isNotNull(), F.col("problem"))
        .when(~F.is_valid_utf8(text), "invalid UTF-8")
        .when(F.contains(text, F.lit("\x00")), "NUL byte")
        .when(F.size(fields) != 5, "not five fields")
        .when(~record_id.rlike(r"\A[0-9]{1,18}\z"), "record_id")
        .when(~amount.rlike(r"\A-?[0-9]{1,16}\.[0-9]{2}\z"), "amount")
        .when(day.isNull(), "booked_on")
    )
    return lines.select(
        "rel_path", "line_no", "line", problem.alias("problem"), record_id.try_cast("long").alias("record_id"), code.alias("code"),
        amount.try_cast("decimal(18,2)").alias("amount"), day.alias("booked_on"), memo.alias("memo"),
    )


def load_exports(
    spark: SparkSession, source: str, target: str, state_dir: str, run_id: str, condition: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Move the CSV exports waiting below ``source`` and load them: records, and quarantined lines.

    ``condition`` selects the files (by default ``is_csv_export``); others stay.
    They are read from the target, once, after the move.  Both tables lie under
    ``state_dir``, in a folder for each run, which a repeated run replaces.  If
    no file meets the condition, nothing is written and both are empty.

    Quarantined rows have rel_path, line_no (null for a whole file), line
    (its bytes) and problem.
    """
    condition = is_csv_export() if condition is None else condition
    lines = ingest(spark, source, target, state_dir, run_id, condition=condition, process=(export_lines, LINES))
    parsed = parse_records(lines)
    folder = partition_folder(f"{fsutil.locate(state_dir).uri}/exports", "run_id", run_id)
    schema = T.StructType(parsed.schema.fields)
    if fsutil.exists_dir(partition_folder(f"{fsutil.locate(state_dir).uri}/receipts", "run_id", run_id)):
        kept = parsed.withColumn("line", F.when(F.col("problem").isNotNull(), F.col("line")))
        kept.withColumn("quarantined", F.col("problem").isNotNull()).write.mode("overwrite").partitionBy("quarantined").parquet(folder)
        loaded = spark.read.schema(schema.add("quarantined", "boolean")).parquet(folder)
    else:
        loaded = spark.createDataFrame([], schema.add("quarantined", "boolean"))
    return loaded.where("not quarantined").select(*RECORDS.names), loaded.where("quarantined").select(*LINES.names)
