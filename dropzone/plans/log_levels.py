"""Hourly counts of log entries by level, kept while log files stream in.

Each micro-batch stores the counts of its own files, and a repeated one
replaces them.  Reading adds them up, so no count depends on how files fell
into batches.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropzone import fsutil
from dropzone.streaming.listed import drain_source
from dropzone.streaming.watch import processed_folder

LEVEL_COUNTS = T.StructType().add("hour", "timestamp").add("level", "string").add("n_entries", "long")
# A line that begins with a UTC time, a level in capitals, and a space after each.
_ENTRY = re.compile(rb"(?:\A|(?<=[\r\n]))(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3])):[0-5]\d:[0-5]\d\.\d{3}Z ([A-Z]+) ")


@lru_cache(maxsize=100_000)
def _hour(text: bytes) -> dt.datetime | None:
    try:
        return dt.datetime.strptime(text.decode(), "%Y-%m-%dT%H").replace(tzinfo=dt.timezone.utc)
    except ValueError:  # no such day
        return None


def count_levels(batches):
    """A processing function: log entries per hour and level in all files of a task."""
    counts: Counter = Counter()
    for batch in batches:
        for content in batch["content"]:
            raw = content.as_py().removeprefix(b"\xef\xbb\xbf")
            counts.update(m.groups() for m in _ENTRY.finditer(raw))
    rows = [(hour, level.decode(), n) for (text, level), n in counts.items() if (hour := _hour(text))]
    if rows:
        types = (pa.timestamp("us", tz="UTC"), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=LEVEL_COUNTS.names)


def is_log(rel_path: str = "rel_path") -> Column:
    return F.col(rel_path).rlike(r"(?i)\.log\z")


def stream_levels(spark: SparkSession, source: str, target: str, state_dir: str, checkpoint: str, max_files: int = 10_000) -> DataFrame:
    """Move the log files that arrive below ``source``, and return the counts of all moved so far: hour, level, n_entries."""
    drain_source(spark, source, target, state_dir, checkpoint, max_files, process=(count_levels, LEVEL_COUNTS), condition=is_log())
    folder = processed_folder(state_dir)
    if not fsutil.exists_dir(folder):
        return spark.createDataFrame([], LEVEL_COUNTS)
    counts = spark.read.schema(LEVEL_COUNTS).option("recursiveFileLookup", "true").parquet(folder)
    return counts.groupBy("hour", "level").agg(F.sum("n_entries").alias("n_entries"))
