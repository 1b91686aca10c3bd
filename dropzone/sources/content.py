"""Read file bytes into rows, on the executors.

Reading goes through Python tasks rather than a ``binaryFile`` scan because
the latter cannot open names containing ``:``.  Paths are never collected:
the DataFrame of paths is mapped partition by partition, and each output
Arrow batch is cut at a bounded number of bytes so a few large files do not
build one huge batch.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropzone import fsutil
from dropzone.session import ship_package
from dropzone.sources.listing import scan_files

# Content bytes gathered into one output batch before it is handed to Spark.  A
# task holds a few copies of a batch, and every core of an executor runs a task.
BATCH_BYTES = 4 << 20

# Bytes and files one reading task takes on when a listing is spread out.
BYTES_PER_READ_TASK = 64 << 20
FILES_PER_READ_TASK = 2000


def _reader(path_index: int):
    def run(batches):
        for batch in batches:
            paths = batch.column(path_index).to_pylist()
            start, size, blobs = 0, 0, []
            remote = bool(paths) and fsutil.is_remote(paths[0])
            # Local files are read one at a time.  On a remote store a few are
            # read ahead, so that the waits overlap.
            step = fsutil.REMOTE_IO_THREADS if remote else 1
            for lo in range(0, len(paths), step):
                for offset, data in enumerate(fsutil.io_map(fsutil.read_bytes, paths[lo : lo + step], remote)):
                    i = lo + offset
                    blobs.append(data)
                    size += len(data)
                    if size >= BATCH_BYTES:
                        yield _with_content(batch.slice(start, i + 1 - start), blobs)
                        start, size, blobs = i + 1, 0, []
            if start < len(paths):
                yield _with_content(batch.slice(start), blobs)

    return run


def _with_content(batch: pa.RecordBatch, blobs) -> pa.RecordBatch:
    schema = pa.schema(list(batch.schema) + [pa.field("content", pa.binary())])
    return pa.RecordBatch.from_arrays(list(batch.columns) + [pa.array(blobs, type=pa.binary())], schema=schema)


def with_content(files: DataFrame, path_col: str = "path", spread: bool = True, known: tuple[int, int] | None = None) -> DataFrame:
    """Add a binary ``content`` column holding the exact bytes of each row's file.

    With ``spread`` (and a ``size_bytes`` column) the rows are first spread
    over enough tasks that each reads about 64 MB or 2,000 files: a listing
    of a whole tree can arrive as a single partition, and reading all of its
    bytes in one task would not scale.  A caller that knows about how many files
    and bytes there are passes them as ``known``, which saves counting them.
    """
    spark = files.sparkSession
    ship_package(spark)
    if spread and "size_bytes" in files.columns:
        files = _spread(files, path_col, known)
    out = T.StructType(list(files.schema.fields) + [T.StructField("content", T.BinaryType())])
    return files.mapInArrow(_reader(files.columns.index(path_col)), out)


def _spread(files: DataFrame, path_col: str, known: tuple[int, int] | None) -> DataFrame:
    n_files, n_bytes = known or files.agg(F.count(F.lit(1)), F.sum("size_bytes")).first()
    if not n_files:
        return files
    tasks = max(math.ceil((n_bytes or 0) / BYTES_PER_READ_TASK), math.ceil(n_files / FILES_PER_READ_TASK))
    return files.repartition(tasks, path_col) if tasks > 1 else files


def read_content(spark: SparkSession, root_or_files, all_files: bool = False) -> DataFrame:
    """The bytes of every visible file below a folder, or of every row of a
    DataFrame with a ``path`` column: no decoding, no line-end changes, gzip
    left compressed, byte-order marks kept."""
    files = scan_files(spark, root_or_files, all_files) if isinstance(root_or_files, str) else root_or_files
    return with_content(files)
