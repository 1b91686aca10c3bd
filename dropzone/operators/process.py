"""Apply a user function to file bytes on the executors.

By default the function follows ``mapInArrow``: it receives an iterator of
Arrow record batches holding the rows (with their ``content``) and yields
batches of its own schema.  With ``style="pandas"`` it follows
``mapInPandas`` and receives pandas DataFrames instead.  Either way batches,
never single rows, cross the JVM/Python boundary.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dropzone.session import ship_package


def process_files(content: DataFrame, fn: Callable, schema: T.StructType | str, style: str = "arrow") -> DataFrame:
    ship_package(content.sparkSession)
    if style == "pandas":
        return content.mapInPandas(fn, schema)
    if style != "arrow":
        raise ValueError("style must be 'arrow' or 'pandas'")
    return content.mapInArrow(fn, schema)


LINE_FEED_COUNTS = T.StructType(
    [T.StructField("rel_path", T.StringType()), T.StructField("n_newlines", T.LongType())]
)


def count_line_feeds(batches):
    """A processing function: the number of 0x0A bytes in each file's content.

    Bytes are counted raw, so CR, invalid UTF-8 and compressed data need no
    decoding first.
    """
    for batch in batches:
        counts = pc.count_substring(batch.column("content").cast(pa.large_binary()), pattern=b"\n")
        yield pa.RecordBatch.from_arrays(
            [batch.column("rel_path"), pc.fill_null(counts.cast(pa.int64()), 0)],
            names=["rel_path", "n_newlines"],
        )


FILE_DIGESTS = T.StructType(
    [
        T.StructField("rel_path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("content_md5", T.StringType()),
    ]
)


def digest_files(batches):
    """A processing function: the MD5 of each file's bytes, beside its size and receipt status."""
    for batch in batches:
        digests = [hashlib.md5(content.as_buffer()).hexdigest() for content in batch.column("content")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in FILE_DIGESTS.names[:-1]), pa.array(digests, pa.string())], names=FILE_DIGESTS.names
        )
