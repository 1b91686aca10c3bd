"""Table shapes shared by the intake operators.

A listing row describes one file below a root; a move row adds where it goes;
a receipt records what happened to it in one run.  ``rel_path`` (the path below
the root, ``/``-separated) is the key of a file within a run.
"""

from pyspark.sql import types as T

FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("rel_path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

MOVES = T.StructType(list(FILES.fields) + [T.StructField("target_path", T.StringType())])

# The receipt columns, in the order the receipt table stores them.
RECEIPTS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("rel_path", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("target_path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

# Receipts written by the mover also say whether the target existed before.
MOVER_RECEIPTS = T.StructType(list(RECEIPTS.fields) + [T.StructField("replaced", T.BooleanType())])

LINES = T.StructType(
    [
        T.StructField("rel_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# What a binary-file read of a tree gives, and what the landing tables hold.
BINARY_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

MOVED = "moved"
ALREADY_MOVED = "already_moved"
FAILED = "failed"
