"""A text view of file bytes: one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.functions.content import text_lines


def emit_lines(content: DataFrame) -> DataFrame:
    """``rel_path, line_no, line`` for every line of every file in ``content``.

    Bytes are decoded as UTF-8 with each invalid sequence replaced by U+FFFD;
    lines split on LF only, so a CR stays in its line; a final LF adds no
    empty line; empty content has no lines; a byte-order mark stays as
    U+FEFF; compressed data is decoded the same way, never decompressed.
    """
    exploded = content.select("rel_path", F.posexplode(text_lines("content")).alias("pos", "line"))
    return exploded.select("rel_path", (F.col("pos") + 1).cast("long").alias("line_no"), "line")
