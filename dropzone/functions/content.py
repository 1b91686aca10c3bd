"""Column expressions over raw file bytes.

Content stays binary: digests and byte tests run on the bytes as stored, and
the text view decodes UTF-8 with replacement but never decompresses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_hex(content="content") -> Column:
    return F.md5(_col(content))


def sha256_hex(content="content") -> Column:
    return F.sha2(_col(content), 256)


def _raw_text(content) -> Column:
    # A binary-to-string cast copies the bytes unchanged, valid UTF-8 or not.
    return _col(content).cast("string")


def count_byte(content, byte_char: str) -> Column:
    """How many times a single-byte ASCII character occurs in the bytes."""
    raw = _raw_text(content)
    return (F.octet_length(raw) - F.octet_length(F.replace(raw, F.lit(byte_char), F.lit("")))).cast("long")


def starts_with_bytes(content, prefix: bytes) -> Column:
    c = _col(content)
    return F.substring(c, 1, len(prefix)) == F.lit(bytearray(prefix))


def contains_byte(content, byte_char: str) -> Column:
    # Counted on bytes: a character search could step over a byte that an
    # invalid UTF-8 lead byte claims as part of its sequence.
    return count_byte(content, byte_char) > 0


def encoding_profile(content="content") -> dict[str, Column]:
    """Compression, byte-order mark, UTF-8 validity, line ends, NUL bytes and
    the number of lines the text view of the bytes has."""
    c = _col(content)
    n = F.octet_length(c)
    ends_lf = (n > 0) & (F.substring(c, -1, 1) == F.lit(bytearray(b"\n")))
    n_lf = count_byte(c, "\n")
    return {
        "is_gzip": starts_with_bytes(c, b"\x1f\x8b"),
        "has_bom": starts_with_bytes(c, b"\xef\xbb\xbf"),
        "valid_utf8": F.is_valid_utf8(_raw_text(c)),
        "has_cr": contains_byte(c, "\r"),
        "has_nul": contains_byte(c, "\x00"),
        "ends_with_lf": ends_lf,
        "n_lines": (n_lf + F.when((n > 0) & ~ends_lf, 1).otherwise(0)).cast("long"),
    }


def text_lines(content="content") -> Column:
    """The bytes as an array of text lines.

    Invalid UTF-8 is replaced by U+FFFD, lines split on LF only (a CR stays in
    its line), a final LF adds no empty line, and empty content has no lines.
    """
    text = F.make_valid_utf8(_raw_text(content))
    parts = F.split(text, "\n", -1)
    drop_last = text.endswith("\n") | (F.octet_length(text) == 0)
    return F.when(drop_last, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
