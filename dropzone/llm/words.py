"""Words of texts: as Spark columns, and as hashes over whole Arrow batches.

A word is a longest run of characters other than space and the control
characters tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropzone.session import scratch_dir

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# Bytes hashed at a time.
PIECE = 1 << 21


def word_list(text: Column) -> Column:
    """The words of a text in order; an empty array for a null, empty or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def word_count(text: Column) -> Column:
    return F.size(word_list(text)).cast("long")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Later jobs read the files: lost executors cost nothing, and Spark knows
    the table's size when it picks a join.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE), np.full(n, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers, at least, of a fixed odd 64-bit number and of its inverse, for rolling hashes."""
    return _powers(max(PIECE, 1 << (n - 1).bit_length()))


def runs(texts: pa.Array, size: int = 1 << 20, rows: int = 4096) -> Iterator[tuple[int, int]]:
    """Cut texts into runs (start, length) of about ``size`` bytes and at most ``rows`` rows; one row at least."""
    ends, start = np.cumsum(_lengths(texts)), 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, min(start + rows, int(np.searchsorted(ends, done + size, side="right"))))
        yield start, stop - start
        start = stop


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """A batch in parts of about 1 MB of text."""
    return (batch.slice(start, n) for start, n in runs(batch.column(column)))


def _lengths(texts: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


class Words(NamedTuple):
    """All words of some texts, in order."""

    raw: np.ndarray  # the texts' bytes, one text after another
    starts: np.ndarray  # of each word in raw
    ends: np.ndarray  # past each word's last byte
    hashes: np.ndarray  # 64 bits per word
    counts: np.ndarray  # words per text


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of some texts; ``lower`` folds A-Z first.  Null texts have none.

    Reads the bytes in pieces, so a long text needs memory for its words, not
    several numbers for each of its bytes.
    """
    edges = np.concatenate(([0], np.cumsum(_lengths(texts))))
    raw = np.frombuffer(b"".join(x.as_buffer() for x in texts if x.is_valid), np.uint8)
    if lower:
        raw = raw + np.uint8(32) * ((raw >= 65) & (raw <= 90))
    up, down = powers(1)
    starts, ends, hashes = ([np.zeros(0, t)] for t in (np.int64, np.int64, np.uint64))
    total, going = 0, np.zeros((2, 0), np.uint64)  # the hash of all bytes so far, and a word that goes on in the next piece
    for at in range(0, len(raw), PIECE):
        part, n = raw[at : at + PIECE], min(PIECE, len(raw) - at)
        inside = (part != 32) & ((part < 9) | (part > 13))
        edge = np.zeros(n + 1, bool)  # where a text starts or the last one ends
        edge[edges[np.searchsorted(edges, at) : np.searchsorted(edges, at + n, side="right")] - at] = True
        after = at + n < len(raw) and raw[at + n] not in SPACES.encode()
        start = np.flatnonzero(inside & (edge[:-1] | ~np.append(going.size > 0, inside[:-1])))
        end = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], after))) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * up[:n], out=sums[1:])
        shift, back = (np.uint64(pow(int(x), at, 1 << 64)) for x in (_BASE, _BASE_INVERSE))
        sums = np.uint64(total) + sums * shift
        opened = np.hstack([going, [sums[start], down[start] * back]])
        # A word's hash is what its bytes add, moved back to the beginning.
        hashes.append(mix((sums[end] - opened[0, : len(end)]) * opened[1, : len(end)]))
        starts.append(start + at)
        ends.append(end + at)
        total, going = int(sums[-1]), opened[:, len(end) :]
    starts = np.concatenate(starts)
    return Words(raw, starts, np.concatenate(ends), np.concatenate(hashes), np.diff(np.searchsorted(starts, edges)))
