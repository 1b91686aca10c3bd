"""Find and collapse phrases that a text repeats over and over.

A run is a stretch of words that repeats a phrase of q words (q the smallest
possible) at least four times, is six words long or more, and can't be extended.
Every word of a run occurs four times in it.  So words that are rarer than
that split a text, the parts are split again by the words rare in them, and
only what is left at the end is compared with itself at every distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.llm.words import Words, find_words, mix, powers, runs
from dropzone.session import ship_package

LEAST_WORDS, LEAST_TIMES = 6, 4
# Words put back together at a time.
TOGETHER = 100_000


def split_by_rare_words(words: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """The places of words that may belong to a run.

    ``segment`` numbers the texts.  Words too rare within their segment split
    it, until no segment has any.
    """
    at, kept = np.arange(len(words)), [np.zeros(0, np.int64)]
    while len(at):
        new = np.concatenate(([True], (np.diff(at) > 1) | (np.diff(segment) != 0)))
        segment = np.cumsum(new) - 1
        enough = np.bincount(segment)[segment] >= LEAST_WORDS
        at, segment = at[enough], segment[enough]
        _, kind, count = np.unique(mix(words[at] ^ mix(segment.astype(np.uint64) + np.uint64(1))), return_inverse=True, return_counts=True)
        rare = count[kind] < LEAST_TIMES
        changed = np.isin(segment, segment[rare])
        kept.append(at[~changed])
        at, segment = at[changed & ~rare], segment[changed & ~rare]
    return np.sort(np.concatenate(kept))


def _same_ahead(sums: np.ndarray, up: np.ndarray, i: np.ndarray, lag: np.ndarray, step: int) -> np.ndarray:
    """How many words from place ``i`` on (``step`` 1) or before it (-1) equal those ``lag`` further."""
    far, last = np.zeros(len(i), np.int64), len(sums) - 1
    for size in (1 << k for k in range(last.bit_length(), -1, -1)):
        a, b = i + step * far, i + step * (far + size)
        fits = np.flatnonzero((np.minimum(a, b) >= 0) & (np.maximum(a, b) + lag <= last))
        low, high, q = np.minimum(a, b)[fits], np.maximum(a, b)[fits], lag[fits]
        equal = (sums[high] - sums[low]) * up[q] == sums[high + q] - sums[low + q]
        far[fits[equal]] += size
    return far


def find_runs(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All runs in some texts' words, given one text after another: rows of start, length and period, in order."""
    text = np.repeat(np.arange(len(counts)), counts)
    at = split_by_rare_words(words, text)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    # Lay the segments side by side; marks between them equal nothing else.
    new = np.concatenate(([True], (np.diff(at) > 1) | (np.diff(text[at]) != 0)))
    place = np.arange(len(at)) + np.cumsum(new)
    line = mix(np.arange(place[-1] + 2, dtype=np.uint64) ^ np.uint64(0xA5A5A5A5 << 32))
    line[place] = words[at]
    up, _ = powers(len(line) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(line * up[: len(line)])))
    # A run of period q holds three whole blocks of q words that begin at multiples of q, all equal.
    starts, lags = [], []
    for q in range(1, int(np.bincount(np.cumsum(new)).max()) // LEAST_TIMES + 1):
        blocks = np.diff(sums[::q])
        equal = blocks[:-1] * up[q] == blocks[1:]
        if equal.any():
            first = np.flatnonzero(equal & ~np.append(False, equal[:-1]))
            starts.append(first * q)
            lags.append(np.full(len(first), q))
    if not starts:
        return np.zeros((0, 3), np.int64)
    i, lag = np.concatenate(starts), np.concatenate(lags)
    before = _same_ahead(sums, up, i, lag, -1)
    start, length = i - before, before + _same_ahead(sums, up, i, lag, 1) + lag
    long = length >= np.maximum(LEAST_WORDS, LEAST_TIMES * lag)
    # The same stretch also repeats at multiples of its period, which come later.
    _, one = np.unique(np.stack([start[long], length[long]]), axis=1, return_index=True)
    start, length, lag = (x[long][one] for x in (start, length, lag))
    origin = np.zeros(len(line), np.int64)
    origin[place] = at
    found = np.stack([origin[start], length, lag], axis=1)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _joined(words: Words, first: int, last: int, keep: np.ndarray) -> str:
    """Words ``first`` to ``last`` that are kept, with one space between them."""
    parts = []
    for a in range(first, last, TOGETHER):
        b = min(last, a + TOGETHER)
        some = words.raw[words.starts[a] : words.ends[b - 1]].tobytes().split()
        parts += some if keep[a:b].all() else compress(some, keep[a:b].tolist())
        parts = [b" ".join(parts)] if parts else parts
    return b"".join(parts).decode()


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Find the runs of every whole text, and shorten each to its phrase.

    ``documents`` needs doc_id and text.  Returns one row per document: doc_id,
    ``n_words``, ``runs`` (start word, length and period of each, by start and
    period) and ``collapsed``: the words that no run holds after its first
    ``period`` words, with one space between them.  Null, empty and blank
    texts have no runs and collapse to an empty text; repeated rows are
    treated alike.
    """
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, n in runs(batch.column("text")):
                part = batch.slice(at, n)
                words = find_words(part.column("text"))
                edges = np.concatenate(([0], np.cumsum(words.counts)))
                start, length, period = find_runs(words.hashes, words.counts).T
                cover = np.zeros(edges[-1] + 1, np.int64)
                np.add.at(cover, start + period, 1)
                np.add.at(cover, start + length, -1)
                keep = np.cumsum(cover[:-1]) == 0
                doc = np.searchsorted(edges, start, side="right") - 1
                numbers = [pa.array(x) for x in (start - edges[doc], length, period)]
                found = pa.StructArray.from_arrays(numbers, ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), pa.array(words.counts),
                        pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(n + 1)), pa.int32()), found),
                        pa.array([_joined(words, a, b, keep) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())], pa.string()),
                    ],
                    names=["doc_id", "n_words", "runs", "collapsed"],
                )

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
