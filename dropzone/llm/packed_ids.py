"""Packed token-id matrices: best-fit-decreasing packing, written row by row.

Each task tokenises its own documents, cuts those longer than a row, and packs
the pieces into rows of fixed length, so no ids are shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.llm.tokens import word_tokenizer
from dropzone.llm.words import slices
from dropzone.session import ship_package

PACKED = (
    "sequence_id long, doc_ids array<long>, starts array<long>, cu_lengths array<int>, resets array<int>, ids binary"
)
# Ids that a task gathers before it packs them: 512 rows of 2048, 4 MB.
WINDOW = 1 << 20


class CapacityTree:
    """A segment tree over free capacities: finds the fullest bin that still has room."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.size)
        self.bins: dict[int, list[int]] = defaultdict(list)

    def add(self, free: int, bin_number: int) -> None:
        self.bins[free].append(bin_number)
        self._count(free, 1)

    def _count(self, free: int, by: int) -> None:
        node = free + self.size
        while node:
            self.open[node] += by
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (free, bin) with the least free >= need; None if no bin has room."""
        node = need + self.size
        if not self.open[node]:
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        free = node - self.size
        self._count(free, -1)
        return free, self.bins[free].pop()


def best_fit(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Best-fit decreasing: bins of positions into ``lengths``, each holding at most ``capacity``."""
    lengths = list(lengths)
    tree, bins = CapacityTree(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        free, b = tree.take(lengths[i]) or (capacity, len(bins))
        if b == len(bins):
            bins.append([])
        bins[b].append(i)
        tree.add(free - lengths[i], b)
    return bins


def tokenised(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id and its token ids, closed by ``end_id``."""
    words = word_tokenizer(tokenizer)
    for batch in batches:
        for part in slices(batch):
            ids, counts = words.encode(part.column("text"))
            ends = np.cumsum(counts)
            ids, ends = np.insert(ids, ends, end_id).astype("<u4"), ends + np.arange(1, len(ends) + 1)
            start = 0
            for doc_id, end in zip(part.column("doc_id").to_pylist(), ends.tolist()):
                yield doc_id, ids[start:end]
                start = end


def pack_token_ids(documents: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0, pad_id: int = 0) -> DataFrame:
    """Pack all documents' token ids into matrix rows of ``length`` ids.

    Returns one row per matrix row: ``ids`` (little-endian unsigned 32-bit,
    padded with ``pad_id``), ``cu_lengths`` (0, then the end of each segment),
    ``resets`` (the columns at which position ids start again from 0), and for
    each segment its document (``doc_ids``) and its place in that document's
    ids (``starts``).  A document's segments in order of ``starts`` give its
    ids back whole, whatever its length.

    Null and empty texts hold ``end_id`` alone.  Repeated rows are packed each
    time; a null doc_id stays null; an empty table gives no rows; other columns
    are ignored.
    """
    ship_package(documents.sparkSession)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("sequence_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())),
                            ("cu_lengths", pa.list_(pa.int32())), ("resets", pa.list_(pa.int32())), ("ids", pa.binary())])
        number = TaskContext.get().partitionId() << 33

        def packed(pieces: list, last: bool) -> tuple[list, list]:
            """Finished matrix rows, and the pieces of rows worth filling further."""
            out, left = [], []
            for members in best_fit((len(p[2]) for p in pieces), length):
                held = [pieces[i] for i in members]
                ends = np.cumsum([len(p[2]) for p in held]).tolist()
                if not last and ends[-1] < 0.98 * length:
                    left += held
                    continue
                row = np.full(length, pad_id, "<u4")
                row[: ends[-1]] = np.concatenate([p[2] for p in held])
                out.append((None, [p[0] for p in held], [p[1] for p in held], [0, *ends], [0, *ends[:-1]], row.tobytes()))
            return out, left

        def windows() -> Iterator[list]:
            pieces, held = [], 0
            for doc_id, ids in tokenised(batches, tokenizer, end_id):
                for start in range(0, len(ids), length):
                    pieces.append((doc_id, start, ids[start : start + length]))
                held += len(ids)
                if held >= WINDOW:
                    out, pieces = packed(pieces, last=False)
                    held = sum(len(p[2]) for p in pieces)
                    if held > WINDOW // 2:  # rows that found no partners leave as they are
                        rest, pieces, held = packed(pieces, last=True)[0], [], 0
                        out += rest
                    yield out
            yield packed(pieces, last=True)[0]

        for out in windows():
            for start in range(0, len(out), 512):
                part = out[start : start + 512]
                columns = [list(range(number, number + len(part))), *map(list, list(zip(*part))[1:])]
                number += len(part)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, PACKED)
