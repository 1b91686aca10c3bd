"""Pack documents into as few fixed-length sequences as possible, by bin completion."""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.llm.packed_ids import best_fit, tokenised
from dropzone.llm.words import written
from dropzone.session import ship_package

# Pieces packed together in one task.  A block wastes at most part of its last sequence.
BLOCK = 16_384


def cut_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise whole documents and cut those of more than ``capacity`` ids.

    One row per piece: doc_id, piece (from 0), start, length and ids_crc32 of
    its little-endian unsigned 32-bit ids.  Null and empty texts are one piece
    that holds ``end_id`` alone.
    """
    ship_package(documents.sparkSession)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]

        def batch(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        rows: list = []
        for doc_id, ids in tokenised(batches, tokenizer, end_id):
            for k, start in enumerate(range(0, len(ids), capacity)):
                part = ids[start : start + capacity]
                rows.append((doc_id, k, start, len(part), zlib.crc32(part)))
            if len(rows) >= 10_000:
                yield batch(rows)
                rows = []
        if rows:
            yield batch(rows)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, schema)


def fillings(sizes: list[int], counts: Counter, room: int, looks: int = 50) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` from ``sizes`` (ascending, those with a count), least waste first.

    A way is dominated if a larger item that is left over could take the place
    of one or two of its items.  Ways are enumerated with large items first,
    for so many ``looks``, or until there is one.
    """

    def larger_left(least: int, most: int, used: Counter) -> bool:
        """Is an item from ``least`` to ``most`` left over?"""
        k = bisect_right(sizes, most)
        while k and sizes[k - 1] >= least:
            if counts[sizes[k - 1]] > used[sizes[k - 1]]:
                return True
            k -= 1
        return False

    found, path = [], [((), room, len(sizes))]
    while path and (looks > 0 or not found):
        looks -= 1
        items, left, top = path.pop()
        used, k = Counter(items), bisect_right(sizes, left, 0, top)
        while k and counts[sizes[k - 1]] <= used[sizes[k - 1]]:
            k -= 1
        if k:  # with another item of this size, and later without
            path += [(items, left, k - 1), ((*items, sizes[k - 1]), left - sizes[k - 1], k)]
        elif not larger_left(1, left, used):
            places = {(a, a + 1) for a in used} | {(a + b, a + b) for i, a in enumerate(items) for b in items[i + 1 :]}
            if not any(larger_left(least, size + left, used) for size, least in places):
                found.append((left, items))
                if not left:
                    break
    return [items for _, items in sorted(found, key=lambda x: x[0])] or [()]


def complete_bins(lengths: list[int], capacity: int, effort: int = 4, least_effort: int = 1000) -> list[tuple[int, ...]]:
    """Bins of lengths, found by depth-first bin completion from a best-fit incumbent.

    Each step fills one bin around the largest length left.  A branch ends when
    its waste rules out fewer bins than the incumbent has.  The search stops at
    the lower bound, or after ``effort`` steps per bin of the incumbent (and
    ``least_effort`` in all).
    """
    best = [tuple(lengths[i] for i in b) for b in best_fit(lengths, capacity)]
    total, steps = sum(lengths), max(least_effort, effort * len(best))
    counts = Counter(lengths)
    sizes = sorted(counts)

    def take(items: tuple[int, ...]) -> None:
        for size in items:
            counts[size] -= 1
            if not counts[size]:
                del sizes[bisect_right(sizes, size) - 1]

    def put_back(items: tuple[int, ...]) -> None:
        for size in items:
            if not counts[size]:
                sizes.insert(bisect_right(sizes, size), size)
            counts[size] += 1

    path: list[tuple[tuple[int, ...], int, list]] = []  # bin, its waste, the ways not tried yet
    waste, ways = 0, None
    while steps > 0 and len(best) > -(-total // capacity):
        steps -= 1
        if ways is None:
            if not sizes:  # a full solution; the waste bound makes it better than the incumbent
                best, ways = [b for b, _, _ in path], []
                continue
            largest = sizes[-1]
            take((largest,))
            ways = [(largest, *w) for w in fillings(sizes, counts, capacity - largest)][::-1]
            put_back((largest,))
        allowed = (len(best) - 1) * capacity - total
        while ways and waste + capacity - sum(ways[-1]) > allowed:
            ways.pop()
        if ways:
            chosen = ways.pop()
            take(chosen)
            path.append((chosen, capacity - sum(chosen), ways))
            waste += path[-1][1]
            ways = None
        elif path:
            chosen, lost, ways = path.pop()
            put_back(chosen)
            waste -= lost
        else:
            break
    return best


def pack_pieces(pieces: DataFrame, capacity: int = 2048, block: int = BLOCK) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in that sequence, gapless from 0.

    ``pieces`` needs doc_id, piece and a length from 1 to ``capacity``; its
    other columns are kept.  Pieces are spread over blocks by hash, whatever
    their source, and each block is packed by itself.
    """
    ship_package(pieces.sparkSession)
    pieces = written(pieces, "pieces")
    blocks = max(1, -(-pieces.count() // block))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="_block").sort_values(["length", "doc_id", "piece"], kind="stable", ignore_index=True)
        bins = complete_bins(rows["length"].astype(int).tolist(), capacity)
        size = np.array([x for b in bins for x in b], np.int64)
        bin_of = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        offset = np.concatenate([np.cumsum((0, *b[:-1])) for b in bins])
        order = np.argsort(size, kind="stable")
        return rows.assign(sequence_id=(int(key[0]) << 32) + bin_of[order], offset=offset[order])

    spread = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32" if "ids_crc32" in pieces.columns else "length"), F.lit(blocks))
    return pieces.withColumn("_block", spread).groupBy("_block").applyInPandas(pack, schema)


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut and pack whole documents: one row per piece with its sequence and offset.

    Repeated rows are packed each time, a null doc_id stays null, an empty
    table gives no rows, and other columns are ignored.
    """
    return pack_pieces(cut_documents(documents, tokenizer, capacity, end_id), capacity)
