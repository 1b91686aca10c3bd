"""Remove passages that occur more than once, anywhere in a set of documents.

Two equal passages hold the same least fingerprint.  So each text is cut into
stretches whose passages (of a fixed length) agree in it, and stretches with a
fingerprint of their own are done.  Equal stretches are counted and sent on
once.  The others meet by fingerprint in shards, where suffix arrays and the
prefixes that neighbours share tell which passages they have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.llm.suffix_array import shared_prefixes, suffix_array
from dropzone.llm.words import mix, powers, runs, written
from dropzone.session import ship_package

# Bytes under a fingerprint, bytes of text read at a time, and bytes in a shard.
GRAM, PART, SHARD = 32, 1 << 18, 1 << 21
# Different stretches with one fingerprint that a shard may hold; more are compared passage by passage.
CROWD = 4096


def _parts(texts: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Some texts' bytes at a time: the first text's number, the bytes, where texts begin and end, and the place in a long text.

    A long text's parts overlap so that each passage is whole in one of them.
    """
    for first, n in runs(texts, PART):
        some = texts.slice(first, n)
        raw = np.frombuffer(b"".join(x.as_buffer() for x in some if x.is_valid), np.uint8)
        if n == 1 and len(raw) > PART:
            for at in range(0, len(raw) - length + 1, PART):
                part = raw[at : at + PART + length - 1]
                yield first, part, np.array([0, len(part)]), at
        else:
            sizes = [len(x.as_buffer()) if x.is_valid else 0 for x in some]
            yield first, raw, np.cumsum([0, *sizes]), 0


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    rows = np.append(values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)).reshape(-1, width)
    so_far = np.minimum.accumulate(rows, axis=1).ravel()
    to_come = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_come[: len(values) - width + 1], so_far[width - 1 : len(values)])


def cut_stretches(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Cut texts where the least fingerprint of the next ``length`` bytes changes.

    Yields arrays: text number, start, passages (they begin at one byte after
    another), times (the same stretch again right behind), fingerprint, and a
    hash of the stretch's bytes.
    """
    for first, raw, edges, offset in _parts(texts, length):
        if len(raw) < length:
            continue
        up, down = powers(len(raw) + 1)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw + np.uint64(1)) * up[: len(raw)], out=sums[1:])
        grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[: len(raw) - GRAM + 1])
        # The place in the low bits makes the first of equal grams the least, and tells where it is.
        low = np.uint64((1 << 20) - 1)
        least = _least_ahead((grams & ~low) | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1)
        text = np.repeat(np.arange(len(edges) - 1), np.diff(edges))[: len(least)]
        whole = np.arange(len(least)) + length <= edges[text + 1]
        new = whole & np.append(True, (least[1:] != least[:-1]) | ~whole[:-1])
        start = np.flatnonzero(new)
        passages = np.diff(np.append(np.flatnonzero(new | ~whole), len(least)))[whole[np.flatnonzero(new | ~whole)]]
        if not len(start):
            continue
        mark = grams[(least[start] & low).astype(np.int64)]
        value = mix((sums[start + passages + length - 1] - sums[start]) * down[start] + passages.astype(np.uint64))
        again = np.append(False, (value[1:] == value[:-1]) & (mark[1:] == mark[:-1]) & (start[1:] == start[:-1] + passages[:-1]))
        one = np.flatnonzero(~again)
        times = np.diff(np.append(one, len(start)))
        start, passages = start[one], passages[one]
        number = text[start]
        yield number + first, start - edges[number] + offset, passages, times, mark[one].astype(np.int64), value[one].astype(np.int64)


def common_passages(stretches: list[bytes], length: int) -> list[np.ndarray]:
    """For each stretch, where a passage begins that occurs elsewhere in any of them."""
    ends = np.cumsum([len(x) + 1 for x in stretches])
    text = np.frombuffer(b"\xff".join([*stretches, b""]), np.uint8)  # text never holds this byte
    order = suffix_array(text)
    long = shared_prefixes(text, order) >= length
    ordered = long[order]
    long[order[:-1]] |= ordered[1:]  # the neighbour behind counts as well
    return [np.flatnonzero(long[end - len(x) - 1 : end - length]) for x, end in zip(stretches, ends.tolist())]


def _in_shards(stretches: DataFrame, length: int) -> DataFrame:
    """Compare stretches of equal fingerprint: the runs of bytes that passages found elsewhere cover."""
    names, schema = ["doc", "key", "start", "bytes"], "doc long, key long, first long, last long"

    def found(rows: list[tuple]) -> pa.RecordBatch:
        out = []
        for (doc, key, start, _), at in zip(rows, common_passages([r[3] for r in rows], length)):
            for some in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1) if len(at) else ():
                out.append((doc, key, start + int(some[0]), start + int(some[-1]) + length))
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], pa.int64()) for i in range(4)], names=["doc", "key", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, now = [], 0, None
        for batch in batches:
            for mark, *row in zip(*(batch[c].to_pylist() for c in ("mark", *names))):
                if mark != now and size >= SHARD:
                    yield found(held)
                    held, size = [], 0
                held.append(tuple(row))
                size, now = size + len(row[3]), mark
        if held:
            yield found(held)

    return stretches.repartition("mark").sortWithinPartitions("mark").select("mark", *names).mapInArrow(run, schema)


def _one_by_one(stretches: DataFrame, length: int) -> DataFrame:
    """Compare the stretches of crowds: each passage is counted by itself, so no task holds a crowd."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["bytes"]
            raw = np.frombuffer(b"".join(x.as_buffer() for x in texts), np.uint8)
            sizes = np.array([len(x.as_buffer()) for x in texts])
            up, down = powers(len(raw) + 1)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((raw + np.uint64(1)) * up[: len(raw)])))
            row = np.repeat(np.arange(len(sizes)), sizes - length + 1)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(sizes - length + 1) - (sizes - length + 1), sizes - length + 1)
            at = (np.cumsum(sizes) - sizes)[row] + nth
            value = mix((sums[at + length] - sums[at]) * down[at]).astype(np.int64)
            columns = [batch[c].to_numpy()[row] for c in ("mark", "doc", "key", "start")]
            columns[3] = columns[3] + nth
            yield pa.RecordBatch.from_arrays([pa.array(value), *map(pa.array, columns)], names=["value", "mark", "doc", "key", "first"])

    rows = written(stretches.select("mark", "doc", "key", "start", "bytes").mapInArrow(run, "value long, mark long, doc long, key long, first long"), "passages")
    often = rows.groupBy("mark", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("mark", "value")
    return rows.join(often, ["mark", "value"]).select("doc", "key", "first", (F.col("first") + length).alias("last"))


def _cut_out(documents: DataFrame) -> DataFrame:
    """Remove the ``spans`` (first, last) of each document's bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch["text"], batch["spans"].to_pylist()):
                raw, kept, at, removed = text.as_buffer(), [], 0, 0
                merged: list[list[int]] = []
                for first, last in sorted((s["first"], s["last"]) for s in spans or ()):
                    if merged and first <= merged[-1][1]:
                        merged[-1][1] = max(last, merged[-1][1])
                    else:
                        merged.append([first, last])
                for first, last in merged:
                    kept.append(raw[at:first])
                    at, removed = last, removed + last - first
                kept.append(raw[at:])
                out.append((len(raw), removed, len(merged), b"".join(kept)))
            columns = [pa.array([r[i] for r in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return documents.select("doc_id", "text", "spans").mapInArrow(run, schema)


def remove_repeated_passages(documents: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte of a passage of ``length`` bytes that also begins anywhere else, in the same document or another.

    ``documents`` needs doc_id and text.  Returns one row per document: doc_id,
    ``n_bytes`` (of its UTF-8 text), ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept``, the remaining bytes; they may begin or end inside a
    character.  Passages overlap, and all occurrences go, the first included.

    Null texts count as empty.  Repeated rows are copies of each other.
    """
    ship_package(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    # The id and a hash of the text tell rows apart, but for repeated rows, whose spans are the same.
    documents = documents.select(F.col("doc_id").cast("long"), text.alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc"), F.xxhash64(text).alias("key"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, key = (batch[c].to_numpy() for c in ("doc", "key"))
            for number, *rest in cut_stretches(batch["text"], length):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[number], key[number], *rest)], names=["doc", "key", "start", "passages", "times", "mark", "value"])

    schema = "doc long, key long, start long, passages long, times long, mark long, value long"
    stretches = written(documents.select("doc", "key", "text").mapInArrow(cut, schema), "stretches")
    often = stretches.groupBy("mark").agg(F.sum("times").alias("n")).where("n > 1").select("mark")
    stretches = written(stretches.join(often, "mark"), "stretches")
    kinds = stretches.groupBy("mark", "value").agg(F.sum("times").alias("n"), F.min(F.struct("doc", "key", "start")).alias("one"))
    kinds = written(kinds, "kinds")
    crowds = kinds.groupBy("mark").agg(F.count(F.lit(1)).alias("kinds"))

    # Equal stretches hold nothing but repeated passages.
    equal = stretches.join(kinds.where("n > 1").select("mark", "value"), ["mark", "value"])
    spans = equal.select("doc", "key", F.col("start").alias("first"), (F.col("start") + F.col("passages") * F.col("times") + length - 1).alias("last"))

    # One of each kind is compared with the other kinds.
    ones = kinds.join(crowds.where("kinds > 1"), "mark").select("mark", "value", "kinds", "one.*")
    sizes = stretches.select("mark", "value", "doc", "key", "start", "passages")
    ones = ones.join(sizes, ["mark", "value", "doc", "key", "start"]).dropDuplicates(["doc", "key", "start"])
    wanted = ones.groupBy("doc", "key").agg(F.collect_list(F.struct("mark", "kinds", "start", "passages")).alias("wanted"))
    holders = documents.select("doc", "key", "text").join(wanted, ["doc", "key"]).dropDuplicates(["doc", "key"])
    each = holders.select("doc", "key", F.col("text").cast("binary").alias("text"), F.explode("wanted").alias("w"))
    start, size = F.col("w.start"), F.col("w.passages") + length - 1
    each = each.select("w.mark", "w.kinds", "doc", "key", "w.start", F.substring("text", (start + 1).cast("int"), size.cast("int")).alias("bytes"))
    each = written(each, "compared")
    spans = spans.unionByName(_in_shards(each.where(F.col("kinds") <= CROWD), length)).unionByName(_one_by_one(each.where(F.col("kinds") > CROWD), length))

    of_text = written(spans, "spans").groupBy("doc", "key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    return _cut_out(documents.join(of_text, ["doc", "key"], "left"))
