"""Near duplicates by a chosen-path Jaccard join over word shingles.

Texts that share a randomly chosen shingle meet in a bucket.  Large buckets are
split again on further shingles, until they are small or as good as full of
near copies.  Each bucket then compares its texts exactly.  Many choices run
side by side, enough of them to reach the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropzone.llm.components import components
from dropzone.llm.words import find_words, mix, runs, written
from dropzone.session import ship_package

SHINGLE = 5
# Shingles kept of each text for splitting, texts a bucket may hold unsplit, splits at most, and shingles on which a text goes on in each.
SAMPLE, SMALL, SPLITS, PICKS = 40, 64, 6, 3
# Texts of a large bucket, about, that tell how much alike all its texts are.
LOOKED_AT = 40
# Texts compared with each other at a time in a larger bucket, and shingles that they may hold together.
BLOCK, BLOCK_SHINGLES = 2048, 4_000_000


def shingle_sets(texts: pa.Array, width: int = SHINGLE) -> Iterator[np.ndarray]:
    """Distinct hashes of each text's runs of ``width`` words; a shorter text is one run of all its words."""
    for start, n in runs(texts):
        words = find_words(texts.slice(start, n))
        hashes, ends = words.hashes, np.cumsum(words.counts)
        joined = mix(hashes)
        for k in range(1, width):
            joined[: len(hashes) - k] = mix(joined[: len(hashes) - k] + hashes[k:]) if k < len(hashes) else joined[: len(hashes) - k]
        for end, count in zip(ends.tolist(), words.counts.tolist()):
            if count >= width:
                yield np.unique(joined[end - count : end - width + 1])
            else:
                yield mix(np.array([hash(tuple(hashes[end - count : end].tolist())) & (2**64 - 1)], np.uint64)) if count else hashes[:0]


def _sampled(texts: pa.Array) -> pa.Array:
    """Each set's size, and about SAMPLE members picked by their hash alone, so that like sets pick alike."""
    sizes, picked = [], []
    for s in shingle_sets(texts):
        rank = mix(s ^ np.uint64(0x5BD1E995)) >> np.uint64(1)
        sizes.append(len(s))
        picked.append(rank[rank < 2.0**63 * SAMPLE / max(len(s), 1)].astype(np.int64))
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int32()), pa.array(picked, pa.list_(pa.int64()))], ["size", "sample"])


def _whole(texts: pa.Array) -> pa.Array:
    """Whole sets, as sorted 32-bit hashes: two texts rarely share one by chance."""
    return pa.array([np.unique((s >> np.uint64(32)).astype(np.uint32)).tobytes() for s in shingle_sets(texts)], pa.binary())


def text_key() -> Column:
    """The same for equal texts only; a null text counts as empty."""
    return F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))


def _similarity(samples: str) -> Column:
    """The mean Jaccard similarity of neighbours in an array of samples; 0 if there are no two."""
    pairs = F.zip_with(F.slice(samples, 1, F.greatest(F.size(samples) - 1, F.lit(0))), F.slice(samples, 2, F.size(samples)), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    alike = lambda p: F.size(F.array_intersect(p["a"], p["b"])) / F.greatest(F.size(F.array_union(p["a"], p["b"])), F.lit(1))
    return F.aggregate(pairs, F.lit(0.0), lambda total, p: total + alike(p)) / F.greatest(F.size(pairs), F.lit(1))


def _buckets(texts: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Which texts (key) to compare in which bucket."""
    # Two texts at the threshold share at least that part of their choices, a Poisson number.  A split may part them.
    choices = math.log(1 / (1 - recall)) / threshold / (1 - math.exp(-threshold * PICKS))
    full = float(2**63)
    first = F.filter("sample", lambda s: s < F.lit(full * choices) / F.col("size"))
    rows = texts.where("size > 0").select("key", "size", F.explode(first).alias("bucket"))
    rows = written(rows.withColumn("path", F.array("bucket")), "buckets")
    done = None
    for split in range(SPLITS + 1):
        counts = written(rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "counts")
        small = rows.join(counts.where(F.lit(split == SPLITS) | (F.col("n") <= SMALL)), "bucket").select("key", "bucket", "size")
        done = small if done is None else done.unionByName(small)
        large = counts.where(F.col("n") > SMALL)
        if split == SPLITS or large.isEmpty():
            return done
        if split == 0:  # only these texts are ever split further
            samples = written(texts.select("key", "sample").join(rows.join(large, "bucket").select("key").distinct(), "key"), "samples")

        # Two texts of a bucket meet again on about PICKS times their similarity of buckets.  Unless a split
        # saves at least half of the comparisons, the bucket is compared whole.
        some = F.pmod(F.xxhash64("key", "bucket"), "n") < LOOKED_AT
        looked = rows.join(large, "bucket").where(some).select("key", "bucket", "path").join(samples, "key")
        looked = looked.groupBy("bucket").agg(F.collect_list(F.array_except("sample", "path")).alias("sets"))
        alike = written(looked.select("bucket", (_similarity("sets") * PICKS > 0.5).alias("dense")), "alike")
        done = done.unionByName(rows.join(alike.where("dense"), "bucket").select("key", "bucket", "size"))
        luck = lambda s: F.pmod(F.xxhash64(s, "bucket"), F.lit(1 << 40)) * F.least("size", F.lit(SAMPLE)) < PICKS * (1 << 40)
        open_rows = rows.join(alike.where("not dense").select("bucket"), "bucket").join(samples, "key")
        further = F.filter(F.array_except("sample", "path"), luck)
        chosen = open_rows.select("key", "size", "bucket", "path", F.explode(further).alias("s"))
        path = F.array_append("path", F.col("s"))
        rows = written(chosen.select("key", "size", F.xxhash64("bucket", "s").alias("bucket"), path.alias("path")), "buckets")
    return done


def _links(groups: DataFrame, threshold: float) -> DataFrame:
    """Compare the texts of each group; groups are whole and in order within partitions."""

    def compare(rows: dict[str, list]) -> list[tuple]:
        n, bucket = len(rows["key"]), rows["bucket"][0]
        sets = [np.frombuffer(x, np.uint32) for x in rows["shingles"]]
        size = np.array([len(s) for s in sets])
        common, like = _products(np.repeat(np.arange(n), size), np.concatenate(sets), n), np.empty((n, n), bool)
        for i in range(n):
            like[i] = common[i].astype(float) * (1 + threshold) >= threshold * (size[i] + size) - 1e-6
        np.fill_diagonal(like, False)
        side = np.array(rows["side"])
        if side.min() != side.max():  # two blocks of a large bucket: each is compared within itself elsewhere
            like &= side[:, None] != side
        if not like.any():
            return []
        # A pair counts in the first bucket in which it meets.
        earlier = [[b for b in x if b < bucket] for x in rows["buckets"]]
        met = np.concatenate([np.array(x, np.int64) for x in earlier])
        new = like & (_products(np.repeat(np.arange(n), [len(x) for x in earlier]), met, n) == 0) if len(met) else like
        copies = np.array(rows["copies"], np.int64)
        links = [copies[others].sum() for others in new]
        root, before = np.arange(n, dtype=np.int32), None
        while before is None or (root != before).any():
            before = root
            root = np.minimum(root, np.where(like, root, np.int32(n)).min(1))
        return [(rows["key"][i], rows["key"][root[i]], int(links[i])) for i in np.flatnonzero(like.any(1))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, held = ["group", "bucket", "side", "key", "copies", "buckets", "shingles"], None
        types = [pa.binary(), pa.binary(), pa.int64()]

        def result(out: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=["a", "b", "links"])

        for batch in batches:
            out = []
            for row in zip(*(batch.column(c).to_pylist() for c in names)):
                if held is None or held["group"][0] != row[0]:
                    out += compare(held) if held and len(held["key"]) > 1 else []
                    held = {c: [] for c in names}
                for c, v in zip(names, row):
                    held[c].append(v)
            if out:
                yield result(out)
        if held and len(held["key"]) > 1 and (out := compare(held)):
            yield result(out)

    return groups.repartition("group").sortWithinPartitions("group", "key").mapInArrow(run, "a binary, b binary, links long")


def _products(row: np.ndarray, item: np.ndarray, n: int, width: int = 4096) -> np.ndarray:
    """How many items each two of n rows share, from (row, item) pairs."""
    _, column, count = np.unique(item, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    row, column = row[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column, total = row[order], column[order], np.zeros((n, n), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, (start, start + width)))
        held = np.zeros((n, min(width, int(column[-1]) + 1 - start)), np.float32)
        held[row[part], column[part] - start] = 1
        total += held @ held.T
    return total


def near_duplicates(documents: DataFrame, threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of at least ``threshold`` between their sets of 5-word shingles.

    ``documents`` needs doc_id and text.  Returns one row per document:
    doc_id, text_key, ``class_id`` (the least doc_id of all documents reached
    over links), ``n_links`` (other documents linked to it directly, copies
    included) and ``first`` (true for the document, or its repeated rows,
    that stands for its class).  ``recall`` is the least chance to find a link
    at the threshold, through one split of a bucket; closer pairs are missed
    less often.

    Texts without words link to nothing.  Repeated rows are copies of each
    other.  Null ids come last when a class is named.
    """
    ship_package(documents.sparkSession)
    signed = documents.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), F.arrow_udf(_sampled, "size int, sample array<long>")("text").alias("set"))
    signed = written(signed, "signed")
    last = F.lit(2**63 - 1)
    texts = signed.groupBy(F.col("text_key").alias("key")).agg(
        F.min(F.coalesce("doc_id", last)).alias("doc"), F.count(F.lit(1)).alias("copies"), F.any_value("set").alias("set")
    )
    texts = written(texts.select("key", "doc", "copies", "set.size", "set.sample"), "texts")

    buckets = written(_buckets(texts, threshold, recall), "buckets")
    # Buckets that hold the same texts are compared once.
    same = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("key")).alias("x"), F.bit_xor(F.xxhash64("key", "key")).alias("y"), F.sum("size").alias("shingles"))
    same = same.groupBy("n", "x", "y").agg(F.min("bucket").alias("bucket"), F.first("shingles").alias("shingles"))
    buckets = written(buckets.join(same.select("bucket", "n", "shingles"), "bucket"), "buckets")
    of_text = buckets.groupBy("key").agg(F.collect_list("bucket").alias("buckets"))
    wanted = written(of_text.join(texts.select("key", "doc", "copies"), "key"), "wanted")

    keyed = documents.select(F.coalesce(F.col("doc_id").cast("long"), last).alias("doc"), text_key().alias("key"), "text")
    one_each = keyed.join(wanted, ["key", "doc"]).dropDuplicates(["key", "doc"])
    sets = one_each.select("key", "copies", "buckets", F.arrow_udf(_whole, "binary")("text").alias("shingles"))

    # A large bucket is cut into blocks, and each two of them form a group.
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("shingles") / BLOCK_SHINGLES))
    own = F.pmod(F.xxhash64("key"), blocks)
    members = buckets.select("key", "bucket", blocks.alias("blocks"), own.alias("side"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    group = F.xxhash64("bucket", F.least("side", "other"), F.greatest("side", "other"))
    links = written(_links(members.withColumn("group", group).join(sets, "key"), threshold), "links")

    found = written(components(links.select("a", "b")), "components")
    classes = found.join(texts.select("key", "doc"), found["node"] == texts["key"]).groupBy("component").agg(F.min(F.struct("doc", "key")).alias("head"))
    near = found.join(classes, "component").select(F.col("node").alias("key"), "head")
    direct = links.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    named = texts.join(near, "key", "left").join(direct, "key", "left").select(
        F.col("key").alias("text_key"), F.coalesce("head", F.struct("doc", "key")).alias("head"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    blank = F.col("set.size") == 0
    named = written(named, "classes")
    joined = signed.select("doc_id", "text_key", blank.alias("blank")).join(named, "text_key")
    head = F.when(F.col("head.doc") != last, F.col("head.doc"))
    return joined.select(
        "doc_id", "text_key",
        F.when(F.col("blank"), F.col("doc_id")).otherwise(head).alias("class_id"),
        F.when(F.col("blank"), 0).otherwise(F.col("links")).alias("n_links"),
        (F.col("blank") | (F.col("head.key") == F.col("text_key")) & head.eqNullSafe(F.col("doc_id"))).alias("first"),
    )


def keep_first(documents: DataFrame, found: DataFrame) -> DataFrame:
    """One document of each class that ``near_duplicates`` found, with all its columns."""
    last = F.lit(2**63 - 1)
    doc = lambda: F.coalesce(F.col("doc_id").cast("long"), last)
    heads = found.where("first").select(doc().alias("_head_doc"), F.col("text_key").alias("_head_key")).distinct()
    keyed = documents.withColumns({"_head_doc": doc(), "_head_key": text_key()})
    return keyed.join(heads, ["_head_doc", "_head_key"]).dropDuplicates(["_head_doc", "_head_key"]).select(*[f"`{c}`" for c in documents.columns])
