"""Mix sources to target weights by repeating and leaving out whole documents.

Every document of a source is wanted the same fractional number of times.
Pivotal rounding makes these numbers whole: it takes two documents at a time
and moves words from one to the other, at random, until one of them is settled.
The source's total stays what it was.  Blocks of documents are rounded apart;
each leaves one open document, and a reduction tree settles those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropzone.llm.words import word_count, written
from dropzone.session import ship_package

# Documents rounded in one block, and open documents that meet in each step of the tree.
BLOCK = 16_384
FAN_IN = 256


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words wanted from each source, given one row per source with its ``source_size``.

    Sources in code point order, null last, take the weights in turn.  They
    split ``share`` times all words by weight.  None gets more than ``most``
    times its own size; what it can't take goes to the others by weight.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.array(*[F.lit(float(w)) for w in weights])[((F.row_number().over(in_order) - 1) % len(weights)).cast("int")]
    by_fill = Window.orderBy("fill", F.col("source").isNull(), "source")
    before, after = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # A source is full once each unit of weight brings "fill" words; "level" is what a
    # unit brings if just the sources before this one are full.
    return (
        sizes.withColumn("weight", turn)
        .withColumn("fill", F.col("source_size") * most / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(everything) * share)
        .withColumn("level", (F.col("wanted") - F.coalesce(F.sum("source_size").over(before), F.lit(0)) * most) / F.sum("weight").over(after))
        .withColumn("level", F.max(F.when(F.col("level") < F.col("fill"), F.col("level"))).over(everything))
        .withColumn("target", F.least(F.col("source_size") * float(most), F.coalesce(F.col("level") * F.col("weight"), F.col("source_size") * float(most))))
        .select("source", "source_size", "target")
    )


def settle(size: list[int], chance: list[float], luck: list[float], last: bool) -> list[float]:
    """Pivotal rounding of one block: all chances become 0 or 1, but for one left open unless ``last``."""
    out, held = list(chance), None
    for i, a in enumerate(size):
        if not 0.0 < out[i] < 1.0:
            continue
        if a == 0:
            out[i] = float(luck[i] < out[i])
            continue
        if held is None:
            held = i
            continue
        b, p, q = size[held], out[i], out[held]
        rise, fall = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)  # words that can move to i, and from it
        words = rise if luck[i] * (rise + fall) < fall else -fall
        settles_i = (words == (1 - p) * a) if words > 0 else (-words == p * a)
        p, q = p + words / a, q - words / b
        if settles_i:
            out[i] = float(words > 0)
            out[held] = 0.0 if q < 1e-12 else 1.0 if q > 1 - 1e-12 else q
        else:
            out[held] = float(words < 0)
            out[i] = 0.0 if p < 1e-12 else 1.0 if p > 1 - 1e-12 else p
        held = next((k for k in (i, held) if 0.0 < out[k] < 1.0), None)
    if last and held is not None:
        out[held] = float(out[held] >= 0.5)
    return out


def _round(rows: DataFrame, last: bool) -> DataFrame:
    """Settle each (source, block), streaming over partitions sorted by them.

    The order within a block must not depend on ``luck``, which decides the draws.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            groups = frame["source_no"].astype(str) + "/" + frame["block"].astype(str)
            open_group = groups == groups.iloc[-1]  # may go on in the next frame
            rest, frame = frame[open_group], frame[~open_group]
            if len(frame):
                yield settled(frame, groups[~open_group])
        if rest is not None and len(rest):
            yield settled(rest, rest["block"])

    def settled(frame: pd.DataFrame, groups: pd.Series) -> pd.DataFrame:
        chance: list[float] = []
        for _, g in frame.groupby(groups, sort=False):
            chance += settle(g["size"].tolist(), g["chance"].tolist(), g["luck"].tolist(), last)
        return frame.assign(chance=chance)

    keys = ["block", "source_no"]
    return rows.repartition(*keys).sortWithinPartitions(*keys, "row_key", "doc_id").mapInPandas(run, rows.schema)


def row_key() -> Column:
    """Tells documents apart by id, source and text; rows alike in all three are interchangeable."""
    return F.xxhash64("doc_id", "source", "text")


def mix_sources(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 17
) -> DataFrame:
    """How often the mix takes each document.

    ``documents`` needs doc_id, source and text.  Returns one row per document:
    doc_id, source, row_key, ``size`` (its words), ``source_size``, ``target``
    (words wanted from its source), ``copies`` and ``taken`` (copies * size).
    ``copies`` is the wanted ratio rounded down or up, so never above ``most``.
    A source's taken words miss its target by less than its longest document.
    The same rows give the same mix, however they are partitioned.

    Null texts have size 0; null sources form one source; repeated rows are
    documents of their own; an empty table gives no rows.
    """
    ship_package(documents.sparkSession)
    sized = written(documents.select(F.col("doc_id").cast("long"), "source", row_key().alias("row_key"), word_count(F.col("text")).alias("size")), "sizes")
    blocks = max(1, math.ceil(sized.count() / BLOCK))
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    sources = written(sources.withColumn("source_no", F.xxhash64("source")), "sources")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = sized.withColumn("source_no", F.xxhash64("source")).join(sources.drop("source"), "source_no")
    luck = F.pmod(F.xxhash64("row_key", "size", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    rows = wanted.select(
        "doc_id", "source", "row_key", "size", "source_size", "target", "source_no",
        F.floor(ratio).alias("whole"), (ratio - F.floor(ratio)).alias("chance"), luck.alias("luck"),
        F.pmod(F.xxhash64("row_key", F.lit(seed + 1)), F.lit(blocks)).alias("block"),
    )
    done = None
    while True:
        rows = written(_round(rows, last=blocks == 1), "rounded")
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        done = rows.where(~is_open) if done is None else done.unionByName(rows.where(~is_open))
        if blocks == 1:
            break
        blocks = math.ceil(blocks / FAN_IN)
        rows = rows.where(is_open).withColumn("block", F.floor(F.col("block") / FAN_IN))
    copies = F.col("whole") + F.col("chance").cast("long")
    return done.select("doc_id", "source", "row_key", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def repeat_documents(documents: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents, each as often as ``mix_sources`` decided, with their own columns."""
    totals = mixed.groupBy("row_key").agg(F.sum("copies").alias("_copies"), F.count(F.lit(1)).alias("_rows")).where("_copies > 0")
    keyed = documents.withColumn("_mix_key", row_key()).join(totals.withColumnRenamed("row_key", "_mix_key"), "_mix_key")
    # Rows alike share their copies evenly.
    n = F.row_number().over(Window.partitionBy("_mix_key").orderBy("doc_id"))
    upto = lambda k: F.floor(k * F.col("_copies") / F.col("_rows"))
    copies = keyed.withColumn("_n", n).withColumn("_copies", (upto(F.col("_n")) - upto(F.col("_n") - 1)).cast("int"))
    return copies.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).select(*[f"`{c}`" for c in documents.columns])
