"""A manifest that proves which documents a dataset holds: Merkle trees with a witness for every document.

Each language has a tree over its documents, and one more tree joins those.
Trees grow leaf by leaf.  A leaf's witness starts empty and is extended each
time the runs of nodes around it are complete, so nothing is walked twice.
Blocks of leaves grow in tasks of their own; their roots are then appended to
the tree above in just the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropzone.llm.words import written
from dropzone.operators.ranking import number_rows
from dropzone.session import ship_package

# Nodes that are hashed together, and levels of the tree that one task completes.
FAN, LEVELS = 8, 4
BLOCK = FAN**LEVELS

WITNESS = T.ArrayType(T.StructType().add("left", "string").add("right", "string"))


class OpenTree:
    """The nodes of each level whose run is not complete, and a partial witness for every leaf."""

    def __init__(self):
        self.open: list[list[tuple[str, int]]] = [[]]  # by level: digest, and the first leaf below
        self.witnesses: list[list[tuple[str, str]]] = []

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._push(0, digest, len(self.witnesses) - 1)

    def _push(self, level: int, digest: str, first: int) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((digest, first))
        if len(self.open[level]) == FAN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Join a run of nodes, and tell the leaves below each one of its siblings."""
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        ends = [first for _, first in run[1:]] + [len(self.witnesses)]
        for k, ((_, first), end) in enumerate(zip(run, ends)):
            siblings = "".join(digests[:k]), "".join(digests[k + 1 :])
            for witness in self.witnesses[first:end]:
                witness.append(siblings)
        self._push(level + 1, sha256("".join(digests).encode()).hexdigest(), run[0][1])

    def root(self, height: int) -> str:
        """Complete all runs below ``height``, however short, and return the node there."""
        for level in range(height):
            if self.open[level]:
                self._complete(level)
        return self.open[height][0][0]


def document_leaf(text: Column | str = "text") -> Column:
    """The hash of a document's id, source, language, number of characters and text; each field's length is part of it."""

    def field(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.concat(*[field(x) for x in (F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)]), 256)


def fold(leaf: Column | str, witness: Column | str) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(witness, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, w: F.sha2(F.concat(w["left"], node, w["right"]), 256))


def _grow_blocks(nodes: DataFrame) -> DataFrame:
    """Append the nodes of each block to a tree of its own; adds ``witness`` and the block's ``root``."""
    height = sum(((F.col("size") > FAN**i).cast("int") for i in range(LEVELS)), F.lit(0))
    columns = [c for c in nodes.columns if c != "digest"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, held, now = OpenTree(), [], None

        def finish() -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held).combine_chunks()
            root = tree.root(rows["height"][0].as_py())
            # Struct arrays of plain columns are much quicker to build than from rows.
            sizes = [0, *map(len, tree.witnesses)]
            left, right = ([w[k] for witness in tree.witnesses for w in witness] for k in (0, 1))
            siblings = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
            offsets = pa.array(sizes, pa.int32()).to_numpy().cumsum()
            out = rows.select(columns).append_column("witness", pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), siblings))
            yield from out.append_column("root", pa.array([root] * len(rows), pa.string())).to_batches()

        for batch in batches:
            blocks = list(zip(batch["tree"].to_pylist(), batch["block"].to_pylist()))
            digests, start = batch["digest"].to_pylist(), 0
            while start < len(blocks):
                end = start
                if now != blocks[start]:
                    if held:
                        yield from finish()
                    tree, held, now = OpenTree(), [], blocks[start]
                while end < len(blocks) and blocks[end] == now:
                    tree.append(digests[end])
                    end += 1
                held.append(batch.slice(start, end - start))
                start = end
        if held:
            yield from finish()

    schema = nodes.drop("digest").schema.add("witness", WITNESS).add("root", "string")
    keyed = nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).withColumn("height", height)
    return keyed.repartition("tree", "block").sortWithinPartitions("tree", "block", "place").mapInArrow(run, schema)


def attach_witnesses(nodes: DataFrame) -> DataFrame:
    """Add the ``root`` of each node's tree, and the ``witness`` that leads there, level by level.

    ``nodes`` needs tree, place (from 0), size (of the tree) and digest; its
    other columns are kept.
    """
    grown = written(_grow_blocks(nodes), "witnesses")
    blocks = grown.where(F.col("place") % BLOCK == 0).select(
        "tree", F.floor(F.col("place") / BLOCK).alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("root").alias("digest")
    )
    if blocks.where("size > 1").isEmpty():
        return grown
    above = attach_witnesses(blocks).select("tree", F.col("place").alias("_block"), F.col("witness").alias("_above"), F.col("root").alias("_root"))
    joined = grown.withColumn("_block", F.floor(F.col("place") / BLOCK)).join(above, ["tree", "_block"])
    return joined.withColumn("witness", F.concat("witness", "_above")).withColumn("root", F.col("_root")).drop("_block", "_above", "_root")


def build_manifest(documents: DataFrame, found: Column | None = None) -> DataFrame:
    """One row per document: doc_id, ``leaf`` (its hash), ``subroot`` (of its language), ``root`` (of the dataset) and ``witness``.

    ``documents`` needs doc_id, source, lang, n_chars and text.  ``fold(leaf,
    witness)`` gives the root.  With ``found``, a document's text as it is seen
    elsewhere, ``found_leaf`` is its hash with that text: it folds to the root
    only if nothing has changed.

    Nulls are hashed apart from empty texts, and null ids come first, as does
    the null language.  Rows alike in doc_id are ordered by their hash;
    repeated rows are leaves of their own.  An empty table gives no rows.
    """
    ship_package(documents.sparkSession)
    # The null language sorts before all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("-"))
    leaf = document_leaf()
    leaves = written(documents.select(F.col("doc_id").cast("long"), tree.alias("tree"), leaf.alias("digest"), (leaf if found is None else document_leaf(found)).alias("found_leaf")), "leaves")
    grown = attach_witnesses(number_rows(leaves, "tree", "doc_id", "digest").withColumn("leaf", F.col("digest")))
    grown = grown.withColumnRenamed("root", "subroot")
    trees = grown.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("subroot").alias("digest"))
    above = attach_witnesses(number_rows(trees, "tree", "name")).select(F.col("name").alias("tree"), "root", F.col("witness").alias("above"))
    joined = grown.join(above, "tree").withColumn("witness", F.concat("witness", "above"))
    return joined.select("doc_id", "leaf", "subroot", "root", "witness", *["found_leaf"] * (found is not None))
