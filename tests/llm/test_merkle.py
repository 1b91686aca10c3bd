from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from dropzone.llm import merkle

DOCUMENTS = "doc_id long, source string, lang string, n_chars long, text string"


def joined(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root over some digests, and each one's siblings from the bottom up."""
    siblings, below = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    siblings[leaf] += "".join(nodes[j] for j in run if j != k)
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
        nodes = [joined(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], siblings


def plain_leaf(row):
    return joined(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(merkle, "LEVELS", 1)
    monkeypatch.setattr(merkle, "BLOCK", 8)


def odd_documents():
    rows = [(i * 7 % 1000, f"s{i % 3}", "en", i, f"Text {i} é") for i in range(150)]
    rows += [(2000 + i, None, "de", None, "x" * i) for i in range(9)] + [(3000, "s", "fr", 1, None), (3001, "s", None, 1, ""), (3002, "s", "", 1, "A")]
    return rows + [(None,) * 5, (None,) * 5, (3001, "s", None, 1, "again"), rows[0], rows[0]]


def check(spark, rows):
    documents = spark.createDataFrame(rows, DOCUMENTS)
    found = merkle.build_manifest(documents, F.lower("text")).withColumn("back", merkle.fold("found_leaf", "witness"))
    subroots, wanted = {}, []
    for lang in sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0], plain_leaf(r)))
        root, siblings = plain_tree([plain_leaf(r) for r in own])
        subroots[lang] = root
        wanted += [(r[0], plain_leaf(r), root, s, lang, r[4]) for r, s in zip(own, siblings)]
    root, above = plain_tree(list(subroots.values()))
    above = dict(zip(subroots, above))
    expected = sorted((str(d), leaf, sub, root, joined(s + above[lang]), (text or "").lower() == (text or "")) for d, leaf, sub, s, lang, text in wanted)
    proof = F.sha2(F.aggregate("witness", F.lit(""), lambda s, w: F.concat(s, w["left"], w["right"])), 256)
    got = found.select("doc_id", "leaf", "subroot", "root", proof.alias("proof"), (F.col("back") == F.col("root")).alias("same")).collect()
    assert sorted((str(r.doc_id), *r[1:]) for r in got) == expected


def test_manifest_equals_a_plain_tree(spark):
    check(spark, odd_documents())


def test_block_roots_are_appended_like_leaves(spark, small_blocks):
    check(spark, odd_documents())
    check(spark, [(i, "s", "en", 1, "t") for i in range(65)])


def test_small_datasets(spark):
    check(spark, [(1, "s", "en", 1, "Only")])
    check(spark, [(i, "s", "en", 1, "t") for i in range(8)])
    assert merkle.build_manifest(spark.createDataFrame([], DOCUMENTS)).count() == 0
