import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dropzone.llm.bin_packing import complete_bins, pack_documents
from dropzone.llm.mixing import mix_sources, repeat_documents
from dropzone.llm.packed_ids import best_fit, pack_token_ids
from dropzone.llm.tokens import WordTokenizer

DOCUMENTS = "doc_id long, text string, source string, size int"
TEXTS = ["one two three " * 40, "", None, "Émile's café, naïve. " * 7, "x" * 300, "one two three " * 40, "a b"]


@pytest.fixture
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture
def documents(spark):
    # A repeated row, a null id, and a column whose name the operators use themselves.
    rows = [(i, t, f"s{i % 2}", 7) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "s0", 7), (None, "no id", None, 7)]
    return spark.createDataFrame(rows, DOCUMENTS)


def expected_ids(tokenizer, text):
    return [*WordTokenizer(tokenizer).tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_bins_are_full_solutions_and_reach_the_bound():
    random = np.random.default_rng(3)
    for low, high, n in ((1, 100, 400), (20, 70, 400), (1, 100, 1)):
        lengths = random.integers(low, high + 1, n).tolist()
        bins = complete_bins(lengths, 100)
        assert Counter(x for b in bins for x in b) == Counter(lengths) and max(map(sum, bins)) <= 100
        assert len(bins) <= len(best_fit(lengths, 100))
    assert len(complete_bins([60, 50, 40, 30, 20], 100)) == 2  # best fit needs 3: 60+40, 50+30+20
    assert len(complete_bins([1000, 900, 750, 500, 350, 300, 200], 2048)) == 2  # 1000+500+300+200, 900+750+350
    assert complete_bins([], 100) == []


def test_documents_of_all_sizes_are_taken_equally_often(spark):
    rows = [(i, "w " * (2 if i % 2 else 10), "a") for i in range(20_000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1,), share=0.3).toPandas()
    share = mixed.groupby("size")["copies"].mean()
    assert share[2] == pytest.approx(0.3, abs=0.02) and share[10] == pytest.approx(0.3, abs=0.02)


def test_letters_before_marks_have_the_ids_of_the_whole_word(tokenizer):
    words = WordTokenizer(tokenizer)
    letters = [chr(c) for c in range(0x80, 0x3000) if chr(c).isalpha()]
    texts = [f"{a}{mark}" for a in letters for mark in ".,!|"]
    ids, counts = words.encode(pa.array(texts))
    wanted = [e.ids for e in words.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [len(w) for w in wanted] == counts.tolist() and [i for w in wanted for i in w] == ids.tolist()


def test_packed_pieces_cover_every_document_without_gaps(spark, documents, tokenizer):
    rows = pack_documents(documents, tokenizer, capacity=64).toPandas()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 64
    for _, g in rows.sort_values("offset").groupby("sequence_id"):
        assert g["offset"].tolist() == [0, *g["length"].cumsum().tolist()[:-1]]
    sizes = rows[rows["doc_id"].notna()].groupby("doc_id")["length"].sum().to_dict()
    assert sizes == {i: len(expected_ids(tokenizer, t)) * (2 if i == 0 else 1) for i, t in enumerate(TEXTS)}
    assert pack_documents(documents.limit(0), tokenizer).count() == 0


def test_packed_matrices_give_all_ids_back(documents, tokenizer):
    parts = {}
    for row in pack_token_ids(documents.where("doc_id > 0"), tokenizer, length=64).collect():
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == 64 and row.resets == row.cu_lengths[:-1] and not ids[row.cu_lengths[-1] :].any()
        for doc, start, a, b in zip(row.doc_ids, row.starts, row.cu_lengths, row.cu_lengths[1:]):
            parts.setdefault(doc, {})[start] = ids[a:b].tolist()
    found = {doc: [i for start in sorted(p) for i in p[start]] for doc, p in parts.items()}
    assert found == {i: expected_ids(tokenizer, t) for i, t in enumerate(TEXTS) if i}


def test_mix_meets_its_targets_and_repeats_agree(spark):
    rows = [(i, "w " * (1 + i % 9), f"s{i % 4}" if i % 4 else None) for i in range(2000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(documents).toPandas()
    again = mix_sources(documents.repartition(5)).toPandas()
    order = lambda df: df.sort_values("doc_id")["copies"].tolist()
    assert order(mixed) == order(again) and (mixed["taken"] <= 2 * mixed["size"]).all()
    by_source = mixed.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), full=("source_size", "first"))
    assert (abs(by_source["taken"] - by_source["target"]) <= 9).all()
    assert by_source["target"].sum() == pytest.approx(1.5 * by_source["full"].sum())
    assert by_source.loc["s1", "target"] == 2 * by_source.loc["s1", "full"]  # weight 5 wants more than it may take


def test_repeated_documents_keep_their_columns(spark, documents):
    mixed = mix_sources(documents)
    out = repeat_documents(documents, mixed)
    assert out.columns == documents.columns and out.count() == mixed.agg(F.sum("copies")).first()[0]
    assert mix_sources(documents.limit(0)).count() == 0
