"""Every operator and pipeline stage on empty tables, on rows of nulls, and beside columns named like their own."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dropzone.llm import bin_packing, chat, graph_search, host_rules, jaccard_join, language_id, language_model, mixing, packed_ids, quality_model

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
# Names that operators give to columns of their own.
OWN = ["size", "taken", "copies", "kept", "class_id", "n_links", "score", "piece", "ids", "measures", "target", "n_words", "label", "key", "rank", "shard"]
PROSE = "The river was low that summer and people walked across it to the market on the other side, number {}. "
ROWS = [(i, PROSE.format(i) * (1 + i % 3), "en", f"s{i % 2}", 100) for i in range(12)]
ROWS += [(None,) * 5, (None,) * 5, (20, None, None, None, None), (21, "", "en", None, 0), (22, " \n\t", None, "s0", 3), ROWS[0]]


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def labelled(docs):
    return docs.select("doc_id", F.coalesce(F.col("doc_id") % 2, F.lit(None)).alias("label"))


OPERATORS = {
    "host rules": host_rules.apply_rules,
    "near duplicates": jaccard_join.near_duplicates,
    "language model": lambda d: language_model.score_documents(d.withColumn("learn", F.lit(True))),
    "quality": lambda d: d.select("doc_id", quality_model.quality_score("text", quality_model.fit_quality(d, labelled(d))).alias("found")),
    "language": lambda d: d.select("doc_id", language_id.identify_language("text", language_id.fit_languages(d)).alias("found")),
    "mixing": mixing.mix_sources,
    "packing": lambda d: bin_packing.pack_documents(d, tokenizer(), 4096).where("piece = 0"),
}


def odd_documents(spark, kind):
    docs = spark.createDataFrame([] if kind == "empty" else [(None,) * 5] * 3 if kind == "nulls" else ROWS, DOCUMENTS)
    return docs.select("*", *[F.lit("mine").alias(c) for c in OWN]) if kind == "clashing" else docs


@pytest.mark.parametrize("kind", ["empty", "nulls", "odd", "clashing"])
@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_for_every_document(spark, name, kind):
    docs = odd_documents(spark, kind)
    found = OPERATORS[name](docs).select("doc_id").collect()
    assert Counter(r.doc_id for r in found) == Counter(r.doc_id for r in docs.select("doc_id").collect())


@pytest.mark.parametrize("kind", ["empty", "nulls", "odd", "clashing"])
def test_token_matrices_hold_every_document(spark, kind):
    docs = odd_documents(spark, kind)
    rows = packed_ids.pack_token_ids(docs, tokenizer(), 4096).collect()
    assert Counter(i for r in rows for i in r.doc_ids if i != -1) == Counter(r.doc_id for r in docs.select("doc_id").collect())


def test_empty_conversations_and_vectors(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string, part string, valid string")
    assert chat.format_chats(turns).count() == 0
    vectors = spark.createDataFrame([(None, None, "a"), (1, None, "b")], "vec_id long, embedding array<float>, shard string")
    assert graph_search.nearest(vectors, F.lit(True)).count() == 0


@pytest.mark.parametrize("kind", ["empty", "nulls", "odd", "clashing"])
def test_every_stage_takes_odd_tables(spark, tmp_path, kind):
    docs = odd_documents(spark, kind)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = docs.select("doc_id", F.col("doc_id").cast("int").alias("quality")).withColumn("quality", F.col("quality") % 2)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
        stage(spark, docs, str(tmp_path)).collect()
    corpus_pipeline.run(spark, str(tmp_path)).collect()
