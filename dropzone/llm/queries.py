"""Ready-made jobs over a folder of tables: documents, labels, embeddings, conversations.

Each is a function of ``(spark, tables_dir)`` and works on whole tables.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.llm import bin_packing, chat, graph_search, host_rules, jaccard_join, language_id, language_model, merkle, mixing, packed_ids, quality_model, repeated_passages, word_runs
from dropzone.llm.words import written


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The BPE vocabulary whose ids never span white space, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(parts: int) -> Column:
    """A fixed fold from 0 to ``parts`` - 1 for each doc_id; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(0))


class _Digests:
    """What one conversation's turns add up to, read back from its formatted text."""

    def __init__(self):
        self.turns, self.size, self.loss_size = 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def turn(self, role: str, text: str, formatted: str, loss: str) -> None:
        self.turns += 1
        self.size += len(formatted)
        self.loss_size += len(loss)
        self.all.update(f"{role}\n{text}\n".encode())
        self.loss.update(loss.encode())

    def row(self) -> tuple:
        return self.turns, self.all.hexdigest(), self.loss_size, self.loss.hexdigest(), self.size


def formatted_chat_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and return one row of digests for each."""
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return chat.read_turns(chat.format_chats(conversations), _Digests, schema)


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures and whether the rules, with its host's record, keep it."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    measured = written(host_rules.measure(documents).drop("text"), "measures")
    judged = host_rules.judge(measured, written(host_rules.host_verdicts(measured), "verdicts"))
    return judged.select("doc_id", *[f"measures.{m}" for m in host_rules.MEASURES], "base_failed", "kept", "host_poor")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labels of two folds of three."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").where(fold(3) != 1).select("doc_id", F.col("quality").alias("label"))
    model = quality_model.fit_quality(documents, labels)
    scored = documents.select("doc_id", (fold(3) == 1).alias("held_out"), quality_model.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three folds of four."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_languages(documents.where(fold(4) != 2))
    found = documents.select("doc_id", (fold(4) == 2).alias("held_out"), language_id.identify_language("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces, packed into as few sequences of 2048 tokens as possible."""
    return bin_packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_file(), 2048)


def packed_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' token ids as rows of packed matrices, 2048 ids wide."""
    return packed_ids.pack_token_ids(table(spark, tables_dir, "documents"), tokenizer_file(), 2048)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    mixed = mixing.mix_sources(table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest embeddings for every hundredth one, searched among all."""
    return graph_search.nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    found = jaccard_join.near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "class_id", "n_links")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, learnt from nine folds of ten."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text", (fold(10) != 0).alias("learn"))
    scored = language_model.score_documents(documents)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes that occur more than once."""
    found = repeated_passages.remove_repeated_passages(table(spark, tables_dir, "documents"), 400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def audited_manifest(documents: DataFrame) -> DataFrame:
    """A manifest over documents, checked against each one's ``found_text``: does it still fold to the root?"""
    manifest = merkle.build_manifest(documents, F.col("found_text")).withColumn("folded_root", merkle.fold("found_leaf", "witness"))
    siblings = F.flatten(F.transform("witness", lambda w: F.array(w["left"], w["right"])))
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def repeated_phrases(documents: DataFrame) -> DataFrame:
    """Every document's longest run of a repeated phrase, and digests of all its runs and of its collapsed text."""
    found = word_runs.collapse_runs(documents)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"), F.col("longest.length"), (-F.col("longest.col3")).alias("period"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    return found.withColumn("exponent_milli", F.expr("1000 * length div period"))
