"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, tables_dir)`` that works on all
documents the one before kept.  All but the last return the columns of
``documents``; the last returns each piece of text with its packed sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dropzone.llm import bin_packing, host_rules, jaccard_join, mixing, quality_model, queries
from dropzone.llm.words import written


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break the rules; hosts with a poor record are held to stricter ones."""
    return host_rules.apply_rules(docs).where("kept").select(*docs.columns)


def quality_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that look more like those labelled bad than like those labelled good."""
    labels = queries.table(spark, tables_dir, "labels").selectExpr("doc_id", "quality as label")
    model = quality_model.fit_quality(queries.table(spark, tables_dir, "documents"), labels)
    return docs.where(quality_model.quality_score("text", model) >= 0.5)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return jaccard_join.keep_first(docs, jaccard_join.near_duplicates(docs))


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and leave out documents until the sources have their target weights."""
    return mixing.repeat_documents(docs, mixing.mix_sources(docs))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2048."""
    return bin_packing.pack_documents(docs, queries.tokenizer_file(), 2048)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("source mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written before the next reads it."""
    docs = queries.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
