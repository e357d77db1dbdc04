"""Prepare a text corpus for training a language model, stage by stage.

Each stage takes the documents that the one before it kept. Between stages
they are stored, so a stage is computed once and can be resumed from.

Ids may be missing or repeated, so stages tell rows apart by a key of their
own, `row_key`. The first stage adds it and it is stored with the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.llm import language, near_copies, phrase_index, repeated_passages, segmentations
from sprocket.llm.tables import corpus_table, stored

#: A language is accepted from this probability on.
LEAST_LANGUAGE_SCORE = 0.5


#: Column with the key of each row.
ROW_KEY = "row_key"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Number the rows in the order of their ids, those without an id last; each row gets a key of its own.

    A second reading may number rows differently, so the keys hold once the result is stored.
    """
    order = [F.col("doc_id").asc_nulls_last(), F.col(ROW_KEY)]  # the place in the scan spreads rows of one id
    scanned = docs.withColumn(ROW_KEY, F.monotonically_increasing_id())
    return scanned.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(ROW_KEY, F.monotonically_increasing_id())


def _keyed(docs: DataFrame) -> DataFrame:
    return docs if ROW_KEY in docs.columns else stored(with_row_keys(docs), "row-keys")


def _by_key(docs: DataFrame) -> DataFrame:
    """Keys and texts, for operators that tell documents apart by doc_id."""
    return docs.select(F.col(ROW_KEY).alias("doc_id"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language the model cannot tell."""
    model = language.train(docs.where(~language.held_out(F.col("doc_id"))))
    docs = with_row_keys(docs)
    judged = language.predict_languages(docs, model)
    known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return judged.where(known).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; repeated rows are near copies too."""
    docs = _keyed(docs)
    groups = near_copies.near_copy_groups(_by_key(docs), length=5, percent=80)
    extra = groups.where("component_id != doc_id").select(F.col("doc_id").alias(ROW_KEY))
    return docs.join(extra, ROW_KEY, "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document; documents of which nothing is left go."""
    docs = _keyed(docs)
    renamed = docs.withColumnsRenamed({"doc_id": "own_id", ROW_KEY: "doc_id"})
    cut = repeated_passages.without_repeats(renamed).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return cut.withColumnsRenamed({"doc_id": ROW_KEY, "own_id": "doc_id"}).withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("bigint")).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are contaminated by the benchmark."""
    docs = _keyed(docs)
    judged = phrase_index.contamination(_by_key(docs), corpus_table(spark, base_dir, "benchmark"))
    contaminated = judged.where("contaminated").select(F.col("doc_id").alias(ROW_KEY))
    return docs.join(contaminated, ROW_KEY, "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sampled segmentations of the documents that are left."""
    return segmentations.sample_segmentations(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table; returns the encoded documents."""
    docs = corpus_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
