"""Prepare a corpus for training: from raw documents to packed token sequences.

Stages in order: drop documents without any letter, drop toxic ones, keep one of
each group of near duplicates, mix the sources to their target weights, and pack
the mix. Each stage takes the table that the one before it wrote. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm import language, mixing, near_duplicates, packing, toxicity
from tidewell.llm.store import saved
from tidewell.session import table_path

MOST_TOXICITY = 0.5


def _read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, table))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a recognised language and name it where ``lang`` is null; those without any letter go.

    The model learns from the rows of ``docs`` that have a ``lang``. A text in any
    other language counts as one of the learned languages and stays.
    """
    found = language.languages_of(docs, language.fit_languages(docs)).select("doc_id", F.col("language").alias("_found"))
    named = docs.join(found.dropDuplicates(["doc_id"]), "doc_id", "left")
    known = named.where(F.coalesce("_found", F.lit("")) != language.UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", "_found")).select(*[F.col(f"`{c}`") for c in docs.columns])


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are less likely toxic than not, as learned from all of ``labels``."""
    scores = toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, _read(spark, sf_dir, "labels")))
    return docs.join(scores.where(F.col("toxicity") >= MOST_TOXICITY).select("doc_id").distinct(), "doc_id", "left_anti")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once; documents without an id go."""
    groups = near_duplicates.near_duplicates(docs)
    kept = docs.join(groups.where("kept").select("doc_id").distinct(), "doc_id", "left_semi")
    return kept.dropDuplicates(["doc_id"])


def to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by the target of their source; one that is taken several times returns as often."""
    return mixing.mixed(*mixing.placed(docs, mixing.word_count(F.col("text")))).select("document.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048."""
    return packing.packed_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each),
    ("source mix", to_target_weights),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the written result of the one before."""
    docs = _read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
