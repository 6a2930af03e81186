"""From a table of documents to packed training sequences.

``STAGES`` lists the steps. Each takes the documents that the step before
kept and returns documents with the same columns; the last returns sequences.
``run`` writes every step's result before the next one reads it, so a lost
executor costs at most part of one step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrofold.llm import contamination, language_id, near_duplicates, packing, repeated_passages
from petrofold.session import run_dir
from petrofold.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose language can be told; languages are learned from the labelled ones.

    Without any label, all documents that have a letter are kept.
    """
    model = language_id.learn_languages(docs)
    if not model.names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, model, carry=True)
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs).select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that stand in several documents; a document that loses all its words goes."""
    found = repeated_passages.remove_repeats(docs).where("n_removed < n_words or n_words = 0")
    values = {"text": F.col("kept"), "n_chars": F.char_length("kept")}
    return found.select(*[values[c].cast(docs.schema[c].dataType).alias(c) if c in values else F.col(f"row.`{c}`") for c in docs.columns])


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    return contamination.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark items", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; each result is written to the session's shared folder."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(i))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
