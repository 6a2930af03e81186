"""The operators of this package, each applied to its whole table with production settings.

Functions take a session and the folder that holds the tables. They list
digests (hashes, counts, places) of what the operators return.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrofold.llm import contamination, importance, language_id, licenses, near_duplicates, packing, page_text, repeated_passages, text_likelihood, token_files
from petrofold.sources.tables import read_table


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """One of ``folds`` fixed parts of the documents, by a checksum of the id (a null id counts as empty text)."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from the labels of two thirds of the documents."""
    docs = _documents(spark, tables_dir)
    model = language_id.learn_languages(docs.where(_fold(3) != 1))
    found = language_id.identify(docs, model)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", F.array_join("langs", ",").alias("langs"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 ids, with a checksum of each piece's ids."""
    pieces = packing.pack(_documents(spark, tables_dir), _tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", packing.ids_crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as read back from token files: its place, its number of ids and their checksum."""
    return token_files.token_file_round_trip(_documents(spark, tables_dir), _tokenizer("byte_bpe_50k.json"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likelihood under models of four fifths of the documents."""
    scored = text_likelihood.score_texts(_documents(spark, tables_dir).withColumn("learn", _fold(5) != 1))
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's licences: places of phrases that name one, and labels of the notices found."""
    found = licenses.scan_licenses(_documents(spark, tables_dir))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its near-duplicate group, named by the group's smallest doc_id."""
    return near_duplicates.near_duplicate_groups(_documents(spark, tables_dir)).select("doc_id", "group_id", "group_size")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item: a row for each document and item."""
    leaked = contamination.leaked_items(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return leaked.select("doc_id", "item_id", "equal_words")


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words that stay when repeated passages are removed, as a hash."""
    found = repeated_passages.remove_repeats(_documents(spark, tables_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_pages(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight against the benchmark's words, and the rank of those drawn to resemble it."""
    drawn = importance.resample(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
