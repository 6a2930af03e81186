"""Documents drawn so that they resemble a target set, by importance weights of hashed n-grams.

Every run of words falls into one of ``buckets`` by its CRC-32. A bucket's
gain says how much more frequent it is in the target texts than in the
documents; a document weighs the sum of its features' gains. Adding
Gumbel noise, made from a hash of the doc_id, and taking the highest sums draws
without replacement in proportion to the weights (Xie et al., "Data Selection
for Language Models via Importance Resampling", 2023).

The n-grams are found by scanning a text whose separators were collapsed to
single spaces: one pattern with word bounds on both sides matches runs of a
given number of words, and matches may overlap.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrofold.llm.blocks import text_blocks
from petrofold.llm.packing import part_starts
from petrofold.session import run_dir

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024

# ASCII letters in lower case, digits and all bytes beyond ASCII stay; the rest separates words.
_SIGNS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_SPACES = regex.compile(b"  +")
_PLACE_BITS = 33


def ngram_pattern(size: int) -> regex.Pattern:
    """Matches ``size`` whole words that single spaces part."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (size - 1))


def ngram_codes(text: str, pattern: regex.Pattern) -> np.ndarray:
    """CRC-32 of every n-gram of a text that ``pattern`` finds, in order."""
    line = _SPACES.sub(b" ", text.encode().translate(_SIGNS))
    return np.fromiter(map(zlib.crc32, map(itemgetter(0), pattern.finditer(line, overlapped=True))), np.uint32)


def bucket_counts(texts: DataFrame, sizes: tuple[int, ...] = (1,), buckets: int = BUCKETS) -> np.ndarray:
    """Number of features in each bucket over all rows of ``texts`` (column text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns, total = [ngram_pattern(n) for n in sizes], np.zeros(buckets, np.int64)
        for block in text_blocks(batches):
            for text in block.column("text").to_pylist():
                for pattern in patterns:
                    total += np.bincount(ngram_codes(text, pattern) % buckets, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"]] = found["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source, one added to every count."""
    s, t = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(source.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, sizes: tuple[int, ...] = (1,)) -> DataFrame:
    """Columns doc_id, n_words, n_features and weight of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns, word, gain = [ngram_pattern(n) for n in sizes], ngram_pattern(1), shared.value
        for block in text_blocks(batches):
            rows = []
            for text in block.column("text").to_pylist():
                codes = [ngram_codes(text, p) for p in patterns]
                words = len(codes[sizes.index(1)]) if 1 in sizes else len(ngram_codes(text, word))
                rows.append((words, sum(map(len, codes)), sum(int(gain[c % len(gain)].sum()) for c in codes)))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([block.column("doc_id").cast(pa.int64()), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, sizes: tuple[int, ...] = (1,), buckets: int = BUCKETS, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Rank the documents (doc_id, text) that are drawn to resemble ``target`` (column text).

    Columns: doc_id, n_words, n_features (runs of words of each of ``sizes``,
    repeats counted), weight, score (the weight with noise) and rank (1, 2, ... by
    falling score, then doc_id, null ids last; null if the document is not
    drawn). Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred are drawn, rounded down.

    Null and empty texts have no features and weigh 0. Rows that repeat are
    documents of their own with equal scores. A null doc_id counts as empty
    text in the noise. Texts of any length count whole. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "importance")
    gains = bucket_gains(bucket_counts(docs, sizes, buckets), bucket_counts(target, sizes, buckets))
    noise = f"conv(left(sha2(concat('{seed}:', coalesce(cast(doc_id as string), '')), 256), 8), 16, 10)"
    scored = weigh(docs, gains, sizes).withColumn("score", F.expr(f"weight + cast(floor(-1000D * ln(-ln((cast({noise} as double) + 0.5D) / 4294967296D))) as long)"))
    scored.write.parquet(os.path.join(folder, "scored"))
    scored = spark.read.parquet(os.path.join(folder, "scored")).withColumn("short", F.col("n_words") < least_words)

    # Sorted parts, and the number of rows before each, give every row its place without one task seeing all.
    order = [F.col("short"), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    placed = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed.write.parquet(os.path.join(folder, "placed"))
    placed = spark.read.parquet(os.path.join(folder, "placed")).withColumn("part", F.shiftright("place", _PLACE_BITS))
    parts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("ids"))
    drawn = (scored.where("not short").count() * percent) // 100
    ranked = placed.join(F.broadcast(part_starts(parts).select("part", "base")), "part")
    rank = F.expr(f"base + (place & {(1 << _PLACE_BITS) - 1}L) + 1")
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))
