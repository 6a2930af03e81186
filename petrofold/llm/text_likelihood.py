"""How likely whole texts are under a hidden Markov language model of the corpus.

A word belongs to one of a fixed number of classes by its last letters. The
hidden states emit classes; a word is then drawn from its class by its count
in the training texts. The states are trained by Baum-Welch steps over all
training texts, and a text's score is its exact likelihood.

Texts are first written as blocks: every token as a number into the block's
own list of words. Word counts, which grow with the corpus, are joined to
those lists, not to every token, and no task ever holds the vocabulary.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrofold.llm import state_model
from petrofold.llm.blocks import Words, mix, text_blocks, words
from petrofold.session import run_dir

CLASSES = 1024
STATES = 8
TRAINING_STEPS = 6

_BLOCK = "block long, doc_id array<long>, learn array<boolean>, first binary, tokens binary, words binary, classes binary, counts binary"


def word_classes(found: Words) -> np.ndarray:
    """A word's class: a hash of its last four bytes, or of all if it is shorter."""
    tail = np.zeros(len(found.start), np.uint64)
    for j in range(1, 5):
        at = found.end - j
        tail = tail << np.uint64(8) | np.where(at >= found.start, found.data[np.maximum(at, 0)], 0).astype(np.uint64)
    return (mix(tail) % np.uint64(CLASSES)).astype(np.uint16)


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed 32-bit numbers, first all low bytes; frequent words have small numbers, so high bytes are mostly 0."""
    return zlib.compress(numbers.astype("<u4").view("u1").reshape(-1, 4).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), "u1").reshape(4, -1).T).view("<u4").ravel()


def _write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for texts in text_blocks(batches):
        found = words(texts.column("text"))
        listed, at, tokens = np.unique(found.hashes(), return_index=True, return_inverse=True)
        order = np.argsort(-np.bincount(tokens, minlength=len(listed)), kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        listed, at, tokens = listed[order], at[order], rank[tokens]
        learn = texts.column("learn").to_numpy(zero_copy_only=False)
        counts = np.bincount(tokens[np.repeat(learn, np.diff(found.first))], minlength=len(listed))
        row = {
            "block": [block],
            "doc_id": [texts.column("doc_id").to_pylist()],
            "learn": [learn.tolist()],
            "first": [found.first.astype("<i8").tobytes()],
            "tokens": [_packed(tokens)],
            "words": [listed.tobytes()],
            "classes": [word_classes(found)[at].tobytes()],
            "counts": [counts.astype("<u4").tobytes()],
        }
        yield pa.RecordBatch.from_pydict(row, pa.schema([("block", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("learn", pa.list_(pa.bool_()))] + [(x, pa.binary()) for x in list(row)[3:]]))
        block += 1


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield {k: v[0] for k, v in batch.slice(i, 1).to_pydict().items()}


def _list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        listed = np.frombuffer(row["words"], "<i8")
        columns = [np.full(len(listed), row["block"]), np.arange(len(listed), dtype=np.int32), listed, np.frombuffer(row["classes"], "<u2").astype(np.int32), np.frombuffer(row["counts"], "<u4").astype(np.int64)]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["block", "place", "word", "class", "n"])


def _sequences(row: dict, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class codes of the wanted texts, each with the end code ``CLASSES``, and where each begins."""
    first = np.frombuffer(row["first"], "<i8")
    codes = np.frombuffer(row["classes"], "<u2")[_unpacked(row["tokens"])]
    codes = np.insert(codes.astype(np.int64), first[1:], CLASSES)
    size = np.diff(first) + 1
    return codes[np.repeat(wanted, size)], np.concatenate([[0], np.cumsum(size[wanted])])


def _count_states(chain, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for row in _rows(batches):
        learn = np.array(row["learn"], bool)
        if learn.any():
            counts = np.concatenate([x.ravel() for x in state_model.expected_counts(chain.value, *_sequences(row, learn))])
            total = counts if total is None else total + counts
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "n"])


def train(blocks: DataFrame, codes: np.ndarray, states: int = STATES, steps: int = TRAINING_STEPS) -> state_model.Chain:
    """Baum-Welch over all training texts: every step sums the expected counts of all blocks (a fixed number of sums)."""
    context = blocks.sparkSession.sparkContext
    chain = state_model.first_guess(codes, states)
    for _ in range(steps):
        shared = context.broadcast(chain)
        part = blocks.select("learn", "first", "tokens", "classes").mapInArrow(partial(_count_states, shared), "place long, n double")
        sums = part.groupBy("place").agg(F.sum("n").alias("n")).toPandas()
        if sums.empty:
            break
        flat = sums.sort_values("place")["n"].to_numpy()
        start, move, emit = np.split(flat, [states, states + states * states])
        chain = state_model.from_counts(state_model.Chain(start, move.reshape(states, states), emit.reshape(-1, states)))
    return chain


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text (columns doc_id, text, learn) with a model of the texts whose ``learn`` is true.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case; every text ends with one end token. Columns: doc_id, learn,
    n_tokens, n_known (tokens that occur in the training texts),
    train_tokens, base_score (log10 likelihood by smoothed single-word
    frequencies) and score (log10 likelihood by the model). A null text is an
    empty one, a null ``learn`` is false; without training texts, all words
    are equally unknown.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "text-likelihood")
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    chosen.mapInArrow(_write_blocks, _BLOCK).write.parquet(os.path.join(folder, "blocks"))
    blocks = spark.read.parquet(os.path.join(folder, "blocks"))
    listed = blocks.select("block", "words", "classes", "counts").mapInArrow(_list_words, "block long, place int, word long, class int, n long")
    listed.where("n > 0").groupBy("word").agg(F.sum("n").alias("n"), F.first("class").alias("class")).write.parquet(os.path.join(folder, "counts"))
    counts = spark.read.parquet(os.path.join(folder, "counts"))

    per_class = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas()
    ends = blocks.select(F.sum(F.size(F.filter("learn", lambda x: x)))).first()[0] or 0
    tokens, distinct = np.zeros(CLASSES + 1), np.zeros(CLASSES + 1)
    tokens[per_class["class"]], distinct[per_class["class"]] = per_class["n"], per_class["words"]
    tokens[-1], distinct[-1] = ends, ends > 0
    chain = train(blocks, tokens)
    known = spark.sparkContext.broadcast((chain, tokens, distinct))

    def score(key, texts: pa.Table, found: pa.Table) -> pa.Table:
        chain, tokens, distinct = known.value
        (row,) = _rows(texts.to_batches())
        times = np.frombuffer(row["counts"], "<u4").astype(float)
        times[found.column("place").to_numpy()] = found.column("n").to_numpy()
        first, token = np.frombuffer(row["first"], "<i8"), _unpacked(row["tokens"])
        group = np.frombuffer(row["classes"], "<u2")
        total, ends = tokens.sum(), tokens[-1]

        def summed(values: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0.0], np.cumsum(values[token])])[first])

        base = np.log10((times + 0.5) / (total + 0.5 * (distinct.sum() + 1)))
        inside = np.log10((times + 0.5) / (tokens + 0.5 * (distinct + 1))[group])
        codes, begin = _sequences(row, np.ones(len(first) - 1, bool))
        count = np.diff(first) + 1
        columns = [
            pa.array(row["doc_id"], pa.int64()),
            pa.array(row["learn"]),
            pa.array(count),
            pa.array(summed(times > 0).round().astype(np.int64) + int(ends > 0)),
            pa.array(np.full(len(count), int(total))),
            pa.array(summed(base) + np.log10((ends + 0.5) / (total + 0.5 * (distinct.sum() + 1)))),
            pa.array(summed(inside) + state_model.likelihood(chain, codes, begin) / np.log(10)),
        ]
        return pa.Table.from_arrays(columns, ["doc_id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    # A block knows its own counts; only words that other blocks have as well need the corpus count.
    corpus = counts.select("word", F.col("n").alias("total"))
    times = listed.join(corpus, "word").where("total > n").select("block", "place", F.col("total").alias("n"))
    return (
        blocks.drop("words")
        .groupBy("block")
        .cogroup(times.groupBy("block"))
        .applyInArrow(score, "doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    )
