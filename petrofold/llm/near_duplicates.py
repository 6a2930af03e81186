"""Near-duplicate texts by weighted MinHash over five-word shingles.

A shingle weighs its number of occurrences times the mean inverse document
frequency of its words (words fall into a fixed number of hashed slots).
Improved consistent weighted sampling draws ``BANDS * ROWS`` samples from a
text; two texts share a sample with a probability equal to their weighted
Jaccard similarity. Texts that share all samples of a band are first compared
with two of them (the one that shares most samples with other texts, and the
first), and linked if the similarity computed from their whole texts reaches the
threshold. This joins most groups at little cost. Where texts of a band are
still apart, an exact join on their rarest shingles finds every pair that can
reach the threshold, and these are compared too. Groups are the connected
texts. Equal texts are one text throughout, so thousands of copies cost no
more than one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrofold.llm.blocks import mix, text_blocks, words
from petrofold.operators.graph import connected_components
from petrofold.session import run_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 12, 3
WORD_SLOTS = 1 << 18
SHINGLE_SLOTS = 1 << 18
# Bits of a text's key that the filter before the texts' shuffle looks at.
KEY_BITS = 24

# Room for rounding where sizes are compared before the texts are.
ROUNDING = 1e-5

# Quantiles of the logarithm of a Gamma(2, 1) variable and of the variable itself.
_STEPS = 1 << 16


def _gamma_quantiles() -> np.ndarray:
    x = np.linspace(0, 30, 1 << 20)
    return np.interp((np.arange(_STEPS) + 0.5) / _STEPS, 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


_GAMMA = _gamma_quantiles()
_LOG_GAMMA = np.log(_GAMMA)


def _slot_totals(counts: DataFrame, slots: int) -> np.ndarray:
    """Sums of ``n`` for each slot from -1 on (columns slot, n), as one array; the last entry is that of slot -1."""
    total = np.zeros(slots + 1, np.int64)
    found = counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    total[found["slot"].to_numpy()] = found["n"].to_numpy()
    return total


def word_rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each of ``WORD_SLOTS`` word slots over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(WORD_SLOTS, np.int64), 0
        for block in text_blocks(batches):
            found = words(block.column("text"))
            slot = (found.hashes() % np.uint64(WORD_SLOTS)).astype(np.int64)
            total += np.bincount(np.unique(found.text * WORD_SLOTS + slot) % WORD_SLOTS, minlength=WORD_SLOTS)
            texts += len(block)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), pa.array(np.append(total[seen], texts))], ["slot", "n"])

    number = _slot_totals(docs.select("text").mapInArrow(count, "slot long, n long"), WORD_SLOTS)
    return (1 + np.log((number[-1] + 1) / (number[:-1] + 1))).astype(np.float32)


def weighted_shingles(column: pa.Array, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and weight of every distinct shingle, sorted by text and hash.

    A text of one to four words is one shingle.
    """
    found = words(column)
    hashes = found.hashes()
    rare = rarity[(hashes % np.uint64(WORD_SLOTS)).astype(np.int64)]
    size = np.diff(found.first)
    count = np.where(size > 0, np.maximum(size - SHINGLE_WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(size)), count)
    begin = np.arange(len(text)) + np.repeat(found.first[:-1] - np.cumsum(count) + count, count)
    end = found.first[1:][text]
    code, weight = np.zeros(len(text), np.uint64), np.zeros(len(text), np.float32)
    for j in range(SHINGLE_WORDS):
        at, there = np.minimum(begin + j, len(hashes) - 1), begin + j < end
        code = code * np.uint64(0x9E3779B97F4A7C15) + np.where(there, hashes[at], np.uint64(0))
        weight += np.where(there, rare[at], np.float32(0))
    order = np.lexsort((code, text))
    text, code, weight = text[order], code[order], weight[order] / SHINGLE_WORDS
    fresh = np.flatnonzero(np.append(True, (code[1:] != code[:-1]) | (text[1:] != text[:-1]))[: len(text)])
    return text[fresh], code[fresh], np.add.reduceat(weight, fresh) if len(fresh) else weight


def band_keys(text: np.ndarray, code: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that have shingles, and for each a key for every band.

    The smallest sample value stands for the sampled shingle and its
    quantised weight, as both determine it.
    """
    first = np.flatnonzero(np.append(True, text[1:] != text[:-1])[: len(text)])
    keys = np.zeros((len(first), BANDS), np.uint64)
    log = np.log(weight)
    for k in range(BANDS * ROWS if len(first) else 0):
        x = mix(code + np.uint64((k + 1) * 0x632BE59BD9B4E019 % 2**64))
        r = _GAMMA[x & np.uint64(_STEPS - 1)]
        shift = (x >> np.uint64(32)).astype(np.float32) * np.float32(2.0**-32)
        level = np.floor(log / r + shift)
        value = _LOG_GAMMA[x >> np.uint64(16) & np.uint64(_STEPS - 1)] - r * (level - shift + 1)
        least = np.minimum.reduceat(value, first).view(np.uint32)
        keys[:, k // ROWS] = mix(keys[:, k // ROWS] + least + np.uint64(k + 1))
    return text[first], keys


def similarities(a: pa.Array, b: pa.Array, rarity: np.ndarray) -> np.ndarray:
    """Similarity of each pair of texts: weighted Jaccard, or the plain one if that is larger.

    The weights must not part texts that share enough shingles, which they
    could where one text has a few very rare words.
    """
    (text_a, code_a, weight_a), (text_b, code_b, weight_b) = (weighted_shingles(x, rarity) for x in (a, b))
    text, code = np.concatenate([text_a, text_b]), np.concatenate([code_a, code_b])
    weight = np.concatenate([weight_a, weight_b])
    order = np.lexsort((code, text))
    text, code, weight = text[order], code[order], weight[order]
    both = np.flatnonzero((text[1:] == text[:-1]) & (code[1:] == code[:-1]))

    def jaccard(weight: np.ndarray) -> np.ndarray:
        shared = np.bincount(text[both], np.minimum(weight[both], weight[both + 1]), len(a))
        total = np.bincount(text, weight, len(a))
        return np.divide(shared, total - shared, out=np.zeros(len(a)), where=total > shared)

    return np.maximum(jaccard(weight), jaccard(np.ones_like(weight)))


def shingle_counts(texts: DataFrame, rarity: Broadcast) -> np.ndarray:
    """Number of texts with a shingle in each of ``SHINGLE_SLOTS`` slots."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SHINGLE_SLOTS, np.int64)
        for block in text_blocks(batches):
            _, code, _ = weighted_shingles(block.column("text"), rarity.value)
            total += np.bincount((mix(code) % np.uint64(SHINGLE_SLOTS)).astype(np.int64), minlength=SHINGLE_SLOTS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["slot", "n"])

    return _slot_totals(texts.select("text").mapInArrow(count, "slot long, n long"), SHINGLE_SLOTS)[:-1]


def rarest_shingles(text: np.ndarray, code: np.ndarray, weight: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The shingles of which two similar texts share at least one: text, hash, whether it is among the first ones, and sizes.

    A text's shingles are put in order, rarest first. Where two texts of
    similarity ``SIMILARITY`` share their first shingle, what follows it must be
    at least that part of either text, and ``2 * s / (1 + s)`` of the smaller one (the
    first ones). The sizes are, by number and by weight, what is left of the
    text from the shingle on and the whole text.
    """
    order = np.lexsort((code, common[(mix(code) % np.uint64(SHINGLE_SLOTS)).astype(np.int64)], text))
    text, code, weight = text[order], code[order], weight[order].astype(np.float64)
    first = np.flatnonzero(np.append(True, text[1:] != text[:-1])[: len(text)])
    owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(text))))
    listed, early, sizes = np.zeros(len(text), bool), np.zeros(len(text), bool), []
    for measure in (np.ones(len(text)), weight):
        before = np.cumsum(measure) - measure
        whole = np.bincount(owner, measure, len(first))[owner]
        left = whole - (before - before[first][owner])
        listed |= left >= (SIMILARITY - ROUNDING) * whole
        early |= left >= (2 * SIMILARITY / (1 + SIMILARITY) - ROUNDING) * whole
        sizes += [left, whole]
    return text[listed], code[listed], early[listed], np.column_stack(sizes)[listed]


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.unhex(F.md5("text")))


def _links(pairs: DataFrame, texts: DataFrame, rarity: Broadcast) -> DataFrame:
    """Those of the pairs (u, v) whose texts' similarity reaches ``SIMILARITY``."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            near = pa.array(similarities(block.column("text"), block.column("other").cast(pa.large_string()), rarity.value) >= SIMILARITY)
            yield block.select(["u", "v"]).filter(near)

    both = pairs.join(texts.withColumnRenamed("key", "u"), "u").join(texts.select(F.col("key").alias("v"), F.col("text").alias("other")), "v")
    return both.select("u", "v", "text", "other").mapInArrow(verify, "u binary, v binary")


def pairs_apart(texts: DataFrame, rarity: Broadcast, folder: str) -> DataFrame:
    """Every pair (u, v) of texts (columns key, label, text) with different labels that can reach ``SIMILARITY``."""
    common = texts.sparkSession.sparkContext.broadcast(shingle_counts(texts, rarity))
    sizes = ["left_n", "all_n", "left_w", "all_w"]

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            text, code, early, size = rarest_shingles(*weighted_shingles(block.column("text"), rarity.value), common.value)
            owner = block.select(["key", "label"]).take(pa.array(text))
            yield pa.RecordBatch.from_arrays([*owner.columns, pa.array(code.view(np.int64)), pa.array(early), *(pa.array(x) for x in size.T)], ["key", "label", "code", "early", *sizes])

    schema = "key binary, label binary, code long, early boolean, " + ", ".join(f"{x} double" for x in sizes)
    texts.select("key", "label", "text").mapInArrow(rarest, schema).write.parquet(os.path.join(folder, "rarest"))
    common.destroy()
    found = texts.sparkSession.read.parquet(os.path.join(folder, "rarest"))
    # Texts with a shingle's most frequent label need not meet each other, so a large group costs no more than its size.
    labels = found.groupBy("code", "label").agg(F.count(F.lit(1)).alias("n"), F.max("early").alias("early"))
    usual = labels.groupBy("code").agg(F.max(F.struct("n", "label")).alias("usual"), F.count(F.lit(1)).alias("labels"), F.max("early").alias("any"))
    dealt = found.join(usual.where("labels > 1 and any").select("code", F.col("usual.label").alias("usual")), "code").withColumn("other", F.expr("label != usual"))
    a = dealt.where("early").withColumn("meets", F.explode(F.expr("if(other, array(true, false), array(true))"))).alias("a")
    b = dealt.alias("b")
    part = SIMILARITY / (1 + SIMILARITY) - ROUNDING
    enough = " or ".join(f"least(a.left_{x}, b.left_{x}) >= {part} * (a.all_{x} + b.all_{x})" for x in "nw")
    met = a.join(b, F.expr(f"a.code = b.code and a.meets = b.other and a.label != b.label and ({enough})"))
    return met.select(F.expr("greatest(a.key, b.key)").alias("u"), F.expr("least(a.key, b.key)").alias("v")).distinct()


def _climb(links: DataFrame, ties: DataFrame) -> DataFrame:
    """A label for every text of ``ties`` (key, ties): texts with the same one are connected by ``links``.

    Each text takes the name of the linked text with the most ties, or its own,
    and then that text's label.
    """
    ends = links.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("x"))
    near = ends.select(F.col("x.u").alias("key"), F.col("x.v").alias("near"))
    reached = near.join(ties.withColumnRenamed("key", "near"), "near").unionByName(ties.withColumn("near", F.col("key")))
    first = reached.groupBy("key").agg(F.max(F.struct("ties", "near"))["near"].alias("first"))
    then = first.select(F.col("key").alias("first"), F.col("first").alias("label"))
    return first.join(then, "first").select("key", "label")


def _held_keys(keys: DataFrame) -> np.ndarray:
    """A bit for each start of ``KEY_BITS`` bits that a key of ``keys`` has, as bytes."""
    start = keys.select(F.expr(f"cast(conv(hex(left(key, {KEY_BITS // 8})), 16, 10) as int)").alias("start"))
    filled = start.groupBy(F.shiftright("start", 3).alias("byte")).agg(F.bit_or(F.expr("shiftleft(1, start & 7)")).alias("bits")).toArrow()
    held = np.zeros(1 << (KEY_BITS - 3), np.uint8)
    held[filled["byte"].to_numpy()] = filled["bits"].to_numpy()
    return held


def _with_keys(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """The texts whose key is in ``keys``.

    A filter of fixed size keeps most other texts out of the join's shuffle.
    It only saves work: the join decides, and more keys let more texts through.
    """
    held = texts.sparkSession.sparkContext.broadcast(_held_keys(keys))

    @F.pandas_udf("boolean")
    def maybe(key: pd.Series) -> pd.Series:
        head = np.frombuffer(b"".join(k[: KEY_BITS // 8] for k in key), np.uint8).reshape(len(key), -1).astype(np.int64)
        start = head @ (256 ** np.arange(head.shape[1])[::-1])
        return pd.Series((held.value[start >> 3] >> (start & 7)) & 1 > 0)

    return texts.where(maybe("key")).join(keys, "key", "left_semi")


def text_groups(docs: DataFrame) -> DataFrame:
    """Label of the group of every text that is linked to another: columns key, label.

    Groups are connected by pairs of texts whose similarity reaches ``SIMILARITY``.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near-duplicates")
    rarity = spark.sparkContext.broadcast(word_rarity(docs))

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(os.path.join(folder, name))
        return spark.read.schema(rows.schema).parquet(os.path.join(folder, name))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            text, keys = band_keys(*weighted_shingles(block.column("text"), rarity.value))
            yield pa.RecordBatch.from_arrays([block.column("key").take(pa.array(np.repeat(text, BANDS))), pa.array(keys.ravel().view(np.int64))], ["key", "band"])

    bands = stored("bands", _keyed(docs).select("key", "text").mapInArrow(sample, "key binary, band long")).distinct()
    sizes = bands.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = stored("shared", bands.join(sizes, "band"))
    # The text that others were copied from shares more samples with them than they do with each other.
    ties = stored("ties", shared.groupBy("key").agg(F.sum("size").alias("ties")))
    centres = shared.join(ties, "key").groupBy("band").agg(F.max(F.struct("ties", "key")).alias("most"), F.min("key").alias("low"))
    pairs = shared.join(centres, "band").select(F.col("key").alias("u"), F.explode(F.array("most.key", "low")).alias("v")).where("u != v")
    texts = stored("texts", _with_keys(_keyed(docs).select("key", "text"), ties.select("key")).groupBy("key").agg(F.first("text").alias("text")))
    links = stored("centre-links", _links(pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), texts, rarity))

    labels = stored("labels", _climb(links, ties))
    labelled = shared.join(labels, "key")
    split = labelled.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    apart = stored("apart", labelled.join(split, "band", "left_semi").select("key", "label").distinct())
    if not apart.isEmpty():
        links = links.unionByName(stored("other-links", _links(pairs_apart(texts.join(apart, "key"), rarity, folder), texts, rarity)))
    # All that follows reads stored links.
    rarity.destroy()
    return connected_components(spark, links).withColumnRenamed("node", "key")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The group of every document (columns doc_id, text): doc_id, key (MD5 of its text), group_id, group_size.

    ``group_id`` is the smallest doc_id of the group, null if it has none but
    null ones; ``group_key`` is the key of that document's text (the smallest, if
    rows share the doc_id). Null texts equal empty ones; texts without words
    are near only to equal texts. Repeated rows are documents of one group.
    """
    found = _keyed(docs).select("doc_id", "key").join(text_groups(docs), "key", "left").withColumn("label", F.coalesce("label", "key"))
    # Null doc_ids sort last, so that they lead a group only if it has no other.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), F.col("doc_id"), F.col("key"))).alias("first")
    groups = found.groupBy("label").agg(first, F.count(F.lit(1)).alias("group_size"))
    return found.join(groups, "label").select("doc_id", "key", F.col("first.doc_id").alias("group_id"), F.col("first.key").alias("group_key"), "group_size")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents less all but one of each near-duplicate group: that with the smallest doc_id."""
    first = near_duplicate_groups(docs).select("group_key", "group_id").distinct()
    keyed = docs.select(F.struct("*").alias("row"), F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("key"))
    kept = keyed.join(first, F.expr("key = group_key and row.doc_id <=> group_id"), "left_semi")
    return kept.dropDuplicates(["key"]).select("row.*")
