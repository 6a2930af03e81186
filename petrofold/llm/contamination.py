"""Benchmark passages in training texts, found by spaced seeds.

A seed hashes the words of a short window under a mask that leaves some of
them out, so it still matches where such a word was replaced. Short items have
shorter masks, and the shortest are looked up by all of their words. Seeds of the
texts are joined to those of the benchmark items. Each hit says how text and
item would lie side by side; the words of both are then compared along that
line, and the stretch with the best balance of equal and replaced words counts.

A fixed-size filter built from the items' seeds keeps most seeds of the texts
out of the join. It only saves work: the join decides, and a larger benchmark
lets more seeds through.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrofold.llm.blocks import mix, text_blocks, words
from petrofold.session import run_dir

LEAKED_WORDS = 12
# Items of up to LEAKED_WORDS words must stand as a whole; from this length on, one of their words may be replaced.
TOLERANT_WORDS = 7
# 1: the word counts, 0: it may differ. Each mask serves items of the given numbers of words. The one for
# short items finds those with a replaced word wherever that stands.
MASKS = {
    "1101011": (13, 1 << 31), "11100101": (13, 1 << 31), "110010011": (13, 1 << 31),
    "11011": (5, 12), "1111": (4, 4), "111": (3, 3), "11": (2, 2), "1": (1, 1),
}
REPLACED_COST = 2
_FILTER_BITS = 24


def _seeds(hashes: np.ndarray, first: np.ndarray, used_masks: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask in use, the seeds of all windows inside one text and the index of each window's first word."""
    for number, mask in enumerate(MASKS):
        if number not in used_masks:
            continue
        count = np.maximum(np.diff(first) - len(mask) + 1, 0)
        begin = np.arange(count.sum()) + np.repeat(first[:-1] - np.cumsum(count) + count, count)
        seed = np.full(len(begin), number, np.uint64)
        for j, used in enumerate(mask):
            if used == "1":
                seed = seed * np.uint64(0x9E3779B97F4A7C15) + hashes[begin + j]
        yield mix(seed), begin


def _bits(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return seeds >> np.uint64(64 - _FILTER_BITS), seeds & np.uint64((1 << _FILTER_BITS) - 1)


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        found = words(block.column("text"))
        hashes, text, size = found.hashes(), found.text, np.diff(found.first)
        for number, (low, high) in enumerate(MASKS.values()):
            (seed, begin), = _seeds(hashes, found.first, [number])
            serves = (size[text[begin]] >= low) & (size[text[begin]] <= high)
            seed, begin = seed[serves], begin[serves]
            item = text[begin]
            yield pa.RecordBatch.from_arrays([pa.array(seed.view(np.int64)), block.column("item_id").cast(pa.int64()).take(pa.array(item)), pa.array(begin - found.first[item])], ["seed", "item_id", "place"])


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        found = words(block.column("text"))
        hashes = found.hashes()
        listed = [hashes[a:b].tobytes() for a, b in zip(found.first[:-1], found.first[1:])]
        yield pa.RecordBatch.from_arrays([block.column("item_id").cast(pa.int64()), pa.array(listed, pa.binary())], ["item_id", "item"])


def longest_match(text: np.ndarray, item: np.ndarray, shift: int) -> int:
    """Equal words in the best stretch where ``item[i]`` lies beside ``text[i + shift]``.

    The best stretch has the most equal words less ``REPLACED_COST`` for each replaced one.
    """
    low, high = max(0, -shift), min(len(item), len(text) - shift)
    equal = text[low + shift : high + shift] == item[low:high]
    total = np.concatenate([[0], np.cumsum(np.where(equal, 1, -REPLACED_COST))])
    lowest = np.minimum.accumulate(total)
    end = int(np.argmax(total - lowest))
    begin = int(np.argmin(total[: end + 1]))
    return int(equal[begin:end].sum())


def shared_words(text: np.ndarray, item: np.ndarray, shift: int) -> int:
    """Equal words of an item beside ``text`` at ``shift``, or 0 if too few for a leak.

    A long item needs ``LEAKED_WORDS`` in one stretch; a short one all of its words, or all but one.
    """
    if len(item) > LEAKED_WORDS:
        equal = longest_match(text, item, shift)
        return equal if equal >= LEAKED_WORDS else 0
    if shift < 0 or shift + len(item) > len(text):
        return 0
    equal = int((text[shift : shift + len(item)] == item).sum())
    return equal if equal >= len(item) - (len(item) >= TOLERANT_WORDS) else 0


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("words", "item", "shift")))
        equal = [shared_words(np.frombuffer(text, np.uint64), np.frombuffer(item, np.uint64), shift) for text, item, shift in rows]
        leaked = pa.array([n > 0 for n in equal], pa.bool_())
        kept = pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "key", "item_id")), pa.array(equal, pa.int64())], ["doc_id", "key", "item_id", "equal_words"])
        yield kept.filter(leaked)


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items (item_id, text) that stand in documents (doc_id, text).

    Columns: doc_id, key (MD5 of the text), item_id and equal_words, one row for
    each document and item with at least ``LEAKED_WORDS`` equal words in one
    stretch (a shorter item: all words, or all but one from ``TOLERANT_WORDS`` on). Words are
    compared in lower case. Null and empty texts and items match nothing; documents that repeat are listed once.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "contamination")
    items = benchmark.select("item_id", F.lower("text").alias("text"))
    items.mapInArrow(_item_seeds, "seed long, item_id long, place long").distinct().write.parquet(os.path.join(folder, "seeds"))
    items.mapInArrow(_item_words, "item_id long, item binary").distinct().write.parquet(os.path.join(folder, "items"))
    seeds, items = (spark.read.parquet(os.path.join(folder, x)) for x in ("seeds", "items"))
    lengths = F.octet_length("item") / 8
    used = [lengths.between(low, high) for low, high in MASKS.values()]
    reach, *served = items.select(F.max(lengths), *[F.max(u) for u in used]).first()
    reach, used_masks = int(reach or 0), [number for number, any_item in enumerate(served) if any_item]

    # The filter is sent as the numbers of its non-empty bytes, at most 2 ** 21 rows.
    bits = seeds.select(F.explode(F.array(F.shiftrightunsigned("seed", 64 - _FILTER_BITS), F.col("seed").bitwiseAND((1 << _FILTER_BITS) - 1))).alias("bit"))
    filled = bits.groupBy(F.shiftright("bit", 3).alias("byte")).agg(F.bit_or(F.expr("shiftleft(1, cast(bit & 7 as int))")).alias("value")).toPandas()
    known = np.zeros(1 << (_FILTER_BITS - 3), np.uint8)
    known[filled["byte"].to_numpy(np.int64)] = filled["value"].to_numpy(np.uint8)
    shared = spark.sparkContext.broadcast(known)

    def maybe(bit: np.ndarray) -> np.ndarray:
        return (shared.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region = TaskContext.get().partitionId() << 32
        for block in text_blocks(batches):
            found = words(block.column("text"))
            hashes = found.hashes()
            seed, begin = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for s, b in _seeds(hashes, found.first, used_masks):
                high, low = _bits(s)
                left = np.flatnonzero(maybe(high))
                left = left[maybe(low[left])]
                seed.append(s[left])
                begin.append(b[left])
            seed, begin = np.concatenate(seed), np.concatenate(begin)
            if not len(seed):
                continue
            order = np.argsort(begin, kind="stable")
            seed, begin = seed[order], begin[order]
            text = np.searchsorted(found.first, begin, "right") - 1
            # Hits close to each other share one stretch of words that has room for any item.
            cuts = np.flatnonzero((np.diff(begin) > reach) | (np.diff(text) > 0)) + 1
            starts, stops = np.append(0, cuts), np.append(cuts, len(begin))
            owner = text[starts]
            low = np.maximum(begin[starts] - reach, found.first[owner])
            high = np.minimum(begin[stops - 1] + reach, found.first[owner + 1])
            columns = [
                pa.array(region + np.arange(len(starts))),
                block.column("doc_id").cast(pa.int64()).take(pa.array(owner)),
                block.column("key").take(pa.array(owner)),
                pa.array([hashes[a:b].tobytes() for a, b in zip(low, high)], pa.binary()),
                pa.array([seed[a:b].view(np.int64).tolist() for a, b in zip(starts, stops)], pa.list_(pa.int64())),
                pa.array([(begin[a:b] - c).tolist() for a, b, c in zip(starts, stops, low)], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["region", "doc_id", "key", "words", "seeds", "places"])
            region += len(starts)

    keyed = docs.select("doc_id", F.lower("text").alias("text"), F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("key"))
    keyed.mapInArrow(hits, "region long, doc_id long, key binary, words binary, seeds array<long>, places array<long>").write.parquet(os.path.join(folder, "regions"))
    regions = spark.read.parquet(os.path.join(folder, "regions"))
    found = regions.select("region", F.explode(F.arrays_zip("seeds", "places")).alias("x")).select("region", F.col("x.seeds").alias("seed"), F.col("x.places").alias("at"))
    lines = found.join(seeds, "seed").select("region", "item_id", (F.col("at") - F.col("place")).alias("shift")).distinct()
    beside = lines.join(regions.select("region", "doc_id", "key", "words"), "region").join(items, "item_id")
    leaked = beside.mapInArrow(_verify, "doc_id long, key binary, item_id long, equal_words long")
    return leaked.groupBy("doc_id", "key", "item_id").agg(F.max("equal_words").alias("equal_words"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents whose text holds no benchmark item, with all their columns."""
    leaked = leaked_items(docs, benchmark).select("key").distinct()
    keyed = docs.select(F.struct("*").alias("row"), F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("key"))
    return keyed.join(leaked, "key", "left_anti").select("row.*")
