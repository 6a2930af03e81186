"""Removing passages that stand more than once in a corpus.

A window is ``WINDOW`` neighbouring words of one text. Every word of a window
whose words also stand elsewhere is removed, wherever that is.

Comparing all windows would shuffle one row for each word. Instead each
window is filed under its anchor, the smallest hash of ``ANCHOR`` neighbouring
words in it; equal windows have equal anchors. Neighbouring windows with one
anchor form a run, and only runs are shuffled, about one for fourteen words.
An anchor that stands once ends there. Where all runs of an anchor are equal,
they are repeated as a whole. Only windows of the other runs, those at the
edges of passages, are compared one by one. Counts are combined before each
shuffle, so a passage that a third of all texts share costs little more than
a rare one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from petrofold.llm.blocks import mix, shingles, text_blocks, words
from petrofold.session import run_dir

WINDOW = 35
ANCHOR = 8


def _runs(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Windows and runs of a block: window hashes, each window's text, the first window of each text; first window and anchor of each run."""
    found = words(column, lower=False)
    hashes = found.hashes()
    windows, begin = shingles(hashes, found.first, WINDOW)
    count = np.maximum(np.diff(found.first) - WINDOW + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    first = np.concatenate([[0], np.cumsum(count)])
    # Smallest hash of the anchors from each word on, over 2, 4, 8, 16 and then all places in a window.
    least = np.zeros(len(hashes), np.uint64)
    for j in range(ANCHOR):
        least = least * np.uint64(0x9E3779B97F4A7C15) + np.concatenate([hashes[j:], np.zeros(min(j, len(hashes)), np.uint64)])
    least, places, span = mix(least), WINDOW - ANCHOR + 1, 1
    while span * 2 <= places:
        least[:-span] = np.minimum(least[:-span], least[span:])
        span *= 2
    anchor = np.minimum(least[begin], least[begin + places - span])
    fresh = np.ones(len(windows), bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    run = np.flatnonzero(fresh)
    return windows, text, first, run, anchor[run]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges."""
    size = ends - starts
    return np.arange(size.sum()) + np.repeat(starts - np.cumsum(size) + size, size)


def _list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        windows, text, first, run, anchor = _runs(block.column("text"))
        size = np.diff(np.append(run, len(windows)))
        whole = mix(np.add.reduceat(windows, run) + size.astype(np.uint64)) if len(run) else windows
        columns = [anchor.view(np.int64), whole.view(np.int64), block.column("key").to_numpy()[text[run]], (run - first[text[run]]).astype(np.int32)]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor", "whole", "key", "at"])


def _marks(block: pa.RecordBatch, column: str, first: np.ndarray) -> np.ndarray:
    """Windows of the block that a column with lists of places names."""
    lists = block.column(column)
    owner = np.repeat(np.arange(len(block)), lists.value_lengths().fill_null(0).to_numpy())
    return first[owner] + lists.flatten().to_numpy()


def _list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        windows, text, first, run, _ = _runs(block.column("text"))
        which = np.searchsorted(run, _marks(block, "mixed", first))
        at = _ranges(run[which], np.append(run, len(windows))[which + 1])
        columns = [windows[at].view(np.int64), block.column("key").to_numpy()[text[at]], (at - first[text[at]]).astype(np.int32)]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["window", "key", "at"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        windows, text, first, run, _ = _runs(block.column("text"))
        again = pd.Series(mix(windows + text.astype(np.uint64) * np.uint64(0x632BE59BD9B4E019))).duplicated(keep=False).to_numpy(copy=True)
        which = np.searchsorted(run, _marks(block, "runs", first))
        again[_ranges(run[which], np.append(run, len(windows))[which + 1])] = True
        again[_marks(block, "windows", first)] = True
        hit = np.flatnonzero(again)
        per_text = np.searchsorted(hit, first)
        kept, total, removed = [], [], []
        for i, value in enumerate(block.column("text").to_pylist()):
            listed = value.encode().split()
            total.append(len(listed))
            places = hit[per_text[i] : per_text[i + 1]] - first[i]
            if len(places):
                edge = np.bincount(places, minlength=len(listed) + 1) - np.bincount(places + WINDOW, minlength=len(listed) + 1)
                stay = np.cumsum(edge)[:-1] == 0
                listed = list(compress(listed, stay.tolist()))
            removed.append(total[-1] - len(listed))
            kept.append(b" ".join(listed).decode())
        columns = [block.column("doc_id").cast(pa.int64()), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string()), block.column("row")]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept", "row"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove repeated passages from every text (columns doc_id, text).

    Columns: doc_id, n_words, n_removed, kept (the words that stay, joined by
    one space) and row (the document's other columns). Words are compared as
    they are. Texts shorter than a window, empty and null ones lose nothing;
    of equal texts of at least a window all words are removed. Equality of
    texts, runs and windows is that of 64-bit hashes.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    runs = keyed.select("key", "text").mapInArrow(_list_runs, "anchor long, whole long, key long, at int")
    anchors = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
    anchors = anchors.where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed"))
    folder = run_dir(docs.sparkSession, "repeated-passages")
    runs.select("anchor", "key", "at").join(anchors, "anchor").select("key", "at", "mixed").distinct().write.parquet(os.path.join(folder, "runs"))
    found = docs.sparkSession.read.parquet(os.path.join(folder, "runs"))

    mixed = found.where("mixed").groupBy("key").agg(F.collect_list("at").alias("mixed"))
    windows = keyed.select("key", "text").join(mixed, "key").mapInArrow(_list_windows, "window long, key long, at int")
    windows.write.parquet(os.path.join(folder, "windows"))
    windows = docs.sparkSession.read.parquet(os.path.join(folder, "windows"))
    repeated = windows.groupBy("window").count().where("count > 1").select("window")
    places = windows.join(repeated, "window").select("key", "at", F.lit(True).alias("mixed")).distinct()
    marks = found.where("not mixed").unionByName(places).groupBy("key").agg(
        F.collect_list(F.expr("if(mixed, null, at)")).alias("runs"), F.collect_list(F.expr("if(mixed, at, null)")).alias("windows")
    )
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), others).withColumn("key", F.xxhash64("text")).join(marks, "key", "left")
    schema = StructType.fromDDL("doc_id long, n_words long, n_removed long, kept string").add(rows.schema["row"])
    return rows.mapInArrow(_remove, schema)
