"""Packing token sequences: join all documents end to end and cut every ``length`` ids.

The cut needs each document's place in the joined row of ids. A first pass
encodes the texts and counts the ids of every partition; sums over those few
counts give each partition's global start; the second pass cuts. A document
that crosses a window's edge gives one piece on each side of it. Only the
very last window can be short, so there is at most one padded sequence.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from petrofold.llm.blocks import text_blocks
from petrofold.llm.token_ids import encoder
from petrofold.session import run_dir

SEQUENCE_IDS = 2048


def encoded(docs: DataFrame, tokenizer: str, kind: str, end_id: int) -> DataFrame:
    """Columns doc_id, ids (binary, 16 bits each, with the end id), part and start (ids before it in its part).

    A part is a partition of the job that runs this; write the result before
    using the places, so that all later steps see the same ones.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, end = TaskContext.get().partitionId(), 0, np.array([end_id], "<u2").tobytes()
        texts_to_ids = encoder(tokenizer, kind)
        for block in text_blocks(batches):
            ids = [x + end for x in texts_to_ids(block.column("text").to_pylist())]
            stops = start + np.cumsum([len(x) // 2 for x in ids])
            starts = np.concatenate([[start], stops[:-1]])
            start = int(stops[-1])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").cast(pa.int64()), pa.array(ids, pa.binary()), pa.array(np.full(len(ids), part)), pa.array(starts)],
                ["doc_id", "ids", "part", "start"],
            )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, part long, start long")


def part_starts(parts: DataFrame) -> DataFrame:
    """Add ``base``, the sum of ``ids`` over all earlier parts, to a table with one row for each part."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("base", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))


def pack(docs: DataFrame, tokenizer: str, kind: str = "word", end_id: int = 1, length: int = SEQUENCE_IDS) -> DataFrame:
    """One row for each piece of a document: where it comes from, where it lies, and its ids.

    Columns: doc_id, start and length (the piece within its document),
    doc_tokens (with the end id), sequence_id, offset (within the sequence)
    and ids (binary, 16 bits each). An empty or null text is one end id; rows
    that repeat are packed again; an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = os.path.join(run_dir(spark, "packing"), "ids")
    encoded(docs, tokenizer, kind, end_id).write.parquet(folder)
    ids = spark.read.parquet(folder)
    totals = ids.groupBy("part").agg(F.sum(F.octet_length("ids") / 2).cast("long").alias("ids"))
    # One row for each task of the first pass, so small enough to send to all.
    placed = ids.join(F.broadcast(part_starts(totals).select("part", "base")), "part").select("doc_id", "ids", (F.col("base") + F.col("start")).alias("at"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("at").to_numpy()
            size = np.array([len(x) // 2 for x in batch.column("ids").to_pylist()], np.int64)
            count = (at + size - 1) // length - at // length + 1
            doc = np.repeat(np.arange(len(at)), count)
            sequence = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count) + (at // length)[doc]
            start = np.maximum(sequence * length, at[doc])
            stop = np.minimum((sequence + 1) * length, (at + size)[doc])
            texts = batch.column("ids").to_pylist()
            pieces = [texts[d][2 * a : 2 * b] for d, a, b in zip(doc.tolist(), (start - at[doc]).tolist(), (stop - at[doc]).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), *map(pa.array, (start - at[doc], stop - start, size[doc], sequence, start % length)), pa.array(pieces, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    return placed.mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


@F.pandas_udf(LongType())
def ids_crc32(ids):
    """CRC-32 of 16-bit ids written as little-endian unsigned 32-bit integers."""
    return ids.map(lambda x: zlib.crc32(np.frombuffer(x, "<u2").astype("<u4").tobytes()))
