"""Token files: all documents' ids in one array, with Elias-Fano coded boundaries.

A file holds, in this order: the magic text ``TOKF``; five little-endian
64-bit numbers (documents, ids, low bits for each boundary, bytes of the low
bits, bytes of the high bits); the low bits; the high bits; the select
samples (64-bit each); the document ids (64-bit) and a byte for each that is
0 where the id is null; then the token ids (16-bit).

The boundaries are the running totals of the documents' lengths. Elias-Fano
keeps the low bits of each as they are and the high bits in unary: bit
``(value >> low) + i`` is set for boundary i. That takes about two bits more
than the low bits for each document. The samples name the place of every
``SAMPLE``-th set bit, so one boundary is found by reading a short stretch.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrofold.llm.blocks import text_blocks
from petrofold.llm.packing import part_starts
from petrofold.llm.token_ids import encoder
from petrofold.session import run_dir

FILE_IDS = 4 << 20
SAMPLE = 512
_HEAD = struct.Struct("<4s5q")


class Boundaries:
    """Elias-Fano coded non-decreasing numbers."""

    def __init__(self, count: int, low: int, lows: np.ndarray, highs: np.ndarray, samples: np.ndarray):
        self.count, self.low, self.lows, self.highs, self.samples = count, low, lows, highs, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> Boundaries:
        """Code ``values``, which must not decrease."""
        n, top = len(values), int(values[-1]) if len(values) else 0
        low = max(0, (top // max(n, 1)).bit_length() - 1)
        lows = np.packbits((values[:, None] >> np.arange(low)) & 1).astype(np.uint8) if low else np.zeros(0, np.uint8)
        ones = (values >> low) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        bits[ones] = 1
        return cls(n, low, lows, np.packbits(bits), ones[::SAMPLE].astype("<i8"))

    def _low(self, i: np.ndarray) -> np.ndarray:
        at = i[:, None] * self.low + np.arange(self.low)
        return (((self.lows[at >> 3] >> (7 - (at & 7))) & 1).astype(np.int64) << np.arange(self.low)).sum(1)

    def select(self, i: int) -> int:
        """Number i, found from the sample before it."""
        begin = int(self.samples[i // SAMPLE])
        place, wanted = begin >> 3, i % SAMPLE
        skip = begin & 7
        while True:
            ones = np.flatnonzero(np.unpackbits(self.highs[place : place + SAMPLE])[skip:])
            if wanted < len(ones):
                return ((place * 8 + skip + int(ones[wanted]) - i) << self.low) + int(self._low(np.array([i]))[0])
            wanted, place, skip = wanted - len(ones), place + SAMPLE, 0

    def decode(self) -> np.ndarray:
        """All numbers."""
        i = np.arange(self.count)
        return ((np.flatnonzero(np.unpackbits(self.highs)) - i) << self.low) + self._low(i)


def to_bytes(doc_ids: pa.Array, sizes: np.ndarray, ids: bytes) -> bytes:
    """One file's bytes."""
    ends = Boundaries.encode(np.cumsum(sizes))
    head = _HEAD.pack(b"TOKF", len(sizes), len(ids) // 2, ends.low, len(ends.lows), len(ends.highs))
    known = doc_ids.is_valid().to_numpy(zero_copy_only=False).astype(np.uint8)
    keys = doc_ids.fill_null(0).to_numpy().astype("<i8")
    return b"".join([head, ends.lows.tobytes(), ends.highs.tobytes(), ends.samples.tobytes(), keys.tobytes(), known.tobytes(), ids])


def from_bytes(data: bytes) -> tuple[pa.Array, Boundaries, np.ndarray]:
    """The document ids, the end of each document and the token ids of one file."""
    magic, docs, count, low, n_low, n_high = _HEAD.unpack_from(data)
    if magic != b"TOKF":
        raise ValueError("not a token file")
    at = _HEAD.size

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(data, kind, n, at)
        at += out.nbytes
        return out

    lows, highs, samples = take("u1", n_low), take("u1", n_high), take("<i8", -(-docs // SAMPLE))
    keys, known = take("<i8", docs), take("u1", docs)
    return pa.array(keys, mask=known == 0), Boundaries(docs, low, lows, highs, samples), take("<u2", count)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, kind: str = "byte", end_id: int = 2, file_ids: int = FILE_IDS) -> DataFrame:
    """Encode all texts and write them to ``folder`` in ascending doc_id order; ``folder`` must be shared.

    Returns a row for each file: part (its place in the order) and ids. A
    file ends after ``file_ids`` ids. Null and empty texts are one end id;
    null doc_ids come first; rows of one doc_id are ordered by their text. A
    task that runs again writes the same files under the same names.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        part, end, texts_to_ids = TaskContext.get().partitionId() << 32, np.array([end_id], "<u2").tobytes(), encoder(tokenizer, kind)
        keys: list[pa.Array] = []
        ids: list[bytes] = []

        def flush() -> pa.RecordBatch:
            nonlocal part
            data = b"".join(ids)
            column = pa.concat_arrays(keys).cast(pa.int64())
            name = os.path.join(root, f"{part:020d}.tok")
            partial = os.path.join(root, f"_{uuid.uuid4().hex}")
            with store.open_output_stream(partial) as out:
                out.write(to_bytes(column, np.array([len(x) // 2 for x in ids], np.int64), data))
            store.move(partial, name)
            done = pa.RecordBatch.from_pydict({"part": [part], "ids": [len(data) // 2]})
            part, keys[:], ids[:] = part + 1, [], []
            return done

        held = 0
        for block in text_blocks(batches):
            new = [x + end for x in texts_to_ids(block.column("text").to_pylist())]
            keys.append(block.column("doc_id"))
            ids += new
            held += sum(map(len, new)) // 2
            if held >= file_ids:
                yield flush()
                held = 0
        if ids:
            yield flush()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(write, "part long, ids long")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Documents of the ``files`` that a write returned: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for base, content in zip(batch.column("base").to_pylist(), batch.column("content")):
                keys, ends, ids = from_bytes(content.as_buffer())
                stops = ends.decode()
                starts = np.concatenate([[0], stops[:-1]]).astype(np.int64)
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts.tolist(), stops.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(base + starts), pa.array(stops - starts), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    spark = files.sparkSession
    stored = spark.read.schema("path string, modificationTime timestamp, length long, content binary").format("binaryFile").option("pathGlobFilter", "*.tok").load(folder)
    content = stored.select(F.regexp_extract("path", r"(\d+)\.tok$", 1).cast("long").alias("part"), "content")
    return content.join(part_starts(files).select("part", "base"), "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write all documents as token files in a new shared folder and list what they hold."""
    spark = docs.sparkSession
    run = run_dir(spark, "token-files")
    folder = os.path.join(run, "files")
    made = fs.FileSystem.from_uri(folder)
    made[0].create_dir(made[1])
    written = os.path.join(run, "written")
    write_token_files(docs, folder, tokenizer).write.parquet(written)
    return read_token_files(spark.read.parquet(written), folder)
