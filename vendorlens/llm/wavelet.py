"""Token ids of a corpus in compressed files that answer questions directly.

The ids are written in ascending order of document id, in shards of bounded
size. Each shard is one file holding a wavelet matrix: a plane of bits for
every bit of an id, with counts of the ones before each block. It gives any
token, the number of times an id occurs before a place, and the place of its
n-th occurrence, without unpacking the shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendorlens.llm.tokens import encoder, read_tokenizer
from vendorlens.llm.words import pieces
from vendorlens.session import scratch_path

END = 1
# Tokens of a shard; only a single longer document exceeds it.
SHARD_TOKENS = 1 << 21
# Bytes of a bit-plane between two counts.
BLOCK = 64

_SHARD = ("part int, shard int, doc_ids array<long>, ends array<long>, n_tokens long, levels int,"
          " planes binary, counts binary, zeros array<long>")


def id_type(levels: int) -> type:
    """The narrower type that holds ids of so many bits."""
    return np.uint16 if levels <= 16 else np.uint32


class WaveletMatrix:
    """Bit-planes of a sequence of ids, highest bit first. After each plane the
    ids with a 0 there come before those with a 1, otherwise in order."""

    def __init__(self, n: int, planes: np.ndarray, counts: np.ndarray, zeros: np.ndarray):
        self.n, self.planes, self.counts, self.zeros = n, planes, counts, zeros

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        n, levels = len(ids), max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(id_type(levels))
        width = -(-n // (8 * BLOCK)) * BLOCK
        planes, zeros = np.zeros((levels, width), np.uint8), np.zeros(levels, np.int64)
        for level in range(levels):
            ones = (ids & ids.dtype.type(1 << (levels - 1 - level))).astype(bool)
            packed = np.packbits(ones)
            planes[level, :len(packed)] = packed
            low = ids[~ones]
            zeros[level] = len(low)
            ids = np.concatenate([low, ids[ones]])
        ones = np.bitwise_count(planes).reshape(levels, -1, BLOCK).sum(axis=2, dtype=np.int64)
        counts = np.zeros((levels, ones.shape[1] + 1), np.int64)
        np.cumsum(ones, axis=1, out=counts[:, 1:])
        return cls(n, planes, counts.astype(np.uint32), zeros)

    @classmethod
    def read(cls, n: int, levels: int, planes: bytes, counts: bytes, zeros: list[int]) -> WaveletMatrix:
        return cls(n, np.frombuffer(planes, np.uint8).reshape(levels, -1),
                   np.frombuffer(counts, "<u4").reshape(levels, -1), np.array(zeros, np.int64))

    def ones_before(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        block, rest = divmod(i, 8 * BLOCK)
        bits = np.unpackbits(self.planes[level, block * BLOCK:(block + 1) * BLOCK], count=rest)
        return int(self.counts[level, block]) + int(bits.sum())

    def _place(self, level: int, nth: int, one: bool) -> int:
        """Place of the ``nth`` (from 0) one or zero of a plane."""
        blocks = np.arange(self.counts.shape[1]) * 8 * BLOCK
        before = self.counts[level] if one else blocks - self.counts[level]
        block = int(np.searchsorted(before, nth, side="right")) - 1
        bits = np.unpackbits(self.planes[level, block * BLOCK:(block + 1) * BLOCK])
        return block * 8 * BLOCK + int(np.flatnonzero(bits == one)[nth - int(before[block])])

    def access(self, i: int) -> int:
        """The id at place ``i``."""
        value = 0
        for level in range(len(self.planes)):
            one = self.planes[level, i // 8] >> (7 - i % 8) & 1
            ones = self.ones_before(level, i)
            i = int(self.zeros[level]) + ones if one else i - ones
            value = value << 1 | int(one)
        return value

    def _range(self, value: int, i: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``i`` lie after the last plane."""
        low, high, levels = 0, i, len(self.planes)
        if value >> levels:
            return 0, 0
        for level in range(levels):
            a, b = self.ones_before(level, low), self.ones_before(level, high)
            if value >> (levels - 1 - level) & 1:
                low, high = int(self.zeros[level]) + a, int(self.zeros[level]) + b
            else:
                low, high = low - a, high - b
        return low, high

    def rank(self, value: int, i: int) -> int:
        """How often ``value`` occurs before place ``i``."""
        low, high = self._range(value, i)
        return high - low

    def select(self, value: int, nth: int) -> int:
        """The place of the ``nth`` occurrence of ``value``, from 0; -1 if there are fewer."""
        low, high = self._range(value, self.n)
        if not 0 <= nth < high - low:
            return -1
        i = low + nth
        for level in reversed(range(len(self.planes))):
            one = bool(value >> (len(self.planes) - 1 - level) & 1)
            i = self._place(level, i - int(self.zeros[level]) if one else i, one)
        return i

    def tokens(self) -> np.ndarray:
        """All ids in order, rebuilt from the last plane up."""
        ids = np.zeros(self.n, id_type(len(self.planes)))
        for level in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[level], count=self.n).view(bool)
            above = np.empty_like(ids)
            above[~ones] = ids[:self.zeros[level]]
            above[ones] = ids[self.zeros[level]:] | ids.dtype.type(1 << (len(self.planes) - 1 - level))
            ids = above
        return ids


def _encode(definition: str, end: int, shard_tokens: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard = TaskContext.get().partitionId(), 0
        doc_ids: list = []
        sizes: list[np.ndarray] = []
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            ids = np.concatenate(held)
            matrix = WaveletMatrix.build(ids)
            row = {"part": part, "shard": shard, "doc_ids": list(doc_ids), "ends": np.cumsum(np.concatenate(sizes)),
                   "n_tokens": len(ids), "levels": len(matrix.planes), "planes": matrix.planes.tobytes(),
                   "counts": matrix.counts.astype("<u4").tobytes(), "zeros": matrix.zeros}
            doc_ids.clear(), sizes.clear(), held.clear()
            types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int32(),
                     pa.binary(), pa.binary(), pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))

        for piece in pieces(batches, max_bytes=4 << 20):
            ids, offsets = encoder(definition)(piece.column("text"), end)
            # Whole documents fill the shard up to its size.
            first = 0
            while first < len(piece):
                room = shard_tokens - sum(map(len, held))
                last = int(np.searchsorted(offsets, offsets[first] + room, side="right")) - 1
                if last == first and held:
                    yield flush()
                    shard += 1
                    continue
                last = max(last, first + 1)
                doc_ids.extend(piece.column("doc_id").slice(first, last - first).to_pylist())
                sizes.append(np.diff(offsets[first:last + 1]))
                held.append(ids[offsets[first]:offsets[last]])
                first = last
        if held:
            yield flush()

    return encode


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, end: int = END,
                 shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the ids of ``docs`` (``doc_id``, ``text``) in ascending order of
    ``doc_id``, each document closed by ``end``, one file for each shard.

    A null or empty text is its end id alone. Null ids come first, and rows
    that repeat an id lie together in the order of their texts. An empty table
    writes no shard.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shards = (texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
              .mapInArrow(_encode(read_tokenizer(tokenizer), end, shard_tokens), _SHARD))
    shards.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def matrix_of(row) -> WaveletMatrix:
    """The wavelet matrix in a row of the files."""
    return WaveletMatrix.read(row["n_tokens"], row["levels"], row["planes"], row["counts"], row["zeros"])


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            data = matrix_of(row).tokens().astype("<u4").tobytes()
            ends = np.array(row["ends"], np.int64)
            starts = np.concatenate([[0], ends[:-1]])
            crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([row["part"]] * len(ends), pa.int32()),
                "shard": pa.array([row["shard"]] * len(ends), pa.int32()),
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "place": pa.array(starts),
                "n_tokens": pa.array(ends - starts), "ids_crc32": pa.array(crc, pa.int64())})


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document in the files: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and the CRC-32 of its ids."""
    shards = spark.read.schema(_SHARD).parquet(path)
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    starts = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
    found = shards.mapInArrow(_decode, "part int, shard int, doc_id long, place long, n_tokens long, ids_crc32 long")
    return (found.join(starts, ["part", "shard"])
            .select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents to a new folder, and list what its files hold."""
    path = scratch_path(spark, "tokens")
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return read_documents(spark, path)
