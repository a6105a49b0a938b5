"""Token ids of a corpus in compressed files that answer questions without
being unpacked: one wavelet matrix per shard.

A shard holds the ids of consecutive documents as one bit-plane per bit of an
id. A plane lists that bit of all ids in an order that the planes above fix,
so single ids can be read, an id counted up to any place, and its occurrences
found, each in one step per plane. A shard is a Parquet file with one row.

Defined results: a null or empty text holds the end id only; repeated rows are
stored as documents of their own; no rows give no files' worth of shards."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from genowatch.functions.joins import join_dimension
from genowatch.llm.tokens import read_vocabulary, word_encoder

BLOCK = 512  # bits between two entries of a plane's rank directory
SHARD_TOKENS = 4_000_000
SHARD = ("part int, shard int, doc_ids array<bigint>, ends array<bigint>, n_tokens long, "
         "planes array<binary>, ranks array<binary>, zeros array<bigint>")


@dataclass
class WaveletMatrix:
    """``planes``: packed bits from the highest bit down; ``ranks``: ones before
    each block of a plane; ``zeros``: how many zeros a plane has."""

    n: int
    planes: list[np.ndarray]
    ranks: list[np.ndarray]
    zeros: list[int]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        matrix = cls(len(ids), [], [], [])
        bits = int(ids.max(initial=0)).bit_length()
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        for bit in reversed(range(bits)):
            ones = ids & ids.dtype.type(1 << bit) != 0
            packed = np.packbits(ones)
            blocks = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), BLOCK // 8), dtype=np.int64)
            matrix.planes.append(packed)
            matrix.ranks.append(np.concatenate([[0], np.cumsum(blocks)]).astype("<u4"))
            matrix.zeros.append(int(len(ids) - ones.sum()))
            ids = np.concatenate([np.compress(~ones, ids), np.compress(ones, ids)])
        return matrix

    def decode(self) -> np.ndarray:
        """All ids: from the last plane up, each plane deals what lies below it back to its places."""
        ids = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.n).view(bool)
            ids[zeros:] |= ids.dtype.type(1 << level)
            above = np.empty_like(ids)
            above[np.flatnonzero(~ones)], above[np.flatnonzero(ones)] = ids[:zeros], ids[zeros:]
            ids = above
        return ids

    def _ones(self, level: int, i: int) -> int:
        """Ones of a plane before place ``i``."""
        block, rest = divmod(i, BLOCK)
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8:][:BLOCK // 8], count=rest)
        return int(self.ranks[level][block]) + int(bits.sum())

    def _step(self, level: int, i: int, bit: int) -> int:
        ones = self._ones(level, i)
        return self.zeros[level] + ones if bit else i - ones

    def access(self, i: int) -> int:
        """The id at place ``i``."""
        value = 0
        for level in range(len(self.planes)):
            bit = int(self.planes[level][i // 8]) >> (7 - i % 8) & 1
            value, i = value * 2 + bit, self._step(level, i, bit)
        return value

    def _run(self, value: int, upto: int) -> tuple[int, int]:
        """Below the last plane equal ids lie in a row: where ``value`` begins
        there, and where those from before place ``upto`` end."""
        start, depth = 0, len(self.planes)
        if value >> depth:
            return 0, 0
        for level in range(depth):
            bit = value >> (depth - 1 - level) & 1
            start, upto = self._step(level, start, bit), self._step(level, upto, bit)
        return start, upto

    def count(self, value: int, upto: int | None = None) -> int:
        """How often ``value`` occurs before place ``upto``, or at all."""
        start, end = self._run(value, self.n if upto is None else upto)
        return end - start

    def find(self, value: int, k: int) -> int:
        """The place of the ``k``-th ``value``, counted from 0."""
        start, end = self._run(value, self.n)
        if not 0 <= k < end - start:
            raise IndexError(f"{value} occurs {end - start} times")
        i, depth = start + k, len(self.planes)
        for level in reversed(range(depth)):
            bit = value >> (depth - 1 - level) & 1
            i = self._select(level, i - self.zeros[level] if bit else i, bit)
        return i

    def _select(self, level: int, k: int, bit: int) -> int:
        """The place of the ``k``-th zero or one of a plane."""
        ranks = self.ranks[level].astype(np.int64)
        before = ranks if bit else np.minimum(np.arange(len(ranks)) * BLOCK, self.n) - ranks
        block = int(np.searchsorted(before, k, side="right")) - 1
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8:][:BLOCK // 8])[:self.n - block * BLOCK]
        return block * BLOCK + int(np.flatnonzero(bits == bit)[k - before[block]])


def to_matrix(row) -> WaveletMatrix:
    """The matrix of a shard's row."""
    return WaveletMatrix(int(row.n_tokens), [np.frombuffer(p, np.uint8) for p in row.planes],
                         [np.frombuffer(r, "<u4") for r in row.ranks], [int(z) for z in row.zeros])


def write_shards(docs: DataFrame, path: str, vocabulary_path: str, end_id: int = 1, shard_tokens: int = SHARD_TOKENS) -> None:
    """Writes the ids of ``docs`` (``doc_id``, ``text``) in ascending ``doc_id``
    order: ``part`` and ``shard`` in order give all ids in a row. A shard ends
    with the document that takes it over ``shard_tokens`` ids."""
    vocabulary = read_vocabulary(vocabulary_path)

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, shard, doc_ids, ids, size = TaskContext.get().partitionId(), 0, [], [], 0

        def row() -> pd.DataFrame:
            matrix = WaveletMatrix.build(np.concatenate(ids))
            return pd.DataFrame([{
                "part": part, "shard": shard, "doc_ids": doc_ids, "ends": np.cumsum([len(x) for x in ids]), "n_tokens": matrix.n,
                "planes": [p.tobytes() for p in matrix.planes], "ranks": [r.tobytes() for r in matrix.ranks], "zeros": matrix.zeros}])
        for batch in batches:
            encoded = word_encoder(vocabulary).encode_each(batch["text"].tolist(), end_id)
            for doc_id, own in zip(batch["doc_id"].astype("Int64"), encoded):
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                ids.append(own)
                size += len(own)
                if size >= shard_tokens:
                    yield row()
                    shard, doc_ids, ids, size = shard + 1, [], [], 0
        if ids:
            yield row()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    (ordered.mapInPandas(shards, SHARD).write.option("maxRecordsPerFile", 1)
     .option("compression", "zstd").parquet(path))


def read_documents(spark: SparkSession, path: str, checksums: bool = False) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers),
    or with ``checksums`` only their crc32 as ``ids_crc32``."""
    field, kind, held = ("ids_crc32", "long", zlib.crc32) if checksums else ("ids", "binary", bytes)

    def unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, ends = to_matrix(row).decode().astype("<u4"), row.ends
                starts = np.concatenate([[0], ends[:-1]])
                for i in range(0, len(ends), 1000):
                    some = slice(i, i + 1000)
                    yield pd.DataFrame({"part": row.part, "shard": row.shard, "doc_id": pd.array(row.doc_ids[some], "Int64"),
                                        "start": starts[some], "n_tokens": (ends - starts)[some],
                                        field: [held(ids[a:b].tobytes()) for a, b in zip(starts[some], ends[some])]})

    shards = spark.read.schema(SHARD).parquet(path)
    # Ids before each part, then before each shard of the part: no window sees more rows than there are parts.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("before_part"))
    before = (shards.select("part", "shard", (F.sum("n_tokens").over(W.partitionBy("part").orderBy("shard")) - F.col("n_tokens")).alias("before"))
              .join(parts, "part"))
    docs = shards.mapInPandas(unpacked, f"part int, shard int, doc_id long, start long, n_tokens long, {field} {kind}")
    return (join_dimension(docs, before, ["part", "shard"])
            .select("doc_id", (F.col("start") + F.col("before") + F.col("before_part")).alias("start"), "n_tokens", field))
