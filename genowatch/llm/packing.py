"""Best-fit packing of token pieces into training sequences of fixed length.

The plan is made over counts of lengths, never over documents: a histogram of
piece lengths (at most one row per possible length) is packed by best-fit
decreasing, with equal sequences kept as one group. Each planned slot range
then takes the pieces of its length by rank, so the pieces are only numbered
within their length and joined to the plan.

Defined results: a null or empty text is one piece holding the end id;
repeated rows are packed as documents of their own; no rows give no sequences."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from genowatch.functions.batches import small_batches
from genowatch.llm.common import fresh_name, stage
from genowatch.llm.tokens import read_vocabulary, word_encoder

RANKED_TOGETHER = 10_000  # pieces of one length that one task sorts, about


def cut_pieces(docs: DataFrame, vocabulary_path: str, sequence_length: int, end_id: int, name: str = "pieces", checksums: bool = False) -> DataFrame:
    """``docs`` with an array column ``name``: each text's ids with ``end_id``
    behind, cut into pieces of ``sequence_length``, of which the first may be
    shorter. A piece has its first id's place, length and ids (little-endian
    unsigned 32-bit integers), or with ``checksums`` only their crc32 as ``ids_crc32``."""
    vocabulary = read_vocabulary(vocabulary_path)

    field, kind, held = ("ids_crc32", "bigint", zlib.crc32) if checksums else ("ids", "binary", bytes)

    @F.pandas_udf(f"array<struct<start:bigint,length:bigint,{field}:{kind}>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for ids in word_encoder(vocabulary).encode_each(texts.tolist(), end_id):
                first = (len(ids) - 1) % sequence_length + 1
                starts = [0, *range(first, len(ids), sequence_length)]
                out.append([{"start": a, "length": b - a, field: held(ids[a:b].tobytes())}
                            for a, b in zip(starts, [*starts[1:], len(ids)])])
            yield pd.Series(out, dtype=object)
    return docs.withColumn(name, cut.asNondeterministic()("text"))  # so that its parts are not computed one by one


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over ``{length: pieces}``. Rows ``(length, from_rank,
    to_rank, sequence, offset)``: the pieces of that length with a rank from
    ``from_rank`` to below ``to_rank`` lie at ``offset`` in the sequences from
    ``sequence`` on, one in each."""
    open_groups: dict[int, list[tuple[int, int]]] = {}  # free space: runs (first sequence, how many)
    plan, n_sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[length]:
            left = counts[length] - rank
            free = min((f for f, runs in open_groups.items() if f >= length and runs), default=None)
            if free is None:
                # As many new sequences as the rest of this length fills.
                first, n = n_sequences, -(-left // (capacity // length))
                n_sequences, free = n_sequences + n, capacity
            else:
                first, n = open_groups[free].pop()
            used = min(n, left)
            plan.append((length, rank, rank + used, first, capacity - free))
            if used < n:
                open_groups.setdefault(free, []).append((first + used, n - used))
            open_groups.setdefault(free - length, []).append((first, used))
            rank += used
    return plan


def pack_pieces(pieces: DataFrame, length: str = "length", capacity: int = 1024, order_by: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the place of each in
    sequences of at most ``capacity`` tokens. ``pieces`` should be staged or
    cheap, since it is read twice; a piece must have 1 to ``capacity`` tokens.

    Ranks within a length come from hash buckets of about
    :data:`RANKED_TOGETHER` pieces, so a length that a third of all pieces have
    is numbered by many tasks."""
    spark = pieces.sparkSession
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}  # at most `capacity` rows
    taken = pieces.columns
    bucket, rank, before, n = (fresh_name(c, taken) for c in ("_bucket", "_rank", "_before", "_n"))
    buckets = F.create_map(*[F.lit(x) for k, v in counts.items() for x in (k, 1 + v // RANKED_TOGETHER)]) if counts else F.lit(None)
    n_buckets = F.coalesce(buckets[F.col(length)], F.lit(1)) if counts else F.lit(1)
    dealt = pieces.withColumn(bucket, F.pmod(F.xxhash64(*order_by), n_buckets))
    sizes = dealt.groupBy(length, bucket).agg(F.count("*").alias(n))
    sizes = sizes.select(length, bucket, (F.sum(n).over(W.partitionBy(length).orderBy(bucket)) - F.col(n)).alias(before))
    ranked = (dealt.withColumn(rank, F.row_number().over(W.partitionBy(length, bucket).orderBy(*order_by)) - 1)
              .join(sizes, [length, bucket]).withColumn(rank, F.col(rank) + F.col(before)))
    slots = spark.createDataFrame(plan_sequences(counts, capacity), "_length long, _from long, _to long, sequence_id long, offset long")
    # The plan's size follows from the capacity, not from the number of pieces.
    found = ranked.join(F.broadcast(slots), (F.col(length) == slots["_length"]) & (F.col(rank) >= slots["_from"]) & (F.col(rank) < slots["_to"]))
    return found.select(*[ranked[c] for c in taken], (slots["sequence_id"] + F.col(rank) - slots["_from"]).alias("sequence_id"), slots["offset"])


def packed_documents(docs: DataFrame, vocabulary_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per piece of every document with its place; ``ids_crc32`` is that of the piece's ids."""
    pieces = cut_pieces(docs.select("doc_id", "text"), vocabulary_path, capacity, end_id, checksums=True)
    each = pieces.select("doc_id", F.posexplode("pieces").alias("piece", "p"))
    with small_batches(docs.sparkSession):
        narrow = stage(each.select("doc_id", "piece", "p.*"), "pieces")
    return pack_pieces(narrow, capacity=capacity, order_by=("doc_id", "piece", "ids_crc32"))
