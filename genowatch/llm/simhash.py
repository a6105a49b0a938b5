"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Documents with equal fingerprints are folded first. Distinct fingerprints are
dealt into buckets that agree in part of their bits, chosen so that any two
within the bound meet in one. Inside a bucket a Gray-order hierarchical index
finds the links: fingerprints sorted by Gray rank stand beside similar ones,
runs of them share a node that holds the bits they have in common, and a search
adds up the differences on its way down and leaves a whole node once they
exceed the bound.

A bucket reports each member's link to the first of its group, never all pairs,
and one that is too large for a task is dealt again by further bits.

Defined results: a text without words has fingerprint zero and is linked like
any other; repeated rows share a component; rows with a null id take part, and
a component of only such rows has a null id."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genowatch.llm.common import stage

FAN_OUT = 16
BITS = 64
SEARCHED_TOGETHER = 512
INDEXED_TOGETHER = 50_000
MAX_BUCKET = 100_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """A bit is 1 if it is set in over half of the hashes of the text's shingles."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: ASCII case and white space only
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], "<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 65_536):
        part = hashes[i:i + 65_536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_of(shingle_words: int):
    """A column function: text to its fingerprint as a signed 64-bit integer."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return fingerprints


def gray_rank(value: Column) -> Column:
    """Place of a 64-bit pattern in the sequence where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return value


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def split_bits(mask: int, parts: int) -> list[int]:
    """The bits of ``mask`` in ``parts`` masks of nearly equal size."""
    bits = [i for i in range(BITS) if mask >> i & 1]
    return [sum(1 << b for b in bits[len(bits) * k // parts:len(bits) * (k + 1) // parts]) for k in range(parts)]


def first_masks(max_bits: int) -> list[int]:
    """Two fingerprints within ``max_bits`` agree on all bits of at least one mask:
    of ``max_bits + 2`` parts at least two hold no difference."""
    return [a | b for a, b in combinations(split_bits((1 << BITS) - 1, max_bits + 2), 2)]


def further_masks(mask: int, max_bits: int) -> list[int]:
    """The same for fingerprints that agree on ``mask`` already."""
    return [mask | part for part in split_bits(~mask & (1 << BITS) - 1, max_bits + 1)]


class GrayIndex:
    """Nodes over fingerprints in Gray order, all buckets of a batch side by side."""

    def __init__(self, prints: np.ndarray, bucket: np.ndarray):
        """``bucket`` numbers the buckets from 0 up without gaps, in order."""
        all_ones = np.uint64(2 ** BITS - 1)
        self.prints, self.bucket = prints, bucket
        # Per level: shared bits, which bits are shared, first child and end of the children below, first row.
        self.levels = [(prints, np.full(len(prints), all_ones), np.arange(len(prints) + 1))]
        while len(self.levels[-1][0]) > bucket[-1] + 1:
            shared, known, rows = self.levels[-1]
            own = bucket[rows[:-1]]
            at = np.arange(len(own))
            since = at - np.searchsorted(own, own)
            first = np.flatnonzero(since % FAN_OUT == 0)
            both, either = np.bitwise_and.reduceat(shared, first), np.bitwise_or.reduceat(shared, first)
            known = np.bitwise_and.reduceat(known, first) & ~(both ^ either)
            self.children = getattr(self, "children", []) + [np.append(first, len(own))]
            self.levels.append((both & known, known, np.append(rows[:-1][first], len(prints))))

    def links(self, max_bits: int) -> np.ndarray:
        """For each fingerprint the first row of those it is linked to, over any number of steps."""
        label = np.arange(len(self.prints))
        for start in range(0, len(label), SEARCHED_TOGETHER):
            query = np.arange(start, min(start + SEARCHED_TOGETHER, len(label)))
            node, differences = self.bucket[query], np.zeros(len(query), np.int64)
            above = np.zeros(len(query), np.uint64)  # bits that count already
            for level in reversed(range(len(self.levels))):
                shared, known, rows = self.levels[level]
                if level < len(self.levels) - 1:
                    begin, end = self.children[level][node], self.children[level][node + 1]
                    above = np.repeat(self.levels[level + 1][1][node], end - begin)
                    query, differences = np.repeat(query, end - begin), np.repeat(differences, end - begin)
                    node = np.repeat(begin - np.cumsum(end - begin) + (end - begin), end - begin) + np.arange(len(query))
                new = (self.prints[query] ^ shared[node]) & known[node] & ~above
                differences = differences + np.bitwise_count(new)
                low, high = np.minimum.reduceat(label, rows[:-1]), np.maximum.reduceat(label, rows[:-1])
                joined = (low[node] == high[node]) & (low[node] == label[query])  # nothing new to link
                go = (differences <= max_bits) & (rows[node + 1] > query + 1) & ~joined
                query, node, differences = query[go], node[go], differences[go]
            label = merged(label, query, node)
        return label


def merged(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking each ``a`` with its ``b``: the smallest row of each group."""
    while len(a):
        one, two = label[a], label[b]
        apart = one != two
        if not apart.any():
            break
        a, b, one, two = a[apart], b[apart], one[apart], two[apart]
        np.minimum.at(label, np.maximum(one, two), np.minimum(one, two))
        while (label != label[label]).any():
            label = label[label]
    return label


def bucket_links(max_bits: int):
    """For ``mapInPandas`` over rows ``(mask, key, print)`` sorted so that buckets
    are whole and in Gray order: rows ``(a, b)`` that link a fingerprint to the first of its group."""
    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def search(rows: pd.DataFrame) -> pd.DataFrame:
            changed = (rows["mask"].diff() != 0) | (rows["key"].diff() != 0)
            bucket = changed.cumsum().to_numpy() - 1
            together = np.bincount(bucket)[bucket] > 1
            prints = rows["print"].to_numpy()[together]
            if not len(prints):
                return pd.DataFrame({"a": prints, "b": prints})
            bucket = np.unique(bucket[together], return_inverse=True)[1]
            label = GrayIndex(prints.view(np.uint64), bucket).links(max_bits)
            own = label != np.arange(len(label))
            return pd.DataFrame({"a": prints[own], "b": prints[label[own]]})

        kept: list[pd.DataFrame] = []
        for batch in batches:
            kept.append(batch)
            if sum(map(len, kept)) < INDEXED_TOGETHER:
                continue
            rows = pd.concat(kept, ignore_index=True)
            last = (rows["mask"] == rows["mask"].iloc[-1]) & (rows["key"] == rows["key"].iloc[-1])
            kept = [rows[last]]  # its bucket may go on
            if not last.all():
                yield search(rows[~last].reset_index(drop=True))
        if kept and len(rows := pd.concat(kept, ignore_index=True)):
            yield search(rows)
    return linked


def linked_prints(prints: DataFrame, max_bits: int, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """Links ``(a, b)`` between the distinct fingerprints in column ``print``, enough to connect all within ``max_bits``."""
    if max_bucket < 2 ** (max_bits + 2):
        raise ValueError("a bucket must hold all prints that differ in the last few bits")
    masks = first_masks(max_bits)
    dealt = prints.select("print", F.explode(F.array(*[F.lit(signed(m)) for m in masks])).alias("mask"))
    found = None
    while True:
        dealt = dealt.withColumn("key", F.col("print").bitwiseAND(F.col("mask")))
        large = stage(dealt.groupBy("mask", "key").count().filter(F.col("count") > max_bucket).select("mask", "key"), "large-buckets")
        some_large = not large.isEmpty()
        fitting = dealt.join(large, ["mask", "key"], "left_anti") if some_large else dealt
        rows = (fitting.repartition("mask", "key").withColumn("rank", gray_rank(F.col("print")))
                .sortWithinPartitions("mask", "key", "rank").select("mask", "key", "print"))
        links = rows.mapInPandas(bucket_links(max_bits), "a long, b long")
        found = links if found is None else found.union(links)
        if not some_large:
            return found.distinct()
        # Each round fixes more bits, so a bucket holds ever fewer distinct prints.
        below = {m: further_masks(m, max_bits) for m in masks}
        masks = sorted({m for part in below.values() for m in part})
        further = F.create_map(*[x for m, part in below.items() for x in (F.lit(signed(m)), F.array(*[F.lit(signed(p)) for p in part]))])
        dealt = dealt.join(large, ["mask", "key"], "left_semi").select("print", F.explode(further[F.col("mask")]).alias("mask"))


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` ``(a, b)``: the smallest node it is connected to.

    Alternates two steps until nothing changes: each node sends its larger
    neighbours to the smallest, then its smaller ones. The number of rounds
    grows with the logarithm of the longest chain, and no node's neighbours are gathered."""
    edges = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = larger.union(edges.join(smallest, "a").select("a", F.col("m").alias("b"))).distinct()
        smallest = down.groupBy("a").agg(F.min("b").alias("m"))
        down = down.join(smallest, "a")
        edges = stage(down.select("a", F.col("m").alias("b")).union(down.select("b", "m").filter("b != m")).distinct(), "links")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_hash``, ``print`` and
    ``component_id``, the smallest ``doc_id`` it is linked to over any number of steps."""
    rows = stage(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint_of(shingle_words)("text").alias("print")), "fingerprints")
    prints = stage(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(linked_prints(prints, max_bits, max_bucket))
    groups = prints.join(roots, prints["print"] == roots["node"], "left").select("print", "first_id", F.coalesce("root", "print").alias("root"))
    firsts = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # One row per fingerprint: Spark splits the side where one fingerprint has many documents.
    return rows.join(groups.join(firsts, "root").select("print", "component_id"), "print").select("doc_id", "text_hash", "print", "component_id")
