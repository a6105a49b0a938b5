"""Benchmark passages in documents, also with a few words replaced.

Spaced seeds: a mask over consecutive words ignores some places, so a hash of
the others stays equal when a word in an ignored place is replaced. With the
two masks below, any :data:`WINDOW` consecutive words of a benchmark item of
which at most :data:`MAX_REPLACED` differ give at least one equal hash. Hits
are verified by comparing all words of the item with those beside the hit.

Words are runs of characters other than ASCII white space, in lower case.

Defined results: null and empty texts have no passages; repeated rows are
reported once per id, also for a null id; an item shorter than :data:`WINDOW`
words is found only whole and word for word, since fewer words agree by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genowatch.functions.joins import join_dimension
from genowatch.llm.common import join_few, stage

MASKS = ("11101011", "11001111")
WINDOW = 13
MAX_REPLACED = 2


def words_of(text: str) -> Column:
    """Lower-case words of a text column; a text without words gives an empty array."""
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def seeds(rows: DataFrame, keep: list[str], words: str) -> DataFrame:
    """One row per place and mask: the columns ``keep``, ``place`` and ``seed``."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    offsets = sorted({i for mask in MASKS for i, bit in enumerate(mask) if bit == "1"})
    shifted = rows.select(*keep, hashes.alias("_hashes")).filter(F.size("_hashes") >= WINDOW)
    # Each row lays the hashes of one place's words side by side; places past the end have nulls.
    columns = F.arrays_zip(*[F.slice("_hashes", i + 1, F.size("_hashes")).alias(f"w{i}") for i in offsets])
    at = shifted.select(*keep, F.posexplode(columns).alias("place", "_w")).filter(F.col(f"_w.w{offsets[-1]}").isNotNull())
    by_mask = [F.xxhash64(F.lit(k), *[F.col(f"_w.w{i}") for i in offsets if mask[i] == "1"])
               for k, mask in enumerate(MASKS)]
    return at.select(*keep, "place", F.explode(F.array(*by_mask)).alias("seed"))


def most_equal(equal: Column) -> Column:
    """The largest number of true values in :data:`WINDOW` consecutive ones."""
    starts = F.sequence(F.lit(1), F.size(equal) - WINDOW + 1)
    return F.array_max(F.transform(starts, lambda i: F.size(F.filter(F.slice(equal, i, WINDOW), lambda same: same))))


def whole_items(texts: DataFrame, items: DataFrame) -> DataFrame:
    """The places in ``texts`` where all words of an item shorter than :data:`WINDOW` stand."""
    short = items.select("item_id", "item_words", F.size("item_words").alias("n")).filter(F.col("n").between(1, WINDOW - 1))
    lengths = sorted(r.n for r in short.select("n").distinct().collect())

    def passages(n: int) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size("words")), lambda i: i + n <= F.size("words"))
        return F.transform(starts, lambda i: F.struct(i.alias("first_word"), F.slice("words", i + 1, n).alias("item_words")))
    if not lengths:
        return short.select(F.lit(None).cast(texts.schema["doc_id"].dataType).alias("doc_id"), "item_id", F.lit(0).alias("first_word"), "n").limit(0)
    at = texts.select("doc_id", F.explode(F.concat(*map(passages, lengths))).alias("at")).select("doc_id", "at.*")
    return join_dimension(at, short, "item_words").select("doc_id", "item_id", "first_word", "n")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows ``(doc_id, item_id, first_word, n_equal, n_item_words)``: the item's
    words stand in the document from ``first_word`` on (counted from 0; below 0
    if its start is cut off), of which ``n_equal`` are the same."""
    # Ids travel in structs, which are equal also where the id is null.
    items = stage(benchmark.select(F.struct("item_id").alias("item_id"), words_of("text").alias("item_words")).distinct(), "items")
    item_seeds = seeds(items, ["item_id"], "item_words").withColumnRenamed("place", "item_place").distinct()
    texts = docs.select(F.struct("doc_id").alias("doc_id"), words_of("text").alias("words"))
    found = join_dimension(seeds(texts, ["doc_id"], "words"), item_seeds, "seed")
    hits = stage(found.select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("first_word")).distinct(), "hits")

    beside = join_dimension(join_few(texts, hits, ["doc_id"]), items, "item_id")
    same = F.transform("item_words", lambda w, i: F.coalesce(F.get("words", F.col("first_word") + i) == w, F.lit(False)))
    checked = beside.select("doc_id", "item_id", "first_word", same.alias("same")).filter(most_equal(F.col("same")) >= WINDOW - MAX_REPLACED)
    found = checked.select("doc_id", "item_id", "first_word", F.size(F.filter("same", lambda s: s)).alias("n_equal"), F.size("same").alias("n_item_words"))
    whole = whole_items(texts, items).select("doc_id", "item_id", "first_word", F.col("n").alias("n_equal"), F.col("n").alias("n_item_words"))
    return found.union(whole).select("doc_id.doc_id", "item_id.item_id", "first_word", "n_equal", "n_item_words").distinct()
