"""Repeated lines across documents, also with one word in ten changed.

Equal lines are folded first. Different ones meet by their runs of three words, those with the longest first
word in front. A changed word takes three runs away at most, so of the first ``3 * changes + 1`` runs close
lines always share one, wherever words were replaced, added or left out. The parity of the words in each of 128
classes tells most of these lines apart: a changed word changes two of them at most.

The rest is cut into segments of ten words, as many as it takes for one of them to hold at most one changed word, and
each segment emits hashed keys of itself with one word left out. A line is compared, by the edit distance of whole
lines in words, with the earliest line of each of these keys. Where none is close, it is compared with the earliest lines
that share a run, and at last with all other earlier ones.

The earliest line, by ``doc_id`` and place, stays; a later one goes if it is equal to an
earlier line or within one changed word in ten of it. White space at the ends and its amount inside a line don't count.

Defined results: empty lines always stay, and under :data:`MIN_WORDS_NEAR` words
only equal lines go; a null text stays null; rows equal in id and text count as one
document, and among them equal lines all stay or all go."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genowatch.llm.common import fresh_name, join_few, passing_stage, stage

MIN_WORDS_NEAR = 10  # for each word that may differ
SEGMENT = 10  # words
FACTOR = 0x9E3779B97F4A7C15  # odd, so that it can be divided by
BYTE_VALUES = np.random.default_rng(11).integers(1 << 63, size=256, dtype=np.uint64)
HASHED_TOGETHER = 1_000_000  # bytes
LINES_TOGETHER = 1 << 13  # a line's number has 14 bits beside the 50 of a run
# Runs of white space other than one space.
WIDE_SPACE = r"(?:\x20[\x20\x09-\x0D]|[\x09-\x0D])[\x20\x09-\x0D]*"


def single_spaced(line: Column) -> Column:
    """The line without white space at its ends and with one space for each run inside. Most lines need no change, and a look for that costs least."""
    wide = reduce(or_, [line.contains(space) for space in ("  ", "\t", "\r", "\v", "\f")])
    return F.trim(F.when(wide, F.regexp_replace(line, WIDE_SPACE, " ")).otherwise(line))


def numbered_lines(docs: DataFrame) -> DataFrame:
    """One row per line with text: its place, and text with single spaces."""
    # Spaces go inside the array, so that what follows reads the result instead of repeating the work.
    lines = F.transform(F.split("text", "\n"), single_spaced)
    # An id may be null or stand in several rows, so a document goes by its text as well.
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    place = F.struct("doc_id", "text_hash", "line_no").alias("place")
    return hashed.select("doc_id", "text_hash", F.posexplode(lines).alias("line_no", "line")).select(place, "line").filter("line <> ''")


def may_differ(n: str, other_n: str) -> Column:
    """Words that may differ between lines of so many words."""
    return F.floor(F.least(n, other_n) / MIN_WORDS_NEAR).cast("int")


def byte_sums(text: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the parts of ``text`` from some places to others, equal parts alike wherever they stand."""
    powers, back = (np.cumprod(np.full(len(text) + 1, base, np.uint64)) for base in (FACTOR, pow(FACTOR, -1, 1 << 64)))
    upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[text] * powers[:-1])])

    def hashed(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (upto[ends] - upto[starts]) * back[starts]
        found = (found ^ found >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return found ^ found >> np.uint64(32)
    return hashed


def traits_of(lines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For single-spaced lines with text: how many runs each has, all these runs, and the parities (see :func:`line_traits`)."""
    offsets = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset:][:len(lines) + 1]
    text = np.frombuffer(lines.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    spaces = np.flatnonzero(text == ord(" "))
    starts = np.sort(np.concatenate([offsets[:-1], spaces + 1]), kind="stable")
    ends = np.sort(np.concatenate([spaces, offsets[1:]]), kind="stable")
    first = np.searchsorted(starts, offsets[:-1])  # each line's first word
    n = np.diff(np.append(first, len(starts)))
    line = np.repeat(np.arange(len(lines), dtype=np.uint64), n)
    hashed = byte_sums(text)

    words = hashed(starts, ends)
    bits, half = np.uint64(1) << (words & np.uint64(63)), words >> np.uint64(63) == 1
    parities = [np.bitwise_xor.reduceat(np.where(some, bits, np.uint64(0)), first).view(np.int64) for some in (half, ~half)]

    run = np.flatnonzero(line[2:] == line[:-2])
    longest_first = np.uint64(63) - np.minimum(ends[run] - starts[run], 63).astype(np.uint64)
    keys = np.sort(line[run] << np.uint64(50) | longest_first << np.uint64(44) | hashed(starts[run], ends[run + 2]) >> np.uint64(20))
    keys = keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]]
    line = (keys >> np.uint64(50)).astype(np.int64)
    wanted = np.arange(len(keys)) - np.searchsorted(line, line) <= 3 * (n // MIN_WORDS_NEAR)[line]
    return np.bincount(line[wanted], minlength=len(lines)), (keys[wanted] & np.uint64((1 << 50) - 1)).view(np.int64), *parities


def line_traits(lines: pa.Array) -> pa.Array:
    """Of each line: its number of words, and if it is long enough, hashes of the runs of three words by which close lines
    meet, and for each of 128 classes of words, whether the line has an odd number of them, as two columns of bits."""
    n = pc.add(pc.count_substring(lines, " "), 1).cast(pa.int32())
    long = n.to_numpy() >= MIN_WORDS_NEAR
    some, counts, traits, at = lines.filter(pa.array(long)).cast(pa.large_string()), np.zeros(len(lines), np.int64), [], 0
    sizes = np.cumsum(pc.binary_length(some).to_numpy())
    while at < len(some):  # a few at a time, as hashes take more room than text
        upto = int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + HASHED_TOGETHER, side="right"))
        upto = min(max(upto, at + 1), at + LINES_TOGETHER)
        traits.append(traits_of(some[at:upto]))
        at = upto
    n_runs, runs, odd, odd_too = (np.concatenate(part) for part in zip(*traits)) if traits else [np.zeros(0, np.int64)] * 4
    counts[long] = n_runs
    found = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(runs))
    places = pa.array(np.cumsum(long) - 1, mask=~long)
    return pa.StructArray.from_arrays([n, found, pa.array(odd).take(places), pa.array(odd_too).take(places)], ["n", "word_runs", "odd", "odd_too"])


def starts(n: str) -> Column:
    """Where the segments of a line of ``n`` words start, counted from its first word."""
    return F.transform(F.sequence(F.lit(0), F.floor(may_differ(n, n) / 2).cast("int")), lambda i: i * SEGMENT + 1)


def without_word(words: Column, i: Column | int) -> Column:
    return F.concat(F.slice(words, F.lit(1), F.lit(i) if isinstance(i, int) else i), F.slice(words, i + F.lit(2), F.size(words)))


def neighbourhood(lines: DataFrame) -> DataFrame:
    """Rows ``(id, at, key)`` for ``lines`` ``(id, line, n)``, where ``at`` is the segment's start. Where one word may differ, the whole line is
    the segment (``at`` is 0), and it also emits itself with a gap at each place where another line may have a word: all lines with one key are
    then within one word of each other."""
    words = lines.select("id", "n", F.split("line", " ").alias("words"))
    two = 2 * MIN_WORDS_NEAR  # words from which two may differ; such a line may still have a partner with one word less
    left_out = F.transform("words", lambda _, i: F.xxhash64(i, without_word(F.col("words"), i)))
    gaps = F.transform(F.sequence(F.lit(0), F.col("n")), lambda i: F.xxhash64(i, "words"))
    short = words.filter(F.col("n") <= two).select("id", F.lit(0).alias("at"), F.explode(F.concat(left_out, gaps)).alias("key"))

    # The segment at the end has the number -1, as if it started there.
    parts = F.concat(F.transform(starts("n"), lambda at: F.struct(at.alias("at"), F.slice("words", at, SEGMENT).alias("part"))),
                     F.array(F.struct(F.lit(-1).alias("at"), F.slice("words", -SEGMENT, SEGMENT).alias("part"))))
    cut = words.filter(F.col("n") >= two).select("id", F.explode(parts).alias("s")).select("id", "s.*")
    keys = F.array(*[F.xxhash64("at", without_word(F.col("part"), i)) for i in range(SEGMENT)])
    return short.union(cut.select("id", "at", F.explode(F.array_distinct(keys)).alias("key")))


def as_letters(line: str, seed: int) -> Column:
    """The line with a letter for each word, so that the edit distance of letters is that of words."""
    codes = F.transform(F.split(line, " "), lambda word: F.lpad(F.hex(F.pmod(F.xxhash64(F.lit(seed), word), F.lit(0xD000)) + 1), 4, "0"))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def close_enough() -> Column:
    """Whether no more words differ than may, for lines of ``n`` and ``other_n`` words as ``letters`` and ``other_letters``."""
    # Two words may have one letter; hardly ever under both seeds.
    return F.forall(F.arrays_zip("letters", "other_letters"),
                    lambda z: F.call_function("levenshtein", z["letters"], z["other_letters"], may_differ("n", "other_n")) >= 0)


def close_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``id`` of lines that are close to the ``earlier`` line of one of their ``pairs``."""
    used = pairs.select(F.explode(F.array("id", "earlier")).alias("id")).distinct()
    letters = join_few(texts, used, ["id"], "left_semi", max_rows=1_000_000).dropDuplicates(["id"]).select("id", "n", F.array(as_letters("line", 0), as_letters("line", 1)).alias("letters"))
    both = pairs.join(letters, "id").join(letters.toDF("earlier", "other_n", "other_letters"), "earlier")
    return both.filter(close_enough()).select("id").distinct()


def may_be_close() -> Column:
    """Whether ``earlier`` is before ``id`` and neither the number of words nor their parities rule out that the lines are close."""
    apart = F.bit_count(F.col("odd").bitwiseXOR(F.col("other_odd"))) + F.bit_count(F.col("odd_too").bitwiseXOR(F.col("other_odd_too")))
    changes = may_differ("n", "other_n")
    return (F.col("earlier") < F.col("id")) & (F.abs(F.col("n") - F.col("other_n")) <= changes) & (apart <= 2 * changes)


def shared_runs(distinct: DataFrame) -> DataFrame:
    """``(key, line_id)`` for the ``word_runs`` of distinct lines that another line has, if its number of words is near enough."""
    each = distinct.select("line_id", "n", F.explode("word_runs").alias("key"))
    # In the order of ``n``, the line before or after is near enough if any is.
    by_words = Window.partitionBy("key").orderBy("n")
    each = each.select("key", "line_id", "n", F.lag("n").over(by_words).alias("fewer"), F.lead("n").over(by_words).alias("more"))
    return each.filter((F.col("n") - F.col("fewer") <= may_differ("fewer", "fewer")) | (F.col("more") - F.col("n") <= may_differ("n", "n"))).select("key", "line_id")


def near_lines(docs: DataFrame, firsts: DataFrame, met: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The ``first`` places of distinct lines that are close to an earlier one; ``met`` holds their :func:`shared_runs`."""
    # Numbers in the order of places stand for the lines from here on; they are written once, so they don't change.
    found = firsts.select("line_id", "first", "n", "odd", "odd_too").join(met.select("line_id").distinct(), "line_id")
    traits = keep(found.orderBy("first").withColumn("id", F.monotonically_increasing_id()), "candidates")
    candidates = traits.select("first", "id", "n")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    texts = numbered_lines(join_few(texts, candidates.select("first.text_hash").distinct(), ["text_hash"], "left_semi")).withColumnRenamed("place", "first")
    lines = keep(join_few(texts, candidates, ["first"], max_rows=1_000_000).select("id", "line", "n"), "candidate-lines")
    members = keep(met.join(traits, "line_id").select("key", "id", "n", "odd", "odd_too"), "members")

    def alike(some: DataFrame, several: int | None, step: str) -> DataFrame:
        """Pairs of lines that may be close, with the earliest of ``several`` parts of each key's lines or with all."""
        partners = members
        if several:
            partners = members.groupBy("key", F.pmod(F.xxhash64("id"), F.lit(several))).agg(F.min("id").alias("id"), *[F.min_by(c, "id").alias(c) for c in ("n", "odd", "odd_too")]).select("key", "id", "n", "odd", "odd_too")
        pairs = some.join(partners.toDF("key", "earlier", "other_n", "other_odd", "other_odd_too"), "key").filter(may_be_close())
        return keep(pairs.select("id", "earlier").distinct(), step)

    first = alike(members, 1, "first-pairs")
    variants = keep(neighbourhood(lines.join(first.select(F.explode(F.array("id", "earlier")).alias("id")).distinct(), "id", "left_semi")), "variants")
    same_variant = variants.withColumn("earlier", F.min("id").over(Window.partitionBy("at", "key"))).filter("earlier < id")
    near = keep(close_pairs(keep(same_variant.select("id", "earlier").distinct(), "variant-pairs"), lines), "near-variants")
    # Most lines with a close one are decided by few comparisons, also in large groups of similar lines.
    near = keep(near.union(close_pairs(first.join(near, "id", "left_anti"), lines)), "near-first")
    near = keep(near.union(close_pairs(alike(members.join(near, "id", "left_anti"), 8, "some-pairs"), lines)), "near-some")
    near = near.union(close_pairs(alike(members.join(near, "id", "left_anti"), None, "other-pairs"), lines))
    return candidates.join(near, "id", "left_semi").select("first")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, line_no)`` of all lines that repeat an earlier one."""
    hashes = [F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")]
    traits = F.arrow_udf(line_traits, "n int, word_runs array<bigint>, odd bigint, odd_too bigint").asNondeterministic()
    with passing_stage(docs.sparkSession, "line-steps") as keep:
        # Runs of words take most of the room, so their files go as soon as lines have met.
        with passing_stage(docs.sparkSession, "distinct-runs") as keep_runs:
            with passing_stage(docs.sparkSession, "line-runs") as keep_all:
                every = keep_all(numbered_lines(docs).select("place", *hashes, traits("line").alias("traits")).select("place", "h1", "h2", "traits.*"), "lines")
                lines = keep(every.select("place", "h1", "h2"), "lines")
                grouped = every.groupBy("h1", "h2").agg(F.min("place").alias("first"), F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("n", "odd", "odd_too", "word_runs")])
                distinct = keep_runs(grouped.withColumn("line_id", F.monotonically_increasing_id()), "lines")
            firsts = keep(distinct.drop("word_runs"), "distinct-lines")
            met = keep(shared_runs(distinct), "met")
        equal = (lines.join(firsts.filter("copies > 1").select("h1", "h2", "first"), ["h1", "h2"])
                 .filter("place > first").select("place.*"))
        # All copies of a line that is close to an earlier one go with it.
        near = lines.join(firsts.join(near_lines(docs, firsts, met, keep), "first").select("h1", "h2"), ["h1", "h2"]).select("place.*")
        return stage(equal.union(near).distinct(), "repeated-lines")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, its texts without repeated lines, and the
    places of the lines taken out in a last column ``dropped_lines`` (null if none)."""
    dropped = repeated_lines(docs)
    name = fresh_name("dropped_lines", docs.columns)
    key, text_hash = (fresh_name(c, [*docs.columns, name]) for c in ("_id", "_text_hash"))
    per_doc = dropped.groupBy(F.col("doc_id").alias(key), F.col("text_hash").alias(text_hash)).agg(F.sort_array(F.collect_list("line_no")).alias(name))
    few = dropped.count() <= 1_000_000  # place numbers, so a few megabytes
    joined = docs.join(F.broadcast(per_doc) if few else per_doc, docs["doc_id"].eqNullSafe(F.col(key)) & (F.xxhash64(docs["text"]) == F.col(text_hash)), "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(F.col(name), i)), "\n")
    return joined.select(*[F.when(F.col(name).isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else docs[c] for c in docs.columns], name)
