"""Log probability of whole texts under a language model, beside that of plain word counts.

Words are counted over all training texts, and the recurrent model learns from
all of them: it starts on a few in one task, then every task goes on from there
with its own share of the texts, and their weights are averaged. The model knows the
commonest words as symbols of their own and the others by groups that share an
ending; within a group a word has the share that its count gives it. Counts of
common words travel with the tasks; those of rare words, however many there
are, come by a join.

Defined results: a null or empty text consists of its end only; repeated rows
are each scored alike; without training texts all words are unknown."""

from __future__ import annotations

import copy
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genowatch.llm.common import stage
from genowatch.llm.gru import GatedModel, Moments

SYMBOLS = 4096
ENDINGS = 32
CARRIED_WORDS = 131_072
START_DOCUMENTS = 1500
TRAINED_TOGETHER = 4_000_000
ADDING_TASKS = 32
COUNTED_TOGETHER = 300_000
END_WORD = b""


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space with ASCII capitals made small, then the end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END_WORD]


def ending(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDINGS


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over all of ``texts`` (``text``); tasks add up before the shuffle."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(words_of(text))
                if len(found) > COUNTED_TOGETHER:
                    yield pd.DataFrame({"word": found.keys(), "n": found.values()})
                    found.clear()
        if found:
            yield pd.DataFrame({"word": found.keys(), "n": found.values()})
    return texts.mapInPandas(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class WordModel:
    """``place`` has the words whose counts the tasks carry, and where ``symbol`` and ``count`` have theirs."""

    place: dict[bytes, int]
    symbol: np.ndarray
    count: np.ndarray
    group_total: np.ndarray  # per ending: occurrences, distinct words and one unknown word
    total: int
    distinct: int
    network: GatedModel

    def places(self, words: list[bytes]) -> np.ndarray:
        """-1 for words that aren't carried."""
        return np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))

    def symbols(self, words: list[bytes], places: np.ndarray | None = None) -> np.ndarray:
        places = self.places(words) if places is None else places
        found, others = self.symbol[places], np.flatnonzero(places < 0)
        found[others] = [SYMBOLS + ending(words[i]) for i in others.tolist()]
        return found


def train_network(model: WordModel, texts: DataFrame, **how: float) -> None:
    """Each task trains the network on its part of ``texts`` (``text``), in the
    way that :meth:`GatedModel.train` takes; the average, weighted by words, becomes the model's."""
    carried = texts.sparkSession.sparkContext.broadcast(model)
    names = list(model.network.weights())

    def trained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        network, moments, waiting, held, n = copy.deepcopy(carried.value.network), Moments(), [], 0, 0
        model = carried.value
        for words in (words_of(text) for batch in batches for text in batch["text"]):
            waiting.append(model.symbols(words).astype(np.int16))
            held += len(waiting[-1])
            if held >= TRAINED_TOGETHER:
                network.train(waiting, moments=moments, **how)
                waiting, held, n = [], 0, n + held
        if waiting:
            network.train(waiting, moments=moments, **how)
        if n + held:
            yield pd.DataFrame([[n + held, *[((n + held) * w.astype(np.float64)).tobytes() for w in network.weights().values()]]], columns=["n", *names])

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, total = 0, dict.fromkeys(names, 0.0)
        for batch in batches:
            n += int(batch["n"].sum())
            for name in names:
                for part in batch[name]:
                    total[name] = total[name] + np.frombuffer(part)
        if n:
            yield pd.DataFrame([[n, *[total[name].tobytes() for name in names]]], columns=["n", *names])

    schema = ", ".join(["n long", *[f"{name} binary" for name in names]])
    parts = texts.select("text").mapInPandas(trained, schema).repartition(ADDING_TASKS).mapInPandas(added, schema).repartition(1).mapInPandas(added, schema).collect()
    for name, weights in model.network.weights().items():
        if parts:
            weights[:] = (sum(np.frombuffer(r[name]) for r in parts) / sum(r["n"] for r in parts)).reshape(weights.shape)


def fit_words(docs: DataFrame, counts: DataFrame, start_documents: int = START_DOCUMENTS) -> WordModel:
    """Takes the vocabulary from ``counts`` of all training texts, and fits the
    network to all of ``docs``, starting with about ``start_documents`` of them."""
    common = counts.orderBy(F.desc("n"), "word").limit(CARRIED_WORDS).toArrow()
    count = dict(zip(common["word"].to_pylist(), common["n"].to_pylist()))
    words = [END_WORD, *[w for w in count if w != END_WORD]]
    names = words[:SYMBOLS]
    symbol = np.array([*range(len(names)), *[SYMBOLS + ending(w) for w in words[SYMBOLS:]]])
    group = F.pmod(F.crc32(F.expr("substring(word, -2, 2)")), F.lit(ENDINGS)).alias("ending")
    groups = counts.groupBy(group).agg(F.sum("n"), F.count("*")).collect()
    n, distinct = np.zeros(ENDINGS, np.int64), np.zeros(ENDINGS, np.int64)
    for r in groups:
        n[r[0]], distinct[r[0]] = r[1], r[2]
    total, all_distinct = int(n.sum()), int(distinct.sum())
    for word in names:  # their probability is the symbol's
        if word in count:
            n[ending(word)] -= count[word]
            distinct[ending(word)] -= 1
    frequency = np.zeros(SYMBOLS + ENDINGS)
    frequency[:len(names)] = [count.get(w, 0) for w in names]
    frequency[SYMBOLS:] = n
    model = WordModel({w: i for i, w in enumerate(words)}, symbol, np.array([count.get(w, 0) for w in words]), n + distinct + 1, total, all_distinct, GatedModel.start(frequency))
    share = min(1.0, start_documents / max(count.get(END_WORD, 0), 1))
    chosen = docs.filter(F.pmod(F.xxhash64("doc_id", F.lit("network")), F.lit(1_000_000)) < share * 1_000_000)
    # Weights that tasks reach from a common trained start can be averaged; from a random one they would cancel out.
    train_network(model, chosen.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "text"))
    train_network(model, docs, streams=512, passes=1, rate=0.003)
    return model


def score_texts(docs: DataFrame, counts: DataFrame, model: WordModel) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_tokens``,
    ``n_known``, ``base_score`` and ``score``, both as log10 probabilities."""
    carried = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed by the constants above

    @F.pandas_udf("n_tokens long, n_known long, base double, score double, rare array<binary>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = carried.value
        group_share = np.log10(model.group_total)
        for texts in batches:
            rows, sequences = [], []
            for text in texts:
                words = words_of(text)
                places = model.places(words)
                symbols, known = model.symbols(words, places), np.where(places < 0, 0, model.count[places])
                rare = [words[i] for i in np.flatnonzero(known == 0).tolist()]
                gains, in_group = np.log10(known + 1), symbols >= SYMBOLS
                base = gains.sum() - len(words) * np.log10(model.total + model.distinct + 1)
                within = gains[in_group].sum() - group_share[symbols[in_group] - SYMBOLS].sum()
                rows.append((len(words), len(words) - len(rare), base, within, rare))
                sequences.append(symbols)
            out = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base", "score", "rare"])
            out["score"] += model.network.score(sequences) / np.log(10)
            yield out

    rows = stage(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", scored.asNondeterministic()("text").alias("s"))
                 .select("row", "doc_id", "s.*"), "scored-texts")
    # Both scores lack the counts of the rare words, which none of the carried ones is.
    rare = rows.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    found = (rare.join(counts, "word").groupBy("row")
             .agg(F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("gain")))
    known, gain = F.coalesce("known", F.lit(0)), F.coalesce("gain", F.lit(0.0))
    return rows.drop("rare").join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + known).alias("n_known"), (F.col("base") + gain).alias("base_score"), (F.col("score") + gain).alias("score"))
