"""Toxicity of whole texts by compression distance.

Two zstandard dictionaries are trained, one on the wording of toxic texts and
one on ordinary text. Each word of a text is a window, written twice so that
short words compress too; what counts is how much shorter it gets with the
toxic dictionary than with the ordinary one. How much is enough depends on the
word's length, so labelled texts calibrate a threshold for each length, the
weight of a window beyond it, and the evidence from which a text counts as toxic.

Defined results: a null or empty text has no evidence and gets the lowest
score; repeated rows are each scored alike; without labelled toxic texts every score is 0."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genowatch.llm.common import sample_per_group

DICTIONARY_BYTES = 24_000
LEVEL = 9
ORDINARY_WINDOWS = 60_000
MIN_EVIDENCE = 12.0  # for a word to be typical of toxic text, as a log-likelihood ratio
MIN_ODDS = 8.0  # and times as frequent there, so that common words with a slight lean are left out
MIN_RATIO = 12.0  # times as frequent in toxic text, for a window to count
MAX_WEIGHT = 5.0
LENGTHS, GAINS = 16, 64
REMEMBERED_WORDS = 500_000
# ASCII capitals become small letters; ASCII characters other than letters and digits become spaces.
LETTERS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(LETTERS).split()


def window(word: bytes) -> bytes:
    return b" " + word + b" " + word + b" "


def typical_words(texts: list[str], toxic: list[int]) -> set[bytes]:
    """Words that stand in more lines of toxic texts than chance explains. A line
    counts once, so copies of one text don't make its rare words typical."""
    seen: set[str] = set()
    lines, total = (Counter(), Counter()), [0, 0]
    for text, label in zip(texts, toxic):
        for line in set(text.split("\n")) - seen:
            seen.add(line)
            lines[label].update(set(words_of(line)))
            total[label] += 1
    base = total[1] / max(sum(total), 1)

    def evidence(word: bytes) -> float:
        a, b = lines[1][word], lines[0][word]
        share = a / (a + b)
        return 0.0 if share <= base else a * np.log(share / base) + (b * np.log((1 - share) / (1 - base)) if b else 0.0)

    def odds(word: bytes) -> float:
        return lines[1][word] * max(total[0], 1) / ((lines[0][word] + 0.5) * total[1])
    return {w for w in lines[1] if evidence(w) > MIN_EVIDENCE and odds(w) > MIN_ODDS}


def trained(windows: list[bytes]) -> bytes:
    """A dictionary of the most frequent windows, the most frequent last, where a match costs least."""
    chosen, size = [], 0
    for text, _ in Counter(windows).most_common():
        if (size := size + len(text)) > DICTIONARY_BYTES:
            break
        chosen.append(text)
    return b"".join(reversed(chosen))


class Distance:
    """Which bin of length and gain a word's window falls in."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        options = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_checksum=False, write_dict_id=False)
        self.toxic, self.ordinary = (zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d, zstandard.DICT_TYPE_RAWCONTENT), compression_params=options).compress
                                     for d in (toxic, ordinary))
        self.known: dict[bytes, int] = {}

    def bin(self, word: bytes) -> int:
        text = window(word)
        gain = len(self.ordinary(text)) - len(self.toxic(text))
        return min(len(word), LENGTHS - 1) * GAINS + min(max(gain + GAINS // 2, 0), GAINS - 1)

    def bins(self, words: list[bytes]) -> np.ndarray:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known = self.known
        for word in words:
            if word not in known:
                known[word] = self.bin(word)
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: np.ndarray  # evidence of a window by bin; 0 within the threshold
    enough: float

    def scores(self, distance: Distance, texts: list[str | None]) -> np.ndarray:
        evidence = np.array([self.weights[distance.bins(words_of(t))].sum() for t in texts])
        return 1 / (1 + np.exp(np.clip(self.enough - evidence, -30, 30)))


def calibrated(toxic: bytes, ordinary: bytes, texts: list[str], labels: list[int]) -> ToxicityModel:
    distance, found = Distance(toxic, ordinary), np.zeros((2, LENGTHS * GAINS))
    bins = [distance.bins(words_of(t)) for t in texts]
    for own, label in zip(bins, labels):
        found[label] += np.bincount(own, minlength=LENGTHS * GAINS)
    rates = (found + [[1.0], [0.1]]) / np.maximum(found.sum(1, keepdims=True), 1)
    ratio = rates[1] / rates[0]
    gains = np.arange(LENGTHS * GAINS) % GAINS > GAINS // 2
    weights = np.where(gains & (ratio > MIN_RATIO), np.minimum(np.log(ratio), MAX_WEIGHT), 0.0)
    evidence, is_toxic = np.array([weights[b].sum() for b in bins]), np.array(labels) == 1
    cuts = np.arange(0.5, 4 * MAX_WEIGHT, 0.5)
    # A clean text taken for toxic weighs twice a toxic one that is missed.
    gain = [np.mean(evidence[is_toxic] >= c) - 2 * np.mean(evidence[~is_toxic] >= c) for c in cuts]
    return ToxicityModel(toxic, ordinary, weights, float(cuts[int(np.argmax(gain))]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 4000) -> ToxicityModel | None:
    """Learns from about ``per_label`` labelled documents of each kind; ``labels``
    has ``doc_id`` and ``toxic`` (1 or 0). None if a kind is missing."""
    chosen = sample_per_group(labels.select("doc_id", "toxic"), "toxic", "doc_id", per_label)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter("text is not null")
            .orderBy("doc_id", "text").select("text", F.col("toxic").cast("int").alias("toxic")).toPandas())
    texts, toxic = rows["text"].tolist(), rows["toxic"].tolist()
    if not {0, 1} <= set(toxic):
        return None
    typical = typical_words(texts, toxic)
    wording = [window(w) for t, y in zip(texts, toxic) if y for w in words_of(t) if w in typical or not typical]
    ordinary = [window(w) for t, y in zip(texts, toxic) if not y for w in words_of(t)]
    ordinary = ordinary[::max(1, len(ordinary) // ORDINARY_WINDOWS)]
    return calibrated(trained(wording), trained(ordinary), texts, toxic)


def toxicity_of(model: ToxicityModel | None):
    """A column function: text to a score from 0 to 1; toxic is likelier than not from 0.5 on."""
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        distance = Distance(model.toxic, model.ordinary) if model else None
        for texts in batches:
            yield pd.Series(model.scores(distance, texts.tolist()) if model else np.zeros(len(texts)))
    return scored.asNondeterministic()
