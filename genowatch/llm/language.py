"""Language of whole texts by hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is bound
into one vector: the product of its letters' vectors, each rotated by its
place. A text's profile is the sum over its runs, a language's prototype the
mean direction of its documents' profiles, and a text gets the language whose
prototype has the largest cosine to its profile.

Defined results: ``und`` with score 0 for a null text, one without letters, or
where no language could be learned; repeated rows are each judged alike."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genowatch.llm.common import sample_per_group

DIMENSIONS = 1024
RUN = 3
BLOCK_CHARACTERS = 1_000_000
UNKNOWN = "und"
WORD_EDGE = ord(" ")


@lru_cache(1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


@lru_cache(20_000)
def letter_vector(code_point: int) -> np.ndarray:
    return np.random.default_rng([code_point, 11]).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def profiles(texts: list[str]) -> np.ndarray:
    """One profile per text; all zeros for a text without letters."""
    lower = [f" {t.lower()} " for t in texts]
    points = np.frombuffer("".join(lower).encode("utf-32-le", "replace"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in lower])
    is_letter = letters()[points]
    keep = is_letter | np.concatenate([[True], is_letter[:-1]])  # one edge for any run of other characters
    keep[np.cumsum([0, *map(len, lower[:-1])])] = True  # and one where a text begins
    points, owner = np.where(is_letter, points, WORD_EDGE)[keep], owner[keep]
    alphabet, place = np.zeros(sys.maxunicode + 1, bool), np.zeros(sys.maxunicode + 1, np.int64)
    alphabet[points] = True
    alphabet = np.flatnonzero(alphabet)
    place[alphabet] = np.arange(len(alphabet))
    symbol, size = place[points], len(alphabet)
    run = (symbol[:-2] * size + symbol[1:-1]) * size + symbol[2:]
    run, owner = run[owner[:-2] == owner[2:]], owner[:-2][owner[:-2] == owner[2:]]
    if size ** RUN < 2 ** 24:
        seen = np.zeros(size ** RUN, np.int64)
        seen[run] = 1
        distinct = np.flatnonzero(seen)
        which = (np.cumsum(seen) - 1)[run]
    else:
        distinct, which = np.unique(run, return_inverse=True)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    vectors = np.array([letter_vector(int(c)) for c in alphabet])
    for first in range(0, len(distinct), 8192):  # many-lettered scripts have many runs
        some = distinct[first:first + 8192]
        bound = (np.roll(vectors, 2, 1)[some // size ** 2] * np.roll(vectors, 1, 1)[some // size % size] * vectors[some % size])
        own = (which >= first) & (which < first + 8192)
        counts = np.bincount(owner[own] * len(some) + which[own] - first, minlength=len(texts) * len(some))
        out += counts.reshape(len(texts), -1).astype(np.float32) @ bound.astype(np.float32)
    return out


def profile_blocks(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Profiles of length 1 (or 0 without letters), some texts at a time."""
    block, size = [], 0
    for i, text in enumerate(texts):
        block.append(text or "")
        size += len(block[-1])
        if size >= BLOCK_CHARACTERS or i == len(texts) - 1:
            found = profiles(block)
            yield found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
            block, size = [], 0


@dataclass
class LanguageModel:
    names: list[str]
    prototypes: np.ndarray  # one unit vector per language


def fit_languages(docs: DataFrame, per_language: int = 2000) -> LanguageModel:
    """Prototypes from about ``per_language`` documents of each non-null ``lang``.
    Tasks send sums over their documents, and Spark adds those up."""
    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, own in batch.groupby("lang"):
                total = sum(block.sum(0, dtype=float) for block in profile_blocks(own["text"].tolist()))
                yield pd.DataFrame({"lang": lang, "at": np.arange(DIMENSIONS), "value": total})

    chosen = sample_per_group(docs.select("doc_id", "lang", "text"), "lang", "doc_id", per_language)
    sums = (chosen.select("lang", "text").mapInPandas(summed, "lang string, at int, value double")
            .groupBy("lang", "at").agg(F.sum("value").alias("value")).toPandas())
    table = sums.pivot(index="lang", columns="at", values="value")
    vectors = table.to_numpy(float).reshape(len(table), DIMENSIONS)
    return LanguageModel(table.index.tolist(), vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))


def language_of(model: LanguageModel):
    """A column function: text to ``lang_pred`` and the cosine as ``score``."""
    @F.pandas_udf("lang_pred string, score double")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array([*model.names, UNKNOWN], object)
        for texts in batches:
            out = [pd.DataFrame({"lang_pred": pd.Series(dtype=object), "score": pd.Series(dtype=float)})]
            for block in profile_blocks(texts.tolist()):
                cosines = np.hstack([block @ model.prototypes.T, np.zeros((len(block), 1))])
                best = np.where(block.any(1) & (len(names) > 1), cosines[:, :-1].argmax(1) if len(names) > 1 else 0, len(names) - 1)
                out.append(pd.DataFrame({"lang_pred": names[best], "score": cosines[np.arange(len(best)), best].clip(0, 1).round(6)}))
            yield pd.concat(out, ignore_index=True)
    return judged.asNondeterministic()
