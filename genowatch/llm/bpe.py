"""Byte-pair encoding of whole texts over a trie of their words, and back.

The words that a batch of texts brings anew go into a trie. For every prefix
there is exactly one last token, and the tokens before it are those of the
prefix that it leaves, so one walk over the trie, deepest first, carries the last
token from prefix to prefix, and words that begin alike are encoded together
as far as they agree.

A token may follow another if no merge joins parts of both before each is
complete. Merge ranks alone decide that, so nothing is merged anew.

The vocabulary file must hold byte-pair merges over a byte-level alphabet with
a suffix for word ends. Its normalizer and its way to split text into words
are those of the ``tokenizers`` library.

Defined results: a null or empty text has no ids; no ids decode to an empty text."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from genowatch.llm.tokens import WordEncoder, read_vocabulary

NEVER = 1 << 60  # later than any merge
LONG_WORD = 1000  # characters; longer words share too little to be kept in a trie
REMEMBERED = 1_000_000  # answers about pairs of tokens, or about ends of prefixes
# Words of which the library's own steps make no more than their lower-case letters.
PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")


class MergeRules:
    """Which token ends a prefix, from the merges of a vocabulary."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)["model"]
        self.word_end = model["end_of_word_suffix"]
        self.number: dict[str, int] = model["vocab"]
        pairs = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        self.rank = {pair: rank for rank, pair in enumerate(pairs)}
        self.parts = {left + right: (left, right) for left, right in pairs}
        self.begun = {token[:i] for token in map(lambda t: t.removesuffix(self.word_end), self.number) for i in range(1, len(token) + 1)}
        self.beginnings: dict[str, list[tuple[str, int]]] = {}
        self.endings: dict[str, list[tuple[str, int]]] = {}
        self.whole: dict[str, bool] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.seen: dict[str, tuple] = {}

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """What stands at an edge of ``token`` while it is merged: each part with the rank of the merge that takes it in."""
        known = self.endings if side else self.beginnings
        if token not in known:
            parts = self.parts.get(token)
            known[token] = [(token, NEVER)] if parts is None else [
                *self._edge(parts[side], side)[:-1], (parts[side], self.rank[parts]), (token, NEVER)]
        return known[token]

    def _stay_apart(self, left: str, right: str, until: int = NEVER) -> bool:
        """Whether no merge of a rank below ``until`` joins a part of ``left`` with one of ``right``."""
        ends, begins = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (end, end_goes), (begin, begin_goes) = ends[i], begins[j]
            joined = self.rank.get((end, begin), NEVER)
            # Of equal merges the one further left comes first.
            if joined < end_goes and joined <= begin_goes and joined < until:
                return False
            if end_goes == begin_goes == NEVER:
                return True
            if end_goes <= begin_goes:
                i += 1
            else:
                j += 1

    def is_whole(self, token: str) -> bool:
        """Whether the text of ``token`` is encoded as that token."""
        if token not in self.whole:
            parts = self.parts.get(token)
            self.whole[token] = parts is None or (
                all(map(self.is_whole, parts)) and self._stay_apart(*parts, until=self.rank[parts]))
        return self.whole[token]

    def look_back(self, tail: str) -> tuple[str, list[tuple[str, int]], list[tuple[str, int]]]:
        """Of a prefix that ends in ``tail``: the part of ``tail`` that later tokens can still take in, and the
        tokens with their lengths that may end it, first if the word goes on and then if it ends."""
        if (found := self.seen.get(tail)) is None:
            if len(self.seen) >= REMEMBERED:
                self.seen.clear()
            tails = [tail[i:] for i in range(len(tail))]
            ends = [[(t + end, len(t)) for t in tails if t + end in self.number and self.is_whole(t + end)] for end in ("", self.word_end)]
            found = self.seen[tail] = (next((t for t in tails if t in self.begun), ""), *ends)
        return found

    def last_token(self, tokens: list[tuple[str, int]], depth: int, lasts: list[str]) -> tuple[str, int]:
        """Which of ``tokens`` ends a prefix of ``depth`` characters, given the last tokens of all shorter ones."""
        for token, length in tokens:
            if length == depth:
                return token, length
            pair = (lasts[depth - length][0], token)
            if (apart := self.apart.get(pair)) is None:
                if len(self.apart) >= REMEMBERED:
                    self.apart.clear()
                apart = self.apart[pair] = self._stay_apart(*pair)
            if apart:
                return token, length
        raise ValueError("the vocabulary lacks a letter")

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each distinct word, written in the byte-level alphabet."""
        codes, trie = {}, {}
        for word in words:
            if len(word) > LONG_WORD:
                codes[word] = self._encode_long(word)
                continue
            node = trie
            for letter in word:
                below = node.get(letter)
                if below is None:
                    below = node[letter] = {}
                node = below
            node[""] = word
        lasts = [("", 0)] * (LONG_WORD + 1)  # of the prefixes on the way from the root to the node at hand
        waiting = [(letter, node, 1) for letter, node in trie.items() if letter]
        while waiting:
            tail, node, depth = waiting.pop()
            tail, inner, final = self.look_back(tail)
            if (word := node.pop("", None)) is not None:
                codes[word] = self._path(self.last_token(final, depth, lasts), depth, lasts)
            if node:
                lasts[depth] = self.last_token(inner, depth, lasts)
                for letter, below in node.items():
                    waiting.append((tail + letter, below, depth + 1))
        return codes

    def _encode_long(self, word: str) -> bytes:
        tail, lasts = "", [("", 0)]
        for depth, letter in enumerate(word, 1):
            tail, inner, final = self.look_back(tail + letter)
            lasts.append(self.last_token(inner if depth < len(word) else final, depth, lasts))
        return self._path(lasts[-1], len(word), lasts)

    def _path(self, last: tuple[str, int], depth: int, lasts: list[tuple[str, int]]) -> bytes:
        """The ids of a word of ``depth`` characters: its last token, then back from prefix to prefix."""
        ids = [self.number[last[0]]]
        while depth := depth - last[1]:
            last = lasts[depth]
            ids.append(self.number[last[0]])
        ids.reverse()
        return array("I", ids).tobytes()


class TrieEncoder(WordEncoder):
    """Encodes and decodes texts; each word that is new to it is encoded in a trie with the others of its batch."""

    def __init__(self, vocabulary: str):
        super().__init__(vocabulary)
        self.rules = MergeRules(vocabulary)
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        # The byte-level alphabet, read off the library by letters that hold every byte a plain word can have.
        self.letters = {chr(c): "".join(part for part, _ in split(chr(c))) for c in [*range(97, 123), *range(223, 256)]}
        self.text_of = {number: token for token, number in self.rules.number.items()}
        self.text_of |= {number: token.content for number, token in self.tokenizer.get_added_tokens_decoder().items()}

    def split(self, text: str) -> list[str]:
        """The words of a text in the byte-level alphabet."""
        lower = text.strip(" ").lower()
        if PLAIN_WORD.fullmatch(lower):
            return [lower if lower.isascii() else "".join(map(self.letters.__getitem__, lower))]
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))]

    def encode_words(self, words: list[str]) -> list[bytes]:
        parts = list(map(self.split, words))
        codes = self.rules.encode_words(list({part for some in parts for part in some}))
        return [b"".join(map(codes.__getitem__, some)) for some in parts]

    def ids(self, text: str) -> bytes:
        return self.encode_words([text])[0] if hasattr(self, "rules") else super().ids(text)  # the base class asks before the rules are read

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' text, word ends included, with a space between two tokens."""
        return " ".join(map(self.text_of.__getitem__, ids.tolist()))


@lru_cache(2)
def trie_encoder(vocabulary: str) -> TrieEncoder:
    """One encoder for all tasks that a worker process runs."""
    return TrieEncoder(vocabulary)


def encoded(text: Column | str, vocabulary_path: str) -> Column:
    """The ids of each text as little-endian unsigned 32-bit integers."""
    vocabulary = read_vocabulary(vocabulary_path)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([ids.tobytes() for ids in trie_encoder(vocabulary).encode_each(texts.tolist())], dtype=object)
    return encode(text)


def decoded(ids: Column | str, vocabulary_path: str) -> Column:
    """The text of each row's ids, as :func:`encoded` gives them; null for null."""
    vocabulary = read_vocabulary(vocabulary_path)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            encoder = trie_encoder(vocabulary)
            yield pd.Series([None if row is None else encoder.decode(np.frombuffer(row, "<u4")) for row in rows], dtype=object)
    return decode(ids)
