"""Token ids of whole texts by a ``tokenizers`` vocabulary file, with each
distinct word of a batch encoded once.

Both supported kinds of vocabulary start a new token at a space between two
words, so a text's ids are those of its words in a row. Words repeat, and
copying known ids is far cheaper than encoding them again."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from genowatch.llm.common import release_memory

REMEMBERED_WORDS = 500_000
BATCH_CHARACTERS = 2_000_000
WORDS_IN_A_ROW = 100
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
ONE_SPACE_IN_FRONT = re.compile(r" [^ ]*\S")
# Two private characters: the start of a text, and a space at which it isn't cut.
START, KEPT_SPACE = "", ""
STOPS_AFTER_LETTER = re.compile(r"(?<=[a-zA-ZÀ-ÖØ-öø-ÿ])([!-&(-/:-@\[-`{-~]+)(?= )")  # the apostrophe may stand for a letter
SPACE_BESIDE_SPACE = re.compile(r" (?=\s)|(?<=\s) ")


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file, read where the job is planned; tasks get it with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(2)
def word_encoder(vocabulary: str) -> WordEncoder:
    """One encoder for all tasks that a worker process runs."""
    return WordEncoder(vocabulary)


def for_letters(vocabulary: str) -> Tokenizer:
    """A tokenizer for words of :data:`LETTERS` with single spaces between them. Patterns for white space and for where words end
    make no difference to these, but take much of the time."""
    rules = json.loads(vocabulary)
    normalizers, splitters = ((rules[part] or {}).get(steps, []) for part, steps in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers")))
    if {r["type"] for r in normalizers} <= {"NFC", "Replace", "Lowercase"} and [r["type"] for r in splitters] == ["Split", "ByteLevel"]:
        rules["normalizer"] = {"type": "Sequence", "normalizers": [r for r in normalizers if r["type"] == "Lowercase"]}
        rules["pre_tokenizer"]["pretokenizers"][0] = {"type": "WhitespaceSplit"}
    tokenizer = Tokenizer.from_str(json.dumps(rules))
    tokenizer.encode_special_tokens = True
    return tokenizer


class WordEncoder:
    """Encodes texts without special tokens; their strings count as ordinary text."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        # White space belongs to the tokens of a byte-level vocabulary and to none of one with word ends.
        self.drops_space = self.ids(" a") == self.ids("a")
        self.drops_case = self.ids("A") == self.ids("a")
        self.known: dict[str, bytes] = {}
        self.of_letters = for_letters(vocabulary) if self.drops_space else self.tokenizer
        suffix = json.loads(vocabulary)["model"].get("end_of_word_suffix")
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self.starts_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.starts_word[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("Ġ")]] = True  # a space in a byte-level vocabulary

    def ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word by itself."""
        # Words of letters have one token each with a word end; in a byte-level vocabulary, words have one with the space before them.
        # So many can be encoded in a row and told apart again.
        out: list[bytes] = [b""] * len(words)
        whole, between = (LETTERS, " ") if self.drops_space else (ONE_SPACE_IN_FRONT, "")
        plain = [i for i, word in enumerate(words) if whole.fullmatch(word)]
        rows = [between.join([words[i] for i in plain[k:k + WORDS_IN_A_ROW]]) for k in range(0, len(plain), WORDS_IN_A_ROW)]
        codes = self.of_letters.encode_batch_fast(rows, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(code.ids for code in codes), "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1 if self.drops_space else np.append(np.flatnonzero(self.starts_word[ids]), len(ids))[1:]
        ends = ends * 4
        joined, start = ids.tobytes(), 0
        for i, end in zip(plain, ends.tolist(), strict=True):
            out[i], start = joined[start:end], end
        others = sorted(set(range(len(words))).difference(plain))
        for i, code in zip(others, self.tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False)):
            out[i] = array("I", code.ids).tobytes()
        return out

    def marked(self, text: str) -> str:
        """The text with a mark at its start, and spaces only where a cut is safe."""
        if self.drops_space:
            # Ways to write a word that make no difference to its ids, so that fewer distinct ones are left.
            text = text.encode().lower().decode() if self.drops_case else text  # ASCII only, as its other rules stay the vocabulary's
            return STOPS_AFTER_LETTER.sub(r" \1", text.replace("\n", " "))
        return START + (SPACE_BESIDE_SPACE.sub(KEPT_SPACE, text) if SPACE_BESIDE_SPACE.search(text) else text)

    def plain(self, word: str) -> str:
        """What a marked word stands for in the text."""
        if not self.drops_space:
            word = word[1:] if word[:1] == START else " " + word
        return word.replace(KEPT_SPACE, " ")

    def coded(self, words: list[str]) -> list[bytes]:
        known = self.known
        out = list(map(known.get, words))
        if new := [i for i, code in enumerate(out) if code is None]:
            for i, code in zip(new, self.encode_words([words[i] if self.drops_space else self.plain(words[i]) for i in new])):
                out[i] = code
                if len(known) < REMEMBERED_WORDS:  # frequent words come early, so the first ones are worth keeping
                    known[words[i]] = code
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin and the last one's end."""
        words = pc.split_pattern(pa.array(map(self.marked, texts), pa.large_string()), " ")
        ends, distinct = words.offsets.to_numpy(), words.flatten().dictionary_encode()
        codes = self.coded(distinct.dictionary.to_pylist())
        n_ids = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        which = distinct.indices.to_numpy()
        each = n_ids[which]
        upto = np.concatenate([[0], np.cumsum(each)])
        shift = (np.cumsum(n_ids) - n_ids)[which] - upto[:-1]
        return np.frombuffer(b"".join(codes), "<u4")[np.repeat(shift, each) + np.arange(upto[-1])], upto[ends]

    def encode_each(self, texts: list[str | None], end: int | None = None) -> Iterator[np.ndarray]:
        """Each text's ids and then ``end``, if given, as little-endian unsigned 32-bit integers; a null text is empty."""
        def flush(batch: list[str]) -> Iterator[np.ndarray]:
            private = [START in t or KEPT_SPACE in t for t in batch]
            ids, at = self.encode(["" if p else t for t, p in zip(batch, private)])
            for i, text in enumerate(batch):
                own = np.frombuffer(self.ids(text), "<u4") if private[i] else ids[at[i]:at[i + 1]]
                yield own if end is None else np.append(own, np.uint32(end))

        batch, size = [], 0
        for text in texts:
            batch.append(text or "")
            size += len(batch[-1])
            if size > BATCH_CHARACTERS:
                yield from flush(batch)
                batch, size = [], 0
        if batch:
            yield from flush(batch)
        release_memory()
