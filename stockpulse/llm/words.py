"""Words and subword ids of many texts at once, as flat numpy arrays.

A corpus repeats most of its words, so each step splits its texts in Arrow, looks at every distinct
word once and spreads the outcome over all places where the word stands.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Distinct words whose ids a Python worker remembers before it starts afresh.
REMEMBERED = 1_000_000


@dataclass
class Words:
    """``codes[bounds[i]:bounds[i + 1]]`` are the words of text i, as places in ``distinct``."""

    bounds: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, equal in all processes."""
        return pd.util.hash_array(self.distinct.to_numpy(zero_copy_only=False), categorize=False).view(np.int64)


def split_words(column: pa.Array, keep_case: str | None = None) -> Words:
    """Words between ASCII white space, with A-Z in lower case; a null text has none.

    Texts that contain ``keep_case`` keep their capitals.
    """
    column = column.fill_null("")
    lower = pc.ascii_lower(column)
    if keep_case is not None:
        lower = pc.if_else(pc.match_substring(column, keep_case), column, lower)
    lists = pc.ascii_split_whitespace(lower)
    coded = lists.flatten().dictionary_encode()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    codes, distinct = coded.indices.to_numpy(), coded.dictionary
    empty = pc.index(distinct, pa.scalar("", distinct.type)).as_py()
    if empty >= 0:  # before, between or after white space
        full = codes != empty
        offsets = np.concatenate([[0], np.cumsum(full)])[offsets]
        codes = codes[full]
    return Words(offsets, codes, distinct)


def spread(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, flat: np.ndarray) -> np.ndarray:
    """The pieces ``flat[starts[c]:starts[c] + lengths[c]]`` for every c of ``codes``, end to end."""
    n = lengths[codes]
    ends = np.cumsum(n, dtype=np.int64)
    if not len(ends) or not ends[-1]:
        return flat[:0]
    return flat[np.repeat(starts[codes] - (ends - n), n) + np.arange(ends[-1])]


class WordBpe:
    """Ids of whole texts under a word-level BPE, which encodes each word by itself.

    ``vocabulary`` is the tokenizer's JSON text. Words of plain letters, with or without closing
    punctuation, go straight to the tokenizer's BPE model in the form its normalizer gives them;
    all others pass through the whole tokenizer.
    """

    PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([!#$%&()*+,./:;<=>?@^_`{|}~-]*)")

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        rest = [b for b in range(256) if b not in set(shown)]
        self.letters = {b: b for b in shown} | {b: 256 + i for i, b in enumerate(rest)}

    def part(self, piece: str) -> bytes:
        """Ids of one run of letters or of punctuation, as bytes of unsigned 32-bit integers."""
        ids = self.parts.get(piece)
        if ids is None:
            shown = piece.encode().decode("latin-1").translate(self.letters)
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(shown)], dtype="<u4").tobytes()
            self.parts[piece] = ids
        return ids

    def word(self, word: str) -> bytes:
        plain = self.PLAIN.fullmatch(word)
        if plain:
            return self.part(plain[1]) + self.part(plain[2])
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def ids_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(lengths, ids): how many ids each word has, and all of them end to end."""
        if len(self.known) + len(self.parts) > REMEMBERED:
            self.known, self.parts = {}, {"": b""}
        known, found = self.known, []
        for word in words:
            ids = known.get(word)
            if ids is None:
                ids = known[word] = self.word(word)
            found.append(ids)
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        return lengths, np.frombuffer(b"".join(found), dtype="<u4")

    def encode(self, column: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """(bounds, ids): text i has ``ids[bounds[i]:bounds[i + 1]]``, of which ``end`` is the last."""
        # In lower case, ``<|ENDOFTEXT|>`` would turn into the mark of a text's end.
        words = split_words(column, keep_case="<|")
        lengths, flat = self.ids_of(words.distinct.to_pylist())
        # The end id follows each text's words as if it were one more word.
        lengths, flat = np.append(lengths, 1), np.append(flat, np.uint32(end))
        codes = np.insert(words.codes, words.bounds[1:], len(lengths) - 1)
        ids = spread(codes, np.cumsum(lengths) - lengths, lengths, flat)
        before = np.concatenate([[0], np.cumsum(lengths[codes])])
        return before[words.bounds + np.arange(len(words.bounds))], ids


_encoders: dict[int, WordBpe] = {}


def word_bpe(vocabulary: str) -> WordBpe:
    """This worker's encoder for ``vocabulary``: later tasks go on with the words it remembers."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders[key] = WordBpe(vocabulary)
    return _encoders[key]


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The JSON text of tokenizer file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
