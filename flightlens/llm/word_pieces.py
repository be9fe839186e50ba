"""Encode texts with a word-piece BPE vocabulary and decode them again, both in linear time.

The vocabulary is lower case and drops white space; the last piece of a word carries an end mark. Instead of merging pairs
one by one, the encoder lays down the longest token that starts at each place, found for all places at once by an
Aho-Corasick automaton. Two neighbours may stand together only if merging would have left the border between them, which a
table of pairs remembers; otherwise the encoder takes a shorter token or steps back. A row of tokens whose neighbours all
fit is exactly what merging gives, and no place is given up twice.
"""

from __future__ import annotations

import json
import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKENIZER = "word_bpe_49k.json"
WORD_END, END_MARK = "</w>", "\n"  # no token holds a newline
# Stretches of these letters and signs are split here, faster than by the vocabulary's own rules and alike.
COMMON = re.compile("[!-~À-ÖØ-öø-ÿ]+")
COMMON_WORD = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zà-öø-ÿß]+|[0-9]|[^0-9a-zà-öø-ÿß]+")
CACHED, CACHED_LENGTH = 300_000, 64
PART_ROWS = 500
SLICE_TOKENS = 1 << 20
NEVER = sys.maxsize


class PairTable(dict):
    """Whether two tokens may be neighbours, worked out when first asked."""

    def __init__(self, merges: dict[tuple[int, int], int]):
        super().__init__()
        self.merges = merges
        self.parts = {made: pair for pair, made in merges.items()}  # ids count up in the order of the merges

    def apart(self, a: int, b: int, before: int = NEVER) -> bool:
        """Whether no merge older than ``before`` joins the end of token ``a`` with the start of token ``b``.

        Takes the merges that made both tokens back, the youngest first, and looks at the pair at the border each time.
        """
        while self.merges.get((a, b), NEVER) >= before:
            if a > b and a in self.parts:
                before, a = min(before, a), self.parts[a][1]
            elif b in self.parts:  # of two equal merges the left one comes first
                before, b = min(before, b + 1), self.parts[b][0]
            else:
                return True
        return False

    def __missing__(self, pair: tuple[int, int]) -> bool:
        self[pair] = fits = self.apart(*pair)
        return fits


class Encoder:
    """Turns text into token ids, each a little-endian unsigned 32-bit number."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        rules = Tokenizer.from_file(path)
        self.lowered, self.words = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.letters = str.maketrans({c: self.words(c)[0][0] for c in map(chr, range(0xDF, 0x100))})
        self.fits = PairTable({(vocabulary[a], vocabulary[b]): vocabulary[a + b] for a, b in merges})
        ids = {}
        for token, i in sorted(vocabulary.items(), key=lambda item: item[1]):
            if token not in self.special and (i not in self.fits.parts or self.fits.apart(*self.fits.parts[i], i)):
                ids[token.removesuffix(WORD_END) + END_MARK * token.endswith(WORD_END)] = i
        self.length = {i: len(token) for token, i in ids.items()}
        self.shorter = {i: next((ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ids), None) for token, i in ids.items()}
        self.backwards = ahocorasick.Automaton()
        for token, i in ids.items():
            self.backwards.add_word(token[::-1], i)
        self.backwards.make_automaton()
        self.known_word = lru_cache(CACHED)(self.word)
        self.known_stretch = lru_cache(CACHED)(self.stretch)

    def word(self, word: str) -> bytes:
        """Ids of one word in the vocabulary's byte letters."""
        word += END_MARK
        n, length, shorter, fits = len(word), self.length, self.shorter, self.fits
        # By distance from the word's end; the automaton names the longest of several tokens first, so it is entered last.
        longest = dict(reversed(list(self.backwards.iter(word[::-1]))))
        out: list[int] = []
        at, dead, token = 0, set(), longest[n - 1]
        while at < n:
            while token is not None and (at + length[token] in dead or out and not fits[out[-1], token]):
                token = shorter[token]
            if token is None:
                dead.add(at)
                token = out.pop()
                at -= length[token]
            else:
                out.append(token)
                at += length[token]
                token = longest.get(n - 1 - at)
        return array("I", out).tobytes()

    def stretch(self, text: str) -> bytes:
        """Ids of text without a space; no rule of the vocabulary looks past one."""
        if COMMON.fullmatch(text):
            words = [w.translate(self.letters) for w in COMMON_WORD.findall(text.lower())]
        else:
            words = [w for w, _ in self.words(self.lowered(text))]
        return b"".join([self.known_word(w) if len(w) <= CACHED_LENGTH else self.word(w) for w in words])

    def plain(self, text: str) -> bytes:
        stretches = text.replace("\n", " ").split(" ")
        return b"".join([self.known_stretch(s) if len(s) <= CACHED_LENGTH else self.stretch(s) for s in stretches])

    def encode(self, text: str) -> bytes:
        """Ids of a whole text; the string of a special token is that token."""
        if not any(token in text for token in self.special):
            return self.plain(text)
        parts = re.split("(" + "|".join(map(re.escape, self.special)) + ")", text)
        return b"".join([array("I", [self.special[p]]).tobytes() if p in self.special else self.plain(p) for p in parts])


@lru_cache(1)
def encoder(path: str) -> Encoder:
    return Encoder(path)


@lru_cache(1)
def offset_table(path: str) -> tuple[np.ndarray, np.ndarray]:
    """All tokens behind one another, each followed by a space, and the place where each id's token starts."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    tokens = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    names = {i: f"{token} ".encode() for token, i in tokens.items()}
    table = [names.get(i, b"") for i in range(max(names) + 1)]
    return np.frombuffer(b"".join(table), np.uint8), np.cumsum([0, *map(len, table)])


def decode_ids(ids: np.ndarray, path: str) -> bytes:
    """The UTF-8 text of token ids: their tokens with a space between."""
    letters, starts = offset_table(path)
    out = []
    for first in range(0, len(ids), SLICE_TOKENS):
        some = ids[first : first + SLICE_TOKENS]
        lengths = starts[some + 1] - starts[some]
        ends = np.cumsum(lengths)
        out.append(letters[np.arange(ends[-1]) + np.repeat(starts[some] - ends + lengths, lengths)].tobytes())
    return b"".join(out)[:-1]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of few rows, so that only a little of the output is in memory."""
    for batch in batches:
        for first in range(0, len(batch), PART_ROWS):
            yield batch.slice(first, PART_ROWS)


def _encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encode = encoder(path).encode
    for part in _parts(batches):
        ids = [encode(text) if text else b"" for text in part["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for part in _parts(batches):
        texts = [decode_ids(np.frombuffer(ids or b"", "<u4").astype(np.int64), path) for ids in part["ids"].to_pylist()]
        yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "ids", "text"])


def encode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """One row per document (integer doc_id, text): doc_id and ids, the token ids as little-endian unsigned 32-bit numbers.

    A null, empty or blank text has no ids. Repeated rows and rows without an id are encoded each; other columns are
    ignored. ``tokenizer`` is the path of the vocabulary's JSON file on every machine.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(lambda batches: _encoded(batches, tokenizer), "doc_id long, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``text`` to rows of (doc_id, ids): the tokens with a space between, word ends and special tokens included."""
    return encoded.select("doc_id", "ids").mapInArrow(lambda batches: _decoded(batches, tokenizer), "doc_id long, ids binary, text string")
