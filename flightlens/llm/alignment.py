"""Align the tokens of two tokenizers over the same texts, and count which of their tokens go together.

Both token rows spell the same bytes, so a byte place where a token of each ends cuts them into groups. The places are found
by galloping: each end of the shorter list is looked up in the longer one from a place known to lie before it, in steps that
double until they pass it, and then by halving. All texts of a block are aligned at once.

How many documents hold a pair of tokens linked is a count over the corpus. Each block keeps its own pairs once, with the
number of its documents that hold them; those numbers are added up over all blocks, and each block gets back the totals of
its own pairs. So neither texts nor links are moved, and no task needs the counts of the whole corpus.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.components import stored
from flightlens.llm.packing import load_encoder

BYTE_TOKENS, PIECE_TOKENS = "byte_bpe_50k.json", "piece_bpe_32k.model"
BLOCK_BYTES = 1 << 22
STRIDE = 64
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

COUNTED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"
# One row per block: lists with an entry for each text, the texts' links packed, and the block's own list of pairs.
BLOCKS = ("block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups array<string>, "
          "held array<long>, links binary, pairs array<long>, holders array<int>")


class Tokenizers:
    """Both tokenizers, with the bytes that each of their tokens stands for."""

    def __init__(self, a_path: str, b_path: str):
        self.a = load_encoder(a_path)
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        with open(a_path, encoding="utf-8") as file:
            size = max(json.load(file)["model"]["vocab"].values()) + 1
        self.a_bytes = [self.a.decode_single_token_bytes(i) if i < self.a.n_vocab else b"" for i in range(size)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.a_length, self.b_length = np.array([*map(len, self.a_bytes)]), np.array([*map(len, self.b_bytes)])
        # An id with the sign after it: "," within a group, "|" between its two sides, ";" between groups.
        self.written = [f"{i}{sign}" for sign in ",|" for i in range(size)] + [f"{i}{sign}" for sign in ",;" for i in range(len(pieces))]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a space and the text by both; none if either does not spell exactly that."""
        none = np.zeros(0, np.int32)
        if not text:
            return none, none
        a, b, body = self.a.encode_ordinary(" " + text), self.b.encode(text), b" " + text.encode()
        same = b"".join(map(self.a_bytes.__getitem__, a)) == body and b"".join(map(self.b_bytes.__getitem__, b)) == body
        return (np.array(a, np.int32), np.array(b, np.int32)) if same else (none, none)


@lru_cache(1)
def tokenizers(a_path: str, b_path: str) -> Tokenizers:
    return Tokenizers(a_path, b_path)


def common_places(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices, in both lists of rising numbers, of the numbers that both hold."""
    if len(one) > len(other):
        b, a = common_places(other, one)
        return a, b
    if not len(one):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Every STRIDE-th number is searched for in the whole list, the others gallop on from there.
    low = np.repeat(np.searchsorted(other, one[::STRIDE]), STRIDE)[: len(one)]
    step, last = 1, len(other) - 1
    ahead = np.flatnonzero(other[np.minimum(low, last)] < one)
    high = low.copy()
    while len(ahead):  # other[low] < number for all that are ahead
        high[ahead] = np.minimum(low[ahead] + step, len(other))
        passed = (high[ahead] > last) | (other[np.minimum(high[ahead], last)] >= one[ahead])
        ahead = ahead[~passed]
        low[ahead] = high[ahead]
        step *= 2
    open_ = np.flatnonzero(high - low > 1)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        below = other[middle] < one[open_]
        low[open_[below]], high[open_[~below]] = middle[below], middle[~below]
        open_ = open_[high[open_] - low[open_] > 1]
    found = np.flatnonzero(other[np.minimum(high, last)] == one)
    return found, high[found]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges (start, length) behind one another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _aligned(ids: list, encoded: list, block: int, both: Tokenizers, digest: bool) -> pa.RecordBatch:
    """The row of one block."""
    n_a, n_b = (np.array([len(row[side]) for row in encoded], np.int64) for side in (0, 1))
    a, b = (np.concatenate([row[side] for row in encoded]).astype(np.int64) for side in (0, 1))
    cut_a, cut_b = common_places(np.cumsum(both.a_length[a]), np.cumsum(both.b_length[b]))
    size_a, size_b = np.diff(cut_a + 1, prepend=0), np.diff(cut_b + 1, prepend=0)  # tokens of each group

    # Every text ends a group, so the groups of a text are those that end within its tokens.
    until = np.searchsorted(cut_a, np.cumsum(n_a) - 1, side="right")
    n_groups = np.diff(until, prepend=0)
    text_of_group = np.repeat(np.arange(len(ids)), n_groups)
    n_links = np.bincount(text_of_group, size_a * size_b, len(ids)).astype(np.int64)

    # Each token of A is linked with the whole range of B tokens in its group.
    partners = np.repeat(size_b, size_a)
    links = np.repeat(a, partners) << 32 | b[_ranges(np.repeat(cut_b + 1 - size_b, size_a), partners)]
    pairs, place = np.unique(links, return_inverse=True)
    del links
    place += np.repeat(text_of_group, size_a * size_b) * len(pairs)
    held, times = np.unique(place, return_counts=True)
    n_held = np.bincount(held // max(1, len(pairs)), minlength=len(ids))
    holders = np.bincount(held % max(1, len(pairs)), minlength=len(pairs))
    packed = zstandard.compress(np.concatenate([np.diff(held, prepend=0), times]).astype("<i4").tobytes(), 1)

    # Write the ids in the order A side, B side, group by group.
    half = len(both.a_bytes)
    order = np.zeros(len(a) + len(b), np.int32)
    order[np.arange(len(a)) + np.repeat(np.cumsum(size_b) - size_b, size_a)] = a
    order[np.arange(len(b)) + np.repeat(np.cumsum(size_a), size_b)] = b + 2 * half
    order[np.cumsum(size_a + size_b) - size_b - 1] += half
    order[np.cumsum(size_a + size_b) - 1] += len(both.b_bytes)
    groups = []
    for last, n in zip(np.cumsum(n_a + n_b), n_a + n_b, strict=True):
        text = "".join(map(both.written.__getitem__, order[last - n : last].tolist()))[:-1]
        groups.append(hashlib.sha256(text.encode()).hexdigest() if digest and text else text)

    row = [block, ids, n_a, n_b, n_groups, n_links, groups, n_held, packed, pairs, holders]
    longs = pa.list_(pa.int64())
    types = [pa.int64(), *[longs] * 5, pa.list_(pa.string()), longs, pa.binary(), longs, pa.list_(pa.int32())]
    names = [c.split()[0] for c in BLOCKS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types, strict=True)], names)


def _blocks(batches: Iterator[pa.RecordBatch], a_path: str, b_path: str, digest: bool) -> Iterator[pa.RecordBatch]:
    both, block = tokenizers(a_path, b_path), TaskContext.get().partitionId() << 32
    ids, encoded, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
            text = text.as_py()
            ids.append(doc.as_py())
            encoded.append(both.encode(text))
            size += len(text or "")
            if size >= BLOCK_BYTES:
                yield _aligned(ids, encoded, block, both, digest)
                ids, encoded, size, block = [], [], 0, block + 1
    if ids:
        yield _aligned(ids, encoded, block, both, digest)


def _counted(block: pa.Table, totals: pa.Table) -> pa.Table:
    """One block's texts with the totals of the pairs that they link."""
    place = totals["place"].to_numpy()
    count, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    count[place], best[place] = totals["count"].to_numpy(), totals["best"].to_numpy()
    block = block.combine_chunks()
    step, times = np.frombuffer(zstandard.decompress(block["links"][0].as_py()), "<i4").astype(np.int64).reshape(2, -1)
    held = np.cumsum(step)
    at = held % max(1, len(place))
    text = np.repeat(np.arange(len(block["held"][0])), block["held"][0].values.to_numpy())
    sums = []
    for table in (best, count):
        total = np.zeros(len(block["held"][0]), np.int64)
        np.add.at(total, text, table[at] * times)
        sums.append(pa.array(total))
    names = [c.split()[0] for c in COUNTED.split(", ")]
    return pa.table([*(block[name][0].values for name in names[:-2]), *sums], names)


def align(documents: DataFrame, a_path: str, b_path: str, digest: bool = False) -> DataFrame:
    """How the tokens of two tokenizers match in every document (integer doc_id, text).

    Columns: doc_id, the numbers of tokens ``n_a`` and ``n_b``, of groups and of links (pairs of tokens in one group);
    ``groups`` as ``a1,a2|b1;a3|b2``; ``n_best``, the links whose pair of ids is held by as many documents as any pair of
    that A id; ``count_sum``, the documents that hold each link's pair, added up over the links. With ``digest`` the groups
    are replaced by their SHA-256 where there are any; written out they take several times the room of the texts.

    ``a_path`` is a byte-level BPE tokenizer's JSON file and ``b_path`` a SentencePiece model, on every machine. A text that
    is null or empty, or that a tokenizer changes, has no tokens. Repeated rows count as documents of their own; rows
    without an id are aligned too. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = stored(texts.mapInArrow(lambda b: _blocks(b, a_path, b_path, digest), BLOCKS), "aligned")
    entries = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "entry"))
    entries = entries.select("block", "place", "entry.pairs", "entry.holders")
    counts = stored(entries.groupBy("pairs").agg(F.sum("holders").alias("count")), "pair-counts")
    a_id = F.shiftright("pairs", 32).alias("a")
    highest = counts.groupBy(a_id).agg(F.max("count").alias("highest"))  # a row for each token of one vocabulary at most
    counts = counts.withColumn("a", a_id).join(F.broadcast(highest), "a").selectExpr("pairs", "count", "int(count = highest) AS best")
    totals = entries.join(counts, "pairs").select(F.col("block").alias("owner"), "place", "count", "best")
    return blocks.drop("pairs", "holders").groupBy("block").cogroup(totals.groupBy("owner")).applyInArrow(_counted, COUNTED)
