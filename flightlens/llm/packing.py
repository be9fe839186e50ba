"""Pack tokenized documents into sequences of fixed length with little padding.

Only the lengths decide where a document goes, and there are at most as many lengths as a sequence has tokens. So the
plan is made from a histogram: large lengths are sorted into groups of about equal size and rounded up to the group's
largest; configurations of the few rounded lengths fill sequences as tightly as possible; the actual documents take the
places of their group; short documents go into the tightest space left. Each document then looks up its place by its
length and its number among the documents of that length.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from flightlens.llm.components import stored

CAPACITY, END = 1024, 2
SMALL = 96  # lengths up to this fill what the configurations leave
GROUPS = 1024
TOKENIZER = "byte_bpe_50k.json"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoder(path: str) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE vocabulary in a tokenizer's JSON file.

    Its ``encode_ordinary`` takes the string of a special token for text, ``encode`` with ``allowed_special="all"`` for the
    token. Ids count up in the order of the merges, so they serve as merge ranks.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long, task int, nth long"


def _pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int) -> Iterator[pa.RecordBatch]:
    encode = partial(load_encoder(path).encode, allowed_special="all")
    task, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
    names = [c.split()[0] for c in PIECES.split(", ")]
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            ids = encode(text or "")
            ids.append(END)
            ids = np.array(ids, "<u4")
            start, end = 0, (len(ids) - 1) % capacity + 1
            while start < len(ids):
                rows.append((doc, len(rows) if start else 0, start, end - start, zlib.crc32(ids[start:end]), task, seen[end - start]))
                if start:
                    rows[-1] = (doc, rows[-2][1] + 1, *rows[-1][2:])
                seen[end - start] += 1
                start, end = end, end + capacity
        columns = list(zip(*rows, strict=True)) or [[]] * len(names)
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _fullest(first: int, sizes: list[int], left: Mapping[int, int], capacity: int) -> Counter:
    """A configuration with ``first`` that leaves the least space, from the sizes still needed; large sizes first."""
    room, reach, steps = capacity - first, 1, []
    for size in sizes:  # from large to small; bit n of reach says that n can be filled
        for _ in range(min(left[size] - (size == first), room // size)):
            grown = reach | (reach << size) & ((1 << room + 1) - 1)
            if grown == reach:
                break
            steps.append((size, reach))
            reach = grown
        if reach >> room & 1:
            break
    fill, chosen = reach.bit_length() - 1, Counter({first: 1})
    for size, before in reversed(steps):
        if not before >> fill & 1:
            chosen[size] += 1
            fill -= size
    return chosen


def plan(histogram: Mapping[int, int], capacity: int = CAPACITY, small: int = SMALL, groups: int = GROUPS) -> list[tuple[int, int, int, int, int]]:
    """(length, low, high, sequence, offset): the low-th to high-th document of a length start sequences' numbers there.

    Document number n of a length, low <= n < high, goes to sequence ``sequence + n - low`` at ``offset``.
    """
    large = sorted((n for n in histogram if n > small and histogram[n]), reverse=True)
    share = max(1, sum(histogram[n] for n in large) // groups)
    members: dict[int, list[list[int]]] = {}
    filled = share
    for n in large:
        if filled >= share:
            members[n], top, filled = [], n, 0
        members[top].append([n, 0, histogram[n]])
        filled += histogram[n]
    left = {top: sum(m[2] for m in group) for top, group in members.items()}

    # A bin class is [how many sequences, [(length, number of the first document), ...]], by the space left.
    space: dict[int, list[tuple[int, list[tuple[int, int]]]]] = defaultdict(list)
    while left:
        sizes = sorted(left, reverse=True)
        chosen = _fullest(sizes[0], sizes, left, capacity)
        times = min(left[size] // n for size, n in chosen.items())
        slots = [size for size, n in chosen.items() for _ in range(n)]
        for size, n in chosen.items():
            left[size] -= n * times
            if not left[size]:
                del left[size]
        while times:
            # The next documents of each group, as many as have one length in every slot.
            heads = []
            for size, n in Counter(slots).items():
                heads.append((members[size][0], n))
            count = min(times, *(m[2] // n for m, n in heads))
            items = []
            if count:
                for m, n in heads:
                    items += [(m[0], m[1] + k * count) for k in range(n)]
                    m[1], m[2] = m[1] + n * count, m[2] - n * count
            else:  # a group's next length has fewer documents than the slots need: one sequence with mixed lengths
                count = 1
                for size in slots:
                    m = next(m for m in members[size] if m[2])
                    items.append((m[0], m[1]))
                    m[1], m[2] = m[1] + 1, m[2] - 1
            for size in set(slots):
                members[size] = [m for m in members[size] if m[2]]
            space[capacity - sum(n for n, _ in items)].append((count, items))
            times -= count

    for n in sorted((n for n in histogram if 0 < n <= small), reverse=True):
        number, todo = 0, histogram[n]
        while todo:
            open_spaces = sorted(s for s in space if space[s])
            at = bisect_left(open_spaces, n)
            room = open_spaces[at] if at < len(open_spaces) else capacity
            count, items = space[room].pop() if at < len(open_spaces) else (-(-todo // (capacity // n)), [])
            each = min(room // n, todo)
            used = min(count, todo // each)
            if used < count:
                space[room] += [(count - used, [(m, first + used) for m, first in items])] if items or at < len(open_spaces) else []
            space[room - each * n].append((used, items + [(n, number + k * used) for k in range(each)]))
            number, todo = number + each * used, todo - each * used

    rows, sequence = [], 0
    for classes in space.values():
        for count, items in classes:
            offset = 0
            for n, first in items:
                rows.append((n, first, first + count, sequence, offset))
                offset += n
            sequence += count
    return rows


def pack(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of every document: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A document (integer doc_id, text) is its token ids and an end mark; a null text is only the end mark, and the string of
    a special token in a text is that token. Documents
    longer than ``capacity`` are cut into full pieces behind a first piece with the rest. Repeated rows are packed
    each. ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file on every machine. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = stored(texts.mapInArrow(lambda b: _pieces(b, tokenizer, capacity), PIECES), "pieces")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(W.partitionBy("length").orderBy("task").rowsBetween(W.unboundedPreceding, -1))
    firsts = counts.select("length", "task", F.coalesce(earlier, F.lit(0)).alias("before"))
    histogram = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("n")).collect()}  # at most ``capacity`` rows
    schema = "length int, low long, high long, sequence long, offset long"
    places = documents.sparkSession.createDataFrame(plan(histogram, capacity), schema)
    numbered = pieces.join(firsts, ["length", "task"]).withColumn("number", F.col("before") + F.col("nth"))
    placed = numbered.join(F.broadcast(places), "length").where("number >= low and number < high")
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
                         (F.col("sequence") + F.col("number") - F.col("low")).alias("sequence_id"), "offset")
