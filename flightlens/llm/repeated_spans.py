"""Remove long strings that the corpus has already had, byte for byte.

A string of 100 bytes that occurs twice is found by sorting suffixes. Sorting all of them would take several times the
corpus in disk space, so the work is done in three steps that give the same answer.

1. Sample suffixes. In every 100-byte string the 20-byte run with the least hash is its anchor. Equal strings have
   equal anchors, so anchors are sorted into groups through Spark's shuffle, whose sort goes to disk when it must.
   An anchor that is alone proves its strings unique, and one whose whole surroundings came earlier proves them repeated.
   At the edge of a passage that a large part of the corpus shares, one anchor has as many surroundings as there are
   documents. Strings at such anchors are told apart by a hash of their own instead, so no group gathers them all.
2. Sort the rest by induction. The suffixes at the remaining anchors are sorted by their bytes, with the lengths of
   common prefixes between neighbours. The order of the suffixes one byte further left follows from that order and the
   added byte alone, and so do their common prefixes; so it goes on through all strings that have the anchor. Strings
   with a common prefix of 100 bytes are equal, and all but the first are repeats.
3. Join the repeats of each document and cut them out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.components import stored
from flightlens.llm.text_batch import STEP, bytes_of, mixed, slices

LENGTH, GRAM = 100, 20
WIDTH = LENGTH - GRAM + 1  # runs in a string: an anchor is at most WIDTH - 1 bytes into it
GROUP_ROWS = 100_000
SAMPLE_SHARE, COMMON_ROWS, COMMON_ANCHORS = 100, 20, 10_000  # one text in SAMPLE_SHARE shows which anchors are common
ANCHORS = "anchor long, around long, doc_id long, place int, first int, last int, settled boolean"
EXCERPTS = "anchor long, doc_id long, place int, first int, last int, excerpt binary"
SPANS = "doc_id long, begin int, end int"


@lru_cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def run(factor: int) -> np.ndarray:
        steps = np.full(n, np.uint64(factor), dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return run(int(STEP)), run(pow(int(STEP), -1, 1 << 64))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * STEP)


def anchors(data: np.ndarray, bounds: np.ndarray, common: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """(anchor hash, hash of all bytes its strings cover, text number, place, first and last string) of each anchor.

    Places count from the start of ``data``; the strings that share an anchor start at ``first`` to ``last``. Where the
    anchor is in ``common``, each string is an anchor of its own, 100 bytes long.
    """
    n = len(data)
    empty = np.zeros(0, np.int64)
    if n < LENGTH:
        return (empty,) * 6
    size = 1 << n.bit_length()
    powers, inverse = _powers(size)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers[:n], out=sums[1:])
    runs = mixed((sums[GRAM:] - sums[:-GRAM]) * inverse[: n - GRAM + 1])
    low = np.uint64(size - 1)
    least = (runs & ~low) | np.arange(len(runs), dtype=np.uint64)
    done = 1
    while done < WIDTH:
        step = min(done, WIDTH - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)[: len(least)]
    starts = np.flatnonzero(bounds[text + 1] - np.arange(len(least)) >= LENGTH)
    if not len(starts):
        return (empty,) * 6
    place = (least[starts] & low).astype(np.int64)
    new = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (text[starts[1:]] != text[starts[:-1]])))
    first, last, place = starts[new], starts[np.append(new[1:], len(starts)) - 1], place[new]
    anchor = runs[place]
    split = np.isin(anchor.view(np.int64), common) if common is not None and len(common) else np.zeros(len(anchor), bool)
    if split.any():
        times = np.where(split, last - first + 1, 1)
        row = np.repeat(np.arange(len(anchor)), times)
        first = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
        anchor, split = anchor[row], split[row]
        last, place = np.where(split, first, last[row]), np.where(split, first, place[row])
    covered = (sums[last + LENGTH] - sums[first]) * inverse[first]
    around = mixed(covered + (place - first).astype(np.uint64) * STEP) + (last - first).astype(np.uint64)
    anchor = np.where(split, mixed(around + STEP), anchor)
    return anchor.view(np.int64), around.view(np.int64), text[first], place, first, last


def _later(order: np.ndarray, same: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which rows in ``order`` come after the first of their run; ``same`` says where a row continues the run before it.

    A repeated row of the first's document is at the same place and so not later.
    """
    head = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
    return (doc[order] != doc[head]) | (place[order] != place[head])


def _settle_early(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Mark anchors whose surroundings came earlier in the same batch, before anything is shuffled.

    Only the first of them has to meet the other batches' anchors. The others are repeats whatever those hold: adjoining
    ones become one row, and each gets a key of its own, so that a very common anchor does not fill one task.
    """
    anchor, around, doc, place, first, last = columns
    if not len(anchor):
        return [*columns, np.zeros(0, bool)]
    by_anchor = np.argsort(anchor)
    same = anchor[by_anchor[1:]] == anchor[by_anchor[:-1]]
    shared = by_anchor[np.append(same, False) | np.append(False, same)]
    order = shared[np.lexsort((place[shared], doc[shared], around[shared], anchor[shared]))]
    same = np.append(False, (anchor[order[1:]] == anchor[order[:-1]]) & (around[order[1:]] == around[order[:-1]]))[: len(order)]
    again = order[_later(order, same, doc, place)]
    again = again[np.lexsort((first[again], doc[again]))]
    fresh = np.ones(len(anchor), bool)
    fresh[again] = False
    begins = np.flatnonzero(np.append(len(again) > 0, (doc[again[1:]] != doc[again[:-1]]) | (first[again[1:]] > last[again[:-1]] + 1)))
    head, tail = again[begins], again[np.append(begins[1:], len(again)) - 1] if len(begins) else again
    own = mixed(doc[head].astype(np.uint64) * STEP + first[head].astype(np.uint64)).view(np.int64)
    merged = [own, around[head], doc[head], place[head], first[head], last[tail], np.ones(len(head), bool)]
    return [np.concatenate([c[fresh], m]) for c, m in zip([*columns, ~fresh], merged, strict=True)]


def _anchors(batches: Iterator[pa.RecordBatch], common: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in ANCHORS.split(", ")]
    for batch in batches:
        data, bounds = bytes_of(batch["text"])
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        parts = []
        for a, b in slices(bounds):
            part = bounds[a : b + 1] - bounds[a]
            anchor, around, text, place, first, last = anchors(data[bounds[a] : bounds[b]], part, common)
            base = part[text]
            parts.append([anchor, around, ids[a + text], *((x - base).astype(np.int32) for x in (place, first, last))])
        if parts:
            columns = _settle_early([np.concatenate(c) for c in zip(*parts, strict=True)])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of anchors in order: those that are not alone, ``settled`` if the same surroundings came earlier."""
    rest: list[pa.RecordBatch] = []

    def settle(table: pa.Table) -> pa.RecordBatch:
        anchor, around, doc, place = (table[c].to_numpy() for c in ("anchor", "around", "doc_id", "place"))
        order = np.lexsort((place, doc, around, anchor))
        same_anchor = anchor[order[1:]] == anchor[order[:-1]]
        same = np.append(False, same_anchor & (around[order[1:]] == around[order[:-1]]))
        again = _later(order, same, doc, place) | table["settled"].to_numpy()[order]
        groups = np.cumsum(np.append(True, ~same_anchor)) - 1
        kinds = np.bincount(groups, weights=~again)[groups]
        chosen = again | (kinds > 1)
        out = table.take(order[chosen]).drop_columns(["around", "settled"]).combine_chunks()
        return pa.RecordBatch.from_arrays([*(c.combine_chunks() for c in out.columns), pa.array(again[chosen])], [*out.column_names, "settled"])

    def repeated(table: pa.Table) -> pa.Table:
        anchor = table["anchor"].to_numpy()
        same = anchor[1:] == anchor[:-1]
        return table.filter(pa.array(np.append(same, False) | np.append(False, same) | table["settled"].to_numpy()))

    for batch in batches:
        if not batch.num_rows:
            continue
        rest.append(batch)
        if batch["anchor"][0] == batch["anchor"][-1] == rest[0]["anchor"][0]:
            continue
        table = pa.Table.from_batches(rest)
        anchor = table["anchor"].to_numpy()
        whole = int(np.flatnonzero(anchor != anchor[-1])[-1]) + 1
        rest = table.slice(whole).to_batches()
        if len(found := repeated(table.slice(0, whole))):
            yield settle(found)
    if rest and len(found := repeated(pa.Table.from_batches(rest))):
        yield settle(found)


def repeats_by_induction(excerpts: np.ndarray, nearest: np.ndarray, farthest: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Which strings came earlier: row i, column k for the string that starts k bytes before the i-th anchor.

    ``excerpts`` has WIDTH - 1 bytes before each anchor and LENGTH from it, in the order of the corpus. Only the strings
    from ``nearest`` to ``farthest`` bytes before an anchor belong to it. ``number`` counts the anchors; repeated rows of a
    document share theirs.
    """
    n = len(excerpts)
    found = np.zeros((n, WIDTH + 1), bool)
    right = np.ascontiguousarray(excerpts[:, WIDTH - 1 :])
    order = np.lexsort(right.view(">u4").astype(np.uint32).T[::-1])
    differ = right[order[1:]] != right[order[:-1]]
    common = np.zeros(n, np.uint8)  # the common prefix of each suffix and the one before it
    common[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), LENGTH)
    levels = max(1, n.bit_length())
    for k in range(WIDTH):
        own = (nearest[order] <= k) & (k <= farthest[order])
        classes = np.flatnonzero(common < LENGTH)
        earliest = np.minimum.reduceat(np.where(own, number[order], n), classes)
        earliest = np.repeat(earliest, np.diff(np.append(classes, n)))
        found[order, k] = own & (number[order] > earliest)
        if k == WIDTH - 1:
            break
        added = excerpts[order, WIDTH - 2 - k]
        moved = np.argsort(added, kind="stable")
        # The least common prefix between two suffixes is that of all neighbours between them.
        ranges = np.full((levels, n), 255, np.uint8)
        ranges[0] = common
        for j in range(1, levels):
            half = 1 << (j - 1)
            if 2 * half > n:
                break
            np.minimum(ranges[j - 1, : n - 2 * half + 1], ranges[j - 1, half : n - half + 1], out=ranges[j, : n - 2 * half + 1])
        low, high = moved[:-1] + 1, moved[1:]
        same = added[moved[1:]] == added[moved[:-1]]
        level = np.frexp(np.maximum(high - low + 1, 1))[1] - 1
        low, high = np.where(same, low, 0), np.where(same, high - (1 << level) + 1, 0)
        between = np.minimum(ranges[level, low], ranges[level, high])
        common = np.zeros(n, np.uint8)
        common[1:] = np.where(same, np.minimum(between, 254) + 1, 0)
        order = order[moved]
    return found


def _induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repeated spans among excerpts in the order of their anchors."""

    def spans(table: pa.Table) -> pa.RecordBatch:
        table = table.sort_by([("doc_id", "ascending"), ("place", "ascending")])
        doc, place, first, last = (table[c].to_numpy().astype(np.int64) for c in ("doc_id", "place", "first", "last"))
        excerpts = np.zeros((len(table), WIDTH - 1 + LENGTH), np.uint8)
        for row, text, before in zip(excerpts, table["excerpt"].to_pylist(), place - first, strict=True):
            row[WIDTH - 1 - before :][: len(text)] = np.frombuffer(text, np.uint8)
        number = np.cumsum(np.append(True, (doc[1:] != doc[:-1]) | (place[1:] != place[:-1]))) - 1
        found = repeats_by_induction(excerpts, place - last, place - first, number)
        edges = np.diff(np.pad(found, ((0, 0), (1, 0))).astype(np.int8), axis=1)
        row, near = np.nonzero(edges == 1)
        far = np.nonzero(edges == -1)[1] - 1
        return pa.RecordBatch.from_arrays([
            pa.array(doc[row]), pa.array((place[row] - far).astype(np.int32)), pa.array((place[row] - near + LENGTH).astype(np.int32))], ["doc_id", "begin", "end"])

    rest, rows = [], 0
    for batch in batches:
        rest, rows = [*rest, batch], rows + batch.num_rows
        if rows >= GROUP_ROWS:
            table = pa.Table.from_batches(rest)
            anchor = table["anchor"].to_numpy()
            others = np.flatnonzero(anchor != anchor[-1])
            if len(others):
                whole = int(others[-1]) + 1
                yield spans(table.slice(0, whole))
                rest, rows = table.slice(whole).to_batches(), len(table) - whole
    if rows:
        yield spans(pa.Table.from_batches(rest))


def _merged(spans: list[dict]) -> list[list[int]]:
    out: list[list[int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in spans):
        if out and begin <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([begin, end])
    return out


RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<begin:int,end:int>>"
SPAN_LIST = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in RESULT.split(", ")]
    for batch in batches:
        rows = []
        for doc, text, spans in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
            body, digest, at = (text or "").encode(), hashlib.sha256(), 0
            merged = _merged(spans or [])
            for begin, end in [*merged, [len(body), len(body)]]:
                digest.update(body[at:begin])
                at = end
            rows.append((doc, len(body), sum(e - b for b, e in merged), len(merged), digest.hexdigest(), [{"begin": b, "end": e} for b, e in merged]))
        columns = list(zip(*rows, strict=True)) or [[]] * len(names)
        types = [pa.int64()] * 4 + [pa.string(), SPAN_LIST]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in EXCERPTS.split(", ")]
    for batch in batches:
        rows = []
        for doc, text, places in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["open"].to_pylist(), strict=True):
            body = text.encode()
            rows += [(p["anchor"], doc, p["place"], p["first"], p["last"], body[p["first"] : p["last"] + LENGTH]) for p in places]
        columns = list(zip(*rows, strict=True)) or [[]] * len(names)
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def common_anchors(texts: DataFrame) -> np.ndarray:
    """The anchors with the most different surroundings in a sample of the texts, at most COMMON_ANCHORS.

    They only decide how strings are compared, never which count as repeats.
    """
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_SHARE)) == 0).mapInArrow(_anchors, ANCHORS)
    counts = sample.select("anchor", "around").distinct().groupBy("anchor").count().where(F.col("count") >= COMMON_ROWS)
    return np.array([r[0] for r in counts.orderBy(F.desc("count"), "anchor").limit(COMMON_ANCHORS).collect()], np.int64)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (integer doc_id, text): its bytes, those removed, and a digest of what is left.

    A byte goes if a 100-byte string over it also starts earlier, in a document with a smaller doc_id or before it in
    the same one. Strings never cross documents and are judged on the texts as given. ``spans`` lists the maximal runs
    of removed bytes. A null text is empty; texts under 100 bytes stay whole. Repeated rows are one document and get the same
    result. Rows without a doc_id have no place in the order, so they stay whole and count as nobody's earlier text. Other
    columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = texts.where("doc_id is not null")
    common = common_anchors(known)
    sampled = known.mapInArrow(lambda b: _anchors(b, common), ANCHORS).repartition("anchor").sortWithinPartitions("anchor")
    shared = stored(sampled.mapInArrow(_sort_out, "anchor long, doc_id long, place int, first int, last int, settled boolean"), "anchors")
    span = F.when(F.col("settled"), F.struct(F.col("first").alias("begin"), (F.col("last") + LENGTH).alias("end")))
    unsettled = F.when(~F.col("settled"), F.struct("anchor", "place", "first", "last"))
    by_doc = shared.groupBy("doc_id").agg(F.collect_list(span).alias("spans"), F.collect_list(unsettled).alias("open"))

    open_texts = stored(texts.join(by_doc.where(F.size("open") > 0).select("doc_id", "open"), "doc_id"), "open-texts")
    excerpts = open_texts.mapInArrow(_excerpts, EXCERPTS).repartition("anchor").sortWithinPartitions("anchor")
    induced = excerpts.mapInArrow(_induce, SPANS)
    settled = shared.where("settled").select("doc_id", F.col("first").alias("begin"), (F.col("last") + LENGTH).alias("end"))
    spans = settled.union(induced).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(_cut, RESULT)
