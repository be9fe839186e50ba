"""Phrases of two and three words that occur far more often than their parts suggest, by prefix-free parsing.

The corpus is read once into blocks of word numbers. Words that are too rare for any phrase are blanked, for a phrase is never
more frequent than its words. The numbers are then cut into chunks wherever a window of two words has a certain hash, so
equal passages give equal chunks whatever stands before them. Neighbouring chunks overlap by that window. Every distinct
chunk is kept once, in a dictionary with its number of occurrences; phrases are counted inside the dictionary's chunks and
weighted with that number. A phrase that starts in an overlap belongs to the later chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm.components import stored
from flightlens.llm.text_batch import STEP, bytes_of, mixed

LEAST, TOP = 10, 2000
OVERLAP = 2
CHUNK_WORDS = 64
SLICE_BYTES = 1 << 22
COUNTED_WORDS = 1 << 21

WORD, SPACE, BREAK = 0, 1, 2
KINDS = np.full(256, WORD, np.uint8)
KINDS[[*b" \t"]] = SPACE
KINDS[[*b".,;:!?\n\v\f\r"]] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BLOCKS = "block long, numbers binary, langs array<string>, words array<string>, counts array<int>"


def _slices(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of about SLICE_BYTES that end where a text or one of its pieces ends."""
    ends = np.union1d(np.flatnonzero(KINDS[data] == BREAK) + 1, bounds[1:])
    first = 0
    while first < len(data):
        last = int(ends[min(np.searchsorted(ends, first + SLICE_BYTES), len(ends) - 1)])
        yield first, last
        first = last


def _numbered(data: np.ndarray, text_starts: np.ndarray, langs: np.ndarray, names: list[str], block: int) -> pa.RecordBatch | None:
    """The stretch as numbers into its own list of (lang, word), from 1; 0 stands between pieces."""
    kinds = KINDS[data]
    inside = kinds == WORD
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[text_starts] = inside[text_starts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return None
    edges = np.append((np.cumsum(inside) - 1)[starts], np.count_nonzero(inside))
    letters = pa.py_buffer(LOWER[data[inside]].tobytes())
    spelled = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(edges.astype(np.int64).tobytes()), letters).dictionary_encode()
    text = np.searchsorted(text_starts, starts, side="right") - 1
    piece = np.cumsum(kinds == BREAK)[starts] + text
    keys, place, counts = np.unique(langs[text] * len(spelled.dictionary) + spelled.indices.to_numpy(), return_inverse=True, return_counts=True)
    order = np.argsort(-counts)
    rank = np.empty_like(order)
    rank[order] = np.arange(1, len(order) + 1)
    numbers = np.zeros(len(starts) + int(np.count_nonzero(np.diff(piece))) + 1, "<i4")
    numbers[np.arange(len(starts)) + np.cumsum(np.diff(piece, prepend=piece[0]) != 0)] = rank[place]
    lang, word = np.divmod(keys[order], len(spelled.dictionary))
    row = [block, numbers.tobytes(), [names[i] for i in lang], spelled.dictionary.take(pa.array(word)).cast(pa.string()), counts[order].astype(np.int32)]
    types = [pa.int64(), pa.binary(), pa.list_(pa.string()), pa.list_(pa.string()), pa.list_(pa.int32())]
    return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types, strict=True)], [c.split()[0] for c in BLOCKS.split(", ")])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        data, bounds = bytes_of(batch["text"])
        langs = batch["lang"].dictionary_encode()
        codes, names = langs.indices.to_numpy().astype(np.int64), langs.dictionary.to_pylist()
        for first, last in _slices(data, bounds):
            # Texts that start in the stretch, behind the one that it begins in; empty texts start where the next one does.
            begin, end = int(np.searchsorted(bounds, first, side="right")) - 1, int(np.searchsorted(bounds, last))
            row = _numbered(data[first:last], *_starts(bounds[begin:end] - first, codes[begin:end]), names, block)
            if row:
                yield row
                block += 1


def _starts(starts: np.ndarray, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts of the texts that are not empty, and their languages."""
    starts = np.maximum(starts, 0)
    filled = np.append(np.diff(starts) > 0, True)
    return starts[filled], langs[filled]


def _chunks(blocks: pa.Table, frequent: pa.Table) -> pa.Table:
    """The chunks of one block, as runs of the corpus-wide word ids; rare words are 0, like breaks."""
    local = np.frombuffer(blocks["numbers"][0].as_buffer(), "<i4")
    ids = np.zeros(int(local.max()) + 1, np.uint32)
    ids[frequent["place"].to_numpy() + 1] = frequent["id"].to_numpy()
    run = ids[local]
    run = run[(run != 0) | (np.append(1, run[:-1]) != 0)]  # one 0 tells as much as many
    run = np.append(run, np.zeros(OVERLAP, np.uint32))
    cuts = np.flatnonzero(mixed(run[:-1] * STEP + run[1:]) % np.uint64(CHUNK_WORDS) == 0)
    firsts = np.union1d([0], cuts[cuts < len(run) - OVERLAP])
    lengths = np.append(firsts[1:] + OVERLAP, len(run)) - firsts
    ends = np.cumsum(lengths)
    words = run[np.arange(ends[-1]) + np.repeat(firsts - ends + lengths, lengths)].astype("<u4")
    offsets = pa.py_buffer((np.append(0, ends) * 4).astype(np.int32).tobytes())
    return pa.table({"chunk": pa.BinaryArray.from_buffers(pa.binary(), len(firsts), [None, offsets, pa.py_buffer(words.tobytes())])})


def _weighted(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the place of each given key among them, and the sums of their weights."""
    found, place = np.unique(keys, return_inverse=True)
    sums = np.zeros(len(found), np.int64)
    np.add.at(sums, place, weights)
    return found, place, sums


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted counts of the phrases inside chunks: ``pair`` holds two word ids, ``third`` one more or 0."""

    def counted(runs: list[np.ndarray], weights: list[np.ndarray]) -> pa.RecordBatch:
        run, weight = np.concatenate(runs), np.concatenate(weights)  # overlaps weigh nothing
        at = np.flatnonzero((weight[:-OVERLAP] > 0) & (run[:-OVERLAP] != 0) & (run[1:-1] != 0))
        pairs, place, twos = _weighted(run[at] << 32 | run[at + 1], weight[at])
        longer = run[at + 2] != 0
        keys, _, threes = _weighted(place[longer] << 32 | run[at[longer] + 2], weight[at[longer]])
        columns = [np.append(pairs, pairs[keys >> 32]), np.append(np.zeros(len(pairs), np.int64), keys & 0xFFFFFFFF).astype(np.int32), np.append(twos, threes)]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["pair", "third", "n"])

    runs, weights, size = [], [], 0
    for batch in batches:
        chunks = batch["chunk"].cast(pa.large_binary())
        offsets = np.frombuffer(chunks.buffers()[1], np.int64)[chunks.offset : chunks.offset + len(chunks) + 1] // 4
        if not len(chunks):
            continue
        runs.append(np.frombuffer(chunks.buffers()[2], "<u4")[offsets[0] : offsets[-1]].astype(np.int64))
        weight = np.repeat(batch["n"].to_numpy(), np.diff(offsets))
        for i in range(1, OVERLAP + 1):
            weight[offsets[1:] - offsets[0] - i] = 0
        weights.append(weight)
        size += len(weight)
        if size >= COUNTED_WORDS:
            yield counted(runs, weights)
            runs, weights, size = [], [], 0
    if runs:
        yield counted(runs, weights)


def _numbered_words(words: DataFrame) -> DataFrame:
    """Give the rows ids from 1 without a gap."""
    rows = stored(words.withColumn("at", F.monotonically_increasing_id()), "frequent-words")
    task = F.shiftright("at", 33).alias("task")
    sizes = rows.groupBy(task).agg(F.count("*").alias("size"))
    earlier = sizes.select("task", (F.sum("size").over(Window.orderBy("task")) - F.col("size")).alias("earlier"))  # a row for each task
    return rows.withColumn("task", task).join(F.broadcast(earlier), "task").selectExpr(
        "lang", "word", "f", "int(earlier + (at & 8589934591) + 1) AS id")  # fails beyond 2**31 frequent words


def _score(left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)) in whole numbers of up to 38 digits."""
    wide = lambda c: c.cast("decimal(18,0)")
    product = wide(F.col("a")) * wide(F.col("a")) * F.lit(1_000_000).cast("decimal(7,0)")
    return F.call_function("div", product.cast("decimal(38,0)"), (wide(left) * wide(right)).cast("decimal(38,0)"))


def phrases(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """Every phrase of two or three words with ``least`` occurrences or more, within its language.

    Columns: lang, words (array), a (occurrences), l and r (occurrences of its two parts at the cut with the lowest score),
    n (all words of the language), score, and ``covered``, the most occurrences of a longer phrase around it, or null.

    ``documents`` has (text, lang); a null language is ``und``, a null text has no words. Phrases do not cross the signs
    ``.,;:!?`` or line ends; A-Z count as a-z. Repeated rows count each. Other columns are ignored. One piece of text
    between two such signs has to fit in a task's memory, whole texts have not.
    """
    texts = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    blocks = stored(texts.mapInArrow(_blocks, BLOCKS), "numbered-texts")
    entries = blocks.select("block", F.posexplode(F.arrays_zip("langs", "words", "counts")).alias("place", "entry"))
    entries = entries.select("block", "place", F.col("entry.langs").alias("lang"), F.col("entry.words").alias("word"), F.col("entry.counts").alias("count"))
    totals = stored(entries.groupBy("lang", "word").agg(F.sum("count").alias("f")), "word-counts")
    words = stored(_numbered_words(totals.where(F.col("f") >= least)), "word-ids")
    frequent = entries.join(words, ["lang", "word"]).select(F.col("block").alias("owner"), "place", "id")
    chunks = blocks.select("block", "numbers").groupBy("block").cogroup(frequent.groupBy("owner")).applyInArrow(_chunks, "chunk binary")
    dictionary = stored(chunks.groupBy("chunk").agg(F.count("*").alias("n")), "chunk-dictionary")
    counts = dictionary.mapInArrow(_phrases, "pair long, third int, n long").groupBy("pair", "third").agg(F.sum("n").alias("a"))
    found = stored(counts.where(F.col("a") >= least), "phrase-counts")

    pairs = found.where("third = 0").select("pair", "a")
    triples = found.where("third > 0").withColumn("rest", F.shiftleft(F.col("pair").bitwiseAND(0xFFFFFFFF), 32).bitwiseOR(F.col("third").cast("long")))
    around = triples.select("a", F.explode(F.array("pair", "rest")).alias("pair")).groupBy("pair").agg(F.max("a").alias("covered"))
    part = lambda name: pairs.select(F.col("pair").alias(name), F.col("a").alias(f"f_{name}"))
    twos = pairs.join(around, "pair", "left").select("pair", F.lit(0).alias("third"), "a", "covered", F.lit(None).cast("long").alias("f_two"), F.lit(None).cast("long").alias("f_rest"))
    threes = triples.join(part("two"), F.col("pair") == F.col("two")).join(part("rest"), "rest").select(
        "pair", "third", "a", F.lit(None).cast("long").alias("covered"), "f_two", "f_rest")

    rows = twos.union(threes).withColumn("first", F.shiftright("pair", 32).cast("int")).withColumn("second", F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int"))
    spelled = lambda name, *more: words.select(F.col("id").alias(name), F.col("word").alias(f"{name}_word"), F.col("f").alias(f"f_{name}"), *more)
    rows = rows.join(spelled("first", "lang"), "first").join(spelled("second"), "second").join(spelled("third"), "third", "left")
    n = totals.groupBy("lang").agg(F.sum("f").alias("n"))
    rows = rows.join(n, "lang").withColumn("early", _score(F.col("f_first"), F.coalesce("f_rest", "f_second")))
    late = _score(F.col("f_two"), F.col("f_third"))
    rows = rows.withColumn("late", late).withColumn("is_late", F.coalesce(F.col("late") < F.col("early"), F.lit(False)))
    return rows.select(
        "lang", F.array_compact(F.array("first_word", "second_word", "third_word")).alias("words"), "a",
        F.when(F.col("is_late"), F.col("f_two")).otherwise(F.col("f_first")).alias("l"),
        F.when(F.col("is_late"), F.col("f_third")).otherwise(F.coalesce("f_rest", "f_second")).alias("r"),
        "n", F.when(F.col("is_late"), F.col("late")).otherwise(F.col("early")).alias("score"), "covered",
    )


def collocations(documents: DataFrame, top: int = TOP, least: int = LEAST) -> DataFrame:
    """The ``top`` phrases of each language by score, then occurrences, then spelling: lang, rank, phrase, a, l, r, n, score.

    A phrase that stands inside a longer one in half of its occurrences or more is left out. For the input see ``phrases``.
    """
    rows = phrases(documents, least).where("covered IS NULL OR 2 * covered < a").withColumn("phrase", F.array_join("words", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
