"""Find benchmark passages in documents by winnowing.

Every run of five words has a hash. Of each six neighbouring runs, which together span ten words, the least hash is
kept as a fingerprint. Two texts that share ten words in a row therefore share a fingerprint at the same place in that
span. Shared fingerprints are extended word by word to the windows around them, which removes chance hits.

Documents first test their fingerprints against a bit table of fixed size filled from the benchmark; only what passes
goes into the join. Benchmark items of fewer than ten words are one window each and are looked up by a hash of all their words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.components import stored
from flightlens.llm.spans import document_key
from flightlens.llm.text_batch import bytes_of, run_hashes, slices, word_hashes

NOT_WORDS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])  # ASCII but letters and digits
WINDOW, RUN = 10, 5
REACH = WINDOW - RUN
TABLE_WORDS = 1 << 17  # the bit table has 64 bits in each: 1 MB in all


def fingerprints(words: np.ndarray) -> np.ndarray:
    """Places of the five-word runs that winnowing keeps in a text of at least ten words."""
    runs = run_hashes(words, RUN)
    windows = np.lib.stride_tricks.sliding_window_view(runs, REACH + 1)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def _around(words: np.ndarray, place: int) -> list[int | None]:
    """The words from five before a run to five after it; None beyond the text."""
    return [int(words[i]) if 0 <= i < len(words) else None for i in range(place - REACH, place + WINDOW)]


def _marks(words: np.ndarray, short: list[int], passes: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple]:
    """(hash, length, place, words around) of a text's fingerprints and of its runs of the lengths in ``short``."""
    if len(words) >= WINDOW:
        kept, runs = fingerprints(words), run_hashes(words, RUN)
        for place in kept[passes(runs[kept])]:
            yield int(runs[place].view(np.int64)), WINDOW, int(place), _around(words.view(np.int64), int(place))
    for n in short:
        runs = run_hashes(words, n) + np.uint64(n)
        for place in np.flatnonzero(passes(runs)):
            yield int(runs[place].view(np.int64)), n, int(place), words[place : place + n].view(np.int64).tolist()


def _texts(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    data, bounds = bytes_of(batch["text"])
    for first, last in slices(bounds):
        part = bounds[first : last + 1]
        words, ends = word_hashes(data[part[0] : part[-1]], part - part[0], NOT_WORDS)
        for a, b in zip(ends[:-1], ends[1:], strict=True):
            yield words[a:b]


MARKS = pa.list_(pa.struct([("mark", pa.int64()), ("length", pa.int32()), ("place", pa.int32()), ("around", pa.list_(pa.int64()))]))
MARKS_SQL = "array<struct<mark:long,length:int,place:int,around:array<long>>>"


def _marked(batches: Iterator[pa.RecordBatch], short: list[int] | None, table: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    def passes(hashes: np.ndarray) -> np.ndarray:
        if table is None:
            return np.ones(len(hashes), bool)
        return (table[(hashes >> np.uint64(6)) % np.uint64(TABLE_WORDS)] >> (hashes & np.uint64(63))) & np.uint64(1) == 1

    for batch in batches:
        counts, marks = [], []
        for words in _texts(batch):
            counts.append(len(words))
            lengths = short if short is not None else [len(words)] if 0 < len(words) < WINDOW else []
            marks.append([dict(zip(("mark", "length", "place", "around"), m, strict=True)) for m in _marks(words, lengths, passes)])
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(counts, pa.int64()), pa.array(marks, MARKS)], ["id", "n_words", "marks"])


def _agreeing(ours: Column, theirs: Column, places: list[int]) -> Column:
    """How many of the places agree before the first that doesn't."""
    count = F.lit(len(places))
    for n, i in reversed(list(enumerate(places))):
        count = F.when(F.coalesce(F.get(ours, F.lit(i)) == F.get(theirs, F.lit(i)), F.lit(False)), count).otherwise(F.lit(n))
    return count


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, n_words, n_hit, ``items`` and ``contaminated``.

    A window is ten consecutive words of a benchmark text, or all words of a shorter one. n_hit counts the document's
    words inside any window's occurrence; ``items`` lists the item_ids with such windows, sorted as strings. Null and
    wordless texts have no words and match nothing. Repeated rows and rows without a doc_id are judged like any other;
    benchmark rows without an item_id and other columns of both tables are ignored.
    """
    hits = _hits_by_document(documents, benchmark)
    return hits.select("document.doc_id", "n_words", "n_hit", "items", "contaminated")


def _hits_by_document(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``benchmark_hits`` with the ``document_key`` as ``document`` in place of doc_id."""
    session = documents.sparkSession
    schema = f"id %s, n_words long, marks {MARKS_SQL}"
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("id"), "text")
    items = items.mapInArrow(lambda b: _marked(b, None, None), schema % "string")
    items = stored(items.select(F.col("id").alias("item_id"), "n_words", F.explode("marks").alias("m")).select("item_id", "n_words", "m.*"), "benchmark")
    short = [r[0] for r in items.where(F.col("length") < WINDOW).select("length").distinct().collect()]
    word = F.pmod(F.shiftrightunsigned("mark", 6), F.lit(TABLE_WORDS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("mark").bitwiseAND(63).cast("int"))
    table = np.zeros(TABLE_WORDS, np.uint64)
    for at, bits in items.groupBy(word.alias("word")).agg(F.bit_or(bit)).collect():  # at most TABLE_WORDS rows
        table[at] = np.int64(bits).view(np.uint64)
    shared = session.sparkContext.broadcast(table)

    texts = documents.select(document_key().alias("id"), "text")
    kind = dict(texts.dtypes)["id"]
    scanned = stored(texts.mapInArrow(lambda b: _marked(b, short, shared.value), schema % kind), "fingerprints")
    ours = scanned.select(F.col("id").alias("document"), F.explode("marks").alias("m")).select("document", "m.*")
    theirs = items.select("item_id", "mark", "length", F.col("around").alias("their_words"))
    pairs = ours.join(theirs, ["mark", "length"])
    before = _agreeing(F.col("around"), F.col("their_words"), list(range(REACH - 1, -1, -1)))
    after = _agreeing(F.col("around"), F.col("their_words"), list(range(REACH, REACH + WINDOW)))
    long_hit = F.when(before + after >= WINDOW, F.struct((F.col("place") - before).alias("from"), (F.col("place") + after - 1).alias("to")))
    short_hit = F.when(F.col("around") == F.col("their_words"), F.struct(F.col("place").alias("from"), (F.col("place") + F.col("length") - 1).alias("to")))
    hits = pairs.select("document", "item_id", F.when(F.col("length") == WINDOW, long_hit).otherwise(short_hit).alias("span")).where("span is not null")
    found = hits.groupBy("document").agg(F.collect_set("span").alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items"))
    places = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["from"], s["to"]))))
    joined = scanned.select(F.col("id").alias("document"), "n_words").join(found, "document", "left")
    n_hit = F.when(F.col("spans").isNull(), 0).otherwise(F.size(places)).cast("long")
    return joined.select("document", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"), (n_hit > 0).alias("contaminated"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` with all columns, without those that hold a benchmark window."""
    leaks = _hits_by_document(documents, benchmark).where("contaminated").select(F.col("document").alias("leak"))
    return documents.join(leaks, document_key() == leaks["leak"], "left_anti")
