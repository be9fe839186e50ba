"""Find pattern matches with their places in a text, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
RUN = 500


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def document_key() -> Column:
    """Tells the documents (doc_id, text) apart in joins. Rows without an id match on their text; repeated rows share a key."""
    return F.struct(F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text"))


def located(text: Column, pattern: str, hint: str | None = None) -> Column:
    """Array of (start, end, value, before): every leftmost non-overlapping match of ``pattern``.

    Places count code points from 0, the end is exclusive, and ``before`` holds the last 40 characters before the match,
    an earlier match among them. ``hint`` is a plain string every match contains; texts without it are not searched.
    A null text has no matches.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")

    def last(text: Column, more: Column) -> Column:
        return F.substring(F.concat(text, F.substring(more, -40, 40)), -40, 40)

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.char_length(pair["gap"])
        end = begin + F.char_length(pair["hit"])
        before = last(state["tail"], pair["gap"])
        item = F.struct(begin.alias("start"), end.alias("end"), pair["hit"].alias("value"), before.alias("before"))
        return F.struct(end.alias("at"), last(before, pair["hit"]).alias("tail"), F.array_append(state["out"], item).alias("out"))

    def run(state: Column, pairs: Column) -> Column:
        matches = F.aggregate(pairs, F.struct(state["at"].alias("at"), state["tail"].alias("tail"), none.alias("out")), step)
        return let(matches, lambda m: F.struct(m["at"].alias("at"), m["tail"].alias("tail"), F.array_append(state["runs"], m["out"]).alias("runs")))

    def places(pairs: Column) -> Column:
        # Appending copies an array, so matches are gathered in runs of bounded length, and then the runs.
        firsts = F.sequence(F.lit(1), F.size(pairs), F.lit(RUN))
        runs = F.array().cast("array<array<struct<start:int,end:int,value:string,before:string>>>")
        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), runs.alias("runs"))
        return F.aggregate(firsts, start, lambda state, i: run(state, F.slice(pairs, i, RUN)), lambda s: F.flatten(s["runs"]))

    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), found.alias("hit")), lambda p: p["hit"].isNotNull())
    some = text.isNotNull() & (text.contains(hint) if hint else F.lit(True))
    some = some & F.regexp_like(text, F.lit(pattern))
    return F.when(some, let(pairs, places)).otherwise(none)
