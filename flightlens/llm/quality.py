"""Quality rules as a short-circuit cascade.

Each rule rejects a text. On a bounded sample the cascade measures how long a rule takes and how many texts it
rejects, then tries the rules in the order of rejections per second. A text is only measured until its first
rejection. The order changes the cost, never the verdict: a text is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.spans import SPACE, let

SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 500


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for a null text."""
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     ")
    return F.array_remove(F.split(spaced, " "), "")


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice in the text."""

    def windows(t: Column) -> Column:
        places = F.when(F.size(t) > 3, F.sequence(F.lit(1), F.size(t) - 2)).otherwise(F.array().cast("array<int>"))
        return F.array_sort(F.transform(places, lambda i: F.struct(
            F.xxhash64(F.get(t, i - 1), F.get(t, i), F.get(t, i + 1)).alias("h"), i.alias("i"))))

    def covered(w: Column) -> Column:
        again = F.filter(w, lambda x, k: F.coalesce((x["h"] == F.get(w, k - 1)["h"]) | (x["h"] == F.get(w, k + 1)["h"]), F.lit(False)))
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    return let(let(tokens, windows), covered)


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.regexp_like(x, F.lit(f"[^{SPACE}]")))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def symbols(text: Column) -> Column:
    """How many characters are mark-up or decoration symbols."""
    text = F.coalesce(text, F.lit(""))
    return F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))


def measures(documents: DataFrame) -> DataFrame:
    """doc_id and the counts the rules use; a null or empty text counts 0 everywhere."""
    split = documents.select("doc_id", "text", words(F.col("text")).alias("tokens"))
    return split.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_words"),
        F.char_length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        symbols(F.col("text")).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        (F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit("\n")) + 1).cast("long").alias("n_lines"),
        repeated_words(F.col("tokens")).cast("long").alias("n_repeat_words"),
    )


def text_measures(text: Column, tokens: Column) -> dict[str, Column]:
    """The same counts, of a text and its words, as unevaluated expressions, so that a rule computes only what it needs."""
    return {
        "n_words": F.size(tokens), "word_chars": F.char_length(F.array_join(tokens, "")), "n_symbols": symbols(text),
        "n_dup_lines": repeated_lines(text), "n_lines": F.regexp_count(F.coalesce(text, F.lit("")), F.lit("\n")) + 1,
        "n_repeat_words": repeated_words(tokens),
    }


# Each rule says when a text is rejected. The thresholds follow common web-corpus practice.
BASE_RULES = {
    "short": lambda m: m["n_words"] < 50,
    "repeated_phrases": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
}
RULES = BASE_RULES | {
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 100 * m["n_dup_lines"] > 40 * m["n_lines"],
    "word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 12 * m["n_words"]),
}


def rule_order(documents: DataFrame, rules: Mapping = RULES, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second on ``sample_rows`` rows, the cheapest way to a rejection first.

    The rows come from as few partitions as hold them, through the driver, so the sample does not grow with the table.
    """
    rows = documents.select(F.col("text").cast("string").alias("text")).take(sample_rows)
    sample = documents.sparkSession.createDataFrame(rows, "text string").withColumn("tokens", words(F.col("text"))).cache()
    measured = text_measures(F.col("text"), F.col("tokens"))

    def timed(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        hits = sample.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - began, hits

    timed(F.lit(True))
    idle, _ = timed(F.lit(True))
    rate = {}
    for name, rule in rules.items():
        seconds, hits = timed(rule(measured))
        rate[name] = hits / max(seconds - idle, 1e-3)
    sample.unpersist()
    return sorted(rules, key=lambda name: (-rate[name], name))


def rejected(measured: Mapping[str, Column], order: list[str], rules: Mapping = RULES) -> Column:
    """True if any rule rejects; later rules are not evaluated once one has."""
    verdict = F.lit(False)
    for name in reversed(order):
        verdict = F.when(rules[name](measured), F.lit(True)).otherwise(verdict)
    return verdict


def judge(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): its counts, ``base_failed`` and ``kept``.

    A null, empty or wordless text is short and so not kept. Repeated rows are judged alike; other columns are ignored.
    """
    order = rule_order(documents, sample_rows=sample_rows)
    measured = measures(documents)
    columns = {c: F.col(c) for c in measured.columns}
    base = BASE_RULES["short"](columns) | BASE_RULES["repeated_phrases"](columns)
    rest = [name for name in order if name not in BASE_RULES]
    return (
        measured.withColumn("base_failed", base)
        .withColumn("kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(~rejected(columns, rest)))
    )


def keep_good(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``documents`` that no rule rejects, with all their columns."""
    order = rule_order(documents, sample_rows=sample_rows)
    text = F.col("text")
    return documents.where(let(words(text), lambda tokens: ~rejected(text_measures(text, tokens), order)))
