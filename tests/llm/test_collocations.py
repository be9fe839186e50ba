"""Phrase mining against a plain count of every phrase."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from flightlens.llm import collocations


def plainly_mined(rows, top=2000, least=10):
    counts, n = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            n[lang] += len(words)
            counts.update((lang, words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    covered = {}
    for (lang, words), a in counts.items():
        if len(words) == 3 and a >= least:
            for part in (words[:2], words[1:]):
                covered[lang, part] = max(covered.get((lang, part), 0), a)
    found = {}
    for (lang, words), a in counts.items():
        if len(words) > 1 and a >= least and not 100 * covered.get((lang, words), 0) >= 50 * a:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((1000000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return [(lang, rank, phrase.decode(), -a, left, right, n[lang], -score)
            for lang, rows in found.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)]


@pytest.fixture(scope="module")
def odd_texts(spark, edge_texts):
    """The edge rows in several languages, with repeats, signs between words and letters that only look like a space."""
    made_up = ["New york, new York. new york city!\nnew\tyork  city", "a a a a a a a a a a a a a a", "é x É x é x", ",.;", "x\x0by\x0cz\rw", "no language"] * 12
    rows = [(i, t, [None, "en", "", "de"][i % 4], 1) for i, t in enumerate([*edge_texts, *made_up])]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, a int").repartition(3)


@pytest.mark.parametrize("table", ["odd_texts", "documents"])
@pytest.mark.parametrize("slice_bytes", [2000, collocations.SLICE_BYTES])
def test_collocations(request, table, slice_bytes, monkeypatch):
    monkeypatch.setattr(collocations, "SLICE_BYTES", slice_bytes * (1 if table == "odd_texts" else 50))
    monkeypatch.setattr(collocations, "COUNTED_WORDS", slice_bytes)
    frame = request.getfixturevalue(table)
    want = plainly_mined(map(tuple, frame.select("text", "lang").collect()))
    got = [tuple(r) for r in collocations.collocations(frame).collect()]
    assert sorted(got) == sorted(want) and len(want) > 20
    assert sorted(tuple(r) for r in collocations.collocations(frame, top=7).collect()) == sorted(r for r in want if r[1] <= 7)


def test_large_counts_stay_exact(spark):
    row = spark.range(1).selectExpr("3000000000000 AS a").select(collocations._score(*map(lambda n: collocations.F.lit(n), (3000000000001, 3000000000007))).alias("s"))
    assert row.first()["s"] == 1000000 * 3000000000000**2 // (3000000000001 * 3000000000007)


def test_no_words_give_no_phrases(spark):
    for rows in ([], [(1, None, "en"), (2, "", "en"), (3, " .,\n", None)], [(1, "one rare text", "en")]):
        assert not collocations.collocations(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
