"""Rows that repeat each other and rows without an id, with further columns named like the operators' own."""

from __future__ import annotations

from collections import Counter

import pytest

from flightlens.llm import decontamination, near_duplicates, personal_data, quality, repeated_spans, secrets

PASSAGE = "a passage of eleven plain words that both of the texts have"
LONG = " ".join(f"word{i}" for i in range(60))
# The key and the address are made up.
KEY = "9f86d081884c7d659a2feaa0c55ad015"
TEXTS = [(1, f"token = {KEY} {PASSAGE}"), (1, f"token = {KEY} {PASSAGE}"), (None, f"é token = {KEY} {PASSAGE}"), (None, "write to a@b.org"), (2, LONG), (2, LONG), (3, LONG), (None, None)]


@pytest.fixture(scope="module")
def rows(spark):
    names = ["document", "row", "spans", "leak", "id", "n", "secret", "marks"]
    return spark.createDataFrame(TEXTS, "doc_id long, text string").selectExpr("*", *[f"'x' AS {name}" for name in names]).repartition(3)


def test_repeats_of_a_row_are_no_earlier_text(rows):
    found = Counter((r["doc_id"], r["n_removed"]) for r in repeated_spans.remove_repeats(rows).collect())
    assert found == {(1, 0): 2, (2, 0): 2, (3, len(LONG)): 1, (None, 0): 3}


def test_repeats_of_a_row_among_open_strings(spark):
    """The texts differ right behind a shared part, so their strings are sorted by induction."""
    texts = [(1, LONG[:250] + "x" * 30), (1, LONG[:250] + "x" * 30), (2, LONG[:250] + "y" * 30)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    assert sorted((r["doc_id"], r["n_removed"]) for r in repeated_spans.remove_repeats(frame).collect()) == [(1, 0), (1, 0), (2, 250)]


def test_one_document_of_repeated_rows_stays(rows):
    kept = near_duplicates.keep_one_each(rows)
    assert kept.columns == rows.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == {1: 1, 2: 1, None: 3}


def test_leaks_in_all_rows(rows, spark):
    benchmark = spark.createDataFrame([(7, PASSAGE), (None, LONG)], "item_id long, text string")
    found = Counter((r["doc_id"], r["n_hit"]) for r in decontamination.benchmark_hits(rows, benchmark).collect())
    assert found == {(1, 12): 2, (None, 12): 1, (None, 0): 2, (2, 0): 2, (3, 0): 1}
    clean = decontamination.drop_contaminated(rows, benchmark)
    assert clean.columns == rows.columns and Counter(r["doc_id"] for r in clean.collect()) == {2: 2, 3: 1, None: 2}


def test_secrets_in_all_rows(rows):
    scored = secrets.find_secrets(secrets.find_candidates(rows))
    counts = Counter((r["doc_id"], r["n_candidates"], r["n_secrets"]) for r in secrets.secrets_by_document(rows, scored).collect())
    assert counts == {(1, 1, 1): 2, (None, 1, 1): 1, (None, 0, 0): 2, (2, 0, 0): 2, (3, 0, 0): 1}
    redacted = secrets.redact(rows, scored)
    want = Counter((doc, text and text.replace(KEY, secrets.REPLACEMENT), "x") for doc, text in TEXTS)
    assert redacted.columns == rows.columns and Counter((r["doc_id"], r["text"], r["spans"]) for r in redacted.collect()) == want


def test_personal_data_and_quality_in_all_rows(rows):
    found = personal_data.find_personal_data(rows).select("doc_id", personal_data.span_text("spans").alias("found"))
    assert Counter(r["found"] for r in found.collect()) == {"email:9:16": 1, "": 7}
    assert Counter(r["doc_id"] for r in quality.keep_good(rows).collect()) == {2: 2, 3: 1}
