"""Documents for the corpus operators: the small table plus built rows at the edges. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

WORDS = ["the", "of", "And", "é", "ß", "tion", "Qu", "über", "2024", "x"]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice("abcdefghij") for _ in range(n))


@pytest.fixture(scope="session")
def edge_texts() -> list[str | None]:
    """Null, empty, blank, very long, repeated, overlapping and tied texts."""
    rng = random.Random(5)
    shared = [prose(rng, 60) for _ in range(5)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "one two three", "a" * 5000, "ab " * 3000, "\x00 \x0b nul", "a b c d e", "A B C D E"]
    for _ in range(60):
        texts.append(prose(rng, rng.randint(0, 40)) + "\n" + rng.choice(shared)[rng.randint(0, 60):] + "\n" + prose(rng, rng.randint(0, 15)))
    return [*texts, texts[20], texts[20], texts[21].upper(), prose(rng, 30000)]


@pytest.fixture(scope="session")
def edges(spark, edge_texts):
    """The texts as documents, with further columns whose names the operators use themselves."""
    rows = [(i * 3, t, "x", 1, "y", None) for i, t in enumerate(edge_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, word string, n_words int, spans string, bands string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string")


@pytest.fixture(scope="session")
def documents(spark, medium):
    return spark.read.parquet(f"{medium}/documents.parquet")
