"""Token encoders and the alignment of two tokenizers, against the tokenizers' own libraries and plain Python."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from flightlens.llm import alignment, word_pieces

# Made-up rows whose text holds the strings of special tokens, odd white space and signs that tokenizers rewrite.
ODD = [
    "<|endoftext|>", "a<|endoftext|>b <|startoftext|><|endoftext", "x▁y", "  two  spaces ", "tab\there\r\n\x0b\x85 end", "Σίσυφος ΑΣ İ ſ K",
    "é ẹ̄ ﬁ ㍿", "̀start", "😀👩‍👩‍👧 𝔘𝔫𝔦", "don't WE'LL 'S ''re", "aaaaaaaaaaaaaaaaaaa" * 9, "1234567890", "\x00\x01", "͸￾", "<0x41><unk></s>",
]


@pytest.fixture(scope="module")
def texts(spark, edges):
    odd = spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(ODD)] + [(10_000, ODD[0]), (None, "no id"), (None, None)], "doc_id long, text string")
    return edges.select("doc_id", "text").union(odd).selectExpr("*", "1 AS ids", "text AS groups", "doc_id AS block")


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, name) for name in (word_pieces.TOKENIZER, alignment.BYTE_TOKENS, alignment.PIECE_TOKENS)]


def key(row):
    return tuple((x is not None, x) for x in row)


@pytest.mark.parametrize("table", ["texts", "documents", "no_documents"])
def test_word_pieces_equal_the_library(request, vocabularies, table):
    from tokenizers import Tokenizer

    table, path = request.getfixturevalue(table), vocabularies[0]
    tokenizer = Tokenizer.from_file(path)
    want = []
    for doc, text in table.select("doc_id", "text").collect():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.append((doc, np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)))
    got = [(r["doc_id"], bytes(r["ids"]), r["text"]) for r in word_pieces.decode(word_pieces.encode(table, path), path).collect()]
    assert sorted(got, key=key) == sorted(want, key=key)


def test_word_pieces_of_random_letters(vocabularies):
    from tokenizers import Tokenizer

    tokenizer, encoder, rng = Tokenizer.from_file(vocabularies[0]), word_pieces.Encoder(vocabularies[0]), random.Random(3)
    letters = ["ab", "aehtins ", "Éé'sLl12#! \n", "ingthetion", "".join(map(chr, range(0x20, 0x2500, 37)))]
    for _ in range(3000):
        text = "".join(rng.choice(rng.choice(letters)) for _ in range(rng.randrange(60)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_common_places():
    rng = np.random.default_rng(1)
    for n, m in [(0, 0), (0, 5), (1, 1), (3, 1000), (500, 600), (2000, 70), (1, 5000)] * 20:
        one, other = (np.sort(rng.choice(6000, k, replace=False)) for k in (n, m))
        _, a, b = np.intersect1d(one, other, return_indices=True)
        got = alignment.common_places(one, other)
        assert got[0].tolist() == a.tolist() and got[1].tolist() == b.tolist()


def plainly_aligned(rows, a_path, b_path):
    """One text, one group and one link at a time."""
    both, aligned = alignment.Tokenizers(a_path, b_path), []
    for doc, text in rows:
        groups, a, b = [], *(ids.tolist() for ids in both.encode(text))
        ends_a, ends_b = ([*accumulate(len(table[i]) for i in ids)] for table, ids in ((both.a_bytes, a), (both.b_bytes, b)))
        first_a = first_b = 0
        for end in sorted({*ends_a} & {*ends_b}):
            last_a, last_b = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append((a[first_a:last_a], b[first_b:last_b]))
            first_a, first_b = last_a, last_b
        aligned.append((doc, len(a), len(b), groups, [(x, y) for g in groups for x in g[0] for y in g[1]]))
    count = Counter(pair for *_, links in aligned for pair in set(links))
    best = {}
    for (x, _), n in count.items():
        best[x] = max(best.get(x, 0), n)
    written = lambda groups: ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
    return [(doc, n_a, n_b, len(groups), len(links), written(groups), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links))
            for doc, n_a, n_b, groups, links in aligned]


@pytest.mark.parametrize("block_bytes", [300, alignment.BLOCK_BYTES])
def test_alignment(texts, vocabularies, block_bytes, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block_bytes)
    table = texts.where("text IS NULL OR length(text) < 30000")
    want = plainly_aligned(table.select("doc_id", "text").collect(), *vocabularies[1:])
    assert sorted(map(tuple, alignment.align(table, *vocabularies[1:]).collect()), key=key) == sorted(want, key=key)
    assert sum(row[1] > 0 for row in want) > 60


def test_texts_that_a_tokenizer_changes_have_no_tokens(spark, vocabularies, no_documents):
    rows = spark.createDataFrame([(1, "x▁y"), (2, "<|endoftext|>")], "doc_id long, text string")
    changed, kept = sorted(alignment.align(rows, *vocabularies[1:]).collect())
    assert (changed["n_a"], changed["groups"], changed["count_sum"]) == (0, "", 0) and kept["n_a"] > 3
    digests = {r["doc_id"]: r["groups"] for r in alignment.align(rows, *vocabularies[1:], digest=True).collect()}
    assert digests == {1: "", 2: hashlib.sha256(kept["groups"].encode()).hexdigest()}
    assert not alignment.align(no_documents, *vocabularies[1:]).collect()
