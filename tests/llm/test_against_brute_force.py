"""Each operator against a plain single-machine version, on the small table and on rows at the edges."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

from flightlens.llm import decontamination, near_duplicates, packing, personal_data, quality, repeated_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts_of(frame) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in frame.select("doc_id", "text").collect()}


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@pytest.fixture(params=["edges", "documents", "no_documents"])
def table(request):
    return request.getfixturevalue(request.param)


def test_quality_counts(table):
    def counts(text):
        words = WORD.findall(text)
        triples = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {k for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for k in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)

    rows = quality.judge(table).collect()
    got = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) for r in rows}
    assert got == {k: counts(t) for k, t in texts_of(table).items()}
    assert not any(r["kept"] for r in rows if r["base_failed"])
    assert {r["doc_id"] for r in quality.keep_good(table).collect()} == {r["doc_id"] for r in rows if r["kept"]}


def shingles(text):
    words = WORD.findall(lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(table):
    sets = {k: shingles(t) for k, t in texts_of(table).items()}
    holders = defaultdict(list)
    for k, s in sets.items():
        for x in s:
            holders[x].append(k)
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for k, s in sets.items():
        for other, both in Counter(o for x in s for o in holders[x] if o < k).items():
            if 100 * both >= 75 * (len(s) + len(sets[other]) - both):
                a, b = sorted((find(k), find(other)))
                root[b] = a
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(table).collect()}
    assert got == {k: (len(s), find(k), find(k) == k) for k, s in sets.items()}


def test_large_clusters_are_compared_in_blocks(edges, monkeypatch):
    whole = {tuple(r) for r in near_duplicates.near_duplicates(edges).collect()}
    for shingles, guides in ((100, 16), (100, 1), (1000, 1)):
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", shingles)
        monkeypatch.setattr(near_duplicates, "GUIDES", guides)
        assert {tuple(r) for r in near_duplicates.near_duplicates(edges).collect()} == whole


def test_large_cluster_of_chained_variants(spark, monkeypatch):
    """Each text shares enough with the next one only, so no document is similar to all others."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    monkeypatch.setattr(near_duplicates, "GUIDES", 2)
    words = [f"w{i}" for i in range(600)]
    rows = [(i, " ".join(words[i * 10 : i * 10 + 104])) for i in range(40)] + [(None, " ".join(words[:104])), (None, "one of its kind")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicates(frame).collect()
    assert {(r["doc_id"], r["component_id"], r["kept"]) for r in found} == {(i, 0, i == 0) for i in range(40)} | {(None, None, True)}
    assert near_duplicates.keep_one_each(frame).count() == 3


def test_benchmark_hits(spark, table, medium, edge_texts):
    items = [(str(r["item_id"]), r["text"]) for r in spark.read.parquet(f"{medium}/benchmark.parquet").collect()]
    items += [("e1", edge_texts[12][40:300]), ("e2", "one two three"), ("e3", "THREE"), ("e4", None), ("e5", "..."), ("e6", edge_texts[12][40:300])]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        words = word.findall(lower(text or ""))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(item)
    lengths = {len(w) for w in windows}

    def hits(text):
        words, hit, found = word.findall(lower(text)), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if (w := tuple(words[i : i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[w]
        return (len(words), len(hit), sorted(found), bool(hit))

    benchmark = spark.createDataFrame(items, "item_id string, text string").selectExpr("*", "1 AS mark", "2 AS length")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in decontamination.benchmark_hits(table, benchmark).collect()}
    assert got == {k: hits(t) for k, t in texts_of(table).items()}


def test_no_benchmark_means_no_hits(edges, spark):
    rows = decontamination.benchmark_hits(edges, spark.createDataFrame([], "item_id long, text string")).collect()
    assert len(rows) == edges.count() and not any(r["contaminated"] or r["items"] for r in rows)


@pytest.mark.parametrize("common_rows", [1, repeated_spans.COMMON_ROWS])
def test_repeated_spans(table, common_rows, monkeypatch):
    monkeypatch.setattr(repeated_spans, "COMMON_ROWS", common_rows)  # at 1, every sampled anchor counts as common
    monkeypatch.setattr(repeated_spans, "SAMPLE_SHARE", 3)
    seen, want = set(), {}
    for k, text in sorted(texts_of(table).items()):
        body = text.encode()
        gone = bytearray(len(body))
        for i in range(len(body) - 99):
            if (string := body[i : i + 100]) in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(string)
        kept = bytes(b for b, g in zip(body, gone, strict=True) if not g)
        want[k] = (len(body), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    rows = repeated_spans.remove_repeats(table).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in rows} == want


def test_repeated_spans_of_short_texts_and_rows_without_id(spark):
    text = "0123456789" * 30
    rows = [(None, text), (None, None), (1, "short"), (2, text[:150]), (3, text[:150])]
    found = repeated_spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"]) for r in found) == [(0, 0, 0), (0, 300, 0), (1, 5, 0), (2, 150, 140), (3, 150, 150)]
    only_short = spark.createDataFrame(rows[2:3], "doc_id long, text string")
    assert repeated_spans.remove_repeats(only_short).first()["n_removed"] == 0


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def fixed_spans(text: str) -> str:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, p, good) in enumerate(kinds) for m in re.finditer(p, text) if good(m)]
    return ",".join(x[2] for x in sorted(found))


# Made-up addresses and numbers, some of them malformed.
CONTACTS = [
    "a@b.c_d@e.f x@y@z.org @a.b a@b a.b@c-d.e.", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4 1.2.3 9.9.9.9", "é 4111 1111 1111 1111, 4111-1111-1111-1112 5",
    "+1 (555) 010-9999. +12 +1.2.3 +4930123456 +49 30 1234 5678 9012 3456", "4111 1111 1111 1111 1 2 3 4 5 6 7 8 9" * 3, "1 " * 3000, "a" * 3000, "7" * 3000, "-" * 9,
]


def test_personal_data(spark, table):
    extra = spark.createDataFrame([(10_000_000 + i, t) for i, t in enumerate(CONTACTS)], "doc_id long, text string")
    table = table.select("doc_id", "text").union(extra)
    rows = personal_data.find_personal_data(table).select(
        "doc_id", personal_data.span_text("base").alias("base"), personal_data.span_text("spans").alias("spans")).collect()
    assert {r["doc_id"]: r["base"] for r in rows} == {k: fixed_spans(t) for k, t in texts_of(table).items()}
    assert all(set(r["base"].split(",")) <= {*r["spans"].split(","), ""} for r in rows)


def test_words_before_any_kind_of_personal_data_give_identifiers_away(spark):
    """All addresses and numbers are made up."""
    known = [f"a1 x2 tel +1 ({100 + i}) 555-7713 and mail: pat{chr(97 + i)}@example.org or card 4111 1111 1111 1111" for i in range(20)]
    unseen = {
        "tel (017) 555-7713, now": "(017) 555-7713", "é Tel: 017 555 77 13.": "017 555 77 13", "tel:0175557713": "0175557713", "mail (123456) x": "123456",
        "tel 87654321 10.0.0.1": "87654321", "rows 017 555 77 13": None, "tel 12 men": None,
    }
    docs = spark.createDataFrame(list(enumerate([*known, *unseen])), "doc_id long, text string")
    found = personal_data.find_personal_data(docs).collect()
    ids = {r["doc_id"]: [(s["start"], s["end"]) for s in r["spans"] if s["rank"] == 4] for r in found}
    assert not any(ids[i] for i in range(len(known)))
    assert {t: next((t[a:b] for a, b in ids[len(known) + i]), None) for i, t in enumerate(unseen)} == unseen


def test_common_words_and_numbers_that_failed_a_check_give_nothing_away(spark):
    """All numbers are made up."""
    known = [f"the card of {4111111111111111 if i % 2 else 5500005555555559} and one of them, a pair of shoes, a cup of tea, tel +1 555 010 {1000 + i}" for i in range(20)]
    unseen = ["a total of 1234567 rows", "tel 4111111111111112", "tel 300.1.1.1000", "tel +12 34 567", "tel 0175557713"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate([*known, *unseen])), "doc_id long, text string")).collect()
    added = {r["doc_id"] - len(known): [(s["start"], s["end"]) for s in r["spans"] if s["rank"] == 4] for r in found}
    assert {i: spans for i, spans in added.items() if spans} == {4: [(4, 14)]}


def test_packing(spark, table):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    special = spark.createDataFrame([(20_000_001, "<|endoftext|>"), (20_000_002, "a <|endoftext|><|endoftext|> b<|endoftext")], "doc_id long, text string")
    table = table.select("doc_id", "text").union(special)
    want, sequences, total = {}, defaultdict(list), 0
    for k, text in texts_of(table).items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        cuts = [0, *range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)]
        total += len(ids)
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            want[k, piece] = (a, b - a, zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[a:b])))
    rows = packing.pack(table, path).collect()
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows} == want and len(rows) == len(want)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= max(-(-total // 1024), sum(length > 512 for _, length, _ in want.values())) * 1.02 + 1
