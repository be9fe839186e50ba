"""Near-duplicate documents: circulant MinHash finds candidates, full shingle sets confirm them.

A signature comes from two permutations: the first scatters a document's shingles, the second, shifted by one more
place for each coordinate, ranks them. Coordinates are grouped into bands; documents that agree on a band are
candidates. At the threshold of 0.75 a pair shares none of the bands about once in 100,000 cases.

Candidates form clusters. Documents with equal shingle sets count once. A cluster is compared in blocks of bounded
size, so no task grows with the cluster. A few of its documents go to every block and connect the blocks' groups; variants
of one text are then one group after a single pass. Only documents still outside their cluster's largest group are
compared with all its blocks. A task reports links that connect its documents, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.components import components, stored
from flightlens.llm.text_batch import bytes_of, mixed, run_hashes, slices, word_hashes

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
SHINGLE, PERCENT = 5, 75
BANDS, ROWS = 60, 6
UNIVERSE = 1 << 20
BLOCK_SHINGLES = 1_000_000
GUIDES = 16  # about so many documents of a cluster go to all its blocks


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's sorted distinct hashes of five words; of all its words if it has fewer; none without words."""
    data, bounds = bytes_of(texts)
    for first, last in slices(bounds):
        part = bounds[first : last + 1]
        words, ends = word_hashes(data[part[0] : part[-1]], part - part[0], WHITE_SPACE)
        runs = run_hashes(words, SHINGLE)
        for a, b in zip(ends[:-1], ends[1:], strict=True):
            yield np.unique(runs[a : b - SHINGLE + 1]) if b - a >= SHINGLE else run_hashes(words[a:b], b - a) if b > a else words[:0]


def _second_permutation() -> np.ndarray:
    order = np.random.default_rng(11).permutation(UNIVERSE).astype(np.uint32)
    ring = np.concatenate([order, order[: BANDS * ROWS]])
    return np.lib.stride_tricks.sliding_window_view(ring, BANDS * ROWS)


def signature(shingles: np.ndarray, shifted: np.ndarray) -> np.ndarray:
    """The least value of each shifted permutation over the scattered shingles."""
    places = (mixed(shingles + np.uint64(1)) % np.uint64(UNIVERSE)).astype(np.int64)
    least = shifted[places[:512]].min(axis=0)
    for i in range(512, len(places), 512):
        np.minimum(least, shifted[places[i : i + 512]].min(axis=0), out=least)
    return least


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shifted = _second_permutation()
    number = np.arange(1, BANDS + 1, dtype=np.uint64)
    for batch in batches:
        sizes, keys, bands = [], [], []
        for shingles in shingle_sets(batch["text"]):
            sizes.append(len(shingles))
            keys.append((int(shingles.sum(dtype=np.uint64)), int(mixed(shingles).sum(dtype=np.uint64))))
            if len(shingles):
                rows = signature(shingles, shifted).reshape(BANDS, ROWS).astype(np.uint64)
                key = number
                for i in range(ROWS):
                    key = mixed(key * np.uint64(UNIVERSE) + rows[:, i])
                bands.append(key.view(np.int64))
            else:
                bands.append(number[:0].view(np.int64))
        ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
        pairs = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(pairs[:, 0]), pa.array(pairs[:, 1]),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*bands, np.zeros(0, np.int64)]))),
        ], ["doc_id", "n_shingles", "set_1", "set_2", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([x.tobytes() for x in shingle_sets(batch["text"])], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["cluster"], batch["places"], sets], ["doc_id", "cluster", "places", "shingles"])


def connecting_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of positions with at least the threshold's similarity that connect all documents so linked.

    The document that shares most is compared with all others first. Those it reaches need no comparison of their own:
    their links to the rest are found from the other side.
    """
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, shingle, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(shingle, kind="stable")
    holders, first = owner[order], np.concatenate([[0], np.cumsum(shared)])
    own = np.concatenate([[0], np.cumsum(size)])
    useful = shared > 1

    def similar(i: int) -> np.ndarray:
        mine = shingle[own[i] : own[i + 1]]
        mine = mine[useful[mine]]
        n = shared[mine]
        at = np.repeat(first[mine] - np.cumsum(n) + n, n) + np.arange(n.sum())
        both = np.bincount(holders[at], minlength=len(sets))
        hit = 100 * both >= PERCENT * (size + size[i] - both)
        hit[i] = False
        return np.flatnonzero(hit)

    weight = np.bincount(owner, weights=shared[shingle], minlength=len(sets)) / np.maximum(size, 1)
    centre = int(weight.argmax())
    reached = similar(centre)
    links = [(centre, int(j)) for j in reached]
    for i in np.setdiff1d(np.arange(len(sets)), np.append(reached, centre)):
        links += [(int(i), int(j)) for j in similar(int(i))]
    return links


def _confirm(group: pa.Table) -> pa.Table:
    sets = [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()]
    ids = group["doc_id"].to_numpy()
    pairs = np.array(connecting_links(sets), np.int64).reshape(-1, 2)
    return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})


def _compare(texts: DataFrame, dealt: DataFrame) -> DataFrame:
    """Links (a, b) within each group of documents; ``dealt`` (doc_id, cluster, places) says in which of a cluster's groups one is."""
    sets = texts.join(dealt, "doc_id").mapInArrow(_sets, "doc_id long, cluster long, places array<long>, shingles binary")
    spread = sets.select("doc_id", "cluster", "shingles", F.explode("places").alias("place"))
    return spread.groupBy("cluster", "place").applyInArrow(_confirm, "a long, b long")


def _linked(texts: DataFrame, members: DataFrame) -> DataFrame:
    """(node, root) over the confirmed links among ``members`` (doc_id, n_shingles, cluster)."""

    def block(blocks: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(blocks))

    def all_of(blocks: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)

    n_blocks = F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("long")
    sized = stored(members.join(members.groupBy("cluster").agg(n_blocks.alias("blocks"), F.count("*").alias("n")), "cluster"), "clusters")
    guide = F.pmod(F.xxhash64("doc_id", F.lit("guide")), F.ceil(F.col("n") / GUIDES)) == 0
    places = F.when(guide, all_of("blocks")).otherwise(F.array(block("blocks")))
    tree = components(_compare(texts, sized.select("doc_id", "cluster", places.alias("places"))))

    grouped = sized.where("blocks > 1").join(tree.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("part", F.coalesce("root", "doc_id"))
    parts = grouped.groupBy("cluster", "part").agg(F.sum("n_shingles").alias("size"))
    largest = parts.groupBy("cluster").agg(F.max_by("part", F.struct("size", "part")).alias("largest"))
    split = stored(grouped.join(largest, "cluster").withColumn("outside", F.col("part") != F.col("largest")), "split-clusters")
    outside = split.where("outside").groupBy("cluster").agg(n_blocks.alias("rows"))
    if outside.isEmpty():
        return tree
    # Group (row, column) holds the outsiders of a row and all documents of a column.
    own = F.transform(all_of("rows"), lambda row: row * F.col("blocks") + block("blocks"))
    across = F.transform(all_of("blocks"), lambda column: block("rows") * F.col("blocks") + column)
    places = F.when(F.col("outside"), F.array_union(own, across)).otherwise(own)
    late = _compare(texts, split.join(outside, "cluster").select("doc_id", "cluster", places.alias("places")))
    return components(late.union(tree.select("node", "root")))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, n_shingles, component_id and ``kept``.

    Two documents are linked if their sets of five-word shingles have a Jaccard similarity of at least 0.75; the
    component is the least doc_id reachable over links. A null, empty or wordless text has an empty set and is linked
    with nothing. doc_id is an integer; a row without one is linked with nothing, has no component and is kept. Rows
    that repeat a doc_id are the same document and get the same result. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(texts.mapInArrow(_describe, "doc_id long, n_shingles long, set_1 long, set_2 long, bands array<long>"), "signatures")
    same = ["n_shingles", "set_1", "set_2"]
    classes = described.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("first_id"))

    firsts = described.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id")
    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    candidates = banded.join(shared, "band").where("doc_id > low").select(F.col("doc_id").alias("a"), F.col("low").alias("b")).distinct()
    tree = components(candidates)

    roots = tree.select("root").distinct()
    members = tree.select(F.col("node").alias("doc_id"), F.col("root").alias("cluster")).union(roots.select("root", "root"))
    linked = _linked(texts, members.join(described.select("doc_id", "n_shingles"), "doc_id"))

    known = described.select("doc_id", *same).join(classes, same, "left").join(linked.select(F.col("node").alias("first_id"), "root"), "first_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "first_id", "doc_id"))
    kept = F.coalesce(component == F.col("doc_id"), F.lit(True))
    return known.select("doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept"))


def keep_one_each(documents: DataFrame) -> DataFrame:
    """``documents`` with all columns, one document of each component, once each; rows without a doc_id stay."""
    kept = documents.join(near_duplicates(documents).where("not kept").select("doc_id"), "doc_id", "left_anti")
    repeated = documents.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").union(once)
