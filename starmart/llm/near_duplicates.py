"""Group near-duplicate documents: an LSH forest proposes pairs, full shingle sets confirm them.

Each document's set of five-word shingles is summed up by MinHash values. A tree of
the forest is the order of all documents by a selection of those values, so similar
documents stand side by side, and their common prefix is as long as the region
around them needs to tell them apart. Neighbours in any of the orders are
candidates. They are confirmed on the full sets, best first: pairs that are already
connected by confirmed links need no look. Documents with equal sets are one node.

Where many documents are about equally near, a document's link may lead to none of its
neighbours in the orders. So regions whose documents share a few MinHash values and are
not all connected yet are compared in full, on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.components import components
from starmart.llm.hashing import MULTIPLIER, blocks, mix, span_hashes, text_buffer
from starmart.llm.storage import briefly_stored, small, stored, table

SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

VALUES = 128
TREES = 24
DEPTH = 10
NEIGHBOURS = 3
#: Values of the common prefix that neighbours need at least.
LEAST_DEPTH = 2
#: Values that the documents of a region share. At similarity 0.75 two documents share none of the 32 regions with a chance of 5 in a million.
SHARED = 4
#: Documents and shingles of one part of a region.
PART, PART_SHINGLES = 512, 1 << 19
CELL = ["region", "low", "high"]
_RANDOM = np.random.Generator(np.random.PCG64(5))
FACTORS = _RANDOM.integers(0, 2**31, VALUES, np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _RANDOM.integers(0, 2**32, VALUES, np.uint32)
ORDERS = np.stack([_RANDOM.permutation(VALUES)[:DEPTH] for _ in range(TREES)])


def shingle_sets(texts: pa.Array, words: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Words are separated by ASCII white space and A-Z count as a-z. A text of fewer
    words is one shingle; a null text or one without words has none.
    """
    data, offsets = text_buffer(texts)
    for a, b in blocks(offsets):
        yield from _sets(LOWER[data[offsets[a] : offsets[b]]], offsets[a : b + 1] - offsets[a], words)


def _sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    count = len(offsets) - 1
    begins = np.ones(len(data) + 1, bool)
    space = SPACES[data]
    begins[1:-1] = space[1:] != space[:-1]
    begins[offsets[offsets < len(data)]] = True
    bounds = np.flatnonzero(begins)
    starts, lengths = bounds[:-1][~space[bounds[:-1]]], np.diff(bounds)[~space[bounds[:-1]]]
    texts = np.searchsorted(offsets, starts, "right") - 1
    hashes = span_hashes(data, starts, lengths)
    sizes = np.bincount(texts, minlength=count)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    joined = np.zeros(len(hashes), np.uint64)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(hashes))  # words from here to the text's end
    for n in range(words):
        joined = joined * MULTIPLIER + np.where(left > n, padded[n : n + len(hashes)], np.uint64(n))
    first = np.zeros(len(hashes), bool)
    first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    kept = (left >= words) | first
    joined, texts = mix(joined)[kept], texts[kept]
    order = np.lexsort((joined, texts))
    joined, texts = joined[order], texts[order]
    new = np.ones(len(joined), bool)
    new[1:] = (joined[1:] != joined[:-1]) | (texts[1:] != texts[:-1])
    joined, texts = joined[new], texts[new]
    return np.split(joined, np.cumsum(np.bincount(texts, minlength=count))[:-1])


def signature(shingles: np.ndarray) -> np.ndarray:
    """The lower half of the least value of each hash function over the set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    for first in range(0, len(low), 4096):
        least = np.minimum(least, (low[first : first + 4096, None] * FACTORS + SHIFTS ^ (low[first : first + 4096, None] >> np.uint32(15)) * FACTORS).min(0))
    return (least ^ least >> np.uint32(16)).astype(">u2")


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``print`` (equal for equal sets) and ``signature`` of each document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            sizes, prints, signatures = [], [], []
            for shingles in shingle_sets(batch["text"]):
                sizes.append(len(shingles))
                prints.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                signatures.append(signature(shingles).tobytes())
            yield pa.record_batch(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "print", "signature"],
            )

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, print binary, signature binary")


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near rows of one sorted partition, with the depth of their common prefix.

    The first and last rows come out too, without a partner, for the pairs across partitions.
    """
    names = ["tree", "key", "a", "n", "b", "depth"]

    def edge(rows: pa.RecordBatch) -> pa.RecordBatch:
        none = pa.nulls(len(rows), pa.int64())
        return pa.record_batch([rows["tree"], rows["key"], rows["doc_id"], rows["n"], none, none.cast(pa.int32())], names)

    last = None
    for batch in small(batches):
        if not len(batch):
            continue
        if last is None:
            yield edge(batch[:NEIGHBOURS])
            rows, old = batch, 0
        else:
            rows, old = pa.concat_batches([last, batch]), len(last)
        keys = np.frombuffer(b"".join(rows["key"].to_pylist()), np.uint16).reshape(len(rows), DEPTH)
        tree, ids, sizes = (rows[c].to_numpy() for c in ("tree", "doc_id", "n"))
        for step in range(1, NEIGHBOURS + 1):
            later = np.arange(max(step, old), len(rows))
            earlier = later - step
            depth = np.cumprod(keys[later] == keys[earlier], 1).sum(1) * (tree[later] == tree[earlier])
            near = (depth >= LEAST_DEPTH) & (4 * np.minimum(sizes[later], sizes[earlier]) >= 3 * np.maximum(sizes[later], sizes[earlier]))
            one, two = ids[later[near]], ids[earlier[near]]
            void = pa.nulls(int(near.sum()), pa.binary())
            yield pa.record_batch([pa.array(tree[later[near]]), void, pa.array(np.minimum(one, two)), pa.array(sizes[later[near]]), pa.array(np.maximum(one, two)), pa.array(depth[near].astype(np.int32))], names)
        last = rows[-NEIGHBOURS:]
    if last is not None:
        yield edge(last)


def candidates(nodes: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` that are neighbours in any tree, given ``doc_id``, ``n`` and ``signature``."""

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(-1, VALUES)
            for tree, order in enumerate(ORDERS):
                keys = pa.array([key.tobytes() for key in values[:, order]], pa.binary())
                yield pa.record_batch([pa.array(np.full(len(batch), tree, np.int32)), keys, batch["doc_id"], batch["n"]], ["tree", "key", "doc_id", "n"])

    rows = nodes.select("doc_id", "n", "signature").mapInArrow(plant, "tree int, key binary, doc_id long, n long")
    shape = "tree int, key binary, a long, n long, b long, depth int"
    sought = stored(rows.repartitionByRange("tree", "key", "doc_id").sortWithinPartitions("tree", "key", "doc_id").mapInArrow(neighbours, shape), "neighbours")
    edges = sought.where("b is null").select("tree", "key", F.col("a").alias("doc_id"), "n").distinct()  # a few rows of each partition
    across = edges.coalesce(1).sortWithinPartitions("tree", "key", "doc_id").mapInArrow(neighbours, shape)
    return sought.union(across).where("b is not null").select("a", "b").distinct()


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose sets meet the similarity."""
    for batch in small(batches):
        linked = []
        for one, two in zip(batch["set_a"], batch["set_b"], strict=True):
            one, two = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(two.as_buffer(), np.uint64)
            both = len(np.intersect1d(one, two, assume_unique=True))
            linked.append(100 * both >= 75 * (len(one) + len(two) - both))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def linked(sets: list[np.ndarray], one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Whether each of the sets ``one`` meets the similarity with each of the sets ``two``."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, columns, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows, columns = np.repeat(np.arange(len(sets)), sizes)[seen[columns] > 1], (np.cumsum(seen > 1) - 1)[columns[seen[columns] > 1]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    both, width = np.zeros((len(one), len(two))), 4096
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        low, high = np.searchsorted(columns, [first, first + width])
        held = np.zeros((len(sets), min(width, int(columns[-1]) + 1 - first)), np.float32)
        held[rows[low:high], columns[low:high] - first] = 1
        both += held[one] @ held[two].T
    return 100 * both >= 75 * (sizes[one][:, None] + sizes[two] - both)


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each cell; they come sorted by cell."""
    held, last = [], None
    for batch in small(batches):
        if not len(batch):
            continue
        cells = np.column_stack([batch[c].to_numpy() for c in CELL])
        starts = [0, *(np.flatnonzero((cells[1:] != cells[:-1]).any(1)) + 1).tolist(), len(batch)]
        for first, end in zip(starts[:-1], starts[1:], strict=True):
            if held and (cells[first] != last).any():
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch[first:end])
            last = cells[first]
    if held:
        yield pa.Table.from_batches(held)


def compare_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document with a link in its cell, and the smallest id that it is connected with there."""
    for cell in whole_cells(batches):
        groups, part, ids = (cell[c].to_numpy() for c in ("component", "part", "doc_id"))
        if (groups == groups[0]).all():
            continue
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in cell["shingles"]]
        one, two = (np.flatnonzero(part == cell[c][0].as_py()) for c in ("low", "high"))
        a, b = np.nonzero(linked(sets, one, two))
        a, b = one[a], two[b]
        root = ids.copy()
        while True:
            before = root.copy()
            np.minimum.at(root, a, before[b])
            np.minimum.at(root, b, before[a])
            if (root == before).all():
                break
        found = root != ids
        yield pa.record_batch([pa.array(ids[found]), pa.array(root[found])], ["a", "b"])


def region_links(docs: DataFrame, nodes: DataFrame, grouped: DataFrame) -> DataFrame:
    """Links ``a``-``b`` that connect all similar documents of each region, unless ``grouped`` already has them in one component.

    """
    cells = region_cells(docs, nodes, grouped)
    return cells.repartition(*CELL).sortWithinPartitions(*CELL).mapInArrow(compare_cells, "a long, b long")


def region_cells(docs: DataFrame, nodes: DataFrame, grouped: DataFrame) -> DataFrame:
    """The documents of each region dealt to the cells that compare them, with their shingles.

    The largest component of a region and the documents outside it are cut into parts.
    Each part from outside meets every part, so regions of any size are compared in full
    and in bounded memory, but parts of the largest component do not meet each other.
    """

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            values = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint64).reshape(len(batch), VALUES // SHARED)
            for number in range(VALUES // SHARED):
                keys = mix(values[:, number] + np.uint64(number) * MULTIPLIER).view(np.int64)
                yield pa.record_batch([pa.array(keys), *(batch[c] for c in ("doc_id", "n", "component"))], ["region", "doc_id", "n", "component"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*CELL, "part", "doc_id", "component", "shingles"]
        for batch in small(batches):
            rows, size = [], 0
            for doc, group, regions, shingles in zip(*(batch[c].to_pylist() for c in ("doc_id", "component", "regions")), shingle_sets(batch["text"]), strict=True):
                raw, dealt = shingles.tobytes(), int(mix(np.array([doc], np.int64).view(np.uint64))[0])
                for region in regions:
                    inner, outer = region["inner"], region["outer"]
                    inside = group == region["largest"]
                    part = dealt % inner if inside else inner + dealt % outer
                    for other in range(inner if inside else 0, inner + outer):
                        rows.append((region["region"], min(part, other), max(part, other), part, doc, group, raw))
                        size += len(raw)
                        if size > 4 << 20:
                            yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], names)
                            rows, size = [], 0
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], names)

    placed = nodes.join(grouped, nodes.doc_id == grouped.node, "left").select("doc_id", "n", F.coalesce("component", "doc_id").alias("component"), "signature")
    filed = placed.mapInArrow(file, "region long, doc_id long, n long, component long")
    sizes = filed.groupBy("region", "component").agg(F.count("*").alias("count"), F.sum("n").alias("n"))
    whole = sizes.groupBy("region").agg(F.max(F.struct("count", "component", "n")).alias("top"), F.sum("count").alias("count"), F.sum("n").alias("n"))
    parts = lambda count, n: F.ceil(F.greatest(count / PART, n / PART_SHINGLES))
    apart = whole.where("count > top.count").select(
        "region", F.col("top.component").alias("largest"), parts(F.col("top.count"), F.col("top.n")).alias("inner"),
        parts(F.col("count") - F.col("top.count"), F.col("n") - F.col("top.n")).alias("outer"),
    )
    sought = filed.join(apart, "region").groupBy("doc_id", "component").agg(F.collect_list(F.struct(*apart.columns)).alias("regions"))
    return docs.select("doc_id", "text").join(sought.hint("merge"), "doc_id").mapInArrow(spread, "region long, low long, high long, part long, doc_id long, component long, shingles binary")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links of similarity 0.75 reach.

    Documents without words are alone. Repeated ids count as one document for each distinct set.
    """
    measured = stored(sketches(docs), "sketches")
    nodes = measured.where("n_shingles > 0").groupBy("print").agg(F.min(F.struct("doc_id", F.col("n_shingles").alias("n"), "signature")).alias("node"))
    nodes = stored(nodes.select("print", "node.*"), "nodes")
    pairs = candidates(nodes)
    side = lambda name: nodes.select(F.col("doc_id").alias(name), F.col("signature").alias(f"signature_{name}"))

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            one, two = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, VALUES) for c in ("signature_a", "signature_b"))
            same = (one == two).sum(1)
            near = pa.array(same >= 0.55 * VALUES)  # five standard deviations below a similarity of 0.75
            yield pa.record_batch([batch["a"], batch["b"], pa.array(same)], ["a", "b", "same"]).filter(near)

    pairs = stored(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(agree, "a long, b long, same long"), "pairs")
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            yield pa.record_batch([batch["doc_id"], pa.array([s.tobytes() for s in shingle_sets(batch["text"])], pa.binary())], ["doc_id", "shingles"])

    # Shuffled at any size: the ids grow with the corpus, so they are no side to broadcast.
    sets = docs.select("doc_id", "text").join(ids.hint("merge"), "doc_id", "left_semi").mapInArrow(gather, "doc_id long, shingles binary")
    with briefly_stored(sets, "sets") as sets:  # larger than the texts
        member = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))
        confirm = lambda some: some.select("a", "b").join(member("a"), "a").join(member("b"), "b").mapInArrow(compare, "a long, b long")

        best = pairs.groupBy("b").agg(F.max_by("a", F.struct("same", "a")).alias("a"))
        links = stored(confirm(best), "confirmed")
        grouped = components(links)
        place = lambda name: grouped.select(F.col("node").alias(name), F.col("component").alias(f"in_{name}"))
        apart = pairs.join(place("a"), "a", "left").join(place("b"), "b", "left").where(F.coalesce("in_a", "a") != F.coalesce("in_b", "b"))
        links = stored(links.union(confirm(apart.join(best, ["a", "b"], "left_anti"))), "confirmed")
    grouped = components(links.union(region_links(docs, nodes, components(links))))

    found = nodes.join(grouped, nodes.doc_id == grouped.node, "left").select("print", F.coalesce("component", "doc_id").alias("component_id"))
    return measured.join(found, "print", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with the smallest id of their group, all columns included."""
    kept = near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document, and whether it is the one to keep."""
    groups = near_duplicate_groups(table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
