"""Link near-duplicate vectors: rotated binary codes propose, the original vectors decide.

Iterative quantisation learns rotations after which the signs of a vector's
coordinates are balanced bits that keep close vectors' codes close. Some bits of the
code, other ones each time, are the keys of several hash tables; close vectors share
a key in one of them. Within a bucket, vectors whose codes differ in few bits are
compared by cosine. Only codes are copied to the tables, a few tables at a time, and
vectors follow where a code has a close one, so the disk space does not grow with the
number of tables. Large buckets are cut into parts, and each pair of parts is a piece
of work of its own, so buckets of any size are compared in full and in bounded memory.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.components import components
from starmart.llm.storage import stored, table

#: Vectors of one part of a bucket, and bits of a code.
PART, CODE = 1024, 512
#: Tables filled at once: so many, or more while their rows of about ``ROW`` bytes take less than ``AT_ONCE``.
TABLES, ROW, AT_ONCE = 4, 80, 64 << 20
#: A piece of work: a table, a bucket's key and two of its parts.
CELL = ["number", "key", "low", "high"]


def learn_rotations(sample: np.ndarray, bits: int, rounds: int = 30, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The sample's mean, and as many rotations side by side as ``bits`` need.

    Each starts at random and alternates between the codes nearest to the rotated
    vectors and the rotation nearest to the codes.
    """
    draw = np.random.default_rng(seed)
    mean = sample.mean(0)
    centred, width = sample - mean, sample.shape[1]
    rotations = [np.zeros((width, 0))]
    for _ in range(-(-bits // width)):
        rotation = np.linalg.qr(draw.normal(size=(width, width)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(centred @ rotation > 0, 1.0, -1.0).T @ centred)
            rotation = (left @ right).T
        rotations.append(rotation)
    return mean, np.concatenate(rotations, 1)[:, :bits]


def pairs_at(sample: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs at the similarity: sampled vectors, each with the one so far on the way to another."""
    other = np.roll(sample, 1, 0)
    away = other - (other * sample).sum(1, keepdims=True) * sample
    length = np.linalg.norm(away, axis=1, keepdims=True)
    near = similarity * sample + math.sqrt(1 - similarity**2) * away / np.maximum(length, 1e-12)
    return sample[length[:, 0] > 1e-6], near[length[:, 0] > 1e-6]


def centred_angle(pairs: tuple[np.ndarray, np.ndarray], mean: np.ndarray, similarity: float) -> float:
    """The angle that 99 of 100 pairs at the similarity do not exceed once the mean is subtracted.

    A common direction of all vectors makes it wider than the angle between the vectors themselves.
    """
    one, two = (side - mean for side in pairs)
    sizes = np.linalg.norm(one, axis=1) * np.linalg.norm(two, axis=1)
    sound = sizes > 1e-12
    angles = np.arccos(np.clip((one * two).sum(1)[sound] / sizes[sound], -1, 1))
    return max(math.acos(similarity), float(np.quantile(angles, 0.99)) if len(angles) else 0.0)


def table_shape(count: int, angle: float, missed: float = 1e-4) -> tuple[int, int]:
    """Bits of a key and number of tables for ``count`` vectors.

    A key has a value for about every 256 vectors. There are so many tables that a
    pair at the angle shares no key with a chance of ``missed`` at most, its codes
    differing in more or fewer bits by chance. Where that would compare as many pairs as
    there are, one table with a single bucket holds all.
    """
    bits = min(24, max(4, round(math.log2(max(count, 256) / 256))))
    share = min(angle, 0.9 * math.pi) / math.pi
    differing = np.arange(CODE + 1)
    ways = np.array([math.lgamma(CODE + 1) - math.lgamma(n + 1) - math.lgamma(CODE - n + 1) for n in differing])
    chance = np.exp(ways + differing * math.log(share) + (CODE - differing) * math.log(1 - share))
    apart = 1 - (1 - differing / CODE) ** bits
    tables = 1 + bisect_left(range(1, 1 << bits), True, key=lambda n: chance @ apart**n <= missed)
    return (bits, tables) if tables < 1 << bits else (0, 1)


def table_bits(bits: int, tables: int, seed: int = 4) -> np.ndarray:
    """Which bits of the code are each table's key; all are used equally often."""
    draw = np.random.default_rng(seed)
    return np.concatenate([draw.permutation(CODE) for _ in range(1 + bits * tables // CODE)])[: bits * tables].reshape(tables, bits)


def keys_of(codes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Each code's key in each table."""
    return np.unpackbits(codes, axis=1)[:, places].astype(np.int32) @ (1 << np.arange(places.shape[1], dtype=np.int32))


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def found_first(a: np.ndarray, b: np.ndarray, codes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which of the pairs ``a``-``b`` share no key in the tables of these ``places``, which come before the one at hand."""
    first = np.ones(len(a), bool)
    if len(a) and len(places):
        keys, step = keys_of(codes, places), max(1, (1 << 21) // len(places))
        for start in range(0, len(a), step):
            some = slice(start, start + step)
            first[some] = (keys[a[some]] != keys[b[some]]).all(1)
    return first


def propose_cell(rows: dict[str, np.ndarray], limit: int, places: np.ndarray) -> np.ndarray:
    """Which rows of one bucket's part, or two parts, have a partner whose code differs in ``limit`` bits at most and that no earlier table holds."""
    one, two = np.flatnonzero(rows["part"] == rows["low"]), np.flatnonzero(rows["part"] == rows["high"])
    words = rows["code"].view(np.uint64)
    differing = np.zeros((len(one), len(two)), np.uint16)
    for word in words.T:
        differing += np.bitwise_count(word[one, None] ^ word[two])
    a, b = np.nonzero(differing <= limit)
    a, b = one[a], two[b]
    a, b = a[a != b], b[a != b]
    first = found_first(a, b, rows["code"], places[: rows["number"][0]])
    proposed = np.zeros(len(words), bool)
    proposed[a[first]] = proposed[b[first]] = True
    return proposed


def compare_cell(rows: dict[str, np.ndarray], similarity: float, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For one bucket's part, or two parts: rows with links, their new links and the smallest id connected here.

    A pair counts only in the first table where both share a key.
    """
    one = np.flatnonzero(rows["part"] == rows["low"])
    two = np.flatnonzero(rows["part"] == rows["high"])
    vectors, count = unit(rows["vector"]), len(rows["vec_id"])
    a, b = np.nonzero(vectors[one] @ vectors[two].T >= similarity)
    a, b = one[a], two[b]
    a, b = a[a != b], b[a != b]
    first = found_first(a, b, rows["code"], places[: rows["number"][0]])
    links = np.bincount(a[first], rows["copies"][b[first]], count)
    if rows["low"][0] != rows["high"][0]:
        links += np.bincount(b[first], rows["copies"][a[first]], count)
    root = rows["vec_id"].copy()
    while True:
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        if (root == before).all():
            break
    linked = np.zeros(count, bool)
    linked[a] = linked[b] = True
    return rows["vec_id"][linked], links[linked].astype(np.int64), root[linked]


def cells_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """The rows of each cell with two rows or more, from batches sorted by cell."""

    def split(rows: pa.Table) -> Iterator[dict[str, np.ndarray]]:
        columns = {c: rows[c].to_numpy() for c in rows.column_names if c not in ("code", "vector")}
        columns["code"] = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(len(rows), -1)
        if "vector" in rows.column_names:
            columns["vector"] = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        edges = np.flatnonzero(np.any([np.diff(columns[c]) != 0 for c in CELL], 0)) + 1
        for a, b in zip([0, *edges], [*edges, len(rows)], strict=True):
            if b - a > 1:
                yield {k: v[a:b] for k, v in columns.items()}

    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        last = [batch[c][len(batch) - 1].as_py() for c in CELL]
        same = np.all([batch[c].to_numpy() == v for c, v in zip(CELL, last, strict=True)], 0)
        start = int(same.argmax())  # of the cell that may go on in the next batch
        if start:
            yield from split(pa.Table.from_batches([*kept, batch[:start]]))
            kept = []
        elif kept and any(kept[-1][c][len(kept[-1]) - 1].as_py() != v for c, v in zip(CELL, last, strict=True)):
            yield from split(pa.Table.from_batches(kept))
            kept = []
        kept.append(batch[start:])
    if kept:
        yield from split(pa.Table.from_batches(kept))


def vector_links(vectors: DataFrame, similarity: float = 0.9, max_sample: int = 20_000) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for every row with ``vec_id`` and ``embedding``.

    Null and zero vectors and those with null or non-finite components are alone.
    Only vectors of one length have a cosine, so each length is searched by itself, with
    rotations learned on at most ``max_sample`` of its vectors, drawn evenly by a hash.
    """
    kind = vectors.select("vec_id", "embedding")
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = F.col("embedding").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0)
    groups = kind.where(sound).groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    groups = stored(groups, "vectors")
    widths = groups.groupBy(F.size("embedding").alias("width")).count().where("count > 1").orderBy("width").collect()
    alone = kind.where(~F.coalesce(sound, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = groups.sparkSession.createDataFrame([], "vec_id long, links long, root long")
    for row in widths:
        found = found.union(links_between(groups.where(F.size("embedding") == row["width"]), row["count"], similarity, max_sample))
    totals = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    grouped = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    classes = groups.join(totals, groups["first"] == totals.vec_id, "left").drop("vec_id").join(grouped, F.col("first") == grouped.node, "left")
    classes = classes.select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    return kind.where(sound).join(classes, "embedding").select("vec_id", "n_links", "component_id").union(alone)


def links_between(nodes: DataFrame, count: int, similarity: float, max_sample: int) -> DataFrame:
    """``vec_id``, new ``links`` and ``root`` (smallest id connected there) from each bucket, for ``count`` different vectors of one length."""
    sample = nodes.orderBy(F.xxhash64("first")).limit(max_sample).select("embedding").toPandas()["embedding"]
    sample = unit(np.stack(sample))
    mean, rotation = learn_rotations(sample, CODE)
    code = lambda vectors: np.packbits((vectors - mean) @ rotation > 0, axis=1)
    pairs = pairs_at(sample, similarity)
    bits, tables = table_shape(count, centred_angle(pairs, mean, similarity))
    places = table_bits(bits, tables)
    differing = np.bitwise_count(code(pairs[0]) ^ code(pairs[1])).sum(1, dtype=int)
    limit = math.ceil(differing.mean() + 6 * differing.std()) if bits and len(differing) else CODE

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b[first : first + 1024] for b in batches for first in range(0, len(b), 1024)):
            codes = code(unit(batch["embedding"].flatten().to_numpy().reshape(len(batch), -1)))
            yield pa.record_batch([batch["first"], pa.array([row.tobytes() for row in codes], pa.binary())], ["vec_id", "code"])

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in cells_of(batches):
            some = propose_cell(rows, limit, places)
            if some.any():
                codes = pa.array([row.tobytes() for row in rows["code"][some]], pa.binary())
                yield pa.record_batch([*(pa.array(rows[c][some]) for c in (*CELL, "part", "vec_id")), codes], [*CELL, "part", "vec_id", "code"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in cells_of(batches):
            yield pa.record_batch([pa.array(c) for c in compare_cell(rows, similarity, places)], ["vec_id", "links", "root"])

    by_cell = lambda rows: rows.repartition(*CELL).sortWithinPartitions(*CELL)
    vectors = nodes.select(F.col("first").alias("vec_id"), "copies", F.col("embedding").alias("vector"))
    codes = stored(nodes.select("first", "embedding").mapInArrow(encode, "vec_id long, code binary"), "codes")
    step = max(TABLES, AT_ONCE // (ROW * count))
    found, waiting, rows = [], [], 0
    for start in range(0, tables, step):
        cells = by_cell(bucket_cells(codes, places, start, min(tables, start + step)))
        waiting.append(stored(cells.mapInArrow(propose, "number int, key int, low int, high int, part int, vec_id long, code binary"), "proposed"))
        rows += waiting[-1].count()
        if rows >= count or start + step >= tables:
            close = by_cell(reduce(DataFrame.union, waiting).join(vectors, "vec_id"))
            found.append(stored(close.mapInArrow(compare, "vec_id long, links long, root long"), "links"))
            waiting, rows = [], 0
    return reduce(DataFrame.union, found)


def bucket_cells(codes: DataFrame, places: np.ndarray, start: int, end: int) -> DataFrame:
    """The codes in the tables from ``start`` to ``end``, once for each cell that compares their part of the bucket."""

    def keyed(make: Callable[[int, np.ndarray, pa.RecordBatch], pa.RecordBatch]) -> Callable:
        def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                raw = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(len(batch), CODE // 8)
                for number, keys in enumerate(keys_of(raw, places[start:end]).T, start):
                    yield make(number, keys, batch)

        return file

    def sizes(number: int, keys: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
        values, counts = np.unique(keys, return_counts=True)
        return pa.record_batch([pa.array(np.full(len(values), number, np.int32)), pa.array(values), pa.array(counts)], ["number", "key", "n"])

    def rows(number: int, keys: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([pa.array(np.full(len(keys), number, np.int32)), pa.array(keys), batch["vec_id"], batch["code"]], ["number", "key", "vec_id", "code"])

    counted = codes.mapInArrow(keyed(sizes), "number int, key int, n long").groupBy("number", "key").agg(F.ceil(F.sum("n") / PART).cast("int").alias("parts"))
    filed = codes.mapInArrow(keyed(rows), "number int, key int, vec_id long, code binary")
    # Few buckets have several parts: at most one for every PART rows.
    cells = filed.join(F.broadcast(counted.where("parts > 1")), ["number", "key"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    cells = cells.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return cells.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("other", "parts")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return vector_links(table(spark, folder, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
