"""Pack documents into training sequences of a fixed number of tokens.

The plan is made from the histogram of piece lengths alone, which is never longer
than a sequence: patterns of up to three lengths that fill a sequence exactly are
enumerated, non-negative least squares fits how often to repeat each so that
together they use up the histogram, the counts are rounded, and best fit packs the
pieces that are left. Spark then numbers the pieces of each length and gives each
its place in the plan, so no piece passes through the driver.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.storage import small, stored, table
from starmart.llm.tokens import text_encoder, tokenizer_file


def exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """All sets of one to three present lengths that fill a sequence; unused entries are 0."""
    capacity = len(histogram) - 1
    present = np.flatnonzero(histogram)
    first, second = np.meshgrid(present, np.concatenate([[0], present]), indexing="ij")
    third = capacity - first - second
    fits = (first >= second) & (second >= third) & (third >= 0)
    first, second, third = first[fits], second[fits], third[fits]
    fits = (third == 0) | (histogram[third] > 0)
    return np.stack([first[fits], second[fits], third[fits]], 1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """How often to repeat each pattern, by non-negative least squares with multiplicative steps."""
    wanted = histogram.astype(float)
    wanted[0] = 0
    used = patterns > 0
    repeats = np.full(len(patterns), wanted.sum() / max(1, len(patterns)) / 3)
    target = (wanted[patterns] * used).sum(1)
    for _ in range(rounds):
        made = np.bincount(patterns.ravel(), (repeats[:, None] * used).ravel(), len(histogram))
        repeats *= target / np.maximum((made[patterns] * used).sum(1), 1e-12)
    return repeats


def plan_patterns(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths with their repeat counts that use each piece of the histogram once.

    ``histogram[n]`` is the number of pieces of n tokens; the last entry is a full sequence.
    """
    capacity = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []
    patterns = exact_patterns(left)
    repeats = fit_repeats(patterns, left)
    for at in np.argsort(-repeats, kind="stable"):
        if repeats[at] < 0.5:
            break
        lengths, needed = np.unique(patterns[at][patterns[at] > 0], return_counts=True)
        count = min(int(repeats[at] + 0.5), int((left[lengths] // needed).min()))
        if count > 0:
            left[lengths] -= count * needed
            plan.append((tuple(int(n) for n in patterns[at] if n), count))
    # Best fit, longest first: sequences of the same pattern are kept together as one entry.
    spaces: list[int] = []
    opened: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def keep(pattern: tuple[int, ...], count: int) -> None:
        space = capacity - sum(pattern)
        if space not in opened:
            insort(spaces, space)
            opened[space] = []
        opened[space].append((pattern, count))

    for length in range(capacity, 0, -1):
        count = int(left[length])
        while count:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                pattern, there = opened[space].pop()
                if not opened[space]:
                    del opened[space], spaces[at]
                used = min(count, there)
                if used < there:
                    keep(pattern, there - used)
                keep((*pattern, length), used)
            else:
                fit = capacity // length
                used = count - count % fit if count >= fit else count
                keep((length,) * min(fit, count), max(1, used // fit))
            count -= used
    return plan + [entry for group in opened.values() for entry in group]


@dataclass
class Slots:
    """The plan by length: the k-th piece of a length finds its slot by ``key``."""

    key: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    SHIFT = 1 << 42

    @classmethod
    def of(cls, plan: list[tuple[tuple[int, ...], int]], capacity: int) -> Slots:
        taken = [0] * (capacity + 1)
        rows, base = [], 0
        for pattern, count in plan:
            offset = 0
            for length in pattern:
                rows.append((length * cls.SHIFT + taken[length], base, offset))
                taken[length] += count
                offset += length
            base += count
        return cls(*np.array(sorted(rows), np.int64).reshape(-1, 3).T)

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wanted = length * self.SHIFT + number
        at = np.searchsorted(self.key, wanted, "right") - 1
        return self.sequence[at] + wanted - self.key[at], self.offset[at]


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens, given their ``length``.

    Each sequence is filled from offset 0 without gaps. Sequence ids run from 0.
    ``pieces`` may have any columns but those and ``task``, ``nth`` and ``before``.
    """
    columns = pieces.columns

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch["length"].to_numpy()
            order = np.argsort(lengths, kind="stable")
            counts = np.bincount(lengths, minlength=capacity + 1)
            nth = np.empty(len(lengths), np.int64)
            nth[order] = np.arange(len(lengths)) - np.repeat(np.cumsum(counts) - counts, counts)
            nth += seen[lengths]
            seen += counts
            yield pa.record_batch([*batch.columns, pa.array(np.full(len(lengths), task, np.int32)), pa.array(nth)], [*columns, "task", "nth"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    numbered = stored(pieces.mapInArrow(number, f"{kinds}, task int, nth long"), "pieces")
    counts = numbered.groupBy("task", "length").count()
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("task", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))

    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect():  # a row for each length at most
        histogram[row.length] = row.n
    slots = Slots.of(plan_patterns(histogram), capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = slots.find(batch["length"].to_numpy(), batch["nth"].to_numpy() + batch["before"].to_numpy())
            yield pa.record_batch([*(batch[c] for c in columns), pa.array(sequence), pa.array(offset)], [*columns, "sequence_id", "offset"])

    return numbered.join(bases, ["task", "length"]).mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def token_pieces(docs: DataFrame, capacity: int, tokenizer: str, end_id: int) -> DataFrame:
    """Each document's ids (``end_id`` last) in pieces of at most ``capacity``; of a cut document only the first is shorter.

    Null texts count as empty and give ``end_id`` alone. ``ids`` holds unsigned
    32-bit little-endian numbers; ``start`` counts the document's ids before the piece.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in small(batches):
            flat, bounds = encoder.encode(batch["text"])
            row, piece, start, length, parts = [], [], [], [], []
            for at, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                ids = np.append(flat[a:b], end_id).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                edges = [0, *range(first, len(ids) + 1, capacity)]
                for n, (c, d) in enumerate(zip(edges, edges[1:], strict=False)):
                    row.append(at), piece.append(n), start.append(c), length.append(d - c), parts.append(ids[c:d].tobytes())
            yield pa.record_batch(
                [batch["doc_id"].take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(parts, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def packed_documents(docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = token_pieces(docs, capacity, tokenizer or tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_documents(table(spark, folder, "documents"))
