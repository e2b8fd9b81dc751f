"""Find documents that contain benchmark passages, word substitutions included.

Spaced seeds look at some of the words in a window and ignore the others, so a seed
still matches where an ignored word was changed. The seeds of all documents are
looked up among those of the benchmark. Around each hit the document is laid beside
the whole benchmark item and the words are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.hashing import HashIndex, MULTIPLIER, blocks, mix, span_hashes, text_buffer
from starmart.llm.storage import small, table

#: Positions that each seed looks at.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 6, 7, 9), (0, 2, 3, 5, 8, 9), (0, 4, 5, 7, 8, 11))
#: The same for items shorter than an overlap. A fifth of their words may differ, so five adjacent ones have one other word at most.
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
#: Words of an overlap, and the share of them that must be equal.
OVERLAP = 13
SAME = 0.8

WORD = np.zeros(256, bool)
WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word in lower case without punctuation, and where each text's words start."""
    data = LOWER[data]
    inside = WORD[data]
    begins = np.ones(len(data) + 1, bool)
    begins[1:-1] = inside[1:] != inside[:-1]
    begins[offsets[offsets < len(data)]] = True
    bounds = np.flatnonzero(begins)
    starts, lengths = bounds[:-1], np.diff(bounds)
    kept = inside[starts] if len(starts) else np.zeros(0, bool)
    return span_hashes(data, starts[kept], lengths[kept]), np.searchsorted(starts[kept], offsets)


def seeds(words: np.ndarray, mask: tuple[int, ...], number: int) -> np.ndarray:
    """The seed of the window that starts at each word, as far as windows fit."""
    count = max(0, len(words) - mask[-1])
    joined = np.full(count, number + 1, np.uint64)
    for at in mask:
        joined = joined * MULTIPLIER + words[at : at + count]
    return mix(joined)


class SeedIndex:
    """The words of some benchmark items and the places of their seeds."""

    def __init__(self, ids: np.ndarray, texts: pa.Array):
        self.ids = ids
        self.words, self.bounds = word_hashes(*text_buffer(texts))
        item = np.repeat(np.arange(len(ids)), np.diff(self.bounds))
        sizes = np.diff(self.bounds)[item]
        found, places, self.masks = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], []
        for number, mask in enumerate(MASKS + SHORT_MASKS):
            hashes = seeds(self.words, mask, number)
            fits = item[: len(hashes)] == item[mask[-1] : mask[-1] + len(hashes)]
            low, high = (5, OVERLAP) if mask in SHORT_MASKS else (OVERLAP, len(item) + 1)
            within = np.flatnonzero(fits & (sizes[: len(hashes)] >= low) & (sizes[: len(hashes)] < high))
            if len(within):
                self.masks.append((number, mask))
                found.append(hashes[within])
                places.append(within)
        hashes, places = np.concatenate(found), np.concatenate(places)
        order = np.argsort(hashes, kind="stable")
        distinct, self.first = np.unique(hashes[order], return_index=True)
        self.places, self.first = places[order], np.append(self.first, len(order))
        self.index = HashIndex()
        self.index.add(distinct)
        self.item = item

    def overlaps(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Text, item, first word in the text, length and equal words of each overlap; ``bounds`` are the texts' first words."""
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        shifts = [np.zeros((0, 3), np.int64)]
        for number, mask in self.masks:
            found = self.index.find(seeds(words, mask, number))
            for some in np.array_split(np.flatnonzero(found >= 0), 1 + len(found) // 100_000):
                counts = self.first[found[some] + 1] - self.first[found[some]]
                starts = np.repeat(self.first[found[some]] - np.cumsum(counts) + counts, counts)
                places = self.places[starts + np.arange(len(starts))]
                at = np.repeat(some, counts)
                shifts.append(np.unique(np.column_stack([text[at], self.item[places], at - places]), axis=0))
        for row, item, shift in np.unique(np.concatenate(shifts), axis=0).tolist():
            low = max(self.bounds[item], bounds[row] - shift)
            high = min(self.bounds[item + 1], bounds[row + 1] - shift)
            same = self.words[low:high] == words[low + shift : high + shift]
            length = min(OVERLAP, int(self.bounds[item + 1] - self.bounds[item]))
            sums = np.concatenate([[0], np.cumsum(same)])
            near = np.flatnonzero(sums[length:] - sums[:-length] >= SAME * length) if len(same) >= length else []
            if len(near):
                first, last = int(near[0]), int(near[-1]) + length
                yield row, item, int(low + shift + first - bounds[row]), last - first, int(sums[last] - sums[first])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, block_bytes: int = 8 << 20) -> DataFrame:
    """Each place where a document repeats a benchmark item: ``doc_id``, ``item_id``, ``first_word``, ``n_words`` and ``n_same``.

    An overlap has a window of 13 words (or the whole of a shorter item) of which four
    fifths are equal; case and punctuation do not count. Items of fewer than five words
    and null texts have none. The benchmark goes to the tasks in blocks of about
    ``block_bytes``, each of which meets all documents, so it may have any size.
    """
    shape = "doc_id long, item_id long, first_word long, n_words long, n_same long"
    result = docs.sparkSession.createDataFrame([], shape)
    for index in benchmark_indexes(benchmark, block_bytes):
        result = result.union(docs.select("doc_id", "text").mapInArrow(search(index), shape))
    return result


def benchmark_indexes(benchmark: DataFrame, block_bytes: int = 8 << 20) -> Iterator[SeedIndex]:
    """Indexes that together hold all items with a text, each of about ``block_bytes`` of them."""
    items = benchmark.where("text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // block_bytes)
    for part in range(parts):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        yield SeedIndex(block["item_id"].to_numpy(), block["text"])


def text_overlaps(index: SeedIndex, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
    """``SeedIndex.overlaps`` for whole texts, worked on in blocks."""
    data, offsets = text_buffer(texts)
    rows = []
    for a, b in blocks(offsets):
        words, bounds = word_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        rows += [(a + row, *rest) for row, *rest in index.overlaps(words, bounds)]
    return rows


def search(index: SeedIndex):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            row, item, first, length, same = np.array(text_overlaps(index, batch["text"]), np.int64).reshape(-1, 5).T
            yield pa.record_batch([batch["doc_id"].take(pa.array(row)), pa.array(index.ids[item]), pa.array(first), pa.array(length), pa.array(same)], ["doc_id", "item_id", "first_word", "n_words", "n_same"])

    return find


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no benchmark item, each judged by the task that reads it."""
    for index in benchmark_indexes(benchmark):
        docs = docs.mapInArrow(keep_clean(index), docs.schema)
    return docs


def keep_clean(index: SeedIndex):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            clean = np.ones(len(batch), bool)
            clean[[row for row, *_ in text_overlaps(index, batch["text"])]] = False
            yield batch.filter(pa.array(clean))

    return keep


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All overlaps of the documents with the benchmark."""
    return benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
