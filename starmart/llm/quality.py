"""Score documents for quality with boosted trees over statistics of their whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.boosting import BoostedTrees, fit_boosted_trees
from starmart.llm.hashing import blocks, span_hashes, text_buffer
from starmart.llm.storage import small, stored, table

#: Kinds of bytes whose share of the text is a statistic.
BYTE_GROUPS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "spaces": b" \t",
    "lines": b"\n",
    "stops": b".?",
    "commas": b",;:",
    "shouts": b"!",
    "bars": b"|/\\_",
    "signs": b"#$%&*+<=>@^~",
    "brackets": b"()[]{}\"'",
    "beyond_ascii": bytes(range(128, 256)),
}
STATISTICS = [*BYTE_GROUPS, "bytes", "words", "word_length", "longest_word", "distinct_words", "repeats", "commonest_word", "capitalised", "line_length", "distinct_lines"]
SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
KEPT_SHARE = 0.3


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and texts of the runs of true bytes; a run ends with its text."""
    begins = np.ones(len(inside) + 1, bool)
    begins[1:-1] = inside[1:] != inside[:-1]
    begins[offsets[offsets < len(inside)]] = True
    bounds = np.flatnonzero(begins)
    starts, lengths = bounds[:-1], np.diff(bounds)
    kept = inside[starts]
    return starts[kept], lengths[kept], np.searchsorted(offsets, starts[kept], "right") - 1


def distinct_and_most(texts: np.ndarray, hashes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text, how many different hashes it has and how often the commonest one occurs."""
    order = np.lexsort((hashes, texts))
    texts, hashes = texts[order], hashes[order]
    new = np.ones(len(texts), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    most = np.zeros(count)
    np.maximum.at(most, texts[at], np.diff(np.append(at, len(texts))))
    return np.bincount(texts[at], minlength=count), most


def statistics_of(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` for each text; null and empty texts have zeros."""
    data, offsets = text_buffer(texts)
    parts = [_statistics(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in blocks(offsets)]
    return np.concatenate([np.zeros((0, len(STATISTICS))), *parts])


def _statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    count, sizes = len(offsets) - 1, np.diff(offsets)
    group = np.zeros(256, np.int64)
    for number, members in enumerate(BYTE_GROUPS.values(), 1):
        group[list(members)] = number
    rows = np.repeat(np.arange(count), sizes)
    width = len(BYTE_GROUPS) + 1
    shares = np.bincount(rows * width + group[data], minlength=count * width).reshape(count, width)[:, 1:]
    starts, lengths, texts = runs(~SPACES[data], offsets)
    hashes = span_hashes(data, starts, lengths)
    words = np.bincount(texts, minlength=count)
    distinct, most = distinct_and_most(texts, hashes, count)
    again = (hashes[1:] == hashes[:-1]) & (texts[1:] == texts[:-1])
    longest = np.zeros(count)
    np.maximum.at(longest, texts, lengths)
    capitals = np.bincount(texts, (data[starts] >= 65) & (data[starts] <= 90), count)
    line_starts, line_lengths, line_texts = runs(data != 10, offsets)
    lines = np.bincount(line_texts, minlength=count)
    distinct_lines, _ = distinct_and_most(line_texts, span_hashes(data, line_starts, line_lengths), count)
    per = lambda amount, of: amount / np.maximum(of, 1)
    rest = [
        np.log1p(sizes), np.log1p(words), per(np.bincount(texts, lengths, count), words), np.log1p(longest), per(distinct, words),
        per(np.bincount(texts[1:], again, count), words), per(most, words), per(capitals, words), np.log1p(per(sizes, lines)), per(distinct_lines, lines),
    ]
    return np.column_stack([shares / np.maximum(sizes, 1)[:, None], *rest])


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            rows = statistics_of(batch["text"]).astype(np.float32)
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(STATISTICS), pa.array(rows.ravel()))
            yield pa.record_batch([batch["doc_id"], lists], ["doc_id", "statistics"])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, statistics array<float>")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from training: a fifth, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def fit_quality(measured: DataFrame, labels: DataFrame, max_rows: int = 40_000) -> BoostedTrees:
    """Learn ``labels.quality`` from at most ``max_rows`` labelled documents that are not held out.

    The sample is drawn evenly by a hash of the id. Labels other than 0 and 1 are passed over.
    """
    marked = labels.where(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", "quality")
    drawn = measured.join(marked, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)
    rows = drawn.select("statistics", "quality").toPandas()
    values = np.stack(rows["statistics"]) if len(rows) else np.zeros((0, len(STATISTICS)))
    return fit_boosted_trees(values.astype(float), rows["quality"].to_numpy(float))


def score_documents(measured: DataFrame, model: BoostedTrees) -> DataFrame:
    """``doc_id`` and ``score``, the chance of quality 1, for each row of ``with_statistics``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS)).astype(float)
            yield pa.record_batch([batch["doc_id"], pa.array(model.probability(rows))], ["doc_id", "score"])

    return measured.select("doc_id", "statistics").mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = KEPT_SHARE) -> DataFrame:
    """The documents, all columns included, that score at least ``threshold``."""
    model = fit_quality(with_statistics(docs), labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            rows = statistics_of(batch["text"]).astype(np.float32).astype(float)
            yield batch.filter(pa.array(model.probability(rows) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents, learning from the labels that are not held out."""
    measured = stored(with_statistics(table(spark, folder, "documents")), "statistics")
    model = fit_quality(measured, table(spark, folder, "labels"))
    scored = score_documents(measured, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEPT_SHARE).cast("int").alias("predicted"))
