"""Draw documents whose wording is like that of a target set.

Each document is weighed by how much likelier its hashed runs of one to three words
are among the target texts than among all documents. Gumbel noise on the weights
makes the highest scores a sample without replacement in proportion to them.

Words are found on the UTF-8 bytes as they are: a table of 256 bytes lower-cases
letters and blanks separators, and splitting at blanks leaves the words. The checksum
of a run goes on from that of the run without its last word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from math import floor, log
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.storage import small, stored, table
from starmart.operators.keys import positional_index_counted

BUCKETS = 10_000
#: Digits, a-z and all bytes beyond ASCII stay, A-Z become a-z, everything else is a blank.
WORD_BYTES = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32 for b in range(256))


def runs_by_piece(text: str | None, most: int = 1 << 20) -> Iterator[tuple[int, list[int]]]:
    """Number of words and buckets of the runs of words for each piece of the text.

    Pieces end between words after about ``most`` bytes, so memory does not depend on
    the text's length; runs across pieces are counted in the later one.
    """
    data = (text or "").encode("utf-8", "replace").translate(WORD_BYTES)
    start, before = 0, []
    while start < len(data):
        end = data.find(b" ", start + most)
        end = end if end >= 0 else len(data)
        new = data[start:end].split()
        words, known = before + new, len(before)
        following = [b" " + word for word in words]
        one = list(map(crc32, words))
        two = list(map(crc32, following[1:], one))
        three = map(crc32, following[2:], two)
        runs = [*one[known:], *two[max(0, known - 1) :], *three]
        yield len(new), [run % BUCKETS for run in runs]
        start, before = end, words[-2:]


def bucket_counts(texts: DataFrame) -> Counter:
    """How many runs of words all the texts have in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in small(batches):
            for text in batch["text"]:
                for _, buckets in runs_by_piece(text.as_py()):
                    counts.update(buckets)
        yield pa.record_batch([pa.array(counts.keys(), pa.int32()), pa.array(counts.values(), pa.int64())], ["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    return Counter({row.bucket: row.n for row in sums.collect()})  # at most one row for each bucket


def gains_of(target: Counter, source: Counter) -> list[int]:
    """What a run in each bucket adds to a document's weight: 1,000 times the log of the smoothed likelihood ratio."""
    t, s = float(target.total() + BUCKETS), float(source.total() + BUCKETS)
    return [floor(1000 * log((target[b] + 1) * s / ((source[b] + 1) * t))) for b in range(BUCKETS)]


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise, scaled like the gains, that depends on the id and the seed only."""
    drawn = int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return floor(-1000 * log(-log((drawn + 0.5) / 2**32)))


def importance_scores(docs: DataFrame, target: DataFrame, seed: int = 42) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of each document.

    ``target`` has a column ``text``. Null texts and texts without words weigh 0.
    """
    gains = gains_of(bucket_counts(target), bucket_counts(docs))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                words = features = weight = 0
                for count, buckets in runs_by_piece(text.as_py()):
                    words += count
                    features += len(buckets)
                    weight += sum(map(gains.__getitem__, buckets))
                rows.append((words, features, weight, weight + noise(doc_id, seed)))
            columns = zip(*rows, strict=True) if rows else [()] * 4
            yield pa.record_batch([batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long, score long")


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """``importance_scores`` with ``rank``, from 1, for the documents drawn, and null for the others.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are
    drawn, rounded down; equal scores go by ``doc_id``. Rows of a repeated id are drawn
    one by one.
    """
    scored = stored(importance_scores(docs, target, seed), "importance")
    long_enough = scored.where(F.col("n_words") >= least_words)
    ranked, count = positional_index_counted(long_enough, [F.desc("score"), F.asc_nulls_first("doc_id")], "rank")
    drawn = F.when(F.col("rank") <= percent * count // 100, F.col("rank"))
    short = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", drawn).union(short)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """The drawn documents, all columns included; of a repeated id, all rows are kept if one is drawn."""
    drawn = importance_ranks(docs, target, percent, least_words, seed).where("rank is not null").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi").select(docs.columns)


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weigh all documents by their likeness to the benchmark texts and draw one in twenty."""
    ranked = importance_ranks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
