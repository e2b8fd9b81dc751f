"""Token files: each document's ids as short numbers, in document order.

The files are Parquet tables in one folder. ``vocabulary`` lists the token ids by
falling frequency; an id's place there is its rank, so frequent tokens have small
ranks. ``documents`` has one row per document in ascending ``doc_id``: two bits for
each token in ``control`` say whether its rank takes 1, 2, 3 or 4 bytes of ``data``
(lowest byte first). Control bytes lie apart from the data, so a reader finds all
lengths by one table lookup and then picks all tokens at once. The last control
byte is filled up with rank 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.storage import new_path, small, stored, table
from starmart.llm.tokens import text_encoder, tokenizer_file

#: Bytes of each of the four ranks that a control byte describes.
SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of the ranks."""
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint32)
    padded[: len(ranks)] = ranks
    codes = (padded >= 1 << 8).astype(np.uint8) + (padded >= 1 << 16) + (padded >= 1 << 24)
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    four = padded.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), four[np.arange(4) <= codes[:, None]].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ranks that ``pack`` was given."""
    sizes = SIZES[np.frombuffer(control, np.uint8)].reshape(-1)
    four = np.zeros((len(sizes), 4), np.uint8)
    four[np.arange(4) < sizes[:, None]] = np.frombuffer(data, np.uint8)
    return four.view("<u4").reshape(-1)[:count]


def to_planes(ids: np.ndarray) -> bytes:
    """The ids' lowest bytes, then their second ones, and so on: the high planes are mostly zeros and compress well."""
    return ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(planes: pa.BinaryScalar) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    return np.frombuffer(planes.as_buffer(), np.uint8).reshape(4, -1).T.copy().view("<u4").reshape(-1)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode each document's whole text, end it with ``end_id`` and write the token files.

    Null texts count as empty. Rows that share a ``doc_id`` are written one after
    another; a null ``doc_id`` comes first. Other columns are not written.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in small(batches):
            ids, bounds = encoder.encode(batch["text"])
            wide = [to_planes(np.append(ids[a:b], end_id)) for a, b in zip(bounds, bounds[1:], strict=False)]
            yield pa.record_batch([batch["doc_id"], pa.array(wide, pa.binary())], ["doc_id", "ids"])

    encoded = stored(docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary"), "encoded")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in small(batches):
            for ids in batch["ids"]:
                found = np.bincount(from_planes(ids))
                longer = max(len(totals), len(found))
                totals = np.pad(totals, (0, longer - len(totals))) + np.pad(found, (0, longer - len(found)))
        used = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(used), pa.array(totals[used])], ["id", "n"])

    counts = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    by_rank = [row.id for row in counts.orderBy(F.desc("n"), "id").select("id").collect()]  # at most the vocabulary
    spark = docs.sparkSession
    ranked = spark.createDataFrame(list(enumerate(by_rank)), "rank long, id long")
    ranked.coalesce(1).write.parquet(f"{path}/vocabulary")
    ranks = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in small(batches):
            rows = []
            for doc, ids in zip(batch["doc_id"], batch["ids"], strict=True):
                ids = from_planes(ids)
                control, data = pack(ranks[ids])
                rows.append({"part": part, "before": before, "doc_id": doc.as_py(), "n_tokens": len(ids), "control": control, "data": data})
                before += len(ids)
            yield pa.RecordBatch.from_pylist(rows, FILE_SCHEMA)

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shorten, FILE_COLUMNS).write.parquet(f"{path}/documents")


FILE_COLUMNS = "part int, before long, doc_id long, n_tokens long, control binary, data binary"
FILE_SCHEMA = pa.schema(
    [("part", pa.int32()), ("before", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("control", pa.binary()), ("data", pa.binary())]
)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files: ``doc_id``, ``start`` (tokens before it), ``n_tokens`` and ``ids`` (unsigned 32-bit, little-endian)."""
    by_rank = np.array([row.id for row in spark.read.parquet(f"{path}/vocabulary").orderBy("rank").collect()], "<u4")

    def lengthen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            columns = zip(batch["control"].to_pylist(), batch["data"].to_pylist(), batch["n_tokens"].to_pylist(), strict=True)
            ids = pa.array([by_rank[unpack(*row)].tobytes() for row in columns], pa.binary())
            yield pa.record_batch([*(batch[c] for c in ("part", "before", "doc_id", "n_tokens")), ids], ["part", "before", "doc_id", "n_tokens", "ids"])

    files = spark.read.parquet(f"{path}/documents")
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))  # a row for each file
    rows = files.mapInArrow(lengthen, "part int, before long, doc_id long, n_tokens long, ids binary")
    return rows.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids")


def token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and return each one's place, length and checksum."""
    path = new_path(spark, "tokens")
    write_token_files(table(spark, folder, "documents"), path, tokenizer or tokenizer_file("word_bpe_49k.json"), end_id=1)
    back = read_token_files(spark, path)
    return back.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
