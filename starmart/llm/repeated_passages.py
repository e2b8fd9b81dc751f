"""Remove every passage of 400 bytes or more that also occurs elsewhere in the corpus.

Which 400-byte strings recur is read from sorted suffixes: equal strings stand side
by side there. So that each part of the corpus can be sorted on its own, texts are
cut at anchors. An anchor is the place in a window of 400 bytes whose 80 bytes have
the least hash. Equal windows have the same anchor at the same place, so all
occurrences of a string meet in the part that its anchor's hash names. The bytes
around an anchor that can belong to such a window are its context. Anchors that occur
once hold no repeats, equal contexts are repeats as a whole, and only different
contexts of one anchor are left for sorting. Where an anchor has very many of them,
they are told apart by more of the bytes that a common window would need. Where very
many share those too, each of their windows is counted by its hash, which needs no
place where all of them meet.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.hashing import BYTE_VALUES, mix, powers, text_buffer
from starmart.llm.storage import small, stored, table
from starmart.llm.suffixes import sorted_suffixes

LENGTH = 400
ANCHOR = 80
#: How far a window can begin before its anchor.
REACH = LENGTH - ANCHOR
#: Window starts that are looked at together; their places fit in the low bits of a hash.
SEGMENT = 1 << 18
PLACE = np.uint64((1 << 21) - 1)
#: Bytes of contexts that are sorted together, unless one anchor has more.
SHARD = 1 << 20
#: Contexts of one anchor above which they are dealt out by the bytes beside it too, and into how many kinds of windows.
CROWD = 500
KINDS = 4
#: Starts of windows, counted from the anchor, that are sorted together.
FEW = 41


class SpanHasher:
    """Hashes of any spans of one stretch of bytes, from sums over its beginnings."""

    def __init__(self, data: np.ndarray):
        self.size = 2 * SEGMENT if len(data) < 2 * SEGMENT else len(data)
        self.powers = powers(self.size + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * self.powers[: len(data)])])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.powers[self.size - starts])


def anchors_of(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Text, place of the anchor and end of its context in the text, and hashes of anchor and context, for each anchor."""
    before = np.zeros(0, np.int64)
    for first in range(0, len(data) - LENGTH + 1, SEGMENT):
        low = max(0, first - REACH)
        high = min(len(data), first + SEGMENT + 2 * LENGTH)
        hasher = SpanHasher(data[low:high])
        count = min(len(data) - LENGTH + 1, first + SEGMENT) - first  # windows that start in the segment
        places = np.arange(count + REACH)
        least = hasher(places + first - low, places + first - low + ANCHOR) & ~PLACE | places.astype(np.uint64)
        for step in (1, 2, 4, 8, 16, 32, 64, 128, REACH + 1 - 256):
            least = np.minimum(least[:-step], least[step:])
        starts = np.arange(first, first + count)
        inside = starts + LENGTH <= offsets[np.searchsorted(offsets, starts, "right")]
        at = np.unique(least[inside] & PLACE).astype(np.int64) + first
        at, before = at[~np.isin(at, before)], at  # windows of both segments may have the same anchor
        text = np.searchsorted(offsets, at, "right") - 1
        start, end = np.maximum(offsets[text], at - REACH), np.minimum(offsets[text + 1], at + LENGTH)
        anchor = hasher(at - low, at - low + ANCHOR)
        context = hasher(start - low, end - low) ^ mix((at - start).astype(np.uint64) * np.uint64(4096) + (end - at).astype(np.uint64))
        yield text, at - offsets[text], end - offsets[text], anchor.view(np.int64), context.view(np.int64)


def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small(batches):
        for text, *columns in anchors_of(*text_buffer(batch["text"])):
            yield pa.record_batch([batch["doc_id"].take(pa.array(text)), *map(pa.array, columns)], ["doc_id", "place", "end", "anchor", "context"])


def core(place: int, begin: int, raw: bytes, low: int, high: int) -> bytes | None:
    """The bytes that lie in every window starting ``low`` to ``high - 1`` bytes before the anchor; None if the context lacks some."""
    first, last = place - low - begin, place - high + 1 + LENGTH - begin
    return raw[first:last] if 0 <= first and last <= len(raw) else None


def window_range(kind: int) -> tuple[int, int]:
    """The least and the end of the distances from window start to anchor that a kind covers; kind -1 covers all."""
    return (0, REACH + 1) if kind < 0 else ((REACH + 1) * kind // KINDS, (REACH + 1) * (kind + 1) // KINDS)


def find_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each context and kind of windows, a hash of the bytes that all such windows have."""
    schema = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int64()), ("end", pa.int64()), ("kind", pa.int32())])
    for batch in small(batches, SHARD):
        rows = []
        for doc, text, places in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["places"].to_pylist(), strict=True):
            whole = (text or "").encode()
            for p in places:
                start = max(0, p["place"] - REACH)
                for kind in range(KINDS):
                    common = core(p["place"], start, whole[start : p["end"]], *window_range(kind))
                    if common is not None:
                        key = int.from_bytes(blake2b(common, digest_size=8, salt=bytes([kind])).digest(), "little", signed=True)
                        rows.append((key, doc, p["place"], p["end"], kind))
        columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema)


def cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each context that windows of its kind can have."""
    schema = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int64()), ("start", pa.int64()), ("bytes", pa.binary())])
    for batch in small(batches, SHARD):
        rows = []
        for doc, text, places in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["places"].to_pylist(), strict=True):
            whole = (text or "").encode()
            for p in places:
                low, high = window_range(p["kind"])
                start = max(0, p["place"] - high + 1)
                rows.append((p["anchor"], doc, p["place"], start, whole[start : min(p["end"], p["place"] - low + LENGTH)]))
        columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema)


def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Document, start and hash of each window of the contexts. The anchor's place in the window is part of the hash, so each anchor gives a window another one."""
    for batch in small(batches, SHARD):
        for doc, text, places in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["places"].to_pylist(), strict=True):
            whole = np.frombuffer((text or "").encode(), np.uint8)
            for first in range(0, len(places), 1000):
                starts, hashes = [], []
                for p in places[first : first + 1000]:
                    low, high = window_range(p["kind"])
                    start = max(0, p["place"] - high + 1)
                    at = np.arange(max(0, min(p["end"] - LENGTH, p["place"] - low) + 1 - start))
                    starts.append(at + start)
                    hashes.append(SpanHasher(whole[start : p["end"]])(at, at + LENGTH) ^ mix((p["place"] - start - at).astype(np.uint64)))
                starts = np.concatenate(starts)
                yield pa.record_batch([pa.array(np.full(len(starts), doc)), pa.array(starts), pa.array(np.concatenate(hashes).view(np.int64))], ["doc_id", "start", "window"])


def join_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches that windows cover, given the starts as bits of blocks of 64 places."""
    for batch in small(batches):
        bits = np.unpackbits(batch["starts"].to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        edges = np.diff(np.pad(bits, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, begin), end = np.nonzero(edges == 1), np.nonzero(edges == -1)[1]
        first = batch["block"].to_numpy()[row] * 64
        yield pa.record_batch([batch["doc_id"].take(pa.array(row)), pa.array(first + begin), pa.array(first + end - 1 + LENGTH)], ["doc_id", "start", "end"])


def repeats_in(contexts: list[bytes], docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and end of the stretches covered by strings that start at two places at least."""
    data = np.frombuffer(b"\0".join(contexts) + b"\0", np.uint8)
    sizes = np.fromiter(map(len, contexts), np.int64, len(contexts)) + 1
    firsts = np.cumsum(sizes) - sizes
    characters = data.astype(np.int16) + 1
    characters[firsts + sizes - 1] = 0
    owner = np.repeat(np.arange(len(contexts), dtype=np.int32), sizes)
    order = sorted_suffixes(characters, LENGTH)
    order = order[order + LENGTH < (firsts + sizes)[owner[order]]]
    if not len(order):
        return docs[:0], starts[:0], starts[:0]
    hashes = SpanHasher(data)(order, order + LENGTH)
    groups = np.concatenate([[0], np.flatnonzero(hashes[1:] != hashes[:-1]) + 1])
    names = np.unique(docs, return_inverse=True)[1]
    place = names[owner[order]] * (1 << 40) + starts[owner[order]] + order - firsts[owner[order]]
    twice = np.minimum.reduceat(place, groups) < np.maximum.reduceat(place, groups)
    again = np.zeros(len(data) + 1, bool)
    again[order[np.repeat(twice, np.diff(np.append(groups, len(order))))]] = True
    edges = np.flatnonzero(np.diff(np.concatenate([[False], again]).astype(np.int8)))
    begin, end = edges[::2], edges[1::2] - 1 + LENGTH
    at = owner[begin]
    return docs[at], starts[at] + begin - firsts[at], starts[at] + end - firsts[at]


def aligned_repeats(rows: list[tuple[int, int, int, bytes]]) -> Iterator[tuple[int, int, int]]:
    """As ``repeats_in``, for any number of contexts, given as document, anchor's place, context's start and bytes.

    Equal windows have their anchor at the same place. So contexts are first parted by
    the bytes that a common window would need, for ever fewer kinds of windows at once.
    This leaves out contexts that share too little and finds equal parts; what is left
    is sorted. A group too large to sort is parted down to single windows, which are
    equal or not.
    """
    work, unsorted, size = [(rows, 0, REACH + 1)], [], 0
    while work:
        rows, low, high = work.pop()
        equal = defaultdict(set)
        for doc, place, start, raw in rows:
            first = max(start, place - high + 1)
            part = raw[first - start : place - low + LENGTH - start]
            if len(part) >= LENGTH:
                equal[place - first, part].add((doc, place, first))
        for (_, part), places in equal.items():
            if len(places) > 1:
                yield from ((doc, first, first + len(part)) for doc, _, first in places)
        rows = [(*min(places), part) for (_, part), places in equal.items()]
        count = sum(len(part) for *_, part in rows)
        if len(rows) > 1 and high - low <= FEW and count <= SHARD:
            unsorted += rows
            size += count
        elif len(rows) > 1 and high - low > 1:
            middle = (low + high) // 2
            for least, most in ((low, middle), (middle, high)):
                groups = defaultdict(list)
                for row in rows:
                    groups[core(*row[1:], least, most)].append(row)
                groups.pop(None, None)
                together = []
                for group in groups.values():
                    if len(group) > 1:
                        together += group
                    if len(together) * LENGTH > SHARD:
                        work.append((together, least, most))
                        together = []
                work.append((together, least, most))
        if unsorted and (size > SHARD or not work):
            docs, _, starts, parts = zip(*unsorted, strict=True)
            yield from zip(*(c.tolist() for c in repeats_in(parts, np.array(docs), np.array(starts))), strict=True)
            unsorted, size = [], 0


def sort_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the contexts of whole anchors together, about a shard at a time; rows come ordered by anchor."""
    held: list[pa.RecordBatch] = []

    def work(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        columns = [rows[name].to_pylist() for name in ("doc_id", "place", "start", "bytes")]
        found = aligned_repeats(list(zip(*columns, strict=True)))
        while part := list(islice(found, 1 << 16)):
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*part, strict=True)], ["doc_id", "start", "end"])

    for batch in small(batches, SHARD // 2):
        held.append(batch)
        if sum(b["bytes"].nbytes for b in held) >= SHARD and held[0]["anchor"][0] != batch["anchor"][-1]:
            rows = pa.Table.from_batches(held)
            anchor = rows["anchor"].to_numpy()
            last = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
            yield from work(rows[:last])
            held = rows[last:].to_batches()
    if held and sum(map(len, held)):
        yield from work(pa.Table.from_batches(held))


def parted_contexts(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """Contexts that may share a window with others of the same ``anchor``: ``doc_id``, ``place``, ``end``, ``kind`` of windows, and whether they are ``many``.

    The contexts of a crowded anchor are grouped by the core of each kind of windows instead.
    """
    several = contexts.groupBy("anchor").agg(F.count("*").alias("contexts"), F.min("n").alias("least")).where("contexts > 1 and least = 1")
    found = contexts.join(several.select("anchor", (F.col("contexts") > CROWD).alias("crowded")), "anchor")
    crowded = found.where("crowded").groupBy("at.doc_id").agg(F.collect_list(F.struct("at.place", "at.end")).alias("places"))
    cores = docs.select("doc_id", "text").join(crowded.hint("merge"), "doc_id").mapInArrow(find_cores, "anchor long, doc_id long, place long, end long, kind int")
    cores = stored(cores, "cores")
    shared = cores.groupBy("anchor").count().where("count > 1").select("anchor", (F.col("count") > CROWD).alias("many"))
    return found.where("not crowded").select("anchor", "at.*", F.lit(-1).alias("kind"), F.lit(False).alias("many")).unionByName(cores.join(shared, "anchor"))


def repeated_windows(texts: DataFrame) -> DataFrame:
    """The stretches covered by windows that start at two places at least, given texts with the ``places`` of contexts."""
    windows = stored(texts.mapInArrow(hash_windows, "doc_id long, start long, window long"), "windows")
    at = F.xxhash64("doc_id", "start")
    again = windows.groupBy("window").agg(F.min(at).alias("one"), F.max(at).alias("other")).where("one < other").select("window")
    starts = windows.join(again, "window", "left_semi").groupBy("doc_id", F.expr("start div 64").alias("block")).agg(F.expr("bit_or(shiftleft(1L, cast(start % 64 as int)))").alias("starts"))
    return starts.mapInArrow(join_windows, "doc_id long, start long, end long")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` (bytes, end exclusive) of stretches to remove; they may overlap.

    Together they cover each byte of a 400-byte string that also starts anywhere
    else. Rows that share a ``doc_id`` and text count as two documents.
    """
    anchors = stored(docs.select("doc_id", "text").mapInArrow(find_anchors, "doc_id long, place long, end long, anchor long, context long"), "anchors")
    contexts = stored(anchors.groupBy("anchor", "context").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "place", "end")).alias("at")).where("anchor is not null"), "contexts")
    whole = anchors.join(contexts.where("n > 1").select("anchor", "context"), ["anchor", "context"], "left_semi").select("doc_id", F.greatest(F.col("place") - REACH, F.lit(0)).alias("start"), "end")
    parted = stored(parted_contexts(docs, contexts), "parted")

    def texts(some: DataFrame) -> DataFrame:
        places = some.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "place", "end", "kind")).alias("places"))
        return docs.select("doc_id", "text").join(places.hint("merge"), "doc_id")

    cut = texts(parted.where("not many")).mapInArrow(cut_contexts, "anchor long, doc_id long, place long, start long, bytes binary")
    parts = cut.repartition("anchor").sortWithinPartitions("anchor")
    return whole.union(parts.mapInArrow(sort_contexts, "doc_id long, start long, end long")).union(repeated_windows(texts(parted.where("many"))))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes of every document; a null text is empty."""
    spans = stored(repeated_spans(docs), "spans").groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            merged, kept, sizes = [], [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                raw, joined, parts, done = (text or "").encode(), [], [], 0
                for span in spans or []:
                    if joined and span["start"] <= joined[-1]["end"]:
                        joined[-1]["end"] = max(joined[-1]["end"], span["end"])
                    else:
                        joined.append(dict(span))
                for span in joined:
                    parts.append(raw[done : span["start"]])
                    done = span["end"]
                merged.append(joined)
                kept.append(b"".join([*parts, raw[done:]]))
                sizes.append(len(raw))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(merged, kind), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    joined = docs.select("doc_id", "text").join(spans.hint("merge"), "doc_id", "left")
    return joined.mapInArrow(remove, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages take from each document, and a checksum of what is left."""
    cleaned = remove_repeats(table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
