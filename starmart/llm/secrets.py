"""Find secrets in texts: by three fixed patterns, and by a network that judges every long string.

The patterns find keys behind a name (``assign``), access key ids (``access``) and
long hexadecimal strings (``hex``). All that they find in the documents, and all
ordinary long words and numbers beside it, are the labelled findings that the network
learns from. It then judges every candidate in its context: what the patterns
found, which stays whatever it says, and all other long strings, of which those it
accepts are of kind ``learned``.
"""

from __future__ import annotations

import copy
import itertools
import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.convolution import CharacterNetwork, encode_windows
from starmart.llm.storage import small, stored, table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "learned")
#: Strings that may be secrets, and harmless ones: words and short numbers, alone or joined by signs.
LONG = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
ORDINARY = re.compile(r"[+/_=-]*(?:(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,8})(?:[+/_=-]+|$))+")
BEFORE, INSIDE = 24, 40
#: Findings that one network of a training round learns from, about.
PART = 50_000

Span = tuple[int, int, str]
JudgedSpan = tuple[int, int, str, float]


def fixed_spans(text: str) -> list[Span]:
    """Start, end and kind of what the patterns find, ordered by start, then kind."""
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return in_order(found)


def in_order(spans: list) -> list:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def value_start(text: str, start: int, kind: str) -> int:
    """Where the secret itself begins; the pattern of ``assign`` starts with its name."""
    return ASSIGN.match(text, start).start(2) if kind == "assign" else start


def windows_of(text: str, start: int, end: int) -> list[str]:
    """The string in overlapping windows that together hold all of it, each with what stands before it."""
    before = text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0")
    return [before + text[at : min(end, at + INSIDE)] for at in range(start, max(start + 1, end - INSIDE // 2), INSIDE // 2)]


@dataclass
class SecretModel:
    network: CharacterNetwork | None
    threshold: float = 1.0
    slope: float = 1.0
    shift: float = 0.0

    def calibrated(self, odds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * odds + self.shift, -500, 500)))

    def probability(self, windows: list[list[str]]) -> np.ndarray:
        """The chance that each string is a secret, by its most telling window; not a number without a network."""
        if self.network is None or not windows:
            return np.full(len(windows), np.nan)
        flat = [w for group in windows for w in group]
        odds = np.concatenate([self.network.log_odds(encode_windows(flat[a : a + 2048], BEFORE + INSIDE)) for a in range(0, len(flat), 2048)])
        return self.calibrated(np.maximum.reduceat(odds, np.cumsum([0, *map(len, windows[:-1])])))


def labelled_findings(docs: DataFrame) -> DataFrame:
    """Windows with label 1 around all that the patterns find, and with label 0 around all harmless words and numbers."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            windows, labels = [], []
            for text in batch["text"].to_pylist():
                found = fixed_spans(text) if text else []
                for start, end, kind in found:
                    windows.append(windows_of(text, value_start(text, start, kind), end)[0])
                    labels.append(1)
                harmless = [span for span in other_strings(text or "", found) if ORDINARY.fullmatch(text, *span)]
                windows += [windows_of(text, *span)[0] for span in harmless]
                labels += [0] * len(harmless)
            order = [zlib.crc32(w.encode()) for w in windows]
            yield pa.record_batch([pa.array(windows, pa.string()), pa.array(labels, pa.int32()), pa.array(order, pa.int64())], ["window", "label", "nth"])

    return docs.select("text").mapInArrow(label, "window string, label int, nth long")


def fit_secrets(findings: DataFrame, recall: float = 0.99, rounds: int = 12) -> SecretModel:
    """Train on all findings but a fifth, which is kept apart.

    In each round every part of the findings goes on from the same weights, and the mean of
    what the parts have learned, by their size, is the next round's start. Training ends when
    the loss of the findings kept apart hardly falls any more. Their log-odds are calibrated
    by logistic regression, and the threshold is the highest that still accepts the share
    ``recall`` of their secrets. Without findings of both labels nothing is accepted.
    """
    findings = stored(findings, "findings")
    kinds = {(row["apart"], row["label"]): row["count"] for row in findings.groupBy((F.col("nth") % 5 == 0).alias("apart"), "label").count().collect()}
    if len(kinds) < 4:
        return SecretModel(None)
    parts = math.ceil(sum(kinds.values()) / PART)
    findings = findings.withColumn("part", (F.floor(F.col("nth") / 5) % parts).cast("int"))
    findings = stored(findings.repartitionByRange(parts, "part").sortWithinPartitions("part", "nth", "window", "label"), "findings")
    network, best = CharacterNetwork(BEFORE), None
    for number in range(rounds):
        network = trained(network, findings.where("nth % 5 <> 0"), number)
        odds, counts = odds_of(network, findings.where("nth % 5 = 0"))
        loss = (counts * np.logaddexp(0, np.outer([1, -1], odds))).sum(1) @ (0.5 / counts.sum(1))
        done = best is not None and loss > best[0] - 0.001
        if best is None or loss < best[0]:
            best = loss, network, odds, counts
        if done:
            break
    _, network, odds, counts = best
    slope, shift = 1.0, 0.0
    for _ in range(200):
        error = counts.sum(0) / (1 + np.exp(-(slope * odds + shift))) - counts[1]
        slope, shift = max(0.01, slope - 0.05 * (error * odds).sum() / counts.sum()), shift - 0.5 * error.sum() / counts.sum()
    model = SecretModel(network, slope=float(slope), shift=float(shift))
    accepted = counts[1][::-1].cumsum()[::-1] >= recall * counts[1].sum()
    model.threshold = float(model.calibrated(odds[accepted].max()))
    return model


def trained(network: CharacterNetwork, findings: DataFrame, number: int) -> CharacterNetwork:
    """The network after one more round: the mean of the weights that the parts reach from its own."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((part, window, label) for batch in batches for part, window, label in zip(*(batch[c].to_pylist() for c in ("part", "window", "label")), strict=True))
        for part, group in itertools.groupby(rows, key=lambda row: row[0]):
            _, windows, labels = zip(*group, strict=True)
            codes = encode_windows(list(windows), BEFORE + INSIDE)
            bare = codes.copy()
            bare[:, :BEFORE] = 0  # so that a secret is known without the words before it
            own = copy.deepcopy(network)
            own.fit(np.concatenate([codes, bare]), np.tile(np.array(labels, float), 2), max(1, 20_000 // len(codes)), 0.004 / (1 + number) ** 0.5, seed=number * 1_000_003 + part)
            values = np.concatenate([w.ravel() for w in own.weights.values()])
            yield pa.record_batch([pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values * len(codes)), pa.array(np.full(len(values), len(codes)))], ["place", "total", "n"])

    learned = findings.select("part", "window", "label").mapInArrow(learn, "place int, total double, n long")
    exact = F.sum(F.col("total").cast("decimal(28,12)")).cast("double")  # the same in any order
    values = np.array([row[1] for row in learned.groupBy("place").agg(exact / F.sum("n")).orderBy("place").collect()])  # one row for each weight
    result = copy.deepcopy(network)
    sizes = np.cumsum([w.size for w in network.weights.values()])[:-1]
    result.weights = {key: part.reshape(w.shape) for (key, w), part in zip(network.weights.items(), np.split(values, sizes), strict=True)}
    return result


def odds_of(network: CharacterNetwork, findings: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds rounded down to hundredths, ascending, and how many findings of label 0 and 1 have each."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = network.log_odds(encode_windows(batch["window"].to_pylist(), BEFORE + INSIDE))
            yield pa.record_batch([pa.array(np.floor(np.clip(odds, -50, 50) * 100).astype(np.int32)), batch["label"]], ["odds", "label"])

    judged = findings.select("window", "label").mapInArrow(judge, "odds int, label int").groupBy("odds")
    found = judged.agg(*(F.count_if(F.col("label") == label) for label in (0, 1))).orderBy("odds").collect()  # 10,001 rows at most
    odds, *counts = np.array(found, float).T
    return odds / 100, np.array(counts)


def other_strings(text: str, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """Start and end of the long strings that touch none of the spans, which come ordered by start."""
    at = reach = 0
    for m in LONG.finditer(text):
        while at < len(spans) and spans[at][0] < m.end():
            reach = max(reach, spans[at][1])
            at += 1
        if reach <= m.start():
            yield m.span()


def all_spans(texts: list[str | None], model: SecretModel) -> list[list[JudgedSpan]]:
    """The spans of each text, of all kinds, with the network's verdict; learned ones do not touch others."""
    rows, candidates, windows = [], [], []
    for row, text in enumerate(texts):
        fixed = fixed_spans(text) if text else []
        for start, end, kind in [*fixed, *((*span, "learned") for span in other_strings(text or "", fixed))]:
            rows.append(row)
            candidates.append((start, end, kind))
            windows.append(windows_of(text, value_start(text, start, kind), end))
    spans = [[] for _ in texts]
    for row, candidate, chance in zip(rows, candidates, model.probability(windows).tolist(), strict=True):
        if candidate[2] != "learned" or chance >= model.threshold:
            spans[row].append((*candidate, chance))
    return [in_order(found) for found in spans]


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("probability", pa.float64())]))


def secret_spans(docs: DataFrame, model: SecretModel) -> DataFrame:
    """``doc_id`` and ``spans`` (``start``, ``end``, ``kind``, ``probability``) of every document, in code points, end exclusive. Null texts have none."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            found = all_spans(batch["text"].to_pylist(), model)
            spans = pa.array([[dict(zip(("start", "end", "kind", "probability"), s, strict=True)) for s in row] for row in found], SPANS)
            yield pa.record_batch([batch["doc_id"], spans], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, spans array<struct<start:long,end:long,kind:string,probability:double>>")


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The documents with each stretch of secrets replaced by ``mark`` and ``n_chars``, if there, counted anew."""
    model = fit_secrets(labelled_findings(docs))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            texts = batch["text"].to_pylist()
            for row, spans in enumerate(all_spans(texts, model)):
                text, done, parts = texts[row], 0, []
                for start, end, *_ in spans:
                    if start >= done:
                        parts += [text[done:start], mark]
                    done = max(done, end)
                texts[row] = "".join(parts) + text[done:] if spans else text
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, batch["text"].type))

    replaced = docs.mapInArrow(replace, docs.schema)
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else replaced


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in all documents, and how many finds of the patterns the network doubts."""
    docs = table(spark, folder, "documents")
    model = fit_secrets(labelled_findings(docs))
    found = secret_spans(docs, model)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *(count(kind) for kind in KINDS[:3]),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "learned")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"), count("learned"),
        F.size(F.filter("spans", lambda s: s["probability"] < model.threshold)).cast("long").alias("n_doubtful"),
    )
