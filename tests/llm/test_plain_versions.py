"""Corpus queries against plain versions in Python, on texts and credentials made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import embedding_duplicates, near_duplicates, secrets
from starmart.llm.convolution import CharacterNetwork, encode_windows
from starmart.llm.decontamination import SeedIndex, benchmark_overlaps, text_overlaps
from starmart.llm.embedding_duplicates import vector_links
from starmart.llm.quality import BYTE_GROUPS, quality_scores, statistics_of

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " \n\t ", "One", "a a a B", "Ça va? a\x1cb\n\nline two\nline two\n", "x" * 5000, "tab\there 12,5 (€)\r\n"]


def texts_of(words: list[str], seed: int, count: int, size: int) -> list[str]:
    random = np.random.default_rng(seed)
    return [" ".join(random.choice(words, size)) for _ in range(count)]


@pytest.mark.parametrize("size", range(5, 16))
def test_items_with_a_fifth_of_their_words_changed_are_found(size):
    item = [f"w{i}" for i in range(size)]
    index = SeedIndex(np.array([7]), pa.array([" ".join(item)]))
    changed = list(itertools.combinations(range(size), min(2, size // 5)))
    texts = [" ".join("other" if i in some else w for i, w in enumerate(item)) for some in changed]
    assert {row for row, *_ in text_overlaps(index, pa.array(texts))} == set(range(len(texts)))


def plain_overlaps(text: list[str], item: list[str]) -> list[tuple[int, int, int]]:
    """First word, length and equal words of the overlap in each alignment of a text and an item."""
    length, found = min(13, len(item)), []
    for shift in range(length - len(item), len(text) - length + 1) if len(item) >= 5 else []:
        places = range(max(0, -shift), min(len(item), len(text) - shift))
        same = [item[at] == text[at + shift] for at in places]
        near = [i for i in range(len(same) - length + 1) if 5 * sum(same[i : i + length]) >= 4 * length]
        if near:
            stretch = same[near[0] : near[-1] + length]
            found.append((places[0] + near[0] + shift, len(stretch), sum(stretch)))
    return found


def test_overlaps_against_all_alignments(spark):
    few = ["a", "b", "c"]
    texts = [*texts_of(few, 1, 40, 30), *texts_of(few, 2, 5, 4), None, "", "A, b. C a b"]
    items = [*texts_of(few, 3, 4, 6), *texts_of(few, 4, 4, 11), *texts_of(few, 5, 4, 16), "a b c a", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = benchmark_overlaps(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    split = lambda text: re.findall("[a-z]+", (text or "").lower())
    expected = Counter((d, i, *o) for d, t in enumerate(texts) for i, b in enumerate(items) for o in plain_overlaps(split(t), split(b)))
    assert expected
    assert Counter(map(tuple, found)) == expected


def test_one_outsider_does_not_multiply_its_region(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART", 4)
    docs = spark.createDataFrame([(i, f"some words of text {i}") for i in range(41)], "doc_id long, text string")
    nodes = spark.createDataFrame([(i, 1, bytearray(2 * near_duplicates.VALUES)) for i in range(41)], "doc_id long, n long, signature binary")
    grouped = spark.createDataFrame([(i, 0) for i in range(1, 40)], "node long, component long")
    cells = near_duplicates.region_cells(docs, nodes, grouped).groupBy("region", "doc_id").count().collect()
    regions = near_duplicates.VALUES // near_duplicates.SHARED
    assert len(cells) == 41 * regions
    assert {r["count"] for r in cells if r.doc_id < 40} == {1}
    assert {r["count"] for r in cells if r.doc_id == 40} == {11}


def test_shingle_sets_are_deleted_before_regions_are_compared(spark, monkeypatch):
    words = [f"w{n}" for n in range(60)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[1:])), (3, "alone")], "doc_id long, text string")
    left, compare = [], near_duplicates.region_links

    def look(*tables):
        folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        left.extend(Path(folder.removeprefix("file:")).glob("sets-*"))
        return compare(*tables)

    monkeypatch.setattr(near_duplicates, "region_links", look)
    assert sorted(near_duplicates.near_duplicate_groups(docs).select("doc_id", "component_id").collect()) == [(1, 1), (2, 1), (3, 3)]
    assert not left


def test_vectors_of_each_length_are_linked(spark):
    random = np.random.default_rng(9)
    rows = []
    for width, count in ((8, 30), (5, 12), (3, 1)):
        base = random.normal(size=(count, width))
        rows += [v.tolist() for v in (*base, *(base * 2 + 0.01))]
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in vector_links(frame).collect()}
    cosine = lambda a, b: len(a) == len(b) and np.dot(a, b) / math.sqrt(np.dot(a, a) * np.dot(b, b)) >= 0.9
    assert found == {i: sum(cosine(a, b) for b in rows) - 1 for i, a in enumerate(rows)}


def test_vectors_are_not_copied_to_every_table(spark, monkeypatch):
    vectors = np.random.default_rng(11).normal(size=(3000, 32))
    vectors[1] = vectors[0] + 0.01
    copied, write = [], embedding_duplicates.stored

    def noted(rows, name):
        table = write(rows, name)
        copied.extend([table.count()] if {"vector", "embedding"} & set(table.columns) else [])
        return table

    monkeypatch.setattr(embedding_duplicates, "stored", noted)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    assert {r.vec_id: r.n_links for r in vector_links(frame).where("n_links > 0").collect()} == {0: 1, 1: 1}
    assert sum(copied) == len(vectors)


def plain_statistics(text: str | None) -> list[float]:
    raw = (text or "").encode()
    words, lines = re.findall(rb"[^ \t\n\v\f\r]+", raw), re.findall(rb"[^\n]+", raw)
    count, rows = max(1, len(words)), max(1, len(lines))
    shares = [sum(b in group for b in raw) / max(1, len(raw)) for group in BYTE_GROUPS.values()]
    return [
        *shares, math.log1p(len(raw)), math.log1p(len(words)), sum(map(len, words)) / count, math.log1p(max(map(len, words), default=0)),
        len(set(words)) / count, sum(a == b for a, b in itertools.pairwise(words)) / count, max(Counter(words).values(), default=0) / count,
        sum(w[:1].isupper() for w in words) / count, math.log1p(len(raw) / rows), len(set(lines)) / rows,
    ]


def test_statistics_against_plain_counting():
    assert np.allclose(statistics_of(pa.array(ODD_TEXTS)), [plain_statistics(t) for t in ODD_TEXTS])


def test_quality_of_all_documents(spark, scratch):
    good, poor = texts_of(["Some", "ordinary", "words,", "of", "a", "text."], 6, 300, 60), texts_of(["BUY!!!", "$$$", "click|here", "now"], 7, 300, 60)
    texts = [*good, *poor, *ODD_TEXTS]
    spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 300), 0) for i in range(600)] + [(1, None, 0), (None, 1, 0), (2, 5, 0), (3, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = quality_scores(spark, scratch).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1
        assert r.predicted == int(r.score >= 0.3)
    judged = [r.predicted == (r.doc_id < 300) for r in found if r.held_out and r.doc_id < 600]
    assert np.mean(judged) > 0.95


def plain_secrets(text: str) -> list[tuple[int, int, str]]:
    name = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    found = []
    for m in re.finditer(f"(?i:{name})([A-Za-z0-9+/_.=-]+)", text):
        found += [(m.start(), 0, m.end(), "assign")] if len(m[1]) > 11 else []
    for kind, pattern, least in (("access", "AKIA[A-Z0-9]+", 18), ("hex", "[0-9a-f]+", 16)):
        found += [(m.start(), 1 + (kind == "hex"), m.end(), kind) for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_secrets_of_all_documents(spark, scratch):
    random = np.random.default_rng(8)
    draw = lambda letters, size: "".join(random.choice(list(letters), size))
    mixed = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    words = ["internationally", "responsibilities", "acknowledgement", "report-2024-final", "2024-01-31/12", "straightforward"]
    texts = [f"é {random.choice(words)} and token = '{draw(mixed, 24)}' then {random.choice(words)} {draw('0123456789abcdef', 32)}" for _ in range(400)]
    texts += ["Api_Key: " + "0123456789abcdef" * 2 + " AKIA" + "Z" * 14, "secret=short AKIAABC 0123456789abcde", "PASSWORD=passwd=0123456789ab", *ODD_TEXTS]
    bare, clean = len(texts), len(texts) + 1
    texts += [f"the value was {draw(mixed, 32)} as noted", " ".join(words)]
    spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in secrets.found_secrets(spark, scratch).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        base = plain_secrets(text or "")
        kinds = Counter(kind for *_, kind in base)
        assert (found[i].n_assign, found[i].n_access, found[i].n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])
        joined = [f"{kind}:{start}:{end}" for start, end, kind in base]
        assert found[i].base_sha256 == hashlib.sha256(",".join(joined).encode()).hexdigest()
        assert [s for s in found[i].spans.split(",") if s and not s.startswith("learned")] == joined
    assert found[bare].spans == "learned:14:46"
    assert found[clean].spans == ""


def test_secret_threshold_keeps_its_recall(spark):
    random = np.random.default_rng(10)
    rows = [("\0" * secrets.BEFORE + "".join(random.choice(list("abcXYZ019" if label else "abcdefgh"), 20)), label, i) for i in range(800) for label in (0, 1)]
    model = secrets.fit_secrets(spark.createDataFrame(rows, "window string, label int, nth long"), recall=0.9)
    apart = [[w] for w, label, i in rows if label and i % 5 == 0]
    assert (model.probability(apart) >= model.threshold).mean() >= 0.9


def test_slopes_of_the_network_are_those_of_its_loss():
    random = np.random.default_rng(3)
    codes = encode_windows(["".join(map(chr, row)) for row in random.integers(32, 127, (50, 20))], 20)
    assert codes.itemsize == 1  # a part of the findings is held by every task
    labels = random.integers(0, 2, 50).astype(float)
    network = CharacterNetwork(8)
    network.weights["shift"] += 0.1
    loss = lambda: np.logaddexp(0, np.where(labels == 1, -1, 1) * network.log_odds(codes)).mean()
    for key, slopes in network._slopes(codes, labels).items():
        way = random.normal(size=slopes.shape)
        way /= np.linalg.norm(way)
        network.weights[key] += 1e-3 * way
        above = loss()
        network.weights[key] -= 2e-3 * way
        measured = (above - loss()) / 2e-3
        network.weights[key] += 1e-3 * way
        assert measured == pytest.approx((slopes * way).sum(), rel=0.02, abs=2e-4)


def test_all_findings_train_the_network(spark, monkeypatch):
    """Findings and their parts are made up; every one must reach the network, in training or apart."""
    monkeypatch.setattr(secrets, "PART", 500)
    seen = spark.sparkContext.accumulator(0)
    encode = secrets.encode_windows

    def noted(windows, size):
        seen.add(len(windows))
        return encode(windows, size)

    monkeypatch.setattr(secrets, "encode_windows", noted)
    random = np.random.default_rng(12)
    rows = [("\0" * secrets.BEFORE + "".join(random.choice(list("XYZ019" if label else "abcdefgh"), 20)), label, i) for i in range(6500) for label in (0, 1)]
    model = secrets.fit_secrets(spark.createDataFrame(rows, "window string, label int, nth long"), rounds=1)
    assert seen.value == len(rows)
    chance = model.probability([[w] for w, *_ in rows[:200]])
    assert ((chance >= model.threshold) == [label for _, label, _ in rows[:200]]).mean() > 0.95


def test_harmless_strings_are_all_labelled(spark):
    text = "internationally responsibilities acknowledgement 2024-01-31/12 2025-01-31/12 token = abcDEF0123456789"  # made up
    found = secrets.labelled_findings(spark.createDataFrame([(text,)], "text string")).groupBy("label").count().collect()
    assert {r["label"]: r["count"] for r in found} == {0: 5, 1: 1}


def test_redaction_without_a_length_column(spark):
    docs = spark.createDataFrame([(1, "token = abcDEF0123456789"), (2, None)], "doc_id long, text string")
    assert sorted(map(tuple, secrets.redact(docs).collect())) == [(1, "[SECRET]"), (2, None)]
