"""Resampling, vector search and manifests against plain versions on small made-up rows."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import manifest, vector_search
from starmart.llm.target_resampling import importance_ranks, resample, runs_by_piece
from starmart.llm.vector_search import nearest_vectors

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, rank int, leaf int"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    random = np.random.default_rng(3)
    words = ["Data", "mïx", "x1", "the", "OF", "long-er", "É", "naïve"]
    some = [" ".join(random.choice(words, random.integers(1, 60))) for _ in range(70)]
    return [*some, some[0], some[1], None, "", " \n\t", "!?", "a\nb\n\nc " * 12, "日本 語" * 30]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, (None, "s", "é", "S")[min(3, i % 7)], i, 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def plain_runs(text: str | None) -> tuple[int, list[int]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def test_runs_of_words_across_pieces(texts):
    for text in texts:
        for most in (1, 7, 1 << 20):
            pieces = list(runs_by_piece(text, most))
            count, buckets = plain_runs(text)
            assert sum(n for n, _ in pieces) == count
            assert Counter(b for _, some in pieces for b in some) == Counter(buckets)


def test_documents_drawn_by_importance(spark, docs, texts):
    target = ["naïve data of", None, "É x1 the the"]
    found = {r.doc_id: r for r in importance_ranks(docs, spark.createDataFrame([(t, 0) for t in target], "text string, bucket int"), percent=30).collect()}
    s, t = Counter(), Counter()
    for text in texts:
        s.update(plain_runs(text)[1])
    for text in target:
        t.update(plain_runs(text)[1])
    scores = {}
    for i, text in enumerate(texts):
        words, runs = plain_runs(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in runs)
        h = int(sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        assert (found[i].n_words, found[i].n_features, found[i].weight, found[i].score) == (words, len(runs), weight, score)
        if words >= 20:
            scores[i] = score
    order = sorted(scores, key=lambda i: (-scores[i], i))[: 30 * len(scores) // 100]
    assert len(order) > 5
    assert {i: r.rank for i, r in found.items() if r.rank} == {i: n for n, i in enumerate(order, 1)}


def test_resampling_keeps_columns_and_takes_odd_tables(spark, docs):
    target = spark.createDataFrame([("the data",)], "text string")
    kept = resample(docs, target, percent=50)
    assert kept.columns == docs.columns
    assert 0 < kept.count() < docs.count()
    assert importance_ranks(docs, target.limit(0)).count() == docs.count()
    assert importance_ranks(docs.limit(0), target).count() == 0
    doubled = importance_ranks(docs.union(docs).withColumn("doc_id", F.expr("nullif(doc_id, 5)")), target, percent=100)
    ranks = sorted(r.rank for r in doubled.where("rank is not null").collect())
    assert doubled.count() == 2 * docs.count()
    assert ranks == list(range(1, len(ranks) + 1))


def plain_nearest(rows: list[tuple], count: int) -> set[tuple]:
    vectors = {i: np.floor(256 * np.array(v, np.float64)).astype(int) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = set()
    for query in (i for i in vectors if i % 50 == 0):
        scores = sorted((-int(v @ vectors[query]), i) for i, v in vectors.items() if i != query and len(v) == len(vectors[query]))
        expected |= {(query, n, i, -score) for n, (score, i) in enumerate(scores[:count], 1)}
    return expected


def test_nearest_vectors_against_all_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LEAST_PART", 1 << 13)
    monkeypatch.setattr(vector_search, "PART", 1 << 14)
    random = np.random.default_rng(11)
    vectors = random.normal(size=(700, 12)) / 4
    vectors[100:300] = vectors[0]  # many ties
    vectors[400:420] = vectors[50] + random.normal(size=(20, 12)) / 50
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1050, []), (1100, [0.0] * 12), (1150, [None] * 12), (1200, [float("nan")] * 12), (1250, [float("inf")] * 12), (1300, [1.0, -1.0]), (1301, [0.5, 3.0]), (1350, [1.0])]
    frame = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<float>, score int")
    for count in (5, 3):
        found = nearest_vectors(frame.where("vec_id % 50 = 0"), frame.union(frame.limit(9)), count).collect()
        assert len(found) == len(set(found))
        assert {tuple(r) for r in found} == plain_nearest(rows, count)
    assert nearest_vectors(frame.limit(0), frame).count() == nearest_vectors(frame, frame.limit(0)).count() == 0


def test_search_in_many_small_indexes(monkeypatch):
    monkeypatch.setattr(vector_search, "INDEXED", 32)
    monkeypatch.setattr(vector_search, "TOGETHER", 5)
    random = np.random.default_rng(13)
    impacts = np.floor(random.normal(size=(500, 6)) * 9)
    impacts[90:200] = impacts[0]
    ids = random.permutation(500)
    asked = ids % 50 == 0
    query, found, scores = vector_search.search(ids[asked], impacts[asked], ids, impacts, 4)
    rows = [(int(i), (v / 256).tolist()) for i, v in zip(ids, impacts, strict=True)]
    assert set(zip(ids[asked][query].tolist(), found.tolist(), scores.tolist(), strict=True)) == {(q, i, s) for q, _, i, s in plain_nearest(rows, 4)}


def test_index_stops_early_and_misses_nothing():
    random = np.random.default_rng(12)
    impacts = np.floor(random.normal(size=(1000, 64)) * 32)
    queries = impacts[:40] + np.floor(random.normal(size=(40, 64)) * 3)
    index = vector_search.ImpactIndex(impacts)
    row, query = index.possible(queries, np.full(40, -np.inf), 1)
    assert len(row) < 1000 * 40 / vector_search.LEVELS
    assert {(int(i), q) for q, i in enumerate((impacts @ queries.T).argmax(0))} <= set(zip(row.tolist(), query.tolist(), strict=True))


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, int]]]]:
    """The top, and for each leaf its sibling runs with its own place, level by level."""
    proofs, places, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for leaf, place in enumerate(places):
            proofs[leaf].append((runs[place // 3], place % 3))
        nodes, places = [h(*run) for run in runs], [p // 3 for p in places]
    return nodes[0], proofs


@pytest.mark.parametrize(("levels", "stretch"), [(1, 4), (2, 1000), (7, 1 << 17)])
def test_manifest_against_plain_trees(docs, levels, stretch):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    rows = docs.orderBy("doc_id").collect()
    leaves = {r.doc_id: h(*(field(r[c]) for c in ("doc_id", "source", "lang", "n_chars", "text"))) for r in rows}
    sources = sorted({r.source for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaves[r.doc_id] for r in rows if r.source == s]) for s in sources}
    root, upper = plain_tree([trees[s][0] for s in sources])
    leaves_only = docs.select("doc_id", "source", manifest.leaf_digest(*manifest.FIELDS).alias("leaf"))
    found = manifest.with_proofs(leaves_only, levels, stretch).withColumn("top", manifest.folded("leaf")).withColumn("other", manifest.folded(F.lit("x"))).collect()
    assert len(found) == len(rows)
    for r in found:
        place = [x.doc_id for x in rows if x.source == r.source].index(r.doc_id)
        way = trees[r.source][1][place] + upper[sources.index(r.source)]
        proof = "".join("".join([*run[:at], "*", *run[at + 1 :]]) + "/" for run, at in way)
        assert (r.leaf, r.subroot, r.root, r.proof, r.top) == (leaves[r.doc_id], trees[r.source][0], root, proof, root)
        assert r.other != root


def test_manifest_of_odd_tables(spark, docs):
    assert manifest.manifest(docs.limit(0)).count() == 0
    one = manifest.manifest(docs.where("doc_id = 3")).first()
    assert one.leaf == one.subroot == one.root
    assert one.proof == ""
    doubled = manifest.manifest(docs.union(docs).withColumn("doc_id", F.expr("nullif(doc_id, 5)"))).withColumn("top", manifest.folded("leaf"))
    assert doubled.where("top = root").count() == 2 * docs.count()
