"""Prove with one digest that a set of documents is complete and unchanged.

The documents of each source are the leaves of a hash tree with three children to a
node, and the sources' digests are the leaves of another one, whose top stands for the
whole set. A document's proof holds the digests beside its way to the top: with them
and the document alone, anyone can work out the top again.

Trees are processed forward in time: a node sends its digest to its parent through a
queue ordered by node label, so each node finds its children's digests at the head of
the queue when its turn comes. A sweep in reverse order sends each node the part of the
proof that it shares with its siblings' descendants. A task does this for a subtree of
bounded size. Between subtrees, Spark's shuffle is the queue: it orders the digests by
subtree and keeps them on disk.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored, table
from starmart.operators.keys import positional_index_counted

#: Children of a node, and levels of a subtree that one task handles at once.
CHILDREN, LEVELS = 3, 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Rows of a source whose places are found together.
STRETCH = 1 << 17


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def height(count: int) -> int:
    """Levels above ``count`` nodes until one is left."""
    levels = 0
    while count > 1:
        count, levels = -(-count // CHILDREN), levels + 1
    return levels


def forward(digests: list[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The digest of the subtree's top, and the children's digests of each inner node by level and place."""
    queue = [(1, at // CHILDREN, at, one) for at, one in enumerate(digests)]
    heapify(queue)
    inner, top = {}, digests[0]
    while levels and queue:
        level, node = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, node):
            children.append(heappop(queue)[3])
        inner[level, node] = children
        top = digest("".join(children))
        if level < levels:
            heappush(queue, (level + 1, node // CHILDREN, node, top))
    return top, inner


def backward(inner: dict[tuple[int, int], list[str]], levels: int, above: str) -> Iterator[tuple[int, str]]:
    """Place and proof of each leaf, last leaf first, given the proof of the subtree's top."""
    queue = [(-levels, 0, above)]
    while queue:
        level, node, proof = heappop(queue)
        if not level:
            yield -node, proof
            continue
        children = inner[-level, -node]
        for at in range(len(children)):
            run = "".join(children[:at]) + "*" + "".join(children[at + 1 :])
            heappush(queue, (level + 1, node * CHILDREN - at, f"{run}/{proof}"))


def rise(rows: pa.Table, levels: int) -> pa.Table:
    """The top of one subtree, as a node of the next level of subtrees."""
    rows = rows.sort_by("at")
    count = rows["n"][0].as_py()
    top, _ = forward(rows["digest"].to_pylist(), min(levels, height(count)))
    return pa.table({"tree": rows["tree"][:1], "at": rows["subtree"][:1], "n": pa.array([-(-count // CHILDREN**levels)]), "digest": [top]})


def descend(rows: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """One subtree's nodes with their proofs; ``above`` has the proof of its top."""
    rows = rows.sort_by("at")
    levels = min(levels, height(rows["n"][0].as_py()))
    _, inner = forward(rows["digest"].to_pylist(), levels)
    proofs = [proof for _, proof in backward(inner, levels, above["proof"][0].as_py())][::-1]
    top = pa.array([above["top"][0].as_py()] * len(rows), pa.string())
    return rows.drop_columns(["subtree"]).append_column("proof", pa.array(proofs, pa.string())).append_column("top", top)


def with_subtree(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("subtree", F.floor(F.col("at") / CHILDREN**levels))


def grown(leaves: DataFrame, most: int, levels: int) -> list[DataFrame]:
    """The leaves of some trees, the tops of their subtrees, the tops of those, and so on up to the tops of the trees.

    ``leaves`` has ``tree``, ``at`` (the place in the tree, from 0), ``n`` (its number of
    leaves, ``most`` at most) and ``digest``.
    """
    tiers = [leaves]
    while most > 1 or len(tiers) == 1:
        nodes = with_subtree(tiers[-1].select("tree", "at", "n", "digest"), levels)
        risen = nodes.groupBy("tree", "subtree").applyInArrow(lambda rows: rise(rows, levels), "tree string, at long, n long, digest string")
        tiers.append(stored(risen, "subtrees"))
        most = -(-most // CHILDREN**levels)
    return tiers


def proven(tiers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The leaves of ``grown`` with ``proof`` and ``top``; ``above`` has both for each ``tree``."""
    above = above.select("tree", F.lit(0).cast("long").alias("subtree"), "proof", "top")
    for nodes in tiers[-2::-1]:
        shape = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in nodes.schema)}, proof string, top string"
        both = with_subtree(nodes, levels).groupBy("tree", "subtree").cogroup(above.groupBy("tree", "subtree"))
        placed = both.applyInArrow(lambda rows, over: descend(rows, over, levels), shape)
        above = placed.select("tree", F.col("at").alias("subtree"), "proof", "top")
    return placed


def leaf_digest(*fields: Column | str) -> Column:
    """One digest over the fields: each is its byte count, a colon and its text, or a dash if it is null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The top that follows from a leaf's digest and its proof; for an unchanged document it is the ``root``."""
    levels = F.filter(F.split(proof, "/"), lambda level: level != "")
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(levels, start, lambda below, level: F.sha2(F.replace(level, F.lit("*"), below), 256))


def with_proofs(leaves: DataFrame, levels: int = LEVELS, stretch: int = STRETCH) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows with ``source``, ``doc_id`` and ``leaf``.

    Leaves stand in the order of ``doc_id`` (null first, repeated ids by ``leaf``), sources
    in bytewise order (null first). A proof has the levels on the way up, each followed
    by a slash: the digests of the run of siblings, with a star in the document's own place.
    """
    numbered, _ = positional_index_counted(leaves, ["source", "doc_id", "leaf"], "position")
    # Places within a source: stretches of bounded size, so that no task has all rows of a large source.
    numbered = numbered.withColumn("stretch", F.floor(F.col("position") / stretch))
    counts = numbered.groupBy("source", "stretch").agg(F.min("position").alias("start"), F.count("*").alias("n"))
    whole = Window.partitionBy("source")
    counts = counts.select(F.col("source").alias("tree"), F.col("stretch").alias("of"), F.min("start").over(whole).alias("start"), F.sum("n").over(whole).alias("n"))
    placed = numbered.join(counts, numbered["source"].eqNullSafe(counts["tree"]) & (F.col("stretch") == F.col("of")))
    nodes = placed.select("tree", (F.col("position") - F.col("start")).alias("at"), "n", F.col("leaf").alias("digest"), F.struct(*leaves.columns).alias("row"))
    nodes = stored(nodes, "leaves")

    sources = grown(nodes, nodes.agg(F.max("n")).first()[0] or 0, levels)
    tops, count = positional_index_counted(sources[-1].select(F.col("tree").alias("source"), "digest"), ["source"], "position")
    everything = grown(tops.select(F.lit("").alias("tree"), (F.col("position") - 1).alias("at"), F.lit(count).cast("long").alias("n"), "digest", "source"), count, levels)
    root = max((row.digest for row in everything[-1].collect()), default=None)  # one row, or none without documents
    above = proven(everything, everything[-1].select("tree", F.lit("").alias("proof"), F.col("digest").alias("top")), levels)
    above = above.select(F.col("source").alias("tree"), "proof", F.col("digest").alias("top"))
    return proven(sources, above, levels).select("row.*", F.col("top").alias("subroot"), F.lit(root).cast("string").alias("root"), "proof")


def manifest(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof`` of each document."""
    return with_proofs(docs.select("doc_id", "source", leaf_digest(*FIELDS).alias("leaf")))


def checked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, tried on copies of which every second one, by its id's checksum, lost its line breaks."""
    docs = table(spark, folder, "documents")
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proofs = with_proofs(docs.select("doc_id", "source", leaf_digest(*FIELDS).alias("leaf"), leaf_digest(*FIELDS[:-1], text).alias("found")))
    return proofs.select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(F.translate("proof", "*/", ""), 256).alias("proof_sha256"),
        folded("found").alias("folded_root"),
        (folded("found") == F.col("root")).alias("verified"),
    )
