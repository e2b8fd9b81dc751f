"""Run storage: where jobs put their outputs and how a run becomes visible.

Parquet has no multi-table transactions, so every run writes a fresh
directory and is adopted only once all of its tables are written, by
appending one record to a commit log. Readers resolve the newest committed
record; a run that stopped partway leaves an unreferenced directory that no
reader ever sees. Everything here goes through the DataFrame reader and
writer, so the same code works on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import time
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Runs that this process began, with their store's root, and those that have not ended.
_made: dict[str, str] = {}
_under_way: set[str] = set()

_LOG = "_log"
_LOG_SCHEMA = "run_id string, run_ts string, kind string, path string, extra string, seq int"


def run_parallel(tasks: dict, max_workers: int = 8) -> dict:
    """Run independent driver-side steps (each submits its own Spark jobs) concurrently.

    Spark schedules jobs from several threads side by side, so small
    independent writes share the cluster instead of queueing one after
    another. Returns each task's result under its name; the first failure is
    raised after all tasks finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate data: ``spark.checkpoint.dir``.

    The setting is read from the session. Only when it is unset in local mode
    (a single machine, as in tests) is a private folder created and
    registered, so that ``DataFrame.checkpoint`` works; on a cluster an unset
    setting is an error, since executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="starmart-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    shared_dir(spark)


def read_parquet_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Read a stored table, or None when nothing was written there yet.

    Passing the known schema skips the footer-reading job of schema inference.
    """
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        df = reader.parquet(path)
        if schema:
            df.inputFiles()  # a missing folder surfaces here rather than at the first action
        return df
    except AnalysisException as exc:  # missing folder: nothing stored yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def fingerprint(*parts: object) -> str:
    h = hashlib.sha256()
    for p in parts:
        h.update(repr(p).encode())
        h.update(b"\0")
    return h.hexdigest()[:16]


class CommitConflict(RuntimeError):
    """Another run committed first; this run's output is stale and stays unreferenced."""


@dataclass
class Commit:
    seq: int
    run_id: str
    run_ts: str
    kind: str
    path: str
    extra: dict = field(default_factory=dict)


class VersionedStore:
    """A folder of immutable run directories plus an append-only commit log.

    ``begin()`` hands out a fresh run directory; ``commit()`` appends the
    record that makes it visible. The log is a partitioned JSON table
    (``_log/seq=N``). A commit writes with mode ``error``, which stops most races
    for a sequence number. If two writers still got in at once, the record with the
    least ``run_id`` counts for every reader, and the other writer finds out when it
    reads the log again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: list[Commit] | None = None

    # -- log -------------------------------------------------------------
    def commits(self, refresh: bool = False) -> list[Commit]:
        """Committed records in commit order (read once per store object, then cached)."""
        if self._cache is not None and not refresh:
            return list(self._cache)
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).json(f"{self.root}/{_LOG}")
            rows = log.collect()
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                rows = []
            else:
                raise
        out = [
            Commit(int(r.seq), r.run_id, r.run_ts, r.kind, r.path, json.loads(r.extra or "{}"))
            for r in rows
            if r.run_id is not None
        ]
        first: dict[int, Commit] = {}
        for commit in sorted(out, key=lambda c: (c.seq, c.run_id)):
            first.setdefault(commit.seq, commit)
        self._cache = list(first.values())
        return list(self._cache)

    def latest(self, kind: str | None = None) -> Commit | None:
        cs = [c for c in self.commits() if kind is None or c.kind == kind]
        return cs[-1] if cs else None

    def begin(self, run_ts: str, kind: str) -> tuple[str, str]:
        stamp = "".join(ch for ch in run_ts if ch.isdigit())[:14]
        run_id = f"{kind}-{stamp}-{uuid.uuid4().hex[:8]}"
        _made[run_id] = self.root
        _under_way.add(run_id)
        return run_id, f"{self.root}/runs/{run_id}"

    def abandon(self, run_id: str) -> None:
        """Say that a run stopped before its commit, so that its output is no longer in use."""
        _under_way.discard(run_id)

    def discard_stopped(self) -> None:
        """Remove what runs of this process wrote that ended without a commit."""
        committed = {c.run_id for c in self.commits(refresh=True)}
        for run_id in [r for r, root in _made.items() if root == self.root and r not in _under_way | committed]:
            self._remove(f"{self.root}/runs/{run_id}")
            self._remove(f"{self.root}/fact_sales/load_id={run_id}")
            del _made[run_id]

    def _remove(self, folder: str) -> None:
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)

    def files(self) -> DataFrame:
        """Every stored data file: ``folder`` and ``run_id`` that it belongs to, ``table_name`` and ``modified``.

        A folder holds one table as one run wrote it. Files are listed, not read.
        """
        listed = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
        below = F.substring_index("path", f"{self.root}/", -1)
        folder = F.regexp_extract(below, r"^(runs/[^/]+/(?:staging/)?[^/]+|fact_sales/load_id=[^/]+)/", 1)
        table = F.when(folder.startswith("fact_sales/"), F.lit("fact_sales")).otherwise(F.element_at(F.split(folder, "/"), -1))
        run = F.regexp_extract(folder, r"^(?:runs/|fact_sales/load_id=)([^/~]+)", 1)
        found = listed.load(self.root).select(folder.alias("folder"), run.alias("run_id"), table.alias("table_name"), F.col("modificationTime").alias("modified"))
        return found.where("folder != ''")

    def remove_unused(self, needed: set[str], min_age_seconds: float) -> DataFrame:
        """Remove the folders of finished or stopped runs that are not ``needed`` and have the given age.

        Only what this process wrote itself is removed, and nothing of a run under way.
        Returns ``table_name``, ``folder``, ``files``, ``needed`` and ``removed`` for every
        folder, so leftovers of earlier processes can be seen and removed by an operator.
        """
        folders = self.files().groupBy("table_name", "folder", "run_id").agg(F.count("*").alias("files"), F.max("modified").cast("double").alias("modified"))
        rows = []
        for row in folders.collect():  # one row for each table of each run
            used = f"{self.root}/{row.folder}" in needed
            old = time.time() - row.modified >= min_age_seconds
            removable = not used and old and row.run_id in _made and row.run_id not in _under_way
            if removable:
                self._remove(f"{self.root}/{row.folder}")
            rows.append((row.table_name, row.folder, row.files, used, removable))
        return self.spark.createDataFrame(rows, "table_name string, folder string, files long, needed boolean, removed boolean")

    def head(self) -> int:
        """Sequence number of the newest commit (0 when none)."""
        cs = self.commits()
        return cs[-1].seq if cs else 0

    def commit(
        self,
        run_id: str,
        run_ts: str,
        kind: str,
        path: str,
        extra: dict | None = None,
        based_on: int | None = None,
    ) -> Commit:
        """Append a commit record.

        With ``based_on`` (the head the run started from), the commit succeeds
        only if no other commit landed since; otherwise ``CommitConflict`` is
        raised. Without it, the record takes the next free sequence number.
        """
        extra = {k: str(v) for k, v in (extra or {}).items()}
        row = self.spark.createDataFrame(
            [(run_id, run_ts, kind, path, json.dumps(extra, sort_keys=True))],
            "run_id string, run_ts string, kind string, path string, extra string",
        ).coalesce(1)
        for _attempt in range(5):
            prior = self.commits(refresh=True)
            head = prior[-1].seq if prior else 0
            if based_on is not None and head != based_on:
                raise CommitConflict(f"{self.root}: expected head {based_on}, found {head}")
            seq = head + 1
            try:
                row.write.mode("error").json(f"{self.root}/{_LOG}/seq={seq:08d}")
            except AnalysisException as exc:
                if "already exists" not in str(exc).lower() and "PATH_ALREADY_EXISTS" not in str(exc):
                    raise
                if based_on is not None:
                    raise CommitConflict(f"{self.root}: sequence {seq} taken") from exc
                continue
            if any(c.run_id == run_id for c in self.commits(refresh=True)):
                _under_way.discard(run_id)
                return Commit(seq, run_id, run_ts, kind, path, extra)
            if based_on is not None:
                raise CommitConflict(f"{self.root}: another run won sequence {seq}")
        raise CommitConflict(f"{self.root}: could not find a free sequence number")
