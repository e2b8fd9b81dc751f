"""A stored history-keeping dimension that snapshots are merged into, one run at a time.

Each merge writes the dimension's full new state to a fresh run directory and
commits it; a merge that fails leaves the committed state untouched, and a
merge that changes nothing commits without rewriting any file. Runs can
carry a caller-chosen id (for example a stream's batch id): merging under an
id that is already committed does nothing, so replays are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.columns import run_time_text
from starmart.operators.scd2 import scd2_merge_counted
from starmart.operators.storage import VersionedStore
from starmart.schemas import DimSpec, dim_schema


class DimensionTable:
    def __init__(self, spark: SparkSession, root: str, spec: DimSpec):
        self.spark = spark
        self.spec = spec
        self.store = VersionedStore(spark, root)

    def current(self) -> DataFrame | None:
        """Every stored version (history included) of the latest committed state."""
        commit = self.store.latest(self.spec.name)
        return self.spark.read.schema(dim_schema(self.spec)).parquet(commit.path) if commit else None

    def merged_ids(self) -> set[str]:
        return {c.extra.get("merge_id", "") for c in self.store.commits() if c.kind == self.spec.name}

    def quarantine(self) -> DataFrame | None:
        """The rows that committed merges left out, or None if there are none."""
        paths = [c.extra["quarantine"] for c in self.store.commits() if c.extra.get("quarantine")]
        return self.spark.read.parquet(*paths) if paths else None

    def merge(self, snapshot: DataFrame, run_ts, merge_id: str | None = None, rejected: DataFrame | None = None) -> DataFrame:
        """Merge one snapshot (one row per natural key) at ``run_ts`` and commit the result.

        ``rejected`` holds rows that the snapshot leaves out; they are stored with the run.
        """
        if merge_id is not None and merge_id in self.merged_ids():
            return self.current()
        ts = run_time_text(run_ts)
        base = self.store.head()
        run_id, run_dir = self.store.begin(ts, self.spec.name)
        previous = self.store.latest(self.spec.name)
        stored = self.current()
        merged, opened = scd2_merge_counted(stored, snapshot, self.spec, ts)
        if stored is not None and opened == 0:
            # Nothing opened means nothing closed: record the merge, keep the files.
            run_dir = previous.path
        else:
            merged.write.mode("overwrite").parquet(run_dir)
        extra = {"merge_id": merge_id or run_id}
        if rejected is not None:
            extra["quarantine"] = f"{self.store.root}/quarantine/{run_id}"
            rejected.write.parquet(extra["quarantine"])
        self.store.commit(run_id, ts, self.spec.name, run_dir, extra, based_on=base)
        return self.spark.read.schema(dim_schema(self.spec)).parquet(run_dir)
