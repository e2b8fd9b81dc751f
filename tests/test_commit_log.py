"""Two runs that commit at the same moment: one wins for every reader."""

from __future__ import annotations

import pytest

from starmart.operators.storage import CommitConflict, VersionedStore


def _record(spark, root: str, seq: int, run_id: str) -> None:
    row = [(run_id, "2024-01-01 00:00:00", "refresh", f"{root}/runs/{run_id}", "{}")]
    df = spark.createDataFrame(row, "run_id string, run_ts string, kind string, path string, extra string")
    df.coalesce(1).write.mode("append").json(f"{root}/_log/seq={seq:08d}")


def test_least_run_id_wins_a_sequence_number(spark, scratch):
    for run_id in ("refresh-b", "refresh-a"):
        _record(spark, scratch, 1, run_id)
    _record(spark, scratch, 2, "refresh-c")
    assert [(c.seq, c.run_id) for c in VersionedStore(spark, scratch).commits()] == [(1, "refresh-a"), (2, "refresh-c")]


def test_the_losing_writer_is_told(spark, scratch, monkeypatch):
    store = VersionedStore(spark, scratch)
    read = VersionedStore.commits
    reads = []

    def commits(self, refresh=False):
        reads.append(refresh)
        if len(reads) == 2:  # the other run's record lands just after this one was written
            _record(spark, scratch, 1, "refresh-a")
        return read(self, refresh)

    monkeypatch.setattr(VersionedStore, "commits", commits)
    with pytest.raises(CommitConflict):
        store.commit("refresh-b", "2024-01-01 00:00:00", "refresh", f"{scratch}/runs/refresh-b", based_on=0)
    assert [c.run_id for c in read(store, True)] == ["refresh-a"]
