"""How rows reach the Python workers."""

from __future__ import annotations

import pyarrow as pa

from starmart.llm.storage import BATCH_BYTES, stored

SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sizes(batches):
    for batch in batches:
        yield pa.record_batch([pa.array([batch.nbytes])], ["size"])


def test_rows_reach_python_in_small_batches(spark):
    before = spark.conf.get(SETTING, None)
    texts = spark.range(2000).selectExpr("repeat('x', 10000) as text").coalesce(1)
    try:
        spark.conf.unset(SETTING)
        found = [row.size for row in stored(texts.mapInArrow(sizes, "size long"), "sizes").collect()]
        assert sum(found) >= 2000 * 10000 and max(found) <= 1.1 * BATCH_BYTES
        spark.conf.set(SETTING, str(16 << 20))
        found = [row.size for row in stored(texts.mapInArrow(sizes, "size long"), "sizes").collect()]
        assert max(found) > 2 * BATCH_BYTES, "the session's own limit holds"
    finally:
        spark.conf.unset(SETTING) if before is None else spark.conf.set(SETTING, before)
