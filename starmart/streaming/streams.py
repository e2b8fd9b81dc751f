"""Structured Streaming variants of the loads.

Every stream keeps its progress in a checkpoint folder, so a restarted query
resumes after the last completed micro-batch. Sinks are written per batch
with ``foreachBatch`` under the batch id: a batch that is replayed after a
failure rewrites exactly its own output, so nothing is counted twice and
nothing is lost.

* ``start_fact_append``: order items arrive; the stream drops keys it has
  already seen (state store) and each batch appends the facts of the rest.
* ``start_monthly_sales``: running price/freight totals per purchase month
  (stateful aggregation without a watermark, so late rows still update their
  month; the state holds one row per month).
* ``start_review_latest``: raw reviews merged into a table that keeps the row
  answered last per review id (merge on read over per-batch deltas).
* ``start_customer_dim_upsert``: customers merged into the SCD2 dimension,
  one committed version per batch.
* ``start_daily_orders_by_status``: raw orders typed on the way, rejects
  quarantined, counts per purchase day and status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.storage import read_parquet_or_none
from starmart.plans.analytics import dedup_reviews_raw
from starmart.plans.dimension_table import DimensionTable
from starmart.plans.dimensions import customer_snapshot, too_wide
from starmart.plans.facts import fact_base, lookup_keys
from starmart.plans.imports import type_items, type_orders
from starmart.schemas import DIM_CUSTOMER, DIMENSIONS, FACT_KEY, RAW_SCHEMAS

STREAM_FACT_COLUMNS = (
    "order_id",
    "order_item_id",
    "item_count",
    "sale_amount",
    "freight_amount",
    "avg_review_score",
    "loaded_at",
)


def read_table_stream(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None, pattern: str | None = None
) -> DataFrame:
    """Stream one source table's Parquet files from ``source_dir`` as they land.

    The table is ``<name>.parquet``, one file or a folder of part files. With
    ``pattern`` (such as ``*_order_items.parquet`` for an arrival folder) the
    files of ``source_dir`` itself are matched by name. A micro-batch takes all
    new files, or at most ``files_per_batch``.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        return reader.option("pathGlobFilter", pattern).parquet(source_dir)
    # As a pattern, because a stream's plain path must be a folder.
    return reader.parquet(f"{source_dir}/{name}.parque[t]")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- facts -------------------------------------------------------------------------------


def stored_facts(spark: SparkSession, fact_dir: str) -> DataFrame | None:
    return read_parquet_or_none(spark, fact_dir)


def start_fact_append(
    items: DataFrame,
    typed: dict[str, DataFrame],
    dims: dict[str, DataFrame],
    fact_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append one fact per new business key from each batch of order items.

    Repeats are dropped by the stream itself: ``dropDuplicates`` on the
    business key keeps one state entry per key in the checkpointed state
    store, so a key seen in any earlier batch, or replayed after a restart,
    never reaches the sink again, and no batch has to read the stored facts.
    (For very many keys, run the query with the RocksDB state store.) Each
    batch writes its facts under its batch id, so a replayed batch rewrites
    only its own output. Stored facts carry the keys of the dimension versions that
    were current when they arrived.
    """
    first_seen = items.dropDuplicates(list(FACT_KEY))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sources = dict(typed)
        # Only typed items count: their order, product and seller must all be accepted.
        sources["order_items"] = type_items(
            batch, typed["shop_orders"], typed["products"], typed["sellers"]
        ).accepted
        keyed = lookup_keys(fact_base(sources, None, dedup=False), dims)
        facts = keyed.select(
            *[spec.sk for spec in DIMENSIONS],
            "order_id",
            "order_item_id",
            F.lit(1).alias("item_count"),
            F.col("price").cast("decimal(12,2)").alias("sale_amount"),
            F.col("freight_value").cast("decimal(12,2)").alias("freight_amount"),
            F.col("avg_review_score").cast("decimal(5,2)").alias("avg_review_score"),
            F.localtimestamp().alias("loaded_at"),
        )
        facts.write.mode("overwrite").parquet(f"{fact_dir}/batch_id={batch_id}")

    writer = first_seen.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stream_facts(spark: SparkSession, fact_dir: str) -> DataFrame:
    stored = stored_facts(spark, fact_dir)
    if stored is None:
        return spark.createDataFrame(
            [],
            "order_id string, order_item_id int, item_count int, sale_amount decimal(12,2),"
            " freight_amount decimal(12,2), avg_review_score decimal(5,2), loaded_at timestamp_ntz",
        )
    return stored.select(*STREAM_FACT_COLUMNS)


# -- versioned small tables ----------------------------------------------------------------


def _latest_version(spark: SparkSession, root: str) -> DataFrame | None:
    stored = read_parquet_or_none(spark, root)
    if stored is None:
        return None
    top = stored.agg(F.max("batch_id")).first()[0]
    return stored.where(F.col("batch_id") == top).drop("batch_id")


def _upsert_version(changed: DataFrame, keys: list[str], root: str, batch_id: int) -> None:
    """Write version ``batch_id`` = previous version with ``changed`` rows replacing theirs.

    Used for aggregated outputs whose size is bounded by their keys (months,
    days x statuses), so a full rewrite per batch stays small.
    """
    spark = changed.sparkSession
    stored = read_parquet_or_none(spark, root)
    merged = changed
    if stored is not None:
        prev_id = stored.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
        if prev_id is not None:
            prev = stored.where(F.col("batch_id") == prev_id).drop("batch_id")
            kept = prev.join(changed.select(*keys), [prev[k].eqNullSafe(changed[k]) for k in keys], "left_anti")
            merged = kept.unionByName(changed)
    merged.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def start_monthly_sales(items: DataFrame, orders: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Running totals per purchase month; late rows update their own month."""
    purchase = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", "order_purchase_timestamp"
    )
    totals = (
        items.join(purchase, "order_id", "inner")
        .groupBy(
            F.year("order_purchase_timestamp").alias("year"),
            F.month("order_purchase_timestamp").alias("month"),
        )
        .agg(
            F.sum("price").cast("decimal(20,2)").alias("total_price"),
            F.sum("freight_value").cast("decimal(20,2)").alias("total_freight"),
            F.count(F.lit(1)).alias("item_count"),
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _upsert_version(batch, ["year", "month"], out_dir, batch_id)

    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_daily_orders_by_status(
    orders: DataFrame, customers: DataFrame, out_dir: str, quarantine_dir: str, checkpoint: str
) -> StreamingQuery:
    """Type raw orders on the way, quarantine rejects, count orders per purchase day and status."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = type_orders(batch, customers)
        checked.rejected.write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")
        counts = (
            checked.accepted.where(F.col("order_purchase_timestamp").isNotNull())
            .groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date"), "order_status")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        spark = batch.sparkSession
        stored = read_parquet_or_none(spark, out_dir)
        merged = counts.select("purchase_date", "order_status", F.col("n").alias("order_count"))
        if stored is not None:
            prev_id = stored.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
            if prev_id is not None:
                prev = stored.where(F.col("batch_id") == prev_id).drop("batch_id")
                merged = (
                    prev.unionByName(merged)
                    .groupBy("purchase_date", "order_status")
                    .agg(F.sum("order_count").cast("bigint").alias("order_count"))
                )
        merged.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return (
        orders.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_latest_version(spark: SparkSession, root: str, schema: str) -> DataFrame:
    latest = _latest_version(spark, root)
    return latest if latest is not None else spark.createDataFrame([], schema)


# -- reviews ---------------------------------------------------------------------------------


COMPACT_EVERY = 20


def start_review_latest(
    reviews: DataFrame, table_dir: str, checkpoint: str, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Merge raw reviews into a per-review-id table.

    Each batch writes its own deduplicated delta under its batch id (a replay
    rewrites only that delta); every ``compact_every`` batches the merged
    state so far is written once as a compaction, so reads never scan an
    ever-growing list of deltas.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        dedup_reviews_raw(batch).write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_reviews(batch.sparkSession, table_dir, batch_id)

    return (
        reviews.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _review_parts(spark: SparkSession, table_dir: str, upto: int | None = None) -> DataFrame | None:
    """Newest compaction (at or below ``upto``) plus the deltas written after it."""
    deltas = read_parquet_or_none(spark, table_dir, _REVIEW_DELTA_SCHEMA)
    compactions = read_parquet_or_none(spark, f"{table_dir}/_compacted", _REVIEW_COMPACTED_SCHEMA)
    base_id = None
    if compactions is not None:
        ids = compactions.where(F.col("upto") <= upto) if upto is not None else compactions
        base_id = ids.agg(F.max("upto")).first()[0]
    parts = None
    if base_id is not None:
        parts = compactions.where(F.col("upto") == base_id).drop("upto")
    if deltas is not None:
        newer = deltas
        if base_id is not None:
            newer = newer.where(F.col("batch_id") > base_id)
        if upto is not None:
            newer = newer.where(F.col("batch_id") <= upto)
        newer = newer.drop("batch_id")
        parts = newer if parts is None else parts.unionByName(newer)
    return parts


def compact_reviews(spark: SparkSession, table_dir: str, upto: int) -> None:
    """Write the merged table as of batch ``upto`` once; later reads start from it."""
    parts = _review_parts(spark, table_dir, upto)
    if parts is not None:
        dedup_reviews_raw(parts).write.mode("overwrite").parquet(f"{table_dir}/_compacted/upto={upto}")


def read_latest_reviews(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged table: the row answered last per review id (newest compaction + later deltas)."""
    parts = _review_parts(spark, table_dir)
    if parts is None:
        return spark.createDataFrame([], RAW_SCHEMAS["order_reviews"])
    return dedup_reviews_raw(parts)


_REVIEW_COLUMNS = ", ".join(f"{f.name} string" for f in RAW_SCHEMAS["order_reviews"].fields)
_REVIEW_DELTA_SCHEMA = _REVIEW_COLUMNS + ", batch_id int"
_REVIEW_COMPACTED_SCHEMA = _REVIEW_COLUMNS + ", upto int"


# -- customer dimension -------------------------------------------------------------------------


def start_customer_dim_upsert(customers: DataFrame, table: DimensionTable, checkpoint: str) -> StreamingQuery:
    """Merge each batch of customers into the SCD2 customer dimension at the batch's time."""
    assert table.spec == DIM_CUSTOMER

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        run_ts = batch.sparkSession.range(1).select(F.date_format(F.localtimestamp(), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
        table.merge(customer_snapshot(batch), run_ts, f"batch-{batch_id}", too_wide("customers", batch))

    return (
        customers.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_to_end(query: StreamingQuery) -> None:
    """Block until an available-now query has processed everything, re-raising its failure."""
    _run(query)


# -- Reference SQL (DuckDB dialect) ------------------------------------------------------
# Final tables after the whole stream, stated as batch queries over the raw tables.


def _typed(body: str) -> str:
    from starmart.plans.imports import TYPED_SOURCES_SQL

    return f"WITH {TYPED_SOURCES_SQL} {body}"


STREAM_MONTHLY_SALES_SQL = _typed("""
SELECT CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year, CAST(month(o.order_purchase_timestamp) AS INTEGER) AS month,
  CAST(sum(i.price) AS DECIMAL(20,2)) AS total_price, CAST(sum(i.freight_value) AS DECIMAL(20,2)) AS total_freight,
  CAST(count(*) AS BIGINT) AS item_count
FROM order_items i JOIN t_orders o ON i.order_id = o.order_id
WHERE o.order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2""")

STREAM_DAILY_ORDERS_BY_STATUS_SQL = _typed("""
SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, order_status, CAST(count(*) AS BIGINT) AS order_count
FROM t_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2""")
