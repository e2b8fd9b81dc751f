"""Import: land the raw extracts, type them, reject bad rows, deduplicate reviews.

Orders, products and reviews arrive as text. Typing is strict: a time must be
exactly ``YYYY-MM-DD HH:MM:SS`` and a real calendar instant, a measure must be
an optional sign and digits within int range, and the empty string means
NULL. A row that fails typing, or whose reference has no accepted parent, is
rejected with the offending column and kept in a quarantine. The reference
graph is acyclic (customers <- orders <- items/payments/reviews, products and
sellers <- items), so one pass in dependency order reaches the fixed point.

Everything here is lazy until ``import_sources`` writes the typed tables; it
writes each table in dependency order and reads it back, so that the
children's reference checks read stored parents instead of recomputing them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import (
    integer_text_ok,
    parse_int,
    parse_timestamp,
    strip_non_ascii,
    timestamp_text_ok,
)
from starmart.operators.dedup import dedup_by_key
from starmart.operators.joins import maybe_broadcast
from starmart.operators.quality import row_key
from starmart.operators.storage import Commit, VersionedStore, ensure_checkpoint_dir, run_parallel
from starmart.plans.suppression import suppressed_buyers, without_buyers
from starmart.schemas import (
    ORDER_TIME_COLUMNS,
    PRIMARY_KEYS,
    PRODUCT_MEASURES,
    REVIEW_TEXT_COLUMNS,
    SOURCE_TABLES,
    TYPED_SCHEMAS,
)

QUARANTINE_COLUMNS = ("table_name", "reason", "column_name", "row_key", "value", "record")


@dataclass
class Checked:
    """Accepted rows and rejected rows (already shaped as quarantine records)."""

    accepted: DataFrame
    rejected: DataFrame


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first column whose check fails, NULL when all pass."""
    return F.coalesce(*[F.when(~ok, F.lit(name)) for name, ok in checks], F.lit(None).cast("string"))


def _quarantine(rows: DataFrame, table: str, reason: Column, column: Column, key: tuple[str, ...]) -> DataFrame:
    raw_cols = [c for c in rows.columns if not c.startswith("__")]
    value = F.coalesce(
        *[F.when(column == F.lit(c), F.col(c).cast("string")) for c in raw_cols], F.lit(None).cast("string")
    )
    return rows.select(
        F.lit(table).alias("table_name"),
        reason.alias("reason"),
        column.alias("column_name"),
        row_key(key).alias("row_key"),
        value.alias("value"),
        F.to_json(F.struct(*raw_cols)).alias("record"),
    )


def _parent_keys(parent: DataFrame, parent_col: str, alias: str) -> DataFrame:
    # The parents' keys are declared unique. Grouping them here would keep Spark from
    # splitting the children of a parent that a large part of all rows refers to.
    return parent.select(F.col(parent_col).alias(alias), F.lit(True).alias("__hit_" + alias))


def unknown_parents(rows: DataFrame, parents: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per reference column, the keys in ``rows`` that its parent table (same column name) lacks.

    Only distinct keys are shuffled, never the rows. Unless an extract is damaged, few keys
    are unknown, so that the rows can be checked against them where they lie.
    """
    ensure_checkpoint_dir(rows.sparkSession)

    def find(column: str) -> DataFrame:
        keys = rows.where(F.col(column).isNotNull()).select(column).distinct()
        unknown = keys.join(parents[column].select(column), column, "left_anti").checkpoint()
        return maybe_broadcast(unknown, unknown.count())

    return run_parallel({column: (lambda c=column: find(c)) for column in parents})


def _with_references(
    df: DataFrame, refs: list[tuple[str, DataFrame, str]], unknown: dict[str, DataFrame] | None = None
) -> tuple[DataFrame, Column]:
    """Left-join each parent's key set, or its ``unknown_parents``; returns rows plus the first failing reference."""
    checks = []
    if unknown is not None:
        for column, keys in unknown.items():
            alias = "__unknown_" + column
            keys = keys.select(F.col(column).alias(alias))
            df = df.join(keys, df[column] == keys[alias], "left")
            checks.append((column, F.col(alias).isNull()))
        return df, _first_failure(checks)
    for column, parent, parent_col in refs:
        alias = "__ref_" + column
        keys = _parent_keys(parent, parent_col, alias)
        df = df.join(keys, df[column] == keys[alias], "left").drop(alias)
        checks.append((column, F.col(column).isNull() | F.col("__hit_" + alias).isNotNull()))
    return df, _first_failure(checks)


def _split(
    df: DataFrame,
    table: str,
    key: tuple[str, ...],
    type_failure: Column | None,
    refs: list[tuple[str, DataFrame, str]],
    typed: list[Column],
    unknown: dict[str, DataFrame] | None = None,
) -> Checked:
    """Classify rows: typing first, then references; project accepted rows to their typed form."""
    if type_failure is not None:
        df = df.withColumn("__type_fail", type_failure)
    else:
        df = df.withColumn("__type_fail", F.lit(None).cast("string"))
    df, ref_failure = _with_references(df, refs, unknown) if refs else (df, F.lit(None).cast("string"))
    df = df.withColumn("__ref_fail", ref_failure)
    reason = F.when(F.col("__type_fail").isNotNull(), F.lit("type")).when(
        F.col("__ref_fail").isNotNull(), F.lit("foreign_key")
    )
    column = F.coalesce(F.col("__type_fail"), F.col("__ref_fail"))
    df = df.withColumn("__reason", reason).withColumn("__column", column)
    accepted = df.where(F.col("__reason").isNull()).select(*typed)
    rejected = _quarantine(df.where(F.col("__reason").isNotNull()), table, F.col("__reason"), F.col("__column"), key)
    return Checked(accepted, rejected)


# -- per-table typing ------------------------------------------------------------


def type_orders(raw_orders: DataFrame, customers: DataFrame, unknown: dict[str, DataFrame] | None = None) -> Checked:
    """Type the five order times; reject impossible times and unknown customers."""
    failure = _first_failure([(c, timestamp_text_ok(c)) for c in ORDER_TIME_COLUMNS])
    typed = [F.col("order_id"), F.col("customer_id"), F.col("order_status")] + [
        parse_timestamp(c).alias(c) for c in ORDER_TIME_COLUMNS
    ]
    return _split(raw_orders, "shop_orders", ("order_id",), failure, [("customer_id", customers, "customer_id")], typed, unknown)


def type_products(raw_products: DataFrame) -> Checked:
    """Type the seven product measures; a malformed measure such as ``2600.0`` rejects the row."""
    failure = _first_failure([(c, integer_text_ok(c)) for c in PRODUCT_MEASURES])
    typed = [F.col("product_id"), F.col("product_category_name")] + [parse_int(c).alias(c) for c in PRODUCT_MEASURES]
    return _split(raw_products, "products", ("product_id",), failure, [], typed)


def clean_review_cells(raw_reviews: DataFrame) -> DataFrame:
    """Strip every character above code point 127 from every review cell."""
    return raw_reviews.select(*[strip_non_ascii(c).alias(c) for c in REVIEW_TEXT_COLUMNS])


def review_order() -> list[Column]:
    """Which duplicate review survives: latest answer, then least order id, then the rest."""
    return [
        F.col("review_answer_timestamp").desc_nulls_last(),
        F.col("order_id").asc_nulls_last(),
        F.col("review_score").asc_nulls_last(),
        F.col("review_comment_title").asc_nulls_last(),
        F.col("review_comment_message").asc_nulls_last(),
        F.col("review_creation_date").asc_nulls_last(),
    ]


def type_reviews(raw_reviews: DataFrame, accepted_orders: DataFrame, unknown: dict[str, DataFrame] | None = None) -> Checked:
    """Clean, type and reference-check reviews (before deduplication)."""
    cleaned = clean_review_cells(raw_reviews)
    failure = _first_failure(
        [
            ("review_score", integer_text_ok("review_score")),
            ("review_creation_date", timestamp_text_ok("review_creation_date")),
            ("review_answer_timestamp", timestamp_text_ok("review_answer_timestamp")),
        ]
    )
    typed = [
        F.col("review_id"),
        F.col("order_id"),
        parse_int("review_score").alias("review_score"),
        F.col("review_comment_title"),
        F.col("review_comment_message"),
        parse_timestamp("review_creation_date").alias("review_creation_date"),
        parse_timestamp("review_answer_timestamp").alias("review_answer_timestamp"),
    ]
    return _split(
        cleaned, "order_reviews", ("review_id",), failure, [("order_id", accepted_orders, "order_id")], typed, unknown
    )


def dedup_reviews(typed_reviews: DataFrame) -> DataFrame:
    """One review per review id: the one answered last (see ``review_order``)."""
    return dedup_by_key(typed_reviews, "review_id", review_order())


def type_items(
    items: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame, unknown: dict[str, DataFrame] | None = None
) -> Checked:
    refs = [("order_id", orders, "order_id"), ("product_id", products, "product_id"), ("seller_id", sellers, "seller_id")]
    cols = [F.col(c) for c in TYPED_SCHEMAS["order_items"].fieldNames()]
    return _split(items, "order_items", PRIMARY_KEYS["order_items"], None, refs, cols, unknown)


def type_payments(payments: DataFrame, orders: DataFrame, unknown: dict[str, DataFrame] | None = None) -> Checked:
    cols = [F.col(c) for c in TYPED_SCHEMAS["order_payments"].fieldNames()]
    return _split(payments, "order_payments", PRIMARY_KEYS["order_payments"], None, [("order_id", orders, "order_id")], cols, unknown)


#: The tables whose accepted rows a table refers to.
PARENTS = {
    "shop_orders": ("customers",),
    "order_items": ("shop_orders", "products", "sellers"),
    "order_payments": ("shop_orders",),
    "order_reviews": ("shop_orders",),
}


def tables_behind(name: str) -> tuple[str, ...]:
    """The raw tables that decide the typed rows of a table: itself, its parents and theirs."""
    return tuple(sorted({name}.union(*(tables_behind(parent) for parent in PARENTS.get(name, ())))))


def type_table(name: str, raw: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """The accepted rows of one table, from its raw rows and the accepted rows of its parents."""
    if name == "shop_orders":
        return type_orders(raw, parents["customers"]).accepted
    if name == "products":
        return type_products(raw).accepted
    if name == "order_items":
        return type_items(raw, parents["shop_orders"], parents["products"], parents["sellers"]).accepted
    if name == "order_payments":
        return type_payments(raw, parents["shop_orders"]).accepted
    if name == "order_reviews":
        return dedup_reviews(type_reviews(raw, parents["shop_orders"]).accepted)
    return raw


@dataclass
class TypedSources:
    tables: dict[str, DataFrame]
    quarantine: DataFrame

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def type_sources(raw: dict[str, DataFrame]) -> TypedSources:
    """Lazily type all eight sources (no writes); reviews come out deduplicated."""
    orders = type_orders(raw["shop_orders"], raw["customers"])
    products = type_products(raw["products"])
    items = type_items(raw["order_items"], orders.accepted, products.accepted, raw["sellers"])
    payments = type_payments(raw["order_payments"], orders.accepted)
    reviews = type_reviews(raw["order_reviews"], orders.accepted)
    tables = {
        "geolocation": raw["geolocation"],
        "sellers": raw["sellers"],
        "customers": raw["customers"],
        "shop_orders": orders.accepted,
        "order_items": items.accepted,
        "order_payments": payments.accepted,
        "order_reviews": dedup_reviews(reviews.accepted),
        "products": products.accepted,
    }
    quarantine = (
        orders.rejected.unionByName(products.rejected)
        .unionByName(items.rejected)
        .unionByName(payments.rejected)
        .unionByName(reviews.rejected)
    )
    return TypedSources(tables, quarantine)


# -- the import job --------------------------------------------------------------


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def import_sources(spark: SparkSession, raw: dict[str, DataFrame], store_root: str) -> tuple[DataFrame, str]:
    """Type, check and write the eight sources as one committed import.

    Writes ``<run>/<table>`` for each typed table and ``<run>/quarantine``
    for rejected rows, then commits the run; a later import replaces it for
    readers. ``category_names`` is written as it is where ``raw`` has it. Buyers on
    the store's suppression list stay out. Returns per-table counts and the
    committed run directory.
    """
    store = VersionedStore(spark, store_root)
    run_id, run_dir = store.begin("import", "import")
    try:
        return _import(spark, raw, store, run_id, run_dir), run_dir
    finally:
        store.abandon(run_id)


def _import(spark: SparkSession, delivered: dict[str, DataFrame], store: VersionedStore, run_id: str, run_dir: str) -> DataFrame:
    buyers = suppressed_buyers(spark, store.root)
    raw = delivered if buyers is None else without_buyers(delivered, buyers)

    def write(name: str, df: DataFrame) -> DataFrame:
        return _write(df, f"{run_dir}/{name}")

    # Tables are written in waves: each wave only reads tables written before it.
    out: dict[str, DataFrame] = {}
    products = type_products(raw["products"])
    out.update(
        run_parallel(
            {
                **{name: (lambda n=name: write(n, raw[n])) for name in ("geolocation", "sellers", "customers", "category_names") if name in raw},
                "products": lambda: write("products", products.accepted),
            }
        )
    )
    # Accepted and rejected rows are two passes over each extract; both use the unknown keys found once.
    orders = type_orders(raw["shop_orders"], out["customers"], unknown_parents(raw["shop_orders"], {"customer_id": out["customers"]}))
    out["shop_orders"] = write("shop_orders", orders.accepted)
    parents = {"order_id": out["shop_orders"]}
    children = {
        "order_items": (raw["order_items"], parents | {"product_id": out["products"], "seller_id": out["sellers"]}),
        "order_payments": (raw["order_payments"], parents),
        "order_reviews": (clean_review_cells(raw["order_reviews"]), parents),
    }
    unknown = run_parallel({name: (lambda c=child: unknown_parents(*c)) for name, child in children.items()})
    items = type_items(raw["order_items"], out["shop_orders"], out["products"], out["sellers"], unknown["order_items"])
    payments = type_payments(raw["order_payments"], out["shop_orders"], unknown["order_payments"])
    reviews = type_reviews(raw["order_reviews"], out["shop_orders"], unknown["order_reviews"])
    quarantine = (
        orders.rejected.unionByName(products.rejected)
        .unionByName(items.rejected)
        .unionByName(payments.rejected)
        .unionByName(reviews.rejected)
    )
    out.update(
        run_parallel(
            {
                "order_items": lambda: write("order_items", items.accepted),
                "order_payments": lambda: write("order_payments", payments.accepted),
                "order_reviews": lambda: write("order_reviews", dedup_reviews(reviews.accepted)),
                "quarantine": lambda: write("quarantine", quarantine),
            }
        )
    )
    quarantine = out.pop("quarantine")
    store.commit(run_id, "import", "import", run_dir)
    return import_counts(delivered, out, quarantine)


def import_counts(raw: dict[str, DataFrame], loaded: dict[str, DataFrame], quarantine: DataFrame) -> DataFrame:
    """rows_read, rows_loaded and rows_rejected per source, computed in one job."""
    parts = [quarantine.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit("rejected"))]
    for name in loaded:
        for kind, df in (("read", raw[name]), ("loaded", loaded[name])):
            parts.append(
                df.agg(F.count(F.lit(1)).alias("n")).select(
                    F.lit(name).alias("table_name"), "n", F.lit(kind).alias("kind")
                )
            )
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)

    def pick(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).cast("bigint")

    return (
        counts.where(F.col("table_name").isin(*loaded))
        .groupBy("table_name")
        .agg(pick("read").alias("rows_read"), pick("loaded").alias("rows_loaded"), pick("rejected").alias("rows_rejected"))
    )


def quarantine_summary(import_quarantine: DataFrame, warehouse_quarantine: DataFrame | None = None) -> DataFrame:
    """Rejected rows per stage, table, reason and column, with one example key, for monitoring."""
    parts = import_quarantine.select("table_name", "reason", "column_name", "row_key").withColumn(
        "stage", F.lit("import")
    )
    if warehouse_quarantine is not None:
        parts = parts.unionByName(
            warehouse_quarantine.select("table_name", "reason", "column_name", "row_key").withColumn(
                "stage", F.lit("warehouse")
            )
        )
    return parts.groupBy("stage", "table_name", "reason", "column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.min("row_key").alias("sample_row_key")
    )


def latest_quarantine(spark: SparkSession, store_root: str) -> DataFrame | None:
    """Rejected rows of the newest committed import, or None."""
    commit = VersionedStore(spark, store_root).latest("import")
    return spark.read.parquet(import_table_path(commit, "quarantine")) if commit else None


def import_table_path(commit: Commit, name: str) -> str:
    """Where a table of a committed import lies; an erasure rewrites some tables and keeps the others."""
    return commit.extra.get(f"{name}_path", f"{commit.path}/{name}")


def needed_by_import(spark: SparkSession, store_root: str) -> set[str]:
    """The folders of the newest committed import; those of earlier imports are replaced."""
    commit = VersionedStore(spark, store_root).latest("import")
    return {import_table_path(commit, name) for name in (*SOURCE_TABLES, "category_names", "quarantine")} if commit else set()


def latest_import_path(spark: SparkSession, store_root: str) -> str | None:
    """Run directory of the newest committed import (its tables never change), or None."""
    commit = VersionedStore(spark, store_root).latest("import")
    return commit.path if commit else None


def latest_import(spark: SparkSession, store_root: str) -> dict[str, DataFrame] | None:
    """The typed tables of the newest committed import, or None."""
    commit = VersionedStore(spark, store_root).latest("import")
    if commit is None:
        return None
    return {name: spark.read.schema(TYPED_SCHEMAS[name]).parquet(import_table_path(commit, name)) for name in SOURCE_TABLES}


def import_csv(spark: SparkSession, raw: dict[str, DataFrame], store_root: str) -> DataFrame:
    """Import extracts delivered as CSV files; returns per-table counts.

    The files are first landed as Parquet, every field of every record included, so a
    record with too many or too few fields fails the import before it replaces
    anything, and the checks that follow do not parse text again.
    """
    store = VersionedStore(spark, store_root)
    run_id, run_dir = store.begin("landing", "landing")
    try:
        landed = run_parallel({name: (lambda n=name: _write(raw[n], f"{run_dir}/staging/{n}")) for name in raw})
        counts = import_sources(spark, landed, store_root)[0]
        return spark.createDataFrame(counts.collect(), counts.schema)  # one row a table, as the landed copy goes now
    finally:
        store.abandon(run_id)
        store.discard_stopped()


# -- Reference SQL (DuckDB dialect) ------------------------------------------------------
# An independent statement of the typing rules over the raw tables registered as views
# under their own names. Tests run it in DuckDB and compare with the Spark jobs. The
# text is a chain of CTEs; queries append their final SELECT after it.


def _ts_ok_sql(c: str) -> str:
    return (
        f"({c} IS NULL OR {c} = '' OR (regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')"
        f" AND substr({c}, 12, 2) <= '23' AND substr({c}, 15, 2) <= '59' AND substr({c}, 18, 2) <= '59'"
        f" AND TRY_CAST({c} AS TIMESTAMP) IS NOT NULL))"
    )


def _ts_sql(c: str) -> str:
    return f"CASE WHEN {c} <> '' THEN TRY_CAST({c} AS TIMESTAMP) END"


def _int_ok_sql(c: str) -> str:
    return (
        f"({c} IS NULL OR {c} = '' OR (regexp_full_match(trim({c}, ' '), '[+-]?\\d+')"
        f" AND TRY_CAST(trim({c}, ' ') AS INTEGER) IS NOT NULL))"
    )


def _int_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?\\d+') THEN TRY_CAST(trim({c}, ' ') AS INTEGER) END"


def _strip_sql(c: str) -> str:
    return f"regexp_replace({c}, '[^\\x00-\\x7F]+', '', 'g')"


TYPED_SOURCES_SQL = f"""
t_orders AS (
  SELECT order_id, customer_id, order_status,
    {', '.join(f'{_ts_sql(c)} AS {c}' for c in ORDER_TIME_COLUMNS)}
  FROM shop_orders o
  WHERE {' AND '.join(_ts_ok_sql(c) for c in ORDER_TIME_COLUMNS)}
    AND (o.customer_id IS NULL OR EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id))
),
t_products AS (
  SELECT product_id, product_category_name,
    {', '.join(f'{_int_sql(c)} AS {c}' for c in PRODUCT_MEASURES)}
  FROM products
  WHERE {' AND '.join(_int_ok_sql(c) for c in PRODUCT_MEASURES)}
),
t_items AS (
  SELECT i.* FROM order_items i
  WHERE (i.order_id IS NULL OR EXISTS (SELECT 1 FROM t_orders o WHERE o.order_id = i.order_id))
    AND (i.product_id IS NULL OR EXISTS (SELECT 1 FROM t_products p WHERE p.product_id = i.product_id))
    AND (i.seller_id IS NULL OR EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id))
),
t_payments AS (
  SELECT p.* FROM order_payments p
  WHERE p.order_id IS NULL OR EXISTS (SELECT 1 FROM t_orders o WHERE o.order_id = p.order_id)
),
t_reviews_clean AS (
  SELECT {', '.join(f'{_strip_sql(c)} AS {c}' for c in REVIEW_TEXT_COLUMNS)} FROM order_reviews
),
t_reviews_all AS (
  SELECT review_id, order_id, {_int_sql('review_score')} AS review_score,
    review_comment_title, review_comment_message,
    {_ts_sql('review_creation_date')} AS review_creation_date,
    {_ts_sql('review_answer_timestamp')} AS review_answer_timestamp
  FROM t_reviews_clean r
  WHERE {_int_ok_sql('review_score')} AND {_ts_ok_sql('review_creation_date')}
    AND {_ts_ok_sql('review_answer_timestamp')}
    AND (r.order_id IS NULL OR EXISTS (SELECT 1 FROM t_orders o WHERE o.order_id = r.order_id))
),
t_reviews AS (
  SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
    review_creation_date, review_answer_timestamp
  FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY
      review_answer_timestamp DESC NULLS LAST, order_id ASC NULLS LAST, review_score ASC NULLS LAST,
      review_comment_title ASC NULLS LAST, review_comment_message ASC NULLS LAST,
      review_creation_date ASC NULLS LAST) AS rn
    FROM t_reviews_all)
  WHERE rn = 1
)
"""

IMPORT_ORDERS_TYPED_SQL = f"WITH {TYPED_SOURCES_SQL} SELECT * FROM t_orders"
IMPORT_PRODUCTS_TYPED_SQL = f"WITH {TYPED_SOURCES_SQL} SELECT * FROM t_products"
IMPORT_REVIEWS_TYPED_SQL = f"WITH {TYPED_SOURCES_SQL} SELECT * FROM t_reviews"
IMPORT_SOURCES_SQL = f"""WITH {TYPED_SOURCES_SQL},
counts(table_name, rows_read, rows_loaded, rejected_or_dropped) AS (
  SELECT 'geolocation', (SELECT count(*) FROM geolocation), (SELECT count(*) FROM geolocation), 0
  UNION ALL SELECT 'sellers', (SELECT count(*) FROM sellers), (SELECT count(*) FROM sellers), 0
  UNION ALL SELECT 'customers', (SELECT count(*) FROM customers), (SELECT count(*) FROM customers), 0
  UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM t_orders),
    (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM t_orders)
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM t_items),
    (SELECT count(*) FROM order_items) - (SELECT count(*) FROM t_items)
  UNION ALL SELECT 'order_payments', (SELECT count(*) FROM order_payments), (SELECT count(*) FROM t_payments),
    (SELECT count(*) FROM order_payments) - (SELECT count(*) FROM t_payments)
  UNION ALL SELECT 'order_reviews', (SELECT count(*) FROM order_reviews), (SELECT count(*) FROM t_reviews),
    (SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM t_reviews_all)
  UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM t_products),
    (SELECT count(*) FROM products) - (SELECT count(*) FROM t_products)
)
SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read, CAST(rows_loaded AS BIGINT) AS rows_loaded,
  CAST(rejected_or_dropped AS BIGINT) AS rows_rejected
FROM counts"""
