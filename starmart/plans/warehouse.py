"""The warehouse refresh: staging, six dimensions, the sales fact, the wide view.

Layout under the warehouse root::

    _log/seq=N/                 commit log (one record per committed refresh)
    runs/<run_id>/staging/<t>   snapshot of the typed sources the run read
    runs/<run_id>/dim_*         every version of each dimension the run changed
                                (an unchanged dimension keeps pointing at earlier files)
    runs/<run_id>/quarantine    postal prefixes too wide for the warehouse
    fact_sales/load_id=<run_id> the facts appended by that run

A refresh reads the newest committed state, writes a fresh run directory and
a new fact segment, and commits only after every write succeeded. Readers
see the dimensions of the newest commit and the fact segments of committed
runs only, so a stopped run is invisible and a restart simply runs again.
Dimensions are rewritten per run (SCD2 closes versions in place); the fact,
which grows with the data, is only ever appended to.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import run_time_text
from starmart.operators.joins import maybe_broadcast
from starmart.operators.storage import Commit, VersionedStore, fingerprint, read_parquet_or_none, run_parallel
from starmart.plans.dimensions import dimension_quarantine, load_dimension_counted, snapshots
from starmart.plans.facts import new_facts_counted
from starmart.schemas import CALENDAR_START, DIMENSIONS, FACT_COLUMNS, FACT_SCHEMA, SOURCE_TABLES, dim_schema

WAREHOUSE_TABLES = tuple(d.name for d in DIMENSIONS) + ("fact_sales",)
# The one source table each dimension's snapshot is built from.
DIMENSION_SOURCE = {
    "dim_customer": "customers",
    "dim_product": "products",
    "dim_seller": "sellers",
    "dim_date": "shop_orders",
    "dim_location": "geolocation",
    "dim_payment": "order_payments",
}
SUMMARY_SCHEMA = "table_name string, rows bigint, current_rows bigint"


@dataclass
class Mart:
    """The committed star schema: every dimension version and every stored fact."""

    dims: dict[str, DataFrame]
    fact: DataFrame
    run_ts: str | None = None
    dim_rows: dict[str, int] | None = None  # row counts recorded when the dimensions were written

    def dim(self, name: str) -> DataFrame:
        return self.dims[name]

    def dim_for_join(self, name: str) -> DataFrame:
        """The dimension, hinted for broadcast when its recorded size allows."""
        return maybe_broadcast(self.dims[name], (self.dim_rows or {}).get(name))


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = VersionedStore(spark, self.root)

    # -- reading the committed state ---------------------------------------------
    def _refreshes(self) -> list[Commit]:
        """The commits that count, oldest first: those of refreshes that were not taken back."""
        found = []
        for commit in self.store.commits():
            if commit.kind == "refresh":
                found.append(commit)
            elif commit.kind == "undo":
                found.pop()
        return found

    def committed(self) -> bool:
        return bool(self._refreshes())

    def last_run_ts(self) -> str | None:
        runs = self._refreshes()
        return runs[-1].run_ts if runs else None

    def dims(self) -> dict[str, DataFrame] | None:
        runs = self._refreshes()
        if not runs:
            return None
        paths = self.table_paths()
        return {d.name: self.spark.read.schema(dim_schema(d)).parquet(paths[d.name]) for d in DIMENSIONS}

    def loads(self) -> dict[str, str]:
        """The fact's segments in use, each with the run time of its facts."""
        found = {}
        for commit in self._refreshes():
            if int(commit.extra.get("fact_sales_new", 0)):
                found[commit.run_id] = commit.run_ts
            for old, new in json.loads(commit.extra.get("replaced", "{}")).items():
                time = found.pop(old)
                if new:  # else no fact of that load was left
                    found[new] = time
        return found

    def fact_segments(self) -> DataFrame | None:
        """The stored facts in use with ``load_id``, the segment that holds them."""
        loads = self.loads()
        if not loads:
            return None
        stored = read_parquet_or_none(self.spark, f"{self.root}/fact_sales", FACT_SCHEMA + ", load_id string")
        return None if stored is None else stored.where(F.col("load_id").isin(*loads))

    def joined_loads(self, loads: list[str]) -> str:
        """One folder with the facts of several loads, written on first use."""
        path = f"{self.root}/published/{fingerprint(*loads)}"
        self.fact_segments().where(F.col("load_id").isin(*loads)).select(*FACT_COLUMNS).write.mode("ignore").parquet(path)
        return path

    def fact(self) -> DataFrame | None:
        stored = self.fact_segments()
        return None if stored is None else stored.select(*FACT_COLUMNS)

    def table_paths(self) -> dict[str, str]:
        """Folder of each dimension's committed version and of the quarantine."""
        last = self._refreshes()[-1]
        return {name: last.extra.get(f"{name}_path", f"{last.path}/{name}") for name in (*(d.name for d in DIMENSIONS), "quarantine")}

    def needed(self) -> set[str]:
        """The folders of the committed state; everything else under the root is left over."""
        if not self.committed():
            return set()
        return {*self.table_paths().values(), *(f"{self.root}/fact_sales/load_id={load}" for load in self.loads())}

    def mart(self) -> Mart:
        dims = self.dims()
        if dims is None:
            raise ValueError(f"no committed refresh under {self.root}")
        fact = self.fact()
        if fact is None:
            fact = self.spark.createDataFrame([], FACT_SCHEMA)
        extra = self._refreshes()[-1].extra
        rows = {d.name: int(extra[f"{d.name}_rows"]) for d in DIMENSIONS if f"{d.name}_rows" in extra}
        return Mart(dims, fact, self.last_run_ts(), rows)

    def quarantine(self) -> DataFrame | None:
        runs = self._refreshes()
        schema = "table_name string, reason string, column_name string, row_key string, value string"
        return self.spark.read.schema(schema).parquet(self.table_paths()["quarantine"]) if runs else None

    # -- refreshing -----------------------------------------------------------
    def refresh(
        self,
        typed: dict[str, DataFrame],
        run_ts,
        calendar_start: str = CALENDAR_START,
        on_table_written: Callable[[str], None] | None = None,
        sources_immutable: bool = False,
        source_versions: dict[str, str] | None = None,
        scans: dict[str, DataFrame] | None = None,
    ) -> DataFrame:
        """Run one refresh at ``run_ts`` and commit it; returns per-table row counts.

        ``on_table_written`` is called with each warehouse table's name once it
        is written (progress reporting); an exception raised there stops the
        run before its commit, leaving the committed state untouched.
        ``sources_immutable`` declares that the typed tables read only files
        that are never rewritten (a committed import), so staging records the
        files instead of copying them; if they are filtered, ``scans`` are the plain
        scans behind them. ``source_versions`` optionally names
        each source's exact content (for example the import's run directory,
        plus any filter); a dimension whose source version and calendar match
        the previous run's cannot change and is kept without merging.
        """
        ts = run_time_text(run_ts)
        self.store.discard_stopped()
        run_id, run_dir = self.store.begin(ts, "refresh")
        notify = on_table_written or (lambda _name: None)
        try:
            return self._refresh(run_id, run_dir, typed, ts, calendar_start, notify, (scans or typed) if sources_immutable else None, source_versions or {})
        finally:
            self.store.abandon(run_id)

    def _refresh(
        self,
        run_id: str,
        run_dir: str,
        typed: dict[str, DataFrame],
        ts: str,
        calendar_start: str,
        notify: Callable[[str], None],
        scans: dict[str, DataFrame] | None,
        versions: dict[str, str],
    ) -> DataFrame:
        spark, base = self.spark, self.store.head()

        staged = stage_sources(typed, f"{run_dir}/staging", scans)

        previous = self.dims()
        last = self._refreshes()[-1].extra if previous else {}
        snaps = snapshots(staged, calendar_start)

        def unchanged_source(name: str) -> bool:
            src = DIMENSION_SOURCE[name]
            return (
                bool(versions.get(src))
                and last.get(f"{src}_version") == versions[src]
                and last.get("calendar_start") == calendar_start
                and f"{name}_path" in last
            )

        def load(spec) -> tuple[DataFrame, tuple[int, int, int], str]:
            name = spec.name
            start = int(last[f"{name}_max_sk"]) if f"{name}_max_sk" in last else None
            prior = previous[name] if previous else None
            if prior is not None and unchanged_source(name):
                # Same source content as the previous run: the merge would change nothing.
                notify(name)
                counts = (int(last[f"{name}_rows"]), int(last[f"{name}_current"]), int(last[f"{name}_max_sk"]))
                return prior, counts, last[f"{name}_path"]
            merged, opened = load_dimension_counted(prior, snaps[name], spec, ts, start)
            if prior is not None and opened == 0 and f"{name}_path" in last:
                # Nothing opened means nothing closed: keep pointing at the stored files.
                notify(name)
                counts = (int(last[f"{name}_rows"]), int(last[f"{name}_current"]), int(last[f"{name}_max_sk"]))
                return prior, counts, last[f"{name}_path"]
            path = f"{run_dir}/{name}"
            merged.write.mode("overwrite").parquet(path)
            stored = spark.read.schema(dim_schema(spec)).parquet(path)
            row = stored.agg(
                F.count(F.lit(1)).alias("n"),
                F.count(F.when(F.col("is_current"), 1)).alias("c"),
                F.coalesce(F.max(spec.sk), F.lit(0)).alias("m"),
            ).first()
            notify(name)
            return stored, (int(row.n), int(row.c), int(row.m)), path

        # The six dimensions depend only on staging, so they load side by side.
        tasks = {spec.name: (lambda s=spec: load(s)) for spec in DIMENSIONS}
        tasks["quarantine"] = lambda: dimension_quarantine(staged).write.mode("overwrite").parquet(
            f"{run_dir}/quarantine"
        )
        results = run_parallel(tasks)
        dims = {spec.name: results[spec.name][0] for spec in DIMENSIONS}
        counts = {spec.name: results[spec.name][1] for spec in DIMENSIONS}
        paths = {spec.name: results[spec.name][2] for spec in DIMENSIONS}

        stored = self.fact()
        sizes = {name: c[1] for name, c in counts.items()}
        stored_count = int(last["fact_sales_rows"]) if "fact_sales_rows" in last else (stored.count() if stored else 0)
        if "max_sale_sk" in last or stored is None:
            max_sale = int(last.get("max_sale_sk", 0))
        else:
            max_sale = int(stored.agg(F.coalesce(F.max("sale_sk"), F.lit(0))).first()[0])
        facts, new_count = new_facts_counted(staged, dims, ts, stored, sizes, max_sale)
        facts.write.mode("overwrite").parquet(f"{self.root}/fact_sales/load_id={run_id}")
        notify("fact_sales")

        extra = {f"{n}_rows": c[0] for n, c in counts.items()}
        extra.update({f"{n}_current": c[1] for n, c in counts.items()})
        extra.update({f"{n}_max_sk": c[2] for n, c in counts.items()})
        extra.update({f"{n}_path": p for n, p in paths.items()})
        extra.update({f"{t}_version": v for t, v in versions.items()})
        extra["calendar_start"] = calendar_start
        extra["fact_sales_rows"] = stored_count + new_count
        extra["fact_sales_new"] = new_count
        extra["max_sale_sk"] = max_sale + new_count
        extra["quarantine_path"] = f"{run_dir}/quarantine"
        self.store.commit(run_id, ts, "refresh", run_dir, extra, based_on=base)

        publish_view(self.mart())
        summary = [(n, counts[n][0], counts[n][1]) for n in counts] + [("fact_sales", stored_count + new_count, None)]
        return spark.createDataFrame(summary, SUMMARY_SCHEMA)

    def undo(self) -> None:
        """Take back the newest refresh: every table and the wide view return to the state before it, in one commit.

        Fails if there is no earlier state: at the first refresh, after an erasure, which
        must not be undone, after a backfill, and once the earlier tables were removed as unused.
        """
        runs, base = self._refreshes(), self.store.head()
        if len(runs) < 2 or "amended" in runs[-1].extra:
            raise ValueError(f"{self.root}: no earlier state to go back to")
        earlier = [runs[-2].extra[f"{dim.name}_path"] for dim in DIMENSIONS]
        if any(read_parquet_or_none(self.spark, path, dim_schema(dim)) is None for dim, path in zip(DIMENSIONS, earlier, strict=True)):
            raise ValueError(f"{self.root}: the earlier tables were removed")
        run_id, run_dir = self.store.begin(runs[-1].run_ts, "undo")
        self.store.commit(run_id, runs[-1].run_ts, "undo", run_dir, {"undone": runs[-1].run_id}, based_on=base)
        publish_view(self.mart())

    def amend(self, dims: dict[str, DataFrame], quarantine: DataFrame, loads: list[str], change: Callable[[DataFrame], DataFrame]) -> None:
        """Commit new contents of some dimensions, the quarantine and some fact segments in one step.

        Surrogate keys and run times stay as they are. ``change`` gets the stored facts of
        ``loads`` with their ``load_id`` and returns as many.
        """
        base, last = self.store.head(), self._refreshes()[-1]
        run_id, run_dir = self.store.begin(last.run_ts, "amend")
        extra = {k: v for k, v in last.extra.items() if k not in ("replaced", "fact_sales_new")} | {"amended": "true"}
        try:
            for name, rows in (dims | {"quarantine": quarantine}).items():
                rows.write.parquet(f"{run_dir}/{name}")
                extra[f"{name}_path"] = f"{run_dir}/{name}"
            for name in dims:
                counted = self.spark.read.parquet(extra[f"{name}_path"]).agg(F.count("*"), F.count_if("is_current")).first()
                extra[f"{name}_rows"], extra[f"{name}_current"] = counted
            if loads:
                extra["replaced"] = self._rewrite_segments(run_id, loads, change)
            self.store.commit(run_id, last.run_ts, "refresh", run_dir, extra, based_on=base)
        finally:
            self.store.abandon(run_id)

    def _rewrite_segments(self, run_id: str, loads: list[str], change: Callable[[DataFrame], DataFrame]) -> str:
        """Write the changed facts of ``loads`` to new segments; the new names by the old ones, as JSON."""
        names = {old: f"{run_id}~{number}" for number, old in enumerate(loads)}
        renamed = F.create_map(*(F.lit(text) for pair in names.items() for text in pair))
        changed = change(self.fact_segments().where(F.col("load_id").isin(*loads)))
        changed.withColumn("load_id", renamed[F.col("load_id")]).write.partitionBy("load_id").mode("append").parquet(f"{self.root}/fact_sales")
        return json.dumps(names)

    def backfill(self, typed: dict[str, DataFrame], run_ts, first_day: str, last_day: str) -> None:
        """Rebuild the facts of orders purchased from ``first_day`` to ``last_day`` from corrected sources.

        An order counts if its purchase date lies in the period as stored or as corrected.
        The dimensions take up the corrections first, in a commit of their own; then all
        facts of these orders are replaced in one commit, so a stopped backfill leaves the
        old ones. Facts whose items are gone from the sources go. All other facts stay as
        they are, and items of other orders wait for the next refresh. A backfill cannot be
        undone, only repeated.
        """
        self.refresh(typed | {"order_items": typed["order_items"].limit(0)}, run_ts)
        ts, base, last = run_time_text(run_ts), self.store.head(), self._refreshes()[-1].extra
        run_id, run_dir = self.store.begin(ts, "backfill")
        try:
            dims, stored = self.dims(), self.fact_segments()
            if stored is None:
                stored = self.spark.createDataFrame([], FACT_SCHEMA + ", load_id string")
            period = lambda day: day.between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
            days = dims["dim_date"].where(period(F.col("date"))).select("date_sk")
            orders = typed["shop_orders"].where(period(F.to_date("order_purchase_timestamp"))).select("order_id")
            orders.union(stored.join(days, "date_sk", "left_semi").select("order_id")).distinct().write.parquet(f"{run_dir}/orders")
            orders = self.spark.read.parquet(f"{run_dir}/orders")

            theirs = {name: typed[name].join(orders, "order_id", "left_semi") for name in ("shop_orders", "order_items", "order_payments", "order_reviews")}
            sizes = {dim.name: int(last[f"{dim.name}_current"]) for dim in DIMENSIONS}
            facts, added = new_facts_counted(typed | theirs, dims, ts, None, sizes, int(last["max_sale_sk"]))
            facts.write.parquet(f"{self.root}/fact_sales/load_id={run_id}")

            extra = {k: v for k, v in last.items() if k != "replaced"} | {"amended": "true", "fact_sales_new": added}
            marked = stored.join(orders.withColumn("replaced", F.lit(True)), "order_id", "left").groupBy("load_id")
            old = [row for row in marked.agg(F.count("*").alias("all"), F.count("replaced").alias("replaced")).collect() if row.replaced]  # one row for each load
            names = {row.load_id: None for row in old}
            if some := sorted(row.load_id for row in old if row.replaced < row.all):
                names |= json.loads(self._rewrite_segments(run_id, some, lambda rows: rows.join(orders, "order_id", "left_anti").select(rows.columns)))
            extra["replaced"] = json.dumps(names)
            extra["fact_sales_rows"] = int(last["fact_sales_rows"]) - sum(row.replaced for row in old) + added
            extra["max_sale_sk"] = int(last["max_sale_sk"]) + added
            self.store.commit(run_id, ts, "refresh", run_dir, extra, based_on=base)
            publish_view(self.mart())
        finally:
            self.store.abandon(run_id)

    def summary(self) -> DataFrame:
        """Row counts of the committed state (as recorded by its commit)."""
        runs = self._refreshes()
        if not runs:
            return self.spark.createDataFrame([], SUMMARY_SCHEMA)
        extra = runs[-1].extra
        rows = [(d.name, int(extra[f"{d.name}_rows"]), int(extra[f"{d.name}_current"])) for d in DIMENSIONS]
        rows.append(("fact_sales", int(extra["fact_sales_rows"]), None))
        return self.spark.createDataFrame(rows, SUMMARY_SCHEMA)


def stage_sources(typed: dict[str, DataFrame], staging_dir: str, scans: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Snapshot the typed sources for one run and return the snapshot.

    The run then reads only its own snapshot, so sources that change while it
    runs cannot mix two states into one refresh. By default each table is
    copied (written side by side). With ``scans`` the sources must read only
    these plain scans of files that are never rewritten (a committed import),
    possibly filtered: such a plan is already a fixed snapshot, so the run
    records the scanned files in ``<staging_dir>/manifest`` and uses the plans
    as they are, copying no source data.
    """
    spark = next(iter(typed.values())).sparkSession
    if scans:
        files = [scans[name].select(F.lit(name).alias("table_name"), F.input_file_name().alias("file")).distinct() for name in SOURCE_TABLES]
        reduce(DataFrame.union, files).write.mode("overwrite").json(f"{staging_dir}/manifest")
        return {name: typed[name] for name in SOURCE_TABLES}

    def stage(name: str) -> DataFrame:
        typed[name].write.mode("overwrite").parquet(f"{staging_dir}/{name}")
        return spark.read.schema(typed[name].schema).parquet(f"{staging_dir}/{name}")

    return run_parallel({name: (lambda n=name: stage(n)) for name in SOURCE_TABLES})


def sales_wide(mart: Mart) -> DataFrame:
    """Every fact with the attributes of the dimension rows its keys name (current or not).

    Left joins keep facts with NULL keys; the attributes of a missing
    dimension are NULL. Dimensions whose recorded size allows are broadcast,
    so the fact is not shuffled once per dimension.
    """
    f = mart.fact
    d = {name: mart.dim_for_join(name) for name in mart.dims}
    date = d["dim_date"].select(
        "date_sk", F.col("date").alias("purchase_date"), "year", "month", "day"
    )
    customer = d["dim_customer"].select(
        "customer_sk", "customer_id", "customer_unique_id", "customer_city", "customer_state", "customer_zip_code_prefix"
    )
    product = d["dim_product"].select("product_sk", "product_id", "product_category_name", "product_name_length")
    seller = d["dim_seller"].select("seller_sk", "seller_id", "seller_city", "seller_state")
    location = d["dim_location"].select(
        "location_sk",
        "geolocation_city",
        "geolocation_state",
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
    )
    payment = d["dim_payment"].select("payment_sk", "payment_type", "max_installments")
    wide = f
    for dim, sk in (
        (date, "date_sk"),
        (customer, "customer_sk"),
        (product, "product_sk"),
        (seller, "seller_sk"),
        (location, "location_sk"),
        (payment, "payment_sk"),
    ):
        wide = wide.join(dim, sk, "left")
    return wide.select(*SALES_WIDE_COLUMNS)


SALES_WIDE_COLUMNS = (
    "sale_sk",
    "order_id",
    "order_item_id",
    "item_count",
    "sale_amount",
    "freight_amount",
    "avg_review_score",
    "loaded_at",
    "purchase_date",
    "year",
    "month",
    "day",
    "customer_id",
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "customer_zip_code_prefix",
    "product_id",
    "product_category_name",
    "product_name_length",
    "seller_id",
    "seller_city",
    "seller_state",
    "geolocation_city",
    "geolocation_state",
    "geolocation_zip_code_prefix",
    "geolocation_lat",
    "geolocation_lng",
    "payment_type",
    "max_installments",
)


def publish_view(mart: Mart, name: str = "sales_wide") -> DataFrame:
    """Register the wide view under ``name`` for SQL users and return it."""
    wide = sales_wide(mart)
    wide.createOrReplaceTempView(name)
    return wide


# -- Reference SQL (DuckDB dialect) ------------------------------------------------------
# The first refresh of an empty warehouse at 2024-01-01 00:00:00, stated independently:
# keys are row numbers in natural-key order, exactly as the key assignment defines them.
# Append after the typed-source CTEs of ``starmart.plans.imports.TYPED_SOURCES_SQL``.

_RUN = "TIMESTAMP '2024-01-01 00:00:00'"
_AUDIT = f"{_RUN} AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, TRUE AS is_current, {_RUN} AS created_at, {_RUN} AS updated_at"


def _mean_2dp_sql(total: str, n: str, precision: int) -> str:
    """Exact mean rounded half away from zero via integer cents (non-negative sums)."""
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    return f"CASE WHEN ({n}) > 0 THEN CAST(((2 * {cents} + ({n})) // (2 * ({n}))) * 0.01 AS DECIMAL({precision},2)) END"


WAREHOUSE_SQL = f"""
w_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_sk, *, {_AUDIT}
  FROM (SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
        FROM customers WHERE customer_zip_code_prefix IS NULL OR length(customer_zip_code_prefix) <= 10)
),
w_product AS (
  SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_sk, *, {_AUDIT} FROM t_products
),
w_seller AS (
  SELECT CAST(row_number() OVER (ORDER BY seller_id) AS BIGINT) AS seller_sk, *, {_AUDIT}
  FROM (SELECT DISTINCT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM sellers
        WHERE seller_zip_code_prefix IS NULL OR length(seller_zip_code_prefix) <= 10)
),
w_date AS (
  SELECT CAST(row_number() OVER (ORDER BY date) AS BIGINT) AS date_sk, date,
    CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
    rpad(dayname(date), 9, ' ') AS day_name, rpad(monthname(date), 9, ' ') AS month_name,
    CAST(quarter(date) AS INTEGER) AS quarter, {_AUDIT}
  FROM (SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS date FROM t_orders
        WHERE order_purchase_timestamp IS NOT NULL) d
  WHERE date BETWEEN DATE '2010-01-01' AND DATE '2040-02-13'
),
w_location AS (
  SELECT CAST(row_number() OVER (ORDER BY geolocation_zip_code_prefix) AS BIGINT) AS location_sk, *, {_AUDIT}
  FROM (SELECT geolocation_zip_code_prefix, min(geolocation_city) AS geolocation_city,
          min(geolocation_state) AS geolocation_state, avg(geolocation_lat) AS geolocation_lat,
          avg(geolocation_lng) AS geolocation_lng
        FROM geolocation
        WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_zip_code_prefix <> ''
          AND length(geolocation_zip_code_prefix) <= 10
        GROUP BY geolocation_zip_code_prefix)
),
w_payment AS (
  SELECT CAST(row_number() OVER (ORDER BY payment_type NULLS FIRST) AS BIGINT) AS payment_sk, *, {_AUDIT}
  FROM (SELECT payment_type, max(payment_installments) AS max_installments FROM t_payments GROUP BY payment_type)
),
w_dominant AS (
  SELECT order_id, payment_type, max_installments FROM (
    SELECT order_id, payment_type,
      max(payment_installments) OVER (PARTITION BY order_id) AS max_installments,
      row_number() OVER (PARTITION BY order_id ORDER BY payment_value DESC NULLS FIRST, payment_sequential) AS rn
    FROM t_payments) WHERE rn = 1
),
w_review AS (
  SELECT order_id, {_mean_2dp_sql('sum(review_score)', 'count(review_score)', 5)} AS avg_review_score
  FROM t_reviews GROUP BY order_id
),
w_fact AS (
  SELECT CAST(row_number() OVER (ORDER BY i.order_id, i.order_item_id) AS BIGINT) AS sale_sk,
    dc.customer_sk, dp.product_sk, ds.seller_sk, dd.date_sk, dl.location_sk, dpg.payment_sk,
    i.order_id, i.order_item_id, 1 AS item_count,
    CAST(i.price AS DECIMAL(12,2)) AS sale_amount, CAST(i.freight_value AS DECIMAL(12,2)) AS freight_amount,
    r.avg_review_score, {_RUN} AS loaded_at
  FROM t_items i
  JOIN t_orders o ON i.order_id = o.order_id
  LEFT JOIN customers c ON o.customer_id = c.customer_id
  LEFT JOIN w_dominant pb ON i.order_id = pb.order_id
  LEFT JOIN w_review r ON i.order_id = r.order_id
  LEFT JOIN w_customer dc ON o.customer_id = dc.customer_id
  LEFT JOIN w_product dp ON i.product_id = dp.product_id
  LEFT JOIN w_seller ds ON i.seller_id = ds.seller_id
  LEFT JOIN w_date dd ON CAST(o.order_purchase_timestamp AS DATE) = dd.date
  LEFT JOIN w_location dl ON c.customer_zip_code_prefix = dl.geolocation_zip_code_prefix
  LEFT JOIN w_payment dpg ON pb.payment_type = dpg.payment_type
),
w_wide AS (
  SELECT f.sale_sk, f.order_id, f.order_item_id, f.item_count, f.sale_amount, f.freight_amount,
    f.avg_review_score, f.loaded_at, d.date AS purchase_date, d.year, d.month, d.day,
    c.customer_id, c.customer_unique_id, c.customer_city, c.customer_state, c.customer_zip_code_prefix,
    p.product_id, p.product_category_name, p.product_name_length,
    s.seller_id, s.seller_city, s.seller_state,
    l.geolocation_city, l.geolocation_state, l.geolocation_zip_code_prefix, l.geolocation_lat, l.geolocation_lng,
    pg.payment_type, pg.max_installments
  FROM w_fact f
  LEFT JOIN w_date d ON f.date_sk = d.date_sk
  LEFT JOIN w_customer c ON f.customer_sk = c.customer_sk
  LEFT JOIN w_product p ON f.product_sk = p.product_sk
  LEFT JOIN w_seller s ON f.seller_sk = s.seller_sk
  LEFT JOIN w_location l ON f.location_sk = l.location_sk
  LEFT JOIN w_payment pg ON f.payment_sk = pg.payment_sk
)
"""


def _warehouse_query(body: str) -> str:
    from starmart.plans.imports import TYPED_SOURCES_SQL

    return f"WITH {TYPED_SOURCES_SQL}, {WAREHOUSE_SQL} {body}"


LOAD_DIM_CUSTOMER_SQL = _warehouse_query("SELECT * FROM w_customer")
LOAD_DIM_PRODUCT_SQL = _warehouse_query("SELECT * FROM w_product")
LOAD_DIM_SELLER_SQL = _warehouse_query("SELECT * FROM w_seller")
LOAD_DIM_DATE_SQL = _warehouse_query("SELECT * FROM w_date")
LOAD_DIM_LOCATION_SQL = _warehouse_query("SELECT * FROM w_location")
LOAD_DIM_PAYMENT_SQL = _warehouse_query("SELECT * FROM w_payment")
LOAD_FACT_SALES_SQL = _warehouse_query("SELECT * FROM w_fact")
SALES_WIDE_SQL = _warehouse_query("SELECT * FROM w_wide")
REFRESH_WAREHOUSE_SQL = _warehouse_query("""
SELECT 'dim_customer' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS current_rows FROM w_customer
UNION ALL SELECT 'dim_product', count(*), count(*) FROM w_product
UNION ALL SELECT 'dim_seller', count(*), count(*) FROM w_seller
UNION ALL SELECT 'dim_date', count(*), count(*) FROM w_date
UNION ALL SELECT 'dim_location', count(*), count(*) FROM w_location
UNION ALL SELECT 'dim_payment', count(*), count(*) FROM w_payment
UNION ALL SELECT 'fact_sales', count(*), CAST(NULL AS BIGINT) FROM w_fact""")
DOMINANT_PAYMENT_SQL = _warehouse_query("SELECT * FROM w_dominant")
REVIEW_SCORE_BY_ORDER_SQL = _warehouse_query("SELECT * FROM w_review")

DIMENSION_CHANGE_LOG_SQL = _warehouse_query(
    " UNION ALL ".join(
        f"SELECT 'dim_{n}' AS dimension, TIMESTAMP '2024-01-01 00:00:00' AS run_time, CAST(count(*) AS BIGINT) AS opened,"
        f" CAST(0 AS BIGINT) AS closed, CAST(count(*) AS BIGINT) AS current_after FROM w_{n}"
        for n in ("customer", "product", "seller", "date", "location", "payment")
    )
)
