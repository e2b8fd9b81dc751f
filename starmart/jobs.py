"""Entry points: one function per job, each taking ``(spark, source_dir)``.

``source_dir`` holds the raw extracts as Parquet tables (``<name>.parquet``).
Jobs over typed tables import just the tables that they need. Jobs that report on
the warehouse use a warehouse refreshed once at ``DEFAULT_RUN`` from the committed
import of all extracts. Both live under the cluster's shared folder
(``spark.checkpoint.dir``), keyed by the input files, and are built on first
use; later jobs over the same inputs read them instead of rebuilding.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.storage import CommitConflict, VersionedStore, fingerprint, shared_dir
from starmart.plans import analytics, approx, assortment, catalog, cities, dashboard, delivery_forecast, dimensions, facts, imports, insights
from starmart.plans import postal_map, receivables, replay, reports, service, sharing, warehouse_checks
from starmart.plans.dimension_table import DimensionTable
from starmart.plans.warehouse import DIMENSION_SOURCE, Mart, Warehouse, publish_view, sales_wide as wide_view
from starmart.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PAYMENT,
    DIM_PRODUCT,
    DIM_SELLER,
    REVIEW_TEXT_COLUMNS,
    SOURCE_TABLES,
    TYPED_SCHEMAS,
    DimSpec,
)
from starmart.sources import csv
from starmart.sources.raw import read_sources, read_sources_csv, read_table, source_signature
from starmart.streaming import streams

DEFAULT_RUN = "2024-01-01 00:00:00"


def _code_fingerprint() -> str:
    """Hash of the source that imports and warehouses depend on, so stored outputs of older code are never reused."""
    import hashlib
    from pathlib import Path

    h = hashlib.sha256()
    package = Path(__file__).parent
    parts = [package / "jobs.py", package / "schemas.py", *(p for part in ("functions", "operators", "plans", "sources") for p in (package / part).rglob("*.py"))]
    for path in sorted(parts):
        h.update(path.read_bytes())
    return h.hexdigest()[:12]


CODE_FINGERPRINT = _code_fingerprint()


def home(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/starmart"


def import_root(spark: SparkSession, source_dir: str) -> str:
    return f"{home(spark)}/imports/{fingerprint(source_signature(spark, source_dir), CODE_FINGERPRINT)}"


def typed_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Typed tables of the committed import of ``source_dir``, importing on first use."""
    root = import_root(spark, source_dir)
    tables = imports.latest_import(spark, root)
    if tables is None:
        imports.import_sources(spark, read_sources(spark, source_dir), root)
        tables = imports.latest_import(spark, root)
    return tables


def typed_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One typed table, made from no more raw tables than decide its rows, and stored on first use."""
    if name not in imports.PARENTS and name != "products":
        return read_table(spark, source_dir, name)
    inputs = source_signature(spark, source_dir, imports.tables_behind(name))
    store = VersionedStore(spark, f"{home(spark)}/typed/{name}/{fingerprint(inputs, CODE_FINGERPRINT)}")
    done = store.latest("import")
    if done is None:
        parents = {parent: typed_table(spark, source_dir, parent) for parent in imports.PARENTS.get(name, ())}
        run_id, path = store.begin("import", "import")
        imports.type_table(name, read_table(spark, source_dir, name), parents).write.parquet(path)
        done = store.commit(run_id, "import", "import", path)
    return spark.read.schema(TYPED_SCHEMAS[name]).parquet(done.path)


class NeededSources(dict):
    """Typed tables by name, each made when it is first asked for."""

    def __init__(self, spark: SparkSession, source_dir: str):
        super().__init__()
        self.spark, self.source_dir = spark, source_dir

    def __missing__(self, name: str) -> DataFrame:
        self[name] = typed_table(self.spark, self.source_dir, name)
        return self[name]


def _import_versions(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """Each typed table's content is named by the committed import it comes from."""
    path = imports.latest_import_path(spark, import_root(spark, source_dir))
    return {name: path for name in SOURCE_TABLES} if path else {}


def warehouse_for(spark: SparkSession, source_dir: str, run_ts: str = DEFAULT_RUN) -> Warehouse:
    """The warehouse built by one refresh at ``run_ts`` on an empty warehouse, built on first use."""
    root = f"{home(spark)}/marts/{fingerprint(source_signature(spark, source_dir), run_ts, CODE_FINGERPRINT)}"
    wh = Warehouse(spark, root)
    if not wh.committed():
        try:
            # Typed tables of a committed import are never rewritten, so staging records their files.
            typed = typed_sources(spark, source_dir)
            wh.refresh(typed, run_ts, sources_immutable=True, source_versions=_import_versions(spark, source_dir))
        except CommitConflict:
            # Another job built the same warehouse first; use its committed result.
            wh = Warehouse(spark, root)
    return wh


def mart(spark: SparkSession, source_dir: str, run_ts: str = DEFAULT_RUN) -> Mart:
    return warehouse_for(spark, source_dir, run_ts).mart()


# -- import ------------------------------------------------------------------------


def import_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land, type, check and write the eight sources; per-table read/loaded/rejected counts."""
    counts, _ = imports.import_sources(spark, read_sources(spark, source_dir), import_root(spark, source_dir))
    return counts


def import_csv_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Import the nine extracts from <table>.csv files or folders, replacing the earlier import of that folder; per-table counts."""
    return imports.import_csv(spark, read_sources_csv(spark, source_dir, with_lookup=True), csv_import_root(spark, source_dir))


def csv_import_root(spark: SparkSession, source_dir: str) -> str:
    return f"{home(spark)}/imports-csv/{fingerprint(source_dir.rstrip('/'))}"


def import_orders_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders of the committed import: five times typed, rejected rows left out."""
    return typed_table(spark, source_dir, "shop_orders")


def import_products_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products of the committed import: seven measures typed, malformed rows left out."""
    return typed_table(spark, source_dir, "products")


def import_reviews_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews of the committed import: cleaned, typed, one per review id."""
    return typed_table(spark, source_dir, "order_reviews")


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows rejected by the import and by the warehouse refresh, per table, reason and column."""
    typed_sources(spark, source_dir)
    rejected = imports.latest_quarantine(spark, import_root(spark, source_dir))
    return imports.quarantine_summary(rejected, warehouse_for(spark, source_dir).quarantine())


def dedup_reviews_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """One raw review row per review id, the one answered last."""
    return analytics.dedup_reviews_raw(read_table(spark, source_dir, "order_reviews"))


def validate_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every key, reference, type and width violation in the raw sources."""
    return analytics.validate_sources(read_sources(spark, source_dir))


# -- single operators over typed sources ---------------------------------------------


def dominant_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: type of the largest single payment and greatest installment count."""
    return facts.dominant_payment(typed_table(spark, source_dir, "order_payments"))


def review_score_by_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean review score per order, exact and rounded to two places."""
    return facts.review_score_by_order(typed_table(spark, source_dir, "order_reviews"))


def postal_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per postal prefix: least city and state, mean coordinates, point count."""
    return dimensions.postal_centroids(read_table(spark, source_dir, "geolocation"))


def max_installments_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Greatest installment count and payment count per payment type."""
    return dimensions.max_installments_by_type(read_table(spark, source_dir, "order_payments"))


def translate_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product with its English category name (original kept on a miss)."""
    return dashboard.translate_categories(
        typed_table(spark, source_dir, "products"), read_table(spark, source_dir, "category_names")
    )


# -- warehouse -------------------------------------------------------------------------


def _dimension(spark: SparkSession, source_dir: str, spec: DimSpec) -> DataFrame:
    """A dimension loaded once into an empty table, from the one source that it needs."""
    source = DIMENSION_SOURCE[spec.name]
    inputs = source_signature(spark, source_dir, imports.tables_behind(source))
    table = DimensionTable(spark, f"{home(spark)}/dimensions/{spec.name}/{fingerprint(inputs, DEFAULT_RUN, CODE_FINGERPRINT)}", spec)
    stored = table.current()
    if stored is not None:
        return stored
    rows = typed_table(spark, source_dir, source)
    return table.merge(dimensions.SNAPSHOTS[spec.name](rows), DEFAULT_RUN, rejected=dimensions.too_wide(source, rows))


def load_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension after its first load."""
    return _dimension(spark, source_dir, DIM_CUSTOMER)


def load_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension after its first load."""
    return _dimension(spark, source_dir, DIM_PRODUCT)


def load_dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller dimension after its first load."""
    return _dimension(spark, source_dir, DIM_SELLER)


def load_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension after its first load (purchase dates inside the calendar)."""
    return _dimension(spark, source_dir, DIM_DATE)


def load_dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location dimension after its first load (postal centroids)."""
    return _dimension(spark, source_dir, DIM_LOCATION)


def load_dim_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment dimension after its first load."""
    return _dimension(spark, source_dir, DIM_PAYMENT)


def dimension_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions opened and closed per dimension and run, with current versions after each run."""
    return dimensions.dimension_change_log(mart(spark, source_dir).dims)


def load_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact after the first refresh, one row per order item."""
    return mart(spark, source_dir).fact


def sales_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide sales view (also registered as the temp view sales_wide)."""
    view = wide_view(mart(spark, source_dir))
    view.createOrReplaceTempView("sales_wide")
    return view


def publish_warehouse_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the warehouse's tables and its wide view as ``datamart.*``; what another session sees of them."""
    catalog.publish(spark, warehouse_for(spark, source_dir))
    return catalog.published_objects(spark)


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh an empty warehouse at the default run time and publish its wide view; per-table row counts.

    If the same sources were refreshed before, the committed warehouse stands, and
    its view is published in this session too.
    """
    warehouse = warehouse_for(spark, source_dir)
    publish_view(warehouse.mart())
    return warehouse.summary()


# -- reports -----------------------------------------------------------------------


def sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by year, month and state with subtotals."""
    return reports.sales_rollup(mart(spark, source_dir))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by category, state and year over all eight grouping sets."""
    return reports.sales_cube(mart(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten largest buyers and their rank among all buyers."""
    return reports.top_customers(mart(spark, source_dir))


def state_category_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per state and category, ranked within the state."""
    return reports.state_category_ranking(mart(spark, source_dir))


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean sale per month with previous, next and change."""
    return reports.monthly_trend(mart(spark, source_dir))


def category_sales_restated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per category as recorded, beside the same sales under today's categories."""
    return dashboard.category_sales_restated(mart(spark, source_dir))


def validate_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of each declared key, reference and required column of the warehouse."""
    return warehouse_checks.validate_warehouse(mart(spark, source_dir))


def standardize_city_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """The common name of each spelling of a city among map points, customers and sellers."""
    return cities.standardize_city_names(*(read_table(spark, source_dir, name) for name in ("geolocation", "customers", "sellers")))


def complete_postal_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """A place on the map for every postal prefix of customers, sellers and map points."""
    return postal_map.complete_postal_map(*(read_table(spark, source_dir, name) for name in ("geolocation", "customers", "sellers")))


def installment_receivables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: new payments, parts that fall due, and what is still outstanding."""
    return receivables.installment_receivables(*(typed_table(spark, source_dir, name) for name in ("order_payments", "shop_orders")))


def share_anonymous_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a copy of the orders without ids and without small groups of buyers to a folder of its own; read it back."""
    path = f"{scratch_dir(spark, 'shared')}/orders"
    sharing.anonymous_orders(*(typed_table(spark, source_dir, name) for name in ("shop_orders", "order_items", "customers"))).write.parquet(path)
    return spark.read.parquet(path)


def predict_delivery_days(spark: SparkSession, source_dir: str, since: str = "2018-07-01 00:00:00") -> DataFrame:
    """Predicted and actual delivery days of the orders since a day, learned from those delivered before it."""
    features = delivery_forecast.purchase_features(NeededSources(spark, source_dir))
    path = f"{scratch_dir(spark, 'models')}/delivery_days"
    learned = delivery_forecast.fit_delivery_model(features, since, path)
    return delivery_forecast.predict_delivery_days(features, since, path if learned else None)


def sales_total_by_buyer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every buyer's total, distinct orders and rank."""
    return reports.sales_total_by_buyer(mart(spark, source_dir))


# -- dashboards --------------------------------------------------------------------------


def sales_over_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard: sales, freight, orders and items per year and month."""
    return dashboard.sales_over_time(mart(spark, source_dir))


def category_share_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard: sales per state and category and the category's share."""
    return dashboard.category_share_by_state(mart(spark, source_dir))


def order_value_by_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard: orders and mean order value per dominant payment type."""
    return dashboard.order_value_by_payment(mart(spark, source_dir))


def sales_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard map: sales and orders per buyer postal prefix."""
    return dashboard.sales_by_location(mart(spark, source_dir))


def average_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard: mean spend per order and per buyer."""
    return dashboard.average_spend(mart(spark, source_dir))


def customer_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard: the ten largest buyers with orders and mean order value."""
    return dashboard.customer_leaderboard(mart(spark, source_dir))


def category_sales_english(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, items and orders per English category name."""
    return dashboard.category_sales_english(mart(spark, source_dir), read_table(spark, source_dir, "category_names"))


# -- analytics over typed sources ----------------------------------------------------------


def order_stage_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly lower-median hours of approval, carrier and delivery stages."""
    return analytics.order_stage_durations(typed_table(spark, source_dir, "shop_orders"))


def review_comment_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews, titled and commented reviews and message length per score."""
    return analytics.review_comment_rates(typed_table(spark, source_dir, "order_reviews"))


def payment_item_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose payments do not match item prices plus freight."""
    t = NeededSources(spark, source_dir)
    return analytics.payment_item_mismatch(t["shop_orders"], t["order_items"], t["order_payments"])


def order_fulfillment_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per purchase month: orders approved, handed to the carrier, delivered and delivered on time."""
    return analytics.order_fulfillment_funnel(typed_table(spark, source_dir, "shop_orders"))


def delivery_delay_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered and late orders and mean delivery days per state and month."""
    t = NeededSources(spark, source_dir)
    return analytics.delivery_delay_by_state(t["shop_orders"], t["customers"])


def seller_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: items, orders, sales, freight, review score, late hand-overs."""
    t = NeededSources(spark, source_dir)
    return analytics.seller_performance(t["order_items"], t["shop_orders"], t["order_reviews"])


def freight_ratio_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight relative to price per product category."""
    t = NeededSources(spark, source_dir)
    return analytics.freight_ratio_by_category(t["order_items"], t["products"])


def freight_by_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items, orders and freight by distance band between seller and buyer."""
    t = NeededSources(spark, source_dir)
    return analytics.freight_by_distance(
        t["order_items"], t["shop_orders"], t["customers"], t["sellers"], t["geolocation"]
    )


def review_score_by_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews, mean score and low-score share by delivery lateness."""
    t = NeededSources(spark, source_dir)
    return analytics.review_score_by_delivery(t["order_reviews"], t["shop_orders"])


def repeat_buyer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers per first-purchase month and how many ordered again."""
    t = NeededSources(spark, source_dir)
    return analytics.repeat_buyer_cohorts(t["shop_orders"], t["customers"])


def payment_installment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, orders and values per payment type and installments."""
    return analytics.payment_installment_profile(typed_table(spark, source_dir, "order_payments"))


def seller_buyer_state_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items, sales and mean freight between seller and buyer states."""
    t = NeededSources(spark, source_dir)
    return analytics.seller_buyer_state_flows(t["order_items"], t["shop_orders"], t["customers"], t["sellers"])


def buyer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per buyer."""
    t = NeededSources(spark, source_dir)
    return analytics.buyer_rfm(t["shop_orders"], t["customers"], t["order_items"])


def orders_missing_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders without items, payments or purchase time."""
    t = NeededSources(spark, source_dir)
    return analytics.orders_missing_lines(t["shop_orders"], t["order_items"], t["order_payments"])


def daily_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders waiting for approval, carrier and delivery on each day."""
    return service.daily_order_backlog(typed_table(spark, source_dir, "shop_orders"))


def complaint_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of the reviews and how much more often they stand in bad ones."""
    return service.complaint_terms(read_table(spark, source_dir, "order_reviews"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share orders, with their lift."""
    return assortment.products_bought_together(typed_table(spark, source_dir, "order_items"))


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products by falling sales, in the classes A, B and C."""
    return assortment.product_abc_classes(typed_table(spark, source_dir, "order_items"))


# -- approximate aggregates ----------------------------------------------------------------


def approx_distinct_buyers_by_state_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per state and month (HLL sketch)."""
    t = NeededSources(spark, source_dir)
    return approx.approx_distinct_buyers_by_state_month(t["shop_orders"], t["customers"])


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate order-value percentiles per dominant payment type."""
    return approx.approx_order_value_quantiles(mart(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with at least one percent of all items sold."""
    return approx.approx_top_products(read_table(spark, source_dir, "order_items"))


# -- CSV extracts ---------------------------------------------------------------------------


def scratch_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the shared folder for one job's outputs."""
    return f"{home(spark)}/{kind}/{uuid.uuid4().hex}"


def csv_round_trip_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the raw reviews as CSV and read the extract back, cell for cell."""
    path = f"{scratch_dir(spark, 'exports')}/order_reviews"
    csv.csv_write(read_table(spark, source_dir, "order_reviews"), path)
    return csv.csv_read_multiline(spark, path, REVIEW_TEXT_COLUMNS)


def clean_review_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite the review extract with every character above code point 127 removed; read it back."""
    path = f"{scratch_dir(spark, 'exports')}/order_reviews_ascii"
    csv.csv_write(csv.clean_ascii(read_table(spark, source_dir, "order_reviews")), path)
    return csv.csv_read_multiline(spark, path, REVIEW_TEXT_COLUMNS)


# -- multi-run warehouse jobs ------------------------------------------------------------------


def refresh_warehouse_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh a new warehouse, then rerun it on the same sources a month later; final counts."""
    typed = typed_sources(spark, source_dir)
    versions = _import_versions(spark, source_dir)
    wh = Warehouse(spark, scratch_dir(spark, "marts"))
    wh.refresh(typed, DEFAULT_RUN, sources_immutable=True, source_versions=versions)
    return wh.refresh(typed, "2024-02-01 00:00:00", sources_immutable=True, source_versions=versions)


def monthly_incremental_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill a new warehouse month by month; the resulting fact."""
    typed = typed_sources(spark, source_dir)
    version = imports.latest_import_path(spark, import_root(spark, source_dir))
    wh = replay.replay_monthly(
        typed, Warehouse(spark, scratch_dir(spark, "marts")), sources_immutable=True, source_version=version
    )
    return wh.fact().select("order_id", "order_item_id", "sale_amount", "freight_amount", "loaded_at")


def publish_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the five reports, unlimited, each to its own folder; rows written per report."""
    root = f"{home(spark)}/reports/{fingerprint(source_signature(spark, source_dir), DEFAULT_RUN, CODE_FINGERPRINT)}"
    return reports.publish_reports(mart(spark, source_dir), root)


# -- streams -------------------------------------------------------------------------------


def stream_fact_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream order items into the fact table (dimensions loaded at the default run time)."""
    base = scratch_dir(spark, "streams")
    m = mart(spark, source_dir)
    query = streams.start_fact_append(
        streams.read_table_stream(spark, source_dir, "order_items"),
        typed_sources(spark, source_dir),
        m.dims,
        f"{base}/fact",
        f"{base}/checkpoint",
    )
    streams.run_to_end(query)
    return streams.read_stream_facts(spark, f"{base}/fact")


def stream_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream order items into running totals per purchase month."""
    base = scratch_dir(spark, "streams")
    query = streams.start_monthly_sales(
        streams.read_table_stream(spark, source_dir, "order_items"),
        typed_table(spark, source_dir, "shop_orders"),
        f"{base}/monthly",
        f"{base}/checkpoint",
    )
    streams.run_to_end(query)
    return streams.read_latest_version(
        spark,
        f"{base}/monthly",
        "year int, month int, total_price decimal(20,2), total_freight decimal(20,2), item_count bigint",
    )


def stream_review_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream raw reviews into the latest-answer-per-review table."""
    base = scratch_dir(spark, "streams")
    query = streams.start_review_latest(
        streams.read_table_stream(spark, source_dir, "order_reviews"), f"{base}/reviews", f"{base}/checkpoint"
    )
    streams.run_to_end(query)
    return streams.read_latest_reviews(spark, f"{base}/reviews")


def stream_customer_dim_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream customers into the history-keeping customer dimension."""
    base = scratch_dir(spark, "streams")
    table = DimensionTable(spark, f"{base}/dim_customer", DIM_CUSTOMER)
    query = streams.start_customer_dim_upsert(
        streams.read_table_stream(spark, source_dir, "customers"), table, f"{base}/checkpoint"
    )
    streams.run_to_end(query)
    return table.current().select(
        "customer_sk",
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "valid_from",
        "valid_to",
        "is_current",
    )


def stream_daily_orders_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream raw orders, typed on the way, into counts per day and status."""
    base = scratch_dir(spark, "streams")
    query = streams.start_daily_orders_by_status(
        streams.read_table_stream(spark, source_dir, "shop_orders"),
        read_table(spark, source_dir, "customers"),
        f"{base}/daily",
        f"{base}/quarantine",
        f"{base}/checkpoint",
    )
    streams.run_to_end(query)
    return streams.read_latest_version(
        spark, f"{base}/daily", "purchase_date date, order_status string, order_count bigint"
    )


# -- planning insights -------------------------------------------------------------------------


def demand_forecast_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast monthly item demand per category for the next three months."""
    t = NeededSources(spark, source_dir)
    return insights.demand_forecast_by_category(t["order_items"], t["shop_orders"], t["products"])


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """RFM scores and a campaign segment per buyer."""
    t = NeededSources(spark, source_dir)
    return insights.customer_segments(t["shop_orders"], t["customers"], t["order_items"])


def price_adjustment_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggested price per product against its category's medians."""
    t = NeededSources(spark, source_dir)
    return insights.price_adjustment_suggestions(t["order_items"], t["products"], t["shop_orders"])
