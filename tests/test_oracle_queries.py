"""Every job with a reference statement in SQL matches it row for row (as a multiset).

The reference SQL lives beside each job in the library and runs in DuckDB over
the same raw tables. Runs on the sf0.01 table set and on the small set with
NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from starmart import jobs
from starmart.plans import analytics, assortment, cities, dashboard, dimensions, imports, postal_map, receivables, reports, service, sharing, warehouse
from tests.helpers import assert_same_rows, duck

CASES = {
    "import_orders_typed": imports.IMPORT_ORDERS_TYPED_SQL,
    "import_products_typed": imports.IMPORT_PRODUCTS_TYPED_SQL,
    "import_reviews_typed": imports.IMPORT_REVIEWS_TYPED_SQL,
    "dedup_reviews_raw": analytics.DEDUP_REVIEWS_RAW_SQL,
    "dominant_payment": warehouse.DOMINANT_PAYMENT_SQL,
    "review_score_by_order": warehouse.REVIEW_SCORE_BY_ORDER_SQL,
    "postal_centroids": dimensions.POSTAL_CENTROIDS_SQL,
    "max_installments_by_type": dimensions.MAX_INSTALLMENTS_BY_TYPE_SQL,
    "translate_categories": dashboard.TRANSLATE_CATEGORIES_SQL,
    "load_dim_customer": warehouse.LOAD_DIM_CUSTOMER_SQL,
    "load_dim_product": warehouse.LOAD_DIM_PRODUCT_SQL,
    "load_dim_seller": warehouse.LOAD_DIM_SELLER_SQL,
    "load_dim_date": warehouse.LOAD_DIM_DATE_SQL,
    "load_dim_location": warehouse.LOAD_DIM_LOCATION_SQL,
    "load_dim_payment": warehouse.LOAD_DIM_PAYMENT_SQL,
    "load_fact_sales": warehouse.LOAD_FACT_SALES_SQL,
    "sales_wide": warehouse.SALES_WIDE_SQL,
    "refresh_warehouse": warehouse.REFRESH_WAREHOUSE_SQL,
    "sales_rollup": reports.SALES_ROLLUP_SQL,
    "sales_cube": reports.SALES_CUBE_SQL,
    "top_customers": reports.TOP_CUSTOMERS_SQL,
    "sales_total_by_buyer": reports.SALES_TOTAL_BY_BUYER_SQL,
    "state_category_ranking": reports.STATE_CATEGORY_RANKING_SQL,
    "monthly_trend": reports.MONTHLY_TREND_SQL,
    "sales_over_time": dashboard.SALES_OVER_TIME_SQL,
    "category_share_by_state": dashboard.CATEGORY_SHARE_BY_STATE_SQL,
    "order_value_by_payment": dashboard.ORDER_VALUE_BY_PAYMENT_SQL,
    "sales_by_location": dashboard.SALES_BY_LOCATION_SQL,
    "average_spend": dashboard.AVERAGE_SPEND_SQL,
    "category_sales_english": dashboard.CATEGORY_SALES_ENGLISH_SQL,
    "customer_leaderboard": dashboard.CUSTOMER_LEADERBOARD_SQL,
    "freight_by_distance": analytics.FREIGHT_BY_DISTANCE_SQL,
    "dimension_change_log": warehouse.DIMENSION_CHANGE_LOG_SQL,
    "order_fulfillment_funnel": analytics.ORDER_FULFILLMENT_FUNNEL_SQL,
    "order_stage_durations": analytics.ORDER_STAGE_DURATIONS_SQL,
    "delivery_delay_by_state": analytics.DELIVERY_DELAY_BY_STATE_SQL,
    "seller_performance": analytics.SELLER_PERFORMANCE_SQL,
    "freight_ratio_by_category": analytics.FREIGHT_RATIO_BY_CATEGORY_SQL,
    "review_score_by_delivery": analytics.REVIEW_SCORE_BY_DELIVERY_SQL,
    "payment_item_mismatch": analytics.PAYMENT_ITEM_MISMATCH_SQL,
    "payment_installment_profile": analytics.PAYMENT_INSTALLMENT_PROFILE_SQL,
    "orders_missing_lines": analytics.ORDERS_MISSING_LINES_SQL,
    "repeat_buyer_cohorts": analytics.REPEAT_BUYER_COHORTS_SQL,
    "buyer_rfm": analytics.BUYER_RFM_SQL,
    "seller_buyer_state_flows": analytics.SELLER_BUYER_STATE_FLOWS_SQL,
    "review_comment_rates": analytics.REVIEW_COMMENT_RATES_SQL,
    "daily_order_backlog": service.DAILY_ORDER_BACKLOG_SQL,
    "complaint_terms": service.COMPLAINT_TERMS_SQL,
    "products_bought_together": assortment.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "product_abc_classes": assortment.PRODUCT_ABC_CLASSES_SQL,
    "import_sources": imports.IMPORT_SOURCES_SQL,
    "validate_sources": analytics.VALIDATE_SOURCES_SQL,
    "standardize_city_names": cities.STANDARDIZE_CITY_NAMES_SQL,
    "share_anonymous_orders": sharing.SHARE_ANONYMOUS_ORDERS_SQL,
    "complete_postal_map": postal_map.COMPLETE_POSTAL_MAP_SQL,
    "installment_receivables": receivables.INSTALLMENT_RECEIVABLES_SQL,
}

TABLE_SETS = ("sf0.01", "odd")


@pytest.mark.parametrize("table_set", TABLE_SETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, table_set, name):
    source_dir = os.path.join(data_dir, table_set)
    if not os.path.isdir(source_dir):
        pytest.skip(f"no {table_set} table set")
    df = getattr(jobs, name)(spark, source_dir)
    assert_same_rows(df, duck(source_dir), CASES[name])
