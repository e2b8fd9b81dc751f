"""Planning insights: demand forecasts, buyer segments and price suggestions.

All three are aggregations and joins over the typed sources; none gathers a
group into one task or builds a cross product.

* Demand forecast: per product category, a least-squares line through the
  monthly item counts of the last ``window`` months, extended ``horizon``
  months ahead. Months without sales count as zero; their contribution to
  the sums is known in closed form, so no category x month grid is built.
* Buyer segments: recency, frequency and monetary scores (1-5) from
  approximate quantile cut points (one small sketch per measure), mapped to
  campaign segments.
* Price suggestions: each product's mean price and monthly demand against
  its category's medians (approximate quantiles per category), with a
  suggested price and the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.analytics import buyer_rfm

QUANTILE_ACCURACY = 10_000


# -- demand forecast ----------------------------------------------------------------------


def monthly_category_demand(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Items sold per (product category, purchase month); NULL category is a group."""
    months = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month_start")
    )
    cats = products.select("product_id", "product_category_name")
    return (
        items.join(months, "order_id", "inner")
        .join(cats, "product_id", "left")
        .groupBy("product_category_name", "month_start")
        .agg(F.count(F.lit(1)).alias("items"))
    )


def demand_forecast_by_category(
    items: DataFrame, orders: DataFrame, products: DataFrame, window: int = 12, horizon: int = 3
) -> DataFrame:
    """Forecast monthly items per category for the ``horizon`` months after the last whole month.

    A month is whole once orders reach its last day; a month under way would look like
    a slump. Fits y = a + b*x over the last ``window`` months (x = 0 for the oldest),
    counting months without sales as zero, and clips forecasts at zero. Categories
    whose last sale is older keep their row, with a forecast of zero.
    """
    demand = monthly_category_demand(items, orders, products)
    day_after = F.date_add(F.max(F.to_date("order_purchase_timestamp")), 1)
    last = orders.agg(F.add_months(F.trunc(day_after, "month"), -1)).first()[0]
    if last is None:
        return items.sparkSession.createDataFrame(
            [],
            "product_category_name string, year int, month int, forecast_items double, trend_per_month double,"
            " history_items bigint, window_months int",
        )
    first = F.add_months(F.lit(last), -(window - 1))
    x = F.months_between(F.col("month_start"), first).cast("double")
    recent = demand.withColumn("x", x).withColumn("items", F.when(F.col("month_start").between(first, F.lit(last)), F.col("items")).otherwise(0))
    n = float(window)
    sum_x = n * (n - 1) / 2.0
    sum_xx = (n - 1) * n * (2 * n - 1) / 6.0
    fit = recent.groupBy("product_category_name").agg(
        F.sum("items").alias("sy"),
        F.sum(F.col("x") * F.col("items")).alias("sxy"),
    )
    denom = n * sum_xx - sum_x * sum_x
    slope = (F.lit(n) * F.col("sxy") - F.lit(sum_x) * F.col("sy")) / F.lit(denom)
    intercept = (F.col("sy") - slope * F.lit(sum_x)) / F.lit(n)
    ahead = fit.select(
        "product_category_name",
        slope.alias("b"),
        intercept.alias("a"),
        F.col("sy").cast("bigint").alias("history_items"),
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
    )
    target = F.add_months(F.lit(last), F.col("step"))
    return ahead.select(
        "product_category_name",
        F.year(target).alias("year"),
        F.month(target).alias("month"),
        F.greatest(F.lit(0.0), F.col("a") + F.col("b") * (F.lit(n - 1) + F.col("step"))).alias("forecast_items"),
        F.col("b").alias("trend_per_month"),
        "history_items",
        F.lit(window).alias("window_months"),
    )


# -- buyer segments -------------------------------------------------------------------------


def _score(value: F.Column, cuts: list[float], higher_is_better: bool) -> F.Column:
    """1..5 by which quintile cut points the value passes."""
    passed = sum((F.when(value > F.lit(c), 1).otherwise(0) for c in cuts), F.lit(0))
    return (F.lit(1) + passed) if higher_is_better else (F.lit(5) - passed)


def customer_segments(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """RFM scores and a campaign segment per buyer.

    Recency and monetary scores use approximate quintile cut points;
    frequency is scored directly (1, 2, 3, 4, 5+ orders), since most buyers
    order once.
    """
    rfm = buyer_rfm(orders, customers, items)
    qs = [0.2, 0.4, 0.6, 0.8]
    cuts = rfm.agg(
        F.percentile_approx("recency_days", qs, QUANTILE_ACCURACY).alias("r"),
        F.percentile_approx(F.col("monetary").cast("double"), qs, QUANTILE_ACCURACY).alias("m"),
    ).first()
    if cuts.r is None:
        r_score, m_score = F.lit(3), F.lit(3)
    else:
        r_score = _score(F.col("recency_days"), [float(c) for c in cuts.r], higher_is_better=False)
        m_score = _score(F.col("monetary").cast("double"), [float(c) for c in cuts.m], higher_is_better=True)
    f_score = F.least(F.col("frequency"), F.lit(5)).cast("int")
    scored = rfm.select("*", r_score.alias("r_score"), f_score.alias("f_score"), m_score.alias("m_score"))
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (
        F.when((r >= 4) & (f >= 2) & (m >= 4), "champions")
        .when(f >= 2, "loyal")
        .when((r >= 4) & (m >= 4), "promising_big_spenders")
        .when(r >= 4, "new")
        .when((r <= 2) & (m >= 4), "at_risk_big_spenders")
        .when(r <= 2, "hibernating")
        .otherwise("needs_attention")
    )
    return scored.withColumn("segment", segment)


# -- price suggestions ------------------------------------------------------------------------


def price_adjustment_suggestions(
    items: DataFrame, products: DataFrame, orders: DataFrame, band: float = 0.2
) -> DataFrame:
    """Per product: observed price, demand and freight share against its category, and a suggestion.

    A product priced more than ``band`` above its category's median price
    while selling below the category's median monthly demand is suggested
    down to the median; one priced more than ``band`` below the median while
    selling above median demand is suggested up to the median. A freight
    share far above the category's is flagged. Other products keep their
    price.
    """
    months = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month_start")
    )
    per_product = (
        items.join(months, "order_id", "inner")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("items_sold"),
            F.count_distinct("month_start").alias("active_months"),
            F.sum("price").alias("revenue"),
            F.sum("freight_value").alias("freight"),
        )
        .join(products.select("product_id", "product_category_name"), "product_id", "left")
        .withColumn("avg_price", (F.col("revenue") / F.col("items_sold")).cast("double"))
        .withColumn("monthly_demand", F.col("items_sold") / F.col("active_months"))
        .withColumn(
            "freight_share",
            F.when(F.col("revenue") > 0, F.col("freight").cast("double") / F.col("revenue").cast("double")),
        )
    )
    by_category = per_product.groupBy("product_category_name").agg(
        F.percentile_approx("avg_price", 0.5, QUANTILE_ACCURACY).alias("category_median_price"),
        F.percentile_approx("monthly_demand", 0.5, QUANTILE_ACCURACY).alias("category_median_demand"),
        F.percentile_approx("freight_share", 0.5, QUANTILE_ACCURACY).alias("category_freight_share"),
    )
    p = per_product.join(by_category, per_product["product_category_name"].eqNullSafe(by_category["product_category_name"]), "left").drop(
        by_category["product_category_name"]
    )
    high = F.col("avg_price") > F.col("category_median_price") * (1 + band)
    low = F.col("avg_price") < F.col("category_median_price") * (1 - band)
    slow = F.col("monthly_demand") < F.col("category_median_demand")
    fast = F.col("monthly_demand") > F.col("category_median_demand")
    heavy_freight = F.col("freight_share") > F.col("category_freight_share") * 1.5
    suggested = F.when(high & slow, F.col("category_median_price")).when(low & fast, F.col("category_median_price")).otherwise(
        F.col("avg_price")
    )
    reason = (
        F.when(high & slow, "priced above category and selling slowly")
        .when(low & fast, "priced below category and selling fast")
        .when(heavy_freight, "freight share far above category")
        .otherwise("keep")
    )
    return p.select(
        "product_id",
        "product_category_name",
        "items_sold",
        F.round("avg_price", 2).alias("avg_price"),
        F.round("category_median_price", 2).alias("category_median_price"),
        F.round("monthly_demand", 3).alias("monthly_demand"),
        F.round("freight_share", 4).alias("freight_share"),
        F.round(suggested, 2).alias("suggested_price"),
        F.round((suggested / F.col("avg_price") - 1) * 100, 1).alias("change_pct"),
        reason.alias("reason"),
    )
