"""How buyers are served: orders that wait on each day, and the words of bad reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.analytics import DEDUP_REVIEWS_RAW_SQL, dedup_reviews_raw
from starmart.plans.imports import TYPED_SOURCES_SQL

WAITING = ("awaiting_approval", "awaiting_carrier", "in_transit")


def daily_order_backlog(orders: DataFrame) -> DataFrame:
    """For each day from the first purchase to the last, the orders that waited for approval, carrier and delivery.

    Canceled and unavailable orders are left out. An order waits in one place at a time,
    decided by the latest step that it has reached by that day. Each order gives a start
    and an end for each place that it waits in, and a running sum over the days adds them up.
    """
    dropped = F.coalesce(F.col("order_status").isin("canceled", "unavailable"), F.lit(False))
    day = F.to_date
    steps = orders.where(F.col("order_purchase_timestamp").isNotNull() & ~dropped).select(
        day("order_purchase_timestamp").alias("bought"),
        day("order_approved_at").alias("approved"),
        day("order_delivered_carrier_date").alias("handed"),
        day("order_delivered_customer_date").alias("delivered"),
    )
    from_purchase = lambda step: F.when(F.col(step).isNotNull(), F.greatest("bought", step))
    handed, approved = from_purchase("handed"), from_purchase("approved")
    # least() passes over NULLs: a step never reached ends nothing.
    stays = [
        (F.col("bought"), F.least(approved, handed, "delivered")),
        (approved, F.least(handed, "delivered")),
        (handed, F.col("delivered")),
    ]
    moves = []
    for place, (start, end) in zip(WAITING, stays, strict=True):
        waits = start.isNotNull() & (end.isNull() | (start < end))
        moves.append(F.when(waits, F.struct(start.alias("date"), F.lit(place).alias("place"), F.lit(1).alias("change"))))
        moves.append(F.when(waits & end.isNotNull(), F.struct(end.alias("date"), F.lit(place).alias("place"), F.lit(-1).alias("change"))))
    changes = steps.select(F.inline(F.filter(F.array(*moves), lambda m: m.isNotNull())))
    daily = changes.groupBy("date").agg(*[F.sum(F.when(F.col("place") == p, F.col("change"))).alias(p) for p in WAITING])
    days = steps.agg(F.min("bought").alias("first"), F.max("bought").alias("last"))
    days = days.select(F.explode(F.sequence("first", "last")).alias("date"))
    so_far = Window.orderBy("date")  # one row for each calendar day
    counts = days.join(daily, "date", "left").select(
        "date", *[F.coalesce(F.sum(p).over(so_far), F.lit(0)).cast("bigint").alias(p) for p in WAITING]
    )
    return counts.withColumn("open_orders", sum((F.col(p) for p in WAITING[1:]), F.col(WAITING[0])))


def complaint_terms(raw_reviews: DataFrame) -> DataFrame:
    """Each word of the reviews with the reviews that hold it, those with a score of 1 or 2 among them, and the lift.

    A word is a run of letters with their marks, in lower case, from title or message.
    The lift is the word's share of low reviews over that of all reviews with words.
    """
    score = F.trim("review_score")
    scored = dedup_reviews_raw(raw_reviews).where(score.isin("1", "2", "3", "4", "5"))
    text = F.lower(F.concat_ws(" ", "review_comment_title", "review_comment_message"))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(r"\p{L}[\p{L}\p{M}]*"), 0))
    reviews = scored.select(score.isin("1", "2").cast("int").alias("low"), words.alias("words")).where(F.size("words") > 0)
    everywhere = reviews.agg(F.sum("low").alias("low"), F.count(F.lit(1)).alias("all")).first()
    terms = reviews.select("low", F.explode("words").alias("word")).groupBy("word")
    terms = terms.agg(F.count(F.lit(1)).alias("reviews"), F.sum("low").alias("low_reviews"))
    share = F.lit(everywhere["low"] / everywhere["all"] if everywhere["low"] else None).cast("double")
    return terms.withColumn("lift", F.col("low_reviews").cast("double") / F.col("reviews").cast("double") / share)


# -- Reference SQL (DuckDB dialect) ------------------------------------------------------

DAILY_ORDER_BACKLOG_SQL = f"""WITH {TYPED_SOURCES_SQL},
o AS (SELECT CAST(order_purchase_timestamp AS DATE) AS p, CAST(order_approved_at AS DATE) AS a,
        CAST(order_delivered_carrier_date AS DATE) AS c, CAST(order_delivered_customer_date AS DATE) AS d
      FROM t_orders WHERE order_purchase_timestamp IS NOT NULL
        AND (order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable'))),
days AS (SELECT CAST(unnest(generate_series((SELECT min(p) FROM o), (SELECT max(p) FROM o), INTERVAL 1 DAY)) AS DATE) AS date),
s AS (SELECT date, CASE WHEN d <= date THEN NULL WHEN c <= date THEN 3 WHEN a <= date THEN 2 WHEN p <= date THEN 1 END AS place
      FROM days LEFT JOIN o ON p <= date)
SELECT date, count(*) FILTER (place = 1) AS awaiting_approval, count(*) FILTER (place = 2) AS awaiting_carrier,
  count(*) FILTER (place = 3) AS in_transit, count(place) AS open_orders
FROM s GROUP BY date"""

COMPLAINT_TERMS_SQL = f"""WITH d AS ({DEDUP_REVIEWS_RAW_SQL}),
r AS (SELECT CAST(trim(review_score, ' ') IN ('1', '2') AS INTEGER) AS low,
        list_distinct(regexp_extract_all(lower(concat_ws(' ', review_comment_title, review_comment_message)), '\\p{{L}}[\\p{{L}}\\p{{M}}]*')) AS words
      FROM d WHERE trim(review_score, ' ') IN ('1', '2', '3', '4', '5')),
w AS (SELECT * FROM r WHERE len(words) > 0),
t AS (SELECT low, unnest(words) AS word FROM w)
SELECT word, count(*) AS reviews, CAST(sum(low) AS BIGINT) AS low_reviews,
  CAST(sum(low) AS DOUBLE) / count(*) / nullif((SELECT CAST(sum(low) AS DOUBLE) / count(*) FROM w), 0) AS lift
FROM t GROUP BY word"""
