"""Money from installment payments: when it falls due and what is outstanding."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.imports import TYPED_SOURCES_SQL


def installment_receivables(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per calendar month: value of new payments, parts due, and parts due later.

    A payment is due in equal parts of whole cents, one a month from the purchase on;
    the first part takes the leftover cents. Payments are summed by purchase month and
    number of parts before the parts are spread over the months, so what is spread does
    not grow with the data.
    """
    month_of = lambda time: F.year(time) * 12 + F.month(time) - 1
    bought = orders.where("order_purchase_timestamp is not null").select("order_id", month_of("order_purchase_timestamp").alias("month"))
    parts = F.greatest(F.coalesce("payment_installments", F.lit(1)), F.lit(1))
    cents = (F.col("payment_value") * 100).cast("long")
    paid = payments.where("payment_value is not null").select("order_id", parts.alias("parts"), cents.alias("cents"))
    sums = paid.join(bought, "order_id").groupBy("month", "parts").agg(F.sum("cents").alias("cents"), F.sum(F.expr("cents div parts")).alias("part"))
    spread = sums.select("month", "cents", "part", "parts", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("later"))
    first = F.col("later") == 0
    spread = spread.select(
        (F.col("month") + F.col("later")).alias("month"),
        F.when(first, F.col("cents")).otherwise(0).alias("new"),
        F.when(first, F.col("cents") - F.col("part") * (F.col("parts") - 1)).otherwise(F.col("part")).alias("due"),
    )
    months = spread.groupBy("month").agg(F.sum("new").alias("new"), F.sum("due").alias("due"))
    spine = months.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b")).alias("month"))
    months = spine.join(months, "month", "left").na.fill(0, ["new", "due"])
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # one row for each month
    money = lambda cents, digits: (cents.cast("decimal(20,0)") / 100).cast(f"decimal({digits},2)")
    return months.select(
        F.expr("int(month div 12)").alias("year"),
        (F.col("month") % 12 + 1).cast("int").alias("month"),
        money(F.col("new"), 20).alias("new_amount"),
        money(F.col("due"), 20).alias("due_amount"),
        money(F.sum(F.col("new") - F.col("due")).over(so_far), 22).alias("outstanding_amount"),
    )


INSTALLMENT_RECEIVABLES_SQL = f"""WITH {TYPED_SOURCES_SQL},
paid AS (
  SELECT date_trunc('month', order_purchase_timestamp) AS bought, CAST(payment_value * 100 AS BIGINT) AS cents,
    greatest(coalesce(payment_installments, 1), 1) AS n
  FROM t_payments JOIN t_orders USING (order_id)
  WHERE payment_value IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
parts AS (
  SELECT bought, bought + to_months(CAST(k AS INTEGER)) AS due, cents // n + CASE k WHEN 0 THEN cents % n ELSE 0 END AS cents
  FROM (SELECT *, unnest(range(n)) AS k FROM paid)
),
months AS (SELECT unnest(generate_series((SELECT min(bought) FROM parts), (SELECT max(due) FROM parts), INTERVAL 1 MONTH)) AS m)
SELECT CAST(year(m) AS INTEGER), CAST(month(m) AS INTEGER),
  CAST(coalesce((SELECT sum(cents) FROM paid WHERE bought = m), 0) AS DECIMAL(20,0)) * 0.01,
  CAST(coalesce((SELECT sum(cents) FROM parts WHERE due = m), 0) AS DECIMAL(20,0)) * 0.01,
  CAST(coalesce((SELECT sum(cents) FROM parts WHERE due > m AND bought <= m), 0) AS DECIMAL(20,0)) * 0.01
FROM months"""
