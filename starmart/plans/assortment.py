"""Which products carry the revenue, and which are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.keys import positional_index
from starmart.plans.imports import TYPED_SOURCES_SQL

BLOCK_ROWS = 200_000


def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of different products that share an order, with the orders of both, of each, and the lift.

    The lift compares the orders with both products to what chance would give.
    Repeated items of an order count once. Items without a product form no pair,
    but their orders count among all orders.
    """
    orders = items.select("order_id").distinct().count()
    lines = items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    sold = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    one = lines.select("order_id", F.col("product_id").alias("product_a"))
    two = lines.select("order_id", F.col("product_id").alias("product_b"))
    pairs = one.join(two, "order_id").where(F.col("product_a") < F.col("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    for side in ("a", "b"):
        pairs = pairs.join(sold.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    together = F.col("orders_together").cast("double") * F.lit(float(orders))
    lift = together / (F.col("orders_a").cast("double") * F.col("orders_b").cast("double"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def product_abc_classes(items: DataFrame) -> DataFrame:
    """Products by falling sales, in class A up to 80% of all sales, B up to 95%, then C.

    The running total is summed within blocks of positions and over the blocks, so no
    task holds all products.
    """
    sales = items.where(F.col("product_id").isNotNull()).groupBy("product_id")
    sales = sales.agg(F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(20,2)").alias("total_sales"))
    order = [F.col("total_sales").desc(), F.col("product_id").asc()]
    numbered = positional_index(sales, order, "sales_position")
    numbered = numbered.withColumn("block", F.floor((F.col("sales_position") - 1) / F.lit(BLOCK_ROWS)))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = numbered.groupBy("block").agg(F.sum("total_sales").alias("block_sales"))
    blocks = blocks.select(  # one row for each block
        "block",
        F.coalesce(F.sum("block_sales").over(before(Window.orderBy("block"))), F.lit(0)).alias("earlier"),
        F.sum("block_sales").over(Window.partitionBy()).alias("all_sales"),
    )
    in_block = F.sum("total_sales").over(before(Window.partitionBy("block").orderBy("sales_position")))
    ranked = numbered.withColumn("in_block", F.coalesce(in_block, F.lit(0))).join(F.broadcast(blocks), "block")
    ranked = ranked.withColumn("sales_before", (F.col("earlier") + F.col("in_block")).cast("decimal(22,2)"))
    reached = F.col("sales_before") * 100
    total = F.col("all_sales").cast("decimal(22,2)")
    abc = F.when(reached < total * 80, "A").when(reached < total * 95, "B").otherwise("C")
    return ranked.select("product_id", "total_sales", "sales_position", "sales_before", abc.alias("abc_class"))


# -- Reference SQL (DuckDB dialect) ------------------------------------------------------

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {TYPED_SOURCES_SQL},
l AS (SELECT DISTINCT order_id, product_id FROM t_items WHERE product_id IS NOT NULL),
s AS (SELECT product_id, count(*) AS n FROM l GROUP BY product_id),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
      FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, p.n AS orders_together, a.n AS orders_a, b.n AS orders_b,
  (CAST(p.n AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM t_items)) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM p JOIN s a ON a.product_id = product_a JOIN s b ON b.product_id = product_b"""

PRODUCT_ABC_CLASSES_SQL = f"""WITH {TYPED_SOURCES_SQL},
s AS (SELECT product_id, CAST(coalesce(sum(price), 0) AS DECIMAL(20,2)) AS total_sales
      FROM t_items WHERE product_id IS NOT NULL GROUP BY product_id),
r AS (SELECT *, row_number() OVER w AS sales_position, sum(total_sales) OVER w - total_sales AS sales_before
      FROM s WINDOW w AS (ORDER BY total_sales DESC, product_id ROWS UNBOUNDED PRECEDING))
SELECT product_id, total_sales, CAST(sales_position AS BIGINT) AS sales_position,
  CAST(sales_before AS DECIMAL(22,2)) AS sales_before,
  CASE WHEN sales_before * 100 < (SELECT sum(total_sales) FROM s) * 80 THEN 'A'
       WHEN sales_before * 100 < (SELECT sum(total_sales) FROM s) * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM r"""
