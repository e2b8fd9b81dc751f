"""Buyers whose personal data was erased and must not come back.

The list keeps a hash of each buyer's id, not the id itself. It lies beside the
imports, and every import leaves the listed buyers out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.storage import read_parquet_or_none
from starmart.sources.tables import table_append

_SCHEMA = "buyer string"


def _list_path(store_root: str) -> str:
    return f"{store_root.rstrip('/')}/suppressed"


def buyer_hash(column: str | Column) -> Column:
    return F.sha2(column, 256)


def suppressed_buyers(spark: SparkSession, store_root: str) -> DataFrame | None:
    """The hashes of all erased buyers, or None if nobody ever was."""
    listed = read_parquet_or_none(spark, _list_path(store_root), _SCHEMA)
    return None if listed is None else listed.distinct()


def suppress(spark: SparkSession, store_root: str, buyers: DataFrame) -> None:
    """Add the buyers (``customer_unique_id``) that are not listed yet."""
    new = buyers.where("customer_unique_id is not null").select(buyer_hash("customer_unique_id").alias("buyer")).distinct()
    listed = suppressed_buyers(spark, store_root)
    table_append(new if listed is None else new.join(listed, "buyer", "left_anti"), _list_path(store_root))


def is_listed(customers: DataFrame, buyers: DataFrame, kind: str) -> DataFrame:
    """The customers on the list (``left_semi``) or off it (``left_anti``)."""
    return customers.join(buyers, buyer_hash(customers["customer_unique_id"]) == buyers["buyer"], kind)


def without_buyers(tables: dict[str, DataFrame], buyers: DataFrame) -> dict[str, DataFrame]:
    """The source tables, raw or typed, without the buyers' personal data.

    Their rows leave the customers. Their orders stay, for the sales figures, but
    without ``customer_id``, and the reviews of these orders without title and message.
    """
    gone = is_listed(tables["customers"], buyers, "left_semi").select(F.col("customer_id").alias("__gone")).distinct()
    orders = tables["shop_orders"].join(gone, F.col("customer_id") == F.col("__gone"), "left")
    theirs = orders.where("__gone is not null").select(F.col("order_id").alias("__order")).distinct()
    reviews = tables["order_reviews"].join(theirs, F.col("order_id") == F.col("__order"), "left")
    blank = lambda column, mark: F.when(F.col(mark).isNull(), F.col(column)).alias(column)
    return tables | {
        "customers": is_listed(tables["customers"], buyers, "left_anti"),
        "shop_orders": orders.select(*(blank(c, "__gone") if c == "customer_id" else c for c in tables["shop_orders"].columns)),
        "order_reviews": reviews.select(*(blank(c, "__order") if c in ("review_comment_title", "review_comment_message") else c for c in tables["order_reviews"].columns)),
    }
