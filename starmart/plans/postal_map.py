"""Coordinates, city and state for every postal prefix in use, map points or not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.dimensions import postal_centroids


def complete_postal_map(geolocation: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row for each five-digit prefix of any table, with ``matched_digits`` as the quality of its place.

    A prefix without coordinates lies at the mean of the mapped prefixes that share the
    most leading digits with it. Five digits make at most 100,000 prefixes and 11,111
    areas, so the areas are broadcast. A missing city or state comes from the addresses.
    """
    address = lambda rows, kind: rows.select(*(F.col(f"{kind}_{c}").alias(c) for c in ("zip_code_prefix", "city", "state")))
    filled = lambda c: F.min(F.when(F.col(c) != "", F.col(c))).alias(c)
    used = address(customers, "customer").union(address(sellers, "seller")).groupBy(F.col("zip_code_prefix").alias("postal_prefix")).agg(filled("city"), filled("state"))
    points = postal_centroids(geolocation).select(
        F.col("geolocation_zip_code_prefix").alias("postal_prefix"), "geolocation_city", "geolocation_state",
        F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"),
    )
    known = used.join(points, "postal_prefix", "full").where(F.col("postal_prefix").rlike(r"\A[0-9]{5}\z"))
    is_mapped = F.col("lat").isNotNull() & F.col("lng").isNotNull()
    digits = F.explode(F.sequence(F.lit(0), F.lit(4))).alias("digits")
    lead = F.expr("left(postal_prefix, digits)").alias("lead")
    mapped = points.where(is_mapped & F.col("postal_prefix").rlike(r"\A[0-9]{5}\z"))
    areas = mapped.select("*", digits).groupBy(lead).agg(F.avg("lat").alias("area_lat"), F.avg("lng").alias("area_lng"))
    near = known.where(~is_mapped).select("postal_prefix", digits).select("postal_prefix", "digits", lead).join(F.broadcast(areas), "lead")
    near = near.groupBy("postal_prefix").agg(F.max(F.struct("digits", "area_lat", "area_lng")).alias("near"))
    placed = lambda own, area: F.when(is_mapped, own).otherwise(area)
    return known.join(near, "postal_prefix", "left").select(
        "postal_prefix",
        F.coalesce("geolocation_city", "city").alias("city"),
        F.coalesce("geolocation_state", "state").alias("state"),
        placed(F.col("lat"), F.col("near.area_lat")).alias("latitude"),
        placed(F.col("lng"), F.col("near.area_lng")).alias("longitude"),
        placed(F.lit(5), F.col("near.digits")).alias("matched_digits"),
    )


COMPLETE_POSTAL_MAP_SQL = """WITH points AS (
  SELECT geolocation_zip_code_prefix AS p, min(geolocation_city) AS city, min(geolocation_state) AS state,
    avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM geolocation GROUP BY p),
mapped AS (SELECT * FROM points WHERE lat IS NOT NULL AND lng IS NOT NULL AND regexp_full_match(p, '[0-9]{5}')),
addresses AS (
  SELECT customer_zip_code_prefix AS p, customer_city AS city, customer_state AS state FROM customers
  UNION ALL SELECT seller_zip_code_prefix, seller_city, seller_state FROM sellers),
prefixes AS (SELECT p FROM (SELECT p FROM points UNION SELECT p FROM addresses) WHERE regexp_full_match(p, '[0-9]{5}')),
digits AS (
  SELECT p, CASE WHEN p IN (SELECT p FROM mapped) THEN 5
    ELSE (SELECT max(k) FROM range(5) r(k) WHERE left(x.p, k) IN (SELECT left(p, k) FROM mapped)) END AS n
  FROM prefixes x)
SELECT d.p, coalesce(any_value(o.city), min(nullif(a.city, ''))), coalesce(any_value(o.state), min(nullif(a.state, ''))),
  (SELECT avg(lat) FROM mapped m WHERE left(m.p, d.n) = left(d.p, d.n)),
  (SELECT avg(lng) FROM mapped m WHERE left(m.p, d.n) = left(d.p, d.n)), CAST(d.n AS INTEGER)
FROM digits d LEFT JOIN points o ON o.p = d.p LEFT JOIN addresses a ON a.p = d.p
GROUP BY d.p, d.n"""
