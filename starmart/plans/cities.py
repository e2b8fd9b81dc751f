"""One common name for all spellings of a city.

Spellings are counted first, so that only one row for each state and spelling is folded
and compared, however many customers live there.
"""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def fold_city(city: str, state: str | None) -> str:
    """What spellings of one city share: lower case, no accents, single spaces, no state code after a slash."""
    bare = "".join(c for c in unicodedata.normalize("NFD", city.lower()) if unicodedata.category(c) != "Mn")
    text = re.sub(" +", " ", bare).strip(" ")
    return re.sub(rf" */ *{re.escape(state.lower())}$", "", text) if state else text


@F.pandas_udf(StringType())
def _folded(city: pd.Series, state: pd.Series) -> pd.Series:
    return pd.Series([fold_city(c, s) for c, s in zip(city, state, strict=True)], dtype=object)


def standardize_city_names(geolocation: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """``state``, ``city`` as written, ``city_standard`` and ``row_count`` for each spelling in use.

    The standard name is the spelling found in most rows of the three tables, ties to the
    least in binary order. The state is compared exactly, NULL being one of its own.
    """
    prefixes = {"geolocation": geolocation, "customer": customers, "seller": sellers}
    places = [rows.select(F.col(f"{p}_state").alias("state"), F.col(f"{p}_city").alias("city")) for p, rows in prefixes.items()]
    spellings = reduce(DataFrame.union, places).where("city is not null").groupBy("state", "city").agg(F.count("*").alias("row_count"))
    town = Window.partitionBy("state", _folded("city", "state")).orderBy(F.desc("row_count"), "city")
    return spellings.select("state", "city", F.first("city").over(town).alias("city_standard"), "row_count")


# -- Reference SQL (DuckDB dialect) ------------------------------------------------------

STANDARDIZE_CITY_NAMES_SQL = """
WITH places AS (
  SELECT geolocation_state AS state, geolocation_city AS city FROM geolocation
  UNION ALL SELECT customer_state, customer_city FROM customers
  UNION ALL SELECT seller_state, seller_city FROM sellers
), spellings AS (
  SELECT state, city, count(*) AS row_count,
    trim(regexp_replace(strip_accents(lower(city)), ' +', ' ', 'g'), ' ') AS folded
  FROM places WHERE city IS NOT NULL GROUP BY state, city
), towns AS (
  SELECT *, CASE WHEN state <> '' AND regexp_matches(folded, '/ ?' || lower(state) || '$')
    THEN regexp_replace(folded, ' ?/ ?' || lower(state) || '$', '') ELSE folded END AS town
  FROM spellings
)
SELECT state, city, first_value(city) OVER (PARTITION BY state, town ORDER BY row_count DESC, city) AS city_standard, row_count
FROM towns"""
