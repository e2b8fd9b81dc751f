"""Operators checked against brute force on small, made-up rows (including odd ones)."""

from __future__ import annotations

import math
import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions.columns import exact_mean_2dp, parse_int, parse_timestamp, strip_non_ascii
from starmart.operators.keys import assign_surrogate_keys, positional_index
from starmart.operators.quantiles import lower_quantile
from starmart.operators.ranking import competition_rank, dense_rank_desc


def test_strip_non_ascii_keeps_structure(spark):
    df = spark.createDataFrame([("não",), ("😀",), (None,), (' a,"b"\r\nc ',)], "t string")
    got = [r[0] for r in df.select(strip_non_ascii("t")).collect()]
    assert got == ["no", "", None, ' a,"b"\r\nc ']


def test_strict_typing_rejects_malformed_text(spark):
    texts = [
        ("2018-02-28 10:00:00", True),
        ("2018-02-30 10:00:00", False),
        ("2018", False),
        ("2018-02-28 24:00:00", False),
        ("2018-02-28 10:00:00\n", False),
        ("", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(parse_timestamp("t")).collect()]
    for (text, ok), value in zip(texts, got):
        assert (value is not None) == bool(ok), text
    ints = spark.createDataFrame([(" 12",), ("+5",), ("7.0",), ("2600.0",), ("99999999999",), ("",)], "t string")
    assert [r[0] for r in ints.select(parse_int("t")).collect()] == [12, 5, None, None, None, None]


def test_exact_mean_rounds_once(spark):
    # 10,000 prices of 1.01 and 10,001 of 1.00: the exact mean is just below 1.005.
    rows = [(Decimal("1.01"),)] * 10000 + [(Decimal("1.00"),)] * 10001
    df = spark.createDataFrame(rows, "p decimal(12,2)")
    got = df.agg(exact_mean_2dp(F.sum("p"), F.count("p"))).first()[0]
    assert got == Decimal("1.00")


def test_surrogate_keys_dense_in_key_order_across_partitions(spark):
    ids = [f"id{random.Random(7).randrange(10**6):06d}-{i}" for i in range(500)]
    df = spark.createDataFrame([(i,) for i in ids], "k string").repartition(7)
    out = assign_surrogate_keys(df, "k", "sk", 40).collect()
    by_key = sorted(out, key=lambda r: r.k)
    assert [r.sk for r in by_key] == list(range(41, 541))


def test_positional_index_on_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert positional_index(df, ["k"], "i").count() == 0


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=5)), min_size=1, max_size=40))
def test_competition_rank_matches_brute_force(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: r.r for r in competition_rank(df, "v", "r", block_rows=3).collect()}

    def ahead(a, b):  # does b rank strictly ahead of a? (descending, NULL first)
        if a is None:
            return False
        return b is None or b > a

    for i, v in enumerate(values):
        assert got[i] == 1 + sum(1 for w in values if ahead(v, w))


def test_ranks_with_ties(spark):
    df = spark.createDataFrame([("a", 9), ("b", 9), ("c", 5)], "k string, t int")
    comp = {r.k: r.r for r in competition_rank(df, "t", "r").collect()}
    dense = {r.k: r.r for r in dense_rank_desc(df, "t", "r").collect()}
    assert comp == {"a": 1, "b": 1, "c": 3}
    assert dense == {"a": 1, "b": 1, "c": 2}


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["x", "y", None]), st.one_of(st.none(), st.floats(-50, 50, allow_nan=False))),
        min_size=1,
        max_size=40,
    )
)
def test_lower_median_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.m for r in lower_quantile(df, ["g"], "v", 0.5, "m").collect()}
    groups = {g for g, _ in rows}
    for g in groups:
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        if not vals:
            assert g not in got
        else:
            assert got[g] == vals[math.ceil(len(vals) / 2) - 1]


def test_calendar_spine_and_table_helpers(spark, scratch):
    from starmart.plans.dimensions import date_spine
    from starmart.sources.tables import table_append, table_create

    spine = date_spine(spark)
    bounds = spine.agg(F.min("date"), F.max("date"), F.count("date")).first()
    assert (str(bounds[0]), str(bounds[1]), bounds[2]) == ("2010-01-01", "2040-02-13", 11001)
    path = f"{scratch}/t"
    assert table_create(spark, path, "k string, v int").count() == 0
    table_append(spark.createDataFrame([("a", 1)], "k string, v int"), path)
    assert table_create(spark, path, "k string, v int").count() == 1
    assert table_create(spark, path, "k string, v int", replace=True).count() == 0


def test_lower_quantile_with_few_buckets_and_a_hot_group(spark):
    rng = random.Random(11)
    rows = [("hot", float(rng.randint(-500, 500))) for _ in range(3000)] + [("cold", float(v)) for v in (5, 1, 3)]
    rows += [("hot", None), (None, 2.0), (None, 2.0), ("flat", 7.0), ("flat", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    for q in (0.01, 0.5, 0.9, 1.0):
        got = {r.g: r.m for r in lower_quantile(df, ["g"], "v", q, "m", buckets=8).collect()}
        for g in ("hot", "cold", "flat", None):
            vals = sorted(v for gg, v in rows if gg == g and v is not None)
            assert got[g] == vals[max(1, math.ceil(q * len(vals))) - 1], (g, q)


def test_csv_extracts_land_like_the_parquet_tables(spark, data_dir, scratch):
    import os

    from starmart.plans.imports import import_sources
    from starmart.schemas import SOURCE_TABLES
    from starmart.sources.csv import REVIEW_NULL_TEXT, csv_write
    from starmart.sources.raw import read_sources, read_sources_csv

    src = os.path.join(data_dir, "odd")
    raw = read_sources(spark, src)
    for name in SOURCE_TABLES:
        df = raw[name]
        if name == "order_reviews":  # the review extract marks NULL as \N
            df = df.select(*[F.coalesce(F.col(c), F.lit(REVIEW_NULL_TEXT)).alias(c) for c in df.columns])
        csv_write(df.toDF(*[f"h{i}" for i in range(len(df.columns))]), f"{scratch}/csv/{name}.csv")
    landed = read_sources_csv(spark, f"{scratch}/csv")
    for name in SOURCE_TABLES:
        want, got = raw[name], landed[name]
        assert got.schema == want.schema, name
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, name
    from_csv, _ = import_sources(spark, landed, f"{scratch}/import_csv")
    from_parquet, _ = import_sources(spark, raw, f"{scratch}/import_parquet")
    assert sorted(from_csv.collect()) == sorted(from_parquet.collect())


def test_haversine_distance(spark):
    from starmart.plans.analytics import haversine_km

    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (10.0, 20.0, 10.0, 20.0), (-90.0, 0.0, 90.0, 0.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert abs(got[0] - 111.195) < 0.01 and got[1] == 0.0 and abs(got[2] - math.pi * 6371.0) < 1e-6


def test_windows_1252_extract_reads_the_euro_sign(spark, scratch):
    from starmart.sources.csv import csv_read_text

    path = f"{scratch}/x.csv"
    with open(path, "wb") as fh:  # made-up two-line extract; byte 0x80 is the euro sign in windows-1252
        fh.write(b"a,b\r\n1,pre\x80o\r\n")
    got = csv_read_text(spark, path, ["a", "b"], encoding="windows-1252").collect()
    assert [tuple(r) for r in got] == [("1", "pre€o")]


def test_typed_csv_read_fails_on_ragged_or_malformed_rows(spark, scratch):
    import pytest

    from starmart.sources.csv import csv_read_typed

    for name, body in (("extra", b"a,b\n1,2,3\n"), ("bad_int", b"a,b\n7.0,2\n")):
        path = f"{scratch}/{name}.csv"
        with open(path, "wb") as fh:  # made-up malformed extracts
            fh.write(body)
        with pytest.raises(Exception):
            csv_read_typed(spark, path, "a int, b int").collect()
