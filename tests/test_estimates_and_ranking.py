"""Estimates stay within their promised error; distributed rankings equal a full window."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import rows_of
from curbside.operators import approx
from curbside.operators.distributions import top_with_ties
from curbside.sources.tables import violations_from


@pytest.fixture(scope="module")
def v(spark, sf_medium):
    return violations_from(spark, sf_medium).cache()


@pytest.mark.parametrize("by", ["area", "issue_date"])
def test_distinct_plate_estimates(v, by):
    exact = v.where(F.col("plate_id").isNotNull()).groupBy(by).agg(
        F.count(F.lit(1)).alias("n_exact"), F.count_distinct("plate_id").alias("exact")
    )
    got = approx.approx_distinct_plates(v, by).join(exact, by)
    for r in got.collect():
        assert r["n"] == r["n_exact"]
        assert abs(r["est_plates"] - r["exact"]) <= 0.05 * r["exact"]
    assert got.count() == exact.count()


def test_fine_percentiles_positions(v):
    fines = {}
    for r in v.where(F.col("fine_amount").isNotNull()).select("area", "fine_amount").collect():
        fines.setdefault(r["area"], []).append(r["fine_amount"])
    for r in approx.approx_fine_percentiles(v).collect():
        values = sorted(fines[r["area"]])
        n = len(values)
        assert r["n_priced"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == got]
            assert positions, (r["area"], q, got)
            assert min(abs(p - target) for p in positions) <= 0.01 * n


def test_frequent_streets(v):
    with_street = v.where(F.col("street_name").isNotNull())
    total = with_street.count()
    exact = {r["street_name"]: r["n"] for r in with_street.groupBy("street_name").count().withColumnRenamed("count", "n").collect()}
    got = {r["street_name"]: r["est_n"] for r in approx.frequent_streets(v, 0.01).collect()}
    for s, n in exact.items():
        if n >= 0.01 * total:
            assert s in got
        if n < 0.005 * total:
            assert s not in got
    for s, est in got.items():
        assert abs(est - exact[s]) <= 0.001 * total


@pytest.mark.parametrize("k", [1, 3, 20])
def test_top_with_ties_equals_window_rank(spark, k):
    rnd = random.Random(k)
    # Made-up values with many ties, a null and a negative value.
    rows = [(i, rnd.choice([5, 5, 7, 7, 7, 9, 11, 13, 13, 2, -1])) for i in range(300)] + [(999, None)]
    df = spark.createDataFrame(rows, "id long, value long")
    expected = (
        df.where(F.col("value").isNotNull())
        .withColumn("rank", F.rank().over(Window.orderBy(F.col("value").desc())))
        .where(F.col("rank") <= k)
        .select("value", "id", "rank")
    )
    assert rows_of(top_with_ties(df, "value", k).select("value", "id", "rank")) == rows_of(expected)


def test_sketch_option_on_large_groups(v):
    exact = v.where(F.col("plate_id").isNotNull()).groupBy("area").agg(F.count_distinct("plate_id").alias("exact"))
    got = approx.approx_distinct_plates(v, "area", method="sketch").join(exact, "area").collect()
    assert got
    for r in got:
        if r["exact"] >= 1000:
            assert abs(r["est_plates"] - r["exact"]) <= 0.05 * r["exact"]
