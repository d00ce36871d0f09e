"""Laws every report keeps, on the small scale and on the odd-rows folder."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from curbside.operators import explore, revenue
from curbside.operators.distributions import distribution
from curbside.operators.prepare import current_tickets, keep_preferred, valid_versions
from curbside.sources.raw_zone import conform_columns
from curbside.sources.tables import load_inputs

DIMENSIONS = ["area", "issue_hour", "issue_date", "issue_weekday", "vehicle_size", "agency", "plate_state"]


@pytest.fixture(scope="module", params=["small", "odd"])
def inputs(request, spark, sf_small, odd_dir):
    folder = sf_small if request.param == "small" else odd_dir
    return load_inputs(spark, folder)


@pytest.fixture(scope="module")
def v(inputs):
    return inputs.violations().cache()


def test_distributions_add_up(v):
    total = v.count()
    for dim in DIMENSIONS:
        row = distribution(v, dim).agg(F.sum("n").alias("n"), F.sum("share").alias("s")).first()
        assert row["n"] == total
        assert row["s"] == pytest.approx(1.0)


def test_revenue_is_the_same_under_any_grouping(v):
    total = revenue.revenue(v).first()["revenue"]
    for by in (("area",), ("agency", "issue_year"), ("vehicle_size",), ("month_start",)):
        assert revenue.revenue(v, by=by).agg(F.sum("revenue")).first()[0] == total
    levels = revenue.by_fine_level(v).agg(F.sum("revenue")).first()[0]
    assert Decimal(levels) == total


def test_lookups_keep_the_row_count(inputs, v):
    kept = keep_preferred(valid_versions(inputs.ticket_raw))
    assert v.count() == kept.count()
    assert v.select("violation_id").distinct().count() == v.count()


def test_rollup_levels_add_up(v):
    rolled = explore.explore_rollup_calendar(v)
    totals = {r["level"]: r["n"] for r in rolled.groupBy("level").agg(F.sum("n").alias("n")).collect()}
    assert len(set(totals.values())) == 1


def test_conform_maps_feed_columns(spark):
    # Made-up feed with its own column names and no house number.
    feed = spark.createDataFrame([("S1", "2024-01-01", 5)], "summons string, date string, code int")
    out = conform_columns(feed, {"violation_id": "summons", "issue_date": "date", "violation_code": "code"}, 3).first()
    assert (out["batch_id"], out["violation_id"], out["violation_code"], out["house_number"]) == (3, "S1", "5", None)


def test_leading_columns_of_tickets_need_no_later_ones(spark, inputs):
    # Made-up rows: versions of one delivery that differ in early and late columns.
    rows = [("T1", 4, "2024-01-01", a, p, s) for a, p, s in (("B", "P1", "S1"), ("A", "P9", "S2"), ("A", "P2", "S3"), (None, "P0", "S0"))]
    made_up = spark.createDataFrame(rows, "violation_id string, batch_id long, issue_date string, agency string, plate_id string, street_name string")
    raw = inputs.ticket_raw.unionByName(made_up, allowMissingColumns=True)
    for last in ("issue_date", "agency", "plate_state", "vehicle_year"):
        few, whole = current_tickets(raw, last), current_tickets(raw)
        assert few.columns == whole.columns[: whole.columns.index(last) + 1]
        assert few.exceptAll(whole.select(*few.columns)).isEmpty() and few.count() == whole.count()
