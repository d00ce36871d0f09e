"""Known answers on the hand-written golden rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from curbside.operators import explore, prepare, profiles, revenue, temporal
from curbside.operators.distributions import distribution
from golden import golden_fines, golden_raw, golden_sizes


@pytest.fixture(scope="module")
def v(spark):
    return prepare.build_violations(golden_raw(spark), golden_fines(spark), golden_sizes(spark)).cache()


def counts(df, key):
    return {r[key]: r["n"] for r in df.collect()}


def test_reconciliation(spark):
    r = prepare.reconcile(golden_raw(spark)).first().asDict()
    assert r == {
        "n_raw": 12,
        "n_malformed": 0,
        "n_missing_id": 1,
        "n_bad_date": 1,
        "n_rejected": 2,
        "n_duplicates": 2,
        "n_processed": 8,
    }


def test_quarantine_reasons(spark):
    got = sorted((r["violation_id"], r["reject_reason"]) for r in prepare.quarantine(golden_raw(spark)).collect())
    assert got == [("", "missing_id"), ("V09", "bad_date")]


def test_processed_rows(v):
    assert v.count() == 8
    v06 = v.where(F.col("violation_id") == "V06").first()
    assert (v06["area"], v06["batch_id"], v06["issue_hour"]) == ("SOUTH", 2, 2)
    assert v.where(F.col("violation_id") == "V07").first()["issue_hour"] is None
    v08 = v.where(F.col("violation_id") == "V08").first()
    assert (v08["area"], v08["description"], v08["fine_amount"], v08["vehicle_size"]) == (
        "UNKNOWN", "UNKNOWN", None, "UNKNOWN"
    )


def test_distributions(v):
    assert counts(distribution(v, "area"), "area") == {"NORTH": 3, "SOUTH": 3, "EAST": 1, "UNKNOWN": 1}
    assert counts(distribution(v, "issue_hour"), "issue_hour") == {8: 2, 12: 2, 0: 1, 2: 1, 23: 1, None: 1}
    assert counts(distribution(v, "issue_weekday"), "issue_weekday") == {1: 3, 2: 1, 4: 1, 7: 3}
    assert counts(distribution(v, "issue_month"), "issue_month") == {1: 3, 2: 1, 3: 3, 12: 1}
    assert counts(distribution(v, "issue_year"), "issue_year") == {2023: 1, 2024: 7}
    assert counts(distribution(v, "vehicle_size"), "vehicle_size") == {"SMALL": 3, "MEDIUM": 2, "LARGE": 2, "UNKNOWN": 1}
    assert counts(distribution(v, "vehicle_type"), "vehicle_type") == {"SEDAN": 3, "SUV": 2, "TRUCK": 2, "SCOOTER": 1}
    assert counts(distribution(v, "agency"), "agency") == {"TRAFFIC": 5, "POLICE": 2, "SANITATION": 1}
    days = counts(distribution(v, "issue_date"), "issue_date")
    assert days[dt.date(2024, 1, 1)] == 2 and days[dt.date(2024, 3, 10)] == 2 and len(days) == 6


def test_revenue(v, spark):
    r = revenue.revenue(v).first()
    assert (r["n"], r["n_unpriced"], r["revenue"]) == (8, 1, Decimal("415.50"))
    assert r["avg_fine"] == pytest.approx(59.357143, abs=1e-6)
    levels = {r["fine_amount"]: r["n"] for r in revenue.by_fine_level(v).collect()}
    assert levels == {Decimal("35.00"): 3, Decimal("65.00"): 3, Decimal("115.50"): 1, None: 1}
    corr = revenue.fine_frequency_corr(v, golden_fines(spark)).first()
    assert corr["n_codes"] == 4 and corr["r"] == pytest.approx(-0.501609, abs=1e-6)


def test_constant_fines_give_null_correlation(v, spark):
    flat = golden_fines(spark).withColumn("fine_amount", F.lit(Decimal("50.00")).cast("decimal(12,2)"))
    assert revenue.fine_frequency_corr(v, flat).first()["r"] is None


def test_cube(v):
    cube = explore.explore(v, ["area", "agency"], mode="cube")
    assert cube.count() == 14
    assert cube.where(F.col("grouping_id") == 3).first()["n"] == 8


def test_concentration_and_tops(v):
    rows = {r["area"]: r for r in profiles.area_concentration(v).collect()}
    assert [rows[a]["rank"] for a in ("NORTH", "SOUTH", "EAST")] == [1, 1, 3]
    assert [round(rows[a]["cum_share"], 6) for a in ("NORTH", "SOUTH", "EAST")] == [0.375, 0.75, 0.875]
    assert [r["area"] for r in profiles.top_areas(v, 1).collect()] == ["NORTH"]
    assert [r["violation_code"] for r in profiles.top_violations(v, 1).collect()] == ["10"]


def test_peak_hours(v):
    peaks = temporal.peak_periods(v, "issue_hour", k=1).collect()
    assert sorted((r["issue_hour"], r["rank"]) for r in peaks) == [(8, 1), (12, 1)]


def test_vehicle_type_trend_counts_empty_months(v):
    suv = temporal.vehicle_type_trend(v).where(F.col("vehicle_type") == "SUV").orderBy("month_start").collect()
    assert [r["n"] for r in suv] == [0, 1, 0, 1]
    assert [r["change"] for r in suv] == [None, 1, -1, 1]


def test_lift(v):
    mix = {(r["vehicle_type"], r["violation_code"]): r["lift"] for r in profiles.violation_mix(v, "vehicle_type").collect()}
    assert mix[("TRUCK", "30")] == pytest.approx(4.0)
    assert mix[("SEDAN", "10")] == pytest.approx(1.777778, abs=1e-6)


def test_agency_share_by_area(v):
    north = {r["agency"]: r["share"] for r in profiles.agency_profile(v, "area").where("area = 'NORTH'").collect()}
    assert north["TRAFFIC"] == pytest.approx(2 / 3) and north["POLICE"] == pytest.approx(1 / 3)


def test_superseded(spark):
    got = sorted(
        (r["violation_id"], r["batch_id"], r["kept_batch_id"], r["kind"])
        for r in prepare.superseded_versions(golden_raw(spark)).collect()
    )
    assert got == [("V03", 1, 1, "repeat"), ("V06", 1, 2, "changed")]


def test_row_order_does_not_matter(spark, v):
    shuffled = golden_raw(spark).orderBy(F.rand(7)).repartition(3)
    again = prepare.build_violations(shuffled, golden_fines(spark), golden_sizes(spark))
    assert rows_of(again) == rows_of(v)


def test_empty_input(spark):
    empty = golden_raw(spark).limit(0)
    v = prepare.build_violations(empty, golden_fines(spark), golden_sizes(spark))
    assert v.count() == 0
    r = revenue.revenue(v).first()
    assert (r["n"], r["revenue"], r["avg_fine"]) == (0, Decimal("0.00"), None)
    assert explore.explore(v, ["area", "agency"]).count() == 0


def test_repeated_lookup_key_fails(spark):
    fines = golden_fines(spark).union(golden_fines(spark).limit(1))
    with pytest.raises(Exception, match="repeats"):
        prepare.build_violations(golden_raw(spark), fines, golden_sizes(spark)).collect()


def test_split_rejects_partitions_the_rows(spark):
    valid, rejects = prepare.split_rejects(golden_raw(spark))
    assert valid.count() == 10 and rejects.count() == 2
    assert "reject_reason" not in valid.columns
