"""Ticket accounts, ticket versions, forecasts, foreign feeds and typed extracts."""

from __future__ import annotations

import os
import tempfile
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from curbside.operators.accounts import attach_fine_in_force, fine_change_impact, usable_entries
from curbside.operators.forecast import forecast_daily
from curbside.operators.history import ticket_history, tickets_as_of
from curbside.operators.prepare import build_violations
from curbside.plans.accounts import settle_accounts
from curbside.plans.history import FORECAST_FIRST, forecast_daily_by_area
from curbside.plans.pipeline import dashboard_reports
from curbside.schema import ACCOUNT_ENTRIES_SCHEMA, FINE_CHANGES_SCHEMA, VIOLATION_COLUMNS
from curbside.sources.extracts import export_parquet
from curbside.sources.tables import load_inputs, violations_from

TICKET = "violation_id string, issue_date date, violation_code string"


@pytest.fixture
def folder(scratch_dir):
    return tempfile.mkdtemp(dir=scratch_dir)


def fines(spark, *rows):
    return spark.createDataFrame(
        [(i, code, day, None if fine is None else Decimal(fine)) for i, code, day, fine in rows], FINE_CHANGES_SCHEMA
    )


def test_fine_is_the_one_in_force_on_the_issue_date(spark):
    register = fines(
        spark,
        (1, "07", date(2022, 1, 1), "50"),
        (2, "07", date(2023, 1, 1), "60"),
        (3, "07", date(2023, 1, 1), "65"),
        (4, "07", date(2024, 1, 1), None),
    )
    days = [date(2021, 12, 31), date(2022, 12, 31), date(2023, 1, 1), date(2024, 5, 5)]
    tickets = spark.createDataFrame([(f"V{i}", d, "07") for i, d in enumerate(days)] + [("V9", days[1], "99")], TICKET)
    got = {r["violation_id"]: r["fine"] for r in attach_fine_in_force(tickets, register).collect()}
    assert got == {"V0": None, "V1": Decimal("50.00"), "V2": Decimal("65.00"), "V3": None, "V9": None}


def test_every_booking_counts_once_or_is_set_aside(spark, folder):
    # Made-up bookings: padded, repeated and unusable ones.
    day, ten = date(2023, 2, 1), Decimal(10)
    entries = spark.createDataFrame(
        [
            (1, " V1 ", day, "PAYMENT", ten),
            (2, "V1", day, "PAYMENT", ten),
            (3, "V1", day, "REFUND", Decimal(5)),
            (4, "V1", day, "PENALTY", None),
            (5, None, day, "PAYMENT", ten),
            (6, " ", day, "PAYMENT", ten),
            (7, "V7", day, "PAYMENT", ten),
            (8, "V1", day, "GIFT", ten),
        ],
        ACCOUNT_ENTRIES_SCHEMA,
    )
    tickets = spark.createDataFrame([("V1", day, "07"), ("V2", day, "07")], TICKET)
    accounts = settle_accounts(spark, tickets, fines(spark, (1, "07", day, "12")), entries, folder)
    balances = {r["violation_id"]: (r["payments"], r["refunds"], r["balance"]) for r in accounts.collect()}
    assert balances == {"V1": (20, 5, Decimal(-3)), "V2": (0, 0, 12)}
    aside = {r["entry_id"]: r["reject_reason"] for r in spark.read.parquet(f"{folder}/unbooked").collect()}
    assert aside == {
        4: "no_amount",
        5: "no_ticket_number",
        6: "no_ticket_number",
        7: "unknown_ticket",
        8: "unknown_kind",
    }
    assert usable_entries(entries).join(accounts, "violation_id").count() + len(aside) == entries.count()


def test_change_without_tickets_stays_and_a_repeated_fine_is_no_change(spark):
    register = fines(
        spark,
        (1, "07", date(2022, 1, 1), "50"),
        (2, "07", date(2022, 6, 1), "50"),
        (3, "07", date(2023, 1, 1), None),
    )
    tickets = spark.createDataFrame([("V1", date(2023, 1, 5), "08")], TICKET)
    (row,) = fine_change_impact(tickets, register).collect()
    assert (row["effective_from"], row["old_fine"], row["new_fine"]) == (date(2023, 1, 1), 50, None)
    assert (row["n_before"], row["n_after"], row["share_before"], row["share_after"], row["ratio"]) == (
        0,
        0,
        None,
        0.0,
        None,
    )


def test_history_gives_the_table_as_of_any_delivery(spark, odd_dir):
    inputs = load_inputs(spark, odd_dir)
    history = ticket_history(inputs.ticket_raw, inputs.fine_schedule, inputs.vehicle_sizes).cache()
    ids = sorted(r["batch_id"] for r in inputs.ticket_raw.select("batch_id").distinct().collect())
    columns = [c for c in VIOLATION_COLUMNS if c != "batch_id"]
    for batch in (ids[0], ids[len(ids) // 2], ids[-1]):
        landed = inputs.ticket_raw.where(F.col("batch_id") <= batch)
        expected = build_violations(landed, inputs.fine_schedule, inputs.vehicle_sizes).select(columns)
        assert rows_of(tickets_as_of(history, batch).select(columns)) == rows_of(expected)
    history.unpersist()


def test_forecast_beats_the_recent_weekday_mean(spark, sf_medium):
    rows = forecast_daily_by_area(spark, sf_medium).toPandas()
    counts = violations_from(spark, sf_medium).groupBy("area", "issue_date").count().toPandas()
    recent = {}
    for area, day, n in counts.itertuples(index=False):
        if FORECAST_FIRST - timedelta(days=57) <= day < FORECAST_FIRST - timedelta(days=1):
            key = (area, day.weekday())
            recent[key] = recent.get(key, 0) + n / 8
    plain = [recent.get((r.area, r.issue_date.weekday()), 0) for r in rows.itertuples()]
    assert rows["forecast"].min() >= 0
    assert not rows.duplicated(["area", "issue_date"]).any()
    assert ((rows["forecast"] - rows["n"]) ** 2).mean() < ((plain - rows["n"]) ** 2).mean()


def test_forecast_learns_nothing_from_its_own_dates(spark):
    first, last = date(2024, 10, 1), date(2024, 10, 7)
    past = [("NORTH", date(2021, 6, 1) + timedelta(days=i), 1 + i % 3) for i in range(0, 1200, 2)]
    past.append(("SOUTH", date(2021, 2, 1), 4))
    late = [("NORTH", first, 900), ("EAST", first, 7)]
    schema = "area string, issue_date date, n bigint"
    runs = [
        forecast_daily(spark.createDataFrame(rows, schema), date(2021, 1, 1), first, last).orderBy("area", "issue_date")
        for rows in (past, past + late)
    ]
    without, with_late = [df.drop("n").collect() for df in runs]
    assert without == with_late
    assert len(without) == 14
    assert {r["forecast"] for r in without if r["area"] == "SOUTH"} == {0.0}
    assert runs[1].where(F.col("n") == 900).count() == 1


def test_typed_extracts_read_back_as_written(spark, sf_small, folder):
    v = violations_from(spark, sf_small)
    named = {"violations": v, **dashboard_reports(v)}
    dictionary = export_parquet(spark, named, folder, small=set(named) - {"violations"})
    described = {(r["extract"], r["position"]): r for r in dictionary.collect()}
    assert len(described) == sum(len(df.columns) for df in named.values())
    for name, df in named.items():
        stored = spark.read.parquet(f"{folder}/{name}")
        assert stored.dtypes == df.dtypes
        rows = rows_of(stored)
        assert rows == rows_of(df)
        for i, (column, col_type) in enumerate(df.dtypes):
            entry = described[name, i + 1]
            nulls = sum(row[i] is None for row in rows)
            assert (entry["col_name"], entry["col_type"]) == (column, col_type)
            assert (entry["n_rows"], entry["n_null"]) == (len(rows), nulls)
