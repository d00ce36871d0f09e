"""Streaming upkeep, watermark counts and plate alerts, fed one delivery at a time."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from curbside.operators import prepare
from curbside.sources.raw_zone import land_batches
from curbside.sources.tables import load_inputs
from curbside.streaming.daily_counts import daily_counts, start_daily_counts
from curbside.streaming.plate_alerts import current_alerts, start_plate_alerts
from golden import  raw_rows


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def batch_ids(df):
    return sorted(r["batch_id"] for r in df.select("batch_id").distinct().collect())


PREFERENCE_ORDER = (
    ("batch_id", False),
    ("issue_date", True),
    ("issue_hour", True),
    ("area", True),
    ("violation_code", True),
    ("vehicle_type", True),
    ("agency", True),
    ("plate_id", True),
    ("plate_state", True),
    ("vehicle_make", True),
    ("vehicle_year", True),
    ("street_name", True),
    ("precinct", True),
    ("issuer_id", True),
)


def _preferred(rows):
    def key(r):
        out = []
        for c, _ in PREFERENCE_ORDER:
            v = r[c]
            if c == "batch_id":
                out.append(-v)
            else:
                out.append((v is None, v if v is not None else ""))
        return out

    return sorted(rows, key=key)[0]


def replay_daily_counts(spark, ticket_raw, raw_batches):
    """The watermark rule applied batch by batch in plain Python."""
    landed = {r["batch_id"]: r["landed_at"].date() for r in raw_batches.collect()}
    versions = prepare.valid_versions(ticket_raw).collect()
    by_batch = {}
    for r in versions:
        if r["batch_id"] in landed and r["issue_date"] <= landed[r["batch_id"]]:
            by_batch.setdefault(r["batch_id"], []).append(r)
    seen, counts, latest = set(), {}, None
    for b in sorted(by_batch):
        rows = by_batch[b]
        mark = latest - dt.timedelta(days=30) if latest else None
        on_time = [r for r in rows if mark is None or r["issue_date"] >= mark]
        per_id = {}
        for r in on_time:
            per_id.setdefault(r["violation_id"], []).append(r)
        for vid, group in per_id.items():
            if vid not in seen:
                seen.add(vid)
                d = _preferred(group)["issue_date"]
                counts[d] = counts.get(d, 0) + 1
        top = max(r["issue_date"] for r in rows)
        latest = top if latest is None else max(latest, top)
    return counts


def run_daily(spark, raw, batches, folder, step=1):
    zone, out, ckpt = (os.path.join(folder, p) for p in ("raw", "out", "ckpt"))
    ids = batch_ids(raw)
    for i in range(0, len(ids), step):
        land_batches(raw.where(F.col("batch_id").isin(ids[i : i + step])), zone)
        start_daily_counts(spark, zone, batches, out, ckpt).awaitTermination()
    return {r["issue_date"]: r["n"] for r in daily_counts(spark, out).collect()}


@pytest.mark.parametrize("step", [1, 3, 1000])
@pytest.mark.parametrize("scale", ["sf_small", "odd_dir"])
def test_daily_counts_match_replay_however_deliveries_are_grouped(spark, scale, step, request, folder):
    inputs = load_inputs(spark, request.getfixturevalue(scale))
    got = run_daily(spark, inputs.ticket_raw, inputs.raw_batches, folder, step)
    assert got == replay_daily_counts(spark, inputs.ticket_raw, inputs.raw_batches)


@pytest.mark.parametrize("step", [1, 2])
def test_watermark_boundary(spark, folder, step):
    # Made-up feed: the first delivery, which has no watermark, holds a ticket dated
    # 1969. The second holds one ticket exactly 30 days behind the first delivery's
    # latest date (on time) and one 31 days behind (late), plus a repeat of an
    # already counted ticket.
    raw = raw_rows(spark, [
        (1, "O", "1969-12-31", "10:00", "X", "10", "SEDAN", "TRAFFIC"),
        (1, "A", "2024-03-31", "10:00", "X", "10", "SEDAN", "TRAFFIC"),
        (2, "B", "2024-03-01", "10:00", "X", "10", "SEDAN", "TRAFFIC"),
        (2, "C", "2024-02-29", "10:00", "X", "10", "SEDAN", "TRAFFIC"),
        (2, "A", "2024-03-31", "10:00", "X", "10", "SEDAN", "TRAFFIC"),
    ])
    batches = spark.createDataFrame(
        [(1, "f1.csv", dt.datetime(2024, 4, 2), 1), (2, "f2.csv", dt.datetime(2024, 4, 3), 3)],
        "batch_id bigint, source_file string, landed_at timestamp_ntz, declared_rows bigint",
    )
    got = run_daily(spark, raw, batches, folder, step)
    assert got == {dt.date(1969, 12, 31): 1, dt.date(2024, 3, 31): 1, dt.date(2024, 3, 1): 1}
    assert got == replay_daily_counts(spark, raw, batches)


def test_plate_alert_is_withdrawn_after_correction(spark, folder):
    # Made-up plates: P1 gets three tickets on one day, then one is corrected to
    # another day; P2 gets three tickets that stay.
    extra = {"plate_id": "P1", "plate_state": "NY"}
    other = {"plate_id": "p2 ", "plate_state": None}
    first = [
        (1, "T1", "2024-01-05", "10:00", "X", "10", "SEDAN", "TRAFFIC", extra),
        (1, "T2", "2024-01-05", "11:00", "X", "10", "SEDAN", "TRAFFIC", extra),
        (1, "T3", "2024-01-05", "12:00", "X", "10", "SEDAN", "TRAFFIC", extra),
        (1, "U1", "2024-01-06", "10:00", "X", "10", "SEDAN", "TRAFFIC", other),
        (1, "U2", "2024-01-06", "10:00", "X", "20", "SEDAN", "TRAFFIC", other),
        (1, "U3", "2024-01-06", "10:00", "X", "30", "SEDAN", "TRAFFIC", other),
    ]
    second = [(2, "T3", "2024-01-07", "12:00", "X", "10", "SEDAN", "TRAFFIC", extra)]
    zone, out, ckpt = (os.path.join(folder, p) for p in ("raw", "out", "ckpt"))
    land_batches(raw_rows(spark, first), zone)
    start_plate_alerts(spark, zone, out, ckpt).awaitTermination()
    alerts = {(r["plate_id"], r["issue_date"]) for r in current_alerts(spark, out).collect()}
    assert alerts == {("P1", dt.date(2024, 1, 5)), ("P2", dt.date(2024, 1, 6))}
    land_batches(raw_rows(spark, second), zone)
    start_plate_alerts(spark, zone, out, ckpt).awaitTermination()
    alerts = {(r["plate_id"], r["issue_date"]) for r in current_alerts(spark, out).collect()}
    assert alerts == {("P2", dt.date(2024, 1, 6))}


def test_plate_alerts_match_batch_counts(spark, sf_small, folder):
    inputs = load_inputs(spark, sf_small)
    zone, out, ckpt = (os.path.join(folder, p) for p in ("raw", "out", "ckpt"))
    for b in batch_ids(inputs.ticket_raw):
        land_batches(inputs.ticket_raw.where(F.col("batch_id") == b), zone)
    start_plate_alerts(spark, zone, out, ckpt, max_files_per_trigger=2).awaitTermination()
    expected = (
        inputs.violations()
        .where(F.col("plate_id").isNotNull())
        .groupBy("plate_id", "plate_state", "issue_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 3)
    )
    assert rows_of(current_alerts(spark, out)) == rows_of(expected)
