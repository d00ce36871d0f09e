"""Totals kept current delivery by delivery, patrols, and statistical estimates against plain versions."""

from __future__ import annotations

import itertools
import math
import os
import tempfile
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import rows_of
from curbside.operators.estimates import cut_levels, fine_effect, fit_fine_effect, time_to_payment
from curbside.operators.sequences import next_violations, patrols
from curbside.plans import upkeep
from curbside.schema import ACCOUNT_ENTRIES_SCHEMA, FINE_CHANGES_SCHEMA
from curbside.sources.tables import load_inputs


@pytest.fixture
def root(scratch_dir):
    return tempfile.mkdtemp(dir=scratch_dir)


def test_totals_survive_a_stop_and_equal_the_table(spark, sf_small, root, monkeypatch):
    inputs = load_inputs(spark, sf_small)
    raw, fines, sizes = inputs.ticket_raw, inputs.fine_schedule, inputs.vehicle_sizes
    ids = sorted(r[0] for r in raw.select("batch_id").distinct().collect())
    first, rest = raw.where(F.col("batch_id") == ids[0]), raw.where(F.col("batch_id") > ids[0])
    assert upkeep.apply_deliveries(spark, root, first, fines, sizes) == ids[:1]

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        # Stop once the versions are stored, before their changes are.
        stopped.setattr(upkeep, "kpi_changes", stop)
        with pytest.raises(KeyboardInterrupt):
            upkeep.apply_deliveries(spark, root, rest, fines, sizes)
    assert upkeep.apply_deliveries(spark, root, rest, fines, sizes) == ids[1:]
    log = rows_of(upkeep.change_log(spark, root))
    assert upkeep.apply_deliveries(spark, root, raw, fines, sizes) == []
    assert rows_of(upkeep.change_log(spark, root)) == log

    table = inputs.violations()
    totals = upkeep.current_totals(spark, root)
    for kpi, column in upkeep.KPIS.items():
        want = table.groupBy(F.col(column).cast("string")).agg(F.count("*"), F.coalesce(F.sum("fine_amount"), F.lit(0)))
        assert rows_of(totals.where(F.col("kpi") == kpi).select("value", "n", "revenue")) == rows_of(want)


def test_an_older_delivery_is_refused(spark, sf_small, root):
    inputs = load_inputs(spark, sf_small)
    low, high = inputs.ticket_raw.agg(F.min("batch_id"), F.max("batch_id")).first()
    one = {b: inputs.ticket_raw.where(F.col("batch_id") == b) for b in (low, high)}
    upkeep.apply_deliveries(spark, root, one[high], inputs.fine_schedule, inputs.vehicle_sizes)
    with pytest.raises(upkeep.LateDelivery):
        upkeep.apply_deliveries(spark, root, one[low], inputs.fine_schedule, inputs.vehicle_sizes)


def test_next_violation_follows_the_order_of_time(spark):
    day = date(2024, 5, 1)
    rows = [
        ("1", "P", None, day, None, "C"),
        ("2", "P", None, day, 9, "B"),
        ("3", "P", None, day, 9, "B"),
        ("4", "P", None, day - timedelta(400), 23, "A"),
        ("5", "P", "NY", day, 8, "A"),
        ("6", None, "NY", day, 8, "A"),
        ("7", None, "NY", day, 9, "A"),
    ]
    tickets = spark.createDataFrame(rows, "violation_id string, plate_id string, plate_state string, issue_date date, issue_hour int, violation_code string")
    got = {(r.violation_code, r.next_code): (r.n, r.share, r.lift) for r in next_violations(tickets).collect()}
    assert got == {("A", "B"): (1, 1.0, 1.5), ("B", "B"): (1, 0.5, 0.75), ("B", "C"): (1, 0.5, 1.5)}


def test_patrols_end_after_a_pause_and_run_past_midnight(spark):
    times = ["2024-01-01 22:00", "2024-01-01 23:00", "2024-01-02 00:00", "2024-01-02 00:00", "2024-01-02 01:01", "2024-01-05 10:00"]
    precincts = ["1", "0", "2", None, "3", "3"]
    rows = [("T", "X", datetime.fromisoformat(t), p) for t, p in zip(times, precincts, strict=True)]
    tickets = spark.createDataFrame(rows, "agency string, issuer_id string, moment timestamp_ntz, precinct string")
    got = sorted((str(r.started)[:16], str(r.ended)[:16], r.n, r.n_precincts) for r in patrols(tickets).collect())
    assert got == [(times[0], times[3], 4, 2), (times[4], times[4], 1, 1), (times[5], times[5], 1, 1)]


def test_open_tickets_count_as_watched(spark):
    # Made-up bookings: one ticket paid in parts, one overpaid before its date, one refunded later, one open.
    first, fine = date(2023, 1, 1), Decimal(50)
    tickets = spark.createDataFrame([(f"V{i}", first + timedelta(i), "07") for i in range(4)], "violation_id string, issue_date date, violation_code string")
    register = spark.createDataFrame([(1, "07", date(2022, 1, 1), fine)], FINE_CHANGES_SCHEMA)
    booked = [(0, 5, "PAYMENT", 20), (0, 9, "PAYMENT", 30), (1, 0, "PAYMENT", 60), (2, 12, "PAYMENT", 50), (2, 13, "REFUND", 50), (3, 20, "PENALTY", 5)]
    entries = spark.createDataFrame([(i, f"V{v}", first + timedelta(d), kind, Decimal(a)) for i, (v, d, kind, a) in enumerate(booked)], ACCOUNT_ENTRIES_SCHEMA)
    got = sorted(map(tuple, time_to_payment(tickets, register, entries).collect()))
    assert [row[:4] for row in got] == [("07", 0, 4, 1), ("07", 9, 3, 1), ("07", 10, 2, 1)]
    assert [round(row[4], 9) for row in got] == [0.75, 0.5, 0.25]


def slow_effect(counts: np.ndarray, fine: np.ndarray) -> tuple[float, float]:
    """Newton's method on all levels at once, one cell per code and day."""
    codes, days = counts.shape
    used = [(c, d) for c in range(codes) for d in range(days) if fine[c, d] > 0 and counts[:, d][fine[:, d] > 0].sum() > 0]
    x = np.zeros((len(used), 1 + codes + days))
    for i, (c, d) in enumerate(used):
        x[i, [0, 1 + c, 1 + codes + d]] = [math.log(fine[c, d]), 1, 1]
    y, beta = np.array([counts[c, d] for c, d in used]), np.zeros(x.shape[1])
    beta[1 : 1 + codes] = math.log(y.mean() + 0.1)
    for _ in range(100):
        mean = np.exp(x @ beta)
        beta += np.linalg.lstsq(x.T @ (mean[:, None] * x), x.T @ (y - mean), rcond=None)[0]
    mean = np.exp(x @ beta)
    inverse = np.linalg.pinv(x.T @ (mean[:, None] * x))
    scores = np.stack([((y - mean)[:, None] * x)[[c == code for c, _ in used]].sum(axis=0) for code in range(codes)])
    return beta[0], math.sqrt((inverse @ scores.T @ scores @ inverse)[0, 0])


def test_fine_effect_equals_the_fit_by_day(spark):
    rng = np.random.default_rng(4)
    first, days = date(2023, 1, 1), 24
    steps = {"a": [(0, 40), (9, 60)], "b": [(0, 50)], "c": [(0, 30), (15, 45), (20, None)], "d": [(5, 70)]}
    register = [(code, first + timedelta(d), amount) for code, dated in steps.items() for d, amount in dated]
    fine = np.array([[max([(d, a or 0) for d, a in dated if d <= day], default=(0, 0))[1] for day in range(days)] for dated in steps.values()], float)
    counts = rng.poisson(np.where(fine > 0, 40 / np.sqrt(np.maximum(fine, 1)), 1))
    counts[:, 7] = 0
    rows = [(code, first + timedelta(day)) for i, code in enumerate(steps) for day in range(days) for _ in range(counts[i, day])]
    tickets = spark.createDataFrame(rows, "violation_code string, issue_date date")
    changes = spark.createDataFrame([(i, c, d, None if a is None else Decimal(a)) for i, (c, d, a) in enumerate(register)], FINE_CHANGES_SCHEMA)
    got = fine_effect(tickets, changes, first, first + timedelta(days - 1)).first()
    assert (got.effect, got.std_error) == pytest.approx(slow_effect(counts, fine), rel=1e-5)
    assert (got.n_codes, got.n_tickets) == (4, int(counts[fine > 0].sum()))


def test_no_effect_without_a_fine_change():
    counts = np.array([[3.0, 4.0], [5.0, 6.0]])
    assert fit_fine_effect(counts, np.array([[50.0, 50.0], [60.0, 60.0]])) == (None, None)
    assert fit_fine_effect(counts * 0, np.array([[50.0, 60.0], [60.0, 60.0]])) == (None, None)


def test_levels_are_the_cheapest_division():
    rng = np.random.default_rng(5)
    for shift in (0, 3, 12):
        x = rng.poisson(10, 16) + shift * (np.arange(16) >= 7)
        price = 3 * math.log(16) * (np.diff(x) ** 2).mean() / 2
        options = []
        for n in range(4):
            for cuts in itertools.combinations(range(1, 16), n):
                edges = [0, *cuts, 16]
                if min(np.diff(edges)) >= 4:
                    cost = sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in itertools.pairwise(edges))
                    options.append((round(cost + price * n, 6), n, edges[:-1]))
        assert cut_levels(x.astype(float), 4) == min(options)[2]


def test_folders_grow_with_runs_not_with_deliveries(spark, sf_small, root):
    inputs = load_inputs(spark, sf_small)
    ids = upkeep.apply_deliveries(spark, root, inputs.ticket_raw, inputs.fine_schedule, inputs.vehicle_sizes)
    assert len(ids) > 1
    for log in ("versions", "changes"):
        assert len([name for name in os.listdir(f"{root}/{log}") if "=" in name]) == 1


def test_changes_of_a_stopped_run_are_not_reported(spark, sf_small, root, monkeypatch):
    inputs = load_inputs(spark, sf_small)
    given = (inputs.ticket_raw, inputs.fine_schedule, inputs.vehicle_sizes)
    stored = upkeep._of_runs

    def stop(spark, path, schema, runs):
        # Changes are read back for the totals once they are stored, before their deliveries are noted.
        if path.endswith("changes"):
            raise KeyboardInterrupt
        return stored(spark, path, schema, runs)

    with monkeypatch.context() as stopped:
        stopped.setattr(upkeep, "_of_runs", stop)
        with pytest.raises(KeyboardInterrupt):
            upkeep.apply_deliveries(spark, root, *given)
    assert any("=" in name for name in os.listdir(f"{root}/changes"))
    assert upkeep.change_log(spark, root).isEmpty()
    assert upkeep.apply_deliveries(spark, root, *given)
    sums = upkeep.change_log(spark, root).where("kpi = 'by_area'").agg(F.sum("n_change")).first()
    assert sums[0] == inputs.violations().count()
