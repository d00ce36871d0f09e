"""Deliveries taken out of the stored table and rejected rows taken back in, with stops and repeats."""

from __future__ import annotations

import tempfile

import pytest

from compare import rows_of
from curbside.operators import prepare
from curbside.operators.vehicles import settle_vehicles
from curbside.plans.pipeline import run_pipeline
from golden import golden_fines, golden_sizes, raw_rows

# Made-up tickets. Delivery 3 repeats delivery 1 and so undoes the correction of T1 by delivery 2,
# moves T3 to another year and is the only one with T4.
LINES = [
    (1, "T1", "2022-05-01", "10:00", "A", "10", "SEDAN", "TRAFFIC"),
    (1, "T2", "2022-06-01", "10:00", "B", "20", "SUV", "POLICE"),
    (2, "T1", "2023-05-01", "10:00", "A", "10", "SEDAN", "TRAFFIC"),
    (2, "T3", "2021-05-01", "10:00", "C", "10", "SEDAN", "TRAFFIC"),
    (3, " T1", "2022-05-01", "10:00", "A", "10", "SEDAN", "TRAFFIC"),
    (3, "T3", "2024-05-01", "10:00", "C", "10", "SEDAN", "TRAFFIC"),
    (3, "T4", "2024-05-01", "10:00", "D", "10", "SEDAN", "TRAFFIC"),
]
# Dates in other forms: T5 is new, T2 is corrected, T1 has a better version, the last two are no dates.
UNREAD = [
    (2, "T5", " 20220315 ", "10:00", "A", "10", "SEDAN", "TRAFFIC"),
    (2, "T2", "2023/06/01", "10:00", "B", "20", "SUV", "POLICE"),
    (1, "T1", "20220501", "10:00", "Z", "10", "SEDAN", "TRAFFIC"),
    (1, "T6", "20230229", "10:00", "A", "10", "SEDAN", "TRAFFIC"),
    (1, "T7", "2023/6/1", "10:00", "A", "10", "SEDAN", "TRAFFIC"),
]


@pytest.fixture()
def table(spark):
    """Root of a processed table, its raw rows and the lookups."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw, lookups = raw_rows(spark, LINES + UNREAD), (golden_fines(spark), golden_sizes(spark))
    run_pipeline(spark, raw, *lookups, root, with_extracts=False)
    return root, raw, lookups


def deliveries(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "batch_id long")


def test_vehicle_takes_the_most_frequent_then_latest_then_smallest_value(spark):
    # Made-up tickets of one vehicle and of one that only shares its plate number.
    def ticket(number, day, kind, make, year, state="NY"):
        extra = {"plate_id": "P1", "plate_state": state, "vehicle_make": make, "vehicle_year": year}
        return (1, number, day, "10:00", "A", "10", kind, "TRAFFIC", extra)

    raw = raw_rows(spark, [
        ticket("T1", "2022-01-01", "SEDAN", "FORD", "0"),
        ticket("T2", "2022-01-03", "SUV", "BMW", "0"),
        ticket("T3", "2022-01-02", "", "FORD", "2015"),
        ticket("T4", "2022-01-02", "", None, "2014"),
        ticket("T5", "2022-01-02", "", None, "0", None),
        (1, "T6", "2022-01-02", "10:00", "A", "10", "SUV", "TRAFFIC"),
    ])
    got = settle_vehicles(prepare.current_tickets(raw), golden_sizes(spark)).drop("first_date", "last_date")
    assert rows_of(got) == [
        ("P1", "NY", "SUV", "MEDIUM", "FORD", "2014", 2, 4),
        ("P1", None, "UNKNOWN", "UNKNOWN", None, None, 0, 1),
    ]
