"""Hand-written ticket rows with known answers.

All tickets, codes, fines and size classes here are made up for the tests.
Batch 1 holds eleven lines (a repeated line, a blank ticket number, an
impossible date, an invalid time, padded lower-case labels, a blank area and
an unlisted code); batch 2 corrects the area of V06.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from curbside.schema import FINE_SCHEDULE_SCHEMA, RAW_SCHEMA, RAW_TEXT_COLUMNS, VEHICLE_SIZES_SCHEMA

# (batch, violation_id, issue_date, issue_time, area, violation_code, vehicle_type, agency)
GOLDEN_LINES = [
    (1, "V01", "2023-12-31", "23:59", "North", "10", "SEDAN", "TRAFFIC"),
    (1, "V02", "2024-01-01", "00:00", " north ", "10", "sedan", "TRAFFIC"),
    (1, "V03", "2024-01-01", "08:15", "North", "20", "SUV", "POLICE"),
    (1, "V03", "2024-01-01", "08:15", "North", "20", "SUV", "POLICE"),
    (1, "V04", "2024-01-02", "08:45", "South", "10", "TRUCK", "TRAFFIC"),
    (1, "V05", "2024-02-29", "12:00", "South", "20", "SEDAN", "TRAFFIC"),
    (1, "V06", "2024-03-10", "02:30", "East", "30", "TRUCK", "SANITATION"),
    (1, "V07", "2024-03-10", "25:61", "East", "20", "SUV", "POLICE"),
    (1, "V08", "2024-03-11", "12:30", "", "99", "SCOOTER", "TRAFFIC"),
    (1, "V09", "2023-02-29", "09:00", "North", "10", "SEDAN", "TRAFFIC"),
    (1, "", "2024-01-05", "09:00", "North", "10", "SEDAN", "TRAFFIC"),
    (2, "V06", "2024-03-10", "02:30", "South", "30", "TRUCK", "SANITATION"),
]

GOLDEN_FINES = [
    ("10", "EXPIRED METER", Decimal("35.00")),
    ("20", "NO STANDING", Decimal("65.00")),
    ("30", "BLOCKED HYDRANT", Decimal("115.50")),
    ("40", "BUS LANE", Decimal("65.00")),
]

GOLDEN_SIZES = [("SEDAN", "SMALL"), ("SUV", "MEDIUM"), ("TRUCK", "LARGE")]


def raw_rows(spark: SparkSession, lines: list[tuple]) -> DataFrame:
    """Raw-zone rows from (batch, id, date, time, area, code, type, agency, [extra columns])."""
    rows = []
    for line in lines:
        batch, *values = line
        extra = values[7] if len(values) > 7 else {}
        named = dict(zip(RAW_TEXT_COLUMNS[:7], values[:7]))
        named.update(extra)
        rows.append((batch, *[named.get(c) for c in RAW_TEXT_COLUMNS], named.get("corrupt_record")))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def golden_raw(spark: SparkSession) -> DataFrame:
    return raw_rows(spark, GOLDEN_LINES)


def golden_fines(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(GOLDEN_FINES, FINE_SCHEDULE_SCHEMA)


def golden_sizes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(GOLDEN_SIZES, VEHICLE_SIZES_SCHEMA)
