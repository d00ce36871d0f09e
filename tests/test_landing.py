"""Landing delivered CSV files in the raw zone."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from curbside.schema import RAW_TEXT_COLUMNS
from curbside.sources.raw_zone import (
    MissingFeedColumns,
    land_batches,
    land_delivery_csv,
    read_delivery_csv,
    read_feed,
    scan_raw,
    scan_raw_window,
)
from curbside.sources.tables import read_raw_batches, read_ticket_raw

HEADER = ",".join(RAW_TEXT_COLUMNS)


def line(*first, n=len(RAW_TEXT_COLUMNS)) -> str:
    values = list(first) + [""] * (n - len(first))
    return ",".join(values)


def write_csv(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_reads_text_as_delivered(spark, folder):
    # Made-up delivery: padded lower-case values, an empty field and a quoted empty string.
    path = write_csv(folder, "d1.csv", [HEADER, line("V1", "2024-01-01", "9:5", " north ", "07", '""')])
    row = read_delivery_csv(spark, path, 7).first()
    assert row["batch_id"] == 7
    assert (row["violation_id"], row["issue_time"], row["area"], row["violation_code"]) == ("V1", "9:5", " north ", "07")
    assert row["corrupt_record"] is None
    assert row["agency"] is None
    assert row["vehicle_type"] == ""


def test_quoted_text_stays_whole(spark, folder):
    # Made-up area with doubled quotes and a comma.
    path = write_csv(folder, "q.csv", [HEADER, line("V1", "2024-01-01", "10:00", '"A ""B"", C"', "07")])
    row = read_delivery_csv(spark, path, 1).first()
    assert (row["area"], row["violation_code"], row["corrupt_record"]) == ('A "B", C', "07", None)


def test_a_delivery_gets_few_files(spark, folder):
    import glob

    rows = read_delivery_csv(spark, write_csv(folder, "f.csv", [HEADER, line("V1"), line("V2"), line("V3")]), 1)
    land_batches(rows.repartition(16), f"{folder}/raw")
    assert len(glob.glob(f"{folder}/raw/batch_id=1/*.parquet")) == 1


def test_rows_that_lie_together_land_without_a_shuffle(spark, folder):
    import glob

    # Made-up lines in two tasks: each writes its own, so there are two files.
    rows = read_delivery_csv(spark, write_csv(folder, "t.csv", [HEADER, *[line(f"V{i}") for i in range(20)]]), 1)
    land_batches(rows.repartition(2), f"{folder}/raw", together=True)
    assert len(glob.glob(f"{folder}/raw/batch_id=1/*.parquet")) == 2
    assert scan_raw(spark, f"{folder}/raw").count() == 20


def test_line_breaks_within_quotes_land_unchanged(spark, folder):
    # Made-up street of two lines.
    street = "MAIN ST\nREAR"
    values = [f'"{street}"' if name == "street_name" else "1" for name in RAW_TEXT_COLUMNS]
    path = write_csv(folder, "m.csv", [HEADER, ",".join(values), line("V2")])
    land_delivery_csv(spark, path, 1, f"{folder}/raw")
    rows = {r["violation_id"]: r for r in scan_raw(spark, f"{folder}/raw").collect()}
    assert sorted(rows) == ["1", "V2"]
    assert (rows["1"]["street_name"], rows["1"]["corrupt_record"]) == (street, None)


def test_deliveries_may_order_their_columns_as_they_like(spark, folder):
    os.makedirs(f"{folder}/feed/batch_id=1")
    os.makedirs(f"{folder}/feed/batch_id=2")
    write_csv(f"{folder}/feed/batch_id=1", "a b.csv", ["No,Date,Code", "V1,2024-01-01,07"])
    write_csv(f"{folder}/feed/batch_id=2", "b.csv", ["Code,Extra,No,Date", "08,x,V2,2024-01-02", '09,"p\nq",V3,2024-01-03'])
    mapping = {"violation_id": "No", "issue_date": "Date", "violation_code": "Code"}
    rows = read_feed(spark, f"{folder}/feed", mapping).select("batch_id", "violation_id", "issue_date", "violation_code")
    assert sorted(map(tuple, rows.collect())) == [(1, "V1", "2024-01-01", "07"), (2, "V2", "2024-01-02", "08"), (2, "V3", "2024-01-03", "09")]
    with pytest.raises(MissingFeedColumns, match="Extra"):
        read_feed(spark, f"{folder}/feed", mapping | {"area": "Extra"})


@pytest.mark.parametrize("multi_line", [True, False])
def test_malformed_line_is_kept(spark, folder, multi_line):
    # Made-up malformed line: one field too many.
    bad = line("V2", "2024-01-02") + ",EXTRA"
    path = write_csv(folder, "d2.csv", [HEADER, line("V1", "2024-01-01"), bad])
    rows = {r["violation_id"]: r for r in read_delivery_csv(spark, path, 1, multi_line=multi_line).collect()}
    assert rows["V1"]["corrupt_record"] is None
    assert rows["V2"]["corrupt_record"] == bad


def test_header_must_match(spark, folder):
    names = list(RAW_TEXT_COLUMNS)
    names[3], names[4] = names[4], names[3]
    path = write_csv(folder, "d3.csv", [",".join(names), line("V1", "2024-01-01")])
    with pytest.raises(Exception, match="(?i)header|schema"):
        read_delivery_csv(spark, path, 1).collect()


def test_reload_replaces_only_that_batch(spark, folder):
    zone = os.path.join(folder, "zone")
    a = write_csv(folder, "a.csv", [HEADER, line("A1", "2024-01-01"), line("A2", "2024-01-01")])
    b = write_csv(folder, "b.csv", [HEADER, line("B1", "2024-01-02")])
    land_delivery_csv(spark, a, 1, zone)
    land_delivery_csv(spark, b, 2, zone)
    land_delivery_csv(spark, a, 1, zone)
    got = sorted((r["batch_id"], r["violation_id"]) for r in scan_raw(spark, zone).collect())
    assert got == [(1, "A1"), (1, "A2"), (2, "B1")]
    assert [r["violation_id"] for r in scan_raw(spark, zone, [2]).collect()] == ["B1"]


def test_landing_twice_or_out_of_order_equals_one_landing(spark, sf_small, folder):
    raw = read_ticket_raw(spark, sf_small)
    ids = sorted(r["batch_id"] for r in raw.select("batch_id").distinct().collect())
    once, twice = os.path.join(folder, "once"), os.path.join(folder, "twice")
    land_batches(raw, once)
    for b in reversed(ids):
        land_batches(raw.where(F.col("batch_id") == b), twice)
    land_batches(raw.where(F.col("batch_id") == ids[0]), twice)
    expected = rows_of(raw)
    assert rows_of(scan_raw(spark, once)) == expected
    assert rows_of(scan_raw(spark, twice)) == expected


def test_window_scan_keeps_rows_unchanged(spark, sf_small):
    raw, batches = read_ticket_raw(spark, sf_small), read_raw_batches(spark, sf_small)
    got = scan_raw_window(raw, batches, "2021-01-01", "2021-02-01")
    inside = [r["batch_id"] for r in batches.where("landed_at < '2021-02-01'").collect()]
    assert got.count() == raw.where(F.col("batch_id").isin(inside)).count()
    assert set(got.columns) == set(raw.columns) | {"landed_at"}
