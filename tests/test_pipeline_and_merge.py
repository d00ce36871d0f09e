"""The processing run, its stored outputs, and incremental merges with restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from curbside.plans.pipeline import run_pipeline
from curbside.sources.extracts import read_extract
from curbside.sources.sql import query_sql
from curbside.sources.tables import load_inputs
from golden import golden_fines, golden_sizes, raw_rows


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_sql_over_stored_table(spark, sf_small, folder):
    inputs = load_inputs(spark, sf_small)
    run_pipeline(spark, inputs.ticket_raw, inputs.fine_schedule, inputs.vehicle_sizes, folder, with_extracts=False)
    got = query_sql(
        spark, f"{folder}/violations", "SELECT count(*) AS n FROM violations WHERE issue_year = :y", {"y": 2022}
    ).first()["n"]
    assert got == inputs.violations().where(F.col("issue_year") == 2022).count()


def test_slice_prunes_year_partitions(spark, sf_small, folder):
    from curbside.plans.pipeline import slice_stored

    inputs = load_inputs(spark, sf_small)
    run_pipeline(spark, inputs.ticket_raw, inputs.fine_schedule, inputs.vehicle_sizes, folder, with_extracts=False)
    sliced = slice_stored(spark, f"{folder}/violations", start="2023-03-01", end="2024-03-01", agency="traffic ")
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(issue_year" in plan
    expected = inputs.violations().where(
        (F.col("issue_date") >= "2023-03-01") & (F.col("issue_date") < "2024-03-01") & (F.col("agency") == "TRAFFIC")
    )
    assert rows_of(sliced) == rows_of(expected)


def test_failed_run_leaves_the_previous_quarantine(spark, folder):
    raw = raw_rows(spark, [
        (1, "T1", "2022-05-01", "10:00", "A", "10", "SEDAN", "TRAFFIC"),
        (1, "T2", "not a date", "10:00", "A", "10", "SEDAN", "TRAFFIC"),
    ])
    fines, sizes = golden_fines(spark), golden_sizes(spark)
    run_pipeline(spark, raw, fines, sizes, folder, with_extracts=False)
    with pytest.raises(Exception):
        run_pipeline(spark, raw.limit(1), fines.union(fines), sizes, folder, with_extracts=False)
    assert spark.read.parquet(f"{folder}/quarantine").count() == 1


def test_extract_text_survives_a_standard_csv_reader(spark, folder):
    import csv
    import glob

    from curbside.sources.extracts import write_extract

    # Made-up text with everything that CSV writers get wrong.
    texts = ['say "hi", twice', "\ttabs \t", "back\\slash", "two\nlines", "", None, " x "]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    write_extract(df, f"{folder}/x", single_file=True)
    back = {int(r["i"]): r["t"] for r in read_extract(spark, f"{folder}/x").collect()}
    assert back == dict(enumerate(texts))
    (path,) = glob.glob(f"{folder}/x/*.csv")
    with open(path, newline="", encoding="utf-8") as file:
        assert {int(i): t for i, t in list(csv.reader(file))[1:]} == {i: t or "" for i, t in enumerate(texts)}
