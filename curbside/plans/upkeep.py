"""Keeping the dashboard's totals current as deliveries land, with a log of what each one changed.

Under a root folder, each step adds a folder of its own, ``run=...``, for the new deliveries:

- ``versions``: each delivery's version of its tickets, reduced to what the totals need;
- ``changes``: what each delivery added to and took from each total;
- ``totals``: the current totals, the sum of all changes, as small as a dashboard;
- ``applied``: the deliveries that are in and the run that brought them, noted last.

A correction takes its ticket's earlier version out of the totals and puts the new one
in. Only runs noted in ``applied`` are read, so a run may stop anywhere and be started again.
The number of files grows with that of runs, not of deliveries.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.operators.prepare import columns_up_to, enrich, preference, valid_versions
from curbside.plans.violations_sql import PREFERENCE_SQL, VALID_VERSIONS_SQL
from curbside.schema import REVENUE_TYPE, VIOLATIONS_SCHEMA
from curbside.sources.raw_zone import land_batches, scan_raw
from curbside.sources.storage import new_run_folder
from curbside.sources.tables import load_inputs

#: Totals on the dashboard and the column of the processed table that each is by.
KPIS = {
    "by_area": "area",
    "by_hour": "issue_hour",
    "by_day": "issue_date",
    "by_weekday": "issue_weekday",
    "by_month": "issue_month",
    "by_year": "issue_year",
    "by_vehicle_size": "vehicle_size",
    "by_vehicle_type": "vehicle_type",
    "by_agency": "agency",
    "by_violation_code": "violation_code",
}
_VERSION = ["violation_id", *KPIS.values(), "fine_amount", "batch_id"]
#: ``until`` is the next delivery of the same run that has the ticket.
_VERSION_SCHEMA = T.StructType([VIOLATIONS_SCHEMA[c] for c in _VERSION]).add("until", T.LongType())
_VALUE = T.StructType().add("kpi", T.StringType()).add("value", T.StringType())
_CHANGE_SCHEMA = T.StructType([*_VALUE]).add("n_change", T.LongType()).add("revenue_change", REVENUE_TYPE).add("batch_id", T.LongType())
_TOTAL_SCHEMA = T.StructType([*_VALUE]).add("n", T.LongType()).add("revenue", REVENUE_TYPE)
_APPLIED_SCHEMA = T.StructType().add("batch_id", T.LongType()).add("run", T.StringType())


class LateDelivery(ValueError):
    """A delivery is older than one that the totals already hold."""


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _of_runs(spark: SparkSession, path: str, schema: T.StructType, runs: list[str]) -> DataFrame:
    """What the given runs stored under ``path``."""
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/run={run}" for run in runs])


def _applied_runs(applied: DataFrame) -> list[str]:
    return sorted(r["run"] for r in applied.select("run").distinct().collect())


def change_log(spark: SparkSession, root: str) -> DataFrame:
    """What each delivery changed: one row per delivery, total and value."""
    runs = _applied_runs(_read(spark, f"{root}/applied", _APPLIED_SCHEMA))
    return _of_runs(spark, f"{root}/changes", _CHANGE_SCHEMA, runs).select("batch_id", "kpi", "value", "n_change", "revenue_change")


def current_totals(spark: SparkSession, root: str) -> DataFrame:
    """The totals as of the last delivery."""
    return _read(spark, f"{root}/totals", _TOTAL_SCHEMA)


def delivery_versions(raw: DataFrame, fine_schedule: DataFrame, vehicle_sizes: DataFrame) -> DataFrame:
    """Each delivery's preferred version of each of its tickets, and the delivery ``until`` which it held."""
    # The totals need no column after the agency, so later ones can't change them.
    columns = columns_up_to("agency")
    order = Window.partitionBy("violation_id", "batch_id").orderBy(*preference(columns)[1:])
    best = valid_versions(raw).select(*columns).withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1)
    deliveries = Window.partitionBy("violation_id").orderBy("batch_id")
    held = best.withColumn("until", F.lead("batch_id").over(deliveries))
    return enrich(held, fine_schedule, vehicle_sizes, (*_VERSION, "until"))


def kpi_changes(versions: DataFrame, earlier: DataFrame) -> DataFrame:
    """What ``versions`` change in the totals, delivery by delivery; ``earlier`` has those of deliveries before.

    A version counts from its delivery on, and no longer from the next one that has its ticket.
    """
    values = [*KPIS.values(), "fine_amount"]
    again = versions.groupBy("violation_id").agg(F.min("batch_id").alias("next"))
    latest = Window.partitionBy("violation_id").orderBy(F.col("batch_id").desc())
    known = earlier.join(again, "violation_id").withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") == 1)
    replaced = versions.select(F.col("until").alias("batch_id"), *values).where("batch_id IS NOT NULL")
    replaced = replaced.unionByName(known.select(F.col("next").alias("batch_id"), *values))

    # Corrections are few next to all versions, which are therefore summed up column by column, without copying them.
    added = [_sums(versions, F.lit(kpi), F.col(c).cast("string"), c) for kpi, c in KPIS.items()]
    by_kpi = F.array(*[F.struct(F.lit(kpi).alias("kpi"), F.col(c).cast("string").alias("value")) for kpi, c in KPIS.items()])
    copied = replaced.select("batch_id", "fine_amount", F.explode(by_kpi).alias("total")).select("batch_id", "fine_amount", "total.*")
    taken = _sums(copied, F.col("kpi"), F.col("value"), "kpi", "value")
    taken = taken.withColumns({"n": -F.col("n"), "revenue": -F.col("revenue")})
    return (
        reduce(DataFrame.unionByName, added, taken)
        .groupBy("batch_id", "kpi", "value")
        .agg(F.sum("n").alias("n_change"), F.sum("revenue").cast(REVENUE_TYPE).alias("revenue_change"))
        .where("n_change != 0 OR revenue_change != 0")
    )


def _sums(rows: DataFrame, kpi: Column, value: Column, *by: str) -> DataFrame:
    """Tickets and fines per delivery and the columns ``by``, which give the total's ``kpi`` and ``value``."""
    revenue = F.coalesce(F.sum("fine_amount"), F.lit(0)).cast(REVENUE_TYPE)
    sums = rows.groupBy("batch_id", *by).agg(F.count(F.lit(1)).alias("n"), revenue.alias("revenue"))
    return sums.select("batch_id", kpi.alias("kpi"), value.alias("value"), "n", "revenue")


def apply_deliveries(
    spark: SparkSession, root: str, raw: DataFrame, fine_schedule: DataFrame, vehicle_sizes: DataFrame
) -> list[int]:
    """Bring the totals up to date with the deliveries of ``raw`` that aren't in yet; returns these.

    Deliveries count in the order of their numbers. Several at once leave the same log as one after the other.
    """
    applied = _read(spark, f"{root}/applied", _APPLIED_SCHEMA)
    due = sorted(r["batch_id"] for r in raw.select("batch_id").distinct().join(applied, "batch_id", "left_anti").collect())
    if not due:
        return []
    last = applied.agg(F.max("batch_id")).first()[0]
    if last is not None and due[0] < last:
        raise LateDelivery(f"delivery {due[0]} comes after {last}")
    before, run = _applied_runs(applied), uuid.uuid4().hex
    # Every delivery that is in has a lower number than those due.
    rows = raw.where(F.col("batch_id") >= due[0])
    log, changes = f"{root}/versions", f"{root}/changes"
    # Rows of one delivery lie together, so that they are summed up before they are sent.
    together = delivery_versions(rows, fine_schedule, vehicle_sizes).hint("rebalance", "batch_id")
    together.write.parquet(f"{log}/run={run}")
    fresh, earlier = (_of_runs(spark, log, _VERSION_SCHEMA, runs) for runs in ([run], before))
    kpi_changes(fresh, earlier).write.parquet(f"{changes}/run={run}")
    logged = _of_runs(spark, changes, _CHANGE_SCHEMA, [*before, run])
    sums = logged.groupBy("kpi", "value").agg(F.sum("n_change").alias("n"), F.sum("revenue_change").cast(REVENUE_TYPE).alias("revenue"))
    sums.where("n != 0").coalesce(1).write.mode("overwrite").parquet(f"{root}/totals")
    spark.createDataFrame([(b, run) for b in due], _APPLIED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/applied")
    return due


def kpi_upkeep(spark: SparkSession, data_dir: str, single: int = 2) -> DataFrame:
    """Catch up with the folder's deliveries, apply the last ``single`` ones one by one, and return the log."""
    inputs = load_inputs(spark, data_dir)
    root, zone = new_run_folder(spark, "kpi-totals"), new_run_folder(spark, "raw-zone")
    land_batches(inputs.ticket_raw, zone)
    landed, number = scan_raw(spark, zone), F.col("batch_id")
    latest = [r["batch_id"] for r in landed.select("batch_id").distinct().orderBy(number.desc()).limit(single).collect()]
    for due in [number < min(latest), *(number == b for b in sorted(latest))] if latest else []:
        apply_deliveries(spark, root, landed.where(due), inputs.fine_schedule, inputs.vehicle_sizes)
    return change_log(spark, root)


_BY_KPI = " UNION ALL ".join(
    f"SELECT batch_id, '{kpi}' AS kpi, CAST({column} AS VARCHAR) AS value, n, revenue FROM signed" for kpi, column in KPIS.items()
)

KPI_CHANGES_SQL = f"""
WITH versions AS ({VALID_VERSIONS_SQL}),
states AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY violation_id, batch_id ORDER BY {PREFERENCE_SQL}) = 1
),
held AS (
  SELECT s.batch_id, lead(s.batch_id) OVER (PARTITION BY violation_id ORDER BY s.batch_id) AS until,
    area, issue_hour, issue_date, isodow(issue_date) AS issue_weekday, month(issue_date) AS issue_month,
    year(issue_date) AS issue_year, coalesce(z.vehicle_size, 'UNKNOWN') AS vehicle_size, s.vehicle_type, agency,
    s.violation_code, coalesce(f.fine_amount, 0) AS fine
  FROM states s
  LEFT JOIN fine_schedule f ON f.violation_code = s.violation_code
  LEFT JOIN vehicle_sizes z ON z.vehicle_type = s.vehicle_type
),
signed AS (
  SELECT * EXCLUDE (until), 1 AS n, fine AS revenue FROM held
  UNION ALL SELECT * EXCLUDE (until) REPLACE (until AS batch_id), -1 AS n, -fine AS revenue FROM held WHERE until IS NOT NULL
)
SELECT batch_id, kpi, value, CAST(sum(n) AS BIGINT) AS n_change, CAST(sum(revenue) AS DECIMAL(22, 2)) AS revenue_change
FROM ({_BY_KPI})
GROUP BY batch_id, kpi, value HAVING sum(n) <> 0 OR sum(revenue) <> 0
"""
