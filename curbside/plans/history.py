"""Reports over time: the versions of each ticket, and the tickets to expect."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.forecast import forecast_daily
from curbside.operators.history import HISTORY_COLUMNS, ticket_history
from curbside.operators.prepare import current_tickets
from curbside.plans.violations_sql import PREFERENCE_SQL, VALID_VERSIONS_SQL
from curbside.schema import UNKNOWN, VERSION_COLUMNS
from curbside.sources.processed import write_by_year
from curbside.sources.storage import new_run_folder
from curbside.sources.tables import load_inputs, read_ticket_raw

# Dates that the area forecast learns from and those it covers.
LEARN_FROM = date(2021, 1, 1)
FORECAST_FIRST = date(2024, 10, 1)
FORECAST_LAST = date(2024, 12, 31)


def build_ticket_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each ticket, partitioned by issue year, and return the stored table."""
    inputs = load_inputs(spark, data_dir)
    history = ticket_history(inputs.ticket_raw, inputs.fine_schedule, inputs.vehicle_sizes)
    path = f"{new_run_folder(spark, 'history')}/ticket_history"
    write_by_year(history, path)
    return spark.read.schema(history.schema).parquet(path).select(*HISTORY_COLUMNS)


def forecast_daily_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected and actual tickets per area and date of the last quarter of 2024.

    Daily counts are stored first: they are few, and the forecast reads them several times.
    """
    tickets = current_tickets(read_ticket_raw(spark, data_dir)).where(F.col("area") != UNKNOWN)
    path = f"{new_run_folder(spark, 'daily-counts')}/by_area"
    tickets.groupBy("area", "issue_date").agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    return forecast_daily(spark.read.parquet(path), LEARN_FROM, FORECAST_FIRST, FORECAST_LAST)


_VALUES = ", ".join(c for c in VERSION_COLUMNS if c not in ("violation_id", "batch_id"))

TICKET_HISTORY_SQL = f"""
WITH versions AS ({VALID_VERSIONS_SQL}),
states AS (
  SELECT *, row({_VALUES}) AS state FROM versions
  QUALIFY row_number() OVER (PARTITION BY violation_id, batch_id ORDER BY {PREFERENCE_SQL}) = 1
),
opened AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY violation_id ORDER BY batch_id)
  QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w
)
SELECT o.violation_id, o.batch_id AS valid_from,
  lead(o.batch_id) OVER (PARTITION BY o.violation_id ORDER BY o.batch_id) AS valid_to,
  o.issue_date, o.issue_hour, o.area, o.violation_code, o.vehicle_type, o.agency, o.plate_id, o.plate_state,
  o.vehicle_make, o.vehicle_year, o.street_name, o.precinct, o.issuer_id,
  CAST(year(o.issue_date) AS INTEGER) AS issue_year,
  CAST(month(o.issue_date) AS INTEGER) AS issue_month,
  CAST(isodow(o.issue_date) AS INTEGER) AS issue_weekday,
  CAST(date_trunc('month', o.issue_date) AS DATE) AS month_start,
  coalesce(f.description, 'UNKNOWN') AS description,
  CAST(f.fine_amount AS DECIMAL(12, 2)) AS fine_amount,
  coalesce(s.vehicle_size, 'UNKNOWN') AS vehicle_size
FROM opened o
LEFT JOIN fine_schedule f ON f.violation_code = o.violation_code
LEFT JOIN vehicle_sizes s ON s.vehicle_type = o.vehicle_type
"""
