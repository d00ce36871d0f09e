"""Reports on habits of vehicles, officers and agencies over time, with their reference SQL."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.cleaning import trim_spaces
from curbside.operators import estimates, sequences
from curbside.operators.hotspots import street_hotspots as find_hotspots
from curbside.operators.prepare import current_tickets, keep_preferred, valid_versions
from curbside.operators.profiles import tickets_with_block
from curbside.operators.vehicles import settle_vehicles
from curbside.plans.violations_sql import LOCATED_VERSIONS_SQL, PREFERENCE_SQL, over_violations
from curbside.sources.storage import new_run_folder
from curbside.sources.tables import read_ticket_raw, read_vehicle_sizes

# Whole weeks, Monday to Sunday, in which volumes are compared.
FIRST_WEEK = date(2021, 1, 4)
WEEKS = 208


def vehicle_next_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which violation follows which for the same vehicle."""
    return sequences.next_violations(current_tickets(read_ticket_raw(spark, data_dir)))


def build_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of all ticketed vehicles and read it back."""
    tickets = current_tickets(read_ticket_raw(spark, data_dir), last="vehicle_year")
    vehicles = settle_vehicles(tickets, read_vehicle_sizes(spark, data_dir))
    path = f"{new_run_folder(spark, 'vehicles')}/vehicles"
    vehicles.write.mode("overwrite").parquet(path)
    return spark.read.schema(vehicles.schema).parquet(path)


def officer_patrols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds of each officer: when they began and ended, tickets and precincts.

    The processed table has only the hour, so the time is taken from the raw row that a
    ticket was made from; among equal rows, the smallest text.
    """
    time = trim_spaces("issue_time").alias("time")
    tickets = keep_preferred(valid_versions(read_ticket_raw(spark, data_dir), time), F.col("time").asc_nulls_last())
    timed = tickets.where(F.col("issuer_id").isNotNull() & F.col("issue_hour").isNotNull())
    moment = F.to_timestamp_ntz(F.concat_ws(" ", "issue_date", "time"), F.lit("yyyy-MM-dd HH:mm"))
    return sequences.patrols(timed.withColumn("moment", moment))


def volume_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Since when each agency writes tickets at its present and earlier levels."""
    return estimates.level_shifts(current_tickets(read_ticket_raw(spark, data_dir), last="agency"), FIRST_WEEK, WEEKS)


def street_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of street whose share of tickets rose in 2024, against 2021 to 2024 as a whole."""
    tickets = tickets_with_block(read_ticket_raw(spark, data_dir)).where(
        F.col("issue_date").between(date(2021, 1, 1), date(2024, 12, 31))
        & F.col("block_from").isNotNull()
        & F.col("precinct").isNotNull()
        & F.col("street_name").isNotNull()
    )
    blocks = tickets.groupBy("precinct", "street_name", "block_from").agg(
        F.count(F.lit(1)).alias("m"), F.count_if(F.year("issue_date") == 2024).alias("n")
    )
    path = f"{new_run_folder(spark, 'blocks')}/blocks"
    blocks.write.parquet(path)
    return find_hotspots(spark.read.schema(blocks.schema).parquet(path))


NEXT_VIOLATION_SQL = over_violations(
    """,
pairs AS (
  SELECT violation_code, lead(violation_code) OVER (
    PARTITION BY plate_id, plate_state ORDER BY issue_date, issue_hour NULLS LAST, violation_id) AS next_code
  FROM v WHERE plate_id IS NOT NULL
),
counts AS (SELECT violation_code, next_code, count(*) AS n FROM pairs WHERE next_code IS NOT NULL GROUP BY ALL)
SELECT violation_code, next_code, n,
  n / sum(n) OVER (PARTITION BY violation_code) AS share,
  (n / sum(n) OVER (PARTITION BY violation_code)) / (sum(n) OVER (PARTITION BY next_code) / sum(n) OVER ()) AS lift
FROM counts
"""
)



def _prevailing_sql(column: str, known: str) -> str:
    return f"""
  SELECT plate_id, plate_state, {column} FROM v WHERE plate_id IS NOT NULL AND {known}
  GROUP BY plate_id, plate_state, {column}
  QUALIFY row_number() OVER (
    PARTITION BY plate_id, plate_state ORDER BY count(*) DESC, max(issue_date) DESC, {column}) = 1
"""


VEHICLES_SQL = over_violations(
    f""",
types AS ({_prevailing_sql("vehicle_type", "vehicle_type <> 'UNKNOWN'")}),
makes AS ({_prevailing_sql("vehicle_make", "vehicle_make IS NOT NULL")}),
years AS ({_prevailing_sql("vehicle_year", "vehicle_year <> '0'")}),
vehicles AS (
  SELECT plate_id, plate_state, count(DISTINCT vehicle_type) FILTER (WHERE vehicle_type <> 'UNKNOWN') AS n_types,
    count(*) AS n, min(issue_date) AS first_date, max(issue_date) AS last_date
  FROM v WHERE plate_id IS NOT NULL GROUP BY plate_id, plate_state
)
SELECT w.plate_id, w.plate_state, coalesce(t.vehicle_type, 'UNKNOWN') AS vehicle_type,
  coalesce(z.vehicle_size, 'UNKNOWN') AS vehicle_size, m.vehicle_make, y.vehicle_year,
  w.n_types, w.n, w.first_date, w.last_date
FROM vehicles w
LEFT JOIN types t ON t.plate_id = w.plate_id AND t.plate_state IS NOT DISTINCT FROM w.plate_state
LEFT JOIN makes m ON m.plate_id = w.plate_id AND m.plate_state IS NOT DISTINCT FROM w.plate_state
LEFT JOIN years y ON y.plate_id = w.plate_id AND y.plate_state IS NOT DISTINCT FROM w.plate_state
LEFT JOIN vehicle_sizes z ON z.vehicle_type = coalesce(t.vehicle_type, 'UNKNOWN')
"""
)

PATROLS_SQL = f"""
WITH tickets AS (
  SELECT * FROM ({LOCATED_VERSIONS_SQL})
  QUALIFY row_number() OVER (PARTITION BY violation_id ORDER BY {PREFERENCE_SQL}, issue_time ASC NULLS LAST) = 1
),
timed AS (
  SELECT agency, issuer_id, nullif(precinct, '0') AS precinct,
    strptime(issue_date || ' ' || issue_time, '%Y-%m-%d %H:%M') AS moment
  FROM tickets WHERE issuer_id IS NOT NULL AND issue_hour IS NOT NULL
),
gaps AS (
  SELECT *, coalesce(moment - lag(moment) OVER w > INTERVAL 60 MINUTE, true) AS begins
  FROM timed WINDOW w AS (PARTITION BY agency, issuer_id ORDER BY moment)
),
numbered AS (
  SELECT *, sum(CAST(begins AS INTEGER)) OVER (
    PARTITION BY agency, issuer_id ORDER BY moment, begins DESC ROWS UNBOUNDED PRECEDING) AS patrol
  FROM gaps
)
SELECT agency, issuer_id, min(moment) AS started, max(moment) AS ended, count(*) AS n,
  count(DISTINCT precinct) AS n_precincts
FROM numbered GROUP BY agency, issuer_id, patrol
"""
