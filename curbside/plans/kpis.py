"""Ticket-volume KPIs over the processed table, one function per report.

Each function takes a Spark session and a data folder, builds the processed
ticket table from the folder's raw rows and returns the report as a lazy
DataFrame. The ``*_SQL`` constants state the same reports in SQL over the
input tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.operators import distributions as dist
from curbside.operators import profiles, temporal
from curbside.plans.violations_sql import (
    LOCATED_VERSIONS_SQL,
    PREFERENCE_SQL,
    distribution_sql,
    over_violations,
)
from curbside.sources.tables import load_inputs, read_registered_vehicles, violations_from

# --- distributions over one dimension --------------------------------------


def by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets and share of all tickets per enforcement area."""
    return dist.distribution(violations_from(spark, data_dir), "area")


def by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per hour of the day; tickets without a valid time form one null group."""
    return dist.distribution(violations_from(spark, data_dir), "issue_hour")


def by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per calendar date."""
    return dist.distribution(violations_from(spark, data_dir), "issue_date")


def by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per day of the week, Monday 1 to Sunday 7."""
    return dist.distribution(violations_from(spark, data_dir), "issue_weekday")


def by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per month of the year, all years pooled."""
    return dist.distribution(violations_from(spark, data_dir), "issue_month")


def by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per calendar year of issue."""
    return dist.distribution(violations_from(spark, data_dir), "issue_year")


def by_vehicle_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per vehicle size class."""
    return dist.distribution(violations_from(spark, data_dir), "vehicle_size")


def by_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per vehicle body type."""
    return dist.distribution(violations_from(spark, data_dir), "vehicle_type")


def by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per issuing agency."""
    return dist.distribution(violations_from(spark, data_dir), "agency")


def by_precinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per precinct."""
    return dist.distribution(violations_from(spark, data_dir), "precinct")


def by_plate_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per registration state of the vehicle."""
    return dist.distribution(violations_from(spark, data_dir), "plate_state")


def by_vehicle_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per vehicle make; tickets without a make form one null group."""
    return dist.distribution(violations_from(spark, data_dir), "vehicle_make")


def by_violation_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per violation code, with its description."""
    return profiles.by_violation_code(violations_from(spark, data_dir))


AREA_DISTRIBUTION_SQL = distribution_sql("area")
HOUR_DISTRIBUTION_SQL = distribution_sql("issue_hour")
DAY_DISTRIBUTION_SQL = distribution_sql("issue_date")
WEEKDAY_DISTRIBUTION_SQL = distribution_sql("issue_weekday")
MONTH_DISTRIBUTION_SQL = distribution_sql("issue_month")
YEAR_DISTRIBUTION_SQL = distribution_sql("issue_year")
VEHICLE_SIZE_DISTRIBUTION_SQL = distribution_sql("vehicle_size")
VEHICLE_TYPE_DISTRIBUTION_SQL = distribution_sql("vehicle_type")
AGENCY_DISTRIBUTION_SQL = distribution_sql("agency")
PRECINCT_DISTRIBUTION_SQL = distribution_sql("precinct")
PLATE_STATE_DISTRIBUTION_SQL = distribution_sql("plate_state")
VEHICLE_MAKE_DISTRIBUTION_SQL = distribution_sql("vehicle_make")
VIOLATION_CODE_DISTRIBUTION_SQL = over_violations(
    """
SELECT violation_code, any_value(description) AS description, count(*) AS n,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM v GROUP BY violation_code
"""
)

# --- top lists and rankings -------------------------------------------------


def top_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten areas with the most tickets."""
    return profiles.top_areas(violations_from(spark, data_dir), k=10)


def top_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most common violation codes, with description, count and share."""
    return profiles.top_violations(violations_from(spark, data_dir), k=10)


def area_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's rank, share and cumulative share of tickets."""
    return profiles.area_concentration(violations_from(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours ranked three or better by ticket count, ties kept."""
    return temporal.peak_periods(violations_from(spark, data_dir), "issue_hour", k=3)


def peak_hours_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest hours of each area, ties kept."""
    v = dist.without_unknown(violations_from(spark, data_dir), "area")
    return temporal.peak_periods(v, "issue_hour", within=("area",), k=3).select("area", "issue_hour", "n", "rank")


def peak_day_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest date of each month, ties kept."""
    return temporal.peak_periods(violations_from(spark, data_dir), "issue_date", within=("month_start",), k=1)


def peak_weekday_per_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday on which each agency issues most tickets, ties kept."""
    v = dist.without_unknown(violations_from(spark, data_dir), "agency")
    return temporal.peak_periods(v, "issue_weekday", within=("agency",), k=1)


def area_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's yearly rank and its move since the year before."""
    return temporal.area_rank_by_year(violations_from(spark, data_dir))


def top_streets_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five streets with most tickets in each area, ties kept."""
    return profiles.top_streets_per_area(violations_from(spark, data_dir), k=5)


def top_violations_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most common codes in each area, ties kept."""
    return profiles.top_violations_per_area(violations_from(spark, data_dir), k=3)


TOP_AREAS_SQL = over_violations(
    """
SELECT area, n, share FROM (
  SELECT area, count(*) AS n, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
  FROM v GROUP BY area)
WHERE area <> 'UNKNOWN' ORDER BY n DESC, area ASC LIMIT 10
"""
)

TOP_VIOLATIONS_SQL = over_violations(
    """
SELECT violation_code, description, n, share FROM (
  SELECT violation_code, any_value(description) AS description, count(*) AS n,
    CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
  FROM v GROUP BY violation_code)
WHERE violation_code <> 'UNKNOWN' ORDER BY n DESC, violation_code ASC LIMIT 10
"""
)

AREA_CONCENTRATION_SQL = over_violations(
    """
SELECT area, n, share,
  CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank,
  sum(share) OVER (ORDER BY n DESC, area ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_share
FROM (
  SELECT area, count(*) AS n, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
  FROM v GROUP BY area)
WHERE area <> 'UNKNOWN'
"""
)

PEAK_HOURS_SQL = over_violations(
    """
SELECT issue_hour, n, rank FROM (
  SELECT issue_hour, count(*) AS n, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM v WHERE issue_hour IS NOT NULL GROUP BY issue_hour)
WHERE rank <= 3
"""
)

PEAK_HOURS_PER_AREA_SQL = over_violations(
    """
SELECT area, issue_hour, n, rank FROM (
  SELECT area, issue_hour, count(*) AS n,
    CAST(rank() OVER (PARTITION BY area ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM v WHERE issue_hour IS NOT NULL AND area <> 'UNKNOWN' GROUP BY area, issue_hour)
WHERE rank <= 3
"""
)

PEAK_DAY_PER_MONTH_SQL = over_violations(
    """
SELECT month_start, issue_date, n, rank FROM (
  SELECT month_start, issue_date, count(*) AS n,
    CAST(rank() OVER (PARTITION BY month_start ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM v GROUP BY month_start, issue_date)
WHERE rank = 1
"""
)

PEAK_WEEKDAY_PER_AGENCY_SQL = over_violations(
    """
SELECT agency, issue_weekday, n, rank FROM (
  SELECT agency, issue_weekday, count(*) AS n,
    CAST(rank() OVER (PARTITION BY agency ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM v WHERE agency <> 'UNKNOWN' GROUP BY agency, issue_weekday)
WHERE rank = 1
"""
)

AREA_RANK_BY_YEAR_SQL = over_violations(
    """
, ranked AS (
  SELECT issue_year, area, count(*) AS n,
    CAST(rank() OVER (PARTITION BY issue_year ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM v WHERE area <> 'UNKNOWN' GROUP BY issue_year, area)
SELECT r.issue_year, r.area, r.n, r.rank, p.rank AS prev_rank, p.rank - r.rank AS rank_change
FROM ranked r LEFT JOIN ranked p ON p.area = r.area AND p.issue_year = r.issue_year - 1
"""
)

TOP_STREETS_PER_AREA_SQL = over_violations(
    """
SELECT area, street_name, n, rank FROM (
  SELECT area, street_name, count(*) AS n,
    CAST(rank() OVER (PARTITION BY area ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM v WHERE street_name IS NOT NULL AND area <> 'UNKNOWN' GROUP BY area, street_name)
WHERE rank <= 5
"""
)

TOP_VIOLATIONS_PER_AREA_SQL = over_violations(
    """
, shares AS (
  SELECT area, violation_code, count(*) AS n,
    CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY area) AS share
  FROM v WHERE area <> 'UNKNOWN' GROUP BY area, violation_code)
SELECT area, violation_code, n, share, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY area ORDER BY n DESC) AS INTEGER) AS rank
  FROM shares WHERE violation_code <> 'UNKNOWN')
WHERE rank <= 3
"""
)

# --- time patterns and trends -------------------------------------------------


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets on the full 7 x 24 grid of weekday and hour."""
    return temporal.weekday_hour_heatmap(violations_from(spark, data_dir))


def offence_location_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per precinct, street and block of house numbers: hotspots finer than areas."""
    return profiles.location_heatmap(load_inputs(spark, data_dir).ticket_raw)


def code_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each code's busiest hour and the share of its tickets written then."""
    return temporal.code_hour_profile(violations_from(spark, data_dir))


def code_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly count per code and its change on the previous calendar month."""
    return temporal.code_month_trend(violations_from(spark, data_dir))


def area_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of each area's ticket volume."""
    return temporal.area_year_over_year(violations_from(spark, data_dir))


def rolling_7day_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day moving ticket totals per area, gaps counted as zero."""
    return temporal.rolling_7day_by_area(violations_from(spark, data_dir))


def daily_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates whose ticket count is far from their weekday's normal."""
    return temporal.daily_anomaly_flags(violations_from(spark, data_dir))


def vehicle_type_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly count per vehicle type on the full month grid, with its change."""
    return temporal.vehicle_type_trend(violations_from(spark, data_dir))


WEEKDAY_HOUR_HEATMAP_SQL = over_violations(
    """
, grid AS (
  SELECT CAST(w AS INTEGER) AS issue_weekday, CAST(h AS INTEGER) AS issue_hour
  FROM range(1, 8) t(w), range(0, 24) u(h)),
counts AS (
  SELECT issue_weekday, issue_hour, count(*) AS n FROM v
  WHERE issue_hour IS NOT NULL GROUP BY issue_weekday, issue_hour)
SELECT g.issue_weekday, g.issue_hour, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
  CAST(coalesce(c.n, 0) AS DOUBLE) / nullif(sum(coalesce(c.n, 0)) OVER (), 0) AS share
FROM grid g LEFT JOIN counts c USING (issue_weekday, issue_hour)
"""
)

CODE_HOUR_PROFILE_SQL = over_violations(
    """
, counts AS (
  SELECT violation_code, issue_hour, count(*) AS n FROM v
  WHERE issue_hour IS NOT NULL AND violation_code <> 'UNKNOWN' GROUP BY violation_code, issue_hour),
ranked AS (
  SELECT *, sum(n) OVER (PARTITION BY violation_code) AS total,
    row_number() OVER (PARTITION BY violation_code ORDER BY n DESC, issue_hour ASC) AS rn
  FROM counts)
SELECT violation_code, CAST(total AS BIGINT) AS n, issue_hour AS peak_hour, n AS n_peak,
  CAST(n AS DOUBLE) / total AS peak_share
FROM ranked WHERE rn = 1
"""
)

CODE_MONTH_TREND_SQL = over_violations(
    """
, counts AS (SELECT violation_code, month_start, count(*) AS n FROM v GROUP BY violation_code, month_start)
SELECT c.violation_code, c.month_start, c.n, coalesce(p.n, 0) AS prev_n, c.n - coalesce(p.n, 0) AS change
FROM counts c LEFT JOIN counts p
  ON p.violation_code = c.violation_code AND p.month_start = CAST(c.month_start - INTERVAL 1 MONTH AS DATE)
"""
)

AREA_YEAR_OVER_YEAR_SQL = over_violations(
    """
, counts AS (SELECT area, issue_year, count(*) AS n FROM v GROUP BY area, issue_year)
SELECT c.area, c.issue_year, c.n, p.n AS prev_n, CAST(c.n - p.n AS DOUBLE) / p.n AS yoy
FROM counts c LEFT JOIN counts p ON p.area = c.area AND p.issue_year = c.issue_year - 1
"""
)

ROLLING_7DAY_BY_AREA_SQL = over_violations(
    """
, counts AS (SELECT area, issue_date, count(*) AS n FROM v WHERE area <> 'UNKNOWN' GROUP BY area, issue_date),
spans AS (SELECT area, min(issue_date) AS lo, max(issue_date) AS hi FROM counts GROUP BY area),
days AS (
  SELECT area, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS issue_date FROM spans),
daily AS (
  SELECT d.area, d.issue_date, CAST(coalesce(c.n, 0) AS BIGINT) AS n
  FROM days d LEFT JOIN counts c USING (area, issue_date))
SELECT area, issue_date, n,
  CAST(sum(n) OVER w AS BIGINT) AS n_7d, CAST(sum(n) OVER w AS DOUBLE) / 7 AS avg_7d
FROM daily
WINDOW w AS (PARTITION BY area ORDER BY issue_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""
)

DAILY_ANOMALY_FLAGS_SQL = over_violations(
    """
, counts AS (SELECT issue_date, issue_weekday, count(*) AS n FROM v GROUP BY issue_date, issue_weekday),
stats AS (
  SELECT *, avg(n) OVER (PARTITION BY issue_weekday) AS mean,
    stddev_pop(n) OVER (PARTITION BY issue_weekday) AS sd
  FROM counts)
SELECT issue_date, issue_weekday, n, mean, sd,
  CASE WHEN sd <> 0 THEN (n - mean) / sd END AS z,
  coalesce(abs(CASE WHEN sd <> 0 THEN (n - mean) / sd END) > 3, false) AS anomaly
FROM stats
"""
)

VEHICLE_TYPE_TREND_SQL = over_violations(
    """
, counts AS (SELECT vehicle_type, month_start, count(*) AS n FROM v GROUP BY vehicle_type, month_start),
months AS (
  SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE) AS month_start
  FROM counts),
types AS (SELECT DISTINCT vehicle_type FROM counts),
grid AS (
  SELECT t.vehicle_type, m.month_start, CAST(coalesce(c.n, 0) AS BIGINT) AS n
  FROM types t CROSS JOIN months m LEFT JOIN counts c
    ON c.vehicle_type = t.vehicle_type AND c.month_start = m.month_start)
SELECT vehicle_type, month_start, n,
  n - lag(n) OVER (PARTITION BY vehicle_type ORDER BY month_start) AS change
FROM grid
"""
)

# --- profiles of agencies, vehicles, plates and officers ---------------------


def agency_profile_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each agency's share of the tickets in each area."""
    return profiles.agency_profile(violations_from(spark, data_dir), "area")


def agency_profile_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each agency's share of the tickets for each violation code."""
    return profiles.agency_profile(violations_from(spark, data_dir), "violation_code")


def agency_profile_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each agency's share of the tickets in each month."""
    return profiles.agency_profile(violations_from(spark, data_dir), "month_start")


def vehicle_violation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift of each violation code per vehicle type."""
    return profiles.violation_mix(violations_from(spark, data_dir), "vehicle_type")


def agency_violation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift of each violation code per agency: which agency writes which violations."""
    return profiles.violation_mix(violations_from(spark, data_dir), "agency")


def out_of_state_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of tickets written to vehicles registered out of state."""
    return profiles.out_of_state_trend(violations_from(spark, data_dir))


def vehicle_size_violation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift of each violation code per vehicle size class."""
    return profiles.violation_mix(violations_from(spark, data_dir), "vehicle_size")


def unmapped_vehicle_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle types without a size class, to complete the size lookup."""
    return profiles.unmapped_vehicle_types(violations_from(spark, data_dir))


def vehicle_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets by vehicle age band within each size class."""
    return profiles.vehicle_age_profile(violations_from(spark, data_dir))


def plate_state_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-state tickets per area."""
    return profiles.plate_state_by_area(violations_from(spark, data_dir))


def top_fined_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles ranked 20 or better by assessed fines, ties kept."""
    return profiles.top_fined_plates(violations_from(spark, data_dir), k=20)


def repeat_offender_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles with five or more tickets, with days, codes, fines and span."""
    return profiles.repeat_offender_plates(violations_from(spark, data_dir), min_tickets=5)


def issuer_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active days and daily load of each issuing officer."""
    return profiles.issuer_daily_load(violations_from(spark, data_dir))


def _agency_profile_sql(by: str) -> str:
    return over_violations(
        f"""
SELECT {by}, agency, count(*) AS n,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY {by}) AS share
FROM v GROUP BY {by}, agency
"""
    )


AGENCY_SHARE_BY_AREA_SQL = _agency_profile_sql("area")
AGENCY_SHARE_BY_CODE_SQL = _agency_profile_sql("violation_code")
AGENCY_SHARE_BY_MONTH_SQL = _agency_profile_sql("month_start")


def _mix_sql(dim: str) -> str:
    return over_violations(
        f"""
SELECT {dim}, violation_code, n,
  CAST(n AS DOUBLE) * sum(n) OVER () /
    (CAST(sum(n) OVER (PARTITION BY {dim}) AS DOUBLE) * sum(n) OVER (PARTITION BY violation_code)) AS lift
FROM (SELECT {dim}, violation_code, count(*) AS n FROM v GROUP BY {dim}, violation_code)
"""
    )


VEHICLE_TYPE_LIFT_SQL = _mix_sql("vehicle_type")
VEHICLE_SIZE_LIFT_SQL = _mix_sql("vehicle_size")
AGENCY_LIFT_SQL = _mix_sql("agency")

OUT_OF_STATE_TREND_SQL = over_violations(
    """
SELECT month_start, n, n_known_state, n_out_of_state,
  CAST(n_out_of_state AS DOUBLE) / nullif(n_known_state, 0) AS out_of_state_share
FROM (
  SELECT month_start, count(*) AS n,
    count(*) FILTER (WHERE plate_state IS NOT NULL) AS n_known_state,
    count(*) FILTER (WHERE plate_state IS NOT NULL AND plate_state <> 'NY') AS n_out_of_state
  FROM v GROUP BY month_start)
"""
)

UNMAPPED_VEHICLE_TYPES_SQL = over_violations(
    """
SELECT vehicle_type, n, share, first_date, last_date FROM (
  SELECT vehicle_type, vehicle_size, count(*) AS n,
    CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share,
    min(issue_date) AS first_date, max(issue_date) AS last_date
  FROM v GROUP BY vehicle_type, vehicle_size)
WHERE vehicle_size = 'UNKNOWN'
"""
)

VEHICLE_AGE_PROFILE_SQL = over_violations(
    """
, banded AS (
  SELECT vehicle_size,
    CASE
      WHEN NOT regexp_full_match(coalesce(vehicle_year, ''), '[0-9]{4}') THEN 'UNKNOWN'
      WHEN CAST(vehicle_year AS INTEGER) < 1900 OR CAST(vehicle_year AS INTEGER) > issue_year + 1 THEN 'UNKNOWN'
      WHEN issue_year - CAST(vehicle_year AS INTEGER) <= 1 THEN 'NEW'
      WHEN issue_year - CAST(vehicle_year AS INTEGER) <= 5 THEN '2-5'
      WHEN issue_year - CAST(vehicle_year AS INTEGER) <= 10 THEN '6-10'
      WHEN issue_year - CAST(vehicle_year AS INTEGER) <= 20 THEN '11-20'
      ELSE '21+' END AS age_band
  FROM v)
SELECT vehicle_size, age_band, count(*) AS n,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY vehicle_size) AS share
FROM banded GROUP BY vehicle_size, age_band
"""
)

PLATE_STATE_BY_AREA_SQL = over_violations(
    """
SELECT area, n, n_unknown_state, n_out_of_state,
  CAST(n_out_of_state AS DOUBLE) / nullif(n - n_unknown_state, 0) AS out_of_state_share
FROM (
  SELECT area, count(*) AS n,
    count(*) FILTER (WHERE plate_state IS NULL) AS n_unknown_state,
    count(*) FILTER (WHERE plate_state IS NOT NULL AND plate_state <> 'NY') AS n_out_of_state
  FROM v GROUP BY area)
"""
)

TOP_FINED_PLATES_SQL = over_violations(
    """
SELECT plate_id, plate_state, n, revenue, rank FROM (
  SELECT plate_id, plate_state, count(*) AS n,
    CAST(coalesce(sum(fine_amount), 0) AS DECIMAL(22, 2)) AS revenue,
    CAST(rank() OVER (ORDER BY coalesce(sum(fine_amount), 0) DESC) AS INTEGER) AS rank
  FROM v WHERE plate_id IS NOT NULL GROUP BY plate_id, plate_state)
WHERE rank <= 20
"""
)

REPEAT_OFFENDER_PLATES_SQL = over_violations(
    """
SELECT plate_id, plate_state, count(*) AS n, count(DISTINCT issue_date) AS n_days,
  count(DISTINCT violation_code) AS n_codes,
  CAST(coalesce(sum(fine_amount), 0) AS DECIMAL(22, 2)) AS revenue,
  min(issue_date) AS first_date, max(issue_date) AS last_date
FROM v WHERE plate_id IS NOT NULL
GROUP BY plate_id, plate_state HAVING count(*) >= 5
"""
)

ISSUER_DAILY_LOAD_SQL = over_violations(
    """
SELECT agency, issuer_id, CAST(sum(n) AS BIGINT) AS n, count(*) AS n_days,
  CAST(sum(n) AS DOUBLE) / count(*) AS avg_per_day, max(n) AS max_per_day
FROM (SELECT agency, issuer_id, issue_date, count(*) AS n FROM v
      WHERE issuer_id IS NOT NULL GROUP BY agency, issuer_id, issue_date)
GROUP BY agency, issuer_id
"""
)


# --- peaks of every grain, and rates per registered vehicle ------------------


def peak_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest hour, date, weekday, month and year over all tickets, ties kept."""
    return temporal.peaks_by_grain(violations_from(spark, data_dir))


def violation_rate_by_vehicle_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per 1,000 registered vehicles by area, year and vehicle size class."""
    inputs = load_inputs(spark, data_dir)
    registered = read_registered_vehicles(spark, data_dir)
    return profiles.rate_per_vehicle(inputs.violations(), registered, inputs.vehicle_sizes)


PEAK_PERIODS_SQL = over_violations(
    """
SELECT grain, period, n, n / total AS share FROM (
  SELECT grain, period, count(*) AS n, max(count(*)) OVER (PARTITION BY grain) AS most,
    sum(count(*)) OVER (PARTITION BY grain) AS total
  FROM (
    SELECT 'hour' AS grain, CAST(issue_hour AS VARCHAR) AS period FROM v
    UNION ALL SELECT 'date', CAST(issue_date AS VARCHAR) FROM v
    UNION ALL SELECT 'weekday', CAST(issue_weekday AS VARCHAR) FROM v
    UNION ALL SELECT 'month', CAST(issue_month AS VARCHAR) FROM v
    UNION ALL SELECT 'year', CAST(issue_year AS VARCHAR) FROM v)
  WHERE period IS NOT NULL GROUP BY grain, period)
WHERE n = most
"""
)

VIOLATION_RATE_SQL = over_violations(
    """
SELECT area, year, vehicle_size, coalesce(n, 0) AS n, n_vehicles,
  CASE WHEN n_vehicles > 0 THEN 1000.0::DOUBLE * coalesce(n, 0) / n_vehicles END AS rate
FROM (
  SELECT area, issue_year AS year, vehicle_size, count(*) AS n FROM v GROUP BY ALL)
FULL JOIN (
  SELECT r.area, count_year AS year, coalesce(s.vehicle_size, 'UNKNOWN') AS vehicle_size,
    CAST(sum(n_vehicles) AS BIGINT) AS n_vehicles
  FROM registered_vehicles r LEFT JOIN vehicle_sizes s USING (vehicle_type) GROUP BY ALL)
USING (area, year, vehicle_size)
"""
)

LOCATION_HEATMAP_SQL = f"""
WITH tickets AS (
  SELECT *, CAST(nullif(regexp_extract(house, '^([0-9]{{1,9}})(-[0-9]+)?$', 1), '') AS INTEGER) AS house_no
  FROM ({LOCATED_VERSIONS_SQL})
  QUALIFY row_number() OVER (PARTITION BY violation_id ORDER BY {PREFERENCE_SQL}, house ASC NULLS LAST) = 1
)
SELECT precinct, street_name, house_no // 100 * 100 AS block_from, house_no // 100 * 100 + 99 AS block_to,
  count(*) AS n, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM tickets GROUP BY ALL
"""
