"""Exploration reports: subtotals, slices, estimates and the dashboard headline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.operators import approx, explore
from curbside.plans.violations_sql import over_violations
from curbside.sources.tables import violations_from

# Slice of the processed table used by the ``slice_violations`` report.
SLICE_START = "2023-03-01"
SLICE_END = "2024-03-01"
SLICE_AGENCY = "TRAFFIC"
SLICE_AREAS = ("NORTH GATE", "DUNMORE")


def explore_cube_area_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and revenue over area and agency with every subtotal."""
    return explore.explore(violations_from(spark, data_dir), ["area", "agency"], mode="cube")


def explore_rollup_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and revenue by year, month and date with subtotals."""
    return explore.explore_rollup_calendar(violations_from(spark, data_dir))


def slice_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic tickets in two areas over one year, March to March."""
    return explore.slice_violations(
        violations_from(spark, data_dir), SLICE_START, SLICE_END, agency=SLICE_AGENCY, area=SLICE_AREAS
    )


def dashboard_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of headline figures for the dashboard."""
    return explore.dashboard_headline(violations_from(spark, data_dir))


def approx_distinct_plates_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct vehicles per area."""
    return approx.approx_distinct_plates(violations_from(spark, data_dir), "area")


def approx_daily_distinct_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct vehicles per date."""
    return approx.approx_distinct_plates(violations_from(spark, data_dir), "issue_date")


def approx_fine_percentiles_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile fine per area."""
    return approx.approx_fine_percentiles(violations_from(spark, data_dir), "area")


def approx_top_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streets carrying at least one percent of the tickets."""
    return approx.frequent_streets(violations_from(spark, data_dir), min_share=0.01)


CUBE_AREA_AGENCY_SQL = over_violations(
    """
SELECT area, agency, CAST(grouping(area, agency) AS INTEGER) AS grouping_id, count(*) AS n,
  CAST(coalesce(sum(fine_amount), 0) AS DECIMAL(22, 2)) AS revenue
FROM v GROUP BY CUBE (area, agency) HAVING count(*) > 0
"""
)

ROLLUP_CALENDAR_SQL = over_violations(
    """
SELECT CASE grouping(issue_year, issue_month, issue_date)
         WHEN 0 THEN 'date' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total' END AS level,
  issue_year, issue_month, issue_date, count(*) AS n,
  CAST(coalesce(sum(fine_amount), 0) AS DECIMAL(22, 2)) AS revenue
FROM v GROUP BY ROLLUP (issue_year, issue_month, issue_date) HAVING count(*) > 0
"""
)

SLICE_SQL = over_violations(
    """
SELECT * FROM v
WHERE issue_date >= DATE '2023-03-01' AND issue_date < DATE '2024-03-01'
  AND agency = 'TRAFFIC' AND area IN ('NORTH GATE', 'DUNMORE')
"""
)

DASHBOARD_HEADLINE_SQL = over_violations(
    """
SELECT
  (SELECT count(*) FROM v) AS n_tickets,
  (SELECT count(DISTINCT area) FROM v WHERE area <> 'UNKNOWN') AS n_areas,
  (SELECT CAST(coalesce(sum(fine_amount), 0) AS DECIMAL(22, 2)) FROM v) AS revenue,
  (SELECT min(issue_date) FROM v) AS first_date,
  (SELECT max(issue_date) FROM v) AS last_date,
  (SELECT area FROM v WHERE area <> 'UNKNOWN' GROUP BY area ORDER BY count(*) DESC, area LIMIT 1) AS top_area,
  (SELECT violation_code FROM v WHERE violation_code <> 'UNKNOWN' GROUP BY violation_code
     ORDER BY count(*) DESC, violation_code LIMIT 1) AS top_code,
  (SELECT issue_hour FROM v WHERE issue_hour IS NOT NULL GROUP BY issue_hour
     ORDER BY count(*) DESC, issue_hour LIMIT 1) AS peak_hour,
  (SELECT issue_weekday FROM v GROUP BY issue_weekday ORDER BY count(*) DESC, issue_weekday LIMIT 1) AS peak_weekday,
  (SELECT agency FROM v WHERE agency <> 'UNKNOWN' GROUP BY agency ORDER BY count(*) DESC, agency LIMIT 1) AS top_agency
"""
)

DISTINCT_PLATES_BY_AREA_SQL = over_violations(
    """
SELECT area, count(*) AS n, CAST(count(DISTINCT plate_id) AS DOUBLE) AS est_plates
FROM v WHERE plate_id IS NOT NULL GROUP BY area
"""
)

DAILY_DISTINCT_PLATES_SQL = over_violations(
    """
SELECT issue_date, count(*) AS n, CAST(count(DISTINCT plate_id) AS DOUBLE) AS est_plates
FROM v WHERE plate_id IS NOT NULL GROUP BY issue_date
"""
)

FREQUENT_STREETS_SQL = over_violations(
    """
SELECT street_name, count(*) AS est_n
FROM v WHERE street_name IS NOT NULL
GROUP BY street_name
HAVING count(*) >= 0.01 * (SELECT count(*) FROM v WHERE street_name IS NOT NULL)
"""
)
