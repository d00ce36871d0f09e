"""Fine revenue reports over the processed table, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.operators import revenue as rev
from curbside.plans.violations_sql import over_violations, revenue_sql
from curbside.sources.tables import load_inputs, violations_from


def revenue_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total assessed revenue, tickets and unpriced tickets."""
    return rev.revenue(violations_from(spark, data_dir))


def revenue_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessed revenue per area."""
    return rev.revenue(violations_from(spark, data_dir), by=("area",))


def revenue_by_agency_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessed revenue per agency and year."""
    return rev.revenue(violations_from(spark, data_dir), by=("agency", "issue_year"))


def revenue_by_vehicle_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessed revenue per vehicle size class."""
    return rev.revenue(violations_from(spark, data_dir), by=("vehicle_size",))


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with the running year-to-date total."""
    return rev.revenue_by_month(violations_from(spark, data_dir))


def by_fine_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket volume and revenue at each fine amount."""
    return rev.by_fine_level(violations_from(spark, data_dir))


def fine_frequency_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of a code's fine with its ticket count."""
    inputs = load_inputs(spark, data_dir)
    return rev.fine_frequency_corr(inputs.violations(), inputs.fine_schedule)


def revenue_pareto_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per code with rank and cumulative share."""
    return rev.revenue_pareto_by_code(violations_from(spark, data_dir))


def unpriced_codes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes ticketed without a fine, listed in the schedule or not."""
    inputs = load_inputs(spark, data_dir)
    return rev.unpriced_codes_report(inputs.violations(), inputs.fine_schedule)


REVENUE_TOTAL_SQL = revenue_sql()
REVENUE_BY_AREA_SQL = revenue_sql("area")
REVENUE_BY_AGENCY_YEAR_SQL = revenue_sql("agency", "issue_year")
REVENUE_BY_VEHICLE_SIZE_SQL = revenue_sql("vehicle_size")

REVENUE_BY_MONTH_SQL = over_violations(
    """
SELECT month_start, n, revenue,
  CAST(sum(revenue) OVER (PARTITION BY year(month_start) ORDER BY month_start
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22, 2)) AS ytd_revenue
FROM (
  SELECT month_start, count(*) AS n, CAST(coalesce(sum(fine_amount), 0) AS DECIMAL(22, 2)) AS revenue
  FROM v GROUP BY month_start)
"""
)

FINE_LEVEL_SQL = over_violations(
    """
SELECT fine_amount, count(DISTINCT violation_code) AS n_codes, count(*) AS n,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share,
  CAST(coalesce(sum(fine_amount), 0) AS DECIMAL(22, 2)) AS revenue
FROM v GROUP BY fine_amount
"""
)

FINE_FREQUENCY_CORRELATION_SQL = over_violations(
    """
, counts AS (SELECT violation_code, count(*) AS y FROM v GROUP BY violation_code),
codes AS (
  SELECT CAST(f.fine_amount AS DOUBLE) AS x, CAST(coalesce(c.y, 0) AS DOUBLE) AS y
  FROM fine_schedule f LEFT JOIN counts c USING (violation_code)
  WHERE f.fine_amount IS NOT NULL)
SELECT count(*) AS n_codes,
  CASE WHEN count(*) >= 2 AND stddev_pop(x) * stddev_pop(y) <> 0
       THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS r
FROM codes
"""
)

REVENUE_PARETO_BY_CODE_SQL = over_violations(
    """
, codes AS (
  SELECT violation_code, any_value(description) AS description, count(*) AS n,
    CAST(sum(fine_amount) AS DECIMAL(22, 2)) AS revenue
  FROM v WHERE fine_amount IS NOT NULL GROUP BY violation_code),
shares AS (
  SELECT *, CASE WHEN sum(revenue) OVER () <> 0
                 THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END AS revenue_share
  FROM codes)
SELECT violation_code, description, n, revenue, revenue_share,
  CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank,
  sum(revenue_share) OVER (ORDER BY revenue DESC, violation_code ASC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_share
FROM shares
"""
)

UNPRICED_CODES_SQL = over_violations(
    """
SELECT v.violation_code, bool_or(f.violation_code IS NOT NULL) AS listed, count(*) AS n,
  min(v.issue_date) AS first_date, max(v.issue_date) AS last_date
FROM v LEFT JOIN fine_schedule f ON f.violation_code = v.violation_code
WHERE v.fine_amount IS NULL
GROUP BY v.violation_code
"""
)
