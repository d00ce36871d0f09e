"""Reference SQL of the processed ticket table, for checking the Spark plans.

The statement reads the tables ``ticket_raw``, ``fine_schedule`` and
``vehicle_sizes`` and states the same rules as ``build_violations`` in plain
SQL (DuckDB dialect). Queries over the processed table wrap their own SQL with
``over_violations`` so that it reads the table as ``v``.
"""

from __future__ import annotations


def _clean(c: str) -> str:
    return f"nullif(upper(trim({c})), '')"


def _label(c: str) -> str:
    return f"coalesce({_clean(c)}, 'UNKNOWN')"


# Ticket versions that pass validation, cleaned, with the trimmed house number and time.
LOCATED_VERSIONS_SQL = f"""
SELECT
  {_clean('violation_id')} AS violation_id,
  CAST(batch_id AS BIGINT) AS batch_id,
  CAST(try_strptime(trim(issue_date), '%Y-%m-%d') AS DATE) AS issue_date,
  CASE WHEN regexp_full_match(trim(issue_time), '([01][0-9]|2[0-3]):[0-5][0-9]')
       THEN CAST(substr(trim(issue_time), 1, 2) AS INTEGER) END AS issue_hour,
  {_label('area')} AS area,
  {_label('violation_code')} AS violation_code,
  {_label('vehicle_type')} AS vehicle_type,
  {_label('agency')} AS agency,
  {_clean('plate_id')} AS plate_id,
  {_clean('plate_state')} AS plate_state,
  {_clean('vehicle_make')} AS vehicle_make,
  {_clean('vehicle_year')} AS vehicle_year,
  {_clean('street_name')} AS street_name,
  {_clean('precinct')} AS precinct,
  {_clean('issuer_id')} AS issuer_id,
  nullif(trim(house_number), '') AS house,
  trim(issue_time) AS issue_time
FROM ticket_raw
WHERE corrupt_record IS NULL
  AND {_clean('violation_id')} IS NOT NULL
  AND regexp_full_match(trim(issue_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND try_strptime(trim(issue_date), '%Y-%m-%d') IS NOT NULL
"""

# The same without these two, which the processed table leaves out.
VALID_VERSIONS_SQL = f"SELECT * EXCLUDE (house, issue_time) FROM ({LOCATED_VERSIONS_SQL})"

# Order in which versions of one ticket are preferred.
PREFERENCE_SQL = """
batch_id DESC, issue_date ASC NULLS LAST, issue_hour ASC NULLS LAST, area ASC NULLS LAST,
violation_code ASC NULLS LAST, vehicle_type ASC NULLS LAST, agency ASC NULLS LAST,
plate_id ASC NULLS LAST, plate_state ASC NULLS LAST, vehicle_make ASC NULLS LAST,
vehicle_year ASC NULLS LAST, street_name ASC NULLS LAST, precinct ASC NULLS LAST,
issuer_id ASC NULLS LAST
"""

# The processed ticket table.
VIOLATIONS_SQL = f"""
WITH versions AS ({VALID_VERSIONS_SQL}),
kept AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY violation_id ORDER BY {PREFERENCE_SQL}) = 1
)
SELECT
  k.violation_id, k.batch_id, k.issue_date, k.issue_hour, k.area, k.violation_code,
  k.vehicle_type, k.agency, k.plate_id, k.plate_state, k.vehicle_make, k.vehicle_year,
  k.street_name, k.precinct, k.issuer_id,
  CAST(year(k.issue_date) AS INTEGER) AS issue_year,
  CAST(month(k.issue_date) AS INTEGER) AS issue_month,
  CAST(isodow(k.issue_date) AS INTEGER) AS issue_weekday,
  CAST(date_trunc('month', k.issue_date) AS DATE) AS month_start,
  coalesce(f.description, 'UNKNOWN') AS description,
  CAST(f.fine_amount AS DECIMAL(12, 2)) AS fine_amount,
  coalesce(s.vehicle_size, 'UNKNOWN') AS vehicle_size
FROM kept k
LEFT JOIN fine_schedule f ON f.violation_code = k.violation_code
LEFT JOIN vehicle_sizes s ON s.vehicle_type = k.vehicle_type
"""


def over_violations(body: str) -> str:
    """Prefix ``body`` with the processed table as the common table ``v``."""
    return f"WITH v AS ({VIOLATIONS_SQL})\n{body}"


def distribution_sql(key: str) -> str:
    """Count and share of every value of ``key`` in the processed table."""
    return over_violations(
        f"""
SELECT {key}, count(*) AS n, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM v GROUP BY {key}
"""
    )


def revenue_sql(*keys: str) -> str:
    """Tickets, unpriced tickets, revenue and average fine per ``keys``."""
    cols = ", ".join(keys)
    select = f"{cols}, " if keys else ""
    group = f"GROUP BY {cols}" if keys else ""
    return over_violations(
        f"""
SELECT {select}count(*) AS n,
  count(*) FILTER (WHERE fine_amount IS NULL) AS n_unpriced,
  CAST(coalesce(sum(fine_amount), 0) AS DECIMAL(22, 2)) AS revenue,
  CAST(sum(fine_amount) AS DOUBLE) / nullif(count(fine_amount), 0) AS avg_fine
FROM v {group}
"""
    )
