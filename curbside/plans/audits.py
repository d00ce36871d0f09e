"""Processing and feed audits over the raw rows, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.operators import audit, prepare
from curbside.plans.violations_sql import VALID_VERSIONS_SQL, VIOLATIONS_SQL, over_violations
from curbside.sources.tables import read_raw_batches, read_ticket_raw


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that processing rejects, with the first reason."""
    return prepare.quarantine(read_ticket_raw(spark, data_dir))


def superseded_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket versions dropped by deduplication: repeats and corrections."""
    return prepare.superseded_versions(read_ticket_raw(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows in, rejected by reason, duplicates and tickets out."""
    return prepare.reconcile(read_ticket_raw(spark, data_dir))


def batch_manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery checked against its manifest."""
    return audit.batch_manifest_check(read_raw_batches(spark, data_dir), read_ticket_raw(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after issue tickets first land, in bands."""
    return audit.late_arrival_profile(read_ticket_raw(spark, data_dir), read_raw_batches(spark, data_dir))


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected tickets: versions, changed fields, year moves."""
    return audit.correction_audit(read_ticket_raw(spark, data_dir))


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed quality per delivery and raw column."""
    return audit.column_quality_profile(read_ticket_raw(spark, data_dir))


_REASON_SQL = """
CASE
  WHEN corrupt_record IS NOT NULL THEN 'malformed'
  WHEN nullif(trim(violation_id), '') IS NULL THEN 'missing_id'
  WHEN NOT coalesce(regexp_full_match(trim(issue_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
       OR try_strptime(trim(issue_date), '%Y-%m-%d') IS NULL THEN 'bad_date'
END
"""

QUARANTINE_SQL = f"""
SELECT batch_id, violation_id, issue_date, corrupt_record, reject_reason FROM (
  SELECT *, {_REASON_SQL} AS reject_reason FROM ticket_raw)
WHERE reject_reason IS NOT NULL
"""

_RANKED_VERSIONS_SQL = f"""
WITH versions AS ({VALID_VERSIONS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY violation_id ORDER BY {{order}}) AS rn
  FROM versions)
"""

SUPERSEDED_SQL = (
    _RANKED_VERSIONS_SQL.replace(
        "{order}",
        "batch_id DESC, issue_date ASC NULLS LAST, issue_hour ASC NULLS LAST, area ASC NULLS LAST, "
        "violation_code ASC NULLS LAST, vehicle_type ASC NULLS LAST, agency ASC NULLS LAST, "
        "plate_id ASC NULLS LAST, plate_state ASC NULLS LAST, vehicle_make ASC NULLS LAST, "
        "vehicle_year ASC NULLS LAST, street_name ASC NULLS LAST, precinct ASC NULLS LAST, "
        "issuer_id ASC NULLS LAST",
    )
    + """
SELECT d.violation_id, d.batch_id, k.batch_id AS kept_batch_id,
  CASE WHEN d.issue_date IS NOT DISTINCT FROM k.issue_date AND d.issue_hour IS NOT DISTINCT FROM k.issue_hour
        AND d.area IS NOT DISTINCT FROM k.area AND d.violation_code IS NOT DISTINCT FROM k.violation_code
        AND d.vehicle_type IS NOT DISTINCT FROM k.vehicle_type AND d.agency IS NOT DISTINCT FROM k.agency
        AND d.plate_id IS NOT DISTINCT FROM k.plate_id AND d.plate_state IS NOT DISTINCT FROM k.plate_state
        AND d.vehicle_make IS NOT DISTINCT FROM k.vehicle_make AND d.vehicle_year IS NOT DISTINCT FROM k.vehicle_year
        AND d.street_name IS NOT DISTINCT FROM k.street_name AND d.precinct IS NOT DISTINCT FROM k.precinct
        AND d.issuer_id IS NOT DISTINCT FROM k.issuer_id
       THEN 'repeat' ELSE 'changed' END AS kind
FROM ranked d JOIN ranked k ON k.violation_id = d.violation_id AND k.rn = 1
WHERE d.rn > 1
"""
)

RECONCILIATION_SQL = f"""
WITH tagged AS (SELECT {_REASON_SQL} AS r FROM ticket_raw),
counts AS (
  SELECT count(*) AS n_raw,
    count(*) FILTER (WHERE r = 'malformed') AS n_malformed,
    count(*) FILTER (WHERE r = 'missing_id') AS n_missing_id,
    count(*) FILTER (WHERE r = 'bad_date') AS n_bad_date,
    count(*) FILTER (WHERE r IS NULL) AS n_valid
  FROM tagged),
processed AS (SELECT count(*) AS n_processed FROM ({VIOLATIONS_SQL}))
SELECT n_raw, n_malformed, n_missing_id, n_bad_date, n_malformed + n_missing_id + n_bad_date AS n_rejected,
  n_valid - n_processed AS n_duplicates, n_processed
FROM counts, processed
"""

MANIFEST_CHECK_SQL = """
WITH landed AS (
  SELECT batch_id, count(*) AS actual_rows, count(corrupt_record) AS n_malformed
  FROM ticket_raw GROUP BY batch_id)
SELECT b.batch_id, b.source_file, b.landed_at, b.declared_rows,
  CAST(coalesce(l.actual_rows, 0) AS BIGINT) AS actual_rows,
  CAST(coalesce(l.n_malformed, 0) AS BIGINT) AS n_malformed,
  CASE WHEN b.declared_rows IS NULL THEN 'UNDECLARED'
       WHEN b.declared_rows = coalesce(l.actual_rows, 0) THEN 'OK' ELSE 'MISMATCH' END AS status,
  EXISTS (SELECT 1 FROM raw_batches o WHERE o.source_file = b.source_file AND o.batch_id < b.batch_id) AS redelivery
FROM raw_batches b LEFT JOIN landed l USING (batch_id)
"""

LATE_ARRIVAL_SQL = over_violations(
    f"""
, arrivals AS (
  SELECT x.violation_id, min(b.landed_at) AS arrival
  FROM ({VALID_VERSIONS_SQL}) x JOIN raw_batches b USING (batch_id)
  GROUP BY x.violation_id),
lagged AS (
  SELECT date_diff('day', v.issue_date, CAST(a.arrival AS DATE)) AS d
  FROM v LEFT JOIN arrivals a USING (violation_id)),
banded AS (
  SELECT CASE WHEN d < 0 THEN '<0' WHEN d <= 1 THEN '0-1' WHEN d <= 7 THEN '2-7' WHEN d <= 30 THEN '8-30'
              WHEN d <= 90 THEN '31-90' WHEN d <= 365 THEN '91-365' ELSE '>365' END AS band
  FROM lagged)
SELECT band, count(*) AS n, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM banded GROUP BY band
"""
)

CORRECTION_AUDIT_SQL = f"""
WITH versions AS (
  SELECT DISTINCT violation_id, issue_date, issue_hour, area, violation_code, vehicle_type, agency,
    plate_id, plate_state, vehicle_make, vehicle_year, street_name, precinct, issuer_id
  FROM ({VALID_VERSIONS_SQL})),
per_ticket AS (
  SELECT violation_id, count(*) AS n_versions,
    count(DISTINCT issue_date) > 1 OR (count(issue_date) > 0 AND count(*) > count(issue_date)) AS c_issue_date,
    count(DISTINCT issue_hour) > 1 OR (count(issue_hour) > 0 AND count(*) > count(issue_hour)) AS c_issue_hour,
    count(DISTINCT area) > 1 OR (count(area) > 0 AND count(*) > count(area)) AS c_area,
    count(DISTINCT violation_code) > 1 OR (count(violation_code) > 0 AND count(*) > count(violation_code)) AS c_violation_code,
    count(DISTINCT vehicle_type) > 1 OR (count(vehicle_type) > 0 AND count(*) > count(vehicle_type)) AS c_vehicle_type,
    count(DISTINCT agency) > 1 OR (count(agency) > 0 AND count(*) > count(agency)) AS c_agency,
    count(DISTINCT plate_id) > 1 OR (count(plate_id) > 0 AND count(*) > count(plate_id)) AS c_plate_id,
    count(DISTINCT plate_state) > 1 OR (count(plate_state) > 0 AND count(*) > count(plate_state)) AS c_plate_state,
    count(DISTINCT street_name) > 1 OR (count(street_name) > 0 AND count(*) > count(street_name)) AS c_street_name,
    count(DISTINCT year(issue_date)) > 1 AS year_changed
  FROM versions GROUP BY violation_id HAVING count(*) >= 2)
SELECT violation_id, n_versions,
  list_filter([
    CASE WHEN c_issue_date THEN 'issue_date' END, CASE WHEN c_issue_hour THEN 'issue_hour' END,
    CASE WHEN c_area THEN 'area' END, CASE WHEN c_violation_code THEN 'violation_code' END,
    CASE WHEN c_vehicle_type THEN 'vehicle_type' END, CASE WHEN c_agency THEN 'agency' END,
    CASE WHEN c_plate_id THEN 'plate_id' END, CASE WHEN c_plate_state THEN 'plate_state' END,
    CASE WHEN c_street_name THEN 'street_name' END], lambda x: x IS NOT NULL) AS changed_fields,
  year_changed
FROM per_ticket
"""


def _quality_sql() -> str:
    from curbside.schema import RAW_TEXT_COLUMNS

    parts = []
    for c in RAW_TEXT_COLUMNS:
        parts.append(
            f"""
SELECT batch_id, '{c}' AS col_name, count(*) AS n_rows,
  count(*) FILTER (WHERE {c} IS NULL) AS n_null,
  count(*) FILTER (WHERE trim({c}) = '') AS n_blank,
  count(*) FILTER (WHERE starts_with({c}, ' ') OR ends_with({c}, ' ')) AS n_padded,
  count(*) FILTER (WHERE {c} <> upper({c})) AS n_lower
FROM ticket_raw WHERE corrupt_record IS NULL GROUP BY batch_id"""
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_QUALITY_SQL = _quality_sql()
