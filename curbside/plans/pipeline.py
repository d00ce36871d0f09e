"""One processing run, from landed raw rows to the stored table and extracts.

``run_pipeline`` is the batch entry point: it quarantines rejected rows,
writes the processed table partitioned by issue year (replacing the previous
one), writes the dashboard extracts from the stored table and reports how the
raw rows were accounted for. Counts are observed while the data is written,
so no extra pass over the raw rows is made to count them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from curbside.functions.cleaning import reject_reason
from curbside.operators import explore, prepare, profiles, revenue
from curbside.operators.distributions import distribution
from curbside.sources.extracts import export_extracts, export_parquet
from curbside.sources.processed import read_processed, without_withdrawn, write_processed, write_quarantine_by_run
from curbside.sources.raw_zone import land_batches, read_feed, scan_raw, scan_raw_window
from curbside.sources.sql import query_sql
from curbside.sources.storage import new_run_folder
from curbside.plans.violations_sql import over_violations
from curbside.sources.tables import load_inputs, read_raw_batches, read_ticket_raw


@dataclass(frozen=True)
class RunCounts:
    """How the raw rows of a run were accounted for."""

    n_raw: int
    n_rejected: int
    n_duplicates: int
    n_processed: int

    def balanced(self) -> bool:
        return self.n_raw == self.n_rejected + self.n_duplicates + self.n_processed


def dashboard_reports(v: DataFrame) -> dict[str, DataFrame]:
    """The headline reports a dashboard imports, by name."""
    return {
        "top_areas": profiles.top_areas(v, 10),
        "by_hour": distribution(v, "issue_hour"),
        "by_weekday": distribution(v, "issue_weekday"),
        "by_month": distribution(v, "issue_month"),
        "by_year": distribution(v, "issue_year"),
        "top_violations": profiles.top_violations(v, 10),
        "by_vehicle_size": distribution(v, "vehicle_size"),
        "by_vehicle_type": distribution(v, "vehicle_type"),
        "revenue_total": revenue.revenue(v),
        "by_agency": distribution(v, "agency"),
    }


def export_dashboard(spark: SparkSession, v: DataFrame, out_dir: str) -> DataFrame:
    """Write the processed rows and the headline reports as CSV; return row counts."""
    reports = dashboard_reports(v)
    return export_extracts(spark, {"violations": v, **reports}, out_dir, small=set(reports))


def run_pipeline(
    spark: SparkSession,
    raw: DataFrame,
    fine_schedule: DataFrame,
    vehicle_sizes: DataFrame,
    out_dir: str,
    with_extracts: bool = True,
) -> RunCounts:
    """Process ``raw`` into ``out_dir``: quarantine, violations, extracts.

    Layout: ``out_dir/violations`` (partitioned by issue_year),
    ``out_dir/quarantine`` and ``out_dir/extracts/<name>``. A run that fails, for
    example because a lookup repeats its key, leaves the previous table and
    quarantine as they were. Deliveries withdrawn from the table in ``out_dir`` are left out.
    """
    raw = without_withdrawn(spark, raw, out_dir)
    raw_seen = Observation()
    tagged = raw.withColumn("reject_reason", reject_reason()).observe(
        raw_seen,
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("n_rejected"),
    )
    valid_seen = Observation()
    versions = prepare.valid_versions(raw).observe(valid_seen, F.count(F.lit(1)).alias("n_valid"))
    # Enrichment checks both lookups, so a repeated key fails the write of the table.
    v = prepare.enrich(prepare.keep_preferred(versions), fine_schedule, vehicle_sizes)

    rejects = tagged.where(F.col("reject_reason").isNotNull()).select(
        F.col("batch_id").cast("bigint"), "violation_id", "issue_date", "corrupt_record", "reject_reason",
        F.lit("rebuild").alias("run_id"),
    )
    kept = Observation()
    write_processed(v.observe(kept, F.count(F.lit(1)).alias("n")), f"{out_dir}/violations")
    write_quarantine_by_run(rejects, f"{out_dir}/quarantine")

    counts = RunCounts(
        n_raw=int(raw_seen.get["n_raw"]),
        n_rejected=int(raw_seen.get["n_rejected"]),
        n_duplicates=int(valid_seen.get["n_valid"]) - int(kept.get["n"]),
        n_processed=int(kept.get["n"]),
    )
    if with_extracts:
        export_dashboard(spark, read_processed(spark, f"{out_dir}/violations"), f"{out_dir}/extracts")
    return counts


def ingest_feed(
    spark: SparkSession,
    feed_dir: str,
    mapping: dict[str, str],
    fine_schedule: DataFrame,
    vehicle_sizes: DataFrame,
    out_dir: str,
    formats: dict[str, str] | None = None,
    multi_line: bool = True,
) -> RunCounts:
    """Take a publisher's own CSV files through to the processed table.

    ``feed_dir`` holds a ``batch_id=...`` folder per delivery. ``mapping`` gives the feed's
    name of each raw zone column, and ``formats`` its date and time patterns; columns
    that it does not name are ignored, and a feed with a file that lacks one of them is refused.
    Files may differ in the order of their columns. ``multi_line=False`` lets large files
    without line breaks in quotes be read in parts. Deliveries land in ``out_dir/raw``; the rest of ``out_dir`` is as ``run_pipeline`` leaves it.
    """
    land_batches(read_feed(spark, feed_dir, mapping, formats, multi_line), f"{out_dir}/raw", together=True)
    raw = scan_raw(spark, f"{out_dir}/raw")
    return run_pipeline(spark, raw, fine_schedule, vehicle_sizes, out_dir, with_extracts=False)


# --- reports backed by a run -------------------------------------------------


def build_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole processing job and return the stored processed table."""
    inputs = load_inputs(spark, data_dir)
    out = new_run_folder(spark, "pipeline")
    run_pipeline(spark, inputs.ticket_raw, inputs.fine_schedule, inputs.vehicle_sizes, out)
    return read_processed(spark, f"{out}/violations")


def export_dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard extracts of a fresh processing run; one row per extract."""
    inputs = load_inputs(spark, data_dir)
    out = new_run_folder(spark, "extracts")
    run_pipeline(spark, inputs.ticket_raw, inputs.fine_schedule, inputs.vehicle_sizes, out, with_extracts=False)
    return export_dashboard(spark, read_processed(spark, f"{out}/violations"), f"{out}/extracts")


def export_parquet_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the same extracts as typed Parquet; the data dictionary, one row per extract and column."""
    inputs = load_inputs(spark, data_dir)
    out = new_run_folder(spark, "parquet-extracts")
    run_pipeline(spark, inputs.ticket_raw, inputs.fine_schedule, inputs.vehicle_sizes, out, with_extracts=False)
    v = read_processed(spark, f"{out}/violations")
    reports = dashboard_reports(v)
    return export_parquet(spark, {"violations": v, **reports}, f"{out}/extracts", small=set(reports))


def land_raw_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every delivery of the folder's raw rows in a new raw zone and read it back."""
    zone = new_run_folder(spark, "raw-zone")
    land_batches(read_ticket_raw(spark, data_dir), zone)
    return scan_raw(spark, zone)


# Landing window of the ``scan_raw_window`` report.
SCAN_WINDOW_START = "2023-01-01 00:00:00"
SCAN_WINDOW_END = "2023-07-01 00:00:00"


def scan_raw_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of deliveries landed in the first half of 2023."""
    return scan_raw_window(
        read_ticket_raw(spark, data_dir), read_raw_batches(spark, data_dir), SCAN_WINDOW_START, SCAN_WINDOW_END
    )


# Ad hoc question answered by the ``query_sql_violations`` report: revenue and
# tickets per area and year for one agency, with the agency bound as a parameter.
AREA_YEAR_REVENUE_QUERY = """
SELECT area, issue_year, count(*) AS n, sum(fine_amount) AS revenue
FROM violations
WHERE agency = :agency
GROUP BY area, issue_year
"""


def query_sql_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a processed run, expose it as the ``violations`` view and query it in SQL."""
    inputs = load_inputs(spark, data_dir)
    out = new_run_folder(spark, "sql")
    run_pipeline(spark, inputs.ticket_raw, inputs.fine_schedule, inputs.vehicle_sizes, out, with_extracts=False)
    return query_sql(spark, f"{out}/violations", AREA_YEAR_REVENUE_QUERY, args={"agency": "TRAFFIC"})


def slice_stored(spark: SparkSession, processed_path: str, **kwargs) -> DataFrame:
    """Slice the stored table; the year bounds prune issue_year partitions."""
    return explore.slice_violations(read_processed(spark, processed_path), **kwargs)


# --- reference SQL of the reports above ---------------------------------------

LANDED_RAW_SQL = """
SELECT batch_id, violation_id, issue_date, issue_time, area, violation_code, vehicle_type, agency,
  plate_id, plate_state, vehicle_make, vehicle_color, vehicle_year, street_name, house_number,
  precinct, issuer_id, corrupt_record
FROM ticket_raw
"""

RAW_IN_LANDING_WINDOW_SQL = """
SELECT r.batch_id, r.violation_id, r.issue_date, r.issue_time, r.area, r.violation_code, r.vehicle_type,
  r.agency, r.plate_id, r.plate_state, r.vehicle_make, r.vehicle_color, r.vehicle_year, r.street_name,
  r.house_number, r.precinct, r.issuer_id, r.corrupt_record, b.landed_at
FROM ticket_raw r JOIN raw_batches b ON b.batch_id = r.batch_id
WHERE b.landed_at >= TIMESTAMP '2023-01-01 00:00:00' AND b.landed_at < TIMESTAMP '2023-07-01 00:00:00'
"""

AREA_YEAR_REVENUE_SQL = over_violations(
    """
SELECT area, issue_year, count(*) AS n, CAST(sum(fine_amount) AS DECIMAL(22, 2)) AS revenue
FROM v WHERE agency = 'TRAFFIC'
GROUP BY area, issue_year
"""
)


def _groups(col: str) -> str:
    return f"(SELECT count(*) FROM (SELECT DISTINCT {col} FROM v))"


EXTRACT_ROW_COUNTS_SQL = over_violations(
    f"""
SELECT extract, CAST(n_rows AS BIGINT) AS n_rows FROM (
  SELECT 'violations' AS extract, (SELECT count(*) FROM v) AS n_rows
  UNION ALL SELECT 'top_areas', least(10, (SELECT count(DISTINCT area) FROM v WHERE area <> 'UNKNOWN'))
  UNION ALL SELECT 'by_hour', {_groups('issue_hour')}
  UNION ALL SELECT 'by_weekday', {_groups('issue_weekday')}
  UNION ALL SELECT 'by_month', {_groups('issue_month')}
  UNION ALL SELECT 'by_year', {_groups('issue_year')}
  UNION ALL SELECT 'top_violations',
    least(10, (SELECT count(DISTINCT violation_code) FROM v WHERE violation_code <> 'UNKNOWN'))
  UNION ALL SELECT 'by_vehicle_size', {_groups('vehicle_size')}
  UNION ALL SELECT 'by_vehicle_type', {_groups('vehicle_type')}
  UNION ALL SELECT 'revenue_total', 1
  UNION ALL SELECT 'by_agency', {_groups('agency')})
"""
)
