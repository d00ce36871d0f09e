"""Revising the stored table after the fact: taking deliveries out, and rejected rows back in.

Both work on a table that ``run_pipeline`` or the incremental merge keeps under a root
folder. They find the tickets concerned, work these out anew from the raw rows and
rewrite only the years that hold them. As with merges, new years are staged as a whole
before old files go, so a run that stops anywhere can be started again under its
``run_id``, and one that is done is not repeated. Start a stopped run again before any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.cleaning import trim_spaces
from curbside.operators import prepare
from curbside.operators.audit import redeliveries
from curbside.plans.incremental import (
    APPLIED_SCHEMA,
    fold,
    is_applied,
    processed_path,
    stage_tickets,
    stage_years,
    staged_years,
    swap_years,
)
from curbside.plans.pipeline import run_pipeline
from curbside.plans.violations_sql import VIOLATIONS_SQL
from curbside.sources.processed import (
    QUARANTINE_SCHEMA,
    WITHDRAWN_SCHEMA,
    read_processed,
    without_withdrawn,
    write_processed,
    write_quarantine_by_run,
)
from curbside.sources.storage import new_run_folder
from curbside.sources.tables import load_inputs


#: Ticket numbers that are sent to every executor, some hundred MB at most; of more, the raw rows are shuffled.
SENT_TICKETS = 4_000_000


def _record(spark: SparkSession, root: str, run_id: str) -> None:
    """Log a run that merged no delivery."""
    spark.createDataFrame([(run_id, None)], APPLIED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/_applied")


# --- deliveries taken out ------------------------------------------------------


def withdraw(
    spark: SparkSession,
    root: str,
    run_id: str,
    deliveries: DataFrame,
    raw: DataFrame,
    fine_schedule: DataFrame,
    vehicle_sizes: DataFrame,
) -> bool:
    """Take ``deliveries`` (``batch_id``) out of the table under ``root``; False if the run was already applied.

    A ticket whose stored version came with one of them goes back to the version
    preferred among the other deliveries in ``raw``, or leaves the table if there is none. The
    deliveries are noted in ``<root>/_withdrawn``, which later merges and rebuilds
    leave out. ``raw`` is only read.
    """
    if is_applied(spark, root, run_id):
        return False
    years = staged_years(spark, root, run_id)
    if not years:
        fold(spark, root)
        # Noted before the table changes, so that no merge brings them back in between.
        deliveries.select(F.col("batch_id").cast("bigint")).distinct().write.mode("append").parquet(f"{root}/_withdrawn")
        years = _stage_withdrawal(spark, root, run_id, raw, fine_schedule, vehicle_sizes)
    if years:
        swap_years(spark, root, run_id, years)
    _record(spark, root, run_id)
    return True


def _stage_withdrawal(
    spark: SparkSession, root: str, run_id: str, raw: DataFrame, fine_schedule: DataFrame, vehicle_sizes: DataFrame
) -> list[int]:
    withdrawn = spark.read.schema(WITHDRAWN_SCHEMA).parquet(f"{root}/_withdrawn")
    stored = read_processed(spark, processed_path(root))
    # A ticket stored from another delivery was preferred to all withdrawn versions, so it stays as it is.
    lost = stored.join(withdrawn, "batch_id", "left_semi").select("violation_id", "issue_year")
    # Stored first, as only its true size tells whether the raw rows can stay where they are.
    lost_path = f"{root}/_staging/{run_id}-lost"
    lost.write.mode("overwrite").parquet(lost_path)
    lost = spark.read.schema(lost.schema).parquet(lost_path)
    ids = lost.select("violation_id")
    others = prepare.valid_versions(without_withdrawn(spark, raw, root))
    versions = others.join(F.broadcast(ids) if ids.count() <= SENT_TICKETS else ids, "violation_id", "left_semi")
    restored_path = f"{root}/_incoming/{run_id}"
    write_processed(prepare.enrich(prepare.keep_preferred(versions), fine_schedule, vehicle_sizes), restored_path)
    restored = read_processed(spark, restored_path)

    touched = lost.select("issue_year").union(restored.select("issue_year")).distinct()
    years = sorted(r["issue_year"] for r in touched.collect())
    if not years:
        return []
    kept = stored.where(F.col("issue_year").isin(years)).join(withdrawn, "batch_id", "left_anti")
    return stage_years(spark, root, [run_id], kept.unionByName(restored), years)


# --- rejected rows taken back in -----------------------------------------------


def date_in_formats(text: str, formats: Sequence[str]) -> Column:
    """The date that trimmed text gives in exactly one of the ``formats``, tried in order; else null."""
    trimmed = trim_spaces(text)
    dates = [F.try_to_date(trimmed, f) for f in formats]
    # Written out again, the date must give the same text: parsers let some other forms pass.
    exact = [F.when(F.date_format(date, f) == trimmed, date) for date, f in zip(dates, formats, strict=True)]
    return F.coalesce(*exact, F.lit(None).cast("date"))


def replay(
    spark: SparkSession,
    root: str,
    run_id: str,
    formats: Sequence[str],
    raw: DataFrame,
    fine_schedule: DataFrame,
    vehicle_sizes: DataFrame,
) -> bool:
    """Take quarantined rows in whose date can be read in ``formats``; False if the run was already applied.

    The quarantine says which rows they are, and ``raw`` has all their columns. They are
    merged as a delivery is: a stored ticket gives way only to a version that processing
    prefers. What was taken in leaves the quarantine, the rest and the rows of withdrawn deliveries stay.
    A later rebuild from raw rows knows nothing of these formats, so it needs another replay.
    """
    if is_applied(spark, root, run_id):
        return False
    years = staged_years(spark, root, run_id) or _stage_replay(
        spark, root, run_id, formats, raw, fine_schedule, vehicle_sizes
    )
    if years:
        swap_years(spark, root, run_id, years)
        left = spark.read.schema(QUARANTINE_SCHEMA).parquet(_left_path(root, run_id))
        write_quarantine_by_run(left, f"{root}/quarantine")
    _record(spark, root, run_id)
    return True


def _left_path(root: str, run_id: str) -> str:
    return f"{root}/_staging/{run_id}-quarantine"


def _stage_replay(
    spark: SparkSession,
    root: str,
    run_id: str,
    formats: Sequence[str],
    raw: DataFrame,
    fine_schedule: DataFrame,
    vehicle_sizes: DataFrame,
) -> list[int]:
    fold(spark, root)
    quarantine = spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{root}/quarantine")
    date = date_in_formats("issue_date", formats)
    readable = quarantine.where((F.col("reject_reason") == "bad_date") & date.isNotNull())
    keys = ["batch_id", "violation_id", "issue_date"]
    taken = without_withdrawn(spark, readable, root).select(*keys).distinct()

    # The date is checked again on the raw rows, so that few of them reach the join.
    rows = raw.where(F.col("corrupt_record").isNull() & date.isNotNull()).join(taken, keys, "left_semi")
    dated = rows.withColumn("issue_date", F.date_format(date, "yyyy-MM-dd"))
    left = quarantine.join(taken.withColumn("reject_reason", F.lit("bad_date")), [*keys, "reject_reason"], "left_anti")
    write_quarantine_by_run(left.select(*QUARANTINE_SCHEMA.names), _left_path(root, run_id))
    return stage_tickets(spark, root, run_id, prepare.build_violations(dated, fine_schedule, vehicle_sizes))


# --- reports backed by a revision ----------------------------------------------

#: Date forms besides yyyy-MM-dd in which the publisher's files are known to write dates.
OTHER_DATE_FORMATS = ("yyyyMMdd", "yyyy/MM/dd")


def withdraw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed table of all deliveries after those that repeat an earlier file were withdrawn."""
    inputs = load_inputs(spark, data_dir)
    lookups = inputs.fine_schedule, inputs.vehicle_sizes
    root = new_run_folder(spark, "withdrawal")
    run_pipeline(spark, inputs.ticket_raw, *lookups, root, with_extracts=False)
    withdraw(spark, root, "withdraw-repeated-files", redeliveries(inputs.raw_batches), inputs.ticket_raw, *lookups)
    return read_processed(spark, processed_path(root))


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed table after rejected rows with dates in other known forms were taken in."""
    inputs = load_inputs(spark, data_dir)
    lookups = inputs.fine_schedule, inputs.vehicle_sizes
    root = new_run_folder(spark, "replay")
    run_pipeline(spark, inputs.ticket_raw, *lookups, root, with_extracts=False)
    replay(spark, root, "replay-other-dates", OTHER_DATE_FORMATS, inputs.ticket_raw, *lookups)
    return read_processed(spark, processed_path(root))


def _from_rows(rows: str) -> str:
    return VIOLATIONS_SQL.replace("FROM ticket_raw", f"FROM ({rows})")


WITHOUT_REPEATED_FILES_SQL = _from_rows("""
SELECT * FROM ticket_raw WHERE batch_id NOT IN (
  SELECT b.batch_id FROM raw_batches b JOIN raw_batches e ON e.source_file = b.source_file AND e.batch_id < b.batch_id)
""")

WITH_OTHER_DATES_SQL = _from_rows("""
SELECT * REPLACE (CASE
  WHEN regexp_full_match(trim(issue_date), '[0-9]{8}')
    THEN coalesce(strftime(try_strptime(trim(issue_date), '%Y%m%d'), '%Y-%m-%d'), issue_date)
  WHEN regexp_full_match(trim(issue_date), '[0-9]{4}/[0-9]{2}/[0-9]{2}')
    THEN coalesce(strftime(try_strptime(trim(issue_date), '%Y/%m/%d'), '%Y-%m-%d'), issue_date)
  ELSE issue_date END AS issue_date)
FROM ticket_raw
""")
