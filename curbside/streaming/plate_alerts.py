"""Streaming alerts for vehicles ticketed three or more times on one day.

Each micro-batch logs the version of every ticket that the processing prefers
among those it brings. Alerts are read from the log: of all logged versions of a
ticket the preferred one counts, so a correction that moves a ticket to another
vehicle or day withdraws an alert. The result does not depend on how deliveries
are grouped, and a micro-batch that is repeated after a stop replaces its own
part of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from curbside.operators.prepare import columns_up_to, current_tickets, keep_preferred
from curbside.schema import VIOLATIONS_SCHEMA
from curbside.streaming.feed import read_log, read_raw_stream, write_epoch

ALERT_THRESHOLD = 3

#: Last of the version columns that alerts need.
LAST_COLUMN = "plate_state"
VERSIONS_SCHEMA = T.StructType([VIOLATIONS_SCHEMA[c] for c in columns_up_to(LAST_COLUMN)])


def start_plate_alerts(
    spark: SparkSession, raw_zone: str, out_root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Process what has landed and stop; ticket versions go to ``out_root``."""

    def log_versions(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(current_tickets(batch, LAST_COLUMN), f"{out_root}/versions", epoch_id)

    return (
        read_raw_stream(spark, raw_zone, max_files_per_trigger)
        .writeStream.foreachBatch(log_versions)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    """``(plate_id, plate_state, issue_date, n)`` for vehicle-days at or above the threshold."""
    tickets = keep_preferred(read_log(spark, f"{out_root}/versions", VERSIONS_SCHEMA))
    counts = (
        tickets.where(F.col("plate_id").isNotNull())
        .groupBy("plate_id", "plate_state", "issue_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.where(F.col("n") >= ALERT_THRESHOLD)
