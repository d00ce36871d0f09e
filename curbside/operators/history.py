"""Every version of each ticket, with the deliveries between which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators.prepare import enrich, preference, valid_versions
from curbside.schema import VERSION_COLUMNS, VIOLATION_COLUMNS

HISTORY_COLUMNS = ("violation_id", "valid_from", "valid_to") + tuple(
    c for c in VIOLATION_COLUMNS if c not in ("violation_id", "batch_id")
)


def ticket_history(raw: DataFrame, fine_schedule: DataFrame, vehicle_sizes: DataFrame) -> DataFrame:
    """One row per version: ``valid_from`` is the delivery that opened it, ``valid_to`` the one that ended it.

    A delivery that brings a ticket unchanged prolongs its version; one that returns
    to earlier values opens a new one. All windows share one shuffle and one sort on
    ticket and delivery. A ticket has no more rows there than were delivered for it.
    """
    values = [c for c in VERSION_COLUMNS if c not in ("violation_id", "batch_id")]
    lines = Window.partitionBy("violation_id").orderBy(F.col("batch_id"), *preference()[1:])
    deliveries = Window.partitionBy("violation_id").orderBy("batch_id")
    states = valid_versions(raw).withColumn("_batch_before", F.lag("batch_id").over(lines)).where(
        ~F.col("_batch_before").eqNullSafe(F.col("batch_id"))
    )
    opened = states.withColumn("_before", F.lag(F.struct(*values)).over(deliveries)).where(
        ~F.col("_before").eqNullSafe(F.struct(*values))
    )
    versions = opened.withColumn("valid_to", F.lead("batch_id").over(deliveries))
    return enrich(
        versions.withColumnRenamed("batch_id", "valid_from"), fine_schedule, vehicle_sizes, HISTORY_COLUMNS
    )


def tickets_as_of(history: DataFrame, batch_id: int) -> DataFrame:
    """The processed tickets as they stood once delivery ``batch_id`` was in; ``valid_from`` tells since when."""
    held = (F.col("valid_from") <= batch_id) & (F.col("valid_to").isNull() | (F.col("valid_to") > batch_id))
    return history.where(held).drop("valid_to")
