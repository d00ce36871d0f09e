"""Joining ticket rows to the fine schedule and the vehicle size classes.

Both lookups are reference tables. Each join must keep the ticket row count,
so a lookup that repeats a key is refused: every lookup row carries a check
that raises an error when its key occurs more than once. The check is part of
the lookup's own plan, which Spark evaluates in full when it builds the join
side, so it costs no extra job and cannot be skipped.

The join strategy is Spark's: a lookup whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` is broadcast to every task (the
planner checks the size from file or in-memory statistics, and adaptive
execution re-checks it at run time); a larger one is joined with a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.schema import UNKNOWN


def unique_lookup(lookup: DataFrame, key: str, name: str) -> DataFrame:
    """``lookup`` with a guard that fails the query if ``key`` repeats."""
    copies = F.count(F.lit(1)).over(Window.partitionBy(key))
    message = F.concat(F.lit(f"{name}: key {key} repeats: "), F.col(key).cast("string"))
    guarded = lookup.withColumn("_copies", copies)
    return guarded.where(
        F.when(F.col("_copies") > 1, F.raise_error(message)).otherwise(F.lit(True))
    ).drop("_copies")


def attach_fines(df: DataFrame, fine_schedule: DataFrame) -> DataFrame:
    """Add description and fine_amount by violation_code; unlisted codes stay unpriced."""
    fines = unique_lookup(
        fine_schedule.select("violation_code", "description", F.col("fine_amount").cast("decimal(12,2)")),
        "violation_code",
        "fine_schedule",
    )
    return df.join(fines, "violation_code", "left").withColumn(
        "description", F.coalesce(F.col("description"), F.lit(UNKNOWN))
    )


def attach_vehicle_size(df: DataFrame, vehicle_sizes: DataFrame) -> DataFrame:
    """Add the size class of each vehicle type; unmapped types get UNKNOWN."""
    sizes = unique_lookup(vehicle_sizes.select("vehicle_type", "vehicle_size"), "vehicle_type", "vehicle_sizes")
    return df.join(sizes, "vehicle_type", "left").withColumn(
        "vehicle_size", F.coalesce(F.col("vehicle_size"), F.lit(UNKNOWN))
    )


def listed_codes(fine_schedule: DataFrame) -> DataFrame:
    """``(violation_code, listed=True)`` for every code the schedule names."""
    return unique_lookup(
        fine_schedule.select("violation_code", F.lit(True).alias("listed")), "violation_code", "fine_schedule"
    )
