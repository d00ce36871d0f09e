"""One record per vehicle, settled from tickets that often disagree about it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.operators.lookups import attach_vehicle_size
from curbside.schema import UNKNOWN

#: What tickets say about a vehicle, with the value that stands for not known.
_TRAITS = {"vehicle_type": UNKNOWN, "vehicle_make": None, "vehicle_year": "0"}


def settle_vehicles(v: DataFrame, vehicle_sizes: DataFrame) -> DataFrame:
    """Type, size, make and model year of each vehicle (plate and state), with its tickets and their dates.

    Each trait is the value on most of the vehicle's tickets; among equally frequent ones
    the value seen last, then the smallest text. ``n_types`` above 1 tells that tickets disagree
    about the type. Tickets without a plate are left out.

    Tickets that say the same about a vehicle are counted together before they are
    shuffled, so one that holds a large part of all tickets comes as a few rows. These are
    brought together by vehicle once, which serves both later steps.
    """
    vehicle = ["plate_id", "plate_state"]
    said = v.where(F.col("plate_id").isNotNull()).groupBy(*vehicle, *_TRAITS).agg(
        F.count(F.lit(1)).alias("n"), F.min("issue_date").alias("first_date"), F.max("issue_date").alias("last_date")
    )
    traits = F.array(*[F.struct(F.lit(c).alias("trait"), F.col(c).alias("value")) for c in _TRAITS])
    values = said.repartition(*vehicle).select(*vehicle, "n", "first_date", "last_date", F.inline(traits)).groupBy(*vehicle, "trait", "value").agg(
        F.sum("n").alias("n"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")
    )
    is_type = F.col("trait") == "vehicle_type"
    known_type = is_type & (F.col("value") != UNKNOWN)
    vehicles = values.groupBy(*vehicle).agg(
        *[_prevailing(trait, unknown).alias(trait) for trait, unknown in _TRAITS.items()],
        F.count_if(known_type).alias("n_types"),
        # Every ticket has one row of each trait, so one trait has them all.
        F.sum(F.when(is_type, F.col("n"))).alias("n"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    settled = vehicles.withColumn("vehicle_type", F.coalesce("vehicle_type", F.lit(UNKNOWN)))
    return attach_vehicle_size(settled, vehicle_sizes).select(
        *vehicle, "vehicle_type", "vehicle_size", "vehicle_make", "vehicle_year", "n_types", "n", "first_date", "last_date"
    )


def _prevailing(trait: str, unknown: str | None) -> Column:
    """The most frequent known value of a trait, from one row per value."""
    known = (F.col("trait") == trait) & F.col("value").isNotNull()
    if unknown is not None:
        known = known & (F.col("value") != unknown)
    order = F.struct((-F.col("n")).alias("n"), (-F.unix_date("last_date")).alias("day"), "value")
    return F.min(F.when(known, order))["value"]
