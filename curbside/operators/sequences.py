"""What comes next: tickets of one vehicle or one officer in order of time.

A single plate or officer may hold a large share of all tickets, so no step
orders all tickets of one. Tickets are first ordered within a day; the days of a
vehicle or officer, of which there are no more than the calendar has, are then
put in a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VEHICLE = ("plate_id", "plate_state")
OFFICER = ("agency", "issuer_id")


def next_violations(tickets: DataFrame) -> DataFrame:
    """How often each violation code follows another for the same vehicle, with share and lift.

    ``share`` is the part of a code's pairs that go on with ``next_code``, and ``lift`` that
    share over the part of all pairs that do. Tickets without a plate are left out.
    """
    # Without an hour, a ticket comes last on its day.
    time = [F.col("issue_hour").asc_nulls_last(), F.col("violation_id")]
    day = Window.partitionBy(*VEHICLE, "issue_date").orderBy(*time)
    ordered = tickets.where(F.col("plate_id").isNotNull()).select(
        *VEHICLE,
        "issue_date",
        "violation_code",
        F.lead("violation_code").over(day).alias("next_code"),
        F.row_number().over(day).alias("_place"),
    )
    within = ordered.where(F.col("next_code").isNotNull()).groupBy("violation_code", "next_code").agg(F.count(F.lit(1)).alias("n"))
    days = ordered.groupBy(*VEHICLE, "issue_date").agg(
        F.max(F.when(F.col("_place") == 1, F.col("violation_code"))).alias("_first"),
        F.max(F.when(F.col("next_code").isNull(), F.col("violation_code"))).alias("violation_code"),
    )
    in_a_row = Window.partitionBy(*VEHICLE).orderBy("issue_date")
    across = days.withColumn("next_code", F.lead("_first").over(in_a_row)).where(F.col("next_code").isNotNull())
    pairs = (
        across.groupBy("violation_code", "next_code")
        .agg(F.count(F.lit(1)).alias("n"))
        .unionByName(within)
        .groupBy("violation_code", "next_code")
        .agg(F.sum("n").alias("n"))
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy("violation_code"))
    usual = F.sum("n").over(Window.partitionBy("next_code")) / F.sum("n").over(Window.partitionBy())
    return pairs.select("violation_code", "next_code", "n", share.alias("share"), (share / usual).alias("lift"))


def patrols(tickets: DataFrame, minutes: int = 60) -> DataFrame:
    """An officer's tickets grouped into patrols, which end when the next ticket is over ``minutes`` later.

    ``tickets`` has the ``moment`` of each ticket. A day has a bounded number of patrols, so
    those that run past midnight are joined over the days of an officer.
    """

    def begins(before: str) -> F.Column:
        gap = F.timestamp_diff("SECOND", F.col(before), F.col("started"))
        return (F.col(before).isNull() | (gap > 60 * minutes)).cast("int")

    day = Window.partitionBy(*OFFICER, F.to_date("started")).orderBy("started")
    precinct = F.when(F.col("precinct") != "0", F.col("precinct"))
    parts = (
        tickets.select(*OFFICER, F.col("moment").alias("started"), precinct.alias("precinct"))
        .withColumn("_before", F.lag("started").over(day))
        .withColumn("_part", F.sum(begins("_before")).over(day))
        .groupBy(*OFFICER, F.to_date("started").alias("_date"), "_part")
        .agg(
            F.min("started").alias("started"),
            F.max("started").alias("ended"),
            F.count(F.lit(1)).alias("n"),
            F.collect_set("precinct").alias("_precincts"),
        )
    )
    all_days = Window.partitionBy(*OFFICER).orderBy("started")
    return (
        parts.withColumn("_before", F.lag("ended").over(all_days))
        .withColumn("_patrol", F.sum(begins("_before")).over(all_days))
        .groupBy(*OFFICER, "_patrol")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("n").alias("n"),
            F.size(F.array_distinct(F.flatten(F.collect_list("_precincts")))).cast("bigint").alias("n_precincts"),
        )
        .drop("_patrol")
    )
