"""Forecasting daily tickets per area from the same season of earlier years."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Weeks after which a date's season and weekday come again.
YEAR_WEEKS = 52


def forecast_daily(
    daily: DataFrame, learn_from: date, first: date, last: date, years: int = 3, near_weeks: int = 3
) -> DataFrame:
    """Expected and actual tickets per area for the dates ``first`` to ``last``.

    ``daily`` holds ``area, issue_date, n``; only dates from ``learn_from`` to the day
    before ``first`` shape the forecast. For the whole city, a date is expected to be
    like its similar days: the same weekday, up to ``near_weeks`` weeks around the same
    point of each of the last ``years`` years. That is scaled by how far the last year
    lies above the average of these years, and each area gets its long-run share of
    it. Single areas have few tickets a day, so weekday and season are learned from
    all of them together. ``years`` must fit between ``learn_from`` and ``first``, and
    the forecast must end within a year, less ``near_weeks``, of ``first``.
    """
    year = timedelta(weeks=YEAR_WEEKS)
    if first - years * year < learn_from or last >= first + year - timedelta(weeks=near_weeks):
        raise ValueError("the years to learn from must lie between learn_from and the first date of the forecast")
    day = F.col("issue_date")
    known = (day >= F.lit(learn_from)) & (day < F.lit(first))
    learned = daily.where(known)

    in_years = F.sum(F.when(day >= F.lit(first - years * year), F.col("n")))
    in_last_year = F.sum(F.when(day >= F.lit(first - year), F.col("n")))
    city = Window.partitionBy()
    areas = (
        learned.groupBy("area")
        .agg(F.coalesce(in_years, F.lit(0)).alias("_years"), F.coalesce(in_last_year, F.lit(0)).alias("_last"))
        .withColumns({"_city_years": F.sum("_years").over(city), "_city_last": F.sum("_last").over(city)})
        .select(
            "area",
            F.coalesce(
                F.try_divide("_years", "_city_years") * F.try_divide(F.col("_city_last") * years, F.col("_city_years")),
                F.lit(0.0),
            ).alias("_level"),
            F.explode(F.sequence(F.lit(first), F.lit(last))).alias("issue_date"),
        )
    )

    shifts = [
        7 * (YEAR_WEEKS * back + near) for back in range(1, years + 1) for near in range(-near_weeks, near_weeks + 1)
    ]
    similar = daily.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("issue_date")
    ).select("issue_date", F.explode(F.array(*[F.date_sub("issue_date", s) for s in shifts])).alias("_like"))
    # Days after the last known one, or before the first, say nothing; known days without tickets count as 0.
    similar = similar.where((F.col("_like") >= F.lit(learn_from)) & (F.col("_like") < F.lit(first)))
    totals = learned.groupBy(day.alias("_like")).agg(F.sum("n").alias("_total"))
    expected = (
        similar.join(totals, "_like", "left")
        .groupBy("issue_date")
        .agg(F.avg(F.coalesce("_total", F.lit(0))).alias("_expected"))
    )
    return (
        areas.join(expected, "issue_date", "left")
        .join(daily, ["area", "issue_date"], "left")
        .select(
            "area",
            "issue_date",
            (F.col("_level") * F.coalesce("_expected", F.lit(0.0))).alias("forecast"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        )
    )
