"""When tickets are written: peaks, trends, moving totals and anomalies.

Every window here runs over already aggregated rows (per hour, date, month
or year, within a bounded dimension such as an area or a code).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators.distributions import ranked_within, share_of, without_unknown


def _counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def peak_periods(v: DataFrame, grain: str, within: tuple[str, ...] = (), k: int = 1) -> DataFrame:
    """Busiest values of ``grain`` (overall or per ``within`` group), ties kept."""
    counts = _counts(v.where(F.col(grain).isNotNull()), *within, grain)
    return ranked_within(counts, list(within), [F.col("n").desc()], max_rank=k)


def peaks_by_grain(v: DataFrame) -> DataFrame:
    """Busiest hour, date, weekday, month and year over all tickets, ties kept.

    Tickets are counted by date and hour once; each grain adds up those counts.
    """
    grains = {"hour": "issue_hour", "date": "issue_date", "weekday": "issue_weekday", "month": "issue_month", "year": "issue_year"}
    periods = [F.struct(F.lit(grain).alias("grain"), F.col(c).cast("string").alias("period")) for grain, c in grains.items()]
    counts = _counts(v, *grains.values()).select(F.inline(F.array(*periods)), "n").where(F.col("period").isNotNull())
    counts = counts.groupBy("grain", "period").agg(F.sum("n").alias("n"))
    of_grain = Window.partitionBy("grain")
    counts = counts.withColumns({"most": F.max("n").over(of_grain), "all": F.sum("n").over(of_grain)})
    return counts.where(F.col("n") == F.col("most")).select("grain", "period", "n", (F.col("n") / F.col("all")).alias("share"))


def weekday_hour_heatmap(v: DataFrame) -> DataFrame:
    """All 168 (weekday, hour) cells with counts, empty cells included."""
    spark = v.sparkSession
    grid = spark.range(0, 7 * 24).select(
        (F.col("id") / 24 + 1).cast("int").alias("issue_weekday"), (F.col("id") % 24).cast("int").alias("issue_hour")
    )
    counts = _counts(v.where(F.col("issue_hour").isNotNull()), "issue_weekday", "issue_hour")
    cells = grid.join(counts, ["issue_weekday", "issue_hour"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    return cells.select(
        "issue_weekday", "issue_hour", "n", share_of("n", F.sum("n").over(Window.partitionBy())).alias("share")
    )


def code_hour_profile(v: DataFrame) -> DataFrame:
    """Per violation code: its busiest hour (earliest on ties) and how concentrated it is."""
    counts = _counts(
        without_unknown(v.where(F.col("issue_hour").isNotNull()), "violation_code"), "violation_code", "issue_hour"
    )
    # The greatest (count, -hour) pair is the busiest hour, the earliest on ties.
    per_code = counts.groupBy("violation_code").agg(
        F.sum("n").alias("n"), F.max(F.struct(F.col("n").alias("cnt"), (-F.col("issue_hour")).alias("neg_hour"))).alias("best")
    )
    return per_code.select(
        "violation_code",
        F.col("n").cast("bigint").alias("n"),
        (-F.col("best.neg_hour")).cast("int").alias("peak_hour"),
        F.col("best.cnt").alias("n_peak"),
        share_of("best.cnt", F.col("n")).alias("peak_share"),
    )


def code_month_trend(v: DataFrame) -> DataFrame:
    """Monthly count per code and its change from the calendar month before."""
    counts = _counts(v, "violation_code", "month_start")
    w = Window.partitionBy("violation_code").orderBy("month_start")
    adjacent = F.lag("month_start").over(w) == F.add_months(F.col("month_start"), -1)
    prev_n = F.when(adjacent, F.lag("n").over(w)).otherwise(F.lit(0))
    out = counts.withColumn("prev_n", prev_n.cast("bigint"))
    return out.select("violation_code", "month_start", "n", "prev_n", (F.col("n") - F.col("prev_n")).alias("change"))


def area_year_over_year(v: DataFrame) -> DataFrame:
    """Change of each area's ticket volume on the previous calendar year."""
    counts = _counts(v, "area", "issue_year")
    w = Window.partitionBy("area").orderBy("issue_year")
    prev_n = F.when(F.lag("issue_year").over(w) == F.col("issue_year") - 1, F.lag("n").over(w))
    out = counts.withColumn("prev_n", prev_n)
    return out.select(
        "area",
        "issue_year",
        "n",
        "prev_n",
        F.try_divide((F.col("n") - F.col("prev_n")).cast("double"), F.col("prev_n").cast("double")).alias("yoy"),
    )


def area_rank_by_year(v: DataFrame) -> DataFrame:
    """Yearly rank of each area and its move since the year before."""
    counts = _counts(without_unknown(v, "area"), "issue_year", "area")
    ranked = counts.withColumn("rank", F.rank().over(Window.partitionBy("issue_year").orderBy(F.col("n").desc())))
    w = Window.partitionBy("area").orderBy("issue_year")
    prev_rank = F.when(F.lag("issue_year").over(w) == F.col("issue_year") - 1, F.lag("rank").over(w))
    out = ranked.withColumn("prev_rank", prev_rank)
    return out.select(
        "issue_year", "area", "n", "rank", "prev_rank", (F.col("prev_rank") - F.col("rank")).alias("rank_change")
    )


def rolling_7day_by_area(v: DataFrame) -> DataFrame:
    """Seven-day moving totals per area over every date of the area's span."""
    counts = _counts(without_unknown(v, "area"), "area", "issue_date")
    spans = counts.groupBy("area").agg(F.min("issue_date").alias("lo"), F.max("issue_date").alias("hi"))
    days = spans.select("area", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("issue_date"))
    daily = days.join(counts, ["area", "issue_date"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    # The dates of an area are consecutive, so six rows back is six days back.
    week = Window.partitionBy("area").orderBy("issue_date").rowsBetween(-6, Window.currentRow)
    return daily.select(
        "area",
        "issue_date",
        "n",
        F.sum("n").over(week).alias("n_7d"),
        (F.sum("n").over(week) / F.lit(7.0)).alias("avg_7d"),
    )


def daily_anomaly_flags(v: DataFrame) -> DataFrame:
    """Dates whose count is more than three standard deviations off their weekday's mean."""
    counts = _counts(v, "issue_date", "issue_weekday")
    wd = Window.partitionBy("issue_weekday")
    stats = counts.withColumns({"mean": F.avg("n").over(wd), "sd": F.stddev_pop("n").over(wd)})
    z = F.when(F.col("sd") != 0, (F.col("n") - F.col("mean")) / F.col("sd"))
    out = stats.withColumn("z", z)
    return out.select(
        "issue_date", "issue_weekday", "n", "mean", "sd", "z",
        F.coalesce(F.abs(F.col("z")) > 3, F.lit(False)).alias("anomaly"),
    )


def vehicle_type_trend(v: DataFrame) -> DataFrame:
    """Monthly count per vehicle type on the full grid of months, empty months 0.

    The grid is generated per type from the overall span, so no cross join is
    needed; the window over type rows is bounded by the number of types.
    """
    counts = _counts(v, "vehicle_type", "month_start")
    types = counts.groupBy("vehicle_type").agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    everyone = Window.partitionBy()
    spans = types.select(
        "vehicle_type", F.min("lo").over(everyone).alias("first"), F.max("hi").over(everyone).alias("last")
    )
    grid = spans.select(
        "vehicle_type", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    full = grid.join(counts, ["vehicle_type", "month_start"], "left").withColumn(
        "n", F.coalesce("n", F.lit(0)).cast("bigint")
    )
    w = Window.partitionBy("vehicle_type").orderBy("month_start")
    return full.select("vehicle_type", "month_start", "n", (F.col("n") - F.lag("n").over(w)).alias("change"))
