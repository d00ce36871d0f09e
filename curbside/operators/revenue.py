"""Assessed fine revenue: one fine per ticket, taken from the fine schedule.

Money is summed as exact decimals (decimal(22,2)); ratios are doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators.distributions import grand_total, share_of
from curbside.operators.lookups import listed_codes
from curbside.schema import REVENUE_TYPE


def revenue_sum(col: str = "fine_amount") -> Column:
    """Exact sum of priced fines, 0.00 when none is priced."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(REVENUE_TYPE)


def revenue_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("fine_amount").isNull()).alias("n_unpriced"),
        revenue_sum().alias("revenue"),
    ]


def _with_avg(df: DataFrame) -> DataFrame:
    priced = F.col("n") - F.col("n_unpriced")
    return df.withColumn("avg_fine", F.try_divide(F.col("revenue").cast("double"), priced.cast("double")))


def revenue(v: DataFrame, by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """``(*by, n, n_unpriced, revenue, avg_fine)``; one row in total when ``by`` is empty.

    avg_fine averages priced tickets only; it is null when none is priced.
    """
    agg = v.groupBy(*by).agg(*revenue_measures()) if by else v.agg(*revenue_measures())
    return _with_avg(agg)


def revenue_by_month(v: DataFrame) -> DataFrame:
    """Monthly revenue with the running total of the calendar year."""
    monthly = v.groupBy("month_start").agg(F.count(F.lit(1)).alias("n"), revenue_sum().alias("revenue"))
    ytd = Window.partitionBy(F.year("month_start")).orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.withColumn("ytd_revenue", F.sum("revenue").over(ytd).cast(REVENUE_TYPE))


def by_fine_level(v: DataFrame) -> DataFrame:
    """Ticket volume, distinct codes and revenue at each fine amount (null included)."""
    levels = v.groupBy("fine_amount").agg(
        F.count_distinct("violation_code").alias("n_codes"),
        F.count(F.lit(1)).alias("n"),
        revenue_sum().alias("revenue"),
    )
    return levels.select(
        "fine_amount", "n_codes", "n", share_of("n", grand_total()).alias("share"), "revenue"
    )


def fine_frequency_corr(v: DataFrame, fine_schedule: DataFrame) -> DataFrame:
    """Pearson correlation of a priced code's fine with its ticket count.

    Scheduled codes with no tickets count 0. r is null with fewer than two
    codes or when either side is constant.
    """
    counts = v.groupBy("violation_code").agg(F.count(F.lit(1)).alias("y"))
    priced = fine_schedule.where(F.col("fine_amount").isNotNull()).select(
        "violation_code", F.col("fine_amount").cast("double").alias("x")
    )
    codes = priced.join(counts, "violation_code", "left").select("x", F.coalesce("y", F.lit(0)).cast("double").alias("y"))
    stats = codes.agg(
        F.count(F.lit(1)).alias("n_codes"),
        F.covar_pop("x", "y").alias("cov"),
        F.stddev_pop("x").alias("sx"),
        F.stddev_pop("y").alias("sy"),
    )
    r = F.when(F.col("n_codes") >= 2, F.try_divide(F.col("cov"), F.col("sx") * F.col("sy")))
    return stats.select(F.col("n_codes").cast("bigint"), r.alias("r"))


def revenue_pareto_by_code(v: DataFrame) -> DataFrame:
    """Revenue per priced code with its rank and cumulative share of priced revenue."""
    codes = (
        v.where(F.col("fine_amount").isNotNull())
        .groupBy("violation_code", "description")
        .agg(F.count(F.lit(1)).alias("n"), revenue_sum().alias("revenue"))
    )
    total = F.sum("revenue").over(Window.partitionBy())
    running = Window.orderBy(F.col("revenue").desc(), F.col("violation_code").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_share = codes.withColumn(
        "revenue_share",
        F.when(total != 0, F.col("revenue").cast("double") / total.cast("double")),
    )
    return with_share.select(
        "violation_code",
        "description",
        "n",
        "revenue",
        "revenue_share",
        F.rank().over(Window.orderBy(F.col("revenue").desc())).alias("rank"),
        F.sum("revenue_share").over(running).alias("cum_share"),
    )


def unpriced_codes_report(v: DataFrame, fine_schedule: DataFrame) -> DataFrame:
    """Codes ticketed without a fine; listed says whether the schedule names them."""
    codes = (
        v.where(F.col("fine_amount").isNull())
        .groupBy("violation_code")
        .agg(F.count(F.lit(1)).alias("n"), F.min("issue_date").alias("first_date"), F.max("issue_date").alias("last_date"))
    )
    return codes.join(listed_codes(fine_schedule), "violation_code", "left").select(
        "violation_code", F.coalesce("listed", F.lit(False)).alias("listed"), "n", "first_date", "last_date"
    )
