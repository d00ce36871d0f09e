"""Distinct counts, percentiles and frequent values that stay cheap as data grows.

Fine percentiles use Spark's quantile sketch, a mergeable partial aggregate,
so each task ships one small sketch per group instead of the values. Distinct
plates and frequent streets are counted exactly with map-side combining,
which is as cheap here and meets any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch. The promised
# bound is 5%, five standard errors away.
DISTINCT_RSD = 0.01

# Accuracy of the quantile sketch: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_plates(v: DataFrame, by: str, method: str = "exact") -> DataFrame:
    """``(by, n, est_plates)``: rows and distinct plates per group.

    ``exact`` (the default) counts in two aggregation steps: first per
    (group, plate), which the partial aggregate combines map-side, so even a
    plate on a large share of all rows sends one row per task; then per group.
    ``sketch`` uses HyperLogLog++ (one fixed-size sketch per group and task).
    The sketch is cheaper for groups of thousands of plates, but in a group of
    a few dozen one register collision already costs more than 5%, so the
    reports use the exact method.
    """
    plated = v.where(F.col("plate_id").isNotNull())
    if method == "sketch":
        return plated.groupBy(by).agg(
            F.count(F.lit(1)).alias("n"),
            F.approx_count_distinct("plate_id", rsd=DISTINCT_RSD).cast("double").alias("est_plates"),
        )
    per_plate = plated.groupBy(by, "plate_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_plate.groupBy(by).agg(
        F.sum("rows").cast("bigint").alias("n"), F.count(F.lit(1)).cast("double").alias("est_plates")
    )


def approx_fine_percentiles(v: DataFrame, by: str = "area") -> DataFrame:
    """Approximate median and 90th percentile of fines per group."""
    q = F.percentile_approx("fine_amount", [0.5, 0.9], PERCENTILE_ACCURACY)
    per = (
        v.where(F.col("fine_amount").isNotNull())
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("n_priced"), q.alias("q"))
    )
    return per.select(
        by,
        "n_priced",
        F.col("q")[0].cast("decimal(12,2)").alias("p50"),
        F.col("q")[1].cast("decimal(12,2)").alias("p90"),
    )


def frequent_streets(v: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Streets carrying at least ``min_share`` of the tickets with a street, with counts.

    Counting is exact: the partial aggregate combines each task's rows per
    street before the shuffle, which is as cheap as a sketch here and meets any
    error bound. The total is a scalar subquery over the same aggregation.
    """
    streets = v.where(F.col("street_name").isNotNull()).groupBy("street_name").agg(F.count(F.lit(1)).alias("est_n"))
    total = streets.agg(F.sum("est_n")).scalar()
    return streets.where(F.col("est_n") >= F.lit(min_share) * total)
