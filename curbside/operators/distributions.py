"""Counts over one dimension, shares and rankings.

Every function aggregates first: ticket rows are combined map-side by the
partial aggregate and only one row per key crosses the shuffle. Windows then
run on these aggregated rows. A window without a partition key is used only
where the number of keys is bounded by the dimension (hours, areas, codes,
dates of a calendar), never over tickets or vehicles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.schema import UNKNOWN


def share_of(n: Column | str, total: Column) -> Column:
    """n / total as a double; null when total is 0."""
    num = F.col(n) if isinstance(n, str) else n
    return F.try_divide(num.cast("double"), total.cast("double"))


def grand_total(col: str = "n") -> Column:
    """Sum of ``col`` over all aggregated rows."""
    return F.sum(col).over(Window.partitionBy())


def distribution(v: DataFrame, *keys: str) -> DataFrame:
    """``(*keys, n, share)``: ticket count per key and its share of all rows.

    Null and UNKNOWN keys are ordinary groups, so n adds up to the input rows.
    """
    counts = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", share_of("n", grand_total()))


def within_share(counts: DataFrame, group: list[str]) -> DataFrame:
    """Add ``share``: n over the sum of n within the same ``group``."""
    return counts.withColumn("share", share_of("n", F.sum("n").over(Window.partitionBy(*group))))


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """First k rows in ``order``; planned as a distributed take-ordered."""
    return df.orderBy(*order).limit(k)


def ranked_within(df: DataFrame, group: list[str], order: list[Column], max_rank: int | None = None) -> DataFrame:
    """Add ``rank`` (ties share a rank, the next one skips) within ``group``.

    With ``max_rank`` only rows ranked up to it are kept; Catalyst turns the
    comparison into a group limit that trims each partition before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    out = df.withColumn("rank", F.rank().over(w))
    if max_rank is not None:
        out = out.where(F.col("rank") <= max_rank)
    return out


def top_with_ties(df: DataFrame, value: str, k: int) -> DataFrame:
    """Rows whose ``rank()`` by ``value`` descending is at most k, with ``rank``.

    Works for any number of rows: the k largest distinct values are found with
    a distributed take-ordered, their ranks are computed over at most k rows,
    and the result is joined back with a broadcast of those k rows. No step
    moves all rows to one task. Rows with a null ``value`` are never ranked.
    """
    levels = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    top_levels = levels.orderBy(F.col(value).desc()).limit(k)
    w = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = top_levels.select(
        value, (F.coalesce(F.sum("_cnt").over(w), F.lit(0)) + 1).cast("int").alias("rank")
    ).where(F.col("rank") <= k)
    return df.join(F.broadcast(ranks), value, "inner")


def without_unknown(df: DataFrame, *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) != F.lit(UNKNOWN))
    return df.where(cond)
