"""Multi-dimensional exploration: subtotals, slices and the headline row."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.cleaning import clean_text
from curbside.operators.revenue import revenue_sum
from curbside.schema import REVENUE_TYPE, UNKNOWN


def _leaves(v: DataFrame, dims: list[str], *more: Column) -> DataFrame:
    """Tickets aggregated by all of ``dims``; subtotals of these copy far fewer rows than the tickets are."""
    return v.groupBy(*dims).agg(F.count(F.lit(1)).alias("n"), F.sum("fine_amount").alias("fines"), *more)


def explore(v: DataFrame, dims: list[str], mode: str = "cube") -> DataFrame:
    """Counts and revenue over ``dims`` with subtotals.

    mode is ``cube`` (all subtotals), ``rollup`` (hierarchical) or ``group``
    (no subtotals). grouping_id has bit 2**(len-1-i) set when dims[i] is
    rolled up; it is 0 for plain groups.
    """
    leaves = _leaves(v, dims)
    if mode == "group":
        return leaves.select(*dims, F.lit(0).alias("grouping_id"), "n", F.coalesce("fines", F.lit(0)).cast(REVENUE_TYPE).alias("revenue"))
    grouped = {"cube": leaves.cube, "rollup": leaves.rollup}[mode](*dims)
    return grouped.agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("n").alias("n"),
        revenue_sum("fines").alias("revenue"),
    ).select(*dims, "grouping_id", "n", "revenue")


def explore_rollup_calendar(v: DataFrame) -> DataFrame:
    """Year, month and date totals, labelled by level."""
    rolled = explore(v, ["issue_year", "issue_month", "issue_date"], mode="rollup")
    level = (
        F.when(F.col("grouping_id") == 0, F.lit("date"))
        .when(F.col("grouping_id") == 1, F.lit("month"))
        .when(F.col("grouping_id") == 3, F.lit("year"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(level.alias("level"), "issue_year", "issue_month", "issue_date", "n", "revenue")


def slice_violations(
    v: DataFrame,
    start: date | str | None = None,
    end: date | str | None = None,
    **dims: str | list[str] | tuple[str, ...],
) -> DataFrame:
    """Tickets issued in ``[start, end)`` whose dimensions take the given values.

    Values are cleaned like the table's own (trimmed, upper-case); rows whose
    constrained column is null or UNKNOWN never match. When the table is read
    from storage partitioned by issue_year, the added year bounds let Spark
    skip whole partitions.
    """
    cond = F.lit(True)
    if start is not None:
        lo = F.lit(start).cast("date")
        cond = cond & (F.col("issue_date") >= lo) & (F.col("issue_year") >= F.year(lo))
    if end is not None:
        hi = F.lit(end).cast("date")
        cond = cond & (F.col("issue_date") < hi) & (F.col("issue_year") <= F.year(hi))
    for col_name, wanted in dims.items():
        values = [wanted] if isinstance(wanted, str) else list(wanted)
        cleaned = [clean_text(F.lit(x)) for x in values]
        cond = cond & F.col(col_name).isin(*cleaned) & (F.col(col_name) != F.lit(UNKNOWN))
    return v.where(cond)


# Grouping sets of the headline row, with their grouping_id over
# (area, violation_code, issue_hour, issue_weekday, agency).
_HEADLINE_DIMS = ["area", "violation_code", "issue_hour", "issue_weekday", "agency"]


def _gid_of(dim: str | None) -> int:
    """grouping_id of the set that keeps only ``dim`` (None: the grand total)."""
    full = (1 << len(_HEADLINE_DIMS)) - 1
    if dim is None:
        return full
    return full ^ (1 << (len(_HEADLINE_DIMS) - 1 - _HEADLINE_DIMS.index(dim)))


def dashboard_headline(v: DataFrame) -> DataFrame:
    """One row: volume, revenue, span and the leading area, code, hour, weekday and agency.

    All figures come from one pass over the tickets: a grouping-sets
    aggregation counts each dimension separately, then a single small
    aggregation over those counts picks the leaders (ties to the smallest value).
    """
    sets = [[d] for d in _HEADLINE_DIMS] + [[]]
    leaves = _leaves(v, _HEADLINE_DIMS, F.min("issue_date").alias("first_date"), F.max("issue_date").alias("last_date"))
    counts = leaves.groupingSets(sets, *_HEADLINE_DIMS).agg(
        F.grouping_id().alias("gid"),
        F.sum("n").alias("n"),
        revenue_sum("fines").alias("revenue"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    gid = F.col("gid")

    def leader(dim: str, exclude_unknown: bool) -> Column:
        ok = (gid == _gid_of(dim)) & F.col(dim).isNotNull()
        if exclude_unknown:
            ok = ok & (F.col(dim) != F.lit(UNKNOWN))
        # Smallest (-n, value): most tickets first, then the smallest value.
        return F.min(F.when(ok, F.struct((-F.col("n")).alias("neg_n"), F.col(dim).alias("v"))))["v"]

    total = gid == _gid_of(None)
    return counts.agg(
        F.max(F.when(total, F.col("n"))).alias("n_tickets"),
        F.count_if((gid == _gid_of("area")) & (F.col("area") != F.lit(UNKNOWN))).alias("n_areas"),
        F.max(F.when(total, F.col("revenue"))).alias("revenue"),
        F.max(F.when(total, F.col("first_date"))).alias("first_date"),
        F.max(F.when(total, F.col("last_date"))).alias("last_date"),
        leader("area", True).alias("top_area"),
        leader("violation_code", True).alias("top_code"),
        leader("issue_hour", False).alias("peak_hour"),
        leader("issue_weekday", False).alias("peak_weekday"),
        leader("agency", True).alias("top_agency"),
    )
