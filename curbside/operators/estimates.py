"""Statistical estimates on ticket counts and accounts.

Tickets are summed by Spark first. What an estimate then works on is bounded by the
calendar and by the fine register, however many tickets there are.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators.accounts import BOOKING_KINDS, attach_fine_in_force, usable_entries
from curbside.schema import UNKNOWN

#: What a booking of each kind does to the balance of a ticket.
_SIGNS = {"penalties": 1, "reductions": -1, "payments": -1, "refunds": 1}


def time_to_payment(tickets: DataFrame, fine_changes: DataFrame, entries: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of fined tickets still unsettled, per violation code and days since issue.

    A ticket is settled on the first day at whose end nothing is owed. Tickets that are
    still open count as watched up to the last booking, so that recent ones don't pass for unpaid.
    """
    end = entries.agg(F.max("entry_date")).scalar()
    signed = F.lit(None).cast("decimal(12,2)")
    for name, kind in BOOKING_KINDS.items():
        signed = F.when(F.col("kind") == kind, F.col("amount") * _SIGNS[name]).otherwise(signed)
    booked = usable_entries(entries).groupBy("violation_id", "entry_date").agg(F.sum(signed).alias("change"))
    fined = attach_fine_in_force(tickets.select("violation_id", "issue_date", "violation_code"), fine_changes)
    fined = fined.where((F.col("fine") > 0) & (F.col("issue_date") <= end))
    # Sums per ticket and date first: a ticket has no more of them than the calendar has days.
    by_date = Window.partitionBy("violation_id").orderBy("entry_date")
    settled = (
        booked.join(fined.select("violation_id", "fine"), "violation_id")
        .withColumn("balance", F.col("fine") + F.sum("change").over(by_date))
        .where("balance <= 0")
        .groupBy("violation_id")
        .agg(F.min("entry_date").alias("settled_on"))
    )
    days = F.greatest(F.lit(0), F.date_diff(F.coalesce("settled_on", end), "issue_date"))
    times = (
        fined.join(settled, "violation_id", "left")
        .groupBy("violation_code", days.alias("days"))
        .agg(F.count(F.lit(1)).alias("n"), F.count("settled_on").alias("n_settled"))
    )
    later = Window.partitionBy("violation_code").orderBy(F.desc("days"))
    so_far = Window.partitionBy("violation_code").orderBy("days")
    return (
        times.withColumn("n_at_risk", F.sum("n").over(later))
        .where("n_settled > 0")
        .withColumn("unpaid_share", F.product(1 - F.col("n_settled") / F.col("n_at_risk")).over(so_far))
        .select("violation_code", "days", "n_at_risk", "n_settled", "unpaid_share")
    )


def cells_by_fine_period(tickets: DataFrame, fine_changes: DataFrame, first: date, last: date) -> DataFrame:
    """Tickets per violation code and period, where no fine changes within a period.

    One row per code of the register and period with a fine above 0: ``violation_code``, ``period`` (its
    first day), ``fine`` and ``n``. Days within a period differ only in how many tickets they have in all.
    """
    # The register is small and does not grow with the tickets.
    changes = fine_changes.where(F.col("effective_from").between(first, last)).select("effective_from").distinct().collect()
    starts = F.array(*[F.lit(day) for day in sorted({first, *(r["effective_from"] for r in changes)})])
    codes = fine_changes.select("violation_code").distinct()
    cells = attach_fine_in_force(codes.withColumn("issue_date", F.explode(starts)), fine_changes)
    per_day = tickets.where(F.col("issue_date").between(first, last)).groupBy("violation_code", "issue_date").agg(F.count(F.lit(1)).alias("n"))
    period = F.element_at(F.filter(starts, lambda start: start <= F.col("issue_date")), -1)
    counts = per_day.groupBy("violation_code", period.alias("issue_date")).agg(F.sum("n").alias("n"))
    return (
        cells.where("fine > 0")
        .join(counts, ["violation_code", "issue_date"], "left")
        .select("violation_code", F.col("issue_date").alias("period"), "fine", F.coalesce("n", F.lit(0)).alias("n"))
    )


def _demeaned(weights: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``values`` less the row and column effects that fit them best under ``weights``."""
    rows, columns = weights.sum(axis=1), weights.sum(axis=0)
    # Normal equations of the column effects, with the row effects solved for.
    share = weights / rows[:, None]
    system = np.diag(columns) - weights.T @ share
    target = (weights * values).sum(axis=0) - share.T @ (weights * values).sum(axis=1)
    effect = np.linalg.lstsq(system, target, rcond=None)[0]
    left = values - effect
    return left - (weights * left).sum(axis=1, keepdims=True) / rows[:, None]


def fit_fine_effect(n: np.ndarray, fine: np.ndarray, steps: int = 200) -> tuple[float | None, float | None]:
    """Poisson fit of counts (codes x periods) by ln(fine), with free code and period levels.

    ``fine`` is 0 where a cell is left out. Returns the effect and its standard error,
    clustered by code; both None when the counts don't settle on one finite effect.
    """
    used = fine > 0
    for _ in range(2 * sum(n.shape)):
        # Codes and periods without tickets say nothing.
        keep_rows, keep_columns = (n * used).sum(axis=1) > 0, (n * used).sum(axis=0) > 0
        if keep_rows.all() and keep_columns.all():
            break
        n, fine, used = (a[keep_rows][:, keep_columns] for a in (n, fine, used))
    if not n.size:
        return None, None
    x = np.where(used, np.log(np.where(used, fine, 1.0)), 0.0)
    n = np.where(used, n, 0.0)
    mean = np.where(used, n + n.sum(axis=1, keepdims=True) / used.sum(axis=1, keepdims=True), 0.0) / 2
    log_mean, effect = np.log(np.where(used, mean, 1.0)), 0.0
    for _ in range(steps):
        # Weighted least squares on the working response gives the next effect and levels.
        response = np.where(used, log_mean + (n - mean) / np.where(used, mean, 1.0), 0.0)
        left_x, left_y = _demeaned(mean, x), _demeaned(mean, response)
        information = (mean * left_x**2).sum()
        if information <= 1e-9 * mean.sum():
            return None, None
        new = (mean * left_x * left_y).sum() / information
        fitted = response - (left_y - new * left_x)
        log_mean = np.where(used, np.clip(fitted, -60, 60), 0.0)
        mean = np.where(used, np.exp(log_mean), 0.0)
        if abs(new - effect) < 1e-11 * (1 + abs(new)):
            left_x = _demeaned(mean, x)
            information = (mean * left_x**2).sum()
            scores = (left_x * (n - mean)).sum(axis=1)
            return float(new), float(math.sqrt((scores**2).sum()) / information)
        effect = new
    return None, None


def fine_effect(tickets: DataFrame, fine_changes: DataFrame, first: date, last: date) -> DataFrame:
    """By about how many percent tickets change when the fine rises by 1%, from all dated fine changes together.

    One row: ``effect``, ``std_error``, ``n_codes`` and ``n_tickets``. It shows association, not cause.
    """
    cells = cells_by_fine_period(tickets, fine_changes, first, last).toPandas()
    n, fine = (
        cells.pivot(index="violation_code", columns="period", values=c).fillna(0).to_numpy(dtype=float) for c in ("n", "fine")
    )
    effect, error = fit_fine_effect(n, fine) if len(cells) else (None, None)
    row = (effect, error, int((n.sum(axis=1) > 0).sum()), int(n.sum()))
    return tickets.sparkSession.createDataFrame([row], "effect double, std_error double, n_codes long, n_tickets long")


def cut_levels(x: np.ndarray, shortest: int) -> list[int]:
    """Starts of the periods into which a series falls, each at least ``shortest`` long.

    Least sum of squared distances from the period means plus a price per period after
    the first, which grows with the noise from one value to the next.
    """
    n = len(x)
    price = 3 * math.log(n) * (np.diff(x) ** 2).mean() / 2 if n > 1 else 0.0
    sums, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x**2)])

    # Cheapest periods of the first ``end`` values: cost, number of periods, starts.
    best: dict[int, tuple[float, int, list[int]]] = {0: (0.0, 0, [])}
    for end in range(shortest, n + 1):
        options = []
        for start in [0, *range(shortest, end - shortest + 1)]:
            if start in best and end - start >= shortest:
                spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
                cost, periods, starts = best[start]
                options.append((round(cost + spread + price * (start > 0), 6), periods + 1, [*starts, start]))
        if options:
            best[end] = min(options)
    return best[n][2]


def level_shifts(tickets: DataFrame, first_week: date, weeks: int, shortest: int = 52) -> DataFrame:
    """Periods of lasting level in each agency's weekly number of tickets, with the mean of each.

    Tickets are counted per agency and week by Spark; one series has ``weeks`` values.
    """
    week = F.floor(F.date_diff("issue_date", F.lit(first_week)) / 7).cast("int")
    counts = (
        tickets.where((F.col("agency") != UNKNOWN) & F.col("issue_date").between(first_week, first_week + timedelta(7 * weeks - 1)))
        .groupBy("agency", week.alias("week"))
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def periods(series: pd.DataFrame) -> pd.DataFrame:
        x = np.zeros(weeks)
        x[series["week"]] = series["n"]
        starts = cut_levels(x, shortest)
        ends = [*starts[1:], weeks]
        return pd.DataFrame(
            {
                "agency": series["agency"].iloc[0],
                "first_week": [first_week + timedelta(7 * s) for s in starts],
                "last_week": [first_week + timedelta(7 * (e - 1)) for e in ends],
                "mean_n": [x[s:e].mean() for s, e in zip(starts, ends, strict=True)],
            }
        )

    return counts.groupBy("agency").applyInPandas(periods, "agency string, first_week date, last_week date, mean_n double")
