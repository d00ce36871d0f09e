"""What each ticket was fined, what was booked on it and what is still owed.

The fine of a ticket is the one in force on its issue date, taken from the dated
fine register rather than from today's schedule. Bookings are summed per ticket
before they meet the tickets, so a ticket with very many bookings stays one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.calendar import month_start
from curbside.functions.cleaning import clean_id
from curbside.schema import REVENUE_TYPE

#: Account columns and the kind of booking each one sums.
BOOKING_KINDS = {
    "penalties": "PENALTY",
    "reductions": "REDUCTION",
    "payments": "PAYMENT",
    "refunds": "REFUND",
}

#: Days after issue for which the collection curve tells what had come in.
COLLECTION_DAYS = (30, 90, 365)


def _money(value: Column) -> Column:
    return F.coalesce(value, F.lit(0)).cast(REVENUE_TYPE)


def attach_fine_in_force(tickets: DataFrame, fine_changes: DataFrame) -> DataFrame:
    """Add ``fine``: the amount that held for the ticket's code on its issue date, or null.

    The register becomes one row per code with its dated amounts in order, so the
    join keeps one row per ticket. A later entry for the same date overrides.
    """
    terms = fine_changes.groupBy("violation_code").agg(
        F.sort_array(F.collect_list(F.struct("effective_from", "change_id", "fine_amount"))).alias("_terms")
    )
    in_force = F.filter("_terms", lambda term: term["effective_from"] <= F.col("issue_date"))
    return (
        tickets.join(terms, "violation_code", "left")
        .withColumn("fine", F.try_element_at(in_force, F.lit(-1))["fine_amount"].cast("decimal(12,2)"))
        .drop("_terms")
    )


def entry_fault() -> Column:
    """Why a booking cannot count whatever the tickets are, or null."""
    return (
        F.when(F.col("amount").isNull(), F.lit("no_amount"))
        .when(clean_id("violation_id").isNull(), F.lit("no_ticket_number"))
        .when(~F.coalesce(F.col("kind").isin(*BOOKING_KINDS.values()), F.lit(False)), F.lit("unknown_kind"))
    )


def usable_entries(entries: DataFrame) -> DataFrame:
    """Bookings with an amount, a known kind and a ticket number, which is cleaned as the tickets' is."""
    return entries.where(entry_fault().isNull()).withColumn("violation_id", clean_id("violation_id"))


def ticket_accounts(tickets: DataFrame, fine_changes: DataFrame, entries: DataFrame, *more: str) -> DataFrame:
    """One account per ticket: fine in force, sums of bookings by kind, and the balance.

    A balance below zero means that more was paid than owed. ``more`` names columns of
    ``tickets`` to keep behind these.
    """
    booked = usable_entries(entries).groupBy("violation_id").agg(
        *[F.sum(F.when(F.col("kind") == kind, F.col("amount"))).alias(name) for name, kind in BOOKING_KINDS.items()]
    )
    needed = dict.fromkeys(["violation_id", "issue_date", "violation_code", *more])
    fined = attach_fine_in_force(tickets.select(*needed), fine_changes)
    settled = fined.join(booked, "violation_id", "left").withColumns({c: _money(F.col(c)) for c in BOOKING_KINDS})
    owed = _money(F.col("fine")) + F.col("penalties") - F.col("reductions")
    balance = owed - F.col("payments") + F.col("refunds")
    return settled.select(
        "violation_id", "issue_date", "fine", *BOOKING_KINDS, balance.cast(REVENUE_TYPE).alias("balance"), *more
    )


def unbooked_entries(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Bookings that count on no account, as delivered, with the first reason in ``reject_reason``."""
    known = accounts.select(F.col("violation_id").alias("_ticket"))
    fault = F.coalesce(entry_fault(), F.when(F.col("_ticket").isNull(), F.lit("unknown_ticket")))
    return (
        entries.join(known, clean_id(entries["violation_id"]) == F.col("_ticket"), "left")
        .withColumn("reject_reason", fault)
        .where(F.col("reject_reason").isNotNull())
        .drop("_ticket")
    )


def collection_curve(accounts: DataFrame, entries: DataFrame) -> DataFrame:
    """Assessed and collected revenue per month of issue, and what came in within set numbers of days.

    Only a month's sums are joined: payments are added up per month of issue first.
    """
    month = month_start("issue_date").alias("month_start")
    assessed = _money(F.col("fine")) + F.col("penalties") - F.col("reductions")
    months = accounts.groupBy(month).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(assessed).alias("assessed"),
        F.sum(F.col("payments") - F.col("refunds")).alias("collected"),
    )
    paid = usable_entries(entries).where(F.col("kind").isin("PAYMENT", "REFUND"))
    signed = F.when(F.col("kind") == "PAYMENT", F.col("amount")).otherwise(-F.col("amount"))
    age = F.date_diff("entry_date", "issue_date")
    early = (
        paid.join(accounts.select("violation_id", "issue_date"), "violation_id")
        .groupBy(month)
        .agg(*[F.sum(F.when(age <= days, signed)).alias(f"collected_{days}") for days in COLLECTION_DAYS])
    )
    sums = ["assessed", *[f"collected_{days}" for days in COLLECTION_DAYS], "collected"]
    return months.join(early, "month_start", "left").select(
        "month_start", "n", *[_money(F.col(c)).alias(c) for c in sums]
    )


def appeal_outcomes(accounts: DataFrame, *by: str) -> DataFrame:
    """How often tickets are reduced at a hearing, by the given columns of the accounts.

    ``n_reduced`` counts tickets with any reduction and ``n_cancelled`` those reduced by
    all that was assessed; ``share_reduced`` is the reduced part of all ``n`` tickets.
    """
    assessed = _money(F.col("fine")) + F.col("penalties")
    reduced = F.col("reductions") > 0
    return (
        accounts.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(reduced).alias("n_reduced"),
            F.count_if(reduced & (F.col("reductions") >= assessed)).alias("n_cancelled"),
            F.sum("reductions").cast(REVENUE_TYPE).alias("reductions"),
        )
        .withColumn("share_reduced", F.col("n_reduced") / F.col("n"))
    )


def fine_changes_in_effect(fine_changes: DataFrame) -> DataFrame:
    """Dates on which a code's fine became another: ``old_fine`` and ``new_fine``.

    An entry that repeats the fine in force is no change, and neither is a code's first entry.
    """
    same_date = Window.partitionBy("violation_code", "effective_from").orderBy(F.col("change_id").desc())
    by_date = Window.partitionBy("violation_code").orderBy("effective_from")
    valid = fine_changes.withColumn("_rank", F.row_number().over(same_date)).where(F.col("_rank") == 1)
    steps = valid.withColumns(
        {"old_fine": F.lag("fine_amount").over(by_date), "_step": F.row_number().over(by_date)}
    )
    changed = (F.col("_step") > 1) & ~F.col("old_fine").eqNullSafe(F.col("fine_amount"))
    return steps.where(changed).select(
        "violation_code", "effective_from", "old_fine", F.col("fine_amount").alias("new_fine")
    )


def fine_change_impact(tickets: DataFrame, fine_changes: DataFrame, days: int = 90) -> DataFrame:
    """Tickets of a code in the ``days`` before and after its fine changed, and their share of all tickets.

    Tickets are counted per code and date once. Each change is then spread over the
    dates around it, so both joins are on equal keys. The comparison shows
    association, not cause.
    """
    per_day = tickets.groupBy("violation_code", "issue_date").agg(F.count(F.lit(1)).alias("_n"))
    all_codes = per_day.groupBy("issue_date").agg(F.sum("_n").alias("_all"))
    around = fine_changes_in_effect(fine_changes).withColumn(
        "issue_date",
        F.explode(F.sequence(F.date_sub("effective_from", days), F.date_add("effective_from", days - 1))),
    )
    after = F.col("issue_date") >= F.col("effective_from")
    sums = (
        around.join(all_codes, "issue_date", "left")
        .join(per_day, ["violation_code", "issue_date"], "left")
        .groupBy("violation_code", "effective_from", "old_fine", "new_fine")
        .agg(
            F.coalesce(F.sum(F.when(~after, F.col("_n"))), F.lit(0)).alias("n_before"),
            F.coalesce(F.sum(F.when(after, F.col("_n"))), F.lit(0)).alias("n_after"),
            F.sum(F.when(~after, F.col("_all"))).alias("_all_before"),
            F.sum(F.when(after, F.col("_all"))).alias("_all_after"),
        )
    )
    shares = sums.withColumns(
        {
            "share_before": F.try_divide("n_before", "_all_before"),
            "share_after": F.try_divide("n_after", "_all_after"),
        }
    )
    return shares.withColumn("ratio", F.try_divide("share_after", "share_before")).drop("_all_before", "_all_after")
