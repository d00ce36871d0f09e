"""Ticket accounts, and the reports on fines and payments over them, with their reference SQL."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curbside.operators import accounts as acc
from curbside.operators import estimates
from curbside.operators.prepare import current_tickets
from curbside.plans.violations_sql import over_violations
from curbside.sources.processed import write_quarantine
from curbside.sources.storage import new_run_folder
from curbside.sources.tables import read_account_entries, read_fine_changes, read_ticket_raw


def settle_accounts(
    spark: SparkSession, tickets: DataFrame, fine_changes: DataFrame, entries: DataFrame, out_dir: str
) -> DataFrame:
    """Write ``out_dir/accounts`` and, with their reason, bookings on no account to ``out_dir/unbooked``.

    Both replace those of the previous run. Returns the stored accounts.
    """
    path = f"{out_dir}/accounts"
    computed = acc.ticket_accounts(tickets, fine_changes, entries)
    computed.write.mode("overwrite").parquet(path)
    stored = spark.read.schema(computed.schema).parquet(path)
    write_quarantine(acc.unbooked_entries(entries, stored), f"{out_dir}/unbooked")
    return stored


def build_ticket_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the accounts of all tickets of a folder and return the stored table."""
    return settle_accounts(
        spark,
        current_tickets(read_ticket_raw(spark, data_dir)),
        read_fine_changes(spark, data_dir),
        read_account_entries(spark, data_dir),
        new_run_folder(spark, "accounts"),
    )


def revenue_collection_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessed and collected revenue per month of issue, over freshly settled accounts."""
    return acc.collection_curve(build_ticket_accounts(spark, data_dir), read_account_entries(spark, data_dir))


def fine_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets of a code in the 90 days before and after its fine changed."""
    return acc.fine_change_impact(
        current_tickets(read_ticket_raw(spark, data_dir)), read_fine_changes(spark, data_dir)
    )


def appeal_outcomes_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tickets don't hold: reductions granted at hearings, per violation code and agency."""
    by = ("violation_code", "agency")
    accounts = acc.ticket_accounts(
        current_tickets(read_ticket_raw(spark, data_dir)),
        read_fine_changes(spark, data_dir),
        read_account_entries(spark, data_dir),
        *by,
    )
    return acc.appeal_outcomes(accounts, *by)


def time_to_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of fined tickets still unsettled by days since issue, per violation code."""
    return estimates.time_to_payment(
        current_tickets(read_ticket_raw(spark, data_dir)),
        read_fine_changes(spark, data_dir),
        read_account_entries(spark, data_dir),
    )


def fine_effect_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly the fine goes with the number of tickets, from the fine changes of 2021 to 2024."""
    return estimates.fine_effect(
        current_tickets(read_ticket_raw(spark, data_dir)),
        read_fine_changes(spark, data_dir),
        date(2021, 1, 1),
        date(2024, 12, 31),
    )


_ACCOUNTS = """
entries AS (
  SELECT nullif(upper(trim(violation_id)), '') AS violation_id, entry_date, kind, amount
  FROM account_entries WHERE amount IS NOT NULL
),
booked AS (
  SELECT violation_id,
    sum(amount) FILTER (WHERE kind = 'PENALTY') AS penalties,
    sum(amount) FILTER (WHERE kind = 'REDUCTION') AS reductions,
    sum(amount) FILTER (WHERE kind = 'PAYMENT') AS payments,
    sum(amount) FILTER (WHERE kind = 'REFUND') AS refunds
  FROM entries GROUP BY violation_id
),
priced AS (
  SELECT v.violation_id, v.issue_date, (
    SELECT arg_max(struct_pack(fine := f.fine_amount), (f.effective_from, f.change_id))
    FROM fine_changes f
    WHERE f.violation_code = v.violation_code AND f.effective_from <= v.issue_date).fine AS fine
  FROM v
),
accounts AS (
  SELECT p.violation_id, p.issue_date, p.fine,
    CAST(coalesce(b.penalties, 0) AS DECIMAL(22, 2)) AS penalties,
    CAST(coalesce(b.reductions, 0) AS DECIMAL(22, 2)) AS reductions,
    CAST(coalesce(b.payments, 0) AS DECIMAL(22, 2)) AS payments,
    CAST(coalesce(b.refunds, 0) AS DECIMAL(22, 2)) AS refunds,
    CAST(coalesce(p.fine, 0) + coalesce(b.penalties, 0) - coalesce(b.reductions, 0)
      - coalesce(b.payments, 0) + coalesce(b.refunds, 0) AS DECIMAL(22, 2)) AS balance
  FROM priced p LEFT JOIN booked b ON b.violation_id = p.violation_id
)
"""


def _over_accounts(body: str) -> str:
    """Prefix ``body`` with the processed table ``v``, the usable ``entries`` and the ``accounts``."""
    return over_violations("").rstrip() + f",{_ACCOUNTS}{body}"


TICKET_ACCOUNTS_SQL = _over_accounts("SELECT * FROM accounts")

APPEAL_OUTCOMES_SQL = _over_accounts(
    """
SELECT v.violation_code, v.agency, count(*) AS n,
  count(*) FILTER (WHERE a.reductions > 0) AS n_reduced,
  count(*) FILTER (WHERE a.reductions > 0 AND a.reductions >= coalesce(a.fine, 0) + a.penalties) AS n_cancelled,
  CAST(sum(a.reductions) AS DECIMAL(22, 2)) AS reductions,
  count(*) FILTER (WHERE a.reductions > 0) / count(*) AS share_reduced
FROM accounts a JOIN v ON v.violation_id = a.violation_id
GROUP BY v.violation_code, v.agency
"""
)

COLLECTION_CURVE_SQL = _over_accounts(
    """,
paid AS (
  SELECT date_trunc('month', a.issue_date) AS month_start, date_diff('day', a.issue_date, e.entry_date) AS age,
    CASE e.kind WHEN 'PAYMENT' THEN e.amount ELSE -e.amount END AS amount
  FROM entries e JOIN accounts a ON a.violation_id = e.violation_id
  WHERE e.kind IN ('PAYMENT', 'REFUND')
),
early AS (
  SELECT month_start,
    sum(amount) FILTER (WHERE age <= 30) AS c30,
    sum(amount) FILTER (WHERE age <= 90) AS c90,
    sum(amount) FILTER (WHERE age <= 365) AS c365,
    sum(amount) AS collected
  FROM paid GROUP BY month_start
),
months AS (
  SELECT date_trunc('month', issue_date) AS month_start, count(*) AS n,
    sum(coalesce(fine, 0) + penalties - reductions) AS assessed
  FROM accounts GROUP BY ALL
)
SELECT CAST(m.month_start AS DATE) AS month_start, m.n, CAST(m.assessed AS DECIMAL(22, 2)) AS assessed,
  CAST(coalesce(e.c30, 0) AS DECIMAL(22, 2)) AS collected_30,
  CAST(coalesce(e.c90, 0) AS DECIMAL(22, 2)) AS collected_90,
  CAST(coalesce(e.c365, 0) AS DECIMAL(22, 2)) AS collected_365,
  CAST(coalesce(e.collected, 0) AS DECIMAL(22, 2)) AS collected
FROM months m LEFT JOIN early e ON e.month_start = m.month_start
"""
)

FINE_CHANGE_IMPACT_SQL = over_violations(
    """,
valid AS (
  SELECT * FROM fine_changes
  QUALIFY row_number() OVER (PARTITION BY violation_code, effective_from ORDER BY change_id DESC) = 1
),
steps AS (
  SELECT violation_code, effective_from, lag(fine_amount) OVER w AS old_fine, fine_amount AS new_fine,
    row_number() OVER w AS step
  FROM valid WINDOW w AS (PARTITION BY violation_code ORDER BY effective_from)
),
counts AS (
  SELECT s.violation_code, s.effective_from, s.old_fine, s.new_fine,
    count(*) FILTER (WHERE v.violation_code = s.violation_code AND v.issue_date < s.effective_from) AS n_before,
    count(*) FILTER (WHERE v.violation_code = s.violation_code AND v.issue_date >= s.effective_from) AS n_after,
    count(*) FILTER (WHERE v.issue_date < s.effective_from) AS all_before,
    count(*) FILTER (WHERE v.issue_date >= s.effective_from) AS all_after
  FROM steps s
  LEFT JOIN v ON v.issue_date >= s.effective_from - 90 AND v.issue_date < s.effective_from + 90
  WHERE s.step > 1 AND s.old_fine IS DISTINCT FROM s.new_fine
  GROUP BY ALL
)
SELECT violation_code, effective_from, old_fine, new_fine, n_before, n_after,
  n_before / nullif(all_before, 0) AS share_before,
  n_after / nullif(all_after, 0) AS share_after,
  (n_after / nullif(all_after, 0)) / nullif(n_before / nullif(all_before, 0), 0) AS ratio
FROM counts
"""
)

TIME_TO_PAYMENT_SQL = _over_accounts(
    """,
watched AS (SELECT max(entry_date) AS last_day FROM account_entries),
fined AS (
  SELECT a.violation_id, v.violation_code, a.issue_date, a.fine, last_day
  FROM accounts a JOIN v ON v.violation_id = a.violation_id, watched
  WHERE a.fine > 0 AND a.issue_date <= last_day
),
balances AS (
  SELECT f.violation_id, e.entry_date, f.fine + sum(CASE e.kind
      WHEN 'PENALTY' THEN e.amount WHEN 'REFUND' THEN e.amount ELSE -e.amount END)
    OVER (PARTITION BY f.violation_id ORDER BY e.entry_date) AS balance
  FROM fined f JOIN entries e ON e.violation_id = f.violation_id
  WHERE e.kind IN ('PENALTY', 'REDUCTION', 'PAYMENT', 'REFUND')
),
settled AS (SELECT violation_id, min(entry_date) AS settled_on FROM balances WHERE balance <= 0 GROUP BY violation_id),
times AS (
  SELECT f.violation_code, s.settled_on IS NOT NULL AS is_settled,
    greatest(0, date_diff('day', f.issue_date, coalesce(s.settled_on, f.last_day))) AS days
  FROM fined f LEFT JOIN settled s ON s.violation_id = f.violation_id
),
steps AS (
  SELECT d.violation_code, d.days,
    (SELECT count(*) FROM times t WHERE t.violation_code = d.violation_code AND t.days >= d.days) AS n_at_risk,
    d.n_settled
  FROM (SELECT violation_code, days, count(*) AS n_settled FROM times WHERE is_settled GROUP BY ALL) d
)
SELECT violation_code, CAST(days AS INTEGER) AS days, n_at_risk, n_settled,
  product(1 - n_settled / n_at_risk) OVER (PARTITION BY violation_code ORDER BY days) AS unpaid_share
FROM steps
"""
)
