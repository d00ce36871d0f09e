"""From landed raw rows to the processed ticket table.

The steps are plain DataFrame transformations and compose into one lazy plan:

1. ``classify`` tags each raw row with the first reason that rejects it.
2. ``clean_versions`` trims, upper-cases and parses the rows that pass; each
   such row is one *version* of a ticket.
3. ``keep_preferred`` keeps one version per ticket: the latest delivery wins,
   and a tie goes to the version smallest in the output columns.
4. ``enrich`` joins the fine schedule and vehicle sizes and adds the
   calendar columns.

Only step 3 moves ticket rows between executors: one shuffle on
``violation_id``, preceded by a map-side group limit that collapses copies of
a ticket before they are sent. The lookups are broadcast when their size
allows it, and all other expressions are built-in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.calendar import add_calendar
from curbside.functions.cleaning import (
    clean_id,
    clean_label,
    clean_text,
    parse_hour,
    parse_iso_date,
    reject_reason,
)
from curbside.functions.packing import pack_texts, packed_parts, unpack_texts
from curbside.operators.lookups import attach_fines, attach_vehicle_size
from curbside.schema import CLEANED_TEXT, FILLED_LABELS, VERSION_COLUMNS, VERSION_TEXTS, VIOLATION_COLUMNS


def classify(raw: DataFrame) -> DataFrame:
    """Add ``reject_reason``: malformed, missing_id, bad_date, or null when valid."""
    return raw.withColumn("reject_reason", reject_reason())


def split_rejects(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(valid, rejects)``; rejects carry ``reject_reason``."""
    tagged = classify(raw)
    valid = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejects = tagged.where(F.col("reject_reason").isNotNull())
    return valid, rejects


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows that processing rejects, with untrimmed values and the first reason."""
    return classify(raw).where(F.col("reject_reason").isNotNull()).select(
        F.col("batch_id").cast("bigint"),
        "violation_id",
        "issue_date",
        "corrupt_record",
        "reject_reason",
    )


def clean_versions(valid: DataFrame, *more: Column) -> DataFrame:
    """Clean the rows that pass validation; one row per ticket version, with ``more`` columns of the raw row."""
    return valid.select(
        clean_id("violation_id").alias("violation_id"),
        F.col("batch_id").cast("bigint").alias("batch_id"),
        parse_iso_date("issue_date").alias("issue_date"),
        parse_hour("issue_time").alias("issue_hour"),
        *[clean_label(c).alias(c) for c in FILLED_LABELS],
        *[clean_text(c).alias(c) for c in CLEANED_TEXT],
        *more,
    )


def valid_versions(raw: DataFrame, *more: Column) -> DataFrame:
    """Cleaned versions of every raw row that passes validation."""
    return clean_versions(raw.where(reject_reason().isNull()), *more)


def columns_up_to(last: str) -> list[str]:
    """Version columns up to ``last``, in the order in which they decide between versions.

    Later columns only decide between versions that are equal in these, so the preferred version has
    the same values in them when the later ones are left out before versions are compared.
    """
    return list(VERSION_COLUMNS[: VERSION_COLUMNS.index(last) + 1])


def preference(columns: Sequence[str] = VERSION_COLUMNS) -> list[Column]:
    """Order in which versions of one ticket are preferred, best first, by those of their columns in ``columns``.

    The highest batch_id wins; a tie goes to the version smallest in the other
    output columns, in output order, nulls last. Columns derived from these
    (calendar, description, fine, size) cannot break a tie they leave.
    """
    others = [c for c in VERSION_COLUMNS if c in columns and c not in ("violation_id", "batch_id")]
    return [F.col("batch_id").desc()] + [F.col(c).asc_nulls_last() for c in others]


def ticket_window(*ties: Column, columns: Sequence[str] = VERSION_COLUMNS) -> Window:
    return Window.partitionBy("violation_id").orderBy(*preference(columns), *ties)


def keep_preferred(versions: DataFrame, *ties: Column) -> DataFrame:
    """One version per violation_id, the preferred one; ``ties`` order rows that are equal as versions.

    ``versions`` has all version columns or, without ties, those of ``columns_up_to``.

    Expressed as ``row_number() == 1``, which Catalyst plans as a group limit
    on both sides of one shuffle on violation_id: each map task first keeps
    only its best version per ticket, so however many copies of one ticket
    arrive (a file delivered again and again), at most one per map task
    crosses the shuffle. The reduce side keeps the best of those.

    Whole versions are sorted and sent with their text columns packed into one, so that
    the versions of one input split fit in a task's memory.
    """
    if not set(VERSION_TEXTS) <= set(versions.columns):
        return _first_of_ticket(versions, ticket_window(*ties, columns=versions.columns))
    others = [c for c in versions.columns if c not in VERSION_TEXTS]
    order = preference([c for c in VERSION_COLUMNS if c not in VERSION_TEXTS])
    window = Window.partitionBy("violation_id").orderBy(*order, F.col("_texts"), *ties)
    kept = _first_of_ticket(versions.select(*others, pack_texts(VERSION_TEXTS).alias("_texts")), window)
    texts = unpack_texts(F.col("_parts"), VERSION_TEXTS)
    return kept.select(*others, packed_parts(F.col("_texts")).alias("_parts")).select(
        *[texts[c].alias(c) if c in texts else F.col(c) for c in versions.columns]
    )


def _first_of_ticket(versions: DataFrame, window: Window) -> DataFrame:
    return versions.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")


def current_tickets(raw: DataFrame, last: str = VERSION_COLUMNS[-1]) -> DataFrame:
    """The preferred version of every ticket, without the columns that lookups and calendar add.

    A report that needs no column after ``last`` saves sorting and sending the others.
    """
    return keep_preferred(valid_versions(raw).select(*columns_up_to(last)))


def enrich(
    kept: DataFrame,
    fine_schedule: DataFrame,
    vehicle_sizes: DataFrame,
    columns: tuple[str, ...] = VIOLATION_COLUMNS,
) -> DataFrame:
    """Attach fines, size classes and calendar columns; return ``columns``, by default the table's."""
    out = attach_vehicle_size(attach_fines(kept, fine_schedule), vehicle_sizes)
    return add_calendar(out).select(*columns)


def build_violations(raw: DataFrame, fine_schedule: DataFrame, vehicle_sizes: DataFrame) -> DataFrame:
    """The processed ticket table: valid, cleaned, one row per ticket, enriched."""
    return enrich(current_tickets(raw), fine_schedule, vehicle_sizes)


def superseded_versions(raw: DataFrame) -> DataFrame:
    """Versions dropped by deduplication, with the kept batch and the kind of drop.

    kind is ``repeat`` when the dropped version equals the kept one in every
    column but batch_id, else ``changed``.
    """
    versions = valid_versions(raw)
    w = ticket_window()
    cols = [c for c in VERSION_COLUMNS if c not in ("violation_id", "batch_id")]
    kept = F.first(F.struct(*[F.col(c) for c in ["batch_id", *cols]])).over(w)
    ranked = versions.withColumns({"_rank": F.row_number().over(w), "_kept": kept})
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_kept.{c}"))
    return ranked.where(F.col("_rank") > 1).select(
        "violation_id",
        "batch_id",
        F.col("_kept.batch_id").alias("kept_batch_id"),
        F.when(same, F.lit("repeat")).otherwise(F.lit("changed")).alias("kind"),
    )


def reconcile(raw: DataFrame) -> DataFrame:
    """One-row account of a processing run.

    n_raw = n_malformed + n_missing_id + n_bad_date + n_duplicates + n_processed.
    The per-reason counts come from one aggregation over the raw rows; the
    processed count is the number of distinct ticket numbers among valid rows,
    which is exactly the number of rows the deduplication keeps.
    """
    tagged = raw.select(reject_reason().alias("r"), clean_id("violation_id").alias("vid"))
    counts = tagged.agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(F.col("r") == "malformed").alias("n_malformed"),
        F.count_if(F.col("r") == "missing_id").alias("n_missing_id"),
        F.count_if(F.col("r") == "bad_date").alias("n_bad_date"),
        F.count_if(F.col("r").isNull()).alias("n_valid"),
        F.count_distinct(F.when(F.col("r").isNull(), F.col("vid"))).alias("n_processed"),
    )
    return counts.select(
        "n_raw",
        "n_malformed",
        "n_missing_id",
        "n_bad_date",
        (F.col("n_malformed") + F.col("n_missing_id") + F.col("n_bad_date")).alias("n_rejected"),
        (F.col("n_valid") - F.col("n_processed")).alias("n_duplicates"),
        F.col("n_processed").cast("bigint"),
    )
