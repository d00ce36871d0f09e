"""Feed and processing audits: manifests, late arrivals, corrections, column quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.calendar import lag_band
from curbside.functions.cleaning import has_lower_case, is_padded, trim_spaces
from curbside.operators.distributions import distribution
from curbside.operators.prepare import ticket_window, valid_versions
from curbside.schema import CORRUPT_RECORD, RAW_TEXT_COLUMNS


def is_redelivery() -> Column:
    """Whether an earlier delivery in the manifest has the same file."""
    return F.col("batch_id") > F.min("batch_id").over(Window.partitionBy("source_file"))


def redeliveries(raw_batches: DataFrame) -> DataFrame:
    """The deliveries of files that had been delivered before."""
    return raw_batches.withColumn("_again", is_redelivery()).where("_again").select("batch_id")


def batch_manifest_check(raw_batches: DataFrame, ticket_raw: DataFrame) -> DataFrame:
    """Each delivery against its manifest: counts, malformed lines, repeated files."""
    landed = ticket_raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("actual_rows"),
        F.count_if(F.col(CORRUPT_RECORD).isNotNull()).alias("n_malformed"),
    )
    out = raw_batches.join(landed, "batch_id", "left")
    status = (
        F.when(F.col("declared_rows").isNull(), F.lit("UNDECLARED"))
        .when(F.col("declared_rows") == F.col("actual_rows"), F.lit("OK"))
        .otherwise(F.lit("MISMATCH"))
    )
    return out.withColumns(
        {
            "actual_rows": F.coalesce("actual_rows", F.lit(0)).cast("bigint"),
            "n_malformed": F.coalesce("n_malformed", F.lit(0)).cast("bigint"),
        }
    ).select(
        "batch_id",
        "source_file",
        "landed_at",
        "declared_rows",
        "actual_rows",
        "n_malformed",
        status.alias("status"),
        is_redelivery().alias("redelivery"),
    )


def late_arrival_profile(ticket_raw: DataFrame, raw_batches: DataFrame) -> DataFrame:
    """Bands of days between a ticket's issue date and its first landing.

    Arrival is the earliest landing time over all valid versions of a ticket;
    the issue date is that of the version the processing keeps. Both come from
    one window over violation_id, so the raw rows are read and shuffled once.
    The lookups are not needed: they never change which tickets are kept.
    """
    landings = raw_batches.select("batch_id", "landed_at")
    versions = valid_versions(ticket_raw).join(landings, "batch_id", "left")
    ranked = versions.withColumns(
        {
            "_rank": F.row_number().over(ticket_window()),
            "arrival": F.min("landed_at").over(Window.partitionBy("violation_id")),
        }
    )
    kept = ranked.where(F.col("_rank") == 1)
    lag_days = F.date_diff(F.to_date("arrival"), F.col("issue_date"))
    return distribution(kept.select(lag_band(lag_days).alias("band")), "band")


# Fields whose changes a correction audit reports, in report order.
AUDITED_FIELDS = (
    "issue_date",
    "issue_hour",
    "area",
    "violation_code",
    "vehicle_type",
    "agency",
    "plate_id",
    "plate_state",
    "street_name",
)


def correction_audit(ticket_raw: DataFrame) -> DataFrame:
    """Tickets that arrived in two or more distinct versions, and what changed.

    Rows are brought together by ticket once. Exact repeats collapse there, to one
    row per ticket and version, and the per-ticket step needs no further shuffle. A
    ticket has no more rows than were delivered for it.
    """
    versions = valid_versions(ticket_raw).drop("batch_id").repartition("violation_id")
    version_cols = [c for c in versions.columns if c != "violation_id"]
    distinct_versions = versions.groupBy("violation_id", *version_cols).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [F.count(F.lit(1)).alias("n_versions")]
    for c in AUDITED_FIELDS:
        aggs += [
            F.min(c).alias(f"_{c}_lo"),
            F.max(c).alias(f"_{c}_hi"),
            F.count_if(F.col(c).isNull()).alias(f"_{c}_nulls"),
        ]
    per_ticket = distinct_versions.groupBy("violation_id").agg(*aggs).where(F.col("n_versions") >= 2)

    def changed(c: str) -> Column:
        # Two non-null values differ, or a null sits beside a value.
        lo, hi, nulls = F.col(f"_{c}_lo"), F.col(f"_{c}_hi"), F.col(f"_{c}_nulls")
        return F.coalesce(lo != hi, F.lit(False)) | (lo.isNotNull() & (nulls > 0))

    names = F.array(*[F.when(changed(c), F.lit(c)) for c in AUDITED_FIELDS])
    return per_ticket.select(
        "violation_id",
        F.col("n_versions").cast("bigint"),
        F.filter(names, lambda x: x.isNotNull()).alias("changed_fields"),
        (F.year("_issue_date_lo") != F.year("_issue_date_hi")).alias("year_changed"),
    )


def column_quality_profile(ticket_raw: DataFrame) -> DataFrame:
    """Per delivery and raw text column: rows, nulls, blanks, padded and lower-case values.

    One aggregation per delivery computes all columns' counts side by side;
    only the aggregated rows are then turned into one row per column.
    """
    rows = ticket_raw.where(F.col(CORRUPT_RECORD).isNull())
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in RAW_TEXT_COLUMNS:
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__null"),
            F.count_if(trim_spaces(col) == "").alias(f"{c}__blank"),
            F.count_if(is_padded(col)).alias(f"{c}__padded"),
            F.count_if(has_lower_case(col)).alias(f"{c}__lower"),
        ]
    per_batch = rows.groupBy("batch_id").agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("col_name"),
                F.col(f"{c}__null").alias("n_null"),
                F.col(f"{c}__blank").alias("n_blank"),
                F.col(f"{c}__padded").alias("n_padded"),
                F.col(f"{c}__lower").alias("n_lower"),
            )
            for c in RAW_TEXT_COLUMNS
        ]
    )
    return per_batch.select("batch_id", "n_rows", F.inline(cells)).select(
        "batch_id", "col_name", "n_rows", "n_null", "n_blank", "n_padded", "n_lower"
    )
