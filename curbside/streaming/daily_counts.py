"""Streaming daily ticket counts with a 30-day event-time watermark.

Rows the processing rejects are skipped, as are rows dated after the day
their delivery landed. The watermark of a delivery trails the latest issue date
of earlier deliveries by 30 days; a row dated before it is late and dropped, and
the first delivery has no watermark. Of the rest, a ticket counts once, on its
first appearance; when it appears several times in one delivery, the version the
processing prefers is the one counted.

Spark's own watermark belongs to the micro-batch, so results would depend on how
many deliveries wait when one starts. Here it belongs to the delivery: each
micro-batch logs the latest date of its deliveries and the tickets it counts, and
reads what earlier ones logged. Whole deliveries may thus arrive in any grouping,
in ascending order of their ids. A micro-batch that is repeated after a stop
replaces its own part of both logs and looks only at those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbside.operators.prepare import valid_versions
from curbside.streaming.feed import read_log, read_raw_stream, write_epoch

WATERMARK_DAYS = 30

DELIVERIES_SCHEMA = "batch_id bigint, latest date"
TICKETS_SCHEMA = "violation_id string, issue_date date"


def watermarks(deliveries: DataFrame) -> DataFrame:
    """``(batch_id, watermark)`` from the latest date of each delivery, null for the first.

    The window has a row for each delivery, however many tickets they hold.
    """
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    per_delivery = deliveries.groupBy("batch_id").agg(F.max("latest").alias("latest"))
    return per_delivery.select(
        "batch_id", F.date_sub(F.max("latest").over(earlier), WATERMARK_DAYS).alias("watermark")
    )


def first_appearances(versions: DataFrame, marks: DataFrame) -> DataFrame:
    """Date of the version of each ticket that counts: not late, from its first delivery, preferred there.

    Versions of one delivery are preferred by their date first, so no other column is needed.
    """
    on_time = versions.join(marks, "batch_id").where(
        F.col("watermark").isNull() | (F.col("issue_date") >= F.col("watermark"))
    )
    order = Window.partitionBy("violation_id").orderBy("batch_id", "issue_date")
    return on_time.select("violation_id", "batch_id", "issue_date").withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1)


def start_daily_counts(
    spark: SparkSession,
    raw_zone: str,
    raw_batches: DataFrame,
    out_root: str,
    checkpoint: str,
) -> StreamingQuery:
    """Process what has landed in ``raw_zone`` and stop; the logs go to ``out_root``.

    Running it again after more deliveries land continues from the checkpoint. A new
    checkpoint needs a new ``out_root``, because it numbers its micro-batches from 0 again.
    """
    landed = raw_batches.select("batch_id", F.to_date("landed_at").alias("landed_on"))

    def count_new(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        versions = valid_versions(batch).join(landed, "batch_id").where(F.col("issue_date") <= F.col("landed_on"))
        latest = versions.groupBy("batch_id").agg(F.max("issue_date").alias("latest"))
        write_epoch(latest, f"{out_root}/deliveries", epoch_id)

        deliveries = read_log(session, f"{out_root}/deliveries", DELIVERIES_SCHEMA).where(F.col("epoch") <= epoch_id)
        new = first_appearances(versions, watermarks(deliveries)).select("violation_id", "issue_date")
        if epoch_id > 0:
            counted = read_log(session, f"{out_root}/tickets", TICKETS_SCHEMA).where(F.col("epoch") < epoch_id)
            new = new.join(counted, "violation_id", "left_anti")
        write_epoch(new, f"{out_root}/tickets", epoch_id)

    return (
        read_raw_stream(spark, raw_zone)
        .writeStream.foreachBatch(count_new)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def daily_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """``(issue_date, n)``: tickets counted per date so far."""
    tickets = read_log(spark, f"{out_root}/tickets", TICKETS_SCHEMA)
    return tickets.groupBy("issue_date").agg(F.count(F.lit(1)).alias("n"))
