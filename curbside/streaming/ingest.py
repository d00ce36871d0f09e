"""Continuous upkeep of the processed table from the raw feed.

Each micro-batch is merged into the stored table with the same upsert as the
batch merge (see ``curbside.plans.incremental``): a stored ticket is replaced
only by a version the processing prefers, so micro-batches may hold any
number of deliveries in any grouping. Progress is checkpointed by Spark, and
each epoch is recorded in the table's log, so a restarted query neither loses
nor re-applies a micro-batch.

Folding a micro-batch into the stored table costs about as much as the table is large. With
``fold_each=False`` micro-batches are only taken in, which costs as much as they
are large: ``current_table`` shows them at once, and ``fold`` stores all of them together when it is called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from curbside.plans.incremental import merge_run
from curbside.streaming.feed import read_raw_stream


def start_ingest(
    spark: SparkSession,
    raw_zone: str,
    root: str,
    fine_schedule: DataFrame,
    vehicle_sizes: DataFrame,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    fold_each: bool = True,
) -> StreamingQuery:
    """Start merging the raw feed into ``root``; returns the running query.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running and picks up new deliveries every trigger.
    """

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        # The query's id stays with its checkpoint, so feeds with checkpoints of their own don't mix up epochs.
        query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        run_id = f"{query_id}-epoch-{epoch_id:09d}"
        merge_run(batch.sparkSession, root, run_id, batch, fine_schedule, vehicle_sizes, fold_now=fold_each)

    writer = (
        read_raw_stream(spark, raw_zone, max_files_per_trigger)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .queryName(f"ingest-{abs(hash(root)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
