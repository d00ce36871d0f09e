"""Reading the raw zone as a stream of deliveries, and logs written by micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from curbside.schema import RAW_COLUMNS, RAW_SCHEMA


def read_raw_stream(spark: SparkSession, raw_zone: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed raw rows as a stream; new delivery folders are picked up as they land.

    Files are taken oldest first, so deliveries landed one after the other
    arrive in landing order.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(raw_zone).select(*RAW_COLUMNS)


def write_epoch(rows: DataFrame, log: str, epoch_id: int) -> None:
    """Store the rows of one micro-batch; a repeated micro-batch replaces its own rows only."""
    rows.write.mode("overwrite").parquet(f"{log}/epoch={epoch_id}")


def read_log(spark: SparkSession, log: str, schema: T.StructType | str) -> DataFrame:
    """The rows of all micro-batches, with the number of theirs in ``epoch``."""
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.schema(T.StructType([*fields, T.StructField("epoch", T.LongType())])).parquet(log)
