"""Reading the input tables from a folder of Parquet files.

A data folder holds one Parquet dataset per table: ``ticket_raw`` (the landed
raw rows), ``raw_batches`` (the delivery manifest), ``fine_schedule`` and
``vehicle_sizes``. Reads never infer types: the ticket columns stay text until
the processing steps parse them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbside.operators.prepare import build_violations
from curbside.schema import (
    ACCOUNT_ENTRIES_SCHEMA,
    FINE_CHANGES_SCHEMA,
    FINE_SCHEDULE_SCHEMA,
    RAW_BATCHES_SCHEMA,
    RAW_COLUMNS,
    RAW_SCHEMA,
    REGISTERED_VEHICLES_SCHEMA,
    VEHICLE_SIZES_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    """Read a table with its declared schema: no footer is opened to infer one."""
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_ticket_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticket_raw", RAW_SCHEMA).select(*RAW_COLUMNS)


def read_raw_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_batches", RAW_BATCHES_SCHEMA)


def read_fine_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fine_schedule", FINE_SCHEDULE_SCHEMA)


def read_vehicle_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_sizes", VEHICLE_SIZES_SCHEMA)


def read_registered_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registered_vehicles", REGISTERED_VEHICLES_SCHEMA)


def read_fine_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fine_changes", FINE_CHANGES_SCHEMA)


def read_account_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_entries", ACCOUNT_ENTRIES_SCHEMA)


@dataclass(frozen=True)
class Inputs:
    """The input tables of one data folder."""

    ticket_raw: DataFrame
    raw_batches: DataFrame
    fine_schedule: DataFrame
    vehicle_sizes: DataFrame

    def violations(self) -> DataFrame:
        """The processed ticket table, as a lazy plan over the raw rows."""
        return build_violations(self.ticket_raw, self.fine_schedule, self.vehicle_sizes)


def load_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(
        ticket_raw=read_ticket_raw(spark, data_dir),
        raw_batches=read_raw_batches(spark, data_dir),
        fine_schedule=read_fine_schedule(spark, data_dir),
        vehicle_sizes=read_vehicle_sizes(spark, data_dir),
    )


def violations_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed ticket table built from the raw rows of a data folder."""
    return load_inputs(spark, data_dir).violations()
