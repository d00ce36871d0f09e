"""Ad hoc SQL over the processed ticket table."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from curbside.sources.processed import read_processed

VIEW_NAME = "violations"


def register_violations(v: DataFrame, name: str = VIEW_NAME) -> str:
    """Expose ``v`` to SQL as a temporary view; return the view name."""
    v.createOrReplaceTempView(name)
    return name


def query_sql(spark: SparkSession, processed_path: str, sql: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Run ``sql`` against the stored processed table, visible as ``violations``.

    ``args`` binds named parameter markers (``:name``) so that values never
    have to be pasted into the statement text. A temporary view is used rather
    than a catalog table, because a catalog table over a partitioned folder
    would need its partitions registered first.
    """
    register_violations(read_processed(spark, processed_path))
    return spark.sql(sql, args=args)
