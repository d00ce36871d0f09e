"""Extracts that a dashboard tool imports: flat CSV, or typed Parquet with a data dictionary."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.sources.raw_zone import CSV_TEXT_OPTIONS

# Extract writes in flight at once.
PARALLEL_WRITES = 4

#: Quotes are doubled as CSV readers expect, and outer blanks are kept.
WRITE_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

EXTRACT_SCHEMA = T.StructType(
    [T.StructField("extract", T.StringType(), False), T.StructField("n_rows", T.LongType(), False)]
)


def write_extract(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write ``df`` as CSV with a header, replacing what was there; return its row count.

    The count is observed while the file is written, so no second pass reads
    the data. Small report extracts can be written as one file.
    """
    obs = Observation()
    out = df.observe(obs, F.count(F.lit(1)).alias("n"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).options(**WRITE_OPTIONS).csv(path)
    return int(obs.get["n"])


def export_extracts(
    spark: SparkSession, named: dict[str, DataFrame], out_dir: str, small: set[str] | frozenset[str] = frozenset()
) -> DataFrame:
    """Write each named DataFrame to ``out_dir/<name>``; return ``(extract, n_rows)``.

    Names listed in ``small`` are bounded reports and are written as one file.
    The writes are independent Spark jobs, submitted from a few threads so
    that the scheduler runs them side by side.
    """
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        futures = {
            name: pool.submit(write_extract, df, f"{out_dir}/{name}", name in small) for name, df in named.items()
        }
        rows = [(name, future.result()) for name, future in futures.items()]
    return spark.createDataFrame(rows, EXTRACT_SCHEMA)


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read an extract back as text columns."""
    return spark.read.option("header", True).option("multiLine", True).options(**CSV_TEXT_OPTIONS).csv(path)


def describe_extract(name: str, df: DataFrame) -> DataFrame:
    """One row per column of an extract: its place, name, type, and how many rows and nulls there are."""
    nulls = [F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(df.columns, 1)]
    columns = [
        F.struct(
            F.lit(name).alias("extract"),
            F.lit(column).alias("col_name"),
            F.lit(i).alias("position"),
            F.lit(col_type).alias("col_type"),
            F.col("n_rows"),
            F.col(f"_{i}").alias("n_null"),
        )
        for i, (column, col_type) in enumerate(df.dtypes, 1)
    ]
    return df.agg(F.count(F.lit(1)).alias("n_rows"), *nulls).select(F.inline(F.array(*columns)))


def export_parquet(
    spark: SparkSession, named: dict[str, DataFrame], out_dir: str, small: set[str] | frozenset[str] = frozenset()
) -> DataFrame:
    """Write each named DataFrame to ``out_dir/<name>`` as Parquet; return the data dictionary.

    The dictionary describes the extracts as read back and is stored next to them, in
    ``out_dir/data_dictionary``. Names listed in ``small`` are written as one file.
    """

    def write(name: str, df: DataFrame) -> None:
        (df.coalesce(1) if name in small else df).write.mode("overwrite").parquet(f"{out_dir}/{name}")

    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        for done in [pool.submit(write, name, df) for name, df in named.items()]:
            done.result()
    described = [describe_extract(name, spark.read.parquet(f"{out_dir}/{name}")) for name in named]
    dictionary = f"{out_dir}/data_dictionary"
    reduce(DataFrame.unionByName, described).coalesce(1).write.mode("overwrite").parquet(dictionary)
    return spark.read.parquet(dictionary)
