"""Reading the corpus tables and handling whole texts in bounded memory.

Words are maximal runs of characters other than the six ASCII white-space
characters, in every operator of this package. ``WORD`` says so as a pattern;
``bytes.split()`` splits UTF-8 bytes in exactly this way.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.sources.storage import new_run_folder
from curbside.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
BLOCK_BYTES = 1 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write to the shared work folder and read back: cuts lineage, survives lost executors."""
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_name(stem: str) -> str:
    """A column name that no input column has."""
    return f"{stem}_{uuid.uuid4().hex[:8]}"


def with_row_key(docs: DataFrame, key: str) -> DataFrame:
    """The rows with a unique integer in a new column ``key``.

    That is ``doc_id`` where ids are unique and never null, so that a rerun gives
    the same keys; otherwise rows are numbered and stored once.
    """
    n, known, distinct = docs.agg(F.count("*"), F.count("doc_id"), F.count_distinct("doc_id")).first()
    if n == known == distinct:
        return docs.withColumn(key, F.col("doc_id").cast("long"))
    return store(docs.withColumn(key, F.monotonically_increasing_id()), "rows")


def words_of(text: Column) -> Column:
    """The words of a text as an array; null has none."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(inner == "", F.expr("CAST(array() AS array<string>)")).otherwise(F.split(inner, SPACES))


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text of an Arrow column, one at a time; null is empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def word_blocks(text: bytes, size: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """All words of a text in order, in lists that cover about ``size`` bytes each."""
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + size)
        end = space.start() if space else len(text)
        yield text[start:end].split()
        start = end
