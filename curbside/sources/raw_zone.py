"""The raw zone: delivered ticket files landed as text, one partition per delivery.

Landing keeps every line as delivered. Nothing is trimmed, parsed or
dropped: a line the CSV parser cannot read keeps its whole text in
``corrupt_record``. Landing a delivery again replaces only that delivery's
partition, so reloads and out-of-order loads leave the zone as one landing of
each delivery would.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.schema import CORRUPT_RECORD, RAW_COLUMNS, RAW_SCHEMA, RAW_TEXT_COLUMNS


#: Quotes inside a field are doubled; an empty field is null and a quoted empty one is empty text.
CSV_TEXT_OPTIONS = {"escape": '"', "emptyValue": "", "nullValue": "\u0000"}


def read_delivery_csv(
    spark: SparkSession,
    path: str | list[str],
    batch_id: int | None,
    header: Sequence[str] = RAW_TEXT_COLUMNS,
    mapping: dict[str, str] | None = None,
    formats: dict[str, str] | None = None,
    multi_line: bool = True,
    feed_dir: str | None = None,
) -> DataFrame:
    """Read one delivered CSV file, all columns as text.

    The file's header must name the columns of ``header`` in order; a file whose
    header does not match is refused when it is read. Malformed lines are kept, with
    their text in ``corrupt_record``. ``mapping`` and ``formats`` are those of
    ``conform_columns``, for a feed with names, dates or times of its own. Without a
    ``batch_id``, ``path`` names files in the ``batch_id=...`` folders of ``feed_dir``.
    ``multi_line`` keeps line breaks within quotes; each file is then read by one task. Turn
    it off to split large files that have no such line breaks.
    """
    schema = T.StructType([T.StructField(name, T.StringType()) for name in (*header, CORRUPT_RECORD)])
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_RECORD)
        .option("multiLine", multi_line)
        .options(**CSV_TEXT_OPTIONS, **({"basePath": feed_dir} if feed_dir else {}))
        .csv(path)
    )
    own = mapping or {name: name for name in header}
    return conform_columns(rows, {CORRUPT_RECORD: CORRUPT_RECORD, **own}, batch_id, formats)


class MissingFeedColumns(ValueError):
    """A feed's header lacks columns that its mapping names."""


def feed_headers(spark: SparkSession, feed_dir: str, mapping: dict[str, str]) -> dict[tuple[str, ...], list[str]]:
    """The different headers in a feed's files, each with the files that have it.

    Refuses a feed in which a file lacks a column of ``mapping``. Only the header and
    name of each file reach the caller.
    """
    lines = spark.read.text(feed_dir).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    )
    # The start of a file is read by one task, in order, so its first line comes first.
    firsts = lines.where("start = 0").groupBy("file").agg(F.first("value").alias("header"))
    files: dict[tuple[str, ...], list[str]] = {}
    for row in firsts.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect():
        names = tuple(next(csv.reader([row["header"].removeprefix("\ufeff")])))
        missing = sorted(set(mapping.values()) - set(names))
        if missing:
            raise MissingFeedColumns(f"{row['files'][0]} lacks the columns {', '.join(missing)}")
        files.setdefault(names, []).extend(unquote(f) for f in row["files"])
    return files


def read_feed(
    spark: SparkSession,
    feed_dir: str,
    mapping: dict[str, str],
    formats: dict[str, str] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """All deliveries of a feed as raw rows, whatever order each file has its columns in."""
    parts = [
        read_delivery_csv(spark, files, None, header, mapping, formats, multi_line, feed_dir)
        for header, files in sorted(feed_headers(spark, feed_dir, mapping).items())
    ]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], RAW_SCHEMA)


#: How the raw zone writes dates and times.
RAW_FORMATS = {"issue_date": "yyyy-MM-dd", "issue_time": "HH:mm"}


def conform_columns(
    source: DataFrame,
    mapping: dict[str, str],
    batch_id: int | None = None,
    formats: dict[str, str] | None = None,
) -> DataFrame:
    """Rename a feed's own columns to the raw zone's, as text, in raw zone order.

    ``mapping`` maps raw zone column names to the feed's names; raw columns the
    feed does not have are added as nulls. ``formats`` gives the feed's patterns of
    ``issue_date`` and ``issue_time``, such as ``MM/dd/yyyy``; what fits them is
    rewritten the raw zone's way. All other values are left exactly as delivered.
    """
    cols = []
    for name in RAW_COLUMNS:
        if name == "batch_id":
            value = F.lit(batch_id) if batch_id is not None else F.col(mapping.get(name, name))
            cols.append(value.cast("bigint").alias(name))
        elif name in mapping:
            text = F.col(mapping[name]).cast("string")
            if name in (formats or {}):
                read = F.try_to_timestamp(F.trim(text), F.lit(formats[name]))
                text = F.coalesce(F.date_format(read, RAW_FORMATS[name]), text)
            cols.append(text.alias(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    return source.select(*cols)


def land_batches(rows: DataFrame, raw_path: str, together: bool = False) -> None:
    """Store raw rows under their batch_id, replacing only the batches present.

    Dynamic partition overwrite replaces exactly the ``batch_id=...`` folders
    that ``rows`` holds and leaves all other deliveries untouched. Rows of a
    delivery are brought together first, so that it gets files of a fair size. Rows
    read from a file per delivery are ``together`` already, which saves their shuffle.
    """
    landed = rows.select(*RAW_COLUMNS)
    (
        (landed if together else landed.hint("rebalance", "batch_id"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(raw_path)
    )


def land_delivery_csv(
    spark: SparkSession, csv_path: str, batch_id: int, raw_path: str, multi_line: bool = True
) -> None:
    """Read one delivered file and land it as batch ``batch_id``; ``multi_line`` as in ``read_delivery_csv``."""
    land_batches(read_delivery_csv(spark, csv_path, batch_id, multi_line=multi_line), raw_path)


def scan_raw(spark: SparkSession, raw_path: str, batch_ids: list[int] | None = None) -> DataFrame:
    """All landed raw rows, or those of the given batches (partition-pruned)."""
    rows = spark.read.schema(RAW_SCHEMA).parquet(raw_path).select(*RAW_COLUMNS)
    if batch_ids is not None:
        rows = rows.where(F.col("batch_id").isin(list(batch_ids)))
    return rows


def scan_raw_window(
    ticket_raw: DataFrame, raw_batches: DataFrame, start: datetime | str, end: datetime | str
) -> DataFrame:
    """Raw rows of the deliveries landed in ``[start, end)``, with ``landed_at``.

    The manifest is filtered first and joined on batch_id; when the raw rows
    come from the partitioned raw zone, Spark prunes the partitions of other
    deliveries at run time (dynamic partition pruning).
    """
    landed = F.col("landed_at")
    window = raw_batches.where(
        (landed >= F.lit(start).cast("timestamp_ntz")) & (landed < F.lit(end).cast("timestamp_ntz"))
    ).select("batch_id", "landed_at")
    return ticket_raw.join(window, "batch_id", "inner").select(*RAW_COLUMNS, "landed_at")
