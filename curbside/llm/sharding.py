"""Cutting a corpus into shards whose largest is as small as possible.

Equal texts form an atomic group that stays in one shard. Groups are ordered by
the hash of their text and each shard takes a contiguous run of them. The
smallest feasible capacity is found by binary search: a capacity is feasible if
filling one shard after the other to the brim uses no more shards than there are.

The driver never sees all groups. It starts from the total sizes of a thousand
ranges of hashes, which bound the capacity and where cuts may fall, and asks
for finer totals of only those ranges until each possible cut is known. Groups
above a thousandth of the total size are ranges of their own from the start:
hidden among others, one would leave the bounds so wide that cuts may fall anywhere.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.llm.corpus import new_name, read_corpus, store

RANGE_BITS = 10
BIN_ROWS = 20_000
#: A group above one part in so many of the total size is a range of its own.
LARGE_PARTS = 1_000
#: The finer totals asked for at once, in bits, unless more ranges than half of that are open.
ROUND_BITS = 16


@dataclass(frozen=True)
class Ranges:
    """Ranges of hashes in order: first hash held, width in bits, total size and number of groups.

    ``part`` tells ranges apart that a large group divides.
    """

    start: np.ndarray
    bits: np.ndarray
    size: np.ndarray
    groups: np.ndarray
    part: np.ndarray

    @staticmethod
    def of(rows: list[tuple[int, int, int, int, int]]) -> Ranges:
        return Ranges(*(np.array([row[i] for row in rows], dtype=object) for i in range(5)))


def _fill(ranges: Ranges, ends: np.ndarray, capacity: int, shards: int, split: bool) -> list[int] | None:
    """Where shards end, in total size before the cut, each filled as far as it goes; None if too few.

    With ``split``, a range of several groups may be cut anywhere, which no real cut exceeds.
    """
    at, cuts = 0, []
    for _ in range(shards):
        limit = at + capacity
        whole = int(np.searchsorted(ends, limit, "right"))
        reached = int(ends[whole - 1]) if whole else 0
        if split and whole < len(ends) and ranges.groups[whole] > 1:
            reached = limit
        at = max(at, reached)
        cuts.append(at)
        if at >= ends[-1]:
            return cuts + [int(ends[-1])] * (shards - len(cuts))
    return None


def _least_capacity(ranges: Ranges, ends: np.ndarray, shards: int, split: bool) -> int:
    low, high = 0, int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if _fill(ranges, ends, middle, shards, split) is None:
            low = middle + 1
        else:
            high = middle
    return low


def shard_starts(groups: DataFrame, shards: int) -> list[int]:
    """Smallest hash of each shard but the first, for groups ``(hash, size)``.

    The largest shard is as small as contiguous runs of groups allow. Shards
    that stay empty start behind the largest 64-bit hash.
    """
    top = 64 - RANGE_BITS
    groups = _with_parts(groups, top)
    rows = _totals(groups, top)
    ranges = Ranges.of(rows)
    while len(ranges.start):
        ends = np.cumsum(ranges.size.astype(np.int64))
        low, high = (_least_capacity(ranges, ends, shards, split) for split in (True, False))
        cuts = _fill(ranges, ends, high, shards, False)
        if low == high:
            starts = [int(np.searchsorted(ends, cut, "right")) for cut in cuts[:-1]]
            return [int(ranges.start[i]) if i < len(ends) else 1 << 63 for i in starts]
        # With any capacity between the two, each cut falls between these places.
        first, last = _reach(ranges, ends, low, shards, False), _reach(ranges, ends, high, shards, True)
        begins = ends - ranges.size.astype(np.int64)
        open_ = np.zeros(len(ends), bool)
        for a, b in zip(first, last, strict=True):
            open_ |= (begins <= b) & (ends >= a)
        open_ &= ranges.groups > 1
        step = min(RANGE_BITS, max(1, ROUND_BITS - int(open_.sum()).bit_length()))
        again = [row for row, is_open in zip(rows, open_, strict=True) if is_open]
        rows = [row for row, is_open in zip(rows, open_, strict=True) if not is_open]
        for bits in sorted({row[1] for row in again}):
            inside = {(row[0] >> bits, row[4]) for row in again if row[1] == bits}
            finer = _totals(groups.where(F.shiftright("hash", bits).isin(sorted({i for i, _ in inside}))), max(0, bits - step))
            rows += [row for row in finer if (row[0] >> bits, row[4]) in inside]
        rows.sort()
        ranges = Ranges.of(rows)
    return [1 << 63] * (shards - 1)


def _reach(ranges: Ranges, ends: np.ndarray, capacity: int, shards: int, split: bool) -> list[int]:
    """Like ``_fill``, but as far as it comes when the capacity is too small."""
    at, cuts = 0, []
    for _ in range(shards - 1):
        whole = int(np.searchsorted(ends, at + capacity, "right"))
        reached = int(ends[whole - 1]) if whole else 0
        if split and whole < len(ends) and ranges.groups[whole] > 1:
            reached = at + capacity
        at = max(at, reached)
        cuts.append(at)
    return cuts


def _with_parts(groups: DataFrame, bits: int) -> DataFrame:
    """The groups with their ``part`` of the range that agrees above ``bits``.

    Parts follow the order of hashes; each large group is one by itself.
    """
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = groups.where(F.col("size") > total // LARGE_PARTS).groupBy(F.shiftright("hash", bits).alias("range")).agg(F.collect_list("hash").alias("large"))
    joined = groups.join(F.broadcast(large), F.shiftright("hash", bits) == F.col("range"), "left")
    before, up_to = F.filter("large", lambda h: h < F.col("hash")), F.filter("large", lambda h: h <= F.col("hash"))
    return joined.select("hash", "size", F.when(F.col("large").isNull(), 0).otherwise(F.size(before) + F.size(up_to)).alias("part"))


def _totals(groups: DataFrame, bits: int) -> list[tuple[int, int, int, int, int]]:
    """A row of ``Ranges`` for each range of hashes that agree above ``bits``, and part of it."""
    totals = groups.groupBy(F.shiftright("hash", bits).alias("range"), "part").agg(F.min("hash").alias("first"), F.sum("size").alias("size"), F.count("*").alias("n"))
    return sorted((row["first"], bits, int(row["size"]), row["n"], row["part"]) for row in totals.collect())


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _text_size() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def _shard_of(starts: list[int]) -> Column:
    shard = F.lit(0)
    for start in starts:
        if start < 1 << 63:
            shard += F.when(_text_hash() >= start, 1).otherwise(0)
    return shard.cast("int")


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """The rows of ``docs`` with their ``shard``, 0 to ``shards - 1``.

    A row's size is the length of its text in UTF-8 bytes plus one. Equal texts
    share a shard, null counting as empty; apart from that the largest shard is
    as small as the order of text hashes allows. A text that many rows share may
    leave later shards empty. Null ids and repeated rows need no care. No rows
    give no rows. A column ``shard`` in ``docs`` is replaced; others stay.
    """
    hashed = docs.select(_text_hash().alias("hash"), _text_size().alias("size"))
    groups = store(hashed.groupBy("hash").agg(F.sum("size").alias("size")), "shards")
    return docs.withColumn("shard", _shard_of(shard_starts(groups, shards)))


def with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in a column ``slot``.

    Rows are dealt to bins by a hash of their columns. A bin is numbered by
    itself and starts where the bins before it end.
    """
    bins = max(1, -(-rows.count() // BIN_ROWS))
    bin_, start = new_name("bin"), new_name("start")
    rows = rows.withColumn(bin_, F.pmod(F.xxhash64(*rows.columns), F.lit(bins)))
    earlier = Window.partitionBy("shard").orderBy(bin_).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", bin_).agg(F.count("*").alias("n"))
    starts = starts.select("shard", bin_, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(start))
    own = Window.partitionBy("shard", bin_).orderBy(*[c for c in rows.columns if c != bin_])
    numbered = rows.withColumn("slot", F.row_number().over(own) - 1).join(starts, ["shard", bin_])
    return numbered.withColumn("slot", (F.col("slot") + F.col(start)).cast("long")).drop(bin_, start)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Shard and place in it of every document of the corpus, for shards of near equal bytes."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    sized = assign_shards(docs, shards).select(
        "doc_id", _text_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "shard"
    )
    return with_slots(store(sized, "shards")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
