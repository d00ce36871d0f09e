"""Removing long byte strings that occur more than once in a corpus.

Every byte goes that lies in a string of a given width which also starts
somewhere else, in the same document or another. Suffix arrays find such
strings, but one over the whole corpus doesn't fit anywhere, so:

1. Consecutive windows (strings of that width) with the same anchor, the shorter
   string with the least hash within, form a run. Equal windows have equal anchors.
2. Runs with equal bytes are counted together. An anchor that occurs only once
   has no repeated window, and most text ends here.
3. The rest is dealt to shards by anchor. Each shard sorts its suffixes; their
   common prefixes show the repeated windows. An anchor with too many different
   runs for one shard is split, and each pair of its shards is merged by bisection.
4. The repeated windows of a run hold for all its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.corpus import new_name, read_corpus, store, text_bytes, with_row_key
from curbside.llm.suffix_arrays import repeated_windows, windows_found

WIDTH = 400
SHARD_RUNS = 6_000
_PIECE = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_POSITION = np.uint64((1 << 20) - 1)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class _Hasher:
    """Hashes of any substring of a piece of text in constant time."""

    def __init__(self, size: int) -> None:
        self.powers, self.inverses = (
            np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(size, base, np.uint64))))
            for base in (_BASE, pow(_BASE, -1, 1 << 64))
        )

    def sums(self, data: np.ndarray) -> np.ndarray:
        terms = (data.astype(np.uint64) + np.uint64(1)) * self.powers[: len(data)]
        return np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms)))

    def of(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (sums[end] - sums[start]) * self.inverses[start]
        value = (value ^ (value >> np.uint64(31))) * _MIX
        return value ^ (value >> np.uint64(29))


def window_runs(text: bytes, width: int, hasher: _Hasher) -> np.ndarray:
    """Runs of windows with one anchor: rows ``(start, n, anchor, digest)``, hashes as signed integers."""
    gram = max(1, width // 3)
    reach = width - gram + 1
    found = [np.empty((0, 4), np.int64)]
    for begin in range(0, len(text) - width + 1, _PIECE):
        data = np.frombuffer(text, np.uint8, min(_PIECE + width - 1, len(text) - begin), begin)
        sums, at = hasher.sums(data), np.arange(len(data) - gram + 1)
        grams, wide = hasher.of(sums, at, at + gram), 1
        # The position in the low bits tells equal hashes apart: the first one is the anchor.
        least = (grams & ~_POSITION) | at.astype(np.uint64)
        while 2 * wide <= reach:
            least, wide = np.minimum(least[:-wide], least[wide:]), 2 * wide
        if reach > wide:
            least = np.minimum(least[: wide - reach], least[reach - wide :])
        start = np.concatenate(([0], np.flatnonzero(np.diff(least)) + 1))
        n = np.diff(np.append(start, len(least)))
        anchor = grams[least[start] & _POSITION]
        digest = hasher.of(sums, start, start + n + width - 1)
        found.append(np.column_stack((start + begin, n, anchor.view(np.int64), digest.view(np.int64))))
    return np.concatenate(found)


def _runs(docs: DataFrame, key: str, width: int) -> DataFrame:
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _Hasher(_PIECE + width)
        for batch in batches:
            runs = [window_runs(text, width, hasher) for text in text_bytes(batch.column(1))]
            keys = batch.column(0).take(pa.array(np.repeat(np.arange(len(runs)), [len(r) for r in runs])))
            start, n, anchor, digest = np.concatenate([*runs, np.empty((0, 4), np.int64)]).T
            columns = [keys, pa.array(start), pa.array(n.astype(np.int32)), pa.array(anchor), pa.array(digest)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "start", "n", "anchor", "digest"])

    rows = docs.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(of, "key long, start long, n int, anchor long, digest long")


def _spans(runs: pd.DataFrame, repeated: np.ndarray, starts: np.ndarray, owner: np.ndarray) -> pd.DataFrame:
    """Stretches of repeated windows of each run, counted from the run's start."""
    at = np.flatnonzero(repeated)
    new = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 1) | (np.diff(owner[at]) != 0)))[: len(at)])
    first, last = at[new], at[np.append(new[1:], len(at)) - 1] if len(at) else at
    spans = runs.iloc[owner[first]][["anchor", "digest", "n"]].reset_index(drop=True)
    base = np.concatenate(([0], np.cumsum(runs["n"].to_numpy())))[owner[first]]
    return spans.assign(first=(first - base).astype(np.int64), last=(last - base).astype(np.int64))


def _layout(runs: pd.DataFrame, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs' bytes in a row, where their windows start, and the run that each belongs to."""
    data = np.frombuffer(b"".join(runs["bytes"]), np.uint8)
    n = runs["n"].to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(n)), n)
    return data, np.arange(len(owner)) + owner * (width - 1), owner


def _repeats_in_shard(shard: pd.DataFrame, width: int) -> pd.DataFrame:
    """Repeated windows within a shard, or between the two halves of a pair of shards."""
    if shard["left"].iat[0] == shard["right"].iat[0]:
        data, starts, owner = _layout(shard, width)
        return _spans(shard, repeated_windows(data, starts, shard["times"].to_numpy()[owner], width), starts, owner)
    halves = [shard[shard["part"] == shard[side].iat[0]] for side in ("left", "right")]
    laid = [_layout(half, width) for half in halves]
    found = []
    for half, (data, starts, owner), (other, other_starts, _) in zip(halves, laid, laid[::-1], strict=True):
        if len(starts) and len(other_starts):
            found.append(_spans(half, windows_found(data, starts, other, other_starts, width), starts, owner))
    return pd.concat(found) if found else pd.DataFrame(columns=["anchor", "digest", "n", "first", "last"])


def repeated_spans(docs: DataFrame, key: str, width: int = WIDTH, shard_runs: int = SHARD_RUNS) -> DataFrame:
    """Byte ranges ``(key, first, end)`` of ``docs`` that lie in repeated windows; they may overlap."""
    run = ["anchor", "digest", "n"]
    runs = store(_runs(docs, key, width), "repeats")
    contents = runs.groupBy(*run).agg(F.count("*").alias("times"), F.min(F.struct("key", "start")).alias("where"))
    contents = store(contents, "repeats")
    anchors = contents.groupBy("anchor").agg(F.sum("times").alias("total"), F.count("*").alias("different")).where("total > 1")
    wanted = store(contents.join(anchors, "anchor").drop("total"), "repeats")

    # One occurrence of each run gives its bytes.
    cuts = wanted.groupBy("where.key").agg(F.collect_list(F.struct(*run, "times", "different", F.col("where.start").alias("start"))).alias("cuts"))
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    cut = cuts.join(docs.select(F.col(key).alias("key"), text.alias("bytes")), "key").select(
        F.explode(F.transform("cuts", lambda c: F.struct(c.alias("run"), F.substring("bytes", c["start"].cast("int") + 1, c["n"] + (width - 1)).alias("bytes")))).alias("cut")
    ).select("cut.run.*", "cut.bytes")

    shards = max(1, -(-2 * wanted.count() // shard_runs))
    parts = F.ceil(F.col("different") / shard_runs).cast("int")
    dealt = cut.withColumn("part", F.pmod("digest", parts).cast("int")).withColumn("is_split", parts > 1)
    dealt = dealt.withColumn("home", F.when(F.col("is_split"), F.col("anchor")).otherwise(F.pmod("anchor", F.lit(shards))))
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1)))
    dealt = dealt.withColumns({"left": F.least("part", "with"), "right": F.greatest("part", "with")})
    columns = [*run, "times", "bytes", "part", "left", "right"]
    spans = dealt.select("is_split", "home", *columns).groupBy("is_split", "home", "left", "right").applyInPandas(
        lambda shard: _repeats_in_shard(shard, width), "anchor long, digest long, n int, first long, last long"
    )
    return runs.join(store(spans, "repeats"), run).select(
        "key", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last") + width).alias("end")
    )


def remove_repeats(docs: DataFrame, width: int = WIDTH, shard_runs: int = SHARD_RUNS) -> DataFrame:
    """Each document without the bytes that lie in repeated strings of ``width`` bytes.

    Returns ``(doc_id, n_bytes, n_removed, n_spans, kept)``: the length of the text in
    UTF-8, the bytes removed, the stretches they form, and the remaining bytes.

    Strings are judged on the input: all occurrences go, the first one too, and
    occurrences may overlap. A null text counts as empty; texts shorter than
    ``width`` are kept whole. Repeated rows repeat each other's strings. No rows
    give no rows. Other columns of ``docs`` are ignored, whatever their names.
    """
    key = new_name("key")
    docs = with_row_key(docs.select("doc_id", "text"), key)
    spans = repeated_spans(docs, key, width, shard_runs).groupBy(F.col("key").alias("of"))
    spans = spans.agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    rows = docs.join(spans, F.col(key) == F.col("of"), "left").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), "spans.first", "spans.end"
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _without(text, np.array(first.as_py() or [], np.int64), np.array(end.as_py() or [], np.int64))
                for text, first, end in zip(text_bytes(batch.column(1)), batch.column(2), batch.column(3), strict=True)
            ]
            *counts, kept = zip(*results, strict=True) if results else [()] * 4
            columns = [batch.column(0), *(pa.array(c, pa.int64()) for c in counts), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _without(text: bytes, first: np.ndarray, end: np.ndarray) -> tuple[int, int, int, bytes]:
    if not len(first):
        return len(text), 0, 0, text
    order = np.argsort(first, kind="stable")
    first, end = first[order], np.maximum.accumulate(end[order])
    new = np.concatenate(([True], first[1:] > end[:-1]))
    first, end = first[new], end[np.append(new[1:], True)]
    kept = b"".join(text[a:b] for a, b in zip([0, *end.tolist()], [*first.tolist(), len(text)], strict=True))
    return len(text), len(text) - len(kept), len(first), kept


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document of the corpus without repeated strings of 400 bytes.

    ``text`` is the remaining text; where a cut runs through a character, it has a replacement character.
    """
    result = remove_repeats(read_corpus(spark, data_dir, "documents"))
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text.alias("text"))
