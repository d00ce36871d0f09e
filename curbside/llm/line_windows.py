"""Removing passages that repeat across documents, sentence by sentence.

Lines are cut at sentence ends, so that passages within a long line count too.
Every three consecutive sentences form a window, and windows overlap. A shorter
document is one window as a whole. A window that occurs more than once anywhere
in the corpus keeps its first occurrence; the sentences under its later
occurrences are removed, so a long repeated passage goes as a whole while a
single common sentence stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.corpus import new_name, read_corpus, store, with_row_key

WINDOW_SENTENCES = 3
#: The space after a sentence. Full stops after initials and in "e.g." end none.
SENTENCE_END = r""" (?<=\W )(?<=(?:[^\s.]{2}\.|[!?]|[.!?]["'”’»)]) )"""


def line_windows(docs: DataFrame, window_sentences: int = WINDOW_SENTENCES) -> DataFrame:
    """``(doc_id, start, high, low)``: a 128-bit hash of each window of consecutive sentences.

    ``start`` counts sentences from 0. Windows without a word are left out.
    """
    sentences = docs.select("doc_id", _sentences(F.col("text")).text.alias("sentences"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("sentences") - window_sentences, F.lit(0)))
    windows = sentences.select("doc_id", F.posexplode(F.transform(starts, lambda i: F.slice("sentences", i + 1, window_sentences))).alias("start", "window"))
    return windows.where(F.exists("window", lambda s: F.ltrim(s, F.lit(" \t\n\x0b\x0c\r")) != "")).select(
        "doc_id", "start", F.xxhash64("window").alias("high"), F.xxhash64(F.size("window"), "window").alias("low")
    )


def remove_repeated_windows(docs: DataFrame, window_sentences: int = WINDOW_SENTENCES) -> DataFrame:
    """Each document without later occurrences of repeated windows of sentences.

    Returns ``(doc_id, n_lines, n_removed, text)``; ``n_removed`` counts the lines
    that lost all or some of their sentences. The first occurrence of a window is
    the one with the smallest integer ``doc_id``, then the smallest position;
    occurrences may overlap, within one document too.

    Lines end at a line feed, which the last one may lack; sentences end there or
    at a space after their closing mark. What stays keeps its line feeds and spaces.
    A null text gives no lines and an empty text. Of equal documents shorter than a
    window, the later ones lose their whole text.
    Each row is a document of its own. Where a ``doc_id`` is null or repeated, the
    order of the rows decides which occurrence is first. No rows give no rows.
    Other columns of ``docs`` are ignored, whatever their names.
    """
    key = new_name("key")
    docs = with_row_key(docs.select("doc_id", "text"), key)
    windows = store(line_windows(docs.select(F.col(key).alias("doc_id"), "text"), window_sentences), "line-windows")
    first = F.min(F.struct("doc_id", "start")).alias("first")
    # Stored, so that the join can spread the occurrences of a very common window over tasks.
    repeated = store(windows.groupBy("high", "low").agg(first, F.count("*").alias("n")).where("n > 1").drop("n"), "line-windows")
    later = windows.join(repeated, ["high", "low"]).where(F.struct("doc_id", "start") != F.col("first"))
    starts = later.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("start").alias("starts"))

    found = docs.join(starts, F.col(key) == F.col("id"), "left")
    # Only texts that lose something are cut into sentences again.
    found = found.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), _n_lines(F.col("text")).alias("n_lines"), "starts")
    found = found.select("*", F.when(F.col("starts").isNotNull(), _sentences(F.col("text"))).alias("sentences"))
    last = F.size("sentences") - 1
    covered = F.flatten(F.transform("starts", lambda s: F.sequence(s, F.least(s + (window_sentences - 1), last))))
    result = found.select("doc_id", "text", "n_lines", "sentences", F.array_distinct(covered).alias("covered"))
    kept = F.when(F.col("covered").isNotNull(), F.array_except(F.sequence(F.lit(0), last), "covered"))
    result = result.select("*", kept.alias("kept"))

    def line(i: Column) -> Column:
        return F.get("sentences", i).line

    def with_separator(i: Column, place: Column) -> Column:
        same_line = line(i) == line(F.get("kept", place - 1))
        return F.concat(F.when(place == 0, "").when(same_line, " ").otherwise("\n"), F.get("sentences", i).text)

    is_whole = F.col("covered").isNull()
    return result.select(
        "doc_id",
        "n_lines",
        F.when(is_whole, 0).otherwise(F.size(F.array_distinct(F.transform("covered", line)))).cast("long").alias("n_removed"),
        F.when(is_whole, F.col("text")).otherwise(F.array_join(F.transform("kept", with_separator), "")).alias("text"),
    )


def _n_lines(text: Column) -> Column:
    feeds = F.octet_length(text) - F.octet_length(F.translate(text, "\n", ""))
    return F.coalesce(feeds + 1, F.lit(0)).cast("long")


def _sentences(text: Column) -> Column:
    """The sentences of a text in order, as ``(line, text)`` without the separator after them."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.flatten(F.transform(lines, lambda line, i: F.transform(F.split(line, SENTENCE_END), lambda s: F.struct(i.alias("line"), s.alias("text")))))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus without later occurrences of repeated windows of three sentences."""
    return remove_repeated_windows(read_corpus(spark, data_dir, "documents"))
