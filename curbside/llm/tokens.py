"""Token counts of the sections of documents.

A tokenizer that is run on each section by itself splits text at section
borders where it wouldn't in the whole document, so the counts don't add up.
Here each document is encoded once. The character span of every token is then
joined to the spans of the sections, and a token that crosses a border goes to
one section by a stated rule.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.corpus import read_corpus, text_bytes

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: How the vocabulary's texts were split into pieces before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def load_encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """Encoder for a rank file's content, and the length in bytes of each token."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    lengths = np.zeros(max(table.values()) + 1, np.int64)
    lengths[list(table.values())] = [len(token) for token in table]
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={}), lengths


def section_counts(text: bytes, ranks: bytes, rule: str = "first") -> np.ndarray:
    """A row ``(start, end, n_tokens, n_crossing)`` for each section of a text.

    Sections are lines with their line feed; ``start`` and ``end`` count
    characters. A token that reaches into several sections counts for the one
    with its first character (``rule="first"``) or its last one (``"last"``);
    ``n_crossing`` says how many of a section's tokens do.
    """
    encoding, lengths = load_encoding(ranks)
    data = np.frombuffer(text, np.uint8)
    # Number of characters that begin before each byte.
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    feeds = np.flatnonzero(data == 10) + 1
    borders = np.concatenate(([0], feeds[feeds < len(data)], [len(data)]))
    starts, ends = characters[borders[:-1]], characters[borders[1:]]
    token_ends = np.cumsum(lengths[np.array(encoding.encode_ordinary(text.decode()), np.int64)])
    token_starts = np.concatenate(([0], token_ends))[:-1]
    # A token may begin or end within a character, which then belongs to it.
    first = np.searchsorted(starts, characters[token_starts + 1] - 1, "right") - 1
    last = np.searchsorted(starts, characters[token_ends] - 1, "right") - 1
    own = first if rule == "first" else last
    counts = np.bincount(own, minlength=len(starts))
    crossing = np.bincount(own[first != last], minlength=len(starts))
    return np.column_stack((starts, ends, counts, crossing))


def count_tokens(docs: DataFrame, ranks: bytes, rule: str = "first") -> DataFrame:
    """Token counts of all sections: ``(doc_id, section, start, end, n_tokens, n_crossing)``.

    ``ranks`` is the content of a byte-pair rank file. Sections are numbered from
    0; a document's counts add up to the tokens of its whole text.

    A null or empty text has one empty section without tokens. Repeated rows and
    null ids give rows like any other. No rows give no rows. Other columns of
    ``docs`` are ignored, whatever their names.
    """
    if rule not in ("first", "last"):
        raise ValueError(f"no such rule: {rule}")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    names = ["section", "start", "end", "n_tokens", "n_crossing"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [section_counts(text, shared.value, rule) for text in text_bytes(batch.column(1))]
            sizes = [len(c) for c in counts]
            if not sizes:
                continue
            sections = np.concatenate([np.arange(n) for n in sizes])
            columns = [sections, *np.concatenate(counts).T]
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", *names])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(counted, "doc_id long, " + ", ".join(f"{name} long" for name in names))


def section_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every line of the corpus; the vocabulary folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = file.read()
    return count_tokens(read_corpus(spark, data_dir, "documents"), ranks)
