"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint has 64 bits: a bit is set when it is set in more than half of the
hashes of a text's word shingles. Two texts are linked when their fingerprints
differ in few bits; linked texts form components.

Fingerprints whose numbers of set bits differ by more than the allowed distance
cannot be linked. So they are laid out in cells by the set bits of their upper
and lower halves, and a tile of one cell is only compared with tiles of cells
within that distance, with numpy's exclusive-or and bit counts. Equal
fingerprints are one entry, however many texts share them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.components import connected_components
from curbside.llm.corpus import new_name, read_corpus, store, text_bytes, with_row_key, word_blocks

SEED = 42
TILE_ROWS = 1 << 16
#: Fingerprints of each side compared at once; what comes out fits in a core's cache.
_BLOCK = 192


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's word shingles, A-Z lower-cased; 0 for a text without words.

    A text with fewer words than a shingle is hashed as one shingle.
    """
    n, carried = 0, []
    set_bits = np.zeros(64, np.int64)
    for words in word_blocks(text.lower()):
        words = carried + words
        carried = words[max(0, len(words) - shingle_words + 1) :] if shingle_words > 1 else []
        if len(words) >= shingle_words:
            hashes = _shingle_hashes(words, shingle_words)
            n += len(hashes)
            set_bits += np.unpackbits(hashes, axis=1).sum(0, np.int64)[::-1]
    if not n and carried:
        return xxhash.xxh64_intdigest(b" ".join(carried), SEED)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * set_bits > n))


def _shingle_hashes(words: list[bytes], shingle_words: int) -> np.ndarray:
    """A row of eight bytes for each shingle's hash, highest first."""
    joined, digest = b" ".join(words), xxhash.xxh64_digest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[: len(words) - shingle_words + 1].tolist(), ends[shingle_words - 1 :].tolist(), strict=True)
    return np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in spans]), np.uint8).reshape(-1, 8)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fingerprint)`` per document, the fingerprint as a signed 64-bit integer."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in text_bytes(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(of, "doc_id long, fingerprint long")


def linked_fingerprints(entries: DataFrame, max_bits: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``(a, b)`` between entries ``(id, fingerprint)`` that differ in 1 to ``max_bits`` bits.

    Not every such pair is returned, but enough that linked entries are connected.
    """
    upper = F.bit_count(F.shiftrightunsigned("fingerprint", 32)).cast("int")
    cells = entries.select("id", "fingerprint", upper.alias("upper"), (F.bit_count("fingerprint") - upper).alias("lower"))
    reach = range(-max_bits, max_bits + 1)
    ahead = [(u, v) for u in reach for v in reach if abs(u) + abs(v) <= max_bits and (u, v) >= (0, 0)]
    # At most 33 x 33 cells. Each is cut into as many parts as the largest cell it is compared with needs.
    sizes = {(r["upper"], r["lower"]): r["count"] for r in cells.groupBy("upper", "lower").count().collect()}
    tiles = [(a, b, -(-max(sizes.get((a + u, b + v), 0) for u, v in ahead) // tile_rows)) for a, b in sizes]
    tiles = F.broadcast(entries.sparkSession.createDataFrame(tiles, "upper int, lower int, parts int"))
    part, each_part = F.pmod(F.xxhash64("id"), "parts").cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = cells.join(tiles, ["upper", "lower"]).select("upper", "lower", part.alias("part"), each_part.alias("other"), F.lit(True).alias("is_left"), "id", "fingerprint")
    near = F.explode(F.array(*[F.struct(F.lit(u).alias("u"), F.lit(v).alias("v")) for u, v in ahead])).alias("near")
    right = cells.select("*", near).select((F.col("upper") - F.col("near.u")).alias("upper"), (F.col("lower") - F.col("near.v")).alias("lower"), "id", "fingerprint")
    right = right.join(tiles, ["upper", "lower"]).select("upper", "lower", each_part.alias("part"), part.alias("other"), F.lit(False).alias("is_left"), "id", "fingerprint")

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        mine = tile["is_left"].to_numpy()
        ids, bits = tile["id"].to_numpy(), tile["fingerprint"].to_numpy().view(np.uint64)
        return pd.DataFrame(_links(ids[mine], bits[mine], ids[~mine], bits[~mine], max_bits), columns=["a", "b"])

    return left.unionByName(right).groupBy("upper", "lower", "part", "other").applyInPandas(compare, "a long, b long")


def _links(left_ids: np.ndarray, left: np.ndarray, right_ids: np.ndarray, right: np.ndarray, max_bits: int) -> np.ndarray:
    """Links that connect whatever lies within ``max_bits``: each right entry to the first left
    entry near it, and later left entries near it to that first one."""
    first = np.full(len(right), -1, np.int64)
    found = [np.empty((0, 2), np.int64)]
    for j in range(0, len(right), _BLOCK):
        block = right[j : j + _BLOCK]
        for i in range(0, len(left), _BLOCK):
            apart = np.bitwise_count(left[i : i + _BLOCK, None] ^ block)
            a, b = np.divmod(np.flatnonzero(apart <= max_bits), len(block))
            unequal = apart[a, b] > 0
            a, b = a[unequal], b[unequal]
            if not len(a):
                continue
            a, b = a + i, b + j
            new, at = np.unique(b, return_index=True)
            fresh = first[new] < 0
            first[new[fresh]] = a[at[fresh]]
            found.append(np.column_stack((right_ids[new[fresh]], left_ids[first[new[fresh]]])))
            pairs = np.unique(a * len(left) + first[b])
            pairs = pairs[pairs // len(left) != pairs % len(left)]
            found.append(np.column_stack((left_ids[pairs // len(left)], left_ids[pairs % len(left)])))
    return np.concatenate(found)


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Fingerprint and component of every document: ``(doc_id, fingerprint, component_id)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` differing bits, the document itself included. The fingerprint
    is given as 16 hexadecimal digits.

    Null, empty and blank texts have fingerprint zero and are linked like any
    other. Rows with a null ``doc_id`` are returned with the component of their
    fingerprint. Repeated rows stay repeated. No rows give no rows. Other
    columns of ``docs`` are ignored, whatever their names.
    """
    marked = store(fingerprints(docs, shingle_words), "fingerprints")
    entries = store(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "fingerprints")
    # Fingerprints are the nodes, so documents with equal ids or none link their texts as any others do.
    links = linked_fingerprints(entries.select(F.col("fingerprint").alias("id"), "fingerprint"), max_bits)
    joined = connected_components(links).withColumnRenamed("node", "fingerprint")
    nodes = entries.join(joined, "fingerprint", "left").select("fingerprint", "id", F.coalesce("component", "fingerprint").alias("component"))
    classes = nodes.join(nodes.groupBy("component").agg(F.min("id").alias("component_id")), "component").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the corpus: four-word shingles, at most four differing bits."""
    return near_duplicates(read_corpus(spark, data_dir, "documents"), shingle_words=4, max_bits=4)


def without_near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """One row of each component of ``docs``, with its own columns: the one with the smallest id.

    Of rows with equal or null ids, any one of a component may stay.
    """
    key = new_name("key")
    keyed = with_row_key(docs, key)
    marked = near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"), shingle_words, max_bits)
    kept = marked.where("doc_id = component_id").select(F.col("doc_id").alias(key))
    return keyed.join(kept, key, "left_semi").select(*docs.columns)
