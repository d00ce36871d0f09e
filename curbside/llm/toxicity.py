"""Scoring texts for toxicity after learning from confirmed toxic examples and unlabelled text.

Nobody has confirmed that the other texts are clean: some of them are toxic as
well. Non-negative positive-unlabelled learning corrects for that. It takes the
known share of toxic texts (the class prior), subtracts what the toxic texts
among the unlabelled ones add to the risk, and keeps the remaining risk of the
clean ones from falling below zero, which is where such a model would overfit.

The classifier is linear over the distinct words of a text and their first
letters, so inflected and compound forms of a word count together.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from curbside.llm.corpus import new_name, read_corpus, store, text_bytes, word_blocks

BINS = 1 << 20
PREFIX_BYTES = (3, 4, 5, 6)
MOST_POSITIVE = 4_000
MOST_UNLABELLED = 8_000
FEATURES = 2_048
#: Least difference in frequency that makes a feature, in standard errors.
LEAST_STRENGTH = 3.5
_PUNCTUATION = bytes(32 if chr(c) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else c for c in range(256))
_MEMO_WORDS = 1 << 19


def distinct_words(text: bytes) -> set[bytes]:
    """Distinct words, A-Z lower-cased, ASCII punctuation taken for space."""
    found: set[bytes] = set()
    for words in word_blocks(text.lower().translate(_PUNCTUATION)):
        found.update(words)
    return found


def word_bins(word: bytes) -> list[int]:
    """Feature bins of a word: one for itself and one for each longer-than-that prefix length."""
    return [zlib.crc32(word) % BINS] + [zlib.crc32(word[:n], n) % BINS for n in PREFIX_BYTES if len(word) > n]


@dataclass
class ToxicityModel:
    """Weight of each feature bin; ``learned`` is False when there was no toxic example."""

    weights: np.ndarray
    intercept: float
    learned: bool = True
    memo: dict[bytes, float] = field(default_factory=dict, repr=False)

    def score(self, text: bytes) -> float:
        if not self.learned:
            return 0.0
        if len(self.memo) > _MEMO_WORDS:
            self.memo.clear()
        words, memo, total = distinct_words(text), self.memo, 0.0
        for word in words:
            value = memo.get(word)
            if value is None:
                value = memo[word] = float(self.weights[word_bins(word)].sum())
            total += value
        odds = self.intercept + total / np.sqrt(len(words) or 1)
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def untrained() -> ToxicityModel:
    """The model when there is no toxic or no other example."""
    return ToxicityModel(np.zeros(BINS, np.float32), 0.0, learned=False)


def telling_bins(samples: DataFrame, n_positive: int, n_unlabelled: int) -> list[int]:
    """At most ``FEATURES`` bins whose shares of toxic and of unlabelled texts differ most, in standard errors."""
    shares = samples.select("toxic", F.explode(F.array_distinct("bins")).alias("bin")).groupBy("bin").agg(
        (F.count_if("toxic") / n_positive).alias("p"), (F.count_if(~F.col("toxic")) / n_unlabelled).alias("u")
    )

    def variance(share: str, n: int) -> Column:
        return (F.col(share) * (1 - F.col(share)) + 1 / n) / n

    strength = F.abs(F.col("p") - F.col("u")) / F.sqrt(variance("p", n_positive) + variance("u", n_unlabelled))
    best = shares.select("bin", strength.alias("strength")).orderBy(F.desc("strength"), "bin").limit(FEATURES).collect()
    # Among a million bins, some seem to tell texts apart by chance.
    return [row["bin"] for i, row in enumerate(best) if i == 0 or row["strength"] >= LEAST_STRENGTH]


def feature_rows(samples: DataFrame, chosen: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Features of the toxic and of the unlabelled texts, scaled as in ``score``.

    Each text brings as many numbers as there are features, however long it is.
    """
    columns = np.full(BINS, -1)
    columns[chosen] = np.arange(len(chosen))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for words, bins in zip(batch.column("words").to_pylist(), batch.column("bins"), strict=True):
                found = columns[bins.values.to_numpy()]
                counts = np.bincount(found[found >= 0], minlength=len(chosen)) / np.sqrt(words or 1)
                rows.append(counts.astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(rows, pa.binary())], ["toxic", "features"])

    rows = samples.mapInArrow(counted, "toxic boolean, features binary").collect()

    def stacked(toxic: bool) -> np.ndarray:
        # In a fixed order, so that sums don't depend on which task was first.
        return np.frombuffer(b"".join(sorted(bytes(r["features"]) for r in rows if r["toxic"] == toxic)), np.float32).reshape(-1, len(chosen))

    return stacked(True), stacked(False)


def fit(chosen: list[int], xp: np.ndarray, xu: np.ndarray, prior: float, steps: int = 400) -> ToxicityModel:
    """Train on the features of toxic and of unlabelled texts; ``chosen`` has the bin of each feature."""
    weights = np.zeros(BINS, np.float32)
    w, b = np.zeros(len(chosen), np.float32), float(np.log(prior / (1 - prior)))
    mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        odds_p, odds_u = (np.clip((x @ w).astype(np.float64) + b, -50, 50) for x in (xp, xu))
        toxic_p, toxic_u = 1 / (1 + np.exp(-odds_p)), 1 / (1 + np.exp(-odds_u))
        clean_risk = np.log1p(np.exp(odds_u)).mean() - prior * np.log1p(np.exp(odds_p)).mean()
        # Slopes of the clean risk, and of the toxic one unless the clean risk has to be raised first.
        on_p, on_u = -prior * toxic_p / len(xp), toxic_u / len(xu)
        if clean_risk >= 0:
            on_p = on_p + prior * (toxic_p - 1) / len(xp)
        else:
            on_p, on_u = -on_p, -on_u
        slope = np.append(xp.T @ on_p.astype(np.float32) + xu.T @ on_u.astype(np.float32) + 1e-5 * w, on_p.sum() + on_u.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        w, b = (w - move[:-1]).astype(np.float32), b - float(move[-1])
    weights[chosen] = w
    return ToxicityModel(weights, b)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of the documents, from whose labels nothing is learned."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), F.lit(5)) == 0


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on a bounded sample: about ``MOST_POSITIVE`` toxic and ``MOST_UNLABELLED`` other texts.

    ``labels`` has ``doc_id`` and ``toxic`` (1, 0 or null). Held-out documents are
    left out of the sample, and the class prior comes from the other labels. Samples
    are taken by a hash of ``doc_id``, so the same input gives the same model. Words are
    counted on the executors; only the chosen features of each text reach this process.
    """
    known = labels.where(~held_out()).select(F.col("doc_id").alias("id"), "toxic")
    seen = known.agg(F.count_if(F.col("toxic") == 1), F.count("toxic")).first()
    if not seen[0]:
        return untrained()
    total = docs.count()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # The ids are drawn like the texts, so there are about MOST_POSITIVE of them: few enough to send to all executors.
    own_draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    toxic = known.where("toxic = 1").where(own_draw < MOST_POSITIVE / seen[0]).select("id").distinct()
    rows = docs.where(~held_out()).select(F.col("doc_id").alias("id"), "text", draw.alias("draw"))
    positive = rows.where(F.col("draw") < MOST_POSITIVE / seen[0]).join(F.broadcast(toxic), "id", "left_semi")
    unlabelled = rows.where(F.col("draw") < MOST_UNLABELLED / max(1, total))

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, text in zip(batch.column("toxic"), text_bytes(batch.column("text")), strict=True):
                words = distinct_words(text)
                bins = pa.array([[b for w in words for b in word_bins(w)]], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array([toxic.as_py()]), pa.array([len(words)], pa.int32()), bins], ["toxic", "words", "bins"])

    texts = positive.select(F.lit(True).alias("toxic"), "text").union(unlabelled.select(F.lit(False), "text"))
    samples = store(texts.mapInArrow(binned, "toxic boolean, words int, bins array<int>"), "toxicity")
    n_positive, n_unlabelled = samples.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    chosen = telling_bins(samples, n_positive, n_unlabelled) if n_positive and n_unlabelled else []
    if not chosen:
        return untrained()
    prior = min(0.9, max(0.001, seen[0] / seen[1]))
    return fit(chosen, *feature_rows(samples, chosen), prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, score: str = "score") -> DataFrame:
    """The rows of ``docs`` with a column ``score``: near 1 for toxic texts, near 0 for others.

    Whole texts are read. A null text counts as empty and gets the score of a
    text without words. Without any toxic example to learn from, all scores are 0.
    Rows are scored one by one, so null ids and repeated rows need no care. No
    rows give no rows. A column named as the new one is replaced; others stay.
    """
    rows = docs.drop(score)
    text = rows.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(t) for t in text_bytes(batch.column(text))], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, score])

    return rows.mapInArrow(scored, StructType([*rows.schema, StructField(score, DoubleType())]))


def without_toxic(docs: DataFrame, labels: DataFrame, most: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``most``, with their own columns."""
    score = new_name("score")
    return score_toxicity(docs, learn_toxicity(docs, labels), score).where(F.col(score) < most).drop(score)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document of the corpus, and whether its label was held out from learning."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, learn_toxicity(docs, read_corpus(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
