"""Word sequences that occur together far more often than their parts would by chance.

A phrase of two to five words is scored at its weakest cut: how many times more
often the two parts meet than independent words would. Cut after its first word,
a phrase cannot score above ``1000 * n / f(first word)``, and cut before its last
word not above ``1000 * n / f(last word)``. So the search is best-first: it grows
phrases from the words with the highest bounds, one word per pass over the
corpus, until no word that is left could begin or end one of the best phrases.

Passes tell phrases worth counting from others with a filter of fixed size. It
may let some through in vain; these are counted like all others and then dropped.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.llm.corpus import read_corpus, store, text_bytes

LONGEST = 5
LEAST_COUNT = 100
TOP = 2_000
#: Words per language, best bounds first, from which the first round grows phrases.
FIRST_WORDS = 8_000
FILTER_BITS = 1 << 27
SLICE_BYTES = 1 << 20
BLOCK_WORDS = 1 << 20

_COUNTS = "lang string, phrase string, f long"
#: ``A`` marks the end of a piece: texts are lower-cased, so no word is ``A``.
_BREAK = b"A"
_LOWER = bytes(c + 32 if 65 <= c <= 90 else 10 if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c for c in range(256))
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _Ids(defaultdict):
    """Numbers words in the order they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _word_hashes(words: list[bytes], lang: str) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(lang)
    return np.array([xxhash.xxh3_64_intdigest(w, seed) for w in words], np.uint64)


def _places(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two filter bits of each hash."""
    h = _mixed(h)
    return h % np.uint64(FILTER_BITS), (h >> np.uint64(32)) * _STEP % np.uint64(FILTER_BITS)


class PhraseFilter:
    """A set of phrases in a fixed number of bits; it never misses a member."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def holds(self, h: np.ndarray) -> np.ndarray:
        found = np.ones(len(h), bool)
        for place in _places(h):
            found &= (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found


def _phrase_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the phrase of ``length`` words that starts at each place."""
    n = len(word_hashes) - length + 1
    total = np.zeros(max(0, n), np.uint64)
    for j in range(length if n > 0 else 0):
        total = total * _STEP + word_hashes[j : j + n]
    return total + np.uint64(length)


def _light(word_hashes: np.ndarray) -> np.ndarray:
    """Key under which the filter holds a word that may begin or end a phrase."""
    return ~word_hashes


def _slices(text: bytes) -> Iterator[tuple[list[bytes], int]]:
    """Words of a text, in slices that begin with up to four words of the slice before, and how many these are."""
    tail: list[bytes] = []
    start = 0
    while start < len(text):
        end = text.find(b" ", start + SLICE_BYTES)
        end = len(text) if end < 0 else end
        words = tail + [w for w in text[start:end].replace(b"\n", b" A ").split(b" ") if w]
        yield words, len(tail)
        tail, start = words[1 - LONGEST :], end


class _Run:
    """A run of words as numbers, and which phrases in it may be counted."""

    def __init__(self, words: list[bytes], fresh: np.ndarray, lang: str, wanted: PhraseFilter | None):
        ids = _Ids()
        self.at = np.fromiter(map(ids.__getitem__, words), np.int32, len(words))
        self.names = list(ids)
        #: False for words that were counted before, as the end of an earlier slice.
        self.fresh = fresh
        self.word = self.at != ids.get(_BREAK, -1)
        self.light, self.linked = self.word, self.word[1:] & self.word[:-1]
        if wanted:
            one = _word_hashes(self.names, lang)
            self.light = wanted.holds(_light(one))[self.at]
            self.word = self.word & wanted.holds(_phrase_hashes(one, 1))[self.at]
            self.linked = self.word[1:] & self.word[:-1]
            self.hashes = one[self.at]

    def link_by_pairs(self, wanted: PhraseFilter) -> None:
        """Part neighbours that are a rare pair. Pairs without a light word were not counted and stay."""
        places = np.flatnonzero(self.linked & (self.light[1:] | self.light[:-1]))
        pairs = self.hashes[places] * _STEP + self.hashes[places + 1] + np.uint64(2)
        self.linked[places[~wanted.holds(pairs)]] = False

    def phrases(self, length: int) -> tuple[list[str | None], list[int]]:
        """Phrases of ``length`` words and how often they occur."""
        n = len(self.at) - length + 1
        if n <= 0:
            return [], []
        whole = self.fresh[length - 1 :] & self.word[:n] & (self.light[:n] | self.light[length - 1 :])
        for j in range(length - 1):
            whole &= self.linked[j : j + n]
        places = np.flatnonzero(whole)
        if length == 1:
            counts = np.bincount(self.at[places], minlength=len(self.names))
            found = np.flatnonzero(counts)
            return [self.names[i].decode() for i in found], counts[found].tolist()
        rows = np.stack([self.at[places + j] for j in range(length)], axis=1)
        key = rows[:, 0].astype(np.uint64)
        for j in range(1, length):
            key = _mixed(key * _STEP + rows[:, j].astype(np.uint64))
        _, example, group, counts = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
        found = rows[example]
        if (found[group] != rows).any():
            # Two phrases share a key: tell them apart by their words.
            found, counts = np.unique(rows, axis=0, return_counts=True)
        return [b" ".join([self.names[i] for i in row]).decode() for row in found.tolist()], counts.tolist()


def count_phrases(docs: DataFrame, lengths: range, wanted: PhraseFilter | None = None, least: int = LEAST_COUNT) -> DataFrame:
    """How often each phrase of so many words occurs per language, if at least ``least`` times.

    With a filter, only phrases are counted that begin or end with a light word of the
    filter and have no part that it shows to be rare. For single words, a row without a
    phrase has the number of all words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, tuple[list[bytes], list[np.ndarray]]] = {}
        held = 0

        def emptied() -> Iterator[pa.RecordBatch]:
            while runs:
                lang, (words, fresh) = runs.popitem()
                run = _Run(words, np.concatenate(fresh), lang, shared.value)
                del words, fresh
                if lengths[0] > 2:
                    run.link_by_pairs(shared.value)
                for length in lengths:
                    phrases, counts = run.phrases(length)
                    if length == 1:
                        phrases, counts = [*phrases, None], [*counts, sum(counts)]
                    columns = [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.string()), pa.array(counts, pa.int64())]
                    del phrases, counts
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "f"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), strict=True):
                for words, seen in _slices(text.translate(_LOWER)):
                    run, fresh = runs.setdefault(lang, ([], []))
                    run.append(_BREAK)
                    run.extend(words)
                    fresh.append(np.arange(len(words) + 1) > seen)
                    held += len(words)
                    if held >= BLOCK_WORDS:
                        del run, fresh
                        yield from emptied()
                        held = 0
        run = fresh = None
        yield from emptied()

    parts = docs.select(F.coalesce("lang", F.lit("und")), "text").mapInArrow(counted, _COUNTS)
    return parts.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | F.col("phrase").isNull())


def _filter_of(phrases: DataFrame, light: DataFrame) -> PhraseFilter:
    """The filter that holds ``phrases``, and ``light`` words as such; tasks send set bits, not phrases."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = []
            for lang, phrase, as_light in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                one = _word_hashes(phrase.encode().split(b" "), lang)
                hashes.append(_light(one) if as_light else _phrase_hashes(one, len(one)))
            places = np.concatenate([*_places(np.concatenate(hashes))]) if hashes else np.zeros(0, np.uint64)
            values = np.uint64(1) << (places & np.uint64(63))
            yield pa.RecordBatch.from_arrays([pa.array((places >> np.uint64(6)).astype(np.int64)), pa.array(values.view(np.int64))], ["word", "bits"])

    keys = phrases.select("lang", "phrase", F.lit(False).alias("light")).unionByName(light.select("lang", "phrase", F.lit(True).alias("light")))
    words = keys.mapInArrow(bits, "word long, bits long").groupBy("word").agg(F.expr("bit_or(bits)").alias("bits")).toArrow()
    held = np.zeros(FILTER_BITS // 64, np.int64)
    held[words.column(0).to_numpy()] = words.column(1).to_numpy()
    return PhraseFilter(held.view(np.uint8))


def grow_phrases(docs: DataFrame, words: DataFrame, light: DataFrame, longest: int, least: int) -> DataFrame:
    """Counts of all phrases that begin or end with a ``light`` word, and of single words."""
    known = words
    for lengths in (range(2, 3), range(3, longest + 1)):
        if lengths:
            known = known.unionByName(store(count_phrases(docs, lengths, _filter_of(known, light), least), "phrases"))
    return known


def score_phrases(counts: DataFrame, totals: DataFrame, light: DataFrame, longest: int) -> DataFrame:
    """Phrases between ``light`` words with the score of their weakest cut.

    A phrase is left out if it never occurs but inside one longer phrase. That phrase
    then has the same count, as has the part of it that is one word longer than the phrase.
    """
    size = F.size(F.split("phrase", " "))
    ends = light.select("lang", "phrase")
    longer = counts.where(size > 1)
    candidates = (
        longer.withColumn("first", F.substring_index("phrase", " ", 1))
        .withColumn("last", F.substring_index("phrase", " ", -1))
        .join(ends.withColumnRenamed("phrase", "first"), ["lang", "first"], "left_semi")
        .join(ends.withColumnRenamed("phrase", "last"), ["lang", "last"], "left_semi")
        .select("lang", "phrase", "f")
    )
    inside = longer.where(size > 2).select(
        "lang", F.explode(F.array(F.expr("substring_index(phrase, ' ', size(split(phrase, ' ')) - 1)"), F.expr("substring(phrase, instr(phrase, ' ') + 1)"))).alias("phrase"), "f"
    )
    kept = candidates.join(inside, ["lang", "phrase", "f"], "left_anti")
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumn("head", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring_index(phrase, ' ', k - size(split(phrase, ' ')))"))
    parts = (
        cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")), ["lang", "head"])
        .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
        .join(totals, "lang")
    )
    # Products of three counts need more than 64 bits.
    score = F.expr("(CAST(f AS decimal(16,0)) * CAST(n AS decimal(16,0)) * 1000BD) div (CAST(l AS decimal(16,0)) * CAST(r AS decimal(16,0)))")
    weakest = parts.groupBy("lang", "phrase", F.col("f").alias("a"), "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def find_collocations(docs: DataFrame, top: int = TOP, longest: int = LONGEST, least: int = LEAST_COUNT, first_words: int = FIRST_WORDS) -> DataFrame:
    """The ``top`` phrases of each language with their ``rank``, counts and ``score``.

    ``docs`` has ``text`` and ``lang``; other columns are not read. A null text counts
    as empty and a null language as ``und``. Repeated rows count each time. Equal scores go
    by count, then by phrase. Languages without a phrase that often have no rows.
    """
    singles = store(count_phrases(docs, range(1, 2), least=least), "words")
    # One row per language.
    totals = F.broadcast(singles.where("phrase IS NULL").select("lang", F.col("f").alias("n")))
    words = singles.where("phrase IS NOT NULL")
    # How common a word may be to begin or end a phrase, so that the best bounds come first.
    rising = Window.partitionBy("lang").orderBy("f", "phrase")
    reach = {r.lang: r.f for r in words.withColumn("place", F.row_number().over(rising)).where(F.col("place") <= first_words).groupBy("lang").agg(F.max("f").alias("f")).collect()}
    done: DataFrame | None = None
    while reach:
        limits = docs.sparkSession.createDataFrame(list(reach.items()), "lang string, most long")
        light = words.join(F.broadcast(limits), "lang").where("f <= most").select("lang", "phrase", "f")
        open_docs = docs.where(F.coalesce("lang", F.lit("und")).isin(list(reach)))
        open_words = words.join(F.broadcast(limits.select("lang")), "lang", "left_semi")
        scored = score_phrases(grow_phrases(open_docs, open_words, light, longest, least), totals, light, longest)
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = store(scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top), "collocations")
        # The best bound of the words left out, against the last score that counts.
        ahead = words.join(F.broadcast(limits), "lang").where("f > most").groupBy("lang").agg(F.min("f").alias("next"), F.max("f").alias("highest"))
        last = best.where(F.col("rank") == top).select("lang", "score")
        left = ahead.join(totals, "lang").join(last, "lang", "left").collect()
        reach = {}
        for row in left:
            if row.score is None or 1000 * row.n // row.next >= row.score:
                reach[row.lang] = row.highest if not row.score else 1000 * row.n // row.score
        settled = best.where(~F.col("lang").isin(list(reach))) if reach else best
        done = settled if done is None else done.unionByName(settled)
    return done if done is not None else singles.limit(0).selectExpr("lang", "phrase", "f a", "f l", "f r", "f n", "f score", "1 rank")


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of every language of the corpus."""
    found = find_collocations(read_corpus(spark, data_dir, "documents"))
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
