"""Language of texts, and of the passages of texts that mix languages.

The letters of a word tell its script, and the script tells which languages it can
belong to. Among these, each word is scored by its letter sequences. The text is
then cut into spans by the Viterbi algorithm: a span may take any language, but each
change of language has a price, so a single odd word doesn't start a new span.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.llm.corpus import read_corpus

BINS = 1 << 16
#: What a change of language costs, in units of log-likelihood.
SWITCH = 8.0
#: A language is a candidate for a script that at least this share of its letters has.
LEAST_SCRIPT_SHARE = 0.02
#: Longer texts are cut into spans part by part.
PART_LETTERS = 1 << 20
_MEMO_WORDS = 1 << 18
_WORD = re.compile(r"[^\W\d_]+")

#: First code points of ranges and the scripts that fill them; ranges reach to the next one.
SCRIPT_RANGES = [
    (0x0000, "Latin"),
    (0x0370, "Greek"),
    (0x0400, "Cyrillic"),
    (0x0530, "Armenian"),
    (0x0590, "Hebrew"),
    (0x0600, "Arabic"),
    (0x0900, "Devanagari"),
    (0x0980, "Bengali"),
    (0x0A00, "Other Indic"),
    (0x0E00, "Thai"),
    (0x0E80, "Other Asian"),
    (0x10A0, "Georgian"),
    (0x1100, "Hangul"),
    (0x1200, "Other"),
    (0x1E00, "Latin"),
    (0x1F00, "Greek"),
    (0x2000, "Other"),
    (0x3040, "Kana"),
    (0x3100, "Other"),
    (0x3400, "Han"),
    (0xA000, "Other"),
    (0xAC00, "Hangul"),
    (0xD7B0, "Other"),
    (0xF900, "Han"),
    (0xFB00, "Other"),
    (0x20000, "Han"),
]
_STARTS = [start for start, _ in SCRIPT_RANGES]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})
_SCRIPT_AT = [SCRIPTS.index(name) for _, name in SCRIPT_RANGES]


def script_of(word: str) -> int:
    """Number of the script of a word's first letter."""
    return _SCRIPT_AT[bisect_right(_STARTS, ord(word[0])) - 1]


def letter_parts(word: str) -> list[str]:
    """Features of a word: its sequences of three letters, with both ends marked, and a short word as a whole."""
    marked = f" {word} "
    parts = [marked[i : i + 3] for i in range(len(marked) - 2)]
    if 1 < len(word) < 6:
        parts.append(marked)
    return parts


class LetterBins(dict):
    """Bin of each feature, remembered up to a bound."""

    def __missing__(self, part: str) -> int:
        if len(self) > _MEMO_WORDS:
            self.clear()
        self[part] = found = zlib.crc32(part.encode("utf-8", "replace")) % BINS
        return found

    def of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bins of all words, one after the other, and how many each has."""
        parts = [letter_parts(w) for w in words]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        return np.fromiter((self[p] for word in parts for p in word), np.int64, int(sizes.sum())), sizes


def _parts(text: str | None) -> Iterator[list[str]]:
    """Lower-cased words of a text, in parts."""
    text, start = text or "", 0
    while start < len(text):
        end = text.find(" ", start + PART_LETTERS)
        end = len(text) if end < 0 else end
        yield _WORD.findall(text[start:end].lower())
        start = end


class LanguageModel:
    """Log-likelihood of every feature bin in every language, and the languages of every script."""

    def __init__(self, langs: list[str], bins: np.ndarray, scripts: np.ndarray):
        self.langs = langs
        total = bins.sum(axis=1, keepdims=True)
        self.bins = np.log((bins + 0.5) / (total + 0.5 * BINS)).T.astype(np.float32)
        usual = scripts >= LEAST_SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=1, keepdims=True))
        # A script that no language uses says nothing.
        self.barred = ~(usual | ~usual.any(axis=0)).T
        self.features = LetterBins()
        self.ids: dict[str, int] = {}
        self.scores = np.zeros((1024, len(langs)), np.float32)

    def _add(self, words: list[str]) -> None:
        """Score words that are new."""
        start, end = len(self.ids), len(self.ids) + len(words)
        while end > len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        self.ids.update(zip(words, range(start, end), strict=True))
        bins, sizes = self.features.of(words)
        # Neighbouring sequences share letters, so each counts half.
        score = np.add.reduceat(self.bins[bins], np.cumsum(sizes) - sizes, axis=0) / 2
        barred = self.barred[[script_of(w) for w in words]]
        score = np.where(barred, score.min(axis=1, keepdims=True) - 2 * SWITCH, score)
        self.scores[start:end] = score - score.max(axis=1, keepdims=True)

    def spans(self, words: list[str]) -> np.ndarray:
        """The language of each word that makes the whole most likely, less the price of changes."""
        if len(self.ids) > _MEMO_WORDS:
            self.ids.clear()
        if new := [w for w in dict.fromkeys(words) if w not in self.ids]:
            self._add(new)
        scores = self.scores[np.fromiter(map(self.ids.__getitem__, words), np.int64, len(words))].astype(np.float64)
        best = int(scores.sum(axis=0).argmax())
        gain = np.cumsum(scores - scores[:, best : best + 1], axis=0)
        low = np.minimum(np.minimum.accumulate(gain, axis=0), 0)
        # No passage gains enough in another language to pay for half a change, so no set of passages pays for its changes.
        if (gain - low).max() <= SWITCH / 2:
            return np.full(len(words), best)
        return self._best_path(scores)

    def _best_path(self, scores: np.ndarray) -> np.ndarray:
        reached = np.zeros(scores.shape[1]).tolist()
        came_from = []
        for row in scores.tolist():
            top = max(reached)
            leader, least = reached.index(top), top - SWITCH
            came_from.append([leader if r < least else i for i, r in enumerate(reached)])
            reached = [(least if r < least else r) + s for r, s in zip(reached, row, strict=True)]
        path, at = np.zeros(len(scores), int), reached.index(max(reached))
        for i in range(len(scores) - 1, -1, -1):
            path[i] = at
            at = came_from[i][at]
        return path

    def label(self, text: str | None) -> tuple[str, float, list[dict]]:
        """The language of most letters, its share of the letters, and the spans."""
        letters = np.zeros(len(self.langs))
        spans: list[dict] = []
        for words in _parts(text):
            if not words or not self.langs:
                continue
            path = self.spans(words)
            letters += np.bincount(path, np.fromiter(map(len, words), float, len(words)), len(letters))
            if (path == path[0]).all():
                runs = [(int(path[0]), len(words))]
            else:
                runs = [(lang, len(list(run))) for lang, run in groupby(path.tolist())]
            for lang, n in runs:
                if spans and spans[-1]["lang"] == self.langs[lang]:
                    spans[-1]["n_words"] += n
                else:
                    spans.append({"lang": self.langs[lang], "n_words": n})
        if not spans:
            return "und", 0.0, spans
        top = int(letters.argmax())
        return self.langs[top], float(letters[top] / letters.sum()), spans


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of all rows; rows without either add nothing.

    Tasks count features into a fixed number of bins per language, so what reaches the
    driver grows with the number of languages, not with the corpus.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        features = LetterBins()
        for batch in batches:
            words: dict[str, Counter] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for part in _parts(text.as_py()):
                    words.setdefault(lang, Counter()).update(part)
            for lang, seen in words.items():
                total = counts.setdefault(lang, np.zeros(BINS + len(SCRIPTS), np.int64))
                bins, sizes = features.of(list(seen))
                times = np.fromiter(seen.values(), np.int64, len(seen))
                total[:BINS] += np.bincount(bins, np.repeat(times, sizes), BINS).astype(np.int64)
                letters = times * np.fromiter(map(len, seen), np.int64, len(seen))
                total[BINS:] += np.bincount([script_of(w) for w in seen], letters, len(SCRIPTS)).astype(np.int64)
        for lang, total in counts.items():
            bins = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(bins), pa.string()), "bin": pa.array(bins.astype(np.int32)), "n": pa.array(total[bins])})

    rows = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    found = rows.mapInArrow(counted, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toArrow()
    langs = sorted(set(found.column("lang").to_pylist()))
    counts = np.zeros((len(langs), BINS + len(SCRIPTS)))
    number = {lang: i for i, lang in enumerate(langs)}
    counts[[number[lang] for lang in found.column("lang").to_pylist()], found.column("bin").to_numpy()] = found.column("n").to_numpy()
    return LanguageModel(langs, counts[:, :BINS], counts[:, BINS:])


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` with ``lang_pred``, ``score`` and ``lang_spans``.

    ``lang_pred`` is the language of most letters and ``score`` its share of all letters;
    ``lang_spans`` lists the languages of the text in order with their number of words.
    Whole texts are read. A text that is null or has no letter is ``und`` with score 0
    and no spans, as is every text when nothing was learned. Columns with these names
    are replaced; others, repeated rows and null ids stay as they are.
    """
    rows = docs.drop("lang_pred", "score", "lang_spans")
    text = rows.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = StructType.fromDDL("lang_pred string, score double, lang_spans array<struct<lang: string, n_words: long>>")
    spans_type = pa.list_(pa.struct([("lang", pa.string()), ("n_words", pa.int64())]))

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.label(t.as_py()) for t in batch.column(text)]
            new = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), spans_type))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *added.names])

    return rows.mapInArrow(labelled, StructType([*rows.schema, *added]))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of the documents, from which nothing is learned."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), F.lit(3)) == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document of the corpus, learned from those that are not held out."""
    docs = read_corpus(spark, data_dir, "documents")
    model = learn_languages(docs.where(~held_out()))
    return label_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
