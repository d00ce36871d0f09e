"""Document quality by weak supervision.

Rules look at one property each and vote good, vote bad or abstain. Nobody
says how reliable a rule is: expectation-maximisation estimates that from how
the rules agree over the whole corpus, and each document gets the posterior
probability of being good. One rule that misfires therefore does not reject a
document, as it would if every rule had to pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.corpus import WORD, read_corpus, store, words_of

GOOD, BAD, ABSTAIN = 1, -1, 0
SYMBOLS = r"[#*$%&|<>]"
LEAST_WORDS = 50


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts that the rules look at, one row per document.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_lines`` and ``n_dup_lines``, lines with a word and those of them equal
    to an earlier one; ``n_repeat_words``, words within three-word windows found
    more than once in the text; ``n_letters``, letters of any script.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    rows = docs.select("doc_id", text.alias("text"), words_of(text).alias("words"), lines.alias("lines"))
    rows = rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.char_length(F.regexp_replace("text", r"\P{L}+", "")).cast("long").alias("n_letters"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _window_hashes("words").alias("windows"),
    )
    # Most texts repeat no window and need no further look.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("windows", F.when(repeats, F.col("windows")).otherwise(F.slice("windows", 1, 0)))
    # A window's position goes into the low bits of its hash: sorting then brings equal windows together.
    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.ceil(F.log2(F.size("windows") + 2)).cast("int")) - 1
    rows = rows.withColumn("low", low)
    rows = rows.withColumn(
        "sorted", F.sort_array(F.transform("windows", lambda h, i: h.bitwiseAND(F.bitwise_not("low")).bitwiseOR(i.cast("long"))))
    )
    neighbours = F.arrays_zip(
        F.col("sorted").alias("own"),
        F.concat(F.array(F.lit(None).cast("long")), F.col("sorted")).alias("before"),
        F.slice("sorted", 2, F.greatest(F.size("sorted"), F.lit(1))).alias("after"),
    )

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a.bitwiseXOR(b).bitwiseAND(F.bitwise_not("low")) == 0, F.lit(False))

    repeated = F.filter(neighbours, lambda w: same(w["own"], w["before"]) | same(w["own"], w["after"]))
    rows = rows.withColumn("repeated", F.sort_array(F.transform(repeated, lambda w: w["own"].bitwiseAND(F.col("low")))))
    following = F.arrays_zip(
        F.col("repeated").alias("own"), F.slice("repeated", 2, F.greatest(F.size("repeated"), F.lit(1))).alias("after")
    )
    covered = F.aggregate(
        following, F.lit(0).cast("long"), lambda n, w: n + F.least(F.lit(3).cast("long"), F.coalesce(w["after"] - w["own"], F.lit(3).cast("long")))
    )
    return rows.withColumn("n_repeat_words", covered).drop("windows", "low", "sorted", "repeated")


def _window_hashes(words: str) -> Column:
    """A hash for each three consecutive words."""
    n = F.greatest(F.size(words) - 2, F.lit(0))
    windows = F.arrays_zip(*[F.slice(words, i + 1, n).alias(f"word{i}") for i in range(3)])
    return F.transform(windows, lambda w: F.xxhash64(w))


def votes() -> dict[str, Column]:
    """The rules, by name, over the columns of ``text_measures``."""

    def rule(bad: Column, good: Column | None = None) -> Column:
        vote = F.when(bad, BAD)
        return (vote if good is None else vote.when(good, GOOD)).otherwise(ABSTAIN)

    n, chars, repeats = F.col("n_words"), F.col("word_chars"), F.col("n_repeat_words")
    return {
        "length": rule(n < 20, n >= 4 * LEAST_WORDS),
        "word_length": rule((chars < 2 * n) | (chars > 12 * n)),
        "symbols": rule(10 * F.col("n_symbols") > n),
        "letters": rule(10 * F.col("n_letters") < 9 * chars),
        "repeated_lines": rule(10 * F.col("n_dup_lines") > 4 * F.col("n_lines")),
        "repeated_words": rule(10 * repeats > 3 * n, 50 * repeats <= n),
    }


#: Probability of each vote on good and on bad documents, before any document is seen.
EXPECTED_ON_GOOD = {GOOD: 0.475, BAD: 0.05, ABSTAIN: 0.475}
EXPECTED_ON_BAD = {GOOD: 0.3, BAD: 0.3, ABSTAIN: 0.4}
EXPECTED_SHARE_GOOD = 0.9
#: The expectations weigh as much as this share of the corpus.
EXPECTATION_WEIGHT = 0.05


@dataclass(frozen=True)
class RuleModel:
    """How often each rule casts each vote on good and on bad documents, and the share of good ones."""

    share_good: float
    on_good: dict[str, dict[int, float]]
    on_bad: dict[str, dict[int, float]]

    def evidence(self, rule: str, vote: int) -> float:
        return math.log(self.on_good[rule][vote] / self.on_bad[rule][vote])

    def prior_log_odds(self) -> float:
        return math.log(self.share_good / (1 - self.share_good))

    def probability_of(self, pattern: dict[str, int]) -> float:
        odds = self.prior_log_odds() + sum(self.evidence(rule, vote) for rule, vote in pattern.items())
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))

    def probability(self) -> Column:
        """Posterior probability of being good, over one vote column per rule."""
        odds = F.lit(self.prior_log_odds())
        for rule in self.on_good:
            good, bad, abstain = (self.evidence(rule, vote) for vote in (GOOD, BAD, ABSTAIN))
            odds += F.when(F.col(rule) == GOOD, good).when(F.col(rule) == BAD, bad).otherwise(abstain)
        return 1 / (1 + F.exp(-odds))


def fit_rules(patterns: list[tuple[dict[str, int], int]], steps: int = 100) -> RuleModel:
    """Expectation-maximisation over vote patterns and their numbers of documents.

    The expected votes are the starting point and stay in every estimate as a
    small part of the corpus. They also settle which class is the good one.
    """
    rules = list(patterns[0][0]) if patterns else []
    model = RuleModel(EXPECTED_SHARE_GOOD, dict.fromkeys(rules, EXPECTED_ON_GOOD), dict.fromkeys(rules, EXPECTED_ON_BAD))
    total = sum(n for _, n in patterns)
    imagined = EXPECTATION_WEIGHT * total
    for _ in range(steps if patterns else 0):
        good = [(pattern, n * model.probability_of(pattern)) for pattern, n in patterns]
        bad = [(pattern, n - weight) for (pattern, n), (_, weight) in zip(patterns, good, strict=True)]
        share = (sum(w for _, w in good) + imagined * EXPECTED_SHARE_GOOD) / (total + imagined)

        def estimates(weighted: list[tuple[dict[str, int], float]], expected: dict[int, float]) -> dict[str, dict[int, float]]:
            seen = sum(w for _, w in weighted)
            return {
                rule: {
                    vote: (sum(w for pattern, w in weighted if pattern[rule] == vote) + imagined * p) / (seen + imagined)
                    for vote, p in expected.items()
                }
                for rule in rules
            }

        model = RuleModel(share, estimates(good, EXPECTED_ON_GOOD), estimates(bad, EXPECTED_ON_BAD))
    return model


def judge_quality(docs: DataFrame, least_probability: float = 0.05) -> DataFrame:
    """Measures and verdict of every document; what is very probably bad is not kept.

    Returns the columns of ``text_measures`` with ``p_good``, ``base_failed`` (fewer than
    50 words, or more than half of the words in repeated windows) and ``kept``.

    A null text counts as empty and is not kept. Equal texts get equal verdicts; repeated
    rows stay repeated and count as often. No rows give no rows. Other columns of ``docs``
    are ignored, whatever their names.
    """
    measured = store(text_measures(docs), "measures")
    rules = votes()
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    voted = measured.select("*", failed.alias("base_failed"), *[vote.alias(name) for name, vote in rules.items()])
    # Only documents that pass the base rules are open to judgement, so the model is about them.
    counts = voted.where(~F.col("base_failed")).groupBy(*rules).agg(F.count("*").alias("n"))
    patterns = sorted((tuple(row[r] for r in rules), row["n"]) for row in counts.collect())
    model = fit_rules([(dict(zip(rules, pattern, strict=True)), n) for pattern, n in patterns])
    judged = voted.withColumn("p_good", model.probability()).drop(*rules)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= least_probability))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document of the corpus."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good"]
    return judge_quality(read_corpus(spark, data_dir, "documents")).select(columns)
