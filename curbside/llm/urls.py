"""Allowing and blocking pages by their URL.

Rules for hosts and paths decide what they cover. For all other URLs a model
decides: gradient-boosted trees over lexical features, trained on URLs whose
verdict is known, which are those that the rules cover.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.corpus import new_name, read_corpus, store

MOST_LABELLED = 50_000
#: Stands for the share of blocked URLs of a suffix never seen with a verdict.
UNKNOWN_SHARE = -1.0
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict on all paths that start with ``path`` on ``host`` and its subdomains."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("org", "/", True),
    Rule("example.org", "/es/", False),
    Rule("example.org", "/en/1", False),
    Rule("com", "/fr/", True),
    Rule("com", "/de/", False),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: tuple[Rule, ...]) -> Column:
    """Name of the longest rule that fits the columns ``host`` and ``path``, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = F.endswith(F.concat(F.lit("."), F.col("host")), F.lit(f".{rule.host}")) & F.startswith("path", F.lit(rule.path))
        found = F.when(fits, rule.name).otherwise(found)
    return found


def lexical_features(url: Column) -> dict[str, Column]:
    """Length, depth, digit ratio, entropy and parameter count of a URL."""
    text = F.coalesce(url, F.lit(""))
    n = F.greatest(F.char_length(text), F.lit(1))
    characters = F.array_distinct(F.split(text, ""))

    def bits(total: Column, character: Column) -> Column:
        share = (F.char_length(text) - F.char_length(F.replace(text, character, F.lit("")))) / n
        return total - F.when(share > 0, share * F.log2(share)).otherwise(0.0)

    query = F.regexp_extract(text, r"\?([^#]*)", 1)
    return {
        "length": n.cast("double"),
        "host_length": F.char_length("host").cast("double"),
        "host_labels": F.regexp_count("host", F.lit(r"\.")).cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "digit_ratio": F.regexp_count(text, F.lit("[0-9]")) / n,
        "entropy": F.aggregate(F.filter(characters, lambda c: c != ""), F.lit(0.0), bits),
        "parameters": F.regexp_count(query, F.lit("[^&]+")).cast("double"),
        "hyphens": F.regexp_count("host", F.lit("-")).cast("double"),
    }


def suffixes() -> dict[str, Column]:
    """Suffixes whose share of blocked URLs is a feature: the host's last label, its last two, and
    the last one with the first part of the path."""
    top = F.substring_index("host", ".", -1)
    return {
        "top_blocked": top,
        "domain_blocked": F.substring_index("host", ".", -2),
        "section_blocked": F.concat(top, F.regexp_extract("path", "^/[^/]*/?", 0)),
    }


def suffix_shares(labelled: DataFrame, suffix: str, smoothing: float = 5.0) -> DataFrame:
    """Share of blocked URLs by suffix ``(suffix, share)``, drawn towards one half where there are few."""
    share = (F.sum("label") + 0.5 * smoothing) / (F.count("*") + smoothing)
    return labelled.groupBy(suffix).agg(share.alias("share"))


def judge_urls(
    pages: DataFrame, rules: tuple[Rule, ...] = RULES, most_labelled: int = MOST_LABELLED, least_certainty: float = 0.8
) -> DataFrame:
    """Verdict on every page: ``(page_id, host, path, rule, verdict)``.

    The longest rule that fits decides; ``rule`` is its host and path. Where none
    fits, ``rule`` is null and the trees decide, after training on a sample of
    about ``most_labelled`` URLs that the rules cover, taken by a hash of the URL. They block
    a URL only with a probability of ``least_certainty``: one unlike all covered URLs is allowed.

    A null URL, or one without ``://``, has an empty host and path and is judged
    like any other. If the rules cover no URL, or all covered ones have the same
    verdict, that verdict (else allow) holds for the rest. Repeated pages stay
    repeated. No rows give no rows. Other columns of ``pages`` are ignored.
    """
    blocked = [rule.name for rule in rules if not rule.allow]
    rows = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rows = rows.withColumn("rule", matching_rule(rules))
    rows = store(rows.select("*", *[c.alias(k) for k, c in (lexical_features(F.col("url")) | suffixes()).items()]), "urls")

    covered = rows.where(F.col("rule").isNotNull())
    n, n_blocked = covered.agg(F.count("*"), F.count_if(F.col("rule").isin(blocked))).first()
    result = ["page_id", "host", "path", "rule"]
    by_rule = F.when(F.col("rule").isin(blocked), "block").when(F.col("rule").isNotNull(), "allow")
    if n_blocked in (0, n):
        return rows.select(*result, F.coalesce(by_rule, F.lit("block" if n_blocked else "allow")).alias("verdict"))

    draw = F.pmod(F.xxhash64("url"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    labelled = covered.where(draw < most_labelled / n).withColumn("label", F.col("rule").isin(blocked).cast("double"))
    labelled = store(labelled.withColumn("part", F.pmod(F.xxhash64("url", F.lit("part")), F.lit(16))), "urls")
    # The trees learn from other URLs than those that the shares count, so a share says no more than it will for new ones.
    shares = {name: suffix_shares(labelled.where("part < 8"), name) for name in suffixes()}
    model, features = _fit(_with_shares(_with_unknown_suffixes(labelled.where("part >= 8")), shares))
    judged = model.transform(features.transform(_with_shares(rows, shares)))
    by_model = F.when(vector_to_array("probability")[1] >= least_certainty, "block").otherwise("allow")
    return judged.select(*result, F.coalesce(by_rule, by_model).alias("verdict"))


def _with_unknown_suffixes(labelled: DataFrame) -> DataFrame:
    """Hide the narrowest suffix, the two narrowest and all of them, each in an eighth of the rows.

    Most URLs that no rule covers have suffixes that were never seen with a verdict; so the
    trees learn how to judge without them.
    """
    hidden = F.greatest(F.col("part") - 12, F.lit(0))
    known = {name: F.when(hidden + i < len(suffixes()), F.col(name)) for i, name in enumerate(suffixes())}
    return labelled.withColumns(known)


def _with_shares(rows: DataFrame, shares: dict[str, DataFrame]) -> DataFrame:
    """Replace each suffix by its share, or ``UNKNOWN_SHARE``; there are no more suffixes than labelled URLs in the sample."""
    for name, share in shares.items():
        renamed = share.select(F.col(name).alias(of := new_name("of")), F.col("share").alias(value := new_name("share")))
        rows = rows.join(F.broadcast(renamed), F.col(name) == F.col(of), "left")
        rows = rows.withColumn(name, F.coalesce(value, F.lit(UNKNOWN_SHARE))).drop(of, value)
    return rows


def _fit(labelled: DataFrame) -> tuple[GBTClassificationModel, VectorAssembler]:
    features = VectorAssembler(inputCols=[*lexical_features(F.col("url")), *suffixes()], outputCol="features")
    trees = GBTClassifier(
        featuresCol="features", labelCol="label", maxIter=10, maxDepth=3, maxBins=32, stepSize=0.3, seed=7,
        # What holds for few URLs only is taken for chance.
        minWeightFractionPerNode=0.1,
    )
    return trees.fit(features.transform(labelled).select("features", "label")), features


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by its URL."""
    return judge_urls(read_corpus(spark, data_dir, "pages").select("page_id", "url"))
