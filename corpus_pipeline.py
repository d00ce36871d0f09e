"""From raw documents to the shards of a training corpus.

Five stages run one after the other, each on everything that the one before it
kept: toxic documents go, one document of each group of near-duplicates stays,
documents that hold benchmark items go, sources are mixed to their weights, and
the rest is cut into shards of near equal size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.llm.corpus import read_corpus, store
from curbside.llm.decontamination import without_leaks
from curbside.llm.mixing import mix
from curbside.llm.sharding import assign_shards
from curbside.llm.simhash import without_near_duplicates
from curbside.llm.toxicity import without_toxic

SHARDS = 8


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic; the labels of the folder are learned from."""
    return without_toxic(docs, read_corpus(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that SimHash fingerprints link."""
    return without_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold items of the folder's benchmark."""
    return without_leaks(docs, read_corpus(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's weight asks for."""
    return mix(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard of each document."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents of a folder; what each keeps is stored for the next."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name)
    return docs
