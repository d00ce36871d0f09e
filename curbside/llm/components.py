"""Connected components of a graph given as links between integer nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.corpus import store


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``(node, component)``, its smallest node.

    ``links`` has two integer columns ``a`` and ``b``; repeated links and links
    of a node to itself are fine, nulls are ignored. No links give no rows.

    Each round hangs the larger neighbours of every node below its smallest
    neighbour, then does the same with the smaller ones, until only stars are
    left. Both steps are a grouped minimum joined back to the links, so a node
    with very many links is combined before the shuffle and split in the join.
    Every round is stored in the shared work folder.
    """
    links = store(_tidy(links), "components")
    while True:
        stars = _hang(_both_ways(links), larger=True)
        stored = store(_tidy(_hang(stars, larger=False)), "components")
        if _same(links, stored):
            break
        links = stored
    leaves = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return leaves.unionByName(centres)


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node ``a`` to the smaller ``b``."""
    return (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hang(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or all smaller) neighbours of each node to its smallest neighbour."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    joined = links.join(least, "a")
    if larger:
        return joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
        least.select("a", F.col("least").alias("b"))
    )


def _same(before: DataFrame, after: DataFrame) -> bool:
    """Whether two sets of links are equal, by their counts and sums of hashes."""

    def sums(links: DataFrame) -> tuple:
        row = links.agg(
            F.count("*"),
            F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
        ).first()
        return tuple(row)

    return sums(before) == sums(after)
