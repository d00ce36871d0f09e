"""Mixing the sources of a corpus to target weights by taking whole documents zero or more times.

A source whose target is 1.4 times its size takes every document once and a
further copy with probability 0.4. Independent draws would miss the target by
chance. Pivotal rounding doesn't: it takes two documents with fractional
probabilities and moves mass from one to the other, in a random direction,
until one of them is decided. The expected number of copies of each document
stays as it was, and so does the source's total.

Documents are paired within small groups first. Each group passes its one
undecided document on to the next level, so the work is a reduction tree, and
a source of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.llm.corpus import WORD, new_name, read_corpus, store, with_row_key

GROUP_ROWS = 64
#: Figures about this many sources at most are broadcast.
FEW_SOURCES = 10_000
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
SEED = 20


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``(source, source_size, n, target)`` from rows ``(source, size)``.

    Sources in code-point order, null last, get the weights in turn, repeating.
    They share the total size by weight; no target exceeds ``most_copies`` times
    its source's size, and what is cut off goes to the others by weight.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))) + 1)
    total = total.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most_copies)))
    # Filled up in this order, a source is below its limit exactly from one place on.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everywhere = Window.partitionBy()
    total = total.withColumn("level", (F.sum("source_size").over(everywhere) - before) / rest)
    below = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    # Rounding may leave no source below its limit; then all are at it.
    level = F.coalesce(F.max(below).over(everywhere), F.max(F.col("most") / F.col("weight")).over(everywhere))
    return total.select("source", "source_size", "n", F.least("most", level * F.col("weight")).alias("target"))


def _settle(carried: Column, item: Column, seed: int) -> Column:
    """Move mass between two undecided items until one is decided: ``(decided, undecided)``."""
    a, b = carried, item
    up = F.least(a["size"] * (1 - a["p"]), b["size"] * b["p"])
    down = F.least(a["size"] * a["p"], b["size"] * (1 - b["p"]))
    draw = F.pmod(F.xxhash64(F.lit(seed), a["unit"], b["unit"]), F.lit(1 << 52)) / F.lit(float(1 << 52))

    def moved(x: Column, mass: Column) -> Column:
        return F.struct(x["unit"].alias("unit"), x["size"].alias("size"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), x["p"] + mass / x["size"])).alias("p"))

    def decided(x: Column, p: float) -> Column:
        return F.struct(x["unit"].alias("unit"), x["size"].alias("size"), F.lit(p).alias("p"))

    def pair(done: Column, left: Column) -> Column:
        return F.struct(done.alias("done"), left.alias("left"))

    gains = F.when(a["size"] * (1 - a["p"]) <= b["size"] * b["p"], pair(decided(a, 1.0), moved(b, -up))).otherwise(pair(decided(b, 0.0), moved(a, up)))
    loses = F.when(a["size"] * a["p"] <= b["size"] * (1 - b["p"]), pair(decided(a, 0.0), moved(b, down))).otherwise(pair(decided(b, 1.0), moved(a, -down)))
    return F.when(draw * (up + down) < down, gains).otherwise(loses)


def round_copies(items: DataFrame, largest: int, seed: int = SEED) -> DataFrame:
    """Decide fractional items ``(source, unit, size, p)``: ``(source, unit, size, extra)``, ``extra`` 0 or 1.

    Per source, the sizes of the chosen items add up to the sum of ``size * p``,
    but for less than the size of one item, which is rounded to the nearer side.
    ``largest`` is the number of items in the largest source. ``unit`` is a
    unique integer, ``size`` is positive.
    """
    item = F.struct("unit", "size", "p")
    groups = max(1, -(-largest // GROUP_ROWS))
    left = items.select("source", F.pmod(F.xxhash64("unit"), F.lit(groups)).alias("place"), item.alias("item"))
    results = []
    while True:
        grouped = left.groupBy("source", "place").agg(F.sort_array(F.collect_list("item")).alias("items"))
        first = F.struct(F.expr("CAST(array() AS array<struct<unit:bigint,size:double,p:double>>)").alias("done"), F.element_at("items", 1).alias("left"))

        def step(state: Column, x: Column) -> Column:
            bound = F.transform(F.array(_settle(state["left"], x, seed)), lambda r: F.struct(F.array_append(state["done"], r["done"]).alias("done"), r["left"].alias("left")))
            return F.element_at(bound, 1)

        folded = grouped.select("source", "place", F.aggregate(F.slice("items", 2, F.size("items")), first, step).alias("state"))
        folded = store(folded, "mixing")
        results.append(folded.select("source", F.explode("state.done").alias("item")))
        if groups == 1:
            results.append(folded.select("source", F.col("state.left").alias("item")))
            break
        groups = -(-groups // GROUP_ROWS)
        left = folded.select("source", F.pmod("place", F.lit(groups)).alias("place"), F.col("state.left").alias("item"))
    decided = results[0]
    for more in results[1:]:
        decided = decided.unionByName(more)
    return decided.select("source", "item.unit", "item.size", F.when(F.col("item.p") >= 0.5, 1).otherwise(0).alias("extra"))


def copies_to_take(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each row: ``(doc_id, source, size, source_size, target, copies)``.

    ``size`` is the number of words, ``target`` the words that the source should
    give, and ``copies`` is 0 to ``most_copies``.

    A null text has no words; documents without words are taken once if their
    source gives anything. A null source is a source of its own, last in order.
    Repeated rows are decided one by one. The same input gives the same mix as
    long as ``doc_id`` is unique. No rows give no rows. Other columns of ``docs`` are
    ignored, whatever their names.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    unit = new_name("unit")
    rows = store(with_row_key(docs.select("doc_id", "source", size.alias("size")), unit), "mixing")
    targets = store(source_targets(rows.select("source", "size"), weights, most_copies), "mixing")
    largest = targets.agg(F.max("n")).first()[0] or 0
    share = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    whole = F.floor(share + 1e-9)
    mean = F.col("source_size") / F.col("n")
    targets = targets.select(F.col("source").alias("of"), "source_size", "target", mean.alias("mean"), whole.alias("whole"), F.greatest(share - whole, F.lit(0.0)).alias("p"))
    few = targets.count() <= FEW_SOURCES

    def per_source(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if few else table

    joined = rows.join(per_source(targets), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    item = (F.col(unit).alias("unit"), F.col("size").cast("double").alias("size"), "p")
    open_items = joined.where("size > 0 AND p > 1e-9").select("source", *item, (F.col("size") > F.col("mean")).alias("is_large"))
    # Large documents go first; what the last of them leaves over is spread on the chances of the others.
    large = store(round_copies(open_items.where("is_large"), largest), "mixing")
    wanted = open_items.groupBy(F.col("source").alias("of")).agg(
        F.sum(F.when(F.col("is_large"), F.col("size") * F.col("p")).otherwise(0.0)).alias("wanted"),
        F.sum(F.when(~F.col("is_large"), F.col("size")).otherwise(0.0)).alias("others"),
    )
    given = large.groupBy("source").agg(F.sum(F.col("size") * F.col("extra")).alias("given"))
    over = wanted.join(given, F.col("of").eqNullSafe(F.col("source")), "left").select(
        "of", F.coalesce(F.try_divide(F.col("wanted") - F.coalesce("given", F.lit(0.0)), F.col("others")), F.lit(0.0)).alias("more")
    )
    chance = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("p") + F.col("more")))
    others = open_items.where(~F.col("is_large")).join(per_source(over), F.col("source").eqNullSafe(F.col("of")))
    small = round_copies(others.select("source", "unit", "size", chance.alias("p")), largest)
    extra = large.unionByName(small).select(F.col("unit").alias(new := new_name("unit")), "extra")
    return (
        joined.join(extra, F.col(unit) == F.col(new), "left")
        .withColumn("copies", F.when(F.col("size") == 0, (F.col("target") > 0).cast("int")).otherwise((F.col("whole") + F.coalesce("extra", F.lit(0))).cast("int")))
        .drop(unit, new, "whole", "mean", "p", "extra")
    )


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, with its own columns."""
    key, copies = new_name("key"), new_name("copies")
    keyed = with_row_key(docs, key)
    # Only keys and sizes go through the rounding; texts are moved once, for this join.
    taken = copies_to_take(keyed.select(F.col(key).alias("doc_id"), "source", "text"), weights, most_copies)
    taken = taken.where("copies > 0").select(F.col("doc_id").alias(key), F.col("copies").alias(copies))
    again = F.explode(F.sequence(F.lit(1), F.col(copies))).alias(new_name("again"))
    return keyed.join(taken, key).select(*[F.col(f"`{c}`") for c in docs.columns], again).select(*docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document of the corpus the mix takes."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "source", "text")
    return copies_to_take(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken")
    )
