"""Finding and repairing faults in the structure of conversations.

A sound conversation is an optional system turn and then user and assistant in
turns. Blank and repeated turns are deleted, wrong roles changed, missing turns
inserted without text, at the least total cost.

Only short keys of the turns are sorted and compared; texts are read again for the
turns that stay. A conversation is cut into stretches of bounded length whose cheapest
edits are found side by side and then joined, so one conversation may hold most rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from curbside.llm.audits import join_stretches, options
from curbside.llm.corpus import store

STRETCH_BITS = 14
_HEAD = 32
_SPACES = " \t\n\x0b\x0c\r"
_EDITS = "translate({}, 'UAua', 'RRII')"


def _keyed(turns: DataFrame) -> DataFrame:
    """The turns with null roles and texts taken as one space, and a key that equal rows share."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    said = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    place = F.concat_ws("/", F.coalesce(F.col("conv_id").cast("string"), F.lit("-")), F.coalesce(F.col("turn").cast("string"), F.lit("-")), said)
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), said.alias("said"), place.alias("row_key"))


def _ordered(turns: DataFrame) -> DataFrame:
    """Different turns in order, without their texts, with their number of copies and a rising ``pos``."""
    ending = F.right(F.rtrim("text", F.lit(_SPACES)), F.lit(1))
    seen = turns.select(
        "conv_id", "turn", "role", F.left("text", F.lit(_HEAD)).alias("head"), "said", "row_key",
        (ending == "").alias("blank"), (~ending.isin("", ".", "!", "?")).alias("truncated"),
    )
    order = ["conv_id", "turn", "role", "head", "said"]
    distinct = seen.groupBy(*order, "row_key", "blank", "truncated").agg(F.count("*").alias("copies"))
    return store(distinct.repartitionByRange(*order).sortWithinPartitions(*order).drop("head").withColumn("pos", F.monotonically_increasing_id()), "turns")


def _stretches(ordered: DataFrame) -> DataFrame:
    """One row per stretch of a conversation: its turns in order, counts, and its cheapest edits for each way in and out."""
    # A turn is a duplicate unless it is the first with its role and text; positions are unique, so a saying that recurs makes no hot key.
    first = ordered.where("NOT blank").groupBy("conv_id", "said").agg(F.min("pos").alias("pos")).select("pos", F.lit(True).alias("first"))
    marked = ordered.join(first, "pos", "left").withColumn("duplicate", ~F.col("blank") & F.col("first").isNull())
    role = F.col("role")
    letter = F.when(role.startswith("s"), "s").when(role.startswith("u"), "u").when(role.startswith("a"), "a").otherwise("o")
    kind = F.when(F.col("blank") | F.col("duplicate"), "x").when(F.col("truncated"), F.upper(letter)).otherwise(letter)
    more = F.col("copies") - 1
    turns = F.struct("pos", "turn", "role", "row_key", "copies", kind.alias("kind"))
    stretches = marked.groupBy("conv_id", F.shiftright("pos", STRETCH_BITS).alias("stretch")).agg(
        F.array_sort(F.collect_list(turns)).alias("turns"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        # Copies of a turn are duplicates of it, unless it is blank.
        F.sum(F.when(F.col("duplicate"), F.col("copies")).when(F.col("blank"), 0).otherwise(more)).alias("duplicate"),
        F.count_if(F.col("truncated") & ~F.col("duplicate")).alias("truncated"),
        F.sum(more).alias("more"),
        F.min("turn").alias("low"), F.max("turn").alias("high"),
    )
    initials = F.transform("turns", lambda t: F.left(t["role"], F.lit(1)))
    stretches = stretches.select(
        "*",
        F.col("turns")[0]["pos"].alias("start"),
        F.array_join(F.transform("turns", lambda t: t["kind"]), "").alias("kinds"),
        F.size(F.array_distinct(F.filter(F.transform("turns", lambda t: t["turn"]), lambda t: t.isNotNull()))).alias("n_turns"),
        _broken(initials, initials).alias("broken"),
        F.struct(F.element_at("turns", 1)["turn"].alias("turn"), F.element_at(initials, 1).alias("initial")).alias("opens"),
        F.struct(F.element_at("turns", -1)["turn"].alias("turn"), F.element_at(initials, -1).alias("initial")).alias("ends"),
    )
    kinds = stretches.columns.index("kinds")
    added = StructType.fromDDL("costs array<long>, places array<int>, edits array<string>")

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [options(k) for k in batch.column(kinds).to_pylist()]
            new = [pa.array([f[i] for f in found], pa.list_(kind)) for i, kind in enumerate((pa.int64(), pa.int32(), pa.string()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *added.names])

    return store(stretches.mapInArrow(solved, StructType([*stretches.schema, *added])), "stretches")


def _broken(before: Column, after: Column) -> Column:
    """How many neighbours in a list of role initials don't follow the pattern."""
    pairs = F.zip_with(before, F.slice(after, F.lit(2), F.greatest(F.size(after), F.lit(1))), lambda a, b: ~F.concat(a, b).isin("su", "ua", "au"))
    return F.size(F.filter(pairs, lambda broken: F.coalesce(broken, F.lit(False))))


def _conversations(stretches: DataFrame) -> DataFrame:
    """One row per conversation: counts of faults, cost, and the option to take in each stretch."""
    joined = stretches.groupBy("conv_id").agg(
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "more", "n_turns", "broken")],
        F.min("low").alias("low"), F.max("high").alias("high"),
        F.array_sort(F.collect_list(F.struct("start", "costs", "places", "opens", "ends"))).alias("parts"),
    )
    borders = F.zip_with("parts", F.slice("parts", F.lit(2), F.size("parts")), lambda a, b: F.struct(a["ends"].alias("a"), b["opens"].alias("b")))
    split_turns = F.size(F.filter(borders, lambda x: F.coalesce(x["a"]["turn"] == x["b"]["turn"], F.lit(False))))
    split_pairs = F.size(F.filter(borders, lambda x: F.coalesce(~F.concat(x["a"]["initial"], x["b"]["initial"]).isin("su", "ua", "au"), F.lit(False))))
    rows = joined.select(
        "conv_id", "blank", "duplicate", "truncated", "more", "parts",
        F.coalesce(F.col("high") - F.col("low") + 1 - F.col("n_turns") + split_turns, F.lit(0)).cast("long").alias("gaps"),
        (F.col("broken") + F.col("more") + split_pairs).cast("long").alias("illegal"),
    )
    parts = rows.columns.index("parts")
    added = StructType.fromDDL("chosen array<int>, closing string, cost long")

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [join_stretches([(p["costs"], p["places"]) for p in row]) for row in batch.column(parts).to_pylist()]
            new = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.list_(pa.int32()), pa.string(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *added.names])

    solved_rows = rows.mapInArrow(solved, StructType([*rows.schema, *added]))
    # Copies of a turn are deleted one by one.
    return store(solved_rows.withColumn("cost", F.col("cost") + 2 * F.col("more")).withColumn("starts", F.col("parts.start")).drop("parts", "more"), "conversations")


class ConversationRepair:
    """The faults of conversations and what mends them.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read.
    Turns go by ``turn``, nulls first, and within one by role and text (its first 32
    characters, then a hash). A null role or text counts as one space, so such a text is
    blank. Rows without a ``conv_id`` form one conversation. No rows give no rows.
    """

    def __init__(self, turns: DataFrame):
        self._turns = _keyed(turns)
        self._stretches = _stretches(_ordered(self._turns))
        self._conversations = _conversations(self._stretches)
        taken = self._conversations.select(F.explode(F.arrays_zip("starts", "chosen")).alias("part")).select("part.starts", "part.chosen")
        self._taken = self._stretches.join(taken.withColumnRenamed("starts", "start"), "start").select(
            "conv_id", "start", "turns", F.expr("regexp_extract_all(edits[chosen], '([ua]*[KDUA])', 1)").alias("edits")
        )

    def report(self) -> DataFrame:
        """Per conversation: missing turns, faults by kind, the cost of the repair and its edits.

        The ``audit`` has a letter per edit: K keep, D delete, R change of role, I insertion.
        """
        pieces = F.zip_with("turns", "edits", lambda t, e: F.concat(e, F.repeat(F.lit("D"), (t["copies"] - 1).cast("int"))))
        parts = self._taken.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("start", F.array_join(pieces, "").alias("edits")))).alias("parts"))
        edits = parts.select(F.col("conv_id").alias("id"), F.array_join("parts.edits", "").alias("edits"))
        rows = self._conversations.join(edits, F.col("conv_id").eqNullSafe(F.col("id")))
        return rows.withColumn("edits", F.concat("edits", "closing")).select(
            "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.expr(_EDITS.format("edits")).alias("audit")
        )

    def repaired_turns(self) -> DataFrame:
        """The turns of the repaired conversations in the order of ``place`` and ``step``, with their ``edit``."""
        edits = self._taken.select("conv_id", F.explode(F.arrays_zip("turns", "edits")).alias("row"))
        edits = edits.select("conv_id", F.col("row.turns.pos").alias("place"), F.col("row.turns.row_key").alias("row_key"), F.posexplode(F.split("row.edits", "")).alias("step", "edit"))
        role = F.when(F.lower("edit") == "u", "user").otherwise("assistant")
        inserted = edits.where(F.col("edit").isin("u", "a")).select("conv_id", "place", "step", "edit", role.alias("role"), F.lit("").alias("text"))
        closing = self._conversations.where("closing != ''").select("conv_id", F.lit((1 << 63) - 1).alias("place"), F.posexplode(F.split("closing", "")).alias("step", "edit"))
        closing = closing.select("conv_id", "place", "step", "edit", role.alias("role"), F.lit("").alias("text"))
        # Copies of a row collapse before they move.
        said = self._turns.groupBy("row_key").agg(F.first("role").alias("was"), F.first("text").alias("text"))
        kept = edits.where(F.col("edit").isin("K", "U", "A")).join(said, "row_key")
        kept = kept.select("conv_id", "place", "step", "edit", F.when(F.col("edit") == "K", F.col("was")).otherwise(role).alias("role"), "text")
        return kept.unionByName(inserted).unionByName(closing).withColumn("edit", F.expr(_EDITS.format("edit")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, joined by line feeds.

    The hash has to read a conversation in order, so one task reads all of it, but never holds more than a batch.
    """
    lines = turns.select("conv_id", "place", "step", F.concat("role", F.lit(":"), "text").alias("line"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None

        def ended() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([current], ids), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

        ids = None
        for batch in batches:
            ids = batch.column(0).type
            done, hashes = [], []
            for conv, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if digest is not None and conv == current:
                    digest.update(b"\n")
                else:
                    if digest is not None:
                        done.append(current)
                        hashes.append(digest.hexdigest())
                    current, digest = conv, hashlib.sha256()
                digest.update(line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(done, ids), pa.array(hashes, pa.string())], ["conv_id", "sha256"])
        if digest is not None:
            yield ended()

    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", "line")
    return ordered.mapInArrow(hashed, StructType([ordered.schema["conv_id"], StructField("sha256", StringType())]))


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cheapest repair, and the SHA-256 of the repaired conversation.

    See ``ConversationRepair`` for the rows and ``report`` for the columns.
    """
    repair = ConversationRepair(turns)
    digests = conversation_digests(repair.repaired_turns()).withColumnRenamed("conv_id", "id")
    report = repair.report().join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
    return report.withColumn("repaired_sha256", F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest()))).drop("sha256")
