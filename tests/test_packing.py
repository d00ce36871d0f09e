"""Packed text columns sort like the columns themselves and come back unchanged."""

from __future__ import annotations

import itertools
import re

from pyspark.sql import functions as F

from curbside.functions.packing import pack_texts, packed_parts, unpack_texts
from curbside.operators.prepare import current_tickets
from curbside.sources.tables import read_ticket_raw
from test_plans import executed

# Made-up texts: prefixes of each other, control characters, the marks of packed texts, nulls.
TEXTS = [None, "", " ", "A", "AB", "A B", "A\x00", "A\x00B", "A\x01", "A\x01\x01", "A\x01\x02", "\x00", "\x01", "\x02",
         "+", "-", "É", "￿", "\U0010ffff"]


def test_packed_texts_sort_like_their_columns_and_come_back(spark):
    names = ["a", "b"]
    rows = list(itertools.product(TEXTS, TEXTS))
    packed = spark.createDataFrame(rows, "a string, b string").repartition(3).select("*", pack_texts(names).alias("packed"))
    by_columns = packed.orderBy(F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last()).collect()
    assert [r.packed for r in by_columns] == sorted({r.packed for r in by_columns}, key=lambda text: text.encode())

    back = unpack_texts(F.col("parts"), names)
    found = packed.select("a", "b", packed_parts(F.col("packed")).alias("parts")).select("a", "b", back["a"], back["b"])
    assert all((r[0], r[1]) == (r[2], r[3]) for r in found.collect())


def test_whole_versions_are_sorted_with_their_texts_packed(spark, sf_small):
    plan = executed(current_tickets(read_ticket_raw(spark, sf_small)))
    sorts = re.findall(r" Sort \[violation_id[^\n]*", plan)
    assert sorts and all("_texts" in sort and "street_name" not in sort for sort in sorts)
