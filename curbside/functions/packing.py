"""Several text columns as one text that sorts like them.

A sort or shuffle spends at least eight bytes on each column of a row, often more than
a short text has. Packed, the columns take little more room than their characters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands between packed texts; it sorts before every character that they can have.
END = "\x00"

# What stands for END inside a text, and for the character that marks such a replacement.
ESCAPES = (("\x01", "\x01\x02"), ("\x00", "\x01\x01"))

# First character of a packed text and of a packed null, which sorts last.
TEXT, NULL = "+", "-"


def pack_texts(names: Sequence[str]) -> Column:
    """The named text columns as one text, which sorts as they do one after the other, ascending with nulls last."""

    def packed(name: str) -> Column:
        text = F.col(name)
        for plain, escaped in ESCAPES:
            text = F.replace(text, F.lit(plain), F.lit(escaped))
        return F.coalesce(F.concat(F.lit(TEXT), text), F.lit(NULL))

    return F.concat_ws(END, *[packed(name) for name in names])


def packed_parts(packed: Column) -> Column:
    """A packed text cut into its texts, still escaped."""
    return F.split(packed, END)


def unpack_texts(parts: Column, names: Sequence[str]) -> dict[str, Column]:
    """The columns that ``pack_texts`` packed, by name; ``parts`` holds the ``packed_parts`` of its text."""

    def unpacked(i: int) -> Column:
        text = F.substring(parts[i], 2, 2**31 - 1)
        for plain, escaped in reversed(ESCAPES):
            text = F.replace(text, F.lit(escaped), F.lit(plain))
        return F.when(parts[i] != NULL, text)

    return {name: unpacked(i) for i, name in enumerate(names)}
