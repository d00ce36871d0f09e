"""Column expressions that clean and parse the raw text of a ticket.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.schema import UNKNOWN

# A date must be written yyyy-MM-dd exactly, and name a real calendar day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# A time of day must be HH:mm on a 24-hour clock, 00:00 to 23:59.
HOUR_MINUTE_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"

# A model year counts only when written as four digits.
MODEL_YEAR_PATTERN = r"^[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters (only U+0020)."""
    return F.trim(_col(c))


def clean_text(c: Column | str) -> Column:
    """Trim spaces, upper-case with Unicode rules, and turn blank into null."""
    return F.nullif(F.upper(trim_spaces(c)), F.lit(""))


def clean_label(c: Column | str) -> Column:
    """Cleaned text, with a missing value labelled UNKNOWN."""
    return F.coalesce(clean_text(c), F.lit(UNKNOWN))


def clean_id(c: Column | str) -> Column:
    """Ticket number with padding removed; blank becomes null."""
    return clean_text(c)


def parse_iso_date(c: Column | str) -> Column:
    """The date written as yyyy-MM-dd, or null when it is not a real date.

    The pattern check comes first so that other layouts (20220315,
    2022/03/15, 2022-3-15) are refused; on text of exactly that shape a cast
    reads the same dates as the yyyy-MM-dd pattern, without a formatter, and
    gives null for impossible ones (2023-02-29, month 13, day 0).
    """
    s = trim_spaces(c)
    return F.when(s.rlike(ISO_DATE_PATTERN), s.try_cast("date"))


def parse_hour(c: Column | str) -> Column:
    """Hour 0-23 of a time written HH:mm, else null (25:61, 9:5, 0830A...)."""
    s = trim_spaces(c)
    return F.when(s.rlike(HOUR_MINUTE_PATTERN), F.substring(s, 1, 2).cast("int"))


def reject_reason(
    corrupt_record: Column | str = "corrupt_record",
    violation_id: Column | str = "violation_id",
    issue_date: Column | str = "issue_date",
) -> Column:
    """First reason that disqualifies a raw row, or null for a valid row.

    malformed: the line could not be parsed; missing_id: no ticket number;
    bad_date: no real yyyy-MM-dd issue date.
    """
    return (
        F.when(_col(corrupt_record).isNotNull(), F.lit("malformed"))
        .when(clean_id(violation_id).isNull(), F.lit("missing_id"))
        .when(parse_iso_date(issue_date).isNull(), F.lit("bad_date"))
    )


def has_lower_case(c: Column | str) -> Column:
    """True when the text holds a letter that upper-casing changes."""
    return _col(c) != F.upper(_col(c))


def is_padded(c: Column | str) -> Column:
    """True when the text starts or ends with a space."""
    return _col(c).startswith(" ") | _col(c).endswith(" ")
