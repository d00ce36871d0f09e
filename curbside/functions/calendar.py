"""Calendar and banding expressions derived from dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.cleaning import MODEL_YEAR_PATTERN


def weekday_number(d: Column | str) -> Column:
    """Day of week, Monday 1 to Sunday 7."""
    return (F.weekday(d) + 1).cast("int")


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(d, "month")


def add_calendar(df: DataFrame, date_col: str = "issue_date") -> DataFrame:
    """Add issue_year, issue_month, issue_weekday and month_start."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "issue_year": F.year(d).cast("int"),
            "issue_month": F.month(d).cast("int"),
            "issue_weekday": weekday_number(d),
            "month_start": month_start(d),
        }
    )


def vehicle_age_band(vehicle_year: Column | str, issue_year: Column | str) -> Column:
    """Age band of a vehicle at the time of the ticket.

    A model year counts only when it is four digits from 1900 up to the
    issue year plus one; otherwise the band is UNKNOWN.
    """
    vy = F.col(vehicle_year) if isinstance(vehicle_year, str) else vehicle_year
    iy = F.col(issue_year) if isinstance(issue_year, str) else issue_year
    model = F.when(vy.rlike(MODEL_YEAR_PATTERN), vy.cast("int"))
    valid = model.isNotNull() & (model >= 1900) & (model <= iy + 1)
    age = iy - model
    return (
        F.when(~valid | model.isNull(), F.lit("UNKNOWN"))
        .when(age <= 1, F.lit("NEW"))
        .when(age <= 5, F.lit("2-5"))
        .when(age <= 10, F.lit("6-10"))
        .when(age <= 20, F.lit("11-20"))
        .otherwise(F.lit("21+"))
    )


def lag_band(lag_days: Column | str) -> Column:
    """Band of the days between issue and arrival."""
    d = F.col(lag_days) if isinstance(lag_days, str) else lag_days
    return (
        F.when(d < 0, F.lit("<0"))
        .when(d <= 1, F.lit("0-1"))
        .when(d <= 7, F.lit("2-7"))
        .when(d <= 30, F.lit("8-30"))
        .when(d <= 90, F.lit("31-90"))
        .when(d <= 365, F.lit("91-365"))
        .otherwise(F.lit(">365"))
    )
