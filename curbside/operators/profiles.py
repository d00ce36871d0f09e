"""Who and what gets ticketed: areas, agencies, vehicles, plates, streets, officers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.calendar import vehicle_age_band
from curbside.functions.cleaning import trim_spaces
from curbside.operators.distributions import (
    distribution,
    grand_total,
    ranked_within,
    share_of,
    top_k,
    top_with_ties,
    within_share,
    without_unknown,
)
from curbside.operators.prepare import keep_preferred, valid_versions
from curbside.operators.revenue import revenue_sum
from curbside.schema import UNKNOWN

HOME_STATE = "NY"

# A house number, alone or followed by a hyphen and more digits.
HOUSE_NUMBER_PATTERN = r"^([0-9]{1,9})(-[0-9]+)?\z"


def _counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def top_areas(v: DataFrame, k: int = 10) -> DataFrame:
    """The k areas with most tickets; the share counts UNKNOWN rows in its denominator."""
    dist = without_unknown(distribution(v, "area"), "area")
    return top_k(dist, k, [F.col("n").desc(), F.col("area").asc()])


def by_violation_code(v: DataFrame) -> DataFrame:
    """Count and share of every code, with its description."""
    return distribution(v, "violation_code", "description").select("violation_code", "description", "n", "share")


def top_violations(v: DataFrame, k: int = 10) -> DataFrame:
    """The k most common codes other than UNKNOWN."""
    dist = without_unknown(by_violation_code(v), "violation_code")
    return top_k(dist, k, [F.col("n").desc(), F.col("violation_code").asc()])


def area_concentration(v: DataFrame) -> DataFrame:
    """Each area's rank, share and cumulative share, areas by volume."""
    dist = without_unknown(distribution(v, "area"), "area")
    running = Window.orderBy(F.col("n").desc(), F.col("area").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return dist.select(
        "area",
        "n",
        "share",
        F.rank().over(Window.orderBy(F.col("n").desc())).alias("rank"),
        F.sum("share").over(running).alias("cum_share"),
    )


def agency_profile(v: DataFrame, by: str) -> DataFrame:
    """Each agency's share of the tickets within each value of ``by``."""
    return within_share(_counts(v, by, "agency"), [by]).select(by, "agency", "n", "share")


def violation_mix(v: DataFrame, dim: str) -> DataFrame:
    """Lift of each violation code within each value of ``dim``.

    lift = n * total / (n_dim * n_code); above 1 the code is over-represented.
    """
    pairs = _counts(v, dim, "violation_code")
    n_dim = F.sum("n").over(Window.partitionBy(dim))
    n_code = F.sum("n").over(Window.partitionBy("violation_code"))
    lift = (F.col("n").cast("double") * grand_total().cast("double")) / (
        n_dim.cast("double") * n_code.cast("double")
    )
    return pairs.select(dim, "violation_code", "n", lift.alias("lift"))


def unmapped_vehicle_types(v: DataFrame) -> DataFrame:
    """Vehicle types without a size class, with volume, share and date span."""
    types = v.groupBy("vehicle_type", "vehicle_size").agg(
        F.count(F.lit(1)).alias("n"), F.min("issue_date").alias("first_date"), F.max("issue_date").alias("last_date")
    )
    with_share = types.withColumn("share", share_of("n", grand_total()))
    return with_share.where(F.col("vehicle_size") == UNKNOWN).select(
        "vehicle_type", "n", "share", "first_date", "last_date"
    )


def vehicle_age_profile(v: DataFrame) -> DataFrame:
    """Tickets by vehicle age band within each size class."""
    banded = v.select("vehicle_size", vehicle_age_band("vehicle_year", "issue_year").alias("age_band"))
    return within_share(_counts(banded, "vehicle_size", "age_band"), ["vehicle_size"])


def plate_state_by_area(v: DataFrame, home_state: str = HOME_STATE) -> DataFrame:
    """Tickets to out-of-state vehicles in each area."""
    state = F.col("plate_state")
    per_area = v.groupBy("area").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(state.isNull()).alias("n_unknown_state"),
        F.count_if(state.isNotNull() & (state != F.lit(home_state))).alias("n_out_of_state"),
    )
    return per_area.withColumn(
        "out_of_state_share", share_of("n_out_of_state", F.col("n") - F.col("n_unknown_state"))
    )


def top_streets_per_area(v: DataFrame, k: int = 5) -> DataFrame:
    """The k streets with most tickets in each area, ties kept, names whole."""
    streets = _counts(without_unknown(v.where(F.col("street_name").isNotNull()), "area"), "area", "street_name")
    return ranked_within(streets, ["area"], [F.col("n").desc()], max_rank=k)


def top_violations_per_area(v: DataFrame, k: int = 3) -> DataFrame:
    """The k most common codes in each area; shares count all of the area's rows."""
    pairs = within_share(_counts(without_unknown(v, "area"), "area", "violation_code"), ["area"])
    return ranked_within(without_unknown(pairs, "violation_code"), ["area"], [F.col("n").desc()], max_rank=k).select(
        "area", "violation_code", "n", "share", "rank"
    )


def _vehicles(v: DataFrame) -> DataFrame:
    return v.where(F.col("plate_id").isNotNull())


def top_fined_plates(v: DataFrame, k: int = 20) -> DataFrame:
    """Vehicles (plate, state) with the highest assessed fines, ties kept.

    The number of vehicles grows with the data, so the ranking avoids a global
    window: see ``top_with_ties``.
    """
    per_vehicle = _vehicles(v).groupBy("plate_id", "plate_state").agg(
        F.count(F.lit(1)).alias("n"), revenue_sum().alias("revenue")
    )
    return top_with_ties(per_vehicle, "revenue", k).select("plate_id", "plate_state", "n", "revenue", "rank")


def repeat_offender_plates(v: DataFrame, min_tickets: int = 5) -> DataFrame:
    """Vehicles with at least ``min_tickets`` tickets, with days, codes, fines and span.

    One vehicle may hold a large part of all rows; the distinct counts are
    planned by Catalyst as aggregations keyed by (vehicle, date) and
    (vehicle, code) first, so that vehicle's rows are spread over many tasks
    and combined map-side before the per-vehicle step.
    """
    per_vehicle = _vehicles(v).groupBy("plate_id", "plate_state").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("issue_date").alias("n_days"),
        F.count_distinct("violation_code").alias("n_codes"),
        revenue_sum().alias("revenue"),
        F.min("issue_date").alias("first_date"),
        F.max("issue_date").alias("last_date"),
    )
    return per_vehicle.where(F.col("n") >= min_tickets)


def issuer_daily_load(v: DataFrame) -> DataFrame:
    """Per (agency, officer): tickets, active days, tickets per day and busiest day."""
    daily = _counts(v.where(F.col("issuer_id").isNotNull()), "agency", "issuer_id", "issue_date")
    per_issuer = daily.groupBy("agency", "issuer_id").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.count(F.lit(1)).alias("n_days"),
        F.max("n").alias("max_per_day"),
    )
    return per_issuer.select(
        "agency", "issuer_id", "n", "n_days", (F.col("n") / F.col("n_days")).alias("avg_per_day"), "max_per_day"
    )


def out_of_state_trend(v: DataFrame, home_state: str = HOME_STATE) -> DataFrame:
    """Per month: tickets, tickets with a known state, out-of-state tickets and their share."""
    state = F.col("plate_state")
    monthly = v.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(state.isNotNull()).alias("n_known_state"),
        F.count_if(state.isNotNull() & (state != F.lit(home_state))).alias("n_out_of_state"),
    )
    return monthly.withColumn("out_of_state_share", share_of("n_out_of_state", F.col("n_known_state")))


def rate_per_vehicle(v: DataFrame, registered: DataFrame, vehicle_sizes: DataFrame) -> DataFrame:
    """Tickets per 1,000 registered vehicles, for each area, year and vehicle size class of either table.

    Vehicles of types without a size class count as ``UNKNOWN``. The rate is null
    where no vehicles are known. Both sides are aggregated before they are joined.
    """
    keys = ["area", "year", "vehicle_size"]
    sized = registered.join(vehicle_sizes, "vehicle_type", "left").select(
        "area", F.col("count_year").alias("year"), F.coalesce("vehicle_size", F.lit(UNKNOWN)).alias("vehicle_size"), "n_vehicles"
    )
    vehicles = sized.groupBy(*keys).agg(F.sum("n_vehicles").alias("n_vehicles"))
    tickets = v.groupBy("area", F.col("issue_year").alias("year"), "vehicle_size").agg(F.count(F.lit(1)).alias("n"))
    n, known = F.coalesce("n", F.lit(0)).cast("bigint"), F.nullif(F.col("n_vehicles"), F.lit(0))
    return tickets.join(vehicles, keys, "full").select(*keys, n.alias("n"), "n_vehicles", (1000.0 * n / known).alias("rate"))


def tickets_with_block(ticket_raw: DataFrame) -> DataFrame:
    """Current tickets with ``block_from``, the first house number of their block of 100.

    The processed table has no house number, so it is taken from the raw row that a
    ticket was made from; among equal rows, the smallest text. A number such as
    ``1358-13`` belongs to the block of its first part. Any other text has no block.
    """
    house = F.nullif(trim_spaces("house_number"), F.lit(""))
    tickets = keep_preferred(valid_versions(ticket_raw, house.alias("house")), F.col("house").asc_nulls_last())
    number = F.nullif(F.regexp_extract("house", HOUSE_NUMBER_PATTERN, 1), F.lit("")).cast("int")
    return tickets.withColumn("block_from", number - number % 100)


def location_heatmap(ticket_raw: DataFrame) -> DataFrame:
    """Tickets and their share per precinct, street and block of 100 house numbers.

    The lookups are not needed: they never change which tickets are kept. The total is
    a scalar subquery, because there may be too many blocks for a window over all.
    """
    counts = tickets_with_block(ticket_raw).groupBy("precinct", "street_name", "block_from").agg(
        F.count(F.lit(1)).alias("n")
    )
    total = counts.agg(F.sum("n")).scalar()
    return counts.select(
        "precinct",
        "street_name",
        "block_from",
        (F.col("block_from") + 99).alias("block_to"),
        "n",
        (F.col("n") / total).alias("share"),
    )
