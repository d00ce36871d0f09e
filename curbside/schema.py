"""Column layouts of the raw zone, the lookups and the processed ticket table."""

from __future__ import annotations

from pyspark.sql import types as T

# Text columns of a delivered ticket file, in file order.
RAW_TEXT_COLUMNS = (
    "violation_id",
    "issue_date",
    "issue_time",
    "area",
    "violation_code",
    "vehicle_type",
    "agency",
    "plate_id",
    "plate_state",
    "vehicle_make",
    "vehicle_color",
    "vehicle_year",
    "street_name",
    "house_number",
    "precinct",
    "issuer_id",
)

# Column that keeps the whole source line when a line cannot be parsed.
CORRUPT_RECORD = "corrupt_record"

# Raw zone rows: the delivery id, the text columns as landed, the corrupt line.
RAW_COLUMNS = ("batch_id",) + RAW_TEXT_COLUMNS + (CORRUPT_RECORD,)

RAW_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in RAW_TEXT_COLUMNS]
    + [T.StructField(CORRUPT_RECORD, T.StringType(), True)]
)

RAW_BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("landed_at", T.TimestampNTZType(), False),
        T.StructField("declared_rows", T.LongType(), True),
    ]
)

FINE_SCHEDULE_SCHEMA = T.StructType(
    [
        T.StructField("violation_code", T.StringType(), False),
        T.StructField("description", T.StringType(), False),
        T.StructField("fine_amount", T.DecimalType(12, 2), True),
    ]
)

VEHICLE_SIZES_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_type", T.StringType(), False),
        T.StructField("vehicle_size", T.StringType(), False),
    ]
)

# Label used for a dimension whose value is missing.
UNKNOWN = "UNKNOWN"

# Labels filled with UNKNOWN when blank.
FILLED_LABELS = ("area", "violation_code", "vehicle_type", "agency")

# Cleaned text columns kept on the processed table, besides the labels.
CLEANED_TEXT = (
    "plate_id",
    "plate_state",
    "vehicle_make",
    "vehicle_year",
    "street_name",
    "precinct",
    "issuer_id",
)

# Processed ticket table, one row per violation_id, in output order.
VIOLATIONS_SCHEMA = T.StructType(
    [
        T.StructField("violation_id", T.StringType(), False),
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("issue_date", T.DateType(), False),
        T.StructField("issue_hour", T.IntegerType(), True),
        T.StructField("area", T.StringType(), False),
        T.StructField("violation_code", T.StringType(), False),
        T.StructField("vehicle_type", T.StringType(), False),
        T.StructField("agency", T.StringType(), False),
        T.StructField("plate_id", T.StringType(), True),
        T.StructField("plate_state", T.StringType(), True),
        T.StructField("vehicle_make", T.StringType(), True),
        T.StructField("vehicle_year", T.StringType(), True),
        T.StructField("street_name", T.StringType(), True),
        T.StructField("precinct", T.StringType(), True),
        T.StructField("issuer_id", T.StringType(), True),
        T.StructField("issue_year", T.IntegerType(), False),
        T.StructField("issue_month", T.IntegerType(), False),
        T.StructField("issue_weekday", T.IntegerType(), False),
        T.StructField("month_start", T.DateType(), False),
        T.StructField("description", T.StringType(), False),
        T.StructField("fine_amount", T.DecimalType(12, 2), True),
        T.StructField("vehicle_size", T.StringType(), False),
    ]
)

VIOLATION_COLUMNS = tuple(f.name for f in VIOLATIONS_SCHEMA.fields)

# Text columns of a cleaned ticket version besides its number; they come last in its order.
VERSION_TEXTS = FILLED_LABELS + CLEANED_TEXT

# Columns of a cleaned ticket version before the lookups and calendar are
# added; they decide which version of a ticket is kept.
VERSION_COLUMNS = (
    "violation_id",
    "batch_id",
    "issue_date",
    "issue_hour",
) + VERSION_TEXTS

# Money sums: the exact decimal sum of decimal(12,2) fines.
REVENUE_TYPE = T.DecimalType(22, 2)

REGISTERED_VEHICLES_SCHEMA = T.StructType(
    [
        T.StructField("area", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("count_year", T.IntegerType()),
        T.StructField("n_vehicles", T.LongType()),
    ]
)

FINE_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("violation_code", T.StringType()),
        T.StructField("effective_from", T.DateType()),
        T.StructField("fine_amount", T.DecimalType(12, 2)),
    ]
)

ACCOUNT_ENTRIES_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("violation_id", T.StringType()),
        T.StructField("entry_date", T.DateType()),
        T.StructField("kind", T.StringType()),
        T.StructField("amount", T.DecimalType(12, 2)),
    ]
)
