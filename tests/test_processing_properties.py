"""Generated raw feeds: Spark's processed table equals the SQL statement of the rules."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import assert_same
from curbside.plans.violations_sql import VIOLATIONS_SQL
from curbside.sources.tables import violations_from
from golden import GOLDEN_FINES, GOLDEN_SIZES
from curbside.schema import RAW_TEXT_COLUMNS

# Made-up values: padded, mixed-case and accented labels, impossible and
# differently written dates, invalid times, blanks and nulls.
IDS = st.sampled_from(["A1", " A1", "A1 ", "b2", "B2", "C3", "", "  ", None])
DATES = st.sampled_from(
    ["2024-01-05", " 2024-01-05", "2023-02-29", "2024-02-29", "20240105", "2024/01/05", "2061-07-01", "n/a", "", None]
)
TIMES = st.sampled_from(["08:15", "8:15", "23:59", "24:00", "25:61", "12:7x", "0830A", "", None])
LABELS = st.sampled_from(["North", " north ", "NORTH", "Peña Park", "PEÑA PARK", "", " ", None])
CODES = st.sampled_from(["10", " 20", "30", "99", "07", "", None])
TYPES = st.sampled_from(["SEDAN", "suv", " TRUCK ", "SCOOTER", "", None])
TEXT = st.sampled_from(["X1", "x1", " X1", "é", "É", "", None])

ROW = st.tuples(
    st.integers(min_value=1, max_value=3), IDS, DATES, TIMES, LABELS, CODES, TYPES, LABELS, TEXT, TEXT
)


def write_folder(rows) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = {"batch_id": pa.array([r[0] for r in rows], pa.int64())}
    picked = dict(zip(["violation_id", "issue_date", "issue_time", "area", "violation_code", "vehicle_type",
                       "agency", "plate_id", "street_name"], zip(*[r[1:] for r in rows])))
    # The raw zone is all text, also for columns that happen to be all null.
    for c in RAW_TEXT_COLUMNS:
        raw[c] = pa.array(list(picked.get(c, [None] * len(rows))), pa.string())
    raw["corrupt_record"] = pa.array([None] * len(rows), pa.string())
    pq.write_table(pa.table(raw), os.path.join(folder, "ticket_raw.parquet"))
    pq.write_table(
        pa.table({"violation_code": [f[0] for f in GOLDEN_FINES], "description": [f[1] for f in GOLDEN_FINES],
                  "fine_amount": pa.array([f[2] for f in GOLDEN_FINES], pa.decimal128(12, 2))}),
        os.path.join(folder, "fine_schedule.parquet"),
    )
    pq.write_table(
        pa.table({"vehicle_type": [s[0] for s in GOLDEN_SIZES], "vehicle_size": [s[1] for s in GOLDEN_SIZES]}),
        os.path.join(folder, "vehicle_sizes.parquet"),
    )
    pq.write_table(
        pa.table({"batch_id": pa.array([1, 2, 3], pa.int64()), "source_file": ["a", "b", "a"],
                  "landed_at": pa.array([None, None, None], pa.timestamp("us")),
                  "declared_rows": pa.array([None, None, None], pa.int64())}),
        os.path.join(folder, "raw_batches.parquet"),
    )
    return folder


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=25))
def test_processed_table_follows_the_rules(spark, rows):
    folder = write_folder(rows)
    assert_same(violations_from(spark, folder), folder, VIOLATIONS_SQL)
