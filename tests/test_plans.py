"""Physical plans have the shape the library promises."""

from __future__ import annotations

import re
from curbside.plans import exploration, kpis, money
from curbside.sources.tables import load_inputs


def executed(df) -> str:
    """The final physical plan, after adaptive execution has run the query.

    Cached tables from other tests would replace parts of the plan, so the
    cache is cleared first.
    """
    df.sparkSession.catalog.clearCache()
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def test_kpis_stay_in_the_jvm(spark, sf_small):
    for fn in (kpis.by_area, kpis.top_fined_plates, money.revenue_by_month, exploration.dashboard_headline):
        plan = executed(fn(spark, sf_small))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_one_ticket_shuffle_and_broadcast_lookups(spark, sf_small):
    plan = executed(kpis.by_area(spark, sf_small))
    assert len(re.findall(r"hashpartitioning\(violation_id", plan)) == 1
    assert plan.count("BroadcastHashJoin") == 2
    assert "WindowGroupLimit" in plan


def test_top_k_is_take_ordered(spark, sf_small):
    plan = executed(kpis.top_areas(spark, sf_small))
    assert "TakeOrderedAndProject" in plan


def test_headline_reads_tickets_once(spark, sf_small):
    plan = executed(exploration.dashboard_headline(spark, sf_small))
    assert len(re.findall(r"FileScan parquet [^\n]*ticket_raw", plan)) == 1
    assert "Expand" in plan


def test_arrival_profile_shuffles_tickets_once(spark, sf_small):
    from curbside.plans import audits

    plan = executed(audits.late_arrival_profile(spark, sf_small))
    assert len(re.findall(r"hashpartitioning\(violation_id", plan)) == 1


def test_tickets_are_shuffled_once_for_their_versions(spark, sf_small):
    from curbside.operators.history import ticket_history
    from curbside.plans import audits

    inputs = load_inputs(spark, sf_small)
    history = ticket_history(inputs.ticket_raw, inputs.fine_schedule, inputs.vehicle_sizes)
    for df in (audits.correction_audit(spark, sf_small), history):
        assert len(re.findall(r"Exchange hashpartitioning\(violation_id", executed(df))) == 1


def test_repeated_subplans_are_reused(spark, sf_small):
    plan = executed(kpis.top_fined_plates(spark, sf_small))
    assert "ReusedExchange" in plan


def test_copies_of_a_ticket_collapse_before_the_shuffle(spark, sf_small):
    plan = executed(kpis.by_area(spark, sf_small))
    assert re.search(r"WindowGroupLimit \[violation_id#\d+\], .*row_number\(\), 1, Partial", plan)
    assert re.search(r"WindowGroupLimit \[violation_id#\d+\], .*row_number\(\), 1, Final", plan)


def test_hot_vehicle_is_spread_before_its_distinct_counts(spark, sf_small):
    plan = executed(kpis.repeat_offender_plates(spark, sf_small))
    assert "Expand" in plan
    # The first shuffle is keyed by the vehicle and the counted value (date or code, in either order).
    keyed = re.findall(r"hashpartitioning\(plate_id#\d+, plate_state#\d+, ([^)]*)\)", plan)
    assert any("issue_date" in k and "violation_code" in k for k in keyed)


def test_subtotals_copy_aggregated_rows_only(spark, sf_small):
    plan = executed(exploration.explore_cube_area_agency(spark, sf_small))
    assert re.search(r"Expand.*HashAggregate\(keys=\[area#\d+, agency#\d+\]", plan, re.DOTALL)
