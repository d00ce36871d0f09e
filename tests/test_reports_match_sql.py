"""Every report with a SQL statement gives the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from compare import assert_same
from curbside.plans import accounts, audits, exploration, habits, kpis, money

CASES = {
    "by_area": (kpis.by_area, kpis.AREA_DISTRIBUTION_SQL),
    "by_hour": (kpis.by_hour, kpis.HOUR_DISTRIBUTION_SQL),
    "by_day": (kpis.by_day, kpis.DAY_DISTRIBUTION_SQL),
    "by_weekday": (kpis.by_weekday, kpis.WEEKDAY_DISTRIBUTION_SQL),
    "by_month": (kpis.by_month, kpis.MONTH_DISTRIBUTION_SQL),
    "by_year": (kpis.by_year, kpis.YEAR_DISTRIBUTION_SQL),
    "by_vehicle_size": (kpis.by_vehicle_size, kpis.VEHICLE_SIZE_DISTRIBUTION_SQL),
    "by_vehicle_type": (kpis.by_vehicle_type, kpis.VEHICLE_TYPE_DISTRIBUTION_SQL),
    "by_agency": (kpis.by_agency, kpis.AGENCY_DISTRIBUTION_SQL),
    "by_precinct": (kpis.by_precinct, kpis.PRECINCT_DISTRIBUTION_SQL),
    "by_plate_state": (kpis.by_plate_state, kpis.PLATE_STATE_DISTRIBUTION_SQL),
    "by_violation_code": (kpis.by_violation_code, kpis.VIOLATION_CODE_DISTRIBUTION_SQL),
    "top_areas": (kpis.top_areas, kpis.TOP_AREAS_SQL),
    "top_violations": (kpis.top_violations, kpis.TOP_VIOLATIONS_SQL),
    "area_concentration": (kpis.area_concentration, kpis.AREA_CONCENTRATION_SQL),
    "peak_hours": (kpis.peak_hours, kpis.PEAK_HOURS_SQL),
    "peak_hours_per_area": (kpis.peak_hours_per_area, kpis.PEAK_HOURS_PER_AREA_SQL),
    "peak_day_per_month": (kpis.peak_day_per_month, kpis.PEAK_DAY_PER_MONTH_SQL),
    "peak_weekday_per_agency": (kpis.peak_weekday_per_agency, kpis.PEAK_WEEKDAY_PER_AGENCY_SQL),
    "area_rank_by_year": (kpis.area_rank_by_year, kpis.AREA_RANK_BY_YEAR_SQL),
    "top_streets_per_area": (kpis.top_streets_per_area, kpis.TOP_STREETS_PER_AREA_SQL),
    "top_violations_per_area": (kpis.top_violations_per_area, kpis.TOP_VIOLATIONS_PER_AREA_SQL),
    "weekday_hour_heatmap": (kpis.weekday_hour_heatmap, kpis.WEEKDAY_HOUR_HEATMAP_SQL),
    "offence_location_heatmap": (kpis.offence_location_heatmap, kpis.LOCATION_HEATMAP_SQL),
    "code_hour_profile": (kpis.code_hour_profile, kpis.CODE_HOUR_PROFILE_SQL),
    "code_month_trend": (kpis.code_month_trend, kpis.CODE_MONTH_TREND_SQL),
    "area_year_over_year": (kpis.area_year_over_year, kpis.AREA_YEAR_OVER_YEAR_SQL),
    "rolling_7day_by_area": (kpis.rolling_7day_by_area, kpis.ROLLING_7DAY_BY_AREA_SQL),
    "daily_anomaly_flags": (kpis.daily_anomaly_flags, kpis.DAILY_ANOMALY_FLAGS_SQL),
    "vehicle_type_trend": (kpis.vehicle_type_trend, kpis.VEHICLE_TYPE_TREND_SQL),
    "agency_profile_by_area": (kpis.agency_profile_by_area, kpis.AGENCY_SHARE_BY_AREA_SQL),
    "agency_profile_by_code": (kpis.agency_profile_by_code, kpis.AGENCY_SHARE_BY_CODE_SQL),
    "agency_profile_by_month": (kpis.agency_profile_by_month, kpis.AGENCY_SHARE_BY_MONTH_SQL),
    "vehicle_violation_mix": (kpis.vehicle_violation_mix, kpis.VEHICLE_TYPE_LIFT_SQL),
    "vehicle_size_violation_mix": (kpis.vehicle_size_violation_mix, kpis.VEHICLE_SIZE_LIFT_SQL),
    "unmapped_vehicle_types": (kpis.unmapped_vehicle_types, kpis.UNMAPPED_VEHICLE_TYPES_SQL),
    "vehicle_age_profile": (kpis.vehicle_age_profile, kpis.VEHICLE_AGE_PROFILE_SQL),
    "plate_state_by_area": (kpis.plate_state_by_area, kpis.PLATE_STATE_BY_AREA_SQL),
    "top_fined_plates": (kpis.top_fined_plates, kpis.TOP_FINED_PLATES_SQL),
    "repeat_offender_plates": (kpis.repeat_offender_plates, kpis.REPEAT_OFFENDER_PLATES_SQL),
    "issuer_daily_load": (kpis.issuer_daily_load, kpis.ISSUER_DAILY_LOAD_SQL),
    "by_vehicle_make": (kpis.by_vehicle_make, kpis.VEHICLE_MAKE_DISTRIBUTION_SQL),
    "agency_violation_mix": (kpis.agency_violation_mix, kpis.AGENCY_LIFT_SQL),
    "out_of_state_trend": (kpis.out_of_state_trend, kpis.OUT_OF_STATE_TREND_SQL),
    "peak_periods": (kpis.peak_periods, kpis.PEAK_PERIODS_SQL),
    "violation_rate_by_vehicle_size": (kpis.violation_rate_by_vehicle_size, kpis.VIOLATION_RATE_SQL),
    "revenue_total": (money.revenue_total, money.REVENUE_TOTAL_SQL),
    "revenue_by_area": (money.revenue_by_area, money.REVENUE_BY_AREA_SQL),
    "revenue_by_agency_year": (money.revenue_by_agency_year, money.REVENUE_BY_AGENCY_YEAR_SQL),
    "revenue_by_vehicle_size": (money.revenue_by_vehicle_size, money.REVENUE_BY_VEHICLE_SIZE_SQL),
    "revenue_by_month": (money.revenue_by_month, money.REVENUE_BY_MONTH_SQL),
    "by_fine_level": (money.by_fine_level, money.FINE_LEVEL_SQL),
    "fine_frequency_corr": (money.fine_frequency_corr, money.FINE_FREQUENCY_CORRELATION_SQL),
    "revenue_pareto_by_code": (money.revenue_pareto_by_code, money.REVENUE_PARETO_BY_CODE_SQL),
    "unpriced_codes_report": (money.unpriced_codes_report, money.UNPRICED_CODES_SQL),
    "appeal_outcomes_by_code": (accounts.appeal_outcomes_by_code, accounts.APPEAL_OUTCOMES_SQL),
    "fine_change_impact": (accounts.fine_change_impact, accounts.FINE_CHANGE_IMPACT_SQL),
    "time_to_payment": (accounts.time_to_payment, accounts.TIME_TO_PAYMENT_SQL),
    "vehicle_next_violation": (habits.vehicle_next_violation, habits.NEXT_VIOLATION_SQL),
    "officer_patrols": (habits.officer_patrols, habits.PATROLS_SQL),
    "explore_cube_area_agency": (exploration.explore_cube_area_agency, exploration.CUBE_AREA_AGENCY_SQL),
    "explore_rollup_calendar": (exploration.explore_rollup_calendar, exploration.ROLLUP_CALENDAR_SQL),
    "slice_violations": (exploration.slice_violations, exploration.SLICE_SQL),
    "dashboard_headline": (exploration.dashboard_headline, exploration.DASHBOARD_HEADLINE_SQL),
    "approx_distinct_plates_by_area": (
        exploration.approx_distinct_plates_by_area,
        exploration.DISTINCT_PLATES_BY_AREA_SQL,
    ),
    "approx_daily_distinct_plates": (exploration.approx_daily_distinct_plates, exploration.DAILY_DISTINCT_PLATES_SQL),
    "approx_top_streets": (exploration.approx_top_streets, exploration.FREQUENT_STREETS_SQL),
    "quarantine_rejects": (audits.quarantine_rejects, audits.QUARANTINE_SQL),
    "superseded_versions": (audits.superseded_versions, audits.SUPERSEDED_SQL),
    "load_reconciliation": (audits.load_reconciliation, audits.RECONCILIATION_SQL),
    "batch_manifest_check": (audits.batch_manifest_check, audits.MANIFEST_CHECK_SQL),
    "late_arrival_profile": (audits.late_arrival_profile, audits.LATE_ARRIVAL_SQL),
    "correction_audit": (audits.correction_audit, audits.CORRECTION_AUDIT_SQL),
    "column_quality_profile": (audits.column_quality_profile, audits.COLUMN_QUALITY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_scale(spark, sf_small, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, odd_dir, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, odd_dir), odd_dir, sql)
