"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from stemflow import jobs
from stemflow.plans.sql import available, reference_sql

from compare import assert_same_columns, assert_same_rows, duckdb_for

# Query name -> job; the job's result must equal the reference SQL's rows.
JOB_FOR = {
    "hourly_rollup": jobs.hourly_rollup,
    "lookback_extract": jobs.lookback_extract,
    "movement_extract": jobs.movement_extract,
    "company_lookup": jobs.company_lookup,
    "farm_company_view": jobs.farm_company_view,
    "geography_lookup": jobs.geography_lookup,
    "farm_geography_lookup": jobs.farm_geography_lookup,
    "surrogate_key_swap": jobs.surrogate_key_swap,
    "estimate_vs_actual": jobs.estimate_vs_actual,
    "budget_vs_production": jobs.budget_vs_production,
    "production_year_to_date": jobs.production_year_to_date,
    "top_varieties_by_farm_week": jobs.top_varieties_by_farm_week,
    "movement_type_mix_by_day": jobs.movement_type_mix_by_day,
    "block_yield_per_area": jobs.block_yield_per_area,
    "grade_distribution_by_variety": jobs.grade_distribution_by_variety,
    "hourly_anomalies": jobs.hourly_anomalies,
    "production_by_calendar_month": jobs.production_by_calendar_month,
    "production_by_company_week": jobs.production_by_company_week,
    "late_arrivals": jobs.late_arrivals,
    "booked_day_mismatch": jobs.booked_day_mismatch,
    "duplicate_movements": jobs.duplicate_movements,
    "referential_orphans": jobs.referential_orphans,
    "production_fact": jobs.production_fact,
    "production_backfill": jobs.production_backfill,
    "estimate_fact": jobs.estimate_fact,
    "projection_fact": jobs.projection_fact,
    "estimate_weekly_replay": jobs.estimate_weekly_replay,
    "week_aligned_extract": jobs.week_aligned_extract,
    "conform_columns": jobs.conform_columns,
    "budget_year_scan": jobs.budget_year_scan,
    "budget_date_parse": jobs.budget_date_parse,
    "audit_stamp": jobs.audit_stamp,
    "budget_refresh": jobs.budget_refresh,
    "snowflake_flatten": jobs.snowflake_flatten,
    "substring_rules": jobs.substring_rules,
    "key_reconciliation": jobs.key_reconciliation,
    "key_semi_join": jobs.key_semi_join,
    "brand_dimension_replay": jobs.brand_dimension_replay,
    "production_forecast": jobs.production_forecast,
    "estimate_bias_model": jobs.estimate_bias_model,
    "movement_validation": jobs.movement_validation,
    "workbook_discovery": jobs.workbook_discovery,
    "stream_daily_farm_totals": jobs.stream_daily_farm_totals,
    "stream_hourly_rollup": jobs.stream_hourly_rollup,
    "approx_distinct_varieties": jobs.approx_distinct_varieties,
    "ppt_ingest": jobs.ppt_ingest,
    "cor_ingest": jobs.cor_ingest,
    "nof_ingest": jobs.nof_ingest,
    "workbook_rejects": jobs.workbook_rejects,
    "workbook_directory_union": jobs.workbook_directory_union,
    "farm_name_resolution": jobs.farm_name_resolution,
    "uploaded_budget_by_farm_week": jobs.uploaded_budget_by_farm_week,
    "label_variants": jobs.label_variants,
    "budget_dating": jobs.budget_dating,
    "weekly_planning_board": jobs.weekly_planning_board,
    "production_late_repair": jobs.production_late_repair,
    "postharvest_peak_query": jobs.postharvest_peak_query,
    "soil_moisture_by_farm": jobs.soil_moisture_by_farm,
    "budget_upload_vs_system": jobs.budget_upload_vs_system,
    "label_dimension_merge": jobs.label_dimension_merge,
    "product_dimension_history": jobs.product_dimension_history,
    "warehouse_refresh": jobs.warehouse_refresh,
}


def test_every_reference_has_a_job():
    assert set(available()) <= set(JOB_FOR)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOB_FOR))
def test_matches_reference(spark, name, scale):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if name not in available():
        pytest.skip("no reference SQL")
    want = duckdb_for(folder).execute(reference_sql(name))
    got = JOB_FOR[name](spark, folder)
    assert_same_columns(got, want)
    assert_same_rows(got, want.fetchall())
