"""Every query against its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from tests.frames import assert_same_rows, duckdb_result
from tidemark.plans import continued_reports, fx_jobs, incremental, price_reports, security_reports, stdev_jobs
from tidemark.plans.reference_sql import QUERY_STATEMENTS, statement

QUERIES = {
    "convert_fx_prices": fx_jobs.convert_fx_prices,
    "convert_fx_prices_one_day": fx_jobs.convert_fx_prices_one_day,
    "convert_fx_prices_as_known": fx_jobs.convert_fx_prices_as_known,
    "asof_latest_spot": fx_jobs.asof_latest_spot,
    "enrich_ticks_with_pair_ref": fx_jobs.enrich_ticks_with_pair_ref,
    "spot_age_per_tick": fx_jobs.spot_age_per_tick,
    "spot_staleness_by_pair_hour": fx_jobs.spot_staleness_by_pair_hour,
    "recover_misspelt_pair_ticks": fx_jobs.recover_misspelt_pair_ticks,
    "end_of_day_converted_price": fx_jobs.end_of_day_converted_price,
    "conversion_outcomes_by_pair_day": fx_jobs.conversion_outcomes_by_pair_day,
    "unsupported_pair_codes": fx_jobs.unsupported_pair_codes,
    "check_unique_pair": fx_jobs.check_unique_pair,
    "pair_ref_key_unique": fx_jobs.pair_ref_key_unique,
    "check_passthrough": fx_jobs.check_passthrough,
    "check_unsupported": fx_jobs.check_unsupported,
    "check_missing_spot": fx_jobs.check_missing_spot,
    "duplicate_ticks": fx_jobs.duplicate_ticks,
    "spot_outages": fx_jobs.spot_outages,
    "spot_ties": fx_jobs.spot_ties,
    "spot_rate_hourly_asof": fx_jobs.spot_rate_hourly_asof,
    "export_converted_csv": fx_jobs.export_converted_csv,
    "export_stdev_csv": stdev_jobs.export_stdev_csv,
    "late_arrival_counts": fx_jobs.late_arrival_counts,
    "spot_latest_before_cutoff": fx_jobs.spot_latest_before_cutoff,
    "rolling_stdev_report": stdev_jobs.rolling_stdev_report,
    "rolling_stdev_report_all_hours": stdev_jobs.rolling_stdev_report_all_hours,
    "stdev_at_hour": stdev_jobs.stdev_at_hour,
    "rolling_stdev_continue_from_state": continued_reports.rolling_stdev_continue_from_state,
    "report_change_log": incremental.report_change_log,
    "converted_price_bars": price_reports.converted_price_bars,
    "price_outlier_ticks": price_reports.price_outlier_ticks,
    "frozen_price_stretches": security_reports.frozen_price_stretches,
    "stdev_rank_in_history": security_reports.stdev_rank_in_history,
    "security_price_peers": security_reports.security_price_peers,
    "stdev_as_published": continued_reports.stdev_as_published,
    "incremental_stdev_recurrence": stdev_jobs.incremental_stdev_recurrence,
    "stdev_state_snapshot": stdev_jobs.stdev_state_snapshot,
    "security_report_head": stdev_jobs.security_report_head,
    "hourly_price_grid": stdev_jobs.hourly_price_grid,
    "check_unique_snap": stdev_jobs.check_unique_snap,
    "check_increasing_time": stdev_jobs.check_increasing_time,
    "check_min_observations": stdev_jobs.check_min_observations,
    "check_non_negative": stdev_jobs.check_non_negative,
    "report_value_counts": stdev_jobs.report_value_counts,
    "snap_value_quality_by_security": stdev_jobs.snap_value_quality_by_security,
    "snap_runs": stdev_jobs.snap_runs,
    "snap_run_summary": stdev_jobs.snap_run_summary,
    "rolling_stdev_per_snap": stdev_jobs.rolling_stdev_per_snap,
    "rolling_stdev_filled_per_snap": stdev_jobs.rolling_stdev_filled_per_snap,
    "latest_snap_before_start": stdev_jobs.latest_snap_before_start,
    "security_hour_grid": stdev_jobs.security_hour_grid,
    "grid_snap_coverage": stdev_jobs.grid_snap_coverage,
    "distinct_securities": stdev_jobs.distinct_securities,
    "duplicate_snaps": stdev_jobs.duplicate_snaps,
    "normalise_snap_values": stdev_jobs.normalise_snap_values,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, sf001, name):
    actual = QUERIES[name](spark, sf001).toPandas()
    expected = duckdb_result(sf001, statement(QUERY_STATEMENTS[name]))
    assert_same_rows(actual, expected)
