"""Reference SQL for the queries: DuckDB statements over views named after the tables.

The statements restate what each query returns with a different algorithm
(row-level windows and DuckDB's ``ASOF`` join instead of distinct-row windows
and bucketed seeds), so the tests can compare the two. Each statement lives in
``sql/<what it computes>.sql``; ``{name}`` in a statement stands for another
statement, inlined as a subquery, and ``{start}``/``{end}`` for a report range.
"""

from __future__ import annotations

import re
from importlib import resources

# Report ranges used by the report statements.
RANGES = {
    "stdev_report": ("2021-11-20 00:00:00", "2021-11-23 09:00:00"),
    "stdev_report_all_hours": ("2021-10-25 00:00:00", "2021-11-26 23:00:00"),
    "stdev_at_hour": ("2021-11-22 15:00:00", "2021-11-22 15:00:00"),
    "stdev_report_later_hours": ("2021-11-23 10:00:00", "2021-11-26 23:00:00"),
}

# Query name -> statement that states its result.
QUERY_STATEMENTS = {
    "convert_fx_prices": "converted_prices",
    "convert_fx_prices_one_day": "converted_prices_one_day",
    "convert_fx_prices_as_known": "converted_prices_as_known",
    "convert_fx_prices_stream": "converted_prices",
    "convert_fx_prices_merge_late_rates": "converted_prices",
    "asof_latest_spot": "asof_spot_per_tick",
    "enrich_ticks_with_pair_ref": "ticks_with_pair_ref",
    "spot_age_per_tick": "spot_age_per_tick",
    "spot_staleness_by_pair_hour": "spot_staleness",
    "recover_misspelt_pair_ticks": "misspelt_pair_prices",
    "end_of_day_converted_price": "end_of_day_prices",
    "conversion_outcomes_by_pair_day": "conversion_outcomes",
    "unsupported_pair_codes": "unsupported_pair_codes",
    "check_unique_pair": "repeated_pairs",
    "pair_ref_key_unique": "pair_ref_key",
    "check_passthrough": "passthrough_violations",
    "check_unsupported": "unsupported_violations",
    "check_missing_spot": "missing_spot_violations",
    "duplicate_ticks": "repeated_ticks",
    "spot_outages": "spot_gaps",
    "spot_ties": "spot_ties",
    "spot_rate_hourly_asof": "hourly_spot_fixings",
    "load_pair_ref_csv": "pair_ref_rows",
    "export_converted_csv": "converted_prices",
    "export_stdev_csv": "stdev_report",
    "late_arrival_counts": "late_arrivals",
    "spot_latest_before_cutoff": "start_of_day_spots",
    "rolling_stdev_report": "stdev_report",
    "rolling_stdev_report_all_hours": "stdev_report_all_hours",
    "stdev_at_hour": "stdev_at_hour",
    "rolling_stdev_stream": "stdev_report_all_hours",
    "rolling_stdev_report_merge_late_snaps": "stdev_report",
    "rolling_stdev_continue_from_state": "stdev_report_later_hours",
    "report_change_log": "report_changes",
    "converted_price_bars": "converted_price_bars",
    "price_outlier_ticks": "price_outliers",
    "frozen_price_stretches": "frozen_prices",
    "stdev_rank_in_history": "stdev_ranks",
    "security_price_peers": "price_peers",
    "stdev_as_published": "stdev_as_published",
    "incremental_stdev_recurrence": "window_stdev_per_snap",
    "stdev_state_snapshot": "state_at_cutoff",
    "security_report_head": "report_head",
    "hourly_price_grid": "price_grid",
    "check_unique_snap": "report_repeated_hours",
    "check_increasing_time": "report_non_increasing",
    "check_min_observations": "report_thin_columns",
    "check_non_negative": "report_negative",
    "report_value_counts": "report_value_counts",
    "snap_value_quality_by_security": "snap_quality",
    "snap_gap_alerts_stream": "snap_gap_alerts",
    "parse_text_snap_times": "snap_rows",
    "snap_runs": "snap_runs",
    "snap_run_summary": "run_summary",
    "rolling_stdev_per_snap": "window_stdev_per_snap",
    "rolling_stdev_filled_per_snap": "filled_stdev_per_snap",
    "latest_snap_before_start": "seed_snaps",
    "security_hour_grid": "security_hours",
    "grid_snap_coverage": "grid_coverage",
    "distinct_securities": "securities",
    "duplicate_snaps": "repeated_snaps",
    "normalise_snap_values": "finite_snaps",
}

_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def _text(name: str) -> str:
    return resources.files("tidemark.plans").joinpath("sql", f"{name}.sql").read_text()


def statement(name: str) -> str:
    """The statement ``name`` with every referenced statement inlined."""
    if name in RANGES:
        start, end = RANGES[name]
        text = _text("stdev_report").replace("{start}", start).replace("{end}", end)
    else:
        text = _text(name)

    def inline(m: re.Match) -> str:
        return statement(m.group(1))

    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return _PLACEHOLDER.sub(inline, "\n".join(lines)).strip().rstrip(";")


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB statement."""
    return {q: statement(s) for q, s in QUERY_STATEMENTS.items()}
