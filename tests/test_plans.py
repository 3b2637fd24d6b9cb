"""Physical plan properties: JVM-only batch plans, bounded windows, pushed-down scans."""

from __future__ import annotations

import re

import pytest

from tidemark.plans import conversion, stdev_jobs
from tidemark.sources.tables import load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark, sf001):
    ticks, ref, spots = (load(spark, sf001, n) for n in ("price_ticks", "pair_ref", "spot_rates"))
    snaps = load(spark, sf001, "security_snaps")
    return {
        "conversion": conversion.convert_prices(ticks, ref, spots),
        "report": stdev_jobs.rolling_stdev_report_of(snaps),
    }


@pytest.mark.parametrize("name", ["conversion", "report"])
def test_no_python_or_cartesian(plans, name):
    text = _plan(plans[name])
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_asof_window_is_split_by_time_bucket(plans):
    text = _plan(plans["conversion"])
    assert "hashpartitioning(ccy_pair" in text and "__bucket" in text


def test_report_needs_no_grid_join(plans):
    text = _plan(plans["report"])
    assert "Join" not in text


def test_filters_reach_the_scan(spark, sf001):
    snaps = load(spark, sf001, "security_snaps").where("security_id = 'SEC0000001'")
    text = snaps._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(security_id), EqualTo(security_id,SEC0000001)]" in text
