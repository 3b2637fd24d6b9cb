"""Queries on the small odd tables: nulls, repeated rows and repeated keys.

The pair reference there lists some codes twice, so the conversion jobs must
refuse to run, while the lazy plans and every report still agree with their
reference SQL.
"""

from __future__ import annotations

import os

import pytest
from tidemark.operators.checks import CheckFailed
from tidemark.plans import incremental


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("job", [incremental.convert_fx_prices_merge_late_rates])
def test_repeated_pair_stops_conversion_jobs(spark, odd, job):
    with pytest.raises(CheckFailed):
        job(spark, odd)
