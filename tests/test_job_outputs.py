"""Jobs replace their own earlier output, and CSV inputs keep every digit and quote."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tidemark.operators import checks
from tidemark.plans import fx_jobs
from tidemark.session import job_path, shared_dir
from tidemark.sources.csv import read_pair_ref_csv
from tidemark.sources.schemas import STDEV_REPORT


def test_second_run_replaces_the_first(spark, sf0001):
    first = fx_jobs.convert_fx_prices(spark, sf0001).count()
    path = job_path(spark, sf0001, "convert_fx_prices", "converted")
    before = set(os.listdir(path))
    assert fx_jobs.convert_fx_prices(spark, sf0001).count() == first
    assert before.isdisjoint(set(os.listdir(path)) - {"_SUCCESS", "._SUCCESS.crc"})
    assert path.startswith(shared_dir(spark))


def test_pair_reference_keeps_digits_and_quotes(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "ref.csv")
    with open(path, "w") as f:
        f.write('ccy_pair,convert_price,conversion_factor\r\n"B""Q",True,0.12345678\r\nEURUSD,False,1.0E-7\r\n')
    assert [tuple(r) for r in read_pair_ref_csv(spark, path).collect()] == [('B"Q', True, 0.12345678), ("EURUSD", False, 1e-7)]


def test_conversion_findings_name_each_violated_check(spark):
    # Made-up corruption for the test: prices and comments that the conversion would never give.
    rows = [
        (1, "A", 2.0, False, None, 2.0, ""),
        (2, "A", 2.0, False, None, 3.0, ""),
        (3, "B", 2.0, None, None, None, "ccy_pair not supported"),
        (4, "B", 2.0, None, None, 1.0, ""),
        (5, "C", 2.0, True, None, None, "no preceding data for spot rates"),
        (6, "C", 2.0, True, None, 1.0, "no preceding data for spot rates"),
        (7, "A", None, False, None, None, ""),
    ]
    columns = "tick_id long, ccy_pair string, price double, convert_price boolean, spot_mid_rate double, new_price double, comments string"
    converted = spark.createDataFrame(rows, columns)
    found = checks.row_findings(converted, checks.conversion_violations())
    assert found.columns == ["check", *converted.columns]
    expected = {(2, "check_passthrough"), (4, "check_unsupported"), (6, "check_missing_spot"), (7, "check_passthrough")}
    assert {(r.tick_id, r.check) for r in found.collect()} == expected
    assert checks.conversion_violation_counts(converted).first().asDict() == {
        "check_passthrough": 2, "check_unsupported": 1, "check_missing_spot": 1,
    }


def test_report_counts_equal_the_rows_of_each_check(spark):
    # Made-up corruption for the test: repeated hours, negative values and a thin column.
    hours = [dt.datetime(2021, 11, 20) + dt.timedelta(hours=h) for h in range(30)]
    rows = [("A", h, 1.0, -1.0 if i == 3 else 1.0, 1.0 if i < 5 else None) for i, h in enumerate(hours)] * 2
    rows += [("B", h, None, None, None) for h in hours] + [("B", hours[0], 1.0, None, None)]
    report = spark.createDataFrame(rows, STDEV_REPORT)
    counts = checks.report_violation_counts(report).first().asDict()
    assert counts == {name: getattr(checks, name)(report).count() for name in counts}
    assert min(counts.values()) > 0
    assert set(checks.report_violation_counts(report.limit(0)).first()) == {0}
