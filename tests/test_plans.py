"""Physical plans: no Python evaluation, pruned scans, one shuffle per aggregate."""

from __future__ import annotations

import contextlib
import io

import pytest

from gridpulse.plans import batch


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


SINGLE_AGGREGATES = [
    "daily_course_clicks", "daily_referrer_clicks", "yearly_household_outages", "yearly_region_outages",
    "daily_household_coefficient", "daily_household_coefficient_legacy", "daily_archive_coefficient",
    "daily_archive_coefficient_legacy", "category_frequency", "household_outage_summary",
    "daily_region_coefficient", "course_referrer_daily_clicks",
]


@pytest.mark.parametrize("name", SINGLE_AGGREGATES)
def test_one_shuffle_and_no_python(spark, sf_small, name):
    plan = physical_plan(getattr(batch, name)(spark, sf_small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count("Exchange hashpartitioning") + plan.count("Exchange (") >= 1
    body = plan.split("\n\n")[0]
    assert body.count("Exchange") == 1, body
    assert "ReadSchema: struct<payload:string>" in plan or "ReadSchema: struct<line:string>" in plan


def test_counter_row_keys_scan_each_log_once(spark, sf_small):
    plan = physical_plan(batch.counter_row_keys(spark, sf_small))
    body = plan.split("\n\n")[0]
    assert body.count("Scan parquet") == 2
    assert "Expand" in plan
