"""Physical plans: no Python UDFs, no cartesian products, filters and columns pushed to the scan."""

from __future__ import annotations

import pytest

from arflow.plans import runs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "open_items", "changed_items", "closed_items", "settlements", "currency_views", "ledger_customers",
    "overlay_customers", "parse_statements", "period_close_dates", "net_balances", "payment_delay_quantiles",
])
def test_no_python_or_cartesian(spark, sf_dir, name):
    plan = _plan(getattr(runs, name)(spark, sf_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"


def test_window_and_columns_reach_the_scan(spark, sf_dir):
    plan = _plan(runs.changed_items(spark, sf_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "ledger_line" in line]
    assert any("GreaterThanOrEqual(moddate,2026-09-01T00:00)" in line for line in scans)
    assert scans and all("ref6" not in line for line in scans)
