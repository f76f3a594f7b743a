"""Physical plan checks: no Python UDFs, no cartesian products, one history scan per run."""

import contextlib
import io

import pytest

from shipplan.plans import demand, forecast, mix, report


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [demand.demand_allocation, demand.allocation_backfill, mix.warehouse_daily_mix, report.carrier_day_pivot,
        forecast.forecast_accuracy, demand.allocation_backtest]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_or_cartesian(spark, data_dir, job):
    text = _plan(job(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


@pytest.mark.parametrize("job", [demand.demand_allocation, demand.allocation_backfill, demand.demand_plan_run],
                         ids=lambda j: j.__name__)
def test_one_history_scan(spark, data_dir, job):
    if job is demand.demand_plan_run:
        text = _plan(demand.plan_demand(spark, f"{data_dir}/sf0.001"))
    else:
        text = _plan(job(spark, f"{data_dir}/sf0.001"))
    scans = [ln for ln in text.splitlines() if "FileScan" in ln and "shipment_items" in ln]
    assert len(scans) == 1


def test_filters_reach_the_history_scan(spark, data_dir):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        demand.group_package_counts(spark, f"{data_dir}/sf0.001").explain("formatted")
    lines = buf.getvalue().splitlines()
    at = [i for i, ln in enumerate(lines) if "shipment_items.parquet" in ln][0]
    scan = lines[at + 1]
    assert "PushedFilters" in scan
    assert "StringStartsWith(warehouse_id,ZQH1)" in scan
    assert "EqualTo(legal_entity_id,407)" in scan
    assert "In(ship_day" in scan
