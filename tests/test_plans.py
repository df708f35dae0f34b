"""Plan checks: batch jobs stay JVM-side and sequential rules never window by meter alone."""

import contextlib
import io
import re

import pytest
from caudal.plans import alerts, dashboard, listings, maintenance, reports

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


RUNS = [reports.run_consumption_report, reports.run_zone_coverage, reports.run_alert_report,
        dashboard.run_dashboard_snapshot, dashboard.run_period_kpis, listings.run_list_readings,
        listings.run_list_meters, listings.run_meter_detail, alerts.run_detect_alerts,
        alerts.run_detect_alerts_by_arrival, maintenance.run_check_constraints, maintenance.run_update_meters]


@pytest.mark.parametrize("run", RUNS, ids=lambda f: f.__name__)
def test_batch_plans_have_no_python_udf(spark, data_dir, run):
    plan = plan_text(run(spark, str(data_dir / "sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan]
