"""Approximate coverage bounds, the assembled dashboard, and access decisions."""

import datetime as dt

import pytest

from caudal.operators import access
from caudal.operators import dashboard as db
from caudal.operators import reports as rp
from caudal.schema import CENTRAL_ADMIN, Viewer
from caudal.sources.tables import Tables
from helpers import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_zone_coverage_approx_within_five_percent(spark, data_dir, folder):
    t = Tables(spark, str(data_dir / folder))
    exact = {r.zona_id: r for r in rp.zone_coverage(t).collect()}
    approx = {r.zona_id: r for r in rp.zone_coverage_approx(t).collect()}
    assert exact.keys() == approx.keys()
    for z, e in exact.items():
        for c in ("total_usuarios", "total_medidores", "total_lecturas"):
            want, got = getattr(e, c), getattr(approx[z], c)
            assert (got == 0) if want == 0 else abs(got - want) <= 0.05 * want


@pytest.mark.parametrize("viewer", [CENTRAL_ADMIN, Viewer(200, "lector")])
def test_dashboard_snapshot_equals_its_panels(spark, data_dir, viewer):
    t = Tables(spark, str(data_dir / "sf0.01"))
    clock = "2024-12-31 12:00:00"
    snap = db.dashboard_snapshot(t, viewer, 30, clock).first()
    assert snap.general.asDict() == db.period_kpis(t, viewer, 30, clock).first().asDict()
    assert snap.lecturas_recientes == db.recent_readings(t, viewer).collect()
    assert snap.alertas_recientes == db.recent_pending_alerts(t, viewer).collect()
    assert snap.consumo_por_dia == db.daily_consumption(t, viewer, 30, clock).collect()
    assert snap.alertas_por_tipo == db.alert_type_counts(t, viewer).collect()
    zones = rp.zone_coverage(t).collect() if viewer.is_admin else []
    assert snap.zonas == zones and snap.periodo_dias == 30


def test_user_requests_test_permission_before_existence(spark):
    at = dt.datetime(2024, 12, 1)
    # Made-up requests: a reader asking about themself (unknown id) and about someone else.
    reqs = [{"seq": 1, "submitter_id": 77, "submitter_role": "lector", "accion": "actualizar", "user_id": 77,
             "set_fields": [], "requested_at": at},
            {"seq": 2, "submitter_id": 77, "submitter_role": "lector", "accion": "actualizar", "user_id": 5,
             "set_fields": [], "requested_at": at},
            {"seq": 3, "submitter_id": 1, "submitter_role": "Admin", "accion": "actualizar", "user_id": 5,
             "set_fields": [], "requested_at": at}]
    t = tables(spark, usuarios=[{"user_id": 5, "nombre": "x"}], user_requests=reqs)
    got = {r.seq: r.decision for r in access.access_decisions(t).collect()}
    assert got == {1: "not_found", 2: "forbidden", 3: "forbidden"}
