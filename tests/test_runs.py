"""Runs without reference SQL: the logged report row, payload parsing at scale, the nightly run."""

import datetime as dt
import json
import shutil

from caudal.operators import maintenance as mt
from caudal.plans import maintenance, nightly, reports
from caudal.sources.table_log import latest_version, rewrite_changed_files
from caudal.sources.tables import Tables
from helpers import spark_rows


def test_log_report_appends_one_row(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.01")
    t = Tables(spark, root)
    before = t.reportes.count()
    top = t.reportes.agg({"reporte_id": "max"}).first()[0]
    logged = reports.run_log_report(spark, root, out_dir=str(tmp_path))
    assert logged.count() == before + 1
    new = logged.where(f"reporte_id > {top}").collect()
    assert len(new) == 1 and new[0].reporte_id == top + 1
    n = reports.run_consumption_summary(spark, root).first().total_medidores
    assert new[0].resumen == f"Reporte de consumo del 2024-01-01 al 2024-12-31. {n} medidores analizados."
    assert json.loads(new[0].parametros) == {"start_date": "2024-01-01", "end_date": "2024-12-31"}
    assert (new[0].user_id, new[0].tipo_reporte, new[0].fecha_generacion) == (100, "consumo", dt.datetime(2025, 1, 1))


def _literal(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def test_a_second_night_builds_on_the_first(spark, data_dir, tmp_path):
    """Two nights with half of the payloads each store the readings of one night with all of them."""
    source, log = data_dir / "sf0.001", str(tmp_path / "log")
    t = Tables(spark, str(source))
    middle = t.sync_payloads.selectExpr("percentile(unix_micros(cast(received_at as timestamp)), 0.5)").first()[0]
    early = f"unix_micros(cast(received_at as timestamp)) <= {middle}"
    for night, half in enumerate((early, f"not ({early})")):
        root = tmp_path / f"night{night}"
        t.sync_payloads.where(half).write.parquet(str(root / "sync_payloads.parquet"))
        for name in ("sync_acks", "login_events", "meter_requests", "user_requests", "alert_requests"):
            shutil.copy(source / f"{name}.parquet", root)
        if not night:  # later nights have inputs only; the stored tables come from the log
            for name in nightly.STORED:
                shutil.copy(source / f"{name}.parquet", root)
        steps = nightly.run_nightly_maintenance(spark, str(root), out_dir=str(tmp_path / "runs"), log=log).collect()
    # The second night had the same change requests again, and left them out.
    assert not any(r.rows for r in steps if r.table == "outcomes" or r.table in ("medidores appended", "usuarios appended"))
    whole = str(tmp_path / "whole")
    nightly.run_nightly_maintenance(spark, str(source), out_dir=str(tmp_path / "runs"), log=whole)
    versions = [latest_version(spark, x) for x in (log, whole)]
    assert [v for v, _ in versions] == [2, 1]
    two, one = (Tables(spark, "/nonexistent", files=files) for _, files in versions)
    assert spark_rows(two.lecturas) == spark_rows(one.lecturas)
    assert spark_rows(two.usuarios) == spark_rows(one.usuarios)
    # The last night's dashboard was made from totals kept over both nights.
    snapshot = next(r.path for r in steps if (r.step, r.table) == ("dashboard", "snapshot"))
    zones = spark.read.parquet(snapshot).first().zonas
    assert zones == reports.rp.zone_coverage(two).collect() and sum(z.total_lecturas for z in zones)
    for name, key in (("lecturas", "lectura_id"), ("alertas", "alerta_id"), ("medidores", "medidor_id")):
        assert two.table(name).count() == two.table(name).select(key).distinct().count()


def test_few_acknowledgements_leave_other_files_alone(spark, data_dir, tmp_path):
    t = Tables(spark, str(data_dir / "sf0.001"))
    root = tmp_path / "some tables"  # a name that URIs escape
    t.lecturas.repartitionByRange(6, "lectura_id").write.parquet(str(root / "lecturas.parquet"))
    some = t.lecturas.orderBy("lectura_id").limit(3)
    some.selectExpr("lectura_id", "'d' as dispositivo", "created_at as acked_at").write.parquet(str(root / "sync_acks.parquet"))
    before = Tables(spark, str(root))
    after = rewrite_changed_files(before, "lecturas", before.sync_acks,
                                  lambda part: mt.mark_synced(part, before.sync_acks, "2025-01-01"), str(tmp_path / "new"))
    assert len(after.files("lecturas")) == 6 and sum(f.startswith("file:") for f in after.files("lecturas")) == 5
    assert spark_rows(after.lecturas) == spark_rows(mt.mark_synced(before, before.sync_acks, "2025-01-01"))
    none = before.sync_acks.limit(0)
    assert rewrite_changed_files(before, "lecturas", none, lambda part: part.lecturas, str(tmp_path / "none")) is before


def test_nightly_changes_follow_request_order(spark, data_dir, tmp_path):
    """Active flags after the run equal those of a fold over the accepted requests, one at a time."""
    root = str(data_dir / "sf0.01")
    t = Tables(spark, root)
    paths = {(r.step, r.table): r.path for r in nightly.run_nightly_maintenance(spark, root, out_dir=str(tmp_path)).collect()}
    users = {r.user_id: r.activo for r in t.usuarios.collect()}
    for r in sorted(t.user_requests.where("accion in ('actualizar', 'desactivar')").collect(), key=lambda r: r.seq):
        if r.user_id in users and r.submitter_role == "admin":
            if r.accion == "desactivar" and r.user_id != r.submitter_id:
                users[r.user_id] = False
            elif r.accion == "actualizar" and "activo" in (r.set_fields or ()):
                users[r.user_id] = r.activo
    got = {r.user_id: r.activo for r in spark.read.parquet(paths["users_update", "usuarios"]).collect()}
    assert {u: got[u] for u in users} == users

    meters = {r.medidor_id: [r.user_id, r.activo] for r in t.medidores.collect()}
    accepted = {r.seq for r in spark.read.parquet(paths["meters_update", "outcomes"]).where("estado = 'ok'").collect()}
    for r in sorted(t.meter_requests.collect(), key=lambda r: r.seq):
        if r.accion == "desactivar" and r.medidor_id in meters:
            allowed = r.submitter_role == "admin" or meters[r.medidor_id][0] == r.submitter_id is not None
            assert (r.seq in accepted) == allowed
            if allowed:
                meters[r.medidor_id][1] = False
        elif r.accion == "actualizar" and r.seq in accepted:
            if "activo" in r.set_fields:
                meters[r.medidor_id][1] = r.activo
            if "user_id" in r.set_fields and r.submitter_role == "admin":
                meters[r.medidor_id][0] = r.user_id
    got = {r.medidor_id: r.activo for r in spark.read.parquet(paths["meters_update", "medidores"]).collect()}
    assert {m: got[m] for m in meters} == {m: on for m, (_, on) in meters.items()}


def test_all_zone_reports_log_one_run_per_zone(spark, data_dir, tmp_path):
    from pathlib import Path

    root = str(data_dir / "sf0.01")
    rows = reports.run_consumption_reports_all_zones(spark, root, out_dir=str(tmp_path))
    run = next(Path(tmp_path).rglob("by_zone")).parent
    logged = spark.read.parquet(str(run / "reportes"))
    zones = Tables(spark, root).zonas
    assert logged.count() == zones.count()
    params = {json.loads(r.parametros)["zona_id"] for r in logged.collect()}
    assert params == {str(r.zona_id) for r in zones.collect()}
    folders = {p.name.split("=")[1] for p in (run / "by_zone").glob("report_zona_id=*")}
    assert folders == {str(r.report_zona_id) for r in rows.select("report_zona_id").distinct().collect()}


def test_command_line_runs_a_job(spark, data_dir, tmp_path):
    from caudal.__main__ import main

    out = str(tmp_path / "kpis")
    assert main(["dashboard", "period_kpis", str(data_dir / "sf0.001"), "--out", out, "days=7"]) == 0
    row = spark.read.parquet(out).first()
    assert row.periodo_dias == 7 and row.total_medidores >= 0


def test_merged_tables_hold_no_more_duplicates(spark, data_dir, tmp_path):
    t = Tables(spark, str(data_dir / "sf0.01"))
    merged = mt.merged_duplicates(t).checkpoint()
    after = maintenance.clean_tables(t, merged, str(tmp_path / "clean"))
    removed = {r.table_name: r["count"] for r in merged.groupBy("table_name").count().collect()}
    assert removed["zonasrurales"] and removed["lecturas"]
    assert mt.merged_duplicates(after).count() == 0
    for name in ("zonasrurales", "lecturas", "usuarios", "alertas"):
        gone = removed.get(name, 0) if name in ("zonasrurales", "lecturas") else 0
        assert after.table(name).count() == t.table(name).count() - gone
