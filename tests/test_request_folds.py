"""Request jobs without reference SQL, against sequential folds in plain Python."""

import datetime as dt

import pytest

from caudal.operators import maintenance as mt
from caudal.sources.tables import Tables

AS_OF = "2025-01-01 00:00:00"
NOW = dt.datetime(2025, 1, 1)
FOLDERS = ["sf0.01", "odd"]


def _empty(text):
    return text is None or text == ""


def _blank(text):
    return text is None or text.strip() == ""


@pytest.mark.parametrize("folder", FOLDERS)
def test_register_meters(spark, data_dir, folder):
    t = Tables(spark, str(data_dir / folder))
    serials = {r.serial for r in t.medidores.select("serial").collect()}
    users = {r.user_id for r in t.usuarios.select("user_id").collect()}
    next_id = max(r.medidor_id for r in t.medidores.select("medidor_id").collect())
    want = {}
    for r in sorted(t.meter_requests.where("accion = 'crear'").collect(), key=lambda r: r.seq):
        owner = r.user_id if r.submitter_role == "admin" else r.submitter_id
        if _empty(r.serial) or _empty(r.ubicacion):
            want[r.seq] = ("missing_field", None)
        elif r.serial in serials:
            want[r.seq] = ("serial_taken", None)
        elif owner is not None and owner not in users:
            want[r.seq] = ("owner_not_found", None)
        else:
            next_id += 1
            serials.add(r.serial)
            want[r.seq] = ("creado", next_id)
    got = {r.seq: (r.estado, r.medidor_id) for r in mt.register_meter_outcomes(t, t.meter_requests, AS_OF).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_register_users(spark, data_dir, folder):
    t = Tables(spark, str(data_dir / folder))
    emails = {r.email.lower() for r in t.usuarios.select("email").collect() if r.email is not None}
    next_id = max(r.user_id for r in t.usuarios.select("user_id").collect())
    want = {}
    for r in sorted(t.user_requests.where("accion = 'crear'").collect(), key=lambda r: r.seq):
        if r.submitter_role != "admin":
            want[r.seq] = ("forbidden", None, r.email)
        elif _empty(r.nombre) or _empty(r.email):
            want[r.seq] = ("missing_field", None, r.email)
        elif r.email.lower() in emails:
            want[r.seq] = ("email_taken", None, r.email)
        else:
            next_id += 1
            emails.add(r.email.lower())
            want[r.seq] = ("creado", next_id, r.email.lower())
    got = {r.seq: (r.estado, r.user_id, r.email) for r in mt.register_user_outcomes(t, t.user_requests).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_update_users(spark, data_dir, folder):
    t = Tables(spark, str(data_dir / folder))
    state = {r.user_id: r.asDict() for r in t.usuarios.collect()}
    for r in sorted(t.user_requests.where("accion = 'actualizar'").collect(), key=lambda r: r.seq):
        admin = r.submitter_role == "admin"
        if not admin and r.user_id != r.submitter_id:
            continue
        u = state.get(r.user_id)
        if u is None:
            continue
        fields = r.set_fields or []
        if "nombre" in fields and not _blank(r.nombre):
            u["nombre"] = r.nombre
        if "telefono" in fields:
            u["telefono"] = r.telefono
        if admin and "zona_id" in fields:
            u["zona_id"] = r.zona_id
        if admin and "activo" in fields:
            u["activo"] = r.activo
        u["updated_at"] = NOW
    outcomes = mt.update_user_outcomes(t, t.user_requests)
    got = {r.user_id: r.asDict() for r in mt.update_users(t, outcomes, AS_OF).collect()}
    assert got == state


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_meters(spark, data_dir, folder):
    t = Tables(spark, str(data_dir / folder))
    state = {r.serial: r.asDict() for r in t.medidores.collect()}
    latest = {}
    for r in t.meter_requests.where("accion = 'crear'").collect():
        if not _blank(r.serial) and (r.serial not in latest or r.seq > latest[r.serial].seq):
            latest[r.serial] = r
    next_id = max(m["medidor_id"] for m in state.values())
    for serial, r in sorted(latest.items(), key=lambda kv: kv[1].seq):
        if serial in state:
            state[serial]["ubicacion"] = r.ubicacion
            state[serial]["updated_at"] = NOW
        else:
            next_id += 1
            state[serial] = {"medidor_id": next_id, "serial": serial, "ubicacion": r.ubicacion, "user_id": r.user_id,
                             "activo": True, "created_at": NOW, "updated_at": NOW}
    got = {r.serial: r.asDict() for r in mt.upsert_meters(t, t.meter_requests, AS_OF).collect()}
    assert got == state
