"""Ordered meter patches against a sequential fold written in plain Python."""

import datetime as dt

import pytest

from caudal.operators import maintenance as mt
from caudal.sources.tables import Tables
from helpers import frame, tables

AS_OF = "2025-01-01 00:00:00"


def fold(meters, requests):
    state = {m["medidor_id"]: dict(m) for m in meters}
    outcomes = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        if r["accion"] != "actualizar":
            continue
        m = state.get(r["medidor_id"])
        admin = r["submitter_role"] == "admin"
        sets = {f: r[f] for f in r["set_fields"] or []
                if f == "activo" or f == "user_id" and admin or f in ("serial", "ubicacion") and r[f]}
        if m is None:
            outcomes[r["seq"]] = "not_found"
        elif not admin and (m["user_id"] is None or m["user_id"] != r["submitter_id"]):
            outcomes[r["seq"]] = "forbidden"
        elif not sets:
            outcomes[r["seq"]] = "empty_patch"
        elif "serial" in sets and any(o["serial"] == r["serial"] for k, o in state.items() if k != r["medidor_id"]):
            outcomes[r["seq"]] = "serial_taken"
        else:
            outcomes[r["seq"]] = "ok"
            m.update(sets, updated_at=dt.datetime(2025, 1, 1))
    return state, outcomes


def check(t: Tables):
    meters = [r.asDict() for r in t.medidores.collect()]
    requests = [r.asDict() for r in t.meter_requests.collect()]
    want_state, want_outcomes = fold(meters, requests)
    outcomes = mt.update_meter_outcomes(t, t.meter_requests)
    got_outcomes = {r.seq: r.estado for r in outcomes.collect()}
    assert got_outcomes == want_outcomes
    got = {r.medidor_id: r.asDict() for r in mt.update_meters(t, outcomes, AS_OF).collect()}
    assert got == want_state


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_update_meters_on_tables(spark, data_dir, folder):
    check(Tables(spark, str(data_dir / folder)))


def test_serial_swap_chain(spark):
    # Made-up meters and requests: a serial freed by one patch is taken by a later one,
    # and an ownership change decides whether a reader's later patch is allowed.
    meters = [{"medidor_id": 1, "serial": "A", "user_id": 7, "activo": True},
              {"medidor_id": 2, "serial": "B", "user_id": 8, "activo": True},
              {"medidor_id": 3, "serial": "C", "user_id": 8, "activo": True}]

    def req(seq, mid, who, role, fields, **vals):
        row = {"seq": seq, "submitter_id": who, "submitter_role": role, "accion": "actualizar",
               "medidor_id": mid, "set_fields": fields, "requested_at": dt.datetime(2024, 12, 1)}
        row.update(vals)
        return row

    requests = [
        req(1, 2, 8, "lector", ["serial"], serial="A"),      # taken by meter 1
        req(2, 1, 7, "lector", ["serial"], serial="Z"),      # frees A
        req(3, 2, 8, "lector", ["serial"], serial="A"),      # now allowed
        req(4, 3, 8, "lector", ["serial"], serial="B"),      # B was freed by seq 3
        req(5, 3, 9, "lector", ["ubicacion"], ubicacion="x"),  # not the owner yet
        req(6, 3, 1, "admin", ["user_id"], user_id=9),
        req(7, 3, 9, "lector", ["ubicacion", "user_id"], ubicacion="y", user_id=1),
        req(8, 1, 7, "lector", []),
        req(9, 4, 1, "admin", ["activo"], activo=False),
        req(10, 1, 7, "lector", ["serial", "activo"], serial="  ", activo=None),
    ]
    t = tables(spark, medidores=meters, meter_requests=requests)
    check(t)
    outcomes = {r.seq: r.estado for r in mt.update_meter_outcomes(t, t.meter_requests).collect()}
    assert [outcomes[i] for i in range(1, 11)] == ["serial_taken", "ok", "ok", "ok", "forbidden", "ok", "ok",
                                                   "empty_patch", "not_found", "ok"]


@pytest.mark.parametrize("chunk", [1, 2, 5])
def test_small_seq_chunks_carry_state(spark, data_dir, monkeypatch, chunk):
    monkeypatch.setattr(mt, "SEQ_CHUNK", chunk)
    test_serial_swap_chain(spark)
    check(Tables(spark, str(data_dir / "odd")))


def test_spaces_are_text_and_a_patch_needs_a_field_left(spark):
    def patch(seq, fields, **values):
        return {"seq": seq, "accion": "actualizar", "submitter_role": "lector", "submitter_id": 1, "medidor_id": 1, "set_fields": fields, **values}

    t = tables(spark, medidores=[{"medidor_id": 1, "serial": "A", "user_id": 1, "ubicacion": "x"}, {"medidor_id": 2, "serial": " ", "user_id": 1}],
               meter_requests=[patch(1, ["serial"], serial=" "), patch(2, ["ubicacion"], ubicacion="  "), patch(3, ["serial", "user_id"], serial="", user_id=9),
                               patch(4, ["serial"], serial="   ")])
    outcomes = mt.update_meter_outcomes(t, t.meter_requests)
    assert {r.seq: r.estado for r in outcomes.collect()} == {1: "serial_taken", 2: "ok", 3: "empty_patch", 4: "ok"}
    meter = mt.update_meters(t, outcomes, AS_OF).where("medidor_id = 1").first()
    assert (meter.serial, meter.ubicacion, meter.user_id) == ("   ", "  ", 1)
