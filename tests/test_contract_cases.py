"""Hand-made cases for rules that the generated tables do not reach."""

import json

import pytest
from pyspark.sql import functions as F

from caudal.functions.exact import plain_double
from caudal.functions.text import is_integer_text, is_numeric_text
from caudal.operators import dashboard as db
from caudal.operators import maintenance as mt
from caudal.operators import reports as rp
from caudal.plans import reports
from caudal.schema import CENTRAL_ADMIN
from caudal.sources.tables import SchemaMismatchError, scan_table
from helpers import dec, tables, ts


def test_number_tests_refuse_a_final_line_break(spark):
    row = spark.createDataFrame([("5\n",)], "x string").select(is_numeric_text("x"), is_integer_text("x")).first()
    assert tuple(row) == (False, False)


def test_numbers_have_no_exponent(spark):
    df = spark.createDataFrame([(12345678.9,), (0.0005,), (0.0,), (7.0,)], "x double")
    assert [r[0] for r in df.select(plain_double("x")).collect()] == ["12345678.9", "0.0005", "0", "7"]


@pytest.fixture(scope="module")
def small(spark):
    return tables(
        spark,
        zonasrurales=[{"zona_id": 1, "nombre_zona": "Z"}],
        usuarios=[{"user_id": 5, "nombre": "U", "zona_id": 1}],
        medidores=[{"medidor_id": 7, "serial": "M", "user_id": 5}, {"medidor_id": 8, "serial": "Q"}],
        lecturas=[{"lectura_id": i, "medidor_id": m, "fecha": ts(t), "valor": dec(v)} for i, m, t, v in (
            (1, 7, "2024-01-01 10:00", "20"), (2, 7, "2024-03-02 09:00", "0"), (3, 7, "2024-03-02 10:00", "1500"),
            (4, None, "2024-03-02 10:00", "9"), (5, 99, "2024-03-02 10:00", "2000"), (6, 8, "2024-02-01 00:00", "1"))],
        alertas=[
            {"alerta_id": 1, "lectura_id": 3, "tipo": "fuga", "resuelta": False, "fecha": ts("2024-03-02 11:00")},
            {"alerta_id": 2, "lectura_id": 3, "tipo": "fuga", "resuelta": True, "fecha": ts("2024-03-02 12:00")},
            {"alerta_id": 3, "lectura_id": 1, "tipo": "otra", "resuelta": None, "fecha": None},
            {"alerta_id": 4, "lectura_id": 1, "tipo": "otra", "resuelta": False, "fecha": ts("2024-03-03 12:00")},
        ])


def test_alert_report_and_recent_pending_alerts(small):
    rows = rp.alert_report(small, CENTRAL_ADMIN, "2024-03-01", "2024-03-03", None).collect()
    assert sorted(r.alerta_id for r in rows) == [1, 2]
    assert {r.medidor_serial for r in rows} == {"M"} and {r.nombre_zona for r in rows} == {"Z"}
    assert [r.alerta_id for r in db.recent_pending_alerts(small, CENTRAL_ADMIN).collect()] == [4, 1]


def test_missing_alert_times_are_reported(small):
    found = mt.check_constraints(small).where("table_name = 'alertas'").collect()
    assert ("alertas", 3, "not_null:fecha") in [tuple(r) for r in found]


def test_reading_gaps(small):
    rows = {r.lectura_id: r for r in rp.meter_reading_gaps(small, "2024-02-15", "2024-04-30", 30).collect()}
    assert set(rows) == {1, 3, 5, 6}
    assert (rows[1].dias, rows[1].hasta, rows[1].serial) == (60, ts("2024-03-02 09:00"), "M")
    assert rows[3].hasta is None and rows[5].serial is None
    assert 6 not in {r.lectura_id for r in rp.meter_reading_gaps(small, "2024-02-15", "2024-03-02", 30).collect()}


def test_inserting_meters_twice_changes_nothing(spark, small):
    requests = tables(spark, meter_requests=[
        {"seq": 2, "accion": "crear", "serial": "N", "ubicacion": "late"}, {"seq": 1, "accion": "crear", "serial": "N", "ubicacion": "a"},
        {"seq": 3, "accion": "crear", "serial": "M", "ubicacion": "other"}, {"seq": 4, "accion": "crear", "serial": " "}]).meter_requests
    once = mt.insert_new_meters(small, requests, "2025-01-01")
    rows = {r.serial: r for r in once.collect()}
    assert set(rows) == {"M", "Q", "N"} and rows["N"].ubicacion == "a" and rows["N"].medidor_id > 8
    assert rows["M"].ubicacion is None and rows["M"].updated_at is None
    assert mt.insert_new_meters(small.override("medidores", once), requests, "2026-01-01").exceptAll(once).count() == 0


def test_alert_export_keeps_nulls(spark, data_dir):
    root = str(data_dir / "sf0.001")
    rows = reports.run_alert_report_json_export(spark, root).collect()
    assert [r.rn for r in rows] == list(range(1, len(rows) + 1))
    assert all(len(json.loads(r.alerta)) == 8 for r in rows)
    assert reports.run_consumption_by_serial(spark, root, start=None, end=None).count() > 0


def test_every_file_must_match_the_declared_types(spark, data_dir, tmp_path):
    path = str(tmp_path / "lecturas.parquet")
    rows = spark.read.parquet(str(data_dir / "sf0.001" / "lecturas.parquet")).limit(5)
    rows.write.parquet(path)
    rows.drop("valor").withColumn("extra", F.lit(1)).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatchError):
        scan_table(spark, str(tmp_path), "lecturas", check_every_file=True)
