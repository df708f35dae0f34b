"""CSV layout, JSON rows and the typed scan."""

import datetime as dt
from decimal import Decimal

import pytest

from caudal.operators.reports import consumption_report, consumption_summary
from caudal.schema import CENTRAL_ADMIN
from caudal.sources import exports
from caudal.sources.tables import SchemaMismatchError, scan_table
from helpers import tables


def test_csv_layout(spark):
    # Names and places are made up for the test.
    t = tables(spark,
               zonasrurales=[{"zona_id": 1, "nombre_zona": "Zona A"}],
               usuarios=[{"user_id": 5, "nombre": 'Ana "Nita" Soto', "zona_id": 1}],
               medidores=[{"medidor_id": 1, "serial": "M-1", "ubicacion": "Pozo 3, norte", "user_id": 5}],
               lecturas=[{"lectura_id": 1, "medidor_id": 1, "fecha": dt.datetime(2024, 1, 5, 8), "valor": Decimal("150.5")}])
    report = consumption_report(t, CENTRAL_ADMIN, "2024-01-01", "2024-12-31")
    lines = [r.line for r in exports.consumption_csv_lines(
        report, consumption_summary(report, "2024-01-01", "2024-12-31")).orderBy("n").collect()]
    assert lines == [
        exports.CSV_HEADER,
        '"M-1","Pozo 3, norte","Ana ""Nita"" Soto","Zona A",1,150.5,150.5,150.5,150.5,'
        '"2024-01-05T08:00:00.000Z","2024-01-05T08:00:00.000Z"',
        "", "RESUMEN GENERAL", "Total Medidores,1", "Total Lecturas,1", "Consumo Total,150.5",
        "Consumo Promedio Global,150.5",
    ]
    json_rows = exports.report_json_rows(report).collect()
    assert json_rows[0].rn == 1 and '"consumo_total":150.50' in json_rows[0].datos


def test_typed_scan_refuses_other_types(spark, tmp_path):
    spark.createDataFrame([(1, "x")], "lectura_id int, medidor_id string").write.parquet(str(tmp_path / "lecturas.parquet"))
    with pytest.raises(SchemaMismatchError):
        scan_table(spark, str(tmp_path), "lecturas")


def test_typed_scan_reads_declared_columns(spark, data_dir):
    df = scan_table(spark, str(data_dir / "sf0.001"), "usuarios")
    assert "password_hash" not in df.columns and df.schema["ultimo_login"].dataType.typeName() == "timestamp_ntz"


def test_every_file_check_refuses_one_odd_file(spark, data_dir, tmp_path):
    table = tmp_path / "lecturas.parquet"
    good = spark.read.parquet(str(data_dir / "sf0.001" / "lecturas.parquet"))
    good.limit(5).write.parquet(str(table / "part=a"))
    good.limit(5).withColumn("valor", good["valor"].cast("double")).write.parquet(str(table / "part=b"))
    with pytest.raises(SchemaMismatchError):
        scan_table(spark, str(tmp_path), "lecturas", check_every_file=True)


def test_every_file_check_accepts_good_files_and_names_a_lacking_one(spark, data_dir, tmp_path):
    table = tmp_path / "some tables" / "lecturas.parquet"
    good = spark.read.parquet(str(data_dir / "sf0.001" / "lecturas.parquet"))
    good.repartition(7).write.parquet(str(table))
    assert scan_table(spark, str(table.parent), "lecturas", check_every_file=True).count() == good.count()
    good.limit(2).drop("latitud").coalesce(1).write.mode("append").parquet(str(table))
    with pytest.raises(SchemaMismatchError, match="latitud: missing"):
        scan_table(spark, str(table.parent), "lecturas", check_every_file=True)


def test_appended_files_are_part_of_the_table(spark, data_dir, tmp_path):
    from caudal.sources.tables import Tables

    root = data_dir / "sf0.001"
    stored = spark.read.parquet(str(root / "lecturas.parquet"))
    stored.limit(3).write.parquet(str(tmp_path / "more"))
    t = Tables(spark, str(root), appended={"lecturas": (str(tmp_path / "more"),)})
    assert t.lecturas.count() == stored.count() + 3


def test_written_csv_parts_concatenate_to_the_file(spark, data_dir, tmp_path):
    import json
    from pathlib import Path

    from caudal.plans import reports

    root = str(data_dir / "sf0.001")
    lines = [r.line for r in reports.run_consumption_csv_export(spark, root, out_dir=str(tmp_path)).collect()]
    folder = next(Path(tmp_path).rglob("reporte_consumo_2025-01-01.csv"))
    written = []
    for part in sorted(folder.glob("part-*")):
        written.extend(part.read_text(encoding="utf-8").splitlines())
    assert written == lines and lines[0] == exports.CSV_HEADER and lines[-5] == "RESUMEN GENERAL"

    rows = reports.run_report_json_export(spark, root, out_dir=str(tmp_path / "j")).collect()
    header_dir = next(Path(tmp_path / "j").rglob("header"))
    header = json.loads(next(header_dir.glob("part-*")).read_text(encoding="utf-8").strip())
    assert header["reporte"]["tipo_reporte"] == "consumo"
    assert header["resumen"]["total_medidores"] == len(rows)
    assert [r.rn for r in rows] == list(range(1, len(rows) + 1))


def test_append_rows_assigns_ids_and_defaults(spark):
    import datetime as dt

    from caudal.sources.sinks import append_rows
    from helpers import frame

    existing = frame(spark, "medidores", [{"medidor_id": 7, "serial": "A"}, {"medidor_id": 9, "serial": "B"}])
    rows = spark.createDataFrame([("Z", 3), ("C", 1)], "serial string, pedido int")
    inserted, table = append_rows("medidores", existing, rows, ["pedido"], "2025-01-01 00:00:00")
    got = {r.serial: (r.medidor_id, r.activo, r.created_at) for r in inserted.collect()}
    now = dt.datetime(2025, 1, 1)
    assert got == {"C": (10, True, now), "Z": (11, True, now)}
    assert table.count() == 4 and table.columns == existing.columns
