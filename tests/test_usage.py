"""Demand by day, past owners and impossible journeys, each against a plain reading-by-reading version."""

import datetime as dt
import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from caudal.operators import ranking
from caudal.operators.late_readings import report_restatements
from caudal.operators.ranking import previous_in_time
from caudal.operators.usage import daily_demand_by_zone
from caudal.plans import maintenance
from caudal.operators import maintenance as mt
from caudal.session import checkpoint_root
from caudal.sources.tables import Tables
from helpers import dec, tables, ts

DAY = dt.timedelta(days=1)


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return str(data_dir / request.param)


def test_previous_row_across_months(spark, root):
    rows = Tables(spark, root).lecturas.where("medidor_id is not null").select("lectura_id", "medidor_id", "fecha")
    plain = rows.withColumn("before", F.lag("lectura_id").over(Window.partitionBy("medidor_id").orderBy("fecha", "lectura_id")))
    found = previous_in_time(rows, "medidor_id", "fecha", ["lectura_id"], ["lectura_id"])
    assert found.select("lectura_id", F.col("previous.lectura_id")).exceptAll(plain.select("lectura_id", "before")).count() == 0
    assert found.count() == rows.count()


def _spread(readings, zones):
    """Demand by (zone, day), one reading after another."""
    demand, before = defaultdict(float), {}
    for r in sorted(readings, key=lambda r: (r.fecha, r.lectura_id)):
        zone, start = zones.get(r.medidor_id), before.get(r.medidor_id)
        if r.medidor_id is None or start is None or start == r.fecha:
            demand[zone, r.fecha.date()] += float(r.valor)
        else:
            day = dt.datetime.combine(start.date(), dt.time())
            while day < r.fecha:
                inside = min(r.fecha, day + DAY) - max(start, day)
                demand[zone, day.date()] += float(r.valor) * (inside / (r.fecha - start))
                day += DAY
        if r.medidor_id is not None:
            before[r.medidor_id] = r.fecha
    return demand


def test_daily_demand(spark, root):
    t = Tables(spark, root)
    zone_of = {u.user_id: u.zona_id for u in t.usuarios.collect()}
    zones = {m.medidor_id: zone_of.get(m.user_id) for m in t.medidores.collect()}
    expected = _spread(t.lecturas.collect(), zones)
    found = {(r.zona_id, r.dia): r.consumo for r in daily_demand_by_zone(t).collect()}
    assert found.keys() == expected.keys()
    assert all(math.isclose(found[k], expected[k], rel_tol=1e-9, abs_tol=1e-6) for k in expected)


def test_demand_of_a_reading_at_midnight(spark):
    t = tables(spark, usuarios=[dict(user_id=1, nombre="a", zona_id=3)], medidores=[dict(medidor_id=7, serial="s", user_id=1)],
               lecturas=[dict(lectura_id=i, medidor_id=7, fecha=ts(f), valor=dec(v)) for i, f, v in (
                   (1, "2024-01-01 12:00:00", "5"), (2, "2024-01-03 00:00:00", "9"), (3, "2024-01-03 00:00:00", "2"))])
    found = {str(r.dia): r.consumo for r in daily_demand_by_zone(t).collect()}
    assert found == pytest.approx({"2024-01-01": 8.0, "2024-01-02": 6.0, "2024-01-03": 2.0})


def test_daily_demand_gives_a_task_few_readings(spark, root, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_TASK", 20)
    t = Tables(spark, root)
    tasks = -(-t.lecturas.count() // 20)
    plan = daily_demand_by_zone(t)._jdf.queryExecution().executedPlan().toString()
    assert tasks > 8 and re.search(rf"hashpartitioning\(medidor_id#\d+L, _month#\d+, {tasks}\), REPARTITION_BY_NUM", plan)


def test_report_restatements_give_a_task_few_readings(spark, data_dir, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_TASK", 20)
    t = Tables(spark, str(data_dir / "sf0.001"))
    checkpoint_root(spark)
    tasks = -(-t.lecturas.count() // 20)
    plan = report_restatements(t)._jdf.queryExecution().executedPlan().toString()
    assert tasks > 8 and re.search(rf"hashpartitioning\(scope#\d+, dia#\d+, later#\d+, at#\d+, {tasks}\), REPARTITION_BY_NUM", plan)


def test_consumption_by_past_owner(spark, root, out_dir):
    t = Tables(spark, root)
    times = {r.seq: r.requested_at for r in t.meter_requests.collect()}
    changes = defaultdict(list)
    for o in mt.update_meter_outcomes(t, t.meter_requests).collect():
        if o.estado == "ok" and "user_id" in o.set_fields and (o.submitter_role or "").lower() == "admin":
            changes[o.medidor_id].append((o.seq, times[o.seq], o.user_id))
    owners = {m.medidor_id: m.user_id for m in t.medidores.collect()}
    expected = defaultdict(list)
    for r in t.lecturas.collect():
        if r.medidor_id in owners:
            held = [c for c in changes[r.medidor_id] if c[1] <= r.fecha]
            expected[r.medidor_id, max(held)[2] if held else owners[r.medidor_id]].append(r)
    found = maintenance.run_consumption_by_past_owner(spark, root, out_dir=out_dir).collect()
    assert {(r.medidor_id, r.user_id): tuple(r)[2:] for r in found} == {
        k: (len(v), sum(r.valor for r in v), min(r.fecha for r in v), max(r.fecha for r in v)) for k, v in expected.items()}
    assert len(found) == len(expected)
