"""Exact means, text of amounts, global row numbers and pages."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from caudal.functions.exact import mean2, mean6, plain_number
from caudal.operators.ranking import global_row_number, group_row_number, paginate
from caudal.operators.reports import consumption_report, consumption_summary
from caudal.schema import CENTRAL_ADMIN
from helpers import tables


def test_mean_is_rounded_once(spark):
    # 10,000 readings of 0.01 and 10,001 of 0: the exact mean 0.0049997... rounds to 0.00 (and 0.005000 at six places).
    df = spark.createDataFrame([(Decimal("100.00"), 20001)], "s decimal(20,2), n bigint")
    row = df.select(mean2("s", "n").alias("m2"), mean6("s", "n").alias("m6")).first()
    assert row.m2 == Decimal("0.00") and row.m6 == Decimal("0.005000")


def test_half_up_and_empty(spark):
    df = spark.createDataFrame([(Decimal("0.05"), 2), (Decimal("1.00"), 0)], "s decimal(20,2), n bigint")
    assert [r.m for r in df.select(mean2("s", "n").alias("m")).collect()] == [Decimal("0.03"), None]


def test_plain_number(spark):
    df = spark.createDataFrame([(Decimal(x),) for x in ["2370.10", "2000.00", "0.00", "150.50"]], "v decimal(10,2)")
    assert [r.t for r in df.select(plain_number("v").alias("t")).collect()] == ["2370.1", "2000", "0", "150.5"]


def test_global_row_number_matches_sorted_order(spark):
    rows = [(i, i % 7, f"k{i % 3}") for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, g bigint, s string")
    ranked = global_row_number(df, [F.col("s").desc(), F.col("g"), F.col("id")], "rn", partitions=5)
    got = [r.id for r in ranked.orderBy("rn").collect()]
    assert got == [r[0] for r in sorted(rows, key=lambda r: (-ord(r[2][1]), r[1], r[0]))]
    assert sorted(r.rn for r in ranked.collect()) == list(range(1, 501))


def test_group_row_number_with_a_hot_group(spark):
    rows = [(i, 0 if i % 3 else i % 5) for i in range(300)]
    df = spark.createDataFrame(rows, "id bigint, g bigint")
    ranked = group_row_number(df, ["g"], [F.col("id").desc()])
    for g in {r[1] for r in rows}:
        ids = sorted((r[0] for r in rows if r[1] == g), reverse=True)
        got = [r.id for r in ranked.where(F.col("g") == g).orderBy("rn").collect()]
        assert got == ids


def test_pages_partition_the_listing(spark):
    df = spark.createDataFrame([(i, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i % 10)) for i in range(41)],
                               "lectura_id bigint, fecha timestamp_ntz")
    pages = paginate(df, [F.col("fecha").desc(), F.col("lectura_id").desc()], "lectura_id", 20).orderBy("page").collect()
    assert [(p.page, p.rows, p.pages, p.total) for p in pages] == [(1, 20, 3, 41), (2, 20, 3, 41), (3, 1, 3, 41)]


def test_global_mean_is_a_mean_of_means(spark):
    at = dt.datetime(2024, 2, 1)
    t = tables(spark, medidores=[{"medidor_id": 1, "serial": "A"}, {"medidor_id": 2, "serial": "B"}],
               lecturas=[{"lectura_id": i, "medidor_id": m, "fecha": at, "valor": Decimal(v)}
                         for i, (m, v) in enumerate([(1, "10"), (1, "20"), (1, "30"), (2, "100")])])
    report = consumption_report(t, CENTRAL_ADMIN, "2024-01-01", "2024-12-31")
    assert consumption_summary(report, "2024-01-01", "2024-12-31").first().consumo_promedio_global == 60.0


def test_end_date_means_its_midnight_and_empty_summary(spark):
    t = tables(spark, medidores=[{"medidor_id": 1, "serial": "A"}],
               lecturas=[{"lectura_id": 1, "medidor_id": 1, "fecha": dt.datetime(2024, 3, 31), "valor": Decimal("1")},
                         {"lectura_id": 2, "medidor_id": 1, "fecha": dt.datetime(2024, 3, 31, 0, 0, 1),
                          "valor": Decimal("1")}])
    report = consumption_report(t, CENTRAL_ADMIN, "2024-03-01", "2024-03-31")
    assert [r.total_lecturas for r in report.collect()] == [1]
    empty = consumption_summary(consumption_report(t, CENTRAL_ADMIN, "2023-01-01", "2023-01-02"), "2023-01-01",
                                "2023-01-02").first()
    assert (empty.total_medidores, empty.total_lecturas, empty.consumo_total, empty.consumo_promedio_global) == \
        (0, 0, Decimal("0.00"), None)
