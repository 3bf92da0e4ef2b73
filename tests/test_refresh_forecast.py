"""Lasting tables over several runs, the configured panel, forecasts and decomposition settings."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.operators import forecast, staging
from panelspark.operators import loads as load_ops
from panelspark.plans import common, pipeline, refresh, series
from panelspark.sources import versions


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_runs_over_lasting_tables(spark, data_dir, tmp_path, name):
    folder, tables = os.path.join(data_dir, name), f"{tmp_path}/tables"
    first = refresh.refresh_tables(spark, folder, tables)
    panel = refresh.read_panel(spark, tables).collect()
    demand = spark.read.parquet(f"{tables}/{refresh.DEMAND}").count()
    assert demand == common.tourism_loads(spark, folder).count() + first["demand loaded"]
    second = refresh.refresh_tables(spark, folder, tables)
    assert second == first
    assert sorted(map(str, refresh.read_panel(spark, tables).collect())) == sorted(map(str, panel))
    assert spark.read.parquet(f"{tables}/{refresh.DEMAND}").count() == demand + first["demand loaded"]
    weather = versions.read_table(spark, f"{tables}/{refresh.WEATHER}", schemas.RAW_CLIMATE)
    assert weather.count() == first["weather loaded"]
    assert spark.read.parquet(f"{tables}/{refresh.REPORT}").count() == 2 * len(first)
    built, now = common.panel(spark, folder), refresh.read_panel(spark, tables)
    changing = ("tourists", "overnight_stays", "avg_stay_days")
    assert same_rows(built.drop(*changing), now.drop(*changing))
    # once the download is part of the loads, it adds nothing
    loads = staging.stage_tourism(spark.read.parquet(f"{tables}/{refresh.DEMAND}"))
    downloaded = staging.stage_tourism(pipeline.ingest_tourism(spark, folder))
    assert load_ops.download_impact(loads, downloaded, built).isEmpty()


def test_configured_panel(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    found = pipeline.load_configured_panel(spark, folder)
    assert same_rows(found.drop("date", "source"), common.panel(spark, folder))
    with pytest.raises(Exception, match="(?i)driver"):  # no driver knows this address
        pipeline.load_configured_panel(spark, folder, {"url": "jdbc:nowhere:panel"})


def monthly(spark, values, name="A"):
    rows = [(name, "tourists", dt.date(2019 + i // 12, i % 12 + 1, 1), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "province_name string, metric string, date date, value double")


def test_forecast_repeats_a_stable_year(spark):
    year = [float(10 + m) for m in range(12)]
    regular = monthly(spark, year * 4).unionByName(monthly(spark, year * 2, "short")).unionByName(
        monthly(spark, [None] * 36 + year, "late")).unionByName(monthly(spark, [0.0] * 48, "zero"))
    rows = forecast.forecast_with_test(regular).collect()
    assert {r["province_name"] for r in rows} == {"A", "late", "zero"} and len(rows) == 72
    for r in rows:
        if r["province_name"] == "A":
            assert r["forecast"] == pytest.approx(9 + r["date"].month) and r["naive"] == 9 + r["date"].month
            assert r["date"].year == (2022 if r["part"] == "test" else 2023)
            assert (r["actual"] is None) == (r["part"] == "future")
        if r["province_name"] == "zero" or (r["province_name"] == "late" and r["part"] == "test"):
            assert r["forecast"] == 0  # nothing known before the held-out months


def test_held_out_values_do_not_reach_the_forecast(spark):
    values = [float(5 + i % 12) for i in range(30)] + [None] * 6 + [50.0] * 12
    changed = values[:36] + [900.0] * 12
    a, b = ({r["date"]: r["forecast"] for r in forecast.forecast_with_test(monthly(spark, v)).where(
        "part = 'test'").collect()} for v in (values, changed))
    assert a == b and len(a) == 12


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_forecasts_are_no_worse_than_last_year(spark, data_dir, name):
    rows = series.demand_forecast(spark, os.path.join(data_dir, name))
    errors = rows.where("part = 'test' and actual is not null").groupBy("metric").agg(
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("own"),
        F.sum(F.abs(F.col("naive") - F.col("actual"))).alias("naive")).collect()
    assert errors and all(r["own"] <= r["naive"] for r in errors), errors
    assert rows.where("forecast is null or isnan(forecast) or forecast < 0 or naive is null").isEmpty()


def test_forecasts_read_stored_series(spark, capsys):
    months = spark.range(48).select(F.lit("A").alias("province_name"), F.lit("tourists").alias("metric"),
                                    F.expr("add_months(date'2019-01-01', cast(id as int))").alias("date"),
                                    F.col("id").cast("double").alias("value"))
    found = forecast.forecast_with_test(months)
    found.explain()
    assert "Window" not in capsys.readouterr().out  # gaps are filled once, not by every reader
    assert found.count() == 24
