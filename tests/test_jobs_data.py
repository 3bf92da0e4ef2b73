"""Laws that the jobs keep on the given tables, including the dirty copy."""

import os

import pytest
from pyspark.sql import functions as F

from panelspark.operators import upsert
from panelspark.plans import analysis, common, incremental, pipeline, series

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_ingestion_laws(spark, folder):
    raw = pipeline.ingest_climate(spark, folder)
    files = common.climate_files(spark, folder)
    rejected = pipeline.rejected_climate_files(spark, folder)
    assert raw.count() > 0 and rejected.select("path").distinct().count() == rejected.count()
    pending = pipeline.pending_downloads(spark, folder).count()
    expected = common.mapping(spark, folder).where("station_id is not null").select("station_id").distinct().count() * 7
    cov = pipeline.climate_coverage(spark, folder)
    assert cov.count() == expected
    assert pending == cov.where("file_state in ('missing', 'zero_bytes')").count()
    classified = pipeline.classify_series(spark, folder)
    kept = classified.where("outcome = 'kept'").agg(F.sum("observations")).first()[0] or 0
    assert kept == pipeline.ingest_tourism(spark, folder).count()
    assert classified.count() == common.tourism_series(spark, folder).count()
    assert files.count() >= raw.select("source_file").distinct().count() + rejected.count()


def test_panel_laws(spark, folder):
    panel = common.panel(spark, folder)
    weather = common.weather(spark, folder)
    assert panel.count() == weather.count()
    audit = pipeline.imputation_audit(spark, folder)
    assert audit.where("missing != imputed + still_missing").count() == 0
    checks = pipeline.quality_checks(spark, folder)
    assert checks.count() == 14
    lost = pipeline.tourism_without_weather(spark, folder).agg(F.sum("tourists")).first()[0] or 0
    demand = common.demand(spark, folder).agg(F.sum("tourists")).first()[0] or 0
    kept = panel.agg(F.sum("tourists")).first()[0] or 0
    per_month = weather.groupBy("province_name", "year", "month").count().where("count > 1").count()
    if per_month == 0:
        assert lost + kept == demand


def test_analysis_laws(spark, folder):
    corr = analysis.demand_temperature_correlation(spark, folder)
    rows = corr.collect()
    assert all(r["correlation"] is None or -1 <= r["correlation"] <= 1 for r in rows)
    assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))
    both = analysis.correlation_both_metrics(spark, folder).where("metric = 'tourists' and exclude_shock")
    assert both.count() == len(rows)
    cov = {r["year"]: r for r in analysis.approx_yearly_coverage(spark, folder).collect()}
    exact = common.panel(spark, folder).groupBy("year").agg(F.count_distinct("province_name").alias("n")).collect()
    for r in exact:
        assert abs(cov[r["year"]]["approx_provinces"] - r["n"]) <= max(1, -(-r["n"] * 5 // 100))


def test_series_laws(spark, folder):
    missing = series.missing_months(spark, folder)
    assert missing.where("missing < 0 or missing > months").count() == 0
    filled = series.gap_filled_series(spark, folder)
    assert filled.where("decomposable and value is null").count() == 0
    stl = series.stl_decomposition(spark, folder)
    assert stl.count() == filled.where("decomposable").count()
    good = stl.where("error is null")
    assert good.where(F.abs(F.col("trend") + F.col("seasonal") + F.col("resid") - F.col("observed"))
                      > 1e-6 * (1 + F.abs("observed"))).count() == 0
    ext = series.residual_extremes(spark, folder).count()
    assert ext == good.select("province_name", "metric").distinct().count()
    insights = series.province_insights(spark, folder)
    assert insights.count() == ext
    busiest = series.busiest_quietest_month(spark, folder).select("province_name", "metric", "busiest_month",
                                                                   "quietest_month")
    mine = insights.select("province_name", "metric", "busiest_month", "quietest_month")
    assert mine.exceptAll(busiest).count() == 0


def test_upserts_equal_batch_results(spark, folder):
    curated = incremental.tourism_upsert(spark, folder)
    expected = upsert.combined(upsert.load_figures(common.staged_tourism(spark, folder)))
    assert curated.exceptAll(expected).count() == 0 and expected.exceptAll(curated).count() == 0
    staged = incremental.climate_upsert(spark, folder).drop("landed_at")
    batch = common.staged_climate(spark, folder).drop("extracted_at")
    assert staged.exceptAll(batch).count() == 0 and batch.exceptAll(staged).count() == 0


def test_changed_inputs_are_seen_in_the_same_session(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001")
    for name in ("province_map", "climate_files", "tourism_series", "tourism_loads"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    before = {(r["year"], r["metric"]): r["total"] for r in analysis.yearly_kpis(spark, str(tmp_path)).collect()}
    doubled = spark.read.parquet(f"{source}/tourism_loads.parquet").withColumn("value", F.col("value") * 2)
    doubled.write.mode("overwrite").parquet(f"{tmp_path}/tourism_loads.parquet")
    after = {(r["year"], r["metric"]): r["total"] for r in analysis.yearly_kpis(spark, str(tmp_path)).collect()}
    assert before and after == {k: 2 * n for k, n in before.items()}
