"""Physical plans: the shapes the jobs rely on at scale."""

import contextlib
import io
import os

from panelspark.plans import analysis, common, pipeline, series


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_series_matching_is_an_equi_join(spark, data_dir):
    text = plan_text(pipeline.classify_series(spark, folder(data_dir)))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_only_the_decomposition_runs_python(spark, data_dir):
    f = folder(data_dir)
    for job in (analysis.demand_temperature_correlation, analysis.yearly_kpis, series.gap_filled_series,
                pipeline.revision_audit, pipeline.stage_climate, pipeline.load_history):
        text = plan_text(job(spark, f))
        assert "Python" not in text and "ArrowEval" not in text, job.__name__
    assert "FlatMapGroupsInArrow" in plan_text(common.decomposition_plan(spark, f)) or \
        "FlatMapGroupsInPandas" in plan_text(common.decomposition_plan(spark, f))


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = common.staged_tourism(spark, folder(data_dir))
    text = plan_text(df)
    pushed = [line for line in text.splitlines() if "PushedFilters" in line][0]
    for f in ("IsNull(secret)", "IsNotNull(value)", "GreaterThanOrEqual(year,2019)"):
        assert f in pushed
    assert "ReadSchema: struct<provincia:string,metric:string,year:int,month:string,value:double,secret:boolean,extracted_at:timestamp_ntz>" in text


def test_correlation_shuffles_once_after_the_panel(spark, data_dir):
    corr = analysis.correlation_summary(spark, folder(data_dir))
    text = plan_text(corr)
    assert text.count("Arguments: hashpartitioning") == 1


def test_the_panel_scans_weather_once(spark, data_dir):
    f = folder(data_dir)
    common.raw_climate(spark, f)  # stored on first use
    reads = [line for line in plan_text(common.panel_plan(spark, f)).splitlines() if "ReadSchema" in line and "tm_mes" in line]
    assert len(reads) == 1
