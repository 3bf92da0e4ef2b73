from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from panelspark.operators import kpis, staging
from panelspark.operators import panel as P
from tests import fixtures
from tests.conftest import rows


def test_stage_climate_filters_before_casting(spark):
    staged = staging.stage_climate(fixtures.raw_climate(spark))
    got = sorted((r["station_id"], r["year"], r["month"]) for r in staged.collect())
    assert ("0076", 2018, 1) not in got and ("0076", 2019, 13) not in got
    assert ("3000A", 2019, 2) in got and len(got) == 8


def test_stage_climate_fails_on_kept_non_number(spark):
    raw = fixtures.raw_climate(spark).withColumn("tm_mes", F.when(F.col("fecha") == "2019-1", "12,5")
                                                 .otherwise(F.col("tm_mes")))
    with pytest.raises(Exception, match="not a number"):
        staging.stage_climate(raw).collect()


def test_panel_matches_expected(spark):
    got = {(r["province_name"], r["year"], r["month"]): r for r in fixtures.panel(spark).collect()}
    expected = {
        ("Alfa", 2019, 1): ("10", "200", "201", "1.01"),
        ("Alfa", 2020, 1): ("12", "0", "10", None),
        ("Alfa", 2021, 1): ("14", None, None, None),
        ("Beta, La", 2019, 1): (None, None, None, None),
        ("Beta, La", 2019, 2): ("20", None, None, None),
        ("Gámma", 2019, 1): ("16", "100", None, None),
        ("Gámma", 2019, 2): ("18", None, None, None),
    }
    assert set(got) == set(expected)
    for key, (temp, tourists, stays, ratio) in expected.items():
        r = got[key]
        assert r["avg_temp"] == (None if temp is None else Decimal(temp)), key
        assert r["tourists"] == (None if tourists is None else Decimal(tourists)), key
        assert r["overnight_stays"] == (None if stays is None else Decimal(stays)), key
        assert r["avg_stay_days"] == (None if ratio is None else Decimal(ratio)), key
    assert str(fixtures.panel(spark).schema["avg_temp"].dataType) == "DecimalType(22,8)"


def test_tourism_without_weather_and_audit(spark):
    weather = P.impute_temperatures(P.mapped_weather(staging.stage_climate(fixtures.raw_climate(spark)),
                                                     fixtures.mapping(spark)), keep_original=True)
    demand = P.pivot_tourism(staging.stage_tourism(fixtures.raw_tourism(spark)))
    lost = rows(P.tourism_without_weather(demand, weather, fixtures.mapping(spark)))
    assert [(r["province_name"], r["year"], r["month"], r["reason"]) for r in lost] == [("Delta", 2019, 1, "no_weather_month")]
    audit = {(r["province_name"], r["measure"]): (r["rows"], r["missing"], r["imputed"], r["still_missing"])
             for r in P.imputation_audit(weather).collect()}
    assert audit[("Alfa", "avg_temp")] == (3, 1, 1, 0)
    assert audit[("Beta, La", "avg_temp")] == (2, 1, 0, 1)
    assert audit[("Gámma", "avg_max_temp")] == (2, 2, 0, 2)


def test_yearly_kpis(spark):
    got = {r["year"]: r for r in kpis.yearly_kpis(fixtures.panel(spark)).where("metric = 'tourists'").collect()}
    assert float(got[2019]["total"]) == 300 and float(got[2020]["total"]) == 0 and float(got[2021]["total"]) == 0
    assert got[2019]["national_temp"] == pytest.approx(15.666667, abs=1e-6)
    assert got[2019]["change_pct"] == 0 and got[2019]["temp_delta"] == pytest.approx(15.666667, abs=1e-6)
    assert not got[2019]["has_prior_year"] and got[2020]["has_prior_year"]
    assert got[2020]["change_pct"] == -100 and got[2020]["temp_delta"] == pytest.approx(-3.666667, abs=1e-6)
    assert got[2021]["change_pct"] == 0 and got[2021]["temp_delta"] == pytest.approx(2.0)
    assert (got[2019]["provinces"], got[2019]["rows"]) == (3, 5)
    assert (got[2020]["provinces"], got[2020]["rows"]) == (1, 1)


def test_missing_year_counts_as_empty(spark):
    panel = fixtures.panel(spark).where("year <> 2020")
    got = {r["year"]: r for r in kpis.yearly_kpis(panel).where("metric = 'tourists'").collect()}
    assert not got[2021]["has_prior_year"] and got[2021]["change_pct"] == 0
    assert got[2021]["temp_delta"] == pytest.approx(14.0)


def test_extremes_and_rollup(spark):
    summary = kpis.province_summary(fixtures.panel(spark))
    ext = {r["year"]: r for r in kpis.temperature_extremes(summary).collect()}
    assert (ext[2019]["hottest_province"], ext[2019]["hottest_temp"]) == ("Beta, La", 20.0)
    assert (ext[2019]["coldest_province"], ext[2019]["coldest_temp"]) == ("Alfa", 10.0)
    roll = {(r["level"], r["ccaa"], r["province_name"]): (float(r["total"]), r["temperature"])
            for r in kpis.hierarchy_rollup(summary).where("year = 2019 and metric = 'tourists'").collect()}
    assert roll[("region", "Norte", None)] == (200.0, pytest.approx(10.0))
    assert roll[("region", "Sur", None)] == (100.0, pytest.approx(17.0))
    assert roll[("country", None, None)] == (300.0, pytest.approx(12.333333, abs=1e-6))
    assert roll[("province", "Norte", "Beta, La")] == (0.0, 20.0)


def test_province_summary_rounds_ties_to_even(spark):
    panel = spark.createDataFrame(
        [("P", "R", 2019, 1, Decimal("12.2"), None), ("P", "R", 2019, 2, Decimal("12.3"), None)],
        "province_name string, ccaa string, year int, month int, avg_temp decimal(22,8), tourists decimal(18,4)"
    ).withColumn("overnight_stays", F.lit(None).cast("decimal(18,4)"))
    got = kpis.province_summary(panel).where("metric = 'tourists'").first()
    assert got["avg_temp"] == 12.2 and float(got["total"]) == 0 and got["months"] == 2


def test_domains_and_slice(spark):
    dom = rows(kpis.domains(fixtures.panel(spark)), ["kind", "position"])
    provinces = [r["value"] for r in dom if r["kind"] == "province"]
    assert provinces == sorted(provinces) == ["Alfa", "Beta, La", "Gámma"]
    years = [(r["value"], r["position"], r["is_default"]) for r in dom if r["kind"] == "year"]
    assert years == [("2019", 1, False), ("2020", 2, False), ("2021", 3, True)]
    sl = kpis.panel_slice(fixtures.panel(spark)).collect()
    assert [(r["province_name"], r["year"], r["value"]) for r in sl] == [("Alfa", 2021, None)]


def test_staging_rules_hold_without_ansi_mode(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        staged = staging.stage_climate(fixtures.raw_climate(spark))
        assert staged.count() == 8
        raw = fixtures.raw_climate(spark).withColumn(
            "tm_mes", F.when(F.col("fecha") == "2019-1", "12,5").otherwise(F.col("tm_mes")))
        with pytest.raises(Exception, match="not a number"):
            staging.stage_climate(raw).collect()
        assert sorted(r["avg_temp"] for r in fixtures.panel(spark).where("avg_temp is not null").collect())[0] \
            == Decimal("10")
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_temperature_ties_go_to_the_first_region_and_province(spark):
    summary = spark.createDataFrame(
        [(2019, "Sur", "Aa", "tourists", Decimal("1"), 20.0, 1), (2019, "Norte", "Zz", "tourists", Decimal("1"), 20.0, 1),
         (2019, "Norte", "Bb", "tourists", Decimal("1"), 20.0, 1), (2019, "Norte", "Ñu", "tourists", Decimal("1"), 5.0, 1),
         (2019, "Norte", "Nu", "tourists", Decimal("1"), 5.0, 1), (2019, "Este", "Xx", "tourists", Decimal("1"), None, 1)],
        "year int, ccaa string, province_name string, metric string, total decimal(28,4), avg_temp double, months bigint")
    r = kpis.temperature_extremes(summary).first()
    assert (r["hottest_ccaa"], r["hottest_province"], r["coldest_province"]) == ("Norte", "Bb", "Nu")
