import pytest
from pyspark.sql import functions as F

from panelspark.sources import series
from tests.fixtures import mapping

NAMES = [
    ("c1", "Alfa. Viajeros. Total.", "Alfa", "viajeros", "kept"),
    ("c2", "Beta, La. Viajero. Total categorías. Total.", "Beta, La", "viajeros", "kept"),
    ("c3", "Alfa. Pernoctaciones. Total.", "Alfa", "pernoctaciones", "kept"),
    ("c4", "Gámma. Pernoctaciones. Total categorías. Total.", "Gámma", "pernoctaciones", "kept"),
    ("c5", "Alfa. Pernoctaciones. Total. Viajeros. Total.", "Alfa", "viajeros", "kept"),
    ("c6", "Alfa. Viajeros. Residentes.", "Alfa", None, "no_metric"),
    ("c7", "Gamma. Viajeros. Total.", None, None, "no_province"),
    ("c8", "Alfalfa. Viajeros. Total.", None, None, "no_province"),
    ("c9", "Alfa", None, None, "no_province"),
    ("c10", None, None, None, "no_province"),
]


def downloaded(spark):
    obs = [(2019, "M01", "2019-01-01T00:00:00.000+01:00", 5.0, None), (2019, "M02", None, None, False)]
    data = [(c, n, obs if c in ("c1", "c5") else ([] if c == "c3" else None)) for c, n, *_ in NAMES]
    return spark.createDataFrame(data, series.schemas.SERIES)


def test_classification(spark):
    got = {r["COD"]: (r["province_name"], r["metric"], r["outcome"], r["observations"])
           for r in series.classify_series(downloaded(spark), mapping(spark)).collect()}
    for code, _, province, metric, outcome in NAMES:
        assert got[code][:3] == (province, metric, outcome), code
    assert got["c1"][3] == 2 and got["c3"][3] == 0 and got["c2"][3] == 0


def test_flatten_only_kept_series_with_data(spark):
    classified = series.classify_series(downloaded(spark), mapping(spark))
    rows = series.flatten_series(classified, F.lit("2025-01-01 00:00:00")).collect()
    assert len(rows) == 4
    assert {r["serie_name"] for r in rows} == {"Alfa. Viajeros. Total.", "Alfa. Pernoctaciones. Total. Viajeros. Total."}
    assert all(r["metric"] == "viajeros" and r["provincia"] == "Alfa" for r in rows)
    assert sorted((r["month"], r["value"], r["secret"]) for r in rows)[0] == ("M01", 5.0, None)


def test_dotted_province_name_is_rejected(spark):
    bad = spark.createDataFrame([(1, "Al.fa", "N", "0001", None)], mapping(spark).schema)
    with pytest.raises(Exception, match="contains a dot"):
        series.classify_series(downloaded(spark), bad).collect()
