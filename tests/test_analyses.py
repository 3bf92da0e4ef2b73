"""Nationwide weather effect, rankings of past days and segments, against plain versions."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.operators import nationwide, segments
from panelspark.plans import analysis, common, series

from .conftest import rows

MEASURES = nationwide.WEATHER_MEASURES


def dummy_regression(data, metric):
    """Least squares with one dummy column per constant; errors clustered by province."""
    used = [r for r in data if r[metric] and r[metric] > 0 and r["year"] not in (2020, 2021)
            and all(r[m] is not None for m in MEASURES)]
    x = np.array([[float(r[m]) for m in MEASURES] for r in used])
    y = np.log([float(r[metric]) for r in used])
    groups = [[(r["province_name"], r["month"]) for r in used], [(r["year"], r["month"]) for r in used]]
    dummies = np.array([[float(keys[i] == v) for keys in groups for v in dict.fromkeys(keys)]
                        for i in range(len(used))])
    both = np.column_stack([x, y])
    left = both - dummies @ np.linalg.lstsq(dummies, both, rcond=None)[0]
    x, y = left[:, :-1], left[:, -1]
    a = np.linalg.inv(x.T @ x)
    effect = a @ x.T @ y
    u = y - x @ effect
    names = np.array([r["province_name"] for r in used])
    pulls = [x[names == p].T @ u[names == p] for p in set(names)]
    error = np.sqrt(np.diag(a @ sum(np.outer(p, p) for p in pulls) @ a))
    return 100 * effect, 100 * error, len(used), len(set(names))


def made_up_panel(spark, provinces=7, years=(2019, 2020, 2022, 2023, 2024)):
    rng = np.random.default_rng(5)
    data = []
    for p in range(provinces):
        for year in years:
            for month in (1, 2, 7):
                x = rng.normal(10, 3, 5).round(3)
                demand = float(np.exp(5 + p + month / 6 + 0.02 * x[0] - 0.01 * x[3] + rng.normal(0, 0.05)))
                row = (f"P{p}", year, month, *map(float, x), demand, demand * 2 if (p + year) % 5 else None)
                data += [row] * (2 if p == 3 and month == 7 else 1)  # a province with two stations
    columns = ", ".join(f"{m} double" for m in (*MEASURES, "tourists", "overnight_stays"))
    return spark.createDataFrame(data, f"province_name string, year int, month int, {columns}")


def test_nationwide_effect_equals_a_regression_with_dummies(spark):
    panel = made_up_panel(spark)
    data = [r.asDict() for r in panel.collect()]
    found = {(r["metric"], r["measure"]): r for r in nationwide.nationwide_effect(panel).collect()}
    assert len(found) == 10
    for metric in ("tourists", "overnight_stays"):
        effect, error, n, provinces = dummy_regression(data, metric)
        for i, measure in enumerate(MEASURES):
            row = found[metric, measure]
            assert (row["rows"], row["provinces"]) == (n, provinces)
            assert row["effect_pct"] == pytest.approx(effect[i], rel=1e-7, abs=1e-9)
            assert row["std_error"] == pytest.approx(error[i], rel=1e-7, abs=1e-9)


def test_nationwide_effect_needs_measures_that_can_be_told_apart(spark):
    same = made_up_panel(spark).withColumn("humidity", 2 * F.col("avg_temp"))
    fixed = made_up_panel(spark).withColumn("humidity", F.col("month") + F.lit(0.1))
    nothing = made_up_panel(spark).limit(0)
    for panel in (same, fixed, nothing):
        found = nationwide.nationwide_effect(panel).collect()
        assert len(found) == 10 and all(r["effect_pct"] is None and r["std_error"] is None for r in found)


def test_ranking_of_a_past_day_equals_one_made_from_what_had_arrived(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    days = [dt.date(2025, 10, 1), dt.date(2026, 4, 1), dt.date(2100, 1, 1), dt.date(1990, 1, 1)]
    found = rows(analysis.ranking_as_of(spark, folder, days), order=["as_of", "rank"])
    assert {r["as_of"] for r in found} >= {dt.date(2100, 1, 1)}
    for day in days:
        past = str(tmp_path / str(day))
        common.mapping(spark, folder).write.parquet(f"{past}/province_map.parquet")
        common.climate_files(spark, folder).where(F.col("modified") < F.lit(f"{day} 00:00:00+00:00").cast("timestamp")
                                                  ).write.parquet(f"{past}/climate_files.parquet")
        common.tourism_loads(spark, folder).where(F.col("extracted_at") < F.lit(str(day)).cast("timestamp_ntz")
                                                  ).write.parquet(f"{past}/tourism_loads.parquet")
        expected = rows(analysis.demand_temperature_correlation(spark, past), order=["rank"])
        mine = [{k: v for k, v in r.items() if k != "as_of"} for r in found if r["as_of"] == day]
        assert [r["province"] for r in mine] == [r["province"] for r in expected]
        for a, b in zip(mine, expected):
            assert a == pytest.approx(b)


def profile(spark, shapes):
    return spark.createDataFrame([(name, m + 1, float(v)) for name, shape in shapes.items()
                                  for m, v in enumerate(shape)], "province_name string, month int, mean_value double")


def test_segments_by_shape_whatever_the_size(spark):
    summer, winter, flat = [1] * 5 + [9] * 4 + [1] * 3, [9] * 2 + [1] * 9 + [9], [1] * 12
    shapes = {"a": summer, "b": [70 * v for v in summer], "c": [v / 3 for v in summer], "d": winter,
              "e": [5 * v for v in winter], "f": flat, "none": [0] * 12}
    found = {r["province_name"]: r for r in segments.province_segments(profile(spark, shapes), k=5).collect()}
    assert {p: r["segment"] for p, r in found.items()} == {"a": 1, "b": 1, "c": 1, "d": 2, "e": 2, "f": 3}
    assert found["a"]["provinces"] == 3 and all(r["distance"] < 1e-9 for r in found.values())
    assert segments.province_segments(profile(spark, {"none": [0] * 12})).count() == 0


def test_segments_are_near_the_best_grouping(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    found = series.province_segments(spark, folder).collect()
    shapes = {r["province_name"]: np.array(r["shape"]) for r in segments.year_shapes(
        series.monthly_profile(spark, folder).where("metric = 'tourists'")).collect()}
    assert set(shapes) == {r["province_name"] for r in found}
    centres = {s: np.mean([shapes[r["province_name"]] for r in found if r["segment"] == s], axis=0) for s in range(1, 6)}
    for r in found:
        away = {s: np.linalg.norm(shapes[r["province_name"]] - c) for s, c in centres.items()}
        assert r["distance"] == pytest.approx(away[r["segment"]]) and r["distance"] <= min(away.values()) + 1e-6
    points, rng, best = np.array(list(shapes.values())), np.random.default_rng(1), np.inf
    for _ in range(200):
        middle = points[rng.choice(len(points), 5, replace=False)]
        for _ in range(30):
            near = ((points[:, None] - middle) ** 2).sum(2).argmin(1)
            middle = np.array([points[near == i].mean(0) if (near == i).any() else middle[i] for i in range(5)])
        best = min(best, ((points[:, None] - middle) ** 2).sum(2).min(1).sum())
    assert sum(r["distance"] ** 2 for r in found) <= 1.1 * best
