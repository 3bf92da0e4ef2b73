import datetime as dt

import numpy as np
import pandas as pd
import pytest

from panelspark.operators import timeseries


def dated_panel(spark, values, start=(2019, 1), skip=()):
    rows = []
    y, m = start
    for i, v in enumerate(values):
        if i not in skip:
            rows.append(("P", "R", y, m, dt.date(y, m, 1), v, None))
        m += 1
        if m > 12:
            y, m = y + 1, 1
    return spark.createDataFrame(rows, "province_name string, ccaa string, year int, month int, date date, "
                                       "tourists double, overnight_stays double")


def test_gap_example(spark):
    panel = dated_panel(spark, [None, 10.0, 99.0, None, 40.0, None], skip={2})
    regular = timeseries.regularize(panel).where("metric = 'tourists'")
    assert regular.count() == 6
    assert timeseries.missing_months(regular).first()["missing"] == 4
    filled = timeseries.fill_gaps(regular).orderBy("date").collect()
    assert [r["value"] for r in filled] == [10, 10, 20, 30, 40, 40]
    assert [r["filled"] for r in filled] == [True, False, True, True, False, True]
    assert not filled[0]["decomposable"] and filled[0]["months"] == 6


def test_repeated_month_fails(spark):
    panel = dated_panel(spark, [1.0, 2.0]).unionByName(dated_panel(spark, [3.0]))
    with pytest.raises(Exception, match="repeated month"):
        timeseries.regularize(panel).collect()


def test_history_threshold_and_all_null(spark):
    short = timeseries.fill_gaps(timeseries.regularize(dated_panel(spark, [1.0] * 23)))
    assert not short.where("metric = 'tourists'").first()["decomposable"]
    long = timeseries.fill_gaps(timeseries.regularize(dated_panel(spark, [1.0] + [None] * 22 + [2.0])))
    assert long.where("metric = 'tourists'").first()["decomposable"]
    # overnight_stays is NULL everywhere: it spans the months but is never decomposable
    stays = long.where("metric = 'overnight_stays'").collect()
    assert len(stays) == 24 and all(r["value"] is None and not r["decomposable"] for r in stays)


def test_matches_pandas_interpolation(spark):
    rng = np.random.default_rng(3)
    for trial in range(3):
        n = int(rng.integers(5, 40))
        vals = rng.normal(100, 10, n).round(1)
        mask = rng.random(n) < 0.4
        values = [None if m else float(v) for v, m in zip(vals, mask)]
        absent = {i for i in range(1, n - 1) if rng.random() < 0.15}
        panel = dated_panel(spark, values, skip=absent)
        got = [r["value"] for r in timeseries.fill_gaps(timeseries.regularize(panel))
               .where("metric = 'tourists'").orderBy("date").collect()]
        s = pd.Series([None if i in absent else v for i, v in enumerate(values)], dtype=float)
        expected = s.interpolate(method="linear").ffill().bfill()
        if s.isna().all():
            assert all(v is None for v in got)
        else:
            assert got == pytest.approx(list(expected))


def test_profile_and_busiest(spark):
    values = [float(m % 12 + 1) for m in range(24)]
    values[5] = values[17] = 12.0  # June ties December at the top; the earlier month wins
    filled = timeseries.fill_gaps(timeseries.regularize(dated_panel(spark, values)))
    prof = timeseries.monthly_profile(filled).where("metric = 'tourists'")
    assert prof.count() == 12
    b = timeseries.busiest_quietest(prof).where("metric = 'tourists'").first()
    assert (b["busiest_month"], b["busiest_label"], b["quietest_month"], b["quietest_label"]) == (6, "Jun", 1, "Jan")
    assert b["busiest_value"] == 12.0 and b["quietest_value"] == 1.0
