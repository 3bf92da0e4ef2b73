import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.operators import loads, quality, staging
from tests import fixtures

A = dt.datetime(2024, 1, 1, 9, 0)
B = dt.datetime(2024, 2, 1, 9, 0)


def r(at, name, prov, month, value, secret=None):
    return (name, prov, "viajeros", 2024, month, None, value, secret, at)


def raw(spark):
    data = [r(A, "X. Viajeros. Total.", "X", "M01", 10.0), r(A, "X. Viajeros. Total.", "X", "M01", 10.0),
            r(A, "X. Viajeros. Total.", "X", "M02", None), r(A, "X. Viajeros. Total.", "X", "M02", None),
            r(A, "Y. Viajeros. Total.", "Y", "M01", 5.0, True),
            r(B, "X. Viajeros. Total.", "X", "M01", 9.0), r(B, "X. Viajeros. Total.", "X", "M03", 7.0)]
    return spark.createDataFrame(data, schemas.RAW_TOURISM)


def test_duplicate_loads_compare_nulls_as_equal(spark):
    got = [(r["extracted_at"], r["serie_name"], r["rows"], r["distinct_rows"], r["duplicate_rows"])
           for r in loads.duplicate_loads(raw(spark)).collect()]
    assert got == [(A, "X. Viajeros. Total.", 4, 2, 2)]


def test_load_history(spark):
    got = {r["extracted_at"]: r for r in loads.load_history(raw(spark)).collect()}
    a = got[A]
    assert (a["rows"], a["distinct_rows"], a["repeated"], a["provinces"], a["series"]) == (5, 3, True, 2, 2)
    assert (a["first_month"], a["last_month"], a["null_values"], a["suppressed"]) == ("2024-01", "2024-02", 2, 1)
    assert (got[B]["rows"], got[B]["repeated"], got[B]["last_month"]) == (2, False, "2024-03")


def test_revision_audit_largest_against_latest(spark):
    staged = staging.stage_tourism(raw(spark))
    got = {r["month"]: r for r in loads.revision_audit(staged).collect()}
    jan = got[1]
    assert (jan["loads"], jan["rows"], jan["max_value"], jan["latest_at"], jan["latest_value"], jan["max_is_latest"]) \
        == (2, 3, Decimal("10.0000"), B, Decimal("9.0000"), False)
    assert got[3]["max_is_latest"] and 2 not in got


def test_every_check_catches_a_planted_fault(spark):
    climate = staging.stage_climate(fixtures.raw_climate(spark))
    tourism = staging.stage_tourism(fixtures.raw_tourism(spark))
    panel = fixtures.panel(spark)
    clean = {r["model"] + "." + r["column"] + "." + r["check"]: r for r in quality.run_checks(
        {"stage_climate": climate, "stage_tourism": tourism, "build_panel": panel}).collect()}
    assert len(clean) == 14 and all(r["passed"] for r in clean.values())
    for check in quality.DECLARED_CHECKS:
        tables = {"stage_climate": climate, "stage_tourism": tourism, "build_panel": panel}
        df = tables[check.model]
        bad_value = None if check.check == "not_null" else (
            F.lit("otro") if check.column == "metric" else F.lit(13))
        planted = df.limit(1).withColumn(check.column, bad_value if bad_value is not None
                                         else F.lit(None).cast(df.schema[check.column].dataType))
        tables[check.model] = df.unionByName(planted.select(df.columns))
        got = {r["model"] + "." + r["column"] + "." + r["check"]: r for r in quality.run_checks(tables).collect()}
        key = f"{check.model}.{check.column}.{check.check}"
        assert got[key]["failures"] == 1 and not got[key]["passed"], key
