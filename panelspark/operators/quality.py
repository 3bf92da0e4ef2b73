"""Declared data checks: NULL checks and accepted-value checks per table and column.

All checks of one table run in a single aggregate; every check is reported, passing or
not, with its number of violating rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    check: str                      # 'not_null' or 'accepted_values'
    values: tuple = ()


MONTHS = tuple(range(1, 13))

# The declared checks of the staged tables and the panel.
DECLARED_CHECKS = (
    Check("stage_climate", "station_id", "not_null"),
    Check("stage_climate", "year", "not_null"),
    Check("stage_climate", "month", "not_null"),
    Check("stage_climate", "month", "accepted_values", MONTHS),
    Check("stage_tourism", "province_name", "not_null"),
    Check("stage_tourism", "metric", "not_null"),
    Check("stage_tourism", "metric", "accepted_values", ("viajeros", "pernoctaciones")),
    Check("stage_tourism", "year", "not_null"),
    Check("stage_tourism", "month", "not_null"),
    Check("stage_tourism", "value", "not_null"),
    Check("build_panel", "province_name", "not_null"),
    Check("build_panel", "year", "not_null"),
    Check("build_panel", "month", "not_null"),
    Check("build_panel", "month", "accepted_values", MONTHS),
)


def _violations(check: Check):
    c = F.col(check.column)
    if check.check == "not_null":
        return F.count_if(c.isNull())
    if check.check == "accepted_values":
        return F.count_if(c.isNotNull() & ~c.isin(*check.values))
    raise ValueError(f"unknown check {check.check}")


def run_checks(tables: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """``(model, column, check, failures, passed)`` for every check of every table."""
    results = None
    for model, df in tables.items():
        mine = [c for c in checks if c.model == model]
        if not mine:
            continue
        counts = df.agg(*[_violations(c).alias(f"_c{i}") for i, c in enumerate(mine)])
        rows = F.explode(F.array(*[
            F.struct(F.lit(c.model).alias("model"), F.lit(c.column).alias("column"),
                     F.lit(c.check).alias("check"), F.col(f"_c{i}").cast("bigint").alias("failures"))
            for i, c in enumerate(mine)]))
        part = counts.select(rows.alias("r")).select("r.*")
        results = part if results is None else results.unionByName(part)
    return results.withColumn("passed", F.col("failures") == 0)
