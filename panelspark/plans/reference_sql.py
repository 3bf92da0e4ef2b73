"""Reference SQL of the jobs, for checking them with another engine (DuckDB dialect).

Each job's statement lives in ``sql/<job>.sql`` and reads the shared layers below (landed
files, staged tables, panel, series) as common table expressions over the input tables
``province_map``, ``climate_files``, ``tourism_series`` and ``tourism_loads``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Shared layers, each reading only the ones before it.
LAYERS = ("landed_files", "raw_climate", "staged_climate", "mapped_weather", "weather", "staged_tourism",
          "demand", "panel", "summary", "correlation", "regular", "filled", "classified")

# Jobs whose result the SQL states exactly (no run-time columns such as extraction times).
JOBS = (
    "rejected_climate_files", "pending_downloads", "climate_coverage", "classify_series",
    "duplicate_loads", "load_history", "revision_audit", "stage_tourism", "impute_temperatures",
    "pivot_tourism", "build_panel", "quality_checks", "export_panel_snapshot", "load_panel_snapshot",
    "imputation_audit", "tourism_without_weather", "panel_domains", "panel_slice", "yearly_kpis",
    "province_year_summary", "region_hierarchy_rollup", "temperature_extremes",
    "demand_temperature_correlation", "correlation_summary", "top_bottom_correlations",
    "correlation_both_metrics", "regularize_series", "missing_months", "gap_filled_series",
    "monthly_profile", "busiest_quietest_month", "tourism_upsert", "climate_upsert", "load_counts",
    "weather_effect_beyond_season", "download_impact", "load_configured_panel",
    "revisions_by_age", "recovery_after_shock", "demand_by_residence",
)


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def statement(job: str) -> str:
    """The standalone statement of ``job``: every layer as a CTE, then the job's query."""
    layers = ",\n".join(f"{name} AS (\n{_read(name)}\n)" for name in LAYERS)
    return f"WITH {layers}\nSELECT * FROM (\n{_read(job)}\n)"


def all_statements() -> dict[str, str]:
    return {job: statement(job) for job in JOBS}
