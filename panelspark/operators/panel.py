"""The province-by-month panel: mapped and imputed weather joined with pivoted demand.

Plan shape: weather joins the mapping on the station id (Spark broadcasts the mapping
when its size allows), a window over each province's calendar month gives the three
imputation means in the same pass, demand is pivoted with one conditional-MAX
aggregate (one shuffle, partial aggregation before it), and a left join on (province,
year, month) brings them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.functions import safe_ratio
from panelspark.sources.series import validated_names


def mapped_weather(staged: DataFrame, mapping: DataFrame) -> DataFrame:
    """Staged weather with province and region: inner join on the station id as text.

    Unmapped stations drop out; a station mapped twice yields one row per mapping.
    Province names with a dot fail the query.
    """
    name = F.col("province_name")
    checked = F.when(name.contains("."), F.raise_error(
        F.concat(F.lit("province name contains a dot: "), name))).otherwise(name)
    dim = mapping.select(F.col("station_id").cast("string").alias("station_id"),
                         checked.alias("province_name"), "ccaa")
    return staged.join(dim, "station_id", "inner")


def impute_temperatures(weather: DataFrame, columns=schemas.TEMPERATURES,
                        keep_original: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """Fills NULL temperatures with the province's mean for that calendar month.

    The mean covers every staged year, later ones included, so impute before any year
    filter. A calendar month without any value stays NULL; no rows are created.
    With ``keep_original`` the unfilled values stay as ``<column>_staged``. ``by`` names columns
    that tell several states of the weather apart; each is filled from its own rows.

    The means come from a window, so weather is read once. A window's rows are one province's
    Januaries, say: as many as it has stations and years, however large the table is.
    """
    alike = Window.partitionBy(*by, "province_name", "month")
    filled = [F.coalesce(F.col(c), F.avg(c).over(alike)).cast(schemas.IMPUTED_DECIMAL).alias(c)
              for c in columns]
    extra = [F.col(c).alias(f"{c}_staged") for c in columns] if keep_original else []
    others = [c for c in schemas.WEATHER_COLUMNS if c not in columns]
    out = weather.select(*by, *others, *filled, *extra)
    return out.select(*by, *schemas.WEATHER_COLUMNS, *[f"{c}_staged" for c in columns if keep_original])


def pivot_tourism(staged: DataFrame, metrics=schemas.METRIC_COLUMNS, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per (province, year, month), and ``by``: the largest value of each metric.

    The largest revision wins, not the latest load; repeated rows change nothing.
    """
    return (staged.groupBy(*by, "province_name", "year", "month")
            .agg(*[F.max(F.when(F.col("metric") == code, F.col("value"))).alias(column)
                   for code, column in metrics]))


def build_panel(weather: DataFrame, demand: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Imputed weather left-joined with pivoted demand, plus ``avg_stay_days``.

    Weather drives the panel: a demand month without a weather row is lost. With ``by``, rows
    meet only those of the same state of the data.
    """
    joined = weather.join(demand, [*by, "province_name", "year", "month"], "left")
    return joined.select(
        *by, *schemas.WEATHER_COLUMNS, "tourists", "overnight_stays",
        safe_ratio(F.col("overnight_stays"), F.col("tourists")).alias("avg_stay_days"))


def with_month_start(panel: DataFrame) -> DataFrame:
    """Adds ``date`` (first day of the row's month) unless the panel already has one."""
    if "date" in panel.columns:
        return panel
    return panel.withColumn("date", F.make_date(F.col("year"), F.col("month"), F.lit(1)))


def tourism_without_weather(demand: DataFrame, weather: DataFrame, mapping: DataFrame) -> DataFrame:
    """Demand months the panel loses for lack of a weather row, with the reason."""
    keys = weather.select("province_name", "year", "month").distinct()
    lost = demand.join(keys, ["province_name", "year", "month"], "left_anti")
    names = validated_names(mapping).withColumn("_mapped", F.lit(True))
    return (lost.join(names, "province_name", "left")
            .select("province_name", "year", "month", "tourists", "overnight_stays",
                    F.when(F.col("_mapped").isNull(), F.lit("province_unmapped"))
                    .otherwise(F.lit("no_weather_month")).alias("reason")))


def imputation_audit(imputed: DataFrame, columns=schemas.TEMPERATURES) -> DataFrame:
    """Per province and temperature: rows, missing, imputed and still missing.

    ``imputed`` must come from :func:`impute_temperatures` with ``keep_original=True``.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        before, after = F.col(f"{c}_staged"), F.col(c)
        aggs += [F.count_if(before.isNull()).alias(f"{c}__missing"),
                 F.count_if(before.isNull() & after.isNotNull()).alias(f"{c}__imputed"),
                 F.count_if(after.isNull()).alias(f"{c}__still")]
    per_province = imputed.groupBy("province_name").agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(f"{c}__missing").alias("missing"),
                 F.col(f"{c}__imputed").alias("imputed"), F.col(f"{c}__still").alias("still_missing"))
        for c in columns]))
    return (per_province.select("province_name", "rows", stacked.alias("m"))
            .select("province_name", "m.measure", "rows", "m.missing", "m.imputed", "m.still_missing"))
