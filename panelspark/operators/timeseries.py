"""Monthly series: regular calendars, gap filling and monthly profiles.

A series is identified by ``keys`` and ordered by ``date`` (month starts). Every window
is partitioned by the series keys, so one task holds one series at a time: a series
is at most one row per month of the covered period, whatever the data volume.
Gap filling uses two running frames (forward, and forward over the reversed order)
instead of a frame reaching to the end of the series, which Spark recomputes per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.functions import month_label

SERIES_KEYS = ("province_name", "metric")
MIN_HISTORY = 24


def fill_calendar(observed: DataFrame, keys, date: str = "date") -> DataFrame:
    """Every month between each series' own first and last row, left-joined with its rows.

    ``observed`` holds at most one row per series and month. Adds ``present``.
    """
    keys = list(keys)
    spans = (observed.groupBy(*keys).agg(F.min(date).alias("_lo"), F.max(date).alias("_hi"))
             .select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 month"))).alias(date)))
    rows = observed.withColumn("present", F.lit(True))
    return (spans.join(rows, [*keys, date], "left")
            .withColumn("present", F.coalesce(F.col("present"), F.lit(False))))


def regularize(panel: DataFrame, metrics=schemas.PANEL_METRICS, keys=("province_name",)) -> DataFrame:
    """Regular monthly series per province and metric from a dated panel.

    The span runs from the province's first to last panel month whatever the metric
    values; ``value`` is NULL for an absent month or a NULL metric. Two panel rows for
    one province and month fail the query.
    """
    keys = list(keys)
    per_month = panel.groupBy(*keys, "date").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.max(m).alias(m) for m in metrics])
    checked = per_month.where(F.when(F.col("_rows") > 1, F.raise_error(F.concat(
        F.lit("repeated month in series: "), F.concat_ws("/", *[F.col(k).cast("string") for k in keys]),
        F.lit(" "), F.col("date").cast("string")))).otherwise(F.lit(True)))
    regular = fill_calendar(checked, keys)
    stacked = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                  for m in metrics]))
    return (regular.select(*keys, "date", "present", stacked.alias("s"))
            .select(*keys, F.col("s.metric").alias("metric"), "date", F.col("s.value").alias("value"),
                    "present"))


def missing_months(regular: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Series length and months without a value before gap filling."""
    return (regular.groupBy(*keys).agg(F.count(F.lit(1)).alias("months"),
                                       F.count_if(F.col("value").isNull()).alias("missing")))


def fill_gaps(regular: DataFrame, keys=SERIES_KEYS, min_history: int = MIN_HISTORY) -> DataFrame:
    """Interior gaps linearly by month position, edges with the nearest known value.

    Adds ``filled`` (the value was NULL), ``months`` (series length) and ``decomposable``
    (at least ``min_history`` months and some known value).
    """
    keys = list(keys)
    forward = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    backward = Window.partitionBy(*keys).orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    pos = F.year("date") * 12 + F.month("date")
    point = F.when(F.col("value").isNotNull(), F.struct(pos.alias("p"), F.col("value").alias("v")))
    df = (regular.withColumn("_pos", pos)
          .withColumn("_prev", F.last(point, ignorenulls=True).over(forward))
          .withColumn("_next", F.last(point, ignorenulls=True).over(backward)))
    prev_v, next_v = F.col("_prev.v"), F.col("_next.v")
    interp = prev_v + (next_v - prev_v) * (F.col("_pos") - F.col("_prev.p")) / (F.col("_next.p") - F.col("_prev.p"))
    value = F.coalesce(F.col("value"),
                       F.when(F.col("_prev").isNotNull() & F.col("_next").isNotNull(), interp),
                       prev_v, next_v)
    months = F.count(F.lit(1)).over(whole)
    known = F.max(F.col("value").isNotNull().cast("int")).over(whole) == 1
    return df.select(*keys, "date", value.alias("value"), F.col("value").isNull().alias("filled"),
                     months.cast("int").alias("months"),
                     ((months >= min_history) & known).alias("decomposable"))


def monthly_profile(filled: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Mean filled value per calendar month of each decomposable series (nothing trimmed)."""
    return (filled.where(F.col("decomposable"))
            .groupBy(*keys, F.month("date").cast("int").alias("month"))
            .agg(F.avg("value").alias("mean_value")))


def busiest_quietest(profile: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Highest and lowest calendar month of each profile; ties go to the earliest month."""
    out = profile.groupBy(*keys).agg(
        F.min(F.struct((-F.col("mean_value")).alias("k"), F.col("month").alias("m"))).alias("_hi"),
        F.min(F.struct(F.col("mean_value").alias("k"), F.col("month").alias("m"))).alias("_lo"))
    return out.select(*keys,
                      F.col("_hi.m").alias("busiest_month"), (-F.col("_hi.k")).alias("busiest_value"),
                      month_label(F.col("_hi.m")).alias("busiest_label"),
                      F.col("_lo.m").alias("quietest_month"), F.col("_lo.k").alias("quietest_value"),
                      month_label(F.col("_lo.m")).alias("quietest_label"))


def recovery_after_shock(filled: DataFrame, base_year: int = 2019, shock_years: tuple[int, ...] = (2020, 2021),
                         most_filled: int = 3) -> DataFrame:
    """How deep yearly demand fell in the shock years, when it was back, and where it stands.

    Series are compared by running totals of twelve months, up to their last month that is not
    filled in. Only series that cover the base year and the month after it count, with at most
    ``most_filled`` filled months in that year and a total above zero. Totals closer than a
    billionth of the base year's are equal.
    """
    keys = ["province_name", "metric"]
    series = Window.partitionBy(*keys)
    year = Window.partitionBy(*keys).orderBy("date").rowsBetween(-11, 0)
    in_base, in_shock = F.year("date") == base_year, F.year("date").isin(*shock_years)
    known = (filled.withColumn("_known", F.max(F.when(~F.col("filled"), F.col("date"))).over(series))
             .where(F.col("date") <= F.col("_known"))
             .withColumn("_total", F.when(F.count("value").over(year) == 12, F.sum("value").over(year)))
             .withColumn("base_total", F.max(F.when(in_base & (F.month("date") == 12), F.col("_total"))).over(series))
             .withColumn("_filled", F.count_if(in_base & F.col("filled")).over(series))
             .withColumn("_last", F.max("date").over(series)))
    counted = known.where((F.col("base_total") > 0) & (F.col("_filled") <= most_filled)
                          & (F.col("_last") > F.make_date(F.lit(base_year), F.lit(12), F.lit(1))))
    equal = 1e-9 * F.col("base_total")
    lowest = F.min(F.when(in_shock, F.col("_total"))).over(series)
    low = F.min(F.when(in_shock & (F.col("_total") < F.col("_lowest") + equal), F.struct("date", "_total"))).over(series)
    back = F.when((F.col("date") > F.col("_low.date")) & (F.col("_total") > F.col("base_total") - equal), F.col("date"))
    found = (counted.withColumn("_lowest", lowest).withColumn("_low", low).groupBy(*keys, "base_total", "_low")
             .agg(F.min(back).alias("_back"), F.max(F.struct("date", "_total")).alias("_now")))
    fell = F.col("_low._total") <= F.col("base_total") - equal

    def change(total: str):
        return 100 * (F.col(total) - F.col("base_total")) / F.col("base_total")

    return found.select(
        *keys, "base_total", F.col("_low.date").alias("low_date"), change("_low._total").alias("low_pct"),
        F.when(~fell, "no_fall").when(F.col("_back").isNotNull(), "recovered").otherwise("below").alias("outcome"),
        F.when(fell, F.col("_back")).alias("recovered_date"), change("_now._total").alias("latest_pct"))
