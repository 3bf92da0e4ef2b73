"""Declared schemas of every table the pipeline reads or writes.

Nothing is inferred: raw weather values are read as text, station ids stay text, and
staging fixes names and types by casting.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Keys of a landed monthly weather record that the pipeline reads, in file order of use.
CLIMATE_FIELDS = (
    "indicativo", "fecha", "tm_mes", "tm_max", "tm_min", "p_mes",
    "e", "n_des", "n_cub", "hr", "w_med",
)

CLIMATE_RECORD = T.StructType([T.StructField(f, T.StringType()) for f in CLIMATE_FIELDS])
CLIMATE_ARRAY = T.ArrayType(CLIMATE_RECORD)

# A landed file as a row: its path, landing time, size in UTF-8 bytes and text.
LANDED_FILE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.StringType()),
])

RAW_CLIMATE = T.StructType(
    [T.StructField(f, T.StringType()) for f in CLIMATE_FIELDS]
    + [T.StructField("source_file", T.StringType()),
       T.StructField("extracted_at", T.TimestampNTZType())]
)

MEASURE_DECIMAL = T.DecimalType(18, 4)
IMPUTED_DECIMAL = T.DecimalType(22, 8)
TOTAL_DECIMAL = T.DecimalType(28, 4)
RATIO_DECIMAL = T.DecimalType(21, 2)

# Raw weather key -> (staged column, staged type). The rename of `e` to sunshine_hours is
# kept as a parameter of staging because nothing upstream pins that meaning down.
CLIMATE_MEASURES = (
    ("tm_mes", "avg_temp", MEASURE_DECIMAL),
    ("tm_max", "avg_max_temp", MEASURE_DECIMAL),
    ("tm_min", "avg_min_temp", MEASURE_DECIMAL),
    ("p_mes", "precipitation", MEASURE_DECIMAL),
    ("e", "sunshine_hours", MEASURE_DECIMAL),
    ("n_des", "sunny_days", T.IntegerType()),
    ("n_cub", "cloudy_days", T.IntegerType()),
    ("hr", "humidity", MEASURE_DECIMAL),
    ("w_med", "avg_wind", MEASURE_DECIMAL),
)

TEMPERATURES = ("avg_temp", "avg_max_temp", "avg_min_temp")

STAGED_CLIMATE_COLUMNS = (
    ["station_id", "year", "month"] + [name for _, name, _ in CLIMATE_MEASURES] + ["extracted_at"]
)

SERIES_OBSERVATION = T.StructType([
    T.StructField("Anyo", T.IntegerType()),
    T.StructField("T3_Periodo", T.StringType()),
    T.StructField("Fecha", T.StringType()),
    T.StructField("Valor", T.DoubleType()),
    T.StructField("Secreto", T.BooleanType()),
])

SERIES = T.StructType([
    T.StructField("COD", T.StringType()),
    T.StructField("Nombre", T.StringType()),
    T.StructField("Data", T.ArrayType(SERIES_OBSERVATION)),
])

RAW_TOURISM = T.StructType([
    T.StructField("serie_name", T.StringType()),
    T.StructField("provincia", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("secret", T.BooleanType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

MAPPING = T.StructType([
    T.StructField("province_id", T.LongType()),
    T.StructField("province_name", T.StringType()),
    T.StructField("ccaa", T.StringType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("station_name", T.StringType()),
])

WEATHER_COLUMNS = [
    "province_name", "ccaa", "year", "month",
    "avg_temp", "avg_max_temp", "avg_min_temp",
    "precipitation", "sunshine_hours", "sunny_days", "cloudy_days", "humidity", "avg_wind",
]

PANEL_COLUMNS = WEATHER_COLUMNS + ["tourists", "overnight_stays", "avg_stay_days"]

# Demand metric codes of the raw table and the panel column each becomes.
METRIC_COLUMNS = (("viajeros", "tourists"), ("pernoctaciones", "overnight_stays"))
PANEL_METRICS = ("tourists", "overnight_stays")

PANEL = T.StructType([
    T.StructField("province_name", T.StringType()), T.StructField("ccaa", T.StringType()),
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("avg_temp", IMPUTED_DECIMAL), T.StructField("avg_max_temp", IMPUTED_DECIMAL),
    T.StructField("avg_min_temp", IMPUTED_DECIMAL),
    T.StructField("precipitation", MEASURE_DECIMAL), T.StructField("sunshine_hours", MEASURE_DECIMAL),
    T.StructField("sunny_days", T.IntegerType()), T.StructField("cloudy_days", T.IntegerType()),
    T.StructField("humidity", MEASURE_DECIMAL), T.StructField("avg_wind", MEASURE_DECIMAL),
    T.StructField("tourists", MEASURE_DECIMAL), T.StructField("overnight_stays", MEASURE_DECIMAL),
    T.StructField("avg_stay_days", RATIO_DECIMAL),
])
