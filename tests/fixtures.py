"""Small invented inputs shared by the tests: a four-province mapping, raw weather and
raw demand rows that exercise the dirty cases one by one."""

import datetime as dt

from panelspark import schemas

LOAD_1 = dt.datetime(2024, 1, 10, 8, 0, 0)
LOAD_2 = dt.datetime(2024, 2, 10, 8, 0, 0)


def mapping(spark):
    return spark.createDataFrame(
        [(1, "Alfa", "Norte", "0076", "Alfa Centro"), (2, "Beta, La", "Norte", "B001", "Beta Puerto"),
         (3, "Gámma", "Sur", "3000A", "Gámma Alto"), (4, "Delta", "Sur", "9999", "Delta Llano")],
        schemas.MAPPING)


def raw_climate(spark):
    recs = [("0076", "2018-1", "100.0", "Ip"), ("0076", "2019-1", "10.0", None), ("0076", "2019-13", None, "Ip"),
            ("0076", "2020-1", None, None), ("0076", "2021-1", "14.0", None), ("B001", "2019-1", None, None),
            ("B001", "2019-2", "20.0", None), ("3000A", "2019-1", "16.0", None), ("3000A", "2019-02", "18.0", None),
            ("ZZZZ", "2019-1", "5.0", None)]
    rows = []
    for station, period, temp, wind in recs:
        values = {f: None for f in schemas.CLIMATE_FIELDS}
        values.update(indicativo=station, fecha=period, tm_mes=temp, w_med=wind)
        rows.append(tuple(values[f] for f in schemas.CLIMATE_FIELDS) + ("f.json", LOAD_1))
    return spark.createDataFrame(rows, schemas.RAW_CLIMATE)


def raw_tourism(spark):
    def row(prov, metric, year, month, value, secret, at=LOAD_1):
        return (f"{prov}. x.", prov, metric, year, month, None, value, secret, at)
    data = [row("Alfa", "viajeros", 2018, "M12", 5.0, None),
            row("Alfa", "viajeros", 2019, "M01", 200.0, None),
            row("Alfa", "viajeros", 2019, "M01", 190.0, None, LOAD_2),
            row("Alfa", "pernoctaciones", 2019, "M01", 201.0, None),
            row("Alfa", "viajeros", 2020, "M01", 0.0, None),
            row("Alfa", "pernoctaciones", 2020, "M01", 10.0, None),
            row("Alfa", "viajeros", 2021, "M01", 50.0, False),
            row("Alfa", "pernoctaciones", 2021, "M01", 70.0, True),
            row("Beta, La", "viajeros", 2019, "M02", None, None),
            row("Gámma", "viajeros", 2019, "M01", 100.0, None),
            row("Delta", "viajeros", 2019, "M01", 999.0, None)]
    return spark.createDataFrame(data, schemas.RAW_TOURISM)


def panel(spark):
    from panelspark.operators import panel as P
    from panelspark.operators import staging
    weather = P.impute_temperatures(P.mapped_weather(staging.stage_climate(raw_climate(spark)), mapping(spark)))
    demand = P.pivot_tourism(staging.stage_tourism(raw_tourism(spark)))
    return P.build_panel(weather, demand)
