import json
import os

from pyspark.sql import functions as F

from panelspark.sources import landed, series, sinks
from panelspark.sources.mapping import read_mapping_csv
from tests.test_landed import GOOD, TRUNCATED


def test_mapping_csv_keeps_station_ids_as_text(spark, tmp_path):
    path = tmp_path / "mapping.csv"
    path.write_text('province_id,province_name,ccaa,station_id,station_name\n'
                    '1,Alfa,Norte,0076,"Alfa, Centro"\n2,"Beta, La",Norte,3195,\n', encoding="utf-8")
    rows = sorted(tuple(r) for r in read_mapping_csv(spark, str(path)).collect())
    assert rows == [(1, "Alfa", "Norte", "0076", "Alfa, Centro"), (2, "Beta, La", "Norte", "3195", None)]


def test_landed_folder_reads_each_file_whole(spark, tmp_path):
    folder = tmp_path / "climate"
    folder.mkdir()
    (folder / "climate_0076_2019.json").write_text(GOOD, encoding="utf-8")
    (folder / "climate_B001_2019.json").write_text(TRUNCATED, encoding="utf-8")
    (folder / "climate_9999_2019.json").write_text("", encoding="utf-8")
    (folder / "notes.txt").write_text("not a landed file", encoding="utf-8")
    files = landed.read_landed_dir(spark, str(folder))
    got = {os.path.basename(r["path"]): r["length"] for r in files.collect()}
    assert got == {"climate_0076_2019.json": len(GOOD.encode()), "climate_B001_2019.json": len(TRUNCATED)}
    assert landed.climate_records(files, F.lit("2025-01-01 00:00:00")).count() == 2
    assert [os.path.basename(r["path"]) for r in landed.rejected_files(files).collect()] == ["climate_B001_2019.json"]


def test_series_download_is_read_with_the_declared_schema(spark, tmp_path):
    path = tmp_path / "series.json"
    payload = [{"COD": "A1", "Nombre": "Alfa. Viajeros. Total.", "Extra": 1,
                "Data": [{"Anyo": 2024, "T3_Periodo": "M01", "Fecha": "2024-01-01T00:00:00.000+01:00",
                          "Valor": 12.0, "Secreto": False}, {"Anyo": 2024, "T3_Periodo": "M02"}]},
               {"COD": "A2", "Nombre": None, "Data": None}]
    path.write_text(json.dumps(payload, ensure_ascii=False, indent=2), encoding="utf-8")
    df = series.read_series_json(spark, str(path))
    assert df.schema == series.schemas.SERIES
    rows = {r["COD"]: r for r in df.collect()}
    assert len(rows["A1"]["Data"]) == 2 and rows["A1"]["Data"][1]["Valor"] is None and rows["A2"]["Data"] is None


def test_union_batches_aligns_by_name(spark):
    a = spark.createDataFrame([("x", 1)], "k string, v int")
    b = spark.createDataFrame([(2, "y", "extra"), (2, "y", "extra")], "v int, k string, e string")
    got = sorted(tuple(r) for r in sinks.union_batches(a, b).collect())
    assert got == [("x", 1, None), ("y", 2, "extra"), ("y", 2, "extra")]
