import datetime as dt

import pytest

from panelspark.sources import landed

T0 = dt.datetime(2025, 2, 1, 12, 0, 0)


def files_df(spark, items):
    data = [(p, T0, len(c.encode("utf-8")), c) for p, c in items]
    return spark.createDataFrame(data, "path string, modified timestamp, length bigint, content string")


GOOD = '[\n {"indicativo": "0076", "fecha": "2019-1", "tm_mes": "10.0", "ta_max": "31.6(24)"},\n {"indicativo": "0076", "fecha": "2019-02", "hr": "70"}\n]'
# Deliberately broken downloads, made up for the test.
TRUNCATED = '[\n {"indicativo": "B001", "fecha": "2019-1", "tm_'
LONE_OBJECT = '{"indicativo": "X"}'


def sample(spark):
    return files_df(spark, [
        ("landing/climate/climate_0076_2019.json", GOOD),
        ("landing/climate/climate_B001_2019.json", TRUNCATED),
        ("landing/climate/climate_3000A_2019.json", "[]"),
        ("landing/climate/climate_9999_2019.json", ""),
        ("landing/climate/climate_ZZZZ_2019.json", LONE_OBJECT),
        ("landing/climate/climate_0076_2020.json", "[null]"),
    ])


def test_states(spark):
    got = {r["path"].split("/")[-1]: r["file_state"] for r in landed.parse_landed(sample(spark)).collect()}
    assert got == {"climate_0076_2019.json": "ok", "climate_B001_2019.json": "corrupt",
                   "climate_3000A_2019.json": "no_records", "climate_9999_2019.json": "zero_bytes",
                   "climate_ZZZZ_2019.json": "corrupt", "climate_0076_2020.json": "corrupt"}


def test_records_keep_text_and_missing_keys(spark):
    from pyspark.sql import functions as F
    rows = landed.climate_records(sample(spark), F.lit("2025-03-01 00:00:00")).orderBy("fecha").collect()
    assert len(rows) == 2
    assert (rows[0]["fecha"], rows[0]["tm_mes"], rows[0]["hr"]) == ("2019-02", None, "70")
    assert (rows[1]["fecha"], rows[1]["tm_mes"]) == ("2019-1", "10.0")
    assert rows[0]["source_file"] == "landing/climate/climate_0076_2019.json"
    assert str(rows[0]["extracted_at"]) == "2025-03-01 00:00:00"


def test_rejected(spark):
    got = sorted(r["path"].split("/")[-1] for r in landed.rejected_files(sample(spark)).collect())
    assert got == ["climate_0076_2020.json", "climate_B001_2019.json", "climate_ZZZZ_2019.json"]


def mapping(spark):
    return spark.createDataFrame(
        [(1, "Alfa", "Norte", "0076", "Alfa Centro"), (2, "Beta, La", "Norte", "B001", "Beta Puerto"),
         (3, "Gámma", "Sur", "3000A", None), (4, "Delta", "Sur", "9999", "Delta Llano")],
        "province_id bigint, province_name string, ccaa string, station_id string, station_name string")


def test_pending_lists_names_only(spark):
    pend = {(r["station_id"], r["year"]) for r in landed.pending_units(mapping(spark), sample(spark), 2019, 2020).collect()}
    # corrupt and empty-array files count as landed; the zero-byte file and absent files do not
    assert pend == {("9999", 2019), ("9999", 2020), ("B001", 2020), ("3000A", 2020)}


def test_coverage(spark):
    got = {(r["station_id"], r["year"]): (r["file_state"], r["months"], r["months_with_temp"])
           for r in landed.coverage(mapping(spark), sample(spark), 2019, 2020).collect()}
    assert got[("0076", 2019)] == ("ok", 2, 1)
    assert got[("B001", 2019)] == ("corrupt", 0, 0)
    assert got[("3000A", 2019)] == ("no_records", 0, 0)
    assert got[("9999", 2019)] == ("zero_bytes", 0, 0)
    assert got[("0076", 2020)] == ("corrupt", 0, 0)
    assert got[("9999", 2020)] == ("missing", 0, 0)
    assert len(got) == 8


@pytest.mark.parametrize("content", [
    '[{"fecha": "2023-1"}] more', '[{"fecha": "2023-1"}], [{"fecha": "2023-2"}]', '[{"fecha": "2023-1"}][]',
    '[{"fecha": "2023-1"}], "b": [1]', "[{'fecha': '2023-1'}]", '{"fecha": "2023-1"}', '[{"fecha": "2023-1"}'])
def test_only_one_whole_array_is_valid(spark, content):
    """Contents made up for the test: each is more, less or other than one JSON array."""
    files = spark.createDataFrame([("a.json", len(content), content)], "path string, length long, content string")
    assert landed.parse_landed(files).first()["file_state"] == landed.CORRUPT
