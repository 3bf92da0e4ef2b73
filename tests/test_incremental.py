import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from panelspark import schemas
from panelspark.operators import panel as P
from panelspark.operators import staging, upsert
from panelspark.plans.incremental import (compact_demand, curated_demand, merge_climate_files, merge_tourism_loads,
                                          resumable_climate_ingest, staged_weather)
from panelspark.sources import landed, sinks, versions
from panelspark.streaming import climate as climate_stream
from panelspark.streaming import tourism as tourism_stream
from panelspark.streaming.panel import PanelRefresh
from panelspark.workspace import new_job_dir
from tests import fixtures
from tests.test_landed import GOOD, TRUNCATED


def by_key(df):
    return sorted(tuple(r) for r in df.select(*upsert.CURATED_KEYS, "value", "first_loaded", "last_loaded",
                                               "loads").collect())


def curated_directly(staged):
    """Curated rows in one aggregation over all loads."""
    return staged.groupBy(*upsert.CURATED_KEYS).agg(
        F.max("value").alias("value"), F.min("extracted_at").alias("first_loaded"),
        F.max("extracted_at").alias("last_loaded"), F.count_distinct("extracted_at").alias("loads"))


@pytest.mark.parametrize("compact_after", [(), (1,), (0, 2, 4)])
def test_tourism_merge_is_order_free_and_idempotent(spark, compact_after):
    staged = staging.stage_tourism(fixtures.raw_tourism(spark))
    loads = [staged.where(F.col("extracted_at") == t) for t in (fixtures.LOAD_2, fixtures.LOAD_1)]
    part = staged.where("month = 1 and year = 2019")
    path = new_job_dir(spark, "t")
    for i, batch in enumerate([part, *loads, *loads, part]):     # newer load first, then both again
        merge_tourism_loads(spark, path, batch)
        if i in compact_after:
            compact_demand(spark, path)
    assert by_key(curated_demand(spark, path)) == by_key(curated_directly(staged))
    pivot = {(r["province_name"], r["year"], r["month"]): r["tourists"] for r in P.pivot_tourism(staged).collect()}
    for r in curated_demand(spark, path).where("metric = 'viajeros'").collect():
        assert pivot[(r["province_name"], r["year"], r["month"])] == r["value"]


def test_a_merge_writes_no_more_than_its_load(spark):
    staged = staging.stage_tourism(fixtures.raw_tourism(spark))
    path = new_job_dir(spark, "t")
    merge_tourism_loads(spark, path, staged.where(F.col("extracted_at") == fixtures.LOAD_1))
    before = spark.read.parquet(f"{path}/figures").count()
    merge_tourism_loads(spark, path, staged.where(F.col("extracted_at") == fixtures.LOAD_2))
    assert spark.read.parquet(f"{path}/figures").count() == before + 1


def test_a_merge_writes_few_files_however_many_days_it_covers(spark):
    days = [dt.datetime(2024, 1, day) for day in range(1, 7)]  # loads made up for the test
    staged = spark.range(600).select(
        F.concat(F.lit("P"), F.col("id") % 50).alias("province_name"), F.lit("viajeros").alias("metric"),
        F.lit(2020).alias("year"), F.lit(1).alias("month"), F.col("id").cast(schemas.MEASURE_DECIMAL).alias("value"),
        F.element_at(F.array(*map(F.lit, days)), (F.col("id") % 6 + 1).cast("int")).cast("timestamp_ntz").alias("extracted_at"))
    path = new_job_dir(spark, "t")
    merge_tourism_loads(spark, path, staged)
    assert len(list(Path(path).glob("figures/*/*/*.parquet"))) == len(days)
    assert by_key(curated_demand(spark, path)) == by_key(curated_directly(staged))


def landed_files(spark, items):
    return spark.createDataFrame(items, "path string, modified timestamp, length bigint, content string")


def test_climate_merge_replaces_whole_station_years(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)
    old = GOOD
    new = '[{"indicativo": "0076", "fecha": "2019-3", "tm_mes": "9.5"}]'
    first = landed_files(spark, [("climate_0076_2019.json", t1, len(old), old),
                                 ("climate_B001_2019.json", t1, len(TRUNCATED), TRUNCATED)])
    second = landed_files(spark, [("climate_0076_2019.json", t2, len(new), new)])
    path = new_job_dir(spark, "c")
    merge_climate_files(spark, path, first)
    merge_climate_files(spark, path, second)
    merge_climate_files(spark, path, first)          # the older file arriving again changes nothing
    got = sorted((r["station_id"], r["year"], r["month"], str(r["avg_temp"])) for r in staged_weather(spark, path).collect())
    assert got == [("0076", 2019, 3, "9.5000")]


def files_of_many_days(spark):
    return landed_files(spark, [(f"climate_{i:04d}_2019.json", dt.datetime(2025, 1, 1 + i), len(GOOD),
                                 GOOD.replace("0076", f"{i:04d}")) for i in range(20)]
                        + [("climate_bad_2019.json", dt.datetime(2025, 1, 1), 10, TRUNCATED),
                           ("climate_9999_2019.json", None, len(GOOD), GOOD)])


def test_resumable_ingest_equals_one_run(spark):
    files = files_of_many_days(spark)
    expected = sorted(tuple(r) for r in landed.climate_records(files, F.lit("2025-01-01 00:00:00"))
                      .drop("extracted_at").collect())
    state = new_job_dir(spark, "resume")
    resumable_climate_ingest(spark, files, state, chunks=4, max_chunks=1)
    resumable_climate_ingest(spark, files, state, chunks=4, max_chunks=2)
    resumable_climate_ingest(spark, files, state, chunks=4)
    final = resumable_climate_ingest(spark, files, state, chunks=4)
    assert sorted(tuple(r) for r in final.drop("extracted_at").collect()) == expected


def test_resuming_after_a_stop_before_the_log_entry(spark):
    """Made-up stops: a chunk's rows are there, but its log entry never got written."""
    files = files_of_many_days(spark)
    one_run = resumable_climate_ingest(spark, files, new_job_dir(spark, "resume")).drop("extracted_at")
    expected = sorted(map(str, one_run.collect()))
    state = new_job_dir(spark, "resume")
    resumable_climate_ingest(spark, files, state, chunks=4, max_chunks=2)
    log = Path(state.removeprefix("file:")) / "finished"
    entries = [p for p in log.glob("part-*") if spark.read.parquet(str(p)).count()]
    assert len(entries) == 2  # one file for each chunk, so no entry can be half there
    entries[0].unlink()
    (log / f".{entries[0].name}.crc").unlink(missing_ok=True)
    for _ in range(2):
        again = resumable_climate_ingest(spark, files, state, chunks=4).drop("extracted_at")
        assert sorted(map(str, again.collect())) == expected


def test_weather_merge_replaces_only_the_years_of_its_batch(spark):
    path = new_job_dir(spark, "pruned")
    merge_climate_files(spark, path, files_of_many_days(spark))
    text = GOOD.replace("2019", "2021")
    merge_climate_files(spark, path, landed_files(spark, [("climate_0001_2021.json", dt.datetime(2025, 3, 1), len(text), text)]))
    old, new = (set(staged_weather(spark, path, [year]).inputFiles()) for year in (2019, 2021))
    assert old and new and all("year=2021" in f for f in new) and all("year=2019" in f for f in old)
    versions_of = [{f.split("version=")[1].split("/")[0] for f in files} for files in (old, new)]
    assert versions_of[0] != versions_of[1]  # the second merge left the first one's year alone
    assert staged_weather(spark, path, [1999]).isEmpty()


def test_sinks_append_refresh_export_and_skip_empty(spark):
    job = new_job_dir(spark, "sinks")
    df = fixtures.raw_tourism(spark)
    assert sinks.append_table(df, f"{job}/a").rows == 11
    assert sinks.append_table(df, f"{job}/a").rows == 11
    assert spark.read.parquet(f"{job}/a").count() == 22
    empty = df.limit(0)
    assert not sinks.append_table(empty, f"{job}/a").written
    assert spark.read.parquet(f"{job}/a").count() == 22
    for rows in (5, 3):
        assert sinks.refresh_table(df.limit(rows), f"{job}/b").rows == rows
        assert versions.read_table(spark, f"{job}/b", schemas.RAW_TOURISM).count() == rows
    assert not sinks.refresh_table(empty, f"{job}/b").written
    assert versions.read_table(spark, f"{job}/b", schemas.RAW_TOURISM).count() == 3
    panel = fixtures.panel(spark)
    sinks.export_parquet(panel, f"{job}/snap")
    sinks.export_parquet(panel, f"{job}/snap")
    back = spark.read.parquet(f"{job}/snap")
    assert back.schema == panel.schema and sorted(map(tuple, back.collect())) == sorted(map(tuple, panel.collect()))


def test_streams_match_batch_results(spark, tmp_path):
    landing = tmp_path / "landing" / "climate"
    landing.mkdir(parents=True)
    job = new_job_dir(spark, "stream")
    items = [(f"climate_{i:04d}_2019.json", GOOD.replace("0076", f"{i:04d}")) for i in range(6)]
    items += [("climate_bad_2019.json", TRUNCATED), ("climate_empty_2019.json", ""), ("climate_none_2019.json", "[]")]
    for wave in (items[:4], items[4:]):
        for name, content in wave:
            (landing / name).write_text(content, encoding="utf-8")
        files = climate_stream.landed_stream(spark, str(landing), "file:" + str(tmp_path), max_files_per_trigger=2)
        climate_stream.start_climate_ingest(files, f"{job}/raw", f"{job}/ck").awaitTermination()
    got = climate_stream.ingested_rows(spark, f"{job}/raw")
    assert got.count() == 12 and got.select("source_file").distinct().count() == 6
    assert got.where(F.col("source_file").startswith("landing/climate/")).count() == 12
    assert [r["path"] for r in climate_stream.rejected(spark, f"{job}/raw").collect()] == ["landing/climate/climate_bad_2019.json"]

    staged = staging.stage_tourism(fixtures.raw_tourism(spark))
    source = f"{job}/loads"
    raw = fixtures.raw_tourism(spark)
    for at in (fixtures.LOAD_2, fixtures.LOAD_1):      # the older load arrives last
        raw.where(F.col("extracted_at") == at).coalesce(1).write.mode("append").parquet(source)
        tourism_stream.start_tourism_curation(spark, source, f"{job}/curated", f"{job}/ck2", compact_every=1
                                              ).awaitTermination()
    assert by_key(curated_demand(spark, f"{job}/curated")) == by_key(curated_directly(staged))


def test_refreshed_panel_equals_one_built_at_once(spark):
    """Made-up arrivals: a station's years and the loads come in turns, the newest first."""
    def file(station, year, temperature, day):
        text = f'[{{"indicativo": "{station}", "fecha": "{year}-1", "tm_mes": {temperature}}}]'
        return (f"climate_{station}_{year}.json", dt.datetime(2025, 1, day), len(text), text)

    arrivals = [[file("0076", 2021, '"14.0"', 3), file("ZZZZ", 2019, '"1.0"', 3)], [file("0076", 2020, "null", 2)],
                [file("0076", 2019, '"10.0"', 1), file("3000A", 2019, '"16.0"', 1)]]
    loads = fixtures.raw_tourism(spark)
    refresh = PanelRefresh(spark, new_job_dir(spark, "refresh"), fixtures.mapping(spark), buckets=3)
    assert refresh.current().isEmpty()
    for files, at in zip(arrivals, (fixtures.LOAD_2, fixtures.LOAD_1, fixtures.LOAD_2)):
        refresh.merge_weather(landed_files(spark, files))
        refresh.merge_demand(loads.where(F.col("extracted_at") == at))
    rows = landed.climate_records(landed_files(spark, sum(arrivals, [])), F.lit("2025-01-01 00:00:00"))
    weather = P.impute_temperatures(P.mapped_weather(staging.stage_climate(rows), fixtures.mapping(spark)))
    built = P.build_panel(weather, P.pivot_tourism(staging.stage_tourism(loads)))
    assert sorted(map(str, refresh.current().collect())) == sorted(map(str, built.collect()))
    assert {str(r["avg_temp"]) for r in refresh.current().where("year = 2020").collect()} == {"12.00000000"}
