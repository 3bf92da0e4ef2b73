"""Tables that stay whole while they are replaced, under names that every session knows."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.plans import common, pipeline
from panelspark.sources import sinks, versions
from panelspark.workspace import new_job_dir

SCHEMA = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("x", T.LongType())])


def numbers(spark, n, parts=2):
    return spark.range(n).select((F.col("id") % parts).cast("int").alias("part"), F.col("id").alias("x"))


def stopping(df):
    """Made-up failure: writing this stops at its last row, when others are on disk."""
    last = df.agg(F.max("x")).first()[0]
    return df.coalesce(1).withColumn("x", F.when(F.col("x") == last, F.raise_error(F.lit("stopped")).cast("long"))
                                     .otherwise(F.col("x")))


def test_a_stopped_write_leaves_the_old_table(spark):
    path = new_job_dir(spark, "versions")
    assert versions.read_table(spark, path, SCHEMA).isEmpty()
    versions.replace_table(numbers(spark, 10), path)
    before = versions.read_table(spark, path, SCHEMA)
    with pytest.raises(Exception, match="stopped"):
        versions.replace_table(stopping(numbers(spark, 50)), path)
    assert versions.read_table(spark, path, SCHEMA).count() == 10
    assert versions.replace_table(numbers(spark, 7), path, ("part",)) == 7
    assert versions.read_table(spark, path, SCHEMA).count() == 7
    assert before.count() == 10  # a reader that has begun goes on with what it began with
    assert versions.replace_table(numbers(spark, 0), path, keep_if_empty=True) == 0
    assert versions.read_table(spark, path, SCHEMA).count() == 7
    versions.replace_table(numbers(spark, 0), path, ("part",))
    assert versions.read_table(spark, path, SCHEMA).isEmpty()


def test_parts_are_replaced_all_at_once_or_not_at_all(spark):
    path = new_job_dir(spark, "parts")

    def held():
        return {tuple(r) for r in versions.read_parts(spark, path, "part", SCHEMA).groupBy("part").count().collect()}

    versions.replace_parts(numbers(spark, 9, parts=3), path, "part")
    assert held() == {(0, 3), (1, 3), (2, 3)}
    with pytest.raises(Exception, match="stopped"):
        versions.replace_parts(stopping(numbers(spark, 50)), path, "part")
    assert held() == {(0, 3), (1, 3), (2, 3)}
    versions.replace_parts(numbers(spark, 20, parts=2), path, "part")
    versions.replace_parts(numbers(spark, 0), path, "part")
    assert held() == {(0, 10), (1, 10), (2, 3)}
    assert versions.read_parts(spark, path, "part", SCHEMA, [1, 7]).count() == 10


def test_other_sessions_find_a_table_by_name(spark):
    path, other = new_job_dir(spark, "named"), spark.newSession()
    rows = numbers(spark, 10).withColumn("a `b", F.lit("x")).withColumn("d", F.lit(1).cast("decimal(22,8)"))
    sinks.materialize(rows, "lasting_numbers", kind="table", path=path, partition_by=("part",))
    assert other.table("lasting_numbers").schema.simpleString() == rows.schema.simpleString()
    assert other.table("lasting_numbers").count() == 10
    with pytest.raises(Exception, match="stopped"):
        sinks.materialize(stopping(numbers(spark, 50)), "lasting_numbers", kind="table", path=path)
    assert other.table("lasting_numbers").count() == 10
    sinks.materialize(numbers(spark, 4), "lasting_numbers", kind="table", path=path)
    assert other.table("lasting_numbers").count() == 4
    sinks.materialize(numbers(spark, 0), "lasting_numbers", kind="table", path=path, partition_by=("part",))
    assert other.table("lasting_numbers").isEmpty()


def test_published_panel(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    panel = common.panel(spark, folder)
    for _ in range(2):
        found = pipeline.publish_panel(spark, folder, "panel_for_all")
        assert found.schema.simpleString() == panel.schema.simpleString()
        assert sorted(map(str, found.collect())) == sorted(map(str, panel.collect()))
    pipeline.build_panel(spark, folder)
    assert spark.newSession().table("mart_weather_tourism").count() == panel.count()


def test_a_replaced_part_has_few_files(spark, tmp_path):
    rows = spark.range(0, 400, 1, 8).select("id", (F.col("id") % 5).cast("int").alias("bucket"))
    versions.replace_parts(rows, str(tmp_path), "bucket")
    assert len(list(tmp_path.glob("data/*/*/*.parquet"))) == 5
    assert versions.read_parts(spark, str(tmp_path), "bucket", rows.schema).count() == 400
