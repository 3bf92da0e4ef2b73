"""Landed weather files: one JSON array of monthly records per station and year.

A landed file is a row ``(path, modified, length, content)``. Parsing uses one declared
all-text schema for every file, so a file's rows never depend on which keys happen to
arrive. A file counts as downloaded as soon as it exists with content, whatever that
content is; a file that cannot be parsed is set aside instead of failing the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark import schemas

# File states, in the order they are tested.
MISSING, ZERO_BYTES, CORRUPT, NO_RECORDS, OK = "missing", "zero_bytes", "corrupt", "no_records", "ok"


def read_landed_dir(spark: SparkSession, directory: str, pattern: str = "*.json") -> DataFrame:
    """Landed files of a folder as ``(path, modified, length, content)`` rows.

    Each file is read whole (``wholetext``), so a file is one row however it is laid out.
    Zero-byte files give no row and therefore stay pending.
    """
    return (spark.read.option("pathGlobFilter", pattern).text(directory, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"),
                    F.col("_metadata.file_modification_time").alias("modified"),
                    F.col("_metadata.file_size").alias("length"),
                    F.col("value").alias("content")))


def file_name(path: Column | str = "path") -> Column:
    """Last component of a path."""
    c = F.col(path) if isinstance(path, str) else path
    return F.element_at(F.split(c, "/"), -1)


def expected_file_name(station_id: Column, year: Column) -> Column:
    """Name a landed file of a station and year must have: ``climate_<station>_<year>.json``."""
    return F.concat(F.lit("climate_"), station_id, F.lit("_"), year.cast("string"), F.lit(".json"))


def parse_landed(files: DataFrame) -> DataFrame:
    """Adds ``records`` (the parsed array, NULL unless valid) and ``file_state``.

    A file is valid when its whole text is one JSON array whose elements are all objects.
    ``from_json`` stops after the first value and ignores what follows, so the text is parsed
    as the first of two elements: more text, or a second array, changes what is found.
    """
    parsed = F.col("_parsed")
    pair = F.from_json(F.concat(F.lit("["), F.col("content"), F.lit(",[]]")), T.ArrayType(schemas.CLIMATE_ARRAY),
                       {"allowSingleQuotes": "false"})
    is_array = F.regexp_like(F.col("content"), F.lit(r"^\s*\[[\s\S]*\]\s*$"))
    valid = parsed.isNotNull() & is_array & F.forall(parsed, lambda r: r.isNotNull())
    empty = F.col("content").isNull() | (F.col("length") == 0) | (F.col("content") == "")
    state = (F.when(empty, F.lit(ZERO_BYTES))
             .when(~F.coalesce(valid, F.lit(False)), F.lit(CORRUPT))
             .when(F.size(parsed) == 0, F.lit(NO_RECORDS))
             .otherwise(F.lit(OK)))
    # the text is parsed once; state and records read the parsed column
    return (files.withColumn("_pair", pair)
            .withColumn("_parsed", F.when(F.size("_pair") == 2, F.element_at("_pair", 1))).drop("_pair")
            .withColumn("file_state", state)
            .withColumn("records", F.when(F.col("file_state") == OK, F.col("_parsed")))
            .drop("_parsed"))


def climate_records(files: DataFrame, extracted_at: Column, carry: tuple[str, ...] = ()) -> DataFrame:
    """One raw climate row per record of every valid file, values as written.

    ``extracted_at`` is the one timestamp stamped on the whole run; ``carry`` names file
    columns (such as ``modified``) to keep on every row.
    """
    # explode_outer and a filter on the element keep every filter above the projection
    # that parses the text; a filter on the state (or the one Spark infers for explode)
    # would be pushed below it with the parse inlined, parsing each file several times.
    parsed = parse_landed(files)
    return (parsed.select(F.col("path").alias("source_file"), *carry, F.explode_outer("records").alias("r"))
            .where(F.col("r").isNotNull())
            .select(*[F.col(f"r.{f}").alias(f) for f in schemas.CLIMATE_FIELDS],
                    "source_file", extracted_at.cast("timestamp_ntz").alias("extracted_at"), *carry))


def rejected_files(files: DataFrame) -> DataFrame:
    """Files whose non-empty content is not a JSON array of objects: ``(path, length)``."""
    # the state is filtered as a generated element so that the filter stays above the
    # projection that parses the text (see climate_records)
    state = F.explode(F.array(F.struct("path", "length", "file_state"))).alias("f")
    return (parse_landed(files).select(state).where(F.col("f.file_state") == CORRUPT)
            .select("f.path", F.col("f.length").cast("bigint").alias("length")))


def expected_units(mapping: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Every distinct mapped station paired with every year of the range."""
    return (mapping.where(F.col("station_id").isNotNull()).select("station_id").distinct()
            .select("station_id",
                    F.explode(F.sequence(F.lit(start_year), F.lit(end_year))).alias("year")))


def pending_units(mapping: DataFrame, files: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Station-years without a non-empty landed file: the work list for the next download.

    Files are matched by name only and never parsed, so a corrupt file counts as landed.
    """
    landed = (files.where(F.col("length") > 0)
              .select(file_name("path").alias("file_name")).distinct())
    units = expected_units(mapping, start_year, end_year)
    return (units.join(landed, expected_file_name(units["station_id"], units["year"])
                       == landed["file_name"], "left_anti")
            .select("station_id", F.col("year").cast("int")))


def coverage(mapping: DataFrame, files: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """State of the landed file of each mapped station-year and how many months it holds.

    ``months`` counts distinct months 1-12 among the records whose period is in the
    file's own year; ``months_with_temp`` those of them with a mean temperature.
    """
    units = expected_units(mapping, start_year, end_year)
    units = units.withColumn("file_name", expected_file_name(F.col("station_id"), F.col("year")))
    parsed = parse_landed(files).withColumn("file_name", file_name("path"))
    per_file = (parsed.select("file_name", "file_state",
                              F.explode_outer("records").alias("r"))
                .withColumn("_y", F.split_part(F.col("r.fecha"), F.lit("-"), F.lit(1)).try_cast("int"))
                .withColumn("_m", F.split_part(F.col("r.fecha"), F.lit("-"), F.lit(2)).try_cast("int")))
    joined = units.join(per_file, "file_name", "left")
    in_year = (F.col("_y") == F.col("year")) & F.col("_m").between(1, 12)
    return (joined.groupBy("station_id", "year")
            .agg(F.coalesce(F.min("file_state"), F.lit(MISSING)).alias("file_state"),
                 F.count_distinct(F.when(in_year, F.col("_m"))).cast("int").alias("months"),
                 F.count_distinct(F.when(in_year & F.col("r.tm_mes").isNotNull(), F.col("_m")))
                 .cast("int").alias("months_with_temp"))
            .select("station_id", F.col("year").cast("int"), "file_state",
                    "months", "months_with_temp"))
