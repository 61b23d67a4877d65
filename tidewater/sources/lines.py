"""Line tables and the fixed layouts of the delimited sources.

A line table holds one row per line of a set of text files:
``(file_name, line_no, line)``. Fare, pollution and telemetry files arrive this
way; their layouts below are positional and are never inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.parse import Field, Layout, fail_on_invalid, parse_lines, split_valid

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Fare CSV: 17 or more comma fields, no header by design. Only these are read.
FARE_LAYOUT = Layout(sep=",", min_fields=17, fields=(
    Field("medallion", 0, "string"),
    Field("hack_license", 1, "string"),
    Field("pickup_datetime", 2, "timestamp_ntz"),
    Field("pickup_longitude", 6, "double"),
    Field("pickup_latitude", 7, "double"),
    Field("dropoff_longitude", 8, "double"),
    Field("dropoff_latitude", 9, "double"),
    Field("total_amount", 16, "decimal(12,2)"),
))

# Air-quality CSV: exactly 8 comma fields (field names as spelled in the source files).
POLLUTION_LAYOUT = Layout(sep=",", min_fields=8, max_fields=8, fields=(
    Field("ozone", 0, "int"),
    Field("particullate_matter", 1, "int"),
    Field("carbon_monoxide", 2, "int"),
    Field("sulfure_dioxide", 3, "int"),
    Field("nitrogen_dioxide", 4, "int"),
    Field("longitude", 5, "double"),
    Field("latitude", 6, "double"),
    Field("timestamp", 7, "timestamp_ntz"),
))

# Station telemetry: exactly 19 fields split by single spaces; NaN is a valid double.
SENSOR_LAYOUT = Layout(sep=" ", min_fields=19, max_fields=19, fields=tuple(
    [Field(n, i, "int") for i, n in enumerate(
        ["station_id", "year", "month", "day", "hour", "minute", "second"])]
    + [Field("epoch_time", 7, "bigint"), Field("seq_number", 8, "int")]
    + [Field(n, 9 + i, "double") for i, n in enumerate(
        ["conf_time", "data_time", "radio_cycle", "radio_power", "radio_freq",
         "prim_volt", "sec_volt", "solar_current", "global_current", "energy"])]
))

# Trip CSV: 14 comma fields; its header line fails validation.
TRIP_LAYOUT = Layout(sep=",", min_fields=14, max_fields=14, fields=(
    Field("medallion", 0, "string", optional=True),
    Field("hack_license", 1, "string", optional=True),
    Field("vendor_id", 2, "string", optional=True),
    Field("rate_code", 3, "string", optional=True),
    Field("store_and_fwd_flag", 4, "string", optional=True),
    Field("pickup_datetime", 5, "timestamp_ntz", optional=True),
    Field("dropoff_datetime", 6, "timestamp_ntz", optional=True),
    Field("passenger_count", 7, "int"),
    Field("trip_time_in_secs", 8, "double"),
    Field("trip_distance", 9, "double", optional=True),
    Field("pickup_longitude", 10, "double"),
    Field("pickup_latitude", 11, "double"),
    Field("dropoff_longitude", 12, "double"),
    Field("dropoff_latitude", 13, "double"),
))

# Death certificates: 22 or more comma fields; these seven are read.
DEATH_LAYOUT = Layout(sep=",", min_fields=22, fields=(
    Field("month_of_death", 5, "int"),
    Field("sex", 6, "string", optional=True),
    Field("age", 8, "int"),
    Field("marital_status", 15, "string", optional=True),
    Field("day_of_week", 16, "int"),
    Field("manner_of_death", 19, "int"),
    Field("autopsy", 21, "string", optional=True),
))

# Baby names: id, name, year, gender, state, count.
BABY_NAME_LAYOUT = Layout(sep=",", min_fields=6, fields=(
    Field("id", 0, "bigint"),
    Field("name", 1, "string"),
    Field("year", 2, "int"),
    Field("gender", 3, "string"),
    Field("state", 4, "string"),
    Field("count", 5, "int"),
))

POLLUTION_SUFFIX = ".csv"
SENSOR_SUFFIX = ".txt"

LINE_KEYS = ("file_name", "line_no")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a line table stored as Parquet."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_text_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """``(file_name, block, row, line)`` for every line of raw text files of any size.

    A large file is read by several tasks, each taking a ``block`` of it. Inside a file,
    lines are in the order of ``block`` (where it begins) and ``row``.
    ``glob`` keeps only matching file names (for example ``*.csv``).
    """
    reader = spark.read.option("pathGlobFilter", glob) if glob else spark.read
    return reader.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))


def read_text_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Read raw text files into a line table, whose line numbers count from 1 in each file.

    Large files are read by several tasks. The lines of every block are counted first,
    so that each task knows the number of its first line.
    """
    rows = read_text_lines(spark, path, glob)
    blocks = rows.groupBy("file_name", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("file_name").orderBy("block")) - F.col("n")
    shifts = blocks.select("file_name", "block", (earlier - F.col("first") + 1).alias("shift"))
    return rows.join(shifts, ["file_name", "block"]).select(
        "file_name", (F.col("row") + F.col("shift")).cast("int").alias("line_no"), "line")


def in_scope(file_name: Column, suffix: str) -> Column:
    """Case-sensitive file-suffix test (``.csv.bak`` is not ``.csv``)."""
    return file_name.endswith(suffix)


def scan_layout(lines: DataFrame, layout: Layout, keep: tuple[str, ...] = LINE_KEYS,
                on_error: str = "drop") -> tuple[DataFrame, DataFrame]:
    """Typed valid records and the set-aside invalid lines of a line table.

    ``on_error="fail"`` stops the job at the first invalid line instead.
    """
    carried = keep if "line" in keep else keep + ("line",)
    parsed = parse_lines(lines, layout, keep=carried)
    if on_error == "fail":
        parsed = fail_on_invalid(parsed)
    good, bad = split_valid(parsed)
    return (good if "line" in keep else good.drop("line")), bad.select(*carried)


def scan_pollution(lines: DataFrame, keep: tuple[str, ...] = LINE_KEYS
                   ) -> tuple[DataFrame, DataFrame]:
    """Valid readings of ``*.csv`` files, and the rejected lines of those files."""
    return scan_layout(lines.where(in_scope(F.col("file_name"), POLLUTION_SUFFIX)),
                       POLLUTION_LAYOUT, keep)


def scan_sensor(lines: DataFrame, keep: tuple[str, ...] = LINE_KEYS
                ) -> tuple[DataFrame, DataFrame]:
    """Valid telemetry records of ``*.txt`` files, and the rejected lines."""
    return scan_layout(lines.where(in_scope(F.col("file_name"), SENSOR_SUFFIX)),
                       SENSOR_LAYOUT, keep)


def scan_trips(lines: DataFrame, keep: tuple[str, ...] = LINE_KEYS) -> tuple[DataFrame, DataFrame]:
    """Typed trips from trip CSV lines; each file's header fails validation."""
    return scan_layout(lines, TRIP_LAYOUT, keep)


def scan_deaths(lines: DataFrame, keep: tuple[str, ...] = LINE_KEYS) -> tuple[DataFrame, DataFrame]:
    """The seven fields the mortality jobs read, from certificate lines."""
    return scan_layout(lines, DEATH_LAYOUT, keep)


def scan_baby_names(lines: DataFrame, keep: tuple[str, ...] = LINE_KEYS) -> tuple[DataFrame, DataFrame]:
    return scan_layout(lines, BABY_NAME_LAYOUT, keep)


def scan_ratings(lines: DataFrame, sep: str = ",", order: tuple[str, ...] = LINE_KEYS) -> DataFrame:
    """Rating triples ``user,item,rating`` (``sep`` may be a regex such as ``\\t+``).

    When a (user, item) pair repeats, the last line wins. ``order`` names the columns that
    order the lines: by default the file name, then the line number.
    """
    layout = Layout(sep=sep, min_fields=3, max_fields=3, fields=(
        Field("user_id", 0, "bigint"), Field("item_id", 1, "bigint"), Field("rating", 2, "double")))
    good, _ = scan_layout(lines, layout, keep=order)
    last = F.max_by(F.col("rating"), F.struct(*order)).alias("rating")
    return good.groupBy("user_id", "item_id").agg(last)


def read_trip_files(spark: SparkSession, path: str) -> DataFrame:
    """Trips from comma-separated files of any size; header lines and lines without a
    readable passenger count, trip time or coordinate give no row."""
    return scan_trips(read_text_lines(spark, path), keep=())[0]


def read_death_files(spark: SparkSession, path: str) -> DataFrame:
    """The seven fields that the mortality jobs read, from certificate files of any size."""
    return scan_deaths(read_text_lines(spark, path), keep=())[0]


def read_baby_name_files(spark: SparkSession, path: str) -> DataFrame:
    """Birth counts from comma-separated files of any size. Names keep case and spaces."""
    return scan_baby_names(read_text_lines(spark, path), keep=())[0]


def read_rating_files(spark: SparkSession, path: str, sep: str = r"\t+") -> DataFrame:
    """One rating per user and item from text files of any size: that of the last line,
    by file name and then by position in the file."""
    return scan_ratings(read_text_lines(spark, path), sep, order=("file_name", "block", "row"))
