"""Fare-line operators: validation, the city grid filter and hourly hot spots.

Kept fares are valid lines with a positive total whose pickup and drop-off cells
both lie in the 0..150 grid. Hot spots pick, per hour of day, the busiest and the
top-earning pickup cell; both are found with one partial-then-final aggregate,
so no hour's rows ever meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.grid import cell_x, cell_y, in_grid
from tidewater.functions.parse import parse_lines
from tidewater.sources.lines import FARE_LAYOUT

FARE_COLUMNS = FARE_LAYOUT.names


def parse_fares(lines: DataFrame) -> DataFrame:
    """Line table → keys, raw line, typed fare fields and ``valid``."""
    return parse_lines(lines, FARE_LAYOUT, keep=("file_name", "line_no", "line"))


def scan_fares(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed fare records and the set-aside lines that failed validation."""
    parsed = parse_fares(lines)
    good = parsed.where("valid").select("file_name", "line_no", *FARE_COLUMNS)
    bad = parsed.where(~F.col("valid")).select("file_name", "line_no", "line")
    return good, bad


def with_cells(fares: DataFrame) -> DataFrame:
    """Add pickup and drop-off cells and the ``in_grid`` flag."""
    return (fares
            .withColumn("pickup_x", cell_x(F.col("pickup_longitude")))
            .withColumn("pickup_y", cell_y(F.col("pickup_latitude")))
            .withColumn("dropoff_x", cell_x(F.col("dropoff_longitude")))
            .withColumn("dropoff_y", cell_y(F.col("dropoff_latitude")))
            .withColumn("in_grid", in_grid(F.col("pickup_x"), F.col("pickup_y"),
                                           F.col("dropoff_x"), F.col("dropoff_y"))))


def fare_cells(lines: DataFrame) -> DataFrame:
    """Cells of every valid fare line and whether the fare lies in the grid."""
    fares, _ = scan_fares(lines)
    return with_cells(fares).select("file_name", "line_no", "pickup_x", "pickup_y",
                                    "dropoff_x", "dropoff_y", "in_grid")


def flag_kept(lines: DataFrame) -> DataFrame:
    """Parsed lines with ``kept`` = valid, positive total and inside the grid."""
    cells = with_cells(parse_fares(lines))
    kept = F.col("valid") & (F.col("total_amount") > 0) & F.col("in_grid")
    return cells.withColumn("kept", F.coalesce(kept, F.lit(False)))


def kept_fares(lines: DataFrame) -> DataFrame:
    """Kept fares with their raw line and typed fields."""
    return flag_kept(lines).where("kept").drop("kept", "valid")


def fare_grid_filter(lines: DataFrame) -> DataFrame:
    """Kept lines, unchanged: ``(file_name, line_no, line)``. No shuffle."""
    return kept_fares(lines).select("file_name", "line_no", "line")


def fare_filter_audit(lines: DataFrame) -> DataFrame:
    """One row counting lines read, kept, invalid and rejected."""
    flagged = flag_kept(lines)
    return (flagged.agg(F.count(F.lit(1)).alias("n_total"),
                        F.count_if("kept").alias("n_kept"),
                        F.count_if(~F.col("valid")).alias("n_invalid"))
            .withColumn("n_rejected", F.col("n_total") - F.col("n_kept")))


def unparsable_pickup_lines(lines: DataFrame) -> DataFrame:
    """Invalid lines whose pickup time (field 2) does not parse, for logging."""
    return (parse_fares(lines)
            .where(~F.col("valid") & F.col("pickup_datetime").isNull())
            .select("file_name", "line_no", "line"))


def hourly_cell_totals(lines: DataFrame) -> DataFrame:
    """Rides and exact revenue per (hour of day, pickup cell) over kept fares."""
    kept = kept_fares(lines)
    return (kept.groupBy(F.hour("pickup_datetime").cast("int").alias("hour"),
                         F.col("pickup_x").alias("cell_x"), F.col("pickup_y").alias("cell_y"))
            .agg(F.count(F.lit(1)).alias("n_rides"),
                 F.sum("total_amount").cast("decimal(22,2)").alias("revenue")))


def hourly_top_routes(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` routes with the most rides per hour of day, with their exact revenue.

    A route leads from one cell to another or the same; ties go to the smallest cells.
    """
    cells = ["pickup_x", "pickup_y", "dropoff_x", "dropoff_y"]
    routes = kept_fares(lines).groupBy(F.hour("pickup_datetime").alias("hour"), *cells).agg(
        F.count(F.lit(1)).alias("n_rides"), F.sum("total_amount").cast("decimal(22,2)").alias("revenue"))
    order = Window.partitionBy("hour").orderBy(F.desc("n_rides"), *cells)
    return (routes.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("hour", "rank", *cells, "n_rides", "revenue"))


def hourly_hotspots(lines: DataFrame) -> DataFrame:
    """Per hour: the cell with most rides and the cell with most revenue.

    ``max`` over a struct orders by its fields in turn; negated cell numbers
    make ties go to the smallest cell_x, then cell_y.
    """
    totals = hourly_cell_totals(lines)
    tie = [(-F.col("cell_x")).alias("nx"), (-F.col("cell_y")).alias("ny")]
    best = totals.groupBy("hour").agg(
        F.max(F.struct(F.col("n_rides").alias("v"), *tie)).alias("b"),
        F.max(F.struct(F.col("revenue").alias("v"), *tie)).alias("t"))
    return best.select(
        "hour",
        (-F.col("b.nx")).alias("busiest_x"), (-F.col("b.ny")).alias("busiest_y"),
        F.col("b.v").alias("n_rides"),
        (-F.col("t.nx")).alias("top_x"), (-F.col("t.ny")).alias("top_y"),
        F.col("t.v").alias("revenue"))


def hotspot_report_lines(hotspots: DataFrame) -> DataFrame:
    """Three text lines per hour: the hour, the busiest cell, the top cell."""
    def cell(x: str, y: str, value) -> F.Column:
        return F.concat(F.lit("Cell ("), F.col(x).cast("string"), F.lit(", "),
                        F.col(y).cast("string"), F.lit(") -> "), value)

    lines = F.array(
        F.struct(F.lit(1).alias("line_no"), F.col("hour").cast("string").alias("text")),
        F.struct(F.lit(2).alias("line_no"),
                 cell("busiest_x", "busiest_y", F.col("n_rides").cast("string")).alias("text")),
        F.struct(F.lit(3).alias("line_no"),
                 cell("top_x", "top_y", F.col("revenue").cast("string")).alias("text")),
    )
    return (hotspots.select("hour", F.inline(lines))
            .select("hour", F.col("line_no").cast("int"), "text"))


# Reasons a fare line is not kept, in the order they are tested.
REJECT_REASONS = ["too_few_fields", "bad_pickup_time", "bad_coordinate", "bad_amount",
                  "non_positive_total", "outside_grid"]


def fare_reject_reasons(lines: DataFrame) -> DataFrame:
    """Lines per outcome: the first rule a line fails, or ``kept``. One pass and a
    tiny aggregate; the counts add up to the lines read."""
    flagged = flag_kept(lines).withColumn("_n", F.size(F.split("line", ",", -1)))
    coords = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
    any_bad_coord = F.lit(False)
    for c in coords:
        any_bad_coord = any_bad_coord | F.col(c).isNull()
    reason = (F.when(F.col("_n") < 17, "too_few_fields")
              .when(F.col("pickup_datetime").isNull(), "bad_pickup_time")
              .when(any_bad_coord, "bad_coordinate")
              .when(F.col("total_amount").isNull(), "bad_amount")
              .when(F.col("total_amount") <= 0, "non_positive_total")
              .when(~F.col("in_grid"), "outside_grid")
              .otherwise("kept"))
    return flagged.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("n_lines"))
