"""The city grid used by the fare jobs.

Cells are numbered from the grid's north-west corner; a cell is 0.011972 degrees
of longitude wide and 0.008983112 degrees of latitude high. Cell numbers are
truncated toward zero, so row and column 0 are twice as wide as the others,
and a grid of 0..150 on both axes covers the city.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grid origin and cell size in degrees.
ORIGIN_LONGITUDE = -74.913585
ORIGIN_LATITUDE = 41.474937
CELL_WIDTH = 0.011972
CELL_HEIGHT = 0.008983112
GRID_LO = 0
GRID_HI = 150


def cell_x(longitude: Column) -> Column:
    """Column number; NULL for NaN, infinite or out-of-range input."""
    return ((longitude - F.lit(ORIGIN_LONGITUDE)) / F.lit(CELL_WIDTH) + F.lit(1.0)).try_cast("int")


def cell_y(latitude: Column) -> Column:
    """Row number; NULL for NaN, infinite or out-of-range input."""
    return ((F.lit(ORIGIN_LATITUDE) - latitude) / F.lit(CELL_HEIGHT) + F.lit(1.0)).try_cast("int")


def in_grid(*cells: Column, lo: int = GRID_LO, hi: int = GRID_HI) -> Column:
    """True when every cell number is non-null and in lo..hi."""
    test = F.lit(True)
    for c in cells:
        test = test & c.isNotNull() & c.between(lo, hi)
    return F.coalesce(test, F.lit(False))
