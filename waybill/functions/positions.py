"""Expressions on the ``latitude`` and ``longitude`` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor


def has_valid_coordinates() -> Column:
    """Check whether the coordinates are in range: false for NaN, null if one is missing."""
    return expr("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")


def grid_cell(coordinate_col: str, cells_per_degree: Column | float) -> Column:
    """Return the grid row or column index for a coordinate."""
    return floor(col(coordinate_col) * cells_per_degree).cast("int")
