"""Helpers for building column expressions."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, lit, nullif

ColumnOrName = Column | str

# Placeholders for a missing ID or name. Region scorecards use the lowercase variant.
UNKNOWN = "Unknown"
UNKNOWN_REGION = "unknown"


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fill_unknown(col_name: str, placeholder: str = UNKNOWN) -> Column:
    """Replace nulls in the named column with a placeholder."""
    return coalesce(col_name, lit(placeholder)).alias(col_name)


def fill_template(template: str) -> Column:
    """Build a string column, replacing each ``{column}`` placeholder with that column's value."""
    parts = []
    for literal_text, col_name, _, _ in Formatter().parse(template):
        if literal_text:
            parts.append(lit(literal_text))
        if col_name:
            parts.append(F.col(col_name).cast("string"))
    return concat_ws("", *parts)


def join_reasons(*reasons: ColumnOrName, otherwise: str) -> Column:
    """Concatenate non-null reasons with semicolons, or return ``otherwise`` if there are none."""
    joined = concat_ws("; ", *reasons)
    return coalesce(nullif(joined, lit("")), lit(otherwise))
