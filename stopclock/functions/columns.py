"""Column helpers shared by the other expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def coalesce_to_empty(*cols: ColumnOrName) -> Column:
    """Return the first non-null string, or '' if all are null."""
    return coalesce(*cols, lit(""))


def coalesce_to_zero(col: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(col, lit(0))


def null_if_empty(col: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return when(as_column(col) != "", as_column(col))


def finite_or_null(col: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(col) < float("inf"), as_column(col))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero, without the cast to double that ``/`` performs."""
    return call_function("div", dividend, lit(divisor))
