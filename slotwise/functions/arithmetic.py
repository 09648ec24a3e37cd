"""Exact decimal arithmetic. Rounded rates are ranked and compared, so floats must be avoided."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

MONEY_TYPE = "decimal(18,2)"


def as_column(value: Column | str) -> Column:
    """Convert a column name or SQL expression to a Column. Columns are returned unchanged."""
    return expr(value) if isinstance(value, str) else value


def ratio_sql(numerator: str, denominator: str, places: int = 4) -> str:
    """Build the SQL for ``ratio``. Wider operands would make Spark reduce the scale and round twice."""
    quotient = f"try_divide(CAST({numerator} AS {MONEY_TYPE}), CAST({denominator} AS {MONEY_TYPE}))"
    return f"CAST({quotient} AS decimal(18,{places}))"


def ratio(numerator: str, denominator: str, places: int = 4) -> Column:
    """Divide two SQL expressions, rounding half away from zero. Division by zero returns null."""
    return expr(ratio_sql(numerator, denominator, places))
