"""Helpers for building columns from SQL expression strings.

The tables here are up to 300 columns wide. A SQL string reaches the JVM in one call,
whereas the Column API makes several calls per operator, which adds seconds to planning at that width.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for `select` or `agg`, using each keyword as the alias."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def with_expressions(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in a single projection."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true when no column is null, e.g. to check that a composite key is complete."""
    return "(" + " AND ".join(f"{name} IS NOT NULL" for name in columns) + ")"


def all_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true when every column is null."""
    return "(" + " AND ".join(f"{name} IS NULL" for name in columns) + ")"


def struct_of(columns: Iterable[str]) -> str:
    """Combine the columns into a struct, which compares field by field with nulls first."""
    return f"struct({', '.join(columns)})"


def array_of(expressions: Iterable[str]) -> str:
    """Combine the expressions into an array, preserving nulls."""
    return f"array({', '.join(expressions)})"


def divide_or_zero(numerator: str, denominator: str) -> str:
    """Build an expression for `numerator / denominator` that is 0 on division by zero or a null operand."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def utc_date(timestamp: str) -> str:
    """Build an expression for a timestamp's UTC date, independent of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def quoted(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
