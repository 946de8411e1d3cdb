"""Strict parsing of strings into numbers and dates.

Spark's built-in casts are too lenient: they trim whitespace and accept '1d' and 'NaN' as numbers and '2021' as a date.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from formline.functions.expressions import array_of, with_expressions

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_DATETIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?)?\z"


def strict_cast(expr: str, sql_type: str) -> str:
    """Cast a string expression to a bigint, finite double or date. Malformed values become null."""
    if sql_type == "bigint":
        return f"CASE WHEN {expr} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({expr} AS bigint) END"
    if sql_type == "double":
        number = f"try_cast({expr} AS double)"
        return f"CASE WHEN {expr} RLIKE r'{_DECIMAL_PATTERN}' AND abs({number}) < double('Infinity') THEN {number} END"
    if sql_type == "date":
        return f"CASE WHEN {expr} RLIKE r'{_DATETIME_PATTERN}' THEN try_cast(left({expr}, 10) AS date) END"
    raise ValueError(f"No strict conversion to {sql_type!r}")


def blank_to_null(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Replace single-space values with null in the given columns, ignoring columns missing from `df`."""
    return with_expressions(
        df,
        **{
            name: f"if({name} = ' ', NULL, {name})"
            for name in df.columns
            if name in columns
        },
    )


def cast_string_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to their declared types without failing on invalid values. Empty strings become null.

    A value that fails to cast becomes null and is recorded in the new `invalid_values` column, which is
    null for valid rows.
    """
    cast_types = {
        name: sql_type
        for name, sql_type in column_types.items()
        if sql_type != "string"
    }
    parsed_df = with_expressions(
        df,
        **{
            name: f"if({name} = '', NULL, {name})"
            for name in column_types
            if name not in cast_types
        },
        **{
            f"_typed_{name}": strict_cast(name, sql_type)
            for name, sql_type in cast_types.items()
        },
    )
    cast_failed = {
        name: f"({name} != '' AND _typed_{name} IS NULL)" for name in cast_types
    }
    cast_errors = array_of(
        f"CASE WHEN {cast_failed[name]} THEN struct('{name}' AS column_name, '{sql_type}' AS expected_type, "
        f"{name} AS raw_value) END"
        for name, sql_type in cast_types.items()
    )
    return parsed_df.selectExpr(
        *(
            f"_typed_{name} AS {name}" if name in cast_types else f"`{name}`"
            for name in df.columns
        ),
        f"CASE WHEN {' OR '.join(cast_failed.values())} THEN array_compact({cast_errors}) END AS invalid_values",
    )
