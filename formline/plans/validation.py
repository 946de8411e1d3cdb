"""Cast raw string columns to their schema types and separate valid rows from rows to quarantine.

Validation adds `invalid_values` and a human-readable `reason`; both are null for valid rows.
"""

from pyspark.sql import DataFrame

from formline.functions.expressions import with_expressions
from formline.functions.parsing import blank_to_null, cast_string_columns
from formline.schema import BLANK_COLUMNS, CARD_TYPES, ENTRY_TYPES
from formline.sources.chart_xml import IS_MALFORMED_FILE

MALFORMED_REASON = "not well-formed XML"

_REJECTION_REASON_EXPR = "array_join(transform(invalid_values, bad -> bad.column_name || ' is not a ' || bad.expected_type), '; ')"


def validate_entries(raw_entries: DataFrame) -> DataFrame:
    """Clean, cast and validate the 68 string columns of flattened charts."""
    return with_expressions(
        cast_string_columns(blank_to_null(raw_entries, BLANK_COLUMNS), ENTRY_TYPES),
        reason=_REJECTION_REASON_EXPR,
    )


def validate_charts(flattened_charts: DataFrame) -> DataFrame:
    """Apply `validate_entries` and also reject the placeholder rows for malformed files."""
    return with_expressions(
        validate_entries(flattened_charts),
        reason=f"if({IS_MALFORMED_FILE}, '{MALFORMED_REASON}', reason)",
    )


def validate_cards(raw_cards: DataFrame) -> DataFrame:
    """Cast and validate the 17 string columns of cards. Unlike in charts, a single space is not treated as null."""
    return with_expressions(
        cast_string_columns(raw_cards, CARD_TYPES), reason=_REJECTION_REASON_EXPR
    )


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows, without the validation columns."""
    return validated_df.filter("reason IS NULL").drop("invalid_values", "reason")


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows to quarantine, with the rejection reason and the values that failed to cast."""
    return validated_df.filter("reason IS NOT NULL")
