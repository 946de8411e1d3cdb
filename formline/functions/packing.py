"""Pack groups of related columns into arrays to keep wide results readable.

Stored tables and their downstream jobs always use the unpacked columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from formline.functions.expressions import array_of
from formline.schema import POINTS_OF_CALL

ENTRY_ARRAYS = {
    "fractions": [f"fraction_{number}" for number in range(1, 6)],
    "pace_calls": ["pace_call_1", "pace_call_2", "pace_call_final"],
    "jockey_names": ["jockey_first_name", "jockey_last_name", "jockey_full_name"],
    "point_of_call_positions": [
        f"point_of_call_{call}_position" for call in POINTS_OF_CALL
    ],
    "point_of_call_lengths": [
        f"point_of_call_{call}_lengths" for call in POINTS_OF_CALL
    ],
}


def pack_array_columns(
    df: DataFrame, column_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace each column group with one array column at the position of the group's first column."""
    array_exprs = {
        columns[0]: f"{array_of(columns)} AS {name}"
        for name, columns in column_groups.items()
    }
    dropped_columns = {
        column for columns in column_groups.values() for column in columns[1:]
    }
    return df.selectExpr(
        *(
            array_exprs.get(name, name)
            for name in df.columns
            if name not in dropped_columns
        )
    )


def pack_entries(entries: DataFrame) -> DataFrame:
    """Pack each entry's split times, pace figures, jockey names and points of call into arrays."""
    return pack_array_columns(entries, ENTRY_ARRAYS)
