"""Helpers for building small tables and for comparing results."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from formline.operators.skew import MIN_HOT_ROWS_SETTING
from formline.queries.statements import build_statement
from formline.schema import TABLE_TYPES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Lower the hot-key threshold so that small inputs exercise the skew handling meant for large ones.
LOW_SKEW_THRESHOLD_CONF = {MIN_HOT_ROWS_SETTING: "10"}

NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Set Spark configs inside a `with` block. The keys must not already be set, as they are unset on exit."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(df: DataFrame) -> list[set[str]]:
    """Return the output column names of each shuffle in the initial physical plan."""
    shuffle_columns = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.initialPlan())
        elif node.nodeName() == "Exchange":
            shuffle_columns.append(set(node.schema().fieldNames()))
        children = node.children()
        nodes.extend(children.apply(index) for index in range(children.size()))
    return shuffle_columns


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a dataset table from partial rows, with sequential IDs and defaults for other required columns."""
    defaults = {
        "entry_seq": 0,
        "card_id": 1,
        "model_name": "model",
        "target_type": "win",
    }
    defaults |= dict.fromkeys(
        ("loaded_at", "modified_at", "received_at", "scored_at"), NOON
    )
    filled_rows = [
        {**defaults, "entry_id": row_id, "row_id": row_id, "card_row_id": row_id, **row}
        for row_id, row in enumerate(rows, start=1)
    ]
    schema = pa.schema(
        {
            column: ARROW_TYPES[sql_type]
            for column, sql_type in TABLE_TYPES[table_name].items()
        }
    )
    return pa.Table.from_pylist(filled_rows, schema)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from partial rows using `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_dataset(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given rows as a Parquet dataset and return its path. Unspecified tables are written empty."""
    for table_name in TABLE_TYPES:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, ())),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a dataset table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over a dataset's tables."""
    with duckdb.connect() as connection:
        for table in TABLE_TYPES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def run_reference_query(query_name: str, data_dir: str) -> pa.Table:
    """Run the library's reference SQL for a query to get its expected result."""
    return run_sql(build_statement(query_name), data_dir)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring order and floating-point rounding."""
    assert sorted(actual.column_names) == sorted(expected.column_names), set(
        actual.column_names
    ) ^ set(expected.column_names)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_nested(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def assert_result_rows(result_df: DataFrame, expected: list[dict]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = result_df.toArrow()
    assert all(row.keys() == set(actual.column_names) for row in expected)
    assert_same_rows(actual, pa.Table.from_pylist(expected, actual.schema))


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    if pa.types.is_list(actual.type):
        _assert_same_values(
            f"length of {name}",
            pc.list_value_length(actual),
            pc.list_value_length(expected),
        )
        _assert_same_values(f"elements of {name}", actual.flatten(), expected.flatten())
        return
    assert (
        actual.type == expected.type
    ), f"{name} is {actual.type} instead of {expected.type}"
    actual_values = actual.to_numpy(zero_copy_only=False)
    expected_values = expected.to_numpy(zero_copy_only=False)
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-9, atol=1e-9, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)
    assert actual.is_null().equals(
        expected.is_null()
    ), f"{name} has nulls in other rows"


def auc(targets, scores) -> float:
    """Compute ROC AUC: the fraction of positive-negative pairs ranked correctly, with ties counting as half."""
    score_diffs = np.subtract.outer(
        np.asarray(scores)[targets == 1], np.asarray(scores)[targets == 0]
    )
    return float(np.mean(np.sign(score_diffs)) + 1) / 2


def compute_focal_objective(
    features, targets, coefficients, alpha: float, gamma: float, l2_penalty: float
) -> float:
    """Compute a linear model's mean focal loss plus its ridge penalty. The intercept is the last coefficient."""
    probability = 1 / (1 + np.exp(-(features @ coefficients[:-1] + coefficients[-1])))
    p_t = np.where(targets == 1, probability, 1 - probability)
    alpha_t = np.where(targets == 1, alpha, 1 - alpha)
    return np.mean(-alpha_t * (1 - p_t) ** gamma * np.log(p_t)) + l2_penalty * np.sum(
        coefficients[:-1] ** 2
    )
