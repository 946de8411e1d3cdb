"""Pearson correlations between all numeric features, using pairwise-complete observations.

Exploding each row into thousands of pairs would dominate the job's runtime. Instead, each task sums matrix
products over its batches and emits one partial aggregate per pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from formline.functions.expressions import array_of, aliased_columns, quoted
from formline.models.encoding import Scaling, observed_value_expr
from formline.plans.features import TrainingTable

# A variable whose range does not exceed this tolerance is treated as constant.
_MIN_RANGE = 1e-9

_MERGE_AGGREGATES = {
    "n": "sum",
    "sum": "sum",
    "squares": "sum",
    "products": "sum",
    "least": "min",
    "greatest": "max",
}
_UFUNCS = {"sum": np.add, "min": np.minimum, "max": np.maximum}


def feature_correlations(table: TrainingTable) -> DataFrame:
    """Return one correlation row for each pair among the numeric features and the target, on the train split.

    Imputed values are excluded. The correlation is null if either variable is constant over the pair's rows.
    """
    variables = {
        name: observed_value_expr(name) for name in table.roles.numeric_features
    } | {"target": "double(target)"}
    names, exprs = zip(*sorted(variables.items()), strict=True)
    train_df = table.rows.filter("split = 'train'")
    # Center the values to reduce rounding error in the sums of squares.
    means = Scaling.fit(train_df, exprs).centers
    centered_df = train_df.selectExpr(
        *(f"{expr} - ({mean or 0.0!r}D)" for expr, mean in zip(exprs, means))
    )
    # Add an all-null row so that every pair appears even when the input is empty.
    null_row_df = train_df.sparkSession.range(1, numPartitions=1).selectExpr(
        *["double(NULL)"] * len(names)
    )

    aggregates = {
        f"{name}_{side}": agg_fn
        for name, agg_fn in _MERGE_AGGREGATES.items()
        for side in "ab"
    }
    schema = ", ".join(
        ["a bigint, b bigint", *(f"{name} double" for name in aggregates)]
    )
    partials_df = (
        centered_df.union(null_row_df)
        .toDF(*names)
        .mapInArrow(_aggregate_pair_moments, schema)
    )
    pairs_df = partials_df.groupBy("a", "b").agg(
        *aliased_columns(
            **{name: f"{agg_fn}({name})" for name, agg_fn in aggregates.items()}
        )
    )

    both_vary = " AND ".join(
        f"greatest_{side} - least_{side} > {_MIN_RANGE}" for side in "ab"
    )
    sum_squares_product = " * ".join(
        f"(squares_{side} - sum_{side} * sum_{side} / n_a)" for side in "ab"
    )
    names_array = array_of(map(quoted, names))
    output_cols = aliased_columns(
        feature_a=f"{names_array}[int(a)]",
        feature_b=f"{names_array}[int(b)]",
        samples="bigint(n_a)",
        correlation=f"if({both_vary}, try_divide(products_a - sum_a * sum_b / n_a, sqrt({sum_squares_product})), NULL)",
    )
    return pairs_df.select(*output_cols)


def _aggregate_pair_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for name, matrix in _compute_pairwise_moments(
            batch.to_tensor(null_to_nan=True).to_numpy()
        ).items():
            totals[name] = (
                _UFUNCS[_MERGE_AGGREGATES[name]](totals[name], matrix)
                if name in totals
                else matrix
            )
    if totals:
        a, b = np.triu_indices(len(totals["n"]), 1)
        side_indices = {"a": (a, b), "b": (b, a)}
        moments = {
            f"{name}_{side}": matrix[index]
            for name, matrix in totals.items()
            for side, index in side_indices.items()
        }
        yield pa.record_batch({"a": a, "b": b, **moments})


def _compute_pairwise_moments(values: np.ndarray) -> dict[str, np.ndarray]:
    """Return matrices whose element (i, j) summarizes variable i over the rows where both i and j are observed."""
    is_observed = ~np.isnan(values)
    indicators = is_observed.astype(np.float64)
    zero_filled = np.where(is_observed, values, 0)
    return {
        "n": indicators.T @ indicators,
        "sum": zero_filled.T @ indicators,
        "squares": (zero_filled**2).T @ indicators,
        "products": zero_filled.T @ zero_filled,
        "least": np.column_stack(
            [np.fmin.reduce(values[mask], initial=np.inf) for mask in is_observed.T]
        ),
        "greatest": np.column_stack(
            [np.fmax.reduce(values[mask], initial=-np.inf) for mask in is_observed.T]
        ),
    }
