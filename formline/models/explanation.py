"""Explain scores with exact Shapley values for the template's feature blocks, relative to a baseline runner."""

from collections.abc import Mapping, Sequence
from math import comb

import numpy as np
from pyspark.sql import DataFrame

from formline.functions.expressions import with_expressions, aliased_columns, quoted
from formline.models.classifier import Classifier
from formline.models.encoding import INPUTS_COLUMN, Scaling, observed_value_expr
from formline.operators.windows import top_n_per_group
from formline.plans.template import ColumnRoles, flag_of


def compute_baseline_runner(train_df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return one row of numeric means and categorical modes. A feature is null only if it is always missing."""
    numeric = roles.numeric_features
    means = Scaling.fit(
        train_df, [observed_value_expr(feature) for feature in numeric]
    ).centers
    value_exprs = {
        name: f"{mean!r}D"
        for name, mean in zip(numeric, means, strict=True)
        if mean is not None
    }
    if roles.categorical:
        categorical_df = train_df.unpivot(
            [], roles.categorical, "feature", "category"
        ).filter("category IS NOT NULL")
        counts_df = categorical_df.groupBy("feature", "category").agg(
            *aliased_columns(n="count(*)")
        )
        modes = top_n_per_group(counts_df, ["feature"], "n DESC, category").collect()
        value_exprs |= {row.feature: quoted(row.category) for row in modes}
    null_exprs = dict.fromkeys(numeric, "double(NULL)") | dict.fromkeys(
        roles.categorical, "string(NULL)"
    )
    flag_exprs = {
        flag_of(name): f"{int(name not in value_exprs)}L" for name in roles.features
    }
    return train_df.sparkSession.range(1).select(
        *aliased_columns(**null_exprs | value_exprs, **flag_exprs)
    )


def explain(
    classifier: Classifier,
    df: DataFrame,
    baseline_df: DataFrame,
    blocks: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Add `probability`, the baseline runner's `base_probability`, and each block's contribution to the difference.

    Contribution columns are named `<block>_effect`. Features are encoded independently, so each row is encoded
    once and its coalitions are built within the task by combining its feature vector with the baseline's.
    """
    ensemble = classifier.ensemble
    encoder = classifier.encoder
    baseline_inputs = np.array(
        encoder.encode_unchecked(baseline_df).first()[INPUTS_COLUMN]
    )
    block_masks = np.array(
        [
            [source in features for source in encoder.sources]
            for features in blocks.values()
        ]
    )
    coalitions = (
        np.arange(2 ** len(blocks))[:, None] >> np.arange(len(blocks)) & 1
    ).astype(bool)
    num_other_blocks = coalitions.sum(axis=1, keepdims=True) - coalitions
    shapley_weights = (
        np.where(coalitions, 1, -1)
        / len(blocks)
        / np.vectorize(comb)(len(blocks) - 1, num_other_blocks)
    )

    def compute_effects(inputs: np.ndarray) -> np.ndarray:
        coalition_inputs = (
            np.where(mask, inputs, baseline_inputs) for mask in coalitions @ block_masks
        )
        scores = np.column_stack(
            [ensemble.chances(matrix)[:, 0] for matrix in coalition_inputs]
        )
        return np.column_stack(
            [
                scores[:, -1],
                scores[:, 0],
                np.einsum("ic,cb->ib", scores, shapley_weights),
            ]
        )

    output_cols = (
        "probability",
        "base_probability",
        *(f"{block}_effect" for block in blocks),
    )
    explained_df = encoder.prepare(df).apply(compute_effects)
    return with_expressions(
        explained_df,
        **{name: f"{INPUTS_COLUMN}[{index}]" for index, name in enumerate(output_cols)},
    ).drop(INPUTS_COLUMN)
