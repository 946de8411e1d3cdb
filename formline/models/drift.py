"""Measure daily feature and score drift from the training baseline with the population stability index (PSI)."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from formline.functions.expressions import (
    array_of,
    with_expressions,
    aliased_columns,
    quoted,
)
from formline.operators.joins import lookup_join
from formline.operators.windows import with_window_aggregates
from formline.plans.features import sentinel_to_null_expr
from formline.plans.template import ColumnRoles
from formline.sources.scratch import materialize
from formline.sources.stored import StoredTable

# The conventional threshold for a significant distribution shift.
PSI_THRESHOLD = 0.25

# Smooth daily counts with this many pseudo-rows in the baseline's proportions to reduce noise on low-volume days.
_SMOOTHING_ROWS = 100
_MIN_PROPORTION = 1e-6
_SCORE_COLUMN = "probability"
_MISSING_BIN = "'missing'"


@dataclass(frozen=True)
class Baseline:
    """The feature and score distributions of the scored training data.

    Attributes:
        roles: The column roles that identify the features.
        deciles: The exact deciles of each numeric feature, then of the score; empty if it is always missing.
        shares: The proportion (`share`) of rows in each `bin` of each `variable`, an index into the numeric
            variables followed by the categorical ones. Every category has a bin, so this grows with cardinality.
    """

    roles: ColumnRoles
    deciles: list[list[float]]
    shares: DataFrame

    @classmethod
    def fit(cls, scored_df: DataFrame, roles: ColumnRoles) -> "Baseline":
        """Fit a baseline on rows with the features and a `probability`. The input is scanned three times."""
        numeric_exprs = _numeric_exprs(roles)
        values_df = scored_df.selectExpr(
            f"posexplode({array_of(numeric_exprs)}) AS (variable, value)"
        )
        value_counts_df = materialize(
            values_df.groupBy("variable", "value").agg(*aliased_columns(n="count(*)")),
            "levels",
        )
        deciles = _compute_deciles(value_counts_df, len(numeric_exprs))
        # Bin each distinct numeric value only once, weighted by its count.
        numeric_df = value_counts_df.selectExpr(
            "variable", f"{_bin_expr('value', 'NULL', deciles)} AS bin", "n"
        )
        categorical_df = scored_df.selectExpr(
            f"posexplode({array_of(roles.categorical)}) AS (position, text)"
        )
        categorical_df = with_expressions(
            categorical_df, variable=f"position + {len(numeric_exprs)}"
        )
        categorical_df = categorical_df.selectExpr(
            "variable",
            f"{_bin_expr('double(NULL)', 'text', deciles)} AS bin",
            "1L AS n",
        )
        bins = numeric_df.union(categorical_df).groupBy("variable", "bin")
        return cls(
            roles,
            deciles,
            bins.agg(*aliased_columns(share=f"sum(n) / {max(scored_df.count(), 1)}")),
        )

    def save(self, path: str) -> None:
        """Save the bin proportions, with the roles and deciles as table properties."""
        properties = {"roles": asdict(self.roles), "deciles": self.deciles}
        StoredTable(self.shares.sparkSession, path).replace(
            self.shares, properties=properties
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Baseline":
        """Load a saved baseline."""
        table = StoredTable(spark, path)
        properties = table.properties()
        return cls(
            ColumnRoles(**properties["roles"]), properties["deciles"], table.read()
        )

    def daily_drift(self, scored_df: DataFrame) -> DataFrame:
        """Return the PSI for each `race_date` and feature, along with the PSI of that day's scores."""
        counts = _assign_bins(scored_df, self.roles, self.deciles).groupBy(
            "race_date", "variable", "bin"
        )
        counts = materialize(counts.agg(*aliased_columns(n="count(*)")), "daily-bins")
        daily_totals_df = materialize(
            counts.groupBy("race_date", "variable").agg(
                *aliased_columns(card_rows="sum(n)")
            ),
            "days",
        )
        # Each variable has one row per day, so the join fan-out of a baseline bin is bounded by the number of days.
        expected_df = lookup_join(
            self.shares, daily_totals_df, ["variable"], "inner", spread_by=["bin"]
        )
        observed_df = lookup_join(
            counts,
            daily_totals_df,
            ["race_date", "variable"],
            "inner",
            spread_by=["bin"],
        )
        bins = expected_df.unionByName(observed_df, allowMissingColumns=True).groupBy(
            *daily_totals_df.columns, "bin"
        )
        bins = bins.agg(
            *aliased_columns(share="coalesce(sum(share), 0D)", n="coalesce(sum(n), 0)")
        )

        expected_share = f"greatest(share, {_MIN_PROPORTION}D)"
        observed_share = f"greatest((n + {_SMOOTHING_ROWS} * share) / (card_rows + {_SMOOTHING_ROWS}), {_MIN_PROPORTION}D)"
        metrics = aliased_columns(
            missing_share=f"sum(if(bin = {_MISSING_BIN}, n, 0)) / card_rows",
            psi=f"sum(({observed_share} - {expected_share}) * ln({observed_share} / {expected_share}))",
            has_baseline="max(share) > 0",
        )
        names_array = array_of(
            map(
                quoted,
                (*self.roles.numeric_features, _SCORE_COLUMN, *self.roles.categorical),
            )
        )
        psi_df = with_expressions(
            bins.groupBy(*daily_totals_df.columns).agg(*metrics).filter("has_baseline"),
            feature=f"{names_array}[variable]",
        )
        report_df = with_expressions(
            psi_df,
            score_psi=f"max(if(feature = '{_SCORE_COLUMN}', psi, NULL)) OVER (PARTITION BY race_date)",
        )
        drift_exprs = (
            f"psi > {PSI_THRESHOLD} AS drifted",
            "score_psi",
            f"score_psi > {PSI_THRESHOLD} AS needs_refit",
        )
        return report_df.filter(f"feature != '{_SCORE_COLUMN}'").selectExpr(
            "race_date", "feature", "card_rows", "missing_share", "psi", *drift_exprs
        )


def _numeric_exprs(roles: ColumnRoles) -> list[str]:
    return [
        *(
            f"double({sentinel_to_null_expr(feature)})"
            for feature in roles.numeric_features
        ),
        _SCORE_COLUMN,
    ]


def _compute_deciles(
    value_counts_df: DataFrame, num_variables: int
) -> list[list[float]]:
    """Compute exact deciles, where decile k is the first value whose cumulative count reaches k/10 of the total."""
    non_null_df = value_counts_df.filter("value IS NOT NULL")
    cumulative_df = with_window_aggregates(
        non_null_df,
        ["variable"],
        ["value"],
        running={"up_to": "n"},
        totals={"total": "sum(n)"},
    )
    decile_ranks_expr = "filter(sequence(1, 9), k -> k * total > 10 * (up_to - n) AND k * total <= 10 * up_to)"
    deciles = [[] for _ in range(num_variables)]
    for variable, _, value in sorted(
        cumulative_df.selectExpr(
            "variable", f"explode({decile_ranks_expr})", "value"
        ).collect()
    ):
        deciles[variable].append(value)
    return deciles


def _assign_bins(
    df: DataFrame, roles: ColumnRoles, deciles: list[list[float]]
) -> DataFrame:
    """Explode each row into one (`race_date`, `variable`, `bin`) row per variable."""
    structs = [
        f"struct({expr} AS number, string(NULL) AS text)"
        for expr in _numeric_exprs(roles)
    ]
    structs += [
        f"struct(double(NULL) AS number, {name} AS text)" for name in roles.categorical
    ]
    return df.selectExpr(
        "race_date", f"posexplode({array_of(structs)}) AS (variable, cell)"
    ).selectExpr(
        "race_date",
        "variable",
        f"{_bin_expr('cell.number', 'cell.text', deciles)} AS bin",
    )


def _bin_expr(numeric_expr: str, category_expr: str, deciles: list[list[float]]) -> str:
    """Build an expression that bins a `variable` by category, falling back to the decile of its numeric value."""
    edges = array_of(
        array_of(f"double('{edge!r}')" for edge in variable_deciles or [0.0] * 9)
        for variable_deciles in deciles
    )
    bin_index = " + ".join(
        f"int({numeric_expr} - get({edges}, variable)[{index}] > 1e-9)"
        for index in range(9)
    )
    return f"coalesce('=' || {category_expr}, string({bin_index}), {_MISSING_BIN})"
