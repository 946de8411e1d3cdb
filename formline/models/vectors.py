"""Export features for models trained outside Spark: standardized numeric values and integer-encoded categories.

Category cardinality grows with the data, so the vocabulary is stored as a table.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from formline.functions.expressions import (
    array_of,
    with_expressions,
    aliased_columns,
    quoted,
)
from formline.models.encoding import Scaling
from formline.operators.joins import lookup_join
from formline.operators.skew import find_hot_keys
from formline.operators.windows import with_window_aggregates
from formline.plans.features import TrainingTable
from formline.plans.template import ColumnRoles
from formline.sources.scratch import materialize
from formline.sources.stored import StoredTable

# Features with at most this many categories are encoded with an array literal. Larger ones use a join.
MAX_LISTED = 100


def build_category_vocabulary(table: TrainingTable) -> DataFrame:
    """Return the train and holdout row counts and the `code` for each value of each categorical feature.

    Values seen in training are numbered from 1 in alphabetical order. Unseen values are encoded as 0, like null.
    """
    values_df = table.rows.unpivot(
        "split", table.roles.categorical, "feature", "category"
    ).filter("category IS NOT NULL")
    counts_df = values_df.groupBy("feature", "category").agg(
        *aliased_columns(
            train_rows="count_if(split = 'train')",
            holdout_rows="count_if(split != 'train')",
            seen_in_train="bool_or(split = 'train')",
        )
    )
    counts_df = materialize(counts_df, "categories")
    indexed_df = with_window_aggregates(
        counts_df, ["feature"], ["category"], running={"code": "int(seen_in_train)"}
    )
    return with_expressions(indexed_df, code="if(seen_in_train, code, 0)")


@dataclass(frozen=True)
class Vectorizer:
    """Scaling and category codes fitted on the train split. Imputed values are treated as observed values."""

    roles: ColumnRoles
    scaling: Scaling
    vocabulary: DataFrame

    @classmethod
    def fit(cls, table: TrainingTable) -> "Vectorizer":
        """Fit on the table's train split, including unlabelled rows."""
        scaling = Scaling.fit(
            table.rows.filter("split = 'train'"), _numeric_exprs(table.roles)
        )
        return cls(table.roles, scaling, build_category_vocabulary(table))

    def save(self, path: str) -> "Vectorizer":
        """Save the vocabulary, column roles and scaling, and return the reloaded vectorizer."""
        spark = self.vocabulary.sparkSession
        properties = {"roles": asdict(self.roles), "scaling": asdict(self.scaling)}
        StoredTable(spark, path).replace(self.vocabulary, properties=properties)
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vectorizer":
        """Load a saved vectorizer."""
        table = StoredTable(spark, path)
        properties = table.properties()
        return cls(
            ColumnRoles(**properties["roles"]),
            Scaling(**properties["scaling"]),
            table.read(),
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the `continuous` and `categorical` feature arrays, each ordered by column name."""
        train_vocab_df = self.vocabulary.filter("seen_in_train")
        categories_by_feature: dict[str, list[str]] = {
            name: [] for name in self.roles.categorical
        }
        for row in sorted(
            train_vocab_df.filter(f"code <= {MAX_LISTED + 1}").collect(),
            key=lambda row: row.code,
        ):
            categories_by_feature[row.feature].append(row.category)

        encoded_df, code_exprs = rows, []
        for name, categories in sorted(categories_by_feature.items()):
            if len(categories) <= MAX_LISTED:
                code_exprs.append(
                    f"coalesce(array_position({array_of(map(quoted, categories))}, {name}), 0)"
                )
            else:
                lookup_df = train_vocab_df.filter(f"feature = '{name}'").selectExpr(
                    f"category AS {name}", f"code AS _code_{name}"
                )
                encoded_df = lookup_join(
                    encoded_df,
                    lookup_df,
                    [name],
                    spread_by=rows.columns,
                    hot=find_hot_keys(rows, [name]),
                )
                code_exprs.append(f"coalesce(_code_{name}, 0)")
        continuous_expr = array_of(self.scaling.standardize(_numeric_exprs(self.roles)))
        return encoded_df.selectExpr(
            *rows.columns,
            f"{continuous_expr} AS continuous",
            f"{array_of(code_exprs)} AS categorical",
        )


def _numeric_exprs(roles: ColumnRoles) -> list[str]:
    return [f"double({name})" for name in sorted(roles.continuous)]
