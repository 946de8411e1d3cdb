"""Encode a table's model inputs as a single numeric feature vector that any of the learners can use."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import compress
from operator import call

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from formline.functions.expressions import with_expressions, aliased_columns
from formline.models.categories import FOLDS, CategoryRates
from formline.operators.concurrency import in_parallel
from formline.operators.settings import WIDE_ROW_CONF, tuned
from formline.plans.template import ColumnRoles, flag_of
from formline.schema import RACE_KEY

INPUTS_COLUMN = "inputs"

_RACE_FOLD = f"pmod(xxhash64({', '.join(RACE_KEY)}), {FOLDS})"

# Fixed factors bring categorical encodings to the scale of z-scores. Standardizing them would amplify noise.
_RATE_SCALE = 5
_RARITY_SCALE = 0.1

# Inference batch size, chosen so that a model's temporary arrays fit in the CPU cache.
_BATCH_ROWS = 1_000

_MOMENTS_SCHEMA = (
    "position bigint, n bigint, mean double, squares double, low double, high double"
)


def as_matrix(inputs: pa.ListArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row each. Null elements become NaN."""
    values = inputs.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(inputs), len(values) // len(inputs))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def observed_value_expr(feature: str) -> str:
    """Build an expression that casts an imputed numeric feature to double; null if it was missing or is not finite."""
    return f"if({flag_of(feature)} = 0 AND {_is_finite(f'double({feature})')}, double({feature}), NULL)"


@dataclass(frozen=True)
class EncodedRows:
    """Lazily encoded rows. Feature vectors are assembled in the task that uses them to avoid transferring them.

    Attributes:
        rows: The input rows, including any helper columns needed for encoding.
        kept: The original columns, without the helpers.
        arguments: The SQL expressions whose results are passed to `assemble`.
        assemble: Converts a batch of argument columns to a matrix with one feature vector per row.
        tasks: An optional limit on training tasks, for when training needs fewer tasks than reading.
    """

    rows: DataFrame
    kept: list[str]
    arguments: list[str]
    assemble: Callable[..., np.ndarray]
    tasks: int | None = None

    @classmethod
    def of(cls, rows: "DataFrame | EncodedRows") -> "EncodedRows":
        """Wrap a DataFrame that already has an `inputs` array column, or return `EncodedRows` unchanged."""
        return (
            rows
            if isinstance(rows, cls)
            else cls(rows, rows.columns, [INPUTS_COLUMN], as_matrix)
        )

    def with_inputs(self) -> DataFrame:
        """Return the rows with their feature vectors in the `inputs` column."""
        return self._with_arrays(self.assemble, "array<float>")

    def apply(self, function: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
        """Apply a function to the feature matrix in batches and store each row's output array in `inputs`."""
        assemble = self.assemble

        def apply_in_batches(*columns: pa.Array) -> np.ndarray:
            inputs = assemble(*columns)
            batches = np.split(inputs, range(_BATCH_ROWS, len(inputs), _BATCH_ROWS))
            return np.vstack(
                [function(np.ascontiguousarray(batch, np.float64)) for batch in batches]
            )

        return self._with_arrays(apply_in_batches, "array<double>")

    def _with_arrays(
        self, function: Callable[..., np.ndarray], array_type: str
    ) -> DataFrame:
        def compute_arrays(*columns: pa.Array) -> pa.Array:
            return matrix_to_list_array(function(*columns))

        helper_cols = set(self.rows.columns) - set(self.kept)
        inputs = arrow_udf(compute_arrays, array_type)(*map(F.expr, self.arguments))
        return self.rows.withColumn(INPUTS_COLUMN, inputs).drop(*helper_cols)


@dataclass(frozen=True)
class Scaling:
    """The mean and population standard deviation of each variable; None if it was never observed."""

    centers: list[float | None]
    spreads: list[float | None]

    @classmethod
    def fit(cls, df: DataFrame, exprs: Sequence[str]) -> "Scaling":
        """Compute scaling statistics over the finite values of these double expressions in a single pass."""
        return cls.fit_derived(df, exprs, partial(map, _to_numpy), len(exprs))

    @classmethod
    def fit_derived(
        cls, df: DataFrame, exprs: Sequence[str], transform: Callable, num_outputs: int
    ) -> "Scaling":
        """Like `fit`, but for the `num_outputs` arrays that `transform` derives from each batch's columns."""

        def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if records := list(_compute_moments(transform(batch.columns))):
                    yield pa.RecordBatch.from_pylist(records)

        scaling = cls([None] * num_outputs, [None] * num_outputs)
        if not exprs:
            return scaling
        columns = (f"double({expr}) AS _{index}" for index, expr in enumerate(exprs))
        partials_df = df.selectExpr(*columns).mapInArrow(summarize, _MOMENTS_SCHEMA)
        window_clause = "OVER (PARTITION BY position)"
        partials_df = with_expressions(
            partials_df,
            overall=f"sum(n * mean) {window_clause} / sum(n) {window_clause}",
        )
        # Merging partial aggregates can give a constant a standard deviation of 1e-16, so detect constants by range.
        mean = "if(min(low) = max(high), min(low), first(overall))"
        stddev = "if(min(low) = max(high), 0D, sqrt(sum(squares + n * pow(mean - overall, 2)) / sum(n)))"
        moments_df = partials_df.groupBy("position").agg(
            *aliased_columns(center=mean, spread=stddev)
        )
        with tuned(df.sparkSession, WIDE_ROW_CONF):
            stats = moments_df.collect()
        for position, mean, stddev in stats:
            scaling.centers[position], scaling.spreads[position] = mean, stddev
        return scaling

    def standardize(self, exprs: Sequence[str]) -> list[str]:
        """Build z-score expressions, which return 0 for nulls and for variables that were constant during fitting."""
        return [
            f"coalesce(({expr} - ({mean!r}D)) / {stddev!r}D, 0D)" if stddev else "0D"
            for expr, mean, stddev in zip(
                exprs, self.centers, self.spreads, strict=True
            )
        ]


@dataclass(frozen=True)
class Encoder:
    """A feature encoder fitted on the labelled training rows.

    Numeric features are asinh-transformed, since odds, purses and layoffs have long tails, and then standardized.
    Missing values are mean-imputed and flagged; the -999 sentinel never reaches a learner.
    Categories are encoded by their label rate's deviation from the overall rate, and by their rarity.
    Flags that were constant in training stay at 0, like constant numeric features, as their effect is unknown.
    """

    input_types: dict[str, str]
    numeric_features: list[str]
    scaling: Scaling
    varying_flags: list[str]
    categories: CategoryRates

    @classmethod
    def fit(cls, train_df: DataFrame, roles: ColumnRoles) -> "Encoder":
        """Fit the scaling statistics and category rates using only these rows."""
        dtypes = dict(train_df.dtypes)
        numeric = roles.numeric_features
        flags = list(map(flag_of, roles.features))
        exprs = _raw_value_exprs(numeric, roles.categorical)
        transform = partial(_iter_values_and_flags, len(numeric))
        fit_scaling = partial(
            Scaling.fit_derived, train_df, exprs, transform, len(numeric) + len(flags)
        )
        fit_categories = partial(
            CategoryRates.fit, train_df, roles.categorical, _RACE_FOLD
        )
        stats, categories = in_parallel(
            train_df.sparkSession, call, (fit_scaling, fit_categories)
        )
        return cls(
            input_types={name: dtypes[name] for name in roles.inputs},
            numeric_features=numeric,
            scaling=Scaling(
                stats.centers[: len(numeric)], stats.spreads[: len(numeric)]
            ),
            varying_flags=list(compress(flags, stats.spreads[len(numeric) :])),
            categories=categories,
        )

    def save(self, path: str) -> dict:
        """Save the category rates under `path` and return the other fields as a JSON-serializable dict."""
        self.categories.save(f"{path}/categories")
        metadata = {
            name: getattr(self, name)
            for name in ("input_types", "numeric_features", "varying_flags")
        }
        return {**metadata, "scaling": asdict(self.scaling)}

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict) -> "Encoder":
        """Load an encoder from `path` and the metadata returned by `save`."""
        categories = CategoryRates.load(spark, f"{path}/categories")
        return cls(
            **{
                **metadata,
                "scaling": Scaling(**metadata["scaling"]),
                "categories": categories,
            }
        )

    @property
    def sources(self) -> list[str]:
        """The source feature of each element in the feature vector."""
        return 2 * self.numeric_features + 3 * self.categories.features

    def prepare(self, df: DataFrame, in_sample_expr: str | None = None) -> EncodedRows:
        """Validate the input columns against the fitted schema and return lazily encoded rows.

        `in_sample_expr` matches the rows used for fitting, whose own labels must be excluded to avoid target leakage.
        """
        dtypes = dict(df.dtypes)
        mismatches = [
            f"{name} ({expected})"
            for name, expected in self.input_types.items()
            if dtypes.get(name) != expected
        ]
        if mismatches:
            raise ValueError(
                f"Model inputs are missing or have another type: {', '.join(mismatches)}"
            )
        return self._prepare(df, in_sample_expr)

    def encode(self, df: DataFrame, in_sample_expr: str | None = None) -> DataFrame:
        """Validate the schema with `prepare` and add the `inputs` array column."""
        return self.prepare(df, in_sample_expr).with_inputs()

    def encode_unchecked(
        self, df: DataFrame, in_sample_expr: str | None = None
    ) -> DataFrame:
        """Like `encode`, but without schema validation, so numeric features may have any type."""
        return self._prepare(df, in_sample_expr).with_inputs()

    def _prepare(self, df: DataFrame, in_sample_expr: str | None) -> EncodedRows:
        numeric = self.numeric_features
        categorical = self.categories.features
        means = self.scaling.centers
        stddevs = self.scaling.spreads
        varying_mask = [
            flag_of(feature) in self.varying_flags
            for feature in (*numeric, *categorical)
        ]
        exprs = _raw_value_exprs(numeric, categorical)
        num_numeric = len(numeric)
        vector_size = len(self.sources)
        fold_expr = (
            f"if({in_sample_expr}, {_RACE_FOLD}, NULL)" if in_sample_expr else "NULL"
        )
        prepared_df, lookup_keys, look_up_rates = self.categories.for_batches(
            df, fold_expr
        )

        def assemble(*columns: pa.Array) -> np.ndarray:
            inputs = np.zeros((vector_size, len(columns[0])), np.float32)
            z_scores, flags, rate_deviations, rarities = np.split(
                inputs, np.cumsum([num_numeric, len(varying_mask), len(categorical)])
            )
            values_and_flags = _iter_values_and_flags(
                num_numeric, columns[: len(exprs)]
            )
            for out, mean, stddev, values in zip(
                z_scores, means, stddevs, values_and_flags, strict=False
            ):
                if stddev:
                    out[:] = np.where(np.isfinite(values), (values - mean) / stddev, 0)
            for out, is_varying, flag in zip(
                flags, varying_mask, values_and_flags, strict=True
            ):
                out[:] = flag if is_varying else 0
            total_count, prior, counts, rates = look_up_rates(*columns[len(exprs) :])
            rate_deviations[:] = _RATE_SCALE * (rates - prior)
            rarities[:] = _RARITY_SCALE * np.log((total_count + 1) / (counts + 1))
            return inputs.T

        return EncodedRows(prepared_df, df.columns, [*exprs, *lookup_keys], assemble)


def _is_finite(expr: str) -> str:
    return f"abs({expr}) < double('Infinity')"


def _to_numpy(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _raw_value_exprs(numeric: Sequence[str], categorical: Sequence[str]) -> list[str]:
    """Build expressions for numeric values and categorical flags. Nulls encode numeric flags to avoid sending them."""
    numeric_exprs = (
        f"if({flag_of(name)} = 0, coalesce(double({name}), double('NaN')), NULL)"
        for name in numeric
    )
    return [*numeric_exprs, *map(flag_of, categorical)]


def _iter_values_and_flags(count: int, raw: Sequence[pa.Array]) -> Iterator[np.ndarray]:
    """Yield the asinh of the `count` numeric columns in a `_raw_value_exprs` batch (NaN if missing), then all flags."""
    yield from (np.arcsinh(_to_numpy(column)) for column in raw[:count])
    yield from (
        _to_numpy(column.is_null()).astype(np.float64) for column in raw[:count]
    )
    yield from map(_to_numpy, raw[count:])


def _compute_moments(columns: Iterable[np.ndarray]) -> Iterator[dict]:
    """Yield the count, mean, sum of squared deviations and range of each column's finite values, if it has any."""
    for position, column in enumerate(columns):
        if len(values := column[np.isfinite(column)]):
            mean = values.mean()
            low = values.min()
            high = values.max()
            sum_squares = np.square(values - mean).sum()
            yield {
                "position": position,
                "n": len(values),
                "mean": mean,
                "squares": sum_squares,
                "low": low,
                "high": high,
            }
