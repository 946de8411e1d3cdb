"""Build model inputs: the training table from the history, and the same columns for upcoming races.

Each runner's previous start is looked up once and then shared within the field to build the opponent
features, so a single lookup is enough regardless of the number of opponents.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from formline.functions.packing import pack_array_columns
from formline.functions.racing import HAS_RACE_KEY, label
from formline.operators.joins import COPARTITIONED_JOIN_CONF, prefilter_by_keys
from formline.operators.settings import WIDE_ROW_CONF, tuned
from formline.operators.sizing import get_shuffle_conf
from formline.operators.skew import HotKeys, find_hot_key_sets
from formline.plans.enrichment import (
    TrainerRate,
    enrich_complete_races,
    with_pre_race_features,
)
from formline.plans.lookups import with_opponents, with_previous_starts
from formline.plans.splits import build_split_column
from formline.plans.template import (
    STANDARD_TEMPLATE,
    ColumnRoles,
    FeatureTemplate,
    distinct,
    flag_of,
)
from formline.plans.trainers import (
    TRAINER_DAY_KEY,
    get_trainer_starts,
    with_prior_rate,
    with_trainer_name,
)
from formline.schema import (
    CARD_RACE_KEY,
    ENTRY_KEY,
    PREVIOUS_START_KEY,
    RACE_KEY,
    NULL_SENTINEL,
)
from formline.sources.scratch import materialize
from formline.sources.stored import StoredTable, store_table

ENTRY_ID_COLUMNS = ("entry_id", *ENTRY_KEY, "program_number")
CARD_ID_COLUMNS = ("card_row_id", "card_id", *ENTRY_KEY, "program_number")

# History columns required for lookups, opponents, trainer rates and labels, regardless of the template.
_REQUIRED_HISTORY_COLUMNS = (
    *ENTRY_ID_COLUMNS,
    *PREVIOUS_START_KEY,
    "rank_in_odds",
    "trainer_full_name",
    "official_final_position",
)


@dataclass(frozen=True)
class TrainingTable:
    """Model-ready rows with `target` and `split` columns, plus the column roles and the row count, if known."""

    rows: DataFrame
    roles: ColumnRoles
    size: int = 0

    def save(self, path: str, compact: bool = False) -> "TrainingTable":
        """Write the table partitioned by split, along with its column roles, and return the stored copy.

        A `compact` table has half the columns: missing values are stored as nulls, which `load` flags and fills.
        """
        table = StoredTable(
            self.rows.sparkSession, path, partition_by="split", rebalance=False
        )
        df, properties = self.rows, asdict(self.roles)
        if compact:
            properties["columns"], flag_columns = df.columns, set(
                map(flag_of, self.roles.features)
            )
            restore_null_exprs = {
                name: f"{sentinel_to_null_expr(name)} AS {name}"
                for name in self.roles.numeric_features
            }
            df = df.selectExpr(
                *(
                    restore_null_exprs.get(name, name)
                    for name in df.columns
                    if name not in flag_columns
                )
            )
        with tuned(
            table.spark, WIDE_ROW_CONF | get_shuffle_conf(table.spark, self.size)
        ):
            table.replace(df, properties=properties)
        return self.load(table.spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrainingTable":
        """Read a saved table."""
        table = StoredTable(spark, path)
        df, properties = table.read(), table.properties()
        columns = properties.pop("columns", None)
        roles = ColumnRoles(**properties)
        return cls(
            (
                flag_and_fill_nulls(df, roles.features).selectExpr(*columns)
                if columns
                else df
            ),
            roles,
        )

    def labelled(self, *splits: str) -> DataFrame:
        """Return the rows in the given splits that have a non-null `target`."""
        return self.rows.filter(self.rows.split.isin(*splits)).filter(
            "target IS NOT NULL"
        )


def prepare_history(
    entries: DataFrame,
    trainer_rate: TrainerRate = "running",
    template: FeatureTemplate = STANDARD_TEMPLATE,
    path: str | None = None,
) -> DataFrame:
    """Enrich the entries and write only the columns the template needs to a table at `path` or to scratch storage.

    The history is materialized because it feeds both sides of the previous-start join and the card features.
    """
    columns = get_history_columns(template)
    enriched = enrich_complete_races(entries, trainer_rate, columns)
    _require_columns(enriched, columns)
    history = enriched.selectExpr(*columns)
    with tuned(
        entries.sparkSession,
        COPARTITIONED_JOIN_CONF
        | WIDE_ROW_CONF
        | get_shuffle_conf(entries.sparkSession, entries.count()),
    ):
        return store_table(history, path) if path else materialize(history, "history")


def get_history_columns(template: FeatureTemplate = STANDARD_TEMPLATE) -> list[str]:
    """Return the history columns required for a template."""
    return distinct(
        _REQUIRED_HISTORY_COLUMNS, template.current_columns, template.past_columns
    )


def build_entry_features(
    history: DataFrame,
    template: FeatureTemplate = STANDARD_TEMPLATE,
    leading: Sequence[str] = (),
) -> DataFrame:
    """Build features for every historical runner with a complete race key, leaving missing values null.

    `leading` lists extra columns to keep, which must be constant within a race. With at most one lag, each
    task's output is sorted by them, so a write partitioned by them does not need to re-sort the wide rows.
    """
    runners = history.filter(HAS_RACE_KEY)
    field = (*leading, *RACE_KEY)
    hot_fields, hot_previous_starts = find_hot_key_sets(
        runners, [field, PREVIOUS_START_KEY]
    )
    features = _with_lag_and_opponent_features(
        runners, history, template, field, "entry_id", hot_fields, hot_previous_starts
    )
    return features.selectExpr(
        *distinct(
            ENTRY_ID_COLUMNS, ["official_final_position"], template.features, leading
        )
    )


def build_training_table(
    history: DataFrame,
    target_type: str = "place",
    template: FeatureTemplate = STANDARD_TEMPLATE,
) -> TrainingTable:
    """Build the features, null flags, label and chronological split from an enriched history."""
    target_expr = label(target_type)
    features = build_entry_features(
        history.withColumn("split", build_split_column(history)),
        template,
        leading=["split"],
    )
    df = flag_and_fill_nulls(features, template.features).selectExpr(
        "* EXCEPT (split)", f"{target_expr} AS target", "split"
    )
    return TrainingTable(
        df, ColumnRoles.of(df.schema, template.features), history.count()
    )


def build_card_features(
    cards: DataFrame,
    history: DataFrame,
    template: FeatureTemplate = STANDARD_TEMPLATE,
    trainer_days: DataFrame | None = None,
) -> DataFrame:
    """Build the training table's model inputs for typed card rows with a complete race key; `target` is a dummy 0.

    Fields are keyed by card and race, so cards never affect each other. Current trainer rates use only
    the days before the race. For small sets of cards, the history is filtered at scan time
    and only the matching rows are shuffled.

    Args:
        cards: Typed card rows.
        history: The result of `prepare_history`.
        template: The features to build.
        trainer_days: Optional daily totals of `get_trainer_starts(history)`, for reuse across batches of cards.
    """
    valid_cards = with_trainer_name(cards.filter(HAS_RACE_KEY))
    hot_fields, hot_previous_starts, hot_trainers = find_hot_key_sets(
        valid_cards, [CARD_RACE_KEY, PREVIOUS_START_KEY, TRAINER_DAY_KEY]
    )
    cards_with_rates = with_card_trainer_rates(
        valid_cards,
        get_trainer_starts(history) if trainer_days is None else trainer_days,
        hot_trainers,
    )
    runners = with_pre_race_features(
        cards_with_rates, CARD_RACE_KEY, "card_row_id", hot=hot_fields
    )
    filtered_history = _filter_reachable_starts(history, valid_cards, template.lags)
    features = _with_lag_and_opponent_features(
        runners,
        filtered_history,
        template,
        CARD_RACE_KEY,
        "card_row_id",
        hot_fields,
        hot_previous_starts,
    )
    model_inputs = flag_and_fill_nulls(
        features.selectExpr(*distinct(CARD_ID_COLUMNS, template.features)),
        template.features,
    )
    return model_inputs.selectExpr("*", "0L AS target")


def with_card_trainer_rates(
    cards: DataFrame, trainer_starts: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add each card runner's trainer name and rate, using the `get_trainer_starts` rows before the race day."""
    trainer_key = ["trainer_full_name"]
    runners = with_trainer_name(cards)
    return with_prior_rate(
        runners,
        prefilter_by_keys(trainer_starts, trainer_key, runners.select(*trainer_key)),
        "card_row_id",
        hot,
    )


def with_null_flags(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a 0/1 null indicator column for each feature."""
    return df.selectExpr(
        "*", *(f"bigint({name} IS NULL) AS {flag_of(name)}" for name in features)
    )


def fill_missing(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fill nulls with the sentinel in the numeric features present in `df`. String columns are left unchanged."""
    numeric_features = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }.intersection(features)
    fill_exprs = {
        name: f"coalesce({name}, {NULL_SENTINEL}) AS {name}"
        for name in numeric_features
    }
    return df.selectExpr(*(fill_exprs.get(name, name) for name in df.columns))


def flag_and_fill_nulls(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Flag missing values before filling them, so a real -999 can be distinguished from the sentinel."""
    return fill_missing(with_null_flags(df, features), features)


def sentinel_to_null_expr(feature: str) -> str:
    """Return a SQL expression that restores the nulls in a filled feature."""
    return f"if({flag_of(feature)} = 1, NULL, {feature})"


def pack_features(
    df: DataFrame, template: FeatureTemplate = STANDARD_TEMPLATE
) -> DataFrame:
    """Pack a feature table's repeated columns into arrays, ordered by opponent, then lag, then point of call.

    Any null flags are packed into `null_flags`, sorted by column name.
    """
    lag_prefix = "recent_0" if template.lags == 1 else "recent"
    column_groups: dict[str, list[str]] = {}
    for name in template.previous_start:
        group = (
            "positions"
            if name.endswith("_position")
            else "lengths" if name.endswith("_lengths") else name
        )
        column_groups.setdefault(group, []).append(name)
    array_columns = {
        **{
            f"{lag_prefix}_{group}": template.per_lag(names)
            for group, names in column_groups.items()
        },
        **{f"opp_{name}": template.per_opponent([name]) for name in template.opponent},
        **{
            f"opp_{lag_prefix}_{name}": template.per_opponent(template.per_lag([name]))
            for name in template.opponent_previous_start
        },
        "null_flags": sorted(
            set(map(flag_of, template.features)).intersection(df.columns)
        ),
    }
    return pack_array_columns(
        df,
        {name: columns for name, columns in array_columns.items() if len(columns) > 1},
    )


def _filter_reachable_starts(
    history: DataFrame, cards: DataFrame, lags: int
) -> DataFrame:
    if lags > 1:
        return prefilter_by_keys(history, ["horse_name"], cards.select("horse_name"))
    # Each history file is sorted by date, so a pushed-down date filter lets the scan skip most of the data.
    date_literals = [
        f"DATE '{day}'"
        for (day,) in cards.select("last_pp_race_date").dropna().distinct().collect()
    ]
    return prefilter_by_keys(
        history.filter(f"race_date IN ({', '.join(date_literals) or 'NULL'})"),
        ENTRY_KEY,
        cards.select(*PREVIOUS_START_KEY),
    )


def _with_lag_and_opponent_features(
    runners: DataFrame,
    history: DataFrame,
    template: FeatureTemplate,
    field: Sequence[str],
    row_id: str,
    hot_fields: HotKeys,
    hot_previous_starts: HotKeys,
) -> DataFrame:
    _require_columns(runners, template.current_columns)
    _require_columns(history, template.past_columns)
    runners_with_lags = with_previous_starts(
        runners,
        history,
        template.past_columns,
        template.lags,
        row_id=row_id,
        hot=hot_previous_starts,
    )
    opponent_columns = [
        *template.opponent,
        *template.per_lag(template.opponent_previous_start),
    ]
    wide = template.lags > 1
    return with_opponents(
        runners_with_lags,
        opponent_columns,
        template.opponents,
        field=field,
        row_id=row_id,
        hot=hot_fields,
        wide=wide,
    )


def _require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    missing_columns = sorted(set(columns) - set(df.columns))
    if missing_columns:
        raise ValueError(
            f"The feature template names columns that are not computed: {', '.join(missing_columns)}"
        )
