"""Training, scoring and experiments. Models are always fitted on the point-in-time training table to avoid leakage."""

from pyspark.sql import DataFrame, SparkSession

from formline.functions.expressions import with_expressions
from formline.models import (
    correlations,
    experiments,
    explanation,
    promotion,
    recalibration,
    vectors,
    workflow,
)
from formline.models.categories import CategoryRates, with_race_folds
from formline.models.classifier import STACK, Classifier, fit_classifier
from formline.models.drift import Baseline
from formline.models.training import Stopping
from formline.operators.windows import with_row_number
from formline.plans.enrichment import SOURCE_COLUMNS
from formline.plans.features import (
    ENTRY_ID_COLUMNS,
    build_card_features,
    build_training_table,
    get_history_columns,
    prepare_history,
)
from formline.plans.template import STANDARD_TEMPLATE
from formline.queries.dataset import (
    leak_free_history,
    build_merged_history,
    resolve_output_folder,
    stored_training_table,
    unpack_charts,
    unpack_csv,
    read_valid_cards,
)
from formline.schema import ENTRY_KEY, RACE_KEY
from formline.sources.scratch import materialize
from formline.sources.stored import StoredTable, store_table
from formline.sources.tables import read_entries, read_scores

_RUNNER_COLUMNS = (*RACE_KEY, "program_number", "horse_name")
_TRAIN_FILTER = "split = 'train'"
_PREDICTION_COLUMNS = ("probability", "target_prediction")
_DISPLAY_FEATURES = ("rank_in_odds", "trainer_win_pct", "recent_0_speed_rating")


def category_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save the category codes for the train split, also listing values seen only in later races."""
    table = build_training_table(prepare_history(read_entries(spark, data_dir)))
    return store_table(
        vectors.build_category_vocabulary(table),
        f"{resolve_output_folder(spark, output)}/vocabulary",
    )


def category_target_encoding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Target-encode categories as out-of-fold counts and smoothed top-3 rates, excluding each row's own race."""
    table = stored_training_table(leak_free_history(spark, data_dir))
    rows = with_race_folds(table)
    categorical_features = sorted(table.roles.categorical)
    encoder = CategoryRates.fit(
        rows.filter("split = 'train' AND target IS NOT NULL"),
        categorical_features,
        "fold",
    )
    encoder.save(f"{resolve_output_folder(spark, output)}/categories")
    return encoder.encode(rows, "fold").select(
        "entry_id", "split", "target", "fold", "prior", "counts", "rates"
    )


def feature_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a vectorizer on the train split and transform all rows into arrays of standardized values and category codes."""
    table = stored_training_table(prepare_history(read_entries(spark, data_dir)))
    vectorizer = vectors.Vectorizer.fit(table).save(
        f"{resolve_output_folder(spark, output)}/vectorizer"
    )
    return vectorizer.transform(table.rows).select(
        "entry_id", "split", "target", "continuous", "categorical"
    )


def train_classifier(
    spark: SparkSession,
    data_dir: str,
    learner: str = "linear",
    output: str | None = None,
) -> DataFrame:
    """Train a class-weighted top-3 classifier with early stopping and score the held-out races."""
    table = stored_training_table(leak_free_history(spark, data_dir))
    classifier = fit_classifier(table, [learner])
    workflow.save_model(spark, classifier, resolve_output_folder(spark, output))
    return classifier.score(table.rows.filter("split != 'train'")).select(
        "entry_id", "split", "target", *_PREDICTION_COLUMNS
    )


def stacked_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a linear model, boosted trees and a neural network, and score the eval races with each and their ensemble."""
    table = stored_training_table(leak_free_history(spark, data_dir))
    classifier = fit_classifier(table, STACK)
    workflow.save_model(spark, classifier, resolve_output_folder(spark, output))
    predictions = classifier.score(table.rows.filter("split = 'eval'"))
    return predictions.select(
        "entry_id",
        "target",
        "probability_1",
        "probability_2",
        "probability_3",
        *_PREDICTION_COLUMNS,
    )


def stack_training_log(
    spark: SparkSession,
    data_dir: str,
    stopping: Stopping = Stopping(),
    output: str | None = None,
) -> DataFrame:
    """Report each base learner's validation loss per round, stopping reason and selected round."""
    table = stored_training_table(leak_free_history(spark, data_dir))
    model_path = workflow.save_model(
        spark,
        fit_classifier(table, STACK, stopping=stopping),
        resolve_output_folder(spark, output),
    )
    return experiments.training_report(
        Classifier.load(spark, model_path), table.labelled("validation")
    )


def batch_score(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score the full history with a saved model. If `model_path` is omitted, fit and save one first."""
    table = stored_training_table(leak_free_history(spark, data_dir))
    output = resolve_output_folder(spark, output)
    classifier = Classifier.load(
        spark, model_path or workflow.save_model(spark, fit_classifier(table), output)
    )
    predictions = workflow.score_to_table(classifier, table.rows, f"{output}/scored")
    return predictions.select(
        *ENTRY_ID_COLUMNS, "split", "target", *_PREDICTION_COLUMNS
    )


def train_evaluate_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the stacked classifier, save it with its reports and return predictions for the eval races and cards."""
    entries = read_entries(spark, data_dir)
    cards = read_valid_cards(spark, data_dir)
    run = workflow.train_evaluate_score(
        entries,
        cards,
        "place",
        resolve_output_folder(spark, output),
        compact=not output,
    )
    eval_predictions = with_expressions(
        run.eval_predictions, source="'eval'", source_id="entry_id"
    )
    card_predictions = with_expressions(
        run.card_predictions,
        source="'card'",
        source_id="card_row_id",
        target="bigint(NULL)",
    )
    output_columns = (
        "source",
        "source_id",
        *_RUNNER_COLUMNS,
        "target",
        *_PREDICTION_COLUMNS,
    )
    return eval_predictions.select(*output_columns).union(
        card_predictions.select(*output_columns)
    )


def charts_to_card_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline: ingest XML charts and CSV cards, train a model and score every card runner."""
    charts_dir = unpack_charts(spark, data_dir)
    cards_dir = unpack_csv(spark, data_dir, "race_cards")
    run = workflow.predict_from_charts(
        spark, charts_dir, cards_dir, "place", resolve_output_folder(spark, output)
    )
    return run.card_predictions.select(
        "card_row_id",
        "card_id",
        *_RUNNER_COLUMNS,
        *_DISPLAY_FEATURES,
        *_PREDICTION_COLUMNS,
    )


def focal_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear top-3 model with focal loss and return each numeric feature's weight."""
    return experiments.feature_weights(
        stored_training_table(leak_free_history(spark, data_dir))
    )


def tune_focal_params(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare six focal loss settings for the imbalanced win label on the validation split and save the best model."""
    report, best_model = experiments.tune_focal_loss(
        stored_training_table(leak_free_history(spark, data_dir), "win")
    )
    workflow.save_model(spark, best_model, resolve_output_folder(spark, output))
    return report


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check model stability over time by scoring each fifth of the races with a model trained on all earlier races."""
    return experiments.walk_forward(
        stored_training_table(leak_free_history(spark, data_dir))
    )


def feature_block_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature template block's contribution to validation AUC and Matthews correlation."""
    return experiments.block_ablation(
        stored_training_table(leak_free_history(spark, data_dir))
    )


def race_win_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win probabilities that sum to one in each eval race, and the expected returns at the given odds."""
    table = stored_training_table(leak_free_history(spark, data_dir), "win")
    return experiments.win_probabilities(
        experiments.fit_win_model(table), table.rows.filter("split = 'eval'")
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate numeric features with each other and with the label to find redundant or uninformative features."""
    return correlations.feature_correlations(
        stored_training_table(leak_free_history(spark, data_dir))
    )


def explain_card_predictions(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Attribute each card runner's score to the feature blocks. If `model_path` is omitted, fit a model first."""
    history = leak_free_history(spark, data_dir)
    table = stored_training_table(history)
    card_features = build_card_features(read_valid_cards(spark, data_dir), history)
    model_path = model_path or workflow.save_model(
        spark, fit_classifier(table), resolve_output_folder(spark, output)
    )
    baseline_runner = explanation.compute_baseline_runner(
        table.rows.filter(_TRAIN_FILTER), table.roles
    )
    blocks = STANDARD_TEMPLATE.blocks
    attributions = explanation.explain(
        Classifier.load(spark, model_path), card_features, baseline_runner, blocks
    )
    attribution_columns = (
        "probability",
        "base_probability",
        *(f"{block}_effect" for block in blocks),
    )
    return attributions.select(
        "card_row_id", "card_id", *_RUNNER_COLUMNS, "rank_in_odds", *attribution_columns
    )


def prediction_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report daily drift of card features and scores from the training baseline, and whether retraining is needed."""
    history = leak_free_history(spark, data_dir)
    output = resolve_output_folder(spark, output)
    table = stored_training_table(history)
    card_features = build_card_features(read_valid_cards(spark, data_dir), history)
    model_path = workflow.save_model(spark, fit_classifier(table), output)
    classifier = Classifier.load(spark, model_path)
    train_scores = materialize(
        classifier.score(table.rows.filter(_TRAIN_FILTER)), "train-scores"
    )
    Baseline.fit(train_scores, table.roles).save(f"{model_path}/baseline")
    report = Baseline.load(spark, f"{model_path}/baseline").daily_drift(
        classifier.score(card_features)
    )
    return store_table(report, f"{output}/drift")


def recalibrate_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Calibrate each retired model's scores to the outcome rates observed in earlier races."""
    scores = recalibration.with_score_split(read_scores(spark, data_dir))
    output = resolve_output_folder(spark, output)
    calibration_maps = store_table(
        recalibration.fit_calibration_maps(scores.filter(_TRAIN_FILTER)),
        f"{output}/calibration_maps",
    )
    calibrated_scores = store_table(
        recalibration.apply_calibration_maps(scores, calibration_maps),
        f"{output}/calibrated",
    )
    output_columns = (
        "target",
        "probability",
        "split",
        "fit_rows",
        "calibrated_probability",
    )
    return calibrated_scores.select(
        *recalibration.CALIBRATION_KEY, *ENTRY_KEY, *output_columns
    )


def refit_and_promote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge new charts, retrain, and return incumbent and challenger eval scores with the promotion decision."""
    output, lineage_columns = resolve_output_folder(spark, output), (
        "origin",
        "origin_id",
        "entry_seq",
    )
    merged_history = with_expressions(
        build_merged_history(spark, data_dir, output), is_new="origin != 'history'"
    )
    unused_columns = set(merged_history.columns) - {
        *lineage_columns,
        *SOURCE_COLUMNS,
        *get_history_columns(),
    }
    entries = materialize(
        with_row_number(merged_history, ("is_new", *lineage_columns), "entry_id").drop(
            *unused_columns
        ),
        "entries",
    )
    incumbent_table, challenger_table = map(
        stored_training_table,
        (leak_free_history(spark, data_dir), prepare_history(entries, "prior_days")),
    )
    incumbent_path, challenger_path = (
        workflow.save_model(spark, fit_classifier(table), output)
        for table in (incumbent_table, challenger_table)
    )

    eval_rows = challenger_table.rows.filter("split = 'eval'").join(
        entries.select("entry_id", *lineage_columns), "entry_id"
    )
    comparison = promotion.contest(
        incumbent_path,
        challenger_path,
        eval_rows,
        StoredTable(spark, f"{output}/decisions"),
    )
    comparison_columns = (
        f"{role}_{measure}"
        for measure in ("probability", "loss")
        for role in ("incumbent", "challenger")
    )
    return comparison.select(
        *lineage_columns,
        *ENTRY_KEY,
        "target",
        *_DISPLAY_FEATURES,
        *comparison_columns,
        "promoted",
    )
