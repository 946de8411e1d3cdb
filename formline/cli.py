"""The command line: ingest charts, train and predict, score new cards, or run any query."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from formline.functions.racing import TARGET_TYPES
from formline.models.classifier import LEARNERS, STACK, Classifier
from formline.models.training import Stopping
from formline.models.workflow import predict_from_charts, score_to_table
from formline.plans.features import build_card_features, prepare_history
from formline.plans.ingest import (
    ingest_charts,
    ingest_snapshot,
    load_cards,
    with_entry_ids,
)
from formline.plans.template import STANDARD_TEMPLATE, FeatureTemplate
from formline.queries.catalog import get_all_queries
from formline.schema import RACE_KEY
from formline.session import build_session
from formline.sources.selector import STANDARD_SELECTOR, Selector
from formline.sources.stored import StoredTable

# Enough for a day's racing at a track. The stored table has every runner.
_MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    arguments.run(arguments)


def _ingest(arguments: argparse.Namespace) -> None:
    """Load a chart folder or a CSV snapshot into <output>/entries."""
    spark = build_session(arguments.master)
    if arguments.charts:
        entries = ingest_charts(
            spark,
            arguments.charts,
            arguments.output,
            arguments.refresh,
            arguments.selector,
        )
    else:
        entries = ingest_snapshot(spark, arguments.snapshot, arguments.output)
    quarantined = StoredTable(spark, f"{arguments.output}/quarantine").read()
    print(
        f"Loaded {entries.count()} entries and quarantined {quarantined.count()} rows or files."
    )


def _predict(arguments: argparse.Namespace) -> None:
    """Ingest charts, train and evaluate a model, and predict the cards."""
    run = predict_from_charts(
        build_session(arguments.master),
        arguments.charts,
        arguments.cards,
        arguments.target,
        arguments.output,
        template=arguments.template,
        learners=arguments.learners,
        stopping=Stopping(arguments.patience, arguments.max_rounds),
        selector=arguments.selector,
        refresh=arguments.refresh,
    )
    for name, report in run.reports.items():
        print(name)
        report.orderBy(*report.columns[:2]).show(truncate=False)
    if run.card_predictions is not None:
        _show_predictions(run.card_predictions)
    print(f"The model is saved at {run.model_path}")


def _score(arguments: argparse.Namespace) -> None:
    """Predict new cards with a saved model."""
    spark = build_session(arguments.master)
    classifier = Classifier.load(spark, arguments.model)
    if arguments.history:
        history = StoredTable(spark, arguments.history).read()
    else:
        entries = with_entry_ids(StoredTable(spark, arguments.entries).read())
        history = prepare_history(
            entries, "prior_days", arguments.template, f"{arguments.output}/history"
        )
    features = build_card_features(
        load_cards(spark, arguments.cards, arguments.output),
        history,
        arguments.template,
    )
    _show_predictions(
        score_to_table(classifier, features, f"{arguments.output}/card_predictions")
    )


def _query(arguments: argparse.Namespace) -> None:
    """Run a query over a dataset folder."""
    query = get_all_queries()[arguments.name]
    if arguments.keep and "output" not in inspect.signature(query).parameters:
        raise SystemExit(f"{arguments.name} saves no model or table to keep")
    query_kwargs = {"output": arguments.keep} if arguments.keep else {}
    result = query(build_session(arguments.master), arguments.data, **query_kwargs)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()
    if arguments.keep:
        print(f"What the query saved is under {arguments.keep}")


def _list_queries(_: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in get_all_queries().items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _show_predictions(predictions: DataFrame) -> None:
    display_columns = (
        *RACE_KEY,
        "program_number",
        "horse_name",
        "probability",
        "target_prediction",
    )
    predictions.orderBy(*RACE_KEY, "card_row_id").select(*display_columns).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="formline", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit supplies it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    ingest = add_command("ingest", _ingest)
    source_group = ingest.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--charts", help="a folder tree of XML charts")
    source_group.add_argument(
        "--snapshot", help="a CSV file, or a folder of them, with flattened charts"
    )

    predict = add_command("predict", _predict)
    predict.add_argument("--charts", required=True, help="a folder tree of XML charts")
    predict.add_argument("--cards", help="a CSV card or a folder of them")
    predict.add_argument(
        "--target",
        choices=TARGET_TYPES,
        default="place",
        help="first, top two or top three",
    )
    predict.add_argument(
        "--learners",
        nargs="+",
        choices=LEARNERS,
        default=STACK,
        help="several are stacked",
    )
    predict.add_argument(
        "--patience",
        type=int,
        default=Stopping().patience,
        help="rounds to wait for a lower loss",
    )
    predict.add_argument(
        "--max-rounds",
        type=int,
        default=Stopping().max_rounds,
        help="the most rounds of training",
    )

    score = add_command("score", _score)
    score.add_argument("--model", required=True, help="the folder of a saved model")
    history_group = score.add_mutually_exclusive_group(required=True)
    history_group.add_argument(
        "--history", help="a prepared history, as predict or an earlier score writes it"
    )
    history_group.add_argument(
        "--entries", help="an entries table to prepare one from, as ingest writes it"
    )
    score.add_argument("--cards", required=True, help="a CSV card or a folder of them")

    for subparser in (ingest, predict, score):
        subparser.add_argument(
            "--output", required=True, help="the folder for the tables"
        )
    for subparser in (ingest, predict):
        subparser.add_argument(
            "--refresh",
            action="store_true",
            help="read the charts even if a snapshot is saved",
        )
        subparser.add_argument(
            "--selector",
            type=Selector.from_json,
            default=STANDARD_SELECTOR,
            help="JSON paths of fields to add or move",
        )
    for subparser in (predict, score):
        subparser.add_argument(
            "--template",
            type=FeatureTemplate.from_json,
            default=STANDARD_TEMPLATE,
            help="a JSON feature template",
        )

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("--data", required=True, help="the dataset folder")
    query.add_argument(
        "--output",
        help="a new Parquet folder for the result; without it, the first rows are shown",
    )
    query.add_argument(
        "--keep",
        help="a folder for the models and tables that the query saves along the way",
    )

    add_command("list", _list_queries)
    return parser
