"""End-to-end CLI tests, from input files to predictions."""

import json

import pytest

from formline.cli import main
from formline.queries.dataset import unpack_charts, unpack_csv
from formline.sources.stored import StoredTable
from tests.support import assert_same_rows, run_reference_query


def test_predict_saves_reports_and_model_that_reproduces_predictions(
    spark, small_dir, tmp_path, capsys
):
    def read_table(name: str):
        return StoredTable(spark, str(tmp_path / name)).read()

    charts_dir = unpack_charts(spark, small_dir)
    cards_path = unpack_csv(spark, small_dir, "race_cards")
    main(
        [
            "predict",
            "--charts",
            charts_dir,
            "--cards",
            cards_path,
            "--target",
            "show",
            "--output",
            str(tmp_path / "run"),
        ]
    )
    model_path = capsys.readouterr().out.rpartition("The model is saved at ")[2].strip()
    for source in ("entries", "history"):
        source_args = (f"--{source}", str(tmp_path / "run" / source))
        main(
            [
                "score",
                "--model",
                model_path,
                *source_args,
                "--cards",
                cards_path,
                "--output",
                str(tmp_path / source),
            ]
        )

    predictions = read_table("run/card_predictions").toArrow()
    assert (
        predictions.num_rows == run_reference_query("card_runners", small_dir).num_rows
    )
    assert_same_rows(read_table("entries/card_predictions").toArrow(), predictions)
    assert_same_rows(read_table("history/card_predictions").toArrow(), predictions)

    labeled_count = (
        read_table("run/eval_predictions").filter("target IS NOT NULL").count()
    )
    totals_df = read_table("run/reports/agreement").selectExpr(
        "predictor", "tp + fp + fn + tn"
    )
    assert dict(totals_df.collect()) == {
        "model": labeled_count,
        "majority": labeled_count,
    }
    assert read_table("run/reports/classification").count() == 8
    negative_class = (
        read_table("run/reports/class_balance").filter("target = 0").first()
    )
    assert negative_class.alpha == negative_class.class_frequency


def test_ingest_reports_loaded_entry_count(spark, small_dir, tmp_path, capsys):
    main(
        [
            "ingest",
            "--snapshot",
            unpack_csv(spark, small_dir, "snapshot_rows"),
            "--output",
            str(tmp_path),
        ]
    )
    assert (
        f"Loaded {run_reference_query('typed_snapshot', small_dir).num_rows} entries"
        in capsys.readouterr().out
    )


def test_query_can_be_listed_run_and_written(spark, small_dir, tmp_path, capsys):
    main(["list"])
    assert "agreement_metrics" in capsys.readouterr().out
    main(
        [
            "query",
            "agreement_metrics",
            "--data",
            small_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    actual = spark.read.parquet(str(tmp_path / "result")).toArrow()
    assert_same_rows(actual, run_reference_query("agreement_metrics", small_dir))


def test_unknown_query_exits_with_usage_error():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", "anywhere"])


def test_custom_selector_adds_column_despite_existing_snapshot(spark, tmp_path):
    charts_dir = tmp_path / "charts"
    output_dir = str(tmp_path / "out")
    selector_path = tmp_path / "selector.json"
    charts_dir.mkdir()
    (charts_dir / "a.xml").write_text(
        "<C><RACE><ENTRY><AGE>3</AGE><YEARS>4</YEARS><SILKS> red</SILKS></ENTRY></RACE></C>"
    )
    selector_path.write_text(
        json.dumps({"entry": {"silks": "SILKS", "horse_age": "YEARS"}})
    )
    main(["ingest", "--charts", str(charts_dir), "--output", output_dir])
    main(
        [
            "ingest",
            "--charts",
            str(charts_dir),
            "--output",
            output_dir,
            "--selector",
            str(selector_path),
        ]
    )
    assert StoredTable(spark, f"{output_dir}/entries").read().select(
        "horse_age", "silks"
    ).collect() == [(4, " red")]
