"""Tests for how streamed chart files are partitioned across tasks."""

from formline.sources.chart_folder import stream_chart_folder
from formline.streaming.results import ChartIngestJob


def test_small_charts_are_coalesced_into_few_tasks_and_files(spark, tmp_path):
    charts_dir = tmp_path / "charts"
    parallelism = spark.sparkContext.defaultParallelism
    charts_dir.mkdir()
    for i in range(100 * parallelism):
        (charts_dir / f"{i}.xml").write_text(
            f"<CHART><RACE><ENTRY><NAME>{i}</NAME></ENTRY></RACE></CHART>"
        )
    job = ChartIngestJob(spark, str(tmp_path / "output"), str(charts_dir))
    original_open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    job.start(
        stream_chart_folder(spark, str(charts_dir)), available_now=True
    ).awaitTermination()
    assert job.entries.read().count() == 100 * parallelism
    assert len(job.entries.read().inputFiles()) <= parallelism + 1
    assert spark.conf.get("spark.sql.files.openCostInBytes") == original_open_cost
