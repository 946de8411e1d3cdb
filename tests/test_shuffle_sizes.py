"""Shuffle partition counts for the history and training tables scale with row count."""

from formline.operators import sizing
from formline.plans.features import build_training_table, prepare_history
from formline.sources.stored import StoredTable
from tests.test_placement import make_trainer_runs


def test_large_writes_increase_shuffle_partitions_and_restore_session_conf(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.shuffle.partitions"
    partition_counts = []
    original_replace = StoredTable.replace
    original_value = spark.conf.get(conf_key)

    def spy_replace(*args, **kwargs):
        partition_counts.append(spark.conf.get(conf_key))
        original_replace(*args, **kwargs)

    monkeypatch.setattr(sizing, "ROWS_PER_SORT", 2)
    monkeypatch.setattr(StoredTable, "replace", spy_replace)
    history = prepare_history(
        make_trainer_runs(spark), "prior_days", path=f"{tmp_path}/history"
    )
    assert build_training_table(history).save(f"{tmp_path}/table").rows.count() == 24
    assert (
        partition_counts == ["12", "12"] and spark.conf.get(conf_key) == original_value
    )
