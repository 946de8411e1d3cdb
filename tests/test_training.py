"""All learners use class weights and validation loss, and all category values are encoded as model inputs."""

import numpy as np
import pandas as pd
import pytest

from formline.functions.expressions import with_expressions
from formline.models.encoding import Scaling
from formline.plans.features import TrainingTable
from formline.plans.template import ColumnRoles
from tests.support import auc


@pytest.fixture(scope="module")
def sample() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(1)
    features = rng.normal(size=(2000, 3))
    return features, (2 * features[:, 0] + rng.logistic(size=2000) > 0).astype(int)


@pytest.fixture(scope="module")
def many_tracks(spark) -> TrainingTable:
    """Build a table with 200 tracks: 30 frequent ones with no signal and 170 rare ones that strongly predict the label."""
    rng = np.random.default_rng(2)
    tracks = rng.permutation(np.repeat(np.arange(200), [120] * 30 + [40] * 170))
    pdf = pd.DataFrame(
        {
            "track_code": [f"T{track}" for track in tracks],
            "entry_id": np.arange(len(tracks)),
        }
    )
    pdf["target"] = (
        rng.random(len(pdf)) < np.where(tracks < 30, 0.5, 0.05 + 0.9 * (tracks % 2))
    ).astype("int64")
    df = with_expressions(
        spark.createDataFrame(pdf),
        race_date="DATE '2024-01-01'",
        race_number="entry_id",
        split="CASE entry_id % 10 WHEN 0 THEN 'eval' WHEN 1 THEN 'validation' ELSE 'train' END",
        new_field="if(entry_id % 10 = 0, double(entry_id), 3.3D)",
        new_field_is_null="bigint(entry_id % 20 = 0)",
        track_code_is_null="0L",
    )
    return TrainingTable(df, ColumnRoles.of(df.schema, ["track_code", "new_field"]))


def test_constant_feature_has_zero_stddev_across_partitions(spark):
    df = spark.range(196, numPartitions=4)
    scaling = Scaling.fit(df, ["1D", "3.3D"])
    assert (scaling.centers, scaling.spreads) == ([1, 3.3], [0, 0])
    assert df.selectExpr(*scaling.standardize(["id", "id"])).distinct().collect() == [
        (0, 0)
    ]
