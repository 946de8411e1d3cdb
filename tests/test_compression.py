"""Tests for the compression codec of Parquet files written by the library."""

import pyarrow.parquet as pq

from formline.sources.scratch import materialize
from formline.sources.stored import store_table


def test_stored_and_scratch_tables_use_zstandard(spark, tmp_path):
    df = spark.range(10, numPartitions=1)
    for stored_df in (store_table(df, str(tmp_path)), materialize(df, "numbers")):
        (path,) = stored_df.inputFiles()
        assert pq.read_metadata(path).row_group(0).column(0).compression == "ZSTD"
