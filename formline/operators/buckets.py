"""Process wide rows in hash buckets of complete groups, shuffled as compressed Arrow batches.

Spark's shuffle row format uses eight bytes per number and compresses poorly. A columnar format stores the
same values in a fraction of the space, and the rows need no sort during the shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formline.operators.sizing import compute_task_count
from formline.operators.skew import key_hash

_BUCKET_COLUMN = "_bucket"
_ROWS_PER_BUCKET = (10_000, 200_000)
_PACK_BUFFER_BYTES = 128 << 20


def apply_to_buckets(
    dfs: Sequence[DataFrame],
    keys: Sequence[str],
    func: Callable[..., Iterator[pa.RecordBatch]],
    schema: StructType,
    estimated_rows: int,
) -> DataFrame:
    """Co-partition the DataFrames into buckets by key hash and apply a function to each bucket.

    Args:
        dfs: Input DataFrames. All must have the key columns, with matching types and no hot keys.
        keys: Grouping columns. Rows with equal keys go to the same bucket.
        func: Called for each bucket with one Arrow table per DataFrame in `dfs`.
        schema: Schema of the batches that `func` yields.
        estimated_rows: Approximate row count of the largest input.
    """
    num_buckets = compute_task_count(
        dfs[0].sparkSession, estimated_rows, *_ROWS_PER_BUCKET
    )
    bucket_expr = f"int(pmod({key_hash(keys)}, {num_buckets})) AS {_BUCKET_COLUMN}"
    block_schema = "bucket int, side int, block binary"
    packed_dfs = (
        df.selectExpr("*", bucket_expr).mapInArrow(
            partial(_pack_batches, side), block_schema
        )
        for side, df in enumerate(dfs)
    )
    arrow_schemas = [to_arrow_schema(df.schema) for df in dfs]

    def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [[] for _ in arrow_schemas]
        for batch in batches:
            for side, block in zip(
                batch["side"].to_pylist(), batch["block"].to_pylist(), strict=True
            ):
                blocks[side].append(block)
        return func(*map(_deserialize_blocks, blocks, arrow_schemas))

    return (
        reduce(DataFrame.union, packed_dfs)
        .repartitionById(num_buckets, "bucket")
        .mapInArrow(process_bucket, schema.toNullable())
    )


def find_last_match_indices(
    left: pa.Table, right: pa.Table, sort_indices: pa.Array
) -> pa.Array:
    """For each `left` row, return the index of its last match in `right` in `sort_indices` order, or null.

    Columns are compared by position, and nulls never match.
    """
    keys = right.column_names
    ranked = right.take(sort_indices).append_column(
        "_rank", pa.array(np.arange(len(right)))
    )
    max_ranks = ranked.group_by(keys, use_threads=False).aggregate([("_rank", "max")])
    left_keys = pa.table(
        [
            left_col.cast(right_col.type)
            for left_col, right_col in zip(left.columns, right.columns, strict=True)
        ],
        keys,
    )
    joined = left_keys.append_column("_row", pa.array(np.arange(len(left_keys)))).join(
        max_ranks, keys, use_threads=False
    )
    return sort_indices.take(joined.sort_by("_row")["_rank_max"].combine_chunks())


def _pack_batches(
    side: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _PACK_BUFFER_BYTES:
            yield from _serialize_buckets(side, pa.concat_batches(buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from _serialize_buckets(side, pa.concat_batches(buffer))


def _serialize_buckets(side: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"bucket": pa.int32(), "side": pa.int32(), "block": pa.binary()})
    bucket_ids = batch[_BUCKET_COLUMN].to_numpy()
    batch = batch.drop_columns(_BUCKET_COLUMN)
    sort_indices = np.argsort(bucket_ids, kind="stable")
    unique_ids, offsets = np.unique(bucket_ids[sort_indices], return_index=True)
    for bucket_id, row_indices in zip(
        unique_ids, np.split(sort_indices, offsets)[1:], strict=True
    ):
        sink = pa.BufferOutputStream()
        with pa.CompressedOutputStream(sink, "zstd") as stream, pa.ipc.new_stream(
            stream, batch.schema
        ) as writer:
            writer.write(batch.take(row_indices))
        yield pa.record_batch(
            [[bucket_id], [side], [sink.getvalue().to_pybytes()]], schema
        )


def _deserialize_blocks(blocks: list[bytes], schema: pa.Schema) -> pa.Table:
    streams = (
        pa.CompressedInputStream(pa.BufferReader(block), "zstd") for block in blocks
    )
    tables = [pa.ipc.open_stream(stream).read_all() for stream in streams]
    return pa.concat_tables(tables).combine_chunks() if tables else schema.empty_table()
