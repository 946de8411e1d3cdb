"""Apply Python functions to text in blocks that bound worker memory regardless of the Arrow batch size."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# Default maximum bytes of text per block, excluding its first text. Texts are never split across blocks.
BLOCK_BYTES = 2 << 20


def map_blocks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    block_bytes: int | None = None,
) -> DataFrame:
    """Apply `func` to each block of rows, sized by `text`. It returns any number of rows as columns keyed by name."""
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _iter_block_slices(batch["text"], block_bytes):
                yield pa.RecordBatch.from_pydict(func(batch[block]), arrow_schema)
        _release_memory()

    return rows.mapInArrow(run, spark_schema)


def make_block_udf(
    func: Callable, return_type: str, block_bytes: int | None = None
) -> Callable[..., Column]:
    """Wrap `func` as a block-wise Arrow UDF. It must take the texts first and return one value per row."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def run(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[block] for column in columns))
            for block in _iter_block_slices(columns[0], block_bytes)
        )
        values = pa.concat_arrays([pa.array(result, arrow_type) for result in results])
        _release_memory()
        return values

    return arrow_udf(run, spark_type)


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def _release_memory() -> None:
    """Release unused Arrow and NumPy memory so an idle worker does not retain its peak usage while others run."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _iter_block_slices(values: pa.Array, block_bytes: int | None) -> Iterator[slice]:
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    block_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // (
        block_bytes or BLOCK_BYTES
    )
    boundaries = np.flatnonzero(np.diff(block_ids)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(values)])
    )
