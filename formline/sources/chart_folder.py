"""Read and write a folder tree of downloaded charts as a table of `file_path`, `modified_at` and `content`.

Charts are about 50 KB each, so a large history is hundreds of millions of files. Spark's batch file
sources hold the whole listing on the driver, cannot take input paths from a DataFrame, and skip empty
files, which here are failed downloads that must be reported. Executors therefore list and read the files
through Arrow's file systems. Task functions are self-contained: executors need not import this package.
"""

import re
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_replace,
    substr,
    try_url_decode,
    url_encode,
    when,
)

from formline.operators.sizing import compute_task_count
from formline.sources import files
from formline.sources.chart_xml import IS_CHART_FILE
from formline.sources.scratch import materialize
from formline.sources.tables import build_stream_reader

# A path that file systems would hide, reject or resolve elsewhere is stored as one URL-encoded name with this prefix.
_ENCODED_PREFIX = "encoded%"
_UNSAFE_PATH_PATTERN = rf"(\A|/)([._/]|\z)|[:\\\p{{Cntrl}}]|\A{_ENCODED_PREFIX}"

_SCHEME_AND_HOST_PATTERN = r"\A[^:]+:(//[^/]*)?"

# The depth, usually that of the day folders, at which subtrees are distributed across tasks for listing.
_FAN_OUT_DEPTH = 2

# Minimum and maximum bytes of XML to parse per task.
_BYTES_PER_TASK = (2**19, 2**28)


def read_chart_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read every `.xml` file under a folder, with its path relative to that folder."""
    return fetch_chart_files(
        materialize(list_chart_files(spark, folder), "listing"), folder
    )


def list_chart_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the `.xml` files under a folder without reading them: `file_path`, `stored_path`, `size` and `modified_at`."""
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"There is no chart folder at {folder}")
    uri = _to_arrow_uri(spark, folder)
    folders = spark.range(1, numPartitions=1).mapInArrow(
        _make_subfolder_lister(uri), "folder string, recursive boolean"
    )
    listing = folders.repartition(
        spark.sparkContext.defaultParallelism, "folder"
    ).mapInArrow(
        _make_file_lister(uri), "stored_path string, size bigint, modified_at timestamp"
    )
    return listing.select(
        _decode_file_path(col("stored_path")), "stored_path", "size", "modified_at"
    ).filter(IS_CHART_FILE)


def fetch_chart_files(listing: DataFrame, folder: str) -> DataFrame:
    """Read the files in a materialized listing, distributed evenly across tasks regardless of subfolder."""
    uri = _to_arrow_uri(listing.sparkSession, folder)

    def read_files(batches):
        file_system, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for index, stored_path in enumerate(batch["stored_path"].to_pylist()):
                with file_system.open_input_stream(
                    f"{root}/{stored_path}", compression=None
                ) as stream:
                    content = pa.array([stream.read()], pa.binary())
                yield batch.slice(index, 1).append_column("content", content)

    num_partitions = compute_task_count(
        listing.sparkSession,
        listing.agg(F.sum("size")).first()[0] or 0,
        *_BYTES_PER_TASK,
    )
    paths_df = listing.select("file_path", "stored_path", "modified_at").repartition(
        num_partitions, "file_path"
    )
    contents_df = paths_df.mapInArrow(
        read_files,
        "file_path string, stored_path string, modified_at timestamp, content binary",
    )
    return contents_df.select("file_path", "modified_at", _decode_content())


def stream_chart_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the non-empty `.xml` files in a folder tree as they arrive."""
    reader = build_stream_reader(
        spark,
        "path string, modificationTime timestamp, length bigint, content binary",
        files_per_batch,
    )
    stream_df = (
        reader.format("binaryFile").option("pathGlobFilter", "*.xml").load(folder)
    )
    # Coalesce to limit output files: Spark would pack only 32 small files into a task, and each task writes its own.
    stream_df = stream_df.coalesce(spark.sparkContext.defaultParallelism)
    root = unquote(urlsplit(files.qualify_path(spark, folder)).path).rstrip("/") + "/"
    stored_path = substr(
        regexp_replace("path", _SCHEME_AND_HOST_PATTERN, ""), lit(len(root) + 1)
    )
    return stream_df.select(
        _decode_file_path(stored_path),
        col("modificationTime").alias("modified_at"),
        _decode_content(),
    )


def write_chart_folder(archive: DataFrame, folder: str) -> None:
    """Write a table of `file_path` and `content` to a folder tree from the executors, one file per row."""
    spark = archive.sparkSession
    files.make_folder(spark, folder)
    uri = _to_arrow_uri(spark, folder)

    def write_files(batches):
        file_system, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for stored_path, content in zip(
                batch["stored_path"].to_pylist(), batch["content"], strict=True
            ):
                target = f"{root}/{stored_path}"
                file_system.create_dir(target.rpartition("/")[0])
                with file_system.open_output_stream(target, compression=None) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["stored_path"])

    path = col("file_path")
    stored_path = when(
        path.rlike(_UNSAFE_PATH_PATTERN), concat(lit(_ENCODED_PREFIX), url_encode(path))
    ).otherwise(path)
    written_df = archive.select(stored_path.alias("stored_path"), "content").mapInArrow(
        write_files, "stored_path string"
    )
    written_df.write.format("noop").mode("append").save()


def _make_subfolder_lister(uri: str):
    def list_subfolders(_):
        file_system, root = fs.FileSystem.from_uri(uri)
        current_level, visited = [root], []
        for _ in range(_FAN_OUT_DEPTH):
            visited += current_level
            children = (
                info
                for folder in current_level
                for info in file_system.get_file_info(fs.FileSelector(folder))
            )
            current_level = [
                info.path for info in children if info.type == fs.FileType.Directory
            ]
        yield pa.record_batch(
            {
                "folder": visited + current_level,
                "recursive": [False] * len(visited) + [True] * len(current_level),
            }
        )

    return list_subfolders


def _make_file_lister(uri: str):
    def list_files(batches):
        file_system, root = fs.FileSystem.from_uri(uri)
        for row in (row for batch in batches for row in batch.to_pylist()):
            path_infos = file_system.get_file_info(
                fs.FileSelector(row["folder"], recursive=row["recursive"])
            )
            if file_infos := [info for info in path_infos if info.is_file]:
                yield pa.record_batch(
                    {
                        "stored_path": [
                            info.path[len(root) + 1 :] for info in file_infos
                        ],
                        "size": [info.size for info in file_infos],
                        "modified_at": pa.array(
                            [info.mtime for info in file_infos],
                            pa.timestamp("us", "UTC"),
                        ),
                    }
                )

    return list_files


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    return re.sub(r"^s3[an]:", "s3:", files.qualify_path(spark, folder).rstrip("/"))


def _decode_file_path(stored_path: Column) -> Column:
    decoded_path = try_url_decode(substr(stored_path, lit(len(_ENCODED_PREFIX) + 1)))
    return coalesce(
        when(stored_path.startswith(_ENCODED_PREFIX), decoded_path), stored_path
    ).alias("file_path")


def _decode_content() -> Column:
    """Decode as UTF-8, falling back to Latin-1 for older charts. Names are join keys, so they must decode correctly."""
    return expr(
        "coalesce(try_validate_utf8(string(content)), decode(content, 'ISO-8859-1')) AS content"
    )
