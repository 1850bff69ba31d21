"""Read and write export files. Executors list and read them, avoiding a driver-side file listing.

A landing folder is laid out as ``source=SOURCE/batch=BATCH_ID/FILE``, where all three names may be
percent-encoded. Names that are not path-safe are stored in an envelope: a file named with
``ENVELOPE_PREFIX`` and a hash, whose first line contains the three original names as JSON.

Spark's built-in readers skip empty files and names starting with a dot or an underscore. This
module reads them too, and excludes only file system metadata files.
"""

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from posixpath import basename
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substring_index

from sitewatch import schemas
from sitewatch.session import materialize, scanned_bytes, clone_session, task_count
from sitewatch.sources import filesystem

# By default, a file stream ignores new files timestamped over a week before the latest file.
STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

ENVELOPE_PREFIX = "envelope@"

_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w .()-]{0,199}", re.ASCII)
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|\.DS_Store|\..*\.crc", re.DOTALL)
_IGNORED_BY_SPARK = "size = 0 OR path RLIKE '/[._][^/]*$'"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SPLIT_BYTES = 128 << 20
_OPEN_COST_BYTES = 32 << 10
_BYTES_PER_TASK = 1 << 20
_BYTES_PER_BATCH = 8 << 20


def read_files(
    spark: SparkSession, path: str, source: str | None, batch_id: str
) -> DataFrame:
    """Read a file or folder (non-recursively) as one batch of a source. The path must exist."""
    fs, root = _resolve_filesystem(spark, path)
    return _read(
        fs, _list_files(fs, _create_paths_df(spark, [root])), lineage=(source, batch_id)
    )


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file in a landing folder, along with its source and batch ID."""
    fs, root = _resolve_filesystem(spark, folder)
    batch_folders = _list_subfolders(fs, _list_subfolders(fs, [root]))
    return _read(fs, _list_files(fs, _create_paths_df(spark, batch_folders)))


def watch_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the paths of new files in a landing folder, for use with ``read_arrivals``.

    By default, Spark launches one listing task per new file, then bin-packs files into tasks
    assuming an open cost of megabytes each. Both are overridden since only metadata is read here.
    """
    overrides = {
        _LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
    }
    reader = (
        clone_session(spark, overrides)
        .readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    return reader.load(folder, **STREAM_OPTIONS).select("path", "length")


def read_arrivals(arrivals_df: DataFrame, folder: str) -> DataFrame:
    """Read the files in a ``watch_landing`` micro-batch, plus sibling files that Spark ignores.

    Only batch folders that received a file are listed again. An empty file triggers a micro-batch
    without appearing in it, so if no folder shows a new file, all of them are listed.
    """
    spark = arrivals_df.sparkSession
    fs, root = _resolve_filesystem(spark, folder)
    relative_path = substring_index("path", "/", -3)
    path = concat(lit(f"{root}/"), relative_path)
    matches_layout = col("path").endswith(
        concat(lit(f"{basename(root)}/"), relative_path)
    )
    discovered_df = arrivals_df.filter(matches_layout).select(
        path.alias("path"), col("length").alias("size")
    )
    parent_rows = (
        discovered_df.selectExpr("regexp_replace(path, '/[^/]*$', '')")
        .distinct()
        .collect()
    )
    batch_folders = [parent for (parent,) in parent_rows] or _list_subfolders(
        fs, _list_subfolders(fs, [root])
    )
    ignored_df = _list_files(fs, _create_paths_df(spark, batch_folders)).filter(
        _IGNORED_BY_SPARK
    )
    return _read(
        fs, discovered_df.filter(f"NOT ({_IGNORED_BY_SPARK})").union(ignored_df)
    )


def write_landing(files_df: DataFrame, folder: str) -> None:
    """Write each row as a file in a landing folder, directly from the executors."""
    filesystem.make_folder(files_df.sparkSession, folder)
    fs, root = _resolve_filesystem(files_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *names, content in zip(*batch.columns):
                batch_folder, name, data = _encode_landing_file(
                    [name.as_py() for name in names], content.as_py()
                )
                fs.create_dir(f"{root}/{batch_folder}")
                with fs.open_output_stream(
                    f"{root}/{batch_folder}/{name}", compression=None
                ) as file:
                    file.write(data)
            yield batch.select(["source_file"])

    exports_df = files_df.select(*schemas.EXPORT_FILES)
    exports_df.mapInArrow(write_partition, "source_file string").write.save(
        format="noop", mode="append"
    )


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition files across all cores if the input is too small for the scan to use them all."""
    cores = files_df.sparkSession.sparkContext.defaultParallelism
    if scanned_bytes(files_df) >= cores * _SPLIT_BYTES:
        return files_df
    return files_df.repartition(cores, "source_file")


def _encode_landing_file(names: list[str], content: bytes) -> tuple[str, str, bytes]:
    """Return the folder, name and bytes to write for a given file name, source and batch ID."""

    def hash_name(text: str) -> str:
        return ENVELOPE_PREFIX + hashlib.sha256(text.encode()).hexdigest()

    name, source, batch_id = (
        n if _SAFE_NAME_PATTERN.fullmatch(n) else hash_name(n) for n in names
    )
    if [name, source, batch_id] != names or not content:
        name = hash_name(names[0])
        content = f"{json.dumps(names)}\n".encode() + content
    return f"source={source}/batch={batch_id}", name, content


def _decode_landing_file(path: str, content: bytes) -> tuple:
    """Invert ``_encode_landing_file``, returning the file name, source, batch ID and content."""
    source, batch_id, name = path.split("/")[-3:]
    if re.fullmatch(f"{ENVELOPE_PREFIX}[0-9a-f]{{64}}", name):
        names, _, content = content.partition(b"\n")
        return *json.loads(names), content
    names = name, source.removeprefix("source="), batch_id.removeprefix("batch=")
    return *map(unquote, names), content


def _resolve_filesystem(spark: SparkSession, path: str) -> tuple[FileSystem, str]:
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"No export at {path}")
    uri = quote(filesystem.qualify_path(spark, path), safe="/:@")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _list_subfolders(fs: FileSystem, folders: Sequence[str]) -> list[str]:
    entries = (
        entry for folder in folders for entry in fs.get_file_info(FileSelector(folder))
    )
    return [entry.path for entry in entries if entry.type == FileType.Directory]


def _create_paths_df(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))


def _list_files(fs: FileSystem, paths_df: DataFrame) -> DataFrame:
    """List the ``path`` and ``size`` of each file at, or directly under, the given paths."""

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for info in fs.get_file_info(batch["path"].to_pylist()):
                is_directory = info.type == FileType.Directory
                entries = (
                    fs.get_file_info(FileSelector(info.path))
                    if is_directory
                    else [info]
                )
                files = [
                    {"path": entry.path, "size": entry.size}
                    for entry in entries
                    if entry.is_file
                    and not _METADATA_FILE_PATTERN.fullmatch(entry.base_name)
                ]
                if files:
                    yield pa.RecordBatch.from_pylist(files)

    return paths_df.mapInArrow(list_partition, "path string, size long")


def _read(
    fs: FileSystem, files_df: DataFrame, lineage: tuple | None = None
) -> DataFrame:
    """Read the listed export files, taking source and batch ID from ``lineage`` or each path."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with fs.open_input_stream(path, compression=None) as file:
                data = file.read()
            rows.append(
                (basename(path), *lineage, data)
                if lineage
                else _decode_landing_file(path, data)
            )
            buffered_bytes += len(data) + _OPEN_COST_BYTES
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield _to_record_batch(rows)
                rows, buffered_bytes = [], 0
        if rows:
            yield _to_record_batch(rows)

    listing_df = materialize(files_df)
    cost_bytes = listing_df.selectExpr(
        f"coalesce(sum(size + {_OPEN_COST_BYTES}), 0)"
    ).first()[0]
    repartitioned_df = listing_df.repartition(
        task_count(listing_df.sparkSession, cost_bytes, _BYTES_PER_TASK), "path"
    )
    return repartitioned_df.mapInArrow(
        read_partition, schemas.to_ddl(schemas.EXPORT_FILES)
    )


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    row_type = pa.struct(pa.schema(schemas.EXPORT_FILES))
    return pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
