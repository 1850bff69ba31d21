"""Versioned Parquet tables with idempotent writes that are safe to interrupt."""

import uuid
from dataclasses import dataclass
from functools import lru_cache
from itertools import filterfalse
from posixpath import basename, dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from sitewatch.operators.joins import broadcast_if_small
from sitewatch.operators.ranking import first_per_key
from sitewatch.schemas import Schema, to_ddl
from sitewatch.session import scanned_bytes
from sitewatch.sources import filesystem

# Inputs below this size are rebalanced into fewer files. Larger ones are written without a shuffle.
SMALL_WRITE_BYTES = 1 << 30

# Loads whose average size is below this threshold are eligible for compaction.
SMALL_LOAD_BYTES = 128 << 20

# Compact once there are this many change sets and they total at least half the base data size.
# This bounds write amplification to at most two base bytes rewritten per changed byte.
FOLD_FROM_CHANGES = 8

# Appends target this version until the table is first replaced.
_FIRST_VERSION = "v00000000"


def list_versions(spark: SparkSession, path: str) -> list[str]:
    """List the version folders under ``path``, newest first, including uncommitted ones."""
    return sorted(filesystem.glob_paths(spark, path, "v[0-9]*"), reverse=True)


def next_version(spark: SparkSession, path: str) -> str:
    """Return the next version folder under ``path``, counting uncommitted versions as taken."""
    version_numbers = (
        int(folder.rpartition("/v")[2]) for folder in list_versions(spark, path)
    )
    return f"{path}/v{next(version_numbers, 0) + 1:08d}"


@dataclass
class Table:
    """A table stored as ``vNUMBER/load=ID`` folders, each visible once Spark has committed it.

    ``append`` adds a load to the current version, so multiple sources can append concurrently.
    ``upsert`` adds a change set in a ``change=NUMBER`` folder, whose rows supersede earlier rows
    with the same key (merge-on-read). ``replace`` writes a new version, so a table can be rebuilt
    from its own data. ``upsert`` and ``replace`` require exclusive write access. Superseded and
    uncommitted folders are left to the storage lifecycle policy.

    ``archive`` holds read-only rows that belong to the table but are stored externally.
    """

    spark: SparkSession
    path: str
    schema: Schema
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    archive: DataFrame | None = None

    def __post_init__(self):
        # Committed loads are immutable, so their file listings can be cached.
        self._scan = lru_cache(maxsize=2)(self._list_files)

    def exists(self) -> bool:
        """Return whether the table has an archive or a committed write, even an empty one."""
        return self.archive is not None or bool(self._loads())

    def read(self) -> DataFrame:
        """Read the current snapshot, empty if never written. Columns a file lacks are null."""
        return self._rows_of(self._loads())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table by writing ``df`` as a new version."""
        self._write(
            df, next_version(self.spark, self.path), self._is_worth_gathering(df)
        )

    def append(self, df: DataFrame, within: Column | str = "true") -> None:
        """Append rows whose key does not already exist, creating the table if needed.

        ``within`` is a predicate that limits the scan of existing keys. All of ``df`` must match it.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to append by")
        loads = self._loads()
        rebalance = self._is_worth_gathering(df)
        if loads or self.archive is not None:
            existing_keys_df = self._rows_of(loads).filter(within).select(*self.key)
            # AQE would eliminate a join to an empty side only after shuffling the full rows.
            if not existing_keys_df.isEmpty():
                df = df.join(existing_keys_df, list(self.key), "left_anti")
        self._write(
            df,
            dirname(loads[0]) if loads else f"{self.path}/{_FIRST_VERSION}",
            rebalance,
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have unique keys. Only compaction rewrites other rows."""
        if not self.key or self.archive is not None:
            raise ValueError(
                f"{self.path} has no key or is attached, so its rows cannot change"
            )
        loads = self._loads()
        if not loads:
            self.append(df)
            return
        version = dirname(loads[0])
        change_number = len(filesystem.glob_paths(self.spark, version, "change=*")) + 1
        self._write(
            df, version, self._is_worth_gathering(df), f"change={change_number}"
        )
        if change_number >= FOLD_FROM_CHANGES:
            base_bytes, change_bytes = map(
                scanned_bytes, map(self._scan, _split_loads_and_changes(self._loads()))
            )
            if 2 * change_bytes >= base_bytes:
                self.replace(self.read())

    def parts(self) -> list[str]:
        """List identifiers for the archive and appended loads. Each refers to immutable data."""
        base_loads, _ = _split_loads_and_changes(self._loads())
        if self.archive is None:
            return list(base_loads)
        return [f"archive of {scanned_bytes(self.archive)} bytes", *base_loads]

    def read_part(self, name: str) -> DataFrame:
        """Read one part, given an identifier from ``parts``."""
        return (
            self.archive
            if name.startswith("archive of ")
            else self._list_files((name,))
        )

    def append_row(self, **values: object) -> None:
        """Append a single row, such as a log entry, unless its key already exists."""
        columns = {
            name: lit(values[name]).cast(dtype) for name, dtype in self.schema.items()
        }
        self.append(self.spark.range(1, numPartitions=1).withColumns(columns))

    def compact(self) -> bool:
        """Merge change sets or small loads into one load. Return whether compaction ran."""
        base_loads, changes = _split_loads_and_changes(self._loads())
        if changes:
            self.replace(self.read())
            return True
        df = self._scan(base_loads)
        if (
            len(base_loads) < 2
            or scanned_bytes(df) >= len(base_loads) * SMALL_LOAD_BYTES
        ):
            return False
        self.replace(df)
        return True

    def _loads(self) -> tuple[str, ...]:
        """Return the committed load and change folders of the latest version that has any."""
        for version in list_versions(self.spark, self.path):
            if success_markers := filesystem.glob_paths(
                self.spark, version, "*/_SUCCESS"
            ):
                return tuple(sorted(map(dirname, success_markers)))
        return ()

    def _rows_of(self, loads: tuple[str, ...]) -> DataFrame:
        base_loads, changes = _split_loads_and_changes(loads)
        df = self._scan(base_loads)
        if changes:
            changes_df = self._scan(changes)
            changed_keys_df = broadcast_if_small(
                changes_df.select(*self.key), bound=changes_df
            )
            latest_df = (
                first_per_key(changes_df, self.key, "change DESC")
                if changes[1:]
                else changes_df
            )
            unchanged_df = df.join(changed_keys_df, list(self.key), "left_anti")
            df = latest_df.drop("change").unionByName(unchanged_df)
        if self.archive is None:
            return df
        return self.archive.unionByName(df) if loads else self.archive

    def _list_files(self, loads: tuple[str, ...]) -> DataFrame:
        if not loads:
            nulls_sql = ", ".join(
                f"cast(NULL AS {dtype}) {name}" for name, dtype in self.schema.items()
            )
            return self.spark.sql(f"SELECT {nulls_sql} WHERE false")
        # Partition paths encode '' and null alike. Partition columns are never null, so restore ''.
        columns = (
            f"coalesce({name}, '') AS {name}" if name == self.partition_by else name
            for name in self.schema
        )
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", dirname(loads[0])
        )
        sequence_cols = ["int(change) AS change"] if _is_change_folder(loads[0]) else []
        return reader.parquet(*map(filesystem.literal, loads)).selectExpr(
            *columns, *sequence_cols
        )

    def _is_worth_gathering(self, df: DataFrame) -> bool:
        return self.partition_by is not None and scanned_bytes(df) < SMALL_WRITE_BYTES

    def _write(
        self, df: DataFrame, version: str, rebalance: bool, folder: str = ""
    ) -> None:
        df = df.selectExpr(*self.schema)
        if rebalance:
            df = df.hint("rebalance", self.partition_by)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        folder = folder or f"load={uuid.uuid4()}"
        writer.parquet(f"{version}/{folder}", partitionBy=self.partition_by)


def _is_change_folder(folder: str) -> bool:
    return basename(folder).startswith("change=")


def _split_loads_and_changes(
    folders: tuple[str, ...],
) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Split folders into appended loads and change sets."""
    return tuple(filterfalse(_is_change_folder, folders)), tuple(
        filter(_is_change_folder, folders)
    )
