"""Versioned table storage on plain Parquet with atomic commits.

Parquet cannot be updated in place, and overwriting a directory deletes the old data before the new
data is durable. So each write goes to a new directory, and a manifest lists the current files::

    <root>/<table>/write=<id>/...    immutable data files
    <root>/_manifests/<n>.json       each table's schema, paths and properties (marks) at version n
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketmart.operators.joins import semi_join, split_by_bloom_filter, anti_join
from marketmart.operators.numbering import number_rows
from marketmart.operators.shaping import conform_to_schema, create_literal_df
from marketmart.sources import files
from marketmart.sources.scratch import (
    PARQUET_OPTIONS,
    new_scratch_path,
    short_lived_intermediates,
)
from marketmart.sources.sizing import enable_concurrent_writers
from marketmart.sources.tables import Table

Update = Callable[[DataFrame], DataFrame]


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer modified a table this transaction used. Retry the job."""


class Snapshot:
    """A view of the warehouse at one manifest version, unaffected by later commits."""

    def __init__(
        self, spark: SparkSession, root: str, manifest: dict[str, dict]
    ) -> None:
        self.spark = spark
        self.root = root
        self.manifest = dict(manifest)

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this snapshot."""
        return table.name in self.manifest

    def read(self, table: Table) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist."""
        return self._scan(table, self._entry(table)["paths"])

    def mark(self, table: Table, name: str, default: Any = None) -> Any:
        """Return a table property committed with the data, such as the last applied batch."""
        return self._entry(table)["marks"].get(name, default)

    def _entry(self, table: Table) -> dict:
        default_entry = {"columns": dict(table.columns), "paths": [], "marks": {}}
        return self.manifest.get(table.name, default_entry)

    def _scan(self, table: Table, paths: Sequence[str]) -> DataFrame:
        columns = self._entry(table)["columns"]
        if not paths:
            return create_literal_df(self.spark, columns, [])
        table_dir = f"{self.root}/{table.name}"
        schema_ddl = ", ".join(
            f"`{name}` {data_type}" for name, data_type in columns.items()
        )
        reader = self.spark.read.schema(f"{schema_ddl}, write string").option(
            "basePath", table_dir
        )
        df = reader.parquet(*[f"{table_dir}/{path}" for path in paths])
        return conform_to_schema(df.drop("write"), columns)


class Transaction(Snapshot):
    """A set of uncommitted writes, visible only to the transaction's own reads.

    Multiple threads may share a transaction as long as they write to different tables.
    """

    def __init__(
        self, spark: SparkSession, root: str, manifest: dict[str, dict]
    ) -> None:
        super().__init__(spark, root, manifest)
        self.used: set[str] = set()

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table's data and schema with ``df`` and clear its properties."""
        self._set(
            table, columns=dict(df.dtypes), paths=[self._write(table, df)], marks={}
        )

    def clear(self, table: Table) -> None:
        """Truncate the table, restore its declared schema and clear its properties."""
        self._set(table, columns=dict(table.columns), paths=[], marks={})

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df``, filling missing columns with null, and return the rows as written."""
        entry = self._entry(table)
        path = self._write(table, conform_to_schema(df, entry["columns"]))
        self._set(table, paths=[*entry["paths"], path])
        return self._scan(table, [path])

    def insert_if_absent(
        self, table: Table, source_df: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        """Append the rows whose natural key is new, assigning them the next surrogate keys.

        ``source_df`` must have one row per key. Returns the inserted rows.
        """
        new_df = anti_join(source_df, self.read(table), on, match_nulls=True)
        return self.append(
            table, number_rows(new_df, table.key, on, self.next_id(table))
        )

    def rewrite(self, table: Table, update: Update) -> None:
        """Rewrite the whole table by applying ``update``, which may add columns."""
        updated_df = update(self.read(table))
        self._set(
            table,
            columns=dict(updated_df.dtypes),
            paths=[self._write(table, updated_df)],
        )

    def rewrite_keys(self, table: Table, keys_df: DataFrame, update: Update) -> None:
        """Apply ``update`` to only the files that contain a key in ``keys_df`` (copy-on-write).

        ``keys_df`` has a subset of the table's columns, and matching is null-safe. Including a
        partition column enables partition pruning. ``update`` receives every row of the matched
        files and must return rows with other keys unchanged.
        """
        paths = self._entry(table)["paths"]
        matched_files, unmatched_files = (
            self._files_by_keys(table, keys_df) if paths else ([], [])
        )
        affected_dirs = {_get_write_folder(path) for path in matched_files}
        retained_paths = [
            path for path in paths if _get_write_folder(path) not in affected_dirs
        ]
        retained_paths += [
            path for path in unmatched_files if _get_write_folder(path) in affected_dirs
        ]
        updated_df = conform_to_schema(
            update(self._scan(table, matched_files)), self._entry(table)["columns"]
        )
        self._set(table, paths=[*retained_paths, self._write(table, updated_df)])

    def upsert(self, table: Table, source_df: DataFrame, on: Sequence[str]) -> None:
        """Insert ``source_df``, replacing existing rows with the same key. Matching is null-safe."""

        def merge(target_df: DataFrame) -> DataFrame:
            return anti_join(target_df, source_df, on, match_nulls=True).unionByName(
                source_df
            )

        self.rewrite_keys(table, source_df.select(*on), merge)

    def set_marks(self, table: Table, **properties: Any) -> None:
        """Set JSON-serializable table properties, which persist until the table is replaced."""
        self._set(table, marks=self._entry(table)["marks"] | properties)

    def next_id(self, table: Table) -> int:
        """Return the next surrogate key above the table's high-water mark, scanning only new files."""
        max_id = self.mark(table, "highest_id", 0)
        paths = self._entry(table)["paths"]
        scanned_dirs = set(self.mark(table, "searched_for_ids", []))
        if unscanned_paths := [
            path for path in paths if _get_write_folder(path) not in scanned_dirs
        ]:
            max_id = max(
                max_id,
                self._scan(table, unscanned_paths).agg(F.max(table.key)).first()[0]
                or 0,
            )
            write_dirs = sorted({_get_write_folder(path) for path in paths})
            self.set_marks(table, highest_id=max_id, searched_for_ids=write_dirs)
        return max_id + 1

    def _files_by_keys(
        self, table: Table, keys_df: DataFrame
    ) -> tuple[list[str], list[str]]:
        """Split the table's files into those that contain a key in ``keys_df`` and the rest.

        Only partition values and file names are collected to the driver, as in any scan planning.
        """
        target_df = self.read(table)
        candidates_df = target_df.select(*keys_df.columns, "_metadata.file_path")
        for column in set(table.partition_by) & set(keys_df.columns):
            partition_values = [
                row[0] for row in keys_df.select(column).distinct().collect()
            ]
            candidates_df = candidates_df.filter(
                col(column).isin(partition_values) | col(column).isNull()
            )
        candidates_df = split_by_bloom_filter(candidates_df, keys_df, keys_df.columns)[
            0
        ].distinct()
        matches_df = (
            semi_join(candidates_df, keys_df, keys_df.columns, match_nulls=True)
            .select("file_path")
            .distinct()
        )
        matched_files = {
            _to_relative_path(row.file_path) for row in matches_df.collect()
        }
        return sorted(matched_files), sorted(
            set(map(_to_relative_path, target_df.inputFiles())) - matched_files
        )

    def _entry(self, table: Table) -> dict:
        self.used.add(table.name)
        return super()._entry(table)

    def _set(self, table: Table, **updates: Any) -> None:
        self.manifest[table.name] = self._entry(table) | updates

    def _write(self, table: Table, df: DataFrame) -> str:
        path = f"write={uuid.uuid4().hex}"
        enable_concurrent_writers(df.sparkSession)
        writer = df.write.options(**PARQUET_OPTIONS).partitionBy(*table.partition_by)
        writer.parquet(f"{self.root}/{table.name}/{path}")
        return path


class Warehouse:
    """A directory of versioned tables. ``root`` defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )

    def version(self) -> int:
        """Return the latest version, using exponential search to avoid listing the manifests."""
        latest_version, step = 0, 1
        while step:
            if files.exists(self.spark, self._manifest_path(latest_version + step)):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        return latest_version

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of all tables at ``version``, or at the latest version by default."""
        manifest = self._manifest(self.version() if version is None else version)
        return Snapshot(self.spark, self.root, manifest)

    def read(self, table: Table) -> DataFrame:
        """Read the latest version of the table."""
        return self.snapshot().read(table)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit, or not at all if the block raises.

        Intermediate tables created in the block are deleted on exit, so read results from the
        warehouse.
        """
        base_manifest = self._manifest(self.version())
        txn = Transaction(self.spark, self.root, base_manifest)
        with short_lived_intermediates(self.spark):
            yield txn
        self._publish(base_manifest, txn)

    def store(self, table: Table, build: Callable[[], DataFrame]) -> DataFrame:
        """Overwrite the table with the result of ``build`` and return the rows as written."""
        with self.change() as txn:
            txn.replace(table, build())
        return txn.read(table)

    def ensure(self, table: Table, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, first creating it from ``build`` if it does not exist."""
        snapshot = self.snapshot()
        return snapshot.read(table) if snapshot.has(table) else self.store(table, build)

    def compact(self, table: Table) -> None:
        """Compact the small files left by repeated appends into evenly sized files."""
        with self.change() as txn:
            txn.rewrite(table, lambda df: df.hint("rebalance", *table.partition_by))

    def publish_views(self, database: str | None = None) -> None:
        """Register the current snapshot of each table as a view with the same name.

        Creates temporary views by default, or persistent views in ``database`` if given.
        """
        snapshot = self.snapshot()
        for name, entry in snapshot.manifest.items():
            df = snapshot.read(Table(name, entry["columns"]))
            if database is None:
                df.createOrReplaceTempView(name)
            else:
                paths = entry["paths"] if df.inputFiles() else []
                query = _build_view_query(
                    f"{self.root}/{name}", paths, entry["columns"]
                )
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {query}"
                )

    def _publish(self, base_manifest: dict[str, dict], txn: Transaction) -> None:
        updated_entries = _changed_entries(base_manifest, txn.manifest)
        while updated_entries:
            version = self.version()
            latest_manifest = self._manifest(version)
            if conflicts := _changed_entries(base_manifest, latest_manifest).keys() & {
                *txn.used,
                *updated_entries,
            }:
                raise ConcurrentWriteError(
                    f"changed meanwhile: {', '.join(sorted(conflicts))}"
                )
            if files.create_record(
                self.spark,
                self._manifest_path(version + 1),
                latest_manifest | updated_entries,
            ):
                return

    def _manifest(self, version: int) -> dict[str, dict]:
        return (
            files.read_record(self.spark, self._manifest_path(version))
            if version
            else {}
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:010d}.json"


def _changed_entries(
    before: dict[str, dict], after: dict[str, dict]
) -> dict[str, dict]:
    return {name: entry for name, entry in after.items() if before.get(name) != entry}


def _build_view_query(
    table_dir: str, paths: Sequence[str], columns: dict[str, str]
) -> str:
    column_exprs = {name: f"`{name}`" if paths else "NULL" for name in columns}
    select_list = ", ".join(
        f"cast({column_exprs[name]} AS {columns[name]}) AS `{name}`" for name in columns
    )
    if not paths:
        return f"SELECT {select_list} LIMIT 0"
    source = (
        f"parquet.`{table_dir}/{{{','.join(paths)}}}` WITH (basePath = '{table_dir}')"
    )
    return f"SELECT {select_list} FROM {source}"


def _to_relative_path(file_path: str) -> str:
    return file_path[file_path.rindex("/write=") + 1 :]


def _get_write_folder(relative_path: str) -> str:
    return relative_path.partition("/")[0]
