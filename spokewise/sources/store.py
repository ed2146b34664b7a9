"""A versioned store of Parquet tables with atomic multi-table commits.

Jobs never overwrite files. Each commit writes into a new subfolder and then publishes a small
numbered manifest that lists the folders making up every table::

    _commits/0000000002.json
    commit=2-<unique>/table=rides/part-*.parquet

Files left by a failed job are not referenced by any manifest, so readers keep seeing the last
committed version. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, when
from pyspark.sql.types import DataType, StructType

from spokewise.filesystem import HadoopPath, OwnedDirectory
from spokewise.plans.joins import prefilter_by_keys, lookup_join
from spokewise.plans.ranking import top_k
from spokewise.plans.staging import Staged, stage

# Compact a table after this many folders accumulate, to keep reads cheap for long-running streams.
COMPACT_AFTER = 16

_VERSION, _DELETED = "_version", "_deleted"


@dataclass(frozen=True)
class _ManifestEntry:
    """A table's manifest entry: base data folders, and change folders to merge into them by ``key``."""

    schema: dict[str, Any]
    folders: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    appends: int = 0


def _get_latest_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    return top_k(changes, key, [desc(_VERSION)], 1).select(*changes.columns)


def _apply_changes(
    rows: DataFrame,
    changes: DataFrame,
    key: list[str],
    changed_keys: Staged | None = None,
) -> DataFrame:
    """Apply upserts and deletes to the base rows. Passing the staged ``changed_keys`` enables hot-key splitting."""
    unchanged = (
        lookup_join(rows, changed_keys, key, "anti")
        if changed_keys
        else rows.join(changes, key, "anti")
    )
    return (
        _get_latest_changes(changes, key)
        .where(~col(_DELETED))
        .select(*rows.columns)
        .unionByName(unchanged)
    )


class Snapshot:
    """A store's tables at one version, with job progress metadata in ``notes``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        version: int,
        tables: Mapping[str, _ManifestEntry],
        notes: Mapping[str, Any],
    ) -> None:
        self._spark = spark
        self._path = path
        self._tables = dict(tables)
        self.version, self.notes = version, dict(notes)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def read(
        self,
        name: str,
        *,
        like: StructType | str | None = None,
        repeated_keys: bool = False,
        needed: Staged | None = None,
    ) -> DataFrame:
        """Read a table using its stored schema.

        If the table does not exist and ``like`` is given, return an empty DataFrame with that schema.
        Set ``repeated_keys`` if the base rows may have hot keys, so they are split when upserts are applied.
        ``needed`` lists the only keys the caller will use; other keys may be filtered out before any shuffle.
        """
        if name not in self and like is not None:
            return self._scan(
                [], DataType.fromDDL(like) if isinstance(like, str) else like
            )
        if name not in self:
            raise KeyError(f"{self._path} holds no table {name!r}")
        table = self._tables[name]
        schema = StructType.fromJson(table.schema)
        rows = self._scan(table.folders, schema)
        changes = self._scan_changes(table.changes, schema)
        if needed:
            rows = prefilter_by_keys(rows, needed)
            changes = prefilter_by_keys(changes, needed)
        if not table.changes:
            return rows
        if repeated_keys:
            return _apply_changes(
                rows, changes, table.key, stage(changes.select(*table.key).distinct())
            )
        return _apply_changes(rows, changes, table.key)

    def _scan_changes(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self._scan(
            folders,
            StructType(list(schema)).add(_VERSION, "integer").add(_DELETED, "boolean"),
        )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return self._spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        reader = self._spark.read.schema(schema).option("basePath", self._path)
        return reader.parquet(*(f"{self._path}/{folder}" for folder in folders)).select(
            *schema.names
        )


class Commit(Snapshot):
    """An in-progress commit of the store's next version, with read-your-writes semantics."""

    def __init__(self, base: Snapshot) -> None:
        super().__init__(
            base._spark, base._path, base.version + 1, base._tables, base.notes
        )
        self.folder = HadoopPath(self._spark, self._path).new_folder(
            f"commit={self.version}"
        )

    def replace(
        self, name: str, frame: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Replace the contents of a table with ``frame``."""
        self._tables[name] = _ManifestEntry(
            frame.schema.jsonValue(), [self._write(name, frame, partition_by)]
        )

    def append(
        self, name: str, frame: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to a table."""
        self._add_folder(
            name, frame.schema, self._write(name, frame, partition_by), partition_by
        )

    def upsert(
        self,
        name: str,
        frame: DataFrame,
        key: Sequence[str],
        *,
        deleted: str | None = None,
    ) -> DataFrame:
        """Upsert rows, replacing all stored rows with the same key. Only the changes are written.

        Keys in ``frame`` must be unique and non-null. Rows whose ``deleted`` column is true are tombstones.
        Returns the written rows, excluding tombstones, so callers can reuse them without recomputation.
        """
        schema = (frame.drop(deleted) if deleted else frame).schema
        flagged = (
            frame.withColumnRenamed(deleted, _DELETED)
            if deleted
            else frame.withColumn(_DELETED, lit(False))
        )
        change_folder = self._write(
            f"{name}.changes", flagged.withColumn(_VERSION, lit(self.version))
        )
        table = self._tables.get(name, _ManifestEntry(schema.jsonValue()))
        self._tables[name] = replace(
            table, changes=[*table.changes, change_folder], key=list(key)
        )
        if len(table.changes) >= COMPACT_AFTER:
            self._compact(name)
        return (
            self._scan([change_folder], flagged.schema)
            .where(~col(_DELETED))
            .drop(_DELETED)
        )

    def append_split(
        self,
        frame: DataFrame,
        table: Column,
        columns: Mapping[str, Sequence[str]],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append each row to the table named by the ``table`` expression, computing ``frame`` only once.

        ``columns`` maps each table to its columns, which must include ``partition_by``.
        """
        targets: dict[str, list[str]] = {}
        for name, table_cols in columns.items():
            for column in table_cols:
                targets.setdefault(column, []).append(name)
        masked = [
            when(col("table").isin(names), col(column)).alias(column)
            for column, names in targets.items()
        ]
        routed = frame.withColumn("table", table).select("table", *masked)
        routed.write.mode("append").partitionBy("table", *partition_by).parquet(
            self.folder.path
        )
        written_folders = self.folder.names()
        for name, table_cols in columns.items():
            schema = frame.select(*table_cols).schema
            if f"table={name}" in written_folders:
                self._add_folder(name, schema, self._relative(name), partition_by)
            else:
                self._tables.setdefault(name, _ManifestEntry(schema.jsonValue()))

    def drop(self, *names: str) -> None:
        """Drop tables from this and later versions."""
        for name in names:
            self._tables.pop(name, None)

    def _compact(self, name: str) -> None:
        """Compact from the oldest non-empty layer that is no larger than all newer layers combined.

        The base data is therefore rewritten only once the accumulated changes reach its size.
        """
        table = self._tables[name]
        schema = StructType.fromJson(table.schema)
        root = HadoopPath(self._spark, self._path)
        layers = [table.folders, *([folder] for folder in table.changes)]
        sizes = [sum((root / folder).size() for folder in layer) for layer in layers]
        merge_start = next(
            (i for i, size in enumerate(sizes) if 0 < size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        changes = self._scan_changes(table.changes[max(merge_start - 1, 0) :], schema)
        if any(layers[:merge_start]):
            merged_folder = self._write(
                f"{name}.merged", _get_latest_changes(changes, table.key)
            )
            self._tables[name] = replace(
                table, changes=[*table.changes[: merge_start - 1], merged_folder]
            )
            return
        changed_keys = stage(changes.select(*table.key).distinct())
        self.replace(
            name,
            _apply_changes(
                self._scan(table.folders, schema), changes, table.key, changed_keys
            ),
        )
        changed_keys.discard()

    def _relative(self, name: str) -> str:
        return f"{self.folder.path.removeprefix(self._path + '/')}/table={name}"

    def _write(
        self, name: str, frame: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        frame.write.partitionBy(*partition_by).parquet(
            f"{self._path}/{self._relative(name)}"
        )
        return self._relative(name)

    def _add_folder(
        self, name: str, schema: StructType, folder: str, partition_by: Sequence[str]
    ) -> None:
        """Register an appended folder. Compaction is tiered by age, so old rows are rarely rewritten."""
        table = self._tables.get(name, _ManifestEntry(schema.jsonValue()))
        if table.changes:
            raise ValueError(f"table {name!r} is kept by key; use upsert")
        folders = [*table.folders, folder]
        appends = table.appends + 1
        tier_size = COMPACT_AFTER
        while appends % tier_size == 0:
            recent_rows = self._scan(folders[-COMPACT_AFTER:], schema)
            folders[-COMPACT_AFTER:] = [
                self._write(f"{name}.last{tier_size}", recent_rows, partition_by)
            ]
            tier_size *= COMPACT_AFTER
        self._tables[name] = replace(table, folders=folders, appends=appends)


class TableStore:
    """A folder of named tables, read at its latest version and updated through commits."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.location = HadoopPath(spark, path)
        self._version = 0
        self._own_folders: list[OwnedDirectory] = []

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty one for a new store."""
        if not self._version:
            self._version = max(
                (
                    int(name.split(".")[0])
                    for name in (self.location / "_commits").names()
                ),
                default=0,
            )
        while self._manifest(self._version + 1).exists():
            self._version += 1
        return self._read_version(self._version)

    def read(self, name: str, *, like: StructType | str | None = None) -> DataFrame:
        """Read the latest committed version of a table; see ``Snapshot.read``."""
        return self.snapshot().read(name, like=like)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Commit all writes in the block atomically. Nothing is published if the block raises."""
        commit = Commit(self.snapshot())
        yield commit
        tables = {name: asdict(table) for name, table in commit._tables.items()}
        self._manifest(commit.version).create_text(
            json.dumps({"tables": tables, "notes": commit.notes})
        )
        self._own_folders.append(commit.folder)

    def unused_folders(self, retained_versions: int = 1) -> list[str]:
        """List commit folders eligible for cleanup: those not referenced by the latest ``retained_versions``."""
        latest = self.snapshot().version
        snapshots = map(
            self._read_version,
            range(max(latest - retained_versions, 0) + 1, latest + 1),
        )
        tables = [
            table for snapshot in snapshots for table in snapshot._tables.values()
        ]
        referenced = {
            folder.split("/")[0]
            for table in tables
            for folder in (*table.folders, *table.changes)
        }
        unused = (
            name
            for name in self.location.names()
            if name.startswith("commit=") and name not in referenced
        )
        return [f"{self.location.path}/{name}" for name in unused]

    def release_own_history(self, retained_versions: int = 1) -> None:
        """Delete the ``unused_folders`` written by this instance. Folders from other runs are not deleted."""
        unused = set(self.unused_folders(retained_versions))
        for folder in [folder for folder in self._own_folders if folder.path in unused]:
            folder.remove()
            self._own_folders.remove(folder)

    def _read_version(self, version: int) -> Snapshot:
        manifest = json.loads(self._manifest(version).read_text()) if version else {}
        tables = {
            name: _ManifestEntry(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }
        return Snapshot(
            self.spark, self.location.path, version, tables, manifest.get("notes", {})
        )

    def _manifest(self, version: int) -> HadoopPath:
        return self.location / f"_commits/{version:010d}.json"
