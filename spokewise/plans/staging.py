"""Intermediate tables materialized in the cluster's shared checkpoint directory.

Materializing a DataFrame truncates its lineage and makes it resilient to executor loss. The same
pass collects statistics, so later steps can choose a plan from its actual size at no extra cost.

``stage`` takes a reliable checkpoint, which is the fastest way to write and reread narrow rows.
``stage_table`` writes Parquet. That suits wide rows that benefit from column pruning, and loops
that join a table to tables derived from it: a checkpoint inherits the optimizer's size estimate,
which such joins would square in every iteration.

Both kinds persist until they are discarded or the application ends.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Mapping
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from spokewise.filesystem import HadoopPath, OwnedDirectory
from spokewise.plans.settings import broadcast_bytes

_application_temp_dirs: dict[tuple[str, str], OwnedDirectory] = {}
_intermediates: ContextVar[list[Staged]] = ContextVar("intermediates")


@cache
def _create_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="spokewise-")


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return _create_local_temp_dir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_dir(spark: SparkSession, purpose: str) -> OwnedDirectory:
    """A fresh folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    cache_key = (spark.sparkContext.applicationId, _get_checkpoint_root(spark))
    if cache_key not in _application_temp_dirs:
        app_dir = HadoopPath(spark, cache_key[1]).new_folder("spokewise")
        app_dir.remove_at_exit()
        _application_temp_dirs[cache_key] = app_dir
    return _application_temp_dirs[cache_key].new_folder(purpose)


@dataclass(frozen=True)
class Staged:
    """A materialized table with its row count, uncompressed size and requested metrics."""

    frame: DataFrame
    rows: int
    size_bytes: int
    metrics: Mapping[str, Any]
    folder: OwnedDirectory | None = None

    @property
    def is_small(self) -> bool:
        """Whether the measured size is within the broadcast threshold."""
        return self.size_bytes <= broadcast_bytes(self.frame.sparkSession)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is small enough."""
        return broadcast(self.frame) if self.is_small else self.frame

    def select(self, *columns: str, **aliases: str) -> Staged:
        """Select columns, optionally renaming them with ``new="old"``."""
        select_exprs = [
            f"`{old}` AS `{new}`"
            for new, old in [*zip(columns, columns), *aliases.items()]
        ]
        return self.shrink(lambda frame: frame.selectExpr(*select_exprs))

    def where(self, condition: Column) -> Staged:
        """Filter rows by ``condition``."""
        return self.shrink(lambda frame: frame.where(condition))

    def shrink(self, transform: Callable[[DataFrame], DataFrame]) -> Staged:
        """Apply a transformation that must not enlarge the table, so its statistics remain upper bounds."""
        return replace(self, frame=transform(self.frame))

    def union(self, other: Staged) -> Staged:
        """Union two tables by column name, summing their row counts and sizes."""
        frame = self.frame.unionByName(other.frame)
        return Staged(
            frame, self.rows + other.rows, self.size_bytes + other.size_bytes, {}
        )

    def discard(self) -> None:
        """Delete the table's files. The table must not be read afterwards."""
        if self.folder:
            self.folder.remove()


def _size_sql(value: str, kind: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"coalesce(octet_length({value}), 0) + 16"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _size_sql(f"{value}.`{field.name}`", field.dataType)
                    for field in kind
                ),
            ]
        )
    if isinstance(kind, MapType):
        keys_size = _size_sql(f"map_keys({value})", ArrayType(kind.keyType))
        return f"{keys_size} + {_size_sql(f'map_values({value})', ArrayType(kind.valueType))}"
    if isinstance(kind, ArrayType):
        item_size = _size_sql("item", kind.elementType)
        return f"coalesce(aggregate({value}, 0, (total, item) -> total + {item_size}), 0) + 24"
    return "8"


def _observed(
    frame: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    row_bytes = " + ".join(
        ["8", *(_size_sql(f"`{field.name}`", field.dataType) for field in frame.schema)]
    )
    stats = [
        expr("count(*) AS _rows"),
        expr(f"coalesce(sum({row_bytes}), 0) AS _bytes"),
    ]
    observation = Observation()
    return (
        frame.observe(
            observation,
            *stats,
            *(metric.alias(name) for name, metric in metrics.items()),
        ),
        observation,
    )


def _build_staged_table(
    frame: DataFrame, observation: Observation, directory: OwnedDirectory | None = None
) -> Staged:
    metrics = dict(observation.get)
    table = Staged(
        frame, metrics.pop("_rows"), metrics.pop("_bytes"), metrics, directory
    )
    _intermediates.get([]).append(table)
    return table


def _get_checkpoint_dir(checkpoint_df: DataFrame) -> OwnedDirectory:
    """Return the directory of a newly written checkpoint and register it for deletion on exit."""
    directory = OwnedDirectory(
        checkpoint_df.sparkSession,
        checkpoint_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    )
    directory.remove_at_exit()
    return directory


def stage(frame: DataFrame, /, **metrics: Column) -> Staged:
    """Materialize ``frame`` as a checkpoint, collecting the given metrics in the same pass."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(create_scratch_dir(frame.sparkSession, "checkpoints").path)
    observed_df, observation = _observed(frame, metrics)
    checkpoint_df = observed_df.checkpoint()
    return _build_staged_table(
        checkpoint_df, observation, _get_checkpoint_dir(checkpoint_df)
    )


def stage_table(frame: DataFrame, /, **metrics: Column) -> Staged:
    """Materialize ``frame`` as a scratch Parquet table, collecting the given metrics in the same pass."""
    table_dir = create_scratch_dir(frame.sparkSession, "table")
    observed_df, observation = _observed(frame, metrics)
    observed_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(table_dir.path)
    return _build_staged_table(
        frame.sparkSession.read.schema(frame.schema).parquet(table_dir.path),
        observation,
        table_dir,
    )


def stage_result(build: Callable[[], DataFrame]) -> Staged:
    """Materialize the result of ``build``, then delete the intermediate tables it staged in this thread."""
    intermediates: list[Staged] = []
    token = _intermediates.set(intermediates)
    try:
        result_df = build()
    finally:
        _intermediates.reset(token)
    staged_result = stage_table(result_df)
    for table in intermediates:
        table.discard()
    return staged_result


def as_staged(table: DataFrame | Staged) -> Staged:
    """Stage a DataFrame, or return an already staged table unchanged."""
    return table if isinstance(table, Staged) else stage(table)
