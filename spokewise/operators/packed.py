"""A graph partitioned into task-sized regions, for iterative algorithms that would need hundreds of join rounds.

Each region's edges are packed into arrays once and cached in place. A task propagates updates to convergence
within a region, so each round shuffles only cross-region messages.
"""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from types import SimpleNamespace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence

from spokewise.operators.graph import degrees
from spokewise.plans.ranking import running_total
from spokewise.plans.settings import task_rows
from spokewise.plans.staging import Staged, stage, stage_result, stage_table

# Pickle this module's functions by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Region = SimpleNamespace


def assign_region_keys(edges: DataFrame, layout: DataFrame | None = None) -> Staged:
    """Assign each endpoint ``id`` a ``key``: the cumulative count of preceding vertices and their out-edges.

    Vertices are ordered by their ``place`` in ``layout``, if any, and then by ``id``.
    """

    def compute_keys() -> DataFrame:
        sizes = degrees(edges).selectExpr("id", "out_degree + 1 AS size")
        order_by = ["id"]
        if layout is not None:
            sizes = sizes.join(layout.select("id", "place"), "id", "left")
            order_by = ["place", "id"]
        cumulative = running_total(
            stage(sizes).frame, [], order_by, col("size"), "filled"
        )
        return cumulative.selectExpr("id", "filled - size AS key")

    return stage_result(compute_keys)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` into one array."""
    return (starts + counts - counts.cumsum()).repeat(counts) + np.arange(counts.sum())


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the unique values in ascending order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def iter_equal_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield a ``(value, slice)`` pair for each run of consecutive equal values."""
    bounds = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)]
    return (
        (int(values[start]), slice(start, stop))
        for start, stop in pairwise(bounds)
        if start < stop
    )


def _pack_region(
    span: int, edges: pa.Table, prepare: Callable[[Region], Region]
) -> pa.Table:
    edges = edges.sort_by("src")
    columns = {
        name: edges[name].to_numpy() for name in edges.column_names if name != "region"
    }
    region = prepare(Region(number=edges["region"][0].as_py(), span=span, **columns))
    return pa.table({"region": [region.number], "arrays": [pickle.dumps(region)]})


class PackedGraph:
    """Edges keyed by ``assign_region_keys`` and partitioned by ``src`` region. A key's region is ``key // span``.

    ``prepare`` converts a region's columns, sorted by ``src``, into the arrays the algorithm needs. When there are
    fewer regions than cores, each region's ``searches`` are sharded by their ``search`` id.
    """

    def __init__(
        self, edges: DataFrame, prepare: Callable[[Region], Region], searches: int = 1
    ) -> None:
        self.span = span = task_rows(edges.sparkSession)
        by_region = edges.withColumn("region", expr(f"src DIV {span}")).groupBy(
            "region"
        )
        packed = by_region.applyInArrow(
            lambda table: _pack_region(span, table, prepare),
            "region long, arrays binary",
        )
        self._written = stage_table(packed)
        self.regions = self._written.rows
        target_tasks = 2 * edges.sparkSession.sparkContext.defaultParallelism
        self._shares = max(
            min(math.ceil(target_tasks / max(self.regions, 1)), searches), 1
        )
        self._tasks = max(min(self.regions * self._shares, target_tasks), 1)
        replicated = self._written.frame.withColumn(
            "share", explode(sequence(lit(0), lit(self._shares - 1)))
        )
        shards = replicated.selectExpr(
            f"int(region * {self._shares} + share) AS visit", "arrays"
        )
        self._laid_out = shards.repartitionById(self._tasks, "visit").persist()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._laid_out.unpersist()
        self._written.discard()

    @property
    def numbers(self) -> DataFrame:
        """The ``region`` ids, one row per region."""
        return self._written.frame.select("region")

    def visit(
        self, rows: DataFrame, func: Callable[[Region, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each region and the ``rows`` for that ``region``, which may be empty."""

        def apply_to_region(packed: pa.Table, region_rows: pa.Table) -> pa.Table:
            return func(
                pickle.loads(packed["arrays"][0].as_buffer()),
                region_rows.drop_columns("visit"),
            )

        shard_expr = f"pmod(search, {self._shares})" if self._shares > 1 else "0"
        sharded = rows.withColumn(
            "visit", expr(f"int(region * {self._shares} + {shard_expr})")
        )
        sharded = sharded.repartitionById(self._tasks, "visit")
        return (
            self._laid_out.groupBy("visit")
            .cogroup(sharded.groupBy("visit"))
            .applyInArrow(apply_to_region, schema)
        )
