"""Incremental state for iterative algorithms that update few rows per iteration."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit, struct, when

from spokewise.plans.iteration import ACTIVE, Step
from spokewise.plans.joins import prefilter_by_keys, lookup_join
from spokewise.plans.settings import shuffle_partitions, task_rows
from spokewise.plans.staging import Staged, stage, stage_table


class LayeredState:
    """A table with a non-null ``key``, stored as a base layer (``settled``) and an overriding delta (``recent``).

    Each iteration shuffles and writes only the delta. The base layer is cached, partitioned and sorted by
    key, and backed by a staged table from which lost blocks are rebuilt. Inactive delta rows are compacted
    into the base layer once the cumulative cost of rewriting them reaches the cost of compaction.
    """

    def __init__(self, start: Staged, key: Sequence[str]) -> None:
        """Initialize from ``start``, which must flag its ``active`` rows and count them in a metric of that name."""
        self.key = list(key)
        self.values = [
            name for name in start.frame.columns if name not in (*key, ACTIVE)
        ]
        self.recent = start
        self.settled: Staged | None = None
        self._laid_out: DataFrame | None = None
        self._carried = 0
        self._used_up: list[Staged] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        if self._laid_out is not None:
            self._laid_out.unpersist()

    @property
    def frontier(self) -> Staged:
        """The rows that changed in the last iteration."""
        active = self.recent.shrink(lambda df: df.where(ACTIVE).drop(ACTIVE))
        return replace(active, rows=self.recent.metrics[ACTIVE])

    @property
    def whole(self) -> Staged:
        """A snapshot of all rows, valid until the next update. Its row count and size are upper bounds."""
        if self.settled is None:
            return self.recent
        delta_keys_df = self.recent.select(*self.key).join_side
        unchanged_df = self.settled.frame.join(
            delta_keys_df, self.key, "anti"
        ).withColumn(ACTIVE, lit(False))
        return self.recent.union(replace(self.settled, frame=unchanged_df))

    def stage_for_round(self, frame: DataFrame) -> Staged:
        """Stage a temporary table that is deleted by the next update."""
        self._used_up.append(stage(frame))
        return self._used_up[-1]

    def attach(self, frame: DataFrame, end: str) -> DataFrame:
        """Left join the state's values as ``<end>_*``, matching ``id`` to the column ``end``; null if unmatched."""
        join_keys = [end if name == "id" else name for name in self.key]
        state = self.whole.select(
            **dict(zip(join_keys, self.key)),
            **{f"{end}_{name}": name for name in self.values},
        )
        if not state.is_small:
            frame = self.stage_for_round(frame).frame
            lookup_keys = self.stage_for_round(frame.select(*join_keys).distinct())
            state = state.shrink(lambda df: prefilter_by_keys(df, lookup_keys))
        return lookup_join(frame, state, join_keys, "left")

    def update(
        self,
        updates_df: DataFrame,
        merge: Callable[[str, Column], Column],
        prune: Step | None = None,
    ) -> None:
        """Upsert ``updates_df``, which must be unique by key, setting each value to ``merge(name, current_value)``.

        Changed rows become the frontier. Passing ``prune`` skips compaction, so a pruned state stays in one layer.
        """
        if prune is None:
            self._settle_if_due()
        delta_df = self.recent.frame.select(
            *self.key, struct(*self.values).alias("_held")
        )
        joined_df = updates_df.withColumn("_has_news", lit(True)).join(
            delta_df, self.key, "full"
        )
        current = col("_held")
        if self._laid_out is not None:
            # Without the hint, Spark would collect and broadcast a small base layer again in every iteration.
            joined_df, current = joined_df.join(
                self._laid_out.hint("merge"), self.key, "left"
            ), coalesce(current, "_settled")
        new_values = {
            name: when(col("_has_news"), merge(name, current[name])).otherwise(
                current[name]
            )
            for name in self.values
        }
        is_changed = reduce(
            or_,
            (~value.eqNullSafe(current[name]) for name, value in new_values.items()),
        )
        new_delta_df = joined_df.where(is_changed | isnotnull("_held")).select(
            *self.key,
            *(value.alias(name) for name, value in new_values.items()),
            is_changed.alias(ACTIVE),
        )
        self._used_up.append(self.recent)
        self.recent = stage_table(
            prune(new_delta_df) if prune else new_delta_df, active=count_if(ACTIVE)
        )
        while self._used_up:
            self._used_up.pop().discard()

    def _settle_if_due(self) -> None:
        spark = self.recent.frame.sparkSession
        self._carried += self.recent.rows - self.recent.metrics[ACTIVE]
        if self._carried <= max(
            task_rows(spark), self.settled.rows if self.settled else 0
        ):
            return
        compacted = stage_table(self.whole.frame.where(~col(ACTIVE)).drop(ACTIVE))
        if self.settled:
            self._laid_out.unpersist()
            self._used_up.append(self.settled)
        self.settled, self.recent, self._carried = (
            compacted,
            self.recent.where(col(ACTIVE)),
            0,
        )
        base_df = compacted.frame.select(
            *self.key, struct(*self.values).alias("_settled")
        )
        partitioned_df = base_df.repartition(shuffle_partitions(spark), *self.key)
        self._laid_out = partitioned_df.sortWithinPartitions(*self.key).persist()
