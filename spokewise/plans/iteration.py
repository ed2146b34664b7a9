"""Apply a DataFrame transformation repeatedly until it converges."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, lit

from spokewise.plans.settings import task_rows
from spokewise.plans.staging import Staged, stage, stage_table

Step = Callable[[DataFrame], DataFrame]

ACTIVE = "active"

# Number of rounds run as one Spark job between state writes. Higher values mean fewer writes;
# lower values waste less work after convergence.
ROUNDS_PER_WRITE = 5
# Periodically write even a small state as a table to reset the optimizer's size estimate.
_CHECKPOINTS_PER_TABLE = 8


class NotConvergedError(RuntimeError):
    """Raised when the state does not converge within the round limit."""


@dataclass(frozen=True)
class Progress:
    """A snapshot of the state, with the number of completed rounds and of rows still changing."""

    state: Staged
    rounds: int
    unsettled_rows: int

    @property
    def settled(self) -> bool:
        """Whether the state has converged."""
        return not self.unsettled_rows

    def is_final(self, max_rounds: int, *, must_settle: bool) -> bool:
        """Return whether to stop iterating. With ``must_settle``, raise if the limit is reached before convergence."""
        if self.rounds >= max_rounds and must_settle and not self.settled:
            raise NotConvergedError(
                f"{self.unsettled_rows} rows still change after {self.rounds} rounds"
            )
        return self.settled or self.rounds >= max_rounds

    @property
    def frame(self) -> DataFrame:
        """The state without the ``active`` flag, which marks rows changed in the last round."""
        return self.state.frame.drop(ACTIVE)


def _write_interval(state: Staged | None, base_interval: int) -> int:
    """Halve the interval for a state that fills several tasks, where a wasted round costs more than a write."""
    is_large = state is not None and state.rows > 3 * task_rows(
        state.frame.sparkSession
    )
    return math.ceil(base_interval / 2) if is_large else base_interval


def iterate(
    initial_state: DataFrame,
    step: Step,
    *,
    max_rounds: int,
    must_settle: bool = True,
    rounds_per_write: int = ROUNDS_PER_WRITE,
    unsettled: Column | str = ACTIVE,
    arrange: Step = lambda state: state,
    carry_on: Callable[[Progress], DataFrame] = lambda progress: progress.state.frame,
    on_progress: Callable[[Progress], None] = lambda progress: None,
    hand_over: Callable[[Staged], bool] = lambda state: False,
    **metrics: Column,
) -> Progress:
    """Apply ``step`` until no row matches ``unsettled``, up to ``max_rounds`` times.

    ``step`` must read its input only once, so the query plan grows linearly as steps are chained. The state is
    checkpointed every few rounds, and earlier checkpoints are released. After each non-final checkpoint,
    ``on_progress`` is called, ``carry_on`` selects the rows for the next round, and ``arrange`` partitions them.
    Reaching the limit before convergence raises, unless ``must_settle`` is false. The aggregates in ``metrics``
    are observed at every write. A checkpoint that satisfies ``hand_over`` is returned unconverged, for another
    loop to finish.
    """
    state = initial_state
    rounds = 0
    previous_checkpoint = None
    for write_count in count(1):
        state = arrange(state)
        for _ in range(
            min(
                _write_interval(previous_checkpoint, rounds_per_write),
                max_rounds - rounds,
            )
        ):
            state = step(state)
            rounds += 1
        is_small = previous_checkpoint is None or previous_checkpoint.is_small
        write_checkpoint = (
            stage if is_small and write_count % _CHECKPOINTS_PER_TABLE else stage_table
        )
        checkpoint = write_checkpoint(state, unsettled=count_if(unsettled), **metrics)
        if previous_checkpoint:
            previous_checkpoint.discard()
        progress = Progress(checkpoint, rounds, checkpoint.metrics["unsettled"])
        if progress.is_final(max_rounds, must_settle=must_settle) or hand_over(
            checkpoint
        ):
            return progress
        on_progress(progress)
        state = carry_on(progress)
        previous_checkpoint = checkpoint


def repeat(initial_state: DataFrame, step: Step, rounds: int) -> DataFrame:
    """Apply ``step`` exactly ``rounds`` times."""
    return iterate(
        initial_state, step, max_rounds=rounds, must_settle=False, unsettled=lit(True)
    ).frame
