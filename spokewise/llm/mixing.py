"""Mix sources to target weights by weighted fair queueing, with built-in functions only.

Every source is a queue of its documents, shuffled anew for each epoch. A document's virtual finish
time is the size of its queue up to and including it, divided by the source's target. Sorting all
queues by that time interleaves them so that every prefix of the mix is in proportion, and the mix
ends where the budget does. Both running totals are taken range by range, so no source is ever
sorted in one task, and the sources themselves stay a table however many there are. The schedule is
worked out on sizes alone; texts are never stored, and move only when the mix is read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from spokewise.llm.corpus import KEY_COLUMNS, count_matches, identity, row_as_struct
from spokewise.plans.joins import lookup_join, salted_join
from spokewise.plans.ranking import running_total, top_k
from spokewise.plans.staging import Staged, stage, stage_table


def _source_key() -> Column:
    """The ``source`` as a key that is never null, ordered by code point with the null source last."""
    return coalesce(concat(lit("0"), "source"), lit("1")).alias("queue")


def _row_key() -> list[Column]:
    """Join keys that only exact repeats of a row share."""
    return identity(to_json(struct("*")))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Give each ``source``, in order of code points and null last, the next ``weight`` of a repeating list."""
    sources = stage(docs.select("source", _source_key()).distinct()).frame
    numbered = running_total(sources, [], ["queue"], lit(1), "number")
    turn = ((col("number") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", get(lit([float(weight) for weight in cycle]), turn).alias("weight")
    )


@dataclass(frozen=True)
class Mixture:
    """A finished mix.

    ``rows`` gives each of the ``docs`` a ``row_id`` and a ``size``, and ``sources`` gives each ``queue`` its
    ``source_size`` and ``target``. ``schedule`` has one row per use of a document: its ``row_id``, ``size``,
    ``epoch``, virtual ``finish`` time and, as ``through``, the size of the mix up to and including it.
    """

    docs: DataFrame
    rows: DataFrame
    sources: Staged
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Per input row: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source``."""
        uses = self.schedule.groupBy("row_id").agg(count("*").alias("copies"))
        counted = (
            lookup_join(self.rows, self.sources, ["queue"])
            .join(uses, "row_id", "left")
            .fillna(0, ["copies"])
        )
        taken = (col("copies") * col("size")).alias("taken")
        return counted.select(
            "doc_id", "size", "source_size", "target", taken, "copies", "source"
        )

    def documents(self) -> DataFrame:
        """The mix's documents with all their columns, once per use and in the order of the mix."""
        uses = stage_table(
            self.rows.join(self.schedule, "row_id").select(*KEY_COLUMNS, "through")
        ).frame
        distinct = top_k(
            self.docs.select(*_row_key(), row_as_struct()), KEY_COLUMNS, KEY_COLUMNS, 1
        )
        return (
            salted_join(uses, distinct, KEY_COLUMNS).orderBy("through").select("row.*")
        )


def _allocate_source_targets(
    rows: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> Staged:
    """Share the budget by weight, stop each source at its limit and share the excess again.

    In the end each source gets its limit or the same amount per weight, whichever is less. Taking the
    sources in the order in which they fill up, that level is the most that is ever left per open weight.
    """
    weight = col("weight")
    limit = max_epochs * col("source_size")
    usable = weights.where((weight > 0) & (weight < float("inf")))
    sizes = rows.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = stage(
        sizes.join(
            usable.groupBy(_source_key()).agg(
                F.max(weight.cast("double")).alias("weight")
            ),
            "queue",
            "left",
        ),
        all_limits=F.sum(when(weight.isNotNull(), limit)),
    )
    last_to_fill = [desc(limit / weight), "queue"]
    still_open = running_total(
        sources.frame.where(weight.isNotNull()), [], last_to_fill, weight, "open_weight"
    )
    still_open = running_total(still_open, [], last_to_fill, limit, "open_limits")
    left = budget - (lit(sources.metrics["all_limits"]) - col("open_limits"))
    level = still_open.agg(F.max(left / col("open_weight"))).first()[0] or 0.0
    target = least(limit.cast("double"), level * coalesce(weight, lit(0.0)))
    return stage(sources.frame.select("queue", "source_size", target.alias("target")))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> Mixture:
    """Mix documents with a ``doc_id`` and a ``source`` to the ``weight`` that ``weights`` gives each source.

    The budget is ``budget_share`` times the size of all documents, and no document is used more than
    ``max_epochs`` times. ``size`` measures a document, by default in words of its whole ``text``. Documents
    are taken whole, so the mix falls short of the budget by less than one of them unless the sources run
    out. The same input and seed give the same mix under any partitioning.

    Null is a source like any other. Sources without a positive finite weight and documents without a
    positive size, such as null and empty texts, are listed but never taken. Of repeated weights the
    largest counts. Repeated rows and null ids are documents of their own, ties in finish time go to the
    earlier source, other columns pass through whatever their names, and no documents give an empty mix.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    measured = greatest(
        count_matches("text") if size is None else size.cast("long"), lit(0)
    ).alias("size")
    sized = docs.select("doc_id", "source", _source_key(), measured, *_row_key())
    rows = stage_table(
        sized.withColumn("row_id", monotonically_increasing_id()), size=F.sum("size")
    )
    budget = budget_share * (rows.metrics["size"] or 0)
    sources = _allocate_source_targets(rows.frame, weights, budget, max_epochs)

    epochs = explode(sequence(lit(0), lit(max_epochs - 1))).alias("epoch")
    uses = rows.frame.where(col("size") > 0).select(
        "row_id", "queue", "version", "size", epochs
    )
    uses = uses.withColumn("lot", xxhash64(lit(seed), "epoch", "version")).drop(
        "version"
    )
    queued = running_total(
        uses, ["queue"], ["epoch", "lot", "row_id"], col("size"), "queued"
    )
    served = lookup_join(queued, sources.where(col("target") > 0), ["queue"])
    timed = served.select(
        "row_id",
        "queue",
        "size",
        "epoch",
        (col("queued") / col("target")).alias("finish"),
    )
    merged = running_total(timed, [], ["finish", "queue"], col("size"), "through")
    return Mixture(
        docs, rows.frame, sources, merged.where(col("through") <= budget).drop("queue")
    )
