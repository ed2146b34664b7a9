"""Apply updates, late-arriving inserts and deletes to rides.

A revision contains ``revision_id``, ``revised_at``, ``is_deleted`` and the full new ride record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from spokewise.plans.joins import lookup_join
from spokewise.plans.ranking import top_k
from spokewise.plans.staging import stage
from spokewise.sources.tables import RIDE_COLUMNS


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each ride, breaking timestamp ties by highest ``revision_id``."""
    return top_k(
        revisions, ["ride_id"], [desc("revised_at"), desc("revision_id")], 1
    ).drop("rank")


def revised_rides(rides: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply each ride's latest revision as an upsert or delete, replacing all rows with that ``ride_id``."""
    latest_revisions = stage(get_latest_revisions(revisions))
    unchanged_rides = lookup_join(
        rides, latest_revisions.frame.select("ride_id"), ["ride_id"], "anti"
    )
    return (
        latest_revisions.frame.where(~col("is_deleted"))
        .select(*RIDE_COLUMNS)
        .unionByName(unchanged_rides.select(*RIDE_COLUMNS))
    )
