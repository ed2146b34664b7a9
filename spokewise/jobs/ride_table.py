"""A persistent ride table that supports merging out-of-order revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct

from spokewise.plans.staging import stage_table
from spokewise.rides.revisions import get_latest_revisions
from spokewise.sources.store import TableStore
from spokewise.sources.tables import RIDE_COLUMNS


class RideTable:
    """A table of rides, each with the ``revision_id`` that last changed it.

    A second table tracks the latest revision applied to each ride, including deletes. This makes
    merges idempotent: stale or duplicate revisions are ignored regardless of arrival order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = TableStore(spark, path)

    def load(self, rides: DataFrame) -> None:
        """Overwrite the table with unrevised rides and clear the applied revisions."""
        with self.store.commit() as commit:
            commit.replace(
                "rides",
                rides.select(
                    *RIDE_COLUMNS, lit(None).cast("long").alias("revision_id")
                ),
            )
            commit.drop("applied_revisions")

    def merge(self, revisions: DataFrame) -> None:
        """Upsert and delete by ``ride_id``. Shuffle and write volumes scale with the number of revisions."""
        tracking_columns = ["ride_id", "revised_at", "revision_id"]
        latest_revisions = stage_table(get_latest_revisions(revisions))
        schema = revisions.select(*tracking_columns).schema
        with self.store.commit() as commit:
            applied_revisions = commit.read(
                "applied_revisions",
                like=schema,
                needed=latest_revisions.select("ride_id"),
            )
            current_versions = applied_revisions.select(
                "ride_id", struct("revised_at", "revision_id").alias("applied")
            )
            is_newer = isnull("applied") | (
                struct("revised_at", "revision_id") > col("applied")
            )
            joined = latest_revisions.frame.join(current_versions, "ride_id", "left")
            new_revisions = stage_table(joined.where(is_newer).drop("applied"))
            rides = new_revisions.frame.select(
                *RIDE_COLUMNS, "revision_id", "is_deleted"
            )
            commit.upsert("rides", rides, ["ride_id"], deleted="is_deleted")
            commit.upsert(
                "applied_revisions",
                new_revisions.frame.select(*tracking_columns),
                ["ride_id"],
            )
        new_revisions.discard()
        latest_revisions.discard()

    def read(self) -> DataFrame:
        """Return the rides as of the last committed load or merge."""
        return self.store.snapshot().read("rides", repeated_keys=True)
