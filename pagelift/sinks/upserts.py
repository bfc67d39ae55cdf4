"""A keyed table maintained by streaming upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from pagelift.operators.joins import Lookup, attach
from pagelift.sinks.tables import Table

COMPACT_EVERY = 16


def _compaction_span(batch_id: int) -> int:
    """Return how many batches this batch's commit covers, including itself: the largest power of 16 dividing its ID."""
    span = 1
    while batch_id and batch_id % (span * COMPACT_EVERY) == 0:
        span *= COMPACT_EVERY
    return span


def live_commits(table: Table, before: int | None = None, after: int = -1) -> list[str]:
    """Return the commit directories covering all batches between two IDs, skipping those superseded by compaction."""
    commits = table.commits(before)
    batch_id = max(commits, default=after)
    commit_dirs = []
    while batch_id > after:
        commit_dirs.append(commits[batch_id])
        batch_id -= _compaction_span(batch_id)
    return commit_dirs


def commits_to_compact(table: Table, batch_id: int) -> list[str]:
    """Return the commit directories this batch must compact into its own commit. Empty for most batches."""
    return (
        live_commits(table, batch_id, after=batch_id - _compaction_span(batch_id))
        if _compaction_span(batch_id) > 1
        else []
    )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: each batch commits only changed rows, and readers take the highest ``version`` per key.

    Ties go to the later batch. Every 16th batch compacts the previous 15 into its commit, every 256th the previous
    255, and so on; older commits are untouched. Both the rewrites per row and the commits opened per read therefore
    grow only logarithmically. Every batch from 0 onward must be upserted, even if it is empty.
    """

    table: Table
    keys: Sequence[str]
    version: Sequence[str] = ()

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch that has at most one row per key. Replaying a batch is a no-op."""
        rows = rows.select(*self.table.schema.names)
        if dirs_to_compact := commits_to_compact(self.table, batch_id):
            stored_df = self.table.read(dirs_to_compact)
            # Stored commit IDs start with a digit, so "new" sorts after them.
            rows = self._merge(
                stored_df.unionByName(rows.withColumn("commit", lit("new")))
            )
        self.table.commit(rows, batch_id)

    def read(
        self, before: int | None = None, key_filter: Lookup | None = None
    ) -> DataFrame:
        """Read the current table, or its state before a batch. With ``key_filter``, merge only the matching keys."""
        commit_dirs = live_commits(self.table, before)
        stored_df = self.table.read(commit_dirs)
        if key_filter:
            stored_df = attach(stored_df, key_filter, self.keys, "left_semi")
        return (
            self._merge(stored_df) if len(commit_dirs) > 1 else stored_df.drop("commit")
        )

    def _merge(self, rows: DataFrame) -> DataFrame:
        values = struct(
            *(name for name in self.table.schema.names if name not in self.keys)
        )
        latest_df = rows.groupBy(*self.keys).agg(
            max_by(values, struct(*self.version, "commit")).alias("winner")
        )
        return latest_df.select(*self.keys, "winner.*").select(*self.table.schema.names)
