"""Incremental top-N rankings over streaming counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetally.operators.ranking import TOP_STATIONS, merge_top_n, collect_top_n
from ridetally.streaming.job import AggregationJob, PublishingJob


class RankingJob(PublishingJob, AggregationJob):
    """Base class for jobs that count by station and publish the top N stations per group.

    Structured Streaming cannot rank the updates of an aggregation. However, as long as counts only increase,
    a group's new top N is a subset of its previous top N plus the stations just updated. The only extra
    state is therefore one short list per group, and unchanged counts are never re-read.
    """

    def _advance_podiums(
        self, updated_rows: DataFrame, keys: Sequence[str], batch_id: int
    ) -> DataFrame:
        """Merge a batch's updated counts into the stored top-N lists and return those of the affected groups."""
        candidates = collect_top_n(updated_rows, keys)
        table = self._state_table("podiums", candidates.schema, keys)
        previous_top_n = table.read(before=batch_id).withColumnRenamed(
            "podium", "older"
        )
        merged_top_n = merge_top_n(F.col("podium"), F.col("older"), TOP_STATIONS).alias(
            "podium"
        )
        return table.upsert(
            candidates.join(previous_top_n, list(keys), "left").select(
                *keys, merged_top_n
            ),
            batch_id,
        )
