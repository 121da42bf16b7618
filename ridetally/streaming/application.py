"""The main streaming application: read trips from the input topic and keep the five result topics up to date."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetally.functions.log_order import POSITION_TYPE, log_position
from ridetally.operators.answers import compute_aggregate_results
from ridetally.operators.decoding import inspect_messages, with_trip_columns
from ridetally.operators.messages import (
    AVG_DURATION,
    POPULAR_STATION,
    RESULT_TOPICS,
    STATION_COUNT,
    TOP_THREE,
    TRIPS_COUNT,
    Topic,
    encode_answers,
)
from ridetally.operators.partial_tallies import (
    merge_partial_aggregates,
    compute_partial_aggregates,
)
from ridetally.operators.ranking import by_departures, by_traffic, top_n_arrays
from ridetally.operators.tallies import (
    ARRIVAL,
    DEPARTURE,
    row_average,
    split_date_station_key,
    aggregate_by_station,
)
from ridetally.sources.topics import Sink, Source
from ridetally.streaming.podiums import RankingJob

# State updates produced by each trip, as (side, station column, topics that require the update).
_STATE_UPDATE_SPECS = (
    (DEPARTURE, None, {AVG_DURATION, TRIPS_COUNT}),
    (DEPARTURE, "from_station", {STATION_COUNT, POPULAR_STATION, TOP_THREE}),
    (ARRIVAL, "to_station", {TOP_THREE}),
)
_RANKING_RULES = {POPULAR_STATION: by_departures, TOP_THREE: by_traffic}


def build_state_update(
    side: Column,
    date: Column | None,
    station: Column | None,
    position: Column | None,
    duration: Column | None,
) -> Column:
    """Build a struct holding one state update, keyed by ``date`` and ``station``."""
    fields = {
        "side": side,
        "date": date,
        "station": station,
        "position": position,
        "duration": duration,
    }
    dtypes = ("int", "string", "string", POSITION_TYPE, "double")
    return F.struct(
        *(
            F.lit(value).cast(dtype).alias(name)
            for (name, value), dtype in zip(fields.items(), dtypes)
        )
    )


class TripAnalytics(RankingJob):
    """Publish an update for every key affected by a micro-batch to the selected result ``topics`` (default: all).

    Each message is decoded once, and all topics share one state keyed by date and station, so they
    always reflect the same input offsets. Daily totals are stored under a null station, which cannot
    collide with a real station name. Invalid messages are skipped, and a date's state never expires.
    The topic selection is part of the state: to change it, use a new application id.
    """

    def __init__(
        self,
        source: Source,
        sink: Sink,
        progress_dir: str,
        application_id: str,
        topics: Sequence[Topic] = RESULT_TOPICS,
    ):
        super().__init__(source, sink, progress_dir, application_id)
        self.topics = tuple(topics)
        self._rules = {
            topic: rule
            for topic, rule in _RANKING_RULES.items()
            if topic in self.topics
        }

    def _settings(self) -> dict[str, object]:
        return {"topics": ",".join(sorted(topic.name for topic in self.topics))}

    def _aggregate(self, records: DataFrame) -> DataFrame:
        updates_df = with_trip_columns(inspect_messages(records)).select(
            F.inline(F.array(*self._bookings()))
        )
        updates_df = updates_df.filter(F.col("side").isNotNull())
        if self._needs_order():
            return merge_partial_aggregates(compute_partial_aggregates(updates_df))
        return aggregate_by_station(updates_df.drop("position"))

    def _needs_order(self) -> bool:
        """Return whether the state tracks log positions. Without them, Spark uses hash aggregation and skips a sort."""
        return bool(self._rules)

    def _bookings(self) -> list[Column]:
        """Build each message's state updates. Updates from rejected messages have a null side and are dropped later."""
        duration = F.col("duration") if AVG_DURATION in self.topics else None
        return [
            build_state_update(
                F.when(F.col("reason").isNull(), side),
                F.col("date"),
                *(
                    (F.col(station_col), log_position(), None)
                    if station_col
                    else (None, None, duration)
                ),
            )
            for side, station_col, required_by in _STATE_UPDATE_SPECS
            if required_by.intersection(self.topics)
        ]

    def _hand_on(self, updates_df: DataFrame, batch_id: int) -> None:
        stations_df = updates_df.filter(F.col("station").isNotNull())
        totals_df = updates_df.filter(F.col("station").isNull()).withColumns(
            {"tripsCount": F.col("departures"), "averageDuration": row_average()}
        )
        results = compute_aggregate_results(totals_df, stations_df)
        if self._rules:
            results |= self._rank(split_date_station_key(stations_df), batch_id)
        self.sink.publish(
            encode_answers({topic: results[topic] for topic in self.topics}), batch_id
        )

    def _rank(self, stations_df: DataFrame, batch_id: int) -> dict[Topic, DataFrame]:
        """Update and return each topic's rankings for the dates with changed stations."""
        candidate_dfs = (
            rule(stations_df).withColumn("topic", F.lit(topic.name))
            for topic, rule in self._rules.items()
        )
        top_n_df = self._advance_podiums(
            reduce(DataFrame.union, candidate_dfs), ["topic", "date"], batch_id
        )
        top_entry = F.col("podium")[0]
        rankings_df = top_n_df.select(
            "topic",
            "date",
            top_entry["station"].alias("station"),
            top_entry["trips"].alias("trips"),
            *top_n_arrays(),
        )
        return {
            topic: rankings_df.filter(F.col("topic") == topic.name)
            for topic in self._rules
        }
