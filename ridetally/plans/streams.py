"""Run streaming jobs over all available records of a stored log and return the results that consumers see."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.batch.backfill import check_topics
from ridetally.functions.wire import bytes_to_count
from ridetally.operators.messages import (
    AVG_DURATION,
    POPULAR_STATION,
    RESULT_TOPICS,
    RESULT_VALUES,
    STATION_COUNT,
    TOP_THREE,
    TRIPS_COUNT,
    describe_messages,
)
from ridetally.sources.scratch import get_work_folder
from ridetally.sources.topics import FolderSink, FolderSource, read_latest_values
from ridetally.streaming import consumers, live_views, paced, stock
from ridetally.streaming.application import TripAnalytics
from ridetally.streaming.job import PublishingJob
from ridetally.streaming.landing import TripLanding

# Maximum files per micro-batch, so that a large backlog is processed, published and checkpointed incrementally.
_FILES_PER_BATCH = 5_000
# Sliding windows update about one count per trip in a batch, and every updated count is sorted for storage and ranking.
_SLIDING_BATCH_BYTES_PER_CORE = 32 << 20


class _JobSetup:
    """A job's source table, output folder (``work_dir/<name>``) and checkpoints (``work_dir/progress/<name>``)."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        work_dir: str | None,
        name: str,
        log: str = "trip_messages",
    ):
        work_folder = get_work_folder(spark, work_dir)
        self.source = replace(
            FolderSource.of_table(spark, data_dir, log),
            files_per_batch=_FILES_PER_BATCH,
        )
        self.output = work_folder / name
        self.sink = FolderSink(self.output / "topics")
        self.progress = {
            "progress_dir": (work_folder / "progress").path,
            "application_id": name,
        }

    def last_published(self, job_class: type[PublishingJob], **options) -> DataFrame:
        """Run a job over all available input and return the latest message for each key."""
        job_class(self.source, self.sink, **self.progress, **options).catch_up()
        return read_latest_values(self.sink)


def trip_analytics_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the full application and return the latest value for each key in all five result topics."""
    messages = _JobSetup(spark, data_dir, work_dir, "trip-analytics").last_published(
        TripAnalytics, topics=RESULT_TOPICS
    )
    return describe_messages(messages).select("topic", "msg_key", *RESULT_VALUES)


def avg_duration_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the latest published average duration for each date."""
    setup = _JobSetup(spark, data_dir, work_dir, "avg-duration")
    return AVG_DURATION.decode(
        setup.last_published(TripAnalytics, topics=[AVG_DURATION])
    )


def trips_count_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the latest published trip count for each date."""
    setup = _JobSetup(spark, data_dir, work_dir, "trips-count")
    return TRIPS_COUNT.decode(setup.last_published(TripAnalytics, topics=[TRIPS_COUNT]))


def station_count_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the latest published departure count for each ``date|station``, both decoded and as hex bytes."""
    messages = _JobSetup(spark, data_dir, work_dir, "station-count").last_published(
        TripAnalytics, topics=[STATION_COUNT]
    )
    return messages.select(
        F.col("key").cast("string").alias("msg_key"),
        bytes_to_count("value").alias("trips"),
        F.hex("value").alias("value_hex"),
    )


def popular_station_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the latest published most popular departure station for each date."""
    setup = _JobSetup(spark, data_dir, work_dir, "popular-station")
    return POPULAR_STATION.decode(
        setup.last_published(TripAnalytics, topics=[POPULAR_STATION])
    )


def top_three_stations_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the latest published three busiest stations for each date."""
    setup = _JobSetup(spark, data_dir, work_dir, "top-three-stations")
    return TOP_THREE.decode(setup.last_published(TripAnalytics, topics=[TOP_THREE]))


def stream_equals_batch(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reconcile the streaming results with a batch run, counting matches and mismatches per result topic."""
    setup = _JobSetup(spark, data_dir, work_dir, "trip-analytics")
    TripAnalytics(setup.source, setup.sink, **setup.progress).catch_up()
    return check_topics(setup.source, setup.sink)


def distinct_trips_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return daily trip counts after deduplicating resent messages."""
    setup = _JobSetup(spark, data_dir, work_dir, "distinct-trips")
    return live_views.DISTINCT_TRIPS.decode(
        setup.last_published(live_views.DistinctTrips)
    )


def sliding_top_stations_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the three busiest stations in each three-hour window, sliding by one hour."""
    setup = _JobSetup(spark, data_dir, work_dir, "sliding-top-stations")
    batch_bytes = _SLIDING_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    setup.source = replace(
        setup.source, files_per_batch=None, bytes_per_batch=batch_bytes
    )
    return live_views.SLIDING_TOP.decode(
        setup.last_published(live_views.SlidingTopStations)
    )


def hourly_station_counts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert departure counts and average duration by station and hour, and return the resulting table."""
    setup = _JobSetup(spark, data_dir, work_dir, "hourly-station-counts")
    return (
        live_views.HourlyStationCounts(setup.source, setup.output, **setup.progress)
        .catch_up()
        .table.read()
    )


def throttled_date_updates(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    log_has_ended: bool = True,
) -> DataFrame:
    """Return each date's running count and average, published at most once every 30 seconds of log time.

    The final interval is flushed only if ``log_has_ended`` is true.
    """
    setup = _JobSetup(spark, data_dir, work_dir, "throttled-updates")
    job = paced.ThrottledUpdates(setup.source, setup.sink, **setup.progress).catch_up()
    if log_has_ended:
        job.flush()
    return job.published()


def closed_dates_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each date's final count and average, published once after a three-day grace period."""
    setup = _JobSetup(spark, data_dir, work_dir, "closed-dates")
    paced.ClosedDates(
        setup.source, setup.sink, setup.output / "set_aside", **setup.progress
    ).catch_up()
    return paced.CLOSED_DATES.decode(setup.sink.read())


def trip_landing_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the stream into a landing table of decoded trips and summarise the table by date."""
    setup = _JobSetup(spark, data_dir, work_dir, "trip-landing")
    trips_df = (
        TripLanding(setup.source, setup.output, **setup.progress).catch_up().read()
    )
    return trips_df.groupBy("date").agg(
        F.count("*").alias("trips"),
        F.count("duration").alias("with_duration"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


def result_topics_readback(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the sites' four JSON result topics into a serving table and return the current values."""
    setup = _JobSetup(spark, data_dir, work_dir, "result-reader", "result_messages")
    table = (
        consumers.ResultReader(setup.source, setup.output, **setup.progress)
        .catch_up()
        .table
    )
    return table.read().select(*table.keys, *RESULT_VALUES)


def popular_station_from_updates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the most popular station per site and date, using only the station count updates."""
    setup = _JobSetup(
        spark, data_dir, work_dir, "popular-from-counts", "station_count_messages"
    )
    return consumers.SITE_POPULAR_STATION.decode(
        setup.last_published(consumers.PopularFromCounts)
    )


def top_three_stations_from_updates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the top three stations per site and date, ranked by each station's latest published count."""
    setup = _JobSetup(
        spark, data_dir, work_dir, "top-three-from-counts", "station_count_messages"
    )
    return consumers.SITE_TOP_THREE.decode(
        setup.last_published(consumers.TopThreeFromCounts)
    )


def station_stock_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the latest published bike count for each station, to help identify empty stations."""
    setup = _JobSetup(spark, data_dir, work_dir, "station-stock", "bike_rides")
    return stock.STATION_STOCK.decode(setup.last_published(stock.StationStock))
