"""Data quality checks for dropped, duplicate, late and misspelt input that the results do not reveal."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetally.functions import json_tokens as tokens
from ridetally.functions.clock import (
    MICROS_PER_SECOND,
    parse_epoch_seconds,
    floor_div,
    utc_date,
)
from ridetally.functions.durations import finite_or_null, parse_duration
from ridetally.functions.stations import date_from_key, normalise_name
from ridetally.operators.decoding import (
    TEXT_FIELDS,
    TRIP_FIELDS,
    inspect_messages,
    filter_valid_dates,
    with_trip_columns,
)
from ridetally.operators.evaluation import with_columns_evaluated_once
from ridetally.operators.messages import (
    AVG_DURATION,
    POPULAR_STATION,
    STATION_COUNT,
    TOP_THREE,
    TRIPS_COUNT,
)
from ridetally.operators.tallies import duration_sums, pooled_average


def compute_topic_stats(log: DataFrame) -> DataFrame:
    """Count ``accepted`` and ``dropped`` messages, ``updates`` and ``distinct_keys`` for each result topic.

    The log is scanned once and rolled up by station, date, ranking date and grand total. Each level
    counts the groups of the previous one. Rejected messages are grouped under a null date.
    """
    is_accepted = F.col("reason").isNull()
    by_station = (
        with_trip_columns(inspect_messages(log))
        .groupBy(
            *(
                F.when(is_accepted, F.col(name)).alias(name)
                for name in ("date", "from_station")
            )
        )
        .agg(
            F.count("*").alias("messages"),
            F.count_if(is_accepted).alias("trips"),
            F.count(F.when(is_accepted, F.col("duration"))).alias("durations"),
        )
        .drop("from_station")
    )

    def roll_up(df: DataFrame, *keys: Column, **counts: Column) -> DataFrame:
        sums = (
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in df.columns
            if name != "date"
        )
        return df.groupBy(*keys).agg(
            *sums, *(count.alias(name) for name, count in counts.items())
        )

    by_date = roll_up(by_station, F.col("date"), station_keys=F.count("date"))
    by_ranking_date = roll_up(
        by_date,
        date_from_key("date").alias("date"),
        dates=F.count("date"),
        timed_dates=F.count_if(F.col("durations") > 0),
    )
    grand_totals = roll_up(by_ranking_date, ranking_dates=F.count("date"))

    def build_stats_struct(
        topic: str, accepted_col: str, updates_per_message: int, key_count_col: str
    ) -> Column:
        return F.struct(
            F.lit(topic).alias("topic"),
            F.col(accepted_col).alias("accepted"),
            (F.col("messages") - F.col(accepted_col)).alias("dropped"),
            (F.col(accepted_col) * updates_per_message).alias("updates"),
            F.col(key_count_col).alias("distinct_keys"),
        )

    topic_stats = F.array(
        build_stats_struct(AVG_DURATION.name, "durations", 1, "timed_dates"),
        build_stats_struct(TRIPS_COUNT.name, "trips", 1, "dates"),
        build_stats_struct(STATION_COUNT.name, "trips", 1, "station_keys"),
        build_stats_struct(POPULAR_STATION.name, "trips", 1, "ranking_dates"),
        build_stats_struct(TOP_THREE.name, "trips", 2, "ranking_dates"),
    )
    return grand_totals.select(F.inline(topic_stats))


def profile_fields(log: DataFrame) -> DataFrame:
    """Count messages by top-level field and JSON type, with the first and last UTC date each was seen.

    Includes every strictly valid JSON object, whether or not it is a trip. A duplicate key within an
    object is counted once, using its last value.
    """
    objects = with_columns_evaluated_once(
        log, members=tokens.parse_members(F.col("msg_value"))
    )
    field_names = F.map_keys("members")
    has_duplicates = F.size(F.array_distinct(field_names)) < F.size(field_names)
    members = with_columns_evaluated_once(
        objects, backwards=F.when(has_duplicates, F.reverse(field_names))
    ).select(
        "msg_time", "backwards", F.posexplode("members").alias("place", "name", "token")
    )
    last_index = F.size("backwards") - F.array_position("backwards", F.col("name"))
    return (
        members.filter(F.col("backwards").isNull() | (F.col("place") == last_index))
        .groupBy("name", tokens.json_type(F.col("token")).alias("json_type"))
        .agg(
            F.count("*").alias("messages"),
            utc_date(F.min("msg_time")).cast("string").alias("first_seen"),
            utc_date(F.max("msg_time")).cast("string").alias("last_seen"),
        )
        .select(
            tokens.as_string(F.col("name")).alias("field"),
            "json_type",
            "messages",
            "first_seen",
            "last_seen",
        )
        .withColumn("known", F.col("field").isin(*TRIP_FIELDS))
    )


def find_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Find trip ids counted more than once. ``versions`` is 1 for resends and greater than 1 for corrections."""
    msg_micros = F.unix_micros("msg_time")
    versions = (
        trips.filter(F.col("trip_id").isNotNull())
        .groupBy("trip_id", "date", *TEXT_FIELDS)
        .agg(
            F.count("*").alias("messages"),
            F.min(msg_micros).alias("earliest"),
            F.max(msg_micros).alias("latest"),
        )
    )
    return (
        versions.groupBy("trip_id")
        .agg(
            F.sum("messages").alias("messages"),
            F.count("*").alias("versions"),
            F.count_distinct("date").alias("dates"),
            floor_div(F.max("latest") - F.min("earliest"), MICROS_PER_SECOND).alias(
                "span_seconds"
            ),
        )
        .filter("messages > 1")
    )


def restate_for_corrections(trips: DataFrame) -> DataFrame:
    """Compare each date's published count and average with those after keeping only the latest message per trip id.

    A correction may move a trip to another date. Trips without an id are not deduplicated. Messages are
    pre-aggregated by id and date, so the window that finds an id's latest message holds one row per date.
    """
    by_id = trips.groupBy("trip_id", "date").agg(
        F.count("*").alias("messages"),
        *duration_sums(),
        F.max("position").alias("last"),
        F.max_by("duration", "position").alias("last_duration"),
    )

    def sum_deduplicated(null_id_col: str, latest_value: Column) -> Column:
        return F.sum(
            F.when(F.col("trip_id").isNull(), F.col(null_id_col)).when(
                F.col("is_current"), latest_value
            )
        )

    last_duration = F.col("last_duration")
    return (
        by_id.withColumn(
            "is_current",
            F.col("last") == F.max("last").over(Window.partitionBy("trip_id")),
        )
        .groupBy("date")
        .agg(
            F.sum("messages").alias("tripsCount"),
            F.zeroifnull(sum_deduplicated("messages", F.lit(1))).alias(
                "corrected_count"
            ),
            pooled_average().alias("averageDuration"),
            F.try_divide(
                sum_deduplicated("duration_total", last_duration),
                sum_deduplicated("durations", last_duration.isNotNull().cast("int")),
            ).alias("corrected_average"),
        )
    )


def reconcile(export_trips: DataFrame, topic_trips: DataFrame) -> DataFrame:
    """Count, per date, the trips in each source and the distinct trip ids found in both or in only one."""
    combined = export_trips.select(
        "date", "trip_id", F.lit(True).alias("exported")
    ).union(topic_trips.select("date", "trip_id", F.lit(False)))
    by_id = combined.groupBy("date", "trip_id").agg(
        F.count_if("exported").alias("lines"),
        F.count_if(~F.col("exported")).alias("messages"),
    )
    has_id = F.col("trip_id").isNotNull()
    in_export = F.col("lines") > 0
    in_topic = F.col("messages") > 0
    return by_id.groupBy("date").agg(
        F.sum("lines").alias("export_lines"),
        F.sum("messages").alias("topic_trips"),
        F.count_if(has_id & in_export & in_topic).alias("ids_both"),
        F.count_if(has_id & ~in_topic).alias("ids_only_export"),
        F.count_if(has_id & ~in_export).alias("ids_only_topic"),
    )


def compute_arrival_delays(trips: DataFrame) -> DataFrame:
    """Count trips by the delay in days from trip date to message arrival, with the cumulative share.

    The unpartitioned window holds one row per delay, so its size depends on the date range, not the log size.
    """
    by_delay = (
        filter_valid_dates(trips)
        .groupBy(F.datediff(utc_date("msg_time"), "day").alias("delay_days"))
        .agg(F.count("*").alias("trips"), F.count_distinct("day").alias("dates"))
    )
    running_window = Window.orderBy("delay_days")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return by_delay.withColumn(
        "covered_share",
        F.sum("trips").over(running_window) / F.sum("trips").over(total_window),
    )


def restate_for_late_trips(trips: DataFrame) -> DataFrame:
    """Compare each date's count, average and most popular station at the end of its UTC day with the current values.

    Only dates with late-arriving trips are returned.
    """
    is_on_time = F.col("on_time")
    on_time_duration = F.when(is_on_time, F.col("duration"))
    on_time_position = F.when(is_on_time, F.col("position"))
    by_station = (
        filter_valid_dates(trips)
        .withColumn("on_time", utc_date("msg_time") <= F.col("day"))
        .groupBy("date", "from_station")
        .agg(
            F.count("*").alias("trips"),
            F.max("position").alias("reached"),
            *duration_sums(),
            F.count_if(is_on_time).alias("early_trips"),
            F.max(on_time_position).alias("early_reached"),
            F.sum(on_time_duration).alias("early_total"),
            F.count(on_time_duration).alias("early_durations"),
        )
    )

    def get_top_station(count_col: str, tiebreak_col: str) -> Column:
        return F.min_by(
            "from_station",
            F.when(F.col(count_col) > 0, F.struct(-F.col(count_col), tiebreak_col)),
        )

    return (
        by_station.groupBy("date")
        .agg(
            F.sum("early_trips").alias("on_time_trips"),
            (F.sum("trips") - F.sum("early_trips")).alias("late_trips"),
            F.try_divide(F.sum("early_total"), F.sum("early_durations")).alias(
                "on_time_average"
            ),
            pooled_average().alias("averageDuration"),
            get_top_station("early_trips", "early_reached").alias("on_time_station"),
            get_top_station("trips", "reached").alias("station"),
        )
        .filter("late_trips > 0")
    )


def check_durations(
    export_lines: DataFrame, tolerance_seconds: float = 1.0
) -> DataFrame:
    """Validate export durations against start and end times, returning failed lines with the first ``reason``."""
    parsed = with_columns_evaluated_once(
        export_lines,
        started=parse_epoch_seconds("start_time"),
        ended=parse_epoch_seconds("end_time"),
        duration=finite_or_null(parse_duration("tripduration")),
    )
    elapsed = F.col("ended") - F.col("started")
    reason = (
        F.when(F.col("started").isNull(), "bad_start")
        .when(F.col("ended").isNull(), "bad_end")
        .when(F.col("duration").isNull(), "bad_duration")
        .when(elapsed < 0, "ends_before_start")
        .when(F.abs(F.col("duration") - elapsed) > tolerance_seconds, "mismatch")
    )
    checked = parsed.select(
        "line_id", reason.alias("reason"), elapsed.alias("clock_seconds"), "duration"
    )
    return checked.filter(F.col("reason").isNotNull())


def find_name_variants(export_lines: DataFrame) -> DataFrame:
    """Map station names that differ only in case, whitespace or Unicode form to a canonical ``main_name``.

    The canonical name is the most frequent variant, with ties broken by code point order.
    """
    name_counts = (
        export_lines.select(
            F.explode(F.array("from_station_name", "to_station_name")).alias("name")
        )
        .filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count("*").alias("uses"))
    )
    names = with_columns_evaluated_once(
        name_counts, plain_name=normalise_name("name")
    ).filter(F.col("plain_name") != "")
    canonical_names = (
        names.groupBy("plain_name")
        .agg(
            F.min_by("name", F.struct(-F.col("uses"), "name")).alias("main_name"),
            F.count("*").alias("spellings"),
        )
        .filter("spellings > 1")
    )
    return names.join(canonical_names, "plain_name").select(
        "name", "plain_name", "uses", "main_name"
    )
