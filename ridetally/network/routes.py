"""Edge construction and graph operations shared by several jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetally.functions.stations import is_known_name
from ridetally.sources.scratch import materialize


def count_routes(trips: DataFrame) -> DataFrame:
    """Count ``trips`` by ``origin`` and ``destination``, keeping only records where both stations are known."""
    valid_trips = trips.filter(
        is_known_name("from_station_name") & is_known_name("to_station_name")
    )
    endpoints = (
        F.col("from_station_name").alias("origin"),
        F.col("to_station_name").alias("destination"),
    )
    return materialize(valid_trips.groupBy(*endpoints).agg(F.count("*").alias("trips")))


def add_reverse_routes(routes: DataFrame) -> DataFrame:
    """Return each route in both its original and reverse direction."""
    reversed_routes = routes.withColumns(
        {"origin": F.col("destination"), "destination": F.col("origin")}
    )
    return routes.unionByName(reversed_routes)


def relabel(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace each ``node`` in the given columns with its ``label``, leaving unmatched nodes unchanged."""
    for column in columns:
        lookup = labels.select(
            F.col("node").alias(column), F.col("label").alias("new_label")
        )
        df = (
            df.join(lookup, column, "left")
            .withColumn(column, F.coalesce("new_label", column))
            .drop("new_label")
        )
    return df


def init_station_labels(routes: DataFrame) -> DataFrame:
    """Return each distinct ``station`` in the routes, with its own name as the initial ``label``."""
    stations = routes.select(
        F.explode(F.array("origin", "destination")).alias("station")
    ).distinct()
    return stations.withColumn("label", F.col("station"))
