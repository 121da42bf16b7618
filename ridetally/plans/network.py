"""Graph analysis of the station network formed by the routes in the export."""

from pyspark.sql import DataFrame, SparkSession

from ridetally.network.communities import find_service_areas
from ridetally.network.components import find_connected_components
from ridetally.network.flow_rank import compute_flow_rank
from ridetally.network.routes import count_routes
from ridetally.sources.tables import read_table


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stations by where bikes end up in a random walk over the observed trips."""
    return compute_flow_rank(count_routes(read_table(spark, data_dir, "trips")))


def station_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into connected components, which exchange no bikes with each other."""
    return find_connected_components(count_routes(read_table(spark, data_dir, "trips")))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect station communities: service areas within which most trips start and end."""
    return find_service_areas(count_routes(read_table(spark, data_dir, "trips")))
