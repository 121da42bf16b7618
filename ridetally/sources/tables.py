"""The six input tables and their declared schemas. Each is stored in the data folder as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "trip_messages": "partition_id bigint, msg_offset bigint, msg_time timestamp, msg_key string, msg_value string",
    "trips": (
        "line_id bigint, trip_id bigint, start_time string, end_time string, tripduration string, "
        "from_station_name string, to_station_name string"
    ),
    "offset_commits": "group_name string, partition_id bigint, next_offset bigint, commit_time timestamp",
    "result_messages": (
        "site_id bigint, topic string, partition_id bigint, msg_offset bigint, msg_time timestamp, "
        "msg_key string, msg_value string"
    ),
    "station_count_messages": (
        "site_id bigint, partition_id bigint, msg_offset bigint, msg_time timestamp, msg_key string, msg_value binary"
    ),
    "bike_rides": (
        "record_id bigint, msg_time timestamp, bike_no bigint, start_time string, end_time string, "
        "from_station_name string, to_station_name string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which is either a Parquet file or a folder of Parquet files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
