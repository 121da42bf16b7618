"""Spark session setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession


def build_session(
    app_name: str, master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with the Spark UI disabled. Without ``master``, spark-submit or Spark's defaults supply it."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    return builder.config(map=conf or {}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"
