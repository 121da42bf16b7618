"""Run a corpus job in stages so that peak disk usage is that of the largest stage rather than the sum of all stages."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from ridetally.sources.scratch import Workspace, materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Value = TypeVar("Value")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each write in the block finishes, without waiting for garbage collection."""
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true"
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast an object from this package with its code, and return a function that loads the worker's copy in a task.

    Workers cache a broadcast while their tasks use it, so the object is deserialized once and reused across tasks.
    """
    broadcast_var = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def load() -> Value:
        if "copy" not in broadcast_var.value:
            broadcast_var.value["copy"] = cloudpickle.loads(
                broadcast_var.value["packed"]
            )
        return broadcast_var.value["copy"]

    return load


class StagedWorkspace(Workspace):
    """A workspace that deletes a stage's shuffle files as soon as its output is written to shared storage."""

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate table, retained until it is released or the context exits."""
        with releasing_shuffles(df.sparkSession):
            return super().store(df)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a table that the job's result depends on, retained until the Spark application ends."""
        with releasing_shuffles(df.sparkSession):
            return materialize(df)
