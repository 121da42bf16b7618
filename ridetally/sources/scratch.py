"""Scratch storage for intermediate results that tolerates executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ridetally.session import is_local
from ridetally.sources.folders import Folder, OwnFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@cache
def _get_process_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="ridetally-")


def _get_shared_folder(spark: SparkSession) -> Folder:
    """Return the configured checkpoint folder, falling back to a temporary folder only in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Folder(spark, checkpoint_dir or _get_process_temp_folder())


def get_work_folder(spark: SparkSession, path: str | None = None) -> Folder:
    """Return the folder at ``path`` if given, or create one in shared storage that is deleted on application exit."""
    return Folder(spark, path) if path else _get_shared_folder(spark).until_exit("work")


def _write_and_read(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.mode("append").parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary table in the shared folder and read it back.

    This truncates the lineage and gives the optimiser accurate size statistics, so that a later join
    broadcasts the table only if it is under Spark's broadcast threshold.
    """
    return _write_and_read(
        rows, _get_shared_folder(rows.sparkSession).until_exit("table")
    )


def materialize_and_measure(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate metric observed during the write."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, metric.alias("value"))),
        observation.get["value"],
    )


class Workspace:
    """Intermediate tables of a multi-step job, deleted on release or when the ``with`` block exits."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, OwnFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, for an intermediate table that the job's final result does not read."""
        folder = _get_shared_folder(rows.sparkSession).until_exit("step")
        table = _write_and_read(rows, folder)
        self._folders[table] = folder
        return table

    def store_and_measure(self, rows: DataFrame, *metrics: Column) -> tuple:
        """Store ``rows`` and return the table, followed by each aggregate metric observed during the write."""
        observation = Observation()
        names = [f"value_{index}" for index in range(len(metrics))]
        table = self.store(
            rows.observe(
                observation,
                *(metric.alias(name) for metric, name in zip(metrics, names)),
            )
        )
        return table, *(observation.get[name] for name in names)

    def release(self, *tables: DataFrame) -> None:
        """Delete the given workspace tables. Later steps must not read them."""
        for table in tables:
            self._folders.pop(table).remove()


@contextmanager
def spooled(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but read the table with ``spark`` and delete it when the ``with`` block exits."""
    with _get_shared_folder(spark).temporary("spool") as folder:
        yield _write_and_read(rows, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
