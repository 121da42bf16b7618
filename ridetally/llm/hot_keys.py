"""Join rows to a per-key summary, salting hot keys to handle data skew."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetally.llm.stages import get_shuffle_partitions
from ridetally.sources.scratch import Workspace

_MIN_HOT_KEY_ROWS = 1_000
_MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class KeySummary:
    """A materialised table with one row per ``key``, and the hashes of keys with too many rows for a single task."""

    table: DataFrame
    key: str
    hot_hashes: tuple[int, ...]

    def join(
        self, df: DataFrame, how: str = "inner", salt_by: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``df.join(table, key, how)``, salting hot keys across all shuffle partitions.

        The salt is a hash of the ``salt_by`` columns (default: all), so partitioning is deterministic on task retries.
        """
        if not self.hot_hashes:
            return df.join(self.table, self.key, how)
        is_hot = F.expr(
            f"xxhash64({self.key}) IN ({', '.join(f'{value}L' for value in self.hot_hashes)})"
        )
        n_salts = F.when(is_hot, get_shuffle_partitions(df)).otherwise(1)
        salted = df.withColumn(
            "salt", F.pmod(F.hash(*(salt_by or df.columns)), n_salts)
        )
        replicated = self.table.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted.join(replicated, [self.key, "salt"], how).drop("salt")


def store_summary(workspace: Workspace, summary: DataFrame, key: str) -> KeySummary:
    """Materialise a summary and detect its hot keys. It must have one row per key, with the row count in ``rows``.

    A key is hot if its count exceeds both half the average partition size and 1/10,000 of all rows, so fewer than
    10,000 hashes are ever collected to the driver.
    """
    table, total_rows, max_key_rows = workspace.store_and_measure(
        summary, F.sum("rows"), F.max("rows")
    )
    threshold = max(
        _MIN_HOT_KEY_ROWS,
        (total_rows or 0) // min(2 * get_shuffle_partitions(table), _MAX_HOT_KEYS),
    )
    hot_hashes = (
        table.filter(F.col("rows") > threshold).select(F.xxhash64(key)).collect()
        if (max_key_rows or 0) > threshold
        else []
    )
    return KeySummary(table, key, tuple(value for (value,) in hot_hashes))
