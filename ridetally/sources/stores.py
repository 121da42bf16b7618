"""Result stores backed by immutable Parquet folders.

Every write is one atomic, numbered commit. Using the micro-batch id as the commit number makes
the write idempotent, so it is safe to retry after a crash. Each store supports one writer at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridetally.operators.compaction import get_latest_per_key
from ridetally.sources.folders import Folder, OwnFolder

_BATCH = "batch"
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_COMPACTED = "folded"
_PART = "part"
_UNPARTITIONED = ""


def _create_empty_df(folder: Folder, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so that it can eliminate joins with it."""
    return folder.spark.createDataFrame([], schema).filter(F.lit(False))


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with one ``batch=<number>`` subfolder per write."""

    folder: Folder
    schema: str
    partition_by: Sequence[str] = ()

    def is_empty(self) -> bool:
        """Return whether the log has no committed batches."""
        return not self._batches()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it has already been committed."""
        name = f"{_BATCH}={batch_id}"
        if not (self.folder / name).exists():
            self.folder.commit(name, df, self.partition_by)

    def read(self, after: int | None = None) -> DataFrame:
        """Return all committed rows, or only those ``after`` a given batch, with their ``batch`` number.

        Batch paths are listed explicitly because Spark treats two reads of the same folder as the same data, even if a
        batch was added between them.
        """
        batch_paths = [
            path
            for path in self._batches()
            if after is None or int(path.rpartition("=")[2]) > after
        ]
        if not batch_paths:
            return _create_empty_df(self.folder, self.schema).withColumn(
                _BATCH, F.lit(0).cast("bigint")
            )
        reader = self.folder.spark.read.schema(f"{self.schema}, {_BATCH} bigint")
        return reader.option("basePath", self.folder.path).parquet(*batch_paths)

    def _batches(self) -> list[str]:
        return [
            (self.folder / name).path
            for name in self.folder.names()
            if name.startswith(f"{_BATCH}=")
        ]


class _Commit(NamedTuple):
    version: int
    kind: str

    @property
    def name(self) -> str:
        return f"{self.kind}={self.version}"


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table that supports overwrites and, if it has ``keys``, upserts. Keys must not be null.

    A keyed table is hash-partitioned into up to ``parts`` partitions on ``cluster_by``, a SQL expression over the keys,
    so the cost of an upsert scales with the affected data. A ``snapshot=<version>`` folder holds the full table and
    ``changes=<version>`` holds only upserted rows. Once a partition has more than ``max_change_sets`` change sets,
    that partition alone is compacted into ``folded=<version>``.

    Old versions are retained for their readers. A table that is read only by its writer can set ``self_cleaning`` to
    delete the versions written by this instance once they are superseded.
    """

    folder: Folder
    schema: StructType | str
    keys: Sequence[str] = ()
    max_change_sets: int = 16
    self_cleaning: bool = False
    cluster_by: str | None = None
    parts: int = 1024
    _written: set[_Commit] = field(
        default_factory=set, init=False, repr=False, compare=False
    )
    _listed: dict[_Commit, list[str]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def versions(self) -> list[int]:
        """Return the committed version numbers, oldest first."""
        return sorted({commit.version for commit in self._commits()})

    def is_empty(self) -> bool:
        """Return whether the table has no commits."""
        return not self._commits()

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the table's state just before version ``before``.

        If ``near`` is given, prune the scan to the partitions that its keys hash to.
        """
        active = self._live(
            [
                commit
                for commit in self._commits()
                if before is None or commit.version < before
            ]
        )
        if near is not None and len(active) > 1 and _UNPARTITIONED not in active:
            matching_parts = {
                f"{_PART}={part_id}"
                for (part_id,) in near.select(self._part()).distinct().collect()
            }
            active = {
                part: commits
                for part, commits in active.items()
                if part in matching_parts
            }
        return self._merged(active)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``. Readers see the previous version until the write commits."""
        self._write(df, _SNAPSHOT, version)

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and return the upserted rows as stored."""
        commit = self._write(df, _SNAPSHOT if self.is_empty() else _CHANGES, version)
        commits = self._commits()
        active = self._live(commits)
        to_compact = {
            part: history
            for part, history in active.items()
            if sum(c.kind == _CHANGES for c in history) > self.max_change_sets
        }
        if to_compact and commits[-1].kind == _CHANGES:
            to_compact = active if _UNPARTITIONED in active else to_compact
            self._commit(
                _Commit(
                    commits[-1].version,
                    _SNAPSHOT if to_compact == active else _COMPACTED,
                ),
                self._merged(to_compact),
            )
        return self._scan([self._path(commit, part) for part in self._parts_of(commit)])

    def superseded(self) -> list[str]:
        """Return paths that neither readers nor a retry of the last write need; a retention job may delete them."""
        return [self._path(commit, part) for commit, part in self._dead()]

    def _dead(self) -> list[tuple[_Commit, str]]:
        commits = self._commits()
        prior_commits = [
            commit for commit in commits if commit.version < commits[-1].version
        ]
        active, obsolete = self._live(prior_commits), []
        # Keep the latest snapshot's folder even when it is empty, because it supersedes all earlier commits.
        latest_snapshot = [
            commit for commit in prior_commits if commit.kind == _SNAPSHOT
        ][-1:]
        for commit in prior_commits:
            obsolete_parts = [
                part
                for part in self._parts_of(commit)
                if commit not in active.get(part, ())
            ]
            is_fully_obsolete = (
                obsolete_parts == self._parts_of(commit)
                and commit not in latest_snapshot
            )
            obsolete += [
                (commit, part)
                for part in ([_UNPARTITIONED] if is_fully_obsolete else obsolete_parts)
            ]
        return obsolete

    def _part(self) -> Column:
        return (
            F.pmod(F.xxhash64(F.expr(self.cluster_by)), F.lit(self.parts))
            if self.cluster_by
            else F.lit(0)
        )

    def _commits(self) -> list[_Commit]:
        names = (name.partition("=") for name in self.folder.names())
        return sorted(
            _Commit(int(version), kind)
            for kind, _, version in names
            if kind in (_SNAPSHOT, _CHANGES, _COMPACTED)
        )

    def _parts_of(self, commit: _Commit) -> list[str]:
        """List a commit's partitions. Rows written without keys are in its root and may belong to any partition."""
        if commit not in self._listed:
            names = [
                name
                for name in (self.folder / commit.name).names()
                if not name.startswith(("_", "."))
            ]
            self._listed[commit] = sorted(
                {
                    name if name.startswith(f"{_PART}=") else _UNPARTITIONED
                    for name in names
                }
            )
        return self._listed[commit]

    def _path(self, commit: _Commit, part: str) -> str:
        return f"{(self.folder / commit.name).path}/{part}".rstrip("/")

    def _live(self, commits: list[_Commit]) -> dict[str, list[_Commit]]:
        """Map each partition to its active commits: the latest snapshot or compaction and any later change sets."""
        active: dict[str, list[_Commit]] = {}
        for commit in commits[
            max((i for i, c in enumerate(commits) if c.kind == _SNAPSHOT), default=0) :
        ]:
            for part in self._parts_of(commit):
                active[part] = (
                    [*active.get(part, []), commit]
                    if commit.kind == _CHANGES
                    else [commit]
                )
        return active

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.folder.spark.read.schema(self.schema)
        return (
            reader.parquet(*paths)
            if paths
            else _create_empty_df(self.folder, self.schema)
        )

    def _merged(self, active: dict[str, list[_Commit]]) -> DataFrame:
        entries = [
            (commit.kind, self._path(commit, part))
            for part, commits in active.items()
            for commit in commits
        ]
        base_df = self._scan([path for kind, path in entries if kind != _CHANGES])
        if not (change_paths := [path for kind, path in entries if kind == _CHANGES]):
            return base_df
        version = F.regexp_extract(
            "_metadata.file_path", rf".*/{_CHANGES}=(-?\d+)/", 1
        ).cast("bigint")
        updates_df = get_latest_per_key(
            self._scan(change_paths).withColumn(_CHANGES, version),
            self.keys,
            [_CHANGES],
        ).drop(_CHANGES)
        return (
            base_df.join(updates_df, list(self.keys), "left_anti")
            .select(base_df.columns)
            .unionByName(updates_df)
        )

    def _write(self, df: DataFrame, kind: str, version: int | None) -> _Commit:
        """Commit ``df`` as ``version`` (by default the next one), unless that version already exists."""
        commits = self._commits()
        next_version = commits[-1].version + 1 if commits else 0
        if version is None or version >= next_version:
            commit = _Commit(next_version if version is None else version, kind)
            self._commit(commit, df)
            return commit
        for commit in commits:
            if commit.version == version:
                return commit
        raise ValueError(
            f"{self.folder.path} is at version {next_version - 1}; it is too late for version {version}"
        )

    def _commit(self, commit: _Commit, df: DataFrame) -> None:
        if self.keys:
            df = df.withColumn(_PART, self._part())
        if self.cluster_by:
            df = df.hint("rebalance", _PART)
        self.folder.commit(commit.name, df, [_PART] if self.keys else [])
        if self.self_cleaning:
            self._written.add(commit)
            for old_commit, part in self._dead():
                if old_commit in self._written:
                    OwnFolder(self.folder.spark, self._path(old_commit, part)).remove()
                    self._listed.pop(old_commit, None)


def save_table(df: DataFrame, folder: Folder) -> DataFrame:
    """Overwrite the table in ``folder`` with ``df`` and read it back."""
    table = VersionedTable(folder, df.schema)
    table.replace(df)
    return table.read()
