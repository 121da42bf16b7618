"""Build a globally sorted index of the captures in WARC archives with an external merge sort.

1. Each task streams its archives and stores their captures as locally sorted runs of bounded size.
2. Splitters sampled from the runs define range partitions of about equal size. Splitters are full index lines, so
   even a hot URL with a third of all captures is spread over many ranges.
3. Each run is partitioned at the splitters, and a loser tree merges the slices of each range without re-sorting.

An index line is ``<url key> <timestamp> <tiebreaker> <JSON>``, so lexicographic order is the required sort order.
"""

import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridetally.llm.hot_keys import store_summary
from ridetally.llm.stages import StagedWorkspace, get_shuffle_partitions
from ridetally.llm.warc import CAPTURE_SCHEMA, escape_url, list_archives, scan_captures

_URL_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*)://(?:[^/?]*@)?(?P<host>[^/?]*?)(?::(?P<port>\d*))?(?P<rest>[/?].*)?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}
_SAMPLES_PER_RANGE = 8


def url_key(url: str) -> str:
    """Canonicalise a URL into a SURT-style sort key, such as ``org,example)/path?a=1&b=2``.

    Ignores case, scheme, user info, a leading ``www``, the default port, a trailing slash, the fragment and the order
    of query parameters. A string that is not a URL is lowercased and used as its own key.
    """
    normalised = escape_url(url).lower().partition("#")[0]
    if not (parts := _URL_PATTERN.fullmatch(normalised)):
        return normalised or "-"
    host = ",".join(
        reversed(re.sub(r"^www\d*\.", "", parts["host"]).rstrip(".").split("."))
    )
    port = (
        f":{parts['port']}"
        if parts["port"] and parts["port"] != _DEFAULT_PORTS.get(parts["scheme"])
        else ""
    )
    path, _, query = (parts["rest"] or "").partition("?")
    parameters = "&".join(sorted(filter(None, query.split("&"))))
    return (
        f"{host}{port}){path.rstrip('/') or '/'}{'?' if parameters else ''}{parameters}"
    )


def loser_tree_merge(runs: Sequence[Iterable[str]]) -> Iterator[str]:
    """Merge sorted runs with one comparison per level of a tournament tree. Ties go to the earlier run.

    Each internal node stores the loser of its comparison, so replacing the winner updates only one leaf-to-root path.
    """
    iterators = [iter(run) for run in runs]
    num_runs = len(runs)

    def read_next(run: int) -> tuple[bool, str, int]:
        line = next(iterators[run], None)
        return line is None, line or "", run

    if not num_runs:
        return
    losers = [None] * num_runs
    winners = [None] * num_runs + list(map(read_next, range(num_runs)))
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1]
    while not winner[0]:
        _, line, run = winner
        yield line
        winner = read_next(run)
        node = (num_runs + run) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def build_capture_histories(
    spark: SparkSession,
    path: str,
    run_captures: int = 100_000,
    range_captures: int = 250_000,
) -> DataFrame:
    """Return every response and revisit record in a folder's archives, numbered within its URL's history.

    The columns are ``position`` (0-based, ordered by ``url_key``, ``timestamp`` and page id), ``url_key``,
    ``timestamp``, ``capture_no`` (1-based within the key), the key's ``n_captures``, and the fields of
    :data:`ridetally.llm.warc.CAPTURE_SCHEMA`. A task holds one run of ``run_captures`` or one range of about
    ``range_captures`` in memory at a time. The splitters, one line per range, are broadcast. A folder without archives
    gives an empty DataFrame.
    """
    with StagedWorkspace() as workspace:
        runs = list_archives(spark, path).mapInArrow(
            partial(_build_sorted_runs, run_captures), "lines array<string>"
        )
        runs, total_captures = workspace.store_and_measure(runs, F.sum(F.size("lines")))
        splitters = spark.sparkContext.broadcast(
            _sample_range_boundaries(runs, total_captures or 0, range_captures)
        )
        run_slices = runs.mapInArrow(
            partial(_partition_runs, splitters), "range long, lines array<string>"
        )
        merged = workspace.store(
            run_slices.groupBy("range").applyInArrow(
                _merge_range, "range long, place long, line string"
            )
        )

        start_offset = F.sum("count").over(Window.orderBy("range")) - F.col(
            "count"
        )  # Global window over one row per range.
        range_offsets = workspace.store(
            merged.groupBy("range").count().select("range", start_offset.alias("base"))
        )
        parts = F.split("line", " ", 4)
        captures = merged.join(range_offsets, "range").select(
            (F.col("base") + F.col("place")).alias("position"),
            parts[0].alias("url_key"),
            parts[1].alias("timestamp"),
            parts[3].alias("capture"),
        )
        key_stats = captures.groupBy("url_key").agg(
            F.min("position").alias("first"), F.count("*").alias("rows")
        )
        histories = (
            store_summary(workspace, key_stats.filter("rows > 1"), "url_key")
            .join(captures, "left")
            .select(
                "position",
                "url_key",
                "timestamp",
                (F.col("position") - F.coalesce("first", "position") + 1).alias(
                    "capture_no"
                ),
                F.coalesce("rows", F.lit(1)).alias("n_captures"),
                F.inline(F.array(F.from_json("capture", CAPTURE_SCHEMA))),
            )
        )
        return workspace.keep(histories)


def _format_index_line(capture: dict) -> str:
    timestamp = re.sub(r"\D", "", capture["date"])[:14].ljust(14, "0")
    tiebreaker = f"{(capture['page_id'] or 0) + 2**63:016x}"
    return f"{url_key(capture['url'])} {timestamp} {tiebreaker} {json.dumps(capture, separators=(',', ':'))}"


def _build_sorted_runs(
    run_captures: int, listed: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lines = (_format_index_line(capture) for capture, _ in scan_captures(listed))
    while run := sorted(islice(lines, run_captures)):
        yield pa.record_batch({"lines": [run]})


def _sample_range_boundaries(
    runs: DataFrame, total_captures: int, range_captures: int
) -> list[str]:
    """Sample index lines to use as range boundaries. They affect partition balance, never the result."""
    num_ranges = max(get_shuffle_partitions(runs), total_captures // range_captures)
    sample = runs.select(F.explode("lines")).sample(
        min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(total_captures, 1)), seed=0
    )
    return sorted(line for (line,) in sample.collect())[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]


def _partition_runs(
    splitters: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    boundaries = splitters.value
    for run in (
        lines.values.to_pylist() for batch in batches for lines in batch["lines"]
    ):
        slices, start = {}, 0
        while start < len(run):
            range_id = bisect_right(boundaries, run[start])
            stop = (
                bisect_left(run, boundaries[range_id], start)
                if range_id < len(boundaries)
                else len(run)
            )
            slices[range_id], start = run[start:stop], stop
        yield pa.record_batch({"range": list(slices), "lines": list(slices.values())})


def _merge_range(pieces: pa.Table) -> pa.Table:
    lines = pa.array(loser_tree_merge(pieces["lines"].to_pylist()), pa.string())
    range_id = pieces["range"][0].as_py()
    return pa.table(
        {
            "range": np.full(len(lines), range_id),
            "place": np.arange(len(lines)),
            "line": lines,
        }
    )
