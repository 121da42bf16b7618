"""Mix sources to target weights using hash-based sampling, without sorting or shuffling the documents.

Each document has a deterministic sampling hash, ``draw``. A source contributes as many full passes as fit in its
target, plus one more copy of the documents whose hash is below a threshold. Thresholds come from word count histograms
by source and hash prefix; only the bucket that crosses the budget is refined, until it contains a single hash.
A larger budget can only increase a source's passes or threshold, so each mix is a superset of all smaller ones.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetally.llm.hot_keys import KeySummary, store_summary
from ridetally.llm.stages import StagedWorkspace
from ridetally.operators.running import compute_range_slices, running_totals

_SAMPLING_HASH_BITS = 60
_BITS_PER_LEVEL = 12

WeightFunction = Callable[[DataFrame], DataFrame]


def fixed_weights(
    weights: dict[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name. The ``None`` key matches documents with a null source."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_exprs = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn(
            "weight", F.coalesce(*weight_exprs, F.lit(float(default)))
        )

    return assign_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sort_keys = {
            "unnamed": F.col("source").isNull().cast("int"),
            "name": F.coalesce("source", F.lit("")),
        }
        with_sort_keys = sources.withColumns({**sort_keys, "place": F.lit(1)})
        ranked = running_totals(
            with_sort_keys,
            [],
            ["place"],
            compute_range_slices(with_sort_keys, list(sort_keys)),
        )
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns,
            F.get(F.lit(list(map(float, weights))), weight_index).alias("weight"),
        )

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan with ``source_size``, ``target``, ``passes`` and ``threshold`` per ``source`` and ``budget``.

    ``table`` is materialised, so Spark knows its size and broadcasts it when small. Otherwise ``hot_sources`` are salted.
    """

    table: DataFrame
    hot_sources: tuple[int, ...]
    seed: int

    def decide(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Add or replace ``source_size``, ``target`` and ``copies``, the number of times each row appears in the mix.

        Rows with the same ``doc_id``, including null, share a sampling hash. Unplanned sources or budgets get 0 copies.
        """
        added_cols = ["source_size", "target", "copies"]
        input_cols = [
            F.col("row")[name].alias(name)
            for name in docs.columns
            if name.lower() not in added_cols
        ]
        return self._decisions(docs, budget).select(*input_cols, *added_cols)

    def take(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Return the sampled dataset, with each row unchanged and repeated once per planned copy."""
        repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        return self._decisions(docs, budget).select("row", repeats).select("row.*")

    def _decisions(self, docs: DataFrame, budget: float) -> DataFrame:
        keyed_docs = docs.select(
            _source_join_key(), _sampling_hash(self.seed), F.struct("*").alias("row")
        )
        plan = self.table.filter(F.col("budget") == budget).select(
            _source_join_key(), "*"
        )
        n_copies = F.col("passes") + (F.col("draw") < F.col("threshold")).cast("long")
        joined = KeySummary(plan, "key", self.hot_sources).join(
            keyed_docs, "left", salt_by=["draw"]
        )
        return joined.withColumn("copies", F.coalesce(n_copies, F.lit(0)))


def plan_mix(
    doc_sizes: DataFrame,
    weight_fn: WeightFunction,
    budgets: Sequence[float] = (1.0,),
    max_passes: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Build a sampling plan from each document's ``doc_id``, ``source`` and ``size`` in words or tokens.

    Each budget is a fraction of the total corpus size. ``weight_fn`` adds a ``weight`` column to a table of ``source``
    and ``source_size``. Budgets are allocated by weight, with each target capped at ``max_passes`` times the source's
    size; the excess is redistributed by weight. Documents are never split, so a source deviates from its target by at
    most half the total size of the documents with one sampling hash.

    Null sizes and null or negative weights are treated as 0. A null source forms its own group. Duplicate rows are all
    counted. Other columns are ignored, and empty input yields an empty plan.
    """
    if max_passes < 1 or not budgets or min(budgets) < 0:
        raise ValueError(
            f"max_passes must be positive and budgets non-negative, not {max_passes} and {budgets}"
        )
    size = F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size")
    with StagedWorkspace() as workspace:
        hashed_docs, total_size = workspace.store_and_measure(
            doc_sizes.select("source", _sampling_hash(seed), size), F.sum("size")
        )
        source_totals = hashed_docs.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("rows")
        )
        summary = store_summary(
            workspace, source_totals.select(_source_join_key(), "*"), "key"
        )
        sources = weight_fn(summary.table.select("source", "source_size"))
        sources = workspace.store(
            sources.select(
                "source",
                "source_size",
                F.greatest("weight", F.lit(0.0)).alias("weight"),
            )
        )

        max_target = F.col("source_size").cast("double") * max_passes
        scale_by_budget = {
            float(budget): _solve_size_per_weight(
                sources, max_target, budget * (total_size or 0)
            )
            for budget in budgets
        }
        allocations = [
            F.struct(
                F.lit(budget).alias("budget"),
                F.least(max_target, F.col("weight") * scale).alias("target"),
            )
            for budget, scale in scale_by_budget.items()
        ]
        targets = sources.select(
            _source_join_key(), "source", "source_size", F.inline(F.array(*allocations))
        ).selectExpr(
            "*",
            "coalesce(bigint(round(target)) DIV nullif(source_size, 0), 0) AS passes",
            "try_mod(bigint(round(target)), source_size) AS rest",
        )
        thresholds = _find_sampling_thresholds(
            workspace,
            hashed_docs.select(_source_join_key(), "draw", "size"),
            targets.filter("rest > 0"),
        )
        plan = targets.join(thresholds, ["key", "budget"], "left").fillna(
            0, ["threshold"]
        )
        plan = workspace.keep(
            plan.select(
                "source", "budget", "source_size", "target", "passes", "threshold"
            )
        )
    return MixPlan(plan, summary.hot_hashes, seed)


def _source_join_key() -> Column:
    """Return a null-safe join key for ``source``, so that a null source matches only itself."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key")


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")), 64 - _SAMPLING_HASH_BITS
    ).alias("draw")


def _solve_size_per_weight(
    sources: DataFrame, max_target: Column, budget: float
) -> float:
    """Solve for the size per unit of weight at which the capped targets sum to the budget, or all reach their cap."""
    scale = 0.0
    while True:
        is_capped = max_target <= F.col("weight") * scale
        agg_exprs = F.sum(F.when(is_capped, max_target)), F.sum(
            F.when(~is_capped, F.col("weight"))
        )
        capped_size, uncapped_weight = sources.agg(*agg_exprs).first()
        next_scale = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return scale
        scale = next_scale


def _find_sampling_thresholds(
    workspace: StagedWorkspace, hashed_docs: DataFrame, targets: DataFrame
) -> DataFrame:
    """Find the hash ``threshold`` per source and budget that brings the total sampled size closest to ``rest``."""
    boundary_buckets = targets.select("key", "budget", "rest", F.lit(0).alias("bucket"))
    preceding_size = F.sum("size").over(
        Window.partitionBy("key", "budget").orderBy("bucket")
    ) - F.col("size")
    for shift in range(_SAMPLING_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        hashed_docs = hashed_docs.withColumn("bucket", F.shiftright("draw", shift))
        histogram = hashed_docs.groupBy("key", "bucket").agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        child_buckets = histogram.withColumn(
            "parent", F.shiftright("bucket", _BITS_PER_LEVEL)
        ).join(
            boundary_buckets.select(
                "key", "budget", "rest", F.col("bucket").alias("parent")
            ),
            ["key", "parent"],
        )
        crossing_buckets = child_buckets.withColumn(
            "rest", F.col("rest") - preceding_size
        ).filter("0 <= rest AND rest < size")
        boundary_buckets, n_unresolved = workspace.store_and_measure(
            crossing_buckets, F.count_if(F.col("lowest") < F.col("highest"))
        )
        if not n_unresolved:
            break
        hashed_docs = workspace.store(
            hashed_docs.join(boundary_buckets, ["key", "bucket"], "left_semi")
        )
    return boundary_buckets.selectExpr(
        "key", "budget", "lowest + int(2 * rest >= size) AS threshold"
    )
