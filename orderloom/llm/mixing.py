"""Mix sources to target weights using Pareto order sampling (Rosén, 1997)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.corpus import (
    as_row_struct,
    broadcast_or_salted_join,
    stored,
    text_or_empty,
)
from orderloom.operators.ordering import add_row_numbers, add_running_totals
from orderloom.workspace import materialize


@dataclass(frozen=True)
class Mixture:
    """Target composition of a corpus, measured in words.

    ``weights`` maps source names (or None) to weights; unlisted sources have weight 0. A sequence
    is assigned round-robin to the sources in code-point order, nulls last. The total word budget
    is ``share`` times the corpus word count. Each source is capped at ``max_copies`` times its own
    size, and any excess is redistributed to the other sources by weight. Within a source, a
    document's probability of getting an extra copy is proportional to ``size ** size_power``, so
    a power of 0 gives uniform sampling.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_copies: int = 3
    size_power: float = 0.25
    seed: int = 42

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.share < 0 or self.max_copies < 1:
            raise ValueError(
                "A mixture needs weights, nothing negative, and at least one copy"
            )


@stored
def allocate_copies(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute the number of copies of each document in the mixture.

    Each document first gets ``floor(target / source_size)`` copies. The remaining word budget is
    filled by sampling: documents are ranked by the ratio of random odds to inclusion odds and
    selected in that order as long as this brings the source closer to its target. The result is
    deterministic and within half a document of the target.

    Returns one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``
    and ``copies``. Size is the word count of the full text, split on ASCII whitespace. Null and
    empty texts have size 0 and are never selected. Null sources and IDs are treated as regular
    values. Rows with the same ID, source and text share a rank and are selected together. Other
    columns are ignored.
    """
    sized_docs = materialize(_with_word_counts(docs, mixture, F.col("doc_id")))
    return _with_copies(
        sized_docs, materialize(_build_sampling_plan(sized_docs, mixture))
    ).select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, by its copy count from ``allocate_copies``.

    The joined plan has one row per source, so texts are not shuffled when there are few sources.
    """
    allocated = _with_copies(
        _with_word_counts(docs, mixture, as_row_struct(docs)),
        _build_materialized_plan(docs, mixture),
    )
    return allocated.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")


@stored
def _build_materialized_plan(docs: DataFrame, mixture: Mixture) -> DataFrame:
    return _build_sampling_plan(materialize(_with_word_counts(docs, mixture)), mixture)


def _with_word_counts(
    docs: DataFrame, mixture: Mixture, *passthrough_cols: Column
) -> DataFrame:
    source = F.col("source").cast("string")
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(mixture.seed), "doc_id", text_or_empty()), 12
    )
    return docs.select(
        *passthrough_cols,
        source,
        F.concat_ws("=", F.lit(""), source).alias("source_key"),
        F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+"))
        .cast("long")
        .alias("size"),
        ((hash_bits + 0.5) / 2.0**52).alias("draw"),
    ).withColumn("measure", F.pow("size", mixture.size_power))


def _build_sampling_plan(sized_docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's target size, whole copy count, inclusion rate and rank cutoff."""
    sources = sized_docs.groupBy("source", "source_key").agg(
        F.sum("size").alias("source_size"),
        # Sum as decimals so that the rate does not depend on row order.
        F.sum((F.col("size") * F.col("measure")).try_cast("decimal(28,6)")).alias(
            "mass"
        ),
    )
    indexed_sources = add_row_numbers(sources, ["source"], "place", start=0)
    targets = _with_targets(
        indexed_sources.withColumn("weight", _source_weight(mixture.weights)), mixture
    )
    whole_copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - whole_copies * F.col("source_size")
    plan = materialize(
        targets.select(
            "source_key",
            "source_size",
            "target",
            whole_copies.alias("whole_copies"),
            remainder.alias("rest"),
            F.try_divide(remainder, "mass").alias("rate"),
        )
    )
    ranked = (
        broadcast_or_salted_join(
            sized_docs.filter("size > 0"), plan, "source_key", spread_by="draw"
        )
        .filter("rest > 0")
        .groupBy("source_key", "rest", _pareto_rank().alias("pareto"))
        .agg(F.sum("size").alias("words"))
    )
    cutoffs = (
        add_running_totals(ranked, ["source_key"], "pareto", ["words"])
        .filter("words_so_far - words / 2 <= rest")
        .groupBy("source_key")
        .agg(F.max("pareto").alias("last_rank"))
    )
    return plan.join(cutoffs, "source_key", "left")


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return F.lit([float(weight) for weight in weights])[
            F.col("place") % len(weights)
        ]
    keys = F.lit(["" if name is None else f"={name}" for name in weights])
    weight_map = F.map_from_arrays(
        keys, F.lit([float(weight) for weight in weights.values()])
    )
    return F.coalesce(F.try_element_at(weight_map, F.col("source_key")), F.lit(0.0))


def _with_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate word targets by weight, redistributing excess until no more sources are capped."""
    max_words = (F.col("source_size") * mixture.max_copies).cast("double")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = max_words < F.col("weight") * words_per_weight
        word_budget, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size") * mixture.share,
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(max_words, F.col("weight") * words_per_weight)
            )
        words_per_weight = (word_budget - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _pareto_rank() -> Column:
    """Return the ratio of random odds to inclusion odds; negative if selection is guaranteed."""
    inclusion_prob = F.col("rate") * F.col("measure")
    return F.try_divide(
        F.col("draw") * (1 - inclusion_prob), (1 - F.col("draw")) * inclusion_prob
    )


def _with_copies(sized_docs: DataFrame, plan: DataFrame) -> DataFrame:
    is_sampled = F.coalesce(_pareto_rank() <= F.col("last_rank"), F.lit(False))
    copies = F.when(
        F.col("size") > 0, F.col("whole_copies") + is_sampled.cast("int")
    ).otherwise(0)
    joined = broadcast_or_salted_join(sized_docs, plan, "source_key", spread_by="draw")
    return joined.withColumn("copies", copies.cast("int"))
