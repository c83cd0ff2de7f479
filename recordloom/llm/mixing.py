"""Temperature-based source mixing, implemented as block shuffling under per-source token budgets.

A source's weight is its share of all tokens raised to an exponent: 1 keeps the natural shares and 0 weights all
sources equally. The weight determines the source's token budget. Its documents are hashed into blocks, the blocks are
reshuffled every epoch, and a document is selected if it brings the source closer to its budget. Documents that are
too long to do so are skipped. Planning shuffles only ids and sizes, and there is no limit on the size of a source.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from recordloom.llm.words import WORD_PATTERN
from recordloom.plans.joins import attach, is_broadcastable, lookup
from recordloom.plans.lineage import materialize
from recordloom.plans.scans import with_preceding_sum
from recordloom.session import shuffle_partition_count

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixTarget:
    """Target distribution and size of a data mixture.

    Source shares are flattened just enough for the weights to reach ``entropy``, a fraction of the uniform entropy,
    and to close ``gap_closed`` of the gap between the corpus entropy and the uniform entropy. Flattening is capped so
    that no source is repeated more than ``max_epochs`` times. ``total_tokens`` is the size of the mixture and defaults
    to the corpus size. A source within ``tolerance`` of its budget stops at the first document that is too long.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    total_tokens: int | None = None
    block_tokens: int = 65_536
    seed: int = 0
    gap_closed: float = 0.0
    tolerance: float = 0.01

    def __post_init__(self) -> None:
        are_fractions = all(
            0 <= value <= 1 for value in (self.entropy, self.gap_closed, self.tolerance)
        )
        if not are_fractions or self.max_epochs <= 0 or self.block_tokens < 1:
            raise ValueError(
                f"{self} needs fractions from 0 to 1, and positive max_epochs and block_tokens"
            )


def approx_token_count() -> Column:
    """Estimate the token count without a tokenizer: the words in ``text`` plus one end-of-document token."""
    return regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)) + 1


def build_mixing_schedule(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """Return one row per document sample: ``doc_id``, ``source``, ``epoch``, ``n_tokens`` and ``position``.

    ``position`` increases to 1 over each source's samples, so reading in that order maintains the mixture throughout.
    Each row also has its source's target ``weight``, actual ``share``, and ``shortfall`` in tokens, which is negative
    if the source exceeded its budget.

    ``tokens`` is the document size and defaults to ``approx_token_count``; null sizes and sizes below 1 count as 1.
    Documents are never truncated, however long. Null sources are treated as one source. Rows with the same source, id
    and text all count, and are selected or skipped together. Other columns are ignored, and an empty input gives an
    empty schedule.
    """
    samples = _plan_document_samples(docs, target, tokens).withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )
    return samples.select(
        "doc_id",
        "origin.source",
        "epoch",
        "n_tokens",
        "position",
        "weight",
        "share",
        "shortfall",
    )


def mix_documents(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """Return the rows of ``docs`` with all columns, repeated and ordered according to ``build_mixing_schedule``.

    Rows are shuffled once, directly to their output partition, and joined to their positions there. This needs one
    broadcast entry per source and partition. If that is too large, rows are joined to their positions first.
    """
    join_keys = ["origin", "draw"]
    num_partitions = shuffle_partition_count(docs.sparkSession)
    rows = docs.select(
        _null_safe_source_key(), _shuffle_hash(target), struct("*").alias("row")
    )
    # Tokens are uniformly distributed over positions, so equal-width range partitions are balanced without sampling.
    partition_id = (
        least(floor(col("position") * num_partitions), lit(num_partitions - 1))
        .cast("int")
        .alias("part")
    )
    samples = materialize(
        _plan_document_samples(docs, target, tokens).select(
            *join_keys, "epoch", "blocks", "position", partition_id
        )
    )
    routes = materialize(_compute_partition_boundaries(samples, target))
    if is_broadcastable(routes):
        partitioned = _assign_partitions(
            rows, routes, target, num_partitions
        ).repartitionById(num_partitions, "part")
        # Both sides are co-partitioned, so the join needs no shuffle and preserves the partition order.
        positioned = partitioned.join(
            samples.repartitionById(num_partitions, "part").hint("merge"),
            ["part", *join_keys, "epoch"],
        )
    else:
        positioned = attach(
            rows, samples.drop("epoch", "blocks"), join_keys, "inner"
        ).repartitionById(num_partitions, "part")
    return positioned.sortWithinPartitions("position", "origin").select("row.*")


def choose_exponent(
    sizes: np.ndarray, counts: np.ndarray, total_tokens: int, target: MixTarget
) -> float:
    """Find the mixing exponent by bisection, given that ``counts[i]`` sources have ``sizes[i]`` tokens each."""

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (counts @ sizes**exponent)

    def entropy(exponent: float) -> float:
        return -counts @ (weights(exponent) * np.log(weights(exponent)))

    def meets_entropy_target(exponent: float) -> bool:
        corpus_entropy = entropy(1.0)
        max_entropy = np.log(counts.sum())
        return entropy(exponent) >= max(
            target.entropy * max_entropy,
            corpus_entropy + target.gap_closed * (max_entropy - corpus_entropy),
        )

    def exceeds_max_epochs(exponent: float) -> bool:
        return (weights(exponent) * total_tokens / sizes).max() > target.max_epochs * (
            1 + 1e-12
        )

    if exceeds_max_epochs(1.0):
        raise ValueError(
            f"{total_tokens} tokens take more than {target.max_epochs} epochs of the whole corpus"
        )
    return max(
        _bisect_boundary(meets_entropy_target)[0],
        _bisect_boundary(exceeds_max_epochs)[1],
    )


def _bisect_boundary(predicate: Callable[[float], bool]) -> tuple[float, float]:
    """Return the closest exponents on either side of the point where ``predicate`` becomes false."""
    low, high = (1.0 if predicate(1.0) else 0.0), 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (middle, high) if predicate(middle) else (low, middle)
    return low, high


def _plan_document_samples(
    docs: DataFrame, target: MixTarget, tokens: Column | None
) -> DataFrame:
    """Return every document sample with its position and its source's weight, actual share and shortfall."""
    n_tokens = greatest(
        (approx_token_count() if tokens is None else tokens).cast("bigint"), lit(1)
    )
    duplicate_groups = docs.select(
        "doc_id",
        _null_safe_source_key(),
        _shuffle_hash(target),
        n_tokens.alias("n_tokens"),
    ).groupBy("origin", "draw")
    doc_sizes = duplicate_groups.agg(F.min("doc_id"), F.max("n_tokens"), count("*"))
    doc_sizes = doc_sizes.toDF(
        "origin", "draw", "doc_id", "n_tokens", "copies"
    ).withColumn("size", expr("n_tokens * copies"))
    doc_sizes = materialize(doc_sizes)
    candidates = attach(
        doc_sizes, _compute_source_budgets(doc_sizes, target), "origin", "inner"
    )
    candidates = candidates.withColumn(
        "epoch", explode(sequence(lit(0), col("epochs") - 1))
    )
    samples = _select_within_budgets(
        candidates.select("*", _block_rank(target)).drop("tokens", "epochs"), target
    )

    totals = materialize(samples.groupBy("origin").agg(F.max("end").alias("taken")))
    shares = totals.withColumn(
        "share", col("taken") / totals.agg(F.sum("taken")).scalar()
    )
    derived_columns = {
        "position": col("end") / col("taken"),
        "shortfall": col("budget") - col("taken"),
    }
    return attach(samples, shares, "origin", "inner").withColumns(derived_columns)


def _select_within_budgets(candidates: DataFrame, target: MixTarget) -> DataFrame:
    """Return the selected candidates, each with its source's cumulative token count as ``end``.

    Each pass selects a source's candidates up to the first one that is too long. The next pass considers only sources
    that are still outside the budget tolerance, and only their remaining candidates that are short enough.
    """
    pending = materialize(candidates.withColumn("room", col("budget")))
    selected = []
    is_closer_to_budget = expr("2 * before + size < 2 * room")
    while (row_count := pending.count()) or not selected:
        sort_keys = ["epoch", "block_rank", "draw"]
        cumulative = materialize(
            with_preceding_sum(
                pending, ["origin"], sort_keys, "size", "before", row_count
            )
        )
        selected.append(
            cumulative.filter(is_closer_to_budget).withColumn(
                "end", expr("budget - room + before + size")
            )
        )

        unselected = cumulative.filter(~is_closer_to_budget)
        remaining_budgets = unselected.groupBy("origin", "budget").agg(
            F.max(expr("room - before")).alias("room")
        )
        remaining_budgets = remaining_budgets.filter(
            col("room") > target.tolerance * col("budget")
        ).drop("budget")
        pending = materialize(
            lookup(
                unselected.drop("room", "before"), remaining_budgets, "origin", "inner"
            ).filter("size < 2 * room")
        )
    return reduce(DataFrame.unionByName, selected)


def _compute_source_budgets(doc_sizes: DataFrame, target: MixTarget) -> DataFrame:
    """Compute each source's weight and token budget.

    Only the distinct source sizes are collected to the driver. There are fewer than sqrt(2 * corpus tokens) of them.
    """
    sources = doc_sizes.groupBy("origin").agg(F.sum("size").alias("tokens"))
    histogram = sources.groupBy("tokens").count().toArrow().sort_by("tokens")
    sizes = histogram["tokens"].to_numpy()
    counts = histogram["count"].to_numpy()
    total_tokens = (
        int(sizes @ counts) if target.total_tokens is None else target.total_tokens
    )
    exponent = (
        choose_exponent(sizes, counts, total_tokens, target) if len(sizes) else 1.0
    )

    weight = F.pow("tokens", exponent) / float(counts @ sizes**exponent)
    budget = F.round(weight * total_tokens).cast("bigint")
    epochs = greatest(ceil(budget / col("tokens")), lit(1)).cast("int")
    blocks = ceil(col("tokens") / target.block_tokens)
    return sources.withColumns(
        {"weight": weight, "budget": budget, "epochs": epochs, "blocks": blocks}
    )


def _compute_partition_boundaries(samples: DataFrame, target: MixTarget) -> DataFrame:
    """Return, per source and epoch, the first sort key of each partition and the last sort key sampled."""
    sort_key = _place(target)
    group_keys = ["origin", "epoch", "blocks"]
    key_ranges = samples.groupBy(*group_keys, "part").agg(
        F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )
    starts = sort_array(collect_list(struct("first", "part")))
    return key_ranges.groupBy(*group_keys).agg(
        starts.alias("starts"), F.max("last").alias("last")
    )


def _assign_partitions(
    rows: DataFrame, routes: DataFrame, target: MixTarget, num_partitions: int
) -> DataFrame:
    """Emit a row once for every ``epoch`` that reaches its sort key, with the partition of that key as ``part``.

    Positions increase with the sort key, so the partition is found by binary search. The result may include rows that
    were skipped during sampling.
    """
    candidates = rows.join(broadcast(routes), "origin").withColumn(
        "place", _place(target)
    )
    step_sizes = [2**power for power in reversed(range(num_partitions.bit_length()))]

    def search_step(index: Column, step: Column) -> Column:
        return when(
            get("starts", index + step)["first"] <= col("place"), index + step
        ).otherwise(index)

    boundary = get("starts", aggregate(lit(step_sizes), lit(0), search_step))
    return candidates.filter(col("place") <= col("last")).select(
        *rows.columns, "epoch", boundary["part"].alias("part")
    )


def _place(target: MixTarget) -> Column:
    """Return the sort key that orders a source's documents within an epoch."""
    return struct(_block_rank(target), "draw")


def _block_rank(target: MixTarget) -> Column:
    return xxhash64(lit(target.seed), "origin", "epoch", pmod("draw", "blocks")).alias(
        "block_rank"
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct so that null sources match in joins."""
    return struct("source").alias("origin")


def _shuffle_hash(target: MixTarget) -> Column:
    return xxhash64(lit(target.seed), "doc_id", "text").alias("draw")
