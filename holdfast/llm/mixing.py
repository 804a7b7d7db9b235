"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target assigns each of its documents a fractional number of copies. Each pivot step
randomly shifts the fractional parts between two documents so that one count becomes an integer.
This preserves the expected copies of both and their combined word count, so a source ends within
half a document of its target, whereas the error of independent sampling grows with the square root
of the source size. Each node of a reduction tree rounds all but at most one of its documents and
passes the remaining one to its parent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.frames import store, uniform, unique_column_name
from holdfast.operators.ordering import rank_rows
from holdfast.runtime import materialize, create_small_df

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
FAN_IN = 2048
NODE_SCHEMA = (
    "doc_id long, source string, size long, node long, copies long, fraction double, "
    "settled boolean"
)

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute the integer number of copies of each document to include in the mixture.

    A budget of ``share`` times the total word count is allocated to sources by weight. Each source
    is capped at ``max_repeats`` times its own word count, and the excess is redistributed among the
    others. ``weights`` is either a mapping from source to weight, defaulting to 0, or a sequence
    that is cycled over the sources in code point order.

    The result contains the integer id, the source, ``size``, ``source_size``, ``target`` and
    ``copies``. It is deterministic for a given seed, regardless of row order or partitioning. Null
    is treated as a separate source and sorts last. A null or blank text has size 0 and is never
    sampled. Rows with the same id (including null) and source count as one document with their
    sizes summed. Other columns are ignored, and empty input gives an empty plan.
    """
    if share < 0 or max_repeats < 0 or fan_in < 2:
        raise ValueError(
            "share and max_repeats cannot be negative, and fan_in must be at least 2"
        )
    doc_sizes = store(
        docs.select(
            docs[id_column].cast("long").alias("doc_id"),
            docs[source_column].cast("string").alias("source"),
            word_count(docs[text_column]).alias("size"),
        )
        .groupBy("doc_id", "source")
        .agg(F.sum("size").alias("size"))
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.count("*") / fan_in).alias("leaves"),
    )
    targets = _allocate_word_targets(
        materialize(_assign_source_weights(sources, weights)), share, max_repeats
    )

    def with_targets(df: DataFrame) -> DataFrame:
        renamed_targets = targets.withColumnRenamed("source", "name")
        return df.join(renamed_targets, F.col("source").eqNullSafe(F.col("name")))

    sampling_rate = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0.0)
    leaves = with_targets(doc_sizes).select(
        "doc_id",
        "source",
        "size",
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("leaves")).alias("node"),
        F.floor(sampling_rate).alias("copies"),
        (sampling_rate - F.floor(sampling_rate)).alias("fraction"),
    )
    max_leaves = targets.agg(F.max("leaves")).first()[0] or 1
    return with_targets(_round_hierarchically(leaves, max_leaves, fan_in, seed)).select(
        F.col("doc_id").alias(id_column),
        F.col("source").alias(source_column),
        "size",
        "source_size",
        "target",
        "copies",
    )


def apply_mixture(
    docs: DataFrame,
    plan: DataFrame,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Emit each row the planned number of times, with all columns unchanged, including the id."""
    plan_id_column, plan_source_column, copies_column, copy_index_column = (
        unique_column_name(docs, name)
        for name in ("planned_id", "planned_source", "copies", "copy")
    )
    sampled = plan.filter("copies > 0").select(id_column, source_column, "copies")
    same_id = docs[id_column].eqNullSafe(F.col(plan_id_column))
    same_source = (
        docs[source_column].cast("string").eqNullSafe(F.col(plan_source_column))
    )
    return (
        docs.join(
            sampled.toDF(plan_id_column, plan_source_column, copies_column),
            same_id & same_source,
        )
        .withColumn(
            copy_index_column, F.explode(F.sequence(F.lit(1), F.col(copies_column)))
        )
        .drop(plan_id_column, plan_source_column, copies_column, copy_index_column)
    )


def _assign_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("There must be weights, and none may be negative")
    if isinstance(weights, Mapping):
        rows = zip(weights, values, strict=True)
        weight_lookup = create_small_df(
            sources.sparkSession, rows, "name string, weight double"
        )
        joined = sources.join(
            weight_lookup, F.col("source").eqNullSafe(F.col("name")), "left"
        )
        return joined.drop("name").fillna({"weight": 0.0})
    ranked = rank_rows(sources, [F.asc_nulls_last("source")]).rows
    weight_index = ((F.col("rank") - 1) % len(values)).cast("int")
    return ranked.withColumn("weight", F.lit(values)[weight_index]).drop("rank")


def _allocate_word_targets(
    sources: DataFrame, share: float, max_repeats: float
) -> DataFrame:
    """Allocate word targets by water-filling, redistributing the excess from capped sources."""
    capacity = F.col("source_size") * float(max_repeats)
    words_per_weight, previous_n_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * words_per_weight >= capacity
        total_words, capped_words, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38,18)"))),
            F.count_if(is_capped),
        ).first()
        if n_capped == previous_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, capacity)
            )
        words_per_weight = max(
            words_per_weight,
            (share * total_words - max_repeats * capped_words) / float(uncapped_weight),
        )
        previous_n_capped = n_capped


def _round_hierarchically(
    pending: DataFrame, n_nodes: int, fan_in: int, seed: int
) -> DataFrame:
    """Round copy counts level by level. ``n_nodes`` is the maximum leaf count of any source."""
    levels = []
    while True:
        draw = uniform(F.lit(seed), F.lit(len(levels)), "doc_id", "source")
        grouped = pending.withColumn("draw", draw).groupBy("source", "node")
        rounded = materialize(
            grouped.applyInArrow(_make_node_rounder(n_nodes == 1), NODE_SCHEMA)
        )
        levels.append(rounded.filter("settled"))
        if n_nodes == 1:
            return reduce(DataFrame.union, levels)
        pending = rounded.filter("NOT settled").withColumn(
            "node", F.expr(f"node div {fan_in}")
        )
        n_nodes = -(-n_nodes // fan_in)


def _make_node_rounder(is_root: bool) -> Callable[[pa.Table], pa.Table]:
    def round_node(node: pa.Table) -> pa.Table:
        # Process long documents first so that the one left unrounded tends to be short.
        node = node.sort_by([("size", "descending"), ("doc_id", "ascending")])
        fractions = pivotal_round(
            *(node[name].to_pylist() for name in ("size", "fraction", "draw"))
        )
        if is_root:
            fractions = [float(fraction >= 0.5) for fraction in fractions]
        copies = [
            base_copies + int(fraction)
            for base_copies, fraction in zip(node["copies"].to_pylist(), fractions)
        ]
        return pa.table(
            {name: node[name] for name in ("doc_id", "source", "size", "node")}
            | {"copies": copies, "fraction": fractions}
            | {"settled": [fraction in (0.0, 1.0) for fraction in fractions]}
        )

    return round_node


def pivotal_round(
    sizes: Sequence[int], fractions: Sequence[float], draws: Sequence[float]
) -> list[float]:
    """Round all but at most one fraction to 0 or 1, preserving the size-weighted sum."""
    fractions, pivot = list(fractions), None
    for current, draw in enumerate(draws):
        if not 0 < fractions[current] < 1:
            continue
        if pivot is None:
            pivot = current
            continue
        transfer_to_pivot = min(
            sizes[pivot] * (1 - fractions[pivot]), sizes[current] * fractions[current]
        )
        transfer_to_current = min(
            sizes[current] * (1 - fractions[current]), sizes[pivot] * fractions[pivot]
        )
        recipient, donor = (
            (pivot, current)
            if draw * (transfer_to_pivot + transfer_to_current) < transfer_to_current
            else (current, pivot)
        )
        combined_words = (
            sizes[pivot] * fractions[pivot] + sizes[current] * fractions[current]
        )
        fractions[recipient] = min(combined_words / sizes[recipient], 1.0)
        fractions[donor] = min(
            max(combined_words - sizes[recipient], 0.0) / sizes[donor], 1.0
        )
        pivot = next(
            (index for index in (recipient, donor) if 0 < fractions[index] < 1), None
        )
    return fractions
