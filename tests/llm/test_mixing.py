"""Test that data mixing meets per-source targets by sampling whole documents without bias."""

import random
from collections import Counter

import numpy as np
import pytest

from holdfast.llm import queries
from holdfast.llm.mixing import apply_mixture, pivotal_round, plan_mixture
from tests.llm.support import collect_by_key, table

SCHEMA = "doc_id long, text string, source string"


def assert_targets_met(rows):
    for source in {row["source"] for row in rows}:
        group = [row for row in rows if row["source"] == source]
        sampled_size = sum(row["size"] * row["copies"] for row in group)
        assert group[0]["source_size"] == sum(row["size"] for row in group)
        assert (
            abs(sampled_size - group[0]["target"])
            <= max(row["size"] for row in group) / 2 + 1e-6
        )


def test_pivotal_round_preserves_total_size_and_expected_values():
    rng = np.random.default_rng(5)
    sizes = [40, 3, 17, 1, 9, 9]
    fractions = [0.3, 0.9, 0.5, 0.0, 0.25, 0.75]
    outcomes = np.array(
        [pivotal_round(sizes, fractions, rng.random(6)) for _ in range(20_000)]
    )
    assert np.allclose(outcomes @ sizes, np.dot(fractions, sizes))
    assert ((outcomes > 0) & (outcomes < 1)).sum(axis=1).max() == 1
    assert outcomes.mean(axis=0) == pytest.approx(fractions, abs=0.012)


def test_plan_redistributes_excess_and_is_order_independent_with_deep_tree(frame):
    # Allocate 6,600 words with weights 5, 2, 1, 5. "B" is capped at 200, and only then does the null
    # source reach its cap of 3,600; "a" and "é" split the remaining 2,800.
    counts = {"B": 10, "a": 150, "é": 100, None: 180}
    docs = [
        (source, 4 + 12 * (n % 2))
        for source, count in counts.items()
        for n in range(count)
    ]
    rows = [
        (doc_id, "w\t" * size, source) for doc_id, (source, size) in enumerate(docs)
    ]
    options = {"share": 1.5, "fan_in": 6}
    plan = collect_by_key(plan_mixture(frame(rows, SCHEMA), (5, 2, 1), **options))
    targets = {row["source"]: row["target"] for row in plan.values()}
    assert targets == pytest.approx(
        {"B": 200, "a": 5600 / 3, "é": 2800 / 3, None: 3600}
    )
    assert_targets_met(plan.values())
    assert {row["copies"] for row in plan.values() if row["source"] == "é"} == {0, 1}

    random.Random(6).shuffle(rows)
    assert (
        collect_by_key(
            plan_mixture(frame(rows, SCHEMA).coalesce(1), (5, 2, 1), **options)
        )
        == plan
    )


def test_apply_mixture_replicates_edge_case_rows_and_preserves_columns(frame):
    upsampled = [(1, "a b", "x", 9), (1, "a b", "x", 9), (None, "c", "x", None)]
    upsampled += [(2, "w " * 200_000, None, 0)]
    excluded = [(3, None, "x", 1), (4, " \n", "blank", 1), (5, "d", "unweighted", 1)]
    docs = frame(upsampled + excluded, f"{SCHEMA}, copies int")
    plan = plan_mixture(docs, {"x": 1, None: 1, "blank": 1}, share=3)
    assert Counter(map(tuple, apply_mixture(docs, plan).collect())) == Counter(
        upsampled * 2
    )


def test_sample_corpus_is_upsampled_to_150_percent(spark, small_source):
    mixture = collect_by_key(queries.source_mixture(spark, small_source))
    sizes = {
        d["doc_id"]: len(d["text"].encode().split())
        for d in table(small_source, "documents")
    }
    assert {doc_id: row["size"] for doc_id, row in mixture.items()} == sizes
    targets = {row["source"]: row["target"] for row in mixture.values()}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(
        row["taken"] in (0, row["size"], 2 * row["size"]) for row in mixture.values()
    )
    assert_targets_met(mixture.values())
