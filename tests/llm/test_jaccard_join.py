"""Test that the Jaccard similarity join has no false negatives or false positives."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import queries
from holdfast.llm.components import connected_components
from holdfast.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from holdfast.llm.link_counts import count_links
from holdfast.llm.segments import SegmentedSets
from holdfast.llm.shingles import JaccardSimilarity, hash_shingle_sets
from tests.llm.support import collect_by_key, prose, run_duckdb_query, shingle_set
from tests.support import assert_same_rows


def find_similar_pairs(sets, percent=80):
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]


def connected_component_roots(num_nodes, edges):
    roots = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    return roots


def make_near_duplicates(rng, length, count):
    """Generate texts by cumulative random edits, so many pairs are near the similarity threshold."""
    texts = [prose(rng, length).split()]
    for _ in range(count):
        words = list(rng.choice(texts))
        position = rng.choice((0, len(words), rng.randrange(len(words) + 1)))
        num_removed, num_added = (rng.randint(0, length // 5 + 1) for _ in range(2))
        words[position : position + num_removed] = prose(rng, num_added).split()
        texts.append(words)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("percent", [50, 80, 95, 100])
@pytest.mark.parametrize("dear_share", [0, 0.3, 1])
def test_signature_filter_keeps_similar_pairs_regardless_of_costs(percent, dear_share):
    rng = random.Random(percent)
    texts = [
        text
        for length in (2, 7, 12, 20, 36, 68, 130)
        for text in make_near_duplicates(rng, length, 25)
    ]
    sets = [shingle_set(text) for text in texts]
    shingles, sizes = hash_shingle_sets(pa.array(texts), 5)
    assert sizes.tolist() == [len(members) for members in sets]

    costs = np.array(
        [rng.randint(1, 9) * (rng.random() < dear_share) for _ in range(256)], np.int8
    )
    entries, slacks = defaultdict(list), {}
    postings = SegmentedSets(shingles, sizes, percent).allocate(costs)
    for row, band, signature, is_full_segment, _, weight, slack in zip(*postings):
        entries[row, band].append((signature, is_full_segment, weight))
        slacks[row, band] = slack

    def is_candidate(probe, other, band):
        other_signatures = {
            signature: is_full_segment
            for signature, is_full_segment, _ in entries[other, band]
        }
        return slacks[probe, band] < sum(
            weight
            for signature, is_full_segment, weight in entries[probe, band]
            if signature in other_signatures
            and (is_full_segment or other_signatures[signature])
        )

    pairs = find_similar_pairs(sets, percent)
    assert pairs
    for a, b in pairs:
        band = min(len(sets[a]), len(sets[b])).bit_length()
        assert is_candidate(a, b, band) or is_candidate(b, a, band)


def test_groups_match_brute_force_when_large_groups_span_many_tiles(frame):
    rng = random.Random(1)
    passage = prose(rng, 70)
    long_text = prose(rng, 30_000)
    texts = [
        text
        for length in (6, 15, 40, 150)
        for text in make_near_duplicates(rng, length, 45)
    ]
    texts += [f"{passage} {prose(rng, rng.randint(1, 60))}" for _ in range(120)]
    texts += [texts[100]] * 250 + [long_text, f"{long_text} and more"]
    texts += [None, "", " \t\n", " ", "One  TWO", "one\x0btwo\r"]
    texts += ["É", "é", "a\x1cb", "a\xa0b", "a b"]
    # Boundary cases: similarity exactly at and just below the 80% threshold.
    texts += ["1 2 3 4 5 6 7 8", "1 2 3 4 5 6 7 8 9", "1 2 3 4 5 6 7"]
    rng.shuffle(texts)
    sets = [shingle_set(text) for text in texts]
    roots = connected_component_roots(len(texts), find_similar_pairs(sets))

    actual = collect_by_key(
        find_near_duplicate_groups(frame(enumerate(texts)), tile_bytes=1 << 16)
    )
    assert [actual[doc_id]["n_shingles"] for doc_id in range(len(texts))] == [
        len(members) for members in sets
    ]
    assert [actual[doc_id]["component_id"] for doc_id in range(len(texts))] == roots


def test_link_counts_match_brute_force_inside_and_outside_core_clique(frame):
    rng = random.Random(3)
    passage = prose(rng, 104)
    long_text = prose(rng, 30_000)
    texts = [
        text for length in (6, 40) for text in make_near_duplicates(rng, length, 30)
    ]
    # Texts with up to 11 appended words are in the core clique; 25 is exactly at the threshold.
    texts += [
        f"{passage} {prose(rng, num_words)}" for num_words in range(1, 30)
    ] * 2 + [passage] * 40
    texts += [
        long_text,
        f"{long_text} and more",
        None,
        "",
        " ",
        " ",
        "One  TWO",
        "one two",
        "alone",
    ]
    rng.shuffle(texts)
    rows = [(key, text, -1, "x") for key, text in enumerate(texts)]
    rows.append(rows[texts.index(passage)])
    pairs = find_similar_pairs([shingle_set(text) for _, text, _, _ in rows])
    degrees = Counter(node for pair in pairs for node in pair)

    docs = frame(
        [*rows, (None, passage, 0, "")],
        "key int, body string, n_links long, text string",
    )
    actual = count_links(docs, id_column="key", text_column="body", tile_bytes=1 << 12)
    expected = [(row[0], degrees[index]) for index, row in enumerate(rows)] + [
        (None, 0)
    ]
    assert Counter(map(tuple, actual.select("key", "n_links").collect())) == Counter(
        expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_has_no_links(frame, rows):
    actual = sorted(map(tuple, count_links(frame(rows)).collect()))
    assert actual == [(key, 0, key, 0) for key, _ in rows]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns_on_edge_cases(
    frame,
):
    schema = "key int, body string, text string, component_id long, id long"
    expected = [(1, "a b", "x", 7, 1), (3, None, None, None, None), (4, None, "", 0, 0)]
    expected += [(5, "c", "y", 5, 9), (None, "a b", "z", 1, 1)]
    rows = [*expected, (2, "A B", "x", 8, 2), expected[0], expected[3]]
    result = drop_near_duplicates(
        frame(rows, schema), id_column="key", text_column="body"
    )
    assert result.columns == ["key", "body", "text", "component_id", "id"]
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(expected, key=repr)


def test_connected_components_on_long_chain_and_star_graph(frame):
    chain = random.Random(2).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(50, 99)), (45, 45)]
    roots = connected_component_roots(100, edges)
    actual = connected_components(frame([*edges, *edges, (None, 3)], "a long, b long"))
    assert dict(actual.collect()) == {
        node: root for node, root in enumerate(roots) if node != root
    }


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError, match="percentage"):
        JaccardSimilarity(percent=0)


def test_query_groups_transitively_but_counts_only_direct_links(spark, frame, tmp_path):
    texts = [" ".join(map(str, range(num_words))) for num_words in (8, 9, 10)] + [
        "alone",
        None,
    ]
    frame(enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_key(queries.near_copy_groups(spark, str(tmp_path)))
    assert [actual[doc_id]["component_id"] for doc_id in range(5)] == [0, 0, 0, 3, 4]
    assert [actual[doc_id]["n_links"] for doc_id in range(5)] == [1, 2, 1, 0, 0]


def test_sample_corpus_matches_reference_sql(spark, small_source):
    expected = run_duckdb_query(
        queries.NEAR_DUPLICATE_GROUPS_SQL, small_source, "documents"
    )
    assert_same_rows(queries.near_copy_groups(spark, small_source), expected)
