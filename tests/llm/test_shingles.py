"""Test that shingle sets built from bytes match a word-by-word reference implementation."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.shingles import ExactShingleSets, TokenizedTexts, hash_shingle_sets
from tests.llm.support import shingle_set

TEXT_FRAGMENTS = st.sampled_from(
    [*"aAbéÉ\0\x08\t\n\x0b\r\x0e\x1c\xa0   ", "abcdefgh", "a" * 7]
)
TEXTS = st.lists(TEXT_FRAGMENTS, max_size=30).map("".join)


@settings(deadline=None, database=None)
@given(st.lists(st.none() | TEXTS, min_size=1, max_size=6), st.integers(1, 6))
def test_hashing_preserves_set_and_intersection_sizes(texts, width):
    expected = [shingle_set(text, width) for text in texts]
    hashes, sizes = hash_shingle_sets(pa.array(texts, pa.string()), width)
    actual = [set(part) for part in np.split(hashes, np.cumsum(sizes)[:-1])]
    assert sizes.tolist() == [len(members) for members in expected]
    assert [len(actual[0] & other) for other in actual] == [
        len(expected[0] & other) for other in expected
    ]


def test_word_hash_depends_on_every_byte_and_its_position():
    words = [
        b"a" * prefix_len + b"b" + b"a" * suffix_len
        for prefix_len in range(26)
        for suffix_len in range(26)
    ]
    words += [b"\0" * length for length in range(1, 26)]
    words += [b"a" * 1_000_000 + suffix for suffix in (b"", b"a", b"b")]
    hashes = (
        TokenizedTexts([b" ".join(words), b"\n".join(words).upper()])
        .hashed()
        .reshape(2, -1)
    )
    assert len(set(hashes[0])) == len(words) and (hashes[0] == hashes[1]).all()


@pytest.mark.parametrize("width", [1, 5, 12])
@pytest.mark.parametrize("vocabulary", [3, 1_000_000])
def test_exact_sets_match_true_jaccard_similarity_even_if_keys_would_overflow(
    width, vocabulary
):
    rng = random.Random(width)
    words = [str(rng.randrange(vocabulary)) for _ in range(12_000)]
    texts = [
        " ".join(part)
        for part in (words[:10_000], words[1_500:], words[:3], words[:10_000])
    ]
    sets = [shingle_set(text, width) for text in texts]
    exact = ExactShingleSets([text.encode() for text in texts], width)
    for probe, probe_set in enumerate(sets):
        overlaps = [(len(probe_set & other), len(probe_set | other)) for other in sets]
        for percent in range(1, 101):
            expected = np.flatnonzero(
                [
                    100 * intersection >= percent * union
                    for intersection, union in overlaps
                ]
            )
            assert (
                exact.similar(probe, np.arange(len(sets)), percent).tolist()
                == expected.tolist()
            )
