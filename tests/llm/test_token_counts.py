"""Test that the transducer's token counts exactly match the Hugging Face tokenizers library."""

import json
import random
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.llm import queries, transducer
from holdfast.llm.token_counts import TokenCounter, count_tokens
from tests.llm.support import collect_by_key, prose, table

FRAGMENTS = [
    *"' sStdm1²!ΣİıßǅÅ梦😀\n\x00\x1c\x85\xa0\u0301\u0338\u200b",
    "re",
    "ve",
    "ll",
    "</w>",
]
FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "\u1100\u1161",
    "\ua7cb",
    "the",
]


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return tokenizer_dir / queries.COUNTING_TOKENIZER_FILE


@pytest.fixture(scope="module")
def counter(path):
    return TokenCounter(json.loads(path.read_text(encoding="utf-8")))


@pytest.fixture(scope="module")
def library_counts(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda texts: list(
        map(len, tokenizer.encode_batch(texts, add_special_tokens=False))
    )


@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
@settings(deadline=None, max_examples=200)
def test_counts_match_reference_for_arbitrary_text(counter, library_counts, texts):
    assert counter.count(texts).tolist() == library_counts(texts)


def test_counts_match_reference_for_words_spanning_many_chunks(counter, library_counts):
    rng = random.Random(11)
    patterns = ("a", "=", "ha", "abc", "😀", "梦")
    texts = [
        prefix + pattern * 3001 for pattern in patterns for prefix in ("", "x", "-")
    ]
    texts.append(
        "".join(rng.choice("aoz!.-") * rng.randint(1, 700) for _ in range(200))
    )
    texts += [
        prose(rng, 3000).replace(" ", ""),
        *("o" * length for length in range(250, 262)),
    ]
    assert counter.count(texts).tolist() == library_counts(texts)


def test_counts_match_reference_for_cased_and_decomposable_characters(
    counter, library_counts
):
    characters = [chr(code_point) for code_point in range(0x20000)]
    normalizable = [
        c for c in characters if c.lower() != c or unicodedata.decomposition(c)
    ]
    texts = [f"a{char}b {unicodedata.normalize('NFD', char)}" for char in normalizable]
    assert counter.count(texts).tolist() == library_counts(texts)


def test_transition_cache_eviction_does_not_change_counts(
    counter, library_counts, monkeypatch
):
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 10)
    for texts in (["international affairs"], ["interned fairies"]):
        assert counter.count(texts).tolist() == library_counts(texts)
        assert len(counter.transducer.transitions) < 30


def test_count_tokens_handles_edge_case_rows(frame, path, library_counts):
    texts = [None, "", " \n", "same", "same", prose(random.Random(12), 200_000)]
    rows = [(*row, "x") for row in enumerate(texts)]
    docs = frame(rows, "doc_id long, text string, n_tokens string")
    counts = [
        row["n_tokens"]
        for _, row in sorted(collect_by_key(count_tokens(docs, path)).items())
    ]
    assert counts == library_counts([text or "" for text in texts])


def test_rejects_unsupported_tokenizer(frame, tokenizer_dir):
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(frame([]), tokenizer_dir / "byte_bpe_50k.json")


def test_counts_match_reference_for_sample_corpus(spark, small_source, library_counts):
    docs = table(small_source, "documents")
    counts = library_counts([doc["text"] for doc in docs])
    assert sorted(
        map(tuple, queries.token_counts(spark, small_source).collect())
    ) == sorted(
        (doc["doc_id"], len(doc["text"].encode()), count, count > 2048)
        for doc, count in zip(docs, counts)
    )
