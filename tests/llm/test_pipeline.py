"""Test the output of each pipeline stage and that every query handles empty tables."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from holdfast.llm import queries
from holdfast.llm.chat import (
    compile_chatml_template,
    compute_chatml_digests,
    format_conversations,
)
from holdfast.llm.frames import store
from tests.llm.support import table
from tests.llm.test_pii import brute_force_spans
from tests.support import records

CONFLICTING_COLUMNS = {
    name: name for name in ("score", "spans", "copies", "digest", "component_id", "ids")
}


@pytest.fixture(scope="module")
def no_rows(tmp_path_factory, tiny_source):
    source_dir = tmp_path_factory.mktemp("no-rows")
    for name in ("documents", "labels", "pages", "embeddings", "conversations"):
        schema = pq.read_schema(f"{tiny_source}/{name}.parquet")
        pq.write_table(schema.empty_table(), source_dir / f"{name}.parquet")
    return str(source_dir)


def test_all_stages_handle_injected_and_edge_case_documents(
    spark, small_source, tmp_path
):
    rng = random.Random(20)
    docs = table(small_source, "documents")
    good_ids = {
        label["doc_id"]
        for label in table(small_source, "labels")
        if label["quality"] == 1
    }
    english_texts = (
        doc["text"] for doc in docs if doc["doc_id"] in good_ids and doc["lang"] == "en"
    )
    words = [word for text in english_texts for word in text.split() if word.isalpha()]
    clean, email_text, null_id_text, long_text = (
        " ".join(rng.choices(words, k=k)) for k in (300, 300, 300, 90_000)
    )
    # Synthetic documents: a duplicate, a near-duplicate, an email, corrupted text and edge cases.
    injected = {
        -9: clean,
        -8: clean,
        -7: f"{clean} more",
        -6: f"{email_text} me@example.org",
    }
    injected |= {
        -5: clean.upper().replace(" ", "!! "),
        -4: None,
        -3: "",
        -2: long_text,
        None: null_id_text,
    }
    injected_rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected.items()
    ]
    rows = [
        row | CONFLICTING_COLUMNS for row in (*docs, *injected_rows, injected_rows[0])
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")

    df = queries.read_table(spark, tmp_path, "documents")
    outputs = {}
    input_dtypes = df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = store(stage(spark, df, small_source))
        outputs[name] = records(df)

    def count_injected_ids(stage_name):
        return Counter(
            row["doc_id"] for row in outputs[stage_name] if row["doc_id"] in injected
        )

    assert count_injected_ids("quality") == Counter([-9, -9, -8, -7, -6, -2, None])
    assert count_injected_ids("near_duplicates") == Counter([-9, -6, -2, None])
    redacted = {row["doc_id"]: row for row in outputs["personal_data"]}
    assert len(redacted) == len(outputs["near_duplicates"])
    texts = [row["text"] for row in outputs["near_duplicates"]]
    expected = f"{email_text} [EMAIL]"
    _, *term_spans = brute_force_spans(texts)[texts.index(injected[-6])]
    for _, start, end in reversed(term_spans):
        expected = f"{expected[: start + 3]}*{expected[end:]}"
    assert term_spans and (redacted[-6]["text"], redacted[-6]["n_chars"]) == (
        expected,
        len(expected),
    )
    assert (redacted[-9]["text"], redacted[-9]["n_chars"]) == (clean, None)

    assert all(
        row == redacted[row["doc_id"]] | CONFLICTING_COLUMNS
        for row in outputs["mixing"]
    )
    copies = Counter(row["doc_id"] for row in outputs["mixing"])
    assert set(copies.values()) == {1, 2} and len(copies) < len(redacted)
    assert Counter(row["doc_id"] for row in outputs["sentencepiece"]) == copies
    assert all(row["round_trip"] for row in outputs["sentencepiece"])


def test_null_text_is_encoded_as_empty(spark, frame, tiny_source):
    encoded = corpus_pipeline.encode_texts(spark, frame([(None, None)]), tiny_source)
    assert tuple(encoded.first()) == (None, [], 0, True)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.page_texts,
        queries.token_counts,
        queries.approximate_neighbours,
        queries.exact_top_products,
    ],
)
def test_empty_tables_produce_empty_results(spark, no_rows, query):
    assert query(spark, no_rows).collect() == []


def test_empty_turns_table_produces_no_conversations(spark, no_rows):
    turns = queries.read_table(spark, no_rows, "conversations")
    assert (
        compute_chatml_digests(
            format_conversations(turns, compile_chatml_template())
        ).collect()
        == []
    )
