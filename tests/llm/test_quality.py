"""Test the accuracy and calibration of the compression-based classifier on held-out labels."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm import queries
from holdfast.llm.quality import fit_quality_model, filter_by_quality, score_quality
from tests.llm.support import collect_by_key, prose, table

LABELS_SCHEMA = "doc_id long, quality int"


def junk(rng, words):
    """Generate deliberately corrupted text."""
    return prose(rng, words).upper().replace(" ", "!!! ")


@pytest.fixture(scope="module")
def labelled(frame):
    rng = random.Random(7)
    texts = [(prose if doc_id % 3 else junk)(rng, 150) for doc_id in range(240)]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(240)]
    docs = frame(
        [*enumerate(texts), (0, texts[0]), (240, None), (241, ""), (None, "x")]
    )
    return docs, frame(
        [*labels, *labels, (240, 1), (241, 1), (1, None), (2, 7), (None, 0)],
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return queries.train_quality_model(*labelled)


def test_scores_full_text_and_assigns_zero_to_null_or_blank_text(frame, model):
    rng = random.Random(8)
    clean = prose(rng, 80)
    texts = [
        clean,
        clean,
        prose(rng, 100_000),
        f"{clean} {junk(rng, 50_000)}",
        None,
        "",
        " \n",
    ]
    rows = [(*row, "mine") for row in enumerate(texts)]
    docs = frame(rows, "doc_id long, text string, score string")
    scores = [
        row["score"]
        for _, row in sorted(collect_by_key(score_quality(docs, model)).items())
    ]
    assert scores[0] == scores[1] > 0.9 and scores[2] > 0.9 and scores[3] < 0.1
    assert scores[4:] == [0, 0, 0]
    filtered = collect_by_key(filter_by_quality(docs, model))
    assert sorted(filtered) == [0, 1, 2] and filtered[0] == {
        "doc_id": 0,
        "text": clean,
        "score": "mine",
    }


def test_model_is_independent_of_held_out_labels_and_partitioning(labelled, model):
    docs, labels = labelled
    held_out_ids = [
        doc_id for doc_id in range(240) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    flipped = F.col("quality").bitwiseXOR(
        F.col("doc_id").isin(held_out_ids).cast("int")
    )
    assert (
        queries.train_quality_model(
            docs.coalesce(1), labels.withColumn("quality", flipped)
        )
        == model
    )


def test_single_class_model_predicts_smoothed_prior(frame):
    docs = frame([(1, "a"), (2, "b"), (3, "c")])
    model = fit_quality_model(docs, frame([(1, 1), (2, 1)], LABELS_SCHEMA))
    assert model.scores([b"anything", b"else"]) == pytest.approx([0.75, 0.75])


def test_held_out_accuracy_and_calibration_on_sample_corpus(spark, large_source):
    scores = collect_by_key(queries.quality_scores(spark, large_source))
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    held_out = [
        label
        for label in table(large_source, "labels")
        if scores[label["doc_id"]]["held_out"]
    ]
    y_true = np.array([label["quality"] for label in held_out])
    y_score = np.array([scores[label["doc_id"]]["score"] for label in held_out])
    assert (y_score[y_true == 1] >= 0.3).mean() > 0.99 and (
        y_score[y_true == 0] < 0.3
    ).mean() > 0.95
    assert np.square(y_score - y_true).mean() < 0.01
