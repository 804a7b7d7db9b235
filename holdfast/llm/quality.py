"""Classify text quality by comparing compressed sizes under two Zstandard dictionaries.

One dictionary is trained on good text and one on bad. The *margin* of a text is the number of
bytes saved by the good dictionary relative to the bad one, per input byte. A logistic regression,
fitted on labelled texts held out from dictionary training, converts the margin to a probability.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.frames import bounded_sample, unique_column_name
from holdfast.llm.tasks import append_computed_columns, sigmoid
from holdfast.runtime import materialize, create_small_df

THRESHOLD = 0.3
LEVEL = 3
# Compress in windows, or a long text's own history would soon outweigh the dictionary.
WINDOW_BYTES = 512
DICTIONARY_BYTES = 1 << 19
MIN_TRAINING_WINDOWS = 16
# Smooth each margin with a prior of this many bytes of typical text, to stabilise short texts.
PRIOR_BYTES = 100

Example = tuple[bytes, int]
DictionaryPair = tuple[bytes, bytes]


@dataclass(frozen=True)
class QualityModel:
    """Pairs of (good, bad) dictionaries and the logistic calibration of their mean margin."""

    dictionaries: tuple[DictionaryPair, ...] = ()
    typical_margin: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is good."""
        bytes_saved = np.zeros(len(texts))
        for pair in self.dictionaries:
            bytes_saved += _bytes_saved(pair, texts) / len(self.dictionaries)
        lengths = np.array([len(text) for text in texts])
        margins = _smoothed_margins(bytes_saved, lengths, self.typical_margin)
        is_blank = np.array([not text or text.isspace() for text in texts], bool)
        return np.where(is_blank, 0.0, sigmoid(self.slope * margins + self.intercept))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    rows_per_class: int = 1500,
    bytes_per_class: int = 1 << 23,
    seed: int = 42,
) -> QualityModel:
    """Fit a model to a sample of the documents labelled 1 (good) or 0 (bad).

    The sample is bounded by ``rows_per_class`` and ``bytes_per_class`` and is deterministic for a
    given seed. Other labels, null labels, null ids and empty texts are ignored, and training rows
    are deduplicated. If either class has fewer than two texts, the model predicts the class prior.
    """
    texts = docs.select(docs[id_column], docs[text_column]).toDF("id", "text")
    doc_labels = labels.select(
        labels[id_column], labels[label_column].cast("int")
    ).toDF("id", "label")
    doc_labels = doc_labels.filter(F.col("label").isin(0, 1)).distinct()
    texts = texts.withColumn("bytes", F.octet_length("text"))
    labelled = materialize(
        texts.drop("text").filter("bytes > 0").join(doc_labels, "id")
    )
    class_counts = {0: 0, 1: 0} | dict(labelled.groupBy("label").count().collect())

    sampled_rows = []
    for label, count in class_counts.items():
        remaining_bytes = bytes_per_class
        candidates = labelled.filter(F.col("label") == label)
        for row in bounded_sample(candidates, rows_per_class, count, seed):
            if row.bytes <= remaining_bytes:
                remaining_bytes -= row.bytes
                sampled_rows.append(row)
    sample_keys = F.broadcast(
        create_small_df(docs.sparkSession, sampled_rows, labelled.schema)
    )
    sample = (
        texts.join(sample_keys, ["id", "bytes"])
        .select("text", "label")
        .distinct()
        .collect()
    )
    examples = sorted((text.encode(), label) for text, label in sample)
    return _fit(
        examples,
        (class_counts[1] + 1) / (class_counts[0] + class_counts[1] + 2),
        random.Random(seed),
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    text_column: str = "text",
    output: str = "score",
) -> DataFrame:
    """Add the probability that each full text is good, replacing any column named ``output``.

    The score depends only on the text, so duplicates score the same. Null and blank texts score 0.
    """

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(model.scores(texts.fill_null("").cast(pa.binary()).to_pylist()))
        ]

    return append_computed_columns(docs, text_column, f"`{output}` double", score_batch)


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all columns unchanged."""
    score_column = unique_column_name(docs, "score")
    scored = score_quality(docs, model, text_column=text_column, output=score_column)
    return scored.filter(F.col(score_column) >= threshold).drop(score_column)


def _split_into_windows(text: bytes) -> list[bytes]:
    """Split the full text into windows of nearly equal length."""
    num_windows = -(-len(text) // WINDOW_BYTES)
    boundaries = (i * len(text) // max(num_windows, 1) for i in range(num_windows + 1))
    return [text[start:end] for start, end in pairwise(boundaries)]


def _bytes_saved(pair: DictionaryPair, texts: Sequence[bytes]) -> np.ndarray:
    compress_good, compress_bad = (
        zstandard.ZstdCompressor(
            LEVEL, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
        ).compress
        for dictionary in pair
    )
    bytes_saved = (
        sum(
            len(compress_bad(window)) - len(compress_good(window))
            for window in _split_into_windows(text)
        )
        for text in texts
    )
    return np.fromiter(bytes_saved, float, len(texts))


def _smoothed_margins(
    bytes_saved: np.ndarray, lengths: np.ndarray, typical_margin: float
) -> np.ndarray:
    return (bytes_saved + PRIOR_BYTES * typical_margin) / (lengths + PRIOR_BYTES)


def _train_dictionaries(
    examples: Sequence[Example], rng: random.Random
) -> DictionaryPair:
    """Train the good and bad dictionaries on equal amounts of text.

    Lines are deduplicated, and those present in both classes are dropped. Otherwise, boilerplate
    that ended up in only one dictionary would dominate the score of every short text containing it.
    """
    good_lines, bad_lines = (
        {
            line
            for text, label in examples
            if label == class_label
            for line in text.splitlines()
        }
        for class_label in (1, 0)
    )
    corpora = [
        _split_into_windows(b"\n".join(sorted(lines)))
        for lines in (good_lines - bad_lines, bad_lines - good_lines)
    ]
    num_windows = min(map(len, corpora))

    def build_dictionary(windows: list[bytes]) -> bytes:
        windows = rng.sample(windows, num_windows)
        if num_windows < MIN_TRAINING_WINDOWS:
            return b"".join(windows)
        dict_size = min(DICTIONARY_BYTES, num_windows * WINDOW_BYTES // 2)
        return zstandard.train_dictionary(
            dict_size, windows, k=200, d=8, level=LEVEL
        ).as_bytes()

    return build_dictionary(corpora[0]), build_dictionary(corpora[1])


def _fit(
    examples: list[Example], positive_rate: float, rng: random.Random
) -> QualityModel:
    """Train a dictionary pair on each of two folds and calibrate on the out-of-fold margins."""
    if (
        min(
            sum(label == class_label for _, label in examples) for class_label in (0, 1)
        )
        < 2
    ):
        return QualityModel(
            intercept=float(np.log(positive_rate / (1 - positive_rate)))
        )
    rng.shuffle(examples)
    examples.sort(key=lambda example: example[1])
    folds = examples[0::2], examples[1::2]
    pairs = tuple(_train_dictionaries(fold, rng) for fold in reversed(folds))
    bytes_saved = np.concatenate(
        [
            _bytes_saved(pair, [text for text, _ in fold])
            for pair, fold in zip(pairs, folds)
        ]
    )
    lengths, labels = np.array(
        [(len(text), label) for fold in folds for text, label in fold]
    ).T
    typical_margin = float(
        np.median((bytes_saved / lengths)[labels == (positive_rate >= 0.5)])
    )
    slope, intercept = _calibrate(
        _smoothed_margins(bytes_saved, lengths, typical_margin), labels, positive_rate
    )
    return QualityModel(pairs, typical_margin, slope, intercept)


def _calibrate(
    margins: np.ndarray, labels: np.ndarray, positive_rate: float
) -> tuple[float, float]:
    """Fit Platt scaling, reweighting the classes to their proportions among all labelled rows."""
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    weights = np.where(
        labels == 1, positive_rate / num_positive, (1 - positive_rate) / num_negative
    )
    features = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    coefs = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(features @ coefs)
        hessian = features.T * (
            weights * probs * (1 - probs)
        ) @ features + 1e-12 * np.eye(2)
        newton_step = np.linalg.solve(
            hessian, features.T @ (weights * (probs - targets))
        )
        coefs = min(
            (coefs - newton_step / 2**halvings for halvings in range(8)), key=log_loss
        )
    return float(coefs[0]), float(coefs[1])
