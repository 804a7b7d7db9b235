"""Extract the main text of web pages with a recurrent block labeller.

Following Leonhardt, Anand and Khosla (2020), a page is modelled as a sequence of leaf blocks, each
represented by its tag path and words. A bidirectional LSTM labels each block using the whole page
as context, and the blocks labelled as article content are concatenated.
"""

from __future__ import annotations

import random
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.frames import bounded_sample
from holdfast.llm.html_blocks import NUM_FEATURES, Page, extract_block_features
from holdfast.llm.html_examples import infer_labels_from_markup, generate_synthetic_page
from holdfast.llm.lstm import BiLstm
from holdfast.llm.tasks import append_computed_columns, offsets


def fit_block_labeller(
    pages_df: DataFrame,
    *,
    html_column: str = "html",
    sample_pages: int = 200,
    max_page_bytes: int = 1 << 18,
    synthetic_pages: int = 2500,
    updates: int = 400,
    seed: int = 42,
) -> BiLstm:
    """Train a block labeller on sampled pages and on synthetic pages built from their words.

    The sample holds at most ``sample_pages`` distinct pages of up to ``max_page_bytes`` each and
    is deterministic for a given seed. If the input is empty, only synthetic pages are used.
    """
    html_df = pages_df.select(pages_df[html_column].alias("html"))
    eligible_df = html_df.filter(F.octet_length("html") <= max_page_bytes)
    sample = bounded_sample(eligible_df, sample_pages, pages_df.count(), seed)
    return train_labeller([row.html for row in sample], synthetic_pages, updates, seed)


def train_labeller(
    documents: list[str], synthetic_pages: int, updates: int, seed: int
) -> BiLstm:
    """Train a labeller on the documents with unambiguous article markup, plus synthetic pages."""
    real_pages = [Page(html) for html in documents]
    words = [
        word
        for page in real_pages
        for block in page.blocks
        for word in block.text.split()
    ]
    layout_rng = random.Random(seed)
    model_rng = np.random.default_rng(seed)
    examples = [
        (page, labels)
        for page in real_pages
        if any(labels := infer_labels_from_markup(page))
    ]
    examples += [
        generate_synthetic_page(words, layout_rng) for _ in range(synthetic_pages)
    ]

    features, block_counts = extract_block_features([page for page, _ in examples])
    labels = np.array([label for _, labels in examples for label in labels], np.float32)
    labeller = BiLstm(NUM_FEATURES, model_rng)
    labeller.fit(features, labels, block_counts, updates, model_rng)
    return labeller


def extract_main_text(
    pages_df: DataFrame,
    labeller: BiLstm,
    *,
    html_column: str = "html",
    output: str = "text",
) -> DataFrame:
    """Add each page's main text as the ``output`` column, replacing any column of that name.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a single space in document order. Null or empty HTML, or a page without an article, yields
    an empty string. Each page is labelled independently and in full, however long or malformed its
    markup. An empty input returns an empty DataFrame.
    """

    def extract_batch(html: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                extract_main_text_batch(html.fill_null("").to_pylist(), labeller),
                pa.string(),
            )
        ]

    return append_computed_columns(
        pages_df, html_column, f"`{output}` string", extract_batch
    )


def extract_main_text_batch(documents: list[str], labeller: BiLstm) -> list[str]:
    """Return the main text of each HTML document in a batch."""
    pages = [Page(html) for html in documents]
    features, block_counts = extract_block_features(pages)
    labels = np.split(
        labeller.logits(features, block_counts) > 0, offsets(block_counts)[1:-1]
    )
    return [
        " ".join(block.text for block in compress(page.blocks, content_mask))
        for page, content_mask in zip(pages, labels, strict=False)
    ]
