"""Shared fixtures for the text operator tests."""

import os
from pathlib import Path

import pytest

from holdfast.runtime import create_small_df


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder that holds the tokenizer files", False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a multi-partition DataFrame from tuples."""

    def make_df(rows, schema="doc_id long, text string"):
        return create_small_df(spark, rows, schema).repartition(3)

    return make_df
