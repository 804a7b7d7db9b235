"""Exact token counts from a tokenizer file compiled to a finite-state transducer.

Tokens are never materialized. The ``tokenizers`` library is used only for character-level
operations (lowercasing, classification and composition), so the Unicode tables match its own.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers, pre_tokenizers

from holdfast.llm.tasks import append_computed_columns, offsets, segment_sums
from holdfast.llm.transducer import WORD_END, CountingTransducer

# Supported normalization and pre-tokenization steps, as they appear in a tokenizer file.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

UNSEEN, SPACE, LETTER, NUMBER, OTHER = range(5)
CLASS_PATTERNS = {SPACE: r"\s", LETTER: r"\p{L}", NUMBER: r"\p{N}"}
# The only character that lowercases to two code points.
DOTTED_I = "İ"
# Substituted for special tokens, since a digit is also always exactly one word and one token.
SINGLE_TOKEN_PLACEHOLDER = " 0 "
SLICE_BYTES = 1 << 20


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | PathLike,
    *,
    text_column: str = "text",
    output: str = "n_tokens",
) -> DataFrame:
    """Add the untruncated token count of each text, replacing any column named ``output``.

    The file must define a lowercasing byte-level BPE tokenizer with an end-of-word suffix; others
    are rejected. It is read on the driver only. BOS and EOS tokens are not added, and a special
    token that appears in a text counts as one token. Null, empty and blank texts have 0 tokens.
    Rows are counted independently, and an empty input produces an empty output.
    """
    counter = TokenCounter(json.loads(Path(tokenizer_path).read_text(encoding="utf-8")))

    def count_batch(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(counter.count(texts.fill_null("").to_pylist()), pa.int64())]

    return append_computed_columns(
        docs, text_column, f"`{output}` long", count_batch, SLICE_BYTES
    )


class TokenCounter:
    """Encodes texts as transducer symbols and counts their tokens."""

    def __init__(self, description: dict):
        _check_supported(description)
        model = description["model"]
        self.transducer = CountingTransducer(
            _parse_merges(model["merges"], model["end_of_word_suffix"])
        )
        special = sorted(
            (token["content"] for token in description["added_tokens"]), key=len
        )
        self.special = re.compile("|".join(map(re.escape, reversed(special))) or "(?!)")
        self.classes = np.full(sys.maxunicode + 1, UNSEEN, np.uint8)
        self.lower = np.zeros(sys.maxunicode + 1, np.uint32)

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        # The trailing space separates each text's last word from the next text's first word.
        texts = [f"{self._compose(text)} " for text in texts]
        codepoints = np.frombuffer(
            "".join(texts).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        self._learn(np.unique(codepoints[self.classes[codepoints] == UNSEEN]))
        classes = self.classes[codepoints]
        codepoints = self.lower[codepoints]
        is_word_end = _find_word_ends(codepoints, classes)
        non_space = classes != SPACE

        data = np.frombuffer(
            codepoints.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        widths = (
            (codepoints > 0x7F).astype(np.uint8)
            + (codepoints > 0x7FF)
            + (codepoints > 0xFFFF)
            + 1
        )
        symbols = data.astype(np.uint16)
        symbols[offsets(widths)[1:][is_word_end] - 1] += WORD_END
        lengths = segment_sums(
            widths * non_space, np.array([len(text) for text in texts])
        )
        return self.transducer.count(symbols[data != ord(" ")], lengths)

    def _compose(self, text: str) -> str:
        text = self.special.sub(SINGLE_TOKEN_PLACEHOLDER, text)
        if not unicodedata.is_normalized("NFC", text):
            text = normalizers.NFC().normalize_str(text)
        return text.replace(DOTTED_I, DOTTED_I.lower())

    def _learn(self, codepoints: np.ndarray) -> None:
        """Cache the lowercase form and character class of previously unseen code points."""
        if not len(codepoints):
            return
        lowercase = normalizers.Lowercase()
        splitters = {
            kind: pre_tokenizers.Split(Regex(pattern), "removed")
            for kind, pattern in CLASS_PATTERNS.items()
        }
        for codepoint in codepoints.tolist():
            lower = lowercase.normalize_str(chr(codepoint))
            kind = next(
                (k for k, s in splitters.items() if not s.pre_tokenize_str(lower)),
                OTHER,
            )
            self.classes[codepoint], self.lower[codepoint] = kind, ord(
                " " if kind == SPACE else lower
            )


def _find_word_ends(codepoints: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Return a mask of characters that end a ``WORD_PATTERN`` match, using only local context."""
    is_word_end = (classes != np.roll(classes, -1)) | (classes == NUMBER)
    apostrophes = np.flatnonzero(codepoints == ord("'"))
    apostrophes = apostrophes[classes[apostrophes - 1] != OTHER]
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction, 1):
            matches = matches[codepoints[matches + offset] == ord(letter)]
        is_word_end[matches], is_word_end[matches + len(contraction)] = False, True
    return is_word_end


def _parse_merges(merges: list, suffix: str) -> list[tuple[str, str]]:
    """Parse a tokenizer file's BPE merges, encoding each token as transducer symbols."""
    # Byte-level BPE files store printable bytes as is and map the rest to U+0100 onwards.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    to_bytes = dict(enumerate(non_printable, 0x100))

    def encode_token(token: str) -> str:
        symbols = token.removesuffix(suffix).translate(to_bytes)
        return symbols[:-1] + chr(ord(symbols[-1]) + WORD_END * token.endswith(suffix))

    pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in merges)
    return [(encode_token(left), encode_token(right)) for left, right in pairs]


def _check_supported(description: dict) -> None:
    model = description["model"]
    supported = (
        (description["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and (description["pre_tokenizer"] or {}).get("pretokenizers") == PRE_TOKENIZERS
        and model["type"] == "BPE"
        and model["end_of_word_suffix"]
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(
            t["normalized"] or t["single_word"] for t in description["added_tokens"]
        )
    )
    if not supported:
        raise ValueError(
            "Only a lower-casing byte-level BPE with word ends can be compiled"
        )
