"""Byte-pair encoding (BPE) token counting with a deterministic finite-state transducer.

A symbol is a byte, plus ``WORD_END`` if it ends a word. A state is the word suffix whose
tokenization can still change with further input. Merges have bounded lookback, so the state set is
finite (Berglund and van der Merwe, 2023), but far too large to enumerate. Transitions are
therefore compiled lazily and cached in a lookup table.

Texts are split into fixed-size chunks regardless of word boundaries, and all chunks are processed
as one vectorized batch. Each chunk yields a map from entry state to exit state and token count.
A parallel scan composes the maps.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate, pairwise

import numpy as np

from holdfast.llm.tasks import offsets, concat_ranges

WORD_END = 256
PADDING = 512
SYMBOL_BITS = 10
COUNT_BITS = 10
START = 0

CHUNK_SIZE = 256
LOOKBACK = 24
STATE_BITS = 32

TABLE_BITS = 22
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
MAX_TRANSITIONS = 1 << 20


class CountingTransducer:
    """BPE token counter built from merges in rank order. Tokens are strings of ``chr(symbol)``."""

    def __init__(self, merges: Sequence[tuple[str, str]]):
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = [left + right for left, right in merges]
        self.prefixes = {
            token[:end] for token in tokens for end in range(2, len(token) + 1)
        }
        self.prefixes.update(map(chr, range(WORD_END)))
        self.transitions: dict[int, int] = {}

    def count(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the token count of each text, given the concatenated symbols of all texts."""
        if not 0 < len(self.transitions) < MAX_TRANSITIONS:
            self._start_afresh()
        n_chunks = lengths // CHUNK_SIZE + 1
        chunk_offsets = offsets(n_chunks)[:-1]
        chunks = np.full((n_chunks.sum(), CHUNK_SIZE), PADDING, np.uint16)
        chunks.reshape(-1)[concat_ranges(chunk_offsets * CHUNK_SIZE, lengths)] = symbols
        entries, exits, counts = self._chunk_maps(chunks)

        # Pointer jumping: after r passes an entry composes 2^r maps, or all remaining in its text.
        sentinel = len(entries)
        is_last = chunks[entries >> STATE_BITS, -1] == PADDING
        next_idx = np.append(
            np.where(is_last, sentinel, np.searchsorted(entries, exits)), sentinel
        )
        counts = np.append(counts, 0)
        for _ in range(int(n_chunks.max(initial=1) - 1).bit_length()):
            counts = counts + counts[next_idx]
            next_idx = next_idx[next_idx]
        return counts[np.searchsorted(entries, chunk_offsets << STATE_BITS | START)]

    def _chunk_maps(
        self, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted (chunk, state) entry keys with their exit keys and token counts.

        A chunk's entry state is predicted from the preceding symbols, and is exact if they contain
        a word end. Each map is then extended to cover every exit state of the previous chunk.
        """
        chunk_ids = np.arange(len(chunks))
        predicted_states, _ = self._run(
            chunks[chunk_ids - 1, -LOOKBACK:], np.full(len(chunks), START)
        )
        word_end_chunks = np.flatnonzero((chunks >= WORD_END).any(axis=1))
        word_spans = (
            word_end_chunks[np.searchsorted(word_end_chunks, chunk_ids)] - chunk_ids + 1
        )

        entries = exits = counts = np.zeros(0, np.int64)
        pending = chunk_ids << STATE_BITS | predicted_states
        max_fanout = 1
        while len(pending):
            chunk_idx, states = np.divmod(pending, 1 << STATE_BITS)
            states, emitted = self._run(chunks[chunk_idx], states)
            new_exits = (chunk_idx + 1) << STATE_BITS | states
            entries = np.append(entries, pending)
            exits = np.append(exits, new_exits)
            counts = np.append(counts, emitted)
            missing = np.setdiff1d(new_exits[chunk_idx + 1 < len(chunks)], entries)
            # A repeating pattern revisits states, so speculate on them in the word's later chunks.
            chunk_idx, states = np.divmod(missing, 1 << STATE_BITS)
            fanout = np.minimum(word_spans[chunk_idx], max_fanout)
            pending = concat_ranges(chunk_idx, fanout) << STATE_BITS | np.repeat(
                states, fanout
            )
            pending = np.setdiff1d(pending, entries)
            max_fanout = min(2 * max_fanout, len(chunks))
        order = np.argsort(entries)
        return entries[order], exits[order], counts[order]

    def _run(
        self, rows: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of symbols from its initial state; return final states and token counts."""
        states = states.astype(np.uint32)
        counts = np.zeros(len(rows), np.uint32)
        for symbols in np.ascontiguousarray(rows.T):
            keys = states << SYMBOL_BITS | symbols
            slots = (keys * HASH_MULTIPLIER >> (32 - TABLE_BITS)).astype(np.intp)
            cached = self.table.take(slots).view(np.uint32).reshape(-1, 2)
            misses = np.flatnonzero(cached[:, 0] != keys)
            if len(misses):
                cached[misses, 0] = keys[misses]
                cached[misses, 1] = [
                    self._transition(key) for key in keys[misses].tolist()
                ]
                self.table[slots[misses]] = cached[misses].view(np.uint64)[:, 0]
            states = cached[:, 1] >> COUNT_BITS
            counts += cached[:, 1] & ((1 << COUNT_BITS) - 1)
        return states.astype(np.int64), counts.astype(np.int64)

    def _start_afresh(self) -> None:
        """Reset the compiled states and transition caches to bound memory use for any input."""
        self.tails, self.states, self.boundaries = [""], {"": START}, {}
        self.transitions = {START << SYMBOL_BITS | PADDING: START << COUNT_BITS}
        # Direct-mapped cache of (key, transition) pairs; hash collisions fall back to the dict.
        self.table = np.full(1 << TABLE_BITS, np.iinfo(np.uint64).max, np.uint64)

    def _transition(self, key: int) -> int:
        if key not in self.transitions:
            state, symbol = divmod(key, 1 << SYMBOL_BITS)
            suffix, emitted = self._settle(self.tails[state] + chr(symbol))
            if suffix not in self.states:
                self.states[suffix] = len(self.tails)
                self.tails.append(suffix)
            self.transitions[key] = self.states[suffix] << COUNT_BITS | emitted
        return self.transitions[key]

    def _settle(self, word: str) -> tuple[str, int]:
        """Return a partial word's pending suffix and the number of finalized tokens before it.

        For any continuation, some token contains the last symbol, and the text before that token
        is encoded independently. A boundary is final if it exists for every start of that token.
        """
        if ord(word[-1]) >= WORD_END:
            return "", len(self._merge(word))
        final_ends = None
        for start in range(len(word)):
            if word[start:] in self.prefixes:
                prefix = word[:start]
                if prefix not in self.boundaries:
                    self.boundaries[prefix] = tuple(
                        accumulate(map(len, self._merge(prefix)))
                    )
                ends = self.boundaries[prefix]
                final_ends = (
                    ends
                    if final_ends is None
                    else [end for end in final_ends if end in ends]
                )
                if not final_ends:
                    return word, 0
        return word[final_ends[-1] :], len(final_ends)

    def _merge(self, word: str) -> list[str]:
        """Apply BPE merges, lowest rank first, breaking ties by leftmost position."""
        tokens, get_rank = list(word), self.ranks.get
        ranks = [get_rank(pair, math.inf) for pair in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) < math.inf:
            idx = ranks.index(min_rank)
            tokens[idx] += tokens.pop(idx + 1)
            del ranks[idx]
            if idx:
                ranks[idx - 1] = get_rank((tokens[idx - 1], tokens[idx]), math.inf)
            if idx < len(ranks):
                ranks[idx] = get_rank((tokens[idx], tokens[idx + 1]), math.inf)
        return tokens
