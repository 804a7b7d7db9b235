"""A double-array trie (Aoe, 1989) with vectorized search from multiple start positions."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from itertools import groupby
from operator import itemgetter

import numpy as np

ALPHABET = 256
NONE = -1


class DoubleArrayTrie:
    """A trie that maps byte strings to integer values.

    A node's child for a byte is at index ``base[node] + byte``, provided ``check[index] == node``.
    """

    def __init__(self, values: Mapping[bytes, int]):
        base, check, value = {}, {}, {}
        occupied = bytearray(b"\1" * ALPHABET)
        queue = deque([(0, 0, sorted(values))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[node], keys = values[keys[0]], keys[1:]
            branches = {
                byte: list(group) for byte, group in groupby(keys, itemgetter(depth))
            }
            if branches:
                base[node] = _allocate_base(occupied, list(branches))
            for byte, group in branches.items():
                check[base[node] + byte] = node
                queue.append((base[node] + byte, depth + 1, group))

        def to_array(entries: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied) + ALPHABET, default, np.int32)
            array[list(entries)] = list(entries.values())
            return array

        self.base = to_array(base, 0)
        self.check = to_array(check, NONE)
        self.value = to_array(value, NONE)

    def find_all(
        self, data: np.ndarray, starts: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and value of every match that begins at one of ``starts``.

        ``boundaries`` is a mask of positions no match may cross. It must include the end of the data.
        """
        matches = [(starts[:0], starts[:0], self.value[:0])]
        nodes = np.zeros(len(starts), np.int32)
        ends = starts
        while len(nodes):
            children = self.base[nodes] + data[ends]
            valid = np.flatnonzero(self.check[children] == nodes)
            nodes = children[valid]
            starts = starts[valid]
            ends = ends[valid] + 1
            values = self.value[nodes]
            terminal = np.flatnonzero(values != NONE)
            active = np.flatnonzero(~boundaries[ends])
            matches.append((starts[terminal], ends[terminal], values[terminal]))
            nodes = nodes[active]
            starts = starts[active]
            ends = ends[active]
        return tuple(np.concatenate(column) for column in zip(*matches, strict=True))


def _allocate_base(occupied: bytearray, labels: list[int]) -> int:
    """Reserve free slots for ``labels``, given in ascending order, and return their base offset."""
    # A single child takes the first free slot; nodes with more search only the sparse tail.
    slot = 0 if len(labels) == 1 else max(len(occupied) - 4 * ALPHABET, 0)
    while True:
        slot = occupied.find(0, slot)
        if slot < 0:
            slot = len(occupied)
        occupied.extend(bytes(max(slot + ALPHABET - len(occupied), 0)))
        base = slot - labels[0]
        if not any(occupied[base + label] for label in labels):
            for label in labels:
                occupied[base + label] = 1
            return base
        slot += 1
