"""A double-array trie over bytes (Aoe, 1989), with search vectorised across start positions."""

from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np

NOT_FOUND = -1


class DoubleArray(NamedTuple):
    """A trie in which state s has a child for byte b at ``base[s] + b`` if ``check[base[s] + b] == s``.

    ``value`` holds the key's value at terminal states and ``NOT_FOUND`` elsewhere.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> "DoubleArray":
        """Build the trie, assigning each state the first base at which all of its child slots are free."""
        occupied = bytearray(b"\x01")
        bases = {}
        checks = {}
        values = {}
        stack = [(0, 0, sorted(entries))]
        first_free = 1
        frontier = 1
        while stack:
            state, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                values[state] = entries[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            occupied.extend(bytes(max(occupied.rfind(1) + 1024 - len(occupied), 0)))
            min_byte, first_free = min(children), occupied.find(0, first_free)
            # Single children fill gaps. Multiple children rarely fit a gap, so their search starts at the frontier.
            slot = occupied.find(
                0, max(min_byte, first_free if len(children) == 1 else frontier)
            )
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.find(0, slot + 1)
            bases[state], frontier = slot - min_byte, max(frontier, slot)
            for byte, group in children.items():
                child = bases[state] + byte
                occupied[child], checks[child] = 1, state
                stack.append((child, depth + 1, group))

        def to_dense(sparse: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied) + 256, default, np.int32)
            array[list(sparse)] = list(sparse.values())
            return array

        return cls(
            to_dense(bases, 0), to_dense(checks, NOT_FOUND), to_dense(values, NOT_FOUND)
        )

    def occurrences(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and value of every key occurrence in ``data``, shortest keys first.

        A match that starts at position i must end at or before ``limits[i]``.
        """
        starts = np.arange(len(data), dtype=np.int32)
        states = np.zeros(len(data), np.int32)
        matches = [(starts[:0], starts[:0], states[:0])]
        depth = 0
        while len(starts):
            children = self.base[states] + data[starts + depth]
            has_child = self.check[children] == states
            starts = starts[has_child]
            states = children[has_child]
            depth = depth + 1
            is_terminal = self.value[states] != NOT_FOUND
            matches.append(
                (
                    starts[is_terminal],
                    starts[is_terminal] + depth,
                    self.value[states[is_terminal]],
                )
            )
            in_bounds = starts + depth < limits[starts]
            starts = starts[in_bounds]
            states = states[in_bounds]
        return tuple(np.concatenate(column) for column in zip(*matches, strict=True))
