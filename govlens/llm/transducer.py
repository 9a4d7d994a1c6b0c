"""Sorted terms as a minimal acyclic transducer that gives each term its place in the order.

Terms share the states of their common beginnings and endings. Each edge carries the number of terms
that come before all those that go on over it, so the sum along a term's path is its ordinal.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

import numpy as np


class Transducer:
    """States are numbers; an edge's key is 256 * state + byte, and keys are sorted."""

    def __init__(self, keys: np.ndarray, to: np.ndarray, skipped: np.ndarray, final: np.ndarray):
        self.keys, self.to, self.skipped, self.final = keys, to, skipped, final

    @classmethod
    def of(cls, terms: Iterable[bytes]) -> Transducer:
        """Build from distinct terms in ascending order of their bytes.

        States are settled from the end of a term as soon as the next term leaves its path. A state
        that equals an earlier one is replaced by it, which keeps the transducer minimal.
        """
        known: dict[tuple, int] = {}
        keys: list[int] = []
        to: list[int] = []
        skipped: list[int] = []
        final: list[bool] = []
        below: list[int] = []  # terms that end at or after a state

        def settled(ends: bool, edges: list[tuple[int, int]]) -> int:
            alike = (ends, *edges)
            if alike not in known:
                state = known[alike] = len(below)
                count = int(ends)
                for byte, target in edges:
                    keys.append(state << 8 | byte)
                    to.append(target)
                    skipped.append(count)
                    count += below[target]
                final.append(ends)
                below.append(count)
            return known[alike]

        path: list[list] = [[False, []]]
        last = b""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                ends, edges = path.pop()
                path[-1][1].append((last[len(path) - 1], settled(ends, edges)))

        for term in terms:
            shared = len(os.path.commonprefix([last, term]))
            close(shared)
            path.extend([False, []] for _ in term[shared:])
            path[-1][0] = True
            last = term
        close(0)
        settled(*path[0])  # the start has the highest number: no other state equals it or comes later
        return cls(np.array(keys, np.int64), np.array(to, np.int32), np.array(skipped, np.int32), np.array(final, bool))

    def to_bytes(self) -> bytes:
        return b"".join([np.array([len(self.keys), len(self.final)], np.int64).tobytes(), self.keys.tobytes(), self.to.tobytes(),
                         self.skipped.tobytes(), self.final.tobytes()])

    @classmethod
    def from_bytes(cls, data: bytes) -> Transducer:
        edges, states = np.frombuffer(data, np.int64, 2).tolist()
        at = 16 + 8 * edges
        return cls(np.frombuffer(data, np.int64, edges, 16), np.frombuffer(data, np.int32, edges, at),
                   np.frombuffer(data, np.int32, edges, at + 4 * edges), np.frombuffer(data, bool, states, at + 8 * edges))

    def ordinals(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The ordinal of each of the words text[start:end] (bytes), or -1 if it isn't a term. All words advance together, a byte at a time."""
        found = np.full(len(starts), -1, np.int64)
        if not len(self.keys):
            return found
        rows, at, stop = np.arange(len(starts)), starts, ends
        state, total = np.full(len(starts), len(self.final) - 1, np.int64), np.zeros(len(starts), np.int64)
        while len(rows):
            key = state << 8 | text[at]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = self.keys[edge] == key
            edge = edge[on]
            state, total = self.to[edge].astype(np.int64), total[on] + self.skipped[edge]
            rows, at, stop = rows[on], at[on] + 1, stop[on]
            over = at == stop
            accepted = over & self.final[state]
            found[rows[accepted]] = total[accepted]
            rows, at, stop, state, total = (x[~over] for x in (rows, at, stop, state, total))
        return found
