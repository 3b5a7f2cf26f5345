"""One level of a trie as a double array: numpy moves many states at once, each by its own word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class DoubleArray:
    """Edges (state, word) to target.  An edge lies at the first free slot from the hash of its key on, so building takes time in proportion to the edges."""

    owner: np.ndarray
    target: np.ndarray

    @classmethod
    def of(cls, states: np.ndarray, words: np.ndarray, targets: np.ndarray) -> DoubleArray:
        """Edges, each of them once; states and words are above 0."""
        slots = 1 << max(2 * len(states), 1).bit_length()
        trie = cls(np.zeros(slots, np.int64), np.zeros(slots, np.int32))
        keys = key_of(states, words)
        at = trie.first_slot(keys)
        while len(keys):
            free = trie.owner[at] == 0
            trie.owner[at[free]] = keys[free]
            # Of several edges that want a slot, one gets it.
            placed = trie.owner[at] == keys
            trie.target[at[placed]] = targets[placed]
            keys, targets, at = keys[~placed], targets[~placed], (at[~placed] + 1) % slots
        return trie

    def first_slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(65 - len(self.owner).bit_length())).astype(np.int64)

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Where each state gets with its word; 0 without such an edge."""
        keys = key_of(states, words)
        at, found, waiting = self.first_slot(keys), np.zeros(len(keys), np.int64), np.arange(len(keys))
        while len(waiting):
            owner = self.owner[at]
            hit = owner == keys[waiting]
            found[waiting[hit]] = self.target[at[hit]]
            further = ~hit & (owner != 0)
            waiting, at = waiting[further], (at[further] + 1) % len(self.owner)
        return found


def key_of(states: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (states.astype(np.int64) << 32) + words
