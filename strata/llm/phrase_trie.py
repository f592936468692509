"""Count short phrases in hash containers under a shallow trie of word ids."""

from __future__ import annotations

from itertools import chain, pairwise

import numpy as np

#: A phrase is one to three word ids, packed from the left; id 0 is no word.
WORD_BITS = 21
#: Bits below the part of a phrase that each level tells apart: blocks of 64 first words, first words, second words.
LEVELS = (2 * WORD_BITS + 6, 2 * WORD_BITS, WORD_BITS)
BURST = 4096


class PhraseTrie:
    """Counts of packed phrases; a container takes all phrases that begin alike.

    The first level has an entry for each block of first words. Its container is
    a hash table until it holds over ``BURST`` phrases; then it bursts into a
    level of its own with one container for each first word, and that of a
    frequent word later into one for each second word.
    """

    def __init__(self, level: int = 0) -> None:
        self._level = level
        self._below: dict[int, dict[int, int] | PhraseTrie] = {}
        self.phrases = 0

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Add counts of distinct phrases in ascending order."""
        shift = LEVELS[self._level]
        edges = [*np.flatnonzero(np.diff(phrases >> shift, prepend=-1)).tolist(), len(phrases)]
        keys, times = phrases.tolist(), counts.tolist()
        for start, end in pairwise(edges):
            place = keys[start] >> shift
            below = self._below.get(place)
            if below is None:
                self._below[place] = dict(zip(keys[start:end], times[start:end]))
                self.phrases += end - start
            elif isinstance(below, PhraseTrie):
                self.phrases -= below.phrases
                below.add(phrases[start:end], counts[start:end])
                self.phrases += below.phrases
            else:
                self.phrases -= len(below)
                for phrase, count in zip(keys[start:end], times[start:end]):
                    below[phrase] = below.get(phrase, 0) + count
                self.phrases += len(below)
                if len(below) > BURST and self._level + 1 < len(LEVELS):
                    deeper = PhraseTrie(self._level + 1)
                    deeper.add(*_sorted([below]))
                    self._below[place] = deeper

    def _containers(self) -> list[dict[int, int]]:
        found = []
        for below in self._below.values():
            found += below._containers() if isinstance(below, PhraseTrie) else [below]
        return found

    def take(self, most_left: int) -> tuple[np.ndarray, np.ndarray]:
        """Remove whole subtrees, largest first, until at most ``most_left`` phrases are left.

        Returns their phrases in ascending order, and the counts.
        """
        taken = []
        for place in sorted(self._below, key=lambda place: -_size(self._below[place])):
            if self.phrases <= most_left:
                break
            below = self._below.pop(place)
            self.phrases -= _size(below)
            taken += below._containers() if isinstance(below, PhraseTrie) else [below]
        return _sorted(taken)


def _size(below: dict[int, int] | PhraseTrie) -> int:
    return below.phrases if isinstance(below, PhraseTrie) else len(below)


def _sorted(containers: list[dict[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    total = sum(map(len, containers))
    phrases = np.fromiter(chain.from_iterable(containers), np.int64, total)
    counts = np.fromiter(chain.from_iterable(held.values() for held in containers), np.int64, total)
    order = np.argsort(phrases)
    return phrases[order], counts[order]
