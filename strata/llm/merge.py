"""Merge sorted runs with a loser tree."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any


def merge_runs(runs: Sequence[Sequence[Any]], key: Callable[[Any], Any]) -> Iterator[Any]:
    """Items of all sorted runs in order; equal keys in order of their runs.

    Each inner node of the tree remembers the loser of the match played there,
    so replacing the winner replays one match on each level.
    """
    count = len(runs)
    heads = [iter(run) for run in runs]
    items: list[Any] = [next(head, None) for head in heads]
    # A run that has ended loses to any that has not.
    keys = [(1,) if item is None else (0, key(item), run) for run, item in enumerate(items)]
    losers = [-1] * count

    def play(run: int) -> int:
        """Send a run up the tree; returns the overall winner, or -1 while the tree is being filled."""
        node = (run + count) // 2
        while node:
            if losers[node] < 0:
                losers[node] = run
                return -1
            if keys[losers[node]] < keys[run]:
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = -1
    for run in range(count):
        winner = max(winner, play(run)) if count > 1 else run
    while count and items[winner] is not None:
        yield items[winner]
        items[winner] = next(heads[winner], None)
        keys[winner] = (1,) if items[winner] is None else (0, key(items[winner]), winner)
        winner = play(winner) if count > 1 else winner
