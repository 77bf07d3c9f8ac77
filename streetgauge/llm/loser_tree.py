"""K-way merge using a loser tree (Knuth, The Art of Computer Programming, section 5.4.1)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


def merge_runs(runs: Sequence[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs, buffering one item per run and making one comparison per tree level for each item.

    The merge is stable: ties are broken in favour of the earlier run.
    """
    iterators = [iter(run) for run in runs]
    n_runs = len(runs)

    def next_entry(run_index: int) -> tuple[bool, tuple, int]:
        item = next(iterators[run_index], None)
        return item is None, item or (), run_index

    # Node n compares its children 2n and 2n + 1. The leaves, one per run, start at index ``n_runs``.
    winners = [None] * n_runs + [next_entry(run_index) for run_index in range(n_runs)]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    is_exhausted, item, run_index = winners[1] if n_runs else (True, (), 0)
    while not is_exhausted:
        yield item
        entry = next_entry(run_index)
        node = (n_runs + run_index) // 2
        while node:
            if losers[node] < entry:
                losers[node], entry = entry, losers[node]
            node //= 2
        is_exhausted, item, run_index = entry
