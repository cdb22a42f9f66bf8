"""K-way merge using a loser tree (tournament tree), with one comparison per tree level."""

from collections.abc import Iterable, Iterator, Sequence


def merge[Item](runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted `runs` into a single sorted iterator. Items must not be None.

    Run r is leaf len(runs) + r of a binary tree whose internal nodes store the loser of each
    comparison. The next item from the winning run is then compared only with the losers on its
    path to the root.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(heads)
    losers = [0] * num_runs

    def precedes(i: int, j: int) -> bool:
        return heads[i] is not None and (heads[j] is None or heads[i] < heads[j])

    def build_tree(node: int) -> int:
        if node >= num_runs:
            return node - num_runs
        left = build_tree(2 * node)
        right = build_tree(2 * node + 1)
        winner, losers[node] = (right, left) if precedes(right, left) else (left, right)
        return winner

    winner = build_tree(1)
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = winner + num_runs
        while node := node // 2:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
