"""Evolution of a single island between migrations in the grouping genetic algorithm.

The genes are whole bins (Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing", 1996).
A packing is stored as each item's bin id, with ids numbered consecutively from 0.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass

import numpy as np

from batchward.llm.best_fit import best_fit_decreasing

Packing = np.ndarray

_INJECTED_BINS = 12
_EMPTIEST_BINS = 4
_RANDOM_BINS = 24


@dataclass(frozen=True)
class Island:
    """Evolves packings of items with the given ``lengths`` into bins of size ``capacity``."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, population_size: int) -> list[Packing]:
        """Build the initial population from the best-fit-decreasing packing and its mutations.

        This guarantees that the result is never worse than best-fit decreasing.
        """
        baseline = best_fit_decreasing(self.lengths, self.capacity)
        return [baseline, *(self.mutated(baseline) for _ in range(population_size - 1))]

    def cost(self, packing: Packing) -> tuple[int, int]:
        """Return the cost to minimize: the bin count, then how evenly the slack is spread."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def evolved(
        self, packings: list[Packing], population_size: int, n_offspring: int
    ) -> list[Packing]:
        """Generate ``n_offspring`` children and return the ``population_size`` fittest packings.

        Stops early once a packing reaches the lower bound on the number of bins.
        """
        min_bins = -(-int(self.lengths.sum()) // self.capacity)
        # Packings of equal cost are mostly duplicates, so keeping only one preserves diversity.
        population = {self.cost(packing): packing for packing in packings}
        for _ in range(n_offspring):
            ranking = sorted(population)[:population_size]
            if ranking[0][0] == min_bins:
                break
            population = {cost: population[cost] for cost in ranking}
            parent_ranks = self.random.integers(len(ranking), size=(2, 2)).min(axis=1)
            child = self.mutated(
                self.crossed(*(population[ranking[i]] for i in parent_ranks))
            )
            population[self.cost(child)] = child
        return [population[cost] for cost in sorted(population)[:population_size]]

    def crossed(self, host: Packing, donor: Packing) -> Packing:
        """Perform crossover by injecting the donor's fullest bins that the host lacks.

        Host bins that then contain duplicates are removed, and their other items are reinserted
        using best fit.
        """
        loads = self._loads(donor)
        host_bin = np.empty(len(loads), host.dtype)
        host_bin[donor] = host
        new_bins = self.random.permutation(np.unique(donor[host_bin[donor] != host]))
        n_inject = self.random.integers(1, _INJECTED_BINS + 1)
        injected = np.isin(
            donor, new_bins[np.argsort(-loads[new_bins], kind="stable")[:n_inject]]
        )
        child = np.where(np.isin(host, host[injected]), -1, host)
        child[injected] = donor[injected] + host.max() + 1
        return self._completed(child)

    def mutated(self, packing: Packing) -> Packing:
        """Remove the emptiest bins and a slack-weighted random sample, then repack their items."""
        slack = self.capacity - self._loads(packing)
        probabilities = (slack + 1) / (slack + 1).sum()
        removed_bins = [
            np.argsort(-slack, kind="stable")[:_EMPTIEST_BINS],
            self.random.choice(len(slack), _RANDOM_BINS, p=probabilities),
        ]
        child = np.where(np.isin(packing, np.concatenate(removed_bins)), -1, packing)
        unassigned = np.flatnonzero(child < 0)
        for bin_id, items in enumerate(self._full_bins(unassigned), len(slack)):
            child[items] = bin_id
        return self._completed(child)

    def _full_bins(self, items: np.ndarray) -> list[list[int]]:
        """Find disjoint pairs and triples of ``items`` that fill a bin exactly, longest first."""
        by_length = defaultdict(list)
        for item, length in zip(
            items.tolist(), self.lengths[items].tolist(), strict=True
        ):
            by_length[length].append(item)
        second_lengths = [0, *self.random.permutation(list(by_length)).tolist()]
        bins = []
        for first in sorted(self.lengths[items].tolist(), reverse=True):
            for second in second_lengths if by_length[first] else ():
                third = self.capacity - first - second
                if by_length.get(third):
                    required = [first, second, third] if second else [first, third]
                    if all(
                        len(by_length[length]) >= required.count(length)
                        for length in required
                    ):
                        bins.append([by_length[length].pop() for length in required])
                        break
        return bins

    def _completed(self, partial: Packing) -> Packing:
        """Assign items marked -1 using best-fit decreasing, then renumber bins consecutively."""
        loads = self._loads(partial)
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        slack = (self.capacity - loads[open_bins]).tolist()
        slack = sorted(zip(slack, open_bins.tolist(), strict=True))
        unassigned = np.flatnonzero(partial < 0)
        unassigned = unassigned[np.argsort(-self.lengths[unassigned], kind="stable")]
        for new_bin_id, item in enumerate(unassigned.tolist(), len(loads)):
            length = int(self.lengths[item])
            idx = bisect_left(slack, (length, 0))
            remaining, bin_id = (
                slack.pop(idx) if idx < len(slack) else (self.capacity, new_bin_id)
            )
            partial[item] = bin_id
            insort(slack, (remaining - length, bin_id))
        return (np.cumsum(np.bincount(partial) > 0, dtype=np.int32) - 1)[partial]

    def _loads(self, packing: Packing) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)
