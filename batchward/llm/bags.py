"""BagMinHash signatures and exact similarity for texts represented as bags of word shingles.

A bag (multiset) counts how often each shingle occurs. The similarity of two bags is their weighted
Jaccard index: the sum of the minimum counts divided by the sum of the maximum counts.
"""

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from batchward.llm.vectors import (
    GOLDEN_GAMMA,
    Parts,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    run_sums,
    mix64,
    hash_strings,
)

SIGNATURE_TYPE = np.dtype("<u2")

# Each point is packed into one integer: its time in ticks, then 16 random bits for the signature.
_TAG_BITS = 16
_TICKS = 2.0**30
_NO_POINT = np.iinfo(np.int64).max
_POINTS_PER_PASS = 16384
_CELLS_PER_CHUNK = 49152


@dataclass(frozen=True)
class Bags:
    """Each text's distinct hashed ``shingles`` and their ``weights``, stored as flat arrays.

    ``counts`` holds the number of distinct shingles per text.
    """

    shingles: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, ngram_size: int) -> "Bags":
        """Build bags of lower-cased word n-grams. A text with too few words is one shingle."""
        words = Parts.words(texts)
        padded_lengths = np.where(
            words.counts > 0, np.maximum(words.counts, ngram_size), 0
        )
        text_starts = lengths_to_offsets(padded_lengths)[:-1]
        padded = np.zeros(padded_lengths.sum() + ngram_size, np.uint64)
        hashes = hash_strings(pc.utf8_lower(words.vocabulary))
        padded[concat_ranges(text_starts, words.counts)] = hashes[words.ids]
        window_hashes = padded[:-ngram_size].copy()
        for shift in range(1, ngram_size):
            window_hashes *= GOLDEN_GAMMA
            window_hashes += padded[shift : shift - ngram_size]

        totals = np.maximum(padded_lengths - ngram_size + 1, 0)
        shingles = window_hashes[concat_ranges(text_starts, totals)]
        offsets = lengths_to_offsets(totals)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_run_start = np.zeros(len(shingles) + 1, bool)
        is_run_start[run_starts(shingles)] = is_run_start[offsets] = True
        runs = np.flatnonzero(is_run_start)
        return cls(
            shingles[runs[:-1]], np.diff(runs), np.diff(np.searchsorted(runs, offsets))
        )

    def totals(self) -> np.ndarray:
        """Return the number of shingles per text, including duplicates."""
        return run_sums(self.weights, self.counts)

    def digests(self) -> list[bytes]:
        """Return a 16-byte content hash of each bag."""
        entries = np.column_stack([self.shingles, self.weights.view(np.uint64)])
        bags = np.split(entries, np.cumsum(self.counts)[:-1])
        return [hashlib.blake2b(bag.tobytes(), digest_size=16).digest() for bag in bags]

    def signatures(self, size: int) -> np.ndarray:
        """Compute a BagMinHash (Ertl, 2018) signature of ``size`` values for each bag.

        Two signatures match in each slot with probability equal to their bags' similarity.
        A shingle's weight axis is split into the levels (0, 1], (1, 2], (2, 4] and so on. Each
        level has a Poisson process whose rate is its width, and whose points have a height within
        the level and a signature slot. A slot keeps the earliest point that does not exceed its
        shingle's weight. Unrelated points collide with probability 1/65,536.
        """
        # Process a few bags at a time so that the working arrays fit in the CPU cache.
        chunk_starts = run_starts(
            lengths_to_offsets(self.counts + size)[:-1] // _CELLS_PER_CHUNK
        )
        points = [chunk._earliest_points(size) for chunk in self.split(chunk_starts)]
        return np.concatenate(points).astype(SIGNATURE_TYPE)

    def _earliest_points(self, size: int) -> np.ndarray:
        n_levels = np.frexp(self.weights - 1)[1] + 1
        shingle = np.repeat(np.arange(len(n_levels)), n_levels)
        level = concat_ranges(0, n_levels)
        lower_bound = (1 << level) >> 1
        width = np.maximum(lower_bound, 1)
        # One column per Poisson process, each with an RNG state seeded by shingle and level.
        state = mix64(mix64(self.shingles[shingle]) + level.view(np.uint64))
        bag_ids = np.repeat(np.arange(len(self.counts)), self.counts)[shingle]
        coverage = (self.weights[shingle] - lower_bound) / width
        mean_gap = _TICKS / width
        elapsed = np.zeros(len(state), np.int64)

        earliest = np.full((len(self.counts), size), _NO_POINT)
        while len(state):
            draws = np.arange(
                1, min(_POINTS_PER_PASS // len(state), size) + 2, dtype=np.uint64
            )
            states = state + draws[:, None] * GOLDEN_GAMMA
            bits = mix64(states)
            uniform = ((bits >> np.uint64(40)).view(np.int64) + 0.5) / 2**24
            times = elapsed + np.cumsum(
                (0.5 - np.log(uniform) * mean_gap).astype(np.int64), axis=0
            )
            heights = (bits * GOLDEN_GAMMA >> np.uint64(24)).view(np.int64) / 2**40
            bits = bits.view(np.int64)
            slots = (bits >> _TAG_BITS & 0xFFFFFF) * size >> 24
            points = np.where(
                heights < coverage, times << _TAG_BITS | bits & 0xFFFF, _NO_POINT
            )
            np.minimum.at(
                earliest.reshape(-1), (bag_ids * size + slots).ravel(), points.ravel()
            )
            # Stop a process once it has passed the latest point in its bag's signature.
            active = np.flatnonzero(
                times[-1] <= (earliest.max(axis=1) >> _TAG_BITS)[bag_ids]
            )
            state = states[-1][active]
            elapsed = times[-1][active]
            bag_ids = bag_ids[active]
            coverage = coverage[active]
            mean_gap = mean_gap[active]
        return earliest

    def merge_similar(
        self, clusters: np.ndarray, probes: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return ``clusters`` after merging each probe with all bags of similarity >= ``threshold``.

        Pruning skips most comparisons without missing a match. A pair is skipped if it is already
        in one cluster, or if either bag's total overlap with all other bags is too small.
        """
        _, ids, doc_freq = np.unique(
            self.shingles, return_inverse=True, return_counts=True
        )
        shared = doc_freq[ids] > 1
        ids = ids[shared]
        weights = self.weights[shared]
        counts = run_sums(shared, self.counts)
        starts = lengths_to_offsets(counts)
        totals = self.totals()
        shared_totals = run_sums(weights, counts)
        clusters = clusters.copy()
        probe_weights = np.zeros(len(doc_freq), np.int64)
        pending = np.ones(len(counts), bool)
        for probe in probes.tolist():
            pending[probe] = False
            min_overlap = (totals + totals[probe]) * (
                threshold / (1 + threshold)
            ) - 1e-6
            can_match = np.minimum(shared_totals, shared_totals[probe]) >= min_overlap
            candidates = np.flatnonzero(
                pending & can_match & (clusters != clusters[probe])
            )
            if not len(candidates):
                continue
            probe_idx = slice(*starts[probe : probe + 2])
            candidate_idx = concat_ranges(starts[candidates], counts[candidates])
            probe_weights[ids[probe_idx]] = weights[probe_idx]
            overlap = np.minimum(
                probe_weights[ids[candidate_idx]], weights[candidate_idx]
            )
            probe_weights[ids[probe_idx]] = 0
            matches = candidates[
                run_sums(overlap, counts[candidates]) >= min_overlap[candidates]
            ]
            clusters[np.isin(clusters, clusters[matches])] = clusters[probe]
        return clusters

    def split(self, starts: np.ndarray) -> list["Bags"]:
        """Split the bags into consecutive groups beginning at the indices in ``starts``."""
        offsets = lengths_to_offsets(self.counts)[starts[1:]]
        parts = np.split(self.shingles, offsets), np.split(self.weights, offsets)
        return list(map(Bags, *parts, np.split(self.counts, starts[1:])))
