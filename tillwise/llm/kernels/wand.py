"""Threshold search over an inverted index using block-max WAND (Ding and Suel, 2011).

Posting lists are split into blocks at the same entry ID boundaries, and each block stores its maximum weight. A shallow
pass sums these maxima for a batch of queries and prunes blocks that cannot reach the threshold. Tighter per-entry
bounds then prune blocks that only passed because their maxima come from different entries. WAND pivoting and scoring
run only on the remaining blocks. Pruning never drops a qualifying entry.
"""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd

from tillwise.runtime.arrays import slice_by_weight, concat_ranges, run_starts

BLOCK_ENTRIES = 16
# Number of block maxima summed per batch in the shallow pass.
SHALLOW_BATCH = 1 << 18
# Bounds and scores are summed in different orders; this keeps rounding error from pruning an entry at the threshold.
_SCORE_TOLERANCE = 1e-9


def build_index(
    terms: np.ndarray, entries: np.ndarray, weights: np.ndarray, is_common: np.ndarray
) -> dict:
    """Build the index arrays from postings in any order. Entry IDs are zero-based.

    For each entry, the total weight of postings flagged `is_common` must be below the search threshold. The shallow
    pass assumes they match instead of scanning their long posting lists, so its cost scales with a query's rare terms.
    """
    vocabulary, term_codes = np.unique(terms, return_inverse=True)
    order = np.lexsort((entries, term_codes))
    term_codes = term_codes[order]
    entries = entries[order]
    weights = weights[order]
    is_common = is_common[order]
    n_blocks = int(entries.max(initial=0)) // BLOCK_ENTRIES + 1
    keys = term_codes * n_blocks + entries // BLOCK_ENTRIES
    starts = run_starts(keys)
    rare_weights = np.where(is_common, 0.0, weights)
    rare_maxima = np.maximum.reduceat(rare_weights, starts)
    rare_idx = np.flatnonzero(rare_maxima)
    common_totals = np.bincount(
        entries[is_common], weights[is_common], n_blocks * BLOCK_ENTRIES
    )
    return {
        "vocabulary": vocabulary,
        "entries": entries,
        "weights": weights,
        "block_keys": keys[starts],
        "block_starts": np.append(starts, len(keys)),
        "block_maxima": np.maximum.reduceat(weights, starts),
        "rare_offsets": np.searchsorted(
            term_codes[starts[rare_idx]], np.arange(len(vocabulary) + 1)
        ),
        "rare_blocks": keys[starts[rare_idx]] % n_blocks,
        "rare_maxima": rare_maxima[rare_idx],
        "rare_places": rare_idx,
        "rare_weights": rare_weights,
        "granted": common_totals.reshape(n_blocks, BLOCK_ENTRIES),
    }


class BlockMaxIndex:
    """Index over the arrays from `build_index`. An entry's score is the sum of its weights for the query's terms."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self._arrays = arrays
        self._vocabulary = pd.Index(arrays["vocabulary"])
        self._n_blocks = len(arrays["granted"])
        self._granted_maxima = arrays["granted"].max(axis=1)
        # Unknown terms have code -1, which indexes the trailing zero.
        self._n_rare_blocks = np.append(np.diff(arrays["rare_offsets"]), 0)

    def search(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield `(query, entry, score)` for every score >= `threshold`. Query i is `words[starts[i]:ends[i]]`."""
        codes = self._vocabulary.get_indexer(words)
        for query, block in self._live_blocks(
            codes, starts, ends, threshold - _SCORE_TOLERANCE
        ):
            for entry, score in self._walk(
                codes[starts[query] : ends[query]], block, threshold - _SCORE_TOLERANCE
            ):
                yield query, entry, score

    def _live_blocks(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int]]:
        arrays = self._arrays
        n_terms = max(len(self._vocabulary), 1)
        rare_positions = np.flatnonzero(self._n_rare_blocks[codes] > 0)
        rare_starts = np.searchsorted(rare_positions, starts)
        counts = np.searchsorted(rare_positions, ends) - rare_starts
        rare_codes = codes[
            rare_positions[np.repeat(rare_starts, counts) + concat_ranges(counts)]
        ]
        pairs = np.sort(
            np.repeat(np.arange(len(starts)), counts) * n_terms + rare_codes
        )
        queries, terms = np.divmod(pairs[run_starts(pairs)], n_terms)

        query_costs = np.bincount(queries, self._n_rare_blocks[terms]).astype(np.int64)
        for query_slice in slice_by_weight(query_costs, SHALLOW_BATCH):
            batch = slice(
                *np.searchsorted(queries, [query_slice.start, query_slice.stop])
            )
            lengths = self._n_rare_blocks[terms[batch]]
            idx = np.repeat(
                arrays["rare_offsets"][terms[batch]], lengths
            ) + concat_ranges(lengths)
            groups, keys = pd.factorize(
                np.repeat(queries[batch], lengths) * self._n_blocks
                + arrays["rare_blocks"][idx]
            )
            query, block = np.divmod(keys, self._n_blocks)
            mask = (
                np.bincount(groups, arrays["rare_maxima"][idx])
                + self._granted_maxima[block]
                >= threshold
            )
            selected = np.flatnonzero(mask[groups])
            mask[mask] = (
                self._best_bounds(
                    block[mask], (np.cumsum(mask) - 1)[groups[selected]], idx[selected]
                )
                >= threshold
            )
            yield from zip(query[mask].tolist(), block[mask].tolist())

    def _best_bounds(
        self, blocks: np.ndarray, candidate_idx: np.ndarray, rare: np.ndarray
    ) -> np.ndarray:
        """Return the maximum per-entry upper bound for each candidate in `blocks`, using its `rare` posting blocks."""
        arrays = self._arrays
        block_idx = self._arrays["rare_places"][rare]
        lengths = (
            arrays["block_starts"][block_idx + 1] - arrays["block_starts"][block_idx]
        )
        posting_idx = np.repeat(
            arrays["block_starts"][block_idx], lengths
        ) + concat_ranges(lengths)
        slots = (
            np.repeat(candidate_idx, lengths) * BLOCK_ENTRIES
            + arrays["entries"][posting_idx] % BLOCK_ENTRIES
        )
        rare_scores = np.bincount(
            slots, arrays["rare_weights"][posting_idx], len(blocks) * BLOCK_ENTRIES
        )
        return (rare_scores.reshape(-1, BLOCK_ENTRIES) + arrays["granted"][blocks]).max(
            axis=1
        )

    def _walk(
        self, codes: np.ndarray, block: int, threshold: float
    ) -> Iterator[tuple[int, float]]:
        arrays = self._arrays
        entries = memoryview(arrays["entries"])
        weights = memoryview(arrays["weights"])
        keys = np.unique(codes[codes >= 0]) * self._n_blocks + block
        idx = np.searchsorted(arrays["block_keys"], keys)
        idx = idx[arrays["block_keys"].take(idx, mode="clip") == keys]
        starts = arrays["block_starts"][idx].tolist()
        stops = arrays["block_starts"][idx + 1].tolist()
        # Each cursor is (current entry, posting offset, block end offset, block maximum).
        cursors = list(
            zip(
                [entries[pos] for pos in starts],
                starts,
                stops,
                arrays["block_maxima"][idx].tolist(),
            )
        )
        while True:
            cursors.sort()
            upper_bound = 0.0
            for pivot, _, _, block_max in cursors:
                upper_bound += block_max
                if upper_bound >= threshold:
                    break
            else:
                return
            if cursors[0][0] == pivot:
                score = sum(
                    weights[pos] for entry, pos, _, _ in cursors if entry == pivot
                )
                if score >= threshold:
                    yield pivot, score
                pivot += 1
            n_before_pivot = bisect_left(cursors, (pivot,))
            cursors[:n_before_pivot] = [
                (entries[next_pos], next_pos, stop, block_max)
                for _, pos, stop, block_max in cursors[:n_before_pivot]
                if (next_pos := bisect_left(entries, pivot, pos, stop)) < stop
            ]
