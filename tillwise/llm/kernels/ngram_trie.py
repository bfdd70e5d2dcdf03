"""One shard of the n-gram trie: a contiguous range of the sorted n-grams, together with their prefix nodes.

Level n holds the nodes for prefixes of n + 1 words:

- `keys`, Elias-Fano: each node's word id plus one, added to the last key of the preceding contexts. Keys therefore
  increase across the whole level, and a word is found by a successor search relative to its context;
- `pointers`, Elias-Fano: the offset of each node's children in the next level;
- `probabilities`, one byte: the discounted probability of the node's word given its context;
- `backoffs`, one byte: the node's backoff weight, i.e. the probability mass reserved for the lower-order context.

The first level stores exact cumulative `counts` instead of probabilities.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from tillwise.llm.kernels import elias_fano, ngrams
from tillwise.llm.kernels.elias_fano import EliasFano
from tillwise.llm.kernels.text import lengths_to_offsets

CERTAIN, IMPOSSIBLE = 0, 255
ABSENT = -1
# Search in batches small enough for the working arrays to fit in the CPU cache.
_SEARCH_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class Quantizer:
    """Quantizes probabilities down to 10 ** -`decades` to one byte, most precisely near 1, where most mass lies."""

    decades: float

    def encode(self, probabilities: np.ndarray) -> np.ndarray:
        scaled_neg_log = np.clip(-np.log10(probabilities) / self.decades, 0, 1)
        return np.rint(np.sqrt(scaled_neg_log) * (IMPOSSIBLE - 1)).astype(np.uint8)

    def codebook(self) -> np.ndarray:
        return np.append(
            10 ** (-self.decades * np.linspace(0, 1, IMPOSSIBLE) ** 2), 0.0
        )


def summarize_shard(
    gaps: np.ndarray, counts: np.ndarray
) -> tuple[list[dict], list[dict]]:
    """Compute the statistics that must be aggregated across shards for smoothing.

    The first and last context of a level may span shards. Each such boundary node is reported with its count and its
    number of non-boundary children. Among the other n-grams, those seen once or twice are counted by length. An
    n-gram with count 0 is a placeholder: it belongs to another shard and is only included to provide its contexts.
    """
    grams = ngrams.decode_gaps(gaps, np.array([0, len(counts)]))
    levels = ngrams.find_node_starts(gaps)
    boundary_nodes = [sorted({0, len(starts) - 1}) for starts in levels[:-1]] + [
        np.flatnonzero(counts == 0)
    ]
    boundaries, rare_counts = [], []
    for level, (starts, totals) in enumerate(zip(levels, _node_counts(levels, counts))):
        interior = np.delete(totals, boundary_nodes[level])
        rare_counts += [
            {"length": level + 1, "count": n, "n_grams": int((interior == n).sum())}
            for n in (1, 2)
        ]
        for node in boundary_nodes[level] if level + 1 < len(levels) else ():
            begin, end = np.searchsorted(
                levels[level + 1], np.append(starts, len(counts))[node : node + 2]
            )
            children = (
                end
                - begin
                - sum(begin <= child < end for child in boundary_nodes[level + 1])
            )
            context = grams[: level + 1, starts[node]].tolist()
            boundaries.append(
                {
                    "node": node,
                    "context": context,
                    "count": int(totals[node]),
                    "children": int(children),
                }
            )
    return boundaries, rare_counts


def build_shard_arrays(
    gaps: np.ndarray,
    counts: np.ndarray,
    boundaries: Sequence[Mapping],
    discounts: Sequence[float],
    quantizer: Quantizer,
) -> dict[str, np.ndarray]:
    """Build a shard's arrays with absolute discounting. `boundaries` holds its boundary nodes' cross-shard totals."""
    levels = ngrams.find_node_starts(gaps)
    totals = list(_node_counts(levels, counts))
    pointers = [
        np.append(np.flatnonzero(parent[starts] > 0), len(starts))
        for parent, starts in zip(gaps, levels[1:])
    ]
    child_counts = [np.diff(offsets) for offsets in pointers]
    for boundary in boundaries:
        totals[boundary["level"]][boundary["node"]] = boundary["count"]
        child_counts[boundary["level"]][boundary["node"]] = boundary["children"]

    arrays = {"counts": elias_fano.encode(lengths_to_offsets(totals[0]))}
    for level, starts in enumerate(levels):
        arrays[f"keys{level}"] = elias_fano.encode(
            lengths_to_offsets(gaps[level][starts])
        )
    for level, discount in enumerate(discounts):
        context_totals = np.repeat(totals[level], np.diff(pointers[level]))
        arrays[f"pointers{level}"] = elias_fano.encode(pointers[level])
        arrays[f"backoffs{level}"] = quantizer.encode(
            discount * child_counts[level] / totals[level]
        )
        arrays[f"probabilities{level + 1}"] = quantizer.encode(
            (totals[level + 1].clip(1) - discount) / context_totals
        )
    return arrays


class TrieShard:
    """Searches the arrays from `build_shard_arrays` in place."""

    def __init__(self, arrays: Mapping[str, np.ndarray]):
        self._codes = arrays
        self._sequences = {
            name: EliasFano(data)
            for name, data in arrays.items()
            if data.dtype == np.uint64
        }

    def find(self, gaps: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Map each node of the gap-encoded n-gram runs to its index in this shard or `ABSENT`, level by level."""
        grams = ngrams.decode_gaps(gaps, offsets)
        found = []
        for level, starts in enumerate(ngrams.find_node_starts(gaps)):
            word_ids = grams[level][starts]
            parents = (
                found[-1][np.cumsum(gaps[level - 1][starts] > 0) - 1]
                if level
                else np.zeros_like(word_ids)
            )
            nodes = np.full(len(word_ids), ABSENT)
            candidates = np.flatnonzero(parents != ABSENT)
            for batch_start in range(0, len(candidates), _SEARCH_BATCH_SIZE):
                batch = candidates[batch_start : batch_start + _SEARCH_BATCH_SIZE]
                nodes[batch] = self._child(level, parents[batch], word_ids[batch])
            found.append(nodes)
        return found

    def counts(self, nodes: np.ndarray) -> np.ndarray:
        """Return the training count of each unigram node, or 0 if it is absent."""
        counts = np.zeros(len(nodes), np.int64)
        found = nodes != ABSENT
        counts[found] = self._sequences["counts"].at(
            nodes[found] + 1
        ) - self._sequences["counts"].at(nodes[found])
        return counts

    def probabilities(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """Return the nodes' quantized probabilities. An unseen n-gram gets the code for probability 0."""
        return self._codes_of(f"probabilities{level}", nodes, IMPOSSIBLE)

    def backoffs(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """Return the nodes' quantized backoff weights. An unseen context gets the code for weight 1."""
        return self._codes_of(f"backoffs{level}", nodes, CERTAIN)

    def _child(
        self, level: int, parents: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        keys = self._sequences[f"keys{level}"]
        if level:
            pointers = self._sequences[f"pointers{level - 1}"]
            base = keys.at(pointers.at(parents))
            end = pointers.at(parents + 1)
        else:
            base, end = 0, keys.size
        # The keys start with a zero, so the key at a context's pointer is the last one before its children.
        index, is_match = keys.successor(base + word_ids + 1)
        return np.where(is_match & (index <= end), index - 1, ABSENT)

    def _codes_of(self, name: str, nodes: np.ndarray, default: int) -> np.ndarray:
        codes = np.full(len(nodes), default, np.uint8)
        found = np.flatnonzero(nodes != ABSENT)
        codes[found] = self._codes[name][nodes[found]]
        return codes


def _node_counts(levels: list[np.ndarray], counts: np.ndarray) -> Iterator[np.ndarray]:
    prefix_sums = lengths_to_offsets(counts)
    return (np.diff(prefix_sums[starts], append=prefix_sums[-1]) for starts in levels)
