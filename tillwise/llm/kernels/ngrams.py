"""Extract, sort and gap-encode n-grams, stored as word id matrices with one row per position in the n-gram."""

import numpy as np

from tillwise.llm.kernels.text import lengths_to_offsets

# BOUNDARY marks both the start and the end of a text. UNKNOWN represents all out-of-vocabulary words.
BOUNDARY, UNKNOWN, FIRST_WORD = 0, 1, 2


def extract_ngrams(word_ids: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """Return the n-grams that begin at each text's start marker and at each word, right-padded with `BOUNDARY`."""
    tokens = np.insert(word_ids, lengths_to_offsets(lengths)[:-1], BOUNDARY)
    grams = np.stack([np.roll(tokens, -shift) for shift in range(order)])
    for level in range(2, order):
        grams[level, grams[level - 1] == BOUNDARY] = BOUNDARY
    return grams


def distinct(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in lexicographic order, and the index of each input n-gram among them."""
    size = grams.shape[1]
    index_bits = size.bit_length()
    id_bits = int(grams.max(initial=1)).bit_length()
    ids_per_pass = (64 - index_bits) // id_bits
    # Sorting ids and index packed into one key is stable and several times faster than an argsort.
    order = np.arange(size)
    for stop in range(len(grams), 0, -ids_per_pass):
        key = np.zeros(size, np.int64)
        for word_ids in grams[max(0, stop - ids_per_pass) : stop]:
            key = key << id_bits | word_ids
        key = key[order] << index_bits | np.arange(size)
        key.view(np.uint64).sort()
        order = order[key & ((1 << index_bits) - 1)]
    sorted_grams = grams.take(order, axis=1)
    is_first = np.ones(size, dtype=bool)
    is_first[1:] = (sorted_grams[:, 1:] != sorted_grams[:, :-1]).any(axis=0)
    inverse = np.empty(size, np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_grams.compress(is_first, axis=1), inverse


def cut(grams: np.ndarray, splitters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition sorted n-grams, returning the non-empty shards and their offsets. A splitter starts a shard."""

    def to_sort_keys(matrix: np.ndarray) -> np.ndarray:
        return (
            np.ascontiguousarray(matrix.T, dtype=">u8")
            .view(f"S{8 * len(matrix)}")
            .ravel()
        )

    bounds = np.concatenate(
        [
            [0],
            np.searchsorted(to_sort_keys(grams), to_sort_keys(splitters)),
            [grams.shape[1]],
        ]
    )
    shards = np.flatnonzero(np.diff(bounds))
    return shards, np.append(bounds[shards], grams.shape[1])


def encode_gaps(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Gap-encode each run of distinct sorted n-grams as the levels of a trie.

    A gap of 0 reuses the previous n-gram's node. Any other gap starts a new node and is the delta from the previous
    sibling's id, or from -1 for a first child.
    """
    gaps = np.empty_like(grams)
    new_parent = np.zeros(grams.shape[1] + 1, dtype=bool)
    new_parent[offsets] = True
    new_parent = new_parent[:-1]
    for level, word_ids in enumerate(grams):
        gaps[level] = word_ids - np.where(new_parent, -1, np.roll(word_ids, 1))
        new_parent = gaps[level] > 0
    return gaps


def decode_gaps(gaps: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the output of `encode_gaps` back into n-grams."""
    grams = np.empty_like(gaps)
    first_children = offsets[:-1]
    for level, deltas in enumerate(gaps):
        total = lengths_to_offsets(deltas)
        grams[level] = total[1:] - np.repeat(
            total[first_children] + 1, np.diff(first_children, append=len(deltas))
        )
        first_children = np.flatnonzero(deltas > 0)
    return grams


def find_node_starts(gaps: np.ndarray) -> list[np.ndarray]:
    """Return the indices of the n-grams that start a new node at each level."""
    return [np.flatnonzero(deltas > 0) for deltas in gaps]
