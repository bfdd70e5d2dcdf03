"""One block of the phrase occurrence table, stored as parallel arrays sorted by text segment and position."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.kernels.text import (
    SPACE,
    binary_column,
    get_bytes_and_offsets,
    lengths_to_offsets,
    hash_words,
)
from tillwise.runtime.arrays import run_starts

OCCURRENCES_SCHEMA = "block bigint, gaps binary, slots binary, shard int, first_slot bigint, groups binary, counts binary"
GROUP_COUNTS_SCHEMA = (
    "block bigint, slots binary, groups binary, lang string, phrase string, a bigint"
)

# A group key is a language, `_LANGUAGE_END`, then each word prefixed by a space. These bytes never occur in UTF-8.
_GROUP_END = b"\xff"
_LANGUAGE_END = b"\xfe"
_BREAK = 0xFD
_ESCAPE_SPACES = bytes(range(256)).replace(b" ", _LANGUAGE_END)
_EMPTY_BYTES = b""


class Occurrences(NamedTuple):
    """Dictionary-encoded phrase occurrences: the phrase `groups[slots[i]]` starts at position `places[i]`.

    A position encodes a segment and a word offset as one increasing number: words are numbered consecutively, skipping
    one number after each segment. Two positions differ by 1 if and only if they are adjacent in the same segment.
    """

    places: np.ndarray
    slots: np.ndarray
    groups: pa.Array

    @classmethod
    def of_words(
        cls, langs: pa.Array, texts: pa.Array, breaks: str, blanks: str
    ) -> "Occurrences":
        """Extract all single-word phrases, lowercasing A-Z. `breaks` delimit segments and `blanks` delimit words."""
        translation = bytes.maketrans(
            (breaks + blanks).encode(),
            bytes([_BREAK] * len(breaks) + [SPACE] * len(blanks)),
        )
        data, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(
                texts.cast(pa.binary()), bytes([_BREAK]), _EMPTY_BYTES
            )
        )
        data = np.frombuffer(data.tobytes().translate(translation.lower()), np.uint8)
        in_word = (data != SPACE) & (data != _BREAK)
        ends = np.flatnonzero(~in_word)
        lengths = np.diff(ends, prepend=-1) - 1
        is_break = data[ends] == _BREAK
        non_empty = np.flatnonzero(lengths)
        positions = (
            np.arange(len(non_empty)) + (np.cumsum(is_break) - is_break)[non_empty]
        )

        words = binary_column(
            data[in_word], lengths_to_offsets(lengths[non_empty])
        ).dictionary_encode()
        langs = langs.cast(pa.binary()).dictionary_encode()
        lang = np.repeat(
            langs.indices.to_numpy(), np.diff(np.searchsorted(ends[non_empty], offsets))
        )
        pairs = _concat_pairs(
            langs.dictionary,
            lang,
            words.dictionary,
            words.indices.to_numpy(),
            _LANGUAGE_END + b" ",
        )
        return cls(positions, *pairs)

    @classmethod
    def of_frequent(cls, block: pa.Table, frequent: pa.Table) -> "Occurrences":
        """Semi-join a stored block with the frequent `slots` and `groups` reported by the shards."""
        frequent_slots = _numbers(frequent["slots"])
        slots = _numbers(block["slots"])
        slot_mapping = np.full(slots.max(initial=0) + 1, -1, np.int32)
        slot_mapping[frequent_slots] = np.arange(len(frequent_slots))
        slots = slot_mapping[slots]
        return cls(
            np.cumsum(_numbers(block["gaps"]))[slots >= 0],
            slots[slots >= 0],
            _unpack_groups(frequent["groups"]),
        )

    def extended(self) -> "Occurrences":
        """Extend phrases by one word by merge-joining the occurrences with themselves on adjacent positions.

        Positions are sorted and distinct, so each row can only match the next row.
        """
        left_rows = np.flatnonzero(np.diff(self.places) == 1)
        last_words = pc.list_element(
            pc.split_pattern(self.groups, " ", max_splits=1, reverse=True), 1
        )
        pairs = _concat_pairs(
            self.groups,
            self.slots[left_rows],
            last_words,
            self.slots[left_rows + 1],
            b" ",
        )
        return Occurrences(self.places[left_rows], *pairs)

    def packed(self, block: int, n_shards: int) -> pa.Table:
        """Serialize to `OCCURRENCES_SCHEMA`: one `(gaps, slots)` row, plus partial counts for each non-empty shard.

        Groups are hash-partitioned and renumbered in shard order, so each `(shard, first_slot, groups, counts)` row
        covers consecutive slots. The table is empty if there are no occurrences.
        """
        n_groups = len(self.groups)
        shard = (
            hash_words(self.groups, _ESCAPE_SPACES)[0] % np.uint64(n_shards)
        ).astype(np.int64)
        shard, order = np.divmod(
            np.sort(shard * n_groups + np.arange(n_groups)), n_groups
        )
        slot_mapping = np.empty(n_groups, np.int32)
        slot_mapping[order] = np.arange(n_groups)
        slots = slot_mapping[self.slots]
        bounds = np.append(run_starts(shard), n_groups)
        occurrences = {
            "gaps": [np.diff(self.places, prepend=0).astype(np.int32).tobytes()],
            "slots": [slots.tobytes()],
        }
        partials = {
            "shard": shard[bounds[:-1]].astype(np.int32),
            "first_slot": bounds[:-1],
            "groups": _pack_groups(self.groups.take(order), bounds),
            "counts": binary_column(np.bincount(slots).astype(np.int32), bounds),
        }
        rows = pa.concat_tables(
            [pa.table(occurrences)[:n_groups], pa.table(partials)],
            promote_options="default",
        )
        return rows.add_column(0, "block", [np.full(len(rows), block)])


def aggregate_group_counts(shard: pa.Table, min_count: int) -> pa.Table:
    """Sum a shard's partial counts and return three kinds of `GROUP_COUNTS_SCHEMA` rows.

    `(block, slots, groups)` lists a block's frequent groups, `(lang, phrase, a)` is a frequent group with its count,
    and `(lang, a)` counts all of a language's occurrences in the shard, including infrequent ones.
    """
    encoded, (counts, offsets) = _unpack_groups(
        shard["groups"]
    ).dictionary_encode(), get_bytes_and_offsets(shard["counts"])
    group_ids = encoded.indices.to_numpy()
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(totals, group_ids, counts.view(np.int32).astype(np.int64))

    frequent_idx = np.flatnonzero(totals[group_ids] >= min_count)
    starts = offsets // 4
    bounds = np.searchsorted(frequent_idx, starts)
    slots = frequent_idx + np.repeat(
        shard["first_slot"].to_numpy() - starts[:-1], np.diff(bounds)
    )
    by_block = {
        "block": shard["block"],
        "slots": binary_column(slots.astype(np.int32), bounds),
    }
    by_block = pa.table(
        by_block
        | {
            "groups": _pack_groups(
                encoded.dictionary.take(group_ids[frequent_idx]), bounds
            )
        }
    )

    parts = pc.split_pattern(encoded.dictionary, _LANGUAGE_END)
    lang, padded_phrase = (
        pc.list_element(parts, i).cast(pa.string(), safe=False) for i in (0, 1)
    )
    frequent_groups = np.flatnonzero(totals >= min_count)
    phrase = pc.utf8_slice_codeunits(padded_phrase.take(frequent_groups), 1)
    by_phrase = pa.table(
        {
            "lang": lang.take(frequent_groups),
            "phrase": phrase,
            "a": totals[frequent_groups],
        }
    )
    by_lang = (
        pa.table({"lang": lang, "a": totals})
        .group_by("lang", use_threads=False)
        .aggregate([("a", "sum")])
    )
    tables = [
        by_block.filter(np.diff(bounds) > 0),
        by_phrase,
        by_lang.rename_columns(["lang", "a"]),
    ]
    return pa.concat_tables(tables, promote_options="default")


def _concat_pairs(
    left: pa.Array,
    left_indices: np.ndarray,
    right: pa.Array,
    right_indices: np.ndarray,
    separator: bytes,
) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode `left[left_indices] + separator + right[right_indices]` into slots and distinct groups."""
    pairs, slots = np.unique(
        left_indices.astype(np.int64) << 32 | right_indices, return_inverse=True
    )
    return slots, pc.binary_join_element_wise(
        left.take(pairs >> 32), right.take(pairs & 0xFFFFFFFF), separator
    )


def _numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return get_bytes_and_offsets(column)[0].view(np.int32)


def _pack_groups(groups: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Serialize each run of groups between consecutive `bounds` into one binary value."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(groups, _GROUP_END, _EMPTY_BYTES)
    )
    return binary_column(data, offsets[bounds])


def _unpack_groups(packed: pa.Array | pa.ChunkedArray) -> pa.Array:
    data = get_bytes_and_offsets(packed)[0]
    is_end = data == _GROUP_END[0]
    ends = np.flatnonzero(is_end)
    return binary_column(data[~is_end], np.append(0, ends - np.arange(len(ends))))
