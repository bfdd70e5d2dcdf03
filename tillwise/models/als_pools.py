"""ALS tasks that minimize shuffling of user vectors, for datasets where users far outnumber items.

A pool is a large block of users, packed in parts. It receives all item vectors, solves its parts sequentially, and
pre-aggregates its users' contributions to each item's normal equations, so its shuffle output scales with the catalog
rather than the number of users. Only pairs with confidence other than 1 need more than a vector sum. Heavy items have
many such pairs and receive the sum of their outer products; for other items, raw `(vector, weight)` rows are smaller.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwise.models import least_squares
from tillwise.models.als_blocks import GRAM, VECTORS, BlockSolver, build_message_table
from tillwise.runtime.arrays import to_matrix, unpack_row

PULLS, TRIANGLES, LINES = range(3, 6)


@dataclass(frozen=True)
class UserPools:
    """Task functions for user pools. Pools use the block ids of `side`, which also packs their parts."""

    side: BlockSolver

    def step(self, pool_id: int, parts: pa.Table, messages: pa.Table) -> pa.Table:
        """Solve the pool's users and send their partial aggregates to the item blocks."""
        catalog = _ItemVectorIndex(self.side, pool_id, messages)
        (n_items, n_factors), dtype = catalog.vectors.shape, self.side.dtype
        is_heavy = np.zeros(n_items, bool)
        for pairs in _iter_parts(parts.select(["part", "partners", "partner_heavy"])):
            is_heavy[catalog.rows_of(pairs["partners"])] = pairs["partner_heavy"]

        seen, gram, rhs = (
            np.zeros(n_items, bool),
            np.zeros((n_factors, n_factors)),
            np.zeros((n_items, n_factors + 1)),
        )
        triangles = np.zeros((is_heavy.sum(), n_factors * (n_factors + 1) // 2), dtype)
        heavy_idx = np.cumsum(is_heavy) - 1
        outgoing = []
        for pairs in _iter_parts(parts):
            user_vectors, _ = catalog.solve(pairs)
            gram += least_squares.gram_matrix(user_vectors)
            order = np.argsort(
                pairs["partner"].astype(np.min_scalar_type(len(pairs["partners"]))),
                kind="stable",
            )
            item = catalog.rows_of(pairs["partners"])[pairs["partner"][order]]
            user = pairs["member"][order]
            weight = pairs["weight"][order]
            seen[item], is_non_unit = True, np.abs(weight) != 1
            is_agg = is_non_unit & is_heavy[item]
            is_raw = is_non_unit & ~is_heavy[item]
            least_squares.accumulate_rhs(
                rhs, user_vectors, item[~is_raw], user[~is_raw], weight[~is_raw]
            )
            least_squares.accumulate_upper_triangles(
                triangles,
                user_vectors,
                heavy_idx[item[is_agg]],
                user[is_agg],
                weight[is_agg],
            )
            raw_pairs = np.column_stack(
                [user_vectors[user[is_raw]], weight[is_raw].astype(dtype)]
            )
            outgoing += catalog.sent_home(LINES, pairs["part"], item[is_raw], raw_pairs)
        outgoing += catalog.sent_home(
            PULLS, pool_id, np.flatnonzero(seen), rhs[seen].astype(dtype)
        )
        outgoing += catalog.sent_home(
            TRIANGLES, pool_id, np.flatnonzero(is_heavy), triangles
        )
        gram_messages = [
            (dest, GRAM, pool_id, b"", gram.tobytes())
            for dest in self.side.blocks_beside(pool_id)
        ]
        return pa.concat_tables([*outgoing, build_message_table(gram_messages)])

    def finish(self, pool_id: int, parts: pa.Table, messages: pa.Table) -> pa.Table:
        """Solve the pool and return rows with the same schema as `BlockSolver.finish`."""
        catalog = _ItemVectorIndex(self.side, pool_id, messages)
        results = [(catalog.ids[:0], catalog.vectors[:0], np.zeros(0))]
        results += [
            (pairs["members"], *catalog.solve(pairs)) for pairs in _iter_parts(parts)
        ]
        return pa.concat_tables(
            self.side.as_rows(pool_id, *result, catalog.penalty) for result in results
        )


@dataclass(frozen=True)
class ItemBlocks:
    """Task functions for the item blocks used with `UserPools`. These blocks store no interaction pairs."""

    side: BlockSolver

    def announce(self, block_id: int, vectors: pa.Table) -> pa.Table:
        """Build messages from existing `(id, factors)` vectors."""
        return self._send(
            block_id,
            vectors["id"].to_numpy(),
            to_matrix(vectors["factors"], self.side.dtype),
        )

    def step(self, block_id: int, messages: pa.Table) -> pa.Table:
        """Solve the block and return the outgoing messages for its updated vectors."""
        return self._send(block_id, *self._solve(block_id, messages)[:2])

    def finish(self, block_id: int, messages: pa.Table) -> pa.Table:
        """Solve the block and return rows with the same schema as `BlockSolver.finish`."""
        return self.side.as_rows(block_id, *self._solve(block_id, messages))

    def _send(self, block_id: int, ids: np.ndarray, vectors: np.ndarray) -> pa.Table:
        content = VECTORS, block_id, ids.astype(np.int64).tobytes(), vectors.tobytes()
        return build_message_table(
            [(pool_id, *content) for pool_id in self.side.blocks_beside(block_id)]
        )

    def _solve(self, block_id: int, messages: pa.Table) -> tuple:
        spec = self.side.spec_of(block_id)
        dtype = self.side.dtype
        received = _group_by_kind(messages)
        n_factors = spec.factors
        gram = sum(np.frombuffer(payload) for *_, payload in received[GRAM]).reshape(
            n_factors, n_factors
        )
        penalty = spec.regularization * np.trace(gram)
        gram = gram + spec.regularization * np.eye(n_factors)

        ids, rhs = _sum_messages_by_id(received[PULLS], n_factors + 1, dtype)
        raw_ids, raw_pairs = _concat_messages(received[LINES], n_factors + 1, dtype)
        order = np.argsort(raw_ids, kind="stable")
        pairs = np.searchsorted(ids, raw_ids[order]), order, raw_pairs[order, -1]
        vectors, loss = least_squares.solve_rows(
            gram, raw_pairs[:, :-1], *pairs, len(ids), rhs
        )
        heavy_ids, triangles = _sum_messages_by_id(
            received[TRIANGLES], n_factors * (n_factors + 1) // 2, dtype
        )
        rows = np.searchsorted(ids, heavy_ids)
        vectors[rows], loss[rows] = least_squares.solve_normal_equations(
            gram, triangles, rhs[rows]
        )
        return ids, vectors, loss, penalty


class _ItemVectorIndex:
    """The item vectors received by a pool, sorted by id."""

    def __init__(self, side: BlockSolver, pool_id: int, messages: pa.Table):
        spec = side.spec_of(pool_id)
        received = _group_by_kind(messages)[VECTORS]
        ids, vectors = _concat_messages(received, spec.factors, side.dtype)
        block_ids = np.repeat(
            [sender for sender, _, _ in received],
            [len(msg_ids) for _, msg_ids, _ in received],
        )
        order = np.argsort(ids)
        self.ids = ids[order]
        self.vectors = vectors[order]
        self._homes = block_ids[order]
        gram = least_squares.gram_matrix(self.vectors)
        self.penalty = spec.regularization * np.trace(gram)
        self._gram = gram + spec.regularization * np.eye(spec.factors)

    def rows_of(self, ids: np.ndarray) -> np.ndarray:
        if not np.isin(ids, self.ids, assume_unique=True).all():
            raise ValueError("Every item of the interactions needs a vector.")
        return np.searchsorted(self.ids, ids)

    def solve(self, pairs: dict) -> tuple[np.ndarray, np.ndarray]:
        """Return the vector and loss of each user in a part."""
        items = self.vectors[self.rows_of(pairs["partners"])]
        n_users = len(pairs["members"])
        return least_squares.solve_rows(
            self._gram,
            items,
            pairs["member"],
            pairs["partner"],
            pairs["weight"],
            n_users,
        )

    def sent_home(
        self, kind: int, sender: int, rows: np.ndarray, payload: np.ndarray
    ) -> Iterator[pa.Table]:
        """Yield messages routing each `payload` row to its item's block. `rows` holds the items' catalog indices."""
        dest_blocks = self._homes[rows]
        for dest in np.unique(dest_blocks):
            mask = dest_blocks == dest
            yield build_message_table(
                [
                    (
                        dest,
                        kind,
                        sender,
                        self.ids[rows[mask]].tobytes(),
                        payload[mask].tobytes(),
                    )
                ]
            )


def _iter_parts(parts: pa.Table) -> Iterator[dict]:
    part_ids = parts["part"].to_numpy()
    return (
        unpack_row(parts.slice(i, 1)) | {"part": part_ids[i]}
        for i in np.argsort(part_ids)
    )


def _group_by_kind(messages: pa.Table) -> dict[int, list]:
    """Group `(sender, ids, payload)` by kind, sorted by sender so that task retries produce bit-identical sums."""
    received = defaultdict(list)
    for kind, sender, ids, payload in zip(
        *messages.select(["kind", "sender", "ids", "numbers"]).columns
    ):
        received[kind.as_py()].append(
            (
                sender.as_py(),
                np.frombuffer(ids.as_buffer(), np.int64),
                payload.as_buffer(),
            )
        )
    for group in received.values():
        group.sort(key=lambda message: message[0])
    return received


def _concat_messages(
    messages: list, n_cols: int, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    ids = np.concatenate(
        [np.zeros(0, np.int64), *(msg_ids for _, msg_ids, _ in messages)]
    )
    return ids, np.frombuffer(
        b"".join(payload for *_, payload in messages), dtype
    ).reshape(-1, n_cols)


def _sum_messages_by_id(
    messages: list, n_cols: int, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    ids = np.unique(
        np.concatenate(
            [np.zeros(0, np.int64), *(msg_ids for _, msg_ids, _ in messages)]
        )
    )
    totals = np.zeros((len(ids), n_cols))
    for _, msg_ids, payload in messages:
        totals[np.searchsorted(ids, msg_ids)] += np.frombuffer(payload, dtype).reshape(
            -1, n_cols
        )
    return ids, totals
