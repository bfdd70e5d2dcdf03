"""Task-level ALS logic: solve a block of users or items and route the results to the opposite side.

A block holds the interaction pairs of its members. From the opposite side's blocks it receives the vectors of its
members' partners, those blocks' Gram matrices, and partial normal equations for its heavy members. A heavy member is
a skewed key with too many pairs for one task, so its pairs stay in its partners' blocks, which send partial aggregates.
A partial is never much larger than the vectors of its pairs, so the block size also bounds the shuffle output.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwise.models import least_squares
from tillwise.runtime.arrays import to_list_column, to_matrix, run_starts, unpack_row

VECTORS, GRAM, EQUATIONS = range(3)

BLOCK_SCHEMA = (
    "block int, members array<bigint>, "
    "partners array<bigint>, partner_block array<int>, partner_heavy array<boolean>, "
    "member array<int>, partner array<int>, weight array<double>, route_block array<int>, route_member array<int>"
)
MESSAGE_SCHEMA = "block int, kind int, sender int, ids binary, numbers binary"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    dict(
        block=pa.int32(),
        kind=pa.int32(),
        sender=pa.int32(),
        ids=pa.binary(),
        numbers=pa.binary(),
    )
)


@dataclass(frozen=True)
class FactorSpec:
    """Settings for one factor model: the number of factors, L2 regularization and interaction weight column."""

    factors: int = 50
    regularization: float = 0.0001
    weight: str = "weight"


@dataclass(frozen=True)
class BlockSolver:
    """Task functions for user blocks or item blocks.

    Each model in `specs` has `n_blocks` consecutive block ids. With `direct`, a block sends its Gram matrix to
    every block of its model; otherwise it sends it only to the first, and the job sums and redistributes them.
    """

    specs: Sequence[FactorSpec]
    n_blocks: int
    direct: bool
    dtype: type

    def pack(self, rows: pa.Table) -> pa.Table:
        """Pack a block's rows `(block, id, partner, partner_block, partner_heavy, weight)` into one indexed row.

        A row with a null partner is for routing only: it records that a block needs the member's vector.
        """
        rows = rows.sort_by([("id", "ascending"), ("partner", "ascending")])
        members, member_idx = np.unique(rows["id"], return_inverse=True)
        is_light = ~rows["partner_heavy"].to_numpy()
        is_pair = rows["partner"].is_valid().to_numpy()
        routes = np.unique(
            rows["partner_block"].to_numpy()[is_light].astype(np.int64) * len(members)
            + member_idx[is_light]
        )
        pairs = rows.filter(is_pair)
        partners, first_idx, partner_idx = np.unique(
            pairs["partner"], return_index=True, return_inverse=True
        )
        arrays = {
            "members": members,
            "partners": partners,
            "partner_block": pairs["partner_block"].to_numpy()[first_idx],
            "partner_heavy": ~is_light[is_pair][first_idx],
            "member": member_idx[is_pair].astype(np.int32),
            "partner": partner_idx.astype(np.int32),
            "weight": pairs["weight"].to_numpy(),
            "route_block": (routes // len(members)).astype(np.int32),
            "route_member": (routes % len(members)).astype(np.int32),
        }
        list_columns = {
            name: to_list_column(values[None]) for name, values in arrays.items()
        }
        return pa.table({"block": rows["block"][:1], **list_columns})

    def announce(self, block_id: int, block: pa.Table, vectors: pa.Table) -> pa.Table:
        """Build messages from existing `(id, factors)` vectors. The Gram matrix includes vectors without pairs."""
        vectors = vectors.sort_by("id")
        factors = to_matrix(vectors["factors"], self.dtype).reshape(
            vectors.num_rows, self.spec_of(block_id).factors
        )
        return self._send(
            block_id, unpack_row(block), vectors["id"].to_numpy(), factors
        )

    def step(self, block_id: int, block: pa.Table, messages: pa.Table) -> pa.Table:
        """Solve the block and return the outgoing messages for its updated vectors."""
        pairs = unpack_row(block)
        ids, vectors, _, _ = self._solve(self.spec_of(block_id), pairs, messages)
        return self._send(block_id, pairs, ids, vectors)

    def finish(self, block_id: int, block: pa.Table, messages: pa.Table) -> pa.Table:
        """Solve the block and return each member's vector and loss, with the L2 penalty on all partner vectors."""
        return self.as_rows(
            block_id, *self._solve(self.spec_of(block_id), unpack_row(block), messages)
        )

    def as_rows(
        self,
        block_id: int,
        ids: np.ndarray,
        vectors: np.ndarray,
        loss: np.ndarray,
        penalty: float,
    ) -> pa.Table:
        """Build the output table of `finish`."""
        model = np.full(len(ids), block_id // self.n_blocks, np.int32)
        columns = [
            model,
            ids,
            to_list_column(vectors),
            loss,
            np.full(len(ids), penalty),
        ]
        return pa.table(columns, ["model", "id", "factors", "loss", "partner_penalty"])

    def add_up(self, messages: pa.Table) -> pa.Table:
        """Aggregate Gram or equation messages with the same destination into one message."""
        partials = [
            np.frombuffer(payload)
            for payload in sorted(messages["numbers"].to_pylist())
        ]
        if messages["kind"][0].as_py() == GRAM:
            total = sum(partials)
        else:
            n_factors = self.spec_of(messages["block"][0].as_py()).factors
            total = least_squares.merge_partials(
                [partial.reshape(-1, n_factors + 1) for partial in partials]
            )
        return (
            messages.slice(0, 1)
            .drop_columns("numbers")
            .append_column("numbers", [[total.tobytes()]])
        )

    def spec_of(self, block_id: int) -> FactorSpec:
        """Return the spec of the model that the block belongs to."""
        return self.specs[block_id // self.n_blocks]

    def blocks_beside(self, block_id: int) -> np.ndarray:
        """Return the ids of all blocks of the same model, including this one."""
        return np.arange(self.n_blocks) + block_id - block_id % self.n_blocks

    def _solve(self, spec: FactorSpec, pairs: dict, messages: pa.Table) -> tuple:
        partners, gram, equations = self._receive(
            spec.factors, pairs["partners"], messages
        )
        penalty = spec.regularization * np.trace(gram)
        gram += spec.regularization * np.eye(spec.factors)
        ids = np.sort(
            np.concatenate([pairs["members"], np.fromiter(equations, np.int64)])
        )
        ids = ids[run_starts(ids)]
        row_idx = np.searchsorted(ids, pairs["members"])[pairs["member"]]
        vectors, loss = least_squares.solve_rows(
            gram, partners, row_idx, pairs["partner"], pairs["weight"], len(ids)
        )
        for member_id, partials in equations.items():
            idx = np.searchsorted(ids, member_id)
            vectors[idx], loss[idx] = least_squares.solve_from_partials(gram, partials)
        return ids, vectors, loss, penalty

    def _receive(
        self, n_factors: int, partner_ids: np.ndarray, messages: pa.Table
    ) -> tuple:
        """Decode the partner vectors in block order, their Gram matrix, and the partials of each heavy member."""
        partners = np.zeros((len(partner_ids), n_factors), self.dtype)
        gram = np.zeros((n_factors, n_factors))
        equations = defaultdict(list)
        # Sum in sender order so that task retries produce bit-identical results.
        for i in np.argsort(messages["sender"].to_numpy()):
            kind = messages["kind"][i].as_py()
            payload = messages["numbers"][i].as_buffer()
            ids = np.frombuffer(messages["ids"][i].as_buffer(), np.int64)
            if kind == VECTORS:
                _, src_idx, dest_idx = np.intersect1d(
                    ids, partner_ids, assume_unique=True, return_indices=True
                )
                partners[dest_idx] = np.frombuffer(payload, self.dtype).reshape(
                    -1, n_factors
                )[src_idx]
            elif kind == GRAM:
                gram += np.frombuffer(payload).reshape(n_factors, n_factors)
            else:
                equations[ids[0]].append(
                    np.frombuffer(payload).reshape(-1, n_factors + 1)
                )
        return partners, gram, equations

    def _send(
        self, block_id: int, pairs: dict, ids: np.ndarray, vectors: np.ndarray
    ) -> pa.Table:
        _, member_rows, _ = np.intersect1d(
            ids, pairs["members"], assume_unique=True, return_indices=True
        )
        if len(member_rows) < len(pairs["members"]):
            raise ValueError("Every item of the interactions needs a vector.")
        sender = block_id % self.n_blocks
        dest_blocks = self.blocks_beside(block_id)
        routes = np.split(
            member_rows[pairs["route_member"]],
            np.searchsorted(pairs["route_block"], dest_blocks[1:]),
        )
        messages = []
        for dest, rows in zip(dest_blocks, routes):
            if len(rows):
                messages.append(
                    (
                        dest,
                        VECTORS,
                        sender,
                        ids[rows].tobytes(),
                        vectors[rows].tobytes(),
                    )
                )
        gram = least_squares.gram_matrix(vectors).tobytes()
        messages += [
            (dest, GRAM, sender, b"", gram)
            for dest in (dest_blocks if self.direct else dest_blocks[:1])
        ]
        for idx, payload in self._partial_equations(pairs, vectors, member_rows):
            messages.append(
                (
                    pairs["partner_block"][idx],
                    EQUATIONS,
                    sender,
                    pairs["partners"][idx].tobytes(),
                    payload,
                )
            )
        return build_message_table(messages)

    def _partial_equations(
        self, pairs: dict, vectors: np.ndarray, member_rows: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each heavy partner's index and this block's serialized partial normal equations for it."""
        heavy_pairs = np.flatnonzero(pairs["partner_heavy"][pairs["partner"]])
        heavy_pairs = heavy_pairs[
            np.argsort(pairs["partner"][heavy_pairs], kind="stable")
        ]
        heavy_partners, starts = np.unique(
            pairs["partner"][heavy_pairs], return_index=True
        )
        for partner_idx, pair_idx in zip(
            heavy_partners, np.split(heavy_pairs, starts[1:])
        ):
            member_vectors = vectors[member_rows[pairs["member"][pair_idx]]]
            yield partner_idx, least_squares.build_partial(
                member_vectors, pairs["weight"][pair_idx]
            ).tobytes()


def build_message_table(messages: Sequence[tuple]) -> pa.Table:
    """Convert one or more message tuples to an Arrow table matching `MESSAGE_SCHEMA`."""
    return pa.table(list(map(list, zip(*messages))), schema=_MESSAGE_ARROW_SCHEMA)
