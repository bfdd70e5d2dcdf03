"""Keyed permutations of integer ranges of any size, using a Feistel network with cycle walking."""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass

ROUNDS = 10


@dataclass(frozen=True, repr=False)
class Permutation:
    """A family of permutations, one per label and size. Set `backwards` to apply their inverses."""

    key: bytes
    backwards: bool = False

    def number(self, value: int, size: int, label: str) -> int:
        """Permute `value` within `range(size)`.

        Each value maps to its successor in the keyed order, so there are no fixed points unless `size` is 1.
        """
        derived_key = hashlib.blake2b(self.key).digest() + f"{label}:{size}:".encode()
        position = _walk(value, size, derived_key, undo=False) + (
            -1 if self.backwards else 1
        )
        return _walk(position % size, size, derived_key, undo=True)

    def symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], label: str
    ) -> list:
        """Permute a sequence as a single mixed-radix number, so each symbol stays within its alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.number(value, math.prod(map(len, alphabets)), label)
        permuted = []
        for alphabet in reversed(alphabets):
            value, digit = divmod(value, len(alphabet))
            permuted.append(alphabet[digit])
        return permuted[::-1]


def _walk(value: int, size: int, key: bytes, undo: bool) -> int:
    """Cycle-walk until the value is below `size`. The network's domain is the smallest perfect square >= `size`."""
    modulus = math.isqrt(size - 1) + 1
    n_bytes = modulus.bit_length() // 8 + 16

    def round_function(round_index: int, half: int) -> int:
        return int.from_bytes(
            hashlib.shake_256(key + f"{round_index}:{half}".encode()).digest(n_bytes),
            "big",
        )

    while True:
        left, right = divmod(value, modulus)
        if undo:
            for round_index in reversed(range(ROUNDS)):
                left, right = (
                    right - round_function(round_index, left)
                ) % modulus, left
        else:
            for round_index in range(ROUNDS):
                left, right = (
                    right,
                    (left + round_function(round_index, right)) % modulus,
                )
        value = left * modulus + right
        if value < size:
            return value
