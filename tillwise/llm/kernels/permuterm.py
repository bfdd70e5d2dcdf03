"""Permuterm rotations of a word plus a terminator, each split into a stem and an optional deleted character."""

from collections.abc import Iterator
from hashlib import sha256

# These bytes never occur in UTF-8, so a word cannot collide with the terminator or the digest marker.
TERMINATOR, _DIGEST_MARK = b"\xff", b"\xfe"
# In a rotation, full blocks of this many characters, counted from either end of the word, are replaced by one digest.
BLOCK_CHARS = 48


def generate_rotations(word: str) -> Iterator[tuple[bytes, str, bool]]:
    """Yield `(stem, deleted_char, is_repeat)` for every rotation of the word.

    A stem is the suffix after the rotation point, the terminator, and the prefix before it. It omits either nothing
    or the rotation's last character; `is_repeat` is true if that character equals the preceding one. Digests bound
    the stem length, so time and space are linear in the length of the word.
    """
    prefixes = _PrefixKeys(word, 1)
    suffixes = _PrefixKeys(word[::-1], -1)
    suffix = suffixes[len(word)]
    for position, character in enumerate(word):
        prefix = TERMINATOR + prefixes[position]
        yield suffix + prefix, "", False
        suffix = suffixes[len(word) - position - 1]
        yield suffix + prefix, character, position > 0 and word[
            position - 1
        ] == character
    yield TERMINATOR + prefixes[len(word)], "", False


class _PrefixKeys:
    """Compact byte keys that uniquely identify a text's first n characters. A `step` of -1 reverses the characters."""

    def __init__(self, text: str, step: int):
        self._text = text
        self._step = step
        self._digests = [b""]
        for end in range(BLOCK_CHARS, len(text) + 1, BLOCK_CHARS):
            chained = self._digests[-1] + text[end - BLOCK_CHARS : end].encode()
            self._digests.append(_DIGEST_MARK + sha256(chained).hexdigest().encode())

    def __getitem__(self, n: int) -> bytes:
        return (
            self._digests[n // BLOCK_CHARS]
            + self._text[n - n % BLOCK_CHARS : n][:: self._step].encode()
        )
