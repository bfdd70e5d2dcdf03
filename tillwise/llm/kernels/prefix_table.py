"""Count the BPE tokens in every prefix of a text using dynamic programming.

A sequence of pieces is a valid encoding if and only if each adjacent pair is the encoding of its own text. Among the
pieces that end at a position, exactly one can therefore follow the last piece of the preceding prefix, and it is the
final piece of the encoding at that position: count[end] = count[end - len(piece)] + 1.
"""

from array import array
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tillwise.llm.kernels.segments import SegmentCache
from tillwise.llm.kernels.text import get_bytes_and_offsets

# Size limit for the cache of automaton transitions and piece-pair compatibility results.
REMEMBERED = 1_500_000

_SPACE_MARK = "▁"
# A private-use character. It appears in no piece, so BPE never merges across it.
_BARRIER = "\U0010fffd"
_NO_PIECE = ""


class PrefixCounter:
    """Counts prefix tokens for a SentencePiece BPE model with byte fallback and no normalization, as used by LLMs."""

    def __init__(self, model_file: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model_file)
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            i
            for i in range(model.piece_size())
            if not any(check(i) for check in special_checks)
        ]
        self._ids = {
            model.id_to_piece(i).replace(_SPACE_MARK, " "): i for i in normal_ids
        }
        self._require_supported_model()
        self._beginnings = {
            piece[:end] for piece in self._ids for end in range(len(piece) + 1)
        }

        # If two bytes are never adjacent within a piece, no token can span them, so the DP can restart between them.
        self._separable = np.ones((256, 256), dtype=bool)
        self._separable[:, 0x80:0xC0] = False
        vocab_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self._ids), np.uint8
        )
        self._separable[vocab_bytes[:-1], vocab_bytes[1:]] = False
        self._segments = SegmentCache(
            lambda segments: map(self._steps, segments), np.int16
        )
        self._forget()

    def counts(self, texts: pa.Array) -> pa.ListArray:
        """Return the token counts of each text's prefixes of 0, 1, ... code points."""
        # The model prepends a space to every non-empty text. The entry for that space is reused for the empty prefix.
        padded = pc.binary_replace_slice(
            pc.replace_substring(texts, _SPACE_MARK, " "), 0, 0, " "
        )
        data, offsets = get_bytes_and_offsets(padded)
        split_mask = self._separable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        deltas, offsets = self._segments.apply(data, offsets, split_mask)
        counts = np.cumsum(deltas, dtype=np.int32)
        starts = offsets[:-1]
        counts -= np.repeat(counts[starts] - deltas[starts], np.diff(offsets))
        counts[starts] = 0
        return pa.ListArray.from_arrays(offsets.astype(np.int32), counts)

    def _steps(self, segment: str) -> bytes:
        """Return the token count delta for each character. Completing a long piece can give a negative delta."""
        if self._remembered > REMEMBERED:
            self._forget()
        last_pieces = [_NO_PIECE]
        counts = [0]
        count = 0
        deltas = array("h")
        state, transitions = "", self._moves[""]
        for char in segment:
            state, transitions, candidates, fallback, cost = transitions.get(
                char
            ) or self._move(state, char)
            for piece, offset, pair_cache in candidates:
                can_follow = pair_cache.get(last_pieces[offset])
                if can_follow is None:
                    can_follow = pair_cache[last_pieces[offset]] = self._may_follow(
                        last_pieces[offset], piece
                    )
                if can_follow:
                    new_count = counts[offset] + 1
                    break
            else:
                piece, new_count = fallback, count + cost
            last_pieces.append(piece)
            counts.append(new_count)
            deltas.append(new_count - count)
            count = new_count
        return deltas.tobytes()

    def _move(self, state: str, char: str) -> tuple:
        """Compute and cache an automaton transition. The state is the longest text suffix that is a piece prefix."""
        suffixes = [(state + char)[start:] for start in range(len(state) + 2)]
        next_state = next(suffix for suffix in suffixes if suffix in self._beginnings)
        pieces = [
            suffix for suffix in suffixes if len(suffix) > 1 and suffix in self._ids
        ]
        candidates = [
            self._candidates.setdefault(piece, (piece, -len(piece), {}))
            for piece in pieces
        ]
        fallback = (char, 1) if char in self._ids else (_NO_PIECE, len(char.encode()))
        transition = self._moves[state][char] = (
            next_state,
            self._moves[next_state],
            candidates,
            *fallback,
        )
        self._remembered += 5
        return transition

    def _may_follow(self, before: str, piece: str) -> bool:
        self._remembered += 1
        expected = (
            [self._ids[before], self._ids[piece]] if before else [self._ids[piece]]
        )
        return (
            self._model.encode(_BARRIER + before + piece)[-len(expected) :] == expected
        )

    def _forget(self) -> None:
        self._moves: dict[str, dict] = defaultdict(dict)
        self._candidates: dict[str, tuple] = {}
        self._remembered = 0

    def _require_supported_model(self) -> None:
        probe = "  A\t\n ﬁＡé "
        if self._model.normalize(probe).replace(_SPACE_MARK, " ") != " " + probe:
            raise ValueError(
                "The model must add a leading space and otherwise leave texts as they are."
            )
        if not self._model.is_byte(self._model.encode(_BARRIER)[-1]):
            raise ValueError(
                "The model must fall back to bytes for unknown characters."
            )
        try:
            self._model.nbest_encode(probe, nbest_size=2)
        except RuntimeError:
            return
        raise ValueError(
            "The model must be of the BPE kind, but it ranks segmentations like a unigram model."
        )
