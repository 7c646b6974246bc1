"""SentencePiece encoding and decoding for BPE models, matching the library's output exactly.

Encoding does not replay the merges. A piece sequence is the BPE encoding of its text if and only if every
adjacent pair is the BPE encoding of its own text (Berglund and van der Merwe, 2023). The encoder therefore
greedily takes the longest piece compatible with the previous one, and backtracks when there is none.

Encoding and decoding are both row-wise and need no shuffle. The vocabulary is shipped in the task closure.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise, repeat
from math import inf
from operator import add
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from shelfgap.llm.arrays import Ragged
from shelfgap.llm.columns import map_texts
from shelfgap.llm.vocabularies import WordCache

SPACE_MARK = "▁"

_MAX_CACHED_PAIRS = 1 << 20
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, with `SPACE_MARK` replaced by plain spaces."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    unknown_id: int
    adds_space: bool


def load_piece_model(path: Path | str) -> PieceModel:
    """Load a `.model` file, raising ValueError if this encoder cannot reproduce the model's output."""
    proto = ModelProto.FromString(Path(path).read_bytes())
    piece_types = ModelProto.SentencePiece
    _validate_model(proto)
    ids = {}
    scores = {}
    byte_ids = [0] * 256
    surfaces = []
    for piece_id, entry in enumerate(proto.pieces):
        if entry.type == piece_types.NORMAL:
            piece = entry.piece.replace(SPACE_MARK, " ")
            ids[piece], scores[piece] = piece_id, entry.score
            surfaces.append(piece.encode())
        elif entry.type == piece_types.BYTE:
            byte = int(entry.piece.strip("<>"), 16)
            byte_ids[byte] = piece_id
            surfaces.append(bytes([byte]))
        else:
            surfaces.append(
                proto.trainer_spec.unk_surface.encode()
                if entry.type == piece_types.UNKNOWN
                else b""
            )
    adds_space = proto.normalizer_spec.add_dummy_prefix
    return PieceModel(
        ids, scores, byte_ids, surfaces, proto.trainer_spec.unk_id, adds_space
    )


def _validate_model(proto: ModelProto) -> None:
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    requirements = {
        "the merge type": trainer.model_type == TrainerSpec.BPE,
        "byte fallback": trainer.byte_fallback,
        "no character mapping": not normalizer.precompiled_charsmap
        + proto.denormalizer_spec.precompiled_charsmap,
        "all spaces kept and marked": normalizer.escape_whitespaces
        and not normalizer.remove_extra_whitespaces,
        "no user-defined or unused pieces": all(
            p.type not in (p.USER_DEFINED, p.UNUSED) for p in proto.pieces
        ),
    }
    if not all(requirements.values()):
        raise ValueError(
            "the model must have "
            + ", ".join(name for name, met in requirements.items() if not met)
        )


def encode(text: Column | str, model: PieceModel) -> Column:
    """Encode text as token ids, without BOS or EOS. Null or empty text yields an empty array."""
    return map_texts(text, lambda: _Encoder(model), "array<int>")


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode token ids to text. A null array is treated as empty; null or out-of-range ids map to the unknown piece."""

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _Decoder(model)(id_lists)

    return arrow_udf(decode_batch, "string")(ids)


def encode_and_decode(text: Column | str, model: PieceModel) -> Column:
    """Return a struct of the token `ids` and their `decoded` text, computed in a single Python UDF.

    Null or empty text has no ids and decodes to an empty string. Duplicate rows get identical results,
    and empty input yields empty output.
    """

    def make_round_trip() -> Callable[[pa.Array], pa.Array]:
        encoder = _Encoder(model)
        decoder = _Decoder(model)

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            return pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

        return round_trip

    return map_texts(text, make_round_trip, "ids array<int>, decoded string")


class _SuccessorCache(dict):
    """Cache of whether a piece can follow `left`, computed on first lookup by applying the BPE merges."""

    def __init__(self, left: str, scores: dict[str, float]):
        super().__init__()
        self._left, self._scores = left, scores

    def __missing__(self, right: str) -> bool:
        """Check that merging the pair's characters (highest score first, leftmost on ties) reproduces the pair."""
        parts = list(self._left + right)
        while len(parts) > 1:
            scores = list(
                map(self._scores.get, map(add, parts, parts[1:]), repeat(-inf))
            )
            best_idx = scores.index(max(scores))
            if scores[best_idx] == -inf:
                break
            parts[best_idx : best_idx + 2] = [parts[best_idx] + parts[best_idx + 1]]
        self[right] = is_compatible = parts == (
            [self._left, right] if self._left else [right]
        )
        return is_compatible


class _PairCompatibilityCache(dict):
    """Maps each piece seen so far to its `_SuccessorCache`. The empty piece marks the start of a word."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self._scores = scores

    def __missing__(self, left: str) -> _SuccessorCache:
        self[left] = successors = _SuccessorCache(left, self._scores)
        return successors


class _Encoder:
    def __init__(self, model: PieceModel):
        self._model = model
        self._matcher = ahocorasick.Automaton()
        self._next_shorter = {}
        # A UTF-8 character boundary is a word boundary unless some piece contains the byte pair that spans it.
        self._cuts = np.tile(np.arange(256) >> 6 != 0b10, (256, 1))
        for piece in model.ids:
            if len(piece) > 1:
                self._matcher.add_word(piece, (len(piece) - 1, piece))
                prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
                self._next_shorter[piece] = next(
                    (prefix for prefix in prefixes if prefix in model.ids), piece[0]
                )
                for pair in pairwise(piece.encode()):
                    self._cuts[pair] = False
        self._matcher.make_automaton()
        self._compatible = _PairCompatibilityCache(model.scores)
        self._words = WordCache(self._word_ids)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if sum(map(len, self._compatible.values())) > _MAX_CACHED_PAIRS:
            self._compatible.clear()
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self._model.adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        text_bytes = Ragged.of_bytes(texts)
        byte_pairs = (
            np.roll(text_bytes.values, 1).astype(np.uint16) << 8 | text_bytes.values
        )
        return self._words.encode(text_bytes, self._cuts.take(byte_pairs)).to_arrow()

    def _word_ids(self, word: str) -> list[int]:
        pieces = self._split(word)
        try:
            return list(map(self._model.ids.__getitem__, pieces))
        except KeyError:
            return [
                piece_id
                for piece in pieces
                for piece_id in self._with_byte_fallback(piece)
            ]

    def _with_byte_fallback(self, piece: str) -> list[int]:
        vocab = self._model.ids
        return (
            [vocab[piece]]
            if piece in vocab
            else [self._model.byte_ids[byte] for byte in piece.encode()]
        )

    def _split(self, word: str) -> list[str]:
        """Split a word into pieces. An out-of-vocabulary character becomes its own piece.

        Only one valid piece sequence can end at any position, so a position that has failed once never
        needs to be retried. This keeps the search linear in the word length.
        """
        longest_match, word_len = list(word), len(word)
        for last_idx, (offset, match) in self._matcher.iter(word):
            longest_match[last_idx - offset] = match

        compatible = self._compatible
        next_shorter = self._next_shorter
        failed_bits = bytearray(word_len // 8 + 1)
        stack, pos, piece = [""], 0, longest_match[0]
        while True:
            if (
                compatible[stack[-1]][piece]
                and not failed_bits[(end := pos + len(piece)) >> 3] >> (end & 7) & 1
            ):
                stack.append(piece)
                if end == word_len:
                    return stack[1:]
                pos, piece = end, longest_match[end]
            else:
                while len(piece) == 1:
                    failed_bits[pos >> 3] |= 1 << (pos & 7)
                    piece = stack.pop()
                    pos -= len(piece)
                piece = next_shorter[piece]


class _Decoder:
    def __init__(self, model: PieceModel):
        self._unknown_id = model.unknown_id
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._has_added_space = np.zeros(len(model.surfaces), bool)
        self._has_added_space[
            [piece_id for piece, piece_id in model.ids.items() if piece[0] == " "]
        ] = model.adds_space

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [self._text(ids) for ids in Ragged.of_lists(id_lists)], pa.string()
        )

    def _text(self, ids: np.ndarray) -> str:
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        pieces = Ragged.of_bytes(self._surfaces.take(ids))
        # Control tokens have no text, but a multi-byte character cannot span one, so decode each segment separately.
        is_control = pieces.sizes == 0
        text = "".join(
            _decode_utf8(seg.tobytes())
            for seg in np.split(pieces.values, pieces.offsets[:-1][is_control])
        )
        return text[1:] if self._has_added_space[ids[~is_control][:1]].any() else text


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub(
            "\N{REPLACEMENT CHARACTER}", raw.decode(errors="surrogateescape")
        )
