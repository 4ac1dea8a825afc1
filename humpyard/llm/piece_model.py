"""Parse a SentencePiece model file and rebuild it from ``tokenizers`` library components."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class ModelType(IntEnum):
    UNIGRAM = 1
    BPE = 2


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType

    @property
    def name(self) -> str:
        """The token string for this piece in the rebuilt vocabulary.

        User-defined pieces are matched before spaces are replaced with markers. Control pieces must
        never match input text, so they are prefixed with a space, which cannot occur after that
        replacement.
        """
        if self.kind == PieceType.USER_DEFINED:
            return self.text.replace(SPACE_MARKER, " ")
        return (
            self.text
            if self.kind in (PieceType.NORMAL, PieceType.BYTE)
            else f" {self.text}"
        )


@dataclass(frozen=True)
class PieceModel:
    pieces: list[Piece]
    algorithm: ModelType
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a ``ModelProto``, using the field numbers and defaults of its published schema."""
        model = _parse_proto_fields(content)
        trainer, normalizer = (
            _parse_last_field_values(b"".join(model[field_number]))
            for field_number in (2, 3)
        )
        pieces = [
            Piece(
                fields[1].decode(),
                *struct.unpack("<f", fields.get(2, bytes(4))),
                PieceType(fields.get(3, 1)),
            )
            for fields in map(_parse_last_field_values, model[1])
        ]
        has_unused = any(piece.kind == PieceType.UNUSED for piece in pieces)
        whitespace_as_suffix = trainer.get(24, 0)
        escapes_spaces = normalizer.get(5, 1)
        if not pieces or has_unused or whitespace_as_suffix or not escapes_spaces:
            raise ValueError(
                "expected a model that marks word starts and has no disabled pieces"
            )
        return cls(
            pieces=pieces,
            algorithm=ModelType(trainer.get(3, 1)),
            byte_fallback=bool(trainer.get(35, 0)),
            unknown_surface=trainer.get(
                44, " \N{DOUBLE QUESTION MARK} ".encode()
            ).decode(),
            character_map=normalizer.get(2, b""),
            adds_prefix=bool(normalizer.get(3, 1)),
            squeezes_spaces=bool(normalizer.get(4, 1)),
        )

    def normalizer(self) -> normalizers.Normalizer:
        """Build the normaliser applied to the full text before segmentation."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
            )
        if self.adds_prefix:
            steps.append(normalizers.Prepend(" "))
        return normalizers.Sequence(steps)

    def segmenter(self) -> Tokenizer:
        """Build a tokenizer for normalised text that preserves the model's token ids."""
        unk_id = [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)
        tokens = [piece.name for piece in self.pieces]
        if self.algorithm == ModelType.UNIGRAM:
            vocab = [(token, piece.score) for token, piece in zip(tokens, self.pieces)]
            model = models.Unigram(vocab, unk_id, self.byte_fallback)
        else:
            model = models.BPE(
                {token: token_id for token_id, token in enumerate(tokens)},
                self._merges(),
                unk_token=tokens[unk_id],
                fuse_unk=True,
                byte_fallback=self.byte_fallback,
            )
        tokenizer = Tokenizer(model)
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARKER, "never", split=False
        )
        tokenizer.add_tokens(
            [
                piece.name
                for piece in self.pieces
                if piece.kind == PieceType.USER_DEFINED
            ]
        )
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""
        special_surfaces = {
            PieceType.CONTROL: "",
            PieceType.UNKNOWN: self.unknown_surface,
        }
        return [
            (
                bytes.fromhex(piece.text[3:5])
                if piece.kind == PieceType.BYTE
                else special_surfaces.get(
                    piece.kind, piece.text.replace(SPACE_MARKER, " ")
                ).encode()
            )
            for piece in self.pieces
        ]

    def _merges(self) -> list[tuple[str, str]]:
        """Derive the BPE merges, which the model file omits, ranked by the merged piece's score."""
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceType.NORMAL
        }
        ranked = sorted(
            (-score, -split_idx, -len(text), text[:split_idx], text[split_idx:])
            for text, score in scores.items()
            for split_idx in range(1, len(text))
            if text[:split_idx] in scores and text[split_idx:] in scores
        )
        return [(left, right) for *_, left, right in ranked]


def _parse_proto_fields(message: bytes) -> defaultdict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    stream = BytesIO(message)
    fields = defaultdict(list)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            fields[field_number].append(_read_varint(stream))
        elif wire_type in (1, 2, 5):
            fields[field_number].append(
                stream.read({1: 8, 5: 4}.get(wire_type) or _read_varint(stream))
            )
        else:
            raise ValueError("not a SentencePiece model")
    return fields


def _parse_last_field_values(message: bytes) -> dict:
    return {
        field_number: values[-1]
        for field_number, values in _parse_proto_fields(message).items()
    }


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while byte := stream.read(1):
        value |= (byte[0] & 127) << shift
        shift += 7
        if byte[0] < 128:
            return value
    raise ValueError("the SentencePiece model is cut off")
