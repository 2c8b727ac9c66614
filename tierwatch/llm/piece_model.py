"""Read the vocabulary and settings from a SentencePiece model file."""

import os
import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    """Piece types, with values matching the SentencePiece file format."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1


def _parse_proto_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values keyed by field number: integers for varints, bytes otherwise."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[tag >> 3].append(value)
    return fields


def _get_last_value(fields: dict[int, list], field_number: int, default):
    return fields.get(field_number, [default])[-1]


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary indexed by piece id, with its normalization settings. ``SPACE_MARK`` is stored as a space."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    is_bpe: bool
    adds_leading_space: bool = True
    squeezes_spaces: bool = False

    @classmethod
    def load(cls, path: str | Path | None = None) -> "PieceModel":
        """Load a local model file, defaulting to ``DEFAULT_MODEL_FILE`` in ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "give the path of a SentencePiece model, or set TOKENIZER_DIR"
            )
        return cls.parse(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
            ).read_bytes()
        )

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a BPE or unigram model. Models with character normalization or user-defined pieces are rejected."""
        model = _parse_proto_fields(content)
        entries = [_parse_proto_fields(entry) for entry in model[1]]
        trainer, normalizer = (
            _parse_proto_fields(b"".join(model[field_number]))
            for field_number in (2, 3)
        )
        kinds = tuple(
            _get_last_value(entry, 3, PieceType.NORMAL.value) for entry in entries
        )
        model_type = _get_last_value(trainer, 3, _UNIGRAM)
        space_is_suffix = _get_last_value(trainer, 24, 0)
        has_character_map = _get_last_value(normalizer, 2, b"")
        unsupported_kinds = {PieceType.USER_DEFINED, PieceType.UNUSED} & set(kinds)
        if (
            model_type not in (_UNIGRAM, _BPE)
            or space_is_suffix
            or has_character_map
            or unsupported_kinds
        ):
            raise ValueError(
                "need a BPE or unigram model with identity normalization and ordinary pieces"
            )
        return cls(
            pieces=tuple(
                entry[1][0].decode().replace(SPACE_MARK, " ") for entry in entries
            ),
            scores=tuple(
                struct.unpack("<f", _get_last_value(entry, 2, bytes(4)))[0]
                for entry in entries
            ),
            kinds=kinds,
            is_bpe=model_type == _BPE,
            adds_leading_space=bool(_get_last_value(normalizer, 3, 1)),
            squeezes_spaces=bool(_get_last_value(normalizer, 4, 1)),
        )

    def ids_of(self, kind: PieceType) -> list[int]:
        """Return the ids of all pieces of the given type."""
        return [
            piece_id
            for piece_id, piece_kind in enumerate(self.kinds)
            if piece_kind == kind
        ]
