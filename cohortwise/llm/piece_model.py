"""Load the vocabulary of a SentencePiece BPE model file."""

import os
import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple, Self

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# Field numbers, piece types and defaults of the public SentencePiece model format.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID = 41
_END_ID = 42
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2
_DEFAULT_UNKNOWN_SURFACE = " ⁇ "


class PieceModel(NamedTuple):
    """A BPE vocabulary indexed by id, with ``SPACE_MARK`` replaced by spaces. Higher-scoring merges apply first."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    begin_id: int
    end_id: int
    prefix: str
    unknown_surface: str

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

        The file only needs to exist on the driver. Raises ``ValueError`` if the model uses unsupported
        features that would change the encoding.
        """
        fields = list(
            _fields(
                Path(
                    path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
                ).read_bytes()
            )
        )
        entries = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        sections = dict(fields)
        trainer, normalizer, denormalizer = (
            dict(_fields(sections.get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        pieces = [entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries]
        model = cls(
            pieces=pieces,
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            kinds=[entry.get(_TYPE, NORMAL) for entry in entries],
            begin_id=trainer.get(_BEGIN_ID, 1),
            end_id=trainer.get(_END_ID, 2),
            prefix=" " if normalizer.get(_DUMMY_PREFIX, 1) else "",
            unknown_surface=trainer.get(
                _UNKNOWN_SURFACE, _DEFAULT_UNKNOWN_SURFACE.encode()
            ).decode(),
        )
        mergeable = model.mergeable()
        requirements = {
            "the merge type": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
            "byte fallback": trainer.get(_BYTE_FALLBACK),
            "begin and end ids": max(model.begin_id, model.end_id) < len(pieces),
            "no character normalization": not normalizer.get(_CHARACTER_MAP)
            and not denormalizer.get(_CHARACTER_MAP),
            "spaces kept as they are": not normalizer.get(_SQUEEZE_SPACES, 1)
            and normalizer.get(_ESCAPE_SPACES, 1),
            "spaces put before words": not trainer.get(_SPACE_AS_SUFFIX),
            "no pieces that span words": all(
                " " not in piece.lstrip(" ") for piece in mergeable
            ),
            "no user-defined or unused pieces": set(model.kinds)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
            "a piece for every character of a piece": set("".join(mergeable))
            <= mergeable.keys(),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"Only models with {', '.join(unmet)} are supported.")
        return model

    def mergeable(self) -> dict[str, int]:
        """Map each ``NORMAL`` piece to its id. Only these pieces take part in BPE merges."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == NORMAL
        }

    def byte_ids(self) -> dict[int, int]:
        """Map each byte value to its byte-fallback id, used to encode out-of-vocabulary characters."""
        return {
            int(piece[1:-1], 16): piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == BYTE
        }

    def normalize(self, text: bytes) -> str:
        """Normalize text for BPE encoding. Invalid UTF-8 becomes replacement characters."""
        return self.prefix + valid_text(text).replace(SPACE_MARK, " ") if text else ""


def valid_text(data: bytes) -> str:
    """Decode UTF-8 with one replacement character for each invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            dict.fromkeys(range(0xDC80, 0xDD00), "�")
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a serialized protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
