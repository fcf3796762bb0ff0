"""SentencePiece vocabulary loading and pre-tokenization."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The character SentencePiece uses to escape a space.
WORD_BOUNDARY_MARKER = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema.
PIECE, TRAINER, NORMALIZER, DENORMALIZER = 1, 2, 3, 5
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE, SPACE_AS_SUFFIX, BYTE_FALLBACK, BOS_ID, EOS_ID, UNKNOWN_SURFACE = (
    3,
    24,
    35,
    41,
    42,
    44,
)
CHARACTER_MAP, DUMMY_PREFIX, SQUEEZE_SPACES, ESCAPE_SPACES = 2, 3, 4, 5
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, MERGES = 1, 2


@dataclass(frozen=True)
class Vocabulary:
    """Pieces, scores and piece types indexed by token id. Undefined special token ids are None."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    model_type: int
    dummy_prefix: bool
    bos_id: int | None
    eos_id: int | None
    unknown_surface: str

    def text_pieces(self) -> dict[str, int]:
        """Map each normal piece (one that can match input text) to its token id."""
        return {
            piece: id_
            for id_, piece in enumerate(self.pieces)
            if self.kinds[id_] == NORMAL
        }

    def byte_ids(self) -> list[int]:
        """Return the byte-fallback token ids, indexed by byte value."""
        ids = {
            piece: id_
            for id_, piece in enumerate(self.pieces)
            if self.kinds[id_] == BYTE
        }
        return [ids[f"<0x{value:02X}>"] for value in range(256)]


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += size
            yield field_number, message[pos - size : pos]


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_vocabulary(path: str) -> Vocabulary:
    """Load a SentencePiece model from a path that is readable on the driver.

    The model must be lossless (no text normalization, byte fallback enabled), as is usual for
    language models. Other models raise ValueError because they would produce incorrect token ids.
    """
    with open(path, "rb") as file:
        model = list(_parse_protobuf_fields(file.read()))
    entries = [
        dict(_parse_protobuf_fields(value))
        for field_number, value in model
        if field_number == PIECE
    ]
    trainer, normalizer, denormalizer = (
        dict(_parse_protobuf_fields(dict(model).get(field, b"")))
        for field in (TRAINER, NORMALIZER, DENORMALIZER)
    )
    bos_id = trainer.get(BOS_ID, 1)
    eos_id = trainer.get(EOS_ID, 2)
    vocabulary = Vocabulary(
        pieces=[entry[PIECE_TEXT].decode() for entry in entries],
        scores=[
            struct.unpack("<f", entry.get(PIECE_SCORE, bytes(4)))[0]
            for entry in entries
        ],
        kinds=[entry.get(PIECE_KIND, NORMAL) for entry in entries],
        model_type=trainer.get(MODEL_TYPE, UNIGRAM),
        dummy_prefix=bool(normalizer.get(DUMMY_PREFIX, True)),
        bos_id=bos_id if bos_id < len(entries) else None,
        eos_id=eos_id if eos_id < len(entries) else None,
        unknown_surface=trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
    )
    pieces = vocabulary.text_pieces()
    unsupported = {
        "is neither of unigram nor of merge type": vocabulary.model_type
        not in (UNIGRAM, MERGES),
        "rewrites characters": normalizer.get(CHARACTER_MAP)
        or denormalizer.get(CHARACTER_MAP),
        "drops spaces": normalizer.get(SQUEEZE_SPACES, True),
        "doesn't mark spaces": not normalizer.get(ESCAPE_SPACES, True),
        "marks the ends of words": trainer.get(SPACE_AS_SUFFIX),
        "has no byte fallback": not trainer.get(BYTE_FALLBACK),
        "has pieces of other kinds": set(vocabulary.kinds)
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
        "has pieces across words": any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in pieces
        ),
        "lacks characters of its own pieces": {WORD_BOUNDARY_MARKER, *"".join(pieces)}
        - pieces.keys(),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"the model {path} {' and '.join(reasons)}")
    return vocabulary


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens: ``codes`` index ``distinct``; ``bounds`` delimit each text."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def get_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and data bytes of an Arrow large string or binary array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def pre_tokenize(texts: pa.Array, vocabulary: Vocabulary) -> PreTokens:
    """Split texts before each run of spaces and escape the spaces. No piece spans these splits."""
    texts = pc.replace_substring(texts, WORD_BOUNDARY_MARKER, " ")
    if vocabulary.dummy_prefix:
        texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
    offsets, data = get_offsets_and_bytes(texts.cast(pa.large_string()))
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] > is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pre_tokens = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    encoded = pre_tokens.dictionary_encode()
    escaped = pc.replace_substring(encoded.dictionary, " ", WORD_BOUNDARY_MARKER)
    return PreTokens(
        escaped, encoded.indices.to_numpy(), np.searchsorted(boundaries, offsets)
    )
