"""Byte-level BPE encoding and decoding, using a SentencePiece model built from a rank file.

SentencePiece merges characters while the rank file merges bytes, so each byte is mapped to a
unique character. Each token becomes a piece scored by its negative rank, with identity
normalization, so the highest-scoring merge is the one with the lowest rank. Text is split into
pre-tokens by a regex, and each pre-token is encoded independently. No training is involved.
"""

from __future__ import annotations

import struct
from base64 import b64decode
from codecs import charmap_build, charmap_decode, charmap_encode
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelmart.llm.piece_cache import PieceCache
from reelmart.llm.workers import ship_library, text_bytes, with_computed_columns
from reelmart.sources.paths import Folder

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# None of these characters is whitespace or otherwise special to SentencePiece.
_BYTE_CHARACTERS = "".join(chr(0x100 + byte) for byte in range(256))
_CHARACTER_BYTES = charmap_build(_BYTE_CHARACTERS)

# Field numbers and enum values from the SentencePiece model protobuf.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_UNKNOWN = 2
_MODEL_TYPE, _BPE = 3, 2
_NAME = 1
_DUMMY_PREFIX = 3
_REMOVE_SPACES = 4
_ESCAPE_SPACES = 5


@dataclass(frozen=True)
class BpeModel:
    """A serialised SentencePiece model, the rank of each piece as uint32, and the split pattern."""

    serialised: bytes
    ranks: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(cls, path: Folder, pattern: str = SPLIT_PATTERN) -> BpeModel:
        """Load a model from a local file with one base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls.from_ranks(
            {b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> BpeModel:
        """Build a model from a vocabulary covering all 256 bytes. Ranks need not be contiguous."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        ranked_tokens = sorted((rank, token) for token, rank in ranks.items() if token)
        pieces = [
            _encode_protobuf_field(_PIECE_TEXT, _to_piece(token).encode())
            + _encode_protobuf_field(_PIECE_SCORE, -float(rank))
            for rank, token in ranked_tokens
        ]
        # SentencePiece requires an <unk> piece, although unknown input cannot occur here.
        pieces.append(
            _encode_protobuf_field(_PIECE_TEXT, b"<unk>")
            + _encode_protobuf_field(_PIECE_TYPE, _UNKNOWN)
        )
        disabled_flags = (
            _encode_protobuf_field(flag, 0)
            for flag in (_DUMMY_PREFIX, _REMOVE_SPACES, _ESCAPE_SPACES)
        )
        message = (
            *(_encode_protobuf_field(_PIECES, piece) for piece in pieces),
            _encode_protobuf_field(_TRAINER, _encode_protobuf_field(_MODEL_TYPE, _BPE)),
            _encode_protobuf_field(
                _NORMALIZER,
                _encode_protobuf_field(_NAME, b"identity") + b"".join(disabled_flags),
            ),
        )
        return cls(
            b"".join(message), _pack([rank for rank, _ in ranked_tokens]), pattern
        )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _to_piece(token: bytes) -> str:
    return charmap_decode(token, "strict", _BYTE_CHARACTERS)[0]


def _from_piece(piece: str) -> bytes:
    return charmap_encode(piece, "strict", _CHARACTER_BYTES)[0]


def _pack(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class BpeCodec:
    """Encoder and decoder for a ``BpeModel``."""

    def __init__(self, model: BpeModel) -> None:
        self._processor = SentencePieceProcessor(model_proto=model.serialised)
        self._ranks = np.frombuffer(model.ranks, "<u4").tolist()
        self._pattern = regex.compile(model.pattern)
        self._cache = PieceCache(self._encode_pre_token)
        pieces = self._processor.id_to_piece(list(range(len(self._ranks))))
        self._rank_of = dict(zip(pieces, self._ranks))
        self._token_of = dict(zip(self._ranks, map(_from_piece, pieces)))

    def _encode_pre_token(self, pre_token: str) -> bytes:
        piece = _to_piece(pre_token.encode())
        # An in-vocabulary pre-token encodes to one token, even if no merge sequence produces it.
        if piece in self._rank_of:
            return _pack([self._rank_of[piece]])
        return _pack(
            [self._ranks[piece_id] for piece_id in self._processor.encode(piece)]
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text as uint32 token IDs."""
        return np.frombuffer(self._cache.encode_all(self._pattern.findall(text)), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token IDs to bytes, raising KeyError for an out-of-vocabulary ID."""
        return b"".join(map(self._token_of.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def _get_cached_codec(model: BpeModel) -> BpeCodec:
    """Load the codec once per worker so that its encoding cache is reused across tasks."""
    return BpeCodec(model)


def with_token_ids(
    docs: DataFrame, model: BpeModel, packed: bool = False, round_trip: bool = False
) -> DataFrame:
    """Add ``token_ids`` and the token count ``n_tokens``, without a shuffle.

    IDs are returned as an array, or as little-endian uint32 bytes if ``packed`` is set. Null or
    empty text produces no tokens. There are no special tokens, and invalid UTF-8 is replaced with
    U+FFFD. ``round_trip`` also adds ``decoded``, the bytes decoded from the IDs.
    """

    def make_encoder() -> Callable[[bytes], tuple]:
        codec = _get_cached_codec(model)

        # Cache the last result, since source mixing repeats a document in consecutive rows.
        @lru_cache(maxsize=1)
        def encode(text: bytes) -> tuple:
            ids = codec.encode(text.decode(errors="replace"))
            encoded = (ids.tobytes() if packed else ids.view("<i4"), len(ids))
            return (*encoded, codec.decode(ids)) if round_trip else encoded

        return encode

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
    return with_computed_columns(
        docs, schema + ", decoded binary" * round_trip, make_encoder, text_bytes()
    )


def with_decoded_bytes(df: DataFrame, model: BpeModel) -> DataFrame:
    """Decode ``token_ids`` (packed or array) into the binary column ``decoded``.

    The result is null if ``token_ids`` is null or contains a null or out-of-vocabulary ID.
    """
    ship_library(df.sparkSession)

    def decode_row(ids: pa.Scalar) -> bytes | None:
        if not ids.is_valid:
            return None
        try:
            if isinstance(ids, pa.ListScalar):
                return _get_cached_codec(model).decode(ids.values.to_numpy())
            return _get_cached_codec(model).decode(
                np.frombuffer(ids.as_buffer(), "<u4")
            )
        except (KeyError, ValueError):
            return None

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(map(decode_row, batch), pa.binary())

    return df.withColumn("decoded", decode("token_ids"))
