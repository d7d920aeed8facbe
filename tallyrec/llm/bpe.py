"""Byte-level BPE using a SentencePiece model serialised directly from a ranked vocabulary.

Each byte maps to one printable character, each token is a piece scored by its negative rank, and the normaliser is
the identity. SentencePiece then merges the highest-scoring adjacent pair first, leftmost on a tie, which is equivalent
to byte-level BPE. No training or shuffle is needed: each task loads the model (about 1 MB) and processes its own rows.

Which characters count as letters or digits depends on the Unicode version of the installed ``regex`` package.
"""

import base64
import struct
from array import array
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from tallyrec.llm.columns import map_texts, slice_texts_by_size, with_struct_fields

# The pre-tokenisation pattern used by the public 50k vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token ids are stored in the format that training data loaders read: ``numpy.frombuffer(token_ids, ID_TYPE)``.
ID_TYPE = np.dtype("<u4")

_CHARACTER_OF_BYTE = {byte: 0x100 + byte for byte in range(256)}
_BYTE_OF_CHARACTER = {character: byte for byte, character in _CHARACTER_OF_BYTE.items()}

# A task clears its cache of encoded pre-tokens once it reaches about this size.
_CACHE_BYTES = 64 << 20
_CACHE_ENTRY_BYTES = 130


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_CHARACTER_OF_BYTE)


@dataclass(frozen=True)
class BpeModel:
    """A serialised SentencePiece model whose ids are the vocabulary ranks, and its pre-tokenisation pattern."""

    serialised: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "BpeModel":
        """:param ranks: the rank of every single byte and merged token, contiguous from 0."""
        tokens = sorted(ranks, key=ranks.get)
        if [ranks[token] for token in tokens] != list(range(len(tokens))) or len(
            tokens
        ) > 2**24:
            raise ValueError(
                "ranks must count from 0 without gaps, and fit a 32-bit float exactly"
            )
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")

        # Field numbers and enum values come from sentencepiece_model.proto.
        pieces = [
            _encode_protobuf_field(1, _token_to_piece(token).encode())
            + _encode_protobuf_field(2, -float(rank))
            for rank, token in enumerate(tokens)
        ]
        unknown_piece = _encode_protobuf_field(1, b"<unk>") + _encode_protobuf_field(
            3, 2
        )
        trainer_spec = _encode_protobuf_field(3, 2) + _encode_protobuf_field(
            40, len(tokens)
        )
        identity_normaliser = (
            _encode_protobuf_field(1, b"identity")
            + _encode_protobuf_field(3, False)
            + _encode_protobuf_field(4, False)
            + _encode_protobuf_field(5, False)
        )
        vocabulary = b"".join(
            _encode_protobuf_field(1, piece) for piece in [*pieces, unknown_piece]
        )
        return cls(
            vocabulary
            + _encode_protobuf_field(2, trainer_spec)
            + _encode_protobuf_field(3, identity_normaliser),
            pattern,
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BpeModel":
        """Load a vocabulary with one base64 token and its rank per line. Only the driver needs the file."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


class _Codec:
    """A task-local encoder and decoder for a ``BpeModel``."""

    def __init__(self, model: BpeModel):
        self._processor = sentencepiece.SentencePieceProcessor(
            model_proto=model.serialised
        )
        self._pattern = regex.compile(model.pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        self._id_of = {piece: token_id for token_id, piece in enumerate(pieces)}
        self._tokens = pa.array(
            [piece.translate(_BYTE_OF_CHARACTER).encode("latin-1") for piece in pieces]
        )
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        split_texts = [self._pattern.findall(text) for text in texts.to_pylist()]
        self._learn(list(set(chain.from_iterable(split_texts)).difference(self._known)))
        return pa.array(
            [
                b"".join(map(self._known.__getitem__, pre_tokens))
                for pre_tokens in split_texts
            ],
            pa.binary(),
        )

    def _learn(self, pre_tokens: list[str]) -> None:
        pieces = [_token_to_piece(pre_token.encode()) for pre_token in pre_tokens]
        for pre_token, piece, ids in zip(
            pre_tokens, pieces, self._processor.encode(pieces, num_threads=1)
        ):
            # A pre-token in the vocabulary encodes as a single token, even if no merge sequence produces it.
            packed_ids = array(
                "I", [self._id_of[piece]] if piece in self._id_of else ids
            ).tobytes()
            self._known[pre_token] = packed_ids
            self._known_bytes += _CACHE_ENTRY_BYTES + len(piece) + len(packed_ids)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        ids = [np.frombuffer(row or b"", ID_TYPE) for row in packed_ids.to_pylist()]
        offsets = np.cumsum([0, *map(len, ids)])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._tokens.take(np.concatenate(ids))),
            b"",
        )


def _with_token_count(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.withColumn(
        "n_tokens", (octet_length("token_ids") / ID_TYPE.itemsize).cast("long")
    )


def encode(documents_df: DataFrame, model: BpeModel) -> DataFrame:
    """Tokenise each full text, adding ``token_ids`` (packed as ``ID_TYPE``) and ``n_tokens``. Adds no special tokens.

    All rows are kept, including duplicates. Null or empty text has no tokens. Existing output columns are replaced.
    """
    return _with_token_count(
        documents_df.withColumn(
            "token_ids", map_texts("text", pa.binary(), lambda: _Codec(model).encode)
        )
    )


def decode(encoded_df: DataFrame, model: BpeModel) -> DataFrame:
    """Decode ``token_ids`` to bytes, adding or replacing ``decoded``. Null gives empty bytes; unknown ids raise."""

    @arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(model)
        for packed_ids in batches:
            for chunk in slice_texts_by_size(packed_ids):
                yield codec.decode(packed_ids[chunk])

    return encoded_df.withColumn("decoded", decode_batches("token_ids"))


def encode_and_decode(documents_df: DataFrame, model: BpeModel) -> DataFrame:
    """Run ``encode`` and ``decode`` in a single Python UDF pass, for verifying that the round trip is lossless."""
    result_type = pa.struct({"token_ids": pa.binary(), "decoded": pa.binary()})

    def make_round_trip() -> Callable[[pa.Array], pa.Array]:
        codec = _Codec(model)

        def round_trip(texts: pa.Array) -> pa.Array:
            packed_ids = codec.encode(texts)
            return pa.StructArray.from_arrays(
                [packed_ids, codec.decode(packed_ids)], type=result_type
            )

        return round_trip

    return _with_token_count(
        with_struct_fields(
            documents_df, map_texts("text", result_type, make_round_trip)
        )
    )
