"""Byte-level BPE encoding and decoding using a SentencePiece model built from token ranks.

SentencePiece merges the adjacent pair whose concatenation has the highest score, leftmost first.
Mapping bytes to characters and scoring each token by its negative rank makes this equivalent to
byte-level BPE. The model is serialised directly to protobuf, with no training step.
"""

import base64
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import pre_tokenizers

from classmill.errors import DataError
from classmill.llm.arrays import Ragged, iter_text_slices
from classmill.llm.tokenizing import encode_by_chunks, to_bytes, bytes_to_unicode

_SLICE_BYTES = 16 << 20
_CHUNK_SIZE = 500

# Enum values in SentencePiece's model format.
_UNKNOWN_PIECE, _BPE_MODEL = 2, 2


class ByteBpe:
    """A byte-level BPE tokenizer in which `tokens[i]` has id `i` and lower ids are merged first."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        vocab = set(tokens)
        if (
            len(vocab) != len(tokens)
            or b"" in vocab
            or any(bytes([byte]) not in vocab for byte in range(256))
        ):
            raise DataError(
                "tokens must be distinct and not empty, and include every single byte"
            )
        self.model = serialize_model(tokens)

    @classmethod
    def from_rank_file(cls, path: str) -> "ByteBpe":
        """Load a tokenizer from a file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as file:
            lines = [line.split() for line in file if line.strip()]
        ranked_tokens = sorted(
            (int(rank), base64.b64decode(token)) for token, rank in lines
        )
        if [rank for rank, _ in ranked_tokens] != list(range(len(ranked_tokens))):
            raise DataError(f"the ranks in {path} do not run from 0 without gaps")
        return cls([token for _, token in ranked_tokens])

    def encode(self, text: Column) -> Column:
        """Encode the full text to token ids, without special tokens. Null or empty text gives an empty array."""
        return self._apply(_Codec.encode, "array<int>", text.cast("string"))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. A null array gives empty bytes; an out-of-vocabulary id raises an error."""
        return self._apply(_Codec.decode, "binary", ids.cast("array<int>"))

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text into a struct of `ids` and `decoded`, using one Python worker instead of two."""
        return self._apply(
            _Codec.round_trip, "ids array<int>, decoded binary", text.cast("string")
        )

    def _apply(
        self,
        method: Callable[..., Iterator[pa.Array]],
        return_type: str,
        column: Column,
    ) -> Column:
        @arrow_udf(return_type)
        def byte_bpe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _Codec(self.model)
            for batch in batches:
                yield from method(codec, batch)

        return byte_bpe(column)


def encode_texts(
    df: DataFrame, tokenizer: ByteBpe, text_col: str = "text", output_col: str = "ids"
) -> DataFrame:
    """Add each text's token ids as `output_col`, without truncation or a shuffle.

    All rows are preserved, including duplicates, and empty input gives empty output. Null text is treated
    as empty. Other columns pass through without being read; an existing `output_col` is overwritten.
    """
    return df.withColumn(output_col, tokenizer.encode(df[text_col]))


def decode_ids(
    df: DataFrame, tokenizer: ByteBpe, ids_col: str = "ids", output_col: str = "decoded"
) -> DataFrame:
    """Decode token ids into `output_col`. This inverts `encode_texts` and handles rows and columns the same way.

    The output is binary because a slice of token ids may end in the middle of a multi-byte character.
    """
    return df.withColumn(output_col, tokenizer.decode(df[ids_col]))


def serialize_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise a SentencePiece `ModelProto` with `tokens[i]` as piece `i`, followed by the required unknown piece."""
    pieces = [
        _encode_message({1: bytes_to_unicode(token), 2: -float(rank)})
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_encode_message({1: "<no piece>", 3: _UNKNOWN_PIECE}))
    # Set model_type, vocab_size and unk_id; disable bos_id, eos_id and pad_id.
    trainer = _encode_message(
        {3: _BPE_MODEL, 4: len(pieces), 40: len(tokens), 41: -1, 42: -1, 43: -1}
    )
    # Set name; disable add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
    normalizer = _encode_message({1: "identity", 3: False, 4: False, 5: False})
    return b"".join(_encode_message({1: piece}) for piece in pieces) + _encode_message(
        {2: trainer, 3: normalizer}
    )


class _Codec:
    """Executor-side wrapper around the loaded model. Each method yields a batch's results in bounded chunks."""

    def __init__(self, model: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        self._unknown = self._processor.unk_id()
        self._tokens = pa.array(
            map(to_bytes, self._processor.id_to_piece(list(range(self._unknown)))),
            pa.binary(),
        )
        self._splitter = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=True
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        for text_slice in iter_text_slices(texts, _SLICE_BYTES):
            yield from _iter_chunks(
                encode_by_chunks(text_slice, self._encode_chunks).to_lists()
            )

    def decode(self, id_lists: pa.Array) -> Iterator[pa.Array]:
        for batch in _iter_chunks(id_lists):
            ids = Ragged.of_lists(batch)
            data, byte_offsets = Ragged.of_bytes(self._tokens.take(ids.values))
            yield Ragged(data, byte_offsets[ids.offsets]).to_binary()

    def round_trip(self, texts: pa.Array) -> Iterator[pa.Array]:
        for ids in self.encode(texts):
            yield pa.StructArray.from_arrays(
                [ids, pa.concat_arrays(self.decode(ids))], ["ids", "decoded"]
            )

    def _encode_chunks(self, chunks: list[str]) -> Ragged:
        """Pre-tokenize chunks with the byte-level regex and encode each distinct pre-token once."""
        pre_token_lists = _to_list_array(
            (map(self._split, batch) for batch in _iter_chunks(chunks)), pa.string()
        )
        pre_tokens = pre_token_lists.flatten().dictionary_encode()
        encoded = _to_list_array(
            (
                self._merge(batch.to_pylist())
                for batch in _iter_chunks(pre_tokens.dictionary)
            ),
            pa.int32(),
        )
        ids = Ragged.of_lists(encoded.take(pre_tokens.indices))
        return Ragged(ids.values, ids.offsets[pre_token_lists.offsets])

    def _split(self, chunk: str) -> list[str]:
        return [pre_token for pre_token, _ in self._splitter.pre_tokenize_str(chunk)]

    def _merge(self, pre_tokens: list[str]) -> Iterator[list[int]]:
        """Apply BPE merges. A pre-token in the vocabulary maps to a single id, even if no merges produce it."""
        piece_ids = self._processor.piece_to_id(pre_tokens)
        merged = self._processor.encode(pre_tokens, num_threads=1)
        return (
            ids if piece_id == self._unknown else [piece_id]
            for piece_id, ids in zip(piece_ids, merged, strict=True)
        )


def _iter_chunks(values: Sequence) -> Iterator[Sequence]:
    return (
        values[start : start + _CHUNK_SIZE]
        for start in range(0, len(values), _CHUNK_SIZE)
    )


def _to_list_array(
    batches: Iterable[Iterable[list]], element_type: pa.DataType
) -> pa.ListArray:
    """Build an Arrow list array, materialising only one batch at a time as Python objects."""
    return pa.concat_arrays(
        [pa.array(batch, pa.list_(element_type)) for batch in chain([[]], batches)]
    )


def _encode_message(fields: dict[int, str | bytes | float | int]) -> bytes:
    """Encode a protobuf message from a mapping of field numbers to values."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        elif isinstance(value, int):
            parts += [_encode_varint(field_number << 3), _encode_varint(value % 2**64)]
        else:
            data = value.encode() if isinstance(value, str) else value
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(data)),
                data,
            ]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
