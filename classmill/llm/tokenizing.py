"""Tokenize batches of texts with byte-level BPE vocabularies.

Most words in a batch are duplicates, so each distinct word is encoded only once.
"""

import json
import os
from collections.abc import Callable
from functools import cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from classmill.errors import DataError
from classmill.llm.arrays import ASCII_SPACE, Ragged, iter_text_slices

# Byte-level BPE pre-tokenization: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Vocabularies map each byte to a visible character: itself if visible, else the next unused code point from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
BYTE_TO_UNICODE = [
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
]
_UNICODE_TO_BYTE = {
    ord(character): byte for byte, character in enumerate(BYTE_TO_UNICODE)
}

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(character.encode()[-2:], "big")
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace()
]

# No chunk can contain this separator, because `encode_by_chunks` would split it at the space.
_SEPARATOR = "\x00 "
_SEPARATOR_ID = 2**31 - 1
_LONG_CHUNK = 2_000

# Encoding uses about ten times the input size in memory, so texts are encoded in slices of this size.
_SLICE_BYTES = 2 << 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def bytes_to_unicode(data: bytes) -> str:
    return data.decode("latin-1").translate(BYTE_TO_UNICODE)


def to_bytes(characters: str) -> bytes:
    return characters.translate(_UNICODE_TO_BYTE).encode("latin-1")


def encode_by_chunks(texts: pa.Array, encode: Callable[[list[str]], Ragged]) -> Ragged:
    """Return each text's token ids by applying `encode` to deduplicated chunks. Null texts have no ids.

    Texts are split where ASCII whitespace follows a non-whitespace character. No match of
    `SPLIT_PATTERN` crosses such a boundary or depends on the text beyond it.
    """
    data, offsets = Ragged.of_bytes(texts)
    space_offsets = np.flatnonzero(ASCII_SPACE[data])
    prev_bytes = data.take(space_offsets - 1, mode="clip")
    suffixes = (
        data.take(space_offsets - 2, mode="clip").astype(np.uint16) << 8 | prev_bytes
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        space_offsets[
            ~ASCII_SPACE[prev_bytes] & ~np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)
        ]
    ] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    chunks = Ragged(data, boundaries).to_binary().dictionary_encode()
    ids = encode(
        chunks.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
    ).take(chunks.indices)
    return Ragged(ids.values, ids.offsets[np.searchsorted(boundaries, offsets)])


class ByteLevelTokenizer:
    """A tokenizer that matches the `tokenizers` library on plain byte-level BPE files, without special tokens.

    Special token strings in the input are treated as ordinary text. If ids follow merge order and
    every token encodes to itself, rank-based merging produces the same ids. Both conditions are
    validated so that the much faster tiktoken can do the encoding.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            self._definition = file.read()
        config = json.loads(self._definition)
        pre_tokenizer = {"use_regex": True} | (config["pre_tokenizer"] or {})
        is_plain = (
            pre_tokenizer.items()
            >= {
                "type": "ByteLevel",
                "use_regex": True,
                "add_prefix_space": False,
            }.items()
        )
        if config["model"]["type"] != "BPE" or config["normalizer"] or not is_plain:
            raise DataError(f"{path} is not a plain byte-level BPE tokenizer")

        vocabulary = config["model"]["vocab"]
        merged = [
            "".join(merge).replace(" ", "") for merge in config["model"]["merges"]
        ]
        ids = [vocabulary[token] for token in merged]
        hf_tokenizer = self._library()
        model = hf_tokenizer.model
        adds_regular_tokens = any(
            not token["special"] for token in config["added_tokens"]
        )
        if (
            adds_regular_tokens
            or ids != sorted(set(ids))
            or any(len(model.tokenize(token)) != 1 for token in merged)
        ):
            raise DataError(f"the ids in {path} are not merge ranks")
        self.n_ids = hf_tokenizer.get_vocab_size()
        self._ranks = {
            to_bytes(token): vocabulary[token] for token in (*BYTE_TO_UNICODE, *merged)
        }

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the int32 token ids of each text."""
        encoding = tiktoken.Encoding(
            "chunks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={_SEPARATOR: _SEPARATOR_ID},
        )
        encode = partial(self._encode_chunks, encoding, cache(self._library))
        parts = [
            encode_by_chunks(batch, encode).to_lists()
            for batch in iter_text_slices(texts, _SLICE_BYTES)
        ]
        return Ragged.of_lists(pa.chunked_array(parts, pa.list_(pa.int32())))

    def _library(self) -> Tokenizer:
        hf_tokenizer = Tokenizer.from_str(self._definition)
        hf_tokenizer.encode_special_tokens = True
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        return hf_tokenizer

    @staticmethod
    def _encode_chunks(
        encoding: tiktoken.Encoding,
        get_hf_tokenizer: Callable[[], Tokenizer],
        chunks: list[str],
    ) -> Ragged:
        """Encode chunks, using `tokenizers` for long ones because tiktoken can be quadratic in pre-token length."""
        long_indices = np.flatnonzero(
            np.fromiter(map(len, chunks), np.int64, len(chunks)) > _LONG_CHUNK
        )
        long_ids = []
        for index in long_indices:
            long_ids.append(
                get_hf_tokenizer()
                .encode_batch_fast([chunks[index]], add_special_tokens=False)[0]
                .ids
            )
            chunks[index] = ""

        joined = _SEPARATOR.join([*chunks, ""])
        flat_ids = encoding.encode_to_numpy(
            joined, allowed_special="all", disallowed_special=()
        ).view(np.int32)
        is_separator = flat_ids == _SEPARATOR_ID
        short_ids = Ragged.of_lengths(
            flat_ids[~is_separator],
            np.diff(np.flatnonzero(is_separator), prepend=-1) - 1,
        )

        take_indices = np.arange(len(chunks))
        take_indices[long_indices] = len(chunks) + np.arange(len(long_indices))
        all_ids = pa.concat_arrays(
            [short_ids.to_lists(), pa.array(long_ids, pa.list_(pa.int32()))]
        )
        return Ragged.of_lists(all_ids.take(take_indices))
