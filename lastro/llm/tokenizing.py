"""Tokenize texts and split the token ids into pieces that fit a training sequence."""

import json
import os
import string
import struct
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from lastro.llm.batches import (
    limit_arrow_batch_size,
    release_memory,
    iter_slices,
    sanitize_text,
)

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")

_NON_ASCII, _CONTROL, _SPACE, _LETTER, _OTHER_GRAPHIC = range(5)
_BYTE_KINDS = np.repeat(np.uint8([_CONTROL, _NON_ASCII]), 128)
_BYTE_KINDS[list(b" \n")] = _SPACE
_BYTE_KINDS[0x21:0x7F] = _OTHER_GRAPHIC
_BYTE_KINDS[list(string.ascii_letters.encode())] = _LETTER

# Fragments are cached in Arrow columns, which use a quarter of the memory of Python objects.
_CACHE_SCHEMA = pa.schema({"fragment": pa.large_string(), "ids": pa.large_binary()})
_MAX_REMEMBERED_BYTES = 16 << 20

# A byte-level vocabulary maps unprintable bytes to code points starting at 256.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_UNPRINTABLE_BYTE_CODE_POINTS = {
    byte: code_point
    for code_point, byte in enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES), 256)
}


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, max_tokens: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split into pieces of at most ``max_tokens``.

    Returns (doc_id, piece, start, length, ids) rows, with ids encoded as little-endian uint32. Only
    a document's first piece can be shorter than ``max_tokens``. ``tokenizer_path`` is the local
    path of a byte-level BPE tokenizer. Special token strings in the input are encoded as plain text.

    A null or empty text yields one piece containing only ``eos_token_id``. Duplicate rows and rows
    with a null id are each tokenized. Other columns are ignored. Empty input returns an empty
    result.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _validate_byte_level_tokenizer(json.loads(tokenizer_json))
    limit_arrow_batch_size(documents.sparkSession)
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = FragmentEncoder(tokenizer_broadcast.value)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
                yield _build_pieces_batch(
                    batch["doc_id"][row_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_tokens,
                )
        del encoder
        release_memory()

    return documents.select(col("doc_id").cast("bigint"), sanitize_text()).mapInArrow(
        tokenize_partition, _PIECES_SCHEMA
    )


class FragmentEncoder:
    """Byte-level BPE encoder that caches token ids per text fragment.

    Tokens never cross word boundaries, so a text's ids are the concatenation of its fragments' ids.
    Most fragments are repeats, which makes this several times faster than encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core, so keep the tokenizer single-threaded.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._model = self._tokenizer.model
        self._known = _CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets delimiting each text."""
        text_bytes, text_offsets = _to_values_and_offsets(
            texts.cast(pa.large_binary()), np.uint8
        )
        fragment_offsets = _find_fragment_bounds(text_bytes, text_offsets)
        fragments = _from_values_and_offsets(
            pa.large_string(), text_bytes, fragment_offsets
        ).dictionary_encode()
        encoded = self._ids_of(fragments.dictionary)
        ids, token_offsets = _to_values_and_offsets(
            encoded.take(fragments.indices), _TOKEN_ID_DTYPE
        )
        return ids, token_offsets[np.searchsorted(fragment_offsets, text_offsets)]

    def _ids_of(self, fragments: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Return the token ids of distinct ``fragments``, tokenizing only the cache misses."""
        if self._known.get_total_buffer_size() > _MAX_REMEMBERED_BYTES:
            self._known = _CACHE_SCHEMA.empty_table()
        positions = pc.index_in(self._known["fragment"], fragments)
        hit_indices = positions.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(positions.is_valid())
        miss_indices = np.delete(np.arange(len(fragments)), hit_indices)
        ids = pa.concat_arrays(
            [*cached_ids.chunks, self._learn(fragments.take(miss_indices))]
        )
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _learn(self, fragments: pa.LargeStringArray) -> pa.LargeBinaryArray:
        id_lists = map(self._tokenize, fragments.to_numpy(zero_copy_only=False))
        ids = pa.array(
            [struct.pack(f"<{len(id_list)}I", *id_list) for id_list in id_lists],
            pa.large_binary(),
        )
        if len(fragments):
            new_entries = pa.table([fragments, ids], schema=_CACHE_SCHEMA)
            self._known = pa.concat_tables([self._known, new_entries])
        return ids

    def _tokenize(self, fragment: str) -> list[int]:
        if not fragment.removeprefix(" ").isalpha():
            return self._tokenizer.encode(fragment, add_special_tokens=False).ids
        # A single word can skip pre-tokenization, which is half of the tokenizer's work.
        byte_level_text = (
            fragment.encode().decode("latin-1").translate(_UNPRINTABLE_BYTE_CODE_POINTS)
        )
        return [token.id for token in self._model.tokenize(byte_level_text)]


def _validate_byte_level_tokenizer(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or not all(token["special"] for token in config["added_tokens"])
    ):
        raise ValueError(
            "The tokenizer must be a byte-level BPE that leaves the text as it is."
        )


def _find_fragment_bounds(
    text_bytes: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Find byte offsets where the pre-tokenizer splits regardless of any non-ASCII characters."""
    kinds = _BYTE_KINDS[text_bytes]
    prev_kind, next_kind = kinds[:-1], kinds[1:]
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[text_offsets] = True
    is_boundary[:-2] |= (
        (prev_kind == _SPACE) & (next_kind >= _LETTER) & ~is_boundary[1:-1]
    )
    is_boundary[1:-1] |= (
        (prev_kind == _LETTER) & (next_kind != _LETTER) & (next_kind != _NON_ASCII)
    )
    is_boundary[1:-1] |= (prev_kind >= _LETTER) & (next_kind == _SPACE)
    return np.flatnonzero(is_boundary)


def _build_pieces_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    )
    piece_ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_tokens
    )
    piece_lengths = np.minimum(piece_ends, max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_ends - piece_lengths,
            "length": piece_lengths,
            "ids": _from_values_and_offsets(
                pa.large_binary(), token_ids, np.cumsum([0, *piece_lengths])
            ).cast(pa.binary()),
        }
    )


def _to_values_and_offsets(
    array: pa.LargeBinaryArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the array's data as flat ``dtype`` values, and the offsets delimiting each element."""
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, array.offset * 8)
    values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def _from_values_and_offsets(
    arrow_type: pa.DataType, values: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)
