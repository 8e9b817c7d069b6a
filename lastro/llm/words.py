"""Vectorized tokenization of a batch of texts into lowercase words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

# Unicode has no letter, digit or space beyond its first four planes.
_NUM_CODE_POINTS = 0x40000


class Words(NamedTuple):
    """Dictionary-encoded tokens, so word-level features are computed once per distinct word."""

    vocabulary: pa.LargeBinaryArray
    """The distinct words, encoded as UTF-32."""
    ids: np.ndarray
    """The vocabulary index of each token, in order across all texts."""
    starts: np.ndarray
    """The start offset of each token within its text, in code points."""
    bounds: np.ndarray
    """Token offsets: text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]`` (exclusive)."""

    def spellings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary as a flat array of code points and an array of word offsets."""
        _, offsets_buffer, data_buffer = self.vocabulary.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64, len(self.vocabulary) + 1) // 4
        return np.frombuffer(data_buffer, np.uint32, offsets[-1]), offsets


def build_character_classes(*patterns: str) -> np.ndarray:
    """Map each code point to the 1-based index of the last matching pattern, or 0 if none match."""
    characters = "".join(map(chr, range(_NUM_CODE_POINTS)))
    char_classes = np.zeros(_NUM_CODE_POINTS, np.uint8)
    for class_id, pattern in enumerate(patterns, 1):
        for match in regex.finditer(f"{pattern}+", characters, regex.VERSION1):
            char_classes[match.start() : match.end()] = class_id
    return char_classes


def split_words(texts: pa.Array, char_classes: np.ndarray) -> Words:
    """Tokenize texts into runs of the same nonzero character class. Space must map to class 0."""
    lowercase_texts = pc.utf8_lower(texts).to_pylist()
    text_starts = np.cumsum([1, *(len(text) + 1 for text in lowercase_texts)])
    utf32_bytes = " ".join(["", *lowercase_texts, ""]).encode("utf-32-le")
    class_ids = char_classes.take(np.frombuffer(utf32_bytes, np.uint32), mode="clip")
    run_offsets = np.concatenate(
        [[0], np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1]
    )
    is_word = class_ids[run_offsets[:-1]] != 0
    buffers = [None, pa.py_buffer(run_offsets * 4), pa.py_buffer(utf32_bytes)]
    runs = pa.Array.from_buffers(pa.large_binary(), len(is_word), buffers)
    encoded = runs.filter(is_word).dictionary_encode()
    starts = run_offsets[:-1][is_word]
    bounds = np.searchsorted(starts, text_starts)
    starts -= np.repeat(text_starts[:-1], np.diff(bounds))
    return Words(encoded.dictionary, encoded.indices.to_numpy(), starts, bounds)


def hash_binary_values(binary_array: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each binary value."""
    values = binary_array.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
