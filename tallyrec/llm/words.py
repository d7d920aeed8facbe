"""Vectorized tokenization and n-gram hashing for a batch of texts, using flat arrays.

``offsets`` always holds each text's start index in a flat array, followed by the array's length.
"""

import numpy as np
import pyarrow as pa
import xxhash

from tallyrec.llm.columns import WHITE_SPACE

# Lookup tables that map each byte to a class. A token is a run of bytes of the same nonzero class.
WHITESPACE_BYTE_CLASSES = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))
WORD_PUNCT_BYTE_CLASSES = bytes(
    WHITESPACE_BYTE_CLASSES[byte] * (1 if byte > 127 or chr(byte).isalnum() else 2)
    for byte in range(256)
)

# 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def flatten_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and the per-text offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def split_words(
    texts: pa.Array, byte_classes: bytes = WHITESPACE_BYTE_CLASSES
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize the texts and return a flat, dictionary-encoded token array and the per-text offsets."""
    data, offsets = flatten_text_bytes(texts)
    class_ids = np.frombuffer(data.translate(byte_classes), np.uint8)
    is_boundary = np.ones(len(class_ids) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    runs = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    is_token = class_ids[boundaries[:-1]] != 0
    return runs.filter(is_token).dictionary_encode(), np.searchsorted(
        boundaries[:-1][is_token], offsets
    )


def word_hashes(
    texts: pa.Array, byte_classes: bytes = WHITESPACE_BYTE_CLASSES
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit token hashes and the per-text offsets."""
    words, offsets = split_words(texts, byte_classes)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(False)), np.uint64
    )
    return vocab_hashes[words.indices.to_numpy()], offsets


def chain_hash(prefix_hash: np.ndarray, next_hash: np.ndarray) -> np.ndarray:
    """Combine the hash of a sequence prefix with the hash of the next element."""
    return (
        (prefix_hash ^ (prefix_hash >> np.uint64(29))) * _MULTIPLIER + next_hash
    ) * _MULTIPLIER


def ngram_hashes(
    token_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start position of each n-gram that does not cross a text boundary."""
    n_windows = max(len(token_hashes) - n + 1, 0)
    window_hashes = token_hashes[:n_windows]
    for step in range(1, n):
        window_hashes = chain_hash(window_hashes, token_hashes[step : step + n_windows])
    row_indices = offsets_to_row_indices(offsets)
    starts = np.flatnonzero(row_indices[:n_windows] == row_indices[n - 1 :])
    return window_hashes[starts], starts


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Map each element of a flat array to the row index of its text."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values for each text. Each sum is independent of the other texts in the batch."""
    is_nonempty = np.diff(offsets) > 0
    totals = np.zeros(
        len(is_nonempty), np.float64 if values.dtype.kind == "f" else np.int64
    )
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=totals.dtype
    )
    return totals
