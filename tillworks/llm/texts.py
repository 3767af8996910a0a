"""Vectorized word splitting and hashing within a task, avoiding a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.arrays import (
    offsets_from_counts,
    split_by_weight,
    concat_ranges,
    mix64,
)

# Process texts in slices of this many bytes to bound the size of intermediate arrays.
SLICE_BYTES = 2 << 20
WHITE_SPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    return split_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their `text` column."""
    return (batch[chunk] for batch in batches for chunk in text_slices(batch["text"]))


def encode_texts(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to strings, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in encode_texts(texts)]


class Words:
    """Word offsets for a batch of texts, with words indexed consecutively across the batch.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` has `counts[t]` words starting at word index
    `firsts[t]`, and begins at byte offset `bounds[t]`. `separators` must include the space.
    """

    def __init__(self, texts: list[bytes], separators: bytes = WHITE_SPACE):
        self.data = b" ".join([*texts, b" " * 8])
        self.bounds = offsets_from_counts(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        is_word_byte = bytes(byte not in separators for byte in range(256))
        self._inside = np.frombuffer(self.data.translate(is_word_byte), bool)
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        word_offsets = np.searchsorted(self.starts, self.bounds)
        self.firsts = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

    def passages(
        self, start_indices: np.ndarray, counts: np.ndarray | int
    ) -> list[bytes]:
        """Return the original bytes of each word range. Ranges must contain at least one word."""
        spans = zip(
            self.starts[start_indices].tolist(),
            self.ends[start_indices + counts - 1].tolist(),
        )
        return [self.data[start:end] for start, end in spans]

    def strings(self) -> pa.Array:
        word_bytes = np.frombuffer(self.data, np.uint8)[self._inside]
        buffers = [
            None,
            pa.py_buffer(offsets_from_counts(self.ends - self.starts)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte blocks."""
        int64_view = np.ndarray(len(self.data) - 7, "<i8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            int64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_words = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_block_counts)
        offsets = 8 * concat_ranges(1, extra_block_counts)
        blocks = (
            int64_view[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(hashes, word_idx, mix64(blocks ^ mix64(offsets)))
        return mix64(hashes + lengths)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash all n-grams of `size` words; return the count per text and the flattened hashes.

        A shorter text produces a single hash of all its words; a text with no words produces none.
        """
        padded_starts = self.firsts + np.arange(len(self.counts)) * (size - 1)
        num_positions = len(self.starts) + len(self.counts) * (size - 1)
        padded = np.zeros(num_positions + size, np.int64)
        padded[concat_ranges(padded_starts, self.counts)] = self.hashes()
        sums = np.zeros(num_positions, np.int64)
        for shift, factor in enumerate(mix64(np.arange(size)) | 1):
            sums += padded[shift : shift + num_positions] * factor
        counts = np.maximum(self.counts - size + 1, self.counts > 0)
        return counts, mix64(sums[concat_ranges(padded_starts, counts)])
