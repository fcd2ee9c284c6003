"""Vectorised, block-wise text processing within a task, using arrays of bytes, words and hashes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are tens of times larger than their block, so this bounds worker memory.
BLOCK_BYTES = 1 << 19

# Lookup tables marking which byte values are part of a word.
NON_WHITESPACE_MASK = bytes(not bytes([value]).isspace() for value in range(256))
NON_PUNCTUATION_MASK = bytes(
    value > 127 or bytes([value]).isalnum() for value in range(256)
)


def blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `BLOCK_BYTES`, without splitting any individual text."""
    block_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // BLOCK_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1).tolist(), len(texts)]
    return (texts[start:end] for start, end in pairwise(boundaries) if end > start)


def to_byte_buffer(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the padded texts as one contiguous byte array, along with their boundary offsets."""
    padded = pc.binary_join_element_wise(before, texts.cast(pa.string()), after, "")
    offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    return np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]), offsets


class TokenizedTexts:
    """The flattened words of a batch of texts. Text `i` spans words `offsets[i]:offsets[i + 1]`."""

    def __init__(self, texts: pa.Array, word_mask: bytes = NON_WHITESPACE_MASK):
        self.data, self.byte_offsets = to_byte_buffer(texts, after="\n")
        self._inside = np.frombuffer(self.data.tobytes().translate(word_mask), bool)
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - self.starts
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)

    def strings(self) -> pa.Array:
        buffers = map(
            pa.py_buffer, (lengths_to_offsets(self.lengths), self.data[self._inside])
        )
        return pa.LargeStringArray.from_buffers(len(self.starts), *buffers)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing eight bytes at a time."""
        chunk_offsets = lengths_to_offsets((self.lengths + 7) >> 3)
        word_idx = segment_ids(chunk_offsets)
        byte_pos = 8 * segment_positions(chunk_offsets)
        padded = np.concatenate([self.data, np.zeros(7, np.uint8)])
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=1)[
            self.starts[word_idx] + byte_pos
        ]
        remaining_bytes = (self.lengths[word_idx] - byte_pos).view(np.uint64)
        chunks <<= 64 - 8 * np.minimum(remaining_bytes, 8)
        return np.diff(
            lengths_to_offsets(mix64(chunks + mix64(remaining_bytes)))[chunk_offsets]
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to boundary offsets: a cumulative sum with a leading zero."""
    return np.cumulative_sum(lengths, include_initial=True)


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the unique values in ascending order. Much faster than `np.unique` for integers."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer on unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
