"""Utilities for processing a task's Arrow batches in bounded memory and tokenizing their texts into words."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
WHITESPACE = b" \t\n\x0b\x0c\r"


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts. The words of text i are `codes[bounds[i]:bounds[i + 1]]`."""

    distinct: pa.Array  # distinct words, as bytes
    codes: np.ndarray  # index of each word in `distinct`
    bounds: np.ndarray
    starts: np.ndarray  # byte offset of each word within its text
    lengths: np.ndarray  # byte length of each word

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word's bytes."""
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.distinct.to_pylist()),
            np.uint64,
            len(self.distinct),
        )
        return hashes[self.codes]


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `size` bytes of `column`, which must have no nulls."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
            // size
        )
        for start, end in find_run_bounds(slice_ids):
            yield batch.slice(start, end - start)


def find_run_bounds(values: np.ndarray) -> list[tuple[int, int]]:
    """Return (start, end) for each run of consecutive equal values."""
    boundaries = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return (
        list(zip([0, *boundaries], [*boundaries, len(values)])) if len(values) else []
    )


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at `starts[i]`."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> EncodedWords:
    """Lowercase A-Z and split on `separators`, which must be ASCII bytes and include the space character."""
    translation_table = bytes(
        ord(" ") if byte in separators else byte for byte in bytes(range(256)).lower()
    )
    raw_texts = as_bytes(texts)
    normalized = np.frombuffer(
        b" ".join([b"", *raw_texts, b""]).translate(translation_table), np.uint8
    )
    text_starts = np.cumsum([1, *(len(text) + 1 for text in raw_texts)])

    is_word_byte = normalized != ord(" ")
    word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = word_boundaries[::2]
    lengths = word_boundaries[1::2] - word_boundaries[::2]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(normalized[is_word_byte])]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()

    bounds = np.searchsorted(starts, text_starts)
    relative_starts = starts - np.repeat(text_starts[:-1], np.diff(bounds))
    return EncodedWords(
        words.dictionary, words.indices.to_numpy(), bounds, relative_starts, lengths
    )
