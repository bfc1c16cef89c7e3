"""A Bloom filter over word windows (n-grams), used to rule out texts that cannot contain a match."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import xxhash

from milepost.llm.batches import EncodedWords

NUM_PROBES = 8
_HASH_MULTIPLIER = np.uint64(xxhash.xxh3_64_intdigest(b"") | 1)


class WindowFilter(NamedTuple):
    """Bloom filter bits and window widths in words. Saturation adds false positives, never false negatives."""

    bits: np.ndarray
    widths: set[int]

    @classmethod
    def empty(cls, num_bytes: int) -> "WindowFilter":
        """Create an empty filter. Four bytes per window give a false positive rate of about 6 per million windows."""
        return cls(np.zeros(num_bytes, np.uint8), set())

    def add(self, words: EncodedWords, widths: list[int]) -> None:
        """Add every window of `widths[i]` words in text i."""
        self.widths.update(widths)
        for width, text_indices, hashes in _hash_windows(words, set(widths)):
            hashes = hashes[np.take(widths, text_indices) == width]
            for _ in range(NUM_PROBES):
                np.bitwise_or.at(self.bits, *self._places(hashes))
                hashes = _mix_hashes(hashes)

    def may_hold(self, words: EncodedWords) -> np.ndarray:
        """Return a boolean mask of the texts that may contain an added window."""
        is_candidate = np.zeros(len(words.bounds) - 1, bool)
        for _, text_indices, hashes in _hash_windows(words, self.widths):
            for _ in range(NUM_PROBES):
                byte_offsets, masks = self._places(hashes)
                hits = np.flatnonzero(self.bits[byte_offsets] & masks)
                text_indices = text_indices[hits]
                hashes = _mix_hashes(hashes[hits])
            is_candidate[text_indices] = True
        return is_candidate

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return ((hashes >> 32) * len(self.bits) >> 32).view(np.int64), 1 << (
            hashes & 7
        ).astype(np.uint8)


def _hash_windows(
    words: EncodedWords, widths: set[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (width, text indices, window hashes) for each width, hashing incrementally from the previous width."""
    word_hashes = words.hashes()
    text_indices = words.owners()
    hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for width in range(1, min(max(widths, default=0), len(word_hashes)) + 1):
        hashes = _mix_hashes(hashes[:-1] + word_hashes[width - 1 :])
        if width in widths:
            starts = np.flatnonzero(
                text_indices[: len(hashes)] == text_indices[width - 1 :]
            )
            yield width, text_indices[starts], hashes[starts]


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    product = hashes * _HASH_MULTIPLIER
    return product ^ (product >> 32)
