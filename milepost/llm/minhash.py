"""Word shingling, MinHash signatures, and Bayesian pruning of candidate pairs."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from milepost.llm.batches import find_run_bounds, expand_ranges, split_words

NUM_HASHES = 160
HASHES_PER_ROUND = 32
HASH_BYTES = 2
COLUMNS_PER_PRODUCT = 2048

_HASH_MULTIPLIERS = np.array(
    [xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in range(NUM_HASHES)], np.uint64
)


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Texts match if their `shingle_words`-word shingles reach the Jaccard `threshold`."""

    threshold: float = 0.8
    shingle_words: int = 5
    band_miss: float = (
        1e-5  # allowed probability that a pair exactly at the threshold shares no band
    )
    tolerance: float = (
        1e-7  # a pair is pruned once its probability of reaching the threshold falls below this
    )

    def __post_init__(self):
        if not 0.1 <= self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must be between 0.1 and 1, and shingle_words at least 1"
            )

    @cached_property
    def band_width(self) -> int:
        """The largest number of hashes per band that `band_miss` allows, which minimizes false positives."""
        miss_rates = {
            width: (1 - self.threshold**width) ** (NUM_HASHES // width)
            for width in range(1, NUM_HASHES + 1)
        }
        return max(
            (
                width
                for width, miss_rate in miss_rates.items()
                if miss_rate <= self.band_miss
            ),
            default=1,
        )

    @property
    def bands(self) -> int:
        """The number of bands per signature."""
        return NUM_HASHES // self.band_width

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum matches a pair needs to avoid pruning, keyed by the number of hashes compared.

        With a uniform prior, the posterior after m matches in n is Beta(m + 1, n - m + 1). Its mass above
        the threshold t is the probability of at most m successes in n + 1 trials with success rate t.
        """
        t, min_matches = self.threshold, {}
        for n in range(HASHES_PER_ROUND, NUM_HASHES + 1, HASHES_PER_ROUND):
            posterior = accumulate(
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches[n] = sum(
                probability < self.tolerance for probability in posterior
            )
        return min_matches

    def band_values(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to a single value, so identical bands get the same value."""
        bands = signatures[:, : self.bands * self.band_width].reshape(
            -1, self.bands, self.band_width
        )
        return bands.astype(np.uint64) @ _HASH_MULTIPLIERS[: self.band_width]

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that may reach the threshold, dropping clear mismatches after the first few hashes."""
        matches = np.zeros(len(left), np.int64)
        for n_compared, min_matches in self.least_matches.items():
            if not len(left):
                break
            round_hashes = signatures[:, n_compared - HASHES_PER_ROUND : n_compared]
            matches += (round_hashes[left] == round_hashes[right]).sum(axis=1)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all 64-bit shingle hashes and the number of shingles per text.

    A text with at least one but fewer than `width` words forms a single shingle.
    """
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    starts = words.bounds[:-1] + width * np.arange(len(word_counts))
    padded = np.zeros(len(words.codes) + width * len(word_counts), np.uint64)
    padded[expand_ranges(starts, word_counts)] = words.hashes()

    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset - width]
        hashes *= _HASH_MULTIPLIERS[0]
        hashes ^= hashes >> np.uint64(32)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return hashes[expand_ranges(starts, shingle_counts)], shingle_counts


def minhash_signatures(hashes: np.ndarray, shingle_counts: np.ndarray) -> np.ndarray:
    """Return 16 bits of each text's minimum shingle hash under each of NUM_HASHES permutations.

    Every text must have at least one shingle.
    """
    values = hashes.astype(np.uint32) | np.uint32(1)
    starts = np.cumsum(shingle_counts) - shingle_counts
    permuted = np.empty_like(values)
    min_hashes = [
        np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
        for multiplier in _HASH_MULTIPLIERS.astype(np.uint32)
    ]
    return (np.stack(min_hashes, axis=1) >> 1).astype(np.uint16)


def intersection_matrix(sets: list[np.ndarray]) -> np.ndarray:
    """Return pairwise intersection sizes, with set sizes on the diagonal. Duplicates within a set are ignored."""
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values = values[order]
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[order]
    is_new_value = np.concatenate([[True], values[1:] != values[:-1]])
    is_distinct = is_new_value | np.concatenate([[True], set_ids[1:] != set_ids[:-1]])
    is_new_value = is_new_value[is_distinct]
    set_ids = set_ids[is_distinct]
    sizes = np.bincount(set_ids, minlength=len(sets))

    # Only values shared by multiple sets get a column in the incidence matrix.
    is_shared = ~(is_new_value & np.append(is_new_value[1:], True))
    columns = np.cumsum(is_new_value[is_shared]) - 1
    set_ids = set_ids[is_shared]
    intersections = np.zeros((len(sets), len(sets)))
    for start, end in find_run_bounds(columns // COLUMNS_PER_PRODUCT):
        incidence = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - columns[start]] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections
