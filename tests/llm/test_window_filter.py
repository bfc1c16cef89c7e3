import random

import pyarrow as pa
import pytest

from milepost.llm.batches import split_words
from milepost.llm.window_filter import WindowFilter
from tests.llm.corpus import generate_text


def tokenize_texts(texts):
    return split_words(pa.array(texts, pa.string()))


def word_ngrams(text, width):
    return set(zip(*[text.split()[offset:] for offset in range(width)]))


def build_window_filter(items, size_bytes, width):
    window_filter = WindowFilter.empty(size_bytes)
    for batch in (items[::2], items[1::2], []):
        window_filter.add(
            tokenize_texts(batch), [min(width, len(item.split())) for item in batch]
        )
    return window_filter


@pytest.mark.parametrize("seed", range(5))
def test_large_filter_matches_brute_force_and_saturated_filter_has_no_false_negatives(
    seed,
):
    rng = random.Random(seed)
    items = [" ".join(rng.choices("abcdefg", k=size)) for size in (0, 2, 3, 4, 9, 30)]
    texts = [" ".join(rng.choices("abcdefg", k=rng.randrange(12))) for _ in range(400)]
    item_ngrams = set().union(
        *[word_ngrams(item, min(4, len(item.split()))) for item in items]
    )
    expected_mask = [
        any(word_ngrams(text, width) & item_ngrams for width in range(1, 5))
        for text in texts
    ]
    assert (
        build_window_filter(items, 4096, 4).may_hold(tokenize_texts(texts)).tolist()
        == expected_mask
    )
    for size in (1, 7, 30):
        assert (
            build_window_filter(items, size, 4)
            .may_hold(tokenize_texts(texts))[expected_mask]
            .all()
        )


def test_false_positive_rate_is_low_with_four_bytes_per_window():
    window_filter = build_window_filter(
        [generate_text(n, 109) for n in range(100)], 4 * 100 * 100, 10
    )
    assert (
        window_filter.may_hold(
            tokenize_texts([generate_text(f"clean {n}", 200) for n in range(500)])
        ).mean()
        < 0.01
    )


def test_empty_filter_and_short_texts_have_no_matches():
    assert build_window_filter([], 8, 4).may_hold(
        tokenize_texts(["some words", ""])
    ).tolist() == [False, False]
    assert build_window_filter(["one two three"], 64, 4).may_hold(
        tokenize_texts(["", "one"])
    ).tolist() == [False, False]
