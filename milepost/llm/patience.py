"""Patience diff: align two sequences on items that occur exactly once in each, then align the gaps between them."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import pairwise

Match = tuple[int, int]


def patience_diff(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return index pairs of matching items, strictly increasing in both sequences."""
    matches: list[Match] = []
    regions = [(0, len(left), 0, len(right))]
    while regions:
        i, i_end, j, j_end = regions.pop()
        while i < i_end and j < j_end and left[i] == right[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and left[i_end - 1] == right[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matches.append((i_end, j_end))
        left_unique, right_unique = _unique_item_positions(
            left, i, i_end
        ), _unique_item_positions(right, j, j_end)
        if anchors := _longest_increasing_subsequence(
            [
                (pos, right_unique[item])
                for item, pos in left_unique.items()
                if item in right_unique
            ]
        ):
            matches += anchors
            bounds = [(i - 1, j - 1), *anchors, (i_end, j_end)]
            regions += [
                (start[0] + 1, end[0], start[1] + 1, end[1])
                for start, end in pairwise(bounds)
            ]
    return sorted(matches)


def _unique_item_positions(
    items: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    positions: dict[Hashable, int | None] = {}
    for pos in range(start, end):
        positions[items[pos]] = None if items[pos] in positions else pos
    return {item: pos for item, pos in positions.items() if pos is not None}


def _longest_increasing_subsequence(pairs: list[Match]) -> list[Match]:
    """Return the longest subsequence of pairs with increasing right indices, using patience sorting.

    Each pair goes on the first pile with a higher top and keeps a back-pointer to the previous pile.
    """
    pile_tops: list[int] = []
    nodes: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        nodes[pile : pile + 1] = [(pair, nodes[pile - 1] if pile else None)]
    subsequence = []
    node = nodes[-1] if nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
