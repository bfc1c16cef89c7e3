import random
from datetime import date

import pytest

from milepost.plans import all_pairs_table
from milepost.plans.all_pairs_table import AllPairsTable
from milepost.plans.link_tables import DirectDistanceTable, LinkTable
from milepost.storage.quarantine import RejectedRowsError
from tests import brute_force
from tests.samples import (
    CHAIN_EDGES,
    IRREGULAR_EDGES,
    timestamp_at_day,
    fail_on_evaluation,
    frame,
    collect_by_key,
    make_grid_edges,
    random_edges,
    rows_equal,
)

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


def test_upsert_updates_only_on_smaller_distance_and_is_idempotent(spark, tmp_path):
    distance_table = DirectDistanceTable(spark, str(tmp_path))
    january_batch = frame(spark, [("A", "B", 5.0), ("A", "C", 5.0)]), JANUARY
    february_batch = (
        frame(
            spark, [("A", "B", 5.0), ("A", "C", 4.0), ("B", "A", 9.0), ("A", "B", None)]
        ),
        FEBRUARY,
    )
    for batch in (january_batch, february_batch, february_batch, january_batch):
        distance_table.merge_delivery(*batch)
    assert collect_by_key(distance_table.table.read()) == {
        ("A", "B"): (5.0, JANUARY, JANUARY),
        ("A", "C"): (4.0, JANUARY, FEBRUARY),
        ("B", "A"): (9.0, FEBRUARY, FEBRUARY),
    }


def test_late_arriving_change_does_not_reopen_closed_link(spark, tmp_path):
    link_table = LinkTable(spark, str(tmp_path / "links"))
    link_table.load(frame(spark, [("A", "B", 1.0), ("B", "C", 1.0), ("C", "D", 1.0)]))
    initial_changes = [
        (1, "B", "A", "close", None, timestamp_at_day(5)),
        (2, "B", "C", "set", 9.0, timestamp_at_day(5)),
        (3, "E", "D", "set", 2.0, timestamp_at_day(5)),
    ]
    late_changes = [
        (4, "A", "B", "set", 3.0, timestamp_at_day(4)),
        (5, "D", "E", "set", 7.0, timestamp_at_day(5)),
    ]
    for changes in (initial_changes, late_changes, initial_changes):
        link_table.apply(frame(spark, changes, "link_changes"))
    assert rows_equal(
        link_table.open_links(),
        [("B", "C", 9.0, 2), ("C", "D", 1.0, None), ("D", "E", 7.0, 5)],
    )

    invalid_df = frame(
        spark,
        [
            (6, "C", "D", "SET", 3.0, timestamp_at_day(9)),
            (7, "C", "D", "close", None, None),
        ],
        "link_changes",
    )
    with pytest.raises(RejectedRowsError):
        link_table.apply(invalid_df)
    for _ in range(2):
        link_table.apply(invalid_df, str(tmp_path / "bad"))
    assert (
        link_table.open_links().count() == 3
        and spark.read.parquet(str(tmp_path / "bad")).count() == 2
    )


def test_incremental_updates_match_full_recompute(spark, tmp_path):
    rng = random.Random(3)
    edges = IRREGULAR_EDGES + random_edges(8, 25, 30)
    links = {
        pair: distance
        for pair, distance in brute_force.links(edges).items()
        if pair[0] < pair[1]
    }
    AllPairsTable(spark, str(tmp_path)).build(frame(spark, edges))
    for num_updates in (1, 3, 8):
        updates = {
            pair: rng.choice([None, 0.0, 2.0, 50.0])
            for pair in rng.sample(sorted(links), num_updates)
        }
        updates[
            tuple(
                sorted(rng.sample([*brute_force.cities(links), f"new{num_updates}"], 2))
            )
        ] = 3.0
        changes = [
            (
                0,
                *pair,
                "close" if distance is None else "set",
                distance,
                timestamp_at_day(1),
            )
            for pair, distance in updates.items()
        ]
        links = {
            pair: distance
            for pair, distance in (links | updates).items()
            if distance is not None
        }
        distance_table = AllPairsTable(spark, str(tmp_path))
        distance_table.apply_changes(frame(spark, changes, "link_changes"))
        assert collect_by_key(distance_table.distances()) == brute_force.shortest(
            brute_force.links((*p, d) for p, d in links.items())
        )
        assert (
            collect_by_key(distance_table.table.read().dropna().drop("distance"))
            == links
        )


def test_add_legs_rewrites_only_changed_pairs(spark, tmp_path, small_and_large):
    distance_table = AllPairsTable(spark, str(tmp_path))
    new_legs = [("G", "H", 1.0), ("A", "B", 8.0), ("D", "E", 3.0)]
    distance_table.build(frame(spark, CHAIN_EDGES))
    with pytest.raises(Exception, match="made to fail"):
        distance_table.add_legs(fail_on_evaluation(frame(spark, new_legs)))
    for _ in range(2):
        distance_table.add_legs(frame(spark, new_legs))
    assert distance_table.table.version == 2
    assert collect_by_key(distance_table.distances()) == brute_force.shortest(
        brute_force.links(CHAIN_EDGES + new_legs)
    )
    (patch_dir,) = (tmp_path / "data").glob("0000000002-*")
    assert (
        2 * spark.read.parquet(str(patch_dir)).count()
        == distance_table.changes_since(1).count()
        == 12
    )


@pytest.mark.parametrize("length", [20.0, 500.0])
def test_recomputes_only_pairs_with_invalidated_shortest_paths(
    spark, tmp_path, monkeypatch, length
):
    def record_searched_pairs(
        graph, pairs, original_routes_between=all_pairs_table.routes_between
    ):
        searched_pairs.update(collect_by_key(pairs.frame))
        return original_routes_between(graph, pairs)

    searched_pairs = set()
    distance_table = AllPairsTable(spark, str(tmp_path))
    monkeypatch.setattr(all_pairs_table, "routes_between", record_searched_pairs)
    (a, b, _), *other_edges = grid_edges = make_grid_edges(8)
    distance_table.build(frame(spark, grid_edges))
    distance_table.apply_changes(
        frame(spark, [(1, a, b, "set", length, timestamp_at_day(1))], "link_changes")
    )
    before, after = (
        brute_force.shortest(brute_force.links(edges))
        for edges in (grid_edges, [*other_edges, (a, b, length)])
    )
    assert collect_by_key(distance_table.distances()) == after != before
    assert searched_pairs == {
        pair for pair in before if pair[0] < pair[1] and before[pair] < after[pair]
    }
