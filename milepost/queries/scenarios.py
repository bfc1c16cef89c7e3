"""What-if queries that measure the impact of a closure or a new link."""

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import scenarios
from milepost.operators.structure import find_busiest_origin
from milepost.queries.inputs import (
    SEARCHABLE_EDGE_PREDICATE,
    SHORTEST_CTE,
    load_link_graph,
    shortest_paths_sql,
    trip_requests,
)
from milepost.sources.tables import read_table

CLOSURE_IMPACT_SQL = f"""WITH RECURSIVE {SHORTEST_CTE},
    closed AS (SELECT origin FROM links GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1),
    remaining AS MATERIALIZED (FROM links WHERE origin NOT IN (FROM closed) AND dest NOT IN (FROM closed)),
    {shortest_paths_sql("detours", "remaining")}
SELECT origin AS city_a, dest AS city_b, s.distance AS old_distance, d.distance AS new_distance
FROM shortest s LEFT JOIN detours d USING (origin, dest)
WHERE origin < dest AND origin NOT IN (FROM closed) AND dest NOT IN (FROM closed)
  AND d.distance IS DISTINCT FROM s.distance"""


def hub_closure_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pairs whose distance increases or that become disconnected if the highest-degree city closes."""
    graph = load_link_graph(spark, sf_dir)
    return scenarios.compute_closure_impact(
        graph, find_busiest_origin(graph.edges.frame)
    )


PROPOSAL_BENEFIT_SQL = f"""WITH RECURSIVE {SHORTEST_CTE},
    proposals AS (SELECT proposal_id, origin, dest, distance FROM proposed_links WHERE {SEARCHABLE_EDGE_PREDICATE}),
    crossings AS (FROM proposals UNION ALL SELECT proposal_id, dest, origin, distance FROM proposals),
    reach AS MATERIALIZED (FROM shortest UNION SELECT origin, origin, 0 FROM crossings),
    offers AS (
        SELECT proposal_id, t.origin, t.dest, min(a.distance + c.distance + b.distance) AS total
        FROM crossings c
        JOIN reach a ON a.dest = c.origin
        JOIN trip_requests t ON t.origin = a.origin AND t.origin <> t.dest
        JOIN reach b ON b.origin = c.dest AND b.dest = t.dest
        GROUP BY proposal_id, request_id, t.origin, t.dest),
    judged AS (SELECT proposal_id, total, distance - total AS saved FROM offers LEFT JOIN shortest USING (origin, dest))
SELECT proposal_id, count(*) FILTER (saved > 0) AS shortened_trips,
       coalesce(sum(saved) FILTER (saved > 0), 0) AS miles_saved, count(total) FILTER (saved IS NULL) AS enabled_trips
FROM proposals LEFT JOIN judged USING (proposal_id) GROUP BY ALL"""


def proposed_link_benefit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each proposed link by the requested trips it would shorten or enable."""
    proposals_df = read_table(spark, sf_dir, "proposed_links")
    return scenarios.compute_proposed_link_benefit(
        load_link_graph(spark, sf_dir), proposals_df, trip_requests(spark, sf_dir)
    )
