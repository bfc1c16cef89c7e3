"""Small test graphs and tables. All cities, distances and malformed lines are synthetic."""

import math
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import assert_true, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost.graph.route_graph import RouteGraph
from milepost.operators.edges import filter_searchable_edges
from milepost.schemas import EDGE_SCHEMA
from milepost.sources.tables import TABLE_SCHEMAS

# The shortest distance from A to E is 50, 29, 21 and 19 miles within one, two, three and unlimited hops.
CHAIN_EDGES = [
    ("A", "B", 10.0),
    ("A", "B", 10.0),
    ("A", "B", 12.0),
    ("B", "A", 7.0),
    ("B", "C", 5.0),
    ("C", "D", 3.0),
    ("D", "E", 4.0),
    ("A", "C", 20.0),
    ("C", "E", 9.0),
    ("A", "E", 50.0),
    ("F", "G", 2.0),
    ("G", "G", 1.0),
]

INVALID_EDGES = [
    (None, "hub", 1.0),
    ("hub", None, 1.0),
    (None, None, None),
    ("hub", "nowhere", None),
    ("hub", "nowhere", math.nan),
    ("hub", "nowhere", math.inf),
    ("hub", "nowhere", -math.inf),
]

# U+FF5E sorts before U+1F600 by UTF-8 bytes, but after it by UTF-16 code units.
LONG_NAME = "L" * 350
IRREGULAR_EDGES = [
    ("hub", "", 4.0),
    ("hub", " hub", 4.0),
    ("hub", "a,b", 2.5),
    ('"q"', "hub", 2.5),
    ("hub", "Zürich", 7.0),
    ("hub", "\U0001f600", 30.0),
    ("a,b", "Zürich", 4.5),
    ('"q"', "Zürich", 4.5),
    ("Zürich", "\U0001f600", 1.25),
    ("Zürich", "～", 1.25),
    ("～", "hub", 9.0),
    ("", "z1", 0.0),
    ("z1", "z2", 0.0),
    ("z2", "", 0.0),
    ("z2", "z1", 3.0),
    ("z2", LONG_NAME, 1e7),
    ("m1", "m2", 300.0),
    ("m2", "m3", 200.0),
    ("m3", "m2", 250.0),
    ("m3", "m4", 0.25),
    ("x", "y", 6.0),
    ("y", "x", 5.0),
    ("x", "y", 6.0),
    ("x", "y", -2.0),
    ("alone", "alone", 3.0),
    ("hub", "hub", 0.5),
    *INVALID_EDGES,
]

# 0.1 + 0.2 is not 0.3 in floating point, so these routes tie only within the tolerance.
NEAR_TIE_EDGES = [
    ("s", "a", 0.1),
    ("a", "t", 0.2),
    ("s", "t", 0.3),
    ("s", "u", 0.3),
    ("t", "v", 0.7),
    ("a", "b", 0.2),
]

START_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)


def timestamp_at_day(days):
    return START_TIME + timedelta(days=days)


def random_edges(seed, num_cities, num_edges, min_distance=0):
    rng = random.Random(seed)
    names = [f"c{i}" for i in range(num_cities)]
    return [
        (rng.choice(names), rng.choice(names), float(rng.randint(min_distance, 5)))
        for _ in range(num_edges)
    ]


def make_grid_edges(grid_size, seed=0, prefix="m"):
    """Generate a jittered square grid with diagonals. Edge lengths are scaled, rounded Euclidean distances."""
    rng = random.Random(seed)
    points = {
        (x, y): (x + rng.random() * 0.6, y + rng.random() * 0.6)
        for x in range(grid_size)
        for y in range(grid_size)
    }
    return [
        (
            f"{prefix}{x}_{y}",
            f"{prefix}{x + dx}_{y + dy}",
            float(round(100 * math.dist(point, points[x + dx, y + dy]))),
        )
        for (x, y), point in points.items()
        for dx, dy in ((1, 0), (0, 1), (1, 1))
        if (x + dx, y + dy) in points
    ]


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark, rows, schema=EDGE_SCHEMA):
    return spark.createDataFrame(
        make_arrow_table(rows, TABLE_SCHEMAS.get(schema, schema))
    )


def build_graph(spark, edges):
    return RouteGraph.two_way(filter_searchable_edges(frame(spark, edges)))


def collect_sorted_rows(df):
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted((tuple(row) for row in df.collect()), key=repr)


def rows_equal(df, expected):
    return collect_sorted_rows(df) == sorted(expected, key=repr)


def collect_by_key(result, num_key_columns=2):
    """Collect rows into a dict keyed by the leading columns, which must be unique. Unwrap single-column keys and values."""

    def unwrap(values):
        return values[0] if len(values) == 1 else tuple(values)

    rows = result if isinstance(result, list) else result.collect()
    rows_by_key = {
        unwrap(row[:num_key_columns]): unwrap(row[num_key_columns:]) for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def make_irregular_legs(rng):
    legs = []
    for i, (origin, dest, distance) in enumerate(IRREGULAR_EDGES * 3):
        day = rng.randrange(90) + rng.choice([0, 0.5, 0.999])
        distance = distance and distance + rng.choice([0, 0, 1])
        travelled_at = None if i % 17 == 0 else timestamp_at_day(day)
        legs.append(
            (
                i % 70,
                origin,
                dest,
                distance,
                travelled_at,
                timestamp_at_day(day + rng.choice([0, 1, 2, 2.001, 9, -3])),
            )
        )
    duplicate_id_leg = (legs[2][0], "hub", "x", None, None, legs[2][5])
    name_variant_leg = (
        99,
        "HUB",
        "Zu\u0308rich",
        1e-4,
        timestamp_at_day(1),
        timestamp_at_day(1),
    )
    return [*legs, legs[1], legs[1], duplicate_id_leg, name_variant_leg]


def make_irregular_lines(rng):
    lines = [
        f"{origin}{sep1}{dest}{sep2}{distance}"
        for origin, dest, distance in IRREGULAR_EDGES
        for sep1, sep2 in (",,", ",\t", "\t,")
    ]
    lines += [
        "",
        "A,B",
        "A,B,",
        "A,B,5,x",
        "A,B,5,,",
        "A,B, +5.0e0d ",
        "A,B,1_5",
        'x\ty,"q",8',
        '"a,b","c""d","5"',
    ]
    lines += [
        "ORIGIN,DEST,DISTANCE IN MILES",
        'a"b,c,1',
        "A,B,1e999",
        "A,B,5," + "remark " * 1500,
    ]
    return [
        (i, rng.choice(["input", "", "a/b=%"]), f"f{i % 3}", line)
        for i, line in enumerate(lines)
    ]


def make_irregular_changes(rng):
    changes = []
    for change_id in range(40):
        endpoints = rng.sample(rng.choice(IRREGULAR_EDGES)[:2], 2)
        change_type = rng.choice(["set", "set", "close", "SET", None])
        changes.append(
            (
                change_id,
                *endpoints,
                change_type,
                rng.choice([1.0, 40.0, -1.0, None]),
                timestamp_at_day(change_id % 4),
            )
        )
    return [
        *changes,
        changes[3],
        (50, "x", "m1", "set", 0.0, timestamp_at_day(1)),
        (51, "x", "new", "set", 2.0, None),
    ]


def make_irregular_tables():
    """Build all input tables from IRREGULAR_EDGES, with nulls, duplicates, ties and late-arriving rows."""
    rng = random.Random(7)
    cities = [
        *sorted(
            {city for edge in IRREGULAR_EDGES for city in edge[:2] if city is not None}
        ),
        None,
        "unserved",
    ]
    entries = [
        {"dest": dest, "distance": distance} for _, dest, distance in IRREGULAR_EDGES
    ]
    sheets = [
        (1, "hub", [*entries, None]),
        (2, "hub", entries[:2]),
        (3, None, entries),
        (4, "x", []),
        (5, "y", None),
    ]
    depots = {
        9: "",
        4: "z2",
        7: "a,b",
        2**60 + 1: "m1",
        2**60: "m1",
        6: '"q"',
        1: None,
        0: "unserved",
    }
    hop_limits = [None, None, -1, 0, 1, 2, 3, 4]
    distances = [0.0, 1.0, 5.0, -1.0, None]

    def sample_endpoints():
        return rng.choice(cities), rng.choice(cities)

    return {
        "route_legs": make_irregular_legs(rng),
        "route_lines": make_irregular_lines(rng),
        "mileage_sheets": sheets,
        "link_changes": make_irregular_changes(rng),
        "trip_requests": [
            *[
                (
                    request_id,
                    *sample_endpoints(),
                    rng.choice(hop_limits),
                    timestamp_at_day(rng.randrange(90)),
                )
                for request_id in range(250)
            ],
            (999, "hub", "z1", None, None),
        ],
        "proposed_links": [
            (proposal_id, *sample_endpoints(), rng.choice(distances))
            for proposal_id in range(40)
        ],
        "depots": list(depots.items()),
        "trunk_cities": [
            ("hub", 1),
            ("unserved", 1),
            ("Zürich", 2),
            ("", 2),
            ("m2", 3),
        ],
    }


def write_tables(directory, tables):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            f"{directory}/{name}.parquet",
        )
    return str(directory)


def write_text_folder(directory, lines):
    directory.mkdir(exist_ok=True)
    (directory / f"routes-{len(list(directory.iterdir()))}.txt").write_bytes(
        "".join(f"{line}\n" for line in lines).encode()
    )
    return str(directory)


def read_part_files(directory):
    """Return the lines of each part file that Spark wrote to `directory`."""
    return [
        path.read_bytes().decode().split("\n")[:-1]
        for path in sorted(directory.glob("part-*"))
    ]


def fail_on_evaluation(df):
    """Return a DataFrame with the same schema that raises an error as soon as Spark evaluates a row."""
    return df.repartition(2).where(
        assert_true(spark_partition_id() < 0, "made to fail").isNull()
    )
