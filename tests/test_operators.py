"""Tests comparing the distributed operators with brute-force Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from footfall.operators import joins
from footfall.operators.components import connected_components
from footfall.operators.day_rows import aggregate_to_day_rows, explode_day_rows
from footfall.operators.neighbours import count_neighbours, build_neighbour_edges
from footfall.operators.polygons import point_in_polygon_join
from footfall.operators.proximity import join_within_radius
from footfall.operators.running_totals import add_exclusive_running_totals
from footfall.operators.similarity import best_jaccard_match
from footfall.session import materialize, scratch_scope, get_shared_folder, stored_step
from footfall.sources.schemas import POINT_TYPE
from tests.rows import make_df, distance_metres, point, values


def random_points(
    rng: random.Random, count: int, spread: float
) -> list[tuple[float, float]]:
    """Generate `count` (lng, lat) points in each of three regions: a city, the antimeridian and the North Pole."""
    city = [
        (127 + rng.uniform(-spread, spread), 37 + rng.uniform(-spread, spread))
        for _ in range(count)
    ]
    antimeridian = [
        (
            rng.choice([-1, 1]) * (180 - rng.uniform(0, spread)),
            rng.uniform(-spread, spread),
        )
        for _ in range(count)
    ]
    pole = [(rng.uniform(-180, 180), 90 - rng.uniform(0, spread)) for _ in range(count)]
    return city + antimeridian + pole


def reference_connected_components(edges) -> dict:
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


@pytest.mark.parametrize(
    ("radius_m", "spread"), [(0, 0.01), (500, 0.01), (3_000_000, 40)]
)
def test_radius_join_finds_every_pair_once(spark, radius_m, spread):
    rng = random.Random(1)
    centres = random_points(rng, 40, spread)
    points = random_points(rng, 40, spread) + centres[:2]
    invalid_rows = [
        (-1, None, 37.0),
        (-2, float("nan"), 37.0),
        (-3, 127.0, 90.001),
        (-4, 180.001, 0.0),
    ]
    left_df = make_df(
        spark,
        "a int, lng double, lat double",
        [(n, *p) for n, p in enumerate(centres)] + invalid_rows,
    )
    right_df = make_df(
        spark,
        "b int, lng double, lat double",
        [(n, *p) for n, p in enumerate(points)] + invalid_rows,
    )
    expected = [
        (a, b)
        for (a, p), (b, q) in product(enumerate(centres), enumerate(points))
        if distance_metres(p, q) <= radius_m
    ]
    assert (
        values(join_within_radius(left_df, right_df, radius_m), "a", "b")
        == expected
        != []
    )


@pytest.mark.parametrize("max_sliced_keys", [1, 100])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, max_sliced_keys):
    monkeypatch.setattr(joins, "MAX_SLICED_KEYS", max_sliced_keys)
    rows_per_key = {1: 90, 2: 25, 3: 1, None: 40}
    skewed_df = make_df(
        spark,
        "key int, a int",
        [(key, n) for key, size in rows_per_key.items() for n in range(size)],
    )
    other_df = make_df(
        spark,
        "key int, b int",
        [(1, 1), (1, 1), (1, 2), (2, 3), (3, 4), (4, 5), (None, 6)],
    )
    for max_pairs in (100_000, 7, None):
        salted_df = joins.salted_join(
            skewed_df, other_df, ["key"], joins.SaltingConfig(rows=10, pairs=max_pairs)
        )
        assert values(salted_df) == values(skewed_df.join(other_df, "key"))
    lookup_df = (
        skewed_df.filter("key != 2").groupBy("key").agg(F.count("*").alias("n_rows"))
    )
    joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"], "left", slice_rows=10)
    assert values(joined_df) == values(skewed_df.join(lookup_df, "key", "left"))


def test_running_totals_carry_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        (key, n)
        for key, size in {"hot": 200, "cold": 3, None: 50}.items()
        for n in range(size)
    ]
    totals_df = add_exclusive_running_totals(
        make_df(session, "key string, n long", rows),
        {"before": F.col("n")},
        ["n"],
        by=["key"],
    )
    assert Counter(values(totals_df)) == Counter(
        (key, n, n * (n - 1) // 2) for key, n in rows
    )


def test_stored_step_drops_intermediates_and_scratch_scope_drops_result(spark):
    @stored_step
    def doubled(df):
        return materialize(df, "halfway").selectExpr("2 * id AS id")

    def list_scratch_tables() -> set[str]:
        return {
            path.name
            for path in Path(get_shared_folder(spark).removeprefix("file:")).glob(
                "footfall/*"
            )
        }

    tables_before = list_scratch_tables()
    with scratch_scope():
        assert values(doubled(spark.range(2))) == [(0,), (2,)]
        assert [
            name.partition("-")[0] for name in list_scratch_tables() - tables_before
        ] == ["doubled"]
    assert list_scratch_tables() == tables_before


def test_broadcast_hint_applies_only_within_row_limit(spark):
    df = spark.range(3)
    assert joins.broadcast_if_small(df, max_rows=2) is df
    assert joins.broadcast_if_small(df, max_rows=3).sameSemantics(F.broadcast(df))


def test_day_rows_round_trip_with_null_and_out_of_range_hours(spark):
    keys = product(["a", None], ["2025-01-01", None], [0, 23, 24, -1, None])
    hourly_df = make_df(
        spark,
        "key string, day string, base_hour long, n long",
        [(*key, n) for n, key in enumerate(keys)],
    )
    hourly_df = hourly_df.select(
        "key", F.col("day").cast("date").alias("base_date"), "base_hour", "n"
    )
    assert values(
        explode_day_rows(aggregate_to_day_rows(hourly_df, ["key"], "n"), "n"),
        *hourly_df.columns,
    ) == values(hourly_df)


def test_point_in_polygon_join_matches_exact_ray_casting(spark):
    rng = random.Random(2)
    grid_points = [(x / 8, y / 8) for x, y in product(range(-8, 9), repeat=2)]
    rings = [
        [rng.choice(grid_points) for _ in range(rng.randint(3, 9))] for _ in range(25)
    ]
    rings += [[(-170, -80), (170, -80), (0, 85)], [(0, 0), (2**-16, 0), (0, 2**-16)]]

    def contains_point(ring, x, y) -> bool:
        edges = [
            [Fraction(v) for v in (*a, *b)] for a, b in zip(ring, ring[1:] + ring[:1])
        ]
        spanning_edges = [edge for edge in edges if (edge[1] > y) != (edge[3] > y)]
        crossings = [
            ax + (Fraction(y) - ay) * (bx - ax) / (by - ay)
            for ax, ay, bx, by in spanning_edges
        ]
        return sum(x < crossing for crossing in crossings) & 1 == 1

    polygons_df = make_df(
        spark,
        f"id int, ring array<{POINT_TYPE}>",
        [(n, [point(*v) for v in r]) for n, r in enumerate(rings)],
    )
    expected = [
        (n, x, y)
        for n, ring in enumerate(rings)
        for x, y in grid_points
        if contains_point(ring, x, y)
    ]
    assert (
        values(
            point_in_polygon_join(
                polygons_df, make_df(spark, "lng double, lat double", grid_points)
            )
        )
        == expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(500, 600)),
        (2000, 2000),
        (2001, 2002),
        (2002, 2001),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    components_df = connected_components(
        make_df(spark, "a int, b int", [*edges, (None, 1)])
    )
    assert values(components_df) == sorted(
        reference_connected_components(edges).items()
    )


def test_neighbour_edges_preserve_connectivity_with_linear_edge_count(spark):
    rng = random.Random(4)
    coords = random_points(rng, 70, 0.003) + [
        (5 + rng.uniform(0, 1e-4), 5.0) for _ in range(150)
    ]
    rows = [(n, rng.choice("ab"), *coord) for n, coord in enumerate(coords)]
    all_pairs = [
        (p[0], q[0])
        for p, q in product(rows, rows)
        if p[1] == q[1] and distance_metres(p[2:], q[2:]) <= 50
    ]
    edges = values(
        build_neighbour_edges(
            make_df(spark, "id int, name string, lng double, lat double", rows),
            50,
            ["name"],
        )
    )
    assert reference_connected_components(edges) == reference_connected_components(
        all_pairs
    )
    assert len(edges) < 4 * len(rows) < len(all_pairs)


@pytest.mark.parametrize("crowd_size", [5, 10_000])
def test_neighbour_counts_are_exact_in_and_around_dense_regions(spark, crowd_size):
    rng = random.Random(5)
    coords = random_points(rng, 60, 0.008) + [
        (rng.gauss(127, 0.0006), rng.gauss(37, 0.0006)) for _ in range(400)
    ]
    coords += [(127.0, 37.0)] * 20
    points = [(n, *coord) for n, coord in enumerate(coords)] + [
        (n, 127.004, 37.001 + n * 1e-4) for n in range(6)
    ]
    points += [(7, *coord) for coord in random_points(rng, 50, 0.004)]
    labels = [
        (n, label)
        for n in range(len(coords))
        for label in (None, "a", "b")
        if rng.random() < 0.6
    ]

    neighbour_pairs = {
        (p[0], q[0])
        for p, q in product(points, points)
        if p[0] != q[0] and distance_metres(p[1:], q[1:]) <= 500
    }
    expected = Counter(
        (n, label)
        for n, (other, label) in product(range(len(coords)), labels)
        if (n, other) in neighbour_pairs
    )
    points_df = make_df(spark, "id int, lng double, lat double", points)
    counts_df = count_neighbours(
        points_df, make_df(spark, "id int, label string", labels), 500, crowd_size
    )
    assert {(n, label): count for n, label, count in values(counts_df)} == expected


@pytest.mark.parametrize("min_score", [0.3, 0.6])
def test_best_jaccard_match_for_short_and_long_sets(spark, min_score):
    rng = random.Random(6)

    def random_token_set() -> list[str]:
        tokens = rng.sample(
            "abcdefghijklmnopqrstuvwx", rng.choice([0, 1, 2, 3, 5, 6, 7, 10])
        )
        return sorted({*tokens, *rng.choice(["", "z"])})

    queries = [random_token_set() for _ in range(200)]
    candidates = [random_token_set() for _ in range(120)]
    expected = {}
    for query in filter(None, queries):
        score, negated_id = max(
            (len({*query} & {*c}) / len({*query, *c}), -n)
            for n, c in enumerate(candidates)
        )
        if score >= min_score:
            expected[tuple(query)] = (-negated_id, score)
    matches_df = best_jaccard_match(
        make_df(spark, "tokens array<string>", [(q,) for q in [*queries, None]]),
        make_df(spark, "candidate int, tokens array<string>", enumerate(candidates)),
        min_score,
    )
    assert {
        tuple(tokens): (candidate, score)
        for tokens, candidate, score in values(matches_df)
    } == expected
