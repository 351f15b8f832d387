"""Test the similarity, graph and retrieval operators against brute force, using skewed data and tiny block sizes."""

import json
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelsmith.operators import graph
from reelsmith.operators.overlap import top_k_similar_items
from reelsmith.operators.similarity import fuzzy_join
from reelsmith.plans.catalog.sql import CLEAN_CATALOG
from reelsmith.plans.films.queries import film_identity_clusters
from reelsmith.plans.infoboxes.sql import SCREEN_INFOBOXES
from reelsmith.plans.insights.queries import credit_network_rank
from reelsmith.plans.insights.sql import FILM_CREDITS
from reelsmith.plans.ratings.sql import LATEST_RATINGS
from tests import brute_force
from tests.support import fetch_sql_rows, table, collect_sorted_tuples


def apply_random_edits(text: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(4)):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index] + rng.choice(["", "a", "z"]) + text[index + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("segments", [3, 6])
def test_fuzzy_join_finds_all_pairs_within_edit_distance_two(spark, segments):
    rng = random.Random(segments)
    short_strings = {
        "".join(letters)
        for length in range(5)
        for letters in product("ab", repeat=length)
    }
    right = short_strings | {
        "".join(rng.choices("abc", k=rng.randint(4, 19))) for _ in range(60)
    }
    left = {apply_random_edits(text, rng) for text in sorted(right) for _ in range(8)}
    result_df = fuzzy_join(
        table(spark, "a string", [(text,) for text in left]),
        table(spark, "b string", [(text,) for text in right]),
        "a",
        "b",
        segments=segments,
    )
    distances = (
        (a, b, brute_force.edit_distance(a, b))
        for a, b in product(left, right)
        if abs(len(a) - len(b)) <= 2
    )
    assert collect_sorted_tuples(result_df) == sorted(
        row for row in distances if row[2] <= 2
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(300, 450)),
        (500, 500),
    ]
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(70)]
    roots_df = graph.connected_components(
        table(spark, "a int, b int", [*edges, (1, None)]), "a", "b"
    )
    expected = [
        (node, min(members))
        for members in brute_force.components(edges)
        for node in members - {min(members)}
    ]
    assert collect_sorted_tuples(roots_df) == sorted(expected)


def test_propagation_splits_high_degree_adjacency_lists(spark):
    edges_df = table(
        spark,
        "node int, neighbour int",
        [pair for leaf in range(1, 61) for pair in ((0, leaf), (leaf, 0))],
    )
    nodes_df = edges_df.groupBy("node").agg(F.count("*").alias("degree"))
    with graph.senders(
        nodes_df, edges_df, F.col("total") + F.col("node"), piece_size=5
    ) as step:
        assert step.lists.agg(F.max(F.size("neighbours"))).first()[0] < 15
        totals_df = graph.propagate([step, step], 1.0)
    assert dict(collect_sorted_tuples(totals_df)) == dict.fromkeys(
        range(61), sum(range(2, 62))
    )


@pytest.mark.parametrize(
    "sizes",
    [
        {},
        {"block_size": 2_000, "piece_size": 40},
        {"block_size": 2_000, "piece_size": 3},
    ],
    ids=str,
)
def test_top_k_similar_items_with_hot_item_and_heavy_users(spark, sizes):
    rng = random.Random(5)
    rows = [
        (rng.choice([-1, rng.randrange(150), rng.randrange(150)]), rng.randrange(250))
        for _ in range(1200)
    ]
    rows += [
        (item, 2**62 + heavy_user)
        for heavy_user in range(3)
        for item in range(220)
        if rng.random() < 0.8
    ]
    rows += [(None, 1), (1, None), (2**63 - 1, 7), (900, 900)]
    result_df = top_k_similar_items(
        table(spark, "film bigint, user bigint", rows), "film", "user", k=3, **sizes
    )
    assert collect_sorted_tuples(result_df) == brute_force.top_overlaps(rows, k=3)


def test_top_k_similar_items_with_more_than_64_heavy_users(spark):
    rng = random.Random(7)
    rows = [
        (item, heavy_user)
        for heavy_user in range(130)
        for item in range(80)
        if rng.random() < 0.7
    ]
    rows += [(rng.randrange(90), rng.randrange(200, 260)) for _ in range(200)]
    result_df = top_k_similar_items(
        table(spark, "film bigint, user bigint", rows),
        "film",
        "user",
        k=3,
        piece_size=30,
    )
    assert collect_sorted_tuples(result_df) == brute_force.top_overlaps(rows, k=3)


def test_credit_network_rank(spark, awkward_dir):
    edges = {
        (("film", film), ("person", person))
        for film, _, person, _ in fetch_sql_rows(FILM_CREDITS, awkward_dir)
    }
    metrics_by_node = {
        (kind, name): metrics
        for kind, name, *metrics in credit_network_rank(spark, awkward_dir).collect()
    }
    assert {
        node: score for node, (_, score) in metrics_by_node.items()
    } == pytest.approx(brute_force.page_rank(edges, 20), rel=1e-12)
    assert all(
        metrics_by_node[node][0] == len(neighbours)
        for node, neighbours in brute_force.build_undirected_adjacency(edges).items()
    )


def test_film_identity_clusters(spark, data_dir):
    infobox_sql = f"""SELECT pos, imdb_id, record_json
        FROM ({SCREEN_INFOBOXES}) JOIN infoboxes USING (pos) WHERE kept_pos IS NOT NULL"""
    rows = [
        ("infobox", pos, imdb_id, json.loads(record_json).get("url") or None)
        for pos, imdb_id, record_json in fetch_sql_rows(infobox_sql, data_dir)
    ]
    catalog_sql = f"SELECT pos, if(imdb_id SIMILAR TO 'tt[0-9]+', imdb_id, NULL), id FROM ({CLEAN_CATALOG})"
    rows += [("catalog", *row) for row in fetch_sql_rows(catalog_sql, data_dir)]
    edges = [
        ((source, pos), key)
        for source, pos, *keys in rows
        for key in (*keys, (source, pos))
        if key is not None
    ]
    clusters = [
        sorted(node for node in nodes if isinstance(node, tuple))
        for nodes in brute_force.components(edges)
    ]
    expected = sorted(
        (*member, *members[0], len(members))
        for members in clusters
        for member in members
    )
    assert collect_sorted_tuples(film_identity_clusters(spark, data_dir)) == expected
