"""Tests for graph and Markov chain jobs against brute-force references."""

import random
from collections import defaultdict

import pytest

from eventlens.operators import graphs
from eventlens.operators.components import connected_components
from eventlens.operators.markov import compute_removal_effects
from eventlens.plans.marketing.queries import channel_removal_effect
from eventlens.plans.risk import queries
from tests import brute_force
from tests.support import make_df, rows, fetch_sql_rows

USER_IPS_SQL = "SELECT user_id, ip FROM login_events WHERE event_type = 'success' AND user_id IS NOT NULL AND ip <> ''"
VALID_CLICKS_SQL = (
    "ad_clicks WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL"
)


def test_shared_address_clusters(spark, any_dir):
    assert rows(
        queries.shared_address_clusters(spark, any_dir)
    ) == brute_force.clusters(fetch_sql_rows(any_dir, USER_IPS_SQL))


def test_blacklist_proximity(spark, any_dir):
    over_limit_sql = f"SELECT user_id FROM {VALID_CLICKS_SQL} GROUP BY user_id, ad_id, ts::DATE HAVING count(*) > 100"
    blacklisted = fetch_sql_rows(any_dir, over_limit_sql)
    expected = brute_force.distances(
        fetch_sql_rows(any_dir, USER_IPS_SQL), [user for (user,) in blacklisted]
    )
    assert expected and rows(queries.blacklist_proximity(spark, any_dir)) == expected


def test_click_farm_core(spark, any_dir):
    edges = fetch_sql_rows(
        any_dir,
        f"SELECT user_id, ad_id, count(DISTINCT ts) AS n FROM {VALID_CLICKS_SQL} GROUP BY ALL HAVING n > 1",
    )
    expected = brute_force.k_core(edges, 3)
    assert expected and rows(queries.click_farm_core(spark, any_dir)) == expected


def test_connected_components_of_long_chains_spanning_partitions(spark):
    nodes = random.Random(2).sample(range(-(10**12), 10**12), 3000)
    chains = [nodes[:2000], nodes[2000:2998], nodes[2998:]]
    edges = make_df(
        spark,
        "a bigint, b bigint",
        [edge for chain in chains for edge in zip(chain, chain[1:])],
    )
    assert rows(connected_components(edges.repartition(16))) == sorted(
        (node, min(chain), len(chain)) for chain in chains for node in chain
    )


def test_distances_with_sources_at_both_ends_of_chain(spark):
    memberships = [
        (member, f"g{member + offset}") for member in range(39) for offset in (0, 1)
    ]
    sources = [38, 0, 99]
    result = graphs.distances(
        make_df(spark, "member bigint, group string", memberships),
        make_df(spark, "member bigint", zip(sources)),
    )
    assert rows(result) == brute_force.distances(memberships, sources)


def test_dense_core_prunes_chain_and_keeps_cycle(spark):
    cycle = [(user, (user + offset) % 4) for user in range(4) for offset in (0, 1)]
    chain = [(user, user + offset) for user in range(10, 16) for offset in (0, 1)]
    assert rows(
        graphs.dense_core(
            make_df(spark, "user bigint, ad bigint", cycle + chain), user=2, ad=2
        )
    ) == sorted(cycle)


def test_page_rank_redistributes_dangling_node_score(spark):
    edges = make_df(
        spark,
        "source string, target string, weight bigint",
        [("a", "b", 3), ("a", "c", 1), ("b", "a", 5)],
    )
    a = b = c = 1 / 3
    for _ in range(7):
        a, b, c = (
            0.05 + 0.85 * (incoming_score + c / 3)
            for incoming_score in (b, 0.75 * a, 0.25 * a)
        )
    assert dict(rows(graphs.page_rank(edges, 7, 0.85))) == pytest.approx(
        {"a": a, "b": b, "c": c}
    )


def test_channel_removal_effect(spark, any_dir):
    events = fetch_sql_rows(
        any_dir,
        """SELECT epoch_ms, channel, user_id, behavior FROM marketing_events
           WHERE user_id <> '' AND epoch_ms BETWEEN 0 AND 4102444799999""",
    )
    first_install_ms = {
        user: millis
        for millis, _, user, behavior in reversed(events)
        if behavior == "install"
    }
    journeys = defaultdict(list)
    for millis, channel, user, behavior in events:
        if (
            behavior == "click"
            and channel
            and millis <= first_install_ms.get(user, millis)
        ):
            journeys[user].append(channel)
    paths = [
        [None, *channels, user in first_install_ms]
        for user, channels in journeys.items()
    ]

    result = rows(channel_removal_effect(spark, any_dir))
    assert [row[0] for row in result] == sorted(
        {channel for path in journeys.values() for channel in path}
    )
    for channel, *metrics in result:
        baseline = brute_force.conversion_probability(paths)
        without_channel = brute_force.conversion_probability(paths, channel)
        assert metrics == pytest.approx(
            [baseline, without_channel, without_channel / baseline], rel=1e-9
        )


@pytest.mark.parametrize("tile_size", [1, 2, 256])
def test_removal_effects_match_brute_force_for_any_tile_size(spark, tile_size):
    paths = [
        [None, "a", "b", "a", True],
        [None, "b", "b", False],
        [None, "b", "dud", False],
        [None, "a", True],
    ]
    transitions = [
        (source, target if isinstance(target, str) else None, target is True, 1)
        for path in paths
        for source, target in zip(path, path[1:])
    ]
    transitions_df = make_df(
        spark, "source string, target string, won boolean, weight bigint", transitions
    )
    baseline = pytest.approx(brute_force.conversion_probability(paths))
    assert rows(compute_removal_effects(transitions_df, tile_size)) == [
        ("a", baseline, 0.0),
        ("b", baseline, pytest.approx(brute_force.conversion_probability(paths, "b"))),
        ("dud", baseline, baseline),
    ]


def test_removal_effects_for_cycle_with_low_exit_probability(spark):
    cycle = [("a", "b", False, 10**6), ("b", "a", False, 10**6 - 1)]
    transitions = [
        (None, "a", False, 2),
        *cycle,
        ("a", None, True, 1),
        ("b", None, False, 1),
    ]
    effects = compute_removal_effects(
        make_df(
            spark,
            "source string, target string, won boolean, weight bigint",
            transitions,
        )
    )
    baseline = pytest.approx(0.5)
    assert rows(effects) == [
        ("a", baseline, 0.0),
        ("b", baseline, pytest.approx(1 / (10**6 + 1))),
    ]
