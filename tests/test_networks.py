"""Test the graph jobs against brute-force references on chains, cycles, hubs and edge-case IDs."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallylake.definitions import statement
from tallylake.fraud import networks, queries
from tallylake.operators import graph, skew
from tallylake.operators.graph import connected_components, find_earliest_arrivals
from tests.support import assert_same_rows, make_raw_df, run_sql, collect_tuples

TRANSFERS_SQL = """-- uses: typed_source
select typed.nameorig, typed.namedest, typed.step, typed.amount, raw.isfraud = '1', raw.isflaggedfraud = '1'
from typed_source as typed join raw_transactions as raw using (source_sha256, source_row)
where typed.txn_type = 'TRANSFER' and typed.nameorig is not null and typed.namedest is not null
"""


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("as_on_a_cluster")
    return request.getfixturevalue(request.param)


@pytest.fixture
def transfers(data_dir):
    return collect_tuples(run_sql(data_dir, statement(TRANSFERS_SQL)))


def test_transfer_networks_match_set_union_reference(spark, data_dir, transfers):
    components = {}
    for sender, receiver, *_ in transfers:
        merged = components.get(sender, {sender}) | components.get(receiver, {receiver})
        components.update(dict.fromkeys(merged, merged))
    fraud_counts = Counter(
        min(components[sender])
        for sender, _, _, _, is_fraud, _ in transfers
        if is_fraud
    )
    expected = [
        (account, min(members), len(members), fraud_counts[min(members)])
        for account, members in components.items()
    ]
    assert_same_rows(queries.transfer_networks(spark, data_dir), expected)


def reference_earliest_arrivals(edges, seed_edges):
    """Return each reachable account's earliest step and minimum hops, by BFS over (sender, receiver, step) edges."""
    reached, frontier, hops = defaultdict(list), set(seed_edges), 1
    while frontier:
        for _, receiver, step in frontier:
            reached[receiver].append((step, hops))
        edges = set(edges) - frontier
        frontier = {
            edge
            for edge in edges
            if any(edge[0] == prev[1] and edge[2] >= prev[2] for prev in frontier)
        }
        hops += 1
    return [
        (account, *map(min, zip(*arrivals))) for account, arrivals in reached.items()
    ]


def test_fraud_money_trail_matches_bfs_reference(spark, data_dir, transfers):
    eligible = [row for row in transfers if row[2] is not None and not row[5]]
    expected = reference_earliest_arrivals(
        [row[:3] for row in eligible], [row[:3] for row in eligible if row[4]]
    )
    assert_same_rows(queries.fraud_money_trail(spark, data_dir), expected)


def test_shortcut_edges_preserve_earliest_arrivals_on_long_chain(
    spark, as_on_a_cluster
):
    chain = [(f"A{i}", f"A{i + 1}", i // 3 + 1) for i in range(300)]
    bypass_edge = ("A9", "A20", 3)
    too_early_edge = ("A300", "B", 99)
    back_edge = ("A300", "A2", 100)
    hub_edges = [(f"C{i}", "A5", 1) for i in range(150)]
    edges = [*chain, bypass_edge, too_early_edge, back_edge, *hub_edges]
    edges_df = spark.createDataFrame(edges, "src string, dst string, time int")
    actual_df = find_earliest_arrivals(edges_df, edges_df.filter("src = 'A0'"))
    assert_same_rows(actual_df, reference_earliest_arrivals(edges, chain[:1]))


def make_branching_trail(hops, branch_length):
    """Build edges for a fraudulent transfer followed by a chain, with a later side branch at each hop."""
    edges = [("V", "C0", 1)]
    for hop in range(hops):
        branch = [f"C{hop}", *(f"D{hop}.{depth}" for depth in range(branch_length))]
        edges += [
            (f"C{hop}", f"C{hop + 1}", hop + 1),
            *((*pair, hop + 2) for pair in zip(branch, branch[1:])),
        ]
    return edges


def test_earliest_arrivals_handle_dead_ends_and_same_step_cycles(spark):
    edges = [
        *make_branching_trail(50, 1),
        ("X", "X", 5),
        ("P", "Q", 7),
        ("Q", "R", 7),
        ("R", "P", 7),
    ]
    edges_df = spark.createDataFrame(edges, "src string, dst string, time int")
    chain = [("C0", 1, 1), *((f"C{hop}", hop, hop + 1) for hop in range(1, 51))]
    dead_ends = [(f"D{hop}.0", hop + 2, hop + 2) for hop in range(50)]
    assert_same_rows(
        find_earliest_arrivals(edges_df, edges_df.filter("src = 'V'")),
        chain + dead_ends,
    )


def test_thousand_hop_branching_trail_converges_in_few_iterations(spark, monkeypatch):
    calls, original_fn = [], graph._unbeaten
    monkeypatch.setattr(
        graph, "_unbeaten", lambda visits: calls.append(visits) or original_fn(visits)
    )
    edges_df = spark.createDataFrame(
        make_branching_trail(1_000, 3), "src string, dst string, time int"
    )
    arrivals = {
        node: (time, hops)
        for node, time, hops in collect_tuples(
            find_earliest_arrivals(edges_df, edges_df.filter("src = 'V'"))
        )
    }
    assert (len(arrivals), arrivals["C1000"], arrivals["D999.2"]) == (
        4_001,
        (1_000, 1_001),
        (1_001, 1_003),
    )
    assert len(calls) < 25


def test_earliest_arrivals_match_bfs_reference_on_random_cyclic_graph(spark):
    randrange = random.Random(5).randrange
    edges = [
        ("V", "A0", 0),
        *((f"A{randrange(60)}", f"A{randrange(60)}", randrange(3)) for _ in range(200)),
    ]
    edges_df = spark.createDataFrame(edges, "src string, dst string, time int")
    assert_same_rows(
        find_earliest_arrivals(edges_df, edges_df.filter("src = 'V'")),
        reference_earliest_arrivals(edges, edges[:1]),
    )


def test_risk_scores_match_twenty_pagerank_iterations(spark, data_dir, transfers):
    edges = [
        (src, dst, float(amount), is_fraud)
        for src, dst, _, amount, is_fraud, _ in transfers
        if (amount or 0) > 0
    ]
    accounts = {account for edge in edges for account in edge[:2]}
    suspects = {receiver for _, receiver, _, is_fraud in edges if is_fraud} or accounts
    scores = reset_probs = {
        account: (account in suspects) / len(suspects) for account in accounts
    }
    total_sent = Counter()
    for sender, _, amount, _ in edges:
        total_sent[sender] += amount
    for _ in range(20):
        dangling_mass, inflow = (
            sum(
                score for account, score in scores.items() if account not in total_sent
            ),
            Counter(),
        )
        for sender, receiver, amount, _ in edges:
            inflow[receiver] += scores[sender] * amount / total_sent[sender]
        scores = {
            account: 0.15 * prob + 0.85 * (inflow[account] + dangling_mass * prob)
            for account, prob in reset_probs.items()
        }
    expected = [
        (account, account in suspects, score) for account, score in scores.items()
    ]
    assert_same_rows(queries.account_risk_rank(spark, data_dir), expected)


@pytest.fixture
def contractions(monkeypatch):
    calls, original_fn = [], graph._merge_followers
    monkeypatch.setattr(
        graph,
        "_merge_followers",
        lambda *args: calls.append(args) or original_fn(*args),
    )
    return calls


def test_connected_components_converge_in_few_iterations_on_long_chains(
    spark, contractions
):
    edges_df = (
        spark.range(10_000)
        .filter("id <> 4999")
        .selectExpr("string(id) as src", "string(id + 1) as dst")
    )
    by_component = (
        connected_components(edges_df)
        .selectExpr("component", "int(node) as node")
        .groupBy("component")
    )
    assert sorted(
        collect_tuples(
            by_component.agg(F.min("node"), F.max("node"), F.count("*")).drop(
                "component"
            )
        )
    ) == [
        (0, 4_999, 5_000),
        (5_000, 10_000, 5_001),
    ]
    assert len(contractions) <= 8


def test_stars_and_pairs_contract_in_one_iteration_without_broadcast(
    spark, as_on_a_cluster, monkeypatch, contractions
):
    for module in (graph, skew):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", 0)
    edges_df = spark.range(1, 400).selectExpr(
        "id as src", "if(id <= 397, 0, -id) as dst"
    )
    sizes_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.count("*"))
        .drop("component")
    )
    assert (sorted(collect_tuples(sizes_df)), len(contractions)) == (
        [(-399, 2), (-398, 2), (0, 398)],
        1,
    )


def test_longer_path_with_earlier_arrival_reaches_more_accounts(spark):
    seed_edges = [("V", "B", 9), ("V", "A", 1)]
    downstream_edges = [("A", "B", 2), ("B", "C", 2), ("C", "A", 2), ("C", "D", 1)]
    edges_df = spark.createDataFrame(
        seed_edges + downstream_edges, "src string, dst string, time int"
    )
    assert_same_rows(
        find_earliest_arrivals(edges_df, edges_df.filter("src = 'V'")),
        [("A", 1, 1), ("B", 2, 1), ("C", 2, 3)],
    )


def test_all_accounts_are_suspects_when_there_is_no_fraud(spark):
    raw_df = make_raw_df(
        spark, {"txn_type": "TRANSFER", "nameorig": "A", "namedest": "B"}
    )
    ranked_df = networks.compute_risk_rank(
        networks.build_transfer_edges(raw_df), damping=0.5, steps=1
    )
    assert_same_rows(ranked_df, [("A", True, 0.375), ("B", True, 0.625)])
