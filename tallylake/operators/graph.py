"""Graph algorithms implemented as iterative joins and aggregations.

Edges have `src` and `dst` columns containing non-null, non-empty IDs. High-degree nodes are salted in every join.
Intermediate results are staged in scratch storage to truncate lineage and limit recomputation after executor loss.
"""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.operators.ranking import latest_per_key
from tallylake.operators.reshape import union_all
from tallylake.operators.skew import MAX_BROADCAST_ROWS, SALT, HotKeys, skew_join
from tallylake.session import run_concurrently, get_shuffle_task_count
from tallylake.sources.scratch import stage, make_rolling_stage

_STEPS_TO_LEADER = 2
_CHECKPOINT_INTERVAL = 5
_RESTART_NODE = ""
_PATH_COLUMNS = ("src", "dst", "departs", "arrives", "length", "landmark", "is_open")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another node with its `component`, identified by one member's ID.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each pass merges every node into a nearby
    leader and feeds the contracted graph to the next pass, until no edges remain. One pass fully contracts
    a star and reduces a chain to under a third of its length, so n nodes take about log n passes.
    """
    stage_edges = make_rolling_stage("edges")
    remaining_edges = stage_edges(_to_undirected_edges(edges))
    contractions = []
    while (
        hot_keys := HotKeys.measure(_add_reverse_edges(remaining_edges), ["src"])
    ).row_count:
        leaders = stage(
            _choose_leaders(remaining_edges, hot_keys, pass_no=len(contractions)),
            "leaders",
        )
        contractions.append((leaders, hot_keys))
        remaining_edges = stage_edges(
            _merge_followers(remaining_edges, leaders, hot_keys)
        )

    labels = remaining_edges.toDF("node", "component")
    for leaders, hot_keys in reversed(contractions):
        leader_labels = labels.toDF("leader", "component")
        joined = skew_join(
            leaders,
            leader_labels,
            ["leader"],
            ["node"],
            "left",
            table_rows=hot_keys.row_count,
        )
        labels = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(F.col("src") != F.col("dst"))
    return non_loops.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).distinct()


def _add_reverse_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(F.inline(F.array(F.struct("src", "dst"), reverse_edge)))


def _choose_leaders(edges: DataFrame, hot_keys: HotKeys, pass_no: int) -> DataFrame:
    """Assign each node a leader by following pointers to the minimum-hash neighbour for a few steps.

    Pointer chains quickly reach a two-node cycle, whose smaller ID becomes the leader of all nodes that reach it.
    Each step joins on a direct neighbour, so only the `hot_keys` of the edges can cause skew.
    """
    sort_key = F.struct(F.xxhash64(F.lit(str(pass_no)), "dst").alias("hash"), "dst")
    pointers = (
        _add_reverse_edges(edges)
        .dropna()
        .groupBy("src")
        .agg(F.min(sort_key)["dst"])
        .toDF("node", "next")
    )
    leaders = pointers.select("node", F.least("node", "next").alias("leader"))
    for _ in range(_STEPS_TO_LEADER):
        leaders = _join_node_lookup(
            pointers, leaders.toDF("next", "leader"), hot_keys
        ).select("node", "leader")
    return leaders


def _merge_followers(
    edges: DataFrame, leaders: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = _join_node_lookup(
            edges, leaders.toDF(endpoint, f"{endpoint}_leader"), hot_keys
        )
    return _to_undirected_edges(
        edges.select(F.col("src_leader").alias("src"), F.col("dst_leader").alias("dst"))
    )


def _join_node_lookup(
    rows: DataFrame, lookup: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Left-join `lookup` on its first column, which holds unique node IDs from the graph measured by `hot_keys`."""
    join_key = lookup.columns[:1]
    if hot_keys.row_count <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), join_key, "left")
    return hot_keys.join(rows, lookup, join_key, rows.columns, "left")


def find_earliest_arrivals(edges: DataFrame, start_edges: DataFrame) -> DataFrame:
    """Traverse paths with non-decreasing `time`, starting from `start_edges`.

    Returns each reachable `node` with the earliest `time` and the fewest `hops` of any path to it.

    Each node keeps only the visits that are Pareto-optimal in time and hops. Each pass extends new visits
    along every edge, which guarantees an exact result and termination, even with cycles. It also extends all
    visits along paths from `_generate_shortcuts`, so a long path needs far fewer passes than it has hops.
    Shortcuts do not depend on the visits, so those for the next pass are computed concurrently.
    """
    links = (
        edges.filter(F.col("src") != F.col("dst"))
        .select("src", "dst", F.col("time").alias("departs"))
        .distinct()
    )
    links = stage(
        links.withColumns(
            {"arrives": F.col("departs"), "length": F.lit(1).cast("long")}
        ),
        "links",
    )
    initial_visits = start_edges.select(
        F.col("dst").alias("src"), F.lit(1).cast("long").alias("hops"), "time"
    )
    stage_visits = make_rolling_stage("visits")
    visits = stage_visits(_unbeaten(initial_visits.withColumn("is_new", F.lit(True))))
    shortcuts = _generate_shortcuts(links)
    paths = links.limit(0)
    with _cached_edge_joiner(links) as join_edges:
        while not (frontier := visits.filter("is_new")).isEmpty():
            extensions = union_all([join_edges(frontier), visits.join(paths, "src")])
            valid_extensions = extensions.filter(F.col("departs") >= F.col("time"))
            candidates = valid_extensions.select(
                "dst", F.col("hops") + F.col("length"), "arrives", F.lit(True)
            )
            update_visits = partial(
                stage_visits,
                _unbeaten(visits.withColumn("is_new", F.lit(False)).union(candidates)),
            )
            visits, paths = run_concurrently(
                edges.sparkSession, [update_visits, partial(next, shortcuts)]
            )
    return (
        visits.groupBy("src")
        .agg(F.min("time"), F.min("hops").cast("int"))
        .toDF("node", "time", "hops")
    )


def _unbeaten(visits: DataFrame) -> DataFrame:
    """Return each node's Pareto-optimal visits by time and hops, preferring existing visits on ties."""
    earliest = visits.groupBy("src", "hops").agg(
        F.min(F.struct("time", "is_new")).alias("best")
    )
    fewer_hops_window = (
        Window.partitionBy("src")
        .orderBy("hops")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = earliest.withColumn(
        "to_beat", F.min("best.time").over(fewer_hops_window)
    )
    non_dominated = candidates.filter(
        F.col("to_beat").isNull() | (F.col("best.time") < F.col("to_beat"))
    )
    return non_dominated.select("src", "hops", "best.*")


def _generate_shortcuts(links: DataFrame) -> Iterator[DataFrame]:
    """Yield progressively longer paths, at most one per source node, using pointer jumping.

    Each node selects one extendable edge, and paths are doubled until none can grow. The process then restarts
    from single edges, with each node selecting the edge whose destination had the longest path. This corrects
    earlier choices that led into short branches. Each result remains readable while the next is computed.
    """
    last_departures = (
        links.groupBy("src").agg(F.max("departs")).toDF("dst", "last_departure")
    )
    extendable = skew_join(links, last_departures, ["dst"], ["src"]).filter(
        F.col("last_departure") >= F.col("arrives")
    )
    extendable = stage(
        extendable.withColumns({"landmark": F.xxhash64("src"), "is_open": F.lit(True)}),
        "links",
    )
    hot_keys = HotKeys.measure(extendable, ["dst"])
    scored_edges = extendable.withColumn("reach", F.lit(0))
    stage_selected = make_rolling_stage("picks")
    stage_paths = make_rolling_stage("shortcuts", kept=2)
    while True:
        paths = stage_selected(
            latest_per_key(scored_edges, ["src"], ["reach", "departs", "dst"]).select(
                *_PATH_COLUMNS
            )
        )
        while (
            path_hot_keys := HotKeys.measure(paths.filter("is_open"), ["dst"])
        ).row_count:
            paths = stage_paths(_double_paths(paths, path_hot_keys))
            yield paths
        if not hot_keys.row_count:
            yield from itertools.repeat(paths)
        scored_edges = hot_keys.join(
            extendable,
            paths.select("src", "length").toDF("dst", "reach"),
            ["dst"],
            ["src"],
            "left",
        )


def _double_paths(paths: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Extend each open path with the path starting at its destination, or close it if it cannot be extended.

    A path's `landmark` is the minimum hash of its nodes. Two segments with the same landmark indicate a cycle.
    """
    next_segments = paths.select(
        F.col("src").alias("dst"), F.struct(*_PATH_COLUMNS).alias("then")
    )
    joined = hot_keys.join(
        paths.filter("is_open"), next_segments, ["dst"], ["src"], "left"
    )
    can_extend = (F.col("then.departs") >= F.col("arrives")) & (
        F.col("then.landmark") != F.col("landmark")
    )
    length = (F.col("length") + F.col("then.length")).alias("length")
    landmark = F.least("landmark", "then.landmark").alias("landmark")
    extended = F.struct(
        "src", "then.dst", "departs", "then.arrives", length, landmark, "then.is_open"
    )
    updated_path = F.when(can_extend, extended).otherwise(
        F.struct(*_PATH_COLUMNS).withField("is_open", F.lit(False))
    )
    return (
        joined.select(updated_path.alias("path"))
        .select("path.*")
        .unionByName(paths.filter(~F.col("is_open")))
    )


def personalised_page_rank(
    edges: DataFrame, nodes: DataFrame, damping: float, steps: int
) -> DataFrame:
    """Add a personalised PageRank `score` to each `node`, using a fixed number of iterations.

    An edge's `share` is its transition probability and sums to 1 per source node. `base` is the restart
    distribution and sums to 1 over all nodes. The random walk starts from `base` and restarts with
    probability `1 - damping`, or always from a dangling node.

    Restarts are modelled as a virtual node whose score represents a multiple of `base`. Each iteration is then
    one join and one aggregation, with no global total to compute and broadcast in between.
    """
    restart_node = F.lit(_RESTART_NODE)
    transitions = edges.select("src", "dst", (F.col("share") * damping).alias("share"))
    source_nodes = edges.select("src", F.lit(1 - damping).alias("share")).distinct()
    to_restart = (
        nodes.select(F.col("node").alias("src"))
        .join(source_nodes, "src", "left")
        .fillna({"share": 1.0})
    )
    transitions = transitions.unionByName(to_restart.withColumn("dst", restart_node))
    seeds = nodes.filter(F.col("base") > 0).select(
        F.col("node").alias("src"), F.col("base").alias("score")
    )
    seed_transitions = HotKeys.measure(edges, ["src"]).join(
        transitions, seeds, ["src"], ["dst"], "inner"
    )
    from_restart = (
        _propagate_scores(seed_transitions)
        .toDF("dst", "share")
        .withColumn("src", restart_node)
    )

    scores = edges.sparkSession.range(1).select(
        restart_node.alias("src"), F.lit(1.0).alias("score")
    )
    stage_scores = make_rolling_stage("scores")
    with _cached_edge_joiner(
        stage(transitions.unionByName(from_restart), "moves")
    ) as join_edges:
        for step in range(1, steps + 1):
            scores = _propagate_scores(join_edges(scores))
            if step % _CHECKPOINT_INTERVAL == 0 or step == steps:
                scores = stage_scores(scores)

    restart_score = (
        scores.filter(F.col("src") == restart_node).agg(F.sum("score")).first()[0]
        or 0.0
    )
    scored_nodes = nodes.join(scores.toDF("node", "score"), "node", "left").fillna(
        {"score": 0.0}
    )
    return scored_nodes.withColumn(
        "score", F.col("score") + F.col("base") * restart_score
    )


def _propagate_scores(scored_edges: DataFrame) -> DataFrame:
    return (
        scored_edges.groupBy("dst")
        .agg(F.sum(F.col("score") * F.col("share")))
        .toDF("src", "score")
    )


@contextmanager
def _cached_edge_joiner(edges: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins its input to the staged edges on `src`. Expects at most a few rows per `src`.

    The edges are repartitioned, sorted and cached once, so each call shuffles only its input rows.
    """
    hot_keys = HotKeys.measure(edges, ["src"])
    keys = ["src", SALT] if hot_keys else ["src"]
    if hot_keys:
        edges = hot_keys.scatter(edges, ["src"], edges.columns)
    cached_edges = edges.repartition(
        get_shuffle_task_count(edges.sparkSession), *keys
    ).sortWithinPartitions(*keys)
    cached_edges.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield lambda rows: cached_edges.join(
            hot_keys.replicate(rows, ["src"]) if hot_keys else rows, keys
        )
    finally:
        cached_edges.unpersist()
