"""Graph analysis of transfers between accounts. Results contain unmasked account IDs and are restricted to Risk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.outcomes import is_true
from tallylake.functions.parsing import money, whole_number
from tallylake.operators.graph import (
    connected_components,
    find_earliest_arrivals,
    personalised_page_rank,
)
from tallylake.operators.skew import skew_join
from tallylake.sources.scratch import stage


def build_transfer_edges(raw: DataFrame) -> DataFrame:
    """Build `src` to `dst` edges from transfers with non-empty sender and receiver IDs."""
    is_valid_transfer = (
        (F.col("txn_type") == "TRANSFER")
        & (F.col("nameorig") != "")
        & (F.col("namedest") != "")
    )
    return raw.filter(is_valid_transfer).select(
        F.col("nameorig").alias("src"),
        F.col("namedest").alias("dst"),
        whole_number(F.col("step")).alias("time"),
        money(F.col("amount")).alias("amount_eur"),
        is_true(F.col("isfraud") == "1").alias("is_fraud"),
        is_true(F.col("isflaggedfraud") == "1").alias("is_flagged"),
    )


def find_account_networks(edges: DataFrame) -> DataFrame:
    """Group accounts into networks, the weakly connected components of the transfer graph.

    A network's ID is its smallest account ID. Each account's row also includes the network's size and
    its number of fraudulent transfers.
    """
    accounts = _build_account_nodes(edges).join(
        connected_components(edges), "node", "left"
    )
    members = stage(
        accounts.withColumn("component", F.coalesce("component", "node")), "members"
    )
    component_stats = members.groupBy("component").agg(
        F.min("node").alias("network_id"),
        F.count("*").alias("account_count"),
        F.sum("fraud_received").alias("fraud_transfers"),
    )
    return skew_join(members, component_stats, ["component"], ["node"]).select(
        F.col("node").alias("account_id"),
        "network_id",
        "account_count",
        "fraud_transfers",
    )


def trace_stolen_funds(edges: DataFrame) -> DataFrame:
    """Find every account that stolen funds may have reached, with the earliest step and minimum hop count.

    Paths start at an unblocked fraudulent transfer and follow unblocked transfers forward in time only.
    """
    completed = edges.filter(~F.col("is_flagged") & F.col("time").isNotNull())
    return find_earliest_arrivals(completed, completed.filter("is_fraud")).toDF(
        "account_id", "first_step", "fewest_hops"
    )


def compute_risk_rank(
    edges: DataFrame, damping: float = 0.85, steps: int = 20
) -> DataFrame:
    """Score accounts with personalised PageRank seeded from suspects, the receivers of confirmed fraud.

    Each account's outgoing edges are weighted by the amount sent. The scores sum to 1.
    If there is no fraud, all accounts count as suspects.
    """
    positive_edges = edges.filter(F.col("amount_eur") > 0)
    flows = positive_edges.groupBy("src", "dst").agg(
        F.sum("amount_eur").alias("flow"), F.some("is_fraud").alias("is_fraud")
    )
    flows = stage(flows, "flows")
    outflow_totals = flows.groupBy("src").agg(F.sum("flow").alias("sent"))
    weight = F.col("flow").cast("double") / F.col("sent").cast("double")
    weighted_edges = skew_join(flows, outflow_totals, ["src"], ["dst"]).select(
        "src", "dst", weight.alias("share")
    )

    accounts = stage(_build_account_nodes(flows), "accounts")
    received_fraud = F.col("fraud_received") > 0
    account_count, suspect_count = accounts.agg(
        F.count("*"), F.count_if(received_fraud)
    ).first()
    is_suspect = received_fraud if suspect_count else F.lit(True)
    seed_weight = is_suspect.cast("double") / (suspect_count or account_count or 1)
    seeded_nodes = accounts.select(
        "node", is_suspect.alias("is_suspect"), seed_weight.alias("base")
    )
    scored = personalised_page_rank(
        stage(weighted_edges, "shares"), seeded_nodes, damping, steps
    )
    return scored.select(
        F.col("node").alias("account_id"),
        "is_suspect",
        F.col("score").alias("risk_score"),
    )


def _build_account_nodes(edges: DataFrame) -> DataFrame:
    """Return one row per source or destination `node`, with its count of incoming fraudulent edges."""
    sender = F.struct(F.col("src").alias("node"), F.lit(False).alias("is_fraud"))
    endpoints = edges.select(
        F.inline(F.array(sender, F.struct(F.col("dst").alias("node"), "is_fraud")))
    )
    return endpoints.groupBy("node").agg(F.count_if("is_fraud").alias("fraud_received"))
