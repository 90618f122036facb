"""Fraud analysis queries over a directory of input tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.fraud import anomalies, classifier, networks, rules
from tallylake.functions.dates import DateRange
from tallylake.settings import DEVELOPMENT
from tallylake.sources.inputs import load
from tallylake.sources.lake import Lake
from tallylake.warehouse.queries import silver_transactions


def emptied_account_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the account-emptied rule's prediction for every transaction."""
    transactions = silver_transactions(spark, data_dir)
    return rules.store_predictions(
        transactions, rules.account_emptied(), "account_emptied_v1", Lake.scratch(spark)
    )


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the account-emptied rule against the upstream rule over the design and evaluation periods."""
    candidate_rules = {
        "current": F.col("is_flagged"),
        "account_emptied": rules.account_emptied(),
    }
    return rules.backtest(silver_transactions(spark, data_dir), candidate_rules)


def rule_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account-emptied rule's catch rate (recall) and precision at every candidate threshold."""
    return rules.compute_threshold_curve(silver_transactions(spark, data_dir))


def unflagged_blocked_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return large transfers that appear blocked but are not flagged, for review by the core system team."""
    return rules.find_unflagged_blocked_transfers(
        silver_transactions(spark, data_dir), DEVELOPMENT
    )


def transfer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account that sends or receives transfers to its transfer network."""
    return networks.find_account_networks(_transfers(spark, data_dir))


def fraud_money_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that stolen funds may have reached through subsequent transfers."""
    return networks.trace_stolen_funds(_transfers(spark, data_dir))


def account_risk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account by how strongly transfers link it to recipients of confirmed fraud."""
    return networks.compute_risk_rank(_transfers(spark, data_dir))


def fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fraud classifier on the design period and score every later transfer and cash-out."""
    lake = Lake.scratch(spark)
    transactions = silver_transactions(spark, data_dir)
    classifier.train(
        transactions, DateRange(end=rules.PERIODS["design"].end), "logistic_v1", lake
    )
    scores = classifier.score(
        transactions,
        DateRange(start=rules.PERIODS["evaluation"].start),
        "logistic_v1",
        lake,
    )
    return scores.select("txn_id", "event_date", "is_fraud", "fraud_score")


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's transactions by unsupervised anomaly score, with the main reason for each score."""
    return anomalies.rank_anomalies_by_day(silver_transactions(spark, data_dir))


def _transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return networks.build_transfer_edges(load(spark, data_dir, "raw_transactions"))
