"""Unsupervised anomaly detection, to surface new fraud patterns before labels are available.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). A few transaction features are
coarsely binned, and bins that are rarer within the transaction type contribute more to the score.
Nulls contribute nothing: they are left to the data quality checks and would only clutter Risk's review list.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.money import zero_if_null
from tallylake.operators.ordered import OrderedGroups
from tallylake.settings import TXN_TYPES
from tallylake.sources.scratch import stage


def binned_features() -> dict[str, Column]:
    """Return an integer bin expression per feature. The amount has the highest cardinality, at under 120 bins."""
    amount = F.col("amount_eur")
    balance_before = F.col("sender_balance_before")
    balance_after = F.col("sender_balance_after")
    credited = F.col("receiver_balance_after") - F.col("receiver_balance_before")
    bins = {
        "amount": F.signum(amount) * F.floor(F.log2(F.abs(amount) + 2)),
        "hour": F.hour("event_ts"),
        "share_of_balance": F.when(balance_before == 0, 2).otherwise(
            F.signum(amount - balance_before)
        ),
        "sender_balance": F.col("balance_mismatch").cast("int")
        + 2 * (balance_after == 0).cast("int"),
        "receiver_balance": F.when(F.abs(credited) == amount, 0)
        .when(credited == 0, 1)
        .when(credited != 0, 2),
        "receiver_type": (F.col("receiver_type") == "merchant").cast("int"),
    }
    return {name: expr.cast("int") for name, expr in bins.items()}


def compute_anomaly_scores(transactions: DataFrame) -> DataFrame:
    """Compute a non-negative `anomaly_score` per transaction, with the top contributing feature as `main_reason`."""
    feature_names = list(binned_features())
    peer_group = F.when(
        F.col("txn_type").isin(*TXN_TYPES), F.col("txn_type")
    ).otherwise("other")
    output_cols = ["txn_id", "event_date", "event_ts", "txn_type", "amount_eur"]
    binned = transactions.select(
        *output_cols,
        peer_group.alias("peers"),
        *(expr.alias(name) for name, expr in binned_features().items()),
    )

    bin_counts = (
        binned.unpivot("peers", feature_names, "trait", "bin")
        .dropna()
        .groupBy("peers", "trait", "bin")
        .count()
    )
    max_bin_count = F.max("count").over(Window.partitionBy("peers", "trait"))
    histograms = stage(
        bin_counts.withColumn("rarity", F.ln(max_bin_count / F.col("count"))),
        "histograms",
    )
    for name in feature_names:
        # Small enough to broadcast: at most six peer groups times the bins of one feature.
        histogram = histograms.filter(F.col("trait") == name).select(
            "peers", "bin", "rarity"
        )
        binned = binned.join(
            F.broadcast(histogram.toDF("peers", name, f"{name}_rarity")),
            ["peers", name],
            "left",
        )

    score = sum(zero_if_null(f"{name}_rarity") for name in feature_names)
    contributions = [
        F.struct(F.col(f"{name}_rarity").alias("rarity"), F.lit(name).alias("trait"))
        for name in feature_names
    ]
    return binned.select(
        *output_cols,
        score.alias("anomaly_score"),
        F.greatest(*contributions)["trait"].alias("main_reason"),
    )


def rank_anomalies_by_day(transactions: DataFrame) -> DataFrame:
    """Score transactions and assign a 1-based `anomaly_rank` within each day. Larger amounts rank first on ties."""
    scores = stage(compute_anomaly_scores(transactions), "scores")
    sort_keys = [
        -F.col("anomaly_score"),
        F.col("amount_eur").isNull(),
        -F.col("amount_eur"),
        "txn_id",
    ]
    return (
        OrderedGroups.of(scores, ["event_date"], sort_keys)
        .numbered("anomaly_rank")
        .rows()
    )
