"""The gold layer: a star schema and the reports derived from its fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.dates import week_start
from tallylake.functions.identity import pack_key, unpack_key
from tallylake.functions.money import convert, percent, total
from tallylake.functions.outcomes import outcome_counts, outcome_rates, rule_outcome
from tallylake.operators.key_filter import prefilter_by_keys, split_by_keys
from tallylake.operators.ordered import OrderedGroups
from tallylake.operators.skew import HotKeys
from tallylake.operators.timeseries import date_spine
from tallylake.sources.scratch import stage


def dim_date(transactions: DataFrame) -> DataFrame:
    """Build the date dimension for the full transaction date range, including days with no transactions."""
    day = F.col("event_date")
    return date_spine(transactions, "event_date").select(
        day.alias("date_key"),
        F.year(day).cast("long").alias("year"),
        F.month(day).cast("long").alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.weekofyear(day).cast("long").alias("iso_week"),
        week_start(day).alias("week_start"),
        (F.weekday(day) + 1).cast("long").alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        (F.weekday(day) >= 5).alias("is_weekend"),
    )


def dim_txn_type(txn_types_df: DataFrame) -> DataFrame:
    """Build the transaction type dimension from the manually maintained list, parsing `can_be_fraud` as a boolean."""
    flag = F.lower(F.trim("can_be_fraud"))
    is_true = flag.isin("true", "t", "yes", "y", "1")
    is_false = flag.isin("false", "f", "no", "n", "0")
    return txn_types_df.withColumn(
        "can_be_fraud", F.when(is_true, True).when(is_false, False)
    )


def with_usd(rows: DataFrame, fx_rates_df: DataFrame) -> DataFrame:
    """Add the `eur_usd_rate` for each row's `event_date`, and `amount_usd`. Both are null if the rate is missing.

    Amounts are rounded to the cent per row, so totals reconcile at any aggregation level.
    """
    usd_rates_df = fx_rates_df.filter(F.col("quote_currency") == "USD").select(
        F.col("rate_date").alias("event_date"), F.col("rate").alias("eur_usd_rate")
    )
    # Safe to broadcast: one row per calendar day, regardless of transaction volume.
    joined_df = rows.join(F.broadcast(usd_rates_df), "event_date", "left")
    return joined_df.withColumn(
        "amount_usd", convert(F.col("amount_eur"), F.col("eur_usd_rate"))
    )


def fact_transactions(transactions: DataFrame, fx_rates_df: DataFrame) -> DataFrame:
    """Build the transaction fact table with USD amounts and the upstream rule's outcome. Supports streaming input."""
    return with_usd(transactions, fx_rates_df).select(
        "txn_id",
        "event_ts",
        "event_date",
        "txn_type",
        "amount_eur",
        "eur_usd_rate",
        "amount_usd",
        "is_fraud",
        "is_flagged",
        rule_outcome(F.col("is_fraud"), F.col("is_flagged")).alias("rule_outcome"),
        "balance_mismatch",
        "sender_key",
        "receiver_key",
        "receiver_type",
    )


def is_lost() -> Column:
    """Return a predicate for fraud losses: fraudulent transactions known not to have been blocked."""
    return F.col("is_fraud") & ~F.col("is_flagged")


def daily_by_type(fact_df: DataFrame) -> DataFrame:
    """Aggregate counts, values and fraud rates (by count and by value) per day and transaction type."""
    totals_df = fact_df.groupBy("event_date", "txn_type").agg(
        F.count("*").alias("txn_count"),
        F.sum("amount_eur").alias("txn_value_eur"),
        F.sum("amount_usd").alias("txn_value_usd"),
        F.count_if("is_fraud").alias("fraud_count"),
        total("amount_eur", where=F.col("is_fraud")).alias("fraud_value_eur"),
    )
    return totals_df.select(
        "*",
        percent(F.col("fraud_count"), F.col("txn_count"), 4).alias(
            "fraud_rate_count_pct"
        ),
        percent(F.col("fraud_value_eur"), F.col("txn_value_eur"), 4).alias(
            "fraud_rate_value_pct"
        ),
    )


def daily_fraud(fact_df: DataFrame) -> DataFrame:
    """Aggregate daily fraud metrics, reporting attempted and lost value separately."""
    return fact_df.groupBy("event_date").agg(
        F.count("*").alias("txn_count"),
        F.count_if("is_fraud").alias("fraud_count"),
        F.count_if("is_flagged").alias("flagged_count"),
        percent(F.count_if("is_fraud"), F.count("*"), 4).alias("fraud_rate_count_pct"),
        total("amount_eur", where=F.col("is_fraud")).alias("fraud_value_attempted_eur"),
        total("amount_eur", where=is_lost()).alias("fraud_value_lost_eur"),
        total("amount_usd", where=is_lost()).alias("fraud_value_lost_usd"),
    )


def rule_performance(transactions: DataFrame) -> DataFrame:
    """Compute the weekly recall and precision of the upstream fraud rule.

    Accepts silver or fact rows, as a batch or streaming DataFrame.
    """
    return (
        transactions.filter(F.col("event_date").isNotNull())
        .groupBy(week_start(F.col("event_date")).alias("week_start"))
        .agg(
            *outcome_counts(F.col("is_fraud"), F.col("is_flagged")),
            F.count_if("is_fraud").alias("total_fraud"),
            F.count("*").alias("txn_count"),
        )
        .withColumns(outcome_rates(places=2))
    )


def select_for_review(transactions: DataFrame) -> DataFrame:
    """Select flagged or fraudulent transactions, setting `review_date` to the day after `event_date`."""
    suspicious_df = transactions.filter(F.col("is_fraud") | F.col("is_flagged"))
    return suspicious_df.withColumn("review_date", F.date_add("event_date", 1))


def unmask_parties(transactions: DataFrame, customer_map_df: DataFrame) -> DataFrame:
    """Add the unmasked `sender_customer_id` and `receiver_id`. Unmatched receivers fall back to `receiver_key`.

    Hashes are packed as binary to halve their shuffle size. Customers who receive no payments, and payments
    whose receiver is definitely not in the lookup, are excluded from the receiver join.
    """
    hash_cols = ("txn_id", "sender_key", "receiver_key")
    sender_key = ["sender_key"]
    receiver_key = ["receiver_key"]
    packed_df = transactions.withColumns(
        {name: pack_key(F.col(name)) for name in hash_cols}
    )
    lookup_df = customer_map_df.select(pack_key(F.col("customer_key")), "customer_id")
    senders_df = lookup_df.toDF("sender_key", "sender_customer_id")
    receivers_df = prefilter_by_keys(
        lookup_df.toDF("receiver_key", "receiver_id"), packed_df, receiver_key
    )
    hot_senders = HotKeys.measure(packed_df, sender_key)
    hot_receivers = HotKeys.measure(packed_df, receiver_key)
    candidates_df, unmatched_df = (
        hot_senders.join_large(split_df, senders_df, sender_key, ["txn_id"], "left")
        for split_df in split_by_keys(packed_df, receivers_df, receiver_key)
    )
    unmasked_df = hot_receivers.join_large(
        candidates_df, receivers_df, receiver_key, ["txn_id"], "left"
    )
    unmasked_df = unmasked_df.unionByName(unmatched_df, allowMissingColumns=True)
    unmasked_df = unmasked_df.withColumns(
        {name: unpack_key(F.col(name)) for name in hash_cols}
    )
    return unmasked_df.withColumn(
        "receiver_id", F.coalesce("receiver_id", "receiver_key")
    )


def suspicious_transactions(
    fact_df: DataFrame, customer_map_df: DataFrame
) -> DataFrame:
    """Build the Risk team's review queue, with unmasked IDs, ranked by amount within each review date."""
    review_df = stage(select_for_review(fact_df), "due")
    # The lookup is as large as the fact table, so filter it to the relevant parties before joining.
    parties_df = review_df.select(
        F.explode(F.array("sender_key", "receiver_key")).alias("customer_key")
    )
    candidates_df = prefilter_by_keys(customer_map_df, parties_df, ["customer_key"])
    lookup_df = stage(
        candidates_df.join(parties_df.distinct(), "customer_key", "left_semi"),
        "parties",
    )
    amount_desc = [F.col("amount_eur").isNull(), -F.col("amount_eur"), "txn_id"]
    ranked_df = (
        OrderedGroups.of(review_df, ["review_date"], amount_desc)
        .numbered("review_rank")
        .rows()
    )
    return unmask_parties(ranked_df, lookup_df).select(
        "review_date",
        "event_ts",
        "txn_id",
        "txn_type",
        "amount_eur",
        "amount_usd",
        "rule_outcome",
        "sender_customer_id",
        "receiver_id",
        "receiver_type",
        "review_rank",
    )
