"""Exact source data profiles. Each takes the output of `typed_source` and tests one assumption about the data."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.dates import step_to_date
from tallylake.functions.identity import is_merchant
from tallylake.functions.money import percent, rounded_ratio, total
from tallylake.functions.parsing import MONEY_TYPE, empty_as_null, money, whole_number
from tallylake.settings import Settings
from tallylake.sources.inputs import MONEY_COLUMNS, SOURCE_COLUMNS

_OUTBOUND_TYPES = ("PAYMENT", "TRANSFER", "CASH_OUT", "DEBIT")


def typed_columns() -> dict[str, Column]:
    """Return expressions casting source columns to their declared types. Empty strings and invalid numbers become null."""
    parsers = dict.fromkeys(MONEY_COLUMNS, money) | dict.fromkeys(
        ("step", "isfraud", "isflaggedfraud"), whole_number
    )
    return {
        name: parsers.get(name, empty_as_null)(F.col(name))
        for name in SOURCE_COLUMNS.values()
    }


def typed_source(raw_df: DataFrame) -> DataFrame:
    """Cast the raw source columns to their declared types and drop the lineage columns."""
    return raw_df.select(*(expr.alias(name) for name, expr in typed_columns().items()))


def size_and_nulls(source: DataFrame) -> DataFrame:
    """Return the row count, time range, and null counts for the columns that reports depend on."""
    required_columns = ("step", "type", "amount", "nameOrig", "nameDest", "isFraud")
    return source.agg(
        F.count("*").alias("row_count"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        F.count_distinct("step").alias("distinct_steps"),
        *(
            F.count_if(F.isnull(SOURCE_COLUMNS[name])).alias(f"null_{name.lower()}")
            for name in required_columns
        ),
    )


def duplicates(source: DataFrame) -> DataFrame:
    """Count total, distinct and exact duplicate rows."""
    row_counts = source.groupBy(*SOURCE_COLUMNS.values()).count()
    summary_df = row_counts.agg(
        total("count").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    return summary_df.withColumn(
        "duplicate_rows", F.col("row_count") - F.col("distinct_rows")
    )


def types(source: DataFrame) -> DataFrame:
    """Aggregate volume, value and fraud by transaction type, sorted by count descending."""
    type_totals = source.groupBy("txn_type").agg(
        F.count("*").alias("tx_count"),
        F.sum("amount").alias("tx_value"),
        F.count_if(F.col("isfraud") == 1).alias("fraud_count"),
    )
    fraud_rate = percent(F.col("fraud_count"), F.col("tx_count"), 4)
    return type_totals.withColumn("fraud_rate_pct", fraud_rate).orderBy(
        F.desc("tx_count"), "txn_type"
    )


def amounts(source: DataFrame) -> DataFrame:
    """Return the min, max and mean amount, with counts of zero and negative amounts."""
    return source.agg(
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        rounded_ratio(F.sum("amount"), F.count("amount"), 2)
        .cast(MONEY_TYPE)
        .alias("avg_amount"),
        F.count_if(F.col("amount") == 0).alias("zero_amounts"),
        F.count_if(F.col("amount") < 0).alias("negative_amounts"),
    )


def daily_volume(source: DataFrame, settings: Settings) -> DataFrame:
    """Return the days with the lowest and highest row counts, breaking ties by earliest date."""
    daily_counts = source.groupBy(
        step_to_date(F.col("step"), settings.anchor).alias("day")
    ).count()
    return daily_counts.filter(F.col("day").isNotNull()).agg(
        F.count("*").alias("day_count"),
        F.min("count").alias("min_rows_per_day"),
        F.max("count").alias("max_rows_per_day"),
        F.min_by("day", F.struct("count", "day")).alias("quietest_day"),
        F.min_by("day", F.struct(-F.col("count"), "day")).alias("busiest_day"),
    )


def senders(source: DataFrame) -> DataFrame:
    """Summarize sender frequency to show whether the data has any per-customer history."""
    sender_counts = (
        source.filter(F.col("nameorig").isNotNull()).groupBy("nameorig").count()
    )
    return sender_counts.agg(
        total("count").alias("row_count"),
        F.count("*").alias("distinct_senders"),
        (total("count") - F.count("*")).alias("repeat_sender_rows"),
        F.max("count").alias("max_tx_by_one_sender"),
    )


def id_prefixes(source: DataFrame) -> DataFrame:
    """Count sender and receiver IDs by first character to verify the C/M prefix convention."""
    prefix = F.substring("account_id", 1, 1).alias("prefix")
    return (
        _unpivot_accounts(source)
        .groupBy("side", prefix)
        .agg(F.count("*").alias("row_count"))
    )


def account_overlap(source: DataFrame) -> DataFrame:
    """Count accounts that appear as both sender and receiver."""
    is_sender = F.col("side") == "sender"
    by_account = (
        _unpivot_accounts(source)
        .filter(F.col("account_id").isNotNull())
        .groupBy("account_id")
    )
    overlap_flags = by_account.agg(
        (F.some(is_sender) & F.some(~is_sender)).alias("both")
    )
    return overlap_flags.agg(
        F.count_if("both").alias("ids_seen_as_sender_and_receiver")
    )


def flag_rule(source: DataFrame, settings: Settings) -> DataFrame:
    """Compare the upstream flag with its documented rule, in both directions, and with confirmed fraud."""
    matches_rule = (F.col("txn_type") == "TRANSFER") & (
        F.col("amount") > settings.flag_threshold
    )
    is_flagged = F.col("isflaggedfraud") == 1
    is_unflagged = F.col("isflaggedfraud") == 0
    is_fraud = F.col("isfraud") == 1
    is_legitimate = F.col("isfraud") == 0
    return source.agg(
        F.count_if(is_flagged).alias("flagged_rows"),
        F.count_if(is_flagged & matches_rule).alias("flagged_matching_rule"),
        F.count_if(matches_rule).alias("rows_matching_rule"),
        F.count_if(matches_rule & is_unflagged).alias("matching_rule_but_not_flagged"),
        F.count_if(is_flagged & is_fraud).alias("caught"),
        F.count_if(is_unflagged & is_fraud).alias("missed"),
        F.count_if(is_flagged & is_legitimate).alias("false_alarms"),
        percent(F.count_if(is_flagged & is_fraud), F.count_if(is_fraud), 2).alias(
            "catch_rate_pct"
        ),
    )


def flagged_rows(source: DataFrame) -> DataFrame:
    """Summarize flagged transactions by type. An unchanged sender balance indicates a blocked transaction."""
    return (
        source.filter(F.col("isflaggedfraud") == 1)
        .groupBy("txn_type")
        .agg(
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            F.count("*").alias("row_count"),
            F.count_if(F.col("isfraud") == 1).alias("really_fraud"),
            F.min("oldbalanceorg").alias("min_old_bal"),
            F.max("oldbalanceorg").alias("max_old_bal"),
            F.count_if(F.col("oldbalanceorg") == F.col("newbalanceorig")).alias(
                "balance_unchanged"
            ),
        )
    )


def balances(source: DataFrame) -> DataFrame:
    """Count sender balance mismatches and zero sender and merchant balances by transaction type."""
    old_balance = F.col("oldbalanceorg")
    new_balance = F.col("newbalanceorig")
    is_debit = F.col("txn_type").isin(*_OUTBOUND_TYPES)
    is_credit = F.col("txn_type") == "CASH_IN"
    receiver_is_merchant = is_merchant(F.col("namedest"))
    receiver_has_zero_balances = (F.col("oldbalancedest") == 0) & (
        F.col("newbalancedest") == 0
    )
    return source.groupBy("txn_type").agg(
        F.count("*").alias("row_count"),
        F.count_if(is_debit & (old_balance - new_balance != F.col("amount"))).alias(
            "debit_mismatch"
        ),
        F.count_if(is_credit & (new_balance - old_balance != F.col("amount"))).alias(
            "credit_mismatch"
        ),
        F.count_if((old_balance == 0) & (new_balance == 0)).alias("both_balances_zero"),
        F.count_if(receiver_is_merchant).alias("merchant_rows"),
        F.count_if(receiver_is_merchant & receiver_has_zero_balances).alias(
            "merchant_zero_balances"
        ),
    )


def all_profiles(settings: Settings) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Return all profile functions in this module, keyed by name."""
    return {
        "size_and_nulls": size_and_nulls,
        "duplicates": duplicates,
        "types": types,
        "amounts": amounts,
        "daily_volume": partial(daily_volume, settings=settings),
        "senders": senders,
        "id_prefixes": id_prefixes,
        "account_overlap": account_overlap,
        "flag_rule": partial(flag_rule, settings=settings),
        "flagged": flagged_rows,
        "balances": balances,
    }


def _unpivot_accounts(source: DataFrame) -> DataFrame:
    account_ids = source.select(
        F.col("nameorig").alias("sender"), F.col("namedest").alias("receiver")
    )
    return account_ids.unpivot([], None, "side", "account_id")
