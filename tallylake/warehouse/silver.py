"""Silver layer: parse raw strings into typed, pseudonymised rows. Invalid rows are flagged, never dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.dates import step_to_date, step_to_timestamp
from tallylake.functions.identity import (
    account_type,
    is_merchant,
    mask_id,
    transaction_id,
)
from tallylake.functions.parsing import iso_date, extract_json_rate, money, whole_number
from tallylake.operators.reshape import explode_by_conditions
from tallylake.operators.timeseries import forward_fill, fill_missing_days
from tallylake.settings import Settings
from tallylake.sources.inputs import MONEY_COLUMNS


class UnreadableNumber(ValueError):
    """Raised in strict mode when a numeric column contains an unparseable value."""


def transactions(raw: DataFrame, settings: Settings, strict: bool = False) -> DataFrame:
    """Parse and mask raw transactions one-to-one, without a shuffle. Supports streaming DataFrames.

    Unparseable numbers become null. With `strict`, the input is validated eagerly and any such value
    raises `UnreadableNumber` before a published table is overwritten.
    """
    if strict:
        _validate_numbers(raw)
    return mask_transactions(parse_numeric_columns(raw), settings)


def parse_numeric_columns(raw: DataFrame) -> DataFrame:
    """Parse the step, amount and balance columns as numbers. First step of `transactions`."""
    return raw.withColumns(
        {"step": whole_number(F.col("step"))}
        | {name: money(F.col(name)) for name in MONEY_COLUMNS}
    )


def mask_transactions(parsed_df: DataFrame, settings: Settings) -> DataFrame:
    """Mask customer IDs and map already parsed rows to the silver schema. Second step of `transactions`."""
    receiver = F.col("namedest")
    balance_change = F.when(F.col("txn_type") == "CASH_IN", F.col("amount")).otherwise(
        -F.col("amount")
    )
    return parsed_df.select(
        transaction_id(F.col("source_sha256"), F.col("source_row")).alias("txn_id"),
        step_to_timestamp(F.col("step"), settings.anchor).alias("event_ts"),
        step_to_date(F.col("step"), settings.anchor).alias("event_date"),
        "txn_type",
        F.col("amount").alias("amount_eur"),
        mask_id(F.col("nameorig"), settings.salt).alias("sender_key"),
        F.when(is_merchant(receiver), receiver)
        .otherwise(mask_id(receiver, settings.salt))
        .alias("receiver_key"),
        account_type(receiver).alias("receiver_type"),
        F.col("oldbalanceorg").alias("sender_balance_before"),
        F.col("newbalanceorig").alias("sender_balance_after"),
        F.col("oldbalancedest").alias("receiver_balance_before"),
        F.col("newbalancedest").alias("receiver_balance_after"),
        (F.col("isfraud") == "1").alias("is_fraud"),
        (F.col("isflaggedfraud") == "1").alias("is_flagged"),
        (F.col("oldbalanceorg") + balance_change != F.col("newbalanceorig")).alias(
            "balance_mismatch"
        ),
        "source_file",
        "source_sha256",
        "source_row",
        "ingested_at",
    )


def find_unreadable_numbers(
    raw: DataFrame, columns: Sequence[str] = MONEY_COLUMNS
) -> DataFrame:
    """Return each non-null, unparseable value in the given numeric columns, with its source file and row."""
    parse_failures = {
        name: F.col(name).isNotNull()
        & (money if name in MONEY_COLUMNS else whole_number)(F.col(name)).isNull()
        for name in columns
    }
    raw_value = F.coalesce(
        *(F.when(F.col("column_name") == name, F.col(name)) for name in columns)
    )
    return explode_by_conditions(raw, parse_failures, "column_name").select(
        "source_sha256",
        "source_row",
        "column_name",
        "source_file",
        raw_value.alias("raw_value"),
    )


def _validate_numbers(raw: DataFrame) -> None:
    if row := find_unreadable_numbers(raw, ("step", *MONEY_COLUMNS)).first():
        raise UnreadableNumber(
            f"{row.source_file}, row {row.source_row}: {row.column_name} is {row.raw_value!r}"
        )


def customer_map(raw: DataFrame, settings: Settings) -> DataFrame:
    """Build the lookup from masked key to real ID for all senders and for receivers that are customers.

    Most customers appear only once, so the result has about as many rows as the transactions table.
    """
    parties = F.when(F.col("namedest").startswith("C"), F.array("nameorig", "namedest"))
    customers_df = raw.select(
        F.explode(parties.otherwise(F.array("nameorig"))).alias("customer_id")
    ).distinct()
    return customers_df.select(
        mask_id(F.col("customer_id"), settings.salt).alias("customer_key"),
        "customer_id",
    )


def published_rates(raw_rates: DataFrame, currencies: Sequence[str]) -> DataFrame:
    """Return one row per published date and requested currency. Missing rates are null."""
    parsed_df = raw_rates.select(
        iso_date(F.col("rate_date").cast("string")).alias("rate_date"), "rates_json"
    )
    return (
        parsed_df.filter(F.col("rate_date").isNotNull())
        .withColumn("quote_currency", F.explode(F.lit(list(currencies))))
        .select(
            "rate_date",
            "quote_currency",
            extract_json_rate(F.col("rates_json"), F.col("quote_currency")).alias(
                "rate"
            ),
        )
    )


def fx_rates(raw_rates: DataFrame, settings: Settings) -> DataFrame:
    """Return an FX rate for each day and currency, forward-filling weekends, holidays and other gaps.

    The date range ends on the last published date, so a stalled rate load shows up as missing rates
    instead of being hidden by an increasingly stale one.
    """
    filled_df = published_rates(raw_rates, settings.quote_currencies).withColumns(
        {
            "is_filled": F.col("rate").isNull(),
            "rate": forward_fill("rate", ["quote_currency"], "rate_date"),
        }
    )
    return fill_missing_days(filled_df, ["quote_currency"], "rate_date").select(
        "rate_date",
        F.lit("EUR").alias("base_currency"),
        "quote_currency",
        "rate",
        (F.col("is_filled") | F.col("is_gap")).alias("is_filled"),
    )
