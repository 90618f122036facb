"""Load landed exchange-rate API responses into bronze, with one row and partition per published date."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.dates import DateRange
from tallylake.functions.parsing import iso_date, parse_json_document, extract_json_rate
from tallylake.operators.ranking import latest_per_key
from tallylake.settings import Settings
from tallylake.sources.lake import Lake, TableSpec

BRONZE_RATES = TableSpec(
    "bronze.fx_rates",
    "rate_date date, base_currency string, rates_json string, source_url string, ingested_at timestamp",
    partition_by=("rate_date",),
)
# The variant type preserves numeric precision and sorts keys, so equal rates always serialize to the same JSON.
_PAYLOAD_SCHEMA = "struct<base string, rates map<string, variant>>"


def parse_latest_rates(responses: DataFrame, date_range: DateRange) -> DataFrame:
    """Return the rates for each published date in the range, from the latest response containing that date.

    Error responses and truncated JSON are ignored. When a requested range starts on a holiday, the API
    also returns the previous business day, so dates outside each request's range are filtered out too.
    """
    payload = parse_json_document(F.col("payload")).try_cast(_PAYLOAD_SCHEMA)
    parsed_responses = responses.filter(F.col("http_status") == 200).withColumn(
        "payload", payload
    )
    daily_rates = parsed_responses.select(
        "*", F.explode("payload.rates").alias("day", "day_rates")
    )
    candidates = daily_rates.withColumn("rate_date", iso_date(F.col("day"))).filter(
        date_range.holds("rate_date")
        & F.col("rate_date").between(F.col("start_date"), F.col("end_date"))
    )
    rate_rows = candidates.select(
        "rate_date",
        F.col("payload.base").alias("base_currency"),
        F.coalesce(F.to_json("day_rates"), F.lit("null")).alias("rates_json"),
        F.col("request_url").alias("source_url"),
        F.col("fetched_at").alias("ingested_at"),
        "response_id",
    )
    return latest_per_key(
        rate_rows, ["rate_date"], ["ingested_at", "response_id"]
    ).drop("response_id")


def load_rates(
    responses: DataFrame,
    lake: Lake,
    settings: Settings,
    start: date | None = None,
    end: date | None = None,
) -> list[date]:
    """Load the rates from `start` to `end` and return the dates that were written.

    Without `start`, this is an incremental load from the day after the latest stored date. With `start`, it
    is a backfill: loaded dates are overwritten and all other dates are preserved. `end` defaults to today.
    """
    table = lake[BRONZE_RATES]
    table.recover()
    end = end or datetime.now(UTC).date()
    if start is None:
        latest_date = table.read().agg(F.max("rate_date")).first()[0]
        start = (
            latest_date + timedelta(days=1) if latest_date else settings.first_rate_date
        )
    if start > end:
        return []
    # Commit all dates together: after a partial write, the next load would resume past the latest date and leave gaps.
    return sorted(table.swap_in(parse_latest_rates(responses, DateRange(start, end))))


def load_missing_rates(
    responses: DataFrame, lake: Lake, settings: Settings, end: date | None = None
) -> list[date]:
    """Insert and return the missing dates up to `end` (default: today). Existing dates are unchanged."""
    table = lake[BRONZE_RATES]
    table.recover()
    available_rates = parse_latest_rates(
        responses, DateRange(settings.first_rate_date, end or datetime.now(UTC).date())
    )
    return sorted(
        table.upsert(
            available_rates.join(table.read(), "rate_date", "left_anti"), ["rate_date"]
        )
    )


def preview_backfill(
    raw_rates: DataFrame, responses: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return the raw rates as they would be after backfilling the date range, without writing anything."""
    backfill_rates = parse_latest_rates(responses, date_range)
    existing_rates = raw_rates.withColumn(
        "rate_date", iso_date(F.col("rate_date").cast("string"))
    )
    return existing_rates.join(backfill_rates, "rate_date", "left_anti").unionByName(
        backfill_rates
    )


def bootstrap_rates(raw_rates: DataFrame, lake: Lake) -> None:
    """Initialize the bronze table from externally stored rates, dropping rows without a valid date."""
    parsed_rates = raw_rates.withColumn("rate_date", iso_date(F.col("rate_date")))
    lake[BRONZE_RATES].replace_partitions(
        parsed_rates.filter(F.col("rate_date").isNotNull())
    )


def read_rates(lake: Lake, currencies: Sequence[str]) -> DataFrame:
    """Read the bronze rates, flattening the JSON into one column per currency, such as `usd_rate`."""
    rate_columns = [
        extract_json_rate(F.col("rates_json"), F.lit(currency)).alias(
            f"{currency.lower()}_rate"
        )
        for currency in currencies
    ]
    return (
        lake[BRONZE_RATES]
        .read()
        .select(
            "rate_date", "base_currency", *rate_columns, "source_url", "ingested_at"
        )
    )
