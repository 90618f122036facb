"""Data quality checks that return violations. An empty result means the check passed."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.money import zero_if_null
from tallylake.functions.outcomes import is_true
from tallylake.ingest.transactions import with_stored_row_counts
from tallylake.operators.ordered import OrderedGroups
from tallylake.operators.reshape import ROLLED_UP_ROWS, as_rollup, explode_by_conditions
from tallylake.operators.skew import MAX_BROADCAST_ROWS, skew_join
from tallylake.settings import Settings
from tallylake.sources.inputs import LINEAGE
from tallylake.sources.scratch import stage

Number = int | Decimal


def find_null_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null in `columns`, with the null column named in `column_name`."""
    return explode_by_conditions(
        rows, {name: F.col(name).isNull() for name in columns}, "column_name"
    )


def find_duplicate_values(rows: DataFrame, column: str) -> DataFrame:
    """Return each duplicate value as `bad_value` with its `row_count`. Nulls are ignored."""
    return _cast_bad_value_to_string(
        _value_counts(rows, column).filter(F.col("row_count") > 1)
    )


def find_duplicate_candidates(rows: DataFrame, *keys: str) -> DataFrame:
    """Prefilter rows for `find_duplicate_values` or `find_duplicate_keys` when keys are wide and mostly unique.

    Only an 8-byte hash of each key is shuffled. Equal keys have equal hashes, so no duplicate is missed,
    and the subsequent exact check removes false positives caused by hash collisions.
    """
    key_hash = F.xxhash64(*keys)
    duplicate_hashes = stage(
        rows.groupBy(key_hash.alias("shared_hash")).count().filter(F.col("count") > 1),
        "hashes",
    )
    duplicate_hash_count = duplicate_hashes.count()
    if duplicate_hash_count == 0:
        return rows.filter(F.lit(False))
    if duplicate_hash_count > MAX_BROADCAST_ROWS:
        return rows
    return rows.join(
        F.broadcast(duplicate_hashes), key_hash == F.col("shared_hash"), "left_semi"
    )


def find_unaccepted_values(
    rows: DataFrame, column: str, accepted_values: Sequence
) -> DataFrame:
    """Return each value not in `accepted_values` as `bad_value` with its `row_count`. Nulls are ignored."""
    return _cast_bad_value_to_string(
        _value_counts(rows.filter(~F.col(column).isin(*accepted_values)), column)
    )


def find_orphan_values(
    child_df: DataFrame,
    column: str,
    parent_df: DataFrame,
    parent_column: str | None = None,
) -> DataFrame:
    """Return each foreign key with no parent row as `bad_value` with its `row_count`. Nulls are ignored.

    Both sides are deduplicated on the join key first, so hot keys cannot skew the join.
    """
    parent_keys = parent_df.select(
        F.col(parent_column or column).alias("bad_value")
    ).distinct()
    return _cast_bad_value_to_string(
        _value_counts(child_df, column).join(parent_keys, "bad_value", "left_anti")
    )


def find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate composite keys with `row_count` and any extra aggregates. Nulls compare as equal."""
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("row_count"), *extra_aggs)
        .filter(F.col("row_count") > 1)
    )


def out_of_range(
    column: str,
    minimum: Number,
    maximum: Number | None = None,
    where: Column | None = None,
) -> Column:
    """Build a predicate for out-of-range values, optionally limited to rows matching `where`. Nulls are ignored."""
    is_out_of_range = F.col(column) < minimum
    if maximum is not None:
        is_out_of_range |= F.col(column) > maximum
    return is_out_of_range if where is None else where & is_out_of_range


def amount_limit_conditions(settings: Settings) -> dict[str, Column]:
    """Return predicates for invalid amounts, keyed by check name. Transfers have no upper limit."""
    return {
        "amount_not_negative": out_of_range("amount_eur", 0),
        "amount_within_limit_except_transfers": out_of_range(
            "amount_eur",
            0,
            settings.amount_limit,
            where=F.col("txn_type") != "TRANSFER",
        ),
    }


def violates_flag_rule(settings: Settings) -> Column:
    """Build a predicate for flagged rows that are not transfers above the threshold. Null rule results are ignored."""
    matches_rule = (F.col("txn_type") == "TRANSFER") & (
        F.col("amount_eur") > settings.flag_threshold
    )
    return F.col("is_flagged") & ~matches_rule


def find_missing_rates(
    transactions: DataFrame, fx_rates: DataFrame, currencies: Sequence[str]
) -> DataFrame:
    """Return transaction date and currency pairs with no FX rate, which would understate converted totals."""
    event_dates = transactions.select("event_date").distinct()
    required_rates = event_dates.withColumn(
        "quote_currency", F.explode(F.lit(list(currencies)))
    )
    available_rates = fx_rates.filter(F.col("rate").isNotNull()).withColumnRenamed(
        "rate_date", "event_date"
    )
    return required_rates.join(
        available_rates, ["event_date", "quote_currency"], "left_anti"
    )


def find_incomplete_loads(manifests: DataFrame, raw: DataFrame) -> DataFrame:
    """Return manifests for loads that are `empty` or `incomplete` (stored row count differs from the manifest)."""
    expected_count = F.col("total_rows")
    reason = F.when(expected_count == 0, "empty").when(
        expected_count != F.col("stored_rows"), "incomplete"
    )
    invalid_loads = with_stored_row_counts(manifests, raw).filter(reason.isNotNull())
    return invalid_loads.select(
        "source_sha256",
        "source_file",
        "total_rows",
        "stored_rows",
        reason.alias("reason"),
    )


def find_missing_row_ranges(manifests: DataFrame, raw: DataFrame) -> DataFrame:
    """Return each file's missing rows as contiguous ranges from `first_row` to `last_row`.

    Row counts identify the incomplete files first, so only those files need to be sorted.
    """
    row_numbers = raw.select(*LINEAGE).filter(F.col("source_row") > 0)
    file_stats = row_numbers.groupBy("source_sha256").agg(
        F.count("*").alias("count"), F.max("source_row").alias("highest")
    )
    is_complete = (F.col("count") == F.col("highest")) & (
        F.col("highest") >= F.col("total_rows")
    )
    incomplete_files = manifests.join(file_stats, "source_sha256", "left").filter(
        ~is_true(is_complete)
    )
    incomplete_files = stage(
        incomplete_files.select("source_sha256", "source_file", "total_rows"), "files"
    )

    stored_df = skew_join(
        row_numbers,
        incomplete_files,
        ["source_sha256"],
        ["source_row"],
        table_rows=incomplete_files.count(),
    )
    # Add a sentinel row after the end of each file so that missing trailing rows are detected as a gap.
    sentinels = incomplete_files.withColumn("source_row", F.col("total_rows") + 1)
    padded_df = stage(
        stored_df.filter(F.col("source_row") <= F.col("total_rows")).unionByName(
            sentinels
        ),
        "rows",
    )
    ordered_groups = OrderedGroups.of(padded_df, ["source_sha256"], ["source_row"])
    lagged_df = ordered_groups.look_back(
        nearest={"previous": F.col("source_row")}
    ).rows()
    gap_start = zero_if_null("previous") + 1
    gap_end = F.col("source_row") - 1
    gap_columns = {
        "first_row": gap_start,
        "last_row": gap_end,
        "row_count": gap_end - gap_start + 1,
    }
    return (
        lagged_df.filter(gap_start <= gap_end)
        .withColumns(gap_columns)
        .select("source_sha256", "source_file", *gap_columns)
    )


def _value_counts(rows: DataFrame, column: str) -> DataFrame:
    by_value = (
        as_rollup(rows)
        .filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("bad_value"))
    )
    return by_value.agg(F.sum(ROLLED_UP_ROWS).alias("row_count"))


def _cast_bad_value_to_string(value_counts: DataFrame) -> DataFrame:
    return value_counts.withColumn("bad_value", F.col("bad_value").cast("string"))
