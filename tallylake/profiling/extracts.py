"""Small extracts of the full transaction history for development and automated tests.

Extracts use the source format, so they contain unmasked customer IDs. Protect them like bronze data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.outcomes import is_true
from tallylake.functions.parsing import whole_number
from tallylake.operators.ranking import top_n_per_key
from tallylake.operators.reshape import union_with_label
from tallylake.sources.csv_exports import export_csv
from tallylake.sources.inputs import LINEAGE, SOURCE_COLUMNS
from tallylake.sources.scratch import stage


def export_as_source(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Write raw rows in their original order as CSV files that the loader accepts, and read them back."""
    columns = [
        F.coalesce(name, F.lit("")).alias(header)
        for header, name in SOURCE_COLUMNS.items()
    ]
    # Sorting scans its input twice, so stage the extract first to avoid rescanning the full history.
    sorted_df = stage(raw_df, "extract").orderBy(*LINEAGE)
    return export_csv(sorted_df.select(*columns), output_dir).toDF(
        *SOURCE_COLUMNS.values()
    )


def filter_first_hours(raw_df: DataFrame, hours: int = 24) -> DataFrame:
    """Return the raw rows from the first `hours` hours of the history."""
    return raw_df.filter(whole_number(F.col("step")) <= hours)


def stratified_sample(
    transactions_df: DataFrame, fraud_rows: int = 300, rows_per_day_and_type: int = 11
) -> DataFrame:
    """Return all flagged rows, a sample of unflagged fraud, and a sample of ordinary rows per day and type.

    `txn_id` is a hash, so taking the smallest values gives a deterministic pseudo-random sample.
    """
    is_fraud = is_true(F.col("is_fraud"))
    is_flagged = is_true(F.col("is_flagged"))
    ordinary_df = transactions_df.filter(~is_fraud & ~is_flagged)
    strata = {
        "flagged": transactions_df.filter(is_flagged),
        "fraud": transactions_df.filter(is_fraud & ~is_flagged)
        .orderBy("txn_id")
        .limit(fraud_rows),
        "ordinary": top_n_per_key(
            ordinary_df,
            ["event_date", "txn_type"],
            ["txn_id"],
            rows_per_day_and_type,
            "draw",
        ),
    }
    return union_with_label(strata, "stratum").select(
        "txn_id", "stratum", "event_date", "txn_type", *LINEAGE
    )
