"""Ingestion of the card processor's daily settlement files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.parsing import money
from tallylake.sources.csv_exports import read_csv
from tallylake.sources.inputs import SCHEMAS
from tallylake.sources.lake import Lake, TableSpec

SETTLEMENT_LINES = TableSpec(
    "silver.settlement_lines",
    """settlement_file string, line_no bigint, settlement_date date, payment_id bigint, merchant_id string,
    amount_eur decimal(18,2), fee_eur decimal(18,2)""",
    partition_by=("settlement_date",),
)


def parse_settlement_lines(lines: DataFrame) -> DataFrame:
    """Parse each settlement line's amount and fee as decimals. Malformed values become null."""
    parsed = lines.withColumns(
        {"amount_eur": money(F.col("amount")), "fee_eur": money(F.col("fee"))}
    )
    return parsed.drop("amount", "fee")


def read_settlement_files(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse settlement CSV files. The processor writes one record per line, so the files are splittable."""
    return parse_settlement_lines(
        read_csv(spark, path, SCHEMAS["settlement_lines"], line_breaks=False)
    )


def load_settlement_files(path: str, lake: Lake) -> DataFrame:
    """Load settlement CSV files into the lake, partitioned by settlement date, and return the full table.

    Reloading a date overwrites its partition, so all files for a date must be loaded together.
    """
    lake[SETTLEMENT_LINES].replace_partitions(read_settlement_files(lake.spark, path))
    return lake[SETTLEMENT_LINES].read()
